import os
import random
import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tripline.llm import fertility, prefix_counts, token_files

PIECES = ["the", " the", "  ", "\n", "\r\n", ";\r", " \n ", "é", "日本", "😀", "▁", "<s>", "</s>", "<|endoftext|>", "\0", "don't", "42", "!!", " ", " a",
          "aaaa", "tion", "ing", ",", "<0x0A>", "\t", "x"]
TEXTS = st.lists(st.sampled_from(PIECES) | st.text(max_size=6).filter(lambda t: t.isprintable()), max_size=12).map("".join)
ODD = [None, "", " ", "  two  spaces ", "long " * 3000, "a" * 5000, "<|endoftext|> x  <|endoftext|>"]


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_counts_of_all_prefixes_equal_the_library(text):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = _library(model)
    counts = prefix_counts.prefix_counts(prefix_counts.counter_of(model).text_steps([text])[0])
    assert counts.tolist() == [len(library.encode(text[:i])) for i in range(len(text) + 1)]


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_chunked_ids_equal_the_library(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = token_files.encoder_of(path)
    ids = encoder.encode(text).tolist()
    assert ids == encoder.library.encode(text, add_special_tokens=False).ids


_LIBRARIES = {}


def _library(model):
    return _LIBRARIES.setdefault(model, SentencePieceProcessor(model_file=model))


def test_token_counts_and_budgets(docs, vocabularies):
    model = f"{vocabularies}/piece_bpe_32k.model"
    rows = list(enumerate([*ODD, "some words to count"]))
    got = prefix_counts.count_tokens(docs(rows), model, budget=3, keep_steps=True).collect()
    library = _library(model)
    for r in got:
        text = dict(rows)[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text)))
        assert r.over_limit == (r.n_tokens > 3)
        assert len(library.encode(text[:r.n_chars_within])) <= 3
        if len(text) < 100:
            assert all(len(library.encode(text[:i])) > 3 for i in range(r.n_chars_within + 1, len(text) + 1))
    assert len(got) == len(rows)
    assert prefix_counts.count_tokens(docs([]), model, 3).count() == 0


def test_token_files_hold_all_documents_in_order(spark, docs, vocabularies, tmp_path):
    path = f"{vocabularies}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    rnd = random.Random(3)
    rows = list(enumerate([*ODD, *(" ".join(rnd.choices(["sea", "river,", "stone"], k=rnd.randrange(300))) for _ in range(80))]))
    rnd.shuffle(rows)
    files = token_files.write_token_files(docs(rows).repartition(4), str(tmp_path / "ids"), path, end_id=2, length=64)
    start, want = 0, []
    for i, text in sorted(rows):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_documents(files).collect())) == want
    for f in files.collect():
        with pa.memory_map(f.file + ".arrow") as source:
            table = pa.ipc.open_file(source).read_all()
            assert table.schema.field("ids").type.list_size == 64
            mask = table["mask"].combine_chunks().flatten().to_numpy(zero_copy_only=False) if len(table) else np.array([])
            assert mask.sum() == f.n_ids and (np.diff(mask.astype(int)) <= 0).all()
    assert token_files.encode_corpus(docs([]), path, 2).count() == 0


def test_rows_without_id_or_with_equal_ids_are_written(docs, vocabularies):
    got = token_files.encode_corpus(docs([(None, "a"), (4, "b c"), (4, "b c")]), f"{vocabularies}/byte_bpe_50k.json", 2).collect()
    assert sorted(((r.start, r.doc_id, r.n_tokens) for r in got)) == [(0, None, 2), (2, 4, 3), (5, 4, 3)]


def slow_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "é", "#", "\n", " ", "  ", "\r", " ", "|x", "\v"]), max_size=40).map(" ".join))
def test_plain_counts(text):
    assert fertility.plain_counts(text) == slow_counts(text)


def test_quality_keeps_prose_and_rejects_noise(docs, vocabularies):
    rnd = random.Random(4)
    vocabulary = "the people of that town would often walk along a quiet river before their evening meal with friends and music".split()
    prose = [" ".join(rnd.choices(vocabulary, k=rnd.randrange(60, 200))) for _ in range(200)]
    noise = [" ".join(w + "%%#" + str(rnd.randrange(10**9)) for w in rnd.choices(vocabulary, k=90)) for _ in range(5)]
    rows = list(enumerate([*prose, *noise, None, "", "too short", "again and again " * 60]))
    model = f"{vocabularies}/piece_bpe_32k.model"
    got = {r.doc_id: r for r in fertility.judged(docs(rows), model).collect()}
    assert [got[i].kept for i in range(200)].count(True) >= 198
    assert not any(got[i].kept for i in range(200, len(rows)))
    assert [got[i].base_failed for i in range(205, 209)] == [True] * 4
    assert not any(got[i].base_failed for i in range(200, 205))
    kept = fertility.good_documents(docs(rows), model)
    assert kept.columns == docs([]).columns and kept.count() == sum(r.kept for r in got.values())
    assert fertility.judged(docs([]), model).count() == 0


def test_quality_keeps_prose_beside_many_copies(docs, vocabularies):
    # Prose, noise and copies are made up for the test.
    rnd = random.Random(5)
    vocabulary = "the people of that town would often walk along a quiet river before their evening meal with friends and music".split()
    prose = [" ".join(rnd.choices(vocabulary, k=rnd.randrange(60, 200))) for _ in range(60)]
    marked = [prose[0] + "\n" + prose[1], " ".join(rnd.choices(vocabulary, k=60)) + " 🦜"]
    noise = [" ".join(w + "%%#" + str(rnd.randrange(10**9)) for w in rnd.choices(vocabulary, k=90)) for _ in range(5)]
    copies = ["Copied " + " ".join(rnd.choices(vocabulary, k=120))] * 400
    rows = list(enumerate([*prose, *marked, *noise, *copies]))
    model = f"{vocabularies}/piece_bpe_32k.model"
    kept = {r.doc_id for r in fertility.judged(docs(rows), model).where("kept").collect()}
    assert kept == set(range(len(rows))) - set(range(62, 67))
