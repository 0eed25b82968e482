"""Quality rules from how well public vocabularies fit a text.

Ordinary prose of a language needs about the same number of characters per
token everywhere, few raw bytes and a rich mix of tokens.  Symbol noise,
shouting, tables and repeated words do not.  A text is rejected where one of
these measures leaves the band that most texts of its language keep to, or
where plain counts show that it is too short or repeats itself.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripline.llm.chunks import ChunkMemory, words_after_run
from tripline.llm.storage import keep

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
#: Measures of a text's tokens that have a band for each language.
MEASURES = ("chars_per_token", "byte_share", "token_entropy")
#: Least room beyond the quartiles, as a share of the upper one and a constant.  Texts that hardly differ
#: must not shut out other prose, nor one emoji, which can take four byte tokens, a text of 50 words.
LEAST_ROOM = {"chars_per_token": (0.06, 0.0), "byte_share": (0.0, 0.06), "token_entropy": (0.0, 1.0)}

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FIELDS = ", ".join([*(f"{c} long" for c in COUNTS), *(f"{m} double" for m in MEASURES)])


def repeated_words(words: list[bytes]) -> int:
    """Words covered by runs of three words that occur twice or more in the text."""
    size = len(words) - REPEAT_WINDOW + 1
    if size < 2:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), dtype=np.int64, count=len(words))
    keys = ids[:size]
    for i in range(1, REPEAT_WINDOW):
        _, keys = np.unique(keys * len(number) + ids[i:size + i], return_inverse=True)
    again = np.flatnonzero(np.bincount(keys)[keys] > 1)
    covered = np.zeros(len(words), dtype=bool)
    for i in range(REPEAT_WINDOW):
        covered[again + i] = True
    return int(covered.sum())


def plain_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of a text.

    Words are separated by ASCII white space.  A line counts as repeated if
    it has a word and equals an earlier line.
    """
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    spaces = sum(map(text.count, " \t\n\v\f\r"))
    return (len(words), len(text) - spaces, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words))


class Fertility:
    """Measures of texts under one sentencepiece vocabulary with byte fallback."""

    def __init__(self, model: str):
        self.library = SentencePieceProcessor(model_file=model)
        size = self.library.get_piece_size()
        self.is_byte = np.fromiter(map(self.library.is_byte, range(size)), dtype=bool, count=size)
        self.tokens = ChunkMemory(self._encode, 200_000)

    def _encode(self, chunk: str) -> bytes:
        return array("I", self.library.encode(chunk)).tobytes()

    def measure(self, texts: list[str]) -> list[tuple[float, float, float] | tuple[None, None, None]]:
        """Characters per token, share of byte tokens, and entropy of the tokens in bits."""
        chunks = [words_after_run(t.replace("▁", " ")) for t in texts]
        self.tokens.trim()
        return [self._of(t, np.frombuffer(b"".join(map(self.tokens.__getitem__, c)), dtype=np.uint32))
                for t, c in zip(texts, chunks, strict=True)]

    def _of(self, text: str, ids: np.ndarray) -> tuple[float, float, float] | tuple[None, None, None]:
        if not len(ids):
            return None, None, None
        ordered = np.sort(ids)
        ends = np.flatnonzero(np.append(ordered[1:] != ordered[:-1], True))
        share = np.diff(ends, prepend=-1) / len(ids)
        return len(text) / len(ids), float(self.is_byte[ids].mean()), float(-(share * np.log2(share)).sum())


@lru_cache(1)
def fertility_of(model: str) -> Fertility:
    """The worker's copy of a vocabulary, loaded once."""
    return Fertility(model)


def measured(docs: DataFrame, model: str, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` and a struct ``measures`` of counts and token measures.

    A null text counts as an empty one.  Texts without tokens have null measures.
    """
    def run(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fertility = fertility_of(model)
        for texts in column:
            rows = []
            for at in range(0, len(texts), 256):
                part = [t or "" for t in texts.slice(at, 256).to_pylist()]
                rows += [(*plain_counts(t), *m) for t, m in zip(part, fertility.measure(part), strict=True)]
            columns = zip(*rows, strict=True) if rows else [[] for _ in COUNTS + MEASURES]
            yield pa.StructArray.from_arrays(
                [pa.array(c, pa.int64() if name in COUNTS else pa.float64())
                 for name, c in zip(COUNTS + MEASURES, columns, strict=True)], names=[*COUNTS, *MEASURES])

    return docs.withColumn("measures", F.arrow_udf(run, FIELDS).asNondeterministic()(text_col))


def bands(measures: DataFrame, lang_col: str, width: float, min_words: int) -> DataFrame:
    """Quartiles of every measure and room beyond them, one row per language.

    A band reaches ``width`` times the distance between the quartiles beyond
    them, and ``LEAST_ROOM`` at least.  Measures of short texts scatter more,
    so ``usual_words``, the median length, tells how much wider their band is.
    All texts of at least ``min_words`` words count, exact copies once; those
    without a language have their own bands.
    """
    def ends(m: str) -> list[Column]:
        low, high = (F.percentile_approx(m, q, 10_000) for q in (0.25, 0.75))
        share, constant = LEAST_ROOM[m]
        room = F.greatest(width * (high - low), share * high + constant)
        return [low.alias(f"{m}_low"), high.alias(f"{m}_high"), room.alias(f"{m}_room")]

    texts = (measures.where(F.col("measures.n_words") >= min_words).groupBy(F.col(lang_col).alias("band_of"), F.col("measures.text_hash"))
             .agg(*[F.any_value(f"measures.{m}").alias(m) for m in ("n_words", *MEASURES)]))
    return texts.groupBy("band_of").agg(F.percentile_approx("n_words", 0.5).alias("usual_words"), *[e for m in MEASURES for e in ends(m)])


def judged(docs: DataFrame, model: str, min_words: int = 50, max_repeat_percent: int = 50, width: float = 2.5,
           lang_col: str = "lang", text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """Measures and verdict of every document.

    Returns the columns of ``docs`` (without the text, unless ``keep_text``),
    the struct ``measures``, ``base_failed`` (fewer than ``min_words`` words,
    or over ``max_repeat_percent`` of them in repeated runs) and ``kept``.  A
    document is kept if it passes these counts and each measure lies in the
    band of its language.  The bands come from all distinct texts, so a rerun
    on the same rows gives the same verdicts, and copies don't change them.
    """
    rows = measured(docs, model, text_col).withColumn("measures", F.col("measures").withField("text_hash", F.xxhash64(text_col)))
    rows = keep(rows if keep_text else rows.drop(text_col), "measures")
    limits = keep(bands(rows, lang_col, width, min_words), "bands")
    m = F.col("measures")
    failed = (m.n_words < min_words) | (100 * m.n_repeat_words > max_repeat_percent * m.n_words)
    inside, wider = F.lit(True), F.greatest(F.lit(1.0), F.sqrt(limits["usual_words"] / F.greatest(m.n_words, F.lit(1))))
    for name in MEASURES:
        room = wider * limits[f"{name}_room"]
        inside &= F.coalesce(m[name].between(limits[f"{name}_low"] - room, limits[f"{name}_high"] + room), F.lit(True))
    joined = rows.join(limits, rows[lang_col].eqNullSafe(limits["band_of"]), "left")
    columns = [m.dropFields("text_hash").alias(c) if c == "measures" else rows[c] for c in rows.columns]
    return joined.select(*columns, failed.alias("base_failed"), (~failed & inside).alias("kept"))


def good_documents(docs: DataFrame, model: str, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The documents that pass, with the columns of ``docs``."""
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    judgement = judged(rows, model, lang_col=f"doc.{lang_col}", text_col=f"doc.{text_col}", keep_text=True)
    return judgement.where("kept").select("doc.*")
