"""Passages of benchmark items inside documents, by winnowed fingerprints.

Texts are compared as word sequences.  Of every stretch of neighbouring
k-grams, the one with the smallest hash is kept as a fingerprint.  A passage
as long as the stretch that two texts share has the same smallest hash in
both, so comparing fingerprints finds every such passage.  Each match is then
extended over the words themselves, which also removes chance matches.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tripline.llm.storage import keep
from tripline.llm.winnowing import gram_hashes, merged, runs, winnow

#: Everything but digits, letters and characters beyond ASCII separates words.
TO_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Text of the benchmark that is compared at a time.
BLOCK_CHARS = 16_000_000


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of a text; only A-Z are changed."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TO_WORDS).split()


class Passages:
    """Benchmark items prepared for comparison; shared passages have ``window`` words.

    An item with fewer words is a passage as a whole.
    """

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.items: list[tuple[str | None, np.ndarray]] = []
        hashes = [0]
        for name, text in items:
            words = words_of(text)
            for w in words:
                if w not in self.numbers:
                    self.numbers[w] = len(hashes)
                    hashes.append(xxh64_intdigest(w))
            if words:
                self.items.append((name, np.array([self.numbers[w] for w in words], dtype=np.int32)))
        self.word_hashes = np.array(hashes, dtype=np.uint64)
        # By passage length: the fingerprints in order, and the item and position of each.
        by_length: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for number, (_, words) in enumerate(self.items):
            length = min(window, len(words))
            by_length[length] += [(h, number, at) for h, at in self.fingerprints(words, length)]
        self.index = {}
        for length, found in by_length.items():
            found.sort()
            self.index[length] = np.array([h for h, _, _ in found], dtype=np.uint64), [(n, at) for _, n, at in found]

    def fingerprints(self, words: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
        size = (length + 1) // 2
        hashes = gram_hashes(self.word_hashes[words], size)
        chosen = winnow(hashes, length - size + 1)
        return zip(hashes[chosen].tolist(), chosen.tolist(), strict=True)

    def find(self, text_words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Stretches of the words that passages cover, and the names of the items they come from."""
        words = np.fromiter(map(self.numbers.get, text_words, repeat(0)), dtype=np.int32, count=len(text_words))
        spans, names = [], set()
        for length, (hashes, places) in self.index.items():
            if len(words) < length:
                continue
            size = (length + 1) // 2
            own = gram_hashes(self.word_hashes[words], size)
            chosen = winnow(own, length - size + 1)
            first, last = np.searchsorted(hashes, own[chosen]), np.searchsorted(hashes, own[chosen], "right")
            hit = np.flatnonzero(first < last)
            pairs = {(places[i][0], at - places[i][1]) for at, a, b in zip(chosen[hit].tolist(), first[hit].tolist(), last[hit].tolist(), strict=True)
                     for i in range(a, b)}
            for number, offset in pairs:
                name, item = self.items[number]
                start, end = max(0, offset), min(len(words), offset + len(item))
                shared = runs(words[start:end] == item[start - offset:end - offset], length)
                if shared:
                    spans += [(start + a, start + b) for a, b in shared]
                    names |= {name} - {None}
        return spans, names


FOUND = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                   ("items", pa.list_(pa.string()))])
FOUND_TYPE = "struct<n_words: bigint, spans: array<struct<start: int, end: int>>, items: array<string>>"


def _overlap(passages, text: Column, earlier: Column) -> Column:
    def run(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, known in columns:
            rows = []
            for text, before in zip(texts, known, strict=True):
                words = words_of(text.as_py())
                spans, items = passages.value.find(words)
                if before.is_valid:
                    value = before.as_py()
                    spans += [(s["start"], s["end"]) for s in value["spans"]]
                    items |= set(value["items"])
                rows.append({"n_words": len(words), "spans": [{"start": a, "end": b} for a, b in merged(spans)], "items": sorted(items)})
            yield pa.array(rows, FOUND)

    return F.arrow_udf(run, FOUND_TYPE).asNondeterministic()(text, earlier)


def blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[str | None, str | None]]]:
    """The benchmark's items in lists of bounded size."""
    block, size = [], 0
    for row in benchmark.select(F.col(item_col).cast("string"), text_col).toLocalIterator():
        if block and size + len(row[1] or "") > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append(tuple(row))
        size += len(row[1] or "")
    yield block


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` and a struct ``overlap`` of what they share with a benchmark.

    A passage is any ``window`` neighbouring words of an item, or all words
    of a shorter one.  ``overlap`` has ``n_words``, the ``spans`` of words
    that passages cover (end exclusive, without overlaps), and the ids of
    their ``items`` as strings, sorted.  Null texts have no words, and repeated
    rows are each judged.  Items without an id still cover words, but aren't
    listed.

    Documents are not shuffled.  The benchmark is compared in blocks of
    bounded size, each sent to all executors; with more than one, the result
    so far is written to shared storage between them.
    """
    out = docs.withColumn("overlap", F.lit(None).cast(FOUND_TYPE))
    for number, block in enumerate(blocks(benchmark, item_col, item_text_col)):
        if number:
            out = keep(out, "overlap")
        passages = docs.sparkSession.sparkContext.broadcast(Passages(block, window))
        out = out.withColumn("overlap", _overlap(passages, F.col(text_col), F.col("overlap")))
    return out


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text") -> DataFrame:
    """The documents that share no passage with the benchmark, with the columns of ``docs``."""
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs[text_col].alias("text"))
    return benchmark_overlap(rows, benchmark, window).where(F.size("overlap.spans") == 0).select("doc.*")
