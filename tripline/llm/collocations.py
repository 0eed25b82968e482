"""Phrases whose words come together more often than their parts suggest.

Counting every sequence of words exactly would keep a counter for each of
them, though nearly all are rare.  So the corpus is read twice.  The first
pass deals hashed sequences to partitions, and each partition keeps a
Misra-Gries summary: a fixed number of counters, lowered together whenever
there are too many.  With more counters than the partition's mass divided by
the least count asked for, no frequent sequence can be lost.  The survivors are
noted in a bit sketch of fixed size, and the second pass counts exactly what
the sketch lets through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor

from tripline.llm.storage import keep
from tripline.llm.winnowing import MULTIPLIER

#: Bytes of text whose words are counted together.
SLICE_BYTES = 8_000_000
#: Characters of text for each partition of the summaries; about as many sequences begin there.
PARTITION_CHARS = 16_000_000
MOST_PARTITIONS = 10_000
#: Phrases whose counts a partition gathers before it adds them up.
WAITING_PHRASES = 500_000
#: Size of the sketch of surviving sequences, whatever the corpus.
SKETCH_BITS = 1 << 26
UNKNOWN_LANGUAGE = "und"

WORD, SPACE, BREAK = 0, 1, 2
KINDS = np.zeros(256, dtype=np.uint8)
KINDS[list(b" \t")] = SPACE
KINDS[list(b".,;:!?\n\v\f\r")] = BREAK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


@dataclass
class Words:
    """Words of some texts in order: the number of each in ``names``, and of the piece of text it stands in."""

    names: pa.Array
    codes: np.ndarray
    pieces: np.ndarray

    def hashes(self, seed: int) -> np.ndarray:
        known = np.fromiter((xxh64_intdigest(n, seed) for n in self.names.to_pylist()), dtype=np.uint64, count=len(self.names))
        return known[self.codes]

    def unbroken(self, size: int) -> np.ndarray:
        """Whether ``size`` words from each word on stand in one piece."""
        return self.pieces[:len(self.pieces) - size + 1] == self.pieces[size - 1:]


def read_words(texts: list[str]) -> Words:
    """Words of texts, A to Z in lower case; no piece of text reaches from one text to the next."""
    data = LOWER[np.frombuffer("\n".join(texts).encode("utf-8", "surrogatepass"), dtype=np.uint8)]
    kinds = KINDS[data]
    inside = kinds == WORD
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    coded = words.dictionary_encode()
    pieces = np.cumsum(kinds == BREAK, dtype=np.int32)[starts] if len(data) else np.empty(0, dtype=np.int32)
    return Words(coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), pieces)


def sequence_hashes(hashes: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """Hashes of all sequences of 1, 2, ... ``longest`` words."""
    total = hashes
    for size in range(1, min(longest, len(hashes)) + 1):
        if size > 1:
            total = total[:-1] * MULTIPLIER + hashes[size - 1:]
        mixed = (total ^ total >> np.uint64(32)) * MULTIPLIER
        yield mixed ^ mixed >> np.uint64(29)


def place(hashes: np.ndarray, partitions: int) -> np.ndarray:
    """Partition of each hash in the upper half of the bits, and its place there in the lower half."""
    high, low, n = hashes >> np.uint64(32), hashes & np.uint64(0xFFFFFFFF), np.uint64(partitions)
    return high * n + (low * n >> np.uint64(32))


def pack(values: np.ndarray) -> bytes:
    """32-bit numbers, compressed with their bytes in order of weight, which suits small ones."""
    return ZstdCompressor(level=1).compress(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(ZstdDecompressor().decompress(data), dtype=np.uint8).reshape(4, -1).T).view("<u4").ravel()


class Summary:
    """Misra-Gries counters: each is at most ``lowered`` below the true count of its key."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.keys = np.empty(0, dtype=np.uint32)
        self.counts = np.empty(0, dtype=np.int64)
        self.lowered = 0
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.n_waiting = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge the counts of distinct keys, or another summary's."""
        self.waiting.append((keys, counts))
        self.n_waiting += len(keys)
        if self.n_waiting > self.capacity:
            self.merge()

    def merge(self) -> None:
        keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self.waiting)])
        self.waiting, self.n_waiting = [], 0
        if not len(keys):
            return
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        keys, counts = keys[first], np.add.reduceat(counts, first)
        if len(keys) > self.capacity:
            excess = int(np.partition(counts, -self.capacity - 1)[-self.capacity - 1])
            self.lowered += excess
            counts = counts - excess
            keys, counts = keys[counts > 0], counts[counts > 0]
        self.keys, self.counts = keys, counts

    def frequent(self, least: int) -> np.ndarray:
        """Keys that may have been added ``least`` times or more; none that has is missing."""
        self.merge()
        return self.keys[self.counts + self.lowered >= least]


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[str, Words]]]:
    """Words of each language in stretches of the texts."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        group = np.cumsum(sizes) // SLICE_BYTES
        bounds = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(bounds, bounds[1:]):
            rows = batch.slice(start, end - start)
            texts: dict[str, list[str]] = {}
            for lang, text in zip(rows.column("lang").to_pylist(), rows.column("text").to_pylist()):
                texts.setdefault(lang, []).append(text)
            yield [(lang, read_words(some)) for lang, some in texts.items()]


def _survivors(texts: DataFrame, longest: int, least: int, partitions: int) -> np.ndarray:
    """Sketch with a bit for every word sequence that may be frequent in its language."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for languages in _by_language(batches):
            found = [place(h[words.unbroken(size)], partitions) for lang, words in languages
                     for size, h in enumerate(sequence_hashes(words.hashes(xxh64_intdigest(lang)), longest), 1)]
            if not found:
                continue
            places = np.concatenate(found)
            found.clear()
            places.sort()
            first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]])[:len(places)])
            counts = np.diff(np.append(first, len(places)))
            places = places[first]
            cuts = np.searchsorted(places, np.arange(partitions + 1, dtype=np.uint64) << np.uint64(32))
            used = np.flatnonzero(np.diff(cuts))
            spans = list(zip(cuts[used].tolist(), cuts[used + 1].tolist()))
            keys = [places[a:b] & np.uint64(0xFFFFFFFF) for a, b in spans]
            mass = [int(counts[a:b].sum()) for a, b in spans]
            nothing = [None] * len(used)
            # The mass of a partition is known before its first count: see the order below.
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([used, used]), pa.int32()), pa.array(mass + nothing, pa.int64()),
                 pa.array(nothing + [pack(np.diff(k, prepend=np.uint64(0))) for k in keys], pa.binary()),
                 pa.array(nothing + [pack(counts[a:b]) for a, b in spans], pa.binary())], names=["part", "mass", "keys", "counts"])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mass: dict[int, int] = {}
        summaries: dict[int, Summary] = {}
        for batch in batches:
            for part, m, keys, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if keys is None:
                    mass[part] = mass.get(part, 0) + m
                    continue
                summary = summaries.setdefault(part, Summary(mass[part] // least + 1))
                summary.add(np.cumsum(unpack(keys), dtype=np.uint32), unpack(counts).astype(np.int64))
        for part, summary in summaries.items():
            bits = np.zeros(SKETCH_BITS // partitions, dtype=bool)
            bits[_bit(summary.frequent(least).astype(np.uint64), partitions)] = True
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(bits).tobytes()], pa.binary())], names=["part", "bits"])

    dealt = texts.mapInArrow(deal, "part int, mass long, keys binary, counts binary").repartitionById(partitions, F.col("part"))
    sketch = np.zeros((partitions, SKETCH_BITS // partitions), dtype=bool)
    for part, bits in dealt.sortWithinPartitions(F.col("keys").isNotNull()).mapInArrow(summarise, "part int, bits binary").collect():
        sketch[part] = np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=sketch.shape[1])
    return np.packbits(sketch.ravel())


def _bit(places: np.ndarray, partitions: int) -> np.ndarray:
    """Bit of a place within its partition's part of the sketch."""
    return (places & np.uint64(0xFFFFFFFF)) * np.uint64(SKETCH_BITS // partitions) >> np.uint64(32)


def count_sequences(docs: DataFrame, longest: int = 5, least: int = 100, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Exact counts of frequent word sequences: rows ``(lang, size, phrase, n)``.

    Lists every sequence of up to ``longest`` words that occurs ``least``
    times or more in its language, joined by spaces, and with size 0 and an
    empty phrase the number of all words of each language.
    """
    texts = docs.where(F.col(text_col).isNotNull()).select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    partitions = min(MOST_PARTITIONS, max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), chars // PARTITION_CHARS + 1))
    sketch = docs.sparkSession.sparkContext.broadcast(_survivors(texts, longest, least, partitions))

    def known(hashes: np.ndarray) -> np.ndarray:
        places = place(hashes, partitions)
        at = (places >> np.uint64(32)) * np.uint64(SKETCH_BITS // partitions) + _bit(places, partitions)
        return sketch.value[at >> np.uint64(3)] >> (7 - (at & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for languages in _by_language(batches):
            for lang, words in languages:
                yield _dealt(lang, [pa.array([""], pa.large_string())], [np.array([len(words.codes)])], np.zeros(1, dtype=np.int64))
                names, ids, frequent = words.names, words.codes.astype(np.int64), np.ones(len(words.codes) + 1, dtype=bool)
                phrases, counts, parts = [], [], []
                for size, hashes in enumerate(sequence_hashes(words.hashes(xxh64_intdigest(lang)), longest), 1):
                    # Both shorter sequences within a frequent one are frequent.
                    frequent = frequent[:-1] & frequent[1:] & words.unbroken(size) if size > 1 else frequent[:-1]
                    at = np.flatnonzero(frequent)
                    at = at[known(hashes[at])]
                    frequent = np.zeros(len(hashes), dtype=bool)
                    frequent[at] = True
                    last = words.codes[at + size - 1]
                    coded = pa.array(ids[at] * len(words.names) + last if size > 1 else ids[at]).dictionary_encode()
                    keys, numbers = coded.dictionary.to_numpy(), coded.indices.to_numpy()
                    if size > 1:
                        names = pc.binary_join_element_wise(names.take(pa.array(keys // len(words.names))), words.names.take(pa.array(keys % len(words.names))),
                                                            pa.scalar(" ", pa.large_string()))
                    else:
                        names = names.take(pa.array(keys))
                    ids = np.zeros(len(hashes), dtype=np.int64)
                    ids[at] = numbers
                    part = np.zeros(len(keys), dtype=np.int64)
                    part[numbers] = place(hashes[at], partitions) >> np.uint64(32)
                    phrases.append(names)
                    counts.append(np.bincount(numbers, minlength=len(keys)))
                    parts.append(part)
                if phrases:
                    yield _dealt(lang, phrases, counts, np.concatenate(parts))

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, waiting = None, []

        def merged() -> pa.Table:
            rows = pa.concat_tables(([counts] if counts else []) + waiting)
            return rows.group_by(["lang", "phrase"]).aggregate([("n", "sum")]).rename_columns(["lang", "phrase", "n"])

        for batch in batches:
            lengths = batch.column("phrases").value_lengths().to_numpy(zero_copy_only=False)
            waiting.append(pa.table({"lang": batch.column("lang").take(pa.array(np.repeat(np.arange(batch.num_rows), lengths))),
                                     "phrase": batch.column("phrases").flatten(), "n": batch.column("counts").flatten()}))
            if sum(len(w) for w in waiting) > WAITING_PHRASES:
                counts, waiting = merged(), []
        if counts or waiting:
            rows = merged()
            yield from rows.filter(pc.or_(pc.greater_equal(rows["n"], least), pc.equal(rows["phrase"], ""))).to_batches(max_chunksize=10_000)

    dealt = texts.mapInArrow(count, "part int, lang string, phrases array<string>, counts array<long>").repartitionById(partitions, F.col("part"))
    words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " "))).alias("size")
    return dealt.select("lang", "phrases", "counts").mapInArrow(total, "lang string, phrase string, n long").select("lang", words, "phrase", "n")


def _dealt(lang: str, phrases: list[pa.Array], counts: list[np.ndarray], parts: np.ndarray) -> pa.RecordBatch:
    """One row for each partition, with its phrases and their counts."""
    order = np.argsort(parts, kind="stable")
    used, starts = np.unique(parts[order], return_index=True)
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int32()), pa.array([lang] * len(used), pa.string()),
         pa.ListArray.from_arrays(offsets, pa.concat_arrays(phrases).take(pa.array(order)).cast(pa.string())),
         pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(counts)[order], pa.int64()))], names=["part", "lang", "phrases", "counts"])


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, covered_percent: int = 100, most: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The strongest phrases of 2 to ``longest`` words of every language.

    Words are separated by spaces and tabs, with A to Z in lower case;
    phrases don't reach over punctuation or line breaks.  With ``a`` for the
    count of a phrase and ``n`` for all words of its language, a cut into two
    parts that occur ``l`` and ``r`` times scores ``1000 * a * n / (l * r)``,
    rounded down, and the phrase has the score of its weakest cut, the first
    on ties.  A phrase is dropped when a longer one that contains it occurs at
    least ``covered_percent`` percent as often.

    Returns ``lang, rank, phrase, a, l, r, n, score`` for the ``most`` best of
    each language, by score, count and phrase.  Null texts have no words, texts
    without a language count as ``und``, and repeated rows count each time.
    """
    counts = keep(count_sequences(docs, longest, least, text_col, lang_col), "phrase-counts")
    phrases = counts.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"))
    parts = counts.where("size > 0")
    left, right = (parts.select(F.col("lang").alias(f"{s}_lang"), F.col("phrase").alias(f"{s}_part"), F.col("n").alias(s)) for s in "lr")
    totals = counts.where("size = 0").select(F.col("lang").alias("n_lang"), "n")

    def part(words) -> F.Column:
        return F.call_function("substring_index", F.col("phrase"), F.lit(" "), words)

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("*", part(F.col("k")).alias("head"), part(F.col("k") - F.col("size")).alias("tail"))
    cuts = (cuts.join(left, (F.col("lang") == F.col("l_lang")) & (F.col("head") == F.col("l_part")))
            .join(right, (F.col("lang") == F.col("r_lang")) & (F.col("tail") == F.col("r_part")))
            .join(F.broadcast(totals) if totals.count() <= 10_000 else totals, F.col("lang") == F.col("n_lang")))
    whole = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "l", "r", "n")}
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * (whole["a"] * whole["n"]), whole["l"] * whole["r"])
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*")

    # If any longer phrase covers one, a phrase of one more word does.
    longer = phrases.where("size > 2").select(
        "lang", "a", F.explode(F.array(part(F.col("size") - 1), part(1 - F.col("size")))).alias("within"))
    covers = longer.groupBy(F.col("lang").alias("c_lang"), "within").agg(F.max("a").alias("cover"))
    covered = (F.col("lang") == F.col("c_lang")) & (F.col("phrase") == F.col("within")) & (100 * F.col("cover") >= covered_percent * F.col("a"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.join(covers, covered, "left_anti").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
