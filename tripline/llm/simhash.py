"""Near-duplicate documents by 64-bit fingerprints within a few bits.

Similar texts share most of their shingles, so the majority vote over the
shingles' hash bits gives them fingerprints that differ in few bits.  Pairs
within the allowed distance are found with covering masks: a fixed family of
bit masks of which at least one avoids any given set of that many bits.  Two
fingerprints within the distance therefore agree under some mask, and no
linked pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tripline.llm.graph import connected_components
from tripline.llm.storage import keep

ALL_BITS = (1 << 64) - 1
HASH_SEED = 42
#: Fingerprints of a bucket that one task compares at a time; larger buckets are divided by more masks.
BUCKET_ROWS = 1024


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Majority of the hash bits of a text's word shingles, repeats counted.

    Words are separated by ASCII white space, and A-Z count as a-z.  A text
    shorter than a shingle is one shingle; one without words gives zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8", count=len(words) - size + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``(id, fingerprint long)`` per document; the long holds the 64 bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], names=["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, fingerprint long")


def covering_masks(radius: int, bits: int = ALL_BITS) -> list[int]:
    """Masks over ``bits`` such that any ``radius`` positions lie outside at least one.

    Every position gets a non-zero vector of ``radius + 1`` bits, and every
    other non-zero vector makes a mask of the positions with an odd overlap.
    Some vector is orthogonal to any ``radius`` others, and its mask leaves
    all of those positions out.
    """
    positions = [i for i in range(64) if bits >> i & 1]
    vectors = (1 << (radius + 1)) - 1
    return [sum(1 << p for n, p in enumerate(positions) if ((n % vectors + 1) & v).bit_count() % 2)
            for v in range(1, vectors + 1)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _linked_in_bucket(values: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that join the bucket's fingerprints as all links within the radius would."""
    left = values
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            x = reached.pop()
            near = np.bitwise_count(left ^ x) <= radius
            for y in left[near]:
                yield x, y
            reached.extend(left[near])
            left = left[~near]


def links(fingerprint_rows: DataFrame, radius: int) -> DataFrame:
    """Edges ``(a, b)`` between distinct fingerprints that connect all within ``radius`` bits.

    ``fingerprint_rows`` has distinct values in its column ``fingerprint``.
    The edges lead between values within the radius and have the same
    connected components as all such pairs, but their number stays below the
    number of rows in all buckets.  Buckets too large for one task are divided
    by covering masks over the bits that they have not yet fixed.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pair for bucket in batch.column(0)
                     for pair in _linked_in_bucket(bucket.values.to_numpy(zero_copy_only=False).view(np.uint64), radius)]
            ends = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    rows = fingerprint_rows.select("fingerprint", F.lit(0).cast("long").alias("fixed"))
    fixed, parts = [0], []
    while fixed:
        deeper = {f: [f | m for m in covering_masks(radius, ALL_BITS & ~f) if m] for f in fixed}
        masks = F.create_map(*[x for f, ms in deeper.items()
                               for x in (F.lit(_signed(f)), F.array(*[F.lit(_signed(m)) for m in ms]))])
        rows = (rows.select("fingerprint", F.explode(masks[F.col("fixed")]).alias("fixed"))
                .withColumn("bucket", F.col("fingerprint").bitwiseAND(F.col("fixed"))))
        if len(deeper) > 1:  # two ways of dividing can meet in one mask
            rows = rows.distinct()
        large = keep(rows.groupBy("fixed", "bucket").count().where(F.col("count") > BUCKET_ROWS).drop("count"), "buckets")
        small = (rows.join(large, ["fixed", "bucket"], "left_anti").groupBy("fixed", "bucket")
                 .agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1))
        parts.append(keep(small.select("members").mapInArrow(run, "a long, b long"), "links"))
        fixed = [r[0] & ALL_BITS for r in large.select("fixed").distinct().collect()]
        rows = rows.join(large, ["fixed", "bucket"], "left_semi").select("fingerprint", "fixed")
    edges = parts[0]
    for part in parts[1:]:
        edges = edges.union(part)
    return edges


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint and group of near-duplicates of every document.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over fingerprints at most
    ``max_bits`` apart, the document's own included.  Null and empty texts
    have fingerprint zero and are linked like others.  Null ids never name a
    group: ``component_id`` is null only where a whole group has no id.
    """
    rows = keep(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    classes = keep(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "classes")
    groups = connected_components(links(classes, max_bits))
    named = classes.join(groups, classes.fingerprint == groups.node, "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"), "first_id")
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(first, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near-duplicates: of each group, the one with the smallest id stays.

    Columns are those of ``docs``.  Rows that repeat an id count as one
    document and share its fate; rows without an id always stay.
    """
    found = near_duplicates(docs, shingle_words, max_bits, id_col, text_col)
    copies = keep(found.groupBy(F.col(id_col).alias("copy_id")).agg(F.min("component_id").alias("first"))
                  .where(F.col("copy_id") > F.col("first")).select("copy_id"), "copies")
    return docs.join(copies, docs[id_col] == copies["copy_id"], "left_anti")
