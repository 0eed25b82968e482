"""Mixing document sources to target weights.

Each document has a fixed place on the range of a hash.  A source gives
the documents below its threshold, so raising a target only adds documents
and a rerun picks the same ones.  Thresholds come from histograms: sizes are
summed by source and hash bucket, the bucket in which the target is reached
is divided further, and no documents are ever sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripline.llm.storage import keep

WORD = r"[^\x20\x09-\x0D]+"
#: Bits of a document's place, and how many of them one histogram resolves.
PLACE_BITS, BUCKET_BITS = 48, 12


def word_count(text: Column) -> Column:
    """Words of a text, separated by ASCII white space; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    """Target of every source; ``sizes`` has one row ``(source, source_size)`` for each.

    Sources in code point order, null last, take the weights in turn.
    Together they get ``share`` times the size of the corpus, divided by
    weight.  No target exceeds ``most_repeats`` times its source's size; what
    a source can't use goes to the others, again by weight.
    """
    everything = Window.partitionBy()  # one row per source
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (sizes.withColumn("weight", cycle[turn % len(weights)])
              .withColumn("most", F.lit(float(most_repeats)) * F.col("source_size"))
              .withColumn("total", F.lit(float(share)) * F.sum("source_size").over(everything)))
    # Sources fill up in the order of most / weight.  The level is what a unit of weight gets once those before are full.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    levelled = ranked.withColumn("level", level).withColumn("filled_before", F.row_number().over(order))
    first_open = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct("filled_before", "level"))
    final = F.min(first_open).over(everything)["level"]  # null if all are full
    return levelled.select("source", "source_size",
                           F.coalesce(F.least("most", final * F.col("weight")), "most").alias("target"))


def _thresholds(places: DataFrame, targets: DataFrame) -> DataFrame:
    """How far each source is taken: ``copies`` of every document, and one more below ``edge``.

    Documents at the edge itself are taken once more if ``takes_edge``.
    """
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    found = targets.withColumn("copies", copies.cast("int")).select(
        F.col("source").alias("of"), "source_size", "target", "copies", F.lit(0).cast("long").alias("edge"),
        (F.col("target") - F.col("copies") * F.col("source_size")).alias("missing"), F.lit(0).cast("long").alias("edge_size"))
    for left in range(PLACE_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        found = keep(found, "mix-edges")
        at_edge = F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("place", left + BUCKET_BITS) == F.col("edge"))
        buckets = (places.join(found.select("of", "edge", "missing"), at_edge)
                   .groupBy("of", "missing", F.shiftright("place", left).alias("bucket")).agg(F.sum("size").alias("size")))
        upto = Window.partitionBy("of").orderBy("bucket")  # at most 2 ** BUCKET_BITS rows for each source
        reached = (buckets.withColumn("before", F.sum("size").over(upto) - F.col("size")).where("before <= missing")
                   .groupBy(F.col("of").alias("found_of")).agg(F.max(F.struct("bucket", "before", "size")).alias("last")))
        found = found.join(reached, F.col("of").eqNullSafe(F.col("found_of"))).select(
            "of", "source_size", "target", "copies", F.col("last.bucket").alias("edge"),
            (F.col("missing") - F.col("last.before")).alias("missing"), F.col("last.size").alias("edge_size"))
    # The edge goes to the side that brings the source closer to its target.
    partly = F.col("target") > F.col("copies") * F.col("source_size")
    return keep(found.withColumn("takes_edge", partly & (F.col("missing") * 2 > F.col("edge_size")))
                .withColumn("edge", F.when(partly, F.col("edge")).otherwise(0)), "mix-edges")


def _place(id_col: str, text_col: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(id_col, text_col), 64 - PLACE_BITS)


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return keep(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                            _place(id_col, text_col).alias("place")), "mix-places")


def _limits(places: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    totals = keep(places.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-sources")
    return _thresholds(places, source_targets(totals, weights, share, most_repeats))


def _with_copies(rows: DataFrame, limits: DataFrame) -> DataFrame:
    extra = (F.col("place") < F.col("edge")) | ((F.col("place") == F.col("edge")) & F.col("takes_edge"))
    return (rows.join(limits, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("copies", F.col("copies") + extra.cast("int")))


def mixture(docs: DataFrame, weights: Sequence[float], share: float = 1.5, most_repeats: float = 2.0,
            id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """What a mix takes of every document, by the rules of ``source_targets``.

    Returns one row per input row: the id, ``size`` (words), ``source_size``
    and ``target`` of its source, ``copies`` and ``taken``, the words that its
    copies add to the mix.  Each source ends within one document of its
    target.  Null texts have size zero; documents without a source form a
    source of their own; equal rows are taken equally often.
    """
    places = _sized(docs, id_col, text_col, source_col)
    taken = _with_copies(places, _limits(places, weights, share, most_repeats))
    return taken.select(F.col("id").alias(id_col), "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "copies")


def mixed(docs: DataFrame, weights: Sequence[float], share: float = 1.5, most_repeats: float = 2.0,
          id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents of the mix, with the columns of ``docs``; a document taken twice is there twice."""
    limits = _limits(_sized(docs, id_col, text_col, source_col), weights, share, most_repeats)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs[source_col].alias("source"),
                       _place(id_col, text_col).alias("place"))
    return (_with_copies(rows, limits).select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy"))
            .select("doc.*"))
