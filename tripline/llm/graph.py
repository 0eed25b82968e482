"""Connected components of an edge table, on Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.storage import keep


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node of each node's component: rows ``(node, component)``.

    ``edges`` has two orderable columns ``a`` and ``b``; direction, repeated
    edges and loops don't matter, and edges with a null end are ignored.
    Only nodes with an edge to another node are returned.

    Alternates two steps that keep components intact: every node links its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    The number of edges never grows, and the rounds grow with the logarithm
    of the component size.  Each round is written to shared storage.
    """
    edges = _tidy(edges)
    edges, state = _settle(edges)
    while True:
        edges, new_state = _settle(_tidy(_link_smaller(_tidy(_link_larger(edges)))))
        if new_state == state:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(edges.select("b", "b").distinct()))
        state = new_state


def _tidy(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger end ``a`` to its smaller end ``b``."""
    return (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"),
                         (F.col("a") != F.col("b")).alias("proper"))
            .where("proper").select("a", "b").distinct())


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _link_smaller(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    linked = edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return linked.union(low)


def _settle(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges on shared storage, and a summary that changes when they do."""
    kept = keep(edges, "components")
    state = kept.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return kept, tuple(state)
