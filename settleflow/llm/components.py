"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settleflow.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b: bigint) with the smallest node it reaches.

    Returns (node, component).  Rounds alternate between linking each node's
    larger neighbours and its smaller neighbours to the smallest one, which
    needs few rounds even for long chains.  Only links are shuffled; a hub with
    many links is one pre-aggregated minimum and a join that Spark can split.
    Self-links, repeated links and an empty table are allowed; null ends are
    ignored.
    """
    edges = stored(
        links.where("a is not null and b is not null and a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "links",
    )
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _starred(both, "b > a")
        small = stored(_starred(large, "b < a"), "links")
        if small.exceptAll(edges).isEmpty() and edges.exceptAll(small).isEmpty():
            break
        edges = small
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _starred(edges: DataFrame, which: str) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` that satisfy ``which``, and ``a``, to the smallest of them all."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    moved = edges.where(which).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if which == "b < a":
        moved = moved.unionAll(least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()
