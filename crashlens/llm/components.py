"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.tables import Scratch


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of every node to the least node among them and itself.

    The large form moves greater neighbours only, the small form the lesser
    ones and the node itself.  Minima are combined before the shuffle, so a
    node with very many links stays cheap.
    """
    if large:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        moved = moved.unionByName(least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The component of every linked node: `node`, `component` (its least node).

    `links` has columns a and b of one type; direction, repeats and loops do
    not matter.  Alternating large and small stars settles in about as many
    rounds as the logarithm of the number of nodes; each round is written to
    `scratch`.  Nodes without links are not in the result.
    """
    now = scratch.save(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links0"
    )
    turn, before = 0, None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        turn += 1
        now = scratch.save(_star(_star(now, large=True), large=False), f"links{turn}")
        scratch.drop(f"links{turn - 1}")
    roots = now.select(F.col("b").alias("node")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )
