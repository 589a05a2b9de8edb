"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairmatch.session import run_dir
from pairmatch.sources import files


def stored(df: DataFrame, step: str) -> DataFrame:
    return files.stored(df, run_dir(df.sparkSession, step))


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``edges``.

    ``edges`` has ``a`` and ``b``.  Large-star and small-star steps alternate: each hangs
    neighbours on the smallest one, until only stars remain.  No step gathers the neighbours
    of a node, so a node may have any number of them.  Self-loops name a node without edges.
    """
    edges = edges.select("a", "b")
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    stars = stored(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(large.where("a <> b").distinct(), "edges")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = stored(small.union(least).distinct(), "edges")
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return nodes.join(stars.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
