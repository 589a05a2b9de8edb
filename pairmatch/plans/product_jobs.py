"""Products as connected groups of listings, from match scores or from labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairmatch.operators.components import connected
from pairmatch.sources.catalog import Catalog

PRODUCTS_SQL = """
WITH RECURSIVE links AS (
  SELECT left_id AS a, right_id AS b FROM pair_scores WHERE score >= 0.5 AND NOT isnan(score)
  UNION SELECT right_id, left_id FROM pair_scores WHERE score >= 0.5 AND NOT isnan(score)),
reach(item_id, other) AS (
  SELECT left_id, left_id FROM pair_scores UNION SELECT right_id, right_id FROM pair_scores
  UNION SELECT item_id, b FROM reach JOIN links ON other = a)
SELECT item_id, min(other) AS product_id, count(*)::BIGINT AS listings FROM reach GROUP BY item_id
"""


def _edges(pairs: DataFrame, same) -> DataFrame:
    """Links between the listings of a pair, and a self-link for every listing named."""
    a, b = F.col("left_id").alias("a"), F.col("right_id").alias("b")
    return (pairs.where(same).select(a, b)
            .union(pairs.select(a, a.alias("b"))).union(pairs.select(b.alias("a"), b)))


def group_products(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """The product of every scored listing: the smallest listing id that matches reach."""
    scores = Catalog(spark, tables_dir).pair_scores
    same = (F.col("score") >= threshold) & ~F.isnan("score")
    products = connected(_edges(scores, same))
    sizes = products.groupBy("component").agg(F.count(F.lit(1)).alias("listings"))
    return products.join(sizes, "component").select(
        F.col("node").alias("item_id"), F.col("component").alias("product_id"), "listings")


def find_contradictory_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs labelled as different products that other labels chain together as one."""
    pairs = Catalog(spark, tables_dir).pairs
    of = connected(_edges(pairs, F.col("target") == 1))
    side = lambda c: of.select(F.col("node").alias(c), F.col("component").alias(f"of_{c}"))
    low, high = F.least("left_id", "right_id").alias("low"), F.greatest("left_id", "right_id").alias("high")
    yes = pairs.where("target = 1").groupBy(low, high).agg(F.count(F.lit(1)).alias("yes_rows"))
    no = pairs.where("target = 0").groupBy("left_id", "right_id").agg(F.count(F.lit(1)).alias("no_rows"))
    return (no.join(side("left_id"), "left_id").join(side("right_id"), "right_id")
            .where("of_left_id = of_right_id").withColumns({"low": low, "high": high})
            .join(yes, ["low", "high"], "left")
            .select("left_id", "right_id", "no_rows", F.coalesce("yes_rows", F.lit(0)).alias("yes_rows")))
