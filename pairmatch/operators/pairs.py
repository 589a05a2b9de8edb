"""Pair-side operators: item ids, pruning, routing and the skew-safe enrichment join.

Pairs are an edge list over listings and are usually far larger than the listing tables.
One listing can sit on one side of a large share of all pairs (a generic product), so a
plain shuffle join on that id would send all its pairs to one task.  ``attach`` finds such
hot ids with one aggregate, spreads their pairs over several salt buckets and copies the
listing rows of just those ids into each bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR_KEY = ["left_id", "right_id"]
SIDES = {"left": ("left_id", "l_"), "right": ("right_id", "r_")}

# A key is hot when it holds more than one bucket of rows.  The bucket is 1/1000 of all
# rows, kept between ``MIN_BUCKET_ROWS`` (one task handles that many rows easily, and
# small inputs need no salting) and ``MAX_BUCKET_ROWS``.  So there are at most
# max(1000, rows / MAX_BUCKET_ROWS) hot keys -- a proven bound on the broadcast key
# table -- and the listing rows copied for salting number at most twice that.
HOT_SHARE_DIVISOR = 1000
MIN_BUCKET_ROWS = 10_000
MAX_BUCKET_ROWS = 2_000_000


def pair_item_ids(pairs: DataFrame) -> DataFrame:
    """Distinct listing ids named on either side of the pairs."""
    return (pairs.select(F.explode(F.array("left_id", "right_id")).alias("item_id"))
            .distinct())


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Distinct ordered ``(left_id, right_id)``; ``(a, b)`` and ``(b, a)`` both stay."""
    return pairs.select(*PAIR_KEY).distinct()


def prune_items(items: DataFrame, pairs: DataFrame) -> DataFrame:
    """Listing rows whose ``item_id`` some pair mentions; each kept row appears once."""
    return items.join(pair_item_ids(pairs), "item_id", "left_semi")


def hot_keys(df: DataFrame, key: str = None,
             share_divisor: int = HOT_SHARE_DIVISOR,
             max_bucket_rows: int = MAX_BUCKET_ROWS,
             min_bucket_rows: int = MIN_BUCKET_ROWS,
             total: int | None = None) -> DataFrame:
    """Hot ids of the pairs with their salt count: ``side, id, _salts``.

    One aggregate counts rows per (side, id) for both sides at once (partial counts are
    combined before the shuffle, so a hot id costs nothing extra here).  With ``key``
    given, only that side is returned, as ``key, _salts``.  ``total`` is the row count
    of ``df`` when the caller knows it (otherwise a subquery counts it).
    """
    if total is None:
        total = df.select(F.count(F.lit(1))).scalar()
    else:
        total = F.lit(total)
    bucket = F.greatest(F.lit(max(1, min_bucket_rows)), F.least(
        F.lit(max_bucket_rows), F.floor(total / share_divisor)))
    sides = df.select(F.explode(F.array(
        F.struct(F.lit("left").alias("side"), F.col("left_id").alias("id")),
        F.struct(F.lit("right").alias("side"), F.col("right_id").alias("id")))).alias("s"))
    counts = sides.groupBy("s.side", "s.id").agg(F.count(F.lit(1)).alias("_rows"))
    hot = (counts.where(F.col("_rows") > bucket)
           .select("side", "id", F.ceil(F.col("_rows") / bucket).cast("int").alias("_salts")))
    if key is None:
        return hot
    side = "left" if key == "left_id" else "right"
    return hot.where(F.col("side") == side).select(F.col("id").alias(key), "_salts")


def attach(pairs: DataFrame, items: DataFrame, side: str, hot: DataFrame | None = None,
           share_divisor: int = HOT_SHARE_DIVISOR,
           max_bucket_rows: int = MAX_BUCKET_ROWS,
           min_bucket_rows: int = MIN_BUCKET_ROWS) -> DataFrame:
    """Left-join listing columns to one side of every pair, prefixed ``l_`` or ``r_``.

    Pairs whose listing is unknown keep nulls; a listing with several rows multiplies the
    pair, as a plain join would.  Hot ids are salted as described in the module docstring;
    ``hot`` is the output of ``hot_key_table`` over the original pairs (computed if omitted).
    The listings are salted by id alone, so both sides read the same shuffled copy of them.
    """
    key, prefix = SIDES[side]
    other = SIDES["right" if side == "left" else "left"][0]
    if hot is None:
        hot = hot_key_table(pairs, share_divisor, max_bucket_rows, min_bucket_rows)
    hot = F.broadcast(hot.withColumnRenamed("id", key))
    salted_pairs = (pairs.join(hot, key, "left")
                    .withColumn("_salt", F.when(F.col("_salts").isNull(), F.lit(0))
                                .otherwise(F.pmod(F.xxhash64(other), F.col("_salts")).cast("int")))
                    .drop("_salts"))
    item_cols = [c for c in items.columns if c != "item_id"]
    salted_items = (items.select(F.col("item_id").alias(key),
                                 *[F.col(c).alias(prefix + c) for c in item_cols])
                    .join(hot, key, "left")
                    .withColumn("_salt", F.explode(F.sequence(
                        F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
                    .drop("_salts"))
    return salted_pairs.join(salted_items, [key, "_salt"], "left").drop("_salt")


def hot_key_table(pairs: DataFrame, share_divisor: int = HOT_SHARE_DIVISOR,
                  max_bucket_rows: int = MAX_BUCKET_ROWS,
                  min_bucket_rows: int = MIN_BUCKET_ROWS) -> DataFrame:
    """``id, _salts`` of the ids that are hot on either side, kept as a small local table.

    An id that is hot on both sides gets the larger of its two salt counts.
    Its size is bounded (see the module constants): each side has at most
    ``max(share_divisor, rows / max_bucket_rows)`` hot ids, which is checked here.
    """
    spark = pairs.sparkSession
    total = pairs.count()
    limit = 2 * max(share_divisor, -(-total // max_bucket_rows)) + 2
    rows = hot_keys(pairs, None, share_divisor, max_bucket_rows, min_bucket_rows, total) \
        .groupBy("id").agg(F.max("_salts").alias("_salts")).limit(limit + 1).collect()
    if len(rows) > limit:
        raise RuntimeError(f"more than {limit} hot ids; the bucket bound is violated")
    return spark.createDataFrame(rows, "id bigint, _salts int")


def enrich(pairs: DataFrame, items: DataFrame, **kw) -> DataFrame:
    """Attach ``items`` to both sides of every pair (``l_*`` then ``r_*`` columns).

    Hot ids of both sides are found once, on the pairs as given, and broadcast.
    """
    hot = hot_key_table(pairs, **kw)
    return attach(attach(pairs, items, "left", hot, **kw), items, "right", hot, **kw)


def join_listing_tables(*tables: DataFrame) -> DataFrame:
    """Full outer join of per-listing tables on ``item_id``.

    Every listing known to any table gets one row per combination of its rows; columns
    of a table that lacks the listing are null.
    """
    joined = tables[0]
    for t in tables[1:]:
        joined = joined.join(t, "item_id", "full_outer")
    return joined


def route_items(items: DataFrame, assigned_pairs: DataFrame,
                group_cols=("split", "batch")) -> DataFrame:
    """Copy each listing row to every group (split, batch) whose pairs mention it.

    One pass over ``items``: the routing table holds distinct (group, item_id) and is
    joined on ``item_id``.
    """
    groups = list(group_cols)
    routes = (assigned_pairs
              .select(*groups, F.explode(F.array("left_id", "right_id")).alias("item_id"))
              .distinct())
    return items.join(routes, "item_id", "inner")
