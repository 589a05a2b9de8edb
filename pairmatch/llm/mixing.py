"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words.  Among all document rates that meet the targets,
entropy balancing takes those closest to the base rates; they have the form
``base * exp(multiplier of the source)``, up to the limit of repeats.  Newton steps find the
multipliers from sums per source and base rate, so a step reads a small table only.  The
rates are then rounded to whole copies along the documents sorted by size, which keeps each
source within half of its largest document of the target.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairmatch.llm.corpus import read, stored, word_count

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
#: A rate is rounded in steps of this fraction of a copy.
UNIT = 1 << 20
ROWS_PER_BUCKET = 1_000_000
KEY = ["unnamed", "source"]


def _source_key(source: Column) -> list[Column]:
    """Two never-null columns that tell a null source from an empty one and sort it last."""
    return [source.isNull().cast("int").alias("unnamed"), F.coalesce(source, F.lit("")).alias("source")]


def _with_weights(sources: DataFrame, weights) -> DataFrame:
    """Number the sources in code-point order and deal out ``weights`` in turn.

    Sources are range-partitioned; the row counts of the ranges give each its first number.
    """
    ranged = stored(sources.repartitionByRange(*KEY).withColumn("part", F.spark_partition_id()), "sources")
    first = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(first), F.lit(0)).alias("start"))
    number = F.col("start") + F.row_number().over(Window.partitionBy("part").orderBy(*KEY)) - 1
    cycle = F.array([F.lit(float(w)) for w in weights])
    return ranged.join(starts, "part").select(
        *KEY, "source_size", F.get(cycle, F.pmod(number, F.lit(len(weights))).cast("int")).alias("weight"))


def with_targets(sources: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target``: the total size shared by ``weight``, at most ``max_repeats`` times a
    source's own size; what that cuts off is shared again among the others."""
    limit = F.col("source_size") * F.lit(float(max_repeats))
    level, known = 0.0, -1
    while True:
        capped = F.col("weight") * F.lit(level) >= limit
        now = sources.agg(F.sum("source_size"), F.sum(F.when(capped, limit)), F.count_if(capped),
                          F.sum(F.when(~capped, F.col("weight")))).first()
        if not now[0] or not now[3] or now[2] == known:
            break
        known, level = now[2], (now[0] - (now[1] or 0.0)) / now[3]
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), limit))


def balance(groups: DataFrame, targets: DataFrame, max_repeats: float = MAX_REPEATS,
            tolerance: float = 1e-9, max_steps: int = 50) -> DataFrame:
    """Add ``multiplier`` to ``targets``, so that the rates meet each source's target.

    ``groups`` has ``size`` in words per source and ``base`` rate.  Each Newton step solves
    the dual's first-order condition on a logarithmic scale: without the limit on repeats one
    step is exact, with it the sums change as rates reach the limit.
    """
    state = stored(targets.withColumn("multiplier", F.lit(0.0)), "multipliers")
    rate = F.least(F.lit(float(max_repeats)), F.col("base") * F.exp("multiplier"))
    for _ in range(max_steps):
        sums = (groups.join(state, KEY).groupBy(*KEY)
                .agg(F.sum(F.col("size") * rate).alias("taken"),
                     F.sum(F.when(rate < max_repeats, F.col("size") * rate)).alias("slope")))
        off = F.when((F.col("taken") > 0) & (F.col("target") > 0), F.log(F.col("target") / F.col("taken")))
        step = F.when(F.col("slope") > 0, off * F.col("taken") / F.col("slope"))
        state = stored(state.drop("off").join(sums, KEY, "left").select(
            *targets.columns, (F.col("multiplier") + F.coalesce(step, F.lit(0.0))).alias("multiplier"),
            F.when(F.col("slope") > 0, F.abs(off)).alias("off")), "multipliers")
        worst = state.agg(F.max("off")).first()[0]
        if worst is None or worst < tolerance or math.isnan(worst):
            break
    return state.drop("off")


def mix_sources(docs: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS,
                base_col: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``source_size``, ``target``, ``copies``, ``taken``.

    Sources in code-point order, null last, take ``weights`` in turn and share as many words
    as the documents have.  ``copies`` says how often a document enters the mix, at most
    ``max_repeats`` times.  ``base_col`` names a positive rate that prefers some documents of
    a source to others; without it all are alike.  Null and empty texts have size 0 and add no
    words; rows that repeat an id are separate documents.  The same rows give the same mix.
    """
    base = F.coalesce(F.col(base_col).cast("double"), F.lit(1.0)) if base_col else F.lit(1.0)
    sizes = stored(docs.select(F.col(id_col).alias("doc_id"), *_source_key(F.col(source_col)),
                               word_count(F.col(text_col)).alias("size"), base.alias("base")), "sizes")
    groups = stored(sizes.groupBy(*KEY, "base").agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")), "source_sizes")
    totals = groups.groupBy(*KEY).agg(F.sum("size").alias("source_size"))
    targets = balance(groups, with_targets(_with_weights(totals, weights), max_repeats), max_repeats)
    n_docs = groups.agg(F.sum("n")).first()[0] or 0

    rate = F.when(F.col("target") > 0, F.least(
        F.lit(float(max_repeats)), F.col("base") * F.exp("multiplier"))).otherwise(0.0)
    units = F.round(rate * UNIT).cast("long")
    buckets = n_docs // ROWS_PER_BUCKET + 1
    rated = (sizes.join(targets, KEY)
             .withColumn("units", units)
             .withColumn("part", (F.col("units") % UNIT))
             .withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets))))
    # Running sums of the parts of a copy, in order of size: first over sizes, then over
    # buckets of one size, then over the documents of a bucket.
    earlier = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(
        Window.unboundedPreceding, -1)
    by_bucket = stored(rated.groupBy(*KEY, "size", "bucket").agg(F.sum("part").alias("part")), "parts")
    by_size = by_bucket.groupBy(*KEY, "size").agg(F.sum("part").alias("part")).select(
        *KEY, "size", F.coalesce(F.sum("part").over(earlier(*KEY, "size")), F.lit(0)).alias("before_size"))
    by_bucket = by_bucket.select(*KEY, "size", "bucket", F.coalesce(
        F.sum("part").over(earlier(*KEY, "size", "bucket")), F.lit(0)).alias("before_bucket"))
    within = Window.partitionBy(*KEY, "size", "bucket").orderBy("doc_id", "base").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    offsets = by_bucket.join(by_size, [*KEY, "size"])
    reached = F.col("before_size") + F.col("before_bucket") + F.sum("part").over(within) + UNIT // 2
    whole = lambda c: F.floor(c / UNIT)
    copies = F.floor(F.col("units") / UNIT) + whole(reached) - whole(reached - F.col("part"))
    return (rated.join(offsets, [*KEY, "size", "bucket"])
            .withColumn("copies", copies.cast("long"))
            .select("doc_id", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` mixed by source with weights 1, 2, 3 in turn and at most three repeats."""
    return mix_sources(read(spark, tables_dir, "documents"))
