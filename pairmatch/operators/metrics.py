"""Ranking metrics of predicted scores against labels, computed as grouped Spark jobs.

Precision-recall points come from cumulative counts over descending scores.  Rows are
first aggregated per (group, distinct score); those are cut into ``2**bits`` score
ranges at approximate quantiles of the distinct scores, one small table gives each range
its starting totals, and a window *within* each range finishes the running sums.  So no
window covers a whole group, and clustered scores still spread over all ranges.

Definitions (tied scores form one point):

* the curve starts at recall 0, precision 1; points after recall first reaches 1 are
  dropped;
* PR-AUC is the trapezoid area over the points, AP the step area ``sum(dR * P)``;
* a group without rows or without positives scores 0.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_BITS = 10
PAIR_KEY = ["left_id", "right_id"]


def align(labels: DataFrame, scores: DataFrame) -> DataFrame:
    """Inner join of labels and scores on the ordered pair; repeats multiply."""
    return (labels.join(scores, PAIR_KEY, "inner")
            .select("left_id", "right_id", "target", "category", "score"))


def curve_points(scored: DataFrame, group_cols=(), bits: int = RANGE_BITS) -> DataFrame:
    """One row per (group, distinct score) with cumulative counts down to that score.

    Columns: group columns, ``score``, ``pos``/``rows`` at that score, ``tp``/``seen``
    at or above it, and ``total_pos`` of the group.
    """
    g = list(group_cols)
    per_score = scored.groupBy(*g, "score").agg(
        F.sum(F.col("target").cast("long")).alias("pos"),
        F.count(F.lit(1)).alias("rows"))
    with_range = _with_score_range(per_score, 1 << bits)
    per_range = with_range.groupBy(*g, "_r").agg(F.sum("pos").alias("_rp"), F.sum("rows").alias("_rn"))
    higher = Window.partitionBy(*g).orderBy(F.desc("_r")).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    starts = per_range.select(
        *g, "_r",
        F.coalesce(F.sum("_rp").over(higher), F.lit(0)).alias("_tp0"),
        F.coalesce(F.sum("_rn").over(higher), F.lit(0)).alias("_seen0"),
        F.sum("_rp").over(whole).alias("total_pos"))
    running = Window.partitionBy(*g, "_r").orderBy(F.desc("score")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (with_range.join(starts, [*g, "_r"])
            .select(*g, "score", "pos", "rows", "total_pos",
                    (F.col("_tp0") + F.sum("pos").over(running)).alias("tp"),
                    (F.col("_seen0") + F.sum("rows").over(running)).alias("seen")))


def _with_score_range(per_score: DataFrame, ranges: int) -> DataFrame:
    """Add ``_r``, the score range of each distinct score, ascending with the score.

    Ranges are cut at approximate quantiles of the distinct scores, so each holds about
    the same number of them however the scores cluster; the cut list has at most
    ``ranges - 1`` values, and ``Bucketizer`` finds a score's range by binary search.  NaN
    ranks above all other scores, as Spark sorts it, and gets the range after the last.
    """
    probs = [i / ranges for i in range(1, ranges)]
    cuts = per_score.select(F.percentile_approx("score", probs, 10 * ranges)).first()[0] or []
    splits = [float("-inf"), *sorted({float(c) for c in cuts if math.isfinite(c)}), float("inf")]
    if len(splits) == 2:  # hardly any scores; Bucketizer wants two ranges
        splits.insert(1, 0.5)
    bucketed = Bucketizer(splits=splits, inputCol="score", outputCol="_rd",
                          handleInvalid="keep").transform(per_score)
    return bucketed.withColumn("_r", F.col("_rd").cast("int")).drop("_rd")


def kept_points(points: DataFrame) -> DataFrame:
    """Points up to the first that reaches recall 1, with precision and recall."""
    tp_before = F.col("tp") - F.col("pos")
    seen_before = F.col("seen") - F.col("rows")
    return (points.where((F.col("total_pos") > 0) & (tp_before < F.col("total_pos")))
            .withColumn("precision", F.col("tp") / F.col("seen"))
            .withColumn("recall", F.col("tp") / F.col("total_pos"))
            .withColumn("prev_precision", F.when(seen_before > 0, tp_before / seen_before)
                        .otherwise(F.lit(1.0)))
            .withColumn("recall_step", F.col("pos") / F.col("total_pos")))


def pr_curve(scored: DataFrame, group_cols=()) -> DataFrame:
    """``threshold, precision, recall`` for each kept distinct score."""
    pts = kept_points(curve_points(scored, group_cols))
    return pts.select(*group_cols, F.col("score").alias("threshold"), "precision", "recall")


def areas(scored: DataFrame, group_cols=()) -> DataFrame:
    """Per group: ``pr_auc`` (trapezoids) and ``average_precision`` (steps)."""
    pts = kept_points(curve_points(scored, group_cols))
    return pts.groupBy(*group_cols).agg(
        F.sum(F.col("recall_step") * (F.col("precision") + F.col("prev_precision")) / 2)
        .alias("pr_auc"),
        F.sum(F.col("recall_step") * F.col("precision")).alias("average_precision"))


def pr_auc(scored: DataFrame) -> DataFrame:
    """One row: PR-AUC over all rows; 0 with no rows or no positives."""
    a = areas(scored)
    return a.select(F.coalesce(F.sum("pr_auc"), F.lit(0.0)).alias("pr_auc"))


def average_precision(scored: DataFrame) -> DataFrame:
    a = areas(scored)
    return a.select(F.coalesce(F.sum("average_precision"), F.lit(0.0)).alias("average_precision"))


def label_categories(labels: DataFrame) -> DataFrame:
    """Distinct non-null categories with their label rows and positives."""
    return (labels.where(F.col("category").isNotNull()).groupBy("category")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(F.col("target").cast("long")).alias("positives")))


def pr_auc_by_category(labels: DataFrame, scores: DataFrame) -> DataFrame:
    """PR-AUC per labelled category (categories taken from the labels before the join)."""
    cats = labels.where(F.col("category").isNotNull()).select("category").distinct()
    per = areas(align(labels, scores).where(F.col("category").isNotNull()), ["category"])
    return (cats.join(per, "category", "left")
            .select("category", F.coalesce("pr_auc", F.lit(0.0)).alias("pr_auc")))


def macro_pr_auc(labels: DataFrame, scores: DataFrame) -> DataFrame:
    """Unweighted mean of per-category PR-AUC (0 with no categories) and their count."""
    per = pr_auc_by_category(labels, scores)
    return per.agg(F.coalesce(F.avg("pr_auc"), F.lit(0.0)).alias("macro_pr_auc"),
                   F.count(F.lit(1)).alias("n_categories"))


def f1(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Positive-class F1 of ``score > threshold``; 0 when undefined."""
    decided = F.col("score") > threshold
    positive = F.col("target") == 1
    counts = scored.agg(F.count_if(decided & positive).alias("tp"),
                        F.count_if(decided & ~positive).alias("fp"),
                        F.count_if(~decided & positive).alias("fn"))
    denom = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    return counts.select("tp", "fp", "fn", F.when(denom > 0, 2 * F.col("tp") / denom)
                         .otherwise(F.lit(0.0)).alias("f1"))


def log_loss(scored: DataFrame) -> DataFrame:
    """Mean binary cross-entropy with each log floored at -100 (ln 0 counts as -100)."""
    def floored_log(x):
        return F.greatest(F.coalesce(F.when(x > 0, F.log(x)), F.lit(-100.0)), F.lit(-100.0))
    y = F.col("target").cast("double")
    p = F.col("score")
    loss = -(y * floored_log(p) + (1 - y) * floored_log(1 - p))
    return scored.agg(F.avg(loss).alias("log_loss"), F.count(F.lit(1)).alias("rows"))


def threshold(scores: DataFrame, inclusive: bool = True, at: float = 0.5) -> DataFrame:
    """0/1 decision: ``score >= at`` when inclusive (trees), ``score > at`` otherwise."""
    decided = (F.col("score") >= at) if inclusive else (F.col("score") > at)
    return scores.select("left_id", "right_id", "score", decided.cast("int").alias("decision"))


def class_balance(train_pairs: DataFrame, eval_labels: DataFrame) -> DataFrame:
    """Row counts per (split, target): training pairs as ``train``, labels as ``test``."""
    both = (train_pairs.select(F.lit("train").alias("split"), "target")
            .unionByName(eval_labels.select(F.lit("test").alias("split"), "target")))
    return both.groupBy("split", "target").agg(F.count(F.lit(1)).alias("rows"))


def article_match_rate(matched: DataFrame) -> DataFrame:
    """Per target: pair rows and the mean article match among them."""
    return matched.groupBy("target").agg(F.count(F.lit(1)).alias("pairs"),
                                         F.avg("article_match").alias("match_rate"))
