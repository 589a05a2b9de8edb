"""Grading jobs over evaluation labels and predicted scores, and tuning-trial tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairmatch.operators import metrics, trials
from pairmatch.session import run_dir
from pairmatch.sources import files
from pairmatch.sources.catalog import Catalog


def _aligned(spark, tables_dir):
    cat = Catalog(spark, tables_dir)
    return metrics.align(cat.eval_labels, cat.pair_scores)


def align_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _aligned(spark, tables_dir)


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.pr_curve(_aligned(spark, tables_dir))


def pr_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.pr_auc(_aligned(spark, tables_dir))


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.average_precision(_aligned(spark, tables_dir))


def pr_auc_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = Catalog(spark, tables_dir)
    return metrics.pr_auc_by_category(cat.eval_labels, cat.pair_scores)


def grade_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Macro PR-AUC over the labelled categories, and how many there are."""
    cat = Catalog(spark, tables_dir)
    return metrics.macro_pr_auc(cat.eval_labels, cat.pair_scores)


def grade_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write labels and scores as CSV files, then grade the files as a submission is graded."""
    cat, out = Catalog(spark, tables_dir), run_dir(spark, "submission")
    files.write_labels_csv(cat.eval_labels, f"{out}/labels")
    files.write_predictions(cat.pair_scores, f"{out}/predictions")
    return metrics.macro_pr_auc(files.read_labels_csv(spark, f"{out}/labels"),
                                files.read_predictions(spark, f"{out}/predictions"))


def f1_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.f1(_aligned(spark, tables_dir))


def log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.log_loss(_aligned(spark, tables_dir))


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = Catalog(spark, tables_dir)
    return metrics.class_balance(cat.pairs, cat.eval_labels)


def label_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.label_categories(Catalog(spark, tables_dir).eval_labels)


def threshold_predictions(spark: SparkSession, tables_dir: str, inclusive: bool = True) -> DataFrame:
    return metrics.threshold(Catalog(spark, tables_dir).pair_scores, inclusive)


def best_trial(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trials.best(Catalog(spark, tables_dir).tuning_trials)


def merge_tuning_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both stored runs stacked by column name, all values as they are."""
    t = Catalog(spark, tables_dir).tuning_trials
    older = t.where(F.col("run") == "search_a")
    newer = t.where(F.col("run") == "search_b")
    return trials.merge_runs(older, newer).select(
        "run", "depth", "iterations", "learning_rate", "mean_score", "mean_fit_time")


# Reference SQL (DuckDB, tables as views under their names) for the grading jobs.

LABELS_WITH_SCORES_SQL = """
SELECT l.left_id, l.right_id, l.target, l.category, s.score
FROM eval_labels l JOIN pair_scores s ON l.left_id = s.left_id AND l.right_id = s.right_id
"""

_CURVE_SQL = """
WITH a AS ({aligned}),
g AS (SELECT {group} score, sum(target)::DOUBLE AS pos, count(*)::DOUBLE AS n
      FROM a {where} GROUP BY {group} score),
c AS (SELECT *, sum(pos) OVER (PARTITION BY {group} 1 ORDER BY score DESC) AS tp,
             sum(n) OVER (PARTITION BY {group} 1 ORDER BY score DESC) AS seen,
             sum(pos) OVER (PARTITION BY {group} 1) AS total
      FROM g),
k AS (SELECT *, tp / seen AS precision, tp / total AS recall,
             CASE WHEN seen - n > 0 THEN (tp - pos) / (seen - n) ELSE 1.0 END AS prev_precision
      FROM c WHERE total > 0 AND tp - pos < total)
"""

PRECISION_RECALL_CURVE_SQL = _CURVE_SQL.format(
    aligned=LABELS_WITH_SCORES_SQL, group="", where="") + """
SELECT score AS threshold, precision, recall FROM k
"""

TRAPEZOID_PR_AUC_SQL = _CURVE_SQL.format(aligned=LABELS_WITH_SCORES_SQL, group="", where="") + """
SELECT coalesce(sum(pos / total * (precision + prev_precision) / 2), 0.0) AS pr_auc FROM k
"""

STEP_AVERAGE_PRECISION_SQL = _CURVE_SQL.format(
    aligned=LABELS_WITH_SCORES_SQL, group="", where="") + """
SELECT coalesce(sum(pos / total * precision), 0.0) AS average_precision FROM k
"""

PR_AUC_PER_CATEGORY_SQL = _CURVE_SQL.format(
    aligned=LABELS_WITH_SCORES_SQL, group="category,", where="WHERE category IS NOT NULL") + """
, per AS (SELECT category, sum(pos / total * (precision + prev_precision) / 2) AS pr_auc
          FROM k GROUP BY category)
SELECT c.category, coalesce(per.pr_auc, 0.0) AS pr_auc
FROM (SELECT DISTINCT category FROM eval_labels WHERE category IS NOT NULL) c
LEFT JOIN per ON c.category = per.category
"""

MACRO_PR_AUC_SQL = """
WITH per AS (""" + PR_AUC_PER_CATEGORY_SQL + """)
SELECT coalesce(avg(pr_auc), 0.0) AS macro_pr_auc, count(*)::BIGINT AS n_categories FROM per
"""

F1_AT_HALF_SQL = """
WITH a AS (""" + LABELS_WITH_SCORES_SQL + """),
c AS (SELECT count(*) FILTER (WHERE score > 0.5 AND target = 1) AS tp,
             count(*) FILTER (WHERE score > 0.5 AND target <> 1) AS fp,
             count(*) FILTER (WHERE NOT score > 0.5 AND target = 1) AS fn FROM a)
SELECT tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM c
"""

FLOORED_LOG_LOSS_SQL = """
WITH a AS (""" + LABELS_WITH_SCORES_SQL + """)
SELECT avg(-(target * greatest(CASE WHEN score > 0 THEN ln(score) ELSE -100.0 END, -100.0)
             + (1 - target) * greatest(CASE WHEN score < 1 THEN ln(1 - score) ELSE -100.0 END, -100.0)))
         AS log_loss,
       count(*)::BIGINT AS rows
FROM a
"""

LABEL_COUNTS_BY_SPLIT_SQL = """
SELECT split, target, count(*)::BIGINT AS rows
FROM (SELECT 'train' AS split, target FROM listing_pairs
      UNION ALL SELECT 'test' AS split, target FROM eval_labels)
GROUP BY split, target
"""

CATEGORY_COUNTS_SQL = """
SELECT category, count(*)::BIGINT AS rows, sum(target)::BIGINT AS positives
FROM eval_labels WHERE category IS NOT NULL GROUP BY category
"""

INCLUSIVE_DECISIONS_SQL = """
SELECT left_id, right_id, score, CASE WHEN score >= 0.5 THEN 1 ELSE 0 END::INTEGER AS decision
FROM pair_scores
"""

BEST_MEAN_TRIAL_SQL = """
SELECT depth, iterations, learning_rate, avg(mean_score) AS score, count(*)::BIGINT AS trials
FROM tuning_trials WHERE mean_score IS NOT NULL
GROUP BY depth, iterations, learning_rate
ORDER BY score DESC, depth, iterations, learning_rate
LIMIT 1
"""

STACKED_RUNS_SQL = """
SELECT run, depth, iterations, learning_rate, mean_score, mean_fit_time
FROM tuning_trials WHERE run IN ('search_a', 'search_b')
"""
