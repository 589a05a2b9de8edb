"""Parameter-search trial tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARAMS = ["depth", "iterations", "learning_rate"]


def merge_runs(*runs: DataFrame) -> DataFrame:
    """Stack runs by column name; a column one run lacks is null in its rows."""
    out = runs[0]
    for r in runs[1:]:
        out = out.unionByName(r, allowMissingColumns=True)
    return out


def best(trials: DataFrame, params=PARAMS, score: str = "mean_score") -> DataFrame:
    """The parameter set with the highest mean score over its non-failed trials.

    Ties go to the smaller parameter values, in ``params`` order.  No row when every
    trial failed.  The grouped table holds one row per parameter set, so the final
    ordering is over a small table.
    """
    grouped = (trials.where(F.col(score).isNotNull()).groupBy(*params)
               .agg(F.avg(score).alias("score"), F.count(F.lit(1)).alias("trials")))
    return grouped.orderBy(F.desc("score"), *[F.asc(p) for p in params]).limit(1)
