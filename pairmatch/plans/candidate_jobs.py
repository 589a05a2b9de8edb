"""Jobs over the whole catalog that need no hand-made pair list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairmatch.operators.neighbours import close_pairs
from pairmatch.sources.catalog import Catalog

#: Cosine of two name vectors from which listings are worth comparing.
CLOSE_NAMES = 0.7


def propose_pairs(spark: SparkSession, tables_dir: str, threshold: float = CLOSE_NAMES) -> DataFrame:
    """Candidate pairs for matching: listings of the whole catalog with close name vectors.

    ``name_cos`` is exact; about one pair in twenty at the threshold itself may be missing.
    """
    return close_pairs(Catalog(spark, tables_dir).text, threshold).withColumnRenamed("cosine", "name_cos")
