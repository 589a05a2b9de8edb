"""File sinks and sources: Parquet tables, CSV predictions and attribute lists.

Writes go through Spark's commit protocol, so a failed job leaves no partial output in
the target folder; overwrite-mode reruns replace output instead of duplicating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREDICTIONS = T.StructType([
    T.StructField("left_id", T.LongType()),
    T.StructField("right_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
])

ATTRIBUTE_LIST = T.StructType([
    T.StructField("attribute", T.StringType()),
    T.StructField("cnt", T.LongType()),
])


def _vector_paths(dtype: T.DataType, path: str, inside: bool = False):
    """Parquet paths of the fractional numbers that stand in arrays."""
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            yield from _vector_paths(f.dataType, f"{path}.{f.name}" if path else f.name, inside)
    elif isinstance(dtype, T.ArrayType):
        yield from _vector_paths(dtype.elementType, f"{path}.list.element", True)
    elif inside and isinstance(dtype, T.FractionalType) and not isinstance(dtype, T.DecimalType):
        yield path


def plain_vectors(df: DataFrame) -> dict:
    """Write options that store vectors as they are.

    A dictionary of vector elements is of little use, and building it took most of the time of
    large writes: its hash table clusters on fractional numbers.
    """
    return {f"parquet.enable.dictionary#{path}": "false" for path in _vector_paths(df.schema, "")}


def write_parquet(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite") -> None:
    w = df.write.mode(mode).options(**plain_vectors(df))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Used for intermediate tables that a plan reads more than once (such as the prepared
    listings, joined to both sides of the pairs): they are computed once, and later
    stages restart from the stored files instead of recomputing their lineage.
    """
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


#: CSV options under which text keeps outer spaces, quotes, backslashes and line breaks.
#: Nulls are written as a mark of their own, so that the texts "" and "null" stay texts.
EXACT_TEXT = {"header": True, "escape": '"', "nullValue": "\x00", "emptyValue": "",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

EMPTY_IS_MISSING = EXACT_TEXT | {"nullValue": ""}


def write_partitions(df: DataFrame, path: str, partition_by, **options) -> None:
    """Overwrite only the partitions present in ``df``; other partitions stay."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**plain_vectors(df), **options)
     .partitionBy(*partition_by).parquet(path))


def append_parquet(df: DataFrame, path: str) -> None:
    """Create the table on the first call, append afterwards (columns matched by name).

    Each call commits atomically: a failed call adds no rows and keeps earlier ones.
    """
    write_parquet(df, path, mode="append")


def write_predictions(df: DataFrame, path: str) -> None:
    """Pair keys and probabilities as CSV with header ``left_id,right_id,score``.

    Doubles are written with full precision (shortest round-trip text).
    """
    (df.select("left_id", "right_id", "score").write.mode("overwrite")
     .option("header", True).csv(path))


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PREDICTIONS).option("header", True).csv(path)


def read_labels_csv(spark: SparkSession, path: str) -> DataFrame:
    """Labels from CSV with header; an empty category, quoted or not, is a missing one."""
    from pairmatch.sources.schemas import EVAL_LABELS
    rows = spark.read.schema(EVAL_LABELS).options(**EMPTY_IS_MISSING, multiLine=True).csv(path)
    return rows.withColumn("category", F.nullif("category", F.lit("")))


def write_labels_csv(df: DataFrame, path: str) -> None:
    """Labels with header; category text comes back as it was, a missing one is an empty field."""
    (df.select("left_id", "right_id", "target", "category")
     .write.mode("overwrite").options(**EMPTY_IS_MISSING).csv(path))


def write_attribute_list(discovered: DataFrame, path: str) -> None:
    """The numeric-attribute list as one ``;``-separated file with header, in slot order.

    The list has one row per attribute key, so a single output file is cheap.
    """
    (discovered.orderBy("slot").select("attribute", "cnt").coalesce(1)
     .write.mode("overwrite").options(**EXACT_TEXT, sep=";", quoteAll=True).csv(path))


def read_attribute_list(spark: SparkSession, path: str) -> DataFrame:
    """The list back with ``slot`` = line order (the list is small and in one file)."""
    from pyspark.sql import Window
    df = spark.read.schema(ATTRIBUTE_LIST).options(**EXACT_TEXT, sep=";", multiLine=True).csv(path)
    line = F.row_number().over(Window.orderBy(F.monotonically_increasing_id())) - 1
    return df.withColumn("slot", line.cast("int"))
