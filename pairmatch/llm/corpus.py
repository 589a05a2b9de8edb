"""Shared pieces of the text operators: reading tables, storing steps, plain-ASCII rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairmatch.session import run_dir, table_path

#: Space, tab, line feed, vertical tab, form feed and carriage return, for a regex class.
SPACES = r"\x20\x09-\x0D"
#: Folders written by ``stored``, by their names, which are unique.
_made: dict[str, str] = {}
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, step: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared work folder and read it back.

    Later steps then start from files that every executor can reach, so a lost executor
    costs only its own tasks.
    """
    spark = df.sparkSession
    path = run_dir(spark, step)
    df.write.parquet(path)
    _made[path.rsplit("/", 1)[-1]] = path
    return spark.read.schema(df.schema).parquet(path)


def discard(step: DataFrame) -> None:
    """Remove what ``stored`` has written for ``step``, once all that reads it is stored too.

    Only folders that this process has made are ever removed.
    """
    for name in {file.rsplit("/", 2)[-2] for file in step.inputFiles()}:
        if name in _made:
            session = step.sparkSession
            folder = session._jvm.org.apache.hadoop.fs.Path(_made.pop(name))
            folder.getFileSystem(session._jsc.hadoopConfiguration()).delete(folder, True)


def lower_ascii(text: Column) -> Column:
    """A-Z to a-z; every other letter keeps its case."""
    return F.translate(text, UPPER, UPPER.lower())


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACES}]+")), F.lit(0)).cast("long")
