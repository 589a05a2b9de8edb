"""Reading the catalog tables with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pairmatch.sources.schemas import TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def _check(declared: T.StructType, found: T.StructType, where: str) -> None:
    stored = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{where}: missing column {field.name}")
        if stored[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{where}: column {field.name} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema.

    The stored schema comes from the Parquet footers (no data is read) and must contain
    every declared column with the declared type; otherwise ``SchemaMismatch`` is raised.
    Columns that are not declared are not read.
    """
    declared = schema or TABLES[name]
    path = os.path.join(tables_dir, f"{name}.parquet")
    _check(declared, spark.read.parquet(path).schema, path)
    return spark.read.schema(declared).parquet(path)


class Catalog:
    """The tables of one catalog folder, read lazily with their declared schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def attributes(self) -> DataFrame:
        return self.table("listing_attributes")

    @property
    def text(self) -> DataFrame:
        return self.table("listing_text")

    @property
    def images(self) -> DataFrame:
        return self.table("listing_images")

    @property
    def pairs(self) -> DataFrame:
        return self.table("listing_pairs")

    @property
    def split_pairs(self) -> DataFrame:
        return self.table("split_pairs")

    @property
    def eval_labels(self) -> DataFrame:
        return self.table("eval_labels")

    @property
    def pair_scores(self) -> DataFrame:
        return self.table("pair_scores")

    @property
    def image_dump(self) -> DataFrame:
        return self.table("image_dump")

    @property
    def tuning_trials(self) -> DataFrame:
        return self.table("tuning_trials")


class BatchCatalog:
    """One numbered batch of a stored training split, read like a catalog.

    The split layout (written by ``prepare_training_split``) holds ``pairs/`` and the
    three listing tables, each partitioned by ``split`` and ``batch``; filtering on
    ``batch`` prunes the other partitions, so only this batch's files are read.  The
    listing tables hold just the listings the batch's pairs mention.
    """

    def __init__(self, spark: SparkSession, split_dir: str, batch: int):
        self.spark = spark
        self.split_dir = split_dir.rstrip("/")
        self.batch = int(batch)

    def _part(self, name: str, columns) -> DataFrame:
        from pyspark.sql import functions as F
        schema = T.StructType([*TABLES["listing_pairs" if name == "pairs" else name].fields,
                               T.StructField("batch", T.IntegerType())])
        df = self.spark.read.schema(schema).parquet(f"{self.split_dir}/{name}")
        return df.where(F.col("batch") == self.batch).select(*columns)

    @property
    def pairs(self) -> DataFrame:
        return self._part("pairs", TABLES["listing_pairs"].fieldNames())

    @property
    def attributes(self) -> DataFrame:
        return self._part("listing_attributes", TABLES["listing_attributes"].fieldNames())

    @property
    def text(self) -> DataFrame:
        return self._part("listing_text", TABLES["listing_text"].fieldNames())

    @property
    def images(self) -> DataFrame:
        return self._part("listing_images", TABLES["listing_images"].fieldNames())
