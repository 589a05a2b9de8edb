"""Repair of image-embedding dumps written as text.

A dump cell holds a printed list of printed arrays, such as
``[array([0.1, 2., -3.e-05], dtype=float32) array([1., 0.])]``, possibly wrapped over
several lines; appended exports repeat their header row inside the data.  The repair is
a projection: header rows are dropped, each ``array([...])`` becomes one float vector,
and a cell with no array (null, empty or blank) becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARRAY_BODY = r"array\(\[([^\]]*)\]"
NUMBER_SEPARATOR = r"[\s,]+"
HEADER_ID = "item_id"


def parse_vector_list(cell: Column) -> Column:
    """``array<array<float>>`` from a printed list of arrays; null when there are none."""
    bodies = F.regexp_extract_all(F.coalesce(cell, F.lit("")), F.lit(ARRAY_BODY), 1)
    vectors = F.transform(bodies, lambda body: F.transform(
        F.filter(F.split(F.trim(body), NUMBER_SEPARATOR), lambda tok: tok != ""),
        lambda tok: tok.try_cast("float")))
    return F.when(F.size(bodies) > 0, vectors)


def repair(dump: DataFrame) -> tuple:
    """``(typed, quarantine)``: typed rows, and rows whose id is not an integer."""
    rows = dump.where(F.trim(F.col("item_id")) != F.lit(HEADER_ID))
    item_id = F.trim(F.col("item_id")).try_cast("long")
    typed = rows.where(item_id.isNotNull()).select(
        F.col("batch"), item_id.alias("item_id"),
        parse_vector_list(F.col("main_image")).alias("main_image"),
        parse_vector_list(F.col("extra_images")).alias("extra_images"))
    quarantine = rows.where(item_id.isNull())
    return typed, quarantine
