"""Numeric attributes: discovery, extraction, standardisation and the pair features.

Discovery looks at the *untrimmed* first value of every attribute key and keeps a key
when it has a numeric row and every non-numeric row precedes its first numeric row, in a
given row order.  That order-dependent rule is one aggregate per key: the latest
non-numeric row must come before the earliest numeric one.

Standardisation weighs each listing by the number of pair sides it fills (all sides of
all labelled pairs; unknown listings count as zeros) and uses the population deviation;
a constant attribute scales by 1.  Most listings have few of the numeric attributes, so only
values other than 0 are ever stored or compared.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairmatch.functions import json_maps, text, vectors
from pairmatch.functions.lambdas import let
from pairmatch.operators.items import ARTICLE_KEY
from pairmatch.session import run_dir
from pairmatch.sources import files

# Unsigned decimal: digits, optionally a dot and more digits; nothing else, no spaces.
NUMBER = r"^[0-9]+(\.[0-9]+)?\z"


def discover(attributes: DataFrame, order_col: str = "item_id",
             exclude_key: str = ARTICLE_KEY) -> DataFrame:
    """Numeric attribute keys with their numeric-row count and vector slot.

    Rows are ordered by ``order_col`` then the attributes text; the slot is the rank of a
    key's first numeric sighting (row order, then key order within the JSON object).
    """
    parsed = attributes.select(
        F.struct(F.col(order_col).alias("o"), F.col("attributes").alias("t")).alias("ord"),
        json_maps.parse_attributes(F.col("attributes")).alias("m"),
    )
    # For a plain explode Spark filters out empty maps first, and parses every row once more for that.
    # Here the condition on the key drops them.
    entries = (parsed.select("ord", F.posexplode_outer(F.map_entries("m")).alias("pos", "e"))
               .select("ord", "pos", F.col("e.key").alias("attribute"),
                       F.try_element_at(F.col("e.value"), F.lit(1)).alias("first"))
               .where((F.col("attribute") != F.lit(exclude_key)) & F.col("first").isNotNull())
               .withColumn("numeric", F.col("first").rlike(NUMBER)))
    per_key = entries.groupBy("attribute").agg(
        F.count_if("numeric").alias("cnt"),
        F.min(F.when(F.col("numeric"), F.struct("ord", "pos"))).alias("first_numeric"),
        F.max(F.when(~F.col("numeric"), F.col("ord"))).alias("last_other"),
    )
    kept = per_key.where(
        (F.col("cnt") > 0)
        & (F.col("last_other").isNull() | (F.col("last_other") < F.col("first_numeric.ord"))))
    # The key table is bounded by the number of distinct attribute keys, not by rows.
    slot = F.row_number().over(Window.orderBy("first_numeric", "attribute")) - 1
    return kept.select("attribute", F.col("cnt").cast("long"), slot.cast("int").alias("slot"))


@dataclass(frozen=True)
class NumericAttributes:
    """The numeric attributes of a catalog: ``attribute, slot, mean, scale, constant`` rows.

    They stay a table, however many there are; only their number and ``square``, the squared
    length of the standardised vector of a listing without any of them, are plain numbers.
    """
    table: DataFrame
    width: int
    square: float

    @staticmethod
    def of(table: DataFrame) -> NumericAttributes:
        width, square = table.agg(F.count(F.lit(1)), F.sum(_base() * _base())).first()
        return NumericAttributes(table, width, float(square or 0.0))

    def column(self, name: str) -> tuple:
        """One value per attribute, by slot."""
        return tuple(r[0] for r in self.table.orderBy("slot").select(name).collect())


def _base() -> Column:
    """How far a value of 0 lies below the mean; an attribute that never varied tells nothing."""
    return F.when(F.col("constant"), vectors.zero()).otherwise(F.col("mean") / F.col("scale"))


def parse_number(value: Column) -> Column:
    """Trimmed value as a double when it is an unsigned decimal, else 0."""
    v = text.strip_space(value)
    return F.when(v.rlike(NUMBER), v.try_cast("double")).otherwise(vectors.zero())


def values_vector(attr_map: Column, keys) -> Column:
    """Values of ``keys`` (slot order) from a parsed attribute map; missing as 0."""
    if not keys:
        return F.array().cast("array<double>")
    key_array = F.array(*[F.lit(k) for k in keys])
    # Spark may put the whole parse in place of ``attr_map``; ``let`` keeps it from running once per key.
    return let(attr_map, lambda m: F.transform(key_array, lambda k: F.coalesce(
        parse_number(F.try_element_at(F.try_element_at(m, k), F.lit(1))), vectors.zero())))


def attribute_list(discovered: DataFrame) -> list:
    """The discovered keys in slot order (a small table: one row per key)."""
    return [r["attribute"] for r in discovered.orderBy("slot").select("attribute").collect()]


def extract(attributes: DataFrame, keys) -> DataFrame:
    """One row per listing row and listed attribute: ``item_id, attribute, slot, value``."""
    parsed = attributes.select("item_id", json_maps.parse_attributes(F.col("attributes")).alias("m"))
    values = values_vector(F.col("m"), keys)
    key_array = F.array(*[F.lit(k) for k in keys]) if keys else F.array().cast("array<string>")
    # A plain posexplode would compute the values once more to filter out empty lists.
    return (parsed.select("item_id", F.arrays_zip(key_array.alias("attribute"),
                                                     values.alias("value")).alias("z"))
            .select("item_id", F.posexplode_outer("z").alias("slot", "kv")).where(F.col("kv").isNotNull())
            .select("item_id", F.col("kv.attribute").alias("attribute"),
                    F.col("slot").cast("int"), F.col("kv.value").alias("value")))


def side_weights(pairs: DataFrame) -> DataFrame:
    """Number of pair sides each listing fills (``item_id, sides``)."""
    return (pairs.select(F.explode(F.array("left_id", "right_id")).alias("item_id"))
            .groupBy("item_id").agg(F.count(F.lit(1)).alias("sides")))


def standardize(pairs: DataFrame, attributes: DataFrame, discovered: DataFrame) -> DataFrame:
    """Per-attribute mean, population deviation and scale over all pair sides.

    Only values other than 0 are read; all other sides count as zeros.  ``constant`` marks
    attributes with the same value on every side: their deviation is 0 and their scale 1.
    """
    sides = side_weights(pairs)
    # Every stored row of a listing counts on each of its sides.
    total = (sides.join(attributes.select("item_id"), "item_id", "left").agg(F.sum("sides")).first()[0]) or 0
    parsed = attributes.select("item_id", json_maps.parse_attributes(F.col("attributes")).alias("m"))
    used = (_entries(parsed, "item_id", "m").join(discovered.select("attribute", "slot"), "attribute")
            .join(sides, "item_id"))
    n, v = F.col("sides"), F.col("value")
    sums = used.groupBy("attribute").agg(F.sum(n).alias("n"), (F.sum(n * v) / total).alias("mean"),
                                         F.min(v).alias("least"), F.max(v).alias("most"))
    spread = used.join(sums.select("attribute", "mean"), "attribute").groupBy("attribute").agg(
        F.sum(n * (v - F.col("mean")) ** 2).alias("squares"))
    rest = F.lit(total) - F.col("n")
    constant = F.col("n").isNull() | ((rest == 0) & (F.col("least") == F.col("most")))
    std = F.when(constant, vectors.zero()).otherwise(
        F.sqrt((F.col("squares") + rest * F.col("mean") ** 2) / total))
    return (discovered.select("attribute", "slot").join(sums, "attribute", "left").join(spread, "attribute", "left")
            .select("attribute", F.col("slot").cast("int"),
                    F.when(constant & F.col("n").isNotNull(), F.col("least")).otherwise(
                        F.coalesce("mean", vectors.zero())).alias("mean"),
                    std.alias("std"), F.when(constant, F.lit(1.0)).otherwise(std).alias("scale"),
                    constant.alias("constant")))


def fit(pairs: DataFrame, attributes: DataFrame, discover_from: DataFrame | None = None,
        order_col: str = "item_id", exclude_key: str = ARTICLE_KEY) -> NumericAttributes:
    """Discover the numeric keys and fit their statistics over the pair sides."""
    spark = pairs.sparkSession
    found = files.stored(discover(attributes if discover_from is None else discover_from, order_col, exclude_key),
                         run_dir(spark, "numeric_keys"))
    stats = standardize(pairs, attributes, found).select("attribute", "slot", "mean", "scale", "constant")
    return NumericAttributes.of(files.stored(stats, run_dir(spark, "numeric_statistics")))


def _entries(rows: DataFrame, key: str, attr_map: str) -> DataFrame:
    """``key``, ``attribute``, ``value`` for all first values that are numbers other than 0."""
    # Empty maps give a value of 0 here; a plain explode would parse every row once more to find them.
    return (rows.select(key, F.explode_outer(F.map_entries(attr_map)).alias("e"))
            .select(key, F.col("e.key").alias("attribute"),
                    parse_number(F.try_element_at(F.col("e.value"), F.lit(1))).alias("value"))
            .where("value <> 0"))


def with_values(rows: DataFrame, fitted: NumericAttributes, key: str = "attr_row", attr_map: str = "attr_map",
                out: str = "num") -> DataFrame:
    """``rows`` plus ``out``, the numeric attributes that differ from 0, ready to be compared.

    ``out`` holds ``values`` (slot to value / scale) and two sums over them: ``square`` of the values
    and ``along`` of their products with the means.  Rows with equal ``key`` hold equal maps.
    """
    used = _entries(rows, key, attr_map).join(
        fitted.table.where("NOT constant").select("attribute", "slot", "scale", _base().alias("base")), "attribute")
    entry = F.struct("slot", (F.col("value") / F.col("scale")).alias("y"), "base")
    total = lambda f: F.aggregate("es", vectors.zero(), lambda acc, e: acc + f(e))
    packed = used.groupBy(key).agg(F.sort_array(F.collect_set(entry)).alias("es")).select(key, F.struct(
        F.map_from_entries(F.transform("es", lambda e: F.struct(e["slot"], e["y"]))).alias("values"),
        total(lambda e: e["y"] * e["y"]).alias("square"),
        total(lambda e: e["y"] * e["base"]).alias("along")).alias(out))
    return rows.join(packed, key, "left")


def standardized(values: Column, fitted: NumericAttributes) -> Column:
    """``(x - mean) / scale`` in every slot; a missing listing counts as all zeros."""
    base = [0.0 if c else m / s for m, s, c in zip(*map(fitted.column, ("mean", "scale", "constant")))]
    # One array literal, whatever its length.
    return F.transform(F.from_json(F.lit(json.dumps(base)), "array<double>"), lambda b, i: F.coalesce(
        F.try_element_at(values["values"], i.cast("int")), vectors.zero()) - b)


def cosine(left: Column, right: Column, fitted: NumericAttributes, tolerance: float = 1e-12) -> Column:
    """Cosine of the standardised vectors, without writing them out.

    With ``y = x / scale`` and ``b = mean / scale`` the product is
    ``sum(yl * yr) - sum(yl * b) - sum(yr * b) + sum(b * b)``, where the first three sums need only
    values other than 0 and the last is the same for all pairs.  0 when a squared length
    is within ``tolerance`` of 0, measured against the sums it comes from where they are above 1.
    """
    none = F.create_map().cast("map<int,double>")
    part = lambda side, name: F.coalesce(side[name], vectors.zero())
    common = F.map_zip_with(F.coalesce(left["values"], none), F.coalesce(right["values"], none),
                            lambda k, a, b: F.coalesce(a * b, vectors.zero()))
    dot = (F.aggregate(F.map_values(common), vectors.zero(), lambda acc, x: acc + x)
           - part(left, "along") - part(right, "along") + fitted.square)

    def length(side):
        squared = part(side, "square") - 2 * part(side, "along") + fitted.square
        enough = tolerance * F.greatest(part(side, "square") + fitted.square, F.lit(1.0))
        return F.when(squared > enough, F.sqrt(squared))

    return F.coalesce(dot / (length(left) * length(right)), vectors.zero())
