"""Parsing the JSON columns of ``listing_attributes`` into maps.

``from_json`` keeps every occurrence of a repeated key, in text order.  A JSON object
read by Python keeps the *first position* of a repeated key with its *last value*; the
helpers below rebuild exactly that, so map order follows the JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairmatch.functions.lambdas import let

RAW_MAP = "map<string,string>"
STRING_LIST = "array<string>"
TYPED_MAP = "map<string,variant>"
ENTRY_LIST = "array<struct<key:string,value:string>>"
TYPED_ENTRY_LIST = "array<struct<key:string,value:string,is_list:boolean>>"


#: From where the last match ended: anything but numbers, whole strings included, then a number.
#: Nothing is tried twice, so long texts take neither time nor stack.
BARE_NUMBER = r'(?s)\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
#: Texts without this hold no bare number.
MAYBE_BARE_NUMBER = r"[:,\[]\s*-?[0-9]"
#: In texts without this, a value whose text begins like a list is one: no string begins with a
#: bracket or an escape, and no object stands inside.
MAYBE_LISTLIKE_STRING = r"""["']\s*[\[\\]|[:,\[]\s*\{"""


def exact_numbers(col: Column) -> Column:
    """Put the bare numbers of a JSON text in quotes, so that they keep their spelling.

    Parsed as numbers, ``5.50`` would come back as ``5.5`` and long ones lose digits.
    """
    return F.when(col.rlike(MAYBE_BARE_NUMBER), F.regexp_replace(col, BARE_NUMBER, '$1"$2"')).otherwise(col)


def _first_position_last_value(entries: Column, entry_list: str = ENTRY_LIST) -> Column:
    """Map entries with repeated keys collapsed: first position, last value.

    Entries without a repeated key stay as they are.  Otherwise one pass over them; the lambdas
    see only the running list and the current entry, so the parsed map is not recomputed per key.
    """
    def put(acc: Column, e: Column) -> Column:
        seen = F.exists(acc, lambda x: x["key"] == e["key"])
        replaced = F.transform(acc, lambda x: F.when(x["key"] == e["key"], e).otherwise(x))
        return F.when(seen, replaced).otherwise(F.concat(acc, F.array(e)))

    return let(entries, lambda es: F.when(F.size(F.array_distinct(es["key"])) == F.size(es), es).otherwise(
        F.aggregate(es, F.array().cast(entry_list), put)))


def parse_categories(col: Column) -> Column:
    """JSON object -> ``map<string,string>`` (level -> name); null if not an object."""
    return F.map_from_entries(_first_position_last_value(F.map_entries(F.from_json(exact_numbers(col), RAW_MAP))))


def _as_list(value: Column, is_list: Column) -> Column:
    """A raw JSON value as a list of strings: a list stays a list, a scalar is wrapped."""
    return F.when(value.isNull(), F.array().cast(STRING_LIST)).otherwise(
        F.coalesce(F.when(is_list, F.from_json(value, STRING_LIST)), F.array(value)))


def _looks_like_list(value: Column) -> Column:
    return F.coalesce(F.ltrim(value).startswith("["), F.lit(False))


def _typed_entries(col: Column) -> Column:
    """Entries of a JSON object with their raw value and whether it is a list, by a second parse."""
    raw = F.from_json(col, RAW_MAP)
    is_list = F.coalesce(
        F.transform(F.map_values(F.from_json(col, TYPED_MAP)),
                    lambda v: F.coalesce(F.schema_of_variant(v).startswith("ARRAY"), F.lit(False))),
        F.transform(F.map_values(raw), _looks_like_list))
    return F.arrays_zip(F.map_keys(raw).alias("key"), F.map_values(raw).alias("value"), is_list.alias("is_list"))


def parse_attributes(col: Column) -> Column:
    """JSON object -> ``map<string,array<string>>``; null if not an object.

    A scalar becomes a one-element list, an empty list stays empty, a JSON null is an
    empty list, and JSON numbers become their text as written.  A string that looks like a list, such
    as ``"[1]"``, is a scalar: the raw texts don't tell the two apart, so where one may occur the
    types come from a second parse.  Every step is nested in the next: Spark runs expressions
    inside a lambda function anew wherever they stand.
    """
    exact = exact_numbers(col)
    plain = F.transform(F.map_entries(F.from_json(exact, RAW_MAP)), lambda e: F.struct(
        e["key"].alias("key"), e["value"].alias("value"), _looks_like_list(e["value"]).alias("is_list")))
    entries = F.when(col.rlike(MAYBE_LISTLIKE_STRING), _typed_entries(exact)).otherwise(plain)
    return F.map_from_entries(F.transform(
        _first_position_last_value(entries, TYPED_ENTRY_LIST),
        lambda e: F.struct(e["key"].alias("key"), _as_list(e["value"], e["is_list"]).alias("value"))))


def combined_text(categories: Column, attributes: Column) -> Column:
    """Category values, then attribute values, joined by single spaces; keys left out.

    ``categories``/``attributes`` are the parsed maps.  The space between the two halves
    is always present, and null maps count as empty.
    """
    cat = F.array_join(F.coalesce(F.map_values(categories), F.array().cast(STRING_LIST)), " ")
    pieces = F.transform(
        F.coalesce(F.map_values(attributes), F.array().cast("array<array<string>>")),
        lambda values: F.array_join(values, " "),
    )
    return F.concat(cat, F.lit(" "), F.array_join(pieces, " "))


def first_value(attributes: Column, key: str) -> Column:
    """First value of ``attributes[key]``; null when the key is absent or its list empty."""
    return F.try_element_at(F.try_element_at(attributes, F.lit(key)), F.lit(1))


def is_json_object(col: Column) -> Column:
    """True when ``col`` parses as a JSON object."""
    return F.from_json(col, RAW_MAP).isNotNull()
