"""Text cleaning, JSON parsing and exact fuzzy matching."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pairmatch.functions import fuzzy, json_maps, text


def lcs(a, b):
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def test_clean_value(spark):
    # Made-up values, some deliberately messy (tabs, a zero-width space) for the test.
    rows = [("Тёмно-Синий",), ("1.5",), ("м²",), ("!!!",), ("  a\tb__c  ",), ("Ёлка​зелёная",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "v string")
           .select(text.clean_value(F.col("v"))).collect()]
    assert got == ["тёмно синий", "1 5", "м²", "", "a b__c", "ёлка зелёная", None]


MATCH_CASES = [
    ("color", "colour", True),
    ("abc", "abcd", True),
    ("черный", "чёрный", False),
    ("abcdefghijklmnopqrst", "abcdefghijklmnopqxyz", True),
    ("1000001", "1000002", False),
    ("1000 25", "1000 26", True),
    ("", "", True),
    ("", "a", False),
    ("12", "12", True),
]


def test_values_match_golden(spark):
    df = spark.createDataFrame([(a, b) for a, b, _ in MATCH_CASES], "a string, b string")
    got = [r[0] for r in df.select(fuzzy.values_match(F.col("a"), F.col("b"))).collect()]
    assert got == [m for _, _, m in MATCH_CASES]


def test_lcs_long_strings_against_dynamic_program(spark):
    rng = random.Random(7)
    rows = []
    for la, lb in [(61, 62), (62, 63), (63, 130), (140, 7), (200, 190), (1, 300)]:
        rows.append(("".join(rng.choice("abcё ") for _ in range(la)),
                     "".join(rng.choice("abcё ") for _ in range(lb))))
    got = spark.createDataFrame(rows, "a string, b string").select(
        "a", "b", fuzzy.lcs_length(F.col("a"), F.col("b")).alias("n")).collect()
    for r in got:
        assert r["n"] == lcs(r["a"], r["b"])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet="abx1 ё", max_size=12),
                          st.text(alphabet="abx1 ё", max_size=12)), min_size=1, max_size=20))
def test_match_rule_against_brute_force(spark, pairs):
    got = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", fuzzy.values_match(F.col("a"), F.col("b")).alias("m")).collect()
    for r in got:
        a, b = r["a"], r["b"]
        if a and b and a.isdecimal() and b.isdecimal():
            want = a == b
        else:
            want = (len(a) + len(b) == 0) or 40 * lcs(a, b) >= 17 * (len(a) + len(b))
        assert r["m"] == want, (a, b)


def test_parse_attributes_rules(spark):
    rows = [
        ('{"a": "x", "b": ["y", "z"], "c": [], "d": 5, "a": ["last"]}',),
        ('not json',),
        ('[1, 2]',),
        (None,),
        ('{}',),
    ]
    df = spark.createDataFrame(rows, "j string").select(
        json_maps.parse_attributes(F.col("j")).alias("m"))
    got = [r["m"] for r in df.collect()]
    assert got[0] == {"a": ["last"], "b": ["y", "z"], "c": [], "d": ["5"]}
    assert list(got[0].keys()) == ["a", "b", "c", "d"]
    assert got[1] is None and got[2] is None and got[3] is None
    assert got[4] == {}


def test_strings_that_look_like_lists_stay_strings(spark):
    # Made-up texts; some are deliberately odd or broken for the test.
    cases = {
        '{"a": "[1]", "b": [1]}': {"a": ["[1]"], "b": ["1"]},
        '{"a": " [1]"}': {"a": [" [1]"]},
        r'{"a": "\u005b1]", "b": ["x"]}': {"a": ["[1]"], "b": ["x"]},
        """{'a': '["x"]', 'b': ['x']}""": {"a": ['["x"]'], "b": ["x"]},
        '{"a": ["[1]", null], "a": "x", "b": {"c": [1]}}': {"a": ["x"], "b": ['{"c":["1"]}']},
        '{"a": "[x"': None,
    }
    df = spark.createDataFrame([(t,) for t in cases], "j string").select("j", json_maps.parse_attributes(F.col("j")).alias("m"))
    assert {r.j: r.m for r in df.collect()} == cases


def test_plain_texts_need_one_parse(spark):
    """Without list-like strings, the text is parsed once and each list once."""
    plan = (spark.createDataFrame([("{}",)], "j string").select(json_maps.parse_attributes(F.col("j")).alias("m"))
            ._jdf.queryExecution().analyzed().toString())
    plain = plan.partition(" ELSE transform(map_entries(")[2]
    assert plain.count("from_json(") == 2


def test_combined_text_keeps_json_order_and_spaces(spark):
    cats = '{"1":"Дом","2":"Кухня","3":"Ножи"}'
    attrs = '{"Цвет":["Тёмно-синий"],"Вес":["100"],"Артикул":["AB-1"]}'
    df = spark.createDataFrame([(cats, attrs), (None, '{"a": [], "b": "x"}')], "c string, a string")
    got = [r[0] for r in df.select(json_maps.combined_text(
        json_maps.parse_categories(F.col("c")), json_maps.parse_attributes(F.col("a")))).collect()]
    assert got == ["Дом Кухня Ножи Тёмно-синий 100 AB-1", "  x"]


@pytest.mark.parametrize("value,expected", [("12", 12.0), (" 3.5\t", 3.5), ("1,5", 0.0),
                                            ("-1", 0.0), ("1e3", 0.0), ("n/a", 0.0)])
def test_numeric_parse(spark, value, expected):
    from pairmatch.operators import numeric
    got = spark.createDataFrame([(value,)], "v string").select(
        numeric.parse_number(F.col("v"))).first()[0]
    assert got == expected
