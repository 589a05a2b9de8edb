"""Order-dependent discovery of numeric attributes."""

from pairmatch.operators import numeric
from pairmatch.sources import schemas


def discover(spark, values_in_order, key="k"):
    rows = [(i, "{}", '{"%s": ["%s"]}' % (key, v)) for i, v in enumerate(values_in_order)]
    df = spark.createDataFrame(rows, schemas.LISTING_ATTRIBUTES)
    return {r["attribute"]: (r["cnt"], r["slot"]) for r in numeric.discover(df).collect()}


def test_rules(spark):
    assert discover(spark, ["1", "2", "3.5"]) == {"k": (3, 0)}
    assert discover(spark, ["n/a", "1", "2"]) == {"k": (2, 0)}
    assert discover(spark, ["1", "n/a", "2"]) == {}
    assert discover(spark, ["1", "2", "n/a"]) == {}
    assert discover(spark, ["-1", "1,5", "1e3", ".5"]) == {}
    assert discover(spark, ["1", "2"], key="Артикул") == {}
    assert discover(spark, [" 1", "2"]) == {"k": (1, 0)}
    assert discover(spark, ["2", " 1"]) == {}


def test_slots_follow_first_sighting(spark):
    rows = [(1, "{}", '{"b": ["x"], "c": ["5"]}'), (2, "{}", '{"a": ["1"], "b": ["2"]}')]
    df = spark.createDataFrame(rows, schemas.LISTING_ATTRIBUTES)
    got = {r["attribute"]: r["slot"] for r in numeric.discover(df).collect()}
    assert got == {"c": 0, "a": 1, "b": 2}


def test_each_row_is_parsed_once(spark):
    """No filter repeats the parse, and rows without attributes still get their zeros."""
    texts = ['{"a": ["1"], "b": [" 2.5 "]}', '{"a": "7", "b": "3"}', "{}", None, "not json", '{"a": [], "b": null}']
    df = spark.createDataFrame([(i, "{}", t) for i, t in enumerate(texts)], "item_id long, categories string, attributes string")
    found, values = numeric.discover(df), numeric.extract(df, ["b", "a"])
    assert {r.attribute: (r.cnt, r.slot) for r in found.collect()} == {"a": (2, 0), "b": (1, 1)}
    numbers = {(0, "b"): 2.5, (0, "a"): 1.0, (1, "b"): 3.0, (1, "a"): 7.0}
    assert sorted(map(tuple, values.collect())) == sorted(
        (i, k, slot, numbers.get((i, k), 0.0)) for i in range(len(texts)) for slot, k in enumerate("ba"))
    assert numeric.extract(df, []).collect() == []
    for result in (found, values):
        plan = result._jdf.queryExecution().optimizedPlan().toString()
        assert not any("Filter" in line and "from_json" in line for line in plan.splitlines())
