import os

import duckdb
import pytest
from pyspark.sql import functions as F

from pairmatch.functions import json_maps
from pairmatch.operators.features import FeaturePipeline
from pairmatch.plans import feature_jobs, split_jobs
from pairmatch.sources.catalog import Catalog


def test_strings_that_look_like_lists_stay_strings(spark):
    # Made up for the test.
    text = '{"a": "[1]", "b": "[]", "c": [1, 5.5], "d": [], "e": null, "f": 5.5, "a": "[2]", "g": "x"}'
    got = spark.createDataFrame([(text,), ("[1]",), (None,)], "t string").select(
        json_maps.parse_attributes(F.col("t")).alias("m")).collect()
    assert got[0].m == {"a": ["[2]"], "b": ["[]"], "c": ["1", "5.5"], "d": [], "e": [], "f": ["5.5"], "g": ["x"]}
    assert got[1].m is None and got[2].m is None


def test_one_batch_equals_plain_joins(spark, small_catalog):
    got = split_jobs.scan_batch(spark, small_catalog)
    con = duckdb.connect()
    for name in ("split_pairs", "listing_attributes", "listing_text", "listing_images"):
        con.execute(f"CREATE VIEW {name} AS FROM '{os.path.join(small_catalog, name)}.parquet'")
    want = con.execute(split_jobs.FIRST_BATCH_SQL).fetchall()
    assert sorted(map(repr, (tuple(r) for r in got.collect()))) == sorted(map(repr, want))
    assert split_jobs.scan_batch(spark, small_catalog, batch=99).isEmpty()


def test_only_the_columns_of_the_features_are_prepared(spark, small_catalog):
    cat, pipe = Catalog(spark, small_catalog), FeaturePipeline(["category_sim"])
    table = pipe.listing_table(pipe.fit(cat.pairs, cat.attributes), cat.attributes, cat.text, cat.images)
    assert table.columns == ["item_id", "cat_map"]


def test_feature_grades(spark, small_catalog):
    got = {r.feature: r for r in feature_jobs.grade_features(spark, small_catalog).collect()}
    assert len(got) == 9
    labels = Catalog(spark, small_catalog).eval_labels
    names = {r.item_id: r.name_vec for r in Catalog(spark, small_catalog).text.collect()}

    def cosine(a, b):
        a, b = names.get(a), names.get(b)
        size = a and b and (sum(x * x for x in a) * sum(y * y for y in b)) ** 0.5
        return round(sum(x * y for x, y in zip(a, b)) / size, 6) if size else 0.0

    cases = [(cosine(r.left_id, r.right_id), r.target) for r in labels.collect()]
    # name_cos has one case per row of the left and right listing's attributes.
    often = {r.item_id: r["count"] for r in Catalog(spark, small_catalog).attributes.groupBy("item_id").count().collect()}
    weight = [often.get(r.left_id, 1) * often.get(r.right_id, 1) for r in labels.collect()]
    for target, column in ((1, "match_mean"), (0, "other_mean")):
        chosen = [(v, w) for (v, t), w in zip(cases, weight) if t == target]
        mean = sum(v * w for v, w in chosen) / sum(w for _, w in chosen)
        assert got["name_cos"][column] == pytest.approx(mean, abs=1e-5)
    assert got["name_cos"].pr_auc > sum(t for _, t in cases) / len(cases)
