"""Pair features on a three-listing catalog built here (values worked out by hand)."""

import pytest
from pyspark.sql import functions as F

from pairmatch.operators import pairs
from pairmatch.operators.features import FeaturePipeline
from pairmatch.sources import schemas

# Three made-up listings and their pairs, invented for the test.
ATTRS = [
    (1, '{"1":"Дом","2":"Кухня","3":"Ножи"}',
     '{"Цвет":["Тёмно-синий"],"Вес":["100"],"Артикул":["AB-1"]}'),
    (2, '{"1":"Дом","2":"Кухня"}',
     '{"Цвет":["тёмно синий","red"],"Вес":["100"],"Артикул":["ab-1"],"Длина":["2.5"]}'),
    (3, '{"1":"Дом","2":"Сад","3":"Ножи"}', '{"Вес":["300"],"Бренд":["acme"]}'),
]
TEXT = [(1, "a", None, [1.0, 0.0]), (2, "b", "d", [4.0, 3.0]), (3, "c", "", [0.0, 0.0])]
IMAGES = [(1, [[1.0, 0.0]], [[1.0, 0.0], [0.0, 1.0]]), (2, [[3.0, 4.0]], [[0.0, 2.0]]),
          (3, [[-1.0, 0.0]], None)]
PAIRS = [(1, 2, 1), (2, 1, 1), (1, 3, 0)]

EXPECTED = {
    "category_sim": {(1, 2): 2 / 3, (2, 1): 1.0, (1, 3): 2 / 3},
    "key_overlap": {(1, 2): 0.75, (2, 1): 0.75, (1, 3): 0.25},
    "value_agreement": {(1, 2): 1.0, (2, 1): 1.0, (1, 3): 0.0},
    "article_match": {(1, 2): 1, (2, 1): 1, (1, 3): 0},
    "numeric_cos": {(1, 2): -0.644658, (2, 1): -0.644658, (1, 3): -0.254824},
    "tfidf_cos": {(1, 2): 0.805272, (2, 1): 0.805272, (1, 3): 0.239417},
    "name_cos": {(1, 2): 0.8, (2, 1): 0.8, (1, 3): 0.0},
    "main_image_cos": {(1, 2): 0.6, (2, 1): 0.6, (1, 3): -1.0},
    "extra_image_cos": {(1, 2): 1.0, (2, 1): 1.0, (1, 3): -1.0},
}


@pytest.fixture(scope="module")
def catalog(spark):
    return dict(
        attributes=spark.createDataFrame(ATTRS, schemas.LISTING_ATTRIBUTES),
        text=spark.createDataFrame(TEXT, schemas.LISTING_TEXT),
        images=spark.createDataFrame(IMAGES, schemas.LISTING_IMAGES),
        pairs=spark.createDataFrame(PAIRS, schemas.LISTING_PAIRS),
    )


@pytest.fixture(scope="module")
def features(catalog):
    pipe = FeaturePipeline(list(EXPECTED))
    fitted = pipe.fit(catalog["pairs"], catalog["attributes"])
    listings = pipe.listing_table(fitted, catalog["attributes"], catalog["text"], catalog["images"])
    rows = pipe.transform(catalog["pairs"], listings, fitted).collect()
    return {(r["left_id"], r["right_id"]): r for r in rows}, fitted


@pytest.mark.parametrize("name", list(EXPECTED))
def test_golden_values(features, name):
    rows, _ = features
    for key, want in EXPECTED[name].items():
        assert rows[key][name] == pytest.approx(want, abs=1e-6), (name, key)


def test_numeric_statistics(features):
    _, fitted = features
    assert fitted.numeric.column("attribute") == ("Вес", "Длина")
    assert fitted.numeric.column("mean") == pytest.approx((133.333333, 0.833333), abs=1e-6)
    assert fitted.numeric.column("scale") == pytest.approx((74.535599, 1.178511), abs=1e-6)


def test_tfidf_vocabulary_has_eleven_terms(features):
    _, fitted = features
    assert fitted.vocabulary.count() == 11


def test_unknown_listing_keeps_pair_with_zero_features(spark, catalog):
    pipe = FeaturePipeline(["category_sim", "key_overlap", "value_agreement", "name_cos",
                            "main_image_cos", "extra_image_cos", "tfidf_cos"])
    fitted = pipe.fit(catalog["pairs"], catalog["attributes"])
    listings = pipe.listing_table(fitted, catalog["attributes"], catalog["text"], catalog["images"])
    odd = spark.createDataFrame([(1, 99, 0), (98, 99, 1)], schemas.LISTING_PAIRS)
    rows = pipe.transform(odd, listings, fitted).collect()
    assert len(rows) == 2
    for r in rows:
        for n in pipe.names:
            assert r[n] == 0.0


def test_key_overlap_is_asymmetric_for_empty_lists(spark):
    attrs = spark.createDataFrame([(1, "{}", '{"a":[]}'), (2, "{}", '{"a":["x"]}')],
                                  schemas.LISTING_ATTRIBUTES)
    p = spark.createDataFrame([(1, 2, 1), (2, 1, 1)], schemas.LISTING_PAIRS)
    pipe = FeaturePipeline(["key_overlap", "category_sim"])
    fitted = pipe.fit(p, attrs)
    rows = {(r["left_id"], r["right_id"]): r for r in
            pipe.transform(p, pipe.listing_table(fitted, attrs), fitted).collect()}
    assert rows[(1, 2)]["key_overlap"] == 1.0
    assert rows[(2, 1)]["key_overlap"] == 0.0
    assert rows[(1, 2)]["category_sim"] == 0.0


def test_article_edge_cases(spark):
    attrs = spark.createDataFrame(
        [(1, "{}", '{"Артикул":["UNDEF"]}'), (2, "{}", '{"Артикул":["undef"]}'),
         (3, "{}", '{"Артикул":[""]}'), (4, "{}", '{"Артикул":[""]}'),
         (5, "{}", '{"Артикул":["ab "]}'), (6, "{}", '{"Артикул":["AB"]}')],
        schemas.LISTING_ATTRIBUTES)
    p = spark.createDataFrame([(1, 2, 0), (3, 4, 0), (5, 6, 0)], schemas.LISTING_PAIRS)
    pipe = FeaturePipeline(["article_match"])
    fitted = pipe.fit(p, attrs)
    rows = {(r["left_id"], r["right_id"]): r["article_match"] for r in
            pipe.transform(p, pipe.listing_table(fitted, attrs), fitted).collect()}
    assert rows == {(1, 2): 0, (3, 4): 1, (5, 6): 0}


def test_salted_join_equals_plain_join(spark):
    """A hot left id (most pairs) goes through the salted path; rows must not change."""
    hot = [(7, i, i % 2) for i in range(200)] + [(i, 7, 0) for i in range(1, 20)] + [(7, 5, 1)] * 3
    p = spark.createDataFrame(hot, schemas.LISTING_PAIRS)
    items = spark.createDataFrame([(i, f"n{i}") for i in range(0, 150)] + [(7, "dup")],
                                  "item_id bigint, name string")
    got = pairs.enrich(p, items, share_divisor=50, min_bucket_rows=1).select(
        "left_id", "right_id", "target", "l_name", "r_name").collect()
    plain = (p.join(items.withColumnRenamed("item_id", "left_id").withColumnRenamed("name", "l_name"),
                    "left_id", "left")
             .join(items.withColumnRenamed("item_id", "right_id").withColumnRenamed("name", "r_name"),
                   "right_id", "left")
             .select("left_id", "right_id", "target", "l_name", "r_name").collect())
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, plain), key=str)
    assert pairs.hot_keys(p, "left_id", share_divisor=50, min_bucket_rows=1).where(F.col("left_id") == 7).count() == 1


def test_both_sides_read_one_shuffled_copy_of_the_listings(spark, tmp_path):
    """Also with hot ids, unknown and null ids, and listings that have several rows."""
    rows = [(7, i) for i in range(200)] + [(i, 3) for i in range(50)] + [(None, 3), (7, None), (7, 5), (900, 901)]
    p = spark.createDataFrame(rows, "left_id bigint, right_id bigint")
    spark.createDataFrame([(i, f"n{i}") for i in range(150)] + [(7, "dup"), (3, "dup"), (None, "no id")],
                          "item_id bigint, name string").write.parquet(f"{tmp_path}/items")
    items = spark.read.parquet(f"{tmp_path}/items")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = pairs.enrich(p, items, share_divisor=50, min_bucket_rows=1).select(
            "left_id", "right_id", "l_name", "r_name")
        got = joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert any("ReusedExchange" in line and "hashpartitioning" in line for line in plan.splitlines())
    names = {}
    for r in items.where("item_id IS NOT NULL").collect():
        names.setdefault(r.item_id, []).append(r.name)
    want = [(a, b, x, y) for a, b in rows for x in names.get(a, [None]) for y in names.get(b, [None])]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_user_feature_through_the_pipeline(spark, small_catalog):
    from pairmatch.operators import pairs
    from pairmatch.operators.features import FeaturePipeline, PairFeature, with_custom
    from pairmatch.plans import feature_jobs
    from pairmatch.sources.catalog import Catalog
    cat = Catalog(spark, small_catalog)
    same_top = PairFeature(
        "same_top_category", frozenset({"attributes"}),
        lambda fitted: F.coalesce((F.col("l_cat_map")["1"] == F.col("r_cat_map")["1"])
                                  .cast("int"), F.lit(0)))
    pipe = with_custom(FeaturePipeline(["category_sim"]), same_top)
    fitted = pipe.fit(cat.pairs, cat.attributes)
    listings = pipe.listing_table(fitted, cat.attributes, cat.text, cat.images)
    got = pipe.transform(pairs.distinct_pairs(cat.pairs), listings, fitted)
    assert got.columns == ["left_id", "right_id", "category_sim", "same_top_category"]
    base = feature_jobs.category_similarity(spark, small_catalog)
    assert got.select("left_id", "right_id", "category_sim").exceptAll(base).count() == 0
    # A listing whose top category matches gets at least that level's share.
    assert got.where((F.col("same_top_category") == 1) & (F.col("category_sim") == 0)).count() == 0
