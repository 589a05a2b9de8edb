"""Sparse numeric attributes equal the dense vectors they stand for.  All values are made up."""

import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairmatch.operators import numeric
from pairmatch.operators.features import FeaturePipeline


def test_over_a_thousand_attributes_equal_dense_vectors(spark):
    rng = random.Random(4)
    values = {i: {f"k{rng.randrange(1200)}": rng.choice(["0", "3", "7.5", "120", "n/a"]) for _ in range(25)} for i in range(150)}
    for v in values.values():
        v["always"] = "0.1"
    attributes = spark.createDataFrame(
        [(i, "{}", json.dumps({k: [x] for k, x in v.items()})) for i, v in values.items()],
        "item_id long, categories string, attributes string")
    pairs = [(rng.randrange(150), rng.randrange(150)) for _ in range(300)]
    table = spark.createDataFrame(pairs, "left_id long, right_id long")
    pipe = FeaturePipeline(["numeric_cos", "numeric_vectors"])
    fitted = pipe.fit(table, attributes)
    got = pipe.transform(table, pipe.listing_table(fitted, attributes), fitted).collect()

    keys = fitted.numeric.column("attribute")
    number = lambda x: float(x) if x and x != "n/a" else 0.0
    dense = {i: np.array([number(v.get(k)) for k in keys]) for i, v in values.items()}
    sides = np.stack([dense[i] for pair in pairs for i in pair])
    constant = sides.min(axis=0) == sides.max(axis=0)
    assert len(keys) > 500 and constant[keys.index("always")]
    scale = np.where(constant, 1, sides.std(axis=0))
    assert fitted.numeric.column("scale") == pytest.approx(scale)
    z = {i: np.where(constant, 0, (x - sides.mean(axis=0)) / scale) for i, x in dense.items()}
    for r in got:
        a, b = z[r.left_id], z[r.right_id]
        assert r.numeric_vectors == pytest.approx(np.concatenate((a, b)), abs=1e-9)
        assert r.numeric_cos == pytest.approx(a @ b / np.linalg.norm(a) / np.linalg.norm(b), abs=1e-9)


def test_constant_attribute_has_scale_one(spark):
    attributes = spark.createDataFrame([(i, '{"a": ["0.1"], "b": ["0"]}') for i in range(3)], "item_id long, attributes string")
    pairs = spark.createDataFrame([(0, 1), (1, 2), (2, 2)], "left_id long, right_id long")
    rows = numeric.standardize(pairs, attributes, numeric.discover(attributes)).orderBy("attribute").collect()
    assert [(r.attribute, r["mean"], r["std"], r["scale"]) for r in rows] == [("a", 0.1, 0, 1), ("b", 0, 0, 1)]
    fitted = numeric.fit(pairs, attributes)
    assert fitted.square == 0 and fitted.width == 2
    unknown = F.lit(None).cast("struct<values:map<int,double>,square:double,along:double>")
    assert spark.range(1).select(numeric.cosine(unknown, unknown, fitted)).first()[0] == 0
