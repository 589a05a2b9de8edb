"""Values that must come through reading and grading as they were written."""

import math

from pyspark.sql import functions as F

from pairmatch.functions import json_maps
from pairmatch.operators import metrics
from pairmatch.sources import files


def test_bare_json_numbers_keep_their_spelling(spark):
    long_text = 'x \\" 5, 6 ' * 20_000
    rows = [(r'{"a": 5.50, "b": [1e3, -0.10,"7, 8.0"], "c": 12345678901234567890.10, "1": "\"3\": 4", "d": null}',),
            ('{"t": "' + long_text + '", "n": 2.0}',), ('{"a": [true, 1', ), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "j string").select(json_maps.parse_attributes(F.col("j"))).collect()]
    assert got[0] == {"a": ["5.50"], "b": ["1e3", "-0.10", "7, 8.0"], "c": ["12345678901234567890.10"],
                      "1": ['"3": 4'], "d": []}
    assert got[1]["n"] == ["2.0"] and got[1]["t"] == [long_text.replace('\\"', '"')]
    assert got[2:] == [None, None]


def test_an_empty_category_is_missing_however_it_is_written(spark, tmp_path):
    (tmp_path / "labels.csv").write_text('left_id,right_id,target,category\n1,2,1,""\n3,4,0,\n5,6,1,"null"\n7,8,0," a ""b"" "\n')
    labels = files.read_labels_csv(spark, str(tmp_path / "labels.csv"))
    assert {r.left_id: r.category for r in labels.collect()} == {1: None, 3: None, 5: "null", 7: ' a "b" '}
    files.write_labels_csv(labels, f"{tmp_path}/again")
    again = files.read_labels_csv(spark, f"{tmp_path}/again")
    assert sorted(again.collect()) == sorted(labels.collect(), key=lambda r: r.left_id)
    assert "\x00" not in "".join(r.value for r in spark.read.text(f"{tmp_path}/again").collect())


def test_nan_scores_rank_first(spark):
    nan = float("nan")
    rows = spark.createDataFrame([(1, nan), (0, 0.9), (1, 0.8)], "target int, score double")
    points = sorted(metrics.pr_curve(rows).collect(), key=lambda r: (r.recall, -r.precision))
    assert math.isnan(points[0].threshold) and [(r.precision, r.recall) for r in points] == [(1, .5), (.5, .5), (2 / 3, 1)]
    assert metrics.pr_auc(rows.where("isnan(score)")).first()[0] == 1
    assert metrics.pr_curve(rows.limit(0)).count() == 0
