"""Ranking metrics on labels and scores built here."""

import pytest

from pairmatch.operators import metrics
from pairmatch.sources import schemas

LABELS = [(1, 1, 1, "A"), (2, 2, 0, "A"), (3, 3, 1, "A"), (4, 4, 0, "A"),
          (5, 5, 1, "B"), (6, 6, 0, "B"), (7, 7, 0, "C"), (8, 8, 1, "D"), (9, 9, 1, None)]
SCORES = [(1, 1, 0.9), (2, 2, 0.8), (3, 3, 0.7), (4, 4, 0.1), (5, 5, 0.5), (6, 6, 0.5),
          (7, 7, 0.4), (9, 9, 0.3), (3, 1, 0.99)]


@pytest.fixture(scope="module")
def frames(spark):
    return (spark.createDataFrame(LABELS, schemas.EVAL_LABELS),
            spark.createDataFrame(SCORES, schemas.PAIR_SCORES))


def test_per_category(frames):
    labels, scores = frames
    got = {r["category"]: r["pr_auc"] for r in metrics.pr_auc_by_category(labels, scores).collect()}
    assert got == pytest.approx({"A": 0.791667, "B": 0.75, "C": 0.0, "D": 0.0}, abs=1e-6)


def test_macro(frames):
    labels, scores = frames
    r = metrics.macro_pr_auc(labels, scores).first()
    assert r["macro_pr_auc"] == pytest.approx(0.385417, abs=1e-6)
    assert r["n_categories"] == 4


def test_average_precision(spark, frames):
    labels, scores = frames
    a = metrics.align(labels, scores)
    for cat, want in (("A", 0.833333), ("B", 0.5), ("C", 0.0)):
        got = metrics.average_precision(a.where(a.category == cat)).first()[0]
        assert got == pytest.approx(want, abs=1e-6)


def test_curve_drops_points_after_full_recall(frames):
    labels, scores = frames
    a = metrics.align(labels, scores)
    pts = metrics.pr_curve(a.where(a.category == "A")).orderBy("threshold").collect()
    assert [p["threshold"] for p in pts] == [0.7, 0.8, 0.9]
    assert pts[0]["recall"] == 1.0


def test_reversed_pair_does_not_align(frames):
    labels, scores = frames
    assert metrics.align(labels, scores).count() == 8


def test_f1_and_log_loss(spark):
    scored = spark.createDataFrame([(1, 1.0), (0, 0.0), (1, 0.0), (0, 0.6)], "target int, score double")
    r = metrics.f1(scored).first()
    assert (r["tp"], r["fp"], r["fn"]) == (1, 1, 1)
    assert r["f1"] == pytest.approx(0.5)
    ll = metrics.log_loss(scored).first()
    import math
    assert ll["log_loss"] == pytest.approx((0 + 0 + 100 - math.log(0.4)) / 4)
    assert ll["rows"] == 4


def test_many_tied_scores_across_ranges(spark):
    """Running totals cross score ranges correctly (brute force over 2,000 rows)."""
    import random
    rng = random.Random(3)
    rows = [(rng.randint(0, 1), round(rng.random(), 2)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "target int, score double")
    got = metrics.pr_auc(df).first()[0]
    pos = sum(t for t, _ in rows)
    area, tp, seen, prev_p = 0.0, 0, 0, 1.0
    for s in sorted({s for _, s in rows}, reverse=True):
        grp = [t for t, x in rows if x == s]
        tp_before = tp
        tp += sum(grp)
        seen += len(grp)
        if tp_before >= pos:
            break
        p = tp / seen
        area += (sum(grp) / pos) * (p + prev_p) / 2
        prev_p = p
    assert got == pytest.approx(area, abs=1e-9)


def test_clustered_scores_spread_over_ranges(spark):
    """Scores packed near 0 still fill many ranges, and the area stays exact."""
    import random
    rng = random.Random(5)
    # Made-up scores: nine in ten below 0.001, as a confident model gives.
    rows = [(t, rng.random() * 1e-3 if rng.random() < 0.9 else rng.random())
            for t in (rng.randint(0, 1) for _ in range(3000))]
    df = spark.createDataFrame(rows, "target int, score double")
    points = metrics.curve_points(df, bits=6)
    per_range = metrics._with_score_range(
        df.groupBy("score").count(), 64).groupBy("_r").count().collect()
    assert max(r["count"] for r in per_range) < 3 * 3000 / 64
    pos = sum(t for t, _ in rows)
    area, tp, seen, prev_p = 0.0, 0, 0, 1.0
    for t, s in sorted(rows, key=lambda r: -r[1]):
        tp_before = tp
        tp += t
        seen += 1
        if tp_before >= pos:
            break
        p = tp / seen
        area += (t / pos) * (p + prev_p) / 2
        prev_p = p
    got = metrics.kept_points(points).agg(
        {"recall_step": "count"}).first()[0]
    assert got > 0
    assert metrics.pr_auc(df).first()[0] == pytest.approx(area, abs=1e-9)
