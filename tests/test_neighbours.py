"""Close pairs of vectors against all pairs.  All vectors are made up."""

import numpy as np
import pytest

from pairmatch.operators import neighbours

SCHEMA = "item_id long, name_vec array<float>, cell string, id string"


def close(spark, vectors, threshold=0.7, ids=None):
    rows = [(i, None if v is None else [float(x) for x in v], "c", "i") for i, v in zip(ids or range(len(vectors)), vectors)]
    return {(r[0], r[1]): r[2] for r in neighbours.close_pairs(spark.createDataFrame(rows, SCHEMA), threshold).collect()}


@pytest.mark.parametrize("n", [600, 6000])
def test_recall_at_the_threshold_itself(spark, n):
    """Every pair lies just above the threshold, the hardest case."""
    rng = np.random.default_rng(n)
    a = rng.standard_normal((n // 2, 48))
    b = rng.standard_normal((n // 2, 48))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.71 * a + np.sqrt(1 - 0.71**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    x = np.concatenate((a, b)).astype(np.float32).astype(float)
    got = close(spark, x)
    cosine = (x @ x.T) / np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(x, axis=1))
    want = {(int(i), int(j)) for i, j in zip(*np.where(np.triu(cosine, 1) >= 0.7))}
    assert len(want) >= n // 2 and set(got) <= want and len(got) >= 0.9 * len(want)
    assert all(v == pytest.approx(cosine[k], abs=1e-9) for k, v in got.items())


def test_vectors_of_a_large_table_go_to_few_cells():
    for n in (50_000, 500_000, 3_000_000):
        layout = neighbours.Layout.plan(n, 64, 0.7)
        assert layout.tables <= 16 and n / 128**layout.rotations <= neighbours.LARGE_CELL


def test_large_cells_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LARGE_CELL", 7)
    rng = np.random.default_rng(1)
    crowd = rng.standard_normal(16) + 0.01 * rng.standard_normal((60, 16))
    same = [crowd[0]] * 40
    assert len(close(spark, [*crowd, *same], 0.9)) == 100 * 99 // 2


def test_odd_rows(spark):
    got = close(spark, [[1, 0], [1, 0], [0, 0], None, [], [1, 0, 0], [float("nan"), 1], [2, 0], [0, 1], [1, 0], [0, 1]],
                ids=[5, 4, 1, 2, 3, 6, 7, 8, 9, 5, None])
    assert set(got) == {(4, 5), (5, 8), (4, 8)} and all(v == pytest.approx(1) for v in got.values())
    assert close(spark, []) == {} and close(spark, [[0.0, 0.0]]) == {}
