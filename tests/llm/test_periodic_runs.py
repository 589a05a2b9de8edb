"""Runs of repeated words against a brute-force search.  All texts are made up."""

import hashlib
import random

import numpy as np

from pairmatch.llm.periodic_runs import CommonExtension, find_runs, periodic_runs


def brute_force(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def looped(rng):
    n, kinds = rng.choice([0, 1, 5, 6, 7, 40, 300]), rng.choice([1, 2, 3, 60])
    words = [rng.randrange(kinds) for _ in range(n)]
    for _ in range(rng.randrange(3) if n > 10 else 0):
        at = rng.randrange(n)
        period, end = rng.randint(1, max((n - at) // 4, 1)), rng.randint(at, n)
        words[at:end] = [words[at + i % period] for i in range(end - at)]
    return words


def test_equal_to_brute_force():
    rng = random.Random(1)
    for _ in range(150):
        texts = [looped(rng) for _ in range(rng.randint(1, 6))]
        lengths = np.array([len(t) for t in texts])
        words = np.array([w for i, t in enumerate(texts) for w in t + [1000 + i]])
        starts = np.cumsum(lengths + 1) - (lengths + 1)
        want = [(s + int(at), n, p) for at, t in zip(starts, texts) for s, n, p in brute_force(t)]
        assert list(zip(*(x.tolist() for x in find_runs(words, lengths)))) == want


def test_common_extension_of_all_places():
    rng = random.Random(2)
    words = np.array((looped(rng) + [7] * 130 + looped(rng) + [1, 2] * 90 + [5])[:500])
    a, b = (x.ravel() for x in np.meshgrid(np.arange(len(words)), np.arange(len(words))))
    a, b = a[a != b], b[a != b]
    got = CommonExtension(words)(a, b)
    for x, y, n in zip(a[::17].tolist(), b[::17].tolist(), got[::17].tolist()):
        want = 0
        while max(x, y) + want < len(words) and words[x + want] == words[y + want]:
            want += 1
        assert n == want


def test_worked_out_rows_and_odd_input(spark):
    docs = spark.createDataFrame(
        [(1, "x a b a b a b a b y", "k"), (2, None, "k"), (3, "", "k"), (None, "no  no\tno no\nno no No", "k"), (3, "é é", "k"),
         (2**60 + 1, "ha " * 200_000, "k")], "doc_id long, text string, period string")
    got = {(r.doc_id, r.collapsed_text): tuple(r)[1:6] for r in periodic_runs(docs).collect()}
    none = (0, None, None, None, None)
    assert got == {(1, "x a b y"): (1, 1, 8, 2, 4000), (2, ""): none, (3, ""): none, (3, "é é"): none,
                   (None, "no No"): (1, 0, 6, 1, 6000), (2**60 + 1, "ha"): (1, 0, 200_000, 1, 200_000_000)}
    row = periodic_runs(docs.where("doc_id = 1"), keep_text=False).first()
    assert row.runs_sha256 == hashlib.sha256(b"1,8,2\n").hexdigest() and row.collapsed_text is None
    assert row.collapsed_sha256 == hashlib.sha256(b"x a b y").hexdigest()
    assert periodic_runs(docs.limit(0)).count() == 0
