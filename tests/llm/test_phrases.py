"""Fingerprints of locally consistent phrases.  All texts are made up."""

import random

import numpy as np
import pandas as pd

from pairmatch.llm import phrases


def prose(rng, n):
    return "".join(rng.choices("abcdefghijklmnop      ", k=n))


def names_of(text):
    return {int(x) for number, names in phrases.phrases([text]) for x in names}


def test_neighbours_get_different_labels():
    names = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    first = np.zeros(5000, dtype=bool)
    first[::50] = True
    labels = phrases.toss(phrases.toss(names, first), first)
    assert labels.max() < 14 and (labels[1:] != labels[:-1])[~first[1:]].all()


def test_a_passage_has_the_same_phrases_wherever_it_stands():
    rng = random.Random(2)
    passage = prose(rng, 4000)
    alone = names_of(passage)
    for before in (1, 7, 500):
        moved = names_of(prose(rng, before) + passage + prose(rng, 300))
        assert len(alone & moved) > 0.95 * len(alone)


def test_results_do_not_depend_on_the_other_texts_of_a_batch():
    rng = random.Random(3)
    texts = [prose(rng, n) for n in (0, 1, 2, 3, 10, 90, 5000, 70_000)] + ["a" * 100_000, None, "ab" * 999, "𝒳 é"]
    together = phrases.fingerprint_texts(texts * 2)
    assert together == [phrases.fingerprint_texts([t])[0] for t in texts] * 2
    assert len(set(together)) == len(texts) - 1  # null counts as empty


def test_likeness_is_near_the_common_share():
    rng = random.Random(4)
    for share in (0.0, 0.3, 0.6, 0.9):
        pairs = []
        for _ in range(40):
            common = prose(rng, int(3000 * share))
            pairs.append((common + prose(rng, 3000 - len(common)), common + prose(rng, 3000 - len(common))))
        a, b = (pd.Series(phrases.fingerprint_texts(list(side))) for side in zip(*pairs))
        assert abs(phrases.likeness(a, b).mean() - share) < 0.06


def test_columns_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (None, "", "x"), (3, "some words", "x"), (3, "some words", "x")],
                                 "doc_id long, text string, names string")
    got = phrases.fingerprints(docs).withColumn("same", phrases.likeness_of("fingerprint", "fingerprint"))
    rows = got.collect()
    assert got.columns == ["doc_id", "names", "fingerprint", "same"] and [r.same for r in rows] == [1.0] * 4
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint == rows[3].fingerprint
    assert phrases.fingerprints(docs.limit(0)).count() == 0
