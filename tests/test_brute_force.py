"""Whole-table jobs against plain-Python versions over the small catalog."""

import json
import math
import os
from collections import Counter

import pytest
import regex

from pairmatch.plans import feature_jobs

# The small catalog, and the copy with nulls, repeated rows and repeated keys.
CATALOGS = ["sf0.001", "odd"]

NON_WORD = regex.compile(r"[^\p{L}\p{N}_]+")
TOKEN = regex.compile(r"[\p{L}\p{N}_]{2,}")
DIGITS = regex.compile(r"\p{Nd}+")


def _rows(spark, catalog, table, cols):
    return [tuple(r) for r in spark.read.parquet(os.path.join(catalog, f"{table}.parquet"))
            .select(*cols).collect()]


def _attributes(text):
    """Python's reading of the JSON: a repeated key keeps its first place, last value."""
    try:
        obj = json.loads(text) if text is not None else None
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for k, v in obj.items():
        out[k] = [] if v is None else [x for x in v] if isinstance(v, list) else [v]
    return out


def _lcs(a, b):
    """Longest common subsequence length (bit-parallel)."""
    if not a or not b:
        return 0
    masks = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    v = (1 << len(a)) - 1
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & ((1 << len(a)) - 1)
    return len(a) - bin(v).count("1")


def _match(a, b):
    if a and b and DIGITS.fullmatch(a) and DIGITS.fullmatch(b):
        return a == b
    if not a and not b:
        return True
    return 40 * _lcs(a, b) >= 17 * (len(a) + len(b))


def _clean(v):
    return NON_WORD.sub(" ", v.lower()).strip(" ")


def _agreement(left, right):
    if left is None or right is None:
        return 0.0
    shared = [k for k in left if right.get(k)]
    if not shared:
        return 0.0
    agree = 0
    for k in shared:
        lv = {_clean(str(x)) for x in left[k]}
        rv = {_clean(str(x)) for x in right[k]}
        agree += any(_match(a, b) for a in lv for b in rv)
    return agree / len(shared)


@pytest.mark.parametrize("name", CATALOGS)
def test_value_agreement_against_python(spark, data_dir, name):
    small_catalog = os.path.join(data_dir, name)
    attrs = {}
    for item_id, text in _rows(spark, small_catalog, "listing_attributes", ["item_id", "attributes"]):
        attrs.setdefault(item_id, []).append(_attributes(text))
    pairs = set(_rows(spark, small_catalog, "listing_pairs", ["left_id", "right_id"]))
    want = Counter()
    for left_id, right_id in pairs:
        for left in attrs.get(left_id, [None]):
            for right in attrs.get(right_id, [None]):
                want[(left_id, right_id, round(_agreement(left, right), 9))] += 1
    got = Counter((r[0], r[1], round(r[2], 9)) for r in
                  feature_jobs.attribute_value_agreement(spark, small_catalog).collect())
    assert got == want


def _document_tokens(categories, attributes):
    cats = _attributes(categories) or {}
    values = [x for vs in cats.values() for x in vs]
    values += [x for vs in (_attributes(attributes) or {}).values() for x in vs]
    return [t for v in values for t in TOKEN.findall(str(v).lower())]


@pytest.mark.parametrize("name", CATALOGS)
def test_tfidf_vectors_against_python(spark, data_dir, name):
    small_catalog = os.path.join(data_dir, name)
    rows = _rows(spark, small_catalog, "listing_attributes", ["item_id", "categories", "attributes"])
    docs = [(item_id, Counter(_document_tokens(c, a))) for item_id, c, a in rows]
    tf, df = Counter(), Counter()
    for _, counts in docs:
        tf.update(counts)
        df.update(counts.keys())
    vocab = sorted(tf, key=lambda t: (-tf[t], t))[:3000]
    idf = {t: math.log((1 + len(docs)) / (1 + df[t])) + 1 for t in vocab}
    want = Counter()
    for item_id, counts in docs:
        w = {t: n * idf[t] for t, n in counts.items() if t in idf}
        norm = math.sqrt(sum(x * x for x in w.values()))
        want[(item_id, frozenset((t, round(x / norm, 9)) for t, x in w.items()))] += 1
    got = Counter((r["item_id"], frozenset((t, round(x, 9)) for t, x in r["weights"].items()))
                  for r in feature_jobs.tfidf_vectors(spark, small_catalog).collect())
    assert got == want
