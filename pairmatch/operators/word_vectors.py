"""A text encoder learnt from the catalog's own texts.

Words that keep similar company get similar vectors.  How much more often two words stand
near each other than by chance (positive pointwise mutual information) is summed over a
word's neighbours, each with a direction of its own taken from its hash (random indexing).  What all
words have in common is taken out, and each word's own direction is added, so equal words
count more than related ones.  A text's vector is the sum over its words, rare ones counting
far more.

The vocabulary is bounded by ``max_terms``.  Only the finished vectors, one for each of its words,
pass through the driver; counts over texts and word pairs are Spark aggregates.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairmatch.functions import text as text_functions
from pairmatch.operators.encoding import WORD
from pairmatch.session import run_dir
from pairmatch.sources import files

MAX_TERMS = 50_000
WIDTH = 128
#: Words up to so many places apart are neighbours.
REACH = 5
#: Common words are rarer neighbours than their counts say.
SMOOTHING = 0.75
#: Power of the inverse document frequency by which a word counts in a text.
RARITY = 3


def directions(hashes: np.ndarray) -> np.ndarray:
    """One row of WIDTH signs per row of 64-bit hashes, scaled to unit length."""
    bits = np.unpackbits(np.ascontiguousarray(hashes, dtype="<i8").view(np.uint8), axis=1)
    return (bits.astype(np.float32) * 2 - 1) / np.sqrt(bits.shape[1])


def _hashes(term) -> F.Column:
    return F.array(*[F.xxhash64(F.lit(i), term) for i in range(WIDTH // 64)])


def _sums(batches):
    """Per word, the sum of its neighbours' directions by their mutual information."""
    for batch in batches:
        rows = []
        for near in batch["near"]:
            weight = np.array([x["weight"] for x in near], dtype=np.float32)
            rows.append(weight @ directions(np.stack([x["hashes"] for x in near])))
        yield pd.DataFrame({"term": batch["term"], "company": rows})


class WordVectors:
    """Learnt vectors of a bounded vocabulary; an encoder for ``encoding.encode``."""

    def __init__(self, terms: list[str], vectors: np.ndarray):
        self.terms, self.vectors = terms, vectors.astype(np.float32).reshape(-1, WIDTH)

    @staticmethod
    def learn(texts: DataFrame, text_col: str = "text", max_terms: int = MAX_TERMS) -> WordVectors:
        """Vectors from all texts; words used once, and the rarest beyond ``max_terms``, stay unknown."""
        spark = texts.sparkSession
        docs = files.stored(texts.select(text_functions.tokens(F.col(text_col)).alias("words")).where(F.size("words") > 0),
                            run_dir(spark, "words"))
        n_docs = docs.count()
        uses = docs.select(F.explode("words").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("tf"))
        spread = docs.select(F.explode(F.array_distinct("words")).alias("term")).groupBy("term").agg(
            F.count(F.lit(1)).alias("df"))
        known = files.stored(uses.where("tf > 1").orderBy(F.desc("tf"), "term").limit(max_terms).join(spread, "term"),
                             run_dir(spark, "known_words"))

        size = F.size("words")
        apart = [F.zip_with(F.slice("words", 1, F.greatest(size - k, F.lit(0))),
                            F.slice("words", k + 1, F.greatest(size - k, F.lit(0))),
                            lambda a, b: F.struct(a.alias("a"), b.alias("b"))) for k in range(1, REACH + 1)]
        pairs = docs.select(F.explode(F.flatten(F.array(*apart))).alias("p")).groupBy("p.a", "p.b").agg(
            F.count(F.lit(1)).alias("n"))
        both = pairs.union(pairs.select("b", "a", "n")).groupBy("a", "b").agg(F.sum("n").alias("n"))
        listed = lambda c: F.broadcast(known.select(F.col("term").alias(c)))
        cells = files.stored(both.join(listed("a"), "a").join(listed("b"), "b"), run_dir(spark, "word_pairs"))
        totals = files.stored(cells.groupBy("a").agg(F.sum("n").alias("total")), run_dir(spark, "word_totals"))
        smoothed = totals.agg(F.sum(F.pow("total", F.lit(SMOOTHING)))).first()[0] or 1.0
        chance = totals.select(F.col("a").alias("b"), (F.pow("total", F.lit(SMOOTHING)) / smoothed).alias("chance"))
        more = F.log(F.col("n") / (F.col("total") * F.col("chance")))
        near = (cells.join(F.broadcast(totals), "a").join(F.broadcast(chance), "b").withColumn("weight", more)
                .where("weight > 0").groupBy(F.col("a").alias("term"))
                .agg(F.collect_list(F.struct("weight", _hashes(F.col("b")).alias("hashes"))).alias("near")))
        company = near.mapInPandas(_sums, "term string, company array<float>")
        rows = known.join(company, "term", "left").select("term", "df", _hashes(F.col("term")).alias("hashes"), "company")
        return WordVectors._finish(rows.orderBy("term").toPandas(), n_docs)

    @staticmethod
    def _finish(rows: pd.DataFrame, n_docs: int) -> WordVectors:
        if rows.empty:
            return WordVectors([], np.zeros((0, WIDTH)))
        none = np.zeros(WIDTH, dtype=np.float32)
        company = _unit(np.stack([none if x is None else x for x in rows["company"]]))
        rarity = np.log((1 + n_docs) / (1 + rows["df"].to_numpy())) + 1
        common = (company * rarity[:, None]).sum(axis=0) / rarity.sum()
        has = np.abs(company).sum(axis=1, keepdims=True) > 0
        own = directions(np.stack(rows["hashes"].to_list()))
        both = _unit(_unit((company - common) * has) + own)
        return WordVectors(rows["term"].tolist(), both * (rarity**RARITY)[:, None])

    def save(self, spark: SparkSession, path: str) -> None:
        rows = pd.DataFrame({"term": self.terms, "vector": [v.tolist() for v in self.vectors]})
        spark.createDataFrame(rows, "term string, vector array<float>").write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> WordVectors:
        rows = spark.read.parquet(path).orderBy("term").toPandas()
        return WordVectors(rows["term"].tolist(), np.array(rows["vector"].to_list(), dtype=np.float32))

    def encoder(self, spark: SparkSession) -> Callable:
        """The ``make_predict_fn`` of these vectors.  Texts without a known word are all zeros."""
        shared = spark.sparkContext.broadcast((self.terms, self.vectors))

        def make_predict_fn():
            terms, vectors = shared.value
            place = {t: i for i, t in enumerate(terms)}

            def predict(texts):
                out = np.zeros((len(texts), WIDTH), dtype=np.float32)
                for row, text in enumerate(texts):
                    # Words in a fixed order, so that equal words give equal sums.
                    at = sorted(place[w] for w in WORD.findall(str(text).lower()) if w in place)
                    if at:
                        out[row] = vectors[at].sum(axis=0)
                return _unit(out)
            return predict
        return make_predict_fn


def _unit(x: np.ndarray) -> np.ndarray:
    norm = np.linalg.norm(x, axis=1, keepdims=True)
    return np.divide(x, norm, out=np.zeros_like(x), where=norm > 0)
