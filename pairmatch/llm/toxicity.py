"""Toxic passages by maximum-scoring segments.

Every word gets a log-odds score: how much likelier it is in toxic than in clean documents.
The counts behind it are smoothed by Dirichlet priors in three steps: a whole word leans on its
first six letters, those on its first four, and those on all words.  Inflected forms thus share
evidence, and every letter counts.
Scripts without spaces between words, such as Chinese and Thai, are read as overlapping pairs of
characters, each of which counts as a word.
One linear pass over a document's scores finds all maximal-scoring segments (Ruzzo and
Tompa's algorithm); the best one stands for the document.

The best segment of a clean document follows an extreme-value distribution that shifts with
the logarithm of the document's length.  It is fitted on clean training documents, and a
logistic curve over the resulting significance gives the final score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairmatch.llm.corpus import read, stored
from pairmatch.llm.wordcodes import mix

#: Words are counted in this many hashed buckets per prefix length, whatever the vocabulary.
BUCKETS = 1 << 18
SHORT, LONG = 4, 6
LEVELS = 3
#: First characters of blocks written without spaces between words, each followed by the block's end.
UNSPACED = np.array([
    0x0E00, 0x10A0,  # Thai, Lao, Tibetan, Burmese
    0x1780, 0x1800, 0x1950, 0x1A00, 0x1A20, 0x1AB0,  # Khmer, Tai
    0x3005, 0x3008, 0x3040, 0x3130, 0x31A0, 0x31C0, 0x31F0, 0x3200,  # kana, bopomofo
    0x3400, 0x4DC0, 0x4E00, 0xA000,  # Chinese characters
    0xA980, 0xAA00, 0xAA60, 0xAAE0,  # Javanese, more Burmese and Tai
    0xF900, 0xFB00, 0xFF66, 0xFFA0, 0x1AFF0, 0x1B170, 0x20000, 0x40000], dtype=np.uint32)
#: Weights of the priors in documents: how much evidence it takes to move the odds of a word's first
#: four letters, of its first six, and of the whole word.
PRIORS = (1.0, 10.0, 10.0)
#: Cost of every word of a segment, so that segments end where toxic words do.
WORD_COST = 1.0
#: Segments below this score are not kept as passages.
MIN_PASSAGE_SCORE = 3.0
CHUNK_CHARS = 500_000
#: An odd factor and its inverse.
_FACTOR = (0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64))
#: At most so many labelled documents teach the scores, whatever the number of labels.
MAX_LABELLED = 100_000

PASSAGES = "array<struct<start:int,words:int,score:float>>"


@dataclass
class WordOdds:
    """Toxic and clean word counts per hashed start and whole word, as log-odds against all words."""

    toxic: np.ndarray
    total: np.ndarray
    base: float

    @classmethod
    def from_counts(cls, toxic: np.ndarray, clean: np.ndarray) -> WordOdds:
        """``toxic`` and ``clean`` have one row of ``BUCKETS`` counts per level."""
        total = toxic + clean
        return cls(toxic.astype(np.float32), total.astype(np.float32),
                   float((toxic[0].sum() + 1.0) / (total[0].sum() + 2.0)))

    def scores(self, levels: list[np.ndarray]) -> np.ndarray:
        share = self.base
        for toxic, total, bucket, prior in zip(self.toxic, self.total, levels, PRIORS):
            share = (toxic[bucket] + prior * share) / (total[bucket] + prior)
        return np.log(share / (1.0 - share)) - math.log(self.base / (1.0 - self.base))


def _chunks(texts: list[str | None]) -> Iterator[list[str]]:
    piece, size = [], 0
    for text in texts:
        text = (text or "").lower()
        if piece and size + len(text) > CHUNK_CHARS:
            yield piece
            piece, size = [], 0
        piece.append(text)
        size += len(text)
    if piece:
        yield piece


def word_buckets(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """([first letters, more letters, whole word], first word of each text) of lower-cased texts.

    Words are runs of ASCII letters and digits and of characters beyond ASCII.  Runs of
    ``UNSPACED`` characters give one word for each two neighbours, so every character counts.
    """
    chars = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    kind = ((chars > 127) | ((chars >= 97) & (chars <= 122)) | ((chars >= 48) & (chars <= 57))).astype(np.int8)
    high = np.flatnonzero(chars >= UNSPACED[0])
    kind[high] += (np.searchsorted(UNSPACED, chars[high], side="right") % 2).astype(np.int8)
    edge = np.flatnonzero(np.diff(np.concatenate(([0], kind, [0])).astype(np.int8)))
    starts, sizes = edge[:-1], np.diff(edge)
    starts, sizes = starts[kind[starts] > 0], sizes[kind[starts] > 0]
    if len(high):
        pairs = np.where(kind[starts] == 2, np.maximum(sizes - 1, 1), 1)
        within = np.arange(pairs.sum()) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        sizes = np.repeat(np.where(kind[starts] == 2, np.minimum(sizes, 2), sizes), pairs)
        starts = np.repeat(starts, pairs) + within
    code = np.zeros(len(starts), dtype=np.uint64)
    buckets = []
    for i in range(LONG):
        letter = np.where(i < sizes, chars[np.minimum(starts + i, len(chars) - 1)], 0)
        code = code * np.uint64(0x100000001B3) + letter.astype(np.uint64)
        if i + 1 in (SHORT, LONG):
            buckets.append((mix(code) % np.uint64(BUCKETS)).astype(np.int64))
    # Whole words come from running sums over all letters, shifted back to the word's start.
    power, back = (np.full(len(chars) + 1, np.uint64(x)) for x in _FACTOR)
    power[0] = back[0] = 1
    sums = np.zeros(len(chars) + 1, dtype=np.uint64)
    np.cumsum(mix(chars.astype(np.uint64)) * np.multiply.accumulate(power)[:-1], out=sums[1:])
    whole = (sums[starts + sizes] - sums[starts]) * np.multiply.accumulate(back)[starts]
    buckets.append((mix(whole) % np.uint64(BUCKETS)).astype(np.int64))
    text_starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    return buckets, np.searchsorted(starts, text_starts)


def count_words(labelled: DataFrame) -> WordOdds:
    """How many toxic and clean documents have each word; ``labelled`` has ``text`` and ``toxic``.

    A word counts once per document, so one repetitive text can't make a word toxic.
    """

    def counts(batches):
        found = np.zeros((2, LEVELS, BUCKETS), dtype=np.int64)
        for batch in batches:
            for toxic in (0, 1):
                for piece in _chunks(batch.text[batch.toxic == toxic].tolist()):
                    levels, first = word_buckets(piece)
                    text = np.searchsorted(first, np.arange(len(levels[0])), side="right")
                    for level, buckets in enumerate(levels):
                        once = np.unique(text * BUCKETS + buckets) % BUCKETS
                        found[toxic, level] += np.bincount(once, minlength=BUCKETS)
        for level in range(LEVELS):
            at = np.flatnonzero(found[:, level].sum(axis=0))
            yield pd.DataFrame({"level": level, "bucket": at, "toxic": found[1, level, at],
                                "clean": found[0, level, at]})

    rows = (labelled.select("text", "toxic")
            .mapInPandas(counts, "level int, bucket int, toxic long, clean long")
            .groupBy("level", "bucket").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .toPandas())  # at most two rows per bucket
    table = np.zeros((2, LEVELS, BUCKETS))
    table[1, rows.level, rows.bucket] = rows.toxic
    table[0, rows.level, rows.bucket] = rows.clean
    return WordOdds.from_counts(table[1], table[0])


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (start, end, score), in order, in linear time.

    No segment can be extended or cut to score more, and the segments are disjoint.
    """
    sums = np.concatenate(([0.0], np.cumsum(scores)))
    up = np.diff(np.concatenate(([False], scores > 0, [False])).astype(np.int8))
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, link
    for start, end in zip(np.flatnonzero(up == 1).tolist(), np.flatnonzero(up == -1).tolist()):
        before, after = float(sums[start]), float(sums[end])
        while True:
            # The nearest earlier segment that starts lower; links skip those known to start higher.
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= after:
                found.append((start, end, before, after, j))
                break
            start, before = found[j][0], found[j][2]
            del found[j:]
    return [(s, e, b - a) for s, e, a, b, _ in found]


def segment_scores(docs: DataFrame, odds: WordOdds) -> DataFrame:
    """``doc_id``, ``n_words``, ``best`` segment score and ``passages`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(odds)  # a fixed number of buckets

    def scan(batches):
        for batch in batches:
            out = []
            for piece in _chunks(batch.text.tolist()):
                levels, first = word_buckets(piece)
                scores = shared.value.scores(levels) - WORD_COST
                for own in np.split(scores, first[1:]):
                    found = maximal_segments(own) if len(own) and own.max() > 0 else []
                    out.append((len(own), max((s for _, _, s in found), default=0.0),
                                [{"start": a, "words": b - a, "score": s} for a, b, s in found
                                 if s >= MIN_PASSAGE_SCORE]))
            yield pd.DataFrame({"doc_id": batch.doc_id, "n_words": [o[0] for o in out],
                                "best": [o[1] for o in out], "passages": [o[2] for o in out]})

    return docs.select("doc_id", "text").mapInPandas(
        scan, f"doc_id long, n_words int, best double, passages {PASSAGES}")


@dataclass
class Calibration:
    """Extreme-value fit of clean documents and the logistic curve over its significance."""

    rate: float
    log_scale: float
    slope: float
    offset: float

    def score(self, best: Column, n_words: Column) -> Column:
        expected = F.exp(self.log_scale + F.log(F.greatest(n_words, F.lit(1))) - self.rate * best)
        surprise = F.least(F.lit(MAX_SURPRISE), -F.log(-F.expm1(-expected) + 1e-300))
        return 1 / (1 + F.exp(-(self.slope * surprise + self.offset)))


MAX_SURPRISE = 30.0


def calibrate(cells: pd.DataFrame) -> Calibration:
    """Fit on counts of documents by ``best`` score, ``size`` (log of words) and ``toxic``.

    The fit needs only these rounded cells, so its input is bounded for any corpus.  Without
    documents of one kind, smoothed counts still give a curve.
    """
    clean = cells[cells.toxic == 0]
    n, best, size = (clean[c].to_numpy(float) for c in ("n", "best", "size"))
    rate, log_scale = 1.0, 0.0
    if n.sum() > 1 and np.ptp(best) > 0:
        for _ in range(100):  # likelihood equation of the rate, given the scale that fits it best
            w = n * np.exp(size - rate * (best - best.mean()))
            gap = np.average(best, weights=n) - np.average(best, weights=w)
            new = 1.0 / max(gap, 0.05)
            if abs(new - rate) < 1e-6:
                break
            rate = (rate + new) / 2
    if n.sum() > 0:
        log_scale = math.log(n.sum()) - float(np.log(np.sum(n * np.exp(size - rate * best))))
    best, size, n = (cells[c].to_numpy(float) for c in ("best", "size", "n"))
    expected = np.exp(np.minimum(log_scale + size - rate * best, 700))
    surprise = np.minimum(MAX_SURPRISE, -np.log(-np.expm1(-expected) + 1e-300))
    toxic = cells.toxic.to_numpy(float)
    n1, n0 = n[toxic == 1].sum(), n[toxic == 0].sum()
    goal = np.where(toxic == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x = np.stack([surprise, np.ones(len(n))])
    beta = np.array([0.5, -3.0])
    for _ in range(50):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-np.clip(beta @ x, -35, 35)))
        grad = x @ (n * (goal - p)) - 1e-3 * beta
        step = np.linalg.solve((x * (n * p * (1 - p))) @ x.T + 1e-3 * np.eye(2), grad)
        beta = beta + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return Calibration(rate, log_scale, max(float(beta[0]), 0.01), float(beta[1]))


def held_out(doc_id: Column) -> Column:
    """A third of the ids, never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def training_labels(labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``doc_id`` and ``toxic`` of the documents to learn from, none of them held out.

    Of too many, a choice by hashed id stays, the same in every run.  It aims 5% below
    ``max_labelled``, far more than a hash can stray, so the result is small enough to
    broadcast and no text has to be shuffled to meet its label.
    """
    labels = stored(labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
                    .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")), "training_labels")
    share = 0.95 * max_labelled / max(1, labels.count())
    if share < 1:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return F.broadcast(labels)


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    max_labelled: int = MAX_LABELLED) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score``, ``best``, ``passages``.

    Learns from ``labels`` (``doc_id``, ``toxic``) of documents that are not held out, at most
    ``max_labelled`` of them; ids labelled both ways count as toxic.  ``score`` lies between 0 and 1.  Null and empty texts
    have no toxic passage and get the lowest score.  Without labels every document scores the same.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    labels = training_labels(labels, max_labelled)
    odds = count_words(docs.join(labels, "doc_id"))
    found = stored(segment_scores(docs, odds), "segments")
    cells = (found.join(labels, "doc_id")
             .groupBy(F.round("best", 1).alias("best"), "toxic",
                      F.round(F.log(F.greatest("n_words", F.lit(1))), 1).alias("size"))
             .agg(F.count(F.lit(1)).alias("n")))
    # Scores above 30 are alike; the cells number at most 300 scores x 300 sizes x 2 labels.
    cells = (cells.groupBy(F.least("best", F.lit(30.0)).alias("best"), "size", "toxic")
             .agg(F.sum("n").alias("n")).toPandas())
    fit = calibrate(cells)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        fit.score(F.col("best"), F.col("n_words")).alias("score"), "best", "passages")


def toxicity_scores(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, learnt from ``labels`` of documents that are not held out."""
    return score_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")).select(
        "doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
