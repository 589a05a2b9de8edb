"""From raw documents to a training mix, one stored step after another.

``run`` reads the table ``documents`` of a folder and applies ``STAGES`` in order.  Every
stage gets all documents that the one before kept, and its result is written before the next
one reads it, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairmatch.llm import decontamination, exact_dedup, mixing, similar_sets, toxicity
from pairmatch.llm.corpus import read, stored

TOXIC_SCORE = 0.7
#: Near copies share at least this part of their runs of so many words.
NEAR_COPY_WORDS, NEAR_COPY_SIMILARITY = 5, 0.8


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not rejected; rows without an id stay."""
    return docs.join(rejected.select(F.col("doc_id").alias("_rejected")).distinct(),
                     F.col("doc_id") == F.col("_rejected"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    scores = toxicity.score_documents(docs, read(spark, sf_dir, "labels"))
    return _without(docs, scores.where(F.col("score") >= TOXIC_SCORE))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts: the one with the smallest id."""
    groups = exact_dedup.exact_groups(docs).where("kept").select(
        F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    groups = stored(groups.groupBy("_id", "_sha").agg(F.count(F.lit(1)).alias("_rows")), "kept_texts")
    digest = F.sha2(exact_dedup.normalised(F.col("text")), 256)
    kept = docs.withColumn("_digest", digest).join(
        groups, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_sha")), "left_semi")
    if not groups.where("_rows > 1").isEmpty():
        kept = kept.dropDuplicates(["doc_id", "_digest"])
    return kept.drop("_digest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id."""
    groups = similar_sets.similar_groups(docs, width=NEAR_COPY_WORDS, similarity=NEAR_COPY_SIMILARITY, sizes=False)
    return _without(docs, groups.where("component_id <> doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    hits = decontamination.contamination(docs, read(spark, sf_dir, "benchmark"))
    return _without(docs, hits.where("contaminated"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, with the number of ``copies`` each enters it."""
    # Rows that repeat an id all enter with the most copies any of them gets.
    mix = mixing.mix_sources(docs).where("copies > 0").groupBy(F.col("doc_id").alias("_id")).agg(
        F.max("copies").alias("copies"))
    return docs.drop("copies").join(mix, F.col("doc_id").eqNullSafe(F.col("_id"))).drop("_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
