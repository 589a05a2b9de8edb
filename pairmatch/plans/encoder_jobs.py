"""Learning a text encoder from the catalog and looking at what it is worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairmatch.functions import text, vectors
from pairmatch.operators import encoding, items, models, pairs
from pairmatch.operators.word_vectors import WIDTH, WordVectors
from pairmatch.session import run_dir
from pairmatch.sources import files
from pairmatch.sources.catalog import Catalog


def _word_overlap(left, right):
    """Distinct words in both texts over distinct words in either; 0 without words."""
    a, b = F.array_distinct(text.tokens(left)), F.array_distinct(text.tokens(right))
    return F.coalesce(F.try_divide(F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))), vectors.zero())


def listing_texts(cat: Catalog) -> DataFrame:
    """``item_id``, ``name`` and ``text``, the combined text of one of its attribute rows."""
    combined = items.combined_text(cat.attributes).groupBy("item_id").agg(F.min("text").alias("text"))
    return cat.text.select("item_id", "name").join(combined, "item_id", "full")


def learn_text_encoder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn an encoder from all names, descriptions and combined texts; compare evaluation pairs by it.

    The vectors are saved and the reloaded ones encode.  The run folder also gets a report: PR-AUC
    of both cosines and of plain word overlap.  Labels are read for that report only.
    """
    cat = Catalog(spark, tables_dir)
    out = run_dir(spark, "text_encoder")
    corpus = (cat.text.select(F.explode(F.array("name", "description")).alias("text"))
              .union(items.combined_text(cat.attributes).select("text")).where("text IS NOT NULL"))
    WordVectors.learn(corpus).save(spark, f"{out}/vectors")
    encoder = WordVectors.load(spark, f"{out}/vectors").encoder(spark)

    listings = listing_texts(cat)
    for column in ("name", "text"):
        listings = encoding.encode(listings, column, f"{column}_enc", encoder, WIDTH)
    compared = pairs.enrich(cat.eval_labels.select("left_id", "right_id", "target").distinct(),
                            files.stored(listings, f"{out}/listings"))

    def cosine(column):
        # Rounding may carry a cosine just past 1.
        value = vectors.cosine(F.col(f"l_{column}_enc"), F.col(f"r_{column}_enc"))
        return F.greatest(F.least(value, F.lit(1.0)), F.lit(-1.0)).alias(f"{column}_cos")

    rows = files.stored(compared.select(
        "left_id", "right_id", "target", cosine("name"), cosine("text"),
        _word_overlap(F.col("l_name"), F.col("r_name")).alias("name_overlap"),
        _word_overlap(F.col("l_text"), F.col("r_text")).alias("text_overlap")), f"{out}/pairs")
    report = [(c, models.pr_auc_of(rows.select("target", F.col(c).alias("score"))))
              for c in ("name_cos", "text_cos", "name_overlap", "text_overlap")]
    files.write_parquet(spark.createDataFrame(report, "measure string, pr_auc double"), f"{out}/report")
    return rows.select("left_id", "right_id", "name_cos", "text_cos").dropDuplicates(["left_id", "right_id"])
