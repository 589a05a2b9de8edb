"""Reproducible splits of the labelled pairs and the per-batch training layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairmatch.operators import pairs, ranks
from pairmatch.plans.catalog_jobs import ENRICHED_PAIRS_SQL, enriched
from pairmatch.session import run_dir, table_path
from pairmatch.sources import files
from pairmatch.sources.catalog import BatchCatalog, Catalog

SPLIT_LAYOUT = ("split", "batch")


def stratified_split(spark: SparkSession, tables_dir: str, test_fraction: float = 0.2,
                     seed: int = ranks.DEFAULT_SEED) -> DataFrame:
    p = Catalog(spark, tables_dir).pairs
    return ranks.stratified_split(p, test_fraction, seed=seed).select(
        "left_id", "right_id", "target", "split")


def assign_batches(spark: SparkSession, tables_dir: str, n_batches: int = 5,
                   seed: int = ranks.DEFAULT_SEED) -> DataFrame:
    p = Catalog(spark, tables_dir).pairs
    return ranks.assign_batches(p, n_batches, seed).select(
        "left_id", "right_id", "target", "batch")


def validation_holdout(spark: SparkSession, tables_dir: str, fraction: float = 0.2,
                       seed: int = ranks.DEFAULT_SEED) -> DataFrame:
    """Hold out a fixed share of the pairs, or of each batch if the table has batch numbers."""
    p = spark.read.parquet(table_path(tables_dir, "listing_pairs"))
    within = ["batch"] if "batch" in p.columns else []
    p = p.select("left_id", "right_id", "target", *within)
    return ranks.holdout(p, fraction, within, seed).select(
        "left_id", "right_id", "target", "holdout")


def assign_folds(spark: SparkSession, tables_dir: str, n_folds: int = 3,
                 seed: int = ranks.DEFAULT_SEED) -> DataFrame:
    p = Catalog(spark, tables_dir).pairs
    return ranks.assign_folds(p, n_folds, seed=seed).select(
        "left_id", "right_id", "target", "fold")


def shuffle_pairs(spark: SparkSession, tables_dir: str,
                  seed: int = ranks.DEFAULT_SEED) -> DataFrame:
    p = Catalog(spark, tables_dir).pairs
    return ranks.shuffle(p, seed).select(
        F.col("position").cast("long"), "left_id", "right_id", "target")


def sample_pairs(spark: SparkSession, tables_dir: str, fraction: float = 0.1,
                 seed: int = ranks.DEFAULT_SEED) -> DataFrame:
    p = Catalog(spark, tables_dir).pairs
    return ranks.sample_exact(p, fraction, seed).select("left_id", "right_id", "target")


def write_batches(cat: Catalog, assigned: DataFrame, out: str, layout=SPLIT_LAYOUT) -> str:
    """Write assigned pairs and, per group of ``layout``, the listing rows they mention.

    Layout under ``out``: ``pairs/``, ``listing_attributes/``, ``listing_text/`` and
    ``listing_images/``, each partitioned by ``layout``.  The pairs are written first and
    reread, so the assignment is computed once; overwrite mode makes a rerun replace partial
    output instead of adding rows.
    """
    files.write_parquet(assigned, f"{out}/pairs", partition_by=layout)
    stored = cat.spark.read.schema(assigned.schema).parquet(f"{out}/pairs")
    for name, table in (("listing_attributes", cat.attributes), ("listing_text", cat.text),
                        ("listing_images", cat.images)):
        files.write_parquet(pairs.route_items(table, stored, layout), f"{out}/{name}", partition_by=layout)
    return out


def write_training_split(cat: Catalog, out: str, test_fraction: float = 0.2,
                         n_batches: int = 5, seed: int = ranks.DEFAULT_SEED) -> str:
    """Split the labelled pairs and store every batch with the listing rows it needs."""
    assigned = ranks.prepare_split(cat.pairs, test_fraction, n_batches, seed)
    return write_batches(cat, assigned, out)


def scan_batch(spark: SparkSession, tables_dir: str, batch: int = 0) -> DataFrame:
    """The pairs of one batch of ``split_pairs`` with the listing columns of both sides.

    Every batch is stored with the listing rows that its pairs mention; then only the files
    of the requested one are read.  A number without pairs gives no rows.
    """
    cat = Catalog(spark, tables_dir)
    one = BatchCatalog(spark, write_batches(cat, cat.split_pairs, run_dir(spark, "batches"), ["batch"]), batch)
    return enriched(one, one.pairs)


def prepare_training_split(spark: SparkSession, tables_dir: str, test_fraction: float = 0.2,
                           n_batches: int = 5, seed: int = ranks.DEFAULT_SEED) -> DataFrame:
    """Stratified 80/20 split, five train batches, and per-batch listing tables on disk."""
    out = write_training_split(Catalog(spark, tables_dir), run_dir(spark, "training_split"),
                               test_fraction, n_batches, seed)
    return spark.read.parquet(f"{out}/pairs").select(
        "left_id", "right_id", "target", "split", F.col("batch").cast("int"))


def route_item_images(spark: SparkSession, tables_dir: str, n_batches: int = 5,
                      seed: int = ranks.DEFAULT_SEED) -> DataFrame:
    """Each image row copied to every (split, batch) whose pairs mention the listing."""
    cat = Catalog(spark, tables_dir)
    assigned = ranks.prepare_split(cat.pairs, 0.2, n_batches, seed)
    return pairs.route_items(cat.images, assigned, SPLIT_LAYOUT).select(
        "split", "batch", "item_id", "main_image", "extra_images")


#: The first batch in DuckDB SQL, with the tables registered under their names.
FIRST_BATCH_SQL = ENRICHED_PAIRS_SQL.replace("listing_pairs", "split_pairs") + "WHERE p.batch = 0"
