"""Score pair files as they land in a folder, with a saved matcher.

This is the scoring job in streaming form. Each micro-batch of new pair rows is
deduplicated to distinct ordered pairs, joined to listings prepared once with the
matcher's saved statistics, and scored; a pair gets one score, as in batch scoring. The result is written to ``out_dir/batch_id=<n>``
in overwrite mode, so a micro-batch that is replayed after a failure replaces its own
output instead of adding rows. The checkpoint folder records which files were consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairmatch.operators import models, pairs
from pairmatch.operators.features import FeaturePipeline
from pairmatch.session import run_dir
from pairmatch.sources import files
from pairmatch.sources.catalog import Catalog

PAIR_FILE_SCHEMA = T.StructType([
    T.StructField("left_id", T.LongType()),
    T.StructField("right_id", T.LongType()),
])


def score_pair_files(spark: SparkSession, incoming_dir: str, tables_dir: str,
                     matcher_path: str, out_dir: str, checkpoint_dir: str | None = None,
                     loader=None, available_now: bool = True):
    """Start a query that scores every pair file in ``incoming_dir``.

    ``available_now`` processes the files present and stops; otherwise the query keeps
    watching the folder.  Returns the running ``StreamingQuery``.
    """
    cat = Catalog(spark, tables_dir)
    saved = models.SavedMatcher(matcher_path)
    fitted = saved.load_fitted(spark)
    pipe = FeaturePipeline(saved.load_features(spark))
    work = run_dir(spark, "stream_scoring")
    files.write_parquet(pipe.listing_table(fitted, cat.attributes, cat.text, cat.images),
                        f"{work}/listings")
    listings = spark.read.parquet(f"{work}/listings")
    model = saved.load_model() if loader is None else saved.load_model(loader)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        feats = pipe.transform(pairs.distinct_pairs(batch), listings, fitted,
                               keep=("left_id", "right_id"))
        if loader is not None:
            feats = models.vectorize(feats, pipe.names)
        scored = models.one_score_per_pair(models.score(model, feats))
        files.write_parquet(scored, f"{out_dir}/batch_id={batch_id}")

    stream = spark.readStream.schema(PAIR_FILE_SCHEMA).parquet(incoming_dir)
    writer = (stream.writeStream.foreachBatch(score_batch)
              .option("checkpointLocation", checkpoint_dir or f"{work}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """All scores written so far, one row per (micro-batch, pair)."""
    return spark.read.parquet(out_dir).select(
        "left_id", "right_id", "score", F.col("batch_id").cast("long"))
