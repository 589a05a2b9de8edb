"""Exact deduplication by a tree merge of sorted digest runs.

Every document becomes one small row: the SHA-256 digest of its normalised text and its
id.  The rows are dealt into runs.  In each round, groups of ``FAN_IN`` runs are merged:
equal digests collapse to one row that keeps the smallest id and the number of copies.
A digest held by a large share of all documents thus shrinks round by round, and no task
ever gets more than a few rows for it.  The merge aggregates a struct, which Spark does by
sorting each run and merging equal neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairmatch.llm.corpus import SPACES, read, stored

RUN_BITS = 12
FAN_IN_BITS = 4

#: The same result in DuckDB SQL, for documents registered under that name.
EXACT_GROUPS_SQL = r"""
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept, text_sha256
FROM (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g'))
             AS text_sha256 FROM documents)
WINDOW g AS (PARTITION BY text_sha256)
"""


def normalised(text: Column) -> Column:
    """Runs of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"[{SPACES}]+", " ")


def _merge(runs: DataFrame, level: int) -> DataFrame:
    """Merge runs whose numbers agree above the lowest ``level * FAN_IN_BITS`` bits."""
    return (runs.groupBy("text_sha256", "check", F.shiftright("run", level * FAN_IN_BITS).alias("_to"))
            .agg(F.min("smallest").alias("smallest"), F.sum("n").alias("n"))
            .select("text_sha256", "check", F.shiftleft("_to", level * FAN_IN_BITS).alias("run"),
                    "smallest", "n"))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Documents are equal when their normalised texts are.  The smallest id of a group stays;
    a null id stays only in a group without other ids.  Null and empty texts are equal.  Rows
    that repeat an id and text are all marked kept.  A second, independent hash is part of
    the merge key, so a digest alone never joins two texts.  No rows give no rows.
    """
    text = normalised(F.col(text_col))
    digests = stored(docs.select(
        F.col(id_col).alias("doc_id"), F.sha2(text, 256).alias("text_sha256"),
        F.xxhash64(text).alias("check")), "digests")
    run = F.pmod(F.xxhash64("doc_id", F.lit("run")), F.lit(1 << RUN_BITS)).cast("int")
    runs = digests.select(
        "text_sha256", "check", run.alias("run"), F.lit(1).cast("long").alias("n"),
        F.struct(F.col("doc_id").isNull().alias("unknown"), F.col("doc_id").alias("id")).alias("smallest"))
    for level in range(1, RUN_BITS // FAN_IN_BITS + 1):
        runs = _merge(runs, level)
    groups = runs.select("text_sha256", "check", F.col("smallest.id").alias("keep_id"),
                         F.col("n").alias("group_size"))
    return digests.join(groups, ["text_sha256", "check"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies in ``documents``: which row of each group stays, and the group's size."""
    return exact_groups(read(spark, tables_dir, "documents"))
