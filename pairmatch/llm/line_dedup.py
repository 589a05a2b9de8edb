"""Removing lines that many documents repeat, such as menus, notices and licence texts.

Lines are exploded and hashed, documents are counted per hash, and lines over the limit are
dropped everywhere but in one document.  Only hashes and positions are shuffled for that;
each text is then rebuilt from its own lines in one join by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairmatch.llm.corpus import lower_ascii, read, stored

EDGE = " \t\n\x0b\f\r"

#: The same result in DuckDB SQL, for documents registered under that name.
LINE_DEDUP_SQL = r"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
lines AS (
  SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
         generate_subscripts(string_split(text, chr(10)), 1) AS pos FROM texts),
keyed AS (
  SELECT *, translate(trim(line, chr(32) || chr(9) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
common AS (
  SELECT key, max(doc_id) AS holder FROM keyed WHERE length(key) >= 40
  GROUP BY key HAVING count(DISTINCT doc_id) >= 5)
SELECT doc_id, count(*) AS n_lines,
       count(*) FILTER (WHERE holder IS NOT NULL AND doc_id <> holder) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos)
              FILTER (WHERE holder IS NULL OR doc_id = holder), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key) GROUP BY doc_id
"""


def line_key(line: Column) -> Column:
    """The line without outer ASCII white space, A-Z lower-cased."""
    return lower_ascii(F.btrim(line, F.lit(EDGE)))


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_lines``, ``n_dropped``, ``kept_text``.

    A line whose key has ``min_chars`` characters or more and stands in ``min_docs``
    documents or more goes from all of them but the one with the largest id, which keeps
    every copy it has.  Null and empty texts are one empty line.  Rows that share an id
    count as one document; each row still loses only its own lines.  A document that loses
    every line has an empty text.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    row = [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]
    lines = stored(
        docs.select(*row, F.posexplode(F.split("text", "\n")).alias("pos", "line"))
        .where(F.length("line") >= min_chars)
        .withColumn("key", line_key(F.col("line"))).where(F.length("key") >= min_chars)
        .select("doc_id", "text_hash", "pos", F.xxhash64("key").alias("h1"),
                F.xxhash64(F.lit(1), "key").alias("h2")), "lines")
    common = (lines.groupBy("h1", "h2", "doc_id").agg(F.lit(1).alias("one"))
              .groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("holder"))
              .where(F.col("n_docs") >= min_docs))
    drops = (lines.join(common, ["h1", "h2"])
             .where(~F.col("doc_id").eqNullSafe(F.col("holder")))
             .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
             .agg(F.collect_set("pos").alias("drops")))
    all_lines = F.split("text", "\n")
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "drops"),
                       lambda i: F.get("lines", i))
    return (docs.withColumn("_text_hash", F.xxhash64("text"))
            .join(drops, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")),
                  "left")
            .withColumn("lines", all_lines)
            .select("doc_id", F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size("drops"), F.lit(0)).cast("long").alias("n_dropped"),
                    F.when(F.col("drops").isNull(), F.col("text"))
                    .otherwise(F.array_join(kept, "\n")).alias("kept_text")))


def common_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` without their common lines, as line counts and a digest of what stays."""
    return drop_common_lines(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
