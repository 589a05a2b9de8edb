"""A content-addressed web archive.

Every capture is a WARC record: a header block and a payload.  The archive keeps the two
apart.  ``payloads`` holds the bytes once per digest, ``headers`` the exact header block of
every record with the digest of its payload.  A join gives back the original records.
Captures that repeat a large payload are revisit records that name the response they repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairmatch.llm.corpus import read, stored
from pairmatch.session import run_dir

MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header_value(text: Column) -> Column:
    """Control characters would end a header line, so they are percent-encoded."""
    for code in (13, 10):
        text = F.replace(text, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    return text


def _header_block(record: Column, kind: Column, url: Column, sha1: Column, n_bytes: Column,
                  refers_to: Column) -> Column:
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    urn = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    revisit = F.concat(line("WARC-Refers-To", urn(refers_to)), line("WARC-Profile", F.lit(REVISIT_PROFILE)))
    return F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", kind),
        F.coalesce(line("WARC-Record-ID", urn(record)), F.lit("")),
        F.coalesce(line("WARC-Target-URI", _header_value(url)), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), sha1)),
        F.coalesce(revisit, F.lit("")),
        line("Content-Length", F.when(kind == "revisit", 0).otherwise(n_bytes).cast("string")),
        F.lit("\r\n"))


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES,
                  id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write one record per row of ``pages`` to the archive folder ``path``.

    Of records with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the
    largest id is the response and the others revisit it; smaller payloads always make a
    response.  Null payloads are empty, null URLs leave out their header line.  Payloads are
    equal when their SHA-256 and SHA-1 digests and their lengths are.
    """
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                         F.coalesce(F.encode(F.col(payload_col), "UTF-8"), F.encode(F.lit(""), "UTF-8"))
                         .alias("payload"))
    digest = F.concat_ws("-", F.sha2("payload", 256), F.sha1("payload"), F.octet_length("payload"))
    records = stored(pages.select(
        "page_id", "url", digest.alias("digest"), F.sha1("payload").alias("sha1"),
        F.octet_length("payload").cast("long").alias("n_bytes")), "captures")
    holders = records.groupBy("digest").agg(F.max("page_id").alias("holder"))
    revisit = (F.col("n_bytes") >= min_revisit_bytes) & (F.col("page_id") != F.col("holder"))
    (records.join(holders, "digest")
     .withColumn("kind", F.when(revisit, "revisit").otherwise("response"))
     .select("page_id", "digest", _header_block(
         F.col("page_id"), F.col("kind"), F.col("url"), F.col("sha1"), F.col("n_bytes"),
         F.when(revisit, F.col("holder"))).alias("header"))
     .write.parquet(f"{path}/headers"))
    # Join and clean-up use the same two columns, so the payloads are shuffled once.
    page_key = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias("page_key")
    (pages.select(digest.alias("digest"), page_key("page_id"), "payload")
     .join(holders.select("digest", page_key("holder")), ["digest", "page_key"], "left_semi")
     .dropDuplicates(["digest", "page_key"]).select("digest", "payload")
     .write.parquet(f"{path}/payloads"))


def header_field(header: Column, name: str) -> Column:
    """The value of a header line, or null."""
    value = F.regexp_extract(header, rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(value != "", value)


def read_records(spark: SparkSession, path: str, payload_columns: dict[str, Column] | None = None) -> DataFrame:
    """The archive's records: ``page_id``, ``header`` and ``payload``.

    Revisits get the payload of the response they repeat.  ``payload_columns`` are computed
    from each stored ``payload`` once and returned in its place, so that a payload shared by
    many records is neither copied nor read again for each.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    columns = [c.alias(n) for n, c in (payload_columns or {"payload": F.col("payload")}).items()]
    return spark.read.parquet(f"{path}/headers").join(
        payloads.select("digest", *columns), "digest").drop("digest")


def record_bytes(header: Column, payload: Column) -> Column:
    """A complete WARC record as bytes, as it stands in a ``.warc`` file."""
    body = F.when(header_field(header, "WARC-Type") == "revisit", F.encode(F.lit(""), "UTF-8")).otherwise(payload)
    return F.concat(F.encode(header, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8"))


def page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then describe each record as it reads back from the archive."""
    path = run_dir(spark, "archive")
    write_archive(read(spark, tables_dir, "pages"), path)
    records = read_records(spark, path, {"payload_bytes": F.octet_length("payload").cast("long"),
                                         "payload_digest": F.sha1("payload")})
    page = F.regexp_extract(F.coalesce(header_field(F.col("header"), "WARC-Refers-To"), F.lit("")), r"page:(-?\d+)>", 1)
    return records.select(
        "page_id", "payload_bytes", "payload_digest",
        header_field(F.col("header"), "WARC-Type").alias("record_type"),
        F.when(page != "", page.try_cast("long")).alias("refers_to"))


#: The records' description in DuckDB SQL, for pages registered under that name.
PAGE_RECORDS_SQL = r"""
SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
       CASE WHEN strlen(coalesce(html, '')) >= 1000 AND page_id <> max(page_id) OVER g
            THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN strlen(coalesce(html, '')) >= 1000 AND page_id <> max(page_id) OVER g
            THEN max(page_id) OVER g END AS refers_to
FROM pages WINDOW g AS (PARTITION BY coalesce(html, ''))
"""
