"""Judging URLs by a rule list: blocked Bloom filter first, exact hash join second.

A rule names a host and a path prefix.  Each URL yields the rule keys that could fit it:
its host and every parent domain, with its path cut at the lengths that occur among the
rules.  A blocked Bloom filter (one 64-bit block per key) removes nearly all keys that no
rule has; an exact join removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairmatch.llm.corpus import lower_ascii, read

#: Upper bound of the filter: this many blocks of 8 bytes.  More rules than blocks only
#: raise the share of keys that reach the exact join.
MAX_BLOCKS = 1 << 20
BITS_PER_KEY = 4

#: host, path prefix, verdict.
LANGUAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

#: The verdicts of the rules above in DuckDB SQL, for pages registered under that name.
URL_VERDICTS_SQL = r"""
WITH parts AS (
  SELECT page_id,
         CASE WHEN contains(url, '://') THEN translate(regexp_extract(url, '^(?s:.*?)://([^/?#]*)', 1),
              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') ELSE '' END AS host,
         CASE WHEN contains(url, '://') THEN regexp_extract(url, '^(?s:.*?)://[^/?#]*([^?#]*)', 1)
              ELSE '' END AS path
  FROM pages),
rules(rule_host, rule_path, verdict) AS (VALUES
  ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
  ('net', '/es/', 'block'), ('net', '/fr/', 'block'))
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules
  ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(host: Column, path: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(host, path), F.lit(blocks)).cast("int")


def _bits(host: Column, path: Column) -> Column:
    """The bits of a key inside its block."""
    h = F.xxhash64(path, host, F.lit("bits"))
    out = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        bit = F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        out = out.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return out


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all
    subdomains if the URL's path starts with the rule's; the longest rule wins, and of
    rules written alike the smallest verdict.  Pages that no rule fits get a null rule and
    ``default``; so do null URLs and those without ``://``, whose host and path are empty.
    Columns of ``pages`` with the added names are replaced.
    """
    rules = (rules.where(F.col("host").isNotNull() & F.col("path").isNotNull())
             .groupBy(F.col("host").alias("_host"), F.col("path").alias("_prefix"))
             .agg(F.min("verdict").alias("_verdict")))
    n_rules = rules.count()
    blocks = min(MAX_BLOCKS, max(64, n_rules))
    filter_blocks = (rules.groupBy(_block(F.col("_host"), F.col("_prefix"), blocks).alias("_block"))
                     .agg(F.bit_or(_bits(F.col("_host"), F.col("_prefix"))).alias("_word")))
    # One number per length of a rule's path, so at most as many as a URL has characters.
    lengths = [r[0] for r in rules.select(F.length("_prefix")).distinct().collect()]

    parts = pages.drop("host", "path", "rule", "verdict").withColumns(
        {"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    keys = (parts.select("host", "path").distinct()
            .select("host", "path", F.explode(parents).alias("_host"))
            .select("*", F.explode(F.array([F.lit(n) for n in lengths]).cast("array<int>")).alias("_length"))
            .where(F.length("path") >= F.col("_length"))
            .withColumn("_prefix", F.left("path", F.col("_length"))))
    possible = (keys.withColumn("_block", _block(F.col("_host"), F.col("_prefix"), blocks))
                .withColumn("_bits", _bits(F.col("_host"), F.col("_prefix")))
                .join(F.broadcast(filter_blocks), "_block")
                .where(F.col("_word").bitwiseAND(F.col("_bits")) == F.col("_bits")))
    fits = (possible.join(rules, ["_host", "_prefix"])
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length(F.concat("_host", "_prefix")).alias("size"),
                                F.concat("_host", "_prefix").alias("rule"),
                                F.col("_verdict").alias("verdict"))).alias("_best")))
    return (parts.join(fits, ["host", "path"], "left")
            .withColumn("rule", F.col("_best.rule"))
            .withColumn("verdict", F.coalesce("_best.verdict", F.lit(default)))
            .drop("_best"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of the language rules on every page's URL."""
    rules = spark.createDataFrame(LANGUAGE_RULES, "host string, path string, verdict string")
    return judge(read(spark, tables_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")
