"""Finding benchmark passages in documents by a prefix-filtered set join.

Every window of an item is a set of overlapping shingles.  A document that contains the
window contains all of them, so it is enough to look for one: the window's rarest shingle
over all documents.  The join on that prefix yields few candidates.  Length and position
bounds drop those that would not fit into the document, and the rest count only if every
shingle of the window stands at its place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairmatch.llm.corpus import lower_ascii, read, stored

#: Letters and digits of ASCII, and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
SHINGLE_WORDS = 5
#: The item side is broadcast up to this many shingles (16 bytes each), else shuffled.
MAX_BROADCAST_ROWS = 1_000_000

#: The same result in DuckDB SQL, for documents and benchmark registered under those names.
BENCHMARK_HITS_SQL = r"""
WITH doc_words AS (
  SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
         'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w FROM documents),
item_words AS (
  SELECT item_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
         'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w FROM benchmark),
windows AS (
  SELECT DISTINCT item_id, least(len(w), 10) AS size, array_to_string(w[i:i + 9], ' ') AS win
  FROM (SELECT item_id, w, unnest(range(1, greatest(len(w) - 9, 1) + 1)) AS i FROM item_words
        WHERE len(w) > 0)),
sizes AS (SELECT DISTINCT size FROM windows),
places AS (
  SELECT doc_id, size, unnest(range(1, len(w) - size + 2)) AS i, w FROM doc_words, sizes
  WHERE len(w) >= size),
hits AS (
  SELECT doc_id, i, p.size, item_id FROM places p JOIN windows v
  ON p.size = v.size AND array_to_string(w[i:i + p.size - 1], ' ') = win),
covered AS (
  SELECT doc_id, count(DISTINCT pos) AS n_hit
  FROM (SELECT doc_id, unnest(range(i, i + size)) AS pos FROM hits) GROUP BY doc_id),
items AS (
  SELECT doc_id, count(*) AS n_items, string_agg(item_id, ',' ORDER BY item_id) AS ids
  FROM (SELECT DISTINCT doc_id, item_id::VARCHAR AS item_id FROM hits) GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(ids, '')) AS items_sha256, coalesce(n_hit, 0) > 0 AS contaminated
FROM doc_words LEFT JOIN covered USING (doc_id) LEFT JOIN items USING (doc_id)
"""


def words(text: Column) -> Column:
    return F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def _runs(words_col: str, width: int) -> Column:
    """All runs of ``width`` words, in order; null for a shorter text.

    Words are taken one by one: ``slice`` would copy the whole text for each run.
    """
    starts = F.sequence(F.lit(0), F.size(words_col) - width)
    runs = F.transform(starts, lambda i: F.array(*[F.get(words_col, i + k) for k in range(width)]))
    return F.when(F.size(words_col) >= width, runs)


def _item_shingles(items: DataFrame, window_words: int, shingle_words: int) -> DataFrame:
    """One row per distinct window and shingle place: window, size, width, offset, code."""
    windows = (items.where(F.size("words") > 0)
               .select("item_id", F.explode_outer(F.coalesce(_runs("words", window_words), F.array("words"))).alias("words"))
               .select("item_id", F.size("words").alias("size"),
                       F.sha2(F.array_join("words", " "), 256).alias("window"), "words"))
    places = windows.dropDuplicates(["window"]).withColumn("width", F.least("size", F.lit(shingle_words)))
    offsets = F.sequence(F.lit(0), F.col("size") - F.col("width"))
    return windows.select("window", "item_id").distinct(), (
        places.select("window", "size", "width", "words", F.explode(offsets).alias("offset"))
        .select("window", "size", "width", "offset",
                F.xxhash64(F.slice("words", F.col("offset") + 1, F.col("width"))).alias("code")))


def item_hits(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS,
              shingle_words: int = SHINGLE_WORDS) -> tuple[DataFrame, DataFrame]:
    """(places, owners): where windows of ``items`` occur in ``docs``, and whose they are.

    ``places`` has the documents' ``doc_id`` and ``text_hash``, the 0-based word ``start``,
    the ``size`` in words and the ``window``; ``owners`` has ``window`` and ``item_id``.
    """
    items = items.select("item_id", words(F.col("text")).alias("words"))
    owners, shingles = _item_shingles(items, window_words, shingle_words)
    owners, shingles = stored(owners, "window_owners"), stored(shingles, "window_shingles")
    codes = shingles.select("width", "code").distinct()
    n_codes = codes.count()
    widths = [r[0] for r in codes.select("width").distinct().collect()]  # at most shingle_words
    tokenised = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                            words(F.col("text")).alias("words"), F.length("text").alias("_length"))
    found = []
    for width in widths:
        own = codes.where(F.col("width") == width).select("code")
        # Counted before the shingles are spread, or each of them would carry all words.  The outer
        # form keeps the optimiser from testing the list in a filter that cuts the text anew for each run.
        codes_in_order = F.transform(_runs("words", width), lambda run: F.xxhash64(run))
        at = (tokenised.select("doc_id", "text_hash", F.size("words").alias("n_words"), codes_in_order.alias("codes"))
              .select("doc_id", "text_hash", "n_words", F.posexplode_outer("codes").alias("pos", "code")))
        found.append(at.join(F.broadcast(own) if n_codes <= MAX_BROADCAST_ROWS else own, "code")
                     .withColumn("width", F.lit(width)))
    schema = "code long, doc_id long, text_hash long, n_words int, pos int, width int"
    found = stored(reduce(DataFrame.unionByName, found), "shared_shingles") if found else \
        docs.sparkSession.createDataFrame([], schema)

    rarity = found.groupBy("width", "code").agg(F.count(F.lit(1)).alias("n"))
    ranked = shingles.join(rarity, ["width", "code"], "left").fillna(0, ["n"])
    prefix = (ranked.groupBy("window", "size", "width")
              .agg(F.min(F.struct("n", "offset", "code")).alias("first"))
              .where(F.col("first.n") > 0)
              .select("window", "size", "width", F.col("first.offset").alias("offset"),
                      F.col("first.code").alias("code")))
    candidates = (found.join(prefix, ["width", "code"])
                  .withColumn("start", F.col("pos") - F.col("offset"))
                  .where((F.col("start") >= 0) & (F.col("start") + F.col("size") <= F.col("n_words")))
                  .select("doc_id", "text_hash", "start", "window", "size", "width"))
    wanted = candidates.join(shingles.select("window", "offset", "code"), "window").withColumn(
        "pos", F.col("start") + F.col("offset"))
    there = found.select("doc_id", "text_hash", "width", "pos", "code").distinct()
    places = (wanted.join(there, ["doc_id", "text_hash", "width", "pos", "code"])
              .groupBy("doc_id", "text_hash", "start", "window", "size", "width")
              .agg(F.countDistinct("offset").alias("n"))
              .where(F.col("n") == F.col("size") - F.col("width") + 1)
              .drop("n", "width"))
    return places, owners


def contamination(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit``, ``items``, ``contaminated``.

    ``n_hit`` counts the words inside any occurrence of a window: ``window_words``
    consecutive words of an item, or the whole item if it is shorter.  ``items`` lists the
    ids of items with occurring windows, sorted as text.  Null and empty texts have no
    words; items without words have no windows.  Rows that repeat an id are judged each by
    its own text, and so are rows without an id.  Without items, no document is contaminated.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    # Rows are told apart by hashes of id and text, which are never null.
    places, owners = item_hits(docs.withColumn("doc_id", F.xxhash64("doc_id")), items, window_words)
    places = stored(places, "item_places")
    row = ["doc_id", "text_hash"]
    before = Window.partitionBy(*row).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("size")
    covered = (places.select(*row, "start", end.alias("end")).distinct()
               .withColumn("reached", F.coalesce(F.max("end").over(before), F.lit(0)))
               .groupBy(*row).agg(F.sum(F.greatest(
                   F.lit(0), F.col("end") - F.greatest("start", "reached"))).alias("n_hit")))
    found = (places.select(*row, "window").distinct().join(owners, "window")
             .groupBy(*row).agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    hits = covered.join(found, row).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "n_hit", "items")
    counts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                         F.regexp_count("text", F.lit(WORD.replace(r"\x3A-\x60", r"\x3A-\x40\x5B-\x60")))
                         .cast("long").alias("n_words"))
    return (counts.join(hits, (F.xxhash64("doc_id") == F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.col("n_hit").isNotNull().alias("contaminated")))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in ``documents``: words hit, and a digest of the items found."""
    return contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
