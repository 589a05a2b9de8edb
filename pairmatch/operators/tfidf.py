"""TF-IDF over the listings' combined text.

Each ``listing_attributes`` row is one document.  Tokens are lower-cased runs of two or
more word characters.  The vocabulary keeps the ``max_terms`` terms with the largest total
count (ties by term), and ``idf = ln((1 + n) / (1 + df)) + 1`` for ``n`` documents.  A
document's vector holds ``count * idf`` for vocabulary terms, scaled to unit length, and
is kept sparse as a ``map<string,double>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairmatch.functions import text, vectors

MAX_TERMS = 3000
def empty_weights() -> Column:
    return F.create_map().cast("map<string,double>")


def term_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``term, tf, df``: total occurrences and number of documents containing each term."""
    words = docs.select(text.tokens(F.col(text_col)).alias("words"))
    # Each word counts as one use, and once more, as a document, where it is new to the text.
    uses = F.transform("words", lambda w: F.struct(w.alias("term"), F.lit(1).alias("tf"), F.lit(0).alias("df")))
    texts = F.transform(F.array_distinct("words"),
                        lambda w: F.struct(w.alias("term"), F.lit(0).alias("tf"), F.lit(1).alias("df")))
    return words.select(F.explode(F.concat(uses, texts)).alias("o")).groupBy(F.col("o.term").alias("term")).agg(
        F.sum("o.tf").alias("tf"), F.sum("o.df").alias("df"))


def top_terms(docs: DataFrame, k: int = MAX_TERMS, text_col: str = "text") -> DataFrame:
    """The ``k`` most frequent terms, ``rank`` from 1, ties by term."""
    top = term_statistics(docs, text_col).orderBy(F.desc("tf"), F.asc("term")).limit(k)
    return top.select(
        F.row_number().over(_rank_window()).cast("int").alias("rank"), "term", "tf", "df")


def _rank_window():
    from pyspark.sql import Window
    # At most k rows reach this window.
    return Window.orderBy(F.desc("tf"), F.asc("term"))


def fit_vocabulary(docs: DataFrame, max_terms: int = MAX_TERMS,
                   text_col: str = "text") -> DataFrame:
    """``term, tf, df, idf`` for the kept vocabulary (at most ``max_terms`` rows)."""
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    top = term_statistics(docs, text_col).orderBy(F.desc("tf"), F.asc("term")).limit(max_terms)
    idf = F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    return top.select("term", "tf", "df", idf.alias("idf"))


def weights(docs: DataFrame, vocabulary: DataFrame, key_col: str,
            text_col: str = "text") -> DataFrame:
    """``key_col, weights`` for documents holding at least one vocabulary term.

    The vocabulary is broadcast; it is bounded by ``max_terms`` rows.  Rows that share a key
    hold the same text, and so get the same weights.
    """
    words = docs.select(key_col, F.explode(text.tokens(F.col(text_col))).alias("term"))
    scored = (words.join(F.broadcast(vocabulary.select("term", "idf")), "term")
              .groupBy(key_col, "term").agg((F.count(F.lit(1)) * F.first("idf")).alias("w")))
    grouped = scored.groupBy(key_col).agg(
        F.collect_list(F.struct("term", "w")).alias("ws"),
        F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    unit = F.map_from_entries(F.transform(
        "ws", lambda e: F.struct(e["term"], e["w"] / F.col("norm"))))
    return grouped.select(key_col, unit.alias("weights"))


def with_weights(docs: DataFrame, vocabulary: DataFrame, key_col: str,
                 text_col: str = "text", out_col: str = "tfidf") -> DataFrame:
    """``docs`` plus the TF-IDF map of each row (empty when no vocabulary term occurs)."""
    w = weights(docs, vocabulary, key_col, text_col).withColumnRenamed("weights", out_col)
    return (docs.join(w, key_col, "left")
            .withColumn(out_col, F.coalesce(F.col(out_col), empty_weights())))


def cosine(left: Column, right: Column) -> Column:
    """Dot product of two unit TF-IDF maps; 0 when either is empty or missing."""
    products = F.map_zip_with(
        F.coalesce(left, empty_weights()), F.coalesce(right, empty_weights()),
        lambda k, a, b: F.coalesce(a * b, vectors.zero()))
    return F.aggregate(F.map_values(products), vectors.zero(), lambda acc, x: acc + x)
