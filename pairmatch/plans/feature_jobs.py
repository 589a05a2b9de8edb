"""Feature jobs: one pair similarity (or fitted statistic) per job, over the catalog.

Pair features are computed for the distinct ordered pairs of ``listing_pairs``, one row
per combination of the two listings' rows; unknown listings give 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairmatch.operators import encoding, features, items, metrics, numeric, pairs, tfidf
from pairmatch.operators.features import FeaturePipeline, PairFeature
from pairmatch.session import run_dir
from pairmatch.sources import files
from pairmatch.sources.catalog import Catalog


def pair_features(spark: SparkSession, tables_dir: str, names, distinct: bool = True,
                  keep=("left_id", "right_id")) -> DataFrame:
    """Distinct (or all) labelled pairs with the named features as columns."""
    cat = Catalog(spark, tables_dir)
    pipe = FeaturePipeline(names)
    fitted = pipe.fit(cat.pairs, cat.attributes)
    listings = files.stored(pipe.listing_table(fitted, cat.attributes, cat.text, cat.images),
                            run_dir(spark, "listings"))
    pair_rows = pairs.distinct_pairs(cat.pairs) if distinct else cat.pairs
    return pipe.transform(pair_rows, listings, fitted, keep=keep)


def category_similarity(spark, tables_dir):
    return pair_features(spark, tables_dir, ["category_sim"])


def attribute_key_overlap(spark, tables_dir):
    return pair_features(spark, tables_dir, ["key_overlap"])


def attribute_value_agreement(spark, tables_dir):
    return pair_features(spark, tables_dir, ["value_agreement"])


def article_match(spark, tables_dir):
    return pair_features(spark, tables_dir, ["article_match"])


def article_match_rate(spark, tables_dir):
    """Share of equal articles among matches and among non-matches (all pair rows)."""
    rows = pair_features(spark, tables_dir, ["article_match"], distinct=False,
                         keep=("left_id", "right_id", "target"))
    return metrics.article_match_rate(rows)


def name_embedding_cosine(spark, tables_dir):
    return pair_features(spark, tables_dir, ["name_cos"])


def name_embedding_concat(spark, tables_dir):
    return pair_features(spark, tables_dir, ["name_concat"]).withColumnRenamed("name_concat", "vec")


def image_similarity(spark, tables_dir):
    return pair_features(spark, tables_dir, ["main_image_cos", "extra_image_cos"])


def image_embedding_concat(spark, tables_dir):
    return pair_features(spark, tables_dir, ["image_concat"]).withColumnRenamed("image_concat", "vec")


def tfidf_cosine(spark, tables_dir):
    return pair_features(spark, tables_dir, ["tfidf_cos"])


def numeric_attribute_cosine(spark, tables_dir):
    return pair_features(spark, tables_dir, ["numeric_cos"])


def numeric_attribute_vectors(spark, tables_dir):
    return (pair_features(spark, tables_dir, ["numeric_vectors"])
            .withColumnRenamed("numeric_vectors", "vec"))


def compact_feature_vector(spark, tables_dir):
    """The compact preset as one double array per labelled pair row, target carried."""
    names = features.PRESETS["compact"]
    rows = pair_features(spark, tables_dir, names, distinct=False,
                         keep=("left_id", "right_id", "target"))
    return features.as_vector_array(rows, names).select("left_id", "right_id", "target",
                                                         "features")


def custom_feature(spark, tables_dir):
    """Example of the extension point: two user features from the pair key alone.

    ``self_pair`` flags a listing paired with itself; ``id_gap`` is the distance between
    the two ids (sellers often list copies of one product under nearby ids).
    """
    user = [
        PairFeature("self_pair", frozenset(), lambda fitted: (F.col("left_id") == F.col("right_id")).cast("int")),
        PairFeature("id_gap", frozenset(), lambda fitted: F.abs(F.col("left_id") - F.col("right_id"))),
    ]
    pipe = features.with_custom(FeaturePipeline([]), *user)
    return pipe.transform(Catalog(spark, tables_dir).pairs, None, features.Fitted(),
                          keep=("left_id", "right_id", "target"))


def tfidf_vectors(spark, tables_dir, max_terms: int = tfidf.MAX_TERMS):
    """Unit TF-IDF map of every listing_attributes row (vocabulary fitted on them)."""
    attrs = Catalog(spark, tables_dir).attributes
    rows = items.attribute_rows(attrs).select("item_id", "attr_row", "text")
    vocab = features._materialize(tfidf.fit_vocabulary(rows.select("text"), max_terms))
    return tfidf.with_weights(rows, vocab, "attr_row", out_col="weights").select("item_id", "weights")


def top_terms(spark, tables_dir, k: int = tfidf.MAX_TERMS):
    attrs = Catalog(spark, tables_dir).attributes
    docs = items.combined_text(attrs)
    return tfidf.top_terms(docs, k).select("rank", "term", "tf")


def fit_tfidf_vocabulary(spark, tables_dir, max_terms: int = tfidf.MAX_TERMS):
    """Fit the vocabulary and IDF weights, save them, and return the saved table."""
    attrs = Catalog(spark, tables_dir).attributes
    vocab = tfidf.fit_vocabulary(items.combined_text(attrs), max_terms)
    path = run_dir(spark, "tfidf_vocabulary")
    files.write_parquet(vocab, path)
    return spark.read.parquet(path)


def discover_numeric_attributes(spark, tables_dir):
    """Discover numeric keys, write the ``;`` list, and return keys with counts and slots."""
    attrs = Catalog(spark, tables_dir).attributes
    found = numeric.discover(attrs)
    path = run_dir(spark, "numeric_attributes")
    files.write_attribute_list(found, path)
    return files.read_attribute_list(spark, path)


def extract_numeric_attributes(spark, tables_dir):
    attrs = Catalog(spark, tables_dir).attributes
    keys = numeric.attribute_list(numeric.discover(attrs))
    return numeric.extract(attrs, keys)


def standardize_numeric_attributes(spark, tables_dir):
    cat = Catalog(spark, tables_dir)
    found = files.stored(numeric.discover(cat.attributes), run_dir(spark, "numeric_keys"))
    return numeric.standardize(cat.pairs, cat.attributes, found).drop("constant")


def encode_text(spark, tables_dir, make_encoder=None, dim: int = encoding.DEFAULT_DIM):
    """Encode every distinct listing name, description (or name) and combined text."""
    cat = Catalog(spark, tables_dir)
    text = items.fill_description(cat.text).join(cat.text.select("item_id", "name"), "item_id")
    sources = (text.select(F.lit("name").alias("field"), F.col("name").alias("text"))
               .unionByName(text.select(F.lit("description").alias("field"),
                                        F.col("description_or_name").alias("text")))
               .unionByName(items.combined_text(cat.attributes)
                            .select(F.lit("combined").alias("field"), "text")))
    encoded = encoding.encode_distinct(sources, "text", make_encoder, dim)
    return sources.distinct().join(encoded, "text").select("field", "text", "vec")


def encoded_text_similarity(spark, tables_dir):
    return pair_features(spark, tables_dir, ["encoded_name_cos", "encoded_description_cos"])


def encoded_text_concat(spark, tables_dir):
    return (pair_features(spark, tables_dir, ["encoded_text_concat"])
            .withColumnRenamed("encoded_text_concat", "vec"))


def encoded_attribute_similarity(spark, tables_dir):
    return pair_features(spark, tables_dir, ["encoded_text_cos"])


def encoded_attribute_concat(spark, tables_dir):
    return (pair_features(spark, tables_dir, ["encoded_attribute_concat"])
            .withColumnRenamed("encoded_attribute_concat", "vec"))


def grade_features(spark, tables_dir):
    """How well each feature alone tells matches from non-matches on the evaluation pairs.

    One row per feature: its PR-AUC when taken as a score, and its mean over matches and over
    other pairs.  Values are rounded to six decimals, so that equal ones tie.  Vocabulary and
    attribute statistics are those of the labelled training pairs.
    """
    cat = Catalog(spark, tables_dir)
    pipe = FeaturePipeline([*features.PRESETS["compact"], "article_match", "numeric_cos"])
    fitted = pipe.fit(cat.pairs, cat.attributes)
    listings = files.stored(pipe.listing_table(fitted, cat.attributes, cat.text, cat.images),
                            run_dir(spark, "listings"))
    rows = pipe.transform(cat.eval_labels.select("left_id", "right_id", "target"), listings, fitted)
    value = lambda n: F.struct(F.lit(n).alias("feature"), F.round(F.col(n).cast("double"), 6).alias("score"))
    cases = files.stored(
        rows.select("target", F.explode(F.array(*[value(n) for n in pipe.names])).alias("f"))
        .select("target", "f.*"), run_dir(spark, "feature_values"))
    means = cases.groupBy("feature").agg(
        F.avg(F.when(F.col("target") == 1, F.col("score"))).alias("match_mean"),
        F.avg(F.when(F.col("target") == 0, F.col("score"))).alias("other_mean"))
    return (spark.createDataFrame([(n,) for n in pipe.names], "feature string")
            .join(metrics.areas(cases, ["feature"]), "feature", "left").join(means, "feature", "left")
            .select("feature", F.coalesce("pr_auc", F.lit(0.0)).alias("pr_auc"), "match_mean", "other_mean"))


# Reference SQL (DuckDB, tables as views under their names) for the vector features.

_COSINE = """CASE WHEN {a} IS NULL OR {b} IS NULL OR len({a}) <> len({b}) THEN 0.0
     WHEN list_dot_product({a}::DOUBLE[], {a}::DOUBLE[]) = 0
       OR list_dot_product({b}::DOUBLE[], {b}::DOUBLE[]) = 0 THEN 0.0
     ELSE list_dot_product({a}::DOUBLE[], {b}::DOUBLE[])
          / (sqrt(list_dot_product({a}::DOUBLE[], {a}::DOUBLE[]))
             * sqrt(list_dot_product({b}::DOUBLE[], {b}::DOUBLE[]))) END"""

NAME_VECTOR_COSINE_SQL = """
WITH p AS (SELECT DISTINCT left_id, right_id FROM listing_pairs)
SELECT p.left_id, p.right_id, """ + _COSINE.format(a="l.name_vec", b="r.name_vec") + """ AS name_cos
FROM p LEFT JOIN listing_text l ON l.item_id = p.left_id
LEFT JOIN listing_text r ON r.item_id = p.right_id
"""

IMAGE_COSINES_SQL = """
WITH p AS (SELECT DISTINCT left_id, right_id FROM listing_pairs),
j AS (SELECT p.left_id, p.right_id, l.main_image[1] AS lm, r.main_image[1] AS rm,
             coalesce(l.extra_images, []::FLOAT[][]) AS le,
             coalesce(r.extra_images, []::FLOAT[][]) AS re
      FROM p LEFT JOIN listing_images l ON l.item_id = p.left_id
      LEFT JOIN listing_images r ON r.item_id = p.right_id),
c AS (SELECT *, """ + _COSINE.format(a="lm", b="rm") + """ AS main_image_cos FROM j)
SELECT left_id, right_id, main_image_cos,
       CASE WHEN len(le) > 0 AND len(re) > 0
            THEN list_max(flatten(list_transform(le, lambda x: list_transform(re, lambda y: """ \
    + _COSINE.format(a="x", b="y") + """))))
            ELSE main_image_cos END AS extra_image_cos
FROM c
"""


# Reference SQL (DuckDB, tables as views under their names) for the feature jobs that
# plain SQL can state.  A repeated JSON key keeps its last value, so the article is read
# at the last position of its key.

ARTICLE_OF_ROW = """
CASE WHEN list_position(list_reverse(json_keys(attributes)), 'Артикул') IS NULL THEN 'undef'
     ELSE coalesce(lower(CASE json_type(v) WHEN 'ARRAY' THEN json_extract_string(v, '$[0]')
                                           WHEN 'NULL' THEN NULL
                                           WHEN 'VARCHAR' THEN json_extract_string(v, '$')
                                           ELSE v::VARCHAR END), 'undef')
END
"""

LISTING_ARTICLES_SQL = f"""
WITH a AS (
  SELECT item_id, attributes,
         json_extract(attributes, '$.*')[len(json_keys(attributes)) + 1
           - list_position(list_reverse(json_keys(attributes)), 'Артикул')] AS v
  FROM listing_attributes)
SELECT item_id, {ARTICLE_OF_ROW} AS article FROM a
"""

PAIR_SIDES_SQL = """
WITH p AS (SELECT DISTINCT left_id, right_id FROM listing_pairs)
SELECT p.left_id, p.right_id,
       l.categories AS lc, r.categories AS rc, l.attributes AS la, r.attributes AS ra
FROM p
LEFT JOIN listing_attributes l ON l.item_id = p.left_id
LEFT JOIN listing_attributes r ON r.item_id = p.right_id
"""

ARTICLE_MATCH_SQL = f"""
WITH s AS ({PAIR_SIDES_SQL}),
a AS (
  SELECT left_id, right_id,
    (SELECT {ARTICLE_OF_ROW} FROM (SELECT la AS attributes,
        json_extract(la, '$.*')[len(json_keys(la)) + 1
          - list_position(list_reverse(json_keys(la)), 'Артикул')] AS v)) AS l_article,
    (SELECT {ARTICLE_OF_ROW} FROM (SELECT ra AS attributes,
        json_extract(ra, '$.*')[len(json_keys(ra)) + 1
          - list_position(list_reverse(json_keys(ra)), 'Артикул')] AS v)) AS r_article
  FROM s)
SELECT left_id, right_id,
       CASE WHEN l_article = r_article AND l_article <> 'undef' THEN 1 ELSE 0 END AS article_match
FROM a
"""

CATEGORY_SIMILARITY_SQL = f"""
WITH s AS ({PAIR_SIDES_SQL})
SELECT left_id, right_id,
       CASE WHEN coalesce(len(json_keys(lc)), 0) = 0 THEN 0.0
            ELSE len(list_filter(json_keys(lc), lambda k:
                   json_extract_string(rc, '$."' || k || '"')
                   = json_extract_string(lc, '$."' || k || '"')))::DOUBLE
                 / len(json_keys(lc)) END AS category_sim
FROM s
"""

ATTRIBUTE_KEY_OVERLAP_SQL = f"""
WITH s AS ({PAIR_SIDES_SQL}),
k AS (
  SELECT left_id, right_id, ra,
         list_distinct(coalesce(json_keys(la), [])) AS lk,
         list_distinct(coalesce(json_keys(ra), [])) AS rk
  FROM s)
SELECT left_id, right_id,
       CASE WHEN len(list_distinct(list_concat(lk, rk))) = 0 THEN 0.0
            ELSE len(list_filter(lk, lambda x:
                   CASE json_type(json_extract(ra, '$."' || x || '"'))
                        WHEN 'ARRAY' THEN json_array_length(json_extract(ra, '$."' || x || '"')) > 0
                        WHEN 'NULL' THEN false
                        ELSE json_extract(ra, '$."' || x || '"') IS NOT NULL END))::DOUBLE
                 / len(list_distinct(list_concat(lk, rk))) END AS key_overlap
FROM k
"""

# Tokens of each listing_attributes row's combined text.  Tokens never span two values,
# so each category value and each attribute value (a repeated key counts once, with its
# last value) is tokenised on its own.
DOCUMENT_TOKENS_SQL = r"""
WITH d AS (
  SELECT row_number() OVER () AS doc, item_id, categories, attributes,
         json_keys(attributes) AS ak, json_extract(attributes, '$.*') AS av
  FROM listing_attributes),
vals AS (
  SELECT doc, item_id,
         list_concat(
           coalesce(json_extract_string(categories, '$.*'), []),
           flatten(coalesce(list_transform(
             list_filter(list_zip(ak, av, range(1, len(ak) + 1)), lambda e:
               len(ak) + 1 - list_position(list_reverse(ak), e[1]) = e[3]),
             lambda e: CASE json_type(e[2])
                         WHEN 'ARRAY' THEN json_extract_string(e[2], '$[*]')
                         WHEN 'NULL' THEN []::VARCHAR[]
                         WHEN 'VARCHAR' THEN [json_extract_string(e[2], '$')]
                         ELSE [e[2]::VARCHAR] END), []))) AS vs
  FROM d)
SELECT doc, item_id, unnest(regexp_extract_all(lower(v), '[\p{L}\p{N}_]{2,}')) AS term
FROM (SELECT doc, item_id, unnest(vs) AS v FROM vals)
"""

TOP_TERMS_SQL = f"""
WITH t AS ({DOCUMENT_TOKENS_SQL}),
s AS (SELECT term, count(*) AS tf FROM t GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY tf DESC, term) AS INTEGER) AS rank, term, tf
FROM s ORDER BY tf DESC, term LIMIT 3000
"""

TFIDF_VOCABULARY_SQL = f"""
WITH t AS ({DOCUMENT_TOKENS_SQL}),
s AS (SELECT term, count(*) AS tf, count(DISTINCT doc) AS df FROM t GROUP BY term),
n AS (SELECT count(*) AS n FROM listing_attributes),
top AS (SELECT * FROM s ORDER BY tf DESC, term LIMIT 3000)
SELECT term, tf, df, ln((1 + n) / (1 + df)) + 1 AS idf FROM top, n
"""

# Numeric attributes.  Each row's attribute entries with their untrimmed first value;
# a repeated key keeps its first position and last value.
FIRST_VALUES_SQL = """
WITH d AS (
  SELECT item_id, attributes, json_keys(attributes) AS ak, json_extract(attributes, '$.*') AS av
  FROM listing_attributes WHERE json_valid(attributes) AND json_type(attributes) = 'OBJECT'),
k AS (SELECT *, unnest(range(1, len(ak) + 1)) AS i FROM d)
SELECT item_id, attributes, i AS key_pos, ak[i] AS attribute,
       CASE json_type(v) WHEN 'ARRAY' THEN json_extract_string(v, '$[0]')
                         WHEN 'VARCHAR' THEN json_extract_string(v, '$')
                         WHEN 'NULL' THEN NULL
                         ELSE v::VARCHAR END AS first
FROM (SELECT *, av[len(ak) + 1 - list_position(list_reverse(ak), ak[i])] AS v FROM k)
WHERE list_position(ak, ak[i]) = i
"""

NUMERIC_ATTRIBUTES_SQL = rf"""
WITH f AS (
  SELECT *, regexp_full_match(first, '[0-9]+(\.[0-9]+)?') AS numeric
  FROM ({FIRST_VALUES_SQL}) WHERE attribute <> 'Артикул' AND first IS NOT NULL),
g AS (
  SELECT attribute, count(*) FILTER (WHERE numeric) AS cnt,
         min({{'o': item_id, 't': attributes, 'p': key_pos}}) FILTER (WHERE numeric) AS first_num,
         max({{'o': item_id, 't': attributes}}) FILTER (WHERE NOT numeric) AS last_other
  FROM f GROUP BY attribute)
SELECT attribute, cnt,
       CAST(row_number() OVER (ORDER BY first_num, attribute) - 1 AS INTEGER) AS slot
FROM g
WHERE cnt > 0
  AND (last_other IS NULL OR last_other < {{'o': first_num.o, 't': first_num.t}})
"""

NUMERIC_ROW_VALUES_SQL = rf"""
WITH disc AS ({NUMERIC_ATTRIBUTES_SQL}),
rows AS (SELECT row_number() OVER () AS doc, item_id, attributes FROM listing_attributes),
fv AS (
  SELECT r.doc, f.attribute,
         regexp_replace(f.first, '^\s+|\s+$', '', 'g') AS v
  FROM rows r JOIN ({FIRST_VALUES_SQL}) f
    ON f.item_id = r.item_id AND f.attributes = r.attributes)
SELECT r.doc, r.item_id, d.attribute, d.slot,
       CASE WHEN regexp_full_match(fv.v, '[0-9]+(\.[0-9]+)?') THEN fv.v::DOUBLE ELSE 0.0 END AS value
FROM rows r CROSS JOIN disc d
LEFT JOIN (SELECT DISTINCT doc, attribute, v FROM fv) fv
  ON fv.doc = r.doc AND fv.attribute = d.attribute
"""

NUMERIC_VALUES_SQL = f"""
SELECT item_id, attribute, slot, value FROM ({NUMERIC_ROW_VALUES_SQL})
"""

NUMERIC_STATISTICS_SQL = f"""
WITH x AS ({NUMERIC_VALUES_SQL}),
disc AS ({NUMERIC_ATTRIBUTES_SQL}),
sides AS (
  SELECT item_id, count(*) AS sides
  FROM (SELECT left_id AS item_id FROM listing_pairs UNION ALL SELECT right_id FROM listing_pairs)
  GROUP BY item_id),
pop AS (
  SELECT s.sides, d.attribute, d.slot, coalesce(x.value, 0.0) AS v
  FROM sides s CROSS JOIN disc d
  LEFT JOIN x ON x.item_id = s.item_id AND x.attribute = d.attribute),
m AS (SELECT attribute, slot, sum(sides * v) / sum(sides) AS mean FROM pop GROUP BY attribute, slot),
s AS (
  SELECT pop.attribute, pop.slot, m.mean,
         sqrt(sum(pop.sides * (pop.v - m.mean) * (pop.v - m.mean)) / sum(pop.sides)) AS std
  FROM pop JOIN m USING (attribute, slot) GROUP BY pop.attribute, pop.slot, m.mean)
SELECT attribute, slot, mean, std, CASE WHEN std = 0 THEN 1.0 ELSE std END AS scale FROM s
"""

# Standardised vector of each attribute row (slot order) and of an unknown listing.
NUMERIC_PAIR_VECTORS_SQL = f"""
WITH st AS ({NUMERIC_STATISTICS_SQL}),
rv AS ({NUMERIC_ROW_VALUES_SQL}),
vec AS (
  SELECT rv.doc, rv.item_id, list((rv.value - st.mean) / st.scale ORDER BY rv.slot) AS z
  FROM rv JOIN st USING (attribute, slot) GROUP BY rv.doc, rv.item_id),
missing AS (SELECT coalesce(list((0.0 - mean) / scale ORDER BY slot), []) AS z FROM st),
p AS (SELECT DISTINCT left_id, right_id FROM listing_pairs)
SELECT p.left_id, p.right_id,
       coalesce(l.z, (SELECT z FROM missing)) AS lz,
       coalesce(r.z, (SELECT z FROM missing)) AS rz
FROM p
LEFT JOIN vec l ON l.item_id = p.left_id
LEFT JOIN vec r ON r.item_id = p.right_id
"""

NUMERIC_COSINE_SQL = f"""
WITH v AS ({NUMERIC_PAIR_VECTORS_SQL}),
n AS (
  SELECT left_id, right_id,
         list_sum(list_transform(lz, lambda x: x * x)) AS sl,
         list_sum(list_transform(rz, lambda x: x * x)) AS sr,
         list_sum(list_transform(list_zip(lz, rz), lambda e: e[1] * e[2])) AS d
  FROM v)
SELECT left_id, right_id,
       CASE WHEN abs(sl) > 1e-12 AND abs(sr) > 1e-12 THEN d / (sqrt(sl) * sqrt(sr))
            ELSE 0.0 END AS numeric_cos
FROM n
"""

NUMERIC_VECTORS_SQL = f"""
SELECT left_id, right_id, list_concat(lz, rz) AS vec FROM ({NUMERIC_PAIR_VECTORS_SQL})
"""

NAME_VECTOR_CONCAT_SQL = """
WITH p AS (SELECT DISTINCT left_id, right_id FROM listing_pairs),
z AS (SELECT list_transform(range(64), lambda i: 0.0) AS zeros)
SELECT p.left_id, p.right_id,
       list_concat(coalesce(l.name_vec::DOUBLE[], z.zeros), coalesce(r.name_vec::DOUBLE[], z.zeros)) AS vec
FROM p CROSS JOIN z
LEFT JOIN listing_text l ON l.item_id = p.left_id
LEFT JOIN listing_text r ON r.item_id = p.right_id
"""

IMAGE_VECTOR_CONCAT_SQL = """
WITH p AS (SELECT DISTINCT left_id, right_id FROM listing_pairs),
z AS (SELECT list_transform(range(128), lambda i: 0.0) AS zeros),
i AS (SELECT item_id, main_image[1]::DOUBLE[] AS main,
             coalesce(extra_images[1], main_image[1])::DOUBLE[] AS extra
      FROM listing_images)
SELECT p.left_id, p.right_id,
       list_concat(coalesce(l.main, z.zeros), coalesce(r.main, z.zeros),
                   coalesce(l.extra, z.zeros), coalesce(r.extra, z.zeros)) AS vec
FROM p CROSS JOIN z
LEFT JOIN i l ON l.item_id = p.left_id
LEFT JOIN i r ON r.item_id = p.right_id
"""

ARTICLE_MATCH_RATE_SQL = ARTICLE_MATCH_SQL.replace(
    "SELECT DISTINCT left_id, right_id FROM listing_pairs",
    "SELECT left_id, right_id, target FROM listing_pairs").replace(
    "SELECT p.left_id, p.right_id,", "SELECT p.left_id, p.right_id, p.target,").replace(
    "SELECT left_id, right_id,\n    (SELECT", "SELECT left_id, right_id, target,\n    (SELECT").replace(
    "SELECT left_id, right_id,\n       CASE WHEN l_article",
    "SELECT target,\n       CASE WHEN l_article")
ARTICLE_MATCH_RATE_SQL = f"""
SELECT target, count(*) AS pairs, avg(article_match) AS match_rate
FROM ({ARTICLE_MATCH_RATE_SQL}) GROUP BY target
"""

TFIDF_COSINE_SQL = f"""
WITH t AS ({DOCUMENT_TOKENS_SQL}),
n AS (SELECT count(*) AS n FROM listing_attributes),
s AS (SELECT term, count(*) AS tf, count(DISTINCT doc) AS df FROM t GROUP BY term),
v AS (SELECT term, ln((1 + n) / (1 + df)) + 1 AS idf
      FROM (SELECT * FROM s ORDER BY tf DESC, term LIMIT 3000), n),
c AS (SELECT doc, term, count(*) AS cnt FROM t GROUP BY doc, term),
w0 AS (SELECT c.doc, c.term, c.cnt * v.idf AS x FROM c JOIN v USING (term)),
w AS (SELECT doc, term, x / sqrt(sum(x * x) OVER (PARTITION BY doc)) AS w FROM w0),
docs AS (SELECT row_number() OVER () AS doc, item_id FROM listing_attributes),
p AS (SELECT DISTINCT left_id, right_id FROM listing_pairs),
sides AS (
  SELECT p.left_id, p.right_id, l.doc AS ld, r.doc AS rd
  FROM p LEFT JOIN docs l ON l.item_id = p.left_id LEFT JOIN docs r ON r.item_id = p.right_id),
dots AS (SELECT a.doc AS ld, b.doc AS rd, sum(a.w * b.w) AS d
         FROM w a JOIN w b ON a.term = b.term GROUP BY a.doc, b.doc)
SELECT sides.left_id, sides.right_id, coalesce(dots.d, 0.0) AS tfidf_cos
FROM sides LEFT JOIN dots ON dots.ld = sides.ld AND dots.rd = sides.rd
"""
