"""Pair features, their presets and the feature pipeline (the one extension point).

A ``PairFeature`` names the listing tables and fitted statistics it needs and builds its
value as a Column over enriched pairs.  ``FeaturePipeline`` fits what its features need
(vocabulary, numeric statistics), prepares each listing once, enriches the pairs with a
skew-safe join and adds the feature columns in order.  Users add features by passing
their own ``PairFeature`` objects; nothing else has to change.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairmatch.functions import vectors
from pairmatch.operators import encoding, items, numeric, pairs, similarity, tfidf

ATTRIBUTES, TEXT, IMAGES = "attributes", "text", "images"
NAME_WIDTH = 64
IMAGE_WIDTH = 128


@dataclass
class Fitted:
    """Statistics fitted on training data and reused when scoring."""
    vocabulary: DataFrame | None = None
    numeric: numeric.NumericAttributes | None = None
    encoder: Callable | None = None
    encoder_dim: int = encoding.DEFAULT_DIM
    image_width: int = IMAGE_WIDTH
    name_width: int = NAME_WIDTH


@dataclass(frozen=True)
class PairFeature:
    """One named feature column (scalar or vector) computed from enriched pairs."""
    name: str
    tables: frozenset
    build: Callable[[Fitted], Column]
    needs: frozenset = frozenset()
    width: Callable[[Fitted], int] = field(default=lambda fitted: 1)
    #: Prepared listing columns that the value reads; None keeps all of them.
    columns: frozenset | None = None


def _f(name, tables, columns, build, needs=(), width=None):
    return PairFeature(name, frozenset(tables), build, frozenset(needs),
                       width or (lambda fitted: 1), frozenset(columns.split()))


def _enc_cos(col):
    return lambda fitted: vectors.cosine(F.col("l_" + col), F.col("r_" + col))


def _concat(*parts):
    return F.concat(*parts)


FEATURES = {
    "tfidf_cos": _f("tfidf_cos", [ATTRIBUTES], "tfidf",
                    lambda fitted: tfidf.cosine(F.col("l_tfidf"), F.col("r_tfidf")), ["tfidf"]),
    "category_sim": _f("category_sim", [ATTRIBUTES], "cat_map",
        lambda fitted: similarity.category_similarity(
            F.col("l_cat_map"), F.col("r_cat_map"))),
    "key_overlap": _f("key_overlap", [ATTRIBUTES], "attr_map",
        lambda fitted: similarity.attribute_key_overlap(
            F.col("l_attr_map"), F.col("r_attr_map"))),
    "value_agreement": _f("value_agreement", [ATTRIBUTES], "clean_map",
                          lambda fitted: similarity.attribute_value_agreement(
                              F.col("l_clean_map"), F.col("r_clean_map"))),
    "article_match": _f("article_match", [ATTRIBUTES], "article",
        lambda fitted: similarity.article_match(
            F.col("l_article"), F.col("r_article"))),
    "numeric_cos": _f("numeric_cos", [ATTRIBUTES], "num",
        lambda fitted: numeric.cosine(F.col("l_num"), F.col("r_num"), fitted.numeric), ["numeric"]),
    "numeric_vectors": _f("numeric_vectors", [ATTRIBUTES], "num",
        lambda fitted: _concat(
            numeric.standardized(F.col("l_num"), fitted.numeric),
            numeric.standardized(F.col("r_num"), fitted.numeric)), ["numeric"],
        lambda fitted: 2 * fitted.numeric.width),
    "name_cos": _f("name_cos", [TEXT], "name_vec name_norm",
        lambda fitted: similarity.name_cosine()),
    "name_concat": _f("name_concat", [TEXT], "name_vec",
        lambda fitted: _concat(
            similarity.vector_or_zeros(F.col("l_name_vec"), fitted.name_width),
            similarity.vector_or_zeros(F.col("r_name_vec"), fitted.name_width)),
        width=lambda fitted: 2 * fitted.name_width),
    "main_image_cos": _f("main_image_cos", [IMAGES], "main_vec main_norm",
        lambda fitted: similarity.main_image_cosine()),
    "extra_image_cos": _f("extra_image_cos", [IMAGES], "extras extra_norms main_vec main_norm",
        lambda fitted: similarity.extra_image_cosine()),
    "image_concat": _f("image_concat", [IMAGES], "main_vec first_extra",
        lambda fitted: _concat(
            similarity.vector_or_zeros(F.col("l_main_vec"), fitted.image_width),
            similarity.vector_or_zeros(F.col("r_main_vec"), fitted.image_width),
            similarity.vector_or_zeros(F.col("l_first_extra"), fitted.image_width),
            similarity.vector_or_zeros(F.col("r_first_extra"), fitted.image_width)),
        width=lambda fitted: 4 * fitted.image_width),
    "encoded_name_cos": _f("encoded_name_cos", [TEXT], "name_enc", _enc_cos("name_enc"), ["encoder"]),
    "encoded_description_cos": _f("encoded_description_cos", [TEXT], "desc_enc", _enc_cos("desc_enc"),
                                  ["encoder"]),
    "encoded_text_cos": _f("encoded_text_cos", [ATTRIBUTES], "text_enc", _enc_cos("text_enc"), ["encoder"]),
    "encoded_text_concat": _f("encoded_text_concat", [TEXT], "name_enc desc_enc",
        lambda fitted: _concat(
            *[similarity.vector_or_zeros(F.col(side + col), fitted.encoder_dim)
              for side, col in (("l_", "name_enc"), ("r_", "name_enc"),
                                ("l_", "desc_enc"), ("r_", "desc_enc"))]),
        ["encoder"], lambda fitted: 4 * fitted.encoder_dim),
    "encoded_attribute_concat": _f("encoded_attribute_concat", [ATTRIBUTES], "text_enc",
        lambda fitted: _concat(
            similarity.vector_or_zeros(F.col("l_text_enc"), fitted.encoder_dim),
            similarity.vector_or_zeros(F.col("r_text_enc"), fitted.encoder_dim)),
        ["encoder"], lambda fitted: 2 * fitted.encoder_dim),
}

# Feature presets, in output order.
PRESETS = {
    "compact": ["tfidf_cos", "category_sim", "key_overlap", "value_agreement", "name_cos",
                "main_image_cos", "extra_image_cos"],
    "default": ["numeric_cos", "article_match", "category_sim", "key_overlap",
                "value_agreement", "main_image_cos", "extra_image_cos",
                "encoded_name_cos", "encoded_description_cos", "encoded_text_cos"],
    "raw_embeddings": ["name_concat", "image_concat"],
    "wide": ["numeric_vectors", "article_match", "tfidf_cos", "category_sim", "key_overlap",
             "value_agreement", "name_cos", "main_image_cos", "extra_image_cos",
             "name_concat", "image_concat"],
}


def resolve(features) -> list:
    """Preset name, or a list of feature names and ``PairFeature`` objects."""
    if isinstance(features, str):
        features = PRESETS[features]
    return [FEATURES[f] if isinstance(f, str) else f for f in features]


class FeaturePipeline:
    """Fits, prepares listings, enriches pairs and adds feature columns in order."""

    def __init__(self, features="compact", max_terms: int = tfidf.MAX_TERMS,
                 make_encoder=None, encoder_dim: int = encoding.DEFAULT_DIM,
                 article_key: str = items.ARTICLE_KEY):
        self.features = resolve(features)
        self.max_terms = max_terms
        self.make_encoder = make_encoder
        self.encoder_dim = encoder_dim
        self.article_key = article_key

    @property
    def names(self) -> list:
        return [f.name for f in self.features]

    @property
    def tables(self) -> set:
        return set().union(*[f.tables for f in self.features])

    @property
    def needs(self) -> set:
        return set().union(*[f.needs for f in self.features])

    @property
    def columns(self) -> set | None:
        """Prepared listing columns the features read; None if one doesn't say."""
        if any(f.columns is None for f in self.features):
            return None
        return set().union(*[f.columns for f in self.features])

    def _reads(self, column: str) -> bool:
        """Whether a feature reads a prepared listing column.  One that doesn't say which
        it reads gets the encoded ones only if it needs the encoder."""
        return any(column in f.columns if f.columns is not None
                   else "encoder" in f.needs or not column.endswith("_enc") for f in self.features)

    def fit(self, train_pairs: DataFrame, attributes: DataFrame,
            corpus: DataFrame | None = None) -> Fitted:
        """Fit what the features need: the vocabulary and the numeric-key list on
        ``corpus`` (attribute rows; default ``attributes``), and the numeric statistics
        over the sides of ``train_pairs``."""
        fitted = Fitted(encoder=self.make_encoder, encoder_dim=self.encoder_dim)
        corpus = attributes if corpus is None else corpus
        if "tfidf" in self.needs:
            docs = items.combined_text(corpus).select("text")
            fitted.vocabulary = _materialize(tfidf.fit_vocabulary(docs, self.max_terms))
        if "numeric" in self.needs:
            fitted.numeric = numeric.fit(train_pairs, attributes, discover_from=corpus,
                                         exclude_key=self.article_key)
        return fitted

    def listing_table(self, fitted: Fitted, attributes: DataFrame | None = None,
                      text: DataFrame | None = None, images: DataFrame | None = None,
                      keep_raw: bool = False) -> DataFrame:
        """One row per listing (and per combination of its rows) with the prepared columns
        that the features read.

        With ``keep_raw`` the stored columns of all three tables are kept as well
        (``categories``, ``attributes``, ``name``, ``description``, ``name_vec``,
        ``main_image``, ``extra_images`` with null extras as an empty list) together with
        ``attr_key``, a hash of the attribute row, so enriched pairs can be stored and
        later features computed from them.  Image vectors are then left to ``items.image_vectors``.
        """
        parts = []
        needs = self.needs
        if keep_raw:
            attributes = attributes.select(
                "item_id", "categories", "attributes",
                F.xxhash64("categories", "attributes").alias("attr_key"),
                F.col("categories").alias("raw_categories"),
                F.col("attributes").alias("raw_attributes"))
        if ATTRIBUTES in self.tables or keep_raw:
            rows = items.attribute_rows(attributes, self.article_key)
            if "tfidf" in needs:
                rows = tfidf.with_weights(rows, fitted.vocabulary, "attr_row")
            if "numeric" in needs:
                rows = numeric.with_values(rows, fitted.numeric)
            if self._reads("text_enc"):
                rows = encoding.encode(rows, "text", "text_enc", fitted.encoder, fitted.encoder_dim)
            if keep_raw:
                rows = (rows.withColumnRenamed("raw_categories", "categories")
                        .withColumnRenamed("raw_attributes", "attributes"))
            parts.append(rows if self.columns and "text" in self.columns else rows.drop("text"))
        if TEXT in self.tables or keep_raw:
            t = items.text_rows(text)
            for source, encoded in (("name", "name_enc"), ("description_or_name", "desc_enc")):
                if self._reads(encoded):
                    t = encoding.encode(t, source, encoded, fitted.encoder, fitted.encoder_dim)
            asked = self.columns or set()
            parts.append(t.drop("description_or_name") if keep_raw else t.drop(
                *({"name", "description", "description_or_name"} - asked)))
        if IMAGES in self.tables or keep_raw:
            parts.append(items.image_rows(images, keep_raw))
        listings = pairs.join_listing_tables(*parts)
        if keep_raw or self.columns is None:
            return listings
        return listings.select("item_id", *sorted(self.columns))

    def transform(self, pair_rows: DataFrame, listings: DataFrame, fitted: Fitted,
                  keep=("left_id", "right_id", "target")) -> DataFrame:
        """Enrich ``pair_rows`` and return ``keep`` columns plus one column per feature.

        Features that need no listing table are computed on the pairs as given, with no
        join (``listings`` may then be None)."""
        enriched = pairs.enrich(pair_rows, listings) if self.tables else pair_rows
        keep = [c for c in keep if c in pair_rows.columns]
        extra = [c for c in pair_rows.columns if c not in keep and c not in ("left_id", "right_id")]
        return enriched.select(*keep, *extra,
                               *[f.build(fitted).alias(f.name) for f in self.features])

    def widths(self, fitted: Fitted) -> list:
        return [f.width(fitted) for f in self.features]


def _materialize(df: DataFrame) -> DataFrame:
    """Compute a small fitted table once and keep it as a local relation.

    Only for tables with a proven size bound (the vocabulary has at most ``max_terms``
    rows)."""
    spark = df.sparkSession
    rows = df.collect()
    return spark.createDataFrame(rows, df.schema)


def as_vector_array(df: DataFrame, names, out: str = "features") -> DataFrame:
    """Pack scalar and vector feature columns (in ``names`` order) into one double array."""
    parts = []
    for n in names:
        dtype = df.schema[n].dataType.simpleString()
        parts.append(F.col(n).cast("array<double>") if dtype.startswith("array")
                     else F.array(F.col(n).cast("double")))
    return df.withColumn(out, F.concat(*parts))


def with_custom(pipeline: FeaturePipeline, *extra: PairFeature) -> FeaturePipeline:
    """A pipeline with user features appended after the existing ones."""
    p = replace_pipeline(pipeline)
    p.features = p.features + list(extra)
    return p


def replace_pipeline(pipeline: FeaturePipeline) -> FeaturePipeline:
    p = FeaturePipeline.__new__(FeaturePipeline)
    p.__dict__.update(pipeline.__dict__)
    p.features = list(pipeline.features)
    return p


__all__ = ["PairFeature", "FeaturePipeline", "Fitted", "FEATURES", "PRESETS", "resolve",
           "as_vector_array", "with_custom"]
