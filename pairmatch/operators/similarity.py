"""Pair similarities over enriched pairs (``l_*`` / ``r_*`` columns from ``pairs.enrich``).

Each function returns a Column; a side whose listing is unknown (null columns) gives 0.
Several measures are asymmetric on purpose: category similarity divides by the left
listing's levels, and a key counts as shared only if the right listing fills it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairmatch.functions import fuzzy, vectors
from pairmatch.operators.items import UNDEFINED_ARTICLE

def _empty_keys() -> Column:
    return F.array().cast("array<string>")


def _keys(m: Column) -> Column:
    return F.coalesce(F.map_keys(m), _empty_keys())


def category_similarity(left: Column, right: Column) -> Column:
    """Share of the left levels whose value the right listing has at the same level."""
    equal = F.size(F.map_filter(
        left, lambda k, v: F.coalesce(v == F.try_element_at(right, k), F.lit(False))))
    return F.coalesce(F.when(F.size(left) > 0, equal / F.size(left)), vectors.zero())


def shared_keys(left: Column, right: Column) -> Column:
    """Left keys whose right list exists and is non-empty, in left order."""
    return F.filter(_keys(left), lambda k: F.coalesce(
        F.size(F.try_element_at(right, k)) > 0, F.lit(False)))


def attribute_key_overlap(left: Column, right: Column) -> Column:
    """|shared keys| / |left keys ∪ right keys|; 0 when the union is empty."""
    union = F.size(F.array_union(_keys(left), _keys(right)))
    return F.when(union > 0, F.size(shared_keys(left, right)) / union).otherwise(vectors.zero())


def attribute_value_agreement(left_clean: Column, right_clean: Column) -> Column:
    """Share of shared keys with some matching (cleaned) left and right value."""
    shared = shared_keys(left_clean, right_clean)
    agreeing = F.filter(shared, lambda k: F.coalesce(F.exists(
        F.try_element_at(left_clean, k),
        lambda a: F.exists(F.try_element_at(right_clean, k),
                           lambda b: fuzzy.values_match(a, b))), F.lit(False)))
    return F.when(F.size(shared) > 0, F.size(agreeing) / F.size(shared)).otherwise(vectors.zero())


def article_match(left: Column, right: Column) -> Column:
    """1 when both articles are equal and defined, else 0."""
    l = F.coalesce(left, F.lit(UNDEFINED_ARTICLE))
    r = F.coalesce(right, F.lit(UNDEFINED_ARTICLE))
    return ((l == r) & (l != F.lit(UNDEFINED_ARTICLE))).cast("int")


def name_cosine(prefix_l: str = "l_", prefix_r: str = "r_") -> Column:
    return vectors.cosine_with_norms(
        F.col(prefix_l + "name_vec"), F.col(prefix_r + "name_vec"),
        F.col(prefix_l + "name_norm"), F.col(prefix_r + "name_norm"))


def main_image_cosine() -> Column:
    return vectors.cosine_with_norms(
        F.col("l_main_vec"), F.col("r_main_vec"), F.col("l_main_norm"), F.col("r_main_norm"))


def extra_image_cosine() -> Column:
    """Best extra-vs-extra cosine; the main-image cosine when either side has no extras."""
    best = vectors.max_cross_cosine(
        F.col("l_extras"), F.col("l_extra_norms"), F.col("r_extras"), F.col("r_extra_norms"))
    has_both = (F.coalesce(F.size("l_extras"), F.lit(0)) > 0) & \
               (F.coalesce(F.size("r_extras"), F.lit(0)) > 0)
    return F.when(has_both, F.coalesce(best, vectors.zero())).otherwise(main_image_cosine())


def vector_or_zeros(vec: Column, width: int) -> Column:
    """``vec`` as doubles, or ``width`` zeros when it is missing."""
    return F.coalesce(vectors.as_double(vec), vectors.zeros(width))
