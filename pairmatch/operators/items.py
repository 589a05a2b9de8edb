"""Per-listing preparation: everything that depends on one listing is computed once,
on the listing tables, before any pair is joined."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairmatch.functions import json_maps, text, vectors

ARTICLE_KEY = "Артикул"  # attribute key that holds the seller's article number
UNDEFINED_ARTICLE = "undef"


def parsed_attributes(attributes: DataFrame) -> DataFrame:
    """``listing_attributes`` with parsed maps; one row per input row, repeats kept."""
    return attributes.select(
        "item_id",
        json_maps.parse_categories(F.col("categories")).alias("categories"),
        json_maps.parse_attributes(F.col("attributes")).alias("attributes"),
    )


def article(attributes: Column, key: str = ARTICLE_KEY) -> Column:
    """Lower-cased first value of the article key, untrimmed; ``'undef'`` when absent."""
    return F.coalesce(F.lower(json_maps.first_value(attributes, key)), F.lit(UNDEFINED_ARTICLE))


def cleaned_values(attributes: Column) -> Column:
    """Attribute map with every value cleaned; repeated cleaned values kept once."""
    return F.transform_values(
        attributes, lambda k, vs: F.array_distinct(F.transform(vs, text.clean_value)))


def attribute_rows(attributes: DataFrame, article_key: str = ARTICLE_KEY) -> DataFrame:
    """One row per ``listing_attributes`` row with everything the pair features need.

    ``attr_row`` names what the two JSON texts say, so equal rows have equal names in every run.
    Columns other than these texts are carried through.
    """
    carried = [c for c in attributes.columns if c not in ("item_id", "categories", "attributes")]
    parsed = attributes.select(
        "item_id", *carried,
        F.md5(F.to_json(F.struct("categories", "attributes"))).alias("attr_row"),
        json_maps.parse_categories(F.col("categories")).alias("cat_map"),
        json_maps.parse_attributes(F.col("attributes")).alias("attr_map"),
    )
    return parsed.select(
        "item_id", *carried, "attr_row", "cat_map", "attr_map",
        cleaned_values(F.col("attr_map")).alias("clean_map"),
        article(F.col("attr_map"), article_key).alias("article"),
        json_maps.combined_text(F.col("cat_map"), F.col("attr_map")).alias("text"),
    )


def text_rows(listing_text: DataFrame) -> DataFrame:
    """``listing_text`` with the name-vector norm and the description fallback."""
    return listing_text.select(
        "item_id", "name", "description", "name_vec",
        vectors.norm(F.col("name_vec")).alias("name_norm"),
        F.coalesce(F.col("description"), F.col("name")).alias("description_or_name"),
    )


def image_vectors(prefix: str = "") -> dict:
    """``main_vec``, ``extras`` and ``first_extra`` from the stored image columns, null extras as empty."""
    main = F.try_element_at(F.col(f"{prefix}main_image"), F.lit(1))
    extras = F.col(f"{prefix}extra_images")
    return {f"{prefix}main_vec": main, f"{prefix}extras": extras,
            f"{prefix}first_extra": F.coalesce(F.try_element_at(extras, F.lit(1)), main)}


def image_rows(listing_images: DataFrame, keep_raw: bool = False) -> DataFrame:
    """First main-image vector, extras (null as empty) and their norms per listing.

    With ``keep_raw`` the stored ``main_image`` and ``extra_images`` (null as empty) are kept
    instead of the vectors, which ``image_vectors`` takes from them, so that none is stored twice."""
    extras = F.coalesce(F.col("extra_images"), F.array().cast("array<array<float>>"))
    rows = listing_images.select("item_id", "main_image", extras.alias("extra_images")).withColumns(image_vectors())
    rows = rows.withColumns({"main_norm": vectors.norm(F.col("main_vec")), "extra_norms": vectors.norms(F.col("extras"))})
    return rows.drop(*(image_vectors() if keep_raw else ["main_image", "extra_images"]))


def unwrap_images(listing_images: DataFrame) -> DataFrame:
    """First main vector, extras with null as empty, first extra falling back to main."""
    return image_rows(listing_images).select(
        "item_id", "main_vec", "extras", "first_extra")


def fill_description(listing_text: DataFrame) -> DataFrame:
    """The description, or the name where the description is null (empty stays empty)."""
    return listing_text.select(
        "item_id", F.coalesce("description", "name").alias("description_or_name"))


def extract_article(attributes: DataFrame, key: str = ARTICLE_KEY) -> DataFrame:
    return attributes.select(
        "item_id", article(json_maps.parse_attributes(F.col("attributes")), key).alias("article"))


def combined_text(attributes: DataFrame) -> DataFrame:
    cats = json_maps.parse_categories(F.col("categories"))
    attrs = json_maps.parse_attributes(F.col("attributes"))
    return attributes.select("item_id", json_maps.combined_text(cats, attrs).alias("text"))


def clean_attribute_values(attributes: DataFrame) -> DataFrame:
    """One row per (row, key, value position) with the cleaned value."""
    parsed = parsed_attributes(attributes)
    per_key = parsed.select("item_id", F.explode(F.map_entries("attributes")).alias("e"))
    return per_key.select(
        "item_id",
        F.col("e.key").alias("attribute"),
        F.posexplode(F.col("e.value")).alias("position", "value"),
    ).select("item_id", "attribute", F.col("position").cast("int"),
             text.clean_value(F.col("value")).alias("cleaned"))
