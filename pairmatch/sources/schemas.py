"""Declared schemas of the catalog tables.

Types are declared, never inferred: a file whose column is missing or has another type
is rejected before any job runs (see ``catalog.read_table``).
"""

from pyspark.sql import types as T

VECTOR = T.ArrayType(T.FloatType())
VECTOR_LIST = T.ArrayType(T.ArrayType(T.FloatType()))

LISTING_ATTRIBUTES = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("categories", T.StringType()),   # JSON object: level -> category name
    T.StructField("attributes", T.StringType()),   # JSON object: key -> list of values
])

LISTING_TEXT = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("name_vec", VECTOR),
])

LISTING_IMAGES = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("main_image", VECTOR_LIST),
    T.StructField("extra_images", VECTOR_LIST),
])

LISTING_PAIRS = T.StructType([
    T.StructField("left_id", T.LongType()),
    T.StructField("right_id", T.LongType()),
    T.StructField("target", T.IntegerType()),
])

EVAL_LABELS = T.StructType([
    T.StructField("left_id", T.LongType()),
    T.StructField("right_id", T.LongType()),
    T.StructField("target", T.IntegerType()),
    T.StructField("category", T.StringType()),
])

SPLIT_PAIRS = T.StructType([*LISTING_PAIRS.fields, T.StructField("batch", T.IntegerType())])

PAIR_SCORES = T.StructType([
    T.StructField("left_id", T.LongType()),
    T.StructField("right_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
])

IMAGE_DUMP = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("main_image", T.StringType()),
    T.StructField("extra_images", T.StringType()),
    T.StructField("batch", T.IntegerType()),
])

TUNING_TRIALS = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("iterations", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("split0_score", T.DoubleType()),
    T.StructField("split1_score", T.DoubleType()),
    T.StructField("split2_score", T.DoubleType()),
    T.StructField("mean_score", T.DoubleType()),
    T.StructField("std_score", T.DoubleType()),
    T.StructField("mean_fit_time", T.DoubleType()),
])

TABLES = {
    "listing_attributes": LISTING_ATTRIBUTES,
    "listing_text": LISTING_TEXT,
    "listing_images": LISTING_IMAGES,
    "listing_pairs": LISTING_PAIRS,
    "split_pairs": SPLIT_PAIRS,
    "eval_labels": EVAL_LABELS,
    "pair_scores": PAIR_SCORES,
    "image_dump": IMAGE_DUMP,
    "tuning_trials": TUNING_TRIALS,
}
