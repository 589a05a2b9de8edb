"""Sentence-style text encoders applied once per distinct text.

``encode`` takes the distinct non-null texts of a column, runs an encoder over them in
Arrow batches on the executors (``predict_batch_udf``), and joins the vectors back.  The
encoder is pluggable: pass any ``make_predict_fn`` that returns a function from a batch
of strings to a ``(batch, dim)`` float array, e.g. one that loads a multilingual sentence
transformer from a shared model folder.

``hashed_token_encoder`` is the built-in, dependency-free encoder: lower-cased word tokens
are hashed into ``dim`` signed buckets (feature hashing, Weinberger et al. 2009) and the
vector is scaled to unit length.  It is deterministic and captures token overlap, not
meaning; swap in a learned encoder for semantic similarity.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_DIM = 128
#: Words as the built-in encoders read them in lower-cased text.
WORD = re.compile(r"[^\W]{2,}")
BATCH_SIZE = 256


def hashed_token_encoder(dim: int = DEFAULT_DIM):
    """``make_predict_fn`` for the hashed-token encoder of width ``dim``."""
    def make_predict_fn():
        import zlib

        import numpy as np

        def predict(texts):
            out = np.zeros((len(texts), dim), dtype=np.float32)
            for row, doc in enumerate(texts):
                for tok in WORD.findall(str(doc).lower()):
                    h = zlib.crc32(tok.encode("utf-8"))
                    out[row, h % dim] += 1.0 if (h >> 31) & 1 == 0 else -1.0
            norms = np.linalg.norm(out, axis=1, keepdims=True)
            np.divide(out, norms, out=out, where=norms > 0)
            return out
        return predict
    return make_predict_fn


#: Texts by whose vectors two encoders are told apart.
PROBES = ("", "a", "Samsung Galaxy S21 128 GB", "красная кружка 0,5 л", "12345", "x-12 (new)", "²½ ёж",
          "The quick brown fox jumps over the lazy dog")


def fingerprint(make_predict_fn=None, dim: int = DEFAULT_DIM) -> str:
    """A digest of what an encoder does: of its vectors for ``PROBES``, to three places.

    It needs neither a name nor a version, so a changed model folder or setting shows as well.
    """
    import hashlib

    import numpy as np

    vectors = (make_predict_fn or hashed_token_encoder(dim))()(np.array(PROBES, dtype=object))
    exact = np.round(np.asarray(vectors, dtype=np.float64), 3) + 0.0
    return hashlib.sha256(repr(exact.shape).encode() + exact.tobytes()).hexdigest()


def encoder_udf(make_predict_fn=None, dim: int = DEFAULT_DIM, batch_size: int = BATCH_SIZE):
    from pyspark.ml.functions import predict_batch_udf
    return predict_batch_udf(
        make_predict_fn or hashed_token_encoder(dim),
        return_type=T.ArrayType(T.FloatType()),
        batch_size=batch_size,
    )


def encode(df: DataFrame, text_col: str, out_col: str, make_predict_fn=None,
           dim: int = DEFAULT_DIM, batch_size: int = BATCH_SIZE) -> DataFrame:
    """``df`` plus ``out_col``, the encoding of ``text_col`` (null text gives null).

    Each distinct text is encoded once, however many rows carry it.
    """
    udf = encoder_udf(make_predict_fn, dim, batch_size)
    distinct = df.select(F.col(text_col).alias("_text")).where(F.col("_text").isNotNull()).distinct()
    encoded = distinct.select(*_text_key(F.col("_text")), udf(F.col("_text")).alias(out_col))
    keyed = df.select("*", *_text_key(F.col(text_col)))
    return keyed.join(encoded, ["_h1", "_h2"], "left").drop("_h1", "_h2")


def _text_key(text: Column) -> list:
    """Two independent 64-bit hashes of ``text`` (null for null text).

    Vectors are joined back on these instead of the text itself, so long texts are not
    shuffled as join keys; 128 bits make a collision between distinct texts negligible
    at any catalog size."""
    return [F.when(text.isNotNull(), F.xxhash64(text)).alias("_h1"),
            F.when(text.isNotNull(), F.xxhash64(F.lit("second"), text)).alias("_h2")]


def encode_distinct(texts: DataFrame, text_col: str = "text", make_predict_fn=None,
                    dim: int = DEFAULT_DIM, batch_size: int = BATCH_SIZE) -> DataFrame:
    """``text, vec`` for each distinct non-null text of ``texts``."""
    udf = encoder_udf(make_predict_fn, dim, batch_size)
    distinct = texts.select(F.col(text_col).alias("text")).where(F.col("text").isNotNull()).distinct()
    return distinct.select("text", udf(F.col("text")).alias("vec"))
