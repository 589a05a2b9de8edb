"""Small helpers for higher-order expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a one-element ``transform``)."""
    return F.transform(F.array(value), body)[0]
