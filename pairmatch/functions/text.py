"""Text normalisation and tokenisation.

Word characters are Unicode letters, Unicode numbers (so ``²`` counts) and underscore.
Java's ``\\W`` would drop Cyrillic, so the classes are spelled out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NON_WORD_RUN = r"[^\p{L}\p{N}_]+"
TOKEN = r"[\p{L}\p{N}_]{2,}"
ALL_DECIMAL_DIGITS = r"^\p{Nd}+$"
# Leading or trailing white space of any kind, including tabs and line breaks.
OUTER_SPACE = r"^\s+|\s+$"


def clean_value(col: Column) -> Column:
    """Lower-case, every run of non-word characters to one space, then trim."""
    return F.trim(F.regexp_replace(F.lower(col), NON_WORD_RUN, " "))


def tokens(col: Column) -> Column:
    """Lower-cased maximal runs of two or more word characters, in text order."""
    return F.regexp_extract_all(F.lower(F.coalesce(col, F.lit(""))), F.lit(TOKEN), 0)


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, OUTER_SPACE, "")
