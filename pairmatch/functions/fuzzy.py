"""Fuzzy matching of cleaned attribute values, exactly and on the JVM.

Two values match when both are non-empty decimal-digit strings and equal, or otherwise
when their similarity ratio ``200 * LCS / (len_a + len_b)`` is at least 85, LCS being the
longest common subsequence of characters (two empty strings score 100).  In integers the
ratio test is ``40 * LCS >= 17 * (len_a + len_b)``.

Most value pairs are settled without the LCS.  With ``d = len_a + len_b - 2 * LCS`` (the
insert/delete distance) and ``lev`` the Levenshtein distance,
``lev <= d <= 2 * lev - |len_a - len_b|``; a match is ``20 * d <= 3 * (len_a + len_b)``.
Spark's bounded ``levenshtein`` decides both ends; only pairs between the bounds run the
exact bit-parallel LCS below (Allison & Dix 1986; Hyyrö 2004), whose bit vector is kept as
an array of 62-bit words so any length works.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairmatch.functions.lambdas import let as _let
from pairmatch.functions.text import ALL_DECIMAL_DIGITS

WORD_BITS = 62
WORD_MASK = (1 << WORD_BITS) - 1


def _long(v: int) -> Column:
    return F.lit(v).cast("long")


def _bit(k: Column) -> Column:
    """``1 << k`` for a column ``k`` in 0..62 (powers of two are exact in double)."""
    return F.pow(F.lit(2.0), k).cast("long")


def lcs_length(a: Column, b: Column) -> Column:
    """Length of the longest common subsequence of two non-null strings.

    Each string is split into characters once, and each distinct character of the shorter
    one gets its bit mask once; the loop over the longer one only looks masks up.
    """
    characters = lambda s: F.regexp_extract_all(s, F.lit("(?s)."), F.lit(0))
    shorter = F.length(a) <= F.length(b)
    ends = F.struct(characters(F.when(shorter, a).otherwise(b)).alias("short"),
                    characters(F.when(shorter, b).otherwise(a)).alias("long"))
    return _let(ends, lambda e: F.when(F.size(e["short"]) == 0, F.lit(0)).otherwise(
        _lcs_of_characters(e["short"], e["long"])))


def _lcs_of_characters(short: Column, long: Column) -> Column:
    n = F.size(short)
    words = F.sequence(F.lit(0), F.floor((n - 1) / WORD_BITS).cast("int"))
    full = F.transform(words, lambda w: _bit(F.least(F.lit(WORD_BITS), n - w * WORD_BITS)) - 1)

    def mask(c):
        # Bit i of word w is set where character w * 62 + i of the shorter string is c.
        return F.transform(words, lambda w: F.aggregate(
            F.sequence(F.lit(0), F.least(F.lit(WORD_BITS), n - w * WORD_BITS) - 1), _long(0),
            lambda acc, i: F.when(F.get(short, w * WORD_BITS + i) == c, acc.bitwiseOR(_bit(i))).otherwise(acc)))

    distinct = F.array_distinct(short)
    tables = F.struct(distinct.alias("characters"), F.transform(distinct, mask).alias("masks"), full.alias("full"))

    def run(t):
        def step(v, c):
            def with_mask(m):
                def add_word(state, w):
                    u = F.get(v, w).bitwiseAND(F.get(m, w))
                    total = F.get(v, w) + u + state["carry"]
                    return _let(total, lambda s: F.struct(
                        F.array_append(state["out"], s.bitwiseAND(_long(WORD_MASK)).bitwiseOR(
                            F.get(v, w).bitwiseAND(F.bitwise_not(F.get(m, w)))).bitwiseAND(F.get(t["full"], w)))
                        .alias("out"), F.shiftright(s, WORD_BITS).alias("carry")))
                return F.aggregate(words, F.struct(F.array().cast("array<bigint>").alias("out"),
                                                   _long(0).alias("carry")), add_word)["out"]
            at = F.array_position(t["characters"], c).cast("int")
            # A character that the shorter string lacks leaves the vector as it is.
            return F.when(at == 0, v).otherwise(_let(F.get(t["masks"], at - 1), with_mask))
        final = F.aggregate(long, t["full"], step)
        # Each zero bit of the final vector is one character of the LCS.
        return n - F.aggregate(final, F.lit(0), lambda acc, x: acc + F.bit_count(x))

    return _let(tables, run)


def values_match(a: Column, b: Column) -> Column:
    """Whether two cleaned values match (see the module docstring)."""
    la = F.length(a)
    lb = F.length(b)
    total = la + lb
    gap = F.abs(la - lb)
    both_digits = a.rlike(ALL_DECIMAL_DIGITS) & b.rlike(ALL_DECIMAL_DIGITS)
    budget = F.floor(total * 3 / 20).cast("int")
    lev = F.call_function("levenshtein", a, b, budget)
    return (
        F.when(both_digits, a == b)
        .when(a == b, F.lit(True))
        .when((la == 0) | (lb == 0), F.lit(False))
        .when(gap * 20 > total * 3, F.lit(False))
        .when(lev < 0, F.lit(False))
        .when((lev * 2 - gap) * 20 <= total * 3, F.lit(True))
        .otherwise(lcs_length(a, b) * 40 >= total * 17)
    )


def similarity_ratio(a: Column, b: Column) -> Column:
    """``200 * LCS / (len_a + len_b)``, 100 for two empty strings."""
    total = F.length(a) + F.length(b)
    return F.when(total == 0, F.lit(100.0)).otherwise(lcs_length(a, b) * 200.0 / total)
