"""Spelling variants: words that differ in one letter from a much more common one.

Every word is marked at its end and turned round: the rotations of ``word$`` are ``word$``,
``ord$w``, ``rd$wo`` and so on.  A changed letter can always be turned to the end, so two
words that differ in one letter have rotations that are equal up to their last letter.  Where a
word has a letter more, that rotation without its last letter is a whole rotation of the other.
Sorted by what comes before the last letter, near words thus stand side by side.  Such a
group holds one word for each letter of the alphabet at most, and one scan finds each member's
number of neighbours and the most common one, without writing out pairs.

Rotations are named by hashes of the two pieces before and after the mark, taken from running
sums.  A word with ``n`` letters gives ``2 * n + 1`` small rows, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairmatch.llm.corpus import lower_ascii, stored
from pairmatch.llm.wordcodes import mix

LETTERS = r"a-zÀ-ÿ"
LEAST_LETTERS, LEAST_USES = 7, 2
#: A form is used at least so many times as often as its variant.
TIMES_AS_OFTEN = 10
LETTERS_AT_ONCE = 200_000
#: Odd factors of the two hashes, and their inverses.
_FACTORS = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def _running(letters: np.ndarray, factor: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums of ``letter * factor ** place`` before each place, and ``factor ** -place``."""
    def powers(base: int, n: int) -> np.ndarray:
        out = np.full(n, np.uint64(base))
        out[0] = 1
        return np.multiply.accumulate(out)

    n = len(letters) + 1
    sums = np.zeros(n, dtype=np.uint64)
    np.cumsum(mix(letters + np.uint64(1)) * powers(factor, n)[:-1], out=sums[1:])
    return sums, powers(pow(factor, -1, 2**64), n)


def rotations(words: list[str]) -> dict[str, np.ndarray]:
    """All rotations of the words, one row each for being whole and for lacking their last letter.

    ``of`` is the word's number and ``letter`` the last letter, or -1 for a whole rotation.
    ``a`` and ``b`` name what comes before it.  ``last`` is set where the next letter of the
    word isn't the same: taking any letter out of a row of equal ones gives the same word,
    and only the last of them counts.
    """
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    length = np.array([len(w) for w in words], dtype=np.int64)
    end = np.cumsum(length)
    of = np.repeat(np.arange(len(words)), length)
    place = np.arange(len(letters))
    last = np.ones(len(letters), dtype=bool)
    last[:-1] = (letters[1:] != letters[:-1]) | (of[1:] != of[:-1])
    # A word can be cut at each of its letters, and at its end.
    of_cut = np.repeat(np.arange(len(words)), length + 1)
    cut = np.arange(len(of_cut)) - of_cut
    names = []
    for factor in _FACTORS:
        sums, back = _running(letters, factor)

        def name(word: np.ndarray, upto: np.ndarray, since: np.ndarray) -> np.ndarray:
            start = end[word] - length[word]
            head = (sums[upto] - sums[start]) * back[start]
            tail = (sums[end[word]] - sums[since]) * back[since]
            return mix(mix(head) + tail * np.uint64(factor))

        names.append(np.concatenate((name(of, place, place + 1), name(of_cut, cut, cut))).view(np.int64))
    return {"of": np.concatenate((of, of_cut)), "a": names[0], "b": names[1],
            "letter": np.concatenate((letters.astype(np.int64), np.full(len(cut), -1))),
            "last": np.concatenate((last, np.zeros(len(cut), dtype=bool)))}


def _rotate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        piece = (batch["word"].str.len().cumsum() // LETTERS_AT_ONCE).to_numpy()
        for _, part in batch.groupby(piece, sort=False):
            out = rotations(part["word"].tolist())
            of = out.pop("of")
            yield pd.DataFrame({"id": part["id"].to_numpy()[of], "n": part["n"].to_numpy()[of], **out})


def _scan(rows: DataFrame) -> DataFrame:
    """Per row of a rotation: ``near``, the words next to it, and ``best``, the most common of them.

    ``best`` holds up to two (n, id), one of the same length and one longer or shorter.
    """
    group = Window.partitionBy("a", "b")
    ordered = group.orderBy((F.col("letter") < 0), F.desc("n"), "letter")
    whole_group = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    is_whole = F.col("letter") < 0
    word = F.struct("n", "id")
    rows = rows.withColumns({
        "letters": F.count(F.when(~is_whole, 1)).over(group),
        "longer": F.count(F.when(F.col("last"), 1)).over(group),
        "whole": F.max(F.when(is_whole, word)).over(group),
        "place": F.row_number().over(ordered),
        "top": F.first(word).over(whole_group),
        "second": F.nth_value(word, 2).over(whole_group),
        "top_longer": F.min(F.when(F.col("last"), F.struct((-F.col("n")).alias("minus"), "letter", "id"))).over(group)})
    shorter = F.when(F.col("last"), F.col("whole"))
    same_length = F.when(F.col("letters") > 1, F.when(F.col("place") == 1, F.col("second")).otherwise(F.col("top")))
    longer = F.when(F.col("longer") > 0, F.struct((-F.col("top_longer.minus")).alias("n"), F.col("top_longer.id").alias("id")))
    near = F.when(is_whole, F.col("longer")).otherwise(F.col("letters") - 1 + F.when(shorter.isNotNull(), 1).otherwise(0))
    return rows.select("id", "n", near.alias("near"), F.when(is_whole, F.array(longer)).otherwise(
        F.array(same_length, shorter)).alias("best")).where("near > 0")


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` for the words of at least 7 letters that are used at least twice.

    Words are unbroken rows of the letters A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased.
    """
    words = F.regexp_extract_all(lower_ascii(F.col(text_col)), F.lit(f"[{LETTERS}]{{{LEAST_LETTERS},}}"), F.lit(0))
    return (docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= LEAST_USES))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from form to form.

    Each step leads to a word used ten times as often, so there are few, and never a circle.
    Every turn doubles the steps taken.
    """
    ways = stored(forms.select("word", F.col("form").alias("root")), "form_steps")
    while True:
        on = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = ways.join(on, "root", "left")
        if longer.where("further IS NOT NULL").isEmpty():
            return ways
        ways = stored(longer.select("word", F.coalesce("further", "root").alias("root")), "form_steps")


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per word: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    Words are those of ``word_counts``, with ``n`` their uses in all texts.  Two are near if
    one letter put in, taken out or replaced turns one into the other; ``n_near`` counts a word's
    near ones.  ``form`` is the near word used most (ties: the first in code-point order), if it is
    used at least ten times as often, else null; ``form_n`` is its ``n``.  ``root`` is where forms
    of forms end, or the word itself.  Null and empty texts have no words; texts without ids count,
    and repeated rows count as often as they stand there.  No words give no rows.
    """
    words = stored(word_counts(docs, text_col).withColumn("id", F.monotonically_increasing_id()), "word_counts")
    rows = words.mapInPandas(_rotate, "id long, n long, a long, b long, letter long, last boolean")
    near = stored(_scan(rows), "near_words")
    counts = near.groupBy("id").agg(F.sum("near").alias("n_near"))
    better = near.select("id", "n", F.explode("best").alias("best")).where(
        F.col("best.n") >= TIMES_AS_OFTEN * F.col("n")).select("id", F.col("best.id").alias("other")).distinct()
    other = words.select(F.col("id").alias("other"), F.struct((-F.col("n")).alias("minus"), "word").alias("form"))
    chosen = better.join(other, "other").groupBy("id").agg(F.min("form").alias("form"))
    found = stored(words.join(counts, "id", "left").join(chosen, "id", "left").select(
        "word", F.col("form.word").alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        (-F.col("form.minus")).alias("form_n")), "word_forms")
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
