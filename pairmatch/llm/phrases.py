"""Document fingerprints from locally consistent parsing.

A text is cut into phrases, the row of phrase names is cut again, and so on until one name is
left.  Cuts depend on the neighbourhood alone: deterministic coin tossing gives each symbol a
small label from the lowest bit in which it differs from the symbol before it, and a phrase
starts where the label is larger than both neighbours'.  Two texts that share a passage thus get
the same phrases inside it, wherever it stands; only a few symbols at its ends depend on what
surrounds it.  A phrase's name is a hash of its symbols, so no dictionary has to be shared
between tasks or runs.

The fingerprint is a min-hash of all phrases of some length.  Its size doesn't grow with the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from pairmatch.llm.wordcodes import mix

#: Rounds of coin tossing: from 64-bit names to 128 labels, then to 14.
TOSSES = 2
#: Phrases count from this level on, about 7 characters each.
FIRST_LEVEL = 2
#: Phrases are dealt into so many slots; each shows 8 bits of its smallest phrase.
SLOTS = 128
PIECE_CHARS, TEXT_COST = 60_000, 200
_STEP = np.uint64(0x9E3779B97F4A7C15)
_ONE = np.uint64(1)
_NONE = np.uint64(2**64 - 1)
_SHOWN = np.array([f"{i:02x}" for i in range(256)] + ["--"], dtype="S2")


def toss(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Labels from the lowest bit in which a name differs from the one before it.

    Neighbours have different names, and get different labels.  ``first`` marks the names
    that start a text; they act as if the name before them differed in the lowest bit.
    """
    before = np.roll(names, 1)
    before[first] = ~names[first]
    differs = names ^ before
    bit = np.bitwise_count((differs & -differs) - _ONE).astype(np.uint64)
    return (bit << _ONE) + ((names >> bit) & _ONE)


def cut(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level up: the names of all phrases, and which of them start a text."""
    # A symbol repeated in a row becomes one name, so that all neighbours differ.
    new = first.copy()
    new[1:] |= names[1:] != names[:-1]
    at = np.flatnonzero(new)
    times = np.diff(np.append(at, len(names))).astype(np.uint64)
    names, first = np.where(times > 1, mix(names[at] + times * _STEP), names[at]), first[at]
    labels = names
    for _ in range(TOSSES):
        labels = toss(labels, first)
    start = first.copy()
    inner = ~first[1:-1] & ~first[2:]
    start[1:-1] |= inner & (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    at = np.flatnonzero(start)
    place = (np.arange(len(names)) - np.repeat(at, np.diff(np.append(at, len(names))))).astype(np.uint64)
    return mix(np.add.reduceat(mix(names + (place + _ONE) * _STEP), at)), first[at]


def phrases(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(number of the text, phrase name) for all phrases from ``FIRST_LEVEL`` on.

    A text too short for that level gives the one name it ends with; an empty text gives none.
    """
    chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    names, text = chars.astype(np.uint64), np.repeat(np.arange(len(texts)), lengths)
    level = 0
    while len(names):
        first = np.ones(len(names), dtype=bool)
        first[1:] = text[1:] != text[:-1]
        alone = first & np.append(first[1:], True)
        if level >= FIRST_LEVEL:
            yield text, names
        else:
            yield text[alone], names[alone]
        names, text, first = names[~alone], text[~alone], first[~alone]
        if len(names):
            starts = text[first]
            names, first = cut(names, first)
            text = starts[np.cumsum(first) - 1]
        level += 1


def fingerprint_texts(texts: list[str | None]) -> list[str]:
    """The fingerprints of texts; null counts as empty."""
    found: list[str] = []
    piece: list[str] = []
    room = PIECE_CHARS
    for text in texts:
        if piece and len(text or "") + TEXT_COST > room:
            found += _sketch(piece)
            piece, room = [], PIECE_CHARS
        piece.append(text or "")
        room -= len(piece[-1]) + TEXT_COST
    return found + (_sketch(piece) if piece else [])


def _sketch(texts: list[str]) -> list[str]:
    least = np.full(len(texts) * SLOTS, _NONE)
    for text, names in phrases(texts):
        spread = mix(names + _STEP)
        slot = (spread % np.uint64(SLOTS)).astype(np.int64)
        np.minimum.at(least, text * SLOTS + slot, spread // np.uint64(SLOTS))
    shown = np.where(least == _NONE, np.uint64(256), mix(least) & np.uint64(255)).astype(np.int64)
    whole = _SHOWN[shown].tobytes().decode("ascii")
    return [whole[i:i + 2 * SLOTS] for i in range(0, len(whole), 2 * SLOTS)]


def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Estimated share of their phrases that two texts have in common, 0 to 1, from fingerprints.

    Equal fingerprints give 1, those of two empty texts too; null on either side gives null.
    The standard error is 0.06 at most.
    """
    known = (a.notna() & b.notna()).to_numpy(dtype=bool)
    x, y = (np.frombuffer("".join(s[known]).encode("ascii"), dtype=np.uint16).reshape(-1, SLOTS) for s in (a, b))
    none = np.frombuffer(b"--", dtype=np.uint16)[0]
    used = ((x != none) | (y != none)).sum(axis=1)
    same = ((x == y) & (x != none)).sum(axis=1)
    # Of different phrases, one in 256 looks the same.
    common = np.clip((np.where(used > 0, same / np.maximum(used, 1), 1.0) * 256 - 1) / 255, 0, 1)
    out = np.full(len(a), np.nan)
    out[known] = 2 * common / (1 + common)
    return pd.Series(out).astype("Float64").where(known)


def _fingerprint_column(texts: pd.Series) -> pd.Series:
    return pd.Series(fingerprint_texts(texts.tolist()), dtype=object)


likeness_of = F.pandas_udf(likeness, DoubleType())


def fingerprints(docs: DataFrame, texts: dict[str, str] | None = None) -> DataFrame:
    """Replace text columns of ``docs`` by fingerprints; all other columns stay.

    ``texts`` maps a text column to the name of its fingerprint column; by default ``text``
    becomes ``fingerprint``.  Equal texts have equal fingerprints, in any run; null counts as
    empty.  A fingerprint has 256 characters.  ``likeness_of`` compares two.  A text may have any
    length; a single one is never divided and takes some 60 bytes of memory a character.
    """
    texts = texts or {"text": "fingerprint"}

    sketch = F.pandas_udf(_fingerprint_column, StringType())
    return docs.select(*(c for c in docs.columns if c not in texts),
                       *(sketch(F.col(c)).alias(out) for c, out in texts.items()))
