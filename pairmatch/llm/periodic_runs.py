"""Stretches of words that repeat themselves, found exactly through a difference cover.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are equal) that
repeats at least four times.  Crawled pages and generated text hold many: rows of the same
table cell, a sentence said over and over.

Whether a stretch repeats with period ``p`` is asked only on a grid: a run of that period
always has a word whose number is a multiple of ``3 * p`` and which equals the word ``p``
later.  All grid points of a text together are a harmonic sum, about ``n * log(n) / 3``.  How far
the two places go on alike, to the right and to the left, is the longest common extension
(LCE).  For it, only the suffixes at places of a difference cover are sorted.  Any two places
reach such places together after fewer than ``MODULUS`` words, which are compared directly;
from there, the smallest common prefix between the two ranks decides.

Texts are worked through in pieces of many documents each, so memory doesn't grow with the
number of rows, and time grows with the number of words times its logarithm.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Every difference of two numbers, modulo 31, is a difference of two of these.
MODULUS = 31
COVER = np.array([0, 1, 3, 8, 12, 18])
REPEATS, LEAST_WORDS = 4, 6
PIECE_BYTES = 2_000_000
PAIRS_AT_ONCE = 2_000_000

SCHEMA = ("doc_id string, n_runs long, start long, length long, period long, exponent_milli long, "
          "runs_sha256 string, collapsed_sha256 string, collapsed_text string")


def _shifts() -> np.ndarray:
    """For places ``i`` and ``j`` modulo MODULUS: the steps after which both lie in the cover."""
    inside = np.zeros(MODULUS, dtype=bool)
    inside[COVER] = True
    step = np.arange(MODULUS)
    both = inside[(step[:, None, None] + step[None, :, None]) % MODULUS] & \
        inside[(step[:, None, None] + step[None, None, :]) % MODULUS]
    return both.argmax(axis=0)


SHIFT = _shifts()


class CommonExtension:
    """Answers how many words two places of ``words`` have in common from there on.

    ``words`` are small whole numbers.  Numbers that occur once, such as a different one after
    each text, end every common stretch.
    """

    def __init__(self, words: np.ndarray):
        self.n = len(words)
        # The padding differs from all words, and place by place from itself.
        self.words = np.concatenate((words, words.max(initial=0) + 1 + np.arange(2 * MODULUS)))
        place = np.arange(self.n + MODULUS)
        place = place[np.isin(place % MODULUS, COVER)]
        self.number = np.full(self.n + MODULUS, -1, dtype=np.int64)
        self.number[place] = np.arange(len(place))
        levels = self._sort(place)
        order = np.argsort(levels[-1], kind="stable")
        self.rank = np.empty(len(place), dtype=np.int64)
        self.rank[order] = np.arange(len(place))
        self._common(place, order, levels)

    def _sort(self, place: np.ndarray) -> list[np.ndarray]:
        """Ranks of the sampled suffixes by their first 31, 62, 124, ... words."""
        blocks = self.words[place[:, None] + np.arange(MODULUS)]
        order = np.lexsort(blocks.T[::-1])
        new = np.ones(len(place), dtype=np.int64)
        new[1:] = (blocks[order[1:]] != blocks[order[:-1]]).any(axis=1)
        rank = np.empty(len(place), dtype=np.int64)
        rank[order] = np.cumsum(new)
        levels, per_block = [rank], len(COVER)
        while rank.max(initial=0) < len(place) and per_block < len(place):
            later = np.zeros(len(place), dtype=np.int64)  # the suffix as many words on as are ranked
            later[:-per_block] = rank[per_block:]
            both = rank * (len(place) + 1) + later
            rank = np.unique(both, return_inverse=True)[1] + 1
            levels.append(rank)
            per_block *= 2
        return levels

    def _common(self, place: np.ndarray, order: np.ndarray, levels: list[np.ndarray]) -> None:
        """Common prefixes of neighbours in sorted order, and their smallest over 2, 4, 8, ... ranks."""
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), dtype=np.int64)
        for level in range(len(levels) - 1, -1, -1):
            step = len(COVER) << level
            inside = np.maximum(a, b) < len(place)
            same = np.zeros(len(a), dtype=bool)
            same[inside] = levels[level][a[inside]] == levels[level][b[inside]]
            common += same * (MODULUS << level)
            a, b = a + same * step, b + same * step
        left, right = place[order[:-1]] + common, place[order[1:]] + common
        common += self._compare(left, right, np.full(len(left), MODULUS))
        self.least = [common]
        while len(self.least[-1]) > 1 << (len(self.least) - 1):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, at most ``most``, compared one by one."""
        equal = np.zeros(len(a), dtype=np.int64)
        going = np.flatnonzero(most > 0)
        last = len(self.words) - 1
        while len(going):
            x, y = a[going] + equal[going], b[going] + equal[going]
            going = going[(np.maximum(x, y) <= last) & (self.words[np.minimum(x, last)] == self.words[np.minimum(y, last)])]
            equal[going] += 1
            going = going[equal[going] < most[going]]
        return equal

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common words from each place of ``a`` and the other place of ``b`` on."""
        shift = SHIFT[a % MODULUS, b % MODULUS]
        common = self._compare(a, b, shift)
        on = np.flatnonzero(common == shift)
        x = self.rank[self.number[a[on] + shift[on]]]
        y = self.rank[self.number[b[on] + shift[on]]]
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp((high - low).astype(np.float64))[1] - 1  # the largest power of two that fits
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            common[on[at]] += np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << int(k))])
        return common


def _grid(lengths: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) of all grid points of all texts, a bounded number at a time."""
    text = np.flatnonzero(lengths >= LEAST_WORDS)
    period = 1
    while len(text := text[lengths[text] >= REPEATS * period]):
        # As many periods together as fit into the bound, one at least.
        points = int((lengths[text] // ((REPEATS - 1) * period) + 1).sum())
        upto = min(period + max(PAIRS_AT_ONCE // points, 1), int(lengths[text].max()) // REPEATS + 1)
        each = np.minimum(lengths[text] // REPEATS + 1, upto) - period
        p = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each) + period
        of = np.repeat(text, each)
        count = -(-(lengths[of] - p) // ((REPEATS - 1) * p))
        k = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        p, of = np.repeat(p, count), np.repeat(of, count)
        yield starts[of] + k * (REPEATS - 1) * p, p
        period = upto


def find_runs(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs, by start, then period.

    ``words`` holds the texts one after another, each followed by a number of its own that
    occurs nowhere else; ``lengths`` are the texts' lengths without it.
    """
    starts = np.cumsum(lengths + 1) - (lengths + 1)
    found, ahead, behind = [], None, None
    for place, period in _grid(lengths, starts):
        hit = words[place] == words[place + period]
        place, period = place[hit], period[hit]
        if len(place) == 0:
            continue
        if ahead is None:
            ahead, behind = CommonExtension(words), CommonExtension(words[::-1].copy())
        right = ahead(place, place + period)
        left = behind(len(words) - 1 - place, len(words) - 1 - place - period) - 1
        length = left + right + period
        run = length >= np.maximum(REPEATS * period, LEAST_WORDS)
        found.append(np.stack(((place - left)[run], length[run], period[run])))
    start, length, period = np.concatenate(found or [np.zeros((3, 0), dtype=np.int64)], axis=1)
    # Multiples of the smallest period find the same stretch again.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    first = np.ones(len(start), dtype=bool)
    first[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[first], length[first], period[first]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _pieces(texts: list[str | None]) -> Iterator[list[list[bytes]]]:
    """The words of the texts, about ``PIECE_BYTES`` of text at a time."""
    piece, size = [], 0
    for text in texts:
        raw = (text or "").encode("utf-8", "surrogatepass")
        if piece and size + len(raw) > PIECE_BYTES:
            yield piece
            piece, size = [], 0
        piece.append(raw.split())  # bytes split at ASCII white space only
        size += len(raw)
    if piece:
        yield piece


def _describe(texts: list[list[bytes]], keep_text: bool) -> Iterator[tuple]:
    """One result row per text, without its id."""
    numbers: dict[bytes, int] = {}
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    starts = np.cumsum(lengths + 1) - (lengths + 1)
    words = np.empty(int(lengths.sum()) + len(texts), dtype=np.int64)
    for at, text in zip(starts, texts):
        words[at:at + len(text)] = [numbers.setdefault(w, len(numbers)) for w in text]
    words[starts + lengths] = len(numbers) + np.arange(len(texts))
    start, length, period = find_runs(words, lengths)
    drop = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(drop, start + period, 1)
    np.add.at(drop, start + length, -1)
    dropped = np.cumsum(drop) > 0
    edge = np.searchsorted(start, np.append(starts, len(words)))
    for i, text in enumerate(texts):
        runs = list(zip((start[edge[i]:edge[i + 1]] - starts[i]).tolist(),
                        length[edge[i]:edge[i + 1]].tolist(), period[edge[i]:edge[i + 1]].tolist()))
        best = (None,) * 4
        for s, n, p in runs:  # whole numbers, so that equal exponents are ties
            if best[0] is None or n * best[2] > best[1] * p:
                best = (s, n, p, 1000 * n // p)
        if runs:
            text = [w for w, gone in zip(text, dropped[starts[i]:starts[i] + lengths[i]].tolist()) if not gone]
        collapsed = b" ".join(text)
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()
        yield (len(runs), *best, hashlib.sha256(listed).hexdigest(), hashlib.sha256(collapsed).hexdigest(),
               collapsed.decode("utf-8", "surrogatepass") if keep_text else None)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  keep_text: bool = True) -> DataFrame:
    """The runs of each document and its text with every run cut down to one period.

    Words are separated by ASCII white space and compared exactly.  A run has a length of at
    least 6 words and 4 periods, and no neighbouring word continues it.  Returns one row per row of
    ``docs``:

    * ``doc_id``, ``n_runs``;
    * ``start``, ``length``, ``period``, ``exponent_milli`` (1000 x length / period, rounded down)
      of the run that repeats most; ties go to the smallest start, then the smallest period;
      null without a run;
    * ``runs_sha256``: digest of all runs as ``start,length,period`` lines in order;
    * ``collapsed_text``: the words that are left when each run keeps its first period only,
      joined by spaces (null if ``keep_text`` is off), and ``collapsed_sha256``, its digest.

    Null and empty texts have no words and no runs.  Null and repeated ids are kept as they are.
    Other columns of ``docs`` are not read.  A text may have any length; a single one is never
    divided, and takes some 200 bytes of memory a word.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in SCHEMA.split(", ")][1:]
        for batch in batches:
            done = 0
            for piece in _pieces(batch["text"].tolist()):
                out = pd.DataFrame(list(_describe(piece, keep_text)), columns=columns)
                for c in ("start", "length", "period", "exponent_milli"):
                    out[c] = out[c].astype("Int64")
                out.insert(0, "doc_id", batch["doc_id"].iloc[done:done + len(piece)].to_numpy())
                done += len(piece)
                yield out

    # Ids travel as text: pandas would round large numbers beside a null.
    found = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).alias("text"))
    return found.mapInPandas(run, SCHEMA).withColumn(
        "doc_id", F.col("doc_id").cast(docs.schema[id_col].dataType))
