"""Vectorised word and shingle hashing for the operators that run Python in their tasks.

Texts are hashed a megabyte at a time as one byte buffer, so the working memory of a task
does not grow with the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CHUNK_BYTES = 1_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))

# Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
# A-Z to a-z, every other byte to itself.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes so that any part of the result can be used alone."""
    x = x ^ (x >> np.uint64(30))  # a new array; the rest works in place
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def chunks(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first text, UTF-8 texts) pieces of about ``CHUNK_BYTES``."""
    start, size, piece = 0, 0, []
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "surrogatepass")
        if piece and size + len(raw) > CHUNK_BYTES:
            yield start, piece
            start, size, piece = i, 0, []
        piece.append(raw)
        size += len(raw)
    if piece:
        yield start, piece


def word_codes(raw: list[bytes]) -> list[np.ndarray]:
    """Per text, one 64-bit code for each word, in order; A-Z count as a-z.

    Words are maximal runs of bytes other than ASCII white space.  The code is a
    polynomial over the word's bytes, taken from running sums over the whole buffer.
    """
    data = _LOWER[np.frombuffer(b" ".join(raw) + b" ", dtype=np.uint8)]
    space = _SPACE[data]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], space))))
    starts, ends = edge[::2], edge[1::2]
    powers = np.full(len(data), _BASE, dtype=np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.concatenate((np.zeros(1, np.uint64),
                           np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers)))
    shift = np.full(len(data), _BASE_INVERSE, dtype=np.uint64)
    shift[0] = 1
    np.multiply.accumulate(shift, out=shift)
    codes = mix((sums[ends] - sums[starts]) * shift[starts])
    text_ends = np.cumsum([len(r) + 1 for r in raw])
    return np.split(codes, np.searchsorted(starts, text_ends[:-1]))


def shingle_codes(words: np.ndarray, width: int) -> np.ndarray:
    """One code per run of ``width`` words; a shorter, non-empty text is one shingle."""
    if len(words) == 0:
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    codes = np.full(n, np.uint64(width))
    for j in range(width):
        codes = mix(codes * _BASE + words[j:j + n])
    return codes
