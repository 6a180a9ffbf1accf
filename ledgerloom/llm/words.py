"""Words of whole texts: column expressions, and array code for use inside tasks.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

# Texts are hashed in slices of about this many bytes (one longer text is a
# slice of its own), which bounds the memory a task needs.
SLICE_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
BLANKS = b" \t\n\v\f\r"


def count_words(text: Column) -> Column:
    """Number of words, 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def word_list(text: Column) -> Column:
    """All words in order, an empty array for a null text."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
                      F.array().cast("array<string>"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def shingle_hashes(words: Column, size: int) -> Column:
    """64-bit hashes of all runs of ``size`` words of an array; none if it has fewer words."""
    def runs(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - size)
        return F.when(F.size(h) < size, F.array().cast("array<bigint>")).otherwise(
            F.transform(starts, lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(size)))))
    return let(F.transform(words, lambda w: F.xxhash64(w)), runs)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over all output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def byte_slices(texts: pa.Array, most_texts: int = 1 << 30) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of an Arrow string array, a bounded slice at a time.

    Yields ``(first, last, raw, ends)``: the i-th of the texts ``first`` to
    ``last - 1`` is ``raw[ends[i]:ends[i + 1]]``; a null text is empty.
    """
    texts = texts.cast(pa.large_binary())
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(ends, ends[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), first + most_texts, n)
        yield first, last, raw[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def byte_set(members: bytes) -> np.ndarray:
    """For each of the 256 bytes, whether it is a member."""
    return np.isin(np.arange(256), np.frombuffer(members, np.uint8))


class WordHasher:
    """Hashes every word of a slice of texts to 64 bits, A-Z as a-z if ``lower``.

    Words are the runs between the ``separators``.
    """

    def __init__(self, lower: bool = True, separators: bytes = BLANKS):
        self.codes = _LOWER_CODES if lower else _BYTE_CODES
        self.is_space = byte_set(separators)
        self._up = self._down = np.ones(1, np.uint64)

    def __call__(self, raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(bounds, hashes)``: the words of text i are ``hashes[bounds[i]:bounds[i + 1]]``."""
        starts, _, hashes = self.spans(raw, ends)
        return np.searchsorted(starts, ends), hashes

    def spans(self, raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte, byte after the last one and hash of each word of all the texts."""
        size = len(raw)
        if not size:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
        if len(self._up) <= size:
            self._up, self._down = _powers(_MULTIPLIER, size), _powers(_INVERSE, size)
        space = self.is_space[raw]
        cut = np.ones(size + 1, bool)      # a word may start after a blank or at a text's start
        cut[1:] = np.append(space[:-1], True)
        cut[ends[ends < size]] = True
        starts = np.flatnonzero(cut[:size] & ~space)
        stop = np.append(space, True)      # and stops at a blank or at a text's end
        stop[ends] = True
        stops = np.flatnonzero(stop)
        stops = stops[np.searchsorted(stops, starts, "right")]
        total = self.codes[raw]
        total *= self._up[:size]
        np.add.accumulate(total, out=total)
        before = np.where(starts > 0, total[starts - 1], np.uint64(0))
        hashes = mix((total[stops - 1] - before) * self._down[starts])
        return starts, stops, hashes


def hashed_words(texts: pa.Array, lower: bool = True) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first, last, bounds, hashes)`` for each bounded slice of the texts; a null text has no words."""
    hasher = WordHasher(lower)
    for first, last, raw, ends in byte_slices(texts):
        yield first, last, *hasher(raw, ends)


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside each text, with their bounds.

    A text with fewer words (but at least one) has its whole sequence as its
    only shingle; a text without words has none.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], runs)
    width = np.repeat(np.minimum(counts, size), runs)
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        inside = width > k
        word = hashes[np.minimum(at + k, max(len(hashes) - 1, 0))] if len(hashes) else out
        out = np.where(inside, mix(out * np.uint64(3) + word + np.uint64(k + 1)), out)
    return out, out_bounds


def distinct_per_text(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of each text, with their bounds."""
    values = values.copy()
    for a, b in zip(bounds[:-1], bounds[1:]):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    return values[new], np.concatenate([[0], np.cumsum(new)])[bounds]
