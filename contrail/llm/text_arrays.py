"""Texts as flat byte arrays: splitting and hashing words for whole batches at once.

Spark hands texts to Python as Arrow arrays.  Their bytes lie one after another,
so words are found and hashed with array operations over a batch instead of a
Python loop over words.  A hash is a polynomial over random byte values modulo
2**64: equal words always agree, and among ten billion distinct words about two
pairs are expected to share one.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of text worked on at a time; arrays of 8 bytes per text byte follow from it.
SLICE_BYTES = 1 << 20
_BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C13
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a bijection)."""
    values = np.asarray(values, np.uint64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base % 2**64, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_UP = _powers(_BASE, _BLOCK + 1)
_DOWN = _powers(pow(_BASE, -1, 2**64), _BLOCK + 1)


@dataclass(frozen=True)
class WordRule:
    """Which bytes belong to words, and what each byte counts as when words are compared."""

    inside: np.ndarray
    fold: np.ndarray


def _rule(separators: bytes, lower: bool) -> WordRule:
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    fold = np.arange(256, dtype=np.uint8)
    if lower:
        fold[65:91] += 32
        inside[65:91] = True
    return WordRule(inside, fold)


#: Words are whatever stands between ASCII white space.
SPACED = _rule(b" \t\n\v\f\r", lower=False)
SPACED_LOWER = _rule(b" \t\n\v\f\r", lower=True)
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII; case does not count.
ALPHANUMERIC_LOWER = _rule(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)


def flat_text(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and where each text starts and the last ends; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(offsets):
        offsets = np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a text column into runs of rows of at most ``limit`` bytes, or of a single longer text."""
    _, offsets = flat_text(column)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield column.slice(start, end - start)
        start = end


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of ``data[start:end]`` for ascending ranges that do not overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        first = int(starts[i])
        j = int(np.searchsorted(ends, first + _BLOCK, "right"))
        if j > i:
            block = data[first : int(ends[j - 1])]
            sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[block] * _UP[: len(block)], out=sums[1:])
            at = starts[i:j] - first
            out[i:j] = (sums[ends[i:j] - first] - sums[at]) * _DOWN[at]
            i = j
        else:  # one range longer than a block
            total = 0
            for k in range(first, int(ends[i]), _BLOCK):
                block = data[k : min(k + _BLOCK, int(ends[i]))]
                part = int((_BYTE_VALUES[block] * _UP[: len(block)]).sum(dtype=np.uint64))
                total = (total + part * pow(_BASE, k - first, 2**64)) % 2**64
            out[i] = total
            i += 1
    return mix(out)


@dataclass(frozen=True)
class Words:
    """The words of some texts: byte ranges in ``data``, hashes, and each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray  # word index at which each text starts, then the number of words
    text_starts: np.ndarray  # byte at which each text starts, then the number of bytes

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), self.counts)

    def place_in_row(self) -> np.ndarray:
        """For each word, how many words its text has before it."""
        return np.arange(len(self.hashes)) - np.repeat(self.rows[:-1], self.counts)

    def left_in_row(self) -> np.ndarray:
        """For each word, how many words its text has from it on."""
        return np.repeat(self.rows[1:], self.counts) - np.arange(len(self.hashes))


def words_of(column: pa.Array, rule: WordRule) -> Words:
    data, offsets = flat_text(column)
    inside = rule.inside[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]  # a word ends where its text ends
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    ends = np.flatnonzero(last) + 1
    return Words(data, starts, ends, hash_ranges(rule.fold[data], starts, ends), np.searchsorted(starts, offsets), offsets)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` consecutive word hashes, by its first word."""
    count = max(0, len(words) - size + 1)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = out * _WORD_STEP + words[k : k + count]
    return mix(out)


def give_back_memory() -> None:
    """Return freed memory to the system; Spark keeps idle Python workers, which would go on holding it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_function(scan: Callable[[pa.Array], pa.Array], result: str) -> Callable[[Column], Column]:
    """A column function from ``scan``, which gets about a megabyte of texts at a time.

    It counts as non-deterministic so that Spark never runs it twice for one row.
    """

    def scan_batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.concat_arrays([scan(part) for part in slices(column)] or [scan(column)])
        give_back_memory()

    return F.arrow_udf(scan_batches, result).asNondeterministic()
