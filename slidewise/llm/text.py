"""Words of whole text columns as numpy arrays over Arrow buffers.

A word is a run of bytes other than space and the control characters tab to
carriage return.  Functions here read the UTF-8 bytes of many texts at once,
so no Python object is made per word.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A random 64-bit value for each byte, and an odd multiplier with its inverse modulo 2**64.
BYTE_VALUES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STEP = 0x9E3779B97F4A7C15
BACK = pow(STEP, -1, 2**64)
SLICE_BYTES = 2 << 20


class Texts(NamedTuple):
    """UTF-8 bytes of several texts one after the other; text i is ``data[at[i]:at[i + 1]]``."""

    data: np.ndarray
    at: np.ndarray


class Words(NamedTuple):
    """Byte spans of words; those of text i are words ``first[i]`` to ``first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def texts_of(column: pa.Array) -> Texts:
    """The bytes of a string column; a null counts as an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return Texts(np.zeros(0, np.uint8), at)
    return Texts(np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0])


def slices(batches: Iterator[pa.RecordBatch], text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches between rows so that each holds about ``most`` bytes of
    text, which bounds the arrays built for it.  A longer text stays whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        part = size // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def is_space(data: np.ndarray) -> np.ndarray:
    """Bytes that part words: space, and tab to carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def is_letter(data: np.ndarray) -> np.ndarray:
    """ASCII letters, and every byte of a character outside ASCII."""
    return ((data | 32) - np.uint8(97) < 26) | (data >= 128)


def words_of(texts: Texts, inside: np.ndarray | None = None) -> Words:
    """Word spans of all texts.  ``inside`` flags the bytes of words, by default all but white space."""
    data, at = texts
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(at), np.int64))
    if inside is None:
        inside = ~is_space(data)
    filled = at[:-1] < at[1:]
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    before[at[:-1][filled]] = False
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    after[at[1:][filled] - 1] = False
    start = np.flatnonzero(inside & ~before)
    return Words(start, np.flatnonzero(inside & ~after) + 1, np.searchsorted(start, at))


@functools.lru_cache(maxsize=8)
def powers(factor: int, size: int) -> np.ndarray:
    """factor**0 to factor**(size - 1), modulo 2**64."""
    out = np.full(size, factor, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def first_powers(factor: int, n: int) -> np.ndarray:
    """The first n powers, cut from a list that later calls reuse."""
    return powers(factor, 1 << max(n, SLICE_BYTES + 1).bit_length())[:n]


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spreads 64-bit keys evenly over their range, one to one."""
    keys = keys ^ (keys >> np.uint64(32))
    keys = keys * np.uint64(0xD6E8FEB86659FD93)
    keys = keys ^ (keys >> np.uint64(32))
    keys = keys * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


def running(values: np.ndarray) -> np.ndarray:
    """Sums from which :func:`span_hashes` reads the hash of any span of ``values``."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * first_powers(STEP, len(values)), out=total[1:])
    return total


def span_hashes(total: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``start`` to ``end`` of the values behind ``total``.

    The sum weights value i by STEP**i; multiplying a difference by
    STEP**-start makes equal contents equal wherever they stand.
    """
    return mixed((total[end] - total[start]) * first_powers(BACK, len(total))[start] + (end - start).astype(np.uint64))


def byte_sums(texts: Texts) -> np.ndarray:
    """Running sums over the bytes of all texts."""
    return running(BYTE_VALUES[texts.data])


def per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many ``flags`` are set between consecutive borders ``at``."""
    at = at.tolist()
    return np.array([np.count_nonzero(flags[a:b]) for a, b in zip(at, at[1:])], np.int64)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once in ``keys``."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    twice = np.unique(twice)
    place = np.searchsorted(twice, keys)
    return twice[np.minimum(place, len(twice) - 1)] == keys
