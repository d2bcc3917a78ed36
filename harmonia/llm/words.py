"""Words and word shingles of Arrow text columns as 64-bit hashes, computed on whole byte buffers.

A text is read as UTF-8 bytes: a word is a run of word bytes, and A-Z are lower-cased on request.
Prefix sums of ``byte * P^position`` (modulo 2^64) give every word's hash without a Python loop
over words, in blocks of 64 KiB, so a text of any length needs little more memory than itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACES = [0x20, *range(0x09, 0x0E)]
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 16
_SEED = np.random.default_rng(20240229)
_FOLD = _SEED.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)

#: Bytes that are not ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[_SPACES] = False
#: ASCII letters and digits, and every byte of a non-ASCII character.
LETTERS = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] += np.uint64(32)
_AS_IS = np.arange(256, dtype=np.uint64) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, _BLOCK)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _BLOCK)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fold(rows: np.ndarray) -> np.ndarray:
    """One hash for each row of a matrix of at most 64 hashed columns; column order matters."""
    return mix((rows * _FOLD[: rows.shape[1]]).sum(axis=1, dtype=np.uint64))


def hash_words(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray = NOT_SPACE,
               lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of consecutive texts, and the index of each text's first word.

    ``bounds`` holds the texts' start offsets in ``data`` and the end of the last one.
    """
    n, codes = len(data), _LOWER if lower else _AS_IS
    inside = is_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < n)]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    low, high = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.uint64)
    total, scale = np.uint64(0), np.uint64(1)
    sums = np.empty(_BLOCK + 1, np.uint64)
    step = np.uint64(pow(_BASE, _BLOCK, 1 << 64))
    down = np.empty(len(starts), np.uint64)
    shrink, back = np.uint64(1), np.uint64(pow(_BASE, -_BLOCK, 1 << 64))
    with np.errstate(over="ignore"):
        for at in range(0, n, _BLOCK):
            block = codes[data[at: at + _BLOCK]]
            block *= _UP[: len(block)]
            sums[0] = 0
            np.cumsum(block, out=sums[1: len(block) + 1])
            a, b = np.searchsorted(starts, [at, at + _BLOCK])
            low[a:b] = total + scale * sums[starts[a:b] - at]
            down[a:b] = shrink * _DOWN[starts[a:b] - at]
            a, b = np.searchsorted(ends, [at + 1, at + _BLOCK + 1])
            high[a:b] = total + scale * sums[ends[a:b] - at]
            total = total + scale * sums[len(block)]
            scale, shrink = scale * step, shrink * back
        return mix((high - low) * down), np.searchsorted(starts, bounds)


def shingle(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, and each text's first index.

    A text with fewer words gives its whole word sequence as one run; one without words, none.
    """
    counts = np.diff(firsts)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_firsts = np.concatenate([[0], np.cumsum(made)])
    if not len(words):
        return words, out_firsts
    with np.errstate(over="ignore"):
        padded = np.concatenate([words, np.zeros(size, np.uint64)])
        rolled = np.zeros(len(words), np.uint64)
        for t in range(size):
            rolled += padded[t: t + len(words)] * _FOLD[t]
        short = np.flatnonzero((counts > 0) & (counts < size))
        for doc in short:
            run = words[firsts[doc]: firsts[doc + 1]]
            rolled[firsts[doc]] = (run * _FOLD[: len(run)]).sum(dtype=np.uint64) + np.uint64(len(run))
        source = np.arange(out_firsts[-1]) + np.repeat(firsts[:-1] - out_firsts[:-1], made)
        return mix(rolled[source]), out_firsts


def text_slices(column: pa.Array, max_bytes: int = 2 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows of a text column as (first row, end row, bytes, text offsets in them).

    A slice holds about ``max_bytes``, or one longer text. NULL reads as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    n = len(column)
    if not n:
        return
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, values = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset: column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None else np.empty(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + max_bytes, "right")) - 1)
        end = min(end, n)
        yield row, end, data[bounds[row]: bounds[end]], bounds[row: end + 1] - bounds[row]
        row = end
