"""Words of Arrow text batches as NumPy arrays: where they stand, and a 64-bit hash of each.

Everything works on whole buffers of UTF-8 bytes, some megabytes at a time, so no Python object is
made per word. Words are separated by ASCII white space; hashes depend only on a word's bytes and
are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_U = np.uint64
_MASK = (1 << 64) - 1


def _constants(n: int, seed: int) -> np.ndarray:
    """``n`` odd 64-bit constants from a fixed linear congruential sequence."""
    out, x = [], seed
    for _ in range(n):
        x = (x * 6364136223846793005 + 1442695040888963407) & _MASK
        out.append((x ^ (x >> 29)) | 1)
    return np.array(out, dtype=_U)


_FACTOR = _U(0x9E3779B97F4A7C15)


def _powers(n: int, factor: np.uint64 = _FACTOR) -> np.ndarray:
    p = np.full(n, factor, dtype=_U)
    if n:
        p[0] = 1
    return np.multiply.accumulate(p)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values; one to one."""
    h = h ^ (h >> _U(32))
    h = h * _U(0xD6E8FEB86659FD93)
    h = h ^ (h >> _U(32))
    h = h * _U(0xD6E8FEB86659FD93)
    return h ^ (h >> _U(32))


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_MARKS = _SPACE.copy()
_MARKS[[*range(48), *range(58, 65), *range(91, 97), *range(123, 128)]] = True
_EXACT = np.where(_SPACE, _U(0), _constants(256, 7))
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]
_POWERS = _powers(1 << 12)


@dataclass
class Words:
    """The words of consecutive texts; ``first[i]:first[i + 1]`` are those of text ``i``."""

    first: np.ndarray
    hashes: np.ndarray


def hashed(data: np.ndarray, bounds: np.ndarray, lower: bool = False, marks: bool = False) -> Words:
    """Words of the texts that lie in ``data`` between consecutive ``bounds``.

    ``lower`` folds A-Z; with ``marks``, ASCII punctuation separates words as white space does.
    """
    n = len(data)
    word = ~(_MARKS if marks else _SPACE)[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    inner = bounds[(bounds > 0) & (bounds < n)]
    begins[inner] = word[inner]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, bounds)
    if not len(starts):
        return Words(first, np.empty(0, _U))
    lengths = np.diff(np.append(starts, n))
    place = np.arange(starts[0], n) - np.repeat(starts, lengths)
    longest = int(lengths.max())  # with the gap behind the word
    powers = _POWERS if longest <= len(_POWERS) else _powers(longest)
    values = (_FOLDED if lower else _EXACT)[data[starts[0]:]] * powers[place]
    if marks:
        values[~word[starts[0]:]] = 0
    return Words(first, mix(np.add.reduceat(values, starts - starts[0])))


def slices(texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows with about ``size`` bytes: first row, one past the last, bytes, text bounds.

    Nulls are empty texts.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks)
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def runs(hashes: np.ndarray, length: int, seed: int = 1) -> np.ndarray:
    """A hash of every ``length`` consecutive words (over all texts; the caller drops those that straddle)."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, _U)
    if length <= 8:
        total = np.zeros(n, _U)
        for j, c in enumerate(_constants(length, seed)):
            total += hashes[j:j + n] * c
        return mix(total)
    factor = int(_constants(1, seed)[0])
    powers = _powers(len(hashes), _U(factor))
    back = _powers(n, _U(pow(factor, -1, 1 << 64)))
    sums = np.concatenate([np.zeros(1, _U), np.cumsum(hashes * powers)])
    return mix((sums[length:] - sums[:-length]) * back)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum over every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        done += step
    return values
