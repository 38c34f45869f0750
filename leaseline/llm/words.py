"""Word hashes of whole Arrow text columns, computed with numpy.

A hash is a polynomial of a word's bytes modulo 2**64.  Running sums over the
bytes give all words of a block at once, so no word becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 19
BASE = 0x9E3779B97F4A7C15
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: The white space that separates words: blank, tab, line feed, vertical tab, form feed, return.
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: All of ASCII but letters and digits; other scripts' bytes belong to words.
NOT_ALPHANUMERIC = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _reserve(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        with np.errstate(over="ignore"):
            for name, base in (("_powers", BASE), ("_inverses", pow(BASE, -1, 1 << 64))):
                globals()[name] = np.cumprod(np.append(np.uint64(1), np.full(n, base, dtype=np.uint64)))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Lower-cased bytes and text bounds of about ``BLOCK`` bytes of whole texts at a time."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + BLOCK, side="right")) - 1)
        end = min(end, len(texts))
        yield LOWER[data[bounds[begin] : bounds[end]]], bounds[begin : end + 1] - bounds[begin]
        begin = end


def word_hashes(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the block, and each text's number of words."""
    hashes, counts, _ = stem_hashes(data, bounds, (), separators)
    return hashes, counts


def stem_hashes(data: np.ndarray, bounds: np.ndarray, lengths: tuple[int, ...], separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """As :func:`word_hashes`, and for each length in bytes the longer words' positions and the hashes of their beginnings."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(bounds) - 1, np.int64), []
    _reserve(n)
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < n)]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    first, last = np.flatnonzero(first), np.flatnonzero(last)
    total = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[:n])
    before = np.where(first > 0, total[first - 1], np.uint64(0))
    stems = []
    for length in lengths:
        longer = np.flatnonzero(last - first >= length)
        at = first[longer]
        stems.append((longer, mix((total[at + length - 1] - before[longer]) * _inverses[at])))
    return mix((total[last] - before) * _inverses[first]), np.diff(np.searchsorted(first, bounds)), stems


def shingles(hashes: np.ndarray, counts: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and each text's number of them.

    A text of fewer words has one, of all its words; an empty one has none.
    """
    n = len(hashes)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(n)
    starts = np.repeat(counts, counts) == left
    padded = np.append(hashes, np.zeros(width, np.uint64))
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * np.uint64(BASE) + np.where(left > k, padded[k : k + n], np.uint64(0))
    return mix(out[(left >= width) | starts]), np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
