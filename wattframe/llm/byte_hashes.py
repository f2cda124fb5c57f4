"""Hash the words and shingles of many texts at once, straight from their UTF-8 bytes.

Texts come as one array of bytes and the offsets at which each begins and the
last one ends, which is how Arrow holds a column of strings.  A-Z count as a-z.
Words are runs of bytes other than ASCII white space.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
PIECE = 1 << 20  # bytes hashed together, so that the arrays of 8 bytes a byte stay small


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


EXACT = mixed(np.arange(1, 257, dtype=np.uint64))
FOLDED = EXACT.copy()
FOLDED[65:91] = EXACT[97:123]
SOLID = np.ones(256, bool)
SOLID[[9, 10, 11, 12, 13, 32]] = False


@lru_cache(maxsize=4)
def powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


def texts_of(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a column of strings without nulls."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(offsets: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of texts that hold about PIECE bytes each; a longer text makes a range alone."""
    out, start = [], 0
    while start < len(offsets) - 1:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + PIECE, "right")) - 1)
        out.append((start, stop))
        start = stop
    return out


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and how many words each text has."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    solid = SOLID[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = solid[edges]
    goes_on = np.append(solid[1:] & ~begins[1:], False)
    starts, ends = np.flatnonzero(begins), np.flatnonzero(solid & ~goes_on) + 1
    size = max(PIECE, 1 << int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(FOLDED[data] * powers(size, BASE)[: len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * powers(size, pow(BASE, -1, 1 << 64))[starts])
    return hashes, np.diff(np.searchsorted(starts, offsets))


def joined_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hash of one thing followed by another."""
    return mixed(first * np.uint64(BASE) + second)


def shingle_hashes(words: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text's runs of ``n`` words in ascending order, and how many it has.

    A text of fewer words has one, of all its words; a text without words has none.
    """
    text = np.repeat(np.arange(len(counts)), counts)
    grams = words
    for k in range(1, n):
        grams = joined_hashes(grams[: len(words) - k], words[k:])
    whole = text[: len(grams)] == text[n - 1 :] if len(words) >= n else np.zeros(0, bool)
    grams, owner = grams[: len(whole)][whole], text[: len(whole)][whole]
    starts = np.cumsum(counts) - counts
    for i in np.flatnonzero((counts > 0) & (counts < n)):
        own = words[starts[i] : starts[i] + counts[i]]
        total = np.array([counts[i]], np.uint64)
        for word in own:
            total = joined_hashes(total, word)
        grams, owner = np.append(grams, total), np.append(owner, i)
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.bincount(owner[new], minlength=len(counts))


def gather(flat: np.ndarray, starts: np.ndarray, picked: np.ndarray) -> np.ndarray:
    """The pieces ``picked`` of ``flat``, which begin at ``starts``, one after another."""
    sizes = starts[picked + 1] - starts[picked]
    ends = np.cumsum(sizes)
    return flat[np.arange(sizes.sum()) + np.repeat(starts[picked] - ends + sizes, sizes)]
