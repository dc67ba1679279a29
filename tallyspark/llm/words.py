"""Hashes of words and shingles for whole Arrow columns at once.

Texts are worked on as one UTF-8 buffer, so no Python object is made per word.
A word's hash is a polynomial of its bytes modulo 2**64. It comes from the
difference of two prefix sums, so the cost doesn't depend on word length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at a time; a longer text is hashed alone. Bounds the memory of a task.
BLOCK_BYTES = 1 << 21
#: Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
#: White space: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[LOWER]

#: Character classes: 0 white space, 1 letters, digits and all beyond ASCII, 2 other signs.
KIND = np.full(256, 2, np.uint8)
KIND[128:] = 1
for _first, _last in ("09", "AZ", "az"):
    KIND[ord(_first):ord(_last) + 1] = 1
KIND[list(SPACES)] = 0
#: The same with signs as part of the word.
PLAIN_KIND = np.minimum(KIND, 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all of its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i below 2**bits."""
    inverse = pow(BASE, -1, 2**64)
    out = []
    for base in (BASE, inverse):
        x = np.full(1 << bits, base, np.uint64)
        x[0] = 1
        out.append(np.cumprod(x, dtype=np.uint64))
    return out[0], out[1]


def text_blocks(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive rows with about ``BLOCK_BYTES``; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = PLAIN_KIND) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and for each text the number of its first word (one more at the end).

    A word is a longest run of bytes of one ``kind`` other than 0. A-Z count as a-z.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    kinds = kind[data]
    change = np.empty(len(data) + 1, bool)
    change[0] = change[-1] = True
    np.not_equal(kinds[1:], kinds[:-1], out=change[1:-1])
    change[offsets] = True
    edges = np.flatnonzero(change)
    inside = kinds[edges[:-1]] > 0
    starts, ends = edges[:-1][inside], edges[1:][inside]
    power, inverse = _powers(max(21, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * power[:len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * inverse[starts]
    return mix(hashes + (ends - starts).astype(np.uint64)), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of a text, and where each text's begin.

    A text with fewer words, but at least one, has one shingle: all its words.
    """
    counts = np.diff(first)
    ends = np.repeat(first[1:], counts)
    at = np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for j in range(size):
        factor = np.uint64(pow(BASE, 2 * j + 1, 2**64))
        total += np.where(at + j < ends, padded[j:j + len(words)], np.uint64(j)) * factor
    keep = at + size <= ends
    keep[first[:-1][counts > 0]] = True
    return mix(total[keep]), np.concatenate([[0], np.cumsum(keep)])[first]
