"""Read whole texts as byte arrays inside Spark tasks, a few megabytes at a time.

Positions are byte offsets into UTF-8.  All white space and punctuation looked for is ASCII, so
no boundary ever falls inside a character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 21


def byte_set(*parts: str | range) -> np.ndarray:
    """A table of 256 flags that marks the given ASCII characters or byte values."""
    table = np.zeros(256, bool)
    for part in parts:
        table[list(part) if isinstance(part, range) else [ord(c) for c in part]] = True
    return table


def lower_table() -> np.ndarray:
    """Maps A-Z to a-z and every other byte to itself."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def pieces(texts: pa.Array, most: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``most`` bytes: first row, their bytes, and the bounds of each text.

    A null counts as an empty text.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most, "right")) - 1)
        yield row, data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row]
        row = stop


def runs(kind: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of equal non-zero ``kind`` within each text: starts, ends, and each text's range of runs."""
    if not len(kind):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(bounds), np.int64)
    change = np.ones(len(kind) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[bounds] = True
    edges = np.flatnonzero(change)
    inside = kind[edges[:-1]] != 0
    starts, ends = edges[:-1][inside], edges[1:][inside]
    return starts, ends, np.searchsorted(starts, bounds)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the differences between 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each run; equal for equal runs anywhere."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    codes = mixed(np.arange(1, 257, dtype=np.uint64))
    powers = np.cumprod(np.full(int(lengths.max()), 0x9E3779B97F4A7C15, np.uint64))
    values = codes[data[place + np.repeat(starts, lengths)]] * powers[place]
    return mixed(np.add.reduceat(values, first) + lengths.astype(np.uint64))
