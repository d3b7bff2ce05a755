"""Words and n-grams of a batch of texts as numpy arrays.

The texts of an Arrow column already lie end to end in one UTF-8 buffer. The
functions here mark words in that buffer and hash spans of it without making a
Python string for each word, so a pass over a text costs a few nanoseconds a byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once. Working arrays take about 60 times as much.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)

#: Bytes that belong to a word when words are split at ASCII white space only.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes that belong to a word when punctuation splits words too. All bytes of
#: letters beyond ASCII count as letters.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1),
         *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True

#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def blocks(column: pa.Array, size: int = BLOCK_BYTES
           ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, bounds) for runs of texts of about ``size`` bytes.

    Text ``i`` of a run is ``bytes[bounds[i]:bounds[i + 1]]``. A null text is
    empty. A text longer than ``size`` makes a run of its own.
    """
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, values = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield row, data[bounds[row]:bounds[stop]], bounds[row:stop + 1] - bounds[row]
        row = stop


def words(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, stop and text number of every maximal run of ``inside`` bytes.

    ``inside`` has a flag for each of the 256 byte values. No word crosses from
    one text into the next.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, none
    flag = inside[data]
    first, last = flag.copy(), flag.copy()
    first[1:] &= ~flag[:-1]
    last[:-1] &= ~flag[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = flag[edges]
    last[edges - 1] = flag[edges - 1]
    start = np.flatnonzero(first)
    return start, np.flatnonzero(last) + 1, np.searchsorted(bounds, start, "right") - 1


def _powers(base: int, n: int, kept: dict[int, np.ndarray] = {}) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64, kept between calls."""
    if base not in kept or len(kept[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 2), base, np.uint64)
        steps[0] = 1
        kept[base] = np.multiply.accumulate(steps)
    return kept[base][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


class SpanHashes:
    """64-bit hashes of any spans of one buffer, from one pass of prefix sums."""

    def __init__(self, values: np.ndarray):
        terms = (values.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(values))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        shift = _powers(_UNBASE, len(self.sums))[start]
        return mixed((self.sums[stop] - self.sums[start]) * shift)


def count_between(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between each two neighbouring bounds."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]
