"""Hashes of substrings and words of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text worked on at a time, in bytes.
RUN_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def _power(base: int, exponent: int) -> np.uint64:
    return np.uint64(pow(base, exponent, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class Hashed:
    """Hashes of any string in some bytes, from running sums; or in other symbols, given the value of each."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        values = values[data]
        up = np.multiply.accumulate(np.full(len(data) + 1, BASE, np.uint64))
        self.down = np.multiply.accumulate(np.full(len(data) + 1, _power(BASE, -1)))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows of about RUN_BYTES of text, their bytes end to end and the texts' sizes."""
    for batch in batches:
        sizes = np.diff(np.frombuffer(batch.column("text").buffers()[1], np.int32)[batch.column("text").offset :][: batch.num_rows + 1]).astype(np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // RUN_BYTES)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
            if end > start:
                rows = batch.slice(start, end - start)
                data = b"".join(memoryview(x.as_buffer()) for x in rows.column("text"))
                yield rows, np.frombuffer(data, np.uint8), sizes[start:end]


def word_bounds(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of all words in texts that lie end to end, and where each text's words begin; a last entry has their number."""
    ends = np.cumsum(sizes)
    inside = ~IS_SPACE[data]
    before, after = np.append(False, inside[:-1]), np.append(inside[1:], False)
    filled = ends[sizes > 0]
    before[filled[:-1]] = False
    after[filled - 1] = False
    starts, stops = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return starts, stops, np.searchsorted(starts, np.append(0, ends))


def hashed_words(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, with A to Z lowered, in texts that lie end to end, and where each text's words begin; a last entry has their number."""
    data = LOWER[data]
    starts, stops, edges = word_bounds(data, sizes)
    return Hashed(data).of(starts, stops), edges


def smallest_ahead(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every window of so many keys, from running minima of blocks as wide as the window."""
    blocks = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(keys)] = keys
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    n = len(keys) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])
