"""Helpers for the Arrow batches and numpy arrays that tasks work on."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

# An odd multiplier with well mixed bits: 2^64 divided by the golden ratio.
_BASE = 0x9E3779B97F4A7C15


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> pa.LargeBinaryArray:
    """Texts as UTF-8 bytes, with null as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, and the offsets of their starts followed by the total length."""
    values = as_bytes(texts)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_slices(items: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The raw bytes of ``items`` between each two neighbouring ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where consecutive slices of these sizes start, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and size, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and exclusive end of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


class RollingHash:
    """64-bit polynomial hashes of every ``width`` consecutive values, in arrays of up to ``capacity`` values."""

    def __init__(self, width: int, capacity: int):
        self._width = width
        self._powers = np.cumprod(np.full(capacity, _BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(capacity, pow(_BASE, -1, 1 << 64), np.uint64)
        ) * np.uint64(_BASE)

    def __call__(self, values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[: len(values)], out=sums[1:])
        hashes = sums[self._width :] - sums[: -self._width]
        hashes *= self._inverses[: len(hashes)]
        return hashes


class WordCache:
    """Remembers up to ``capacity`` results of a function that works on many words at once."""

    def __init__(self, compute: Callable[[list[bytes]], list[bytes]], capacity: int):
        self._compute = compute
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def __call__(self, words: list[bytes]) -> list[bytes]:
        if len(self._known) > self._capacity:
            # Frequent words come up early, so the newest entries are the ones to forget.
            while len(self._known) > self._capacity * 2 // 3:
                self._known.popitem()
        results = list(map(self._known.get, words))
        missing = [place for place, result in enumerate(results) if result is None]
        for place, result in zip(
            missing, self._compute([words[place] for place in missing])
        ):
            results[place] = self._known[words[place]] = result
        return results
