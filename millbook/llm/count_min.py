"""A count-min sketch (Cormode and Muthukrishnan, 2005) that identifies digests guaranteed to be unique."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from millbook.llm.arrays import binary_slices, flatten_bytes

DIGEST_BYTES = 16

# Each half of a digest indexes a counter in one row of the sketch.
_SKETCH_DEPTH = 2
_COUNTERS_PER_DIGEST = 4
# Number of counters per segment. Each segment is merged by a single task.
_SEGMENT_SIZE = 1 << 18


@dataclass(frozen=True)
class CountMinSketch:
    """A sketch with ``width`` counters per row, stored as a bitmap of the counters whose final value exceeds one."""

    width: int
    above_one: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, digests_column: str, max_bytes: int) -> CountMinSketch:
        """Build a sketch from a column of digest arrays, using one byte per digest up to ``max_bytes``."""
        df = df.select(col(digests_column).alias("digests"))
        num_digests = df.agg(F.sum(size("digests"))).first()[0] or 0
        width = max(
            1, min(num_digests * _COUNTERS_PER_DIGEST, max_bytes * 8 // _SKETCH_DEPTH)
        )
        segments = (
            df.mapInArrow(
                partial(_count_batches, width=width), "segment long, cells binary"
            )
            .repartition("segment")
            .sortWithinPartitions("segment")
            .mapInArrow(_merge_segments, "segment long, bits binary")
        )
        above_one = np.zeros(
            (math.ceil(_SKETCH_DEPTH * width / _SEGMENT_SIZE), _SEGMENT_SIZE // 8),
            np.uint8,
        )
        for segment, bits in segments.collect():
            above_one[segment] = np.frombuffer(bits, np.uint8)
        return cls(width, above_one.ravel())

    def may_repeat(self, digests: pa.Array) -> np.ndarray:
        """Return whether each counted digest may be a duplicate. The sketch never undercounts, so false means unique."""
        indices = _counter_indices(digests, self.width)
        return (self.above_one[indices >> 3] >> (indices & 7) & 1).all(axis=1)


def _counter_indices(digests: pa.Array, width: int) -> np.ndarray:
    hashes = flatten_bytes(digests)[0].view("<u8").reshape(-1, _SKETCH_DEPTH)
    return (hashes % np.uint64(width)).astype(np.int64) + width * np.arange(
        _SKETCH_DEPTH
    )


def _count_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield a sparse sketch per batch: counter indices by segment, listed once, or twice if the count exceeds one."""
    for batch in batches:
        indices, counts = np.unique(
            _counter_indices(batch["digests"].flatten(), width), return_counts=True
        )
        indices = np.repeat(indices, np.minimum(counts, 2))
        segments, starts = np.unique(indices // _SEGMENT_SIZE, return_index=True)
        packed_indices = binary_slices(
            (indices % _SEGMENT_SIZE).astype("<u4"), np.append(starts, len(indices))
        )
        yield pa.record_batch({"segment": segments, "cells": packed_indices})


def _merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_segment_chunks() -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            segments, starts = np.unique(batch["segment"], return_index=True)
            for segment, (start, end) in zip(segments, pairwise([*starts, len(batch)])):
                yield segment, flatten_bytes(batch["cells"][start:end])[0].view("<u4")

    for segment, chunks in groupby(iter_segment_chunks(), itemgetter(0)):
        counters = sum(
            np.bincount(indices, minlength=_SEGMENT_SIZE) for _, indices in chunks
        )
        yield pa.record_batch(
            {
                "segment": [segment],
                "bits": [np.packbits(counters > 1, bitorder="little").tobytes()],
            }
        )
