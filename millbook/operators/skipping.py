"""Data skipping: look up keys in a large table without a full scan."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, shiftright
from pyspark.sql.types import IntegralType

from millbook.sources.storage import (
    BROADCAST_LIMIT_ROWS,
    BROADCAST_LIMIT_VALUE_BYTES,
    materialize_with_metrics,
    estimate_size_bytes,
)

Range = tuple[int, int]

_MAX_RANGES = 32
# Maximum number of key ranges per column collected to the driver for coalescing.
_MAX_STRETCHES = 10_000


class KeySet:
    """A set of distinct keys, materialized once and used to filter any number of tables.

    A join alone discards non-matching rows only after reading them. Each integer key column is therefore also pushed
    down as a few range predicates, which let Parquet skip files, row groups and pages. The ranges exclude the widest
    gaps between keys, so an old order with new activity adds one narrow range rather than all the years in between.
    """

    def __init__(self, keys: DataFrame):
        keys, metrics = materialize_with_metrics(
            keys.dropna(), count=F.count("*"), size=estimate_size_bytes(keys)
        )
        can_broadcast = (
            metrics["count"] <= BROADCAST_LIMIT_ROWS
            and metrics["size"] <= BROADCAST_LIMIT_VALUE_BYTES
        )
        #: The keys, excluding any that contain a null.
        self.keys = keys
        self._joined = broadcast(keys) if can_broadcast else keys
        integer_cols = [
            field.name
            for field in keys.schema
            if isinstance(field.dataType, IntegralType)
        ]
        #: Inclusive ranges covering all values of each integer column.
        self.ranges = {
            name: coalesce_ranges(key_ranges)
            for name, key_ranges in zip(
                integer_cols,
                _collect_key_ranges(keys.select(integer_cols), metrics["count"]),
            )
        }

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that match one of the keys. Nulls never match."""
        return self.near(df).join(self._joined, self.keys.columns, "left_semi")

    def near(self, df: DataFrame) -> DataFrame:
        """Apply only the range predicates, returning a superset of ``matching``."""
        for name, ranges in self.ranges.items():
            df = df.filter(in_ranges(name, ranges))
        return df


def in_ranges(column: str, ranges: Sequence[Range]) -> Column:
    return expr(
        " OR ".join(
            f"`{column}` >= {low} AND `{column}` <= {high}"
            for low, high in ranges[::-1]
        )
        or "false"
    )


def coalesce_ranges(ranges: Iterable[Range], count: int = _MAX_RANGES) -> list[Range]:
    """Merge ``ranges`` into at most ``count`` ranges that cover them with as few extra values as possible."""
    sorted_ranges = sorted(ranges)
    lows = [low for low, _ in sorted_ranges]
    running_max = list(accumulate((high for _, high in sorted_ranges), max))
    gaps = {
        i: lows[i] - running_max[i - 1]
        for i in range(1, len(lows))
        if lows[i] > running_max[i - 1] + 1
    }
    split_indices = sorted(heapq.nlargest(count - 1, gaps, gaps.get))
    return [
        (lows[start], running_max[end - 1])
        for start, end in pairwise([0, *split_indices, len(lows)])
        if start < end
    ]


def _collect_key_ranges(keys: DataFrame, count: int) -> list[list[Range]]:
    """Collect ranges for each column: one per value for small key sets, otherwise the min and max of each bucket."""
    if count <= _MAX_STRETCHES:
        rows = keys.collect() if count and keys.columns else []
        return [[(row[name], row[name]) for row in rows] for name in keys.columns]

    def collect_bucket_ranges(name: str, shift: int) -> list[Range]:
        buckets = keys.groupBy(shiftright(col(name).cast("bigint"), shift)).agg(
            F.min(name), F.max(name)
        )
        ranges = [row[1:] for row in buckets.limit(_MAX_STRETCHES + 1).collect()]
        return (
            ranges
            if len(ranges) <= _MAX_STRETCHES
            else collect_bucket_ranges(name, min(shift + 6, 63))
        )

    return [
        collect_bucket_ranges(name, (count // _MAX_STRETCHES).bit_length())
        for name in keys.columns
    ]
