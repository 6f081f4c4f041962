"""Distributed row numbers and running totals that never move a whole table or hot key into one task.

Rows are range-partitioned by the sort order. Each partition is processed independently, then offset by the totals of
the preceding partitions. Range boundaries are sampled and can change on recomputation, so the partitions are
materialized to shared storage before being read twice.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from millbook.functions import bigint_array
from millbook.functions.aggregates import TOTAL
from millbook.functions.numbers import sum_columns, or_zero
from millbook.operators.reshape import deduplicate_by_id, union_by_name
from millbook.sources.storage import materialize, materialize_with_metrics

# monotonically_increasing_id() stores the row position in this many low bits, and the partition ID in the high bits.
_POSITION_BITS = 33

# A key is hot if its row count exceeds this fraction of an average shuffle partition.
_SKEW_THRESHOLD = 0.5
# Rows are counted per hash bucket, so the aggregation stays small regardless of key cardinality.
_BUCKETS_PER_PARTITION = 32


def add_row_numbers(
    df: DataFrame, order: Sequence[Column], output_col: str
) -> DataFrame:
    """Sort ``df`` by ``order`` and prepend ``output_col`` with consecutive row numbers starting at 1."""
    # Break ties by input partition ID, so a large group of equal rows can also be split across partitions.
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order, "_origin")
        .drop("_origin")
    )
    partitioned_df = materialize(
        sorted_df.withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _POSITION_BITS).cast("int")
    position = col("_place").bitwiseAND((1 << _POSITION_BITS) - 1)

    sizes = dict(partitioned_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    return partitioned_df.select(
        (bigint_array(offsets)[partition_id] + position).alias(output_col), *df.columns
    )


def add_running_totals(
    df: DataFrame,
    value_col: str,
    key: str,
    order: Sequence[str],
    balances: Mapping[str, Sequence[str]],
    once_per: str | None = None,
) -> DataFrame:
    """Add running totals of ``value_col`` per ``key``, sorted by ``order``, which must have no ties.

    ``balances`` maps each output column to additional grouping columns; an empty sequence totals over the whole key.
    If the input may contain duplicates, pass its ID column as ``once_per`` to drop them with ``deduplicate_by_id``.

    Only hot keys, and the few that share a hash bucket with one, are range-partitioned. Every other key fits in one
    task and uses a plain window with a single shuffle.
    """
    df, metrics = materialize_with_metrics(df, count=count("*"))
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = pmod(xxhash64(key), partitions * _BUCKETS_PER_PARTITION)
    avg_size = metrics["count"] / partitions
    # Safe to collect: fewer than partitions / _SKEW_THRESHOLD buckets can exceed the threshold.
    hot_buckets = dict(
        df.groupBy(bucket)
        .count()
        .filter(col("count") > _SKEW_THRESHOLD * avg_size)
        .collect()
    )
    is_hot = bucket.isin(list(hot_buckets))
    regular_df = df.filter(~is_hot)
    hot_df = df.filter(is_hot)
    if once_per:
        # A heavily duplicated row makes its key hot, so it is still deduplicated map-side.
        columns = [name for name in df.columns if name != once_per]
        regular_df = deduplicate_by_id(
            regular_df, once_per, *columns, along=[key, *order]
        )
        hot_df = deduplicate_by_id(hot_df, once_per, *columns)

    totals_df = _running_totals_by_key(regular_df, value_col, key, order, balances)
    if not hot_buckets:
        return totals_df
    partitioned_df = hot_df.repartitionByRange(
        math.ceil(sum(hot_buckets.values()) / avg_size), key, *order
    )
    return totals_df.unionByName(
        _running_totals_across_partitions(
            partitioned_df, value_col, key, order, balances
        )
    )


def _running_totals_by_key(
    df: DataFrame,
    value_col: str,
    key: str,
    order: Sequence[str],
    balances: Mapping[str, Sequence[str]],
) -> DataFrame:
    def running_total(group_cols: Sequence[str]) -> Column:
        w = Window.partitionBy(key, *group_cols).orderBy(*order)
        return or_zero(
            F.sum(value_col).over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
        ).cast(TOTAL)

    return df.withColumns(
        {name: running_total(group_cols) for name, group_cols in balances.items()}
    )


def _running_totals_across_partitions(
    df: DataFrame,
    value_col: str,
    key: str,
    order: Sequence[str],
    balances: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Add running totals for keys that span partitions. ``df`` must be range-partitioned by ``key`` and ``order``."""
    partitioned_df = materialize(df.withColumn("_slice", spark_partition_id()))

    def partition_offset(group_cols: Sequence[str]) -> Column:
        w = (
            Window.partitionBy(key, *group_cols)
            .orderBy("_slice")
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        return F.sum("_subtotal").over(w)

    def running_total(name: str, group_cols: Sequence[str]) -> Column:
        w = Window.partitionBy("_slice", key, *group_cols).orderBy(
            col("_is_opening").desc(), *order
        )
        cumulative = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return sum_columns(
            [F.max(name).over(cumulative), F.sum(value_col).over(cumulative)]
        ).cast(TOTAL)

    # Only the last key of a partition can continue into the next, where it needs opening-balance rows. These sort
    # first and are dropped afterwards.
    boundary_keys = [
        row[1] for row in partitioned_df.groupBy("_slice").agg(F.max(key)).collect()
    ]
    offsets = (
        partitioned_df.filter(col(key).isNull() | col(key).isin(boundary_keys))
        .groupBy(
            "_slice",
            key,
            *sorted(
                {column for group_cols in balances.values() for column in group_cols}
            ),
        )
        .agg(F.sum(value_col).alias("_subtotal"))
        .withColumns(
            {
                name: partition_offset(group_cols)
                for name, group_cols in balances.items()
            }
        )
        .dropna(how="all", subset=list(balances))
    )
    return (
        union_by_name(
            [
                partitioned_df.withColumn("_is_opening", lit(False)),
                offsets.withColumn("_is_opening", lit(True)),
            ]
        )
        .withColumns(
            {
                name: running_total(name, group_cols)
                for name, group_cols in balances.items()
            }
        )
        .filter(~col("_is_opening"))
        .select(*df.columns, *balances)
    )
