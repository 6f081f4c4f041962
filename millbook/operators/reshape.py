"""Union, pivot, deduplication and allocation operators."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    inline,
    least,
    lit,
    rank,
    row_number,
    sequence,
    split,
    struct,
    trim,
    when,
)

from millbook.functions import ColumnOrName, as_column
from millbook.functions.aggregates import TOTAL, total, totals
from millbook.functions.numbers import (
    sum_columns,
    exact_product,
    positive_part,
    rounded_ratio,
    whole,
)
from millbook.operators.joins import Keys, as_key_list

_COPIES_PER_CHUNK = 100_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_sections(
    sections: Mapping[str, DataFrame], label_col: str = "section"
) -> DataFrame:
    """Union ``sections`` by column name, adding a leading column with each row's section name."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in sections.items()
    )


def merge_measures(
    dfs: Iterable[DataFrame], on: Keys, as_type: str = TOTAL
) -> DataFrame:
    """Return one row per key found in any DataFrame, summing every non-key column.

    This combines any number of fact tables in one shuffle, whereas full outer joins would need one each.
    """
    keys = as_key_list(on)
    combined = union_by_name(dfs)
    return combined.groupBy(*keys).agg(
        *totals(
            *(name for name in combined.columns if name not in keys), as_type=as_type
        )
    )


def unpivot_measures(
    df: DataFrame, key: ColumnOrName, value: ColumnOrName, *measures: Column
) -> DataFrame:
    """Unpivot to long format (key, ``measure``, ``value``), with one row per input row and non-null measure."""
    measure = measures[0] if len(measures) == 1 else explode(array(*measures))
    long_df = df.select(key, measure.alias("measure"), as_column(value).alias("value"))
    return long_df.filter(col("measure").isNotNull())


@dataclass(frozen=True)
class MeasureBlock:
    """An unpivot specification: each row matching ``where`` contributes ``value`` to its non-null ``measures``."""

    where: Column
    value: ColumnOrName
    measures: Sequence[Column]


def unpivot_blocks(df: DataFrame, on: Keys, *blocks: MeasureBlock) -> DataFrame:
    """Unpivot all ``blocks`` to long format in a single pass over ``df``."""
    measure_structs = (
        struct(
            when(block.where, measure).alias("measure"),
            as_column(block.value).alias("value"),
        )
        for block in blocks
        for measure in block.measures
    )
    filtered = df.filter(reduce(operator.or_, (block.where for block in blocks)))
    return filtered.select(*as_key_list(on), inline(array(*measure_structs))).filter(
        col("measure").isNotNull()
    )


def sum_cells(long_df: DataFrame, key: str) -> DataFrame:
    return long_df.groupBy(key, "measure").agg(total("value").alias("value"))


def pivot_measures(
    long_df: DataFrame, key: str, measures: Sequence[str], in_whole_units: bool = False
) -> DataFrame:
    """Pivot to one row per key and one column per listed measure, containing its sum or 0 if missing.

    The data stays in long format through both shuffles, with at most one row per key and measure in the second.
    Conditional sums would shuffle an aggregation buffer for every column with every row.
    """
    return pivot_summed_measures(sum_cells(long_df, key), key, measures, in_whole_units)


def pivot_summed_measures(
    summed: DataFrame, key: str, measures: Sequence[str], in_whole_units: bool = False
) -> DataFrame:
    """Like ``pivot_measures``, for input already aggregated by ``sum_cells``."""
    summed = summed.withColumn("value", whole("value")) if in_whole_units else summed
    wide_df = (
        summed.repartition(key)
        .groupBy(key)
        .pivot("measure", list(measures))
        .agg(F.max("value"))
    )
    return wide_df.fillna(0, list(measures))


def expand_to_grains(
    df: DataFrame, columns: Sequence[str], grains: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Repeat each row per ``grain`` with that grain's values for ``columns``, so one aggregation covers all grains."""
    grain_structs = (
        struct(
            lit(grain).alias("grain"),
            *(value.alias(name) for name, value in zip(columns, values)),
        )
        for grain, values in grains.items()
    )
    return df.select("*", inline(array(*grain_structs)))


def deduplicate_by_id(
    df: DataFrame, id_col: str, *columns: ColumnOrName, along: Sequence[str] = ()
) -> DataFrame:
    """Select the id and ``columns`` and drop duplicates. Rows that share an id must be exact duplicates.

    ``along`` optionally lists the partition key and then the sort columns of a downstream window. Deduplication then
    reuses that window's shuffle and sort instead of running map-side, so keys must not be skewed, counting duplicates.
    """
    df = df.select(id_col, *columns)
    if not along:
        return df.distinct()
    partition_key, *sort_cols = dict.fromkeys([*along, *df.columns])
    window = Window.partitionBy(partition_key).orderBy(*sort_cols)
    # Duplicates share a rank, which equals the row number of the first occurrence.
    is_first = rank().over(window) == row_number().over(window)
    return df.withColumn("_is_first", is_first).filter("_is_first").drop("_is_first")


def repeat_rows(df: DataFrame, count_col: str, index_col: str = "copy") -> DataFrame:
    """Repeat each row ``count_col`` times, with a 1-based ``index_col``. Large counts are spread across tasks."""
    count = col(count_col)
    chunk_starts = sequence(lit(1), count, lit(_COPIES_PER_CHUNK))
    chunks = df.filter(count > 0).withColumn("_first", explode(chunk_starts))
    indices = sequence("_first", least(count, col("_first") + (_COPIES_PER_CHUNK - 1)))
    return (
        chunks.repartition(*chunks.columns)
        .withColumn(index_col, explode(indices))
        .drop("_first")
    )


def allocate_evenly(
    df: DataFrame, recipients_col: str, amount_col: str, scale: int = 2
) -> DataFrame:
    """Explode a comma-separated list to one row per non-blank ``entry``, each with an equal, rounded ``share``.

    Blank entries count toward the divisor but their shares are dropped: 10 over "A,,B" gives 3.33 twice.
    """
    recipients = split(recipients_col, ",")
    return (
        df.withColumn("share", rounded_ratio(amount_col, array_size(recipients), scale))
        .withColumn("entry", explode(recipients))
        .filter(trim("entry") != "")
    )


def allocation_weights(weight: Column, group_col: str, order_col: str) -> Column:
    """Return a struct of each row's cumulative weights and its group's total weight, for ``allocate_pro_rata``.

    Negative weights count as 0. If all weights in a group are 0, its rows are weighted equally.
    """
    group_window = Window.partitionBy(group_col)
    running_window = group_window.orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, 0
    )

    def accumulate_weights(row_weight: Column) -> Column:
        running_total = F.sum(row_weight).over(running_window)
        group_total = F.sum(row_weight).over(group_window)
        return struct(
            (running_total - row_weight).alias("before"),
            running_total.alias("through"),
            group_total.alias("overall"),
        )

    weighted = accumulate_weights(positive_part(weight).cast(TOTAL))
    uniform = accumulate_weights(lit(1).cast(TOTAL))
    return when(F.max(weight).over(group_window) > 0, weighted).otherwise(uniform)


def allocate_pro_rata(amount: Column, weights_col: str) -> Column:
    """Return the row's pro rata share of ``amount`` to four decimal places, or the full amount if it has no weights.

    ``weights_col`` holds the result of ``allocation_weights``. Running totals are rounded instead of individual shares,
    so a group's shares sum to exactly ``amount``.
    """
    previous_total, running_total = (
        rounded_ratio(
            exact_product(amount, f"{weights_col}.{field}"), f"{weights_col}.overall", 4
        )
        for field in ("before", "through")
    )
    return coalesce(running_total - previous_total, amount).cast(TOTAL)


def allocate_in_order(
    amount: ColumnOrName, capacity_cols: Sequence[str]
) -> list[Column]:
    """Allocate ``amount`` across ``capacity_cols`` in order, filling each up to its value before moving to the next.

    With aging buckets listed newest first, this gives the FIFO balance remaining in each bucket. Only the bucket totals
    are needed, so the underlying movements are never sorted.
    """
    amount = as_column(amount)
    return [
        least(
            name,
            positive_part(
                amount - sum_columns(capacity_cols[:position]) if position else amount
            ),
        )
        .cast(TOTAL)
        .alias(name)
        for position, name in enumerate(capacity_cols)
    ]
