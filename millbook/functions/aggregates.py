"""Aggregate expressions. All use map-side partial aggregation, so a hot key shuffles one row per input partition."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    count_if,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from millbook.functions import ColumnOrName, as_column

# Data type for summed quantities and amounts.
TOTAL = "decimal(28,4)"


def total(
    value: ColumnOrName, where: Column | None = None, as_type: str = TOTAL
) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are no non-null values."""
    value = as_column(value)
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0)).cast(
        as_type
    )


def totals(*names: str, as_type: str = TOTAL) -> list[Column]:
    """Sum each named column, keeping its name as the alias."""
    return [total(name, as_type=as_type).alias(name) for name in names]


def pivot_totals(
    value: ColumnOrName,
    pivot_col: ColumnOrName,
    pivot_values: Mapping[str, object],
    where: Column | None = None,
    as_type: str = TOTAL,
) -> list[Column]:
    """Build one conditional sum per entry of ``pivot_values``, which maps output names to ``pivot_col`` values."""
    pivot_col = as_column(pivot_col)
    return [
        total(
            value,
            pivot_col == match if where is None else where & (pivot_col == match),
            as_type,
        ).alias(name)
        for name, match in pivot_values.items()
    ]


def any_row(condition: Column) -> Column:
    """Return whether any row matches ``condition``. The result is never null."""
    return count_if(condition) > 0


def last_by(
    value: ColumnOrName, *order_by: ColumnOrName, where: Column | None = None
) -> Column:
    """Return ``value`` from the last row when sorted by ``order_by`` ascending, nulls first."""
    sort_key = struct(*order_by)
    return max_by(value, sort_key if where is None else when(where, sort_key))


def first_by(
    value: ColumnOrName, *order_by: ColumnOrName, where: Column | None = None
) -> Column:
    """Return ``value`` from the first row when sorted by ``order_by`` ascending, nulls last."""
    sort_key = struct(
        *(field for column in order_by for field in (isnull(column), column))
    )
    return min_by(value, sort_key if where is None else when(where, sort_key))


def descending_id(column: ColumnOrName) -> Column:
    """Reverse the sort order of an integer id so that ``last_by`` breaks ties by lowest id."""
    return bitwise_not(column)
