"""String helpers for codes, labels and comma-separated lists."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    sort_array,
    split,
    transform,
    when,
)

from millbook.functions import ColumnOrName, as_column


def or_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether ``text`` is null or empty."""
    return or_empty(text) == ""


def decode(
    code: ColumnOrName, mapping: Mapping[object, object], default: object = None
) -> Column:
    """Map ``code`` to a literal or column using ``mapping``. Return ``default`` for null and unmapped codes."""
    code = as_column(code)
    (first_key, value), *remaining = mapping.items()
    case_expr = when(code == first_key, value)
    for key, value in remaining:
        case_expr = case_expr.when(code == key, value)
    return case_expr.otherwise(default)


def label(*parts: str | Column) -> Column:
    """Join string literals and columns with underscores, as in a column name. Return null if any part is null."""
    return concat(*[expr for part in parts for expr in (lit("_"), lit(part))][1:])


def progress(completed: ColumnOrName, total: ColumnOrName) -> Column:
    """Format two counts as a string such as ``2/3``, treating nulls as 0."""
    return concat_ws("/", coalesce(completed, lit(0)), coalesce(total, lit(0)))


def split_list(text: ColumnOrName) -> Column:
    """Split a comma-separated string into its non-empty items, without trimming. Null yields an empty array."""
    return F.filter(split(or_empty(text), ","), lambda item: item != "")


def format_list(
    values: ColumnOrName, formatter: Callable[[Column], Column] | None = None
) -> Column:
    """Format an array as a comma-separated string. Values are sorted before formatting, so 9 comes before 10."""
    sorted_values = sort_array(values)
    return array_join(
        (
            transform(sorted_values, formatter)
            if formatter
            else sorted_values.cast("array<string>")
        ),
        ", ",
    )
