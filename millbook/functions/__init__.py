"""Column expressions shared by the reports. All use built-in Spark functions, with no Python UDFs."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName | int) -> Column:
    """Convert a column, a column name or an integer literal to a Column."""
    if isinstance(value, Column):
        return value
    return col(value) if isinstance(value, str) else lit(value)


def bigint_array(values: Iterable[int]) -> Column:
    """Build a bigint array literal from a single SQL expression to avoid a JVM call per element."""
    return expr(f"array({', '.join(f'{value:d}L' for value in values)})").cast(
        "array<bigint>"
    )
