"""Detect items whose demand has risen or fallen for three consecutive months."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from decimal import Decimal
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    month,
    signum,
    substring_index,
    when,
)

from millbook.functions.aggregates import pivot_totals, total, totals
from millbook.functions.dates import (
    between_days,
    first_of_month,
    in_months,
    month_offset,
)
from millbook.functions.numbers import sum_columns, or_zero, rounded_ratio
from millbook.functions.text import label
from millbook.operators.joins import join_aggregates, attach
from millbook.operators.reshape import MeasureBlock, unpivot_blocks
from millbook.plans import Run
from millbook.reports.common import SALES, is_document
from millbook.reports.planning.demand import is_product, read_monthly_figures
from millbook.sources import Sources

# Monthly column names, latest first, for item sales and class-level store sell-out.
_SALES = {f"s{k}": -k for k in range(1, 5)}
_SELL_OUT = [f"sell_out_{k}" for k in range(1, 5)]

_SHIPPED_IN = "shipped_in_month"

# Trend name -> (comparison operator, sales threshold, sell-out threshold). Thresholds are month-on-month ratios.
_TRENDS = {
    "UpTrend": (operator.ge, Decimal("1.15"), Decimal("1.10")),
    "DownTrend": (operator.le, Decimal("0.85"), Decimal("0.80")),
}


def _all_ratios_meet(
    columns: Sequence[str], compare: Callable[[Column, int], Column], threshold: Decimal
) -> Column:
    """Check that each column's ratio to the next meets ``threshold``. Cross-multiplying keeps the comparison exact."""
    conditions = (
        (older != 0)
        & compare(signum(newer - older * lit(threshold)) * signum(older), 0)
        for newer, older in pairwise(map(col, columns))
    )
    return reduce(operator.and_, conditions)


def year_shipments_block(run: Run) -> MeasureBlock:
    """Define measures for units shipped per calendar month, from 1 January through the first of this month."""
    in_year = between_days(
        "created_at", run.date.replace(month=1, day=1), first_of_month(run.date)
    )
    return MeasureBlock(
        is_document(SALES, "NOTE") & in_year,
        "quantity",
        [label(_SHIPPED_IN, month("created_at"))],
    )


def sell_out_block(run: Run) -> MeasureBlock:
    """Define store sell-out measures for each of the last four months."""
    is_recent = (col("kind") == "SELLOUT") & in_months(
        "month_date", run.date, -len(_SELL_OUT), -1
    )
    return MeasureBlock(
        is_recent,
        "quantity",
        [label("sell_out", -month_offset("month_date", run.date))],
    )


def with_trend(
    items: DataFrame,
    run: Run,
    sales_columns: Sequence[str],
    shipped: DataFrame,
    sell_out: DataFrame,
) -> DataFrame:
    """Add ``year_average`` and ``trend`` to rows with ``item_code``, ``class1`` and four monthly ``sales_columns``.

    ``shipped`` and ``sell_out`` hold ``year_shipments_block`` and ``sell_out_block`` cells. Other measures are ignored.
    """
    last_shipped_month = F.max(substring_index("measure", "_", -1).cast("int"))
    year_average = (
        shipped.filter(col("measure").startswith(_SHIPPED_IN))
        .groupBy("item_code")
        .agg(rounded_ratio(total("value"), last_shipped_month).alias("year_average"))
    )
    class_trend = coalesce(
        *(
            when(_all_ratios_meet(_SELL_OUT, compare, threshold), name)
            for name, (compare, _, threshold) in _TRENDS.items()
        )
    )
    class_trends = (
        sell_out.filter(col("measure").isin(_SELL_OUT))
        .groupBy("item_code")
        .agg(*pivot_totals("value", "measure", {name: name for name in _SELL_OUT}))
        .join(run.sources.items().select("item_code", "class1"), "item_code")
        .groupBy("class1")
        .agg(*totals(*_SELL_OUT))
        .select("class1", class_trend.alias("class_trend"))
    )

    diff_from_average = sum_columns(sales_columns[:3]) - 3 * or_zero("year_average")
    trend = when(col(sales_columns[0]) == 0, "")
    for name, (compare, sales_threshold, _) in _TRENDS.items():
        supports_trend = (col("class_trend") == name) & compare(diff_from_average, 0)
        trend = trend.when(
            supports_trend & _all_ratios_meet(sales_columns, compare, sales_threshold),
            name,
        )
    return (
        attach(items.join(year_average, "item_code", "left"), class_trends, "class1")
        .withColumns(
            {"year_average": or_zero("year_average"), "trend": trend.otherwise("")}
        )
        .drop("class_trend")
    )


def sales_trend(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Flag products whose sales and class-level store sell-out both rose or both fell for three consecutive months.

    The three-month sales average must also be at least the year's average monthly shipments (at most, for a downtrend).
    """
    run = Run.of(spark, source, **options)
    products = run.sources.items().filter(is_product()).select("item_code", "class1")
    sales = (
        read_monthly_figures(run, -4, -1, "SALE")
        .groupBy("item_code")
        .agg(*pivot_totals("quantity", "month", _SALES))
    )
    shipped = unpivot_blocks(
        run.sources.documents("NOTE"), "item_code", year_shipments_block(run)
    )
    sell_out = unpivot_blocks(
        run.sources.figures("SELLOUT"), "item_code", sell_out_block(run)
    )
    return with_trend(
        join_aggregates(products, [sales], "item_code"),
        run,
        list(_SALES),
        shipped,
        sell_out,
    ).drop("class1")
