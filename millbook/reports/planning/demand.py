"""Forecast, sales and shipment quantities per item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofmonth, grouping_id, lit, trim, when

from millbook.functions.aggregates import pivot_totals, total, totals
from millbook.functions.dates import in_months, month_offset
from millbook.functions.numbers import sum_columns, or_zero, percent, rounded_ratio
from millbook.functions.text import decode, label
from millbook.operators.joins import join_aggregates
from millbook.operators.reshape import (
    MeasureBlock,
    unpivot_measures,
    unpivot_blocks,
    union_by_name,
    pivot_measures,
)
from millbook.plans import Run
from millbook.reports.common import (
    LAST_PRODUCT_GROUP,
    SALES,
    is_document,
    is_featured_part,
    filter_known_items,
    region_name,
)
from millbook.sources import Sources

HISTORY_MONTHS = 12
FORWARD_MONTHS = 6

# Recent sales are averaged over this many months, each counted as 30 days.
RECENT_MONTHS = 6
DAYS_PER_MONTH = 30

# Regions that are planned separately.
PLANNED_REGIONS = ("north", "south")

# Column suffixes are months back (starting at 1) for history and months ahead (starting at 0) for the outlook.
FORECASTS = [f"forecast_{k}" for k in range(1, HISTORY_MONTHS + 1)]
ACTUALS = [f"actual_{k}" for k in range(1, HISTORY_MONTHS + 1)]
OUTLOOK = [
    f"{region}_{k}"
    for region in ("all", *PLANNED_REGIONS)
    for k in range(FORWARD_MONTHS)
]

_FIRST_PRODUCT_GROUP = 100


def is_product() -> Column:
    return col("item_group").between(_FIRST_PRODUCT_GROUP, LAST_PRODUCT_GROUP)


def is_plannable() -> Column:
    return ~col("item_type").isin("P", "R")


def read_controlled_items(run: Run) -> DataFrame:
    """Read items under stock control: plannable products and featured spare parts, excluding packaging."""
    is_controlled = (is_product() | is_featured_part(run)) & ~col("item_name").like(
        "%carton%"
    )
    return run.sources.items().filter(is_plannable() & is_controlled)


def is_month_figure() -> Column:
    """Match monthly figures, which are dated the 15th. Planning ignores rows with other dates."""
    return dayofmonth("month_date") == 15


def read_monthly_figures(
    run: Run, start_offset: int, end_offset: int, *kinds: str
) -> DataFrame:
    """Read figures for an inclusive range of month offsets, adding the offset as ``month``."""
    figures = run.sources.figures(*kinds).filter(
        in_months("month_date", run.date, start_offset, end_offset) & is_month_figure()
    )
    return figures.withColumn("month", month_offset("month_date", run.date))


def month_block(
    run: Run, start_offset: int, end_offset: int, kind: str, *name_parts: str | Column
) -> MeasureBlock:
    """Define one measure per month in an inclusive range, named from ``name_parts`` and the absolute month offset."""
    in_block = (
        (col("kind") == kind)
        & in_months("month_date", run.date, start_offset, end_offset)
        & is_month_figure()
    )
    return MeasureBlock(
        in_block,
        "quantity",
        [label(*name_parts, F.abs(month_offset("month_date", run.date)))],
    )


def history_blocks(run: Run) -> list[MeasureBlock]:
    """Define the ``FORECASTS`` and ``ACTUALS`` measures over the monthly figures."""
    prefix_by_kind = {"FORECAST": "forecast", "SALE": "actual"}
    return [
        month_block(run, -HISTORY_MONTHS, -1, kind, prefix)
        for kind, prefix in prefix_by_kind.items()
    ]


def past_daily() -> Column:
    """Compute recent average daily sales from the ``ACTUALS`` columns."""
    return rounded_ratio(
        sum_columns(ACTUALS[:RECENT_MONTHS]), RECENT_MONTHS * DAYS_PER_MONTH
    )


def demand_history(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Return twelve months of forecast and actual sales per item under stock control, including items with no data."""
    run = Run.of(spark, source, **options)
    cells = unpivot_blocks(
        run.sources.figures("FORECAST", "SALE"), "item_code", *history_blocks(run)
    )
    history = pivot_measures(
        cells, "item_code", [*FORECASTS, *ACTUALS], in_whole_units=True
    )
    items = read_controlled_items(run).select("item_code")
    return join_aggregates(items, [history], "item_code").withColumn(
        "past_daily", past_daily()
    )


def build_outlook_cells(run: Run) -> DataFrame:
    """Build long-format ``OUTLOOK`` cells, excluding withdrawn forecasts (those netting to 0 per item and cost centre)."""
    # Rows not dated the 15th still count toward the net, so assign them month -1, which has no output column.
    month = (
        when(is_month_figure(), month_offset("month_date", run.date))
        .otherwise(-1)
        .alias("month")
    )
    forecasts = (
        run.sources.figures("FORECAST")
        .filter(in_months("month_date", run.date, 0, FORWARD_MONTHS - 1))
        .groupBy("item_code", "cost_center", month)
        .agg(total("quantity").alias("quantity"))
        # Each window partition has only one row per month.
        .withColumn(
            "net",
            F.sum("quantity").over(Window.partitionBy("item_code", "cost_center")),
        )
        .filter(col("net") != 0)
        .join(run.sources.lookup("COST_CENTER", "cost_center", "region"), "cost_center")
    )
    regions = ("all", region_name(*PLANNED_REGIONS))
    return unpivot_measures(
        forecasts,
        "item_code",
        "quantity",
        *(label(region, col("month")) for region in regions),
    )


def forward_forecast(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Return the six-month forward forecast per item: nationwide, north and south."""
    run = Run.of(spark, source, **options)
    return filter_known_items(
        pivot_measures(build_outlook_cells(run), "item_code", OUTLOOK), run
    )


def with_cost_center(df: DataFrame, run: Run) -> DataFrame:
    """Left join on the trimmed cost centre to add ``division``, ``region``, ``channel`` and ``known_center``."""
    cost_centers = run.sources.lookup(
        "COST_CENTER", "known_center", "division", "region", "channel"
    )
    return df.drop("region").join(
        cost_centers, trim("cost_center") == col("known_center"), "left"
    )


def fulfilment_blocks(run: Run, by_region: bool = False) -> list[MeasureBlock]:
    """Define this month's ``shipped`` and ``open_quantity`` over document lines enriched by ``with_cost_center``."""

    def build_measure_labels(name: str) -> list[Column]:
        return [lit(name), label(name, region_name())] if by_region else [lit(name)]

    is_shipped = is_document(SALES, "NOTE") & in_months("created_at", run.date)
    is_due = (
        is_document(SALES, "ORDER")
        & col("approved_at").isNotNull()
        & in_months("due_on", run.date)
    )
    open_quantity = or_zero("quantity") - or_zero("delivered")
    return [
        MeasureBlock(
            is_shipped & (col("division") == run.rules.main_division),
            "quantity",
            build_measure_labels("shipped"),
        ),
        MeasureBlock(
            is_due & (col("channel") != "TL"),
            open_quantity,
            build_measure_labels("open_quantity"),
        ),
    ]


def year_ago_block(run: Run) -> MeasureBlock:
    """Define ``year_ago`` (sales in the same month last year) over monthly figures enriched by ``with_cost_center``."""
    is_year_ago_sale = (col("kind") == "SALE") & in_months(
        "month_date", run.date, -12, -12
    )
    return MeasureBlock(
        is_year_ago_sale & col("known_center").isNotNull(),
        "quantity",
        [lit("year_ago")],
    )


def month_fulfilment(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Return this month's shipped and open sales units per item and region, with sales for the same month last year."""
    run = Run.of(spark, source, **options)
    grain = ["item_code", "region"]
    current_cells = unpivot_blocks(
        with_cost_center(run.sources.documents("NOTE", "ORDER"), run),
        grain,
        *fulfilment_blocks(run),
    )
    year_ago_cells = unpivot_blocks(
        with_cost_center(run.sources.figures("SALE"), run), grain, year_ago_block(run)
    )
    agg_exprs = pivot_totals(
        "value",
        "measure",
        {name: name for name in ("shipped", "open_quantity", "year_ago")},
    )
    return filter_known_items(
        union_by_name([current_cells, year_ago_cells]).groupBy(*grain).agg(*agg_exprs),
        run,
    )


def forecast_accuracy(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Compute forecast error and bias over the last twelve months, per item class, per industry and overall.

    Absolute error is computed per item and month before aggregation, so over- and under-forecasts don't cancel out.
    """
    run = Run.of(spark, source, **options)
    measures = ("forecast", "actual", "abs_error")
    class_totals = (
        read_monthly_figures(run, -HISTORY_MONTHS, -1, "FORECAST", "SALE")
        .groupBy("item_code", "month")
        .agg(
            *pivot_totals(
                "quantity", "kind", {"forecast": "FORECAST", "actual": "SALE"}
            )
        )
        .withColumn("abs_error", F.abs(col("forecast") - col("actual")))
        .join(
            run.sources.items().select("item_code", "industry", "class1"), "item_code"
        )
        .groupBy("industry", "class1")
        .agg(count("*").alias("cells"), *totals(*measures))
    )
    rollup_totals = class_totals.rollup("industry", "class1").agg(
        grouping_id().alias("level"), F.sum("cells").alias("cells"), *totals(*measures)
    )
    return rollup_totals.select(
        decode("level", {0: "CLASS", 1: "INDUSTRY"}, "ALL").alias("level_name"),
        "industry",
        "class1",
        "cells",
        *measures,
        percent("abs_error", "actual").alias("error_pct"),
        percent(col("forecast") - col("actual"), "actual").alias("bias_pct"),
    )
