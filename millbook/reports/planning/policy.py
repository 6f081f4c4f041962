"""Replenishment policy: target stock levels and reorder points per item.

Planners work in whole units, so every level is rounded before the next is derived from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, trim, when

from millbook.functions import ColumnOrName
from millbook.functions.aggregates import total
from millbook.functions.numbers import or_zero, rounded_ratio, whole
from millbook.operators.joins import join_aggregates
from millbook.operators.reshape import (
    MeasureBlock,
    unpivot_blocks,
    union_by_name,
    sum_cells,
    pivot_summed_measures,
)
from millbook.plans import Report, Run
from millbook.reports.planning.demand import (
    ACTUALS,
    DAYS_PER_MONTH,
    FORECASTS,
    RECENT_MONTHS,
    history_blocks,
    is_plannable,
    is_product,
    month_block,
    read_monthly_figures,
)
from millbook.reports.planning.supply import (
    purchase_block,
    get_item_rates,
    build_stock_cells,
)
from millbook.rules import REGIONS
from millbook.sources import Sources

# Expected daily demand averages the forecast over this many months, starting with the current one.
_OUTLOOK_MONTHS = 3


def lead_times() -> list[Column]:
    """Return the production and transit lead time columns in days, with nulls replaced by 0."""
    return [
        or_zero(name).cast("bigint").alias(name) for name in ("make_days", "road_days")
    ]


def _read_products(run: Run) -> DataFrame:
    return (
        run.sources.items()
        .filter(is_product() & is_plannable())
        .select("item_code", "is_off", *lead_times())
    )


def demand_blocks(run: Run) -> list[MeasureBlock]:
    """Define the monthly history and forecast measures required for purchase recommendations."""
    return [
        *history_blocks(run),
        month_block(run, 0, _OUTLOOK_MONTHS - 1, "FORECAST", "plan"),
    ]


def with_replenishment(
    items: DataFrame,
    run: Run,
    summed_cells: DataFrame,
    extra_measures: Sequence[str] = (),
) -> DataFrame:
    """Add purchase recommendations and their input measures to rows that have an ``item_code`` and lead times.

    Safety stock is the mean absolute forecast error (``mad``) of the past year times the item's safety factor. The
    reorder point is lead time demand plus safety stock. ``need`` is the reorder point minus stock and inbound
    purchases, and ``days_left`` is the number of days until their sum falls to the reorder point.

    ``summed_cells`` must include the summed cells of ``demand_blocks``, ``purchase_block`` and ``build_stock_cells``.
    """
    plan_columns = [f"plan_{k}" for k in range(_OUTLOOK_MONTHS)]
    measures = dict.fromkeys(
        [*FORECASTS, *ACTUALS, *plan_columns, "stock", "inbound", *extra_measures]
    )
    item_measures = pivot_summed_measures(
        summed_cells, "item_code", list(measures), in_whole_units=True
    )

    abs_errors = (
        f"abs({forecast} - {actual})" for forecast, actual in zip(FORECASTS, ACTUALS)
    )
    demand_metrics = {
        "daily": rounded_ratio(
            expr(" + ".join(plan_columns)), _OUTLOOK_MONTHS * DAYS_PER_MONTH
        ),
        "mad": rounded_ratio(expr(" + ".join(abs_errors)), len(ACTUALS)),
    }
    return (
        join_aggregates(
            items,
            [item_measures, get_item_rates(run, "SAFETY", "safety_factor")],
            "item_code",
        )
        .withColumns(demand_metrics)
        .withColumn("safety", whole(col("mad") * col("safety_factor")))
        .withColumn("reorder_point", expr("daily * (make_days + road_days) + safety"))
        .withColumn("need", expr("reorder_point - stock - inbound"))
        .withColumn("days_left", or_zero(rounded_ratio(-col("need"), "daily")))
    )


def is_still_planned() -> Column:
    """Match active items, and discontinued items whose stock plus inbound quantity is nonzero."""
    return col("is_off").eqNullSafe(False) | (col("stock") + col("inbound") != 0)


def stock_level_bounds() -> dict[str, Column]:
    """Return expressions for the minimum and maximum on-hand stock levels."""
    return {
        "min_stock": expr("daily * road_days"),
        "max_stock": expr("daily * (make_days + 2 * road_days)"),
    }


def alert(level_col: str, min_col: str, max_col: str) -> tuple[Column, Column]:
    """Return the alert (LOW or HIGH) and the gap to the violated bound, or null and 0 if the level is in range."""
    shortfall = col(min_col) - col(level_col)
    excess = col(level_col) - col(max_col)
    return (
        when(shortfall > 0, "LOW").when(excess > 0, "HIGH"),
        when(shortfall > 0, shortfall).when(excess > 0, excess).otherwise(0),
    )


def days_of_cover(level: ColumnOrName) -> Column:
    """Return the days of cover for ``level`` at the recent daily sales rate, or 0 if there are no recent sales."""
    return or_zero(rounded_ratio(level, "past_daily"))


def build_stock_control(run: Run) -> DataFrame:
    demand = unpivot_blocks(
        run.sources.figures("FORECAST", "SALE"), "item_code", *demand_blocks(run)
    )
    purchases = unpivot_blocks(
        run.sources.documents("ORDER"), "item_code", purchase_block(run)
    )
    return (
        with_replenishment(
            _read_products(run),
            run,
            sum_cells(
                union_by_name([demand, purchases, build_stock_cells(run)]), "item_code"
            ),
        )
        .filter(is_still_planned())
        .select(
            "item_code",
            "daily",
            "mad",
            "safety",
            "stock",
            "inbound",
            "reorder_point",
            "need",
            "days_left",
        )
    )


STOCK_CONTROL = Report("stock_control", build_stock_control, key=("item_code",))


def stock_control(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Load the daily replenishment report: safety stock, reorder point and purchase requirement per product."""
    return STOCK_CONTROL.publish(spark, source, **options)


def stock_alerts(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Return products whose regional stock is outside its min/max range, with the gap and days of cover."""
    run = Run.of(spark, source, **options)
    is_outlook = (col("kind") == "FORECAST") & (col("month") >= 0)
    is_recent_sale = (col("kind") == "SALE") & (col("month") < 0)
    daily_rates = (
        read_monthly_figures(
            run, -RECENT_MONTHS, _OUTLOOK_MONTHS - 1, "FORECAST", "SALE"
        )
        .filter(is_outlook | is_recent_sale)
        .groupBy("item_code")
        .agg(
            rounded_ratio(
                total("quantity", is_outlook), _OUTLOOK_MONTHS * DAYS_PER_MONTH
            ).alias("daily"),
            rounded_ratio(
                total("quantity", is_recent_sale), RECENT_MONTHS * DAYS_PER_MONTH
            ).alias("past_daily"),
        )
    )
    is_regional = (
        (col("division") == run.rules.main_division)
        & col("grade").isin("A", "T")
        & col("region").isin(*REGIONS.values())
    )
    on_hand = (
        run.sources.snapshots()
        .filter(col("snapshot_on") == run.date)
        .join(
            run.sources.lookup("WAREHOUSE", "warehouse", where=is_regional), "warehouse"
        )
        .groupBy(trim("item_code").alias("item_code"))
        .agg(whole(total("quantity")).alias("on_hand"))
    )
    alert_type, gap = alert("on_hand", "min_stock", "max_stock")
    return (
        join_aggregates(_read_products(run), [daily_rates, on_hand], "item_code")
        .withColumns(stock_level_bounds())
        .select(
            "item_code",
            alert_type.alias("alert"),
            "daily",
            "past_daily",
            "on_hand",
            "min_stock",
            "max_stock",
            gap.alias("gap"),
            days_of_cover("min_stock").alias("min_days"),
            days_of_cover("max_stock").alias("max_days"),
        )
        .filter(col("alert").isNotNull())
    )
