"""Monthly purchase planning to prevent product stockouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    date_sub,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    struct,
    trim,
    try_element_at,
    when,
)

from millbook.functions.aggregates import TOTAL
from millbook.functions.dates import ONE_DAY, first_of_month, in_months, month_offset
from millbook.functions.text import label
from millbook.operators.joins import join_aggregates
from millbook.operators.reshape import (
    unpivot_measures,
    unpivot_blocks,
    union_by_name,
    pivot_measures,
)
from millbook.plans import Run
from millbook.reports.common import PURCHASE, documents
from millbook.reports.planning.demand import (
    FORWARD_MONTHS,
    is_plannable,
    is_product,
    month_block,
)
from millbook.reports.planning.policy import lead_times
from millbook.sources import Sources

_DEMANDS = [f"demand_{k}" for k in range(FORWARD_MONTHS)]
_INBOUNDS = [f"inbound_{k}" for k in range(FORWARD_MONTHS)]
_PLAN_MEASURES = ("opening", "demand", "inbound", "planned", "closing")


def _build_plan_inputs(run: Run) -> DataFrame:
    """Build one row per item with last month's closing ``stock`` and monthly forecasts and approved purchases."""
    is_eligible_warehouse = (col("division") == run.rules.main_division) & col(
        "grade"
    ).isin("A", "T")
    stock = (
        run.sources.snapshots()
        .filter(col("snapshot_on") == first_of_month(run.date) - ONE_DAY)
        .join(
            run.sources.lookup("WAREHOUSE", "warehouse", where=is_eligible_warehouse),
            "warehouse",
        )
    )
    is_due = col("approved_at").isNotNull() & in_months(
        "due_on", run.date, 0, FORWARD_MONTHS - 1
    )
    orders = documents(run, PURCHASE, "ORDER").filter(is_due)
    forecast_block = month_block(run, 0, FORWARD_MONTHS - 1, "FORECAST", "demand")
    cells = [
        unpivot_measures(
            stock, trim("item_code").alias("item_code"), "quantity", lit("stock")
        ),
        unpivot_blocks(run.sources.figures("FORECAST"), "item_code", forecast_block),
        unpivot_measures(
            orders,
            "item_code",
            "quantity",
            label("inbound", month_offset("due_on", run.date)),
        ),
    ]
    return pivot_measures(
        union_by_name(cells), "item_code", ["stock", *_DEMANDS, *_INBOUNDS]
    )


def _order_quantity_for(shortage: Column) -> Column:
    """Return the smallest order covering the shortage, respecting the minimum order quantity and any lot size."""
    required = greatest(shortage, "min_order")
    lot_size = col("order_size")
    return (
        when(shortage <= 0, 0)
        .when(lot_size > 0, required + pmod(-required, lot_size))
        .otherwise(required)
    )


def _append_next_month(months: Column, flows: Column) -> Column:
    opening_stock = coalesce(try_element_at(months, lit(-1))["closing"], "stock")
    shortage = flows["demand"] - opening_stock - flows["inbound"]
    order_quantity = _order_quantity_for(shortage)
    values = (
        opening_stock,
        flows["demand"],
        flows["inbound"],
        order_quantity,
        order_quantity - shortage,
    )
    return array_append(
        months,
        struct(
            *(
                value.cast(TOTAL).alias(name)
                for name, value in zip(_PLAN_MEASURES, values)
            )
        ),
    )


def purchase_plan(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Project each active product's stock over six months and plan purchases to prevent shortages.

    The projection starts from last month's closing snapshot. Purchases respect the minimum order quantity and lot size,
    and any surplus carries over to the next month. ``order_by`` accounts for lead time and may be in the past.
    """
    run = Run.of(spark, source, **options)
    is_planned = is_product() & is_plannable() & ~col("is_off")
    items = run.sources.items().filter(is_planned).select("item_code", *lead_times())
    flows = (
        struct(col(demand_col).alias("demand"), col(inbound_col).alias("inbound"))
        for demand_col, inbound_col in zip(_DEMANDS, _INBOUNDS)
    )
    empty_plan = array().cast(
        f"array<struct<{', '.join(f'{name}: {TOTAL}' for name in _PLAN_MEASURES)}>>"
    )
    month_start = add_months(lit(first_of_month(run.date)), col("ahead"))
    order_deadline = when(
        col("month.planned") != 0,
        date_sub(month_start, expr("int(make_days + road_days)")),
    )
    return (
        join_aggregates(
            items,
            [_build_plan_inputs(run), run.sources.read("item_ordering")],
            "item_code",
        )
        .select(
            "*",
            posexplode(aggregate(array(*flows), empty_plan, _append_next_month)).alias(
                "ahead", "month"
            ),
        )
        .select(
            "item_code",
            month_start.alias("month_start"),
            "month.*",
            order_deadline.alias("order_by"),
        )
    )
