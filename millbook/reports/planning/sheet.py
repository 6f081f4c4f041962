"""Stock control sheet: a wide table of all planning measures, with one row per item.

The item's description, supplier and terms are followed by these columns, in whole units:

- history: ``forecast_K`` and ``actual_K`` for K months back, with the last six actuals also for north and south;
- ``outlook_<region>_K``: the forecast K months ahead;
- current month: ``shipped`` and open units, in total and by region, and ``year_ago`` sales;
- supply: ``purchase_K`` and ``booked_K`` due in K months with their totals, and ``transit_<region>`` by destination;
- stock: by region, ``on_hand``, in ``rework``, held for ``online`` channels, and all usable ``stock``;
- levels: min/max bounds for stock on hand and for the ``pipeline`` (stock plus inbound purchases);
- recommendations: ``need``, ``order_on``, an alert and gap per range, and ``_days`` of cover and ``_value`` by level;
- the ``trend``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, lit, when

from millbook.functions.dates import first_of_month
from millbook.functions.numbers import positive_part
from millbook.functions.text import label
from millbook.operators.joins import join_aggregates
from millbook.operators.reshape import (
    unpivot_measures,
    unpivot_blocks,
    union_by_name,
    sum_cells,
)
from millbook.plans import Report, Run
from millbook.reports.common import read_class_names, last_purchases, region_name
from millbook.reports.planning import demand, policy, supply, trend
from millbook.rules import REGIONS
from millbook.sources import Sources
from millbook.sources.storage import materialize

# Order dates more than this many days from the run date are not meaningful and are set to null.
_ORDER_HORIZON_DAYS = 10_000

_DESCRIPTION_COLUMNS = (
    "item_code",
    "item_name",
    "item_group",
    "industry",
    "class1",
    "class5",
    "class7",
)

# Quantity columns, in output order.
_QUANTITIES = [
    *demand.FORECASTS,
    *demand.ACTUALS,
    *(
        f"actual_{region}_{k}"
        for region in demand.PLANNED_REGIONS
        for k in range(1, demand.RECENT_MONTHS + 1)
    ),
    *(f"outlook_{name}" for name in demand.OUTLOOK),
    "shipped",
    *(f"shipped_{region}" for region in REGIONS),
    "open_quantity",
    *(f"open_quantity_{region}" for region in REGIONS),
    "year_ago",
    *supply.PURCHASES,
    "inbound",
    *supply.BOOKINGS,
    "booked",
    *(f"transit_{region}" for region in REGIONS),
    *REGIONS,
    "on_hand",
    *(f"rework_{region}" for region in REGIONS),
    "rework",
    "online",
    "stock",
]


def _read_recent_figures(run: Run) -> DataFrame:
    """Read monthly figures within the longest lookback of any measure block.

    The blocks' own predicates apply after a join, so they are not pushed down to the scan.
    """
    start_date = first_of_month(run.date, -demand.HISTORY_MONTHS)
    return run.sources.figures("FORECAST", "SALE", "SELLOUT").filter(
        col("month_date") >= start_date
    )


def _read_recent_lines(run: Run) -> DataFrame:
    """Read orders due this month or later and this year's notes, filtering early for predicate pushdown."""
    kind = col("kind")
    year_start = run.date.replace(month=1, day=1)
    is_due = col("due_on") >= first_of_month(run.date)
    in_year = (col("created_at") >= lit(year_start)) & run.skip_before(
        year_start, "created_at", of="document_lines"
    )
    return run.sources.documents("ORDER", "NOTE").filter(
        ((kind == "ORDER") & is_due) | ((kind == "NOTE") & in_year)
    )


def build_sheet_cells(run: Run) -> DataFrame:
    """Sum the cells of all measure blocks. Blocks on the same table share a scan unless aggregated separately."""
    # Regional history uses the untrimmed cost centre as its join key.
    figures = demand.with_cost_center(_read_recent_figures(run), run).drop("region")
    figures = figures.join(
        run.sources.lookup("COST_CENTER", "cost_center", "region"),
        "cost_center",
        "left",
    )
    region = region_name(*demand.PLANNED_REGIONS)
    regional_block = demand.month_block(
        run, -demand.RECENT_MONTHS, -1, "SALE", "actual", region
    )
    figure_blocks = [
        *policy.demand_blocks(run),
        regional_block,
        demand.year_ago_block(run),
        trend.sell_out_block(run),
    ]

    lines = demand.with_cost_center(_read_recent_lines(run), run)
    order_blocks = [supply.purchase_block(run), supply.booking_block(run)]
    sales_blocks = [
        *demand.fulfilment_blocks(run, by_region=True),
        trend.year_shipments_block(run),
    ]
    cells = [
        unpivot_blocks(figures, "item_code", *figure_blocks),
        unpivot_blocks(lines, "item_code", *order_blocks, *sales_blocks),
        demand.build_outlook_cells(run).withColumn(
            "measure", label("outlook", col("measure"))
        ),
        supply.build_stock_cells(run),
        unpivot_measures(
            supply.compute_transit_by_destination(run),
            "item_code",
            "quantity",
            label("transit", region_name()),
        ),
    ]
    return sum_cells(union_by_name(cells), "item_code")


def _recommendation_columns(run: Run) -> dict[str, Column]:
    """Return expressions for reorder timing, stock alerts, days of cover and inventory value."""
    has_order_date = (col("daily") != 0) & (
        F.abs("need") <= _ORDER_HORIZON_DAYS * F.abs("daily")
    )
    columns = {
        "reorder_now": (col("state") == "ON") & (col("need") > 0),
        "order_on": when(
            has_order_date, date_add(lit(run.date), col("days_left").cast("int"))
        ),
    }
    columns["stock_alert"], columns["stock_gap"] = policy.alert(
        "on_hand", "min_stock", "max_stock"
    )
    columns["pipeline_alert"], columns["pipeline_gap"] = policy.alert(
        "pipeline", "min_pipeline", "max_pipeline"
    )
    columns["safety_days"] = policy.days_of_cover(col("mad") * col("safety_factor"))
    for level in ("min_stock", "max_stock", "min_pipeline", "max_pipeline"):
        columns[f"{level}_days"] = policy.days_of_cover(level)
    for level in ("on_hand", "min_stock", "max_stock"):
        columns[f"{level}_value"] = col(level) * col("unit_cost")
    columns["need_value"] = positive_part("need") * col("unit_cost")
    return columns


def build_stock_control_sheet(run: Run) -> DataFrame:
    state = when(~col("is_off"), "ON").otherwise("OFF").alias("state")
    items = (
        demand.read_controlled_items(run)
        .select(*_DESCRIPTION_COLUMNS, "is_off", state, *policy.lead_times())
        .join(read_class_names(run), "class1", "left")
        .join(last_purchases(run), "item_code", "left")
    )
    items = join_aggregates(
        items, [supply.get_item_rates(run, "COST", "unit_cost")], "item_code"
    )
    # Materialize the cells: there are only a few dozen per item, and four downstream steps reuse them.
    cells = materialize(build_sheet_cells(run))
    bookings = sum_cells(supply.build_booking_cells(cells, run), "item_code")
    sheet = policy.with_replenishment(
        items, run, union_by_name([cells, bookings]), _QUANTITIES
    )
    sheet = trend.with_trend(
        sheet.filter(policy.is_still_planned()), run, demand.ACTUALS[:4], cells, cells
    )

    # Bookings and transfers are informational and excluded from stock level calculations.
    level_columns = {
        "past_daily": demand.past_daily(),
        "lead_days": expr("make_days + road_days"),
        **policy.stock_level_bounds(),
        "pipeline": expr("stock + inbound"),
        "min_pipeline": expr("daily * (make_days + road_days)"),
        "max_pipeline": expr("2 * daily * (make_days + road_days)"),
    }
    supply_term_columns = [
        "supplier_id",
        "supplier_name",
        "unit_cost",
        "safety_factor",
        "make_days",
        "road_days",
    ]
    replenishment_columns = [
        "daily",
        "mad",
        "safety",
        "reorder_point",
        "need",
        "days_left",
    ]
    return sheet.withColumns(level_columns).select(
        *_DESCRIPTION_COLUMNS,
        "class_name",
        "state",
        *supply_term_columns,
        *_QUANTITIES,
        *level_columns,
        *replenishment_columns,
        *(column.alias(name) for name, column in _recommendation_columns(run).items()),
        "year_average",
        "trend",
    )


STOCK_CONTROL_SHEET = Report(
    "stock_control_sheet", build_stock_control_sheet, key=("item_code",)
)


def stock_control_sheet(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Load the per-item stock control sheet: history, outlook, orders, stock, transfers, levels, values, alerts, trend.

    Each block matches its standalone query, rounded to whole units. Purchase recommendations match ``stock_control``.
    """
    return STOCK_CONTROL_SHEET.publish(spark, source, **options)
