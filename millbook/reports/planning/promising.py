"""Available-to-promise (ATP) dates for open sales order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, isnull, least, lit

from millbook.functions.aggregates import TOTAL, total, totals
from millbook.functions.numbers import or_zero, positive_part
from millbook.operators.joins import attach
from millbook.operators.ordering import add_running_totals
from millbook.operators.ranges import range_lookup
from millbook.operators.reshape import deduplicate_by_id, union_by_name
from millbook.plans import Run
from millbook.reports.common import PURCHASE, SALES, documents, filter_known_items
from millbook.reports.planning.supply import build_stock_cells
from millbook.sources import Sources
from millbook.sources.storage import materialize


def _read_open_lines(run: Run, order_type: str, *columns: str) -> DataFrame:
    open_quantity = (or_zero("quantity") - or_zero("delivered")).cast(TOTAL)
    is_open = col("approved_at").isNotNull() & ~col("is_closed") & (open_quantity > 0)
    lines = documents(run, order_type, "ORDER").filter(is_open)
    return deduplicate_by_id(
        lines,
        "doc_line_id",
        *columns,
        "item_code",
        "due_on",
        open_quantity.alias("open_quantity"),
    )


def _compute_cumulative_supply(run: Run) -> DataFrame:
    """Compute cumulative supply per item and date, excluding (``before``) and including (``through``) that date.

    ``on_hand`` is the portion of that date's supply that comes from current stock.
    """
    run_date = lit(run.date)
    stock = (
        build_stock_cells(run)
        .filter(col("measure") == "on_hand")
        .groupBy("item_code", run_date.alias("available_on"))
        .agg(total("value").alias("on_hand"))
        .filter(col("on_hand") > 0)
    )
    purchases = (
        _read_open_lines(run, PURCHASE)
        .dropna()
        .withColumn("available_on", greatest("due_on", run_date))
    )
    daily_supply = col("on_hand") + col("open_quantity")
    running_total = F.sum(daily_supply).over(
        Window.partitionBy("item_code").orderBy("available_on")
    )
    return (
        union_by_name([stock, purchases])
        .groupBy("item_code", "available_on")
        .agg(*totals("on_hand", "open_quantity"))
        .withColumns(
            {
                "before": (running_total - daily_supply).cast(TOTAL),
                "through": running_total.cast(TOTAL),
            }
        )
    )


def order_promising(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Assign promise dates to open sales lines by allocating stock, then inbound purchases, in due date order.

    Each line consumes the earliest remaining supply. A partially covered line keeps its allocation but has a shortfall
    and no promise date. Overdue purchases count as available on the run date; undated purchases are excluded.

    Allocation uses a range lookup of each line's cumulative demand against cumulative supply. This avoids sequential
    processing, so even a heavily skewed item's lines are distributed across many Spark tasks.
    """
    run = Run.of(spark, source, **options)
    lines = filter_known_items(
        _read_open_lines(run, SALES, "order_no", "party_id"), run
    )
    sort_keys = ["is_undated", "due_on", "doc_line_id"]
    supply = materialize(_compute_cumulative_supply(run))
    demand = lines.withColumn("is_undated", isnull("due_on"))
    demand = add_running_totals(
        demand, "open_quantity", "item_code", sort_keys, {"needed": []}
    )
    bounds = ("before", "through")
    date_col = "available_on"
    promised_lines = range_lookup(
        demand,
        "needed",
        supply,
        bounds,
        date_col,
        [date_col],
        on="item_code",
        greatest_wins=False,
    )
    supply_totals = supply.groupBy("item_code").agg(
        *totals("on_hand"), F.max("through").alias("supplied")
    )

    def allocate_from(supply_col: str) -> Column:
        remaining_supply = or_zero(supply_col) - (col("needed") - col("open_quantity"))
        return least("open_quantity", positive_part(remaining_supply))

    return attach(promised_lines, supply_totals, "item_code").select(
        *lines.columns,
        allocate_from("on_hand").cast(TOTAL).alias("from_stock"),
        (allocate_from("supplied") - allocate_from("on_hand"))
        .cast(TOTAL)
        .alias("from_purchases"),
        (col("open_quantity") - allocate_from("supplied"))
        .cast(TOTAL)
        .alias("shortfall"),
        col(date_col).alias("promised_on"),
        datediff(date_col, "due_on").alias("days_late"),
    )
