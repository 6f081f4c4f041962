"""Margin per cost centre after goods, freight, storage and quality costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trim, when, year

from millbook.functions.aggregates import totals
from millbook.functions.dates import month_start
from millbook.operators.joins import flag_member
from millbook.operators.reshape import union_by_name
from millbook.plans import Run
from millbook.reports.common import ISSUE, NORMAL, RETURN
from millbook.reports.inventory.warehouses import read_storage_charges
from millbook.reports.logistics.freight import compute_consignment_costs
from millbook.reports.quality.inspections import is_quality_expense
from millbook.sources import Sources


def _aggregate_ledger_measures(run: Run) -> DataFrame:
    """Extract revenue, cost of goods and quality expenses in one ledger scan. The first two are posted as negatives."""
    account = trim("account")
    amount = col("amount")
    is_actual = col("budget_version").isNull()
    is_revenue = is_actual & account.startswith(run.rules.revenue_accounts)
    is_cogs = (
        is_actual
        & account.startswith(run.rules.stock_accounts)
        & col("sub_type").isin(ISSUE, RETURN)
    )
    is_cogs &= col("order_no").isNotNull()
    is_quality = is_quality_expense(run)
    entries = run.sources.ledger().filter(
        (col("trans_type") == NORMAL) & (is_revenue | is_cogs | is_quality)
    )
    is_quality &= col("has_unit")
    return (
        flag_member(
            entries,
            run.sources.lookup("COST_UNIT", "cost_unit"),
            "cost_unit",
            "has_unit",
            "entry_id",
        )
        .filter(is_revenue | is_cogs | is_quality)
        .select(
            month_start("posted_on"),
            "cost_center",
            when(is_revenue, -amount).alias("revenue"),
            when(is_cogs, -amount).alias("goods_cost"),
            when(is_quality, amount).alias("quality"),
        )
    )


def cost_center_margin(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Compute monthly and year-to-date margin per cost centre: revenue less goods, freight, storage and quality costs.

    Cost of goods is recognised when stock is issued for an order, net of returns. The other costs match
    ``delivery_cost``, ``storage_costs`` and ``quality_costs``. Rows with a null month or cost centre are kept as
    separate groups, so every measure reconciles to its source total.
    """
    run = Run.of(spark, source, **options)
    consignments = compute_consignment_costs(run, sums=())
    measures = [
        _aggregate_ledger_measures(run),
        consignments.select(
            month_start("delivered_on"), "cost_center", col("cost").alias("freight")
        ),
        read_storage_charges(run).select(
            month_start("month_date"), "cost_center", col("item_cost").alias("storage")
        ),
    ]
    margin = (
        (col("revenue") - col("goods_cost") - col("quality"))
        - col("freight")
        - col("storage")
    )
    ytd_window = Window.partitionBy("cost_center", year("month_start")).orderBy(
        "month_start"
    )
    return (
        union_by_name(measures)
        .groupBy("month_start", trim("cost_center").alias("cost_center"))
        .agg(
            *totals("revenue", "goods_cost", "quality"),
            *totals("freight", "storage", as_type="double"),
        )
        .join(
            run.sources.lookup("COST_CENTER", "cost_center", "region", "channel"),
            "cost_center",
            "left",
        )
        .select(
            "month_start",
            "cost_center",
            "region",
            "channel",
            "revenue",
            "goods_cost",
            "freight",
            "storage",
            "quality",
            margin.alias("margin"),
            when(col("month_start").isNotNull(), F.sum(margin).over(ytd_window)).alias(
                "margin_ytd"
            ),
        )
    )
