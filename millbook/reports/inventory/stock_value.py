"""Stock valuation and storage volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, trim

from millbook.functions.aggregates import total
from millbook.functions.numbers import exact_product, try_parse_number
from millbook.plans import Report, Run
from millbook.reports.common import (
    read_booked_entries,
    read_stocked_items,
    to_cubic_metres,
)
from millbook.reports.planning.supply import get_item_rates
from millbook.sources import Sources


def build_stock_valuation(run: Run) -> DataFrame:
    balances = (
        read_booked_entries(run, run.ledger_from(run.date))
        .groupBy("item_code", "warehouse", trim("account").alias("stock_account"))
        .agg(
            F.max("posted_on").alias("last_posted_on"),
            total("quantity").alias("quantity"),
            total("amount").alias("book_value"),
        )
        .filter("quantity != 0 OR book_value != 0")
    )
    items = (
        read_stocked_items(run)
        .join(get_item_rates(run, "COST", "cost"), "item_code", "left")
        .withColumns(
            {
                "unit_cost": coalesce("cost", "standard_cost"),
                "unit_m3": try_parse_number("unit_volume"),
            }
        )
    )
    return (
        balances.join(items, ["item_code", "stock_account"])
        .join(
            run.sources.lookup("WAREHOUSE", "warehouse", "region"), "warehouse", "left"
        )
        .select(
            "item_code",
            "warehouse",
            "region",
            "item_group",
            "class1",
            "last_posted_on",
            "quantity",
            "book_value",
            "unit_cost",
            exact_product("quantity", "unit_cost").cast("double").alias("stock_value"),
            "unit_m3",
            to_cubic_metres("quantity").alias("volume_m3"),
        )
    )


STOCK_VALUATION = Report(
    "stock_valuation", build_stock_valuation, key=("item_code", "warehouse")
)


def stock_valuation(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Load stock value, book value and volume in cubic metres per active item and warehouse.

    Only postings to the item's own stock account are included. Stock is valued at the cost effective on the run date,
    falling back to standard cost. ``stock_value`` is null without a cost, and ``volume_m3`` is null without a valid
    unit volume. Item-warehouse pairs with zero quantity and zero book value are excluded.
    """
    return STOCK_VALUATION.publish(spark, source, **options)
