"""Item catalog with human-readable labels, and stock receipt and issue dates per item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, trim, when

from millbook.functions.aggregates import total
from millbook.functions.numbers import sum_columns, or_zero
from millbook.functions.text import decode
from millbook.operators.joins import lookup_code_names
from millbook.plans import Report, Run
from millbook.reports.common import (
    ISSUE,
    RECEIPT,
    filter_known_items,
    read_stock_movements,
    with_band_industry,
)
from millbook.rules import DOMESTIC_ORIGINS
from millbook.sources import Sources

# Display labels for item status codes.
_STATUSES = {"A": "Active", "B": "Blocked", "D": "Discontinued", "E": "Inactive"}

_CLASSES = (1, 3, 4, 5, 6, 7, 8, 9)

# Delivery days: a fixed value for all domestic items, and a default for foreign items with no value set.
_DOMESTIC_DELIVERY_DAYS = 5
_FOREIGN_DELIVERY_DAYS = 20


def build_item_catalog(run: Run) -> DataFrame:
    items = run.sources.items().filter(
        ~col("item_type").isin("L", "R", "P") & run.high_water_slice("modified_at")
    )
    class_lookups = {
        f"class{number}_name": (f"CLASS{number}", f"class{number}")
        for number in _CLASSES
    }
    enriched_items = lookup_code_names(
        with_band_industry(items, run),
        run.sources.read("master_codes").withColumn("name", trim("name")),
        {"group_name": ("GROUP", col("item_group").cast("string")), **class_lookups},
        run.sources.broadcast_codes,
    )
    item_delivery_days = or_zero("delivery_days")
    delivery_days = (
        when(trim("class7").isin(*DOMESTIC_ORIGINS), _DOMESTIC_DELIVERY_DAYS)
        .when(
            col("class7").isNotNull() & (item_delivery_days == 0),
            _FOREIGN_DELIVERY_DAYS,
        )
        .otherwise(item_delivery_days)
    )
    return enriched_items.select(
        "item_code",
        trim("item_name").alias("item_name"),
        decode(trim("item_status"), _STATUSES, "Other").alias("status_name"),
        when(~col("is_off"), "ON").otherwise("OFF").alias("state"),
        "group_name",
        "industry",
        *class_lookups,
        sum_columns(["make_days", "road_days"]).alias("lead_days"),
        delivery_days.alias("delivery_days"),
        "modified_at",
    )


ITEM_CATALOG = Report(
    "item_catalog", build_item_catalog, key=("item_code",), marks=("modified_at",)
)


def item_catalog(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Load items with status, group, industry, class names and lead times. Incremental runs load only changed items."""
    return ITEM_CATALOG.publish(spark, source, **options)


def item_stock_dates(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Return each item's first receipt, first issue and last issue dates, and the days its stock has been idle.

    Transfers do not count as receipts or issues. ``idle_days`` is measured from the last issue (or the first receipt
    if never issued) to the run date, and is null for out-of-stock items.
    """
    run = Run.of(spark, source, **options)
    received_on, issued_on = (
        when(
            (col("sub_type") == sub_type) & col("transfer_no").isNull(),
            col("posted_on"),
        )
        for sub_type in (RECEIPT, ISSUE)
    )
    stock_dates = (
        read_stock_movements(run)
        .filter(col("posted_on") <= run.date)
        .groupBy("item_code")
        .agg(
            F.min(received_on).alias("first_received_on"),
            F.min(issued_on).alias("first_issued_on"),
            F.max(issued_on).alias("last_issued_on"),
            total("quantity").alias("stock"),
        )
    )
    idle_days = datediff(lit(run.date), coalesce("last_issued_on", "first_received_on"))
    return filter_known_items(stock_dates, run).withColumn(
        "idle_days", when(col("stock") > 0, idle_days)
    )
