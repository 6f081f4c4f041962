"""Stockout periods and the sales orders placed during them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    lead,
    lit,
)

from millbook.functions.aggregates import TOTAL, total
from millbook.functions.dates import ONE_DAY, as_date, on_or_before
from millbook.operators.joins import join_aggregates
from millbook.operators.ranges import Timeline
from millbook.operators.reshape import deduplicate_by_id
from millbook.plans import Run
from millbook.reports.common import SALES, documents, read_stock_movements
from millbook.sources import Sources
from millbook.sources.storage import materialize

_STOCK_KEY = ["item_code", "warehouse"]


def _build_stock_intervals(run: Run) -> DataFrame:
    """Build stockout intervals. Stock changes only on movement dates, so each balance holds until the next one."""
    in_scope = (col("warehouse") != run.rules.transit_warehouse) & on_or_before(
        "posted_on", run.date
    )
    movements = read_stock_movements(run).filter(
        in_scope & col("item_code").isNotNull()
    )
    daily_window = Window.partitionBy(*_STOCK_KEY).orderBy("posted_on")
    return (
        deduplicate_by_id(movements, "entry_id", *_STOCK_KEY, "posted_on", "quantity")
        .groupBy(*_STOCK_KEY, "posted_on")
        .agg(total("quantity").alias("change"))
        .withColumn("closing", F.sum("change").over(daily_window))
        .withColumn(
            "next_change",
            coalesce(lead("posted_on").over(daily_window), lit(run.date + ONE_DAY)),
        )
        .withColumn("spell", count_if(col("closing") > 0).over(daily_window))
        .filter(col("closing") <= 0)
        .groupBy(*_STOCK_KEY, "spell")
        .agg(
            F.min("posted_on").alias("first_day"),
            date_sub(F.max("next_change"), 1).alias("last_day"),
            F.min("closing").cast(TOTAL).alias("lowest"),
        )
    )


def stockout_spells(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Return periods of zero or negative closing stock per item and warehouse, with the sales orders placed in each.

    Each item is tracked from its first movement in the warehouse through the run date. Goods in transit are excluded,
    input rows are deduplicated, and orders are included regardless of approval status.
    """
    run = Run.of(spark, source, **options)
    stockouts = materialize(_build_stock_intervals(run))
    intervals = stockouts.selectExpr(
        *_STOCK_KEY,
        "first_day",
        "first_day AS _from",
        "date_add(last_day, 1) AS _until",
    )
    lines = (
        documents(run, SALES, "ORDER")
        .filter(on_or_before("created_at", run.date))
        .dropna(subset=_STOCK_KEY)
    )
    lines = deduplicate_by_id(
        lines,
        "doc_line_id",
        *_STOCK_KEY,
        "order_no",
        "quantity",
        as_date("created_at").alias("ordered_on"),
    )
    demand = (
        Timeline(intervals, _STOCK_KEY)
        .lookup(lines, "ordered_on")
        .filter(col("first_day").isNotNull())
        .groupBy(*_STOCK_KEY, "first_day")
        .agg(
            count_distinct("order_no").alias("orders"),
            total("quantity").alias("ordered"),
        )
    )
    return join_aggregates(stockouts, [demand], [*_STOCK_KEY, "first_day"]).select(
        *_STOCK_KEY,
        "first_day",
        "last_day",
        (datediff("last_day", "first_day") + 1).alias("days"),
        "lowest",
        (col("last_day") == run.date).alias("is_open"),
        "orders",
        "ordered",
    )
