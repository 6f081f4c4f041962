"""Valuation of stock issues at historical cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count

from millbook.functions.aggregates import total
from millbook.functions.dates import month_start
from millbook.functions.numbers import exact_product
from millbook.operators.ranges import asof_join
from millbook.plans import Run
from millbook.reports.common import ISSUE, read_stock_movements
from millbook.sources import Sources


def issues_at_historic_cost(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Value stock issues per item and month at the unit cost effective on the issue date, alongside the posted cost.

    Transfers are excluded. ``fallbacks`` counts issues that had no effective cost and fell back to the standard cost.
    Issues are pre-aggregated by item and day before the as-of join, so even high-volume items need one lookup per day.
    """
    run = Run.of(spark, source, **options)
    daily_issues = (
        read_stock_movements(run)
        .filter(
            (col("sub_type") == ISSUE)
            & col("transfer_no").isNull()
            & col("posted_on").isNotNull()
        )
        .groupBy("item_code", "posted_on")
        .agg(
            (-total("quantity")).alias("units"),
            (-total("amount")).alias("posted"),
            count("*").alias("issues"),
        )
        .join(run.sources.items().select("item_code", "standard_cost"), "item_code")
    )
    return (
        asof_join(
            daily_issues,
            "posted_on",
            run.sources.terms("COST"),
            "item_code",
            "term_id",
            "rate",
        )
        .groupBy("item_code", month_start("posted_on"))
        .agg(
            total("units").alias("units"),
            total(
                exact_product("units", coalesce("rate", "standard_cost")),
                as_type="double",
            ).alias("historic_cost"),
            total("posted").alias("posted_cost"),
            total("issues", col("rate").isNull(), "bigint").alias("fallbacks"),
        )
    )
