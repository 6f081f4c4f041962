"""Monthly demand forecasting with a multiplicative model: item level times class seasonality.

A single item has too little history to estimate seasonality, so seasonal effects are pooled per class and shrunk
toward the global effect for small classes. The level is the exponentially weighted mean of the item's deseasonalized
sales. All estimates are log-scale averages, so fitting takes two rounds of aggregation and is robust to a single
large order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    exp,
    explode,
    lit,
    log,
    pmod,
    sequence,
    try_divide,
    when,
)

from millbook.functions.aggregates import total
from millbook.functions.dates import first_of_month, month_offset
from millbook.functions.numbers import or_zero
from millbook.functions.text import or_empty
from millbook.models import HELD_OUT_MONTHS, default_cutoff
from millbook.operators.joins import attach
from millbook.plans import Run
from millbook.sources import Sources
from millbook.sources.storage import materialize

# Exponential decay factor: the weight of a month relative to the following month.
_DECAY = 0.9

# Prior weight of the global seasonal effect, in pseudo-observations per class.
_OVERALL_SEASON_WEIGHT = 2.0

# The naive forecast is the mean of this many months before the cutoff.
_BASELINE_MONTHS = 6

_SEASON_KEY = ["class1", "month_of_year"]


def _month_of_year() -> Column:
    return pmod("month", lit(12))


def _fit_seasons(history: DataFrame) -> DataFrame:
    # Window partitions are small: one row per month of an item in the first, one row per class in the second.
    deviation = col("log_units") - avg("log_units").over(
        Window.partitionBy("item_code")
    )
    month_window = Window.partitionBy("month_of_year")
    prior = F.sum("deviations").over(month_window) / F.sum("months").over(month_window)
    effect = (col("deviations") + _OVERALL_SEASON_WEIGHT * prior) / (
        col("months") + _OVERALL_SEASON_WEIGHT
    )
    return (
        history.filter(col("log_units").isNotNull())
        .withColumn("deviation", deviation)
        .groupBy(*_SEASON_KEY)
        .agg(F.sum("deviation").alias("deviations"), count("*").alias("months"))
        .select(*_SEASON_KEY, effect.alias("season"))
    )


def forecast_demand(history: DataFrame, horizon: int) -> DataFrame:
    """Return ``baseline`` and ``predicted`` units per item for months 0 to ``horizon`` - 1.

    ``history`` must have ``units`` per ``item_code``, non-null ``class1`` and negative ``month`` offset. The forecast
    targets a typical month, so it is 0 for an item with sales in fewer than half of its months, weighted by recency.
    """
    history = history.withColumns(
        {"month_of_year": _month_of_year(), "log_units": log("units")}
    )
    seasonality = _fit_seasons(history)
    weight = when(col("log_units").isNotNull(), F.pow(_DECAY, -1 - col("month")))
    weight_since_launch = (1 - F.pow(_DECAY, -F.min("month"))) / (1 - _DECAY)
    level = try_divide(
        F.sum(weight * (col("log_units") - col("season"))), F.sum(weight)
    )
    forecast_months = (
        attach(history, seasonality, _SEASON_KEY)
        .groupBy("item_code", "class1")
        .agg(
            when(2 * F.sum(weight) >= weight_since_launch, level).alias("level"),
            (
                total("units", col("month") >= -_BASELINE_MONTHS, "double")
                / _BASELINE_MONTHS
            ).alias("baseline"),
        )
        .withColumn("month", explode(sequence(lit(0), lit(horizon - 1))))
        .withColumn("month_of_year", _month_of_year())
    )
    predicted = or_zero(exp(col("level") + or_zero("season"))).alias("predicted")
    return attach(forecast_months, seasonality, _SEASON_KEY).select(
        "item_code", "month", "baseline", predicted
    )


def demand_forecast_model(
    spark: SparkSession,
    source: str | Sources,
    *,
    cutoff: dt.date | None = None,
    **options,
) -> DataFrame:
    """Return predicted and actual demand per item for three months, starting with the month of ``cutoff``."""
    run = Run.of(spark, source, **options)
    forecast_start = first_of_month(cutoff or default_cutoff(run.date))
    monthly_sales = materialize(
        run.sources.figures("SALE")
        .filter(col("month_date") < first_of_month(forecast_start, HELD_OUT_MONTHS))
        .groupBy("item_code", month_offset("month_date", forecast_start).alias("month"))
        .agg(total("quantity").alias("units"))
        .join(
            run.sources.items().select("item_code", or_empty("class1").alias("class1")),
            "item_code",
        )
    )
    is_history = col("month") < 0
    return (
        forecast_demand(monthly_sales.filter(is_history), HELD_OUT_MONTHS)
        .join(monthly_sales.filter(~is_history), ["item_code", "month"], "left")
        .select(
            "item_code",
            add_months(lit(forecast_start), "month").alias("month_start"),
            or_zero("units").alias("actual"),
            "baseline",
            "predicted",
        )
    )
