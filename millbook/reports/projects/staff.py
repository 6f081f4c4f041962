"""Monthly task performance scores for staff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last

from millbook.functions.dates import month_start
from millbook.plans import Report, Run
from millbook.sources import Sources


def build_staff_performance(run: Run) -> DataFrame:
    staff = run.sources.lookup(
        "USER",
        "user_name",
        col("name").alias("full_name"),
        col("cost_center").alias("user_cost_center"),
        where=col("division") != run.rules.unscored_division,
    )
    return (
        run.sources.figures("SCORE")
        .filter(run.month_slice("month_date"))
        .join(staff, "user_name")
        .select(
            "figure_id",
            month_start("month_date"),
            "user_name",
            "full_name",
            "cost_center",
            "user_cost_center",
            col("quantity").alias("task_count"),
            col("rate").alias("score"),
        )
    )


STAFF_PERFORMANCE = Report(
    "staff_performance", build_staff_performance, key=("month_start", "user_name")
)


def staff_performance(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Load monthly task scores with staff details, and return them in descending score order."""
    return STAFF_PERFORMANCE.publish(spark, source, **options).orderBy(
        desc_nulls_last("score")
    )
