"""Task hours allocated to beneficiary departments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, trim, when

from millbook.functions.aggregates import total
from millbook.functions.dates import month_start
from millbook.functions.numbers import or_zero, rounded_ratio
from millbook.operators.hierarchy import propagate_to_descendants, find_leaves
from millbook.operators.joins import flag_member
from millbook.operators.reshape import allocate_evenly
from millbook.plans import Report, Run
from millbook.reports.maintenance.machines import read_repair_requests
from millbook.reports.tasks import (
    read_factory_performers,
    is_live,
    is_project,
    read_task_hierarchy,
)
from millbook.sources import Sources

_HOURS_TYPE = "decimal(28,2)"


def _get_maintenance_tasks(run: Run) -> DataFrame:
    """Return one row per maintenance task and ``origin`` (a repair request or other factory project work).

    A task with qualifying project subtasks is excluded in favour of those subtasks. Descendants of a selected task
    are included too, traversing only live tasks with positive work hours.
    """
    live_tasks = read_task_hierarchy(run).filter(is_live())
    candidates = live_tasks.filter(
        (col("beneficiaries") != "") & run.day_slice("end_on")
    )
    candidates = flag_member(
        candidates, read_repair_requests(run), "line_id", "is_repair", spread_by="node"
    )
    candidates = flag_member(
        candidates, read_factory_performers(run), "performer", "in_factory"
    )
    origin = when(col("is_repair"), "repair").when(
        is_project() & col("in_factory"), "other"
    )
    candidates = candidates.withColumn("origin", origin).filter(
        col("origin").isNotNull()
    )
    leaf_tasks = find_leaves(candidates, candidates.filter(is_project())).select(
        "node", "origin"
    )

    tasks_with_hours = live_tasks.filter(col("work_hours") > 0)
    origins = propagate_to_descendants(
        tasks_with_hours.join(leaf_tasks, "node", "left"),
        col("origin").isNotNull(),
        "origin",
    )
    return tasks_with_hours.join(origins, "node")


def build_maintenance_hours(run: Run) -> DataFrame:
    is_normal = col("task_type") == "Normal"
    is_internal = col("entry") == run.rules.maintenance_cost_center
    external_hours = col("repair_hours") + col("service_hours")
    internal_hours = col("own_hours")
    return (
        allocate_evenly(_get_maintenance_tasks(run), "beneficiaries", "work_hours")
        .groupBy(month_start("end_on"))
        .agg(
            total("share", col("origin") == "repair", _HOURS_TYPE).alias(
                "repair_hours"
            ),
            total("share", is_normal & is_internal, _HOURS_TYPE).alias("own_hours"),
            total("share", is_normal & ~is_internal, _HOURS_TYPE).alias(
                "service_hours"
            ),
        )
        .withColumn(
            "rate",
            or_zero(
                rounded_ratio(
                    (external_hours - internal_hours) * 100,
                    external_hours + internal_hours,
                )
            ).cast("int"),
        )
    )


MAINTENANCE_HOURS = Report(
    "maintenance_hours", build_maintenance_hours, key=("month_start",)
)


def maintenance_hours(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Load the maintenance department's monthly hours for repairs, services to other departments and internal work.

    ``rate`` is external (repair and service) hours minus internal hours, as a percentage of their sum.
    Incremental runs start from tasks ending on the run date.
    """
    return MAINTENANCE_HOURS.publish(spark, source, **options)


def hours_by_beneficiary(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Sum active task hours by month and department, allocating each task evenly across its beneficiaries."""
    tasks = (
        Run.of(spark, source, **options)
        .sources.tasks()
        .filter(col("is_active") & (col("work_hours") > 0))
    )
    return (
        allocate_evenly(tasks, "beneficiaries", "work_hours")
        .groupBy(trim("entry").alias("cost_center"), month_start("end_on"))
        .agg(
            total("share", as_type=_HOURS_TYPE).alias("charged_hours"),
            count_distinct("task_id").alias("task_count"),
        )
    )
