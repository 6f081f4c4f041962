"""Task hierarchy reports: root projects, subtree aggregates and leaf task history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    size,
    struct,
    try_element_at,
)

from millbook.functions.aggregates import TOTAL
from millbook.functions.numbers import or_zero, rounded_ratio
from millbook.functions.text import split_list
from millbook.operators.hierarchy import find_roots, find_leaves, aggregate_subtrees
from millbook.operators.joins import attach
from millbook.plans import Report, Run
from millbook.reports.tasks import (
    read_factory_performers,
    is_live,
    is_project,
    read_task_hierarchy,
)
from millbook.sources import Sources


def task_roots(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Return each task's root project and depth. ORPHAN marks a missing ancestor; LOOP, a task in or below a cycle."""
    tasks = read_task_hierarchy(Run.of(spark, source, **options))
    roots = find_roots(tasks, col("task_id"))
    return tasks.join(roots, "node").select(
        "task_id", "placement", col("root").alias("root_id"), "depth"
    )


def task_subtree_hours(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Aggregate task count, open count, hours and latest end date over each active task and its active descendants.

    An inactive task's entire subtree is excluded from its ancestors' aggregates.
    """
    tasks = read_task_hierarchy(Run.of(spark, source, **options)).filter("is_active")
    task_measures = tasks.select(
        "node",
        "parent",
        "task_id",
        lit(1).cast("bigint").alias("task_count"),
        isnull("completed_on").cast("bigint").alias("open_count"),
        or_zero("work_hours").cast("decimal(38,4)").alias("total_hours"),
        col("end_on").alias("last_end_on"),
    )
    return aggregate_subtrees(
        task_measures, ["task_count", "open_count", "total_hours"], ["last_end_on"]
    ).select(
        "task_id",
        "task_count",
        "open_count",
        col("total_hours").cast(TOTAL).alias("total_hours"),
        "last_end_on",
        (col("task_count") == 1).alias("is_leaf"),
    )


def build_task_history(run: Run) -> DataFrame:
    tasks = read_task_hierarchy(run)
    live_tasks = tasks.filter(is_live() & is_project())
    parents = tasks.select(
        col("node").alias("parent"), col("task_name").alias("parent_name")
    )
    root_columns = {
        "root_id": "task_id",
        "root_status": "status",
        "root_beneficiaries": "beneficiaries",
    }
    roots = find_roots(
        tasks,
        struct(*(col(column).alias(name) for name, column in root_columns.items())),
    )

    beneficiaries = split_list("beneficiaries")
    return (
        find_leaves(live_tasks.filter(run.high_water_slice("created_at")), live_tasks)
        .join(read_factory_performers(run), "performer")
        .join(run.sources.lookup("USER", "manager", "cost_center"), "manager")
        .join(roots, "node")
        .transform(attach, parents, "parent", spread_by="node")
        .select(
            "task_id",
            "performer",
            coalesce(try_element_at(beneficiaries, lit(1)), "cost_center").alias(
                "cost_center"
            ),
            rounded_ratio(
                "work_hours", greatest(size(beneficiaries), lit(1)), places=2
            ).alias("work_hours"),
            "parent_name",
            "root.*",
            "created_at",
        )
    )


TASK_HISTORY = Report(
    "task_history",
    build_task_history,
    key=("task_id",),
    stored_only=("created_at",),
    marks=("created_at",),
)


def task_history(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Load factory staff's leaf project tasks, with the status and beneficiaries of their root project.

    Hours are divided evenly among a task's beneficiaries, and only the first beneficiary's share is reported.
    Tasks with no beneficiaries fall back to the manager's cost centre.
    """
    return TASK_HISTORY.publish(spark, source, **options)
