"""Product development reports: request approvals, plans and schedule adherence by department."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, when

from millbook.functions.aggregates import first_by, total
from millbook.functions.numbers import or_zero, positive_part, rounded_ratio
from millbook.functions.text import progress
from millbook.operators.hierarchy import propagate_to_descendants, expand_to_children
from millbook.operators.joins import attach
from millbook.plans import Report, Run
from millbook.reports.tasks import read_task_hierarchy
from millbook.reports.workflow import approval_summary
from millbook.sources import Sources

CHANGE_TIMESTAMP_COLUMNS = ("modified_at", "line_modified_at")


def read_development_lines(run: Run) -> DataFrame:
    return run.sources.requests("DEVELOPMENT").filter("is_active")


def _aggregate_granted_deadlines(run: Run) -> DataFrame:
    """Return the number of approved deadlines and the first approved deadline per task."""
    return (
        run.sources.steps("DEADLINE")
        .filter(col("action_key") == "APPROVAL")
        .groupBy("task_id")
        .agg(
            count("*").alias("deadline_count"),
            first_by("due_on", "acted_at", "step_id").alias("first_deadline"),
        )
    )


def build_development_requests(run: Run) -> DataFrame:
    lines = (
        read_development_lines(run)
        .filter(
            run.high_water_slice(
                *CHANGE_TIMESTAMP_COLUMNS, mark="modified_at", of="request_lines"
            )
        )
        .join(
            run.sources.lookup(
                "COST_CENTER", "cost_center", col("name").alias("cost_center_name")
            ),
            "cost_center",
        )
    )
    steps = run.history_of(lines, run.sources.steps("WORKFLOW"), "request_id")
    approvals = steps.groupBy("request_id").agg(*approval_summary())
    return attach(lines, approvals, "request_id").select(
        "line_id",
        "request_id",
        "item_code",
        "cost_center_name",
        coalesce("request_status", lit("WAITSEND")).alias("request_status"),
        progress("decided", "started").alias("progress"),
        "modified_at",
    )


DEVELOPMENT_REQUESTS = Report(
    "development_requests",
    build_development_requests,
    key=("request_id", "line_id"),
    stored_only=("modified_at",),
    marks=("modified_at",),
)


def development_requests(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Load development request lines with an approval status aggregated from each request's workflow steps."""
    return DEVELOPMENT_REQUESTS.publish(spark, source, **options)


def build_plan_steps(run: Run) -> DataFrame:
    tasks = read_task_hierarchy(run)
    plans = read_development_lines(run).select(
        "line_id", col("due_on").alias("plan_due_on"), lit(True).alias("is_plan")
    )
    deadlines = propagate_to_descendants(
        attach(tasks, plans, "line_id", spread_by="node"), col("is_plan"), "plan_due_on"
    )
    completion_days = when(col("completed_on").isNull(), 0).otherwise(
        datediff("completed_on", "start_on")
    )
    return (
        tasks.filter(run.high_water_slice("modified_at"))
        .join(run.sources.lookup("USER", "performer", "cost_center"), "performer")
        .join(_aggregate_granted_deadlines(run), "task_id", "left")
        .join(deadlines, "node")
        .select(
            "task_id",
            "plan_due_on",
            "cost_center",
            or_zero("deadline_count").alias("deadline_count"),
            datediff("end_on", "start_on").alias("planned_days"),
            datediff(lit(run.date), "start_on").alias("elapsed_days"),
            completion_days.alias("completion_days"),
            "modified_at",
        )
    )


PLAN_STEPS = Report(
    "plan_steps",
    build_plan_steps,
    key=("task_id",),
    stored_only=("modified_at",),
    marks=("modified_at",),
)


def plan_steps(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Load all descendant tasks of each development plan, with one row per task and inherited plan deadline."""
    return PLAN_STEPS.publish(spark, source, **options)


def build_development_tracking(run: Run) -> DataFrame:
    tasks = read_task_hierarchy(run)
    granted_deadlines = _aggregate_granted_deadlines(run)
    has_changed = run.high_water_slice(*CHANGE_TIMESTAMP_COLUMNS, of="request_lines")
    lines = (
        read_development_lines(run)
        .filter(has_changed)
        .select("line_id", *CHANGE_TIMESTAMP_COLUMNS)
    )
    linked_tasks = (
        tasks.select("node", "task_id", "line_id")
        .join(lines, "line_id")
        .join(granted_deadlines, "task_id", "left")
        .select(
            "node",
            "line_id",
            *CHANGE_TIMESTAMP_COLUMNS,
            col("first_deadline").alias("deadline"),
        )
    )
    assigned_tasks = (
        tasks.filter("is_active")
        .join(run.sources.lookup("USER", "performer", "cost_center"), "performer")
        .join(
            run.sources.lookup("COST_CENTER", "cost_center", where=col("is_active")),
            "cost_center",
        )
        .join(granted_deadlines, "task_id", "left")
        .select(
            "node",
            "parent",
            "cost_center",
            "start_on",
            "completed_on",
            "deadline_count",
        )
    )

    days_to_deadline = datediff("deadline", "start_on")
    planned_days = when(days_to_deadline == 0, 1).otherwise(days_to_deadline)
    overrun_days = when(col("completed_on").isNull(), planned_days).otherwise(
        positive_part(datediff("completed_on", "deadline"))
    )
    overrun_pct = rounded_ratio(
        col("overrun_days") * 100, col("planned_days") + col("overrun_days")
    )
    return (
        expand_to_children(linked_tasks, assigned_tasks)
        .groupBy("line_id", "cost_center", *CHANGE_TIMESTAMP_COLUMNS)
        .agg(
            count("*").alias("task_count"),
            F.sum(planned_days).alias("planned_days"),
            F.sum(when(days_to_deadline.isNotNull(), overrun_days)).alias(
                "overrun_days"
            ),
            total("deadline_count", col("deadline_count") >= 2, "bigint").alias(
                "deadline_changes"
            ),
        )
        .select(
            "line_id",
            "cost_center",
            "task_count",
            "planned_days",
            "overrun_days",
            F.abs(100 - or_zero(overrun_pct)).alias("efficiency"),
            "deadline_changes",
            *CHANGE_TIMESTAMP_COLUMNS,
        )
    )


DEVELOPMENT_TRACKING = Report(
    "development_tracking",
    build_development_tracking,
    key=("line_id",),
    stored_only=CHANGE_TIMESTAMP_COLUMNS,
    marks=CHANGE_TIMESTAMP_COLUMNS,
)


def development_tracking(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Load schedule efficiency and deadline changes per development line and department.

    A linked task and its direct children are measured against that task's first approved deadline. An incomplete
    task's overrun equals its planned days. Efficiency is planned days as a percentage of planned plus overrun days.
    """
    return DEVELOPMENT_TRACKING.publish(spark, source, **options)
