"""Machine custody, repair request, downtime and reliability reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from millbook.functions.aggregates import any_row, first_by
from millbook.functions.dates import elapsed, elapsed_hours, midnight
from millbook.functions.numbers import or_zero, ratio
from millbook.functions.text import or_empty
from millbook.operators import folds
from millbook.operators.joins import attach, latest_with_ties
from millbook.operators.reshape import union_by_name
from millbook.plans import Report, Run
from millbook.sources import Sources
from millbook.sources.storage import broadcast_if_small


def read_repair_requests(run: Run) -> DataFrame:
    return run.sources.requests("REPAIR").filter("is_active")


def build_maintenance_requests(run: Run) -> DataFrame:
    requests = read_repair_requests(run).filter(
        run.high_water_slice("created_at", of="request_lines")
    )
    task_stats = (
        run.history_of(requests, run.sources.tasks(), "line_id")
        .groupBy("line_id")
        .agg(
            count("*").alias("task_count"),
            any_row(col("status") == "Fail").alias("has_failed"),
            first_by("rating", "created_at", "task_id", where=col("is_active")).alias(
                "rating"
            ),
        )
    )
    action = col("action_key")
    pending_step = first_by(
        struct(action, "step_level"),
        "step_level",
        "step_id",
        where=action.isin("WAIT", "REJECT"),
    )
    step_stats = (
        run.history_of(requests, run.sources.steps("WORKFLOW"), "request_id")
        .groupBy("request_id")
        .agg(
            count("*").alias("step_count"),
            count_if(action != "WAIT").alias("acted_count"),
            pending_step.alias("pending"),
        )
    )
    machines = run.sources.lookup(
        "MACHINE", "machine", col("name").alias("machine_name")
    )
    request_lines = requests.join(machines, "machine", "left").join(
        task_stats, "line_id", "left"
    )
    return attach(request_lines, step_stats, "request_id").select(
        "line_id",
        "machine_name",
        when(col("has_failed"), "HandOverFail")
        .otherwise(col("status"))
        .alias("status"),
        *(
            or_zero(name).alias(name)
            for name in ("task_count", "rating", "step_count", "acted_count")
        ),
        coalesce("pending.action_key", lit("APPROVAL")).alias("pending_action"),
        coalesce("pending.step_level", "step_count", lit(0)).alias("pending_level"),
        "created_at",
    )


MAINTENANCE_REQUESTS = Report(
    "maintenance_requests",
    build_maintenance_requests,
    key=("line_id",),
    marks=("created_at",),
)


def maintenance_requests(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Load repair requests with their pending approval step, task count and first active task's rating.

    A failed task overrides the request's own status. A request with no waiting or rejected step counts as approved.
    """
    return MAINTENANCE_REQUESTS.publish(spark, source, **options)


def build_machine_downtime(run: Run) -> DataFrame:
    machines = run.sources.lookup("MACHINE", "machine")
    sum_incidents = folds.sum_measures("machine_incidents", as_type="bigint")
    incidents = read_repair_requests(run).join(machines, "machine")
    counts = read_repair_requests(run).select(
        "machine", lit(1).alias("machine_incidents")
    )
    counts = run.brought_forward(
        "machine_incidents", counts, sum_incidents, of="request_lines"
    )
    counts_by_machine = sum_incidents(counts.join(machines, "machine"))
    active_machine_count = (
        run.sources.codes("MACHINE").filter("is_active").select(count("*")).scalar()
    )
    new_incidents = incidents.filter(
        (col("status") != "REJECTED")
        & run.high_water_slice("created_at", of="request_lines")
    )
    return attach(
        new_incidents, broadcast_if_small(counts_by_machine), "machine", "inner"
    ).select(
        "line_id",
        "machine",
        "created_at",
        elapsed(
            "HOUR", "created_at", coalesce("approved_at", midnight(run.date))
        ).alias("hours_down"),
        "machine_incidents",
        active_machine_count.alias("active_machines"),
    )


MACHINE_DOWNTIME = Report(
    "machine_downtime", build_machine_downtime, key=("line_id",), marks=("created_at",)
)


def machine_downtime(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Load each incident's downtime in whole hours, from creation to approval, or to the run date if unapproved.

    Rejected requests are excluded from the output rows but included in each machine's incident count.
    """
    return MACHINE_DOWNTIME.publish(spark, source, **options)


def machine_reliability(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Return each active machine's incident count, mean hours between incidents and mean hours to repair.

    Rejected and undated requests are excluded. Repair time runs from creation to approval; negative durations are
    data errors and are excluded from the mean.
    """
    run = Run.of(spark, source, **options)
    repair_hours = elapsed_hours("created_at", "approved_at")
    incident_stats = (
        read_repair_requests(run)
        .filter((col("status") != "REJECTED") & col("created_at").isNotNull())
        .groupBy("machine")
        .agg(
            count("*").alias("incidents"),
            count_if(isnull("approved_at")).alias("open_incidents"),
            ratio(
                elapsed_hours(F.min("created_at"), F.max("created_at")), count("*") - 1
            ).alias("hours_between"),
            avg(when(repair_hours >= 0, repair_hours)).alias("hours_to_repair"),
        )
    )
    machines = (
        run.sources.codes("MACHINE")
        .filter("is_active")
        .select(col("code").alias("machine"))
    )
    return machines.join(incident_stats, "machine", "left").fillna(
        0, ["incidents", "open_incidents"]
    )


def _get_latest_handovers(handovers: DataFrame) -> DataFrame:
    return latest_with_ties(handovers, "machine", "handed_at")


def build_machine_register(run: Run) -> DataFrame:
    handovers = run.sources.steps("CUSTODY").select(
        "machine",
        col("acted_at").alias("handed_at"),
        "step_id",
        "user_name",
        "cost_center",
    )
    handovers = run.brought_forward(
        "last_handovers", handovers, _get_latest_handovers, of="process_steps"
    )
    machines = (
        run.sources.codes("MACHINE")
        .filter(col("is_active") & run.high_water_slice("modified_at"))
        .select(
            col("code").alias("machine"),
            col("name").alias("machine_name"),
            "modified_at",
        )
    )
    assigned_machines = _get_latest_handovers(handovers).join(
        run.sources.broadcast_codes(machines), "machine"
    )
    assigned_keys = (
        handovers.filter(col("handed_at").isNotNull()).select("machine").distinct()
    )
    cost_centers = run.sources.lookup(
        "COST_CENTER", "cost_center", col("name").alias("cost_center_name")
    )
    return (
        union_by_name(
            [assigned_machines, machines.join(assigned_keys, "machine", "left_anti")]
        )
        .join(cost_centers, "cost_center", "left")
        .select(
            "machine",
            "machine_name",
            "step_id",
            or_empty("user_name").alias("holder"),
            "cost_center",
            "cost_center_name",
            "handed_at",
            "modified_at",
        )
    )


MACHINE_REGISTER = Report(
    "machine_register", build_machine_register, key=("machine",), marks=("modified_at",)
)


def machine_register(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Load active machines with the holder from their latest handover. Tied handovers each produce a row."""
    return MACHINE_REGISTER.publish(spark, source, **options)
