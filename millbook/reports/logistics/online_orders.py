"""Reports that track marketplace orders through the pick, pack and handover stages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from millbook.functions.aggregates import last_by, descending_id, total
from millbook.functions.dates import ONE_DAY, as_date, elapsed, month_start
from millbook.functions.numbers import PRODUCT_TYPE, exact_product
from millbook.functions.text import decode
from millbook.operators.joins import attach, flag_member, latest_per_key
from millbook.operators.ranges import aggregate_effective_versions, interval_join
from millbook.operators.reshape import union_by_name
from millbook.plans import DEFAULT_RUN_DATE, Report, Run
from millbook.plans.report import needs_initial_load
from millbook.reports.common import filter_known_items
from millbook.sources import Sources
from millbook.sources.storage import new_scratch_path

# The warehouse stages, in order.
STAGES = ("PICK", "PACK", "HANDOVER")

# Each marketplace's "ready for collection" status.
_READY_STATUSES = {"MK1": "PROCESSED", "MK2": "packed", "MK3": "AWAITING_COLLECTION"}

_STATUS_FILTERS = ("marketplace", "warehouse", "handled_by")


def stage_reached() -> Column:
    """Return a step's stage number: 1 for any pick, 2 for completed packing, 3 for an outbound handover, else null."""
    kind, action = col("kind"), col("action_key")
    return (
        when(kind == "PICK", 1)
        .when((kind == "PACK") & (action == "End"), 2)
        .when((kind == "HANDOVER") & (action == "OUT"), 3)
    )


def _status() -> Column:
    return when(col("kind") == "PACK", "PackingDone").otherwise(col("action_key"))


def _read_online_lines(run: Run) -> DataFrame:
    return run.sources.documents("ONLINE").withColumn(
        "ordered_on", as_date("created_at")
    )


def _get_ordered_items(lines: DataFrame, run: Run, *columns: str | Column) -> DataFrame:
    """Deduplicate to one row per online order and known item, keeping the first line."""
    first_lines = latest_per_key(
        lines, ["order_no", "item_code"], [descending_id("doc_line_id")], *columns
    )
    return filter_known_items(first_lines, run)


def _read_bundle_terms(run: Run) -> DataFrame:
    return run.sources.terms("BUNDLE").filter(
        col("is_active") & col("component").isNotNull()
    )


def _read_stage_events(run: Run) -> DataFrame:
    """Read the stage events logged by known users, with each user's full ``name``."""
    steps = run.sources.steps(*STAGES).filter(stage_reached().isNotNull())
    return steps.join(run.sources.lookup("USER", "user_name", "name"), "user_name")


def build_order_status(run: Run) -> DataFrame:
    events = _read_stage_events(run).filter(
        run.since_slice("acted_at", of="process_steps")
    )
    furthest_events = latest_per_key(
        events,
        "order_no",
        [stage_reached(), "acted_at", "step_id"],
        _status().alias("status"),
        col("acted_at").alias("event_at"),
        col("tracking_no").alias("event_tracking_no"),
        col("user_name").alias("handled_by"),
    )
    filter_batch_orders = run.batch_filter(events, "order_no")
    lines = filter_batch_orders(_read_online_lines(run))
    items = _get_ordered_items(
        lines, run, "ordered_on", "quantity", "tracking_no", "marketplace", "warehouse"
    )
    updated_items = attach(items, furthest_events, "order_no", "inner")
    bundles = run.history_of(lines, _read_bundle_terms(run), "item_code")
    components = aggregate_effective_versions(
        lines, "ordered_on", bundles, "item_code", "component", F.min
    )
    resolved_items = attach(
        updated_items, components, ["item_code", "ordered_on"]
    ).withColumns(
        {
            "ordered_item": col("item_code"),
            "item_code": coalesce("component", "item_code"),
        }
    )
    pack_steps = filter_batch_orders(run.sources.steps("PACK"))
    packed_quantities = pack_steps.groupBy("order_no", "item_code").agg(
        F.max("quantity").alias("packed")
    )
    return attach(resolved_items, packed_quantities, ["order_no", "item_code"]).select(
        "order_no",
        "ordered_item",
        "status",
        "event_at",
        "item_code",
        coalesce("packed", "quantity").alias("quantity"),
        coalesce("event_tracking_no", "tracking_no").alias("tracking_no"),
        *_STATUS_FILTERS,
    )


ORDER_STATUS = Report(
    "order_status",
    build_order_status,
    key=("order_no", "ordered_item"),
    stored_only=_STATUS_FILTERS,
)


def order_status(
    spark: SparkSession,
    source: str | Sources,
    *,
    run_date: dt.date = DEFAULT_RUN_DATE,
    target_dir: str | None = None,
    **options,
) -> DataFrame:
    """Publish and return the online order lines with a stage event since the start of the run date.

    A bundle resolves to its first component as of the order date, and the packed quantity overrides the ordered one.
    A new table is first backfilled with all history under the previous date, so the result is always one day's changes.
    The table also stores the line's ``marketplace`` and ``warehouse``, and the order's last handler (``handled_by``).
    """
    options["target_dir"] = target_dir or new_scratch_path(spark, "reports")
    if needs_initial_load(ORDER_STATUS.table(spark, options["target_dir"])):
        ORDER_STATUS.publish(spark, source, run_date=run_date - ONE_DAY, **options)
    return ORDER_STATUS.publish(spark, source, run_date=run_date, **options)


def order_status_full(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Return all online order lines with warehouse activity, including stage and marketplace ready timestamps."""
    run = Run.of(spark, source, **options)
    users = run.sources.lookup("USER", "user_name")
    steps = flag_member(
        run.sources.steps(*STAGES, "MARKET"), users, "user_name", "by_user"
    )
    stage = col("stage")
    acted_at = col("acted_at")
    stage_time_columns = {"picked_at": 1, "packed_at": 2, "handed_at": 3}
    orders = (
        steps.withColumn("stage", when(col("by_user"), stage_reached()))
        .withColumn("market_status", when(col("kind") == "MARKET", col("action_key")))
        .filter(
            stage.isNotNull() | col("market_status").isin(*_READY_STATUSES.values())
        )
        .groupBy("order_no")
        .agg(
            F.max(stage).alias("furthest"),
            last_by(
                _status(), stage, "acted_at", "step_id", where=stage.isNotNull()
            ).alias("status"),
            *(
                F.max(when(stage == number, acted_at)).alias(name)
                for name, number in stage_time_columns.items()
            ),
            *(
                F.max(when(col("market_status") == status, acted_at)).alias(marketplace)
                for marketplace, status in _READY_STATUSES.items()
            ),
        )
        .filter(col("furthest").isNotNull())
    )
    items = _get_ordered_items(_read_online_lines(run), run, "marketplace", "quantity")
    return attach(items, orders, "order_no", "inner").select(
        "order_no",
        "item_code",
        "marketplace",
        "quantity",
        "status",
        *stage_time_columns,
        decode(
            "marketplace",
            {marketplace: col(marketplace) for marketplace in _READY_STATUSES},
        ).alias("ready_at"),
    )


def build_order_handling(run: Run) -> DataFrame:
    lines = _read_online_lines(run)
    events = _read_stage_events(run)
    stages = dict(zip(("picked", "packed", "handed"), STAGES))
    changes = [
        lines.filter(run.since_slice("created_at", of="document_lines")),
        events.filter(run.since_slice("acted_at", of="process_steps")),
    ]
    filter_batch_orders = run.batch_filter(
        union_by_name(df.select("order_no") for df in changes), "order_no"
    )

    header_columns = ["warehouse", "marketplace", col("created_at").alias("ordered_at")]
    orders = latest_per_key(
        filter_batch_orders(lines),
        "order_no",
        [descending_id("doc_line_id")],
        *header_columns,
    )

    def get_latest_event(stage: str) -> Column:
        fields = {"by": "user_name", "name": "name", "at": "acted_at"}
        event = struct(
            *(col(column).alias(f"{stage}_{field}") for field, column in fields.items())
        )
        return last_by(
            event, "acted_at", "step_id", where=col("kind") == stages[stage]
        ).alias(stage)

    return (
        orders.join(
            filter_batch_orders(events)
            .groupBy("order_no")
            .agg(*map(get_latest_event, stages)),
            "order_no",
            "left",
        )
        .select(*orders.columns, *(f"{stage}.*" for stage in stages))
        # Adding a line to an older order does not by itself count as a change.
        .withColumn(
            "active_at", greatest("ordered_at", *(f"{stage}_at" for stage in stages))
        )
        .filter(run.since_slice("active_at"))
        .drop("active_at")
        .select(
            "*",
            coalesce("handed_by", "packed_by", "picked_by").alias("last_handler"),
            elapsed("MINUTE", "ordered_at", "picked_at").alias("pick_minutes"),
            elapsed("MINUTE", "picked_at", "packed_at").alias("pack_minutes"),
            elapsed("MINUTE", "packed_at", "handed_at").alias("handover_minutes"),
        )
    )


ORDER_HANDLING = Report("order_handling", build_order_handling, key=("order_no",))


def order_handling(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Publish who last picked, packed and handed over each online order, and each stage's duration in whole minutes.

    Warehouse, marketplace and order time come from the order's first line. Out-of-order steps give negative durations.
    Incremental runs process orders placed or handled since the start of the run date, using their full step history.
    """
    return ORDER_HANDLING.publish(spark, source, **options)


def bundle_component_demand(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Return monthly online demand per item, expanding each bundle into its components as of the order date."""
    run = Run.of(spark, source, **options)
    daily_demand = (
        _read_online_lines(run)
        .filter(col("item_code").isNotNull())
        .groupBy("item_code", "ordered_on")
        .agg(total("quantity").alias("quantity"))
    )
    components = (
        _read_bundle_terms(run)
        .groupBy("item_code", "valid_from", "valid_to", "component")
        .agg(F.sum(coalesce("rate", lit(1))).alias("per_bundle"))
    )
    return (
        interval_join(daily_demand, "ordered_on", components, "item_code")
        .groupBy(
            coalesce("component", "item_code").alias("item_code"),
            month_start("ordered_on"),
        )
        .agg(
            total("quantity", col("component").isNull()).alias("direct_units"),
            total(exact_product("quantity", "per_bundle"), as_type=PRODUCT_TYPE).alias(
                "bundle_units"
            ),
        )
    )
