"""Freight cost, truck utilization and delivery document reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    nullif,
    sort_array,
    struct,
    trim,
    when,
)

from millbook.functions.aggregates import TOTAL, any_row, descending_id, total, totals
from millbook.functions.dates import display_date, month_start, on_or_before
from millbook.functions.numbers import exact_product, percent, ratio, rounded_ratio
from millbook.functions.text import decode, format_list
from millbook.operators.joins import attach, latest_per_key
from millbook.operators.ranges import asof_join, range_lookup
from millbook.operators.reshape import union_by_name
from millbook.plans import Report, Run
from millbook.sources import Sources
from millbook.sources.storage import materialize

# Below this drop volume (m3), a part load is charged its tariff as a flat rate instead of per cubic metre.
_FLAT_RATE_VOLUME = Decimal("0.5")

# Surcharge multipliers for rural part loads, by region.
_RURAL_FACTORS = {"MB": 1.4, "MT": 1.3, "MN": 1.3}

# A drop is all of a delivery's lines for one recipient. A consignment is a subset of a drop that is priced together.
_DROP_KEY = ["delivery_no", "party_id"]
_REPORT_KEY = ["delivered_on", "cost_center", "order_type", "carrier_id"]
_CONSIGNMENT_KEY = [
    *_DROP_KEY,
    *_REPORT_KEY,
    "charge_type",
    "province",
    "region",
    "is_urban",
]
_CONSIGNMENT_SUMS = ("goods_value", "allocated_cost", "absolute_m3", "lines")
_PART_LOAD = "ODD"


def _is_part_load() -> Column:
    """Return a null-safe part load predicate, so negating it keeps lines with a null charge type."""
    return col("charge_type").eqNullSafe(_PART_LOAD)


def _get_lines_with_cost_center(run: Run) -> DataFrame:
    """Return all delivery lines with the freight cost centre reassignments applied."""
    overrides = (
        when(
            (col("party_id") == party_id)
            & on_or_before("delivered_on", dt.date.fromisoformat(end_date)),
            cost_center,
        )
        for party_id, cost_center, end_date in run.rules.freight_reassignments
    )
    return run.sources.deliveries().withColumn(
        "cost_center", coalesce(*overrides, trim("cost_center"))
    )


def compute_consignment_costs(
    run: Run, sums: Sequence[str] = _CONSIGNMENT_SUMS
) -> DataFrame:
    """Return the run's consignments with ``cost``, ``volume_m3`` and the additional aggregates named in ``sums``.

    Only part loads are priced by drop volume, so ``drop_m3`` and ``tariff`` are joined to those rows only.
    """
    lines = _get_lines_with_cost_center(run)
    is_part_load = _is_part_load()
    batch = lines.filter(run.day_slice("delivered_on"))
    consignments = batch.groupBy(*_CONSIGNMENT_KEY).agg(
        *(
            F.sum(name).alias(name)
            for name in ("volume_m3", "goods_value", "allocated_cost")
        ),
        total(F.abs("volume_m3")).alias("absolute_m3"),
        count("*").alias("lines"),
    )
    drop_volumes = (
        run.history_of(batch, lines, *_DROP_KEY)
        .groupBy(*_DROP_KEY)
        .agg(
            F.sum("volume_m3").alias("drop_m3"),
            any_row(is_part_load).alias("has_part_load"),
        )
        .filter("has_part_load")
        .drop("has_part_load")
    )
    # The range lookup scans its input twice, so materialize it, keeping only the aggregates the caller needs.
    part_loads = consignments.filter(is_part_load).select(
        *_CONSIGNMENT_KEY, "volume_m3", *sums
    )
    part_loads = materialize(attach(part_loads, drop_volumes, _DROP_KEY))
    tariffs = run.sources.terms("TARIFF").withColumnsRenamed(
        {"party_id": "carrier_id", "rate": "tariff"}
    )
    priced_loads = range_lookup(
        part_loads,
        "drop_m3",
        run.history_of(batch, tariffs, "carrier_id", "province"),
        ("volume_from", "volume_to"),
        "tariff",
        ["created_at", "term_id"],
        on=["carrier_id", "province"],
    )

    billable_m3 = when(col("drop_m3") < _FLAT_RATE_VOLUME, 1).otherwise(
        col("volume_m3")
    )
    rural_factor = when(
        ~col("is_urban"), decode("region", _RURAL_FACTORS, 1.0)
    ).otherwise(1.0)
    priced_loads = priced_loads.withColumn(
        "cost", exact_product(billable_m3, "tariff").cast("double") * rural_factor
    )
    allocated_cost = when(
        col("charge_type") != "HOS", col("allocated_cost").cast("double")
    )
    return union_by_name(
        [
            priced_loads,
            consignments.filter(~is_part_load).withColumn("cost", allocated_cost),
        ]
    ).select(*priced_loads.columns)


def build_delivery_cost(run: Run) -> DataFrame:
    sum_exprs = (
        F.sum(name).cast(TOTAL).alias(name) for name in ("volume_m3", "goods_value")
    )
    return (
        compute_consignment_costs(run, ["goods_value"])
        .groupBy(*_REPORT_KEY)
        .agg(F.sum("cost").alias("cost"), *sum_exprs)
    )


DELIVERY_COST = Report("delivery_cost", build_delivery_cost, key=tuple(_REPORT_KEY))


def delivery_cost(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Publish the daily freight cost per cost centre, order type and carrier.

    Part loads (ODD) use the carrier's latest tariff for the province. The tariff band is selected by the delivery's
    total volume for that recipient across all dates. Full loads keep their allocated cost. HOS loads and part loads
    without a tariff have a null cost, and a group's total is null if all of its costs are null.
    """
    return DELIVERY_COST.publish(spark, source, **options)


def _filter_truck_lines(run: Run, lines: DataFrame | None = None) -> DataFrame:
    lines = run.sources.deliveries() if lines is None else lines
    is_truck = col("delivery_type").isin("TRUCK", "TRUCK_SERVICE")
    return lines.filter(
        is_truck & col("delivery_no").isNotNull() & run.day_slice("delivered_on")
    )


def _aggregate_truck_loads(run: Run) -> DataFrame:
    """Return one row per trip and delivery, with its volume, cost centres, carriers and truck ``capacity_m3``."""
    loads = (
        _filter_truck_lines(run)
        .groupBy("trip_no", "delivery_no")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("delivered_on", "tonnage", "distance_km", "vehicle_m3")
            ),
            total("volume_m3").alias("volume_m3"),
            sort_array(collect_set(trim("cost_center"))).alias("cost_centers"),
            sort_array(collect_set("carrier_id")).alias("carrier_ids"),
        )
    )
    loads_with_terms = asof_join(
        loads, "delivered_on", run.sources.terms("TRUCK"), "tonnage", "term_id", "rate"
    )
    return loads_with_terms.withColumn("capacity_m3", coalesce("rate", "vehicle_m3"))


def _load_pct() -> Column:
    capacity = col("capacity_m3")
    utilization_pct = rounded_ratio(col("volume_m3") * 100, capacity, places=2)
    return when(capacity > 0, utilization_pct).otherwise(0).alias("load_pct")


def _read_carrier_names(run: Run) -> DataFrame:
    return run.sources.parties().selectExpr(
        "party_id AS carrier_id", "party_name AS carrier_name"
    )


def build_truck_load(run: Run) -> DataFrame:
    lines = run.history_of(
        _filter_truck_lines(run), run.sources.deliveries(), "delivery_no"
    )
    farthest_addresses = latest_per_key(
        lines,
        "delivery_no",
        ["distance_km", descending_id("delivery_line_id")],
        col("address").alias("far_address"),
    )
    return attach(
        _aggregate_truck_loads(run), farthest_addresses, "delivery_no"
    ).select(
        "trip_no",
        "delivery_no",
        "delivered_on",
        "tonnage",
        "distance_km",
        "volume_m3",
        "capacity_m3",
        _load_pct(),
        "far_address",
        "cost_centers",
        "carrier_ids",
    )


TRUCK_LOAD = Report(
    "truck_load",
    build_truck_load,
    key=("trip_no", "delivery_no"),
    stored_only=("cost_centers", "carrier_ids"),
)


def truck_load(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Publish each truck delivery's load factor and farthest address.

    Capacity is the value configured for the truck's tonnage as of the delivery date, falling back to the vehicle's
    volume. The table also stores each load's ``cost_centers`` and ``carrier_ids`` so consumers can filter on any of them.
    """
    return TRUCK_LOAD.publish(spark, source, **options)


def build_freight_audit(run: Run) -> DataFrame:
    load_key = struct("trip_no", "delivery_no").alias("load")
    consignment_key = struct(*_CONSIGNMENT_KEY).alias("consignment")
    group_columns = ["cost_center", "carrier_id", "charge_type"]
    is_part_load = _is_part_load()
    lines = _filter_truck_lines(run, _get_lines_with_cost_center(run))
    # Only part loads have a tariff cost to allocate. All other lines are aggregated directly per load.
    part_load_totals = (
        lines.filter(is_part_load)
        .groupBy("trip_no", consignment_key)
        .agg(
            *totals("volume_m3", "allocated_cost"),
            total(F.abs("volume_m3")).alias("own_m3"),
            count("*").alias("own_lines"),
        )
    )
    weight_columns = ["absolute_m3", "lines"]
    is_priced = col("cost").isNotNull()
    costs = (
        compute_consignment_costs(run, weight_columns)
        .filter(is_part_load & is_priced)
        .select(consignment_key, "cost", *weight_columns)
    )
    part_loads = attach(part_load_totals, costs, "consignment").select(
        "*", "consignment.*"
    )
    allocation_ratio = coalesce(
        ratio("own_m3", "absolute_m3"), ratio("own_lines", "lines")
    )
    return (
        union_by_name([part_loads, lines.filter(~is_part_load)])
        .groupBy(load_key, *group_columns)
        .agg(
            *totals("volume_m3", "allocated_cost"),
            total("allocated_cost", is_priced).alias("priced_charge"),
            F.sum(col("cost") * allocation_ratio).alias("tariff_cost"),
            total("own_lines", is_part_load & ~is_priced, "bigint").alias(
                "unpriced_lines"
            ),
        )
        .transform(
            attach,
            _aggregate_truck_loads(run).select(load_key, "delivered_on", "capacity_m3"),
            "load",
        )
        .transform(attach, _read_carrier_names(run), "carrier_id")
        .select(
            "load.*",
            *group_columns,
            "carrier_name",
            "delivered_on",
            "capacity_m3",
            "volume_m3",
            _load_pct(),
            "allocated_cost",
            "priced_charge",
            "tariff_cost",
            percent("priced_charge", "tariff_cost").alias("charged_pct"),
            "unpriced_lines",
        )
    )


FREIGHT_AUDIT = Report(
    "freight_audit", build_freight_audit, key=("trip_no", "delivery_no")
)


def freight_audit(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Publish truck loads by cost centre, carrier and charge type, comparing part load charges with the tariff.

    Part load cost (see ``delivery_cost``) is allocated across all lines of the consignment by absolute volume, or
    equally if they have no volume. ``charged_pct`` covers priced lines only; the rest are counted in ``unpriced_lines``.
    """
    return FREIGHT_AUDIT.publish(spark, source, **options)


def carrier_scorecard(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Return truck utilization and cost per cubic metre by carrier, month, cost centre and charge type.

    Volume and cost include only the group's own lines. A load (see ``truck_load``) counts in full in every group it has
    lines in, under the month of its latest delivery date. Utilization metrics include only loads with positive capacity.
    """
    run = Run.of(spark, source, **options)
    load_key = struct("trip_no", "delivery_no").alias("load")
    group_columns = ["carrier_id", "cost_center", "charge_type"]
    load_shares = (
        _filter_truck_lines(run)
        .withColumn("cost_center", trim("cost_center"))
        .groupBy(load_key, *group_columns)
        .agg(*totals("volume_m3", "allocated_cost"))
    )
    loads = _aggregate_truck_loads(run).select(
        load_key,
        month_start("delivered_on"),
        col("volume_m3").alias("load_m3"),
        "capacity_m3",
    )
    has_capacity = col("capacity_m3") > 0
    metrics = {
        "loads": count("*"),
        "rated_loads": count_if(has_capacity),
        "overloads": count_if(has_capacity & (col("load_m3") > col("capacity_m3"))),
        "volume_m3": total("volume_m3"),
        "allocated_cost": total("allocated_cost"),
        "cost_per_m3": ratio(total("allocated_cost"), total("volume_m3")),
        "fill_pct": percent(
            total("load_m3", has_capacity), total("capacity_m3", has_capacity)
        ),
    }
    return (
        attach(load_shares, loads, "load")
        .groupBy("month_start", *group_columns)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(_read_carrier_names(run), "carrier_id", "left")
        .select("month_start", *group_columns, "carrier_name", *metrics)
    )


def delivery_document_lists(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Return each delivery's distinct notes, orders, cost centres and dates as sorted display lists.

    Values are deduplicated map-side, so a task holds only the values that appear in the output.
    """
    return (
        Run.of(spark, source, **options)
        .sources.deliveries()
        .filter(col("delivery_no").isNotNull())
        .groupBy("delivery_no")
        .agg(
            format_list(collect_set("note_no")).alias("notes"),
            format_list(collect_set("order_no")).alias("orders"),
            format_list(collect_set(nullif(trim("cost_center"), lit("")))).alias(
                "cost_centers"
            ),
            format_list(collect_set("delivered_on"), display_date).alias("dates"),
            total("volume_m3").alias("volume_m3"),
        )
    )
