"""Warranty reports comparing units sold with warranty returns.

Columns ending in ``_now`` cover the run date's calendar year and those ending in ``_last`` the prior year. The tables
store numerators and denominators because rates are not additive across days and items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, trim, when

from millbook.functions.aggregates import descending_id, total, totals
from millbook.functions.dates import in_years
from millbook.functions.numbers import or_zero
from millbook.functions.text import decode, is_blank, or_empty
from millbook.operators.joins import (
    lookup_with_fallback,
    latest_per_key,
    explode_join_keys,
)
from millbook.operators.reshape import merge_measures
from millbook.plans import Report, Run
from millbook.reports.common import BOOKED_TYPES, RETURN, shipments
from millbook.sources import Sources

ROUTES = ("CENTRE", "ONSITE", "EXCHANGE")

# Grades of the warehouses that goods are sold from.
_SELLING_GRADES = ("A", "B", "D")

# Non-repair outcomes: advice, damage grading and replacement.
_ADVICE = "Advisory"
_GRADING = "RatingClassify"
_REPLACEMENT = "ChangeNew"


def read_warranted_items(run: Run) -> DataFrame:
    return run.sources.items().filter(
        ~col("is_off") & (col("industry") != run.rules.unwarranted_industry)
    )


def _is_selling_warehouse() -> Column:
    return col("grade").isin(*_SELLING_GRADES)


def filter_sold_lines(run: Run, shipment_lines: DataFrame | None = None) -> DataFrame:
    """Return shipment lines that match a selling warehouse's current code, with no date filter."""
    shipment_lines = shipments(run) if shipment_lines is None else shipment_lines
    return shipment_lines.join(
        run.sources.lookup("WAREHOUSE", "warehouse", where=_is_selling_warehouse()),
        "warehouse",
    )


def _filter_current_and_prior_year(
    df: DataFrame, run: Run, source_table: str = "document_lines"
) -> DataFrame:
    return df.filter(run.year_ago_slice("created_at", source_table)).withColumn(
        "is_now", in_years("created_at", run.date)
    )


def get_graded_shipments(run: Run) -> DataFrame:
    """Join shipment lines to each matching selling warehouse's ``grade``. This year's also match on ``old_code``."""
    selling_warehouses = run.sources.codes("WAREHOUSE").filter(_is_selling_warehouse())
    warehouses = explode_join_keys(
        selling_warehouses, "warehouse", "code", "old_code"
    ).select("warehouse", "code", "grade")
    lines = _filter_current_and_prior_year(shipments(run), run).join(
        run.sources.broadcast_codes(warehouses), "warehouse"
    )
    return lines.filter(col("is_now") | (col("warehouse") == col("code")))


def units_by_grade() -> list[Column]:
    """Return aggregates for ``get_graded_shipments``: first-grade (A, D) and second-grade (B) units in each year."""
    years = {"last": ~col("is_now"), "now": col("is_now")}
    grades = {"a": col("grade") != "B", "b": col("grade") == "B"}
    return [
        total("quantity", in_year & in_grade).alias(f"{grade}_{year}")
        for year, in_year in years.items()
        for grade, in_grade in grades.items()
    ]


def sales_by_warehouse_grade(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Return units shipped per item by warehouse grade for the current and prior year."""
    lines = get_graded_shipments(Run.of(spark, source, **options))
    return (
        lines.filter(col("item_code").isNotNull())
        .groupBy("item_code")
        .agg(*units_by_grade())
    )


def aggregate_returns_by_item(run: Run) -> DataFrame:
    """Sum units posted to returns warehouses this year, counting only entries on the item's own stock account."""
    returns_warehouses = run.sources.lookup(
        "WAREHOUSE", "warehouse", where=col("purpose") == "RETURNS"
    )
    return (
        run.sources.ledger()
        .filter(
            (col("sub_type") == RETURN)
            & col("trans_type").isin(*BOOKED_TYPES)
            & (col("quantity") > 0)
        )
        .filter(in_years("posted_on", run.date) & run.day_slice("posted_on"))
        .join(returns_warehouses, "warehouse")
        .groupBy("item_code", trim("account").alias("stock_account"))
        .agg(total("quantity").alias("returned_now"))
        .join(run.sources.items(), ["item_code", "stock_account"], "left_semi")
        .drop("stock_account")
    )


def read_intake_lines(run: Run) -> DataFrame:
    """Read warranty intake for all routes, excluding cancelled or imported on-site visits and prior-year exchanges."""
    kind = col("kind")
    is_void = (kind == "ONSITE") & (
        col("status").eqNullSafe("CANCEL") | col("sub_type").eqNullSafe("IMPORT")
    )
    lines = _filter_current_and_prior_year(
        run.sources.requests(*ROUTES), run, "request_lines"
    )
    return lines.filter(~is_void & ((kind != "EXCHANGE") | col("is_now")))


def _count_latest_findings(lines: DataFrame, run: Run) -> DataFrame:
    """Count findings, confirmed faults and advice-only faults at each service-centre line's latest timestamp."""
    is_fault = (col("action_key") == "OK") & (col("fault_group") == "TECH")
    counts = {
        "findings": F.count("*"),
        "faults": count_if(is_fault),
        "advised": count_if(is_fault & (col("outcome") == _ADVICE)),
    }
    counts_by_timestamp = (
        run.history_of(lines, run.sources.steps("WARRANTY"), "line_id")
        .filter(col("acted_at").isNotNull())
        .groupBy("line_id", "acted_at")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    return latest_per_key(counts_by_timestamp, "line_id", ["acted_at"], *counts)


def classify_intake(
    lines: DataFrame, run: Run, *group_columns: str | Column
) -> DataFrame:
    """Sum ``received``, ``technical`` and ``appraised`` units per known item, ``route`` and ``group_columns``.

    Rows include the item's industry. A service-centre line counts once for each of its latest findings. A fault is
    technical if it was confirmed under warranty; an exchange needs only the fault group. Advice-only outcomes and paid
    services are excluded for the current year only. A non-repair visit is technical only for the featured class.
    Appraised units are confirmed faults whose on-site visit resulted only in damage grading.
    """
    route = col("kind")
    is_current_year = col("is_now")
    is_covered = col("is_covered")
    outcome = or_empty("outcome")
    in_fault_group = col("fault_group") == "TECH"
    is_paid_service = is_current_year & col("sub_type").eqNullSafe("Services")
    is_confirmed_visit = (col("status") == "OK") & in_fault_group & ~is_paid_service
    is_non_repair = (route == "ONSITE") & (
        outcome.isin(_GRADING, _REPLACEMENT) | (is_current_year & (outcome == _ADVICE))
    )
    centre_faults = when(
        is_covered, col("faults") - when(is_current_year, col("advised")).otherwise(0)
    )

    multipliers = {
        "received": decode(route, {"CENTRE": coalesce("findings", lit(1))}, 1),
        "technical": decode(
            route,
            {
                "CENTRE": centre_faults,
                "ONSITE": (is_covered & is_confirmed_visit).cast("int"),
            },
            in_fault_group.cast("int"),
        ),
        "appraised": (
            (route == "ONSITE") & is_confirmed_visit & (outcome == _GRADING)
        ).cast("int"),
    }
    is_non_technical = col("repaired_nothing") & ~col("class1").eqNullSafe(
        run.rules.featured_class
    )
    return (
        lines.join(_count_latest_findings(lines, run), "line_id", "left")
        .groupBy(
            "item_code",
            route.alias("route"),
            is_non_repair.alias("repaired_nothing"),
            *group_columns,
        )
        .agg(
            *(
                total(col("quantity") * multiplier).alias(name)
                for name, multiplier in multipliers.items()
            )
        )
        .join(
            run.sources.items().select("item_code", "class1", "industry"), "item_code"
        )
        .withColumn("technical", when(is_non_technical, 0).otherwise(col("technical")))
    )


def warranty_faults_by_route(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Return this year's warranty intake and technical faults per item and route (centre, on-site or exchange)."""
    run = Run.of(spark, source, **options)
    return (
        classify_intake(
            read_intake_lines(run).filter("is_now"),
            run,
            (~is_blank("chain")).alias("via_chain"),
        )
        .groupBy("item_code", "route")
        .agg(
            *totals("received", "technical"),
            total("technical", col("via_chain")).alias("chain_technical"),
        )
    )


def with_quota(items: DataFrame, run: Run, *level_columns: str) -> DataFrame:
    """Add the latest quota for the item's class and sub-class, falling back to the latest class-level quota.

    ``level_columns`` names additional percentage columns to include from that quota. Missing values default to 0.
    """
    order_by = ["created_at", descending_id("term_id")]
    quotas = run.sources.terms("QUOTA")
    if level_columns:
        quotas = quotas.join(run.sources.read("term_levels"), "term_id", "left")
    matched = lookup_with_fallback(
        items, quotas, "class1", "class3", order_by, "term_id", "rate", *level_columns
    )
    return matched.select(
        *items.columns,
        decode("is_exact", {True: "EXACT", False: "WILDCARD"}, "NONE").alias(
            "match_type"
        ),
        "term_id",
        or_zero("rate").alias("quota_pct"),
        *(or_zero(name).alias(name) for name in level_columns),
    )


def warranty_quota_lookup(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Return each item's allowed warranty percentage from its most specific, then latest, quota (0 if none)."""
    run = Run.of(spark, source, **options)
    return with_quota(
        run.sources.items().select("item_code", "class1", "class3"), run
    ).drop("class1", "class3")


def build_warranty_rate(run: Run) -> DataFrame:
    def split_by_year(df: DataFrame, prefix: str) -> DataFrame:
        quantity = col("quantity")
        is_current_year = col("is_now")
        return df.select(
            "item_code",
            when(~is_current_year, quantity).alias(f"{prefix}_last"),
            when(is_current_year, quantity).alias(f"{prefix}_now"),
        )

    sold_lines = _filter_current_and_prior_year(filter_sold_lines(run), run)
    facts = [
        split_by_year(sold_lines, "sold"),
        aggregate_returns_by_item(run),
        split_by_year(read_intake_lines(run), "intake"),
    ]
    return (
        read_warranted_items(run)
        .select("item_code", "industry")
        .join(merge_measures(facts, "item_code"), "item_code")
    )


WARRANTY_RATE = Report("warranty_rate", build_warranty_rate, key=("item_code",))


def warranty_rate(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Load shipped, returned and warranty intake units per item for the current and prior year.

    Incremental runs read the run date and the same date in the prior year.
    """
    return WARRANTY_RATE.publish(spark, source, **options)
