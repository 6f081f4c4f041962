"""Incoming inspection, product tests, supplier ratings and quality expenses."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_format,
    lit,
    lpad,
    month,
    trim,
    weekofyear,
    when,
)

from millbook.functions.aggregates import total, totals
from millbook.functions.dates import as_date
from millbook.functions.numbers import negative_part, positive_part
from millbook.functions.text import progress
from millbook.operators.joins import join_aggregates, attach
from millbook.operators.reshape import expand_to_grains, deduplicate_by_id
from millbook.plans import Report, Run
from millbook.reports.common import NORMAL, PURCHASE, documents, line_value
from millbook.reports.workflow import is_decided
from millbook.sources import Sources

# Maximum acceptable lot failure rate, in percent.
_FAILURE_LIMIT_PCT = Decimal("2.5")

# Test types for items and parts that already exist in the master data.
_PERIODIC_TESTS = ("TestPeriodicItem", "TestPeriodicPart")


def read_inspected_lots(run: Run) -> DataFrame:
    """Read active lots with a completed inspection and add an ``is_failed`` flag."""
    lots = run.sources.requests("INSPECTION").filter(
        col("is_active") & (col("status") == "COMPLETE")
    )
    return lots.withColumn("is_failed", col("outcome") == "NG")


def build_inspection_summary(run: Run) -> DataFrame:
    day = col("day")
    year = F.year(day).cast("string")
    week = concat(lit("W"), weekofyear(day))
    grains = {
        "YEAR": (year, year),
        "MONTH": (
            concat(year, lit("/"), lpad(month(day), 2, "0")),
            concat(lit("T"), month(day)),
        ),
        "WEEK": (concat(year, lit("/"), week), week),
        "DATE": (date_format(day, "yyyy/MM/dd"), date_format(day, "dd/MM")),
    }
    daily_counts = (
        read_inspected_lots(run)
        .filter(
            col("created_at").isNotNull()
            & run.day_slice("created_at", of="request_lines")
        )
        .join(run.sources.lookup("USER", "user_name"), "user_name", "left_semi")
        .groupBy(as_date("created_at").alias("day"))
        .agg(count("*").alias("lots"), count_if("is_failed").alias("failed"))
    )
    return (
        expand_to_grains(daily_counts, ["sort_key", "label"], grains)
        .groupBy("grain", "sort_key", "label")
        .agg(*totals("lots", "failed", as_type="bigint"))
        .withColumn("limit_pct", lit(float(_FAILURE_LIMIT_PCT)))
    )


INSPECTION_SUMMARY = Report(
    "inspection_summary", build_inspection_summary, key=("grain", "sort_key", "label")
)


def inspection_summary(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Load inspected and failed lot counts by year, month, week and day, rolled up from a single daily aggregate.

    Week keys combine the calendar year with the ISO week number, so 2024-12-30 falls in 2024/W1.
    """
    return INSPECTION_SUMMARY.publish(spark, source, **options)


def supplier_scorecard(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Return purchase value, on-time receipts and failed lots per supplier, deduplicating document lines by ID.

    A receipt is on time if it arrives on or before the earliest due date for its order and item.
    """
    run = Run.of(spark, source, **options)
    join_keys = ["order_no", "item_code"]
    orders = documents(run, PURCHASE, "ORDER")
    purchases = (
        deduplicate_by_id(
            orders, "doc_line_id", "party_id", "order_no", "quantity", "unit_price"
        )
        .groupBy("party_id")
        .agg(
            count_distinct("order_no").alias("purchase_orders"),
            total(line_value(), as_type="double").alias("purchase_value"),
        )
    )
    daily_receipts = (
        deduplicate_by_id(
            documents(run, PURCHASE, "NOTE"),
            "doc_line_id",
            "party_id",
            *join_keys,
            "created_at",
        )
        .groupBy("party_id", *join_keys, as_date("created_at").alias("received_on"))
        .agg(count("*").alias("lines"))
    )
    is_on_time = col("received_on") <= col("due_on")
    receipts = (
        attach(
            daily_receipts,
            orders.groupBy(*join_keys).agg(F.min("due_on").alias("due_on")),
            join_keys,
        )
        .groupBy("party_id")
        .agg(
            F.sum("lines").alias("receipts"),
            total("lines", is_on_time, "bigint").alias("on_time"),
        )
    )
    lots = (
        read_inspected_lots(run)
        .groupBy("party_id")
        .agg(count("*").alias("lots"), count_if("is_failed").alias("failed_lots"))
    )
    suppliers = (
        run.sources.parties().filter(col("kind") == "SUPPLIER").select("party_id")
    )
    over_limit = col("failed_lots") * 100 > col("lots") * lit(_FAILURE_LIMIT_PCT)
    return join_aggregates(
        suppliers, [purchases, receipts, lots], "party_id"
    ).withColumn("over_limit", over_limit)


def build_test_requests(run: Run) -> DataFrame:
    test_lines = run.sources.requests("TEST")
    # A batch overwrites whole requests, so reload all lines of a request when any of them changes.
    changed_lines = test_lines.filter(
        run.high_water_slice("modified_at", of="request_lines")
    )
    filter_changed_requests = run.batch_filter(changed_lines, "request_id")
    approvals = (
        filter_changed_requests(run.sources.steps("WORKFLOW"))
        .filter(col("step_level") == 3)
        .groupBy("request_id")
        .agg(count_if(is_decided()).alias("decided"), count("*").alias("steps"))
    )
    lines = (
        filter_changed_requests(test_lines)
        .filter("is_active")
        .drop("cost_center")
        .join(
            run.sources.lookup(
                "USER", "user_name", col("name").alias("requester"), "cost_center"
            ),
            "user_name",
        )
        .transform(
            attach,
            run.sources.items().select("item_code", "item_name"),
            "item_code",
            spread_by="line_id",
        )
        .transform(
            attach,
            run.sources.parties().select("party_id", "party_name"),
            "party_id",
            spread_by="line_id",
        )
    )
    is_periodic = col("sub_type").isin(*_PERIODIC_TESTS)
    return attach(lines, approvals, "request_id").select(
        "line_id",
        "request_id",
        "status",
        "requester",
        "cost_center",
        progress("decided", "steps").alias("progress"),
        when(is_periodic, col("item_name"))
        .otherwise(col("item_code"))
        .alias("item_text"),
        when(is_periodic, col("party_name"))
        .otherwise(col("vendor_text"))
        .alias("vendor"),
        "modified_at",
    )


TEST_REQUESTS = Report(
    "test_requests", build_test_requests, key=("request_id",), marks=("modified_at",)
)


def test_requests(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Load product test requests with the progress of their third approval level.

    Incremental runs reload all lines of each request in which any line has changed.
    """
    return TEST_REQUESTS.publish(spark, source, **options)


def is_quality_expense(run: Run) -> Column:
    cost_unit = trim("cost_unit")
    is_quality_unit = cost_unit.isin(*run.rules.quality_cost_units) | cost_unit.like(
        "Q%"
    )
    return (
        (col("trans_type") == NORMAL)
        & trim("account").startswith(run.rules.quality_accounts)
        & is_quality_unit
    )


def build_quality_costs(run: Run) -> DataFrame:
    return (
        run.sources.ledger()
        .filter(is_quality_expense(run) & run.day_slice("posted_on"))
        .join(
            run.sources.lookup(
                "COST_UNIT", "cost_unit", col("name").alias("unit_name")
            ),
            "cost_unit",
        )
        .select(
            "entry_id",
            "posted_on",
            "invoice_no",
            "cost_center",
            "cost_unit",
            "unit_name",
            "description",
            positive_part("amount").alias("debit"),
            negative_part("amount").alias("credit"),
        )
    )


QUALITY_COSTS = Report(
    "quality_costs", build_quality_costs, key=("posted_on", "invoice_no", "cost_unit")
)


def quality_costs(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Load quality expense postings, split into debit and credit. Credits stay negative."""
    return QUALITY_COSTS.publish(spark, source, **options)
