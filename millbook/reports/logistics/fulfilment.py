"""Sales shipment, invoicing SLA and order-to-invoice reconciliation reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    datediff,
    desc_nulls_last,
    grouping_id,
    percentile_approx,
    trim,
    when,
)

from millbook.functions.aggregates import pivot_totals, total
from millbook.functions.dates import (
    as_date,
    elapsed,
    elapsed_hours,
    midnight,
    month_start,
    time_of_day,
)
from millbook.functions.numbers import PRODUCT_TYPE, or_zero, rounded_ratio
from millbook.operators.joins import attach
from millbook.operators.ordering import add_row_numbers
from millbook.operators.reshape import union_by_name
from millbook.plans import Report, Run
from millbook.reports import common
from millbook.reports.common import ISSUE, SALES
from millbook.sources import Sources

_NOTE_KEY = ["order_no", "note_no"]
_FILTER_COLUMNS = ("cost_center", "region", "channel")
_INDUSTRY_NUMBERS = range(1, 8)

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


@dataclass(frozen=True)
class _InvoiceSla:
    """Days allowed from shipment to invoice. Amounts below ``exempt_under`` are exempt from the SLA."""

    exempt_under: int
    small_under: int
    small_days: int
    other_days: int

    def allowed(self, amount: Column) -> Column:
        is_small = (amount >= self.exempt_under) & (amount < self.small_under)
        return when(is_small, self.small_days).otherwise(self.other_days)


_NEAR_SLA = _InvoiceSla(
    exempt_under=3_000_000, small_under=5_000_000, small_days=3, other_days=2
)
_FAR_SLA = _InvoiceSla(
    exempt_under=5_000_000, small_under=30_000_000, small_days=6, other_days=4
)
_KEY_CHAIN_DAYS = 8


def _read_daily_shipments(run: Run) -> DataFrame:
    return common.shipments(run).filter(
        (col("quantity") != 0) & run.day_slice("created_at", of="document_lines")
    )


def _aggregate_regular_shipments(run: Run, *item_columns: str | Column) -> DataFrame:
    """Aggregate shipments from the main division's grade A and D warehouses by note, customer, known item and cost centre."""
    is_regular = (col("division") == run.rules.main_division) & col("grade").isin(
        "A", "D"
    )
    return (
        _read_daily_shipments(run)
        .join(
            run.sources.lookup("WAREHOUSE", "warehouse", where=is_regular), "warehouse"
        )
        .groupBy(
            *_NOTE_KEY,
            "party_id",
            "item_code",
            trim("cost_center").alias("cost_center"),
        )
        .agg(
            F.sum("quantity").alias("quantity"),
            F.sum(common.line_value()).alias("value"),
            F.min("created_at").alias("created_at"),
        )
        .join(run.sources.items().select("item_code", *item_columns), "item_code")
    )


def build_fulfilment_sla(run: Run) -> DataFrame:
    grain = [*_NOTE_KEY, "party_id", "industry", "class1"]
    shipments = (
        _aggregate_regular_shipments(run, "industry", "class1")
        .groupBy(*grain)
        .agg(
            total("value", as_type=PRODUCT_TYPE).alias("amount"),
            F.min("created_at").alias("shipped_at"),
            F.min("cost_center").alias("cost_center"),
        )
        .join(run.sources.parties().select("party_id", "chain", "province"), "party_id")
        .join(
            run.sources.lookup("COST_CENTER", *_FILTER_COLUMNS), "cost_center", "left"
        )
    )
    invoice_lines = run.history_of(
        _read_daily_shipments(run), common.documents(run, SALES, "INVOICE"), *_NOTE_KEY
    )
    invoices = invoice_lines.groupBy(*_NOTE_KEY).agg(
        F.max("created_at").alias("invoiced_at")
    )

    amount = col("amount")
    is_near = trim("province").isin(*run.rules.near_provinces)
    allowed_days = (
        when(col("chain") == run.rules.key_chain, _KEY_CHAIN_DAYS)
        .when(is_near, _NEAR_SLA.allowed(amount))
        .otherwise(_FAR_SLA.allowed(amount))
    )
    elapsed_days = or_zero(
        elapsed("DAY", "shipped_at", coalesce("invoiced_at", midnight(run.date)))
    )
    is_exempt = amount < when(is_near, _NEAR_SLA.exempt_under).otherwise(
        _FAR_SLA.exempt_under
    )
    sla_used_pct = when(is_exempt, 100).otherwise(
        rounded_ratio(col("elapsed") * 100, "allowed")
    )
    return (
        attach(shipments, invoices, _NOTE_KEY)
        .withColumns({"elapsed": elapsed_days, "allowed": allowed_days})
        .select(
            *grain,
            amount.cast("double").alias("amount"),
            "invoiced_at",
            col("elapsed").cast("int").alias("elapsed"),
            "allowed",
            (is_exempt | (col("elapsed") <= col("allowed"))).alias("passed"),
            sla_used_pct.cast("int").alias("rate"),
            *_FILTER_COLUMNS,
        )
    )


FULFILMENT_SLA = Report(
    "fulfilment_sla",
    build_fulfilment_sla,
    key=("order_no", "note_no"),
    stored_only=_FILTER_COLUMNS,
)


def fulfilment_sla(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Publish whether each shipment met the invoicing SLA for its customer, province and value.

    Each delivery note is evaluated per item industry and class. Uninvoiced notes are measured up to the run date.
    ``rate`` is the percentage of the allowed days used, so higher is worse. The table also stores each row's minimum
    cost centre, with its region and channel, for filtering.
    """
    return FULFILMENT_SLA.publish(spark, source, **options)


def build_fulfilment_by_industry(run: Run) -> DataFrame:
    volume_columns, amount_columns = (
        {f"{name}_{n}": f"IND{n}" for n in _INDUSTRY_NUMBERS}
        for name in ("m3", "amount")
    )
    notes = (
        _aggregate_regular_shipments(run, "industry", common.unit_m3())
        .withColumn("m3", common.to_cubic_metres("quantity"))
        .groupBy(*_NOTE_KEY)
        .agg(
            F.min("created_at").alias("shipped_at"),
            total("value", as_type="double").alias("amount"),
            *pivot_totals("m3", "industry", volume_columns, as_type="double"),
            *pivot_totals("value", "industry", amount_columns, as_type="double"),
        )
    )
    orders = run.history_of(
        _read_daily_shipments(run), run.sources.documents("ORDER"), "order_no"
    )
    approvals = orders.groupBy("order_no").agg(
        F.max("approved_at").alias("approved_at")
    )
    return attach(notes, approvals, "order_no").select(
        *_NOTE_KEY,
        "shipped_at",
        time_of_day("shipped_at").alias("shipped_time"),
        or_zero(datediff(as_date("shipped_at"), as_date("approved_at"))).alias(
            "approval_days"
        ),
        "amount",
        *volume_columns,
        *amount_columns,
    )


FULFILMENT_BY_INDUSTRY = Report(
    "fulfilment_by_industry", build_fulfilment_by_industry, key=("order_no", "note_no")
)


def fulfilment_by_industry(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Publish each delivery note's volume (m3) and value pivoted across seven industries, and its days since approval.

    To run against another copy of the extracts, pass ``sources.in_group(name)``.
    """
    return FULFILMENT_BY_INDUSTRY.publish(spark, source, **options)


def shipment_listing(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Return all shipped sales lines, numbered for pagination by ship date (descending), cost centre and order."""
    lines = common.shipments(Run.of(spark, source, **options)).select(
        "doc_line_id",
        as_date("created_at").alias("shipped_on"),
        "order_no",
        "item_code",
        "quantity",
        trim("cost_center").alias("cost_center"),
    )
    sort_order = [
        desc_nulls_last("shipped_on"),
        asc_nulls_last("cost_center"),
        asc("order_no"),
        asc("doc_line_id"),
    ]
    return add_row_numbers(lines, sort_order, "row_no").drop("cost_center")


def order_to_invoice(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Return sales order items whose ordered, shipped, ledger-issued and invoiced quantities differ after deduplication."""
    run = Run.of(spark, source, **options)
    order_item_key = ["order_no", "item_code"]
    lines = common.documents(run, SALES, "ORDER", "NOTE", "INVOICE").select(
        *order_item_key, "kind", col("doc_line_id").alias("id"), "quantity"
    )
    issues = (
        common.read_stock_movements(run)
        .filter(col("sub_type") == ISSUE)
        .selectExpr(
            *order_item_key,
            "'ISSUE' AS kind",
            "entry_id AS id",
            "-quantity AS quantity",
        )
    )
    pivot_columns = {
        "ordered": "ORDER",
        "shipped": "NOTE",
        "issued": "ISSUE",
        "invoiced": "INVOICE",
    }
    ordered, shipped, issued, invoiced = map(col, pivot_columns)
    finding = (
        when(issued != shipped, "LEDGER_GAP")
        .when(invoiced != shipped, "INVOICE_GAP")
        .when(shipped > ordered, "OVER_SHIPPED")
        .when(shipped < ordered, "BACKLOG")
    )
    return (
        union_by_name([lines, issues])
        .filter(col("order_no").isNotNull() & col("item_code").isNotNull())
        .distinct()
        .groupBy(*order_item_key)
        .agg(*pivot_totals("quantity", "kind", pivot_columns))
        .withColumn("finding", finding)
        .filter(col("finding").isNotNull())
    )


def approx_invoice_lag(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Return approximate p50, p90 and p99 hours from shipment to last invoice, per month and overall (null month).

    Quantile sketches are merged across partitions, which avoids a global sort. The grand total row is always present;
    with no shipments it has a count of 0 and null quantiles.
    """
    run = Run.of(spark, source, **options)
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    is_note = col("kind") == "NOTE"
    created_at = col("created_at")
    return (
        common.documents(run, SALES, "NOTE", "INVOICE")
        .filter(col("note_no").isNotNull())
        .groupBy(*_NOTE_KEY)
        .agg(
            F.min(when(is_note, created_at)).alias("shipped_at"),
            F.max(when(~is_note, created_at)).alias("invoiced_at"),
        )
        .dropna(subset=["shipped_at", "invoiced_at"])
        .select(
            month_start("shipped_at"),
            elapsed_hours("shipped_at", "invoiced_at").alias("lag"),
        )
        # A rollup over empty input has no grand total row, so add a placeholder row with a null lag.
        .unionByName(spark.range(1, numPartitions=1).select(), allowMissingColumns=True)
        .rollup("month_start")
        .agg(
            grouping_id().alias("level"),
            count("lag").alias("shipments"),
            percentile_approx(
                "lag", list(quantiles.values()), _QUANTILE_ACCURACY
            ).alias("lags"),
        )
        .filter("level = 1 OR shipments > 0")
        .select(
            "month_start",
            "shipments",
            *(col("lags")[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )
