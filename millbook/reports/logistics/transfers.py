"""Reports on inter-warehouse transfers and inbound branch deliveries."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    flatten,
    grouping,
    isnotnull,
    lit,
    trim,
    when,
)

from millbook.functions.aggregates import total, totals
from millbook.functions.dates import as_date, display_date, month_start
from millbook.functions.numbers import PRODUCT_TYPE, or_zero
from millbook.functions.text import format_list
from millbook.operators.joins import attach
from millbook.operators.reshape import (
    deduplicate_by_id,
    allocation_weights,
    allocate_pro_rata,
    union_by_name,
)
from millbook.plans import Report, Run
from millbook.reports.common import (
    ISSUE,
    NORMAL,
    PLANNED,
    RECEIPT,
    line_value,
    shipments,
)
from millbook.sources import Sources

_DOCUMENT_KEY = ["note_no", "order_no"]
_TRANSFER_KEY = ["transfer_no", "invoice_no"]

# Tolerance for rounding differences introduced by pro rata allocation.
_ROUNDING = Decimal("0.0001")


def _read_inbound_lines(run: Run) -> DataFrame:
    is_inbound = (col("direction") == "IN") & col("order_type").isin("SO", "IBT", "PO")
    return run.sources.deliveries().filter(is_inbound & run.day_slice("delivered_on"))


def _read_carriers(run: Run) -> DataFrame:
    return run.sources.parties().select(col("party_id").alias("carrier_id"))


def _read_warehouse_postings(run: Run, sub_type: str) -> DataFrame:
    entries = run.sources.ledger().filter(
        col("warehouse") != run.rules.transit_warehouse
    )
    return entries.filter((col("trans_type") == NORMAL) & (col("sub_type") == sub_type))


def _get_delivered_goods(run: Run) -> DataFrame:
    """Return the ledger receipts and shipped sales lines that inbound lines can match, with their units and value."""
    receipts = (
        _read_warehouse_postings(run, RECEIPT)
        .filter(
            (trim("account") == run.rules.goods_account) & run.day_slice("posted_on")
        )
        .select(
            col("voucher_no").alias("note_no"),
            # Transfers store their order number in the invoice column.
            coalesce("order_no", "invoice_no").alias("order_no"),
            "warehouse",
            "posted_on",
            *_TRANSFER_KEY,
            F.abs("quantity").alias("units"),
            F.abs("amount").alias("goods_value"),
        )
    )
    shipment_lines = run.history_of(
        _read_inbound_lines(run),
        shipments(run).filter(col("quantity") != 0),
        *_DOCUMENT_KEY,
    ).select(
        *_DOCUMENT_KEY,
        "warehouse",
        array("warehouse").alias("shipped_from"),
        array(as_date("created_at")).alias("shipped_on"),
        F.abs("quantity").alias("units"),
        F.abs(line_value()).alias("goods_value"),
    )
    return union_by_name([receipts, shipment_lines])


def _line_weighted_goods_totals() -> list[Column]:
    """Return unit and value sums, weighting each document by its number of matching delivery ``lines``."""
    return [
        total(col("units") * col("lines")).alias("units"),
        F.sum(col("goods_value").cast("double") * col("lines")).alias("goods_value"),
    ]


def build_branch_transfers(run: Run) -> DataFrame:
    route_key = ["carrier_id", "delivery_type", "region"]
    inbound = (
        _read_inbound_lines(run)
        .groupBy(*route_key, "delivery_no", *_DOCUMENT_KEY)
        .agg(*totals("volume_m3"), count("*").alias("lines"))
    )
    goods = (
        _get_delivered_goods(run)
        .groupBy(*_DOCUMENT_KEY)
        .agg(*totals("units", "goods_value", as_type=PRODUCT_TYPE))
    )
    deliveries = (
        attach(inbound, goods, _DOCUMENT_KEY, "inner")
        .groupBy(*route_key, "delivery_no")
        .agg(*totals("volume_m3"), *_line_weighted_goods_totals())
        .join(_read_carriers(run), "carrier_id", "left_semi")
        .withColumn("is_numbered", isnotnull("delivery_no"))
    )
    return (
        deliveries.groupingSets(
            [[*route_key, "delivery_no"], route_key], *route_key, "delivery_no"
        )
        .agg(
            when(grouping("delivery_no") == 1, "TOTAL")
            .otherwise("DETAIL")
            .alias("section"),
            count_if("is_numbered").alias("deliveries"),
            *totals("volume_m3", "units"),
            total("goods_value", as_type="double").alias("goods_value"),
        )
        .select(
            "section",
            *route_key,
            "delivery_no",
            "deliveries",
            "volume_m3",
            "units",
            "goods_value",
        )
    )


BRANCH_TRANSFERS = Report(
    "branch_transfers", build_branch_transfers, key=("delivery_no", "region")
)


def branch_transfers(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Publish inbound deliveries that match a ledger receipt or a shipped sales line, with carrier subtotals.

    A line's volume is counted once regardless of its number of matches. A document's units and value are counted once
    per matching delivery line.
    """
    return BRANCH_TRANSFERS.publish(spark, source, **options)


def build_inbound_delivery_trace(run: Run) -> DataFrame:
    inbound = (
        _read_inbound_lines(run)
        .filter(col("delivery_no").isNotNull())
        .groupBy("delivery_no", *_DOCUMENT_KEY, "carrier_id")
        .agg(count("*").alias("lines"))
        .transform(attach, _read_carriers(run), "carrier_id", "left_semi")
    )
    goods = (
        _get_delivered_goods(run)
        .groupBy(
            *_DOCUMENT_KEY,
            "warehouse",
            "posted_on",
            *_TRANSFER_KEY,
            "shipped_from",
            "shipped_on",
        )
        .agg(*totals("units", "goods_value", as_type=PRODUCT_TYPE))
    )
    receipts = _read_warehouse_postings(run, RECEIPT).filter(run.day_slice("posted_on"))
    # The sets collected per transfer are bounded by the number of distinct warehouses and dates.
    issues = (
        run.history_of(
            receipts,
            _read_warehouse_postings(run, ISSUE).dropna(subset=_TRANSFER_KEY),
            *_TRANSFER_KEY,
        )
        .select(*_TRANSFER_KEY, "item_code", "warehouse", "posted_on")
        .distinct()
        .transform(
            attach, run.sources.items().select("item_code"), "item_code", "left_semi"
        )
        .groupBy(*_TRANSFER_KEY)
        .agg(
            collect_set("warehouse").alias("issued_from"),
            collect_set("posted_on").alias("issued_on"),
        )
    )
    collect_exprs = {
        "origins": flatten(collect_set(coalesce("shipped_from", "issued_from"))),
        "issue_dates": flatten(collect_set(coalesce("shipped_on", "issued_on"))),
        "receipt_dates": collect_set("posted_on"),
        "transfers": collect_set("transfer_no"),
    }

    def format_delivery_list(name: str) -> Column:
        values = flatten(collect_list(name).over(Window.partitionBy("delivery_no")))
        return format_list(
            array_compact(array_distinct(values)),
            display_date if "dates" in name else None,
        )

    return (
        attach(inbound, goods, _DOCUMENT_KEY, "inner")
        .transform(attach, issues, _TRANSFER_KEY, spread_by="delivery_no")
        .groupBy("delivery_no", "warehouse")
        .agg(
            *(
                array_distinct(values).alias(name)
                for name, values in collect_exprs.items()
            ),
            *_line_weighted_goods_totals(),
        )
        .withColumns({name: format_delivery_list(name) for name in collect_exprs})
    )


INBOUND_DELIVERY_TRACE = Report(
    "inbound_delivery_trace", build_inbound_delivery_trace, key=("delivery_no",)
)


def inbound_delivery_trace(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Publish each inbound delivery's goods per warehouse, with their origin warehouses and issue dates.

    Lines are matched to goods as in ``branch_transfers``. A receipt is traced to ledger issues of known items with the
    same transfer and order number, on any date. A sales line uses its own warehouse and ship date. The four list
    columns cover the whole delivery.
    """
    return INBOUND_DELIVERY_TRACE.publish(spark, source, **options)


def transfer_lanes(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Return transfer counts, sent and received quantities and transit days by month, origin and destination.

    A transfer has a lane from each issuing warehouse to each warehouse with an actual or planned receipt. Received
    quantities are allocated to origins in proportion to what they sent. Sent quantities are allocated to destinations
    by planned quantity, or by received quantity if the transfer has no plan. Allocations reconcile exactly with the
    ledger, and a missing origin or destination is null.

    A lane is assigned to the month of its first issue, and transit days run to its last receipt. It is open if it has
    no receipt, and short if less was received than sent. Postings are deduplicated and included up to the run date.
    """
    run = Run.of(spark, source, **options)
    is_posted = (col("trans_type") == NORMAL) & (col("posted_on") <= run.date)
    is_sent, is_received = (
        is_posted & (col("sub_type") == sub_type) for sub_type in (ISSUE, RECEIPT)
    )
    is_planned = (col("trans_type") == PLANNED) & (col("sub_type") == RECEIPT)
    entries = run.sources.ledger().filter(
        col("transfer_no").isNotNull()
        & trim("account").startswith(run.rules.stock_accounts)
        & (col("warehouse") != run.rules.transit_warehouse)
    )
    columns = (
        "transfer_no",
        "trans_type",
        "sub_type",
        "warehouse",
        "posted_on",
        "quantity",
    )
    movements = deduplicate_by_id(entries, "entry_id", *columns)

    # The inputs to the windows and the join are pre-aggregated to one row per transfer and warehouse.
    origins = (
        movements.filter(is_sent)
        .groupBy("transfer_no", col("warehouse").alias("origin"))
        .agg((-total("quantity")).alias("sent"), F.min("posted_on").alias("sent_on"))
        .withColumn(
            "of_receipts", allocation_weights(col("sent"), "transfer_no", "origin")
        )
    )
    has_plan = F.max("planned").over(Window.partitionBy("transfer_no")) > 0
    destinations = (
        movements.filter(is_received | is_planned)
        .groupBy("transfer_no", col("warehouse").alias("destination"))
        .agg(
            total("quantity", is_planned).alias("planned"),
            total("quantity", is_received).alias("received"),
            F.max(when(is_received, col("posted_on"))).alias("arrived_on"),
        )
        .withColumn(
            "expected", when(has_plan, col("planned")).otherwise(col("received"))
        )
        .withColumn(
            "of_issues",
            allocation_weights(col("expected"), "transfer_no", "destination"),
        )
    )
    allocations = {
        "sent": allocate_pro_rata(or_zero("sent"), "of_issues"),
        "received": allocate_pro_rata(or_zero("received"), "of_receipts"),
    }
    transit_days = datediff("arrived_on", "sent_on")
    is_open = col("arrived_on").isNull()
    return (
        origins.join(destinations, "transfer_no", "full")
        .filter(col("origin").isNotNull() | ~is_open)
        .withColumns(allocations)
        .groupBy(
            month_start(coalesce("sent_on", "arrived_on")), "origin", "destination"
        )
        .agg(
            count("*").alias("transfers"),
            count_if(is_open).alias("open_transfers"),
            count_if(~is_open & (col("received") < col("sent") - lit(_ROUNDING))).alias(
                "short_transfers"
            ),
            *totals("sent", "received"),
            avg(transit_days).alias("mean_days"),
            F.max(transit_days).alias("max_days"),
        )
    )
