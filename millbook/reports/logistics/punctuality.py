"""On-time, in-full (OTIF) reporting for sales order shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    isnull,
    lit,
    struct,
    trim,
    when,
)

from millbook.functions.aggregates import any_row, first_by, total
from millbook.functions.dates import as_date
from millbook.operators.joins import attach
from millbook.operators.ordering import add_running_totals
from millbook.operators.reshape import deduplicate_by_id
from millbook.plans import Report, Run
from millbook.reports.common import SALES, documents, line_value, shipments
from millbook.sources import Sources

_NOTE_KEY = ["order_no", "note_no"]
_ORDER_ITEM_KEY = ["order_no", "item_code"]
_GOODS_COLUMNS = ("item_code", "quantity", "unit_price")


def _compute_order_completion(
    order_lines: DataFrame, shipment_lines: DataFrame, notes: DataFrame
) -> DataFrame:
    """Return the completion status of each order that has an item with a positive ordered quantity.

    ``is_lacking`` is true if any item never ships in full; otherwise ``full_at`` identifies the note that completes the
    order. Running totals are computed per item, which avoids joining notes to items they don't contain.
    """
    ordered_quantities = (
        order_lines.dropna(subset=_ORDER_ITEM_KEY)
        .groupBy(*_ORDER_ITEM_KEY)
        .agg(total("quantity").alias("wanted"))
        .filter("wanted > 0")
    )
    item_shipments = attach(
        shipment_lines.groupBy(*_ORDER_ITEM_KEY, "note_no").agg(
            total("quantity").alias("units")
        ),
        notes,
        _NOTE_KEY,
        "inner",
    )
    sort_order = ["item_code", "shipped_on", "note_no"]
    running_totals = add_running_totals(
        item_shipments.drop("shipped_value"),
        "units",
        "order_no",
        sort_order,
        {"so_far": ["item_code"]},
    )
    fulfilled_items = (
        attach(running_totals, ordered_quantities, _ORDER_ITEM_KEY, "inner")
        .filter("so_far >= wanted")
        .groupBy(*_ORDER_ITEM_KEY)
        .agg(F.min(struct("shipped_on", "note_no")).alias("full_at"))
    )
    return (
        ordered_quantities.join(fulfilled_items, _ORDER_ITEM_KEY, "left")
        .groupBy("order_no")
        .agg(
            any_row(isnull("full_at")).alias("is_lacking"),
            F.max("full_at").alias("full_at"),
        )
    )


def build_shipment_punctuality(run: Run) -> DataFrame:
    shipment_lines = (
        shipments(run)
        .filter(col("quantity") > 0)
        .dropna(subset=["note_no", "created_at"])
    )
    filter_batch_orders = run.batch_filter(
        shipment_lines.filter(run.day_slice("created_at", of="document_lines")),
        "order_no",
    )
    shipment_lines = deduplicate_by_id(
        filter_batch_orders(shipment_lines),
        "doc_line_id",
        *_NOTE_KEY,
        *_GOODS_COLUMNS,
        "created_at",
    )
    order_lines = filter_batch_orders(documents(run, SALES, "ORDER"))
    order_lines = deduplicate_by_id(
        order_lines,
        "doc_line_id",
        "order_no",
        *_GOODS_COLUMNS,
        "due_on",
        "party_id",
        "cost_center",
    )

    total_value = total(line_value(), as_type="double")
    notes = shipment_lines.groupBy(*_NOTE_KEY).agg(
        as_date(F.min("created_at")).alias("shipped_on"),
        total_value.alias("shipped_value"),
    )
    header = first_by(
        struct("party_id", trim("cost_center").alias("cost_center")), "doc_line_id"
    )
    orders = (
        order_lines.groupBy("order_no")
        .agg(
            header.alias("header"),
            F.min("due_on").alias("requested_on"),
            total_value.alias("ordered_value"),
        )
        .join(
            _compute_order_completion(order_lines, shipment_lines, notes),
            "order_no",
            "left",
        )
        .select("*", "header.*")
        .join(
            run.sources.lookup("COST_CENTER", "cost_center", "region", "channel"),
            "cost_center",
            "left",
        )
    )
    is_complete = coalesce(
        ~col("is_lacking") & (struct("shipped_on", "note_no") >= col("full_at")),
        lit(True),
    )
    return attach(notes.filter(run.day_slice("shipped_on")), orders, "order_no").select(
        *_NOTE_KEY,
        "party_id",
        "cost_center",
        "region",
        "channel",
        "requested_on",
        "shipped_on",
        datediff("shipped_on", "requested_on").alias("days_late"),
        "ordered_value",
        "shipped_value",
        when(col("ordered_value").isNotNull(), is_complete).alias("in_full"),
    )


SHIPMENT_PUNCTUALITY = Report(
    "shipment_punctuality", build_shipment_punctuality, key=tuple(_NOTE_KEY)
)


def shipment_punctuality(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Publish each sales delivery note's delay against its order's earliest due date, with ordered and shipped values.

    A note is ``in_full`` if it and the order's earlier notes together cover every ordered item. Only dated lines with a
    positive quantity count as shipments, and lines are deduplicated. Notes with no matching order are kept, with null
    order columns. Incremental runs process the notes whose first shipment is on the run date.
    """
    return SHIPMENT_PUNCTUALITY.publish(spark, source, **options)
