"""On-hand, in-transit and on-order inventory per item, and item purchasing terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    inline,
    lit,
    struct,
    substring_index,
    trim,
    when,
)

from millbook.functions.aggregates import any_row, total
from millbook.functions.dates import (
    between_days,
    first_of_month,
    in_months,
    month_offset,
)
from millbook.functions.text import label
from millbook.operators import folds
from millbook.operators.joins import join_aggregates, attach
from millbook.operators.ranges import version_as_of
from millbook.operators.reshape import (
    MeasureBlock,
    unpivot_measures,
    unpivot_blocks,
    union_by_name,
    sum_cells,
    pivot_measures,
)
from millbook.plans import Run
from millbook.reports.common import (
    BOOKING,
    NORMAL,
    PLANNED,
    PURCHASE,
    RECEIPT,
    is_document,
    last_purchases,
    filter_known_items,
    region_name,
)
from millbook.rules import DOMESTIC_ORIGINS, IMPORTED_ORIGIN, REGIONS
from millbook.sources import Sources

# Column names by due month, starting with the current month.
PURCHASES = [f"purchase_{k}" for k in range(6)]
BOOKINGS = [f"booked_{k}" for k in range(4)]

_LAST_BOOKED_GROUP = 400


def purchase_block(run: Run) -> MeasureBlock:
    """Define the ``PURCHASES`` measures and their total ``inbound`` over approved purchase lines with no deliveries."""
    is_pending = (
        is_document(PURCHASE, "ORDER")
        & col("approved_at").isNotNull()
        & (col("delivered") == 0)
    )
    measures = [label("purchase", month_offset("due_on", run.date)), lit("inbound")]
    return MeasureBlock(
        is_pending & in_months("due_on", run.date, 0, len(PURCHASES) - 1),
        "quantity",
        measures,
    )


def booking_block(run: Run) -> MeasureBlock:
    """Define open booking measures by due month, labelled ``new`` if created this month and ``old`` otherwise."""
    is_open = (
        is_document(BOOKING, "ORDER")
        & ~col("is_closed")
        & in_months("due_on", run.date, 0, len(BOOKINGS) - 1)
    )
    age = when(in_months("created_at", run.date), "new").otherwise("old")
    return MeasureBlock(
        is_open, "quantity", [label("booking", age, month_offset("due_on", run.date))]
    )


def build_booking_cells(summed_cells: DataFrame, run: Run) -> DataFrame:
    """Build the ``BOOKINGS`` cells and their total ``booked`` from the summed cells of ``booking_block``.

    Bookings for imported items count only in the month they were created.
    """
    origin = col("class7")
    measure = col("measure")
    items = (
        run.sources.items()
        .filter(col("item_group") <= _LAST_BOOKED_GROUP)
        .select("item_code", "class7")
    )
    is_eligible = origin.isin(*DOMESTIC_ORIGINS) | (
        (origin == IMPORTED_ORIGIN) & measure.startswith("booking_new")
    )
    bookings = (
        summed_cells.filter(measure.startswith("booking_"))
        .join(items, "item_code")
        .filter(is_eligible)
    )
    month = substring_index(measure, "_", -1)
    return unpivot_measures(
        bookings, "item_code", "value", label("booked", month), lit("booked")
    )


def inbound_supply(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Return six months of inbound purchases and four months of open bookings per item."""
    run = Run.of(spark, source, **options)
    orders = run.sources.documents("ORDER")
    bookings = build_booking_cells(
        sum_cells(unpivot_blocks(orders, "item_code", booking_block(run)), "item_code"),
        run,
    )
    cells = union_by_name(
        [unpivot_blocks(orders, "item_code", purchase_block(run)), bookings]
    )
    return filter_known_items(
        pivot_measures(cells, "item_code", [*PURCHASES, *BOOKINGS]), run
    )


def build_stock_cells(run: Run) -> DataFrame:
    """Unpivot the run date's stock snapshot for the main division's grade A, T and K warehouses.

    The regional measures sum to ``on_hand`` and cover currently sellable stock, excluding grade K and ``rework``.
    ``stock`` covers all eventually sellable stock: grades A and T regardless of region, plus rework.
    """
    is_in_scope = (col("division") == run.rules.main_division) & col("grade").isin(
        "A", "T", "K"
    )
    warehouses = run.sources.lookup(
        "WAREHOUSE", "warehouse", "region", "grade", "purpose", where=is_in_scope
    )
    region = region_name()
    is_rework = col("purpose").eqNullSafe("REWORK")
    is_sellable = (col("grade") != "K") & ~is_rework
    return unpivot_measures(
        run.sources.snapshots()
        .filter(col("snapshot_on") == run.date)
        .join(warehouses, "warehouse"),
        trim("item_code").alias("item_code"),
        "quantity",
        when(is_sellable, region),
        when(is_sellable & region.isNotNull(), "on_hand"),
        when(is_rework, "rework"),
        when(is_rework, label("rework", region)),
        when(col("purpose") == "ONLINE", "online"),
        when(is_sellable | is_rework, "stock").otherwise("blocked"),
    )


def stock_on_hand(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Return each item's regional, rework and online stock on the run date. Online stock also counts in its region."""
    run = Run.of(spark, source, **options)
    return filter_known_items(
        pivot_measures(
            build_stock_cells(run),
            "item_code",
            [*REGIONS, "on_hand", "rework", "online"],
        ),
        run,
    )


def compute_transit_by_destination(run: Run) -> DataFrame:
    """Sum the transit warehouse balances of transfers with postings since the start of last month.

    Destinations come from a transfer's planned receipts. Its full balance is attributed to each destination.
    """
    entries = run.sources.ledger().filter(col("transfer_no").isNotNull())
    is_posted = col("trans_type") == NORMAL
    in_transit = col("warehouse") == run.rules.transit_warehouse
    is_recent = is_posted & between_days(
        "posted_on", first_of_month(run.date, -1), run.date
    )
    is_planned_receipt = (col("trans_type") == PLANNED) & (col("sub_type") == RECEIPT)
    entries = run.history_of(entries.filter(is_recent), entries, "transfer_no")
    destinations = run.sources.lookup(
        "WAREHOUSE",
        "warehouse",
        struct(col("code").alias("destination"), "region").alias("stop"),
        where=col("division") == run.rules.main_division,
    )

    # The size of each transfer's collect_set is bounded by the number of warehouses.
    routes = (
        entries.filter(~in_transit & (is_recent | is_planned_receipt))
        .join(destinations, "warehouse", "left")
        .groupBy("transfer_no")
        .agg(
            any_row(is_recent).alias("is_recent"),
            collect_set(when(is_planned_receipt, col("stop"))).alias("stops"),
        )
        .filter("is_recent")
    )
    balances = (
        entries.filter(is_posted & in_transit)
        .groupBy("transfer_no", "item_code")
        .agg(total("quantity").alias("quantity"))
        .filter(col("quantity") != 0)
    )
    return (
        attach(balances, routes, "transfer_no", "inner")
        .select("item_code", inline("stops"), "quantity")
        .groupBy("item_code", "destination", "region")
        .agg(total("quantity").alias("quantity"), count("*").alias("transfers"))
    )


def stock_in_transit(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Return in-transit stock per item and destination, from recent transfers with a non-zero balance."""
    run = Run.of(spark, source, **options)
    return filter_known_items(compute_transit_by_destination(run), run)


def get_item_rates(run: Run, kind: str, output_column: str) -> DataFrame:
    """Return each item's rate for the given term kind as of the run date, including inactive terms."""
    terms = run.sources.terms(kind).select("item_code", "valid_from", "term_id", "rate")
    keep_unexpired = folds.keep_versions_from(run.date, "item_code", "term_id")
    terms = run.brought_forward(
        f"{kind.lower()}_terms", terms, keep_unexpired, of="dated_terms"
    )
    return version_as_of(
        terms, "item_code", run.date, "term_id", col("rate").alias(output_column)
    )


def item_latest_terms(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Return each item's unit cost and safety factor as of the run date, and the supplier of its latest purchase."""
    run = Run.of(spark, source, **options)
    rates = [
        get_item_rates(run, "COST", "unit_cost"),
        get_item_rates(run, "SAFETY", "safety_factor"),
    ]
    items = join_aggregates(run.sources.items().select("item_code"), rates, "item_code")
    return items.join(last_purchases(run), "item_code", "left")


def item_purchase_terms(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Return each item's latest supplier, buyer and currency, with its order sizes and service level.

    Buyer and currency come from the latest purchase order line with a known supplier. The service level comes from
    the safety factor effective on the run date. Missing values are null.
    """
    run = Run.of(spark, source, **options)
    buyers = run.sources.lookup("USER", "buyer", col("name").alias("buyer_name"))
    purchases = attach(
        last_purchases(run, "order_no"),
        run.sources.read("purchase_headers"),
        "order_no",
    )
    safety_terms = version_as_of(
        run.sources.terms("SAFETY"), "item_code", run.date, "term_id", "term_id"
    )
    return (
        run.sources.items()
        .join(purchases.join(buyers, "buyer", "left"), "item_code", "left")
        .join(run.sources.read("item_ordering"), "item_code", "left")
        .join(
            safety_terms.join(run.sources.read("term_levels"), "term_id"),
            "item_code",
            "left",
        )
        .select(
            "item_code",
            "supplier_id",
            "order_no",
            "buyer",
            "buyer_name",
            "currency",
            "min_order",
            "order_size",
            "service_level",
        )
    )
