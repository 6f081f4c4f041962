"""Business definitions shared across report areas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_list, struct, trim

from millbook.functions import ColumnOrName, as_column
from millbook.functions.numbers import parse_number, normalize_negative_zero
from millbook.functions.text import decode
from millbook.operators import folds
from millbook.operators.joins import latest_per_key
from millbook.operators.ranges import range_lookup
from millbook.plans import Run
from millbook.rules import REGIONS

# Ledger transaction types. Booked entries are actuals, as opposed to planned or voided entries.
NORMAL, PLANNED = "N", "B"
BOOKED_TYPES = (NORMAL, "C", "P", "X")

# Ledger sub-types.
RECEIPT, ISSUE, RETURN = "A", "B", "H"

# Order types of document lines.
SALES = "V"
PURCHASE = "B"
PRODUCTION = "M"
BOOKING = "K"

# Item groups up to this one are products.
LAST_PRODUCT_GROUP = 350
_SPARE_PARTS_GROUP = 900


def read_postings(
    run: Run, account_prefix: str, ledger: DataFrame | None = None
) -> DataFrame:
    """Read normal ledger entries for accounts starting with ``account_prefix``. Account numbers may be padded."""
    ledger = run.sources.ledger() if ledger is None else ledger
    return ledger.filter(
        (col("trans_type") == NORMAL) & trim("account").startswith(account_prefix)
    )


def read_stock_movements(run: Run, ledger: DataFrame | None = None) -> DataFrame:
    return read_postings(run, run.rules.stock_accounts, ledger)


def read_booked_entries(run: Run, ledger: DataFrame | None = None) -> DataFrame:
    """Read booked entries through the run date, on any account, with a non-null item, warehouse and account."""
    is_booked = col("trans_type").isin(*BOOKED_TYPES) & (col("posted_on") <= run.date)
    ledger = run.sources.ledger() if ledger is None else ledger
    return ledger.filter(is_booked).dropna(subset=["item_code", "warehouse", "account"])


def read_stocked_items(run: Run) -> DataFrame:
    """Read active stock items and bundles."""
    return run.sources.items().filter(
        (col("item_status") == "A") & col("item_type").isin("S", "B")
    )


def is_document(order_type: str, kind: str) -> Column:
    return (col("kind") == kind) & (col("order_type") == order_type)


def documents(run: Run, order_type: str, *kinds: str) -> DataFrame:
    return run.sources.documents(*kinds).filter(col("order_type") == order_type)


def shipments(run: Run) -> DataFrame:
    """Read sales delivery note lines."""
    return documents(run, SALES, "NOTE")


def line_value() -> Column:
    return col("quantity") * col("unit_price")


def filter_known_items(df: DataFrame, run: Run) -> DataFrame:
    return df.join(
        run.sources.items().select("item_code"), "item_code", "left_semi"
    ).select(*df.columns)


def is_featured_part(run: Run) -> Column:
    return (col("item_group") == _SPARE_PARTS_GROUP) & (
        col("class1") == run.rules.featured_class
    )


def region_name(*names: str) -> Column:
    """Map the ``region`` code to its name, or null if it is not in ``names`` (all regions by default)."""
    return decode("region", {REGIONS[name]: name for name in names or REGIONS})


def group_code() -> Column:
    """Cast the item group number to the string key used in the code lookup tables."""
    return col("item_group").cast("string").alias("group")


def unit_m3() -> Column:
    """Parse an item's unit volume from free text. Non-numeric values count as 0."""
    return parse_number("unit_volume").alias("unit_m3")


def to_cubic_metres(quantity: ColumnOrName) -> Column:
    """Convert a quantity to cubic metres. Requires a ``unit_m3`` column."""
    return normalize_negative_zero(as_column(quantity).cast("double") * col("unit_m3"))


def with_band_industry(items: DataFrame, run: Run) -> DataFrame:
    """Set ``industry`` to the smallest industry code whose group range contains the item's group, or null if none."""
    ranges = run.sources.codes("INDUSTRY").select(
        col("code").alias("industry"), "group_min", "group_max"
    )
    bound_cols = ("group_min", "group_max")
    if not run.sources.codes_are_small:
        return range_lookup(
            items,
            "item_group",
            ranges,
            bound_cols,
            "industry",
            ["industry"],
            greatest_wins=False,
        )
    # Send the small industry lookup to every task as a scalar subquery to avoid shuffling the items.
    with_ranges = items.withColumn(
        "_bands", ranges.select(collect_list(struct("*"))).scalar()
    )
    matches = F.filter(
        "_bands",
        lambda band: col("item_group").between(*(band[bound] for bound in bound_cols)),
    )
    return with_ranges.withColumn("industry", array_min(matches["industry"])).drop(
        "_bands"
    )


def read_class_names(run: Run) -> DataFrame:
    return run.sources.lookup("CLASS1", "class1", col("name").alias("class_name"))


def last_purchases(run: Run, *columns: str) -> DataFrame:
    """Return the supplier, timestamp and ``columns`` of each item's latest purchase order line with a known party."""
    keys = ["item_code", "party_id"]
    order_cols = ["created_at", "doc_line_id"]
    lines = documents(run, PURCHASE, "ORDER").filter(col("created_at").isNotNull())
    lines = lines.select(*keys, *order_cols, *columns)
    deduplicate = folds.keep_latest(keys, order_cols)
    lines = run.brought_forward(
        "-".join(["last_purchases", *columns]), lines, deduplicate, of="document_lines"
    )
    return latest_per_key(
        deduplicate(lines).join(
            run.sources.parties().select("party_id", "party_name"), "party_id"
        ),
        "item_code",
        order_cols,
        col("party_id").alias("supplier_id"),
        col("party_name").alias("supplier_name"),
        col("created_at").alias("purchased_at"),
        *columns,
    )
