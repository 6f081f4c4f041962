"""Stock aging reports with six age bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, lit, trim, when

from millbook.functions.aggregates import pivot_totals, total
from millbook.functions.dates import as_date, month_offset
from millbook.functions.numbers import sum_columns, exact_product, or_zero
from millbook.operators.joins import latest_per_key
from millbook.operators.reshape import allocate_in_order, deduplicate_by_id
from millbook.plans import Report, Run
from millbook.reports.common import (
    PURCHASE,
    documents,
    read_stock_movements,
    with_band_industry,
)
from millbook.sources import Sources

# Age ranges in months for bands 1 to 5. Band 6 covers everything older.
_BAND_AGES = {
    1: range(0, 2),
    2: range(2, 8),
    3: range(8, 11),
    4: range(11, 12),
    5: range(12, 13),
}
_OLDEST_BAND = 6

# Item groups at or above this value are excluded from aging.
_FIRST_UNAGED_GROUP = 400


def read_latest_snapshot(run: Run) -> DataFrame:
    """Read the latest complete snapshot, which is dated the day before the most recent load.

    The date is collected first so the scan can prune all other snapshots.
    """
    snapshots = run.sources.snapshots()
    snapshot_date = snapshots.select(date_sub(as_date(F.max("loaded_at")), 1)).first()[
        0
    ]
    return snapshots.filter(col("snapshot_on") == snapshot_date)


def build_stock_aging(run: Run) -> DataFrame:
    buckets = {
        band: [f"age_{age}" for age in ages] for band, ages in _BAND_AGES.items()
    } | {_OLDEST_BAND: ["age_max"]}
    stock = (
        read_latest_snapshot(run)
        .join(
            run.sources.lookup("WAREHOUSE", "warehouse", "grade", "region"),
            "warehouse",
            "left",
        )
        .groupBy(
            col("snapshot_on").alias("data_date"),
            trim("item_code").alias("item_code"),
            "grade",
            "region",
        )
        .agg(
            total("quantity").alias("quantity"),
            *(
                total(sum_columns(age_columns)).alias(f"qty_{band}")
                for band, age_columns in buckets.items()
            ),
        )
    )
    items = run.sources.items().filter(col("item_group") < _FIRST_UNAGED_GROUP)
    items = with_band_industry(
        items.select("item_code", "item_group", or_zero("standard_cost").alias("cost")),
        run,
    )
    latest_suppliers = latest_per_key(
        documents(run, PURCHASE, "ORDER").filter(col("created_at").isNotNull()),
        "item_code",
        ["created_at", "doc_line_id"],
        col("party_id").alias("supplier_id"),
    )
    qty_columns = {"stock_value": "quantity"} | {
        f"value_{band}": f"qty_{band}" for band in buckets
    }
    return (
        stock.join(items.filter(col("industry").isNotNull()), "item_code")
        .join(latest_suppliers, "item_code", "left")
        .select(
            "data_date",
            "item_code",
            "grade",
            "region",
            "industry",
            "supplier_id",
            *qty_columns.values(),
            *(
                exact_product(quantity, "cost").cast("double").alias(name)
                for name, quantity in qty_columns.items()
            ),
        )
    )


STOCK_AGING = Report(
    "stock_aging", build_stock_aging, always_rebuilt=True, order=("item_code",)
)


def stock_aging(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Rebuild stock quantity and value at standard cost by age band, with each item's latest supplier.

    ``data_date`` is the date of the latest complete snapshot, regardless of the run date.
    """
    return STOCK_AGING.publish(spark, source, **options)


def stock_age_from_ledger(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Derive the ``stock_aging`` age bands per item and warehouse from the ledger, assuming FIFO consumption."""
    run = Run.of(spark, source, **options)
    bands = {f"qty_{band}": band for band in [*_BAND_AGES, _OLDEST_BAND]}
    age = -month_offset("posted_on", run.date)
    age_band = coalesce(
        *(when(age <= ages[-1], band) for band, ages in _BAND_AGES.items()),
        lit(_OLDEST_BAND),
    )
    movements = read_stock_movements(run).filter(
        col("item_code").isNotNull()
        & (col("warehouse") != run.rules.transit_warehouse)
        & (col("posted_on") <= run.date)
    )
    return (
        deduplicate_by_id(
            movements,
            "entry_id",
            "item_code",
            "warehouse",
            "quantity",
            age_band.alias("band"),
        )
        .groupBy("item_code", "warehouse")
        .agg(
            total("quantity").alias("stock"),
            *pivot_totals("quantity", "band", bands, col("quantity") > 0),
        )
        .filter(col("stock") > 0)
        .select(
            "item_code", "warehouse", "stock", *allocate_in_order("stock", list(bands))
        )
    )
