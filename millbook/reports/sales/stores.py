"""Reports on promoter targets and in-store shelf presence."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    isnotnull,
    lit,
    replace,
    trim,
    when,
)

from millbook.functions.aggregates import TOTAL, any_row, total
from millbook.functions.dates import as_date, first_of_month, month_start, on_or_before
from millbook.functions.numbers import or_zero, percent, positive_part
from millbook.functions.text import decode
from millbook.operators import folds
from millbook.operators.joins import attach
from millbook.plans import Report, Run
from millbook.reports.common import filter_known_items, shipments
from millbook.sources import Sources

# Coverage weight for each store size.
_STORE_WEIGHTS = {"LARGE": 3, "MEDIUM": 2, "SMALL": 1}

_ROLES = ["supervisor", "area_lead", "region_lead", "director"]
_SHELF_KEY = ["cost_center", "chain", "item_code"]


def build_sales_targets(run: Run) -> DataFrame:
    by_item = col("kind") == "ITEM_TARGET"
    has_target = when(by_item, col("quantity") > 0).otherwise(
        (col("amount") > 0) & (col("industry") != "ALL")
    )
    targets = (
        run.sources.figures("ITEM_TARGET", "AMOUNT_TARGET")
        .filter(has_target & run.month_slice("month_date"))
        .drop("region")
        .withColumn("user_name", trim("user_name"))
    )
    return (
        attach(
            targets,
            run.sources.parties().select("party_id", "party_name", "chain"),
            "party_id",
            salted=True,
        )
        .join(
            run.sources.lookup(
                "USER", "user_name", col("name").alias("full_name"), "region"
            ),
            "user_name",
            "left",
        )
        .select(
            "figure_id",
            month_start("month_date"),
            "cost_center",
            "party_id",
            "party_name",
            "chain",
            "user_name",
            "full_name",
            "region",
            when(by_item, col("item_code")).otherwise("").alias("item_code"),
            when(~by_item, col("industry")).otherwise("").alias("industry"),
            when(by_item, col("quantity")).otherwise(0).alias("quantity"),
            when(~by_item, col("amount")).otherwise(0).alias("amount"),
        )
    )


SALES_TARGETS = Report(
    "sales_targets",
    build_sales_targets,
    key=("month_start", "cost_center", "party_id", "user_name"),
)


def sales_targets(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Load promoter unit targets by item and revenue targets by industry into one table, with store and staff names."""
    return SALES_TARGETS.publish(spark, source, **options)


def _read_shelf_facts(run: Run) -> DataFrame:
    """Return shelf presence facts per store. Incremental runs deduplicate past months and drop their targets."""
    kind = col("kind")
    facts = (
        run.sources.figures("LISTING", "SELLOUT", "COVER")
        .filter(col("cost_center").isNotNull())
        .select(
            "kind",
            "cost_center",
            "item_code",
            "party_id",
            ((kind == "LISTING") & col("is_active")).alias("is_listed"),
            ((kind == "SELLOUT") & (col("display_stock") > 0)).alias("displays"),
            when(kind == "COVER", col("month_date")).alias("month_date"),
            when(kind == "COVER", col("quantity")).alias("target"),
        )
    )

    def compact_history(df: DataFrame) -> DataFrame:
        return folds.sum_measures("target")(
            df.filter(
                (kind != "COVER") | (col("month_date") >= first_of_month(run.date))
            )
        )

    return run.brought_forward(
        "shelf_facts", facts, compact_history, of="monthly_figures"
    )


def _aggregate_presence_by_store(run: Run) -> DataFrame:
    """Aggregate to one row per cost centre, item and chain store, so downstream counts include each store once."""
    kind = col("kind")
    stores = (
        run.sources.parties()
        .filter(col("chain").isNotNull())
        .select(
            "party_id",
            "chain",
            "store_size",
            isnotnull("promoter").alias("has_promoter"),
        )
    )
    return (
        _read_shelf_facts(run)
        .filter((kind != "COVER") | run.month_slice("month_date"))
        .groupBy("cost_center", "item_code", "party_id")
        .agg(
            any_row(col("is_listed")).alias("is_listed"),
            any_row(kind == "SELLOUT").alias("sells"),
            any_row(col("displays")).alias("displays"),
            F.sum("target").alias("target"),
        )
        .join(stores, "party_id")
        .withColumns(
            {
                "is_planned": expr("has_promoter AND is_listed"),
                "is_covered": expr("has_promoter AND displays"),
            }
        )
    )


def build_store_coverage(run: Run) -> DataFrame:
    weight = decode("store_size", _STORE_WEIGHTS, 0)
    coverage = (
        _aggregate_presence_by_store(run)
        .groupBy(*_SHELF_KEY)
        .agg(
            any_row(col("is_listed") | col("sells")).alias("is_present"),
            count_if("is_listed").alias("listed"),
            count_if("is_planned").alias("planned"),
            total(weight, col("is_planned"), "bigint").alias("planned_weight"),
            count_if("is_covered").alias("covered"),
            total(weight, col("is_covered"), "bigint").alias("covered_weight"),
            F.sum("target").cast(TOTAL).alias("target"),
        )
        .filter("is_present")
        .join(
            run.sources.items().select("item_code", "item_name", "industry", "class1"),
            "item_code",
        )
    )
    store_counts = (
        run.sources.parties()
        .groupBy("cost_center", "chain")
        .agg(count("*").alias("chain_stores"))
    )
    return attach(coverage, store_counts, ["cost_center", "chain"]).select(
        *_SHELF_KEY,
        replace("item_name", lit('"')).alias("item_name"),
        "listed",
        "planned",
        "planned_weight",
        "covered",
        "covered_weight",
        or_zero("chain_stores").alias("chain_stores"),
        "target",
        "industry",
        "class1",
    )


STORE_COVERAGE = Report(
    "store_coverage",
    build_store_coverage,
    key=tuple(_SHELF_KEY),
    stored_only=("industry", "class1"),
)


def store_coverage(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Load each item's shelf presence and display target per cost centre and retail chain.

    Among stores with a promoter, ``planned`` counts those that list the item and ``covered`` those that display it.
    In incremental runs, only the target is filtered to the run month.
    """
    return STORE_COVERAGE.publish(spark, source, **options)


def store_coverage_by_size(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Return ``store_coverage`` counts by store size, with the percentage of planned stores that display the item."""
    run = Run.of(spark, source, **options)
    by_size = (
        _aggregate_presence_by_store(run)
        .filter(col("is_listed") | col("sells"))
        .groupBy(*_SHELF_KEY, "store_size")
        .agg(
            count_if("is_listed").alias("listed"),
            count_if("is_planned").alias("planned"),
            count_if("is_covered").alias("covered"),
            percent(
                count_if(col("is_planned") & col("is_covered")), count_if("is_planned")
            ).alias("cover_pct"),
        )
    )
    return filter_known_items(by_size, run)


def listing_deliveries(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Check whether each item listed by a chain was first shipped to that chain by its latest listing deadline.

    An item that hasn't been shipped by the run date is OVERDUE once the deadline has passed, and PENDING until then.
    Shipment lines without a positive quantity are ignored.
    """
    run = Run.of(spark, source, **options)
    stores = (
        run.sources.parties()
        .filter(col("chain").isNotNull())
        .select("party_id", "chain")
    )

    def aggregate_by_chain(
        df: DataFrame, agg_fn: Callable[[str], Column], date_col: str
    ) -> DataFrame:
        per_store = df.groupBy("item_code", "party_id").agg(
            agg_fn(date_col).alias(date_col)
        )
        return (
            per_store.join(stores, "party_id")
            .groupBy("item_code", "chain")
            .agg(agg_fn(date_col).alias(date_col))
        )

    listings = run.sources.figures("LISTING").filter(
        col("is_active") & col("month_date").isNotNull()
    )
    shipped = shipments(run).filter(
        (col("quantity") > 0) & on_or_before("created_at", run.date)
    )
    shipped = shipped.withColumn("first_shipped_on", as_date("created_at"))
    deadlines = aggregate_by_chain(
        listings.withColumnRenamed("month_date", "deadline"), F.max, "deadline"
    )

    days_late = positive_part(
        datediff(coalesce("first_shipped_on", lit(run.date)), "deadline")
    )
    is_shipped = col("first_shipped_on").isNotNull()
    is_late = days_late > 0
    status = (
        when(is_shipped & is_late, "LATE")
        .when(is_shipped, "ON_TIME")
        .when(is_late, "OVERDUE")
    )
    joined = deadlines.join(
        aggregate_by_chain(shipped, F.min, "first_shipped_on"),
        ["item_code", "chain"],
        "left",
    )
    return filter_known_items(joined, run).withColumns(
        {"days_late": days_late, "status": status.otherwise("PENDING")}
    )


def cover_target_roles(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Aggregate monthly display targets by role and user. A target counts once for each of its four roles."""
    return (
        Run.of(spark, source, **options)
        .sources.figures("COVER")
        .unpivot(
            [month_start("month_date"), "party_id", "item_code", "quantity"],
            _ROLES,
            "role_name",
            "user_name",
        )
        .groupBy("month_start", "role_name", "user_name")
        .agg(
            total("quantity").alias("target"),
            count_distinct("party_id").alias("stores"),
            count_distinct("item_code").alias("item_count"),
        )
    )
