"""Sales reports: item sales, revenue per cubic metre, ABC classification and customer reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    when,
)

from millbook.functions.aggregates import total, totals
from millbook.functions.dates import in_months, month_start
from millbook.functions.numbers import exact_product, or_zero, percent, ratio
from millbook.functions.text import decode, or_empty
from millbook.operators.joins import attach, union_with_fallback
from millbook.operators.ordering import add_running_totals
from millbook.operators.reshape import expand_to_grains
from millbook.plans import Report, Run
from millbook.reports import common
from millbook.reports.common import ISSUE, PLANNED, RECEIPT
from millbook.sources import Sources

# Maps each region to its sales division.
_REGION_DIVISIONS = {"MB": 101, "MT": 200, "MN": 302}

# Item groups at or above this value are parts and materials, not merchandise.
_FIRST_PARTS_GROUP = 500

# Exclusive upper bounds on the cumulative revenue percentage of higher-ranked items. Remaining items are class C.
_REVENUE_CLASSES = {"A": 80, "B": 95}

# 2^14 buckets give a standard error of 0.8% in at most 8 KB per sketch.
_SKETCH_BITS = 14


def build_revenue_per_m3(run: Run) -> DataFrame:
    merchandise = (
        run.sources.items()
        .filter(col("item_group") < _FIRST_PARTS_GROUP)
        .select(
            "item_code", "item_group", "class1", common.unit_m3(), common.group_code()
        )
        .join(run.sources.lookup("GROUP", "group"), "group")
        .join(common.read_class_names(run), "class1")
    )
    cost_centers = run.sources.lookup(
        "COST_CENTER",
        "cost_center",
        decode("region", _REGION_DIVISIONS).alias("division"),
        where=col("code") != run.rules.internal_cost_center,
    )
    volume = common.to_cubic_metres("quantity")
    return (
        run.sources.figures("SALE")
        .filter(run.month_slice("month_date"))
        .groupBy(month_start("month_date"), "cost_center", "item_code")
        .agg(*totals("quantity", "amount"))
        .join(cost_centers, "cost_center")
        .join(
            common.with_band_industry(merchandise, run).filter(
                col("industry").isNotNull()
            ),
            "item_code",
        )
        .select(
            "month_start",
            "cost_center",
            "item_code",
            "division",
            "industry",
            "class_name",
            "quantity",
            "amount",
            volume.alias("volume_m3"),
            or_zero(ratio("amount", volume)).alias("revenue_per_m3"),
        )
    )


REVENUE_PER_M3 = Report(
    "revenue_per_m3",
    build_revenue_per_m3,
    key=("month_start", "cost_center", "item_code"),
)


def revenue_per_m3(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Load the monthly revenue per cubic metre sold, by cost centre and item; 0 where the volume is unknown."""
    return REVENUE_PER_M3.publish(spark, source, **options)


def build_item_sales(run: Run) -> DataFrame:
    items = run.sources.items().select(
        "item_code", "industry", "standard_cost", or_empty("class1").alias("class1")
    )
    is_sales_center = (
        col("is_active")
        & (col("purpose") == "SALES")
        & ~col("channel").eqNullSafe("TL")
    )
    sales = (
        run.sources.figures("SALE")
        .filter(run.day_slice("month_date"))
        .join(
            run.sources.lookup("COST_CENTER", "cost_center", where=is_sales_center),
            "cost_center",
        )
        .groupBy("item_code")
        .agg(*totals("quantity"), *totals("amount", as_type="double"))
        .join(items.filter(col("industry").isNotNull()), "item_code")
        .withColumn("origin", lit("SALES"))
    )
    amount_at_standard_cost = exact_product("quantity", or_zero("standard_cost")).cast(
        "double"
    )
    transfers = (
        run.sources.ledger()
        .filter(
            (col("trans_type") == PLANNED)
            & col("sub_type").isin(RECEIPT, ISSUE)
            & (col("warehouse") == run.rules.launch_warehouse)
            & (col("budget_version") == "MRP")
            & col("transfer_no").isNotNull()
            & run.day_slice("posted_on")
        )
        .groupBy("item_code")
        .agg(*totals("quantity"))
        .join(items, "item_code")
        .withColumns({"origin": lit("TRANSFER"), "amount": amount_at_standard_cost})
    )
    return (
        union_with_fallback(sales, transfers, "item_code")
        .join(run.sources.lookup("CLASS1", "class1", "class_group"), "class1", "left")
        .withColumn("class_group", coalesce("class_group", "industry"))
        .select("item_code", "origin", "industry", "class_group", "quantity", "amount")
    )


ITEM_SALES = Report(
    "item_sales", build_item_sales, key=("industry", "class_group", "item_code")
)


def item_sales(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Load units and revenue per item. Items without sales fall back to their planned transfers at standard cost."""
    return ITEM_SALES.publish(spark, source, **options)


def revenue_classes(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Assign ABC classes to each industry's items by revenue over the previous twelve months, to prioritise planning.

    Only items with an industry and positive revenue are included. Ties are broken by item code.
    """
    run = Run.of(spark, source, **options)
    revenues = (
        run.sources.figures("SALE")
        .filter(in_months("month_date", run.date, -12, -1))
        .groupBy("item_code")
        .agg(total("amount").alias("revenue"))
        .filter(col("revenue") > 0)
        .join(run.sources.items().select("item_code", "industry").dropna(), "item_code")
    )
    ranked = add_running_totals(
        revenues.withColumn("rank", -col("revenue")),
        "revenue",
        "industry",
        ["rank", "item_code"],
        {"so_far": []},
    )
    preceding_total_x100 = (col("so_far") - col("revenue")) * 100
    classes = (
        when(preceding_total_x100 < col("overall") * pct, name)
        for name, pct in _REVENUE_CLASSES.items()
    )
    return attach(
        ranked,
        revenues.groupBy("industry").agg(total("revenue").alias("overall")),
        "industry",
    ).select(
        "item_code",
        "industry",
        "revenue",
        percent("so_far", "overall").alias("cumulative_pct"),
        coalesce(*classes, lit("C")).alias("revenue_class"),
    )


def approx_customer_reach(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Return the approximate distinct count of purchasing customers per industry by month, by year and over all time.

    HyperLogLog sketches are built once at monthly grain, then merged for the yearly and all-time counts.
    """
    run = Run.of(spark, source, **options)
    monthly = (
        common.shipments(run)
        .filter(col("party_id").isNotNull() & col("created_at").isNotNull())
        .groupBy("item_code", month_start("created_at"), "party_id")
        .agg(count("*").alias("lines"))
        .join(run.sources.items().select("item_code", "industry"), "item_code")
        .groupBy("industry", "month_start")
        .agg(
            F.sum("lines").alias("lines"),
            hll_sketch_agg("party_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    starts = {
        "MONTH": col("month_start"),
        "YEAR": trunc("month_start", "year"),
        "ALL": lit(None).cast("date"),
    }
    return (
        expand_to_grains(
            monthly,
            ["period_start"],
            {grain: [start] for grain, start in starts.items()},
        )
        .groupBy("industry", "grain", "period_start")
        .agg(
            F.sum("lines").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
    )
