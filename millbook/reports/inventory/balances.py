"""Stock balances and movements per warehouse, derived from the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    nullifzero,
    trim,
    when,
)

from millbook.functions.aggregates import TOTAL, total, totals
from millbook.functions.dates import month_start
from millbook.functions.numbers import (
    sum_columns,
    exact_product,
    negative_part,
    or_zero,
    percent,
    positive_part,
    rounded_product,
)
from millbook.operators import folds
from millbook.operators.ordering import add_running_totals
from millbook.operators.reshape import merge_measures
from millbook.plans import Report, Run
from millbook.reports import common
from millbook.reports.common import ISSUE, PRODUCTION, PURCHASE, RECEIPT, RETURN, SALES
from millbook.sources import Sources

_POSITION_FILTERS = ("region", "item_group", "class1")


def build_item_position(run: Run) -> DataFrame:
    stock_keys = ["item_code", "warehouse"]
    is_run_date = col("posted_on") == run.date
    movements = common.read_booked_entries(run, run.ledger_from(run.date)).select(
        *stock_keys,
        trim("account").alias("account"),
        when(~is_run_date, col("quantity")).alias("previous"),
        when(is_run_date, positive_part("quantity")).alias("received"),
        when(is_run_date, negative_part("quantity")).alias("issued"),
    )
    order_type = col("order_type")
    outstanding_qty = or_zero("quantity") - or_zero("delivered")
    open_orders = (
        run.sources.documents("ORDER")
        .filter(~col("is_closed") & order_type.isin(PURCHASE, SALES, PRODUCTION))
        .dropna(subset=stock_keys)
        .select(
            *stock_keys,
            when(
                (order_type == PURCHASE) & col("approved_at").isNotNull(),
                outstanding_qty,
            ).alias("packs_due"),
            when(order_type == SALES, outstanding_qty).alias("sales_due"),
            when(order_type != PURCHASE, outstanding_qty).alias("demand"),
        )
    )
    order_aggregation = folds.sum_measures("packs_due", "sales_due", "demand")
    open_orders = run.brought_forward(
        "open_orders", open_orders, order_aggregation, of="document_lines"
    )
    pack_size = coalesce(nullifzero("pack_factor"), lit(1)).alias("pack_size")
    items = common.read_stocked_items(run).select(
        "item_code", "stock_account", "item_group", "class1", pack_size
    )

    # Keep only postings to the item's own stock account, plus order rows, which have a null account.
    position = (
        merge_measures([movements, open_orders], [*stock_keys, "account"])
        .join(items, "item_code")
        .filter(col("account").isNull() | (col("account") == col("stock_account")))
        .groupBy(*stock_keys, "pack_size", "item_group", "class1")
        .agg(
            *totals(
                "previous", "received", "issued", "packs_due", "sales_due", "demand"
            )
        )
        .join(
            run.sources.lookup("WAREHOUSE", "warehouse", "region"), "warehouse", "left"
        )
        .select(
            *stock_keys,
            "previous",
            "received",
            "issued",
            sum_columns(["previous", "received", "issued"]).cast(TOTAL).alias("actual"),
            exact_product("packs_due", "pack_size").alias("to_receive"),
            when(col("demand") > 0, col("sales_due")).otherwise(0).alias("to_ship"),
            *_POSITION_FILTERS,
        )
    )
    return position.filter(col("to_receive") != -(col("actual") + col("to_ship")))


ITEM_POSITION = Report(
    "item_position",
    build_item_position,
    key=("item_code", "warehouse"),
    stored_only=_POSITION_FILTERS,
)


def item_position(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Load each active item's stock, run-date movements, and open purchase and sales orders per warehouse.

    Purchase quantities are converted from packs to units. Item-warehouse pairs that net to zero are excluded.
    """
    return ITEM_POSITION.publish(spark, source, **options)


def _get_opening_stock_and_movements(run: Run) -> DataFrame:
    """Return opening stock (OPENING) and the run date's net movement (DAY) per warehouse and item.

    Opening stock excludes goods in transit. Covers the second company's warehouses and the main company's
    logistics-managed warehouses.
    """
    division = col("division")
    in_scope = (division == run.rules.second_division) | (
        (division == run.rules.main_division) & col("is_managed")
    )
    is_run_date = col("posted_on") == run.date
    return (
        common.read_stock_movements(run, run.ledger_from(run.date))
        .filter(
            (col("posted_on") <= run.date)
            & (is_run_date | (col("warehouse") != run.rules.transit_warehouse))
        )
        .groupBy(
            "warehouse",
            "item_code",
            when(is_run_date, "DAY").otherwise("OPENING").alias("period"),
        )
        .agg(
            F.min("first_posted_on").alias("stock_date"),
            total("quantity").alias("quantity"),
        )
        .join(
            run.sources.lookup(
                "WAREHOUSE", "warehouse", "division", "region", where=in_scope
            ),
            "warehouse",
        )
    )


def _on_off_state() -> Column:
    return when(col("is_off"), "OFF").otherwise("ON").alias("state")


def build_stock_by_day(run: Run) -> DataFrame:
    is_product = col("item_group") <= common.LAST_PRODUCT_GROUP
    category = when(is_product, "Product").otherwise("Part").alias("category")
    items = (
        run.sources.items()
        .filter(is_product | common.is_featured_part(run))
        .select("item_code", "class1", common.unit_m3(), _on_off_state(), category)
    )
    return (
        _get_opening_stock_and_movements(run)
        .join(items, "item_code")
        .join(common.read_class_names(run), "class1", "left")
        .select(
            "warehouse",
            "item_code",
            "period",
            "stock_date",
            "division",
            "region",
            "quantity",
            "unit_m3",
            "class_name",
            "state",
            "category",
        )
    )


STOCK_BY_DAY = Report(
    "stock_by_day", build_stock_by_day, key=("warehouse", "item_code", "period")
)


def stock_by_day(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Load opening stock and the run date's net movement per warehouse and item, for both companies."""
    return STOCK_BY_DAY.publish(spark, source, **options)


def build_warehouse_usage(run: Run) -> DataFrame:
    items = run.sources.items().select(
        "item_code", "industry", "class1", "unit_volume", _on_off_state()
    )
    group_keys = ["warehouse", "period", "industry", "class1", "state", "division"]
    view_name = when(col("class_name").isNotNull(), "SumByClass").otherwise("SumByDay")
    return (
        _get_opening_stock_and_movements(run)
        .join(items, "item_code")
        .withColumn("volume_m3", rounded_product("quantity", "unit_volume"))
        .groupBy(*group_keys)
        .agg(total("quantity").alias("quantity"), F.sum("volume_m3").alias("volume_m3"))
        .join(common.read_class_names(run), "class1", "left")
        .select(*group_keys, view_name.alias("view_name"), "quantity", "volume_m3")
    )


WAREHOUSE_USAGE = Report(
    "warehouse_usage", build_warehouse_usage, key=("warehouse", "period", "view_name")
)


def warehouse_usage(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Load stock units and volume per warehouse, industry and class, rounding each item to whole cubic metres."""
    return WAREHOUSE_USAGE.publish(spark, source, **options)


def build_inbound_outbound(run: Run) -> DataFrame:
    sub_type = col("sub_type")
    has_order = col("has_order")
    flow_filters = {
        "m3_in": sub_type.isin(RECEIPT, RETURN) & has_order,
        "m3_in_transfer": (sub_type == RECEIPT) & ~has_order,
        "m3_out": (sub_type == ISSUE) & has_order,
        "m3_out_transfer": (sub_type == ISSUE) & ~has_order,
    }
    items = common.with_band_industry(
        run.sources.items().select("item_code", "item_group", common.unit_m3()), run
    )
    monthly_totals = (
        common.read_stock_movements(run, run.ledger_from(run.date.replace(day=1)))
        .filter(col("posted_on").isNotNull() & (col("quantity") != 0))
        .withColumn("has_order", isnotnull("order_no"))
        .groupBy(
            "item_code", month_start("posted_on"), "warehouse", "sub_type", "has_order"
        )
        .agg(F.sum("quantity").alias("net"), F.sum(F.abs("quantity")).alias("moved"))
        .join(items.filter(col("industry").isNotNull()), "item_code")
        .groupBy("month_start", "industry", "warehouse")
        .agg(
            total("net").alias("net"),
            total("net", sub_type == RECEIPT).alias("qty_in"),
            F.abs(total("net", sub_type == ISSUE)).alias("qty_out"),
            *(
                total(common.to_cubic_metres("moved"), cond, "double").alias(name)
                for name, cond in flow_filters.items()
            ),
        )
    )
    # Each industry's window partition has only one row per month and warehouse, regardless of ledger size.
    cumulative_window = Window.partitionBy("industry").orderBy("month_start")
    volume_ratio = percent(
        expr("m3_in + m3_in_transfer"), expr("m3_out + m3_out_transfer")
    )
    return (
        monthly_totals.withColumn(
            "stock", F.sum("net").over(cumulative_window).cast(TOTAL)
        )
        .filter(run.month_slice("month_start"))
        .select(
            "month_start",
            "industry",
            "warehouse",
            "qty_in",
            "qty_out",
            "stock",
            *flow_filters,
            or_zero(percent("qty_out", "stock")).alias("out_pct"),
            or_zero(percent("qty_in", "qty_out")).alias("in_out_pct"),
            or_zero(volume_ratio).alias("m3_in_out_pct"),
        )
    )


INBOUND_OUTBOUND = Report(
    "inbound_outbound",
    build_inbound_outbound,
    key=("month_start", "industry", "warehouse"),
    stored_only=("m3_in_out_pct",),
)


def inbound_outbound(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Load monthly receipts, issues and volumes per industry and warehouse, with the industry's running stock balance.

    Movements without an order are treated as transfers. Incremental runs report only the run month, but the stock
    balance always includes the full history.
    """
    return INBOUND_OUTBOUND.publish(spark, source, **options)


def stock_running_balance(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Return the running stock balance after each deduplicated movement, per item and per item-warehouse pair."""
    run = Run.of(spark, source, **options)
    movements = (
        common.read_stock_movements(run)
        .filter(col("item_code").isNotNull() & col("posted_on").isNotNull())
        .select(
            "entry_id",
            "item_code",
            "warehouse",
            "posted_on",
            or_zero("quantity").alias("quantity"),
        )
    )
    balances = {"item_balance": [], "warehouse_balance": ["warehouse"]}
    return add_running_totals(
        movements,
        "quantity",
        "item_code",
        ["posted_on", "entry_id"],
        balances,
        once_per="entry_id",
    )
