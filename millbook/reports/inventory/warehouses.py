"""Warehouse capacity settings, utilisation, storage costs and loading gate assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    expr,
    last_day,
    lead,
    least,
    lit,
    sequence,
    year,
)

from millbook.functions.aggregates import total
from millbook.functions.dates import first_of_month, month_start
from millbook.functions.numbers import PRODUCT_TYPE, or_zero, percent
from millbook.functions.text import decode
from millbook.operators.joins import attach, latest_per_key
from millbook.operators.ranges import asof_join
from millbook.operators.reshape import union_sections
from millbook.plans import Report, Run
from millbook.reports.common import (
    read_class_names,
    read_stock_movements,
    unit_m3,
    to_cubic_metres,
)
from millbook.sources import Sources

# Display labels for storage site codes.
_SITES = {"S1": "North", "S2": "Centre", "S3": "South"}


def build_inventory_capacity(run: Run) -> DataFrame:
    is_managed = (
        (col("division") == run.rules.main_division)
        & col("is_managed")
        & col("region").isNotNull()
    )
    warehouses = run.sources.lookup(
        "WAREHOUSE", "warehouse", "region", where=is_managed & col("grade").isNotNull()
    )
    items = (
        run.sources.items()
        .filter(col("industry") != "SAMPLE")
        .select("item_code", "industry", unit_m3())
    )
    stock = (
        read_stock_movements(run)
        .filter(run.day_slice("posted_on"))
        .join(warehouses, "warehouse")
        .groupBy("region", "warehouse", "item_code")
        .agg(total("quantity").alias("units"))
        .join(items, "item_code")
        .groupBy("region", "warehouse", "industry")
        .agg(
            total("units").alias("quantity"),
            F.sum(to_cubic_metres("units")).alias("volume_m3"),
        )
    )

    latest_settings = latest_per_key(
        run.sources.terms("SPACE").filter("is_active"),
        "warehouse",
        ["valid_from", "term_id"],
        col("area_m2").alias("set_area"),
        col("rate").alias("set_volume"),
    )
    area = coalesce("set_area", "area_m2")
    volume = coalesce("set_volume", "capacity_m3")
    capacity = (
        run.sources.codes("WAREHOUSE")
        .filter(is_managed)
        .withColumnRenamed("code", "warehouse")
        .join(latest_settings, "warehouse", "left")
        .filter(area + volume != 0)
        .select(
            "region",
            "warehouse",
            area.alias("area_m2"),
            volume.cast("double").alias("volume_m3"),
        )
    )

    quotas = (
        run.sources.figures("SPACE_QUOTA")
        .filter(run.year_slice("month_date"))
        .select(
            "region",
            "industry",
            year("month_date").alias("quota_year"),
            col("quantity").cast("double").alias("volume_m3"),
        )
    )
    return union_sections(
        {"StockData": stock, "WarehouseConfig": capacity, "StorageQuota": quotas}
    ).select(
        "section",
        "region",
        "warehouse",
        "industry",
        "quota_year",
        "quantity",
        "area_m2",
        "volume_m3",
    )


INVENTORY_CAPACITY = Report(
    "inventory_capacity",
    build_inventory_capacity,
    key=("section", "warehouse", "region", "industry"),
)


def inventory_capacity(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Load the managed warehouses' stock volume, their capacity and the yearly space quotas, as three sections.

    Capacity comes from the latest active setting, falling back to the warehouse master for missing values.
    """
    return INVENTORY_CAPACITY.publish(spark, source, **options)


def warehouse_utilisation(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Compare each warehouse's month-end stock volume with its capacity on that date, up to the run date.

    Volume is forward-filled for months without movements. Capacity comes from the active setting effective on the
    measurement date, falling back to the warehouse master.
    """
    run = Run.of(spark, source, **options)
    monthly_window = Window.partitionBy("warehouse").orderBy("month_start")
    next_change = coalesce(
        lead("month_start").over(monthly_window), lit(first_of_month(run.date, 1))
    )
    volumes = (
        read_stock_movements(run)
        .filter(col("posted_on") <= run.date)
        .groupBy("warehouse", "item_code", month_start("posted_on"))
        .agg(total("quantity").alias("units"))
        .join(run.sources.items().select("item_code", unit_m3()), "item_code")
        .groupBy("warehouse", "month_start")
        .agg(F.sum(to_cubic_metres("units")).alias("change"))
        .withColumns(
            {
                "volume_m3": F.sum("change").over(monthly_window),
                "last_month": add_months(next_change, -1),
            }
        )
        .withColumn(
            "month_start",
            explode(sequence("month_start", "last_month", expr("INTERVAL 1 MONTH"))),
        )
        .withColumn("measured_on", least(last_day("month_start"), lit(run.date)))
        .join(run.sources.lookup("WAREHOUSE", "warehouse", "capacity_m3"), "warehouse")
    )
    settings = run.sources.terms("SPACE").filter("is_active")
    capacity = coalesce("rate", "capacity_m3")
    return asof_join(
        volumes, "measured_on", settings, "warehouse", "term_id", "rate"
    ).select(
        "warehouse",
        "measured_on",
        "volume_m3",
        capacity.alias("capacity_m3"),
        percent("volume_m3", capacity).alias("used_pct"),
    )


def read_storage_charges(run: Run) -> DataFrame:
    """Read storage charges with their allocated ``item_cost``, keeping only rows where it is non-zero."""
    item_cost = (col("amount") * coalesce("rate", lit(1))).cast(PRODUCT_TYPE)
    charges = run.sources.figures("STORAGE").filter(
        run.month_slice("month_date") & (item_cost != 0)
    )
    return charges.withColumn("item_cost", item_cost)


def build_storage_costs(run: Run) -> DataFrame:
    items = run.sources.items().select("item_code", "industry", "class1")
    return (
        attach(
            read_storage_charges(run).drop("industry", "region"),
            items,
            "item_code",
            salted=True,
        )
        .join(read_class_names(run), "class1", "left")
        .join(
            run.sources.lookup("COST_CENTER", "cost_center", "region", "channel"),
            "cost_center",
            "left",
        )
        .select(
            "figure_id",
            month_start("month_date"),
            "item_code",
            "cost_center",
            "site",
            decode("site", _SITES).alias("site_label"),
            "industry",
            "class_name",
            "region",
            decode("channel", {"GT": "GT"}, "OTHER").alias("channel_group"),
            "item_cost",
        )
    )


STORAGE_COSTS = Report(
    "storage_costs",
    build_storage_costs,
    key=("month_start", "item_code", "cost_center", "site"),
)


def storage_costs(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Load each item's share of a site's monthly storage cost. A null share allocates the full cost to the item."""
    return STORAGE_COSTS.publish(spark, source, **options)


def build_warehouse_config(run: Run) -> DataFrame:
    warehouses = run.sources.lookup(
        "WAREHOUSE",
        "warehouse",
        col("name").alias("warehouse_name"),
        where=col("division") == run.rules.main_division,
    )
    return (
        run.sources.terms("SPACE")
        .filter(col("is_active") & run.high_water_slice("valid_from"))
        .join(warehouses, "warehouse")
        .select(
            "term_id",
            "warehouse",
            "warehouse_name",
            "area_m2",
            or_zero("rate").alias("volume_m3"),
            "valid_from",
        )
    )


WAREHOUSE_CONFIG = Report(
    "warehouse_config",
    build_warehouse_config,
    key=("term_id", "valid_from"),
    marks=("valid_from",),
)


def warehouse_config(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Load all active capacity settings for the main company's warehouses, including past and future-dated ones."""
    return WAREHOUSE_CONFIG.publish(spark, source, **options)


def build_gate_config(run: Run) -> DataFrame:
    gates = run.sources.codes("GATE").select(
        col("code").alias("gate"), "division", "user_name", "port_code"
    )
    return (
        run.new_keys(gates, "gate")
        .join(
            run.sources.lookup(
                "USER", "user_name", col("name").alias("full_name"), "region"
            ),
            "user_name",
        )
        .join(
            run.sources.lookup("PORT", "port_code", col("name").alias("port_name")),
            "port_code",
            "left",
        )
        .select(
            "gate",
            "division",
            "user_name",
            "full_name",
            "region",
            "port_code",
            "port_name",
        )
    )


GATE_CONFIG = Report("gate_config", build_gate_config, key=("gate", "division"))


def gate_config(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Load the users assigned to loading gates. Incremental runs insert only gates not already in the table."""
    return GATE_CONFIG.publish(spark, source, **options)
