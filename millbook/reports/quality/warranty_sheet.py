"""National warranty report: sales and fault metrics per item, broken down for the service department.

Metrics count units ``sold``, ``returned`` to a returns warehouse, ``received`` under warranty, classified as
``technical`` (product defect) or only ``appraised``. They are broken down by year (``_last``, ``_now``; no suffix means
the current year), warehouse grade (``a_``, ``b_``), route, general and modern trade (``gt_``, ``mt_``) and key chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    sort_array,
    trim,
    when,
)

from millbook.functions.aggregates import pivot_totals, total
from millbook.functions.text import is_blank
from millbook.operators import folds
from millbook.operators.joins import join_aggregates, attach, flag_member
from millbook.operators.reshape import merge_measures
from millbook.plans import Report, Run
from millbook.reports.common import read_class_names, last_purchases, shipments
from millbook.reports.quality import warranty
from millbook.sources import Sources

# Quota thresholds in addition to the target: the percentage to improve on and the maximum allowed.
_QUOTA_LEVELS = ("improve_pct", "max_pct")

_QUANTITIES = (
    *("a_last", "b_last", "sold_last", "a_now", "b_now", "returned_now"),
    *("gt_sold", "gt_sold_dealer", "gt_sold_other", "key_sold", "mt_sellout"),
    *("received_last", "technical_last", "received", "technical"),
    *("centre_technical", "onsite_technical", "exchange_technical"),
    *("mt_technical", "gt_technical", "gt_technical_dealer", "gt_technical_other"),
    *("key_technical", "key_appraised", "tech_returns", "key_returns"),
)
_DESCRIPTION_COLUMNS = (
    "item_name",
    "industry_name",
    "class1",
    "class_name",
    "segment",
    "origin",
)


def _with_dealer_industries(df: DataFrame, run: Run, spread_by: str) -> DataFrame:
    """Add ``deals_in``, a low-cardinality array of the industries for which the party is a listed dealer."""
    listings_by_party = run.sources.warranty_records("DEALER").groupBy("party_id")
    dealers = listings_by_party.agg(
        sort_array(collect_set("industry")).alias("deals_in")
    )
    return attach(df, dealers, "party_id", spread_by=spread_by)


def _general_trade_totals(value_column: str, metric: str) -> list[Column]:
    """Return current-year general trade (GT) aggregates: the total, listed dealers and all other parties."""
    is_current_gt = col("is_now") & (col("channel") == "GT")
    is_listed = array_contains("deals_in", col("industry")).eqNullSafe(True)
    return [
        total(value_column, is_current_gt).alias(f"gt_{metric}"),
        total(value_column, is_current_gt & is_listed).alias(f"gt_{metric}_dealer"),
        total(value_column, is_current_gt & ~is_listed).alias(f"gt_{metric}_other"),
    ]


def _with_channel(df: DataFrame, run: Run) -> DataFrame:
    channels = run.sources.lookup("COST_CENTER", "cost_center", "channel")
    return df.withColumn("cost_center", trim("cost_center")).join(
        channels, "cost_center", "left"
    )


def _aggregate_sales(run: Run) -> DataFrame:
    per_customer = (
        _with_channel(warranty.get_graded_shipments(run), run)
        .groupBy("item_code", "is_now", "grade", "channel", "party_id")
        .agg(total("quantity").alias("quantity"))
    )
    return (
        _with_dealer_industries(per_customer, run, "item_code")
        .groupBy("item_code", "is_now", "grade", "channel", "deals_in")
        .agg(total("quantity").alias("quantity"))
        .join(run.sources.items().select("item_code", "industry"), "item_code")
        .groupBy("item_code")
        .agg(
            *warranty.units_by_grade(),
            *_general_trade_totals("quantity", "sold"),
            total("quantity", ~col("is_now")).alias("sold_last"),
        )
    )


def _aggregate_intake(run: Run) -> DataFrame:
    # Exchanges use the requester's channel. Other intake is modern trade (MT) if it came through a retail chain.
    channel = (
        when(col("kind") == "EXCHANGE", col("channel"))
        .when(is_blank("chain"), "GT")
        .otherwise("MT")
    )
    in_key_chain = (col("kind") != "EXCHANGE") & col("chain").eqNullSafe(
        run.rules.key_chain
    )
    lines = _with_dealer_industries(
        _with_channel(warranty.read_intake_lines(run), run), run, "line_id"
    )
    lines = lines.withColumns({"channel": channel, "in_key_chain": in_key_chain})
    is_current_year = col("is_now")
    routes = {f"{route.lower()}_technical": route for route in warranty.ROUTES}
    return (
        warranty.classify_intake(
            lines, run, "is_now", "channel", "in_key_chain", "deals_in"
        )
        .groupBy("item_code")
        .agg(
            *pivot_totals(
                "received", is_current_year, {"received_last": False, "received": True}
            ),
            *pivot_totals(
                "technical",
                is_current_year,
                {"technical_last": False, "technical": True},
            ),
            *pivot_totals("technical", "route", routes, is_current_year),
            total("technical", is_current_year & (col("channel") == "MT")).alias(
                "mt_technical"
            ),
            *_general_trade_totals("technical", "technical"),
            total("technical", is_current_year & col("in_key_chain")).alias(
                "key_technical"
            ),
            total("appraised", is_current_year & col("in_key_chain")).alias(
                "key_appraised"
            ),
        )
    )


def _compute_all_time_totals(run: Run) -> DataFrame:
    """Return all-time key chain sales, modern trade sell-out and faulty returns per item."""

    def load_history(
        name: str, source: str, df: DataFrame, *columns: str | Column
    ) -> DataFrame:
        return run.brought_forward(
            name,
            df.select("item_code", *columns),
            folds.sum_measures("quantity"),
            of=source,
        )

    shipped = load_history(
        "shipped_units",
        "document_lines",
        shipments(run),
        "party_id",
        "warehouse",
        "quantity",
    )
    rounded_qty = F.round("quantity").alias("quantity")
    sell_out = load_history(
        "sell_out",
        "monthly_figures",
        run.sources.figures("SELLOUT"),
        "cost_center",
        rounded_qty,
    )
    returns = run.sources.warranty_records("RETURN").filter(
        col("fault_group") == "TECH"
    )
    returns = load_history(
        "faulty_returns",
        "warranty_records",
        returns,
        "cost_center",
        "division",
        "quantity",
    )

    key_stores = (
        run.sources.parties()
        .filter(col("chain") == run.rules.key_chain)
        .select("party_id")
    )
    sold = (
        warranty.filter_sold_lines(run, shipped)
        .groupBy("item_code", "party_id")
        .agg(total("quantity").alias("key_sold"))
    )
    facts = [
        attach(sold, key_stores, "party_id", "left_semi").drop("party_id"),
        _with_channel(sell_out, run)
        .filter(col("channel") == "MT")
        .selectExpr("item_code", "quantity AS mt_sellout"),
        flag_member(
            returns,
            run.sources.lookup("COST_CENTER", "cost_center"),
            "cost_center",
            "is_own",
        ).select(
            "item_code",
            when(col("is_own"), col("quantity")).alias("tech_returns"),
            when(
                col("division") == run.rules.key_chain_division, col("quantity")
            ).alias("key_returns"),
        ),
    ]
    return merge_measures(facts, "item_code")


def build_warranty_rate_sheet(run: Run) -> DataFrame:
    items = warranty.read_warranted_items(run).select(
        "item_code",
        "item_name",
        "industry",
        "class1",
        "class3",
        col("class6").alias("segment"),
        col("class7").alias("origin"),
    )
    items = (
        warranty.with_quota(items, run, *_QUOTA_LEVELS)
        .join(read_class_names(run), "class1", "left")
        .join(
            run.sources.lookup(
                "INDUSTRY", "industry", col("name").alias("industry_name")
            ),
            "industry",
            "left",
        )
        .join(
            merge_measures(
                [
                    _aggregate_sales(run),
                    warranty.aggregate_returns_by_item(run),
                    _aggregate_intake(run),
                ],
                "item_code",
            ),
            "item_code",
        )
        .join(last_purchases(run), "item_code", "left")
    )
    return join_aggregates(items, [_compute_all_time_totals(run)], "item_code").select(
        "item_code",
        "industry",
        "supplier_id",
        "supplier_name",
        *_QUANTITIES,
        "quota_pct",
        *_QUOTA_LEVELS,
        *_DESCRIPTION_COLUMNS,
    )


WARRANTY_RATE_SHEET = Report(
    "warranty_rate_sheet",
    build_warranty_rate_sheet,
    key=("item_code",),
    stored_only=_DESCRIPTION_COLUMNS,
)


def warranty_rate_sheet(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Load per-item sales (by grade and channel), returns, faults (by route, channel and chain), supplier and quota.

    Includes warranted items with sales, ledger returns or intake. Incremental runs read the run date and the same day
    of the previous year, so quantities are additive across load dates. The exceptions are ``key_sold``, ``mt_sellout``
    (each store's figure is rounded), ``tech_returns`` and ``key_returns``, which every load restates over all history.
    """
    return WARRANTY_RATE_SHEET.publish(spark, source, **options)
