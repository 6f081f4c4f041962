"""Reports on price agreements and how sales prices compare with them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, trim, when

from millbook.functions.aggregates import last_by, total, totals
from millbook.functions.dates import as_date, in_years
from millbook.functions.numbers import or_zero
from millbook.functions.text import or_empty
from millbook.operators.joins import attach
from millbook.operators.ranges import Timeline, build_spans_from_intervals
from millbook.operators.reshape import deduplicate_by_id
from millbook.plans import Report, Run
from millbook.reports.common import SALES, read_class_names, documents, group_code
from millbook.sources import Sources


def read_effective_prices(run: Run) -> DataFrame:
    """Return price terms that have a quantity tier and are valid on the run date. Both validity dates must be set."""
    is_valid = (col("valid_from") <= run.date) & (col("valid_to") >= run.date)
    terms = run.sources.terms("PRICE").filter(
        col("min_quantity").isNotNull() & is_valid
    )
    return terms.withColumnRenamed("rate", "price")


def build_price_agreements(run: Run) -> DataFrame:
    items = (
        run.sources.items()
        .filter((col("item_status") == "A") & ~col("is_discount"))
        .select("item_code", "item_group", "class1", group_code())
    )
    return (
        read_effective_prices(run)
        .drop("class1")
        .join(items, "item_code")
        .join(
            run.sources.lookup("GROUP", "group", col("name").alias("group_name")),
            "group",
            "left",
        )
        .join(read_class_names(run), "class1", "left")
        .select(
            "term_id",
            "price_list",
            "item_code",
            "item_group",
            "group_name",
            "class_name",
            "valid_from",
            "valid_to",
            "price",
        )
    )


PRICE_AGREEMENTS = Report(
    "price_agreements", build_price_agreements, order=("item_code", "price_list")
)


def price_agreements(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Load the daily snapshot of effective prices for active items, overwriting the run date's partition."""
    return PRICE_AGREEMENTS.publish(spark, source, **options)


def _read_price_terms(run: Run, *price_lists: str) -> DataFrame:
    terms = run.sources.terms("PRICE").filter(col("price_list").isin(*price_lists))
    return terms.withColumn("item_code", trim("item_code"))


def price_policy(spark: SparkSession, source: str | Sources, **options) -> DataFrame:
    """Return current and prior-year units sold, the listing deadline and four list prices per retail chain and item.

    Base and retail use the latest general price, including future-dated ones. Promotion and net use the maximum price,
    with net matched on the price group of the chain's purchasing stores.
    """
    run = Run.of(spark, source, **options)
    is_sale = col("kind") == "SALE"
    stores = (
        run.sources.parties()
        .filter(col("chain").isNotNull())
        .select("party_id", "chain", "price_group")
    )
    per_store = (
        run.sources.figures("SALE", "LISTING")
        .filter(is_sale | col("is_active"))
        .join(run.sources.lookup("COST_CENTER", "cost_center"), "cost_center")
        .groupBy("item_code", "cost_center", "party_id", "kind")
        .agg(
            total("quantity", is_sale & in_years("month_date", run.date, -1, -1)).alias(
                "last_year"
            ),
            total("quantity", is_sale & in_years("month_date", run.date)).alias(
                "this_year"
            ),
            F.max(when(~is_sale, col("month_date"))).alias("deadline"),
        )
        .join(stores, "party_id")
    )
    per_chain = (
        attach(
            per_store,
            run.sources.items().select("item_code", "industry"),
            "item_code",
            "inner",
        )
        .filter(~is_sale | col("industry").isNotNull())
        .groupBy("item_code", "chain", "cost_center")
        .agg(
            *totals("last_year", "this_year"),
            F.max("deadline").alias("deadline"),
            or_empty(F.max(when(is_sale, col("price_group")))).alias("price_group"),
        )
    )

    def get_latest_general_price(price_list: str) -> Column:
        is_general = (col("price_list") == price_list) & col("party_id").isNull()
        return last_by("rate", "valid_from", "term_id", where=is_general)

    list_prices = (
        _read_price_terms(run, "BASE", "RETAIL", "PROMO")
        .groupBy("item_code")
        .agg(
            get_latest_general_price("BASE").alias("base_price"),
            get_latest_general_price("RETAIL").alias("retail_price"),
            F.max(when(col("price_list") == "PROMO", col("rate"))).alias("promo_price"),
        )
    )
    net_prices = (
        _read_price_terms(run, "NET")
        .groupBy("item_code", "price_group")
        .agg(F.max("rate").alias("net_price"))
    )
    with_prices = attach(
        per_chain.join(list_prices, "item_code", "left"),
        net_prices,
        ["item_code", "price_group"],
    )
    return with_prices.withColumns(
        {name: or_zero(name) for name in with_prices.columns if name.endswith("_price")}
    )


def order_price_check(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Compare each sales order line's unit price with the base price effective on its order date.

    Customer-specific prices take precedence over general ones. Ties are broken by latest start, then highest term id.
    """
    run = Run.of(spark, source, **options)
    lines = documents(run, SALES, "ORDER").withColumn(
        "ordered_on", as_date("created_at")
    )
    terms = _read_price_terms(run, "BASE").dropna(subset=["item_code", "rate"])

    # Struct fields compare null-safely, so general prices are keyed by a null party_id and both joins share one table.
    def build_join_key(party_id: Column) -> Column:
        return struct("item_code", party_id.cast("bigint").alias("party_id"))

    keyed_terms = terms.withColumns(
        {"buyer": build_join_key(col("party_id")), "term": struct("term_id", "rate")}
    )
    prices = Timeline(build_spans_from_intervals(keyed_terms, "buyer", "term"), "buyer")
    priced_lines = deduplicate_by_id(
        lines, "doc_line_id", "item_code", "party_id", "ordered_on", "unit_price"
    )
    for name, party_id in {"own": col("party_id"), "general": lit(None)}.items():
        priced_lines = prices.lookup(
            priced_lines.withColumn("buyer", build_join_key(party_id)), "ordered_on"
        )
        priced_lines = priced_lines.withColumnRenamed("term", name)
    term = coalesce("own", "general")
    price = col("unit_price")
    list_price = term["rate"]
    status = (
        when(price < list_price, "BELOW")
        .when(price == list_price, "EQUAL")
        .when(price > list_price, "ABOVE")
    )
    return priced_lines.select(
        "doc_line_id",
        "unit_price",
        term["term_id"].alias("term_id"),
        list_price.alias("list_price"),
        status.otherwise("UNKNOWN").alias("verdict"),
    )
