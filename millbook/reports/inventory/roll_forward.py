"""Month-to-date stock roll-forward from opening to closing balance, in units and value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from millbook.functions.aggregates import total
from millbook.functions.text import decode
from millbook.plans import Report, Run
from millbook.reports.common import ISSUE, RECEIPT, RETURN, read_stock_movements
from millbook.sources import Sources

_MOVEMENTS = {RECEIPT: "received", ISSUE: "issued", RETURN: "returned"}
_MEASURES = {"quantity": "units", "amount": "value"}


def build_stock_roll_forward(run: Run) -> DataFrame:
    period_start = run.date.replace(day=1)
    category = when(col("posted_on") < period_start, "opening").otherwise(
        decode("sub_type", _MOVEMENTS, "other")
    )
    conditions = {
        name: category == name for name in ("opening", *_MOVEMENTS.values(), "other")
    } | {"closing": None}
    aggregates = {
        f"{name}_{suffix}": total(measure, condition)
        for measure, suffix in _MEASURES.items()
        for name, condition in conditions.items()
    }
    return (
        read_stock_movements(run, run.ledger_from(period_start))
        .filter(col("posted_on") <= run.date)
        .groupBy("item_code", "warehouse")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .filter(" OR ".join(f"{name} != 0" for name in aggregates))
    )


STOCK_ROLL_FORWARD = Report(
    "stock_roll_forward", build_stock_roll_forward, order=("item_code", "warehouse")
)


def stock_roll_forward(
    spark: SparkSession, source: str | Sources, **options
) -> DataFrame:
    """Load opening stock, month-to-date movements and closing stock as of the run date, per item and warehouse.

    Receipts, issues, returns and other movements keep their ledger sign, so together with opening stock they sum to
    the closing units and value. Entries with a null item or warehouse are kept as separate rows, so the report
    reconciles to the stock accounts. All-zero rows are excluded.
    """
    return STOCK_ROLL_FORWARD.publish(spark, source, **options)
