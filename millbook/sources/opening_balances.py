"""Incrementally maintained opening balances, so that a nightly run reads only new ledger files.

Entries before a cutoff date are rolled up into one *opening entry* per account, item, warehouse and transaction type.
A ``SummaryCache`` persists them for the next run, along with the later, unaggregated entries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from millbook.functions.aggregates import totals
from millbook.sources.bindings import Sources
from millbook.sources.summaries import SummaryCache

_BALANCE_KEY = ("trans_type", "account", "item_code", "warehouse")
_MEASURES = ("quantity", "amount")
# Additional columns retained for entries that are not rolled up.
_DETAIL_COLUMNS = ("sub_type", "order_no")


def entries_as_balances(ledger: DataFrame) -> DataFrame:
    """Represent each entry as its own balance by setting ``first_posted_on`` to ``posted_on``."""
    return ledger.withColumn("first_posted_on", col("posted_on"))


def roll_up_before(entries: DataFrame, cutoff_date: dt.date) -> DataFrame:
    """Aggregate entries before ``cutoff_date`` into one opening entry per balance key, keeping the rest unaggregated.

    An opening entry holds the total ``quantity`` and ``amount`` for the range ``first_posted_on`` to ``posted_on``.
    Undated entries are aggregated separately. The result can be rolled up again with the same or a later cutoff.
    """
    entries = _select_balance_columns(entries)
    is_recent = (col("posted_on") >= cutoff_date).eqNullSafe(True)
    date_range_aggs = F.min("first_posted_on").alias("first_posted_on"), F.max(
        "posted_on"
    ).alias("posted_on")
    grouped_history = entries.filter(~is_recent).groupBy(
        *_BALANCE_KEY, isnull("posted_on").alias("is_undated")
    )
    opening_entries = grouped_history.agg(*date_range_aggs, *totals(*_MEASURES)).drop(
        "is_undated"
    )
    return entries.filter(is_recent).unionByName(
        opening_entries, allowMissingColumns=True
    )


def _select_balance_columns(entries: DataFrame) -> DataFrame:
    return entries.select(
        *_BALANCE_KEY, "first_posted_on", "posted_on", *_MEASURES, *_DETAIL_COLUMNS
    )


class OpeningBalances:
    """A cache of one ledger's balances in ``folder``. Reports can share it, and it is safe to delete between runs."""

    def __init__(self, sources: Sources, folder: str):
        self._sources = sources
        self._summary = SummaryCache(sources, "ledger_entries", folder)

    def ledger_from(self, cutoff_date: dt.date) -> DataFrame:
        """Return the ledger with the entries before ``cutoff_date`` rolled up.

        Falls back to ``entries_as_balances`` if the ledger is not an unfiltered file source.
        """
        entries = entries_as_balances(self._sources.ledger())
        rollup_df = self._summary.bring_forward(
            _select_balance_columns(entries),
            lambda df: roll_up_before(df, cutoff_date),
            str(cutoff_date),
        )
        return entries if rollup_df is None else rollup_df
