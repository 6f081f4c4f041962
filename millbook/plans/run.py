"""Run parameters and the input filters used by incremental loads."""

from __future__ import annotations

import datetime as dt
import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from millbook.functions import dates
from millbook.operators.skipping import KeySet, coalesce_ranges, in_ranges
from millbook.rules import Rules
from millbook.sources import PartitionedTable, Sources
from millbook.sources.key_index import KeyIndex
from millbook.sources.opening_balances import OpeningBalances, entries_as_balances
from millbook.sources.schemas import ROW_IDS
from millbook.sources.summaries import Fold, SummaryCache

# Default business date. Jobs never derive it from the system clock, so runs are reproducible.
DEFAULT_RUN_DATE = dt.date(2025, 6, 18)


@dataclass(frozen=True)
class Run:
    """The sources and parameters used to build a report.

    The ``*_slice`` methods return incremental filters. An initial load reads all history, so they keep all rows unless
    noted otherwise. A report applies a slice to the relevant inputs; its aggregates and lookups still read the full
    history of the keys in that slice.

    A timestamp slice only skips files if ``of`` names the source that the column belongs to.
    """

    sources: Sources
    date: dt.date = DEFAULT_RUN_DATE
    rules: Rules = Rules()
    #: False for an initial load or a full refresh.
    incremental: bool = False
    #: The report's target table, once its initial load has completed.
    target: PartitionedTable | None = None
    #: Directory where incremental runs persist the ledger's opening balances and other cached summaries.
    balances_dir: str | None = None

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        source: str | Sources,
        run_date: dt.date = DEFAULT_RUN_DATE,
        rules: Rules = Rules(),
    ) -> Run:
        return cls(Sources.of(spark, source), run_date, rules)

    def _slice(self, condition: Column) -> Column:
        return condition if self.incremental else lit(True)

    def _skipping(
        self,
        source: str | None,
        column: str,
        start_date: dt.date,
        end_date: dt.date = dt.date.max,
    ) -> Column:
        """Build a row id predicate for Parquet data skipping that keeps every row in the date range."""
        if source is None:
            return lit(True)
        id_ranges = self.sources.ids_of_days(source, column, start_date, end_date)
        return in_ranges(ROW_IDS[source], coalesce_ranges(id_ranges)) | isnull(
            ROW_IDS[source]
        )

    def _on_day(self, source: str | None, column: str, day: dt.date) -> Column:
        return dates.on_day(column, day) & self._skipping(source, column, day, day)

    def day_slice(self, column: str, of: str | None = None) -> Column:
        """Match rows on the run date. Late-arriving rows are missed until their date is rerun."""
        return self._on_day(of, column, self.date) if self.incremental else lit(True)

    def since_slice(self, column: str, of: str | None = None) -> Column:
        """Match rows on or after the run date."""
        if not self.incremental:
            return lit(True)
        return (col(column) >= lit(self.date)) & self._skipping(of, column, self.date)

    def skip_before(self, day: dt.date, column: str, of: str) -> Column:
        """Let an incremental run skip files whose timestamps are all before ``day``. Earlier rows may still match."""
        return self._skipping(of, column, day) if self.incremental else lit(True)

    def month_slice(self, column: str) -> Column:
        return self._slice(dates.in_months(column, self.date))

    def year_slice(self, column: str) -> Column:
        return self._slice(dates.in_years(column, self.date))

    def year_ago_slice(self, column: str, of: str | None = None) -> Column:
        """Match the run date and the same date a year earlier, or both full years on an initial load."""
        if self.incremental:
            return self._on_day(of, column, self.date) | self._on_day(
                of, column, dates.add_months(self.date, -12)
            )
        return dates.in_years(column, self.date, -1, 0)

    def high_water_slice(
        self, *columns: str, mark: str | None = None, of: str | None = None
    ) -> Column:
        """Match rows where any of ``columns`` is at or above its high-water mark in the target table.

        If ``mark`` is given, all columns are compared with that target column's high-water mark instead. If any mark is
        missing (no target, no rows or only nulls), every row is kept. Columns listed in the report's ``marks`` need no
        scan of the target.
        """
        if self.target is None:
            return lit(True)
        watermarks = (
            [self.target.highest(mark)] * len(columns)
            if mark
            else list(map(self.target.highest, columns))
        )
        if any(value is None for value in watermarks):
            return lit(True)
        return reduce(
            operator.or_,
            (
                self._from_mark(of, column, value)
                for column, value in zip(columns, watermarks)
            ),
        )

    def _from_mark(self, source: str | None, column: str, mark: Column) -> Column:
        at_or_above_mark = col(column) >= mark
        if source is None:
            return at_or_above_mark
        [mark_date] = (
            self.sources.spark.range(1, numPartitions=1)
            .select(dates.as_date(mark))
            .first()
        )
        return at_or_above_mark & self._skipping(source, column, mark_date)

    def ledger_from(self, day: dt.date) -> DataFrame:
        """Read the ledger for a report that needs individual entries from ``day`` onward and only balances before it.

        Incremental runs carry those balances forward from the previous run and read only the files added since.
        """
        if not self.incremental or self.balances_dir is None:
            return entries_as_balances(self.sources.ledger())
        return OpeningBalances(self.sources, self.balances_dir).ledger_from(day)

    def brought_forward(
        self, name: str, df: DataFrame, fold: Fold, of: str
    ) -> DataFrame:
        """Return ``df``, or on an incremental run its summary computed by ``fold``. Callers must work with either.

        The summary is cached under ``name``, so the next run for this or a later date reads only the cache and new
        files. ``df`` must apply the same filter and projection to the source ``of`` in every run.
        """
        if not self.incremental or self.balances_dir is None:
            return df
        summary = SummaryCache(
            self.sources, of, f"{self.balances_dir}/{name}"
        ).bring_forward(df, fold, str(self.date))
        return df if summary is None else summary

    def new_keys(self, df: DataFrame, key: str, of: str | None = None) -> DataFrame:
        """Return the rows whose ``key`` is null or not present in any partition of the target.

        Only the keys are checked against the target's bucketed index; full rows are then fetched for the new keys.
        If ``df`` is just a filter and projection of a source, identical in every run, pass that source as ``of``. Each
        file's keys are then checked when it arrives instead of on every nightly run.
        """
        if self.target is None:
            return df
        index = KeyIndex(self.target, key)
        missing_keys = (
            index.absent(df) if of is None else index.awaited(df, self.sources, of)
        )
        return KeySet(missing_keys).matching(df).unionByName(df.filter(isnull(key)))

    def history_of(self, batch: DataFrame, history: DataFrame, *keys: str) -> DataFrame:
        """Prune ``history``, across all dates, to the rows needed for a downstream join to ``batch`` on ``keys``.

        Incremental runs skip files outside the batch's key ranges and filter out other keys as they are read.
        """
        return self.batch_filter(batch, *keys)(history)

    def batch_filter(
        self, batch: DataFrame, *keys: str
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a reusable ``history_of`` filter, computing the batch's keys only once."""
        return (
            KeySet(batch.select(*keys).distinct()).matching
            if self.incremental
            else lambda history: history
        )
