"""Report definition: how a report is built and loaded into its target table."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from millbook.plans.run import DEFAULT_RUN_DATE, Run
from millbook.rules import Rules
from millbook.sources import PartitionedTable, Sources
from millbook.sources.layout import Layout
from millbook.sources.storage import materialize, new_scratch_path

_log = logging.getLogger(__name__)

# Table metadata key for the partition date of the initial load.
_FIRST_LOAD = "first_load"
# Stored alongside the report tables and shared by all of them.
_BALANCES_FOLDER = "_opening_balances"


def add_audit_columns(df: DataFrame, data_date: dt.date) -> DataFrame:
    """Prepend the business date and load timestamp (UTC). An existing ``data_date`` column is preserved."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    with_date = (
        df if "data_date" in df.columns else df.withColumn("data_date", lit(data_date))
    )
    loaded_at = lit(now.isoformat()).cast("timestamp_ntz").alias("loaded_at")
    return with_date.select(
        "data_date", loaded_at, *(name for name in df.columns if name != "data_date")
    )


def needs_initial_load(table: PartitionedTable) -> bool:
    """Return True if no initial load has completed. An interrupted one may have left data for any date."""
    return table.note(_FIRST_LOAD) is None


@dataclass(frozen=True)
class Report:
    """A report table stored at ``<target_dir>/<name>`` and partitioned by ``data_date``.

    A run upserts (delete+insert) its batch into the run date's partition by ``key``, or overwrites that partition if
    there is no key. Other partitions are untouched, so the table keeps one version of a row per date it was loaded for.
    """

    name: str
    build: Callable[[Run], DataFrame]
    #: Upsert key columns. Values need not be unique and may be null.
    key: tuple[str, ...] = ()
    #: Columns stored for downstream filtering or as a high-water mark, but not returned by ``publish``.
    stored_only: tuple[str, ...] = ()
    #: Whether every run is a full refresh.
    always_rebuilt: bool = False
    #: Columns whose high-water mark is recorded on each write, for ``Run.high_water_slice``.
    marks: tuple[str, ...] = ()
    #: Sort order within each file. Defaults to ``key``.
    order: tuple[str, ...] = ()

    def table(self, spark: SparkSession, target_dir: str) -> PartitionedTable:
        layout = Layout(self.order or self.key)
        return PartitionedTable(
            spark, f"{target_dir}/{self.name}", layout=layout, marks=self.marks
        )

    def load(
        self, run: Run, target_dir: str, full_refresh: bool = False
    ) -> PartitionedTable:
        """Build and load the batch for ``run``. Safe to rerun, including after a failure at any point.

        The initial load reads all history and later loads are incremental. Rerunning the initial load's date repeats
        that load unless ``run`` is explicitly incremental, because a single day's slice would overwrite its balances.
        An interrupted initial load is redone by the next run, under that run's date.
        """
        table = self.table(run.sources.spark, target_dir)
        table.recover()
        if full_refresh or self.always_rebuilt:
            self._rebuild(table, run)
        elif needs_initial_load(table):
            # An interrupted initial load leaves at most one partition. More means history that a rebuild would lose.
            if len(table.partitions()) > 1:
                raise ValueError(
                    f"{table.location.path} has no finished first load; it needs a full refresh"
                )
            self._rebuild(table, run)
        else:
            self._update(
                table, replace(run, balances_dir=f"{target_dir}/{_BALANCES_FOLDER}")
            )
        _log.info("%s: loaded into %s", self.name, table.location.path)
        return table

    def _rebuild(self, table: PartitionedTable, run: Run) -> None:
        _log.info("%s: loading all history for %s", self.name, run.date)
        batch = add_audit_columns(
            self.build(replace(run, incremental=False, target=None)), run.date
        )
        # Materialize the replacement before overwriting an existing table.
        table.rebuild(materialize(batch) if table.exists() else batch)
        if not table.exists():
            table.replace_partition(batch.limit(0), run.date)
        table.add_note(_FIRST_LOAD, run.date)

    def _update(self, table: PartitionedTable, run: Run) -> None:
        is_initial_load_date = str(run.date) == table.note(_FIRST_LOAD)
        run = replace(
            run, incremental=run.incremental or not is_initial_load_date, target=table
        )
        _log.info(
            "%s: %s for %s",
            self.name,
            "incremental load" if run.incremental else "first load again",
            run.date,
        )
        batch = add_audit_columns(self.build(run), run.date)
        if self.key:
            table.delete_insert(batch, self.key, [run.date])
        else:
            table.replace_partition(batch, run.date)

    def shown(self, table: PartitionedTable) -> DataFrame:
        """Read the table without its internal columns."""
        df = table.read().drop("loaded_at", *self.stored_only)
        return df.select(
            "data_date", *(name for name in df.columns if name != "data_date")
        )

    def publish(
        self,
        spark: SparkSession,
        source: str | Sources,
        *,
        run_date: dt.date = DEFAULT_RUN_DATE,
        target_dir: str | None = None,
        rules: Rules = Rules(),
        full_refresh: bool = False,
    ) -> DataFrame:
        """Load the report for ``run_date`` and return the loaded partition, read back from the table.

        If ``target_dir`` is omitted, the table is written to a new directory in the shared scratch space.
        """
        target_dir = target_dir or new_scratch_path(spark, "reports")
        df = self.shown(
            self.load(Run.of(spark, source, run_date, rules), target_dir, full_refresh)
        )
        return df if self.always_rebuilt else df.filter(col("data_date") == run_date)
