"""Nightly load entry point and its three default control tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from millbook.functions.aggregates import total
from millbook.functions.dates import days_ending
from millbook.functions.numbers import or_zero
from millbook.operators.reshape import union_sections
from millbook.plans import DEFAULT_RUN_DATE, Report, Run
from millbook.reports.common import read_postings
from millbook.reports.inventory.balances import INBOUND_OUTBOUND
from millbook.reports.logistics.freight import DELIVERY_COST, TRUCK_LOAD
from millbook.rules import Rules
from millbook.sources import PartitionedTable, Sources
from millbook.sources.storage import new_scratch_path


def _build_debt(run: Run) -> DataFrame:
    entries = run.sources.ledger().filter(
        col("party_id").isNotNull() & run.day_slice("posted_on")
    )
    return entries.groupBy("division", "party_id", "cost_center").agg(
        total("amount").alias("amount")
    )


def _build_quality(run: Run) -> DataFrame:
    entries = read_postings(run, run.rules.quality_accounts).filter(
        run.day_slice("posted_on")
    )
    return entries.select("entry_id", "posted_on", or_zero("amount").alias("amount"))


def _build_freight(run: Run) -> DataFrame:
    lines = run.sources.deliveries().filter(run.day_slice("delivered_on"))
    return lines.groupBy("delivered_on", "carrier_id").agg(
        total("allocated_cost").alias("amount")
    )


CONTROL_REPORTS = (
    Report("debt", _build_debt, key=("division", "party_id", "cost_center")),
    Report("quality", _build_quality, key=("entry_id",)),
    Report("freight", _build_freight, key=("delivered_on", "carrier_id")),
)


def run_nightly_load(
    spark: SparkSession,
    source: str | Sources,
    target_dir: str,
    run_date: dt.date,
    reports: Sequence[Report] = CONTROL_REPORTS,
    *,
    rules: Rules = Rules(),
    full_refresh: bool = False,
    concurrency: int = 4,
) -> dict[str, PartitionedTable]:
    """Load ``reports`` for one run date. Each load is initial or incremental, depending on its target table.

    Reports are independent, so up to ``concurrency`` run in parallel, and a failure is raised only after the others
    have finished. Progress is not checkpointed: every load is idempotent, so an interrupted run can simply be
    restarted.
    """
    run = Run.of(spark, source, run_date, rules)
    load_report = inheritable_thread_target(spark)(
        lambda report: report.load(run, target_dir, full_refresh)
    )
    with ThreadPoolExecutor(concurrency) as pool:
        futures = {
            report.name: pool.submit(load_report, report)
            for report in dict.fromkeys(reports)
        }
    return {name: future.result() for name, future in futures.items()}


def nightly_run(
    spark: SparkSession,
    source: str | Sources,
    *,
    run_date: dt.date = DEFAULT_RUN_DATE,
    target_dir: str | None = None,
    rules: Rules = Rules(),
) -> DataFrame:
    """Replay the last three nightly control loads and return the stored row count and total per table and day.

    Each run reads the sources as of its own date. To exercise failure recovery, the second run stops after its first
    table and is restarted. The results must match those of uninterrupted runs.
    """
    sources = Sources.of(spark, source)
    target_dir = target_dir or new_scratch_path(spark, "nightly")
    first, middle, last = days_ending(run_date, 3)
    all_reports = CONTROL_REPORTS
    partial_reports = CONTROL_REPORTS[:1]
    schedule = [
        (first, all_reports),
        (middle, partial_reports),
        (middle, all_reports),
        (last, all_reports),
    ]
    tables = {}
    for day, reports in schedule:
        tables |= run_nightly_load(
            spark, sources.as_loaded_by(day), target_dir, day, reports, rules=rules
        )
    return (
        union_sections(
            {
                name: table.read().select("data_date", "amount")
                for name, table in tables.items()
            },
            "report",
        )
        .groupBy("data_date", "report")
        .agg(count("*").alias("row_count"), total("amount").alias("total"))
    )


def second_day_loads(
    spark: SparkSession,
    source: str | Sources,
    *,
    run_date: dt.date = DEFAULT_RUN_DATE,
    target_dir: str | None = None,
    rules: Rules = Rules(),
) -> DataFrame:
    """Load the freight, truck and stock-flow tables for the prior day, then twice for the run date, and union them.

    Each run reads the ledger and deliveries as of its own date, and master data in full. The incremental run outputs
    only its own day or month, although its totals cover the full history. Rerunning it is idempotent.
    """
    sources = Sources.of(spark, source)
    target_dir = target_dir or new_scratch_path(spark, "nightly")
    for day in (*days_ending(run_date, 2), run_date):
        facts = {
            name: sources.as_loaded_by(day).read(name)
            for name in ("delivery_lines", "ledger_entries")
        }
        reports = (DELIVERY_COST, TRUCK_LOAD, INBOUND_OUTBOUND)
        tables = run_nightly_load(
            spark, sources.rebound(**facts), target_dir, day, reports, rules=rules
        )
    combined_df = union_sections(
        {name: table.read() for name, table in tables.items()}, "report"
    )
    values_df = combined_df.drop(
        "report", "data_date", "loaded_at", *TRUCK_LOAD.stored_only
    )
    return combined_df.select("report", "data_date", *values_df.columns)
