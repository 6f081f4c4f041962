"""Change feeds: narrow tables that downstream users consume daily, one per incremental load strategy.

Each load function backfills its feed up to the run date, including the feed's typical reruns, and returns the full
table. Each backfilled day reads the sources as of that day, so the result matches what daily runs would have produced.
To load a single day, use the feed's ``Report`` like any other.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, struct, trim

from millbook.functions.aggregates import last_by, total
from millbook.functions.dates import ONE_DAY, days_ending, in_years, month_start
from millbook.plans import Report, Run
from millbook.reports.projects.development import (
    CHANGE_TIMESTAMP_COLUMNS,
    read_development_lines,
)
from millbook.reports.sales.prices import read_effective_prices
from millbook.reports.workflow import is_decided
from millbook.sources import Sources
from millbook.sources.storage import new_scratch_path

_BACKFILL_DAYS = 3


def daily_runs(last_run: Run, days: int, as_they_stood: bool = True) -> list[Run]:
    """Return one run per day through ``last_run``. With ``as_they_stood``, each excludes rows loaded after its date."""
    return [
        replace(
            last_run,
            date=day,
            sources=(
                last_run.sources.as_loaded_by(day)
                if as_they_stood
                else last_run.sources
            ),
        )
        for day in days_ending(last_run.date, days)
    ]


def backfill(report: Report, runs: Iterable[Run], target_dir: str) -> DataFrame:
    """Load ``report`` for each run in order and return the full table."""
    tables = [report.load(run, target_dir) for run in runs]
    return report.shown(tables[-1])


def _build_debt_movements(run: Run) -> DataFrame:
    return (
        run.sources.ledger()
        .filter(
            col("budget_version").isNull()
            & col("party_id").isNotNull()
            & run.day_slice("posted_on")
        )
        .groupBy("division", "party_id", "cost_center")
        .agg(total("amount").alias("debt"), count("*").alias("entries"))
    )


DEBT_MOVEMENTS = Report(
    "debt_movements", _build_debt_movements, key=("division", "party_id", "cost_center")
)


def debt_daily_load(
    spark: SparkSession,
    source: str | Sources,
    *,
    target_dir: str | None = None,
    days: int = _BACKFILL_DAYS,
    **options,
) -> DataFrame:
    """Backfill daily debt movements, then rerun the previous day to pick up late-arriving postings."""
    last_run = Run.of(spark, source, **options)
    runs = [
        *daily_runs(last_run, days),
        replace(last_run, date=last_run.date - ONE_DAY),
    ]
    return backfill(
        DEBT_MOVEMENTS, runs, target_dir or new_scratch_path(spark, "feeds")
    )


def _build_item_targets(run: Run, run_no: int) -> DataFrame:
    return (
        run.sources.figures("ITEM_TARGET")
        .filter((col("quantity") > 0) & run.month_slice("month_date"))
        .select(
            lit(run_no).alias("run_no"),
            "figure_id",
            month_start("month_date"),
            "cost_center",
            "party_id",
            trim("user_name").alias("user_name"),
            "item_code",
            "quantity",
        )
    )


def item_targets(run_no: int = 1) -> Report:
    """Return the item targets feed. ``run_no`` is stored on each row to identify which run of the day wrote it."""
    key = ("month_start", "cost_center", "party_id", "user_name")
    return Report("item_targets", partial(_build_item_targets, run_no=run_no), key)


def targets_monthly_load(
    spark: SparkSession,
    source: str | Sources,
    *,
    target_dir: str | None = None,
    refreshes: int = 2,
    **options,
) -> DataFrame:
    """Load all item targets as of midnight, then refresh the current month ``refreshes`` times.

    The key is non-unique and nullable, but a refresh still keeps each row exactly as many times as the source has it.
    """
    run = Run.of(spark, source, **options)
    target_dir = target_dir or new_scratch_path(spark, "feeds")
    table = item_targets().load(
        replace(run, sources=run.sources.as_loaded_by(run.date - ONE_DAY)), target_dir
    )
    for run_no in range(2, refreshes + 2):
        table = item_targets(run_no).load(replace(run, incremental=True), target_dir)
    return item_targets().shown(table)


def _build_item_changes(run: Run) -> DataFrame:
    changed_items = run.sources.items().filter(run.high_water_slice("modified_at"))
    return changed_items.select("item_code", "item_name", "modified_at")


ITEM_CHANGES = Report(
    "item_changes", _build_item_changes, key=("item_code",), marks=("modified_at",)
)


def item_high_water_load(
    spark: SparkSession,
    source: str | Sources,
    *,
    target_dir: str | None = None,
    days: int = _BACKFILL_DAYS,
    **options,
) -> DataFrame:
    """Backfill changed items using the target table's high-water mark, then rerun the last day for late-arriving rows.

    Items exactly at the mark are reloaded each day. An item arriving with an older timestamp is missed until a refresh.
    """
    runs = daily_runs(Run.of(spark, source, **options), days)
    return backfill(
        ITEM_CHANGES, [*runs, runs[-1]], target_dir or new_scratch_path(spark, "feeds")
    )


def _build_request_changes(run: Run) -> DataFrame:
    changed = read_development_lines(run).filter(
        run.high_water_slice(*CHANGE_TIMESTAMP_COLUMNS, of="request_lines")
    )
    return changed.select("line_id", "request_id", *CHANGE_TIMESTAMP_COLUMNS)


REQUEST_CHANGES = Report(
    "request_changes",
    _build_request_changes,
    key=("line_id",),
    marks=CHANGE_TIMESTAMP_COLUMNS,
)


def request_change_load(
    spark: SparkSession,
    source: str | Sources,
    *,
    target_dir: str | None = None,
    days: int = _BACKFILL_DAYS,
    **options,
) -> DataFrame:
    """Backfill development request lines, reloading a line whenever the line or its header changes."""
    runs = daily_runs(Run.of(spark, source, **options), days)
    return backfill(
        REQUEST_CHANGES, runs, target_dir or new_scratch_path(spark, "feeds")
    )


def _build_new_lots(run: Run) -> DataFrame:
    lots = run.sources.requests("INSPECTION").select("line_id", "item_code", "outcome")
    return run.new_keys(lots, "line_id", of="request_lines")


NEW_LOTS = Report("new_lots", _build_new_lots, key=("line_id",))


def new_lots_load(
    spark: SparkSession,
    source: str | Sources,
    *,
    target_dir: str | None = None,
    days: int = _BACKFILL_DAYS,
    **options,
) -> DataFrame:
    """Backfill inspection lots, inserting each once on its first-seen date. Rerun the previous day to finalize it."""
    *prior_runs, last_run = daily_runs(Run.of(spark, source, **options), days)
    return backfill(
        NEW_LOTS,
        [*prior_runs, *prior_runs[-1:], last_run],
        target_dir or new_scratch_path(spark, "feeds"),
    )


def _build_price_snapshot(run: Run, active_only: bool = False) -> DataFrame:
    prices = (
        read_effective_prices(run).filter("is_active")
        if active_only
        else read_effective_prices(run)
    )
    return prices.select("term_id", "price_list", "item_code", "price")


PRICE_SNAPSHOTS = Report(
    "price_snapshots", _build_price_snapshot, order=("item_code", "price_list")
)


def price_snapshot_backfill(
    spark: SparkSession,
    source: str | Sources,
    *,
    target_dir: str | None = None,
    days: int = _BACKFILL_DAYS,
    **options,
) -> DataFrame:
    """Backfill daily price snapshots, then overwrite the previous day's snapshot with active terms only."""
    last_run = Run.of(spark, source, **options)
    target_dir = target_dir or new_scratch_path(spark, "feeds")
    backfill(
        PRICE_SNAPSHOTS, daily_runs(last_run, days, as_they_stood=False), target_dir
    )
    active_only_report = replace(
        PRICE_SNAPSHOTS, build=partial(_build_price_snapshot, active_only=True)
    )
    return backfill(
        active_only_report,
        [replace(last_run, date=last_run.date - ONE_DAY)],
        target_dir,
    )


def _build_centre_intake(run: Run) -> DataFrame:
    is_this_year = in_years("created_at", run.date)
    return (
        run.sources.requests("CENTRE")
        .filter(
            col("item_code").isNotNull()
            & run.year_ago_slice("created_at", of="request_lines")
        )
        .groupBy("item_code")
        .agg(
            total("quantity", ~is_this_year).alias("intake_last"),
            total("quantity", is_this_year).alias("intake_now"),
        )
    )


CENTRE_INTAKE = Report("centre_intake", _build_centre_intake, key=("item_code",))


def warranty_year_ago_load(
    spark: SparkSession,
    source: str | Sources,
    *,
    target_dir: str | None = None,
    days: int = _BACKFILL_DAYS,
    **options,
) -> DataFrame:
    """Backfill service-centre intake: a full load of both years, then each day with the same date of the prior year."""
    runs = daily_runs(Run.of(spark, source, **options), days, as_they_stood=False)
    return backfill(CENTRE_INTAKE, runs, target_dir or new_scratch_path(spark, "feeds"))


def _build_request_versions(run: Run) -> DataFrame:
    steps = run.sources.steps("WORKFLOW").filter(col("request_id").isNotNull())
    return (
        run.history_of(
            steps.filter(run.day_slice("loaded_at", of="process_steps")),
            steps,
            "request_id",
        )
        .groupBy("request_id")
        .agg(count("*").alias("step_count"), count_if(is_decided()).alias("decided"))
    )


REQUEST_VERSIONS = Report(
    "request_versions", _build_request_versions, key=("request_id",)
)


def get_latest_versions(history: DataFrame, *key_cols: str) -> DataFrame:
    """Return the latest row per key and its ``versions`` count, from a table with one row per key and load date."""
    value_cols = [name for name in history.columns if name not in key_cols]
    latest = history.groupBy(*key_cols).agg(
        last_by(struct(*value_cols), "data_date").alias("newest"),
        count("*").alias("versions"),
    )
    return latest.select(
        *(name if name in key_cols else f"newest.{name}" for name in history.columns),
        "versions",
    )


def current_request_state(
    spark: SparkSession,
    source: str | Sources,
    *,
    target_dir: str | None = None,
    days: int = _BACKFILL_DAYS,
    **options,
) -> DataFrame:
    """Backfill a version of each request for every day it received a step, and return each request's latest version."""
    runs = daily_runs(Run.of(spark, source, **options), days)
    return get_latest_versions(
        backfill(
            REQUEST_VERSIONS, runs, target_dir or new_scratch_path(spark, "feeds")
        ),
        "request_id",
    )
