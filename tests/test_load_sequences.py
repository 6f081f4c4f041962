import datetime as dt
from dataclasses import replace

import pytest

from millbook import Report, Run
from millbook.loads import feeds
from millbook.loads.nightly import CONTROL_REPORTS, run_nightly_load
from millbook.plans.report import add_audit_columns
from millbook.reports.finance.ledger_checks import source_checks
from millbook.reports.inventory.aging import stock_aging
from millbook.reports.quality.inspections import TEST_REQUESTS
from millbook.reports.sales.stores import store_coverage
from tests.support import assert_same_table, collect_rows, run_sql


def june_date(day):
    return dt.date(2025, 6, day)


def make_posting(day, amount):
    return {
        "division": 101,
        "party_id": 1,
        "posted_on": june_date(day),
        "amount": amount,
    }


@pytest.fixture
def load(spark, tmp_path):
    """Provide a function that loads a report for a day in June 2025 and returns the full table."""

    def load_report(report, source_dir, day, **options):
        return report.shown(
            report.load(
                Run.of(spark, source_dir, june_date(day)), str(tmp_path), **options
            )
        )

    return load_report


def test_rerunning_initial_load_preserves_balances(load, extracts):
    source_dir = extracts(ledger_entries=[make_posting(1, 100), make_posting(16, 5)])
    load(feeds.DEBT_MOVEMENTS, source_dir, 16)
    assert collect_rows(load(feeds.DEBT_MOVEMENTS, source_dir, 16), "debt") == [(105,)]


def test_partial_initial_load_does_not_set_high_water_mark(
    spark, load, extracts, tmp_path
):
    items = [
        {"item_code": "A", "modified_at": "2025-01-01"},
        {"item_code": "B", "modified_at": "2025-02-01"},
    ]
    source_dir = extracts(item_master=items)
    partial_df = add_audit_columns(
        feeds.ITEM_CHANGES.build(Run.of(spark, source_dir)), june_date(16)
    ).filter("item_code = 'B'")
    feeds.ITEM_CHANGES.table(spark, str(tmp_path)).rebuild(partial_df)
    assert collect_rows(load(feeds.ITEM_CHANGES, source_dir, 16), "item_code") == [
        ("A",),
        ("B",),
    ]


def test_partial_initial_load_is_retried_on_later_run_date(
    spark, load, extracts, tmp_path
):
    source_dir = extracts(
        ledger_entries=[
            make_posting(1, 100),
            {**make_posting(1, 30), "party_id": 2},
            make_posting(17, 5),
        ]
    )
    partial_df = add_audit_columns(
        feeds.DEBT_MOVEMENTS.build(Run.of(spark, source_dir)), june_date(16)
    ).filter("party_id = 1")
    feeds.DEBT_MOVEMENTS.table(spark, str(tmp_path)).rebuild(partial_df)
    result_df = load(feeds.DEBT_MOVEMENTS, source_dir, 17)
    assert collect_rows(result_df, "data_date", "party_id", "debt") == [
        ("2025-06-17", 1, 105),
        ("2025-06-17", 2, 30),
    ]


def test_multiple_partitions_without_initial_load_marker_require_full_refresh(
    load, extracts, tmp_path
):
    source_dir = extracts(ledger_entries=[make_posting(16, 100), make_posting(17, 5)])
    for day in (16, 17):
        load(feeds.DEBT_MOVEMENTS, source_dir, day)
    (tmp_path / "debt_movements" / "_first_load_2025-06-16").unlink()
    with pytest.raises(ValueError, match="full refresh"):
        load(feeds.DEBT_MOVEMENTS, source_dir, 18)
    assert collect_rows(
        load(feeds.DEBT_MOVEMENTS, source_dir, 18, full_refresh=True), "debt"
    ) == [(105,)]


def test_backfill_before_initial_load_date_stays_incremental_on_rerun(load, extracts):
    source_dir = extracts(
        ledger_entries=[make_posting(1, 100), make_posting(10, 20), make_posting(16, 5)]
    )
    for day in (16, 10, 10, 16):
        result_df = load(feeds.DEBT_MOVEMENTS, source_dir, day)
    assert collect_rows(result_df, "data_date", "debt") == [
        ("2025-06-10", 20),
        ("2025-06-16", 125),
    ]


def test_full_refresh_rebuilds_table(load, extracts):
    source_dir = extracts(ledger_entries=[make_posting(16, 5), make_posting(17, 7)])
    load(feeds.DEBT_MOVEMENTS, source_dir, 16)
    load(feeds.DEBT_MOVEMENTS, source_dir, 17, full_refresh=True)
    assert collect_rows(
        load(feeds.DEBT_MOVEMENTS, source_dir, 17), "data_date", "debt"
    ) == [("2025-06-17", 12)]


def test_empty_initial_load_creates_table(load, extracts):
    assert load(feeds.DEBT_MOVEMENTS, extracts(), 16).count() == 0
    result_df = load(
        feeds.DEBT_MOVEMENTS,
        extracts(ledger_entries=[make_posting(1, 100), make_posting(17, 7)]),
        17,
    )
    assert collect_rows(result_df, "debt") == [(7,)]


def test_loads_all_rows_without_high_water_mark(load, extracts):
    load(feeds.ITEM_CHANGES, extracts(item_master=[{"item_code": "A"}]), 16)
    next_source_dir = extracts(
        item_master=[
            {"item_code": "A"},
            {"item_code": "B", "modified_at": "2020-01-01"},
        ]
    )
    assert collect_rows(load(feeds.ITEM_CHANGES, next_source_dir, 17), "item_code") == [
        ("A",),
        ("A",),
        ("B",),
    ]


def test_same_day_rerun_keeps_request_lines_below_new_high_water_mark(load, extracts):
    def make_line(line_id, request_id, modified_at):
        defaults = {"kind": "TEST", "is_active": True, "user_name": "u"}
        return {
            **defaults,
            "line_id": line_id,
            "request_id": request_id,
            "modified_at": modified_at,
        }

    users = [{"kind": "USER", "code": "u"}]
    load(
        TEST_REQUESTS,
        extracts(master_codes=users, request_lines=[make_line(1, 1, "2025-06-16")]),
        16,
    )
    next_source_dir = extracts(
        master_codes=users,
        request_lines=[
            make_line(2, 2, "2025-06-17 08:00"),
            make_line(3, 2, "2025-06-17 09:00"),
        ],
    )
    load(TEST_REQUESTS, next_source_dir, 17)
    assert collect_rows(load(TEST_REQUESTS, next_source_dir, 17), "line_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_leap_day_compares_to_february_28_of_prior_year(spark, extracts):
    units_by_day = {"2023-02-28": 1, "2023-03-01": 2, "2024-02-28": 4, "2024-02-29": 8}
    lines = [
        {"kind": "CENTRE", "item_code": "A", "created_at": day, "quantity": units}
        for day, units in units_by_day.items()
    ]
    run = replace(
        Run.of(spark, extracts(request_lines=lines), dt.date(2024, 2, 29)),
        incremental=True,
    )
    assert collect_rows(feeds.CENTRE_INTAKE.build(run)) == [("A", 1, 8)]


def test_rebuild_drops_previous_snapshot_partition(spark, extracts, tmp_path):
    for day in (17, 18):
        source_dir = extracts(
            stock_ages=[
                {
                    "item_code": "A",
                    "snapshot_on": june_date(day),
                    "loaded_at": june_date(day + 1),
                    "quantity": 1,
                }
            ],
            item_master=[{"item_code": "A", "item_group": 100}],
            master_codes=[
                {"kind": "INDUSTRY", "code": "IND1", "group_min": 100, "group_max": 100}
            ],
        )
        stock_aging(spark, source_dir, target_dir=str(tmp_path))
    assert [path.name for path in (tmp_path / "stock_aging").glob("data_date=*")] == [
        "data_date=2025-06-18"
    ]


def test_stored_rows_include_load_timestamp_and_filter_columns(spark, sample, tmp_path):
    started_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    report_df = store_coverage(spark, sample, target_dir=str(tmp_path))
    stored_df = spark.read.parquet(f"{tmp_path}/store_coverage")
    assert set(stored_df.columns) - set(report_df.columns) == {
        "loaded_at",
        "industry",
        "class1",
    }
    [(loaded_at,)] = stored_df.select("loaded_at").distinct().collect()
    assert started_at <= loaded_at < started_at + dt.timedelta(hours=1)


def test_nightly_load_isolates_failed_report_and_is_restartable(
    spark, sample, tmp_path
):
    def fail(run):
        raise ConnectionError

    debt, quality, freight = CONTROL_REPORTS
    with pytest.raises(ConnectionError):
        run_nightly_load(
            spark,
            sample,
            f"{tmp_path}/stopped",
            june_date(16),
            [debt, Report(quality.name, fail), freight],
        )
    assert {path.name for path in (tmp_path / "stopped").iterdir()} == {
        "debt",
        "freight",
    }

    restarted = run_nightly_load(spark, sample, f"{tmp_path}/stopped", june_date(16))
    baseline = run_nightly_load(spark, sample, f"{tmp_path}/undisturbed", june_date(16))
    for report in CONTROL_REPORTS:
        assert_same_table(
            *(
                report.shown(tables[report.name]).toArrow()
                for tables in (restarted, baseline)
            )
        )


def test_clean_and_quarantine_partitions_contain_each_ledger_row_exactly_once(
    spark, messy, tmp_path
):
    source_checks(spark, messy, target_dir=str(tmp_path))
    clean_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/screened_ledger/verdict={v}")
        for v in ("clean", "quarantine")
    )
    stored_df = clean_df.union(quarantine_df).drop("broken_rules")
    assert_same_table(stored_df.toArrow(), run_sql("FROM ledger_entries", messy))
    assert clean_df.count() == clean_df.select("entry_id").distinct().count() > 0
    assert clean_df.filter(
        "posted_on IS NULL OR item_code = 'GONE' OR account LIKE ' %'"
    ).isEmpty()
    assert quarantine_df.filter("size(broken_rules) = 0").isEmpty()
