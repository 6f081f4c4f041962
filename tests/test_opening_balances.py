"""Incremental opening balances must match a full ledger recompute, regardless of how the ledger files change."""

import datetime as dt
import os
from dataclasses import replace
from itertools import count

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from millbook import Files, Run, Sources, catalog
from millbook.reports.inventory.roll_forward import stock_roll_forward
from millbook.sources.opening_balances import OpeningBalances
from millbook.sources.storage import Location
from tests.support import (
    to_arrow_table,
    assert_same_table,
    collect_rows,
    started_together,
    work_done,
)

_mtime_counter = count(1_750_000_000)


def june_date(day):
    return dt.date(2025, 6, day)


def entry(day, quantity, **overrides):
    defaults = {
        "trans_type": "N",
        "account": "156100",
        "item_code": "A",
        "warehouse": "W",
    }
    return {
        **defaults,
        "posted_on": june_date(day) if isinstance(day, int) else day,
        "quantity": quantity,
        **overrides,
    }


def write_ledger_file(path, rows, modified=None):
    """Write a ledger file with a later mtime than all previous files, unless `modified` is given."""
    path.parent.mkdir(exist_ok=True)
    pq.write_table(
        to_arrow_table("ledger_entries", rows) if isinstance(rows, list) else rows, path
    )
    os.utime(path, (modified or next(_mtime_counter),) * 2)


@pytest.fixture
def ledger(tmp_path):
    return tmp_path / "the ledger"


@pytest.fixture
def sources(spark, ledger):
    return lambda: Sources(spark).rebound(ledger_entries=Files(str(ledger)))


@pytest.fixture
def brought_to(sources, tmp_path):
    def collect_ledger_from(day, *columns, run_sources=None):
        entries_df = OpeningBalances(
            run_sources or sources(), f"{tmp_path}/_balances"
        ).ledger_from(june_date(day))
        return collect_rows(
            entries_df,
            *(columns or (F.day("first_posted_on"), F.day("posted_on"), "quantity")),
        )

    return collect_ledger_from


def test_handles_late_arriving_undated_and_future_entries(ledger, brought_to):
    write_ledger_file(
        ledger / "1.parquet",
        [entry(3, 10), entry(9, -4), entry(10, 1), entry(12, 7), entry(None, 50)],
    )
    assert brought_to(10) == [(None, None, 50), (3, 9, 6), (10, 10, 1), (12, 12, 7)]
    write_ledger_file(
        ledger / "2.parquet",
        [entry(1, 100), entry(5, None), entry(11, 2), entry(11, 2), entry(None, 5)],
    )
    assert brought_to(11) == [
        (None, None, 55),
        (1, 10, 107),
        (11, 11, 2),
        (11, 11, 2),
        (12, 12, 7),
    ]
    # Rerun for an earlier date.
    assert brought_to(10)[:3] == [(None, None, 55), (1, 9, 106), (10, 10, 1)]
    assert brought_to(4)[1:4] == [(1, 3, 110), (5, 5, None), (9, 9, -4)]


def test_detects_overwritten_files_and_new_files_with_old_mtime(ledger, brought_to):
    write_ledger_file(ledger / "1.parquet", [entry(1, 1)])
    assert brought_to(10, "quantity") == [(1,)]
    write_ledger_file(ledger / "1.parquet", [entry(1, 2)])
    assert brought_to(10, "quantity") == [(2,)]
    write_ledger_file(ledger / "2.parquet", [entry(1, 40)], modified=1000)
    assert brought_to(11, "quantity") == [(42,)]


def test_file_arriving_mid_run_is_deferred_to_next_run(ledger, sources, brought_to):
    write_ledger_file(ledger / "1.parquet", [entry(1, 1)])
    active_sources = sources()
    active_sources.ledger()
    write_ledger_file(ledger / "2.parquet", [entry(1, 10)])
    assert [
        brought_to(10, "quantity", run_sources=active_sources),
        brought_to(10, "quantity"),
    ] == [[(1,)], [(11,)]]


def test_point_in_time_backfill_does_not_read_or_write_stored_balances(
    ledger, sources, brought_to
):
    write_ledger_file(
        ledger / "1.parquet", [entry(1, 1), entry(1, 10, loaded_at="2025-06-12")]
    )
    source_views = (
        sources().as_loaded_by(june_date(10)),
        sources(),
        sources().as_loaded_by(june_date(10)),
    )
    assert [brought_to(10, "quantity", run_sources=view) for view in source_views] == [
        [(1,)],
        [(11,)],
        [(1,)],
    ]


def test_run_interrupted_before_commit_marker_does_not_double_count(
    ledger, brought_to, monkeypatch
):
    def interrupt(location):
        raise InterruptedError

    write_ledger_file(ledger / "1.parquet", [entry(1, 1)])
    brought_to(10)
    write_ledger_file(ledger / "2.parquet", [entry(2, 10)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "touch", interrupt)
        brought_to(11)
    assert brought_to(11) == brought_to(11) == [(1, 2, 11)]


def test_handles_initially_empty_ledger_directory(ledger, brought_to):
    ledger.mkdir()
    assert brought_to(10) == []
    write_ledger_file(ledger / "1.parquet", [entry(1, 1)])
    assert brought_to(10) == [(1, 1, 1)]


def test_rows_read_by_nightly_load_do_not_grow_with_history(spark, tmp_path):
    report = catalog.reports()["stock_roll_forward"]
    rows_read = []
    for history_size in (500, 5000):
        ledger = tmp_path / f"ledger{history_size}"
        target_dir = f"{tmp_path}/reports{history_size}"
        write_ledger_file(
            ledger / "old.parquet", [entry("2025-01-01", 1)] * history_size
        )
        for day in (16, 17, 18):
            write_ledger_file(
                ledger / f"{day}.parquet", [entry(day, 2), entry("2025-05-31", 1)]
            )
            with work_done(spark) as metrics:
                table = report.load(
                    Run(
                        Sources(spark).rebound(ledger_entries=Files(str(ledger))),
                        june_date(day),
                    ),
                    target_dir,
                )
        rows_read.append(metrics.rows_read)
        assert collect_rows(table.read(), "opening_units", "closing_units")[-1] == (
            history_size + 3,
            history_size + 9,
        )
    assert rows_read[0] == rows_read[1] < 50


class TestReports:
    @pytest.fixture(scope="class")
    @staticmethod
    def built(request, spark, messy, tmp_path_factory):
        base_dir = tmp_path_factory.mktemp("nights")
        entries = pq.read_table(f"{messy}/ledger_entries.parquet")
        batch_ids = np.random.default_rng(4).integers(0, 3, len(entries))
        for batch_id, day in enumerate(
            (dt.date(2025, 5, 31), june_date(17), june_date(18))
        ):
            write_ledger_file(
                base_dir / "ledger" / f"{batch_id}.parquet",
                entries.filter(batch_ids == batch_id),
            )
            sources = Sources(spark, messy).rebound(
                ledger_entries=Files(f"{base_dir}/ledger")
            )
            run = Run(
                sources, day, incremental=True, balances_dir=f"{base_dir}/balances"
            )
            assert run.ledger_from(day).count() < sources.ledger().count()

        def build_report_variants(name):
            return [
                catalog.reports()[name].build(variant).toArrow()
                for variant in (run, replace(run, balances_dir=None))
            ]

        with started_together(request, build_report_variants) as futures:
            yield futures

    @pytest.mark.parametrize(
        "name",
        [
            *("item_position", "stock_by_day", "warehouse_usage"),
            *("inbound_outbound", "stock_valuation", "stock_roll_forward"),
        ],
    )
    def test_matches_full_ledger_recompute(self, built, name):
        from_opening_balances, from_full_ledger = built[(name,)].result()
        assert from_full_ledger.num_rows > 0
        assert_same_table(from_opening_balances, from_full_ledger)


def test_stock_roll_forward_matches_hand_calculated_values(spark, extracts):
    entries = [
        entry("2025-05-31", 10, amount=100, sub_type="A"),
        *[entry(1, 5, amount=60, sub_type="A", account=" 156100")] * 2,
        entry(18, -7, amount=-77, sub_type="B"),
        entry(9, 1, sub_type="H"),
        entry(9, None, amount=-3),
        entry(2, 4, warehouse=None, sub_type="X"),
        # Excluded: after the run date, undated, planned only, non-stock account, and sold out before the month began.
        *(
            entry(19, 99),
            entry(None, 99),
            entry(2, 99, trans_type="B"),
            entry(2, 99, account="511"),
        ),
        *(entry("2025-04-01", quantity, item_code="B") for quantity in (3, -3)),
    ]
    assert collect_rows(
        stock_roll_forward(spark, extracts(ledger_entries=entries)).drop("data_date")
    ) == [
        ("A", None, *(0, 0, 0, 0, 4, 4), *(0, 0, 0, 0, 0, 0)),
        ("A", "W", *(10, 10, -7, 1, 0, 14), *(100, 120, -77, 0, -3, 140)),
    ]
