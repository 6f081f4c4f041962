"""Incremental runs using carried-forward state must match a full recompute without scanning the full history."""

import datetime as dt
import os
import random
from dataclasses import replace
from itertools import count

import numpy as np
import pyarrow.parquet as pq
import pytest

from millbook import Files, Run, Sources, catalog
from millbook.loads.feeds import NEW_LOTS
from millbook.operators import folds
from millbook.sources import PartitionedTable
from tests.long_history import FACT_TABLES, write_long_history
from tests.support import (
    to_arrow_table,
    assert_same_table,
    collect_rows,
    settings,
    started_together,
    work_done,
)

CARRY_FORWARD_REPORTS = [
    *("stock_control_sheet", "warranty_rate_sheet", "stock_control", "store_coverage"),
    *("item_position", "stock_valuation", "machine_downtime", "machine_register"),
]
# Adaptive query execution cancels unneeded scans partway through, making the rows-read metric nondeterministic.
NO_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}

_mtime_counter = count(1_750_000_000)


def june(day):
    return dt.date(2025, 6, day)


def write_source_file(path, arrow_table):
    """Write a Parquet file with a later modification time than any previously written one."""
    path.parent.mkdir(exist_ok=True)
    pq.write_table(arrow_table, path)
    os.utime(path, (next(_mtime_counter),) * 2)


class TestFolds:
    SCHEMA = "key string, valid_from date, id long, value long"

    @pytest.mark.parametrize(
        ("fold", "expected"),
        [
            (
                folds.sum_measures("id", "value", as_type="bigint"),
                [(1, 1), (4, 8), (5, 6), (5, 16), (6, None)],
            ),
            (folds.keep_latest("key", ["valid_from", "id"]), [(4, 8), (6, None)]),
            (
                folds.keep_versions_from(june(9), "key", "id"),
                [(1, 1), (3, 4), (4, 8), (6, None)],
            ),
            (
                folds.keep_versions_from(june(10), "key", "id"),
                [(3, 4), (4, 8), (6, None)],
            ),
        ],
    )
    def test_matches_hand_computed_results(self, spark, fold, expected):
        rows = [
            ("a", june(1), 1, 1),
            ("a", june(10), 2, 2),
            ("a", june(10), 3, 4),
            ("a", june(11), 4, 8),
        ]
        rows = spark.createDataFrame(
            [*rows, ("a", None, 5, 16), (None, june(1), 6, None)], self.SCHEMA
        )
        assert fold(rows).columns == rows.columns
        assert collect_rows(fold(rows), "id", "value") == expected

    def test_partial_aggregation_preserves_result_even_with_earlier_cutoff(self, spark):
        rng = random.Random(6)
        dates = [None, *map(june, range(1, 20))]
        rows = [
            (
                rng.choice(["a", "b", None]),
                rng.choice(dates),
                i,
                rng.choice([None, 1, -1]),
            )
            for i in range(200)
        ]
        old_df, new_df = (
            spark.createDataFrame(subset, self.SCHEMA)
            for subset in (rows[:150], rows[100:])
        )
        for previous_fold, fold in [
            (folds.sum_measures("id", "value"),) * 2,
            (folds.keep_latest("key", ["valid_from", "id"]),) * 2,
            (
                folds.keep_versions_from(june(5), "key", "id"),
                folds.keep_versions_from(june(12), "key", "id"),
            ),
        ]:
            assert collect_rows(
                fold(previous_fold(old_df).union(new_df))
            ) == collect_rows(fold(old_df.union(new_df)))


class TestLateRows:
    """Simulate late-arriving data by splitting each fact table randomly across three loads, regardless of row date."""

    @pytest.fixture(scope="class")
    @staticmethod
    def built(request, spark, messy, tmp_path_factory):
        def build_incremental_and_full(name):
            report = catalog.reports()[name]
            report_dir = root_dir / name
            report_dir.mkdir()
            for batch_id, run_date in enumerate(
                (dt.date(2025, 5, 31), june(17), june(18))
            ):
                for source, arrow_table in facts.items():
                    batch_ids = np.random.default_rng(4).integers(
                        0, 3, len(arrow_table)
                    )
                    write_source_file(
                        report_dir / source / f"{batch_id}.parquet",
                        arrow_table.filter(batch_ids == batch_id),
                    )
                sources = Sources(spark, messy).rebound(
                    **{source: Files(f"{report_dir}/{source}") for source in facts}
                )
                run = Run(
                    sources,
                    run_date,
                    incremental=True,
                    balances_dir=f"{report_dir}/carried",
                )
                incremental_df = report.build(run)
            return (
                incremental_df.toArrow(),
                report.build(replace(run, balances_dir=None)).toArrow(),
            )

        root_dir = tmp_path_factory.mktemp("nights")
        facts = {
            source: pq.read_table(f"{messy}/{source}.parquet") for source in FACT_TABLES
        }
        with started_together(request, build_incremental_and_full) as futures:
            yield futures

    @pytest.mark.parametrize("name", CARRY_FORWARD_REPORTS)
    def test_incremental_result_matches_full_recompute(self, built, name):
        incremental_result, full_result = built[(name,)].result()
        assert (
            full_result.num_rows > 0
            and incremental_result.schema.types == full_result.schema.types
        )
        assert_same_table(incremental_result, full_result)


def test_incremental_stock_control_sheet_matches_initial_run(spark, messy):
    report = catalog.reports()["stock_control_sheet"]
    run = Run.of(spark, messy)
    assert_same_table(
        *(
            report.build(replace(run, incremental=incremental)).toArrow()
            for incremental in (True, False)
        )
    )


class TestLongHistory:
    @pytest.fixture(scope="class")
    @staticmethod
    def rows_read(request, spark, data_dir, tmp_path_factory):
        source_dirs = [
            write_long_history(
                data_dir / "sf0.001", tmp_path_factory.mktemp("aged"), scale
            )
            for scale in (1, 10)
        ]
        marks = {"created_at": "2025-05-01", "modified_at": "2024-01-01"}
        target = PartitionedTable(
            spark, str(tmp_path_factory.mktemp("target")), "day", marks=list(marks)
        )
        target.rebuild(
            spark.range(1).selectExpr(
                "1 day", *(f"TIMESTAMP_NTZ '{ts}' {col}" for col, ts in marks.items())
            )
        )

        def measure_rows_read(name, source_dir):
            def build_report(day):
                run = Run(
                    Sources(spark, source_dir),
                    june(day),
                    incremental=True,
                    balances_dir=f"{source_dir}/_{name}",
                )
                return catalog.reports()[name].build(replace(run, target=target))

            build_report(17)
            with work_done(spark) as metrics:
                assert build_report(18).toArrow().num_rows > 0
            return metrics.rows_read

        with settings(spark, NO_AQE_CONF):
            with started_together(
                request,
                lambda name: [measure_rows_read(name, path) for path in source_dirs],
            ) as futures:
                yield futures

    @pytest.mark.parametrize("name", CARRY_FORWARD_REPORTS)
    def test_rows_read_does_not_grow_with_history_size(self, rows_read, name):
        short_history_count, long_history_count = rows_read[(name,)].result()
        assert 0 < short_history_count == long_history_count


class TestAwaitedKeys:
    @pytest.fixture
    def night(self, spark, tmp_path):
        def load(day, *incoming_keys, folder=tmp_path, file=None):
            if incoming_keys:
                lots = to_arrow_table(
                    "request_lines",
                    [{"kind": "INSPECTION", "line_id": key} for key in incoming_keys],
                )
                write_source_file(
                    folder / "lots" / f"{file or next(_mtime_counter)}.parquet", lots
                )
            sources = Sources(spark).rebound(request_lines=Files(f"{folder}/lots"))
            return NEW_LOTS.load(Run(sources, june(day)), f"{folder}/reports")

        return load

    @staticmethod
    def days_by_key(table):
        return [
            (key, int(data_date[-2:]))
            for key, data_date in collect_rows(table.read(), "line_id", "data_date")
        ]

    def test_late_and_duplicate_keys_are_stored_exactly_once(self, night):
        for day, *incoming_keys in [(14, 5, 6), (15, 6, 7), (15, 1, 7), (16,), (15, 2)]:
            night(day, *incoming_keys)
        assert self.days_by_key(night(17, 1, 2, 3, 5)) == [
            (1, 15),
            (2, 15),
            (3, 17),
            (5, 14),
            (6, 14),
            (7, 15),
        ]

    def test_keys_from_interrupted_load_are_loaded_by_next_run(
        self, night, monkeypatch
    ):
        def raise_interrupted(*args):
            raise InterruptedError

        night(14, 1)
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(PartitionedTable, "delete_insert", raise_interrupted)
            night(15, 2)
        assert self.days_by_key(night(16, 3)) == [(1, 14), (2, 16), (3, 16)]

    def test_reprocesses_keys_from_emptied_partition_and_rewritten_source_file(
        self, spark, night
    ):
        night(14, 1, file="first")
        table = night(15, 2)
        table.replace_partition(
            spark.createDataFrame([], table.read().schema), june(14)
        )
        assert self.days_by_key(night(16)) == [(1, 16), (2, 15)]
        assert self.days_by_key(night(17, 1, 4, file="first")) == [
            (1, 16),
            (2, 15),
            (4, 17),
        ]

    def test_rows_read_and_shuffled_do_not_grow_with_stored_key_count(
        self, spark, night, tmp_path_factory
    ):
        run_metrics = []
        for stored_key_count in (500, 5000):
            base_dir = tmp_path_factory.mktemp("lots")
            night(14, *range(stored_key_count), folder=base_dir)
            for day in (15, 16):
                with settings(spark, NO_AQE_CONF), work_done(spark) as metrics:
                    table = night(
                        day, *range(day * 1000, day * 1000 + 5), folder=base_dir
                    )
            assert table.read().count() == stored_key_count + 10
            run_metrics.append(metrics)
        assert run_metrics[0] == run_metrics[1] and run_metrics[0].rows_read < 100
