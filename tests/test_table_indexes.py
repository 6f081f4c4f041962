"""Tests for a table's high-water marks, key index and file layout."""

import datetime as dt
import inspect
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from millbook import Report, Run, catalog
from millbook.loads import feeds
from millbook.sources import PartitionedTable
from millbook.sources.key_index import KeyIndex
from millbook.sources.layout import Layout
from millbook.sources.storage import QueryMetrics, materialize_with_metrics
from tests.support import (
    list_parquet_files,
    get_physical_plan,
    collect_rows,
    settings,
    collect_shuffle_row_counts,
    started_together,
    work_done,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
HIGH_WATER_MARK_REPORTS = {
    name: report
    for name, report in catalog.reports().items()
    if "high_water_slice" in inspect.getsource(report.build)
}


def never(*args):
    raise InterruptedError


@pytest.fixture
def rows(spark):
    return lambda day, *keys: spark.createDataFrame(
        [(day, key) for key in keys], "day int, key bigint"
    )


@pytest.fixture
def table(spark, tmp_path):
    return PartitionedTable(
        spark, f"{tmp_path}/it's a table", "day", layout=Layout(("key",)), marks=["key"]
    )


def measure_high_water_mark(table):
    """Return the maximum key and the number of stored rows read to find it."""
    with work_done(table.spark) as metrics:
        mark = table.highest("key")
    return (
        None if mark is None else table.spark.range(1).select(mark).first()[0]
    ), metrics.rows_read


class TestMarks:
    def test_updated_by_every_load_type_without_table_scan(self, table, rows):
        table.rebuild(rows(1, 9, None))
        assert measure_high_water_mark(table) == (9, 0)
        table.delete_insert(rows(2, 100), ["key"], [2])
        table.delete_insert(rows(2, 20), ["key"], [2])
        assert measure_high_water_mark(table) == (100, 0)
        table.delete_insert(rows(3), ["key"], [3])
        table.replace_partition(rows(2, 10), 2)
        assert measure_high_water_mark(table) == (10, 0)
        table.replace_partition(rows(2), 2)
        assert measure_high_water_mark(table) == (9, 0)
        table.rebuild(rows(5, None))
        assert measure_high_water_mark(table) == (None, 0)

    def test_partition_is_scanned_once_after_interrupted_metadata_write(
        self, table, rows, monkeypatch
    ):
        table.rebuild(rows(1, *range(50)))
        table.replace_partition(rows(2, 900), 2)
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(table, "add_partition_note", never)
            table.replace_partition(rows(2, 60, 70), 2)
        assert [measure_high_water_mark(table), measure_high_water_mark(table)] == [
            (70, 2),
            (70, 0),
        ]

    def test_multi_partition_load_does_not_assign_its_mark_to_any_partition(
        self, table, rows
    ):
        table.rebuild(rows(1, 5).union(rows(2, 8)))
        table.replace_partition(rows(2, 3), 2)
        assert measure_high_water_mark(table) == (5, 1)

    def test_missing_query_metrics_are_recomputed(
        self, spark, table, rows, monkeypatch
    ):
        monkeypatch.setattr(QueryMetrics, "result", lambda self: {})
        table.rebuild(rows(1, 4, 6))
        assert measure_high_water_mark(table) == (6, 2)
        assert materialize_with_metrics(spark.range(7), count=F.count("*"))[1] == {
            "count": 7
        }

    def test_collecting_marks_does_not_break_spark_ml(self, spark, table, rows):
        table.rebuild(rows(1, 4))
        train_df = spark.range(2).select(
            col("id").alias("label"), array_to_vector(array("id")).alias("features")
        )
        assert collect_rows(
            LogisticRegression(maxIter=2).fit(train_df).transform(train_df),
            "prediction",
        ) == [(0,), (1,)]

    @pytest.mark.parametrize(
        ("data_type", "values"),
        [
            (
                "timestamp_ntz",
                [
                    dt.datetime(2025, 3, 30, 2, 30),
                    dt.datetime(2025, 3, 30, 2, 30, 0, 1),
                ],
            ),
            ("date", [dt.date(1999, 12, 31), dt.date.max]),
            ("decimal(18,4)", [Decimal("9.5"), Decimal("10.0001")]),
        ],
    )
    def test_type_and_precision_are_preserved_across_time_zones(
        self, spark, table, data_type, values
    ):
        with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
            for day, value in enumerate(values):
                table.replace_partition(
                    spark.sql(
                        f"SELECT {day} AS day, CAST('{value}' AS {data_type}) AS key"
                    ),
                    day,
                )
        assert measure_high_water_mark(table) == (values[-1], 0)

    def test_filter_is_pushed_down_to_source_scan(self, spark, sample, tmp_path):
        target = feeds.ITEM_CHANGES.load(Run.of(spark, sample), str(tmp_path))
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            plan = get_physical_plan(
                feeds.ITEM_CHANGES.build(
                    Run(Run.of(spark, sample).sources, target=target)
                )
            )
        assert "GreaterThanOrEqual(modified_at,2025-" in plan


class TestEveryMarkedReport:
    @pytest.fixture(scope="class")
    @staticmethod
    def second_days(request, spark, sample, tmp_path_factory):
        target_dir = str(tmp_path_factory.mktemp("marked"))

        def load_two_days(name):
            return [
                HIGH_WATER_MARK_REPORTS[name].load(
                    Run.of(spark, sample, dt.date(2025, 6, day)), target_dir
                )
                for day in (17, 18)
            ]

        with pytest.MonkeyPatch.context() as patch:
            for method in ("read", "read_partitions"):
                patch.setattr(PartitionedTable, method, never)
            with started_together(request, load_two_days) as futures:
                yield futures

    @pytest.mark.parametrize("name", HIGH_WATER_MARK_REPORTS)
    def test_incremental_load_does_not_read_target_table(self, second_days, name):
        assert second_days[(name,)].result()[-1].partitions() == [
            "2025-06-17",
            "2025-06-18",
        ]


class TestKeyIndex:
    @pytest.fixture
    def absent(self, table, rows):
        source_df = rows(0, None, 1, *range(1, 10))
        return lambda **options: [
            key
            for (key,) in collect_rows(
                KeyIndex(table, "key", **options).absent(source_df)
            )
        ]

    def test_tracks_added_rewritten_emptied_and_rebuilt_partitions(
        self, spark, table, rows, absent
    ):
        table.rebuild(rows(1, 1, 2, 2, None))
        assert absent() == [3, 4, 5, 6, 7, 8, 9]
        table.delete_insert(rows(2, 3, 4).union(rows(3, 5)), ["key"])
        assert absent() == [6, 7, 8, 9]
        table.replace_partition(rows(2, 4, 6), 2)
        table.replace_partition(rows(1), 1)
        assert absent() == [1, 2, 3, 7, 8, 9]
        table.rebuild(rows(2, *range(2, 10)))
        assert absent() == [1]
        assert not [
            entry
            for entry in spark.catalog.listTables()
            if entry.name.startswith("millbook_keys")
        ]

    def test_ignores_keys_appended_by_interrupted_run(
        self, table, rows, absent, monkeypatch
    ):
        table.rebuild(rows(1, *range(1, 9)))
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(table, "add_partition_note", never)
            absent()
        table.replace_partition(rows(1, *range(3, 10)), 1)
        assert absent() == [1, 2]

    def test_compacts_small_appends_into_new_generation_with_more_buckets(
        self, spark, table, rows, absent
    ):
        with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
            for day in range(1, 5):
                table.replace_partition(rows(day, day), day)
                assert absent(bucket_rows=2, max_files=3) == [*range(day + 1, 10)]
        assert [name[:8] for name in (table.location / "_keys" / "key").names()] == [
            "000000-1",
            "000001-3",
        ]

    def test_indexed_keys_are_not_reshuffled(self, spark, table):
        table.rebuild(spark.range(200_000).selectExpr("1 AS day", "id AS key"))
        source_df = spark.range(199_000, 200_100).selectExpr(
            "id AS key", "'wide' AS payload"
        )
        KeyIndex(table, "key").absent(source_df)
        table.replace_partition(
            spark.range(200_000, 200_050).selectExpr("2 AS day", "id AS key"), 2
        )
        with settings(
            spark, NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "13"}
        ):
            with work_done(spark) as metrics:
                new_df = Run(Run.of(spark, "unused").sources, target=table).new_keys(
                    source_df, "key"
                )
                assert collect_rows(new_df) == [
                    (key, "wide") for key in range(200_050, 200_100)
                ]
            assert metrics.rows_shuffled <= 2 * (1100 + 50)
            missing_df = KeyIndex(table, "key").absent(source_df)
            assert max(
                count for _, count in collect_shuffle_row_counts(missing_df)
            ) == 1100 and "Bucketed: true" in get_physical_plan(missing_df)

    def test_is_stored_under_table_directory_when_path_is_relative(
        self, spark, rows, tmp_path
    ):
        table = PartitionedTable(spark, os.path.relpath(tmp_path), "day")
        table.rebuild(rows(1, 1))
        assert collect_rows(KeyIndex(table, "key").absent(rows(2, 1, 2))) == [
            (2,)
        ] and list_parquet_files(tmp_path / "_keys")

    def test_null_keys_are_always_treated_as_new(self, spark, table, rows):
        table.rebuild(rows(1, None, 1))
        new_df = Run(Run.of(spark, "unused").sources, target=table).new_keys(
            rows(2, None, 1, 2, 2), "key"
        )
        assert collect_rows(new_df, "key") == [(None,), (2,), (2,)]


class TestLayout:
    @pytest.fixture
    def scattered(self, spark):
        return spark.range(200_000, numPartitions=40).selectExpr(
            "1 AS day", "id * 7919 % 200000 AS key", "md5(string(id)) AS text"
        )

    def test_many_input_partitions_are_written_as_one_file_sorted_by_key(
        self, spark, scattered, tmp_path
    ):
        report = Report(
            "scattered", lambda run: scattered, key=("key",), marks=("day",)
        )
        for day in (17, 18, 18):
            report.load(Run.of(spark, "unused", dt.date(2025, 6, day)), str(tmp_path))
            [file] = list_parquet_files(
                tmp_path / "scattered" / f"data_date=2025-06-{day}"
            )
            assert pq.ParquetFile(file).read(["key"])["key"].to_pylist() == list(
                range(200_000)
            )

    @pytest.mark.parametrize(
        ("is_adaptive", "files"), [("true", range(3, 9)), ("false", [40])]
    )
    def test_large_partition_is_written_by_multiple_tasks(
        self, spark, scattered, tmp_path, is_adaptive, files
    ):
        table = PartitionedTable(
            spark,
            str(tmp_path),
            "day",
            layout=Layout(("key",), row_group_bytes=16 << 10),
        )
        aqe_conf = {
            "spark.sql.adaptive.enabled": is_adaptive,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m",
        }
        with settings(spark, aqe_conf):
            table.rebuild(scattered)
        assert len(list_parquet_files(tmp_path)) in files
        with work_done(spark) as metrics:
            assert table.read().filter("key BETWEEN 70000 AND 70099").count() == 100
        assert metrics.rows_read < 200_000 / 8

    def test_max_file_rows_is_enforced_within_single_task(
        self, spark, scattered, tmp_path
    ):
        table = PartitionedTable(
            spark, str(tmp_path), "day", layout=Layout(("key",), max_file_rows=80_000)
        )
        table.rebuild(scattered.coalesce(1))
        assert sorted(
            pq.read_metadata(file).num_rows for file in list_parquet_files(tmp_path)
        ) == [40_000, 80_000, 80_000]
