"""Data skipping: incremental runs must return the same rows while reading only the files that contain their keys."""

import datetime as dt
import random
from dataclasses import replace
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from millbook import Files, Run, Sources, catalog
from millbook.cli import main
from millbook.operators import skipping
from millbook.operators.skipping import KeySet, coalesce_ranges
from millbook.sources import PartitionedTable
from millbook.sources.footers import FULL_ID_RANGE, ids_of_days
from millbook.sources.layout import SOURCE_LAYOUTS, write_clustered_source
from tests.support import (
    to_arrow_table,
    assert_same_table,
    orders_with_history,
    get_physical_plan,
    collect_rows,
    settings,
    started_together,
    work_done,
    write_extracts,
)


def test_coalesce_ranges_splits_at_largest_gaps():
    ranges = [(1, 2), (3, 3), (5, 5), (90, 95), (99, 99), (200, 200)]
    assert coalesce_ranges(ranges, 1) == [(1, 200)]
    assert coalesce_ranges(ranges, 3) == [(1, 5), (90, 99), (200, 200)]
    assert coalesce_ranges(ranges, 9) == [(1, 3), *ranges[2:]]
    assert coalesce_ranges([], 3) == []
    assert coalesce_ranges([(7, 8), (1, 9), (2, 3), (20, 30), (25, 40)], 9) == [
        (1, 9),
        (20, 40),
    ]


def test_coalesce_ranges_minimizes_covered_span():
    values = sorted(random.Random(1).sample(range(1000), 12))
    covered_span = sum(
        high - low
        for low, high in coalesce_ranges([(value, value) for value in values], 4)
    )
    max_total_gap = max(
        sum(values[i] - values[i - 1] for i in splits)
        for splits in combinations(range(1, 12), 3)
    )
    assert covered_span == values[-1] - values[0] - max_total_gap


@pytest.mark.parametrize("limit", [10_000, 40])
def test_key_set_matches_semi_join_regardless_of_key_count(spark, monkeypatch, limit):
    monkeypatch.setattr(skipping, "_MAX_STRETCHES", limit)
    monkeypatch.setattr(skipping, "BROADCAST_LIMIT_ROWS", limit)
    rng = random.Random(2)
    numbers = [
        None,
        -(2**63),
        2**63 - 1,
        *(rng.randrange(-(10**n), 10**n) for n in [*range(1, 18)] * 20),
    ]
    rows = [
        (number, small, text)
        for number in numbers
        for small, text in ((1, "a"), (7, "b"), (None, "a"))
    ]
    keys = {*rows[:9], *rng.sample(rows, 300)}
    key_set = KeySet(
        spark.createDataFrame(list(keys), "number bigint, small int, text string")
    )
    assert len(key_set.ranges["number"]) <= 32 and key_set.ranges.keys() == {
        "number",
        "small",
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = key_set.matching(
            spark.createDataFrame(rows, "number bigint, small int, text string")
        )
        assert ("Broadcast" in get_physical_plan(matched_df)) == (limit > 40)
        assert collect_rows(matched_df) == sorted(
            row for row in rows if row in keys and None not in row
        )


def test_outlier_keys_read_one_row_group_each_and_empty_key_set_reads_nothing(
    spark, tmp_path
):
    pq.write_table(
        spark.range(100_000).toArrow(),
        tmp_path / "history.parquet",
        row_group_size=1000,
    )
    history_df = spark.read.parquet(str(tmp_path))
    for keys, expected_rows_read in (
        ([5, 40_500, *range(99_000, 100_000, 3)], 3000),
        ([], 0),
    ):
        key_set = KeySet(spark.createDataFrame([(key,) for key in keys], "id bigint"))
        with work_done(spark) as metrics:
            assert collect_rows(key_set.matching(history_df)) == [
                (key,) for key in keys
            ]
        assert metrics.rows_read == expected_rows_read


class TestTimestampSlices:
    """Uses 10 steps a day for 40 days up to 19 June. One 18 June row is in the first row group; one has a null ID."""

    @pytest.fixture(scope="class")
    @staticmethod
    def steps():
        start = dt.datetime(2025, 5, 11)
        rows = [
            {"acted_at": None if n // 10 == 5 else start + n * dt.timedelta(days=0.1)}
            for n in range(400)
        ]
        rows[3]["acted_at"], rows[381]["step_id"] = "2025-06-18 23:59:59.999999", None
        return to_arrow_table("process_steps", rows)

    @staticmethod
    def rows_read(sources, slice_name):
        run = Run(sources, incremental=True)
        steps = sources.read("process_steps")
        skipping_predicate = getattr(run, slice_name)("acted_at", of="process_steps")
        with work_done(sources.spark) as metrics:
            actual = collect_rows(steps.filter(skipping_predicate))
        assert actual == collect_rows(
            steps.filter(getattr(run, slice_name)("acted_at"))
        ) and len(actual) in (11, 21)
        return metrics.rows_read

    @pytest.mark.parametrize("files", [1, 40])
    def test_reads_only_row_groups_in_date_range(self, spark, steps, tmp_path, files):
        source_dir = tmp_path / "50% of a name"
        rows_per_file = 400 // files
        source_dir.mkdir()
        for start in range(0, 400, rows_per_file):
            uppercased = steps.slice(start, rows_per_file).rename_columns(
                [name.upper() for name in steps.column_names]
            )
            pq.write_table(
                uppercased, source_dir / f"{start}.parquet", row_group_size=10
            )
        sources = Sources(spark).rebound(process_steps=Files(str(source_dir)))
        assert [
            self.rows_read(sources, name)
            for name in ("day_slice", "year_ago_slice", "since_slice")
        ] == [20, 20, 30]

    @pytest.mark.parametrize("statistics", [False, ["step_id"], ["acted_at"]])
    def test_falls_back_to_full_scan_without_statistics(
        self, spark, steps, tmp_path, statistics
    ):
        pq.write_table(
            steps,
            tmp_path / "process_steps.parquet",
            row_group_size=10,
            write_statistics=statistics,
        )
        assert self.rows_read(Sources(spark, str(tmp_path)), "day_slice") == 400

    def test_disables_skipping_for_non_file_sources_and_spark_only_filesystems(
        self, spark, steps
    ):
        self.rows_read(
            Sources(spark).rebound(process_steps=spark.createDataFrame(steps)),
            "day_slice",
        )
        day = dt.date(2025, 6, 18)
        assert ids_of_days(
            spark, ["viewfs://made-up/steps.parquet"], "step_id", "acted_at", day, day
        ) == [FULL_ID_RANGE]


class TestLaterRuns:
    @pytest.fixture(scope="class")
    @staticmethod
    def measured(request, spark, tmp_path_factory):
        source_dirs = []
        for tables in map(orders_with_history, (300, 3000)):
            source_dirs.append(write_extracts(tmp_path_factory.mktemp("history"), {}))
            for name, rows in tables.items():
                pq.write_table(
                    to_arrow_table(name, rows),
                    f"{source_dirs[-1]}/{name}.parquet",
                    row_group_size=60,
                )
        target = PartitionedTable(
            spark,
            str(tmp_path_factory.mktemp("target")),
            "day",
            marks=["created_at", "modified_at"],
        )
        target.rebuild(
            spark.sql(
                "SELECT 1 AS day, TIMESTAMP_NTZ '2025-06-17' AS created_at, created_at AS modified_at"
            )
        )

        def measure_run(report_name, source_dir):
            with work_done(spark) as metrics:
                run = replace(
                    Run.of(spark, source_dir), incremental=True, target=target
                )
                return catalog.reports()[report_name].build(run).toArrow(), metrics

        # Disable AQE: it cancels unneeded scans partway through, which makes the rows-read count nondeterministic.
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            with started_together(
                request, lambda name: [measure_run(name, path) for path in source_dirs]
            ) as futures:
                yield futures

    @pytest.mark.parametrize(
        "name",
        [
            *(
                "order_status",
                "fulfilment_sla",
                "fulfilment_by_industry",
                "delivery_cost",
                "truck_load",
            ),
            *(
                "branch_transfers",
                "inbound_delivery_trace",
                "shipment_punctuality",
                "request_versions",
            ),
            *(
                "maintenance_requests",
                "development_requests",
                "test_requests",
                "order_handling",
                "freight_audit",
            ),
            *("warranty_rate", "centre_intake"),
        ],
    )
    def test_rows_read_does_not_grow_with_history_size(self, measured, name):
        (small_result, small_metrics), (large_result, large_metrics) = measured[
            (name,)
        ].result()
        assert small_result.num_rows > 0
        assert_same_table(large_result, small_result)
        assert 0 < small_metrics.rows_read == large_metrics.rows_read < 1000


def test_clustering_preserves_rows_and_enables_data_skipping(spark, extracts, tmp_path):
    lines = [
        {"kind": kind, "order_no": order_no}
        for order_no in range(10_000)
        for kind in ("ORDER", "NOTE")
    ]
    random.Random(3).shuffle(lines)
    unsorted = Sources(spark, extracts(document_lines=lines))
    write_clustered_source(
        unsorted,
        "document_lines",
        str(tmp_path),
        replace(SOURCE_LAYOUTS["document_lines"], row_group_bytes=8192),
    )
    clustered = unsorted.rebound(
        document_lines=Files(f"{tmp_path}/document_lines.parquet")
    )
    columns = unsorted.read("document_lines").columns
    key_set = KeySet(spark.range(5000, 5010).toDF("order_no"))
    assert_same_table(
        *(
            sources.read("document_lines").select(columns).toArrow()
            for sources in (clustered, unsorted)
        )
    )
    for sources, expect_skipping in ((unsorted, False), (clustered, True)):
        with work_done(spark) as metrics:
            assert key_set.matching(sources.documents("NOTE")).count() == 10
        assert (metrics.rows_read < 2000) == expect_skipping


def test_cli_arrange_clusters_all_large_sources_and_refuses_to_overwrite(
    spark, sample, tmp_path
):
    command = [
        "arrange",
        *SOURCE_LAYOUTS,
        "--source",
        sample,
        "--target",
        str(tmp_path),
    ]
    main(command)
    for name in SOURCE_LAYOUTS:
        assert (
            Sources(spark, str(tmp_path)).read(name).count()
            == Sources(spark, sample).read(name).count()
        )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(command)
