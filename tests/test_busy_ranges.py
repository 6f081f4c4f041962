"""Tests for range lookups on skewed data, where one hot key has far more bands or versions than the others."""

import datetime as dt
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_distinct, spark_partition_id

from millbook.operators import ranges
from tests.support import get_physical_plan, collect_rows, settings


@pytest.fixture
def resolved(monkeypatch):
    """Capture the DataFrames passed to ``_best_at_points``, which processes each grid cell in a single task."""
    captured_dfs = []
    original_fn = ranges._best_at_points
    monkeypatch.setattr(
        ranges,
        "_best_at_points",
        lambda df, *args: captured_dfs.append(df) or original_fn(df, *args),
    )
    return captured_dfs


def assert_finds_the_best_bands(spark, lows, highs, values, **options):
    bands = pa.table(
        {
            "carrier": ["busy"] * len(lows),
            "low": lows,
            "high": highs,
            "band": np.arange(len(lows)),
        }
    )
    bands = (
        spark.createDataFrame(bands)
        .union(spark.sql("SELECT 'quiet', 0, 1e9::bigint, -1"))
        .repartition(4)
    )
    probes = [
        (carrier, int(value)) for carrier in ("busy", "quiet") for value in values
    ]
    probes_df = spark.createDataFrame(probes, "carrier string, value bigint")
    result_df = ranges.range_lookup(
        probes_df,
        "value",
        bands,
        ("low", "high"),
        "band",
        ["band"],
        "carrier",
        **options,
    )

    def get_expected_band(carrier, value):
        matches = (
            np.flatnonzero((lows <= value) & (value <= highs))
            if carrier == "busy"
            else [-1]
        )
        return (
            matches[-1 if options.get("greatest_wins", True) else 0]
            if len(matches)
            else None
        )

    assert collect_rows(result_df) == sorted(
        (*probe, get_expected_band(*probe)) for probe in probes
    )


def test_skewed_cell_with_100k_bands_is_distributed_across_tasks(spark, resolved):
    rng = np.random.default_rng(1)
    lows = rng.integers(5_000_000, 16_000_000, 100_000)
    assert_finds_the_best_bands(
        spark,
        lows,
        lows + rng.integers(0, 400, len(lows)),
        [*lows[:200], *(lows[200:400] - 1)],
    )
    [entries_df] = resolved
    assert (
        entries_df.groupBy("carrier", "_cell").count().agg(F.max("count")).first()[0]
        < 10_000
    )
    partition_counts_df = (
        entries_df.repartition(8, "carrier", "_cell")
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_counts_df.agg(F.max("count") / F.sum("count")).first()[0] < 0.35


@pytest.mark.parametrize("shape", ["nested", "one start", "random", "many values"])
def test_cells_are_split_until_within_max_entries(spark, resolved, shape):
    rng = np.random.default_rng(2)
    offsets = np.arange(3000)
    lows, highs = {
        "nested": (5000 + offsets, 12_000 - offsets),
        "one start": (np.full(3000, 5000), 12_000 - 2 * offsets),
        "random": np.sort(rng.integers(3000, 20_000, (2, 3000)), axis=0),
        "many values": (np.array([5000, 7000]), np.array([9000, 8000])),
    }[shape]
    options = {"max_entries": 100, "greatest_wins": shape != "random"}
    assert_finds_the_best_bands(spark, lows, highs, range(4990, 12_010, 5), **options)
    assert (
        resolved[0].groupBy("carrier", "_cell").count().agg(F.max("count")).first()[0]
        <= 100
    )


def test_only_hot_key_bands_are_replicated_across_cells(spark, resolved):
    lows = np.arange(0, 600, 3)
    assert_finds_the_best_bands(
        spark, lows, lows + 4, [0, 3, 4, 63, 255, 601, 602], max_entries=150
    )
    cell_counts = dict(
        resolved[0].groupBy("carrier").agg(count_distinct("_cell")).collect()
    )
    assert cell_counts["quiet"] == 1 < cell_counts["busy"]


def day(number):
    return dt.date(2020, 1, 1) + dt.timedelta(number)


@pytest.fixture(scope="module")
def history(spark):
    """Build probes and version histories for three items: daily with sentinel dates, bursty, and sparse."""
    rng = random.Random(3)
    starts_by_item = {
        "daily": [dt.date(1900, 1, 1), *map(day, range(1500)), dt.date.max],
        "bursts": [
            day(100 * burst + offset) for burst in range(15) for offset in range(10)
        ],
        "quiet": [day(10), day(10), day(700)],
    }
    versions = [
        (item, start)
        for item, start_dates in starts_by_item.items()
        for start in start_dates
    ]
    versions = [
        (
            item,
            start,
            (
                None
                if n % 50 == 0 or start.year > 3000
                else start + dt.timedelta(rng.randint(-1, 20))
            ),
            n,
        )
        for n, (item, start) in enumerate(versions)
    ]
    probe_dates = [
        None,
        dt.date(1899, 12, 31),
        dt.date(1950, 1, 1),
        *map(day, range(-5, 1600)),
        dt.date.max,
    ]
    probes = [
        (item, probe_date)
        for item in (*starts_by_item, "unknown", None)
        for probe_date in probe_dates
    ]
    versions_df = spark.createDataFrame(
        versions, "item string, valid_from date, valid_to date, id int"
    )
    return (
        probes,
        versions,
        spark.createDataFrame(probes, "item string, day date"),
        versions_df,
    )


def test_bucketing_limits_candidate_versions_per_row(history):
    _, versions, probes_df, versions_df = history
    timeline = ranges.Timeline(
        ranges.build_spans_from_starts(versions_df, "item", "id", "id"), "item"
    )
    counts_df = (
        timeline.bucketed(probes_df, "day")
        .join(timeline.spans, ["item", "_bucket"])
        .groupBy("item", "day")
        .count()
    )
    stats = {
        item: rest
        for item, *rest in counts_df.groupBy("item")
        .agg(avg("count"), F.max("count"))
        .collect()
    }
    assert stats["daily"][0] < 1.5 and stats["daily"][1] <= 6
    assert stats["bursts"][0] < 3 and stats["bursts"][1] <= 15
    assert timeline.spans.count() <= 2 * len(versions)


@pytest.mark.parametrize("is_broadcast", [True, False])
@pytest.mark.parametrize("ends_count", [False, True], ids=["as of", "interval"])
def test_bucketed_lookups_match_brute_force(
    spark, history, monkeypatch, ends_count, is_broadcast
):
    probes, versions, probes_df, versions_df = history
    expected = []
    for item, probe_date in probes:
        started = (
            version
            for version in versions
            if version[0] == item and probe_date and version[1] <= probe_date
        )
        matches = [
            (start, n)
            for _, start, end, n in started
            if not ends_count or probe_date <= (end or dt.date.max)
        ]
        latest = max(matches, default=(None, None))
        effective_ids = (
            [n for start, n in matches if start == latest[0]]
            if ends_count and matches
            else [latest[1]]
        )
        expected += [(item, probe_date, n) for n in effective_ids]

    monkeypatch.setattr(
        ranges, "_BROADCAST_LIMIT_SPANS", 10_000 if is_broadcast else 100
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        if ends_count:
            result_df = ranges.interval_join(probes_df, "day", versions_df, "item")
        else:
            result_df = ranges.asof_join(
                probes_df, "day", versions_df, "item", "id", "id"
            )
            assert (
                "Exchange hashpartitioning" in get_physical_plan(result_df)
            ) != is_broadcast
        assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
            expected, key=repr
        )
