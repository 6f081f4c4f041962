import datetime as dt
import random

import pytest
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from millbook.operators import joins, ranges
from tests.support import get_physical_plan, collect_rows, settings

# Disable broadcast joins and lower the AQE skew thresholds so that small test data behaves like a large, skewed table.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_max_task_share(joined_df):
    result = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert len(result) == result["count"].count() == 60_000
    return result["task"].value_counts(normalize=True).max()


def test_attach_splits_hot_key_that_skews_plain_join(spark):
    df = spark.range(60_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) key", "sha1(string(id)) payload"
    )
    counts_df = df.groupBy("key").count()
    with settings(spark, CLUSTER_LIKE_CONF):
        assert get_max_task_share(df.join(counts_df, "key", "left")) > 0.33
        assert get_max_task_share(joins.attach(df, counts_df, "key")) < 0.1


def test_salting_fixes_skew_hidden_by_compression_of_identical_rows(spark):
    keys_df = spark.range(60_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 0, id) key"
    )
    df = keys_df.withColumn("payload", expr("sha1(string(key))"))
    counts_df = keys_df.groupBy("key").count()
    with settings(spark, CLUSTER_LIKE_CONF):
        assert get_max_task_share(joins.attach(df, counts_df, "key")) > 0.33
        assert get_max_task_share(joins.attach(df, counts_df, "key", salted=True)) < 0.1


def test_null_join_keys_are_distributed_without_aqe(spark):
    df = spark.range(60_000, numPartitions=4).selectExpr(
        "id", "if(id % 3 = 0, id, NULL) key"
    )
    counts_df = df.groupBy("key").count()
    with settings(spark, CLUSTER_LIKE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        assert get_max_task_share(joins.attach(df, counts_df, "key").fillna(0)) > 0.66
        assert (
            get_max_task_share(
                joins.attach(df, counts_df, "key", spread_by="id").fillna(0)
            )
            < 0.1
        )


def test_undersized_bitmap_has_false_positives_but_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "_BITMAP_WORDS", 4)
    flagged_df = joins.flag_possible_member(
        spark.range(1000), spark.range(100), "id", "maybe"
    ).where("maybe")
    assert set(range(100)) < {row.id for row in flagged_df.collect()} < set(range(1000))


def test_join_aggregates_keeps_base_rows_and_zero_fills_only_joined_numeric_columns(
    spark,
):
    base_df = spark.createDataFrame([("a", None), ("b", 1)], "key string, own int")
    agg_df = spark.createDataFrame(
        [("b", 5, "x"), ("c", 6, "y")], "key string, units int, name string"
    )
    assert collect_rows(joins.join_aggregates(base_df, [agg_df], "key")) == [
        ("a", None, 0, None),
        ("b", 1, 5, "x"),
    ]


def test_latest_with_ties_keeps_ties_and_latest_per_key_keeps_one_row(spark):
    records = [
        ("a", 1, "old"),
        ("a", 2, "x"),
        ("a", 2, "y"),
        ("a", 2, "y"),
        ("b", None, "undated"),
    ]
    records = spark.createDataFrame(records, "key string, at int, name string")
    assert collect_rows(joins.latest_with_ties(records, "key", "at"), "name") == [
        ("x",),
        ("y",),
        ("y",),
    ]
    assert collect_rows(
        joins.latest_per_key(records, "key", ["at", "name"], "name")
    ) == [("a", "y"), ("b", "undated")]


def test_union_uses_fallback_rows_only_for_missing_keys(spark):
    primary_df = spark.sql("SELECT 'a' key, 0 n")
    fallback_df = spark.sql("VALUES (1, 'a'), (2, 'b') t (n, key)")
    assert collect_rows(joins.union_with_fallback(primary_df, fallback_df, "key")) == [
        ("a", 0),
        ("b", 2),
    ]


def test_explode_join_keys_deduplicates_keys_within_a_row(spark):
    entries_df = spark.sql(
        "VALUES ('A', 'A'), ('B', NULL), ('C', 'X') t (code, former)"
    )
    exploded_df = joins.explode_join_keys(entries_df, "key", "code", "former")
    assert collect_rows(exploded_df, "key", "code") == [
        ("A", "A"),
        ("B", "B"),
        ("C", "C"),
        ("X", "C"),
    ]


def test_lookup_code_names_matches_by_kind_and_reuses_exchange(spark):
    codes_df = spark.createDataFrame(
        [("A", "1", "a1"), ("B", "1", "b1")], "kind string, code string, name string"
    )
    df = spark.createDataFrame([("1", "1"), ("2", None)], "a string, b string")
    result_df = joins.lookup_code_names(
        df, codes_df, {"a_name": ("A", "a"), "b_name": ("B", "b")}, broadcast
    )
    assert sorted(map(tuple, result_df.collect())) == [
        ("1", "1", "a1", "b1"),
        ("2", None, None, None),
    ]
    assert "ReusedExchange" in get_physical_plan(result_df)


def test_lookup_with_fallback_prefers_exact_match_over_newer_wildcard(spark):
    entries = [
        ("k", "s", 1, "exact"),
        ("k", None, 2, "older wildcard"),
        ("k", "", 3, "wildcard"),
    ]
    df = spark.createDataFrame(
        [("k", "s"), ("k", "t"), ("k", ""), (None, "s")], "key string, sub string"
    )
    entries = spark.createDataFrame(
        entries, "key string, sub string, at int, name string"
    )
    assert collect_rows(
        joins.lookup_with_fallback(df, entries, "key", "sub", ["at"], "name")
    ) == [
        (None, "s", None, None),
        ("k", "", False, "wildcard"),
        ("k", "s", True, "exact"),
        ("k", "t", False, "wildcard"),
    ]


@pytest.mark.parametrize(("greatest_wins", "cell_ratio"), [(True, 4.0), (False, 1.1)])
@pytest.mark.parametrize(
    "options", [{}, {"max_entries": 15}], ids=["whole keys", "on the grid"]
)
def test_range_lookup_matches_brute_force(spark, greatest_wins, cell_ratio, options):
    rng = random.Random(7)
    points = [
        None,
        -(2**62),
        -64,
        -15,
        -3,
        -1,
        0,
        1,
        2,
        3,
        4,
        15,
        16,
        63,
        100,
        255,
        256,
        10**9,
        2**62,
    ]
    bands = [
        (rng.choice("abc"), rng.choice(points), rng.choice(points), rank)
        for rank in range(40)
    ]
    probes = [(key, value) for key in ("a", "b", "c", "d", None) for value in points]

    def find_best_band(key, value):
        matches = [
            rank
            for k, low, high, rank in bands
            if k == key and None not in (low, high, value) and low <= value <= high
        ]
        return (max if greatest_wins else min)(matches, default=None)

    actual = ranges.range_lookup(
        spark.createDataFrame(probes, "key string, value bigint"),
        "value",
        spark.createDataFrame(bands, "key string, lo bigint, hi bigint, band int"),
        ("lo", "hi"),
        "band",
        ["band"],
        on="key",
        greatest_wins=greatest_wins,
        cell_ratio=cell_ratio,
        **options,
    ).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(
        ((*probe, find_best_band(*probe)) for probe in probes), key=repr
    )


@pytest.fixture(scope="module")
def timeline(spark):
    """Generate random versions with overlaps, ties and null bounds, plus a probe row for every key and day."""
    rng = random.Random(3)
    days = [None, *(dt.date(2025, 1, day) for day in range(1, 13))]
    versions = [
        (rng.choice("abcd"), rng.choice(days), rng.choice([None, *days]), version_id)
        for version_id in range(50)
    ]
    probes = [(key, day) for key in (*"abcde", None) for day in days]
    versions_df = spark.createDataFrame(
        versions, "key string, valid_from date, valid_to date, id int"
    )
    return (
        probes,
        versions,
        spark.createDataFrame(probes, "key string, day date"),
        versions_df,
    )


def test_asof_join_matches_brute_force(timeline):
    probes, versions, probes_df, versions_df = timeline

    def find_latest_version(key, day):
        matches = [
            (start, version_id)
            for k, start, _, version_id in versions
            if k == key and start and day and start <= day
        ]
        return max(matches, default=(None, None))[1]

    actual = ranges.asof_join(
        probes_df, "day", versions_df, "key", "id", "id"
    ).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(
        ((*probe, find_latest_version(*probe)) for probe in probes), key=repr
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_interval_join_matches_brute_force(timeline, how):
    probes, versions, probes_df, versions_df = timeline
    expected = []
    for key, day in probes:
        matches = [
            (s, n)
            for k, s, end, n in versions
            if k == key and s and day and s <= day <= (end or dt.date.max)
        ]
        effective_ids = [
            version_id for start, version_id in matches if start == max(matches)[0]
        ]
        expected += [
            (key, day, version_id)
            for version_id in effective_ids or ([None] if how == "left" else [])
        ]

    actual = ranges.interval_join(probes_df, "day", versions_df, "key", how).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_timeline_lookup_on_interval_spans_matches_brute_force(timeline):
    probes, versions, probes_df, versions_df = timeline

    def find_effective_version(key, day):
        matches = [
            (s, n)
            for k, s, end, n in versions
            if k == key and s and day and s <= day <= (end or dt.date.max)
        ]
        return max(matches, default=(None, None))[1]

    actual = (
        ranges.Timeline(
            ranges.build_spans_from_intervals(versions_df, "key", "id"), "key"
        )
        .lookup(probes_df, "day")
        .collect()
    )
    assert sorted(map(tuple, actual), key=repr) == sorted(
        ((*probe, find_effective_version(*probe)) for probe in probes), key=repr
    )
