from pyspark.sql.functions import col, when

from millbook.operators import reshape
from tests.support import collect_rows


def test_union_sections_labels_rows_and_fills_missing_columns_with_nulls(spark):
    sections = {"one": spark.sql("SELECT 1 a"), "two": spark.sql("SELECT 'x' b, 2 a")}
    assert collect_rows(reshape.union_sections(sections)) == [
        ("one", 1, None),
        ("two", 2, "x"),
    ]


def test_merge_measures_keeps_unmatched_keys_from_both_sides(spark):
    stock_df = spark.createDataFrame(
        [("a", 1), ("a", 2), (None, 4)], "key string, stock int"
    )
    due_df = spark.createDataFrame([("b", None), (None, 8)], "key string, due int")
    assert collect_rows(reshape.merge_measures([stock_df, due_df], "key")) == [
        (None, 4, 8),
        ("a", 3, 0),
        ("b", 0, 0),
    ]


def test_pivot_measures_rounds_totals_and_keeps_keys_with_only_unlisted_measures(spark):
    df = spark.sql(
        "VALUES ('a', 'x', 0.3), ('a', 'x', 0.2), ('a', NULL, 7.0), ('b', 'z', 1.0) t (key, name, units)"
    )
    long_df = reshape.unpivot_measures(
        df, "key", "units", col("name"), when(col("key") == "a", "all")
    )
    wide_df = reshape.pivot_measures(
        long_df, "key", ["x", "y", "all"], in_whole_units=True
    )
    assert collect_rows(wide_df) == [("a", 1, 0, 8), ("b", 0, 0, 0)]


def test_repeat_rows_is_exact_across_chunks(spark):
    counts = {"none": 0, "one": 1, "chunk": 100_000, "many": 250_001}
    repeated_df = reshape.repeat_rows(
        spark.createDataFrame(list(counts.items()), "name string, times bigint"),
        "times",
    )
    assert dict(repeated_df.groupBy("name").count().collect()) == {
        "one": 1,
        "chunk": 100_000,
        "many": 250_001,
    }


def test_allocate_evenly_counts_blank_entries_in_divisor_but_omits_their_rows(spark):
    tasks_df = spark.sql(
        "VALUES ('A,,B', 10.0), ('C, C', 0.01), (' ', 5.0), (NULL, 5.0) t (names, hours)"
    )
    shares_df = reshape.allocate_evenly(tasks_df, "names", "hours")
    assert collect_rows(shares_df, "entry", "share") == [
        (" C", 0.01),
        ("A", 3.33),
        ("B", 3.33),
        ("C", 0.01),
    ]


def test_allocate_in_order_fills_each_bucket_before_the_next(spark):
    df = spark.sql("VALUES (12, 5, 0, 9, 4), (-3, 5, 0, 9, 4) t (amount, a, b, c, d)")
    assert collect_rows(
        df.select(reshape.allocate_in_order("amount", list("abcd")))
    ) == [(0, 0, 0, 0), (5, 0, 7, 0)]
