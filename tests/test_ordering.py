import random
from collections import Counter

import pytest
from pyspark.sql.functions import (
    asc,
    col,
    desc_nulls_last,
    lit,
    spark_partition_id,
    when,
)

from millbook.operators.ordering import add_row_numbers, add_running_totals
from millbook.reports.inventory.balances import stock_running_balance
from tests.support import collect_rows, settings, work_done


@pytest.fixture(autouse=True)
def many_slices(spark):
    no_coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "13",
    }
    with settings(spark, no_coalesce_conf):
        yield


def test_row_numbers_are_consecutive_and_ties_are_distributed_across_partitions(spark):
    rng = random.Random(1)
    values = [
        rng.choice([None, 500, 500, 500, rng.randrange(1000), rng.randrange(1000)])
        for _ in range(3000)
    ]
    df = spark.createDataFrame([(value,) for value in values], "value int").repartition(
        16
    )
    result = (
        add_row_numbers(df, [desc_nulls_last("value")], "n")
        .withColumn("task", spark_partition_id())
        .collect()
    )

    expected = sorted(values, key=lambda value: (value is None, -(value or 0)))
    assert [(row.n, row.value) for row in result] == list(enumerate(expected, 1))
    assert max(Counter(row.task for row in result).values()) < len(values) / 5


@pytest.mark.parametrize("count", [0, 1, 2])
def test_row_numbers_with_fewer_rows_than_partitions(spark, count):
    assert [
        row.n for row in add_row_numbers(spark.range(count), [asc("id")], "n").collect()
    ] == [*range(1, count + 1)]


def test_running_totals_accumulate_across_partitions_of_hot_key(spark):
    rng = random.Random(2)
    items = ["hot"] * 12 + [None, *"abcdefghijk"]
    locations = [None, "x", "x", "y"] * 40 + ["rare"]
    movements = [
        (
            rng.choice(items),
            rng.randrange(9),
            n,
            rng.choice(locations),
            rng.randint(-9, 9),
        )
        for n in range(2000)
    ]
    df = spark.createDataFrame(
        movements, "item string, day int, id int, place string, units int"
    )
    result = add_running_totals(
        df, "units", "item", ["day", "id"], {"overall": [], "in_place": ["place"]}
    ).collect()

    balances, expected = Counter(), {}
    for item, _, row_id, location, units in sorted(
        movements, key=lambda movement: movement[1:3]
    ):
        balances[item] += units
        balances[item, location] += units
        expected[row_id] = (balances[item], balances[item, location])
    assert len(result) == len(movements)
    assert {row.id: (row.overall, row.in_place) for row in result} == expected


def test_only_hot_key_is_shuffled_twice_and_split_across_tasks(spark):
    item_col = when(col("id") % 5 == 0, -1).otherwise(col("id") % 1000).alias("item")
    df = spark.range(20_000, numPartitions=2).select(
        "id", item_col, lit(1).alias("units")
    )
    with work_done(spark) as metrics:
        totals_df = add_running_totals(df, "units", "item", ["id"], {"so_far": []})
        result = totals_df.withColumn("task", spark_partition_id()).collect()

    assert metrics.rows_shuffled < 1.3 * len(result)
    assert all(
        row.so_far == row.id // (5 if row.item == -1 else 1000) + 1 for row in result
    )
    assert max(Counter(row.task for row in result).values()) < len(result) / 8


@pytest.mark.parametrize(
    "keys", [0, 1, 500], ids=["no rows", "a busy key", "no busy key"]
)
def test_running_totals_group_null_keys_and_treat_null_values_as_zero(spark, keys):
    items = [item or None for item in range(keys)]
    steps = [(None, None, 0), (1, 2, 2), (2, None, 2)]
    movements = [(item, day, units) for item in items for day, units, _ in steps]
    df = spark.createDataFrame(movements, "item int, day int, units int")
    totals_df = add_running_totals(df, "units", "item", ["day"], {"so_far": []})
    assert collect_rows(totals_df) == [
        (item, *step) for item in items for step in steps
    ]


def test_running_totals_drop_only_exact_duplicates_for_hot_and_regular_keys(spark):
    rng = random.Random(3)
    items = ["hot"] * 100 + [None, *map(str, range(200))]
    movements = [
        (n, rng.choice(items), rng.choice([None, "x"]), rng.choice([None, 1, 2]))
        for n in range(2000)
    ]
    same_id_rows = [
        (n, item, "y", None) for n, item, _, units in movements if units is None
    ]
    df = spark.createDataFrame(
        movements + same_id_rows + movements[::2],
        "id int, item string, place string, units int",
    )
    result = add_running_totals(
        df, "units", "item", ["id"], {"so_far": []}, once_per="id"
    ).collect()

    balances, expected = Counter(), []
    for row_id, item, location, units in sorted(
        movements + same_id_rows, key=lambda movement: movement[0]
    ):
        balances[item] += units or 0
        expected.append((row_id, item, location, units, balances[item]))
    assert Counter(map(tuple, result)) == Counter(expected)


@pytest.mark.parametrize("copies", [0, 1, 3000])
def test_stock_running_balance_shuffles_each_movement_once_despite_duplicates(
    spark, extracts, copies
):
    entry = {
        "trans_type": "N",
        "account": "156",
        "posted_on": "2025-01-01",
        "quantity": 1,
    }
    entries = [{**entry, "entry_id": n, "item_code": n % 500} for n in range(5000)]
    with work_done(spark) as metrics:
        balances_df = stock_running_balance(
            spark, extracts(ledger_entries=entries + entries[:1] * copies)
        )
        assert collect_rows(balances_df, "entry_id", "item_balance") == [
            (n, n // 500 + 1) for n in range(5000)
        ]
    assert metrics.rows_shuffled < 1.2 * len(entries)
