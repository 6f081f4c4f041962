import pytest
from pyspark.sql.functions import raise_error

from millbook.sources import PartitionedTable
from tests.support import list_parquet_files, collect_rows

STORED_ROWS = [(1, None, "old"), (1, "a", "old"), (1, "b", "old"), (2, "b", "old")]


@pytest.fixture
def batch(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "day int, key string, value string"
    ).coalesce(1)


@pytest.fixture
def table(spark, tmp_path, batch):
    table = PartitionedTable(spark, str(tmp_path), "day")
    table.rebuild(batch(*STORED_ROWS))
    return table


def read_parquet_rows(table):
    """Read the table's rows directly from Parquet, as an external reader would."""
    return collect_rows(
        table.spark.read.parquet(table.location.path), "day", "key", "value"
    )


def test_delete_insert_matches_null_keys_keeps_duplicates_and_is_idempotent(
    table, batch, tmp_path
):
    other_partition_files = list_parquet_files(tmp_path / "day=2")
    for _ in range(2):
        table.delete_insert(
            batch((1, "b", "new"), (1, "b", "new"), (1, None, "new")), ["key"]
        )
        assert read_parquet_rows(table) == [
            (1, None, "new"),
            (1, "a", "old"),
            (1, "b", "new"),
            (1, "b", "new"),
            (2, "b", "old"),
        ]
    assert list_parquet_files(tmp_path / "day=2") == other_partition_files
    assert not list_parquet_files(tmp_path / "_pending")


def test_delete_insert_writes_to_existing_and_new_partitions(table, batch):
    table.delete_insert(batch((2, "a", "new"), (3, "a", "new")), ["key"])
    assert read_parquet_rows(table) == [
        *STORED_ROWS[:3],
        (2, "a", "new"),
        (2, "b", "old"),
        (3, "a", "new"),
    ]


@pytest.mark.parametrize("values", [None, [1], [9]])
def test_delete_insert_with_empty_batch_leaves_files_unchanged(
    table, batch, tmp_path, values
):
    files_before = list_parquet_files(tmp_path)
    table.delete_insert(batch(), ["key"], values)
    assert list_parquet_files(tmp_path) == files_before


def test_replace_partition_overwrites_all_rows_even_with_empty_batch(table, batch):
    table.replace_partition(batch((1, "z", "new")), 1)
    assert read_parquet_rows(table) == [(1, "z", "new"), (2, "b", "old")]
    table.replace_partition(batch(), 1)
    assert read_parquet_rows(table) == [(2, "b", "old")]


def test_rebuild_drops_existing_partitions(table, batch):
    table.rebuild(batch((3, "a", "new")))
    assert table.partitions() == ["3"]


def test_rebuild_rejects_directory_with_unrelated_files(table, batch, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="notes.txt"):
        table.rebuild(batch())
    assert (tmp_path / "notes.txt").exists()


def test_failed_batch_leaves_table_unchanged(table, batch):
    failing_df = batch((1, "a", "new")).withColumn(
        "value", raise_error("key").cast("string")
    )
    for load in (
        lambda: table.delete_insert(failing_df, ["key"], [1]),
        lambda: table.replace_partition(failing_df, 1),
    ):
        with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
            load()
        table.recover()
        assert read_parquet_rows(table) == STORED_ROWS


def test_interrupted_partition_swap_is_recovered_exactly_once(
    spark, table, batch, tmp_path, monkeypatch
):
    original_write = table._write

    def truncate_partition_and_fail(df, location, overwrite_mode):
        if location is not table.location:
            return original_write(df, location, overwrite_mode)
        batch().drop("day").write.mode("overwrite").parquet(f"{tmp_path}/day=1")
        raise InterruptedError

    monkeypatch.setattr(table, "_write", truncate_partition_and_fail)
    with pytest.raises(InterruptedError):
        table.delete_insert(batch((1, "b", "new")), ["key"])
    assert read_parquet_rows(table) == [(2, "b", "old")]

    reopened_table = PartitionedTable(spark, str(tmp_path), "day")
    reopened_table.recover()
    assert read_parquet_rows(reopened_table) == [
        (1, None, "old"),
        (1, "a", "old"),
        (1, "b", "new"),
        (2, "b", "old"),
    ]
    reopened_table.replace_partition(batch((1, "z", "later")), 1)
    reopened_table.recover()
    assert read_parquet_rows(reopened_table) == [(1, "z", "later"), (2, "b", "old")]
