"""Parquet file layout for data skipping. Readers skip row groups and pages using min/max statistics, which is only
effective on sorted data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import asc_nulls_last, spark_partition_id

from millbook.sources.bindings import Sources


@dataclass(frozen=True)
class Layout:
    """Write settings for size-limited files, each sorted by the ``order`` columns with nulls last."""

    order: tuple[str, ...] = ()
    row_group_bytes: int = 8 << 20
    max_file_rows: int = 5_000_000

    def sorted(self, df: DataFrame, *partition_by: str) -> DataFrame:
        return df.sortWithinPartitions(*partition_by, *map(asc_nulls_last, self.order))

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.options(
            maxRecordsPerFile=self.max_file_rows,
            **{"parquet.block.size": self.row_group_bytes},
        )


def rebalance_partitions(df: DataFrame, partition_by: str) -> DataFrame:
    """Deal each table partition's rows into tasks of ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.

    Where adaptive execution would not split a large partition, the rows stay in the tasks they are in.
    """
    required_settings = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled",
    )
    can_split = all(
        df.sparkSession.conf.get(setting).lower() == "true"
        for setting in required_settings
    )
    return df.hint("rebalance", partition_by) if can_split else df


# The large extracts are sorted by the keys that later runs use to look up history. Document and request numbers
# increase over time, so this also clusters the rows by day.
SOURCE_LAYOUTS = {
    "ledger_entries": Layout(("posted_on", "transfer_no", "entry_id")),
    "document_lines": Layout(("order_no", "doc_line_id")),
    "delivery_lines": Layout(("delivery_no", "delivery_line_id")),
    "monthly_figures": Layout(("month_date", "figure_id")),
    "stock_ages": Layout(("snapshot_on", "item_code")),
    "request_lines": Layout(("request_id", "line_id")),
    "process_steps": Layout(("order_no", "request_id", "line_id", "step_id")),
    "work_tasks": Layout(("line_id", "created_at")),
}


def write_clustered_source(
    sources: Sources, name: str, output_dir: str, layout: Layout | None = None
) -> None:
    """Copy a source to the new path ``<output_dir>/<name>.parquet``, clustered for data skipping.

    The output is partitioned by ``kind``, if present. Files have non-overlapping key ranges, except where a single key
    has too many rows for one task.
    """
    df = sources.read(name)
    layout = layout or SOURCE_LAYOUTS[name]
    partition_cols = [column for column in df.columns if column == "kind"]
    # Use the input partition ID as a tiebreaker so that heavily duplicated rows can also be split across files.
    clustered_df = df.withColumn("_origin", spark_partition_id())
    clustered_df = clustered_df.repartitionByRange(
        *partition_cols, *map(asc_nulls_last, layout.order), "_origin"
    ).drop("_origin")
    layout.writer(layout.sorted(clustered_df, *partition_cols)).partitionBy(
        partition_cols
    ).parquet(f"{output_dir}/{name}.parquet")
