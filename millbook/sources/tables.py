"""Partitioned Parquet tables and their load strategies.

Tables use Hive-style ``column=value`` directories that any Parquet reader supports. Loads are Spark overwrites, so
they are idempotent and failed tasks leave no partial output. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, lit, split
from pyspark.sql.types import StructType

from millbook.operators.joins import upsert_by_key
from millbook.sources.bindings import BROADCAST_LIMIT_BYTES
from millbook.sources.layout import Layout, rebalance_partitions
from millbook.sources.storage import Location, QueryMetrics, ScratchLocation

# Readers skip names that start with an underscore.
_PENDING = "_pending"
_READY = ".ready-"
_DONE = ".done"


class PartitionedTable:
    """A Parquet table at ``path``, partitioned by a single non-null column.

    ``layout`` controls file size and sort order. Each partition records a high-water mark for the columns in ``marks``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str = "data_date",
        schema: StructType | None = None,
        layout: Layout | None = None,
        marks: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self.partition_by = partition_by
        self._schema = schema
        self._layout = layout
        self._marks = marks

    def partitions(self) -> list[str]:
        """Return the existing partition values as sorted strings."""
        prefix = f"{self.partition_by}="
        return [
            name.removeprefix(prefix)
            for name in self.location.names()
            if name.startswith(prefix)
        ]

    def exists(self) -> bool:
        return bool(self.partitions())

    def read(self) -> DataFrame:
        reader = (
            self.spark.read
            if self._schema is None
            else self.spark.read.schema(self._schema)
        )
        return reader.parquet(self.location.path)

    def read_partitions(
        self, values: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.option("basePath", self.location.path).parquet(
            *(self._partition(value).path for value in values)
        )

    def highest(self, column: str) -> Column | None:
        """Return the high-water mark of a date, timestamp or numeric column as a literal, or None if there is none.

        The value comes from partition marker files. Only partitions without a marker, for example after an interrupted
        run, are scanned, and each only once.
        """
        markers = self.partition_notes(f"highest-{column}")
        if unmarked := sorted(
            set(self.partitions()).difference(marker[0] for marker in markers)
        ):
            df = self.read_partitions(unmarked)
            max_values = dict(
                df.groupBy(col(self.partition_by).cast("string"))
                .agg(_max_as_string(column))
                .collect()
            )
            for value in unmarked:
                self._note_marks(
                    value, {column: max_values.get(unquote(value))}, df.schema
                )
            markers = self.partition_notes(f"highest-{column}")
        if not (
            high_water_marks := [max_value for _, _, max_value in markers if max_value]
        ):
            return None
        _, latest_type, _ = max(markers)
        return array_max(
            split(lit(",".join(high_water_marks)), ",").cast(f"array<{latest_type}>")
        )

    def rebuild(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``. Raises ``ValueError`` if the directory contains unrelated entries."""
        unrelated = [
            name
            for name in self.location.names()
            if not name.startswith(("_", ".", f"{self.partition_by}="))
        ]
        if unrelated:
            raise ValueError(
                f"{self.location.path} is not a table partitioned by {self.partition_by}: {unrelated[0]}"
            )
        self._write(df, self.location, "static")

    def replace_partition(self, df: DataFrame, value: object) -> None:
        """Overwrite partition ``value`` with ``df``, even if ``df`` is empty. All rows must be in that partition."""
        partition = self._partition(value)
        files_before = partition.names()
        self._write(df, self.location, "dynamic")
        if partition.names() == files_before:
            # A dynamic overwrite only replaces partitions that are present in the input.
            df.drop(self.partition_by).limit(0).write.mode("overwrite").parquet(
                partition.path
            )

    def delete_insert(
        self,
        batch: DataFrame,
        keys: Sequence[str],
        values: Sequence[object] | None = None,
    ) -> None:
        """Upsert ``batch``: delete rows that match it on partition and ``keys`` (null-safe), then insert all its rows.

        No other partition is read or written. Passing the batch's partitions in ``values`` saves a pass if they are new.
        """
        existing_partitions = set(self.partitions())
        if not existing_partitions or (
            values is not None and existing_partitions.isdisjoint(map(str, values))
        ):
            self._write(batch, self.location, "dynamic")
            return
        # The batch is read several times below. Staging computes it once and provides its partitions and size.
        staging_dir, staged_table = self._stage(batch)
        try:
            overlapping_partitions = sorted(
                existing_partitions.intersection(staged_table.partitions())
            )
            if overlapping_partitions:
                existing_df = self.read_partitions(overlapping_partitions, batch.schema)
                join_keys = [self.partition_by, *keys]
                self._swap_in(
                    upsert_by_key(
                        existing_df,
                        staged_table.read(),
                        join_keys,
                        is_small=staging_dir.size() <= BROADCAST_LIMIT_BYTES,
                    )
                )
            elif staged_table.exists():
                self._write(staged_table.read(), self.location, "dynamic")
        finally:
            staging_dir.discard()

    def note(self, name: str) -> str | None:
        """Return the table metadata value ``name``, which is encoded in the name of an empty marker file."""
        prefix = f"_{name}_"
        return next(
            (
                file.removeprefix(prefix)
                for file in self.location.names()
                if file.startswith(prefix)
            ),
            None,
        )

    def add_note(self, name: str, value: object) -> None:
        (self.location / f"_{name}_{value}").touch()

    def partition_notes(self, name: str) -> list[list[str]]:
        """Return ``[partition, *fields]`` for each ``name`` marker. Overwriting a partition removes its markers."""
        files = self.location.matching(f"{self.partition_by}=*/_{name},*")
        return [[unquote(field) for field in file.split(",")[1:]] for file in files]

    def add_partition_note(self, name: str, value: str, *fields: str) -> None:
        (
            self._partition(value)
            / ",".join([f"_{name}", *(quote(field, "") for field in (value, *fields))])
        ).touch()

    def recover(self) -> None:
        """Complete a ``delete_insert`` interrupted during its partition swap. Call this before reading or writing."""
        pending_dir = self.location / _PENDING
        names = pending_dir.names()
        for staging_name in (
            name.partition(_READY)[0] for name in names if _READY in name
        ):
            if staging_name + _DONE not in names:
                self._write(
                    self.spark.read.parquet((pending_dir / staging_name).path),
                    self.location,
                    "dynamic",
                )
                (pending_dir / (staging_name + _DONE)).touch()

    def _partition(self, value: object) -> Location:
        return self.location / f"{self.partition_by}={value}"

    def _stage(self, df: DataFrame) -> tuple[ScratchLocation, PartitionedTable]:
        staging_dir = ScratchLocation(self.location / _PENDING)
        self._write(df, staging_dir, "static")
        return staging_dir, PartitionedTable(
            self.spark, staging_dir.path, self.partition_by, df.schema
        )

    def _swap_in(self, df: DataFrame) -> None:
        """Overwrite partitions with rows derived from them, keeping a full staged copy until the swap completes."""
        staging_dir, staged_table = self._stage(df)
        ready_marker = ScratchLocation(
            self.location / _PENDING, staging_dir.name + _READY
        )
        ready_marker.touch()
        self._write(staged_table.read(), self.location, "dynamic")
        ready_marker.discard()
        staging_dir.discard()

    def _write(self, df: DataFrame, location: Location, overwrite_mode: str) -> None:
        """Write ``df`` to ``location``. The layout and high-water marks apply only to the table, not staged copies."""
        layout, marks = (
            (self._layout, self._marks) if location is self.location else (None, ())
        )
        schema = df.schema
        if layout:
            df = rebalance_partitions(df, self.partition_by)
        if marks:
            partition_col = col(self.partition_by).cast("string")
            max_aggs = {name: _max_as_string(name) for name in marks}
            metrics = QueryMetrics(
                df, _first=F.min(partition_col), _last=F.max(partition_col), **max_aggs
            )
            df = metrics.for_writing()
        writer = (
            layout.writer(layout.sorted(df, self.partition_by)) if layout else df.write
        )
        writer = writer.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(self.partition_by).parquet(location.path)
        self._schema = schema
        if marks and (stats := metrics.result()):
            value = stats.pop("_first")
            # High-water marks computed across several partitions cannot be attributed to any one of them.
            if value == stats.pop("_last") and self._partition(value).exists():
                self._note_marks(value, stats, schema)

    def _note_marks(
        self, value: str, high_water_marks: Mapping[str, str | None], schema: StructType
    ) -> None:
        for column, max_value in high_water_marks.items():
            self.add_partition_note(
                f"highest-{column}",
                value,
                schema[column].dataType.simpleString(),
                max_value or "",
            )


def _max_as_string(column: str) -> Column:
    """Return the column's maximum as a string, avoiding time zone conversion when it is collected from the JVM."""
    return F.max(column).cast("string")
