"""Streaming aggregates, upserted into Parquet tables."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from millbook.operators.joins import latest_per_key
from millbook.plans import Run
from millbook.sources.schemas import SCHEMAS
from millbook.streaming.layers import LayeredTable

_BATCH_ID = "batch_id"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Limits how much must be reprocessed when a query stops partway through a backlog.
MAX_FILES_PER_BATCH = 1000

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class LiveTable:
    """A streaming aggregate stored at ``<target_dir>/<name>``, with one row per ``key``.

    ``build`` is an ordinary aggregation over the run's sources; those listed in ``streamed`` are read as streams. Spark
    maintains the state and emits the new value of each changed key. There is no watermark, because late rows must
    always be included. Each micro-batch writes only the changed values, regardless of table size, and ``read`` returns
    the latest per key. Writes are idempotent: a batch retried after a restart overwrites its own output.
    """

    name: str
    build: Callable[[Run], DataFrame]
    #: The columns that ``build`` reads, per streamed source.
    streamed: Mapping[str, tuple[str, ...]]
    key: tuple[str, ...]

    def start(
        self,
        run: Run,
        input_dir: str,
        target_dir: str,
        *,
        files_per_batch: Mapping[str, int] | None = None,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Stream the Parquet files under ``<input_dir>/<source name>``, resuming from the checkpoint if one exists.

        With a trigger ``interval`` such as "1 minute", the query runs until stopped; otherwise it processes the
        available files and terminates. ``state_partitions`` defaults to the session's shuffle partition count and
        cannot be changed after the first start.
        """
        spark = run.sources.spark
        table = self._table(run, target_dir)
        streams = {}
        for name, columns in self.streamed.items():
            limit = (files_per_batch or {}).get(name, MAX_FILES_PER_BATCH)
            reader = spark.readStream.schema(SCHEMAS[name]).options(
                recursiveFileLookup=True, maxFilesPerTrigger=limit
            )
            streams[name] = reader.parquet(f"{input_dir}/{name}").select(*columns)

        def upsert(batch_df: DataFrame, batch_id: int) -> None:
            table.write(
                self._changes(run, batch_df).withColumn(
                    _BATCH_ID, lit(batch_id).cast("bigint")
                ),
                batch_id,
            )

        writer = (
            self._stream(run, streams)
            .writeStream.outputMode("update")
            .foreachBatch(upsert)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with _override_state_partitions(
            spark, state_partitions or int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
        ):
            return writer.option(
                "checkpointLocation", f"{target_dir}/_progress/{self.name}"
            ).start()

    def read(self, run: Run, target_dir: str) -> DataFrame:
        """Return the current snapshot of the table, which is empty until the first row arrives."""
        df = self._table(run, target_dir).read()
        return self.build(run).limit(0) if df is None else df.drop(_BATCH_ID)

    def _table(self, run: Run, target_dir: str) -> LayeredTable:
        return LayeredTable(
            run.sources.spark, f"{target_dir}/{self.name}", self._combine
        )

    def _stream(self, run: Run, streams: Mapping[str, DataFrame]) -> DataFrame:
        """Build the streaming plan."""
        return self.build(replace(run, sources=run.sources.rebound(**streams)))

    def _changes(self, run: Run, batch_df: DataFrame) -> DataFrame:
        """Return one row per changed key from a micro-batch of the streaming plan."""
        return batch_df

    def _combine(self, changes: DataFrame) -> DataFrame:
        """Merge the changes from multiple batches into one row per key."""
        return latest_per_key(
            changes, self.key, [_BATCH_ID], *changes.drop(*self.key).columns
        )


class AdditiveLiveTable(LiveTable):
    """A single-stream live table whose non-key columns are all sums.

    Each micro-batch is aggregated independently and added to the table, which is the only state. ``build`` therefore
    runs as a batch plan, which unlike a stateful stream can pre-aggregate before joining master data and split skewed
    keys.
    """

    def _stream(self, run: Run, streams: Mapping[str, DataFrame]) -> DataFrame:
        (stream,) = streams.values()
        return stream

    def _changes(self, run: Run, batch_df: DataFrame) -> DataFrame:
        return super()._stream(run, dict.fromkeys(self.streamed, batch_df))

    def _combine(self, changes: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).cast(dtype).alias(name)
            for name, dtype in changes.drop(*self.key, _BATCH_ID).dtypes
        )
        return changes.groupBy(*self.key).agg(*sums, F.max(_BATCH_ID).alias(_BATCH_ID))


@contextmanager
def _override_state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily set the session's shuffle partitions, which determine a query's state partition count at startup."""
    with _query_start_lock:
        original_count = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, count)
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_count)
