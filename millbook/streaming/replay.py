"""Backfill a live table from historical source data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, width_bucket

from millbook.plans import Run
from millbook.sources import Sources
from millbook.sources.storage import Location, new_scratch_path
from millbook.streaming.live_table import MAX_FILES_PER_BATCH, LiveTable

_NUM_BATCHES = 3
_BYTES_PER_PARTITION = 32 * 1024 * 1024
_POLL_SECONDS = 0.05


def replay(
    table: LiveTable,
    spark: SparkSession,
    source: str | Sources,
    target_dir: str | None = None,
    state_partitions: int | None = None,
    **options,
) -> DataFrame:
    """Backfill ``table`` and its streaming state from historical data, and return the written table.

    The history is staged in ``<target_dir>/inbox/<table name>``, where live files can arrive later, and is processed in
    several micro-batches. The query is stopped after the first and restarted, to verify early that it can recover from
    its checkpoint. An interrupted replay resumes where it stopped.

    ``state_partitions`` cannot be changed later. The default is sized for the history; raise it if the stream will grow.
    """
    run = Run.of(spark, source, **options)
    target_dir = target_dir or new_scratch_path(spark, "live")
    inbox = Location(spark, f"{target_dir}/inbox/{table.name}")
    max_files = {
        name: min(
            _write_replay_batches(
                run.sources.read(name), columns, inbox / name / "history"
            ),
            MAX_FILES_PER_BATCH,
        )
        for name, columns in table.streamed.items()
    }
    estimated_partitions = max(
        spark.sparkContext.defaultParallelism, inbox.size() // _BYTES_PER_PARTITION
    )
    partitions = state_partitions or min(
        estimated_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )

    start = partial(
        table.start,
        run,
        inbox.path,
        target_dir,
        files_per_batch=max_files,
        state_partitions=partitions,
    )
    # The long trigger interval leaves the query idle after its first micro-batch.
    query = start(interval="1 day")
    try:
        while query.lastProgress is None and not query.awaitTermination(_POLL_SECONDS):
            continue
    finally:
        query.stop()
    start().awaitTermination()
    return table.read(run, target_dir)


def _write_replay_batches(
    df: DataFrame, columns: Sequence[str], output_dir: Location
) -> int:
    """Write ``columns`` to ``output_dir`` in roughly equal hash buckets and return the maximum files per bucket.

    Completed output is never rewritten, because a streaming query would ingest the rewritten files as new data.
    """
    success_marker = output_dir / "_complete"
    if not success_marker.exists():
        bucket = width_bucket(F.hash(*columns), lit(-(2**31)), lit(2**31), _NUM_BATCHES)
        df.select(*columns, bucket.alias("wave")).write.mode("overwrite").partitionBy(
            "wave"
        ).parquet(output_dir.path)
        success_marker.touch()
    return max(
        (
            (output_dir / name).file_count()
            for name in output_dir.names()
            if name.startswith("wave=")
        ),
        default=1,
    )
