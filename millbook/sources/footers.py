"""Map date ranges to row id ranges using Parquet footer statistics.

Spark reports TIMESTAMP_NTZ filters as pushed down but doesn't use them to prune row groups. Integer filters do prune,
so this module reads the footers to find the row groups that may overlap a date range and returns their id ranges.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

FULL_ID_RANGE = (-(2**63), 2**63 - 1)

# Above this file count, footers are read on the executors instead of the driver.
_FILE_COUNT_THRESHOLD = 32


def ids_of_days(
    spark: SparkSession,
    files: Sequence[str],
    id_column: str,
    time_column: str,
    first: dt.date,
    last: dt.date,
) -> list[tuple[int, int]]:
    """Return the (min, max) id of each row group whose timestamps may fall on the days ``first`` through ``last``.

    Pruning is conservative: missing statistics or a file that PyArrow can't open never cause data to be skipped.
    """

    # These functions are nested so that they are pickled by value and sent to the executors.
    def may_overlap(stats: pq.Statistics | None, num_rows: int) -> bool:
        if stats is None or not stats.has_min_max:
            return num_rows > 0 and (stats is None or stats.null_count != num_rows)
        return stats.logical_type.type != "TIMESTAMP" or (
            stats.min.date() <= last and stats.max.date() >= first
        )

    def iter_id_ranges(file: str) -> Iterator[tuple[int, int]]:
        file_system, path = pyarrow.fs.FileSystem.from_uri(
            file.replace("s3a://", "s3://", 1)
        )
        footer = pq.read_metadata(path, filesystem=file_system)
        for row_group in map(footer.row_group, range(footer.num_row_groups)):
            columns = map(row_group.column, range(row_group.num_columns))
            column_stats = {
                column.path_in_schema.lower(): column.statistics for column in columns
            }
            if may_overlap(column_stats.get(time_column), row_group.num_rows):
                id_stats = column_stats.get(id_column)
                yield (
                    (id_stats.min, id_stats.max)
                    if id_stats is not None and id_stats.has_min_max
                    else FULL_ID_RANGE
                )

    def read_id_ranges(file_uris: Iterable[str]) -> list[tuple[int, int]]:
        try:
            return [id_range for file in file_uris for id_range in iter_id_ranges(file)]
        except (OSError, OverflowError, ValueError, pa.ArrowException):
            return [FULL_ID_RANGE]

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if id_ranges := read_id_ranges(
            file for batch in batches for file in batch["file"].to_pylist()
        ):
            yield pa.record_batch(dict(zip(("low", "high"), zip(*id_ranges))))

    if len(files) <= _FILE_COUNT_THRESHOLD:
        return read_id_ranges(files)
    files_df = spark.createDataFrame(pa.table({"file": files})).repartition(
        spark.sparkContext.defaultParallelism
    )
    return list(
        map(
            tuple,
            files_df.mapInArrow(read_batches, "low bigint, high bigint").collect(),
        )
    )
