"""A Parquet table that applies numbered batches of changes incrementally, without a full rewrite per batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millbook.sources.storage import Location

# Number of same-size layers that are compacted into one layer of the next size.
COMPACTION_FAN_IN = 8

_COMMIT_MARKER_PREFIX = "_batches_"


class LayeredTable:
    """A merge-on-read table of Parquet layers under ``path``, which ``combine`` reduces to one row per key.

    Each batch is written as its own layer. Every 8th batch is instead compacted with the previous seven, every 64th
    with the previous 63, and so on. Write amplification is therefore logarithmic, and a reader opens at most seven
    layers of each size. Layer directories are reused in rotation, which bounds the storage used by obsolete layers.

    A layer is committed by an empty marker file and never overwrites an active layer, so a batch that failed at any
    point can safely be retried.
    """

    def __init__(
        self, spark: SparkSession, path: str, combine: Callable[[DataFrame], DataFrame]
    ):
        self._spark = spark
        self._location = Location(spark, path)
        self._combine = combine

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Write the next batch or retry the latest one. Batch IDs start at 0."""
        if batch_id + 1 - self._batches() not in (0, 1):
            raise ValueError(
                f"batch {batch_id} does not continue {self._location.path}; its progress was lost"
            )
        *retained_layers, target_path = self._layers(batch_id + 1)
        if layers_to_compact := self._layers(batch_id)[len(retained_layers) :]:
            changes = self._combine(
                self._spark.read.schema(changes.schema)
                .parquet(*layers_to_compact)
                .union(changes)
            )
        changes.write.mode("overwrite").parquet(target_path)
        Location(
            self._spark, f"{target_path}/{_COMMIT_MARKER_PREFIX}{batch_id + 1}"
        ).touch()

    def read(self) -> DataFrame | None:
        """Return the table as of the latest committed batch, or None if nothing has been committed."""
        layers = self._layers(self._batches())
        return self._combine(self._spark.read.parquet(*layers)) if layers else None

    def _batches(self) -> int:
        commit_markers = self._location.matching(f"*/{_COMMIT_MARKER_PREFIX}*")
        return max(
            (int(name.removeprefix(_COMMIT_MARKER_PREFIX)) for name in commit_markers),
            default=0,
        )

    def _layers(self, num_batches: int) -> list[str]:
        """Return the paths of the layers that hold the first ``num_batches`` batches, oldest first.

        Each digit of ``num_batches`` in base ``COMPACTION_FAN_IN`` gives the number of layers of that size.
        """
        paths, size = [], 1
        while num_batches:
            num_batches, num_layers = divmod(num_batches, COMPACTION_FAN_IN)
            paths[:0] = [
                f"{self._location.path}/layer-{size}-{slot}"
                for slot in range(num_layers)
            ]
            size *= COMPACTION_FAN_IN
        return paths
