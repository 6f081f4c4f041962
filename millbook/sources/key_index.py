"""A bucketed index of a table's keys that can be joined without shuffling the stored keys."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from millbook.operators.skipping import KeySet
from millbook.sources.bindings import Sources
from millbook.sources.summaries import SummaryCache
from millbook.sources.tables import PartitionedTable

_FOLDER = "_keys"
_PENDING_KEYS_FOLDER = "_awaited_keys"
_MIN_BUCKETS = 32


class KeyIndex:
    """An index of ``column`` across all partitions of ``table``, stored as a bucketed table in its ``_keys`` directory.

    The index is updated lazily by appending the keys of unindexed partitions. They are stored under a new *version*,
    which is committed by a marker file in the source partition. Overwriting or dropping a partition removes that
    marker, so neither an interrupted run nor a later load can leave the index inconsistent.

    Once buckets average more than ``max_files`` files, the index is rebuilt as a new *generation*, with a bucket count
    sized to the current data. Earlier generations are never read again and may be deleted, as may the whole directory.
    """

    def __init__(
        self,
        table: PartitionedTable,
        column: str,
        bucket_rows: int = 2_000_000,
        max_files: int = 50,
    ):
        self._table = table
        self._spark = table.spark
        self._column = column
        self._location = table.location / _FOLDER / column
        self._bucket_rows = bucket_rows
        self._max_files = max_files

    def absent(self, df: DataFrame) -> DataFrame:
        """Return the distinct non-null keys of ``df`` missing from the table. Only the keys of ``df`` are shuffled."""
        keys = df.select(self._column).dropna().distinct()
        index_df, num_buckets, _ = self._open(keys)
        return keys.repartition(num_buckets, self._column).join(
            index_df, self._column, "left_anti"
        )

    def awaited(self, df: DataFrame, sources: Sources, source_name: str) -> DataFrame:
        """Compute ``absent`` incrementally. ``df`` must filter and project ``source_name`` the same way in every run.

        Only previously missing keys and keys from new files are looked up, skipping the parts of the index that cannot
        contain them. A key therefore stays pending until a load has actually stored it. If a partition has been dropped
        or rewritten since the last run, all keys are looked up again.
        """
        keys = df.select(self._column).dropna()
        index_df, num_buckets, versions = self._open(keys)

        def find_missing_keys(candidates: DataFrame) -> DataFrame:
            key_set = KeySet(candidates.distinct())
            return key_set.keys.repartition(num_buckets, self._column).join(
                key_set.near(index_df), self._column, "left_anti"
            )

        state_ids = _get_incremental_state_ids(versions)
        cache = SummaryCache(
            sources,
            source_name,
            (self._table.location / _PENDING_KEYS_FOLDER / self._column).path,
        )
        pending_df = cache.bring_forward(
            keys,
            find_missing_keys,
            state_ids[-1],
            lambda state_id: state_id in state_ids,
        )
        return find_missing_keys(keys) if pending_df is None else pending_df

    def _open(self, keys: DataFrame) -> tuple[DataFrame, int, list[str]]:
        """Update the index and return its keys (typed like ``keys``), bucket count and committed versions."""
        generation = self._generation()
        with self._registered(
            generation, keys.schema[0].dataType.simpleString()
        ) as table_name:
            versions = self._catch_up(table_name, generation)
            index_df = self._spark.table(table_name).filter(
                col("version").isin(versions)
            )
        return (
            index_df.select(col("key").alias(self._column)),
            _parse_bucket_count(generation),
            versions,
        )

    def _generation(self) -> str:
        """Return the directory name of the generation to use: ``<sequence number>-<bucket count>-<uuid>``."""
        names = self._location.names()
        if (
            names
            and (self._location / names[-1]).file_count()
            <= _parse_bucket_count(names[-1]) * self._max_files
        ):
            return names[-1]
        sequence_number = int(names[-1].split("-")[0]) + 1 if names else 0
        min_buckets = min(
            int(self._spark.conf.get("spark.sql.shuffle.partitions")), _MIN_BUCKETS
        )
        num_buckets = max(
            min_buckets, self._table.read().count() // self._bucket_rows + 1
        )
        return f"{sequence_number:06d}-{num_buckets}-{uuid.uuid4().hex}"

    def _catch_up(self, table_name: str, generation: str) -> list[str]:
        """Index the partitions missing from ``generation`` and return the committed versions."""
        marker_name = f"indexed-{generation}"
        token = uuid.uuid4().hex
        tokens = dict(self._table.partition_notes(marker_name))
        if unindexed := [
            partition
            for partition in self._table.partitions()
            if partition not in tokens
        ]:
            version = concat_ws(
                "@", col(self._table.partition_by).cast("string"), lit(token)
            )
            keys = (
                self._table.read_partitions(unindexed)
                .select(self._column, version)
                .dropna()
                .distinct()
            )
            keys.repartition(
                _parse_bucket_count(generation), self._column
            ).write.insertInto(table_name)
        for partition in unindexed:
            self._table.add_partition_note(marker_name, partition, token)
            tokens[partition] = token
        return [f"{partition}@{token}" for partition, token in tokens.items()]

    @contextmanager
    def _registered(self, generation: str, key_type: str) -> Iterator[str]:
        """Temporarily register ``generation`` as a table, because Spark reads bucketing metadata only from its catalog.

        The table is external, so dropping it leaves the files in place.
        """
        table_name = f"millbook_keys_{uuid.uuid4().hex}"
        path = (
            (self._location / generation)
            .absolute()
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self._spark.sql(
            f"CREATE TABLE {table_name} (key {key_type}, version string) USING parquet "
            f"CLUSTERED BY (key) SORTED BY (key) INTO {_parse_bucket_count(generation)} BUCKETS LOCATION '{path}'"
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")


def _parse_bucket_count(generation: str) -> int:
    return int(generation.split("-")[1])


def _get_incremental_state_ids(versions: Sequence[str]) -> list[str]:
    """Return an ID for each table state from which ``versions`` is reachable by only appending later partitions."""
    hasher = hashlib.blake2b(digest_size=16)
    state_ids = ["000000"]
    for count, version in enumerate(sorted(versions), 1):
        hasher.update(version.encode())
        state_ids.append(f"{count:06d}-{hasher.hexdigest()}")
    return state_ids
