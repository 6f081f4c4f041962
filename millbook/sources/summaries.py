"""Incremental source summaries, cached between nightly runs so that each run reads only new files.

A *snapshot* summarizes all files up to a modification time. The next run merges it with the rows of files that have
arrived since. Progress is tracked by file rather than event date, so late-arriving and backdated rows are included.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from millbook.sources.bindings import Files, Sources
from millbook.sources.storage import Location

_log = logging.getLogger(__name__)

#: Summarizes a DataFrame, preserving its columns. Pre-aggregating part of the input must not change the result.
Fold = Callable[[DataFrame], DataFrame]

_MODIFIED_TIME_COLUMN = "_metadata.file_modification_time"
# Number of recent snapshots to try before falling back to a full scan of the source.
_MAX_CANDIDATES = 8


@dataclass(frozen=True, order=True)
class _Snapshot:
    """A directory of summarized rows, committed by an empty sibling marker file whose name encodes these fields."""

    stage: str
    #: Modification time of the newest covered file, in microseconds.
    through: int
    #: Hash of the paths, sizes and modification times of all covered files.
    digest: int
    folder: str

    @classmethod
    def named(cls, marker_name: str) -> _Snapshot:
        stage, max_mtime, digest, folder = marker_name.split(",")
        return cls(stage, int(max_mtime), int(digest), folder)

    @property
    def note(self) -> str:
        return f"{self.stage},{self.through},{self.digest},{self.folder}"


class SummaryCache:
    """A cache of snapshots for one summary of the source ``name``, stored in ``folder``.

    A snapshot is valid only while all its source files exist with the same size and modification time, and no older
    file has been added. Otherwise the source is fully rescanned. Snapshots are immutable, so reports can share the
    directory, even concurrently. It is safe to delete between runs.
    """

    def __init__(self, sources: Sources, name: str, folder: str):
        self._sources = sources
        self._spark = sources.spark
        self._name = name
        self._location = Location(sources.spark, folder)

    def bring_forward(
        self,
        df: DataFrame,
        summarize: Fold,
        stage: str,
        is_reusable: Callable[[str], bool] | None = None,
    ) -> DataFrame | None:
        """Compute ``summarize(df)`` incrementally, or return None if the source is not an unfiltered set of files.

        ``df`` must filter and project the source the same way in every run. ``stage`` identifies any other input to the
        summary, such as a cutoff date, and must not contain commas. A snapshot is reused only if its own stage passes
        ``is_reusable``, which by default accepts stages that sort at or before ``stage``.
        """
        if (files := self._files()) is None:
            return None
        is_reusable = is_reusable or (lambda cached_stage: cached_stage <= stage)
        snapshots = (
            _Snapshot.named(name) for name in self._location.names() if "," in name
        )
        candidates = sorted(
            (candidate for candidate in snapshots if is_reusable(candidate.stage)),
            reverse=True,
        )
        max_mtime, digest, base = _find_valid_snapshot(
            files, candidates[:_MAX_CANDIDATES]
        )
        if base is None:
            _log.info(
                "%s has nothing to bring forward: reading all of %s",
                self._location.path,
                self._name,
            )
        elif (base.stage, base.digest) == (stage, digest):
            return self._read(base)
        else:
            df = self._read(base).unionByName(
                df.filter(
                    col(_MODIFIED_TIME_COLUMN) > timestamp_micros(lit(base.through))
                )
            )

        snapshot = _Snapshot(stage, max_mtime, digest, uuid.uuid4().hex)
        summarize(df).hint("rebalance").write.parquet(
            (self._location / snapshot.folder).path
        )
        (self._location / snapshot.note).touch()
        return self._read(snapshot)

    def _read(self, snapshot: _Snapshot) -> DataFrame:
        return self._spark.read.parquet((self._location / snapshot.folder).path)

    def _files(self) -> DataFrame | None:
        """Return the ``modified`` time and metadata ``digest`` of each source file, without opening any of them."""
        binding = self._sources.binding(self._name)
        if not isinstance(binding, Files) or self._sources.loaded_by is not None:
            return None
        files = (
            self._spark.read.format("binaryFile")
            .options(**binding.options)
            .load(binding.path)
        )
        # A run reuses its initial file listing, so a snapshot must not claim to cover files that arrived later.
        if set(files.inputFiles()) != set(self._sources.read(self._name).inputFiles()):
            return None
        digest = xxhash64(
            lit(repr(binding)),
            "_metadata.file_path",
            "_metadata.file_size",
            _MODIFIED_TIME_COLUMN,
        )
        return files.select(
            unix_micros(_MODIFIED_TIME_COLUMN).alias("modified"), digest.alias("digest")
        )


def _find_valid_snapshot(
    files: DataFrame, candidates: Sequence[_Snapshot]
) -> tuple[int, int, _Snapshot | None]:
    """Return the latest mtime and combined digest of ``files``, and the first candidate whose files are unchanged."""

    def combine_digests(is_covered: Column) -> Column:
        return bit_xor(when(is_covered, col("digest")))

    digest_aggs = (
        combine_digests(col("modified") <= candidate.through)
        for candidate in candidates
    )
    stats = files.agg(
        F.max("modified"), combine_digests(lit(True)), *digest_aggs
    ).first()
    max_mtime, digest, *digests = (value or 0 for value in stats)
    return (
        max_mtime,
        digest,
        next(
            (
                candidate
                for candidate, actual in zip(candidates, digests)
                if candidate.digest == actual
            ),
            None,
        ),
    )
