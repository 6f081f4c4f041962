"""SparkSession setup with the configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# These settings don't affect results, so the jobs also run in any other session.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use RocksDB because streaming state has one entry per key and may exceed the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Iterative jobs checkpoint every iteration. Clean up checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Nightly reports, iterative jobs and micro-batches reuse far more generated classes than the default 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows down plan construction for wide reports.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Limit the Arrow batch size: intermediate arrays in Python workers are many times larger than the input text.
    _BATCH_BYTES: str(4 << 20),
    "spark.ui.enabled": "false",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, applying ``settings`` as overrides.

    If ``master`` is omitted, the value passed to ``spark-submit`` is used.
    """
    builder = SparkSession.builder.appName("millbook").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def use_small_batches(spark: SparkSession) -> None:
    """Set the recommended Arrow batch size on an existing session, unless one is already configured."""
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, RECOMMENDED_SETTINGS[_BATCH_BYTES])
