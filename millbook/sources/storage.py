"""Helpers for shared storage paths and for checkpointing intermediate results in scratch space."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, lit, octet_length
from pyspark.sql.types import NumericType

# Maximum row count and data size for broadcasting a narrow DataFrame, such as a set of keys.
BROADCAST_LIMIT_ROWS = 500_000
BROADCAST_LIMIT_VALUE_BYTES = 64 << 20


class Location:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._handle)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's direct children, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._handle)
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the names of the files under this directory that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._file_system.globStatus((self / pattern)._handle) or []
        ]

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._file_system.getContentSummary(self._handle).getLength()

    def file_count(self) -> int:
        return self._file_system.getContentSummary(self._handle).getFileCount()

    def touch(self) -> None:
        """Create an empty file at this path, along with any missing parent directories."""
        self._file_system.createNewFile(self._handle)


class ScratchLocation(Location):
    """A uniquely named temporary location. Only this type supports deletion, as it cannot contain unrelated files."""

    def __init__(self, parent: Location, prefix: str = ""):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(parent._spark, f"{parent.path}/{self.name}")

    def discard(self) -> None:
        self._file_system.delete(self._handle, True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The scratch folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="millbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage. The result keeps its partitioning and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class QueryMetrics:
    """Named integer or string aggregates, collected as observed metrics during a single action on ``self.rows``.

    Metrics are read from the executed plan. An ``Observation`` would make a Spark 4.1 session unserializable, along
    with every MLlib model that has a training summary.
    """

    def __init__(self, df: DataFrame, **aggregates: Column):
        self._name = uuid.uuid4().hex
        self._labels = list(aggregates)
        self.rows = df.observe(
            self._name, *(expr.alias(label) for label, expr in aggregates.items())
        )

    def for_writing(self) -> DataFrame:
        """Return ``self.rows`` pinned to the observed plan. A writer would otherwise plan the query again."""
        spark = self.rows.sparkSession
        jdf = self.rows._jdf
        pinned_jdf = spark._jsparkSession.internalCreateDataFrame(
            jdf.queryExecution().toRdd(), jdf.schema(), False
        )
        return DataFrame(pinned_jdf, spark)

    def result(self) -> dict[str, object]:
        """Return the metrics after the action, or an empty dict if the optimizer removed the metrics node."""
        metrics = self.rows._jdf.queryExecution().observedMetrics().get(self._name)
        return (
            {label: metrics.get().get(i) for i, label in enumerate(self._labels)}
            if metrics.isDefined()
            else {}
        )


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, object]]:
    """Materialize ``df`` and compute the named aggregates in the same job."""
    metrics = QueryMetrics(df, **aggregates)
    df = materialize(metrics.rows)
    return df, metrics.result() or dict(
        zip(aggregates, df.agg(*aggregates.values()).first())
    )


def estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate estimating the bytes in ``df``: 8 per numeric value, the string length for any other."""

    def byte_length(name: str) -> Column:
        string_col = df["`" + name.replace("`", "``") + "`"].cast("string")
        return coalesce(octet_length(string_col), lit(0))

    sizes = (
        8 if isinstance(field.dataType, NumericType) else byte_length(field.name)
        for field in df.schema
    )
    return coalesce(F.sum(sum(sizes, lit(0).cast("bigint"))), lit(0))


def broadcast_if_small(keys: DataFrame, limit: int = BROADCAST_LIMIT_ROWS) -> DataFrame:
    """Materialize ``keys`` and add a broadcast hint if it fits in ``limit`` rows and ``BROADCAST_LIMIT_VALUE_BYTES``.

    Larger key sets are shuffled. Adaptive query execution would also detect the size, but only after it has started
    shuffling the other side of the join.
    """
    keys, metrics = materialize_with_metrics(
        keys, count=count("*"), size=estimate_size_bytes(keys)
    )
    return (
        broadcast(keys)
        if metrics["count"] <= limit and metrics["size"] <= BROADCAST_LIMIT_VALUE_BYTES
        else keys
    )
