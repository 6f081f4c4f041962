"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
import threading
from collections.abc import Iterable
from typing import TypeVar

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract_all, struct, xxhash64

from millbook.functions import ColumnOrName
from millbook.functions.text import or_empty
from millbook.sources.storage import broadcast_if_small, materialize

Value = TypeVar("Value")

WORD = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_DECLARING = threading.Lock()


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{name}.parquet")


def words(text: ColumnOrName) -> Column:
    """Tokenize on ASCII whitespace, matching ``bytes.split()`` in a Python worker. Null gives an empty array."""
    return regexp_extract_all(or_empty(text), lit(WORD), 0)


def quote_columns(names: Iterable[str]) -> list[str]:
    """Quote column names so that Spark treats any dots or backticks in them literally."""
    return ["`" + name.replace("`", "``") + "`" for name in names]


def pack_other_columns(rows: DataFrame, exclude: Iterable[str] = ()) -> Column:
    """Pack all columns except ``exclude`` into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct(*quote_columns(rows.drop(*exclude).columns)).alias("row")


def row_key(*content_columns: str) -> Column:
    """Build a join key that distinguishes documents even when ``doc_id`` is null or duplicated.

    The key is a struct, so joins on it are null-safe.
    """
    return struct("doc_id", xxhash64(*content_columns).alias("content_hash")).alias(
        "row_key"
    )


def filter_by_keys(
    docs: DataFrame, key: Column, keys: DataFrame, how: str
) -> DataFrame:
    """Semi or anti join ``docs`` to ``keys`` on ``row_key``. Texts are shuffled only if ``keys`` is too large to broadcast."""
    keyed = docs.select(pack_other_columns(docs), key)
    return keyed.join(
        broadcast_if_small(keys.select("row_key")), "row_key", how
    ).select("row.*")


class _PickleByValue:
    """Wrapper that unpickles as ``value``. A plain broadcast would need its class to be importable on the executor."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast an object from this package together with its code."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and have Spark clean up the upstream shuffle files immediately."""
    conf = rows.sparkSession.conf
    # A DataFrame reads this config when it is created, so override it on the session only for that step.
    with _DECLARING:
        previous_value = conf.get(_SHUFFLE_CLEANUP, None)
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            rows = rows.select("*")
        finally:
            if previous_value is None:
                conf.unset(_SHUFFLE_CLEANUP)
            else:
                conf.set(_SHUFFLE_CLEANUP, previous_value)
    return materialize(rows)
