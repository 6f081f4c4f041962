"""Folds that compact history into the state needed by later incremental runs.

A fold preserves its input columns and gives the same result whether or not part of the input was already folded. It
therefore needs only the previous run's result and the new rows; see ``Run.brought_forward``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from millbook.functions.aggregates import TOTAL
from millbook.operators.joins import Keys, as_key_list, latest_per_key
from millbook.sources.summaries import Fold


def sum_measures(*measures: str, as_type: str = TOTAL) -> Fold:
    """Return a fold that sums ``measures``, grouped by all other columns. An all-null measure stays null."""

    def fold(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).cast(as_type).alias(name) for name in measures)
        return df.groupBy(df.drop(*measures).columns).agg(*sums).select(df.columns)

    return fold


def keep_latest(on: Keys, order: Sequence[str]) -> Fold:
    """Return a fold that keeps the latest row per key by ``order``. Tied rows must be exact duplicates."""

    def fold(df: DataFrame) -> DataFrame:
        return latest_per_key(df, on, order, *df.drop(*as_key_list(on)).columns).select(
            df.columns
        )

    return fold


def keep_versions_from(as_of: dt.date, on: Keys, tiebreaker: str) -> Fold:
    """Return a fold that keeps, per key, the version effective on ``as_of`` and one for each later start date."""

    def fold(versions: DataFrame) -> DataFrame:
        clamped = versions.dropna(subset="valid_from").withColumn(
            "_start", greatest("valid_from", lit(as_of))
        )
        return keep_latest([*as_key_list(on), "_start"], ["valid_from", tiebreaker])(
            clamped
        ).drop("_start")

    return fold
