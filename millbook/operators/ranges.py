"""Range joins on numeric ranges and effective-dated versions.

All of them run as equi-joins, never nested loop joins. Overlapping ranges are resolved once, before the join to the
input rows. Skewed keys are detected and split into buckets, so no task or row has to scan all of a key's ranges.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    dense_rank,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    lead,
    least,
    lit,
    log,
    log2,
    percentile_approx,
    sequence,
    signum,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from millbook.functions import ColumnOrName
from millbook.operators.joins import Keys, attach, as_key_list, latest_per_key
from millbook.sources.storage import broadcast_if_small, materialize_with_metrics

# Fan-out of each split of an oversized cell, and the maximum number of splits that fit in a cell id.
_PARTS, _MAX_CUTS = 32, 8

# Keys with more spans than this are treated as skewed and bucketed by date.
_SPAN_COUNT_THRESHOLD = 32
# Start dates to ignore at each end when sizing a skewed key's buckets, to exclude outliers such as a 1900 placeholder.
_OUTLIER_STARTS = 4
_BROADCAST_LIMIT_SPANS = 100_000


def _cell(value: Column, cell_ratio: float) -> Column:
    """Map a value to a logarithmic grid cell. Order is preserved, and even very wide ranges cover few cells."""
    number = value.cast("double")
    return (signum(number) * floor(log(cell_ratio, F.abs(number) + 1))).cast("bigint")


def _build_range_entries(
    df: DataFrame, keys: Sequence[str], low: str, high: str, *payload: Column
) -> DataFrame:
    """Build inclusive ranges from ``_low`` to ``_high``.

    ``_start`` and ``_end`` hold the same bounds as long as they fall within the entry's cell.
    """
    bounds = {"_low": low, "_high": high, "_start": low, "_end": high}
    return df.select(
        *keys, *(col(bound).alias(name) for name, bound in bounds.items()), *payload
    )


def _explode_to_cells(
    entries: DataFrame,
    keys: Sequence[str],
    cell_fn: Callable[[Column], Column],
    best: Callable,
) -> DataFrame:
    """Explode each entry to every ``_cell`` it overlaps, keeping the best of ranges with the same in-cell bounds."""
    cell = col("_cell")
    return (
        entries.withColumns(
            {"_first": cell_fn(col("_low")), "_last": cell_fn(col("_high"))}
        )
        .withColumn("_cell", explode(sequence("_first", "_last")))
        .groupBy(
            *keys,
            cell,
            when(cell == col("_first"), col("_start")).alias("_start"),
            when(cell == col("_last"), col("_end")).alias("_end"),
            isnull("_offer").alias("_is_point"),
        )
        .agg(
            F.min("_low").alias("_low"),
            F.max("_high").alias("_high"),
            best("_offer").alias("_offer"),
        )
        .drop("_is_point")
    )


def _split_oversized_cells(
    entries: DataFrame,
    keys: Sequence[str],
    cell_fn: Callable[[Column], Column],
    best: Callable,
    max_entries: int,
) -> DataFrame:
    """Split cells with more than ``max_entries`` entries until none remain or the depth limit is reached.

    Each key starts as one cell. The first split uses the ``cell_fn`` grid; later ones use quantiles of the bounds.
    """
    cell_keys = [*keys, "_cell"]
    quantiles = [i / _PARTS for i in range(1, _PARTS)]

    def get_subcell(bound: Column) -> Column:
        preceding_splits = F.filter(
            coalesce("_cuts", array()), lambda split: split <= bound.cast("double")
        )
        return col("_cell") * _PARTS + size(preceding_splits)

    for depth in range(1 + _MAX_CUTS):
        entries, metrics = materialize_with_metrics(entries, count=count("*"))
        if metrics["count"] <= max_entries:
            break
        oversized = broadcast_if_small(
            entries.groupBy(*cell_keys)
            .count()
            .filter(col("count") > max_entries)
            .select(*cell_keys)
        )
        if oversized.isEmpty():
            break
        to_split = attach(entries, oversized, cell_keys, "left_semi")
        if depth == 0:
            entries = attach(entries, oversized, cell_keys, "left_anti").unionByName(
                _explode_to_cells(to_split, keys, cell_fn, best)
            )
            continue
        split_points = (
            to_split.select(
                *cell_keys,
                explode(array("_start", "_end").cast("array<double>")).alias("_edge"),
            )
            .groupBy(*cell_keys)
            .agg(
                array_distinct(
                    percentile_approx("_edge", quantiles, 20 * _PARTS)
                ).alias("_cuts")
            )
        )
        # Approximate quantiles are non-deterministic, so materialize them before use.
        entries = _explode_to_cells(
            attach(entries, broadcast_if_small(split_points), cell_keys),
            keys,
            get_subcell,
            best,
        )
    return entries


def _best_at_points(
    entries: DataFrame, keys: Sequence[str], best: Callable[[str], Column]
) -> DataFrame:
    """For each key and ``_point``, return the ``best`` ``_offer`` among ranges containing the point, or null if none.

    An entry is either an inclusive range from ``_low`` to ``_high`` with an ``_offer`` payload, or a point with equal
    bounds and no payload. Each key's bounds are ranked and grouped into aligned power-of-two blocks, as in a segment
    tree. A range maps to at most two blocks per level and a point to one, so each entry expands to O(log n) rows no
    matter how much the ranges overlap. All steps share one shuffle.
    """
    key_window = Window.partitionBy(*keys)
    is_point = col("_offer").isNull()
    # Rows are exploded after the shuffle, so fix the partition count to stop AQE from coalescing by size.
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = (
        entries.repartition(num_partitions, *keys)
        .withColumn("_edge", explode(array_distinct(array("_low", "_high"))))
        .withColumn("_number", dense_rank().over(key_window.orderBy("_edge")))
        .groupBy(*keys, "_low", "_high", "_offer")
        .agg(F.min("_number").alias("_from"), (F.max("_number") + 1).alias("_until"))
        .withColumn(
            "_levels",
            log2(F.max(col("_until") - col("_from")).over(key_window) + 0.5).cast(
                "int"
            ),
        )
    )
    point_block, left_block, right_block = (
        expr(f"shiftright({bound}, _level)")
        for bound in ("_from", "_from - 1", "_until")
    )
    inner_blocks = when(
        left_block + 1 < right_block,
        array_distinct(array(left_block + 1, right_block - 1)),
    )
    return (
        ranked.withColumn("_level", explode(sequence(lit(0), "_levels")))
        .withColumn(
            "_block",
            explode(when(is_point, array(point_block)).otherwise(inner_blocks)),
        )
        .withColumn(
            "_best", best("_offer").over(Window.partitionBy(*keys, "_level", "_block"))
        )
        .filter(is_point)
        .groupBy(*keys, col("_low").alias("_point"))
        .agg(best("_best").alias("_offer"))
    )


def range_lookup(
    df: DataFrame,
    value: str,
    ranges: DataFrame,
    bound_cols: tuple[str, str],
    result_col: str,
    order: Sequence[ColumnOrName],
    on: Keys = (),
    greatest_wins: bool = True,
    cell_ratio: float = 4.0,
    max_entries: int = 20_000,
) -> DataFrame:
    """Add ``result_col`` from the best range whose inclusive ``bound_cols`` contain ``value``, or null if none match.

    If ranges overlap, the greatest by ``order`` is used, or the smallest when ``greatest_wins`` is false. ``on`` lists
    additional equi-join keys. Each distinct value is resolved once.

    Only keys with more than ``max_entries`` ranges and values are distributed over a logarithmic grid, where each cell
    is ``cell_ratio`` times as wide as the previous one. Ranges that cover a whole cell are reduced to the best one, and
    cells that still exceed the limit are split further.
    """
    keys = as_key_list(on)
    best = F.max if greatest_wins else F.min
    cell_fn = partial(_cell, cell_ratio=cell_ratio)
    payload = struct(
        struct(*order).alias("rank"), col(result_col).alias("result")
    ).alias("_offer")
    candidates = (
        _build_range_entries(ranges, keys, *bound_cols, payload)
        .dropna()
        .filter(col("_low") <= col("_high"))
    )
    points = _build_range_entries(
        df.select(*keys, value).dropna().distinct(), keys, value, value
    )
    root_cell = lit(0).cast("bigint")
    points = points.withColumn("_cell", root_cell)
    entries = _explode_to_cells(
        candidates, keys, lambda _: root_cell, best
    ).unionByName(points, allowMissingColumns=True)
    matches = _best_at_points(
        _split_oversized_cells(entries, keys, cell_fn, best, max_entries),
        [*keys, "_cell"],
        best,
    )
    matches = matches.select(
        *keys, col("_point").cast(df.schema[value].dataType).alias(value), "_offer"
    )
    return (
        attach(df, matches, [*keys, value])
        .withColumn(result_col, col("_offer.result"))
        .drop("_offer")
    )


def version_as_of(
    versions: DataFrame, on: Keys, day: dt.date, tiebreaker: str, *values: ColumnOrName
) -> DataFrame:
    """Return ``values`` from each key's version with the latest ``valid_from`` on or before the fixed date ``day``."""
    return latest_per_key(
        versions.filter(col("valid_from") <= day),
        on,
        ["valid_from", tiebreaker],
        *values,
    )


def build_spans_from_starts(
    versions: DataFrame, on: Keys, tiebreaker: str, *values: ColumnOrName
) -> DataFrame:
    """Build ``Timeline`` spans with ``values`` from versions that are valid until the key's next ``valid_from``.

    Versions with the same start date are deduplicated, keeping the greatest ``tiebreaker``.
    """
    keys = as_key_list(on)
    starts = latest_per_key(
        versions.dropna(subset=[*keys, "valid_from"]),
        [*keys, "valid_from"],
        [tiebreaker],
        *values,
    )
    next_start = lead("valid_from").over(
        Window.partitionBy(*keys).orderBy("valid_from")
    )
    return starts.withColumn("_until", next_start).withColumnRenamed(
        "valid_from", "_from"
    )


def build_spans_from_intervals(versions: DataFrame, on: Keys, value: str) -> DataFrame:
    """Build ``Timeline`` spans with ``value`` from versions valid from ``valid_from`` to ``valid_to``, inclusive.

    A null ``valid_to`` is open-ended. Overlaps are resolved by latest start date, then greatest value. When the chosen
    version expires, an older one that is still valid applies again.
    """
    keys = as_key_list(on)
    start = col("valid_from")
    end = col("valid_to")
    deduplicated = (
        versions.withColumn("valid_to", coalesce(end, lit(dt.date.max)))
        .filter(start <= end)
        .groupBy(*keys, start, end)
        .agg(F.max(value).alias(value))
    )
    day_after_end = date_add(end, 1)
    null = lit(None)
    entries = (
        struct(low.alias("_low"), high.alias("_high"), payload.alias("_offer"))
        for low, high, payload in (
            (start, end, struct(start, value)),
            (start, start, null),
            (day_after_end, day_after_end, null),
        )
    )
    change_points = _best_at_points(
        deduplicated.select(*keys, inline(array(*entries))), keys, F.max
    )
    next_point = lead("_point").over(Window.partitionBy(*keys).orderBy("_point"))
    spans = change_points.select(
        *keys,
        col("_point").alias("_from"),
        next_point.alias("_until"),
        f"_offer.{value}",
    )
    return spans.dropna(subset=[value])


class Timeline:
    """Non-overlapping date spans per key, materialized once and indexed for repeated point-in-time lookups.

    A span covers ``[_from, _until)``; a null ``_until`` is open-ended. Most keys have only a few spans, so each row is
    compared with all of them. A skewed key's date range is split into roughly as many equal-width buckets as it has
    spans, and the bucket becomes part of the join key. This at most doubles its span count, and limits the comparisons
    per row to the bucket width in days (one, for daily versions).
    """

    def __init__(self, spans: DataFrame, on: Keys):
        self._keys = as_key_list(on)
        is_skewed = (
            count("*").over(Window.partitionBy(*self._keys)) > _SPAN_COUNT_THRESHOLD
        )
        spans, metrics = materialize_with_metrics(
            spans.withColumn("_is_busy", is_skewed),
            count=count("*"),
            busy=count_if("_is_busy"),
        )
        self._grids = (
            broadcast_if_small(self._fit_grids(spans.filter("_is_busy")))
            if metrics["busy"]
            else None
        )
        last_day = coalesce(date_sub("_until", 1), lit(dt.date.max))
        buckets = explode(sequence(self._bucket("_from"), self._bucket(last_day)))
        spans = self._with_buckets(spans.drop("_is_busy"), buckets)
        #: One row per span and ``_bucket`` that it overlaps.
        self.spans = (
            broadcast(spans) if metrics["count"] <= _BROADCAST_LIMIT_SPANS else spans
        )

    def bucketed(self, df: DataFrame, day: str) -> DataFrame:
        """Add the ``_bucket`` for each row's ``day``."""
        return self._with_buckets(df, self._bucket(day))

    def lookup(self, df: DataFrame, day: str) -> DataFrame:
        """Add the values of the key's span that contains each row's ``day``, or nulls if none matches."""
        in_span = (col(day) >= col("_from")) & (
            col("_until").isNull() | (col(day) < col("_until"))
        )
        joined = attach(
            self.bucketed(df, day), self.spans, [*self._keys, "_bucket"], where=in_span
        )
        return joined.drop("_from", "_until", "_bucket")

    def _fit_grids(self, busy: DataFrame) -> DataFrame:
        """Compute the date range and bucket width for each skewed key. Start dates are unique within a key."""
        starts = busy.groupBy(*self._keys).agg(
            sort_array(collect_list(unix_date("_from"))).alias("_starts")
        )
        first = element_at("_starts", _OUTLIER_STARTS + 1)
        last = element_at("_starts", -_OUTLIER_STARTS - 1)
        width = ceil((last - first + 1) / size("_starts"))
        grid = struct(first.alias("first"), last.alias("last"), width.alias("width"))
        return starts.select(*self._keys, grid.alias("_grid"))

    def _with_buckets(self, df: DataFrame, buckets: Column) -> DataFrame:
        if self._grids is None:
            return df.withColumn("_bucket", lit(0))
        return (
            attach(df, self._grids, self._keys)
            .withColumn("_bucket", buckets)
            .drop("_grid")
        )

    @staticmethod
    def _bucket(day: ColumnOrName) -> Column:
        """Return the bucket for ``day``, clamped to the key's ``_grid``. Keys without a grid use bucket 0."""
        offset = least(greatest(unix_date(day), "_grid.first"), "_grid.last") - col(
            "_grid.first"
        )
        return coalesce(call_function("div", offset, col("_grid.width")), lit(0))


def asof_join(
    df: DataFrame,
    day: str,
    versions: DataFrame,
    on: Keys,
    tiebreaker: str,
    *values: ColumnOrName,
) -> DataFrame:
    """Add ``values`` from the key's version with the latest ``valid_from`` on or before each row's ``day``."""
    return Timeline(
        build_spans_from_starts(versions, on, tiebreaker, *values), on
    ).lookup(df, day)


def interval_join(
    df: DataFrame, day: str, versions: DataFrame, on: Keys, how: str = "left"
) -> DataFrame:
    """Join each row to the versions effective on its ``day``.

    A version is valid from ``valid_from`` to ``valid_to``, inclusive; a null ``valid_to`` is open-ended. Where versions
    overlap, those with the latest start date apply, and each produces an output row. That start date is first resolved
    with a ``Timeline`` and used as a join key, so rows are never compared with versions that start on other dates.
    """
    keys = as_key_list(on)
    versions = versions.withColumn("valid_to", coalesce("valid_to", lit(dt.date.max)))
    versions = versions.filter(col("valid_from") <= col("valid_to"))
    timeline = Timeline(
        build_spans_from_intervals(
            versions.withColumn("_start", col("valid_from")), keys, "_start"
        ),
        keys,
    )
    with_start = timeline.lookup(df, day).withColumnRenamed("_start", "valid_from")
    not_expired = col(day) <= col("valid_to")
    return attach(with_start, versions, [*keys, "valid_from"], how, not_expired).drop(
        "valid_from", "valid_to"
    )


def aggregate_effective_versions(
    df: DataFrame, day: str, versions: DataFrame, on: Keys, value: str, agg_fn: Callable
) -> DataFrame:
    """Aggregate ``value`` over the effective versions for each key and ``day`` in ``df``.

    ``agg_fn`` is ``F.min`` or ``F.max``. Each distinct key and day is resolved once, regardless of its row count. Join
    the result back to ``df`` on key and day.
    """
    keys = as_key_list(on)
    distinct_versions = versions.groupBy(*keys, "valid_from", "valid_to").agg(
        agg_fn(value).alias(value)
    )
    effective_versions = interval_join(
        df.select(*keys, day).distinct(), day, distinct_versions, keys, "inner"
    )
    return effective_versions.groupBy(*keys, day).agg(agg_fn(value).alias(value))
