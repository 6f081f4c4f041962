"""Equi-join lookups that do not fan out their input rows."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    getbit,
    isnotnull,
    lit,
    named_struct,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from millbook.functions import ColumnOrName, bigint_array
from millbook.functions.aggregates import last_by
from millbook.functions.text import or_empty
from millbook.sources.storage import materialize

Keys = str | Sequence[str]

_ROUTE = "_route"

# Fraction of rows that makes a key hot. Salting adds at most _MAX_SALTS / _HOT_KEY_FRACTION rows to the right side.
_HOT_KEY_FRACTION = 0.01
_MAX_SALTS = 1000

# Bitmap size in 64-bit words. Only non-zero words are stored; a full bitmap would be about a 100 MB broadcast.
_BITMAP_WORDS = 1 << 21


def as_key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def attach(
    rows: DataFrame,
    per_key: DataFrame,
    on: Keys,
    how: str = "left",
    where: Column | None = None,
    salted: bool = False,
    spread_by: str | None = None,
) -> DataFrame:
    """Join potentially skewed detail rows to a DataFrame with few rows per key.

    Adaptive query execution splits a hot key across tasks only if neither of the join's shuffles is shared. An adjacent
    aggregation on the same key would share one, leaving the hot key in a single task. Adding a hash of the key to the
    join condition gives the join its own shuffles. A side found to be small at runtime is still broadcast.

    Spark measures skew in compressed bytes, so it misses large groups of identical rows. Set ``salted`` if ``rows`` may
    contain them: an extra pass finds the hot keys, and only those are salted and have their matches replicated.

    Rows with a null key never match, but would all be shuffled to one task. If they are common, set ``spread_by`` to a
    high-cardinality column to distribute them.

    ``where`` is an additional join condition. The key columns must have the same types on both sides.
    """
    keys = as_key_list(on)
    left_hash = right_hash = key_hash = xxhash64(*keys)
    if salted:
        # At most 1 / _HOT_KEY_FRACTION keys. Collect them once, because both sides must use the same set.
        hot_keys = (
            rows.select(key_hash.alias(_ROUTE))
            .freqItems([_ROUTE], _HOT_KEY_FRACTION)
            .first()[0]
        )
        partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_salts = when(
            array_contains(bigint_array(hot_keys), key_hash),
            min(partitions, _MAX_SALTS),
        ).otherwise(1)
        left_hash = key_hash.bitwiseXOR(pmod(spark_partition_id(), n_salts))
        right_hash = explode(
            transform(
                sequence(lit(0), n_salts - 1), lambda salt: key_hash.bitwiseXOR(salt)
            )
        )
    if spread_by:
        has_key = reduce(operator.and_, map(isnotnull, keys))
        left_hash = when(has_key, left_hash).otherwise(xxhash64(spread_by))

    right_aliases = {key: f"_their_{key}" for key in [*keys, _ROUTE]}
    conditions = [col(key) == col(alias) for key, alias in right_aliases.items()]
    return (
        rows.withColumn(_ROUTE, left_hash)
        .join(
            per_key.withColumn(_ROUTE, right_hash).withColumnsRenamed(right_aliases),
            conditions if where is None else [*conditions, where],
            how,
        )
        .drop(_ROUTE, *right_aliases.values())
    )


def join_aggregates(
    spine: DataFrame, aggregates: Sequence[DataFrame], on: Keys
) -> DataFrame:
    """Left-join ``aggregates``, each with one row per key, to ``spine`` and fill their numeric nulls with 0.

    Each aggregate is already partitioned by its grouping key, so the joins add no extra shuffle.
    """
    keys = as_key_list(on)
    for agg_df in aggregates:
        spine = spine.join(agg_df, keys, "left")
    return spine.fillna(
        0,
        [name for agg_df in aggregates for name in agg_df.columns if name not in keys],
    )


def upsert_by_key(
    rows: DataFrame, batch: DataFrame, on: Keys, is_small: bool = False
) -> DataFrame:
    """Upsert ``batch`` into ``rows``, replacing all rows with a matching key. Key comparison is null-safe.

    Set ``is_small`` if the batch is known to be small. Its keys are then broadcast, avoiding the extra salting pass.
    """
    key = struct(*as_key_list(on))
    batch_keys = batch.select(key.alias("_key")).distinct()
    batch_keys = broadcast(batch_keys) if is_small else batch_keys
    unmatched_df = attach(
        rows.withColumn("_key", key),
        batch_keys,
        "_key",
        "left_anti",
        salted=not is_small,
    )
    return unmatched_df.drop("_key").unionByName(batch)


def flag_member(
    rows: DataFrame,
    members: DataFrame,
    on: Keys,
    flag: str,
    spread_by: str | None = None,
) -> DataFrame:
    """Add a boolean column ``flag`` indicating whether the row's key is in ``members``, which must have unique keys."""
    keys = as_key_list(on)
    flagged = members.select(*keys, lit(True).alias(flag))
    return attach(rows, flagged, keys, spread_by=spread_by).fillna(False, [flag])


def flag_possible_member(
    rows: DataFrame, members: DataFrame, on: Keys, flag: str
) -> DataFrame:
    """Add a boolean column ``flag`` indicating whether the row's key may be in ``members``, without shuffling ``rows``.

    Broadcasts a fixed-size, single-hash Bloom filter. There are no false negatives; more members only raise the false
    positive rate.
    """
    key_hash = xxhash64(*as_key_list(on))
    word = pmod(key_hash, _BITMAP_WORDS).alias("_word")
    bit = shiftrightunsigned(key_hash, 58).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit)
    bitmap = broadcast(
        materialize(members.groupBy(word).agg(bit_or(mask).alias("_bits")))
    )
    joined_df = rows.select("*", word).join(bitmap, "_word", "left")
    return joined_df.withColumn(flag, getbit("_bits", bit).eqNullSafe(1)).drop(
        "_word", "_bits"
    )


def latest_per_key(
    rows: DataFrame, on: Keys, order: Sequence[ColumnOrName], *values: ColumnOrName
) -> DataFrame:
    """Return one row per key, with ``values`` from the latest row by ``order``.

    Uses an aggregate rather than a ranking window, so hot keys are reduced before the shuffle.
    """
    keys = as_key_list(on)
    return (
        rows.groupBy(*keys)
        .agg(last_by(struct(*values), *order).alias("_latest"))
        .select(*keys, "_latest.*")
    )


def latest_with_ties(rows: DataFrame, on: Keys, ts_col: str) -> DataFrame:
    """Return all rows at each key's latest non-null ``ts_col``. Unlike a ranking window, ties stay distributed."""
    keys = as_key_list(on)
    return attach(
        rows,
        rows.groupBy(*keys).agg(F.max(ts_col).alias(ts_col)),
        [*keys, ts_col],
        "left_semi",
        salted=True,
    )


def union_with_fallback(primary: DataFrame, fallback: DataFrame, on: Keys) -> DataFrame:
    """Union ``primary`` with the rows of ``fallback`` whose keys are not in ``primary``."""
    return primary.unionByName(fallback.join(primary, as_key_list(on), "left_anti"))


def explode_join_keys(df: DataFrame, key: str, *cols: str) -> DataFrame:
    """Explode the distinct non-null values of ``cols`` into ``key``, turning an OR condition into an equi-join."""
    return df.withColumn(key, explode(array_distinct(array_compact(array(*cols)))))


def lookup_code_names(
    rows: DataFrame,
    codes: DataFrame,
    lookups: Mapping[str, tuple[str, ColumnOrName]],
    hint: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Resolve several code columns to names using one lookup table of ``kind``, ``code`` and ``name``.

    ``lookups`` maps each output column to a kind and a source code column. All joins share the same right side, so
    Spark builds it only once. ``hint`` can mark that side for broadcast.
    """
    filtered_codes = codes.filter(
        col("kind").isin([kind for kind, _ in lookups.values()])
    )
    names = filtered_codes.select(
        struct("kind", "code").alias("_role"), col("name").alias("_name")
    )
    for output_col, (kind, code) in lookups.items():
        join_key = named_struct(lit("kind"), lit(kind), lit("code"), code)
        rows = rows.join(
            hint(names) if hint else names, col("_role") == join_key, "left"
        )
        rows = rows.withColumnRenamed("_name", output_col).drop("_role")
    return rows


def lookup_with_fallback(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    sub_key: str,
    order: Sequence[ColumnOrName],
    *values: ColumnOrName,
) -> DataFrame:
    """Look up ``values`` by key and sub-key, falling back to the key's entry with a blank sub-key.

    Among equally specific entries, the latest by ``order`` is used. ``is_exact`` is true for an exact match and false
    for a fallback. If neither matches, it is null, as are the values.
    """
    latest_df = (
        lookup_df.withColumn(sub_key, or_empty(sub_key))
        .withColumn("is_exact", col(sub_key) != "")
        .groupBy(key, sub_key)
        .agg(last_by(struct("is_exact", *values), *order).alias("_entry"))
    )
    exact_df = latest_df.filter(col(sub_key) != "").withColumnRenamed(
        "_entry", "_exact"
    )
    wildcard_df = latest_df.filter(col(sub_key) == "").select(
        key, col("_entry").alias("_wildcard")
    )
    joined_df = attach(attach(rows, exact_df, [key, sub_key]), wildcard_df, key)
    return joined_df.withColumn("_entry", coalesce("_exact", "_wildcard")).select(
        *rows.columns, "_entry.*"
    )
