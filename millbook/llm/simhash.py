"""Near-duplicate document detection using SimHash fingerprints, joined on pigeonhole blocks."""

from __future__ import annotations

from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from millbook.llm.arrays import as_bytes
from millbook.llm.components import connected_components
from millbook.llm.corpus import checkpoint, filter_by_keys, row_key
from millbook.operators.joins import attach

_SEED = 42
_SHINGLE_BATCH_SIZE = 60_000


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (long), ``component_id``, ``kept`` and ``row_key`` for each row of ``docs``.

    Fingerprints within a Hamming distance of ``max_distance`` are linked. ``component_id`` is the smallest id in the
    connected component, and that document is marked ``kept``. Null, empty and blank texts have fingerprint 0 and are
    linked like any other. Null ids sort last and ties are broken by text hash; rows with the same id and text count as
    one document and get the same result. Other columns are ignored, and empty input gives empty output.

    All shingles are used, regardless of text length. Fingerprints are deduplicated before the search, so exact
    duplicates add nothing to its cost.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in as_bytes(texts).to_pylist()],
            pa.int64(),
        )

    fingerprinted = checkpoint(
        docs.select(
            "doc_id", compute_fingerprints("text").alias("fingerprint"), row_key("text")
        )
    )
    sort_key = struct(col("doc_id").isNull(), "row_key")
    distinct = checkpoint(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("rank"))
    )
    roots = connected_components(
        find_near_duplicate_pairs(
            distinct.select("fingerprint"), max_distance, max_bucket
        )
    )

    with_roots = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    canonical_keys = with_roots.groupBy("root").agg(
        F.min("rank")["row_key"].alias("first")
    )
    groups = attach(with_roots, canonical_keys, "root").select("fingerprint", "first")
    return attach(fingerprinted, groups, "fingerprint", salted=True).select(
        "doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (col("row_key") == col("first")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row of ``docs`` per ``simhash_groups`` component, with all columns unchanged."""
    row_counts = simhash_groups(docs, **options).groupBy("row_key", "kept").count()
    duplicate_keys = checkpoint(row_counts.filter(~col("kept") | (col("count") > 1)))
    unique_docs = filter_by_keys(docs, row_key("text"), duplicate_keys, "left_anti")
    keys_to_deduplicate = duplicate_keys.filter("kept")
    if keys_to_deduplicate.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_keys(
            docs, row_key("text"), keys_to_deduplicate, "left_semi"
        ).dropDuplicates(["doc_id", "text"])
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash as a signed 64-bit integer: the bits set in over half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text shorter than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        shifted = (
            words[start + shift : start + shift + _SHINGLE_BATCH_SIZE]
            for shift in range(width)
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket: int = 512
) -> DataFrame:
    """Return every pair ``low < high`` of distinct ``fingerprint`` values within ``max_distance`` bits, at least once.

    When split into ``max_distance + 1`` blocks, two such fingerprints match on at least one block, so fingerprints are
    bucketed by block and only compared within a bucket. A bucket with more than ``max_bucket`` members is split again
    on its remaining bits before the join. This bounds the comparisons per row at any scale or skew and misses no pairs.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    n_blocks, free_bits = max(max_distance + 1, 2), 64
    oversized = fingerprints.select(
        "fingerprint", lit(0).alias("bucket"), col("fingerprint").alias("rest")
    )
    small_buckets = []
    while not (small_buckets and oversized.isEmpty()):
        width = free_bits // n_blocks
        free_bits -= width
        entries = oversized.select(
            "fingerprint",
            inline(array(*(_refine_bucket(i, width) for i in range(n_blocks)))),
        )
        # A bucket with fewer free bits than blocks cannot be split further, but it is also necessarily small.
        oversized_counts = (
            entries.groupBy("bucket")
            .count()
            .filter((col("count") > max_bucket) & lit(free_bits >= n_blocks))
        )
        entries = checkpoint(attach(entries, oversized_counts, "bucket"))
        small_buckets.append(
            entries.filter(col("count").isNull()).select("bucket", "fingerprint")
        )
        oversized = entries.filter(col("count").isNotNull())

    members = reduce(DataFrame.union, small_buckets)
    low, high = col("low"), col("high")
    pairs = members.toDF("bucket", "low").join(members.toDF("bucket", "high"), "bucket")
    return pairs.filter(
        (low < high) & (bit_count(low.bitwiseXOR(high)) <= max_distance)
    ).select(low, high)


def _refine_bucket(block_index: int, width: int) -> Column:
    """Return a struct with one block of ``rest`` hashed into ``bucket`` and removed from ``rest``."""
    remaining_bits = col("rest")
    start = block_index * width
    block = shiftrightunsigned(remaining_bits, start).bitwiseAND((1 << width) - 1)
    high_bits = shiftleft(
        shiftrightunsigned(shiftrightunsigned(remaining_bits, start), width), start
    )
    return struct(
        xxhash64("bucket", lit(block_index), block).alias("bucket"),
        high_bits.bitwiseOR(remaining_bits.bitwiseAND((1 << start) - 1)).alias("rest"),
    )
