"""Build a trie of conversation prefixes and count the tokens that prefix caching would save.

Each prefix is identified by a 128-bit digest. Most conversations diverge from all others within one or two turns. A
count-min sketch finds that point: a prefix with an estimated count of one is unique, as is the whole *tail* after it.
Tail nodes are built within their partitions, and only the prefixes before them are shuffled and aggregated exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bool_and,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    monotonically_increasing_id,
    sha2,
    shiftright,
    sort_array,
    struct,
    when,
)

from millbook.functions.text import or_empty
from millbook.llm.arrays import sizes_to_offsets
from millbook.llm.corpus import share
from millbook.llm.count_min import DIGEST_BYTES, CountMinSketch
from millbook.operators.joins import attach
from millbook.operators.reshape import union_by_name
from millbook.sources.storage import materialize

_PATH_TYPE = pa.list_(pa.struct({"prefix": pa.binary(), "n_words": pa.int64()}))
# Ids that differ only in this many low-order bits are collected into the same block.
_ID_BLOCK_BITS = 14


@dataclass(frozen=True)
class PrefixTrie:
    """Trie of conversation prefixes. A node's members are the conversations that start with its prefix.

    ``nodes`` has one row per distinct prefix:

    - ``prefix``: the prefix digest. ``depth``: the number of turns. ``n_words``: the word count of the last turn.
    - ``conv_id``: the minimum member id, for looking up the turns. ``parent_conv_id``: the parent's ``conv_id``.
    - ``n_convs``: the member count. ``n_ends``: the number of members that end at this node.
    - ``n_children``: the child count. ``n_leaves``: the leaf count of the subtree, including the node itself.
    - ``saved_tokens``: ``(n_convs - 1) * n_words``, summed over the subtree.

    ``endings`` maps each ``conv_id`` to its final ``prefix`` and flags whether that prefix ``may_be_shared``.
    """

    nodes: DataFrame
    endings: DataFrame


def collect_turns(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Group by ``extra_keys`` and ``conv_id``, collecting ``turn``, ``role`` and ``text`` into the array ``turns``.

    Turns are sorted by turn number (nulls first), then role and text. Null roles and texts become empty strings,
    duplicate rows are kept as separate turns, and rows with a null id form one conversation. Other columns are ignored.
    """
    turn = struct(
        "turn", or_empty("role").alias("role"), or_empty("text").alias("text")
    )
    return df.groupBy(*extra_keys, "conv_id").agg(
        sort_array(collect_list(turn)).alias("turns")
    )


def prefix_trie(
    conversations: DataFrame, max_sketch_bytes: int = 64 << 20
) -> PrefixTrie:
    """Build a prefix trie from ``conv_id`` and ``turns``, an array of structs with ``role`` and ``text``.

    Every row is a member of the root, including rows with null or empty turns and null or duplicate ids. Null roles and
    texts are treated as empty, and texts are compared in full. Other columns are ignored. Empty input produces no nodes.

    The sketch is broadcast and capped at ``max_sketch_bytes``. If the turn count exceeds that value, fewer unique tails
    are detected and more digests are shuffled, but the result is unchanged.
    """
    path_udf = arrow_udf(
        _compute_prefix_paths, "array<struct<prefix: binary, n_words: long>>"
    )
    path = path_udf(
        *(col(f"turns.{field}").cast("array<binary>") for field in ("role", "text"))
    )
    paths = conversations.select(
        "conv_id", monotonically_increasing_id().alias("member"), path.alias("path")
    )
    paths = materialize(_with_tail_depth(materialize(paths), max_sketch_bytes))

    grouped = materialize(_grouped_nodes(paths))
    tails = _tail_nodes(paths)
    parents = grouped.selectExpr("prefix AS parent", "conv_id AS parent_conv_id")
    joined_nodes = attach(
        union_by_name([grouped, tails.filter("is_first")]),
        parents,
        "parent",
        salted=True,
    )
    tail_descendants = tails.filter("NOT is_first").withColumn(
        "parent_conv_id", col("conv_id")
    )
    return PrefixTrie(
        union_by_name([joined_nodes, tail_descendants]).drop("parent", "is_first"),
        paths.selectExpr(
            "conv_id",
            "element_at(path, -1).prefix AS prefix",
            "tail = size(path) AS may_be_shared",
        ),
    )


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the hash of the sorted, comma-joined, non-null ids ending at each node.

    Ids of large duplicate groups are collected in blocks across many tasks, and the blocks are hashed incrementally.
    """
    digests = (
        trie.endings.filter("may_be_shared AND conv_id IS NOT NULL")
        .groupBy("prefix", shiftright("conv_id", _ID_BLOCK_BITS).alias("block"))
        .agg(
            array_join(
                sort_array(collect_list("conv_id")).cast("array<string>"), ","
            ).alias("ids")
        )
        .repartition("prefix")
        .sortWithinPartitions("prefix", "block")
        .mapInArrow(_hash_blocks, "prefix binary, ends_sha256 string")
    )
    shared_nodes = trie.nodes.filter("n_convs > 1").join(digests, "prefix", "left")
    ending_id = when(col("n_ends") > 0, col("conv_id").cast("string"))
    singleton_nodes = trie.nodes.filter("n_convs = 1").withColumn(
        "ends_sha256", sha2(ending_id, 256)
    )
    return union_by_name([shared_nodes, singleton_nodes]).fillna(
        hashlib.sha256().hexdigest(), ["ends_sha256"]
    )


def _compute_prefix_paths(roles: pa.Array, texts: pa.Array) -> pa.Array:
    """Return the digest and last-turn word count of each conversation's prefixes, starting with the empty prefix."""
    paths = []
    for conv_roles, conv_texts in zip(roles, texts):
        hasher = hashlib.blake2b(digest_size=DIGEST_BYTES)
        path = [(hasher.digest(), 0)]
        for role, text in zip(conv_roles.as_py() or (), conv_texts.as_py() or ()):
            role, text = role or b"", text or b""
            hasher.update(b"%d:%d:%b%b" % (len(role), len(text), role, text))
            path.append((hasher.digest(), len(text.split())))
        paths.append(path)
    return pa.array(paths, _PATH_TYPE)


def _with_tail_depth(paths: DataFrame, max_sketch_bytes: int) -> DataFrame:
    """Add ``tail``, the depth of the first prefix known to be unique, or the path length if there is none."""
    sketch = share(
        paths.sparkSession, CountMinSketch.of(paths, "path.prefix", max_sketch_bytes)
    )

    @arrow_udf("int")
    def find_first_singleton(prefixes: pa.Array) -> pa.Array:
        offsets = sizes_to_offsets(prefixes.value_lengths().to_numpy())
        singletons = np.append(
            np.flatnonzero(~sketch.value.may_repeat(prefixes.flatten())), offsets[-1]
        )
        first_idx = np.minimum(
            singletons[np.searchsorted(singletons, offsets[:-1])], offsets[1:]
        )
        return pa.array(first_idx - offsets[:-1], pa.int32())

    return paths.withColumn("tail", find_first_singleton("path.prefix"))


def _tail_nodes(paths: DataFrame) -> DataFrame:
    """Build the nodes of all unique tails. The node flagged ``is_first`` is a child of the grouped node ``parent``."""
    exploded = paths.selectExpr(
        "conv_id",
        "tail",
        "size(path) - 1 AS n_turns",
        "get(path, tail - 1).prefix AS parent",
        "posexplode(path) AS (depth, step)",
    )
    is_end = col("depth") == col("n_turns")
    return exploded.filter("depth >= tail").select(
        "step.*",
        "parent",
        "depth",
        "conv_id",
        lit(1).alias("n_convs"),
        is_end.cast("long").alias("n_ends"),
        (~is_end).cast("long").alias("n_children"),
        lit(1).alias("n_leaves"),
        lit(0).alias("saved_tokens"),
        (col("depth") == col("tail")).alias("is_first"),
    )


def _grouped_nodes(paths: DataFrame) -> DataFrame:
    """Aggregate the prefixes before the tails into nodes, each with the digest of its ``parent``.

    Subtree totals are computed without a pass per level. Each node's metrics are assigned to a single member and
    accumulated up that member's path, so every ancestor counts them exactly once. Both aggregations use map-side
    combining, regardless of prefix skew.
    """
    exploded = paths.selectExpr(
        "member",
        "conv_id",
        "tail",
        "size(path) - 1 AS n_turns",
        "posexplode(slice(path, 1, tail)) AS (depth, step)",
    ).selectExpr(
        "member",
        "conv_id",
        "depth",
        "step.*",
        "depth = n_turns AS is_end",
        "tail <= n_turns AS has_tail",
        "depth = tail - 1 AS is_deepest",
    )
    node_metrics = exploded.groupBy("prefix", "depth").agg(
        F.min("member").alias("member"),
        bool_and("is_end").alias("is_leaf"),
        ((count("*") - 1) * F.max("n_words")).alias("saved"),
    )
    bottom_up_window = Window.partitionBy("member").orderBy(desc("depth"))
    window_cols = {
        "leaves_below": count_if("is_leaf").over(bottom_up_window),
        "saved_below": F.sum("saved").over(bottom_up_window),
        "children": count("saved").over(bottom_up_window.rangeBetween(-1, -1)),
        "parent": F.max("prefix").over(bottom_up_window.rangeBetween(1, 1)),
    }
    return (
        union_by_name([exploded, node_metrics.drop("prefix")])
        .withColumns(window_cols)
        .filter("prefix IS NOT NULL")
        .groupBy(
            "prefix", "n_words", "parent", col("depth").cast("long").alias("depth")
        )
        .agg(
            F.min("conv_id").alias("conv_id"),
            count("*").alias("n_convs"),
            count_if("is_end").alias("n_ends"),
            (F.sum("children") + count_if(col("has_tail") & col("is_deepest"))).alias(
                "n_children"
            ),
            (F.sum("leaves_below") + count_if("has_tail")).alias("n_leaves"),
            F.sum("saved_below").alias("saved_tokens"),
        )
    )


def _hash_blocks(
    batches: Iterator[pa.RecordBatch], batch_rows: int = 10_000
) -> Iterator[pa.RecordBatch]:
    blocks = (
        block
        for batch in batches
        for block in zip(batch["prefix"].to_pylist(), batch["ids"].to_pylist())
    )
    output_rows = []
    for prefix, prefix_blocks in groupby(blocks, itemgetter(0)):
        hasher = hashlib.sha256(next(prefix_blocks)[1].encode())
        for _, ids in prefix_blocks:
            hasher.update(f",{ids}".encode())
        output_rows.append({"prefix": prefix, "ends_sha256": hasher.hexdigest()})
        if len(output_rows) == batch_rows:
            yield pa.RecordBatch.from_pylist(output_rows)
            output_rows = []
    if output_rows:
        yield pa.RecordBatch.from_pylist(output_rows)
