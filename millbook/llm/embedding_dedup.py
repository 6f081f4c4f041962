"""Near-duplicate detection for embeddings: binary codes prune most pairs, and the rest are verified exactly.

Vectors with the same label and dimension form a *pool*, or one pool per *part* if they fall into well-separated
clusters. Locality-sensitive hashing (LSH) with random hyperplanes through the pool's centre splits it into *cells*
(buckets) of constant mean size, using as many independent hash *tables* as the target recall requires, so the cost per
vector grows slowly with pool size. Oversized cells are split into blocks and compared in *tiles*, one per pair of
blocks. Only the codes are replicated to every table; a full vector is shuffled only to the tiles where the confidence
bounds cannot rule out all of its pairs. Pairs are aggregated within each tile, which returns one row per linked vector
with its link count and a representative of its local connected component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from millbook.functions.numbers import or_zero
from millbook.llm.arrays import binary_slices, flatten_bytes
from millbook.llm.components import connected_components, local_roots
from millbook.llm.corpus import checkpoint
from millbook.llm.cosine_search import NO_CELL, CosineSearch
from millbook.llm.vector_clusters import fit_centroids, assign_clusters
from millbook.operators.joins import attach
from millbook.operators.reshape import union_by_name
from millbook.sources.storage import broadcast_if_small

_LABEL_KEY = ["label", "dimension"]
_POOL_KEY = [*_LABEL_KEY, "part"]
_CELL_KEY = [*_POOL_KEY, "table", "cell"]
_TILE_KEY = [*_CELL_KEY, "low", "high"]
# Centres are summed in fixed point with this resolution, so the result doesn't depend on row order.
_CENTRE_UNIT = 2.0**-16
# Only labels larger than this many cells are clustered. Also the block size, in cells, for cluster assignment.
_CLUSTERED_CELLS = 16


def embedding_groups(
    vectors: DataFrame, search: CosineSearch = CosineSearch()
) -> DataFrame:
    """Group near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per input row.

    Two rows are linked if they have the same ``label`` and the double-precision cosine similarity of their
    ``embedding`` values meets the threshold. ``component_id`` is the smallest id in the connected component, and the
    row with that id is marked ``kept``. A row has no links if its id, label or vector is null, or if the vector is
    empty, all zeros or contains a null or non-finite value. Vectors of different dimensions are never linked. Duplicate
    rows are linked to each other. Other columns are ignored, and empty input gives empty output.

    Identical vectors are deduplicated and counted first. A large group of near-duplicates is spread across tiles, but
    counting its links still takes quadratic time. A large label's clusters are fitted on a sample of about
    ``search.sample_size`` vectors. All vectors are still searched, so the fit affects only performance.
    """
    embedding = col("embedding")
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & forall(embedding, lambda value: F.abs(value) < math.inf)
        & exists(embedding, lambda value: value != 0)
    ).eqNullSafe(True)
    df = vectors.select("vec_id", "label", "embedding")
    nodes = _deduplicate_vectors(df.filter(is_valid))

    tile_links = checkpoint(
        _link_in_tiles(_encode_vectors(_in_parts(nodes, search), search), search)
    )
    link_counts = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = (
        nodes.join(link_counts, "node", "left")
        .select(
            "node", "first_id", (or_zero("links") + col("copies") - 1).alias("n_links")
        )
        .filter("n_links > 0")
        .join(connected_components(tile_links.select("node", "root")), "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    groups = attach(
        linked_nodes,
        linked_nodes.groupBy("root").agg(F.min("first_id").alias("component_id")),
        "root",
    )
    groups = groups.join(nodes.select("node", "label", "embedding"), "node")
    return (
        union_by_name(
            [
                attach(
                    df.filter(is_valid), groups, ["label", "embedding"], salted=True
                ),
                df.filter(~is_valid),
            ]
        )
        .withColumns(
            {
                "n_links": or_zero("n_links"),
                "component_id": coalesce("component_id", "vec_id"),
            }
        )
        .selectExpr(
            "vec_id", "n_links", "component_id", "vec_id <=> component_id AS kept"
        )
    )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct label and vector, with its ``copies``, ``first_id`` and ``dimension``."""
    distinct = df.groupBy("label", "embedding").agg(
        count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    # Checkpoint to keep the generated ids stable. The results don't depend on their values.
    distinct = checkpoint(distinct.withColumn("node", monotonically_increasing_id()))
    return distinct.withColumn("dimension", size("embedding"))


def _in_parts(nodes: DataFrame, search: CosineSearch) -> DataFrame:
    """Return one row per node and assigned cluster (``part``), with a bitmask of the node's ``earlier_parts``."""

    def assign_parts(block: pa.Table, fitted: pa.Table) -> pa.Table:
        membership = np.zeros((0, 1), bool)
        if len(block):
            membership = assign_clusters(
                _unit_vectors(block["embedding"]),
                _to_matrix(fitted["centres"][0].values),
                search.reach,
            )
        row_idx, part = np.nonzero(membership)
        earlier_parts = (membership @ (1 << np.arange(membership.shape[1])))[
            row_idx
        ] & ((1 << part) - 1)
        block = block.drop_columns(["blocks", "block"]).take(row_idx)
        return block.append_column("part", pa.array(part)).append_column(
            "earlier_parts", pa.array(earlier_parts)
        )

    unclustered = nodes.withColumns(
        dict.fromkeys(["part", "earlier_parts"], lit(0).cast("long"))
    )
    clusters = checkpoint(_clustered_labels(nodes, search))
    if clusters.isEmpty():
        return unclustered
    joined = attach(
        nodes, broadcast_if_small(clusters.select(*_LABEL_KEY, "blocks")), _LABEL_KEY
    ).select(*nodes.columns, "blocks")
    blocks = joined.filter("blocks IS NOT NULL").withColumn(
        "block", pmod(xxhash64("node"), col("blocks"))
    )
    # Cogroup so that the centres are shuffled once per block rather than once per vector.
    centres = clusters.selectExpr(
        "label AS of_label", "dimension AS of_dimension", "centres", "blocks"
    )
    centres = centres.withColumn(
        "of_block", explode(sequence(lit(0), col("blocks") - 1))
    ).drop("blocks")
    cogrouped = blocks.groupBy(*_LABEL_KEY, "block").cogroup(
        centres.groupBy("of_label", "of_dimension", "of_block")
    )
    parts = union_by_name(
        [
            cogrouped.applyInArrow(assign_parts, unclustered.schema),
            joined.filter("blocks IS NULL").drop("blocks"),
        ]
    )
    return checkpoint(parts.fillna(0, ["part", "earlier_parts"]))


def _clustered_labels(nodes: DataFrame, search: CosineSearch) -> DataFrame:
    """Return the large labels that have multiple clusters, with their ``centres`` and number of ``blocks``."""

    def fit_clusters(sample: pa.Table) -> pa.Table:
        centres = fit_centroids(
            _unit_vectors(sample.sort_by("lot")["embedding"]), search.reach
        )
        label_row = sample.select([*_LABEL_KEY, "blocks"])[:1].append_column(
            "centres", pa.array([centres.tolist()])
        )
        return label_row[: int(len(centres) > 1)]

    sizes = nodes.groupBy(*_LABEL_KEY).agg(
        ceil(count("*") / (_CLUSTERED_CELLS * search.cell_size)).alias("blocks"),
        ceil(count("*") / search.sample_size).alias("stride"),
    )
    large_label_nodes = attach(
        nodes, broadcast_if_small(sizes.filter("blocks > 1")), _LABEL_KEY, "inner"
    )
    sample = large_label_nodes.withColumn("lot", xxhash64("embedding")).filter(
        "pmod(lot, stride) = 0"
    )
    schema = sizes.select(
        *_LABEL_KEY, "blocks", lit(None).cast("array<array<double>>").alias("centres")
    ).schema
    return (
        sample.select(*_LABEL_KEY, "blocks", "lot", "embedding")
        .groupBy(*_LABEL_KEY)
        .applyInArrow(fit_clusters, schema)
    )


def _encode_vectors(nodes: DataFrame, search: CosineSearch) -> DataFrame:
    """Add each node's binary ``code`` and LSH ``cells`` within its pool."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (dimension, planes), group in _group_batches(
            batches, "dimension", "planes"
        ):
            unit_vectors = _unit_vectors(group["embedding"])
            centres = _to_matrix(group["centre"]) if planes else np.zeros(dimension)
            codes = binary_slices(
                search.encode(unit_vectors, centres), np.arange(len(group) + 1)
            )
            cells = pa.ListArray.from_arrays(
                *search.cells(unit_vectors, centres, planes)
            )
            yield group.drop_columns(["planes", "centre"]).append_column(
                "code", codes
            ).append_column("cells", cells)

    joined = attach(
        nodes, broadcast_if_small(_large_pools(nodes, search.cell_size)), _POOL_KEY
    ).fillna(0, ["planes"])
    joined = joined.select(*nodes.columns, "planes", "centre")
    schema = (
        StructType(nodes.schema.fields[:])
        .add("code", "binary")
        .add("cells", ArrayType(LongType()))
    )
    return checkpoint(joined.mapInArrow(encode, schema))


def _large_pools(vectors: DataFrame, cell_size: int) -> DataFrame:
    """Return pools larger than one cell, with their hyperplanes per table (``planes``) and mean unit vector (``centre``)."""

    def sum_by_pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (dimension,), group in _group_batches(batches, "dimension"):
            group = group.sort_by("pool")
            _, starts, counts = np.unique(
                group["pool"], return_index=True, return_counts=True
            )
            sums = np.add.reduceat(
                np.rint(_unit_vectors(group["embedding"]) / _CENTRE_UNIT).astype(
                    np.int64
                ),
                starts,
            )
            sums = pa.ListArray.from_arrays(
                np.arange(len(starts) + 1) * dimension, sums.ravel()
            )
            yield group.select(_POOL_KEY).take(starts).append_column(
                "count", pa.array(counts)
            ).append_column("sums", sums)

    schema = (
        StructType(vectors.select(_POOL_KEY).schema.fields[:])
        .add("count", "long")
        .add("sums", ArrayType(LongType()))
    )
    partial_sums = vectors.select(
        *_POOL_KEY, "embedding", xxhash64("label", "part").alias("pool")
    ).mapInArrow(sum_by_pool, schema)
    pool_size = F.sum("count")
    return (
        partial_sums.select(
            *_POOL_KEY, "count", posexplode("sums").alias("axis", "sum")
        )
        .groupBy(*_POOL_KEY, "axis")
        .agg(
            ceil(log2(pool_size / cell_size)).alias("planes"),
            (F.sum("sum") * _CENTRE_UNIT / pool_size).alias("mean"),
        )
        .filter("planes > 0")
        .groupBy(*_POOL_KEY, "planes")
        .agg(sort_array(collect_list(struct("axis", "mean")))["mean"].alias("centre"))
    )


def _group_batches(
    batches: Iterator[pa.RecordBatch], *columns: str
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Group each batch by the given integer columns, yielding each key with its rows."""
    for batch in batches:
        keys = np.column_stack([batch[name] for name in columns])
        for key in np.unique(keys, axis=0):
            yield key.tolist(), batch.filter((keys == key).all(axis=1))


def _link_in_tiles(nodes: DataFrame, search: CosineSearch) -> DataFrame:
    """Return one row per tile and linked ``node``, with its number of ``links`` and its local component's ``root``."""
    members = nodes.select(
        *_POOL_KEY, "node", "code", posexplode("cells").alias("table", "cell")
    )
    members = members.filter(col("cell") != NO_CELL)
    sizes = members.groupBy(*_CELL_KEY).agg(
        ceil(count("*") / search.block_size).alias("blocks")
    )
    joined = members.join(
        broadcast_if_small(sizes.filter("blocks > 1")), _CELL_KEY, "left"
    ).fillna(1, ["blocks"])
    tiled = (
        joined.withColumn("block", pmod(xxhash64("node"), col("blocks")))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select(*_TILE_KEY, "block", "node", "code")
    )
    candidate_schema = tiled.drop("code").schema
    candidates = tiled.groupBy(*_TILE_KEY).applyInArrow(
        lambda tile: _candidate_rows(tile, search), candidate_schema
    )
    node_details = nodes.select(
        "node", "part", "earlier_parts", "copies", "embedding", "code", "cells"
    )
    enriched = attach(candidates, node_details, ["node", "part"], "inner")
    tiles = (
        enriched.withColumn("earlier_cells", F.slice("cells", 1, col("table")))
        .drop("cells")
        .groupBy(*_TILE_KEY)
    )
    return tiles.applyInArrow(
        lambda tile: _link_tile(tile, search), "node long, links long, root long"
    )


def _candidate_pairs(
    tile: pa.Table, search: CosineSearch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's low and high blocks (possibly the same) and a mask of unique candidate pairs."""
    dimension = tile["dimension"][0].as_py()
    codes = flatten_bytes(tile["code"])[0].view(search.record(dimension))
    low, high = (
        np.flatnonzero(tile["block"].to_numpy() == tile[side].to_numpy())
        for side in ("low", "high")
    )
    if np.array_equal(low, high):
        return low, high, np.triu(search.undecided(codes, codes, dimension), 1)
    return low, high, search.undecided(codes[low], codes[high], dimension)


def _candidate_rows(tile: pa.Table, search: CosineSearch) -> pa.Table:
    """Return the rows that appear in a candidate pair and therefore need their full vectors."""
    low, high, is_candidate = _candidate_pairs(tile, search)
    return tile.drop_columns("code").take(
        np.union1d(low[is_candidate.any(axis=1)], high[is_candidate.any(axis=0)])
    )


def _link_tile(tile: pa.Table, search: CosineSearch) -> pa.Table:
    nodes, copies, earlier_parts = (
        tile[name].to_numpy() for name in ("node", "copies", "earlier_parts")
    )
    vectors, norms = _scale_vectors(tile["embedding"])
    low, high, is_candidate = _candidate_pairs(tile, search)

    left, right = np.nonzero(is_candidate)
    left, right = low[left], high[right]
    # To avoid double counting, keep a pair only in its first shared part and the first table there in which it collides.
    if earlier_parts.any():
        is_new = earlier_parts[left] & earlier_parts[right] == 0
        left, right = left[is_new], right[is_new]
    for cells in _to_matrix(tile["earlier_cells"]).T:
        is_new = (cells[left] != cells[right]) | (cells[left] == NO_CELL)
        left, right = left[is_new], right[is_new]

    is_linked = (
        _inner_products(vectors, left, right) / (norms[left] * norms[right])
        >= search.threshold
    )
    left, right = left[is_linked], right[is_linked]
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    roots = nodes[local_roots(left, right, len(tile))]
    return pa.table({"node": nodes, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _inner_products(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the inner products of the given row pairs with one matrix multiplication over only the referenced rows."""
    in_left, in_right = (
        np.bincount(side, minlength=len(vectors)) > 0 for side in (left, right)
    )
    return (vectors[in_left] @ vectors[in_right].T)[
        in_left.cumsum()[left] - 1, in_right.cumsum()[right] - 1
    ]


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _scale_vectors(
    embeddings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled float64 vectors and their norms. Scaling by powers of two prevents overflow without rounding."""
    vectors = _to_matrix(embeddings).astype(np.float64)
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
    return vectors, np.linalg.norm(vectors, axis=1)


def _unit_vectors(embeddings: pa.Array) -> np.ndarray:
    vectors, norms = _scale_vectors(embeddings)
    return vectors / norms[:, None]
