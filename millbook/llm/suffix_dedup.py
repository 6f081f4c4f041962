"""Exact substring deduplication using suffix arrays over shards of the corpus.

A single suffix array over the whole corpus would require a global sort of every byte. Instead, each window of the
target length is assigned an *anchor*, its minimizer: the minimum hash of its shorter substrings. Identical windows have
identical anchors, so sharding by anchor co-locates all occurrences of a window. Consecutive windows usually share an
anchor and are grouped into one *passage*. Passages are initially represented by a 128-bit digest, so bytes are shuffled
only once per distinct passage, and only if another passage has the same anchor.

Adjacent passages overlap in most of their bytes. Anchors whose first occurrences are close together therefore share a
locality key, ``home``, which maps them to the same shard. There, the passages of a text are contiguous again and their
overlapping bytes are sorted only once.

The same suffix arrays serve multiple window lengths. A longer window is assigned to the same passage as its prefix of
the shortest length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    floor,
    get,
    inline,
    lead,
    least,
    lit,
    log,
    md5,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_128_digest

from millbook.functions.text import or_empty
from millbook.llm.arrays import RollingHash, flatten_bytes, ranges
from millbook.llm.corpus import checkpoint, pack_other_columns
from millbook.llm.suffix_array import permuted_common_prefixes, suffix_array
from millbook.operators.joins import attach

# Number of windows hashed per block, chosen so that the arrays fit in the CPU cache.
_BLOCK_SIZE = 1 << 15
# Anchors are bucketed by passage count on a log scale with this base.
_CROWD_STEP = 8
_PASSAGE_SCHEMA = "key binary, copies int, anchor long, offset int, windows int, size int, digest binary"
_RANGE_SCHEMA = "key binary, length int, start int, end int"


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 400,
    flag_length: int | None = None,
    shard_bytes: int = 1 << 20,
    max_passages: int = 3000,
) -> DataFrame:
    """Remove from each UTF-8 ``text`` all bytes covered by a ``length``-byte substring that occurs more than once.

    Adds ``spans``, the maximal removed ranges as byte offsets ``start`` and exclusive ``end``, and ``kept_bytes``,
    which may contain partial characters. Existing columns with those names are replaced and all others are preserved.
    Every occurrence is removed, including overlapping ones and those within a single document, but matches never cross
    document boundaries. Null text is treated as empty, and a duplicate row counts as another occurrence. IDs may be
    null or duplicated, and empty input returns no rows. Long texts are searched in full, across multiple shards.

    If ``flag_length`` is set, the ranges covered by duplicate substrings of that length are added as ``flagged_spans``.
    They are for review only and do not affect what is removed.

    ``shard_bytes`` is the average shard size. An anchor with more than ``max_passages`` distinct passages is split
    using longer anchors. Neither setting affects the result.
    """
    span_lengths = {"spans": length} | (
        {} if flag_length is None else {"flagged_spans": flag_length}
    )
    lengths = sorted(set(span_lengths.values()))
    if lengths[0] < 2:
        raise ValueError("lengths must be at least 2")
    key = unhex(md5(concat_ws(":", "doc_id", xxhash64("text"))))
    keyed_docs = docs.select(
        pack_other_columns(docs, [*span_lengths, "kept_bytes"]), key.alias("key")
    )
    data = or_empty("row.text").cast("binary")

    texts = keyed_docs.select("key", data.alias("data"), lit(1).alias("copies"))
    search = _RepeatSearch(lengths, shard_bytes, max_passages)
    matches = search.ranges(texts, math.ceil(lengths[0] / 4))
    spans = {
        name: when(col("length") == size, struct("start", "end"))
        for name, size in span_lengths.items()
    }
    span_aggs = (
        sort_array(collect_list(span)).alias(name) for name, span in spans.items()
    )
    matches = checkpoint(matches.groupBy("key").agg(*span_aggs))

    def slice_data(start: Column, end: Column) -> Column:
        return substring("data", start + 1, end - start).cast("string")

    segments = zip_with(
        array_prepend("spans.end", 0),
        array_append("spans.start", F.length("data")),
        slice_data,
    )
    return (
        attach(keyed_docs, matches, "key")
        .withColumns(
            {name: coalesce(name, array()) for name in span_lengths} | {"data": data}
        )
        .withColumn("kept_bytes", array_join(segments, "").cast("binary"))
        .select("row.*", *span_lengths, "kept_bytes")
    )


@dataclass(frozen=True)
class _RepeatSearch:
    """Finds duplicate windows of the given ascending ``lengths`` in rows of ``key``, binary ``data`` and ``copies``."""

    lengths: Sequence[int]
    shard_bytes: int
    max_passages: int

    def ranges(self, texts: DataFrame, anchor_length: int) -> DataFrame:
        """Return ``key``, ``start`` and ``end`` of the ranges covered by duplicate windows of each ``length``.

        Identical passages are deduplicated and counted, and their matches are joined back to every occurrence.
        """
        texts = texts.filter(F.length("data") >= self.lengths[0])
        locate = partial(
            _locate_passages, lengths=self.lengths, anchor_length=anchor_length
        )
        occurrences = checkpoint(texts.mapInArrow(locate, _PASSAGE_SCHEMA))
        repeated_anchors = (
            occurrences.groupBy("anchor")
            .agg(F.sum("copies").alias("total"))
            .filter("total > 1")
        )
        occurrences = checkpoint(
            attach(occurrences, repeated_anchors, "anchor", "left_semi")
        )

        copies = least(F.sum("copies"), lit(2)).cast("int").alias("copies")
        first = F.min(struct("key", "offset")).alias("first")
        passages = checkpoint(
            occurrences.groupBy("anchor", "digest", "windows", "size").agg(
                copies, first
            )
        )
        passages = checkpoint(attach(passages, self._homes(passages), "anchor"))
        search_results = self._search(
            self._with_bytes(passages.filter("count > 1"), texts), anchor_length
        )
        passage_ranges = self._whole(passages.filter("count = 1")).union(search_results)
        matches = attach(
            occurrences.select("key", "digest", "offset"),
            passage_ranges,
            "digest",
            "inner",
        )
        return _merge_ranges(
            matches.selectExpr(
                "key", "length", "offset + start AS start", "offset + end AS end"
            )
        )

    def _homes(self, passages: DataFrame) -> DataFrame:
        """Return each ``anchor`` with its distinct passage ``count`` and ``home``, a hashed region of its first text.

        Anchors with more passages get shorter regions, which limits the data per ``home`` to about one shard.
        """
        count = col("count")
        count_bucket = F.pow(lit(_CROWD_STEP), ceil(log(float(_CROWD_STEP), count)))
        region = floor(col("first.offset") * count_bucket / self.shard_bytes)
        locality_key = xxhash64(
            "first.key", count_bucket, region, count > self.max_passages
        )
        anchors = passages.groupBy("anchor").agg(
            F.count("*").alias("count"), F.min("first").alias("first")
        )
        return anchors.select("anchor", "count", locality_key.alias("home"))

    def _with_bytes(self, passages: DataFrame, texts: DataFrame) -> DataFrame:
        """Return distinct passages with their digest as ``key`` and ``data`` from the first ``text`` containing them.

        The data is truncated at the next passage with the same text and ``home``, unless the anchor must be split.
        """
        location = struct(
            "home",
            "first.offset",
            col("digest").alias("key"),
            "count",
            "copies",
            "windows",
            "size",
        )
        locations_by_text = passages.groupBy("first.key").agg(
            sort_array(collect_list(location)).alias("places")
        )

        def extract(data: Column, loc: Column, index: Column) -> Column:
            next_loc = get("places", index + 1)
            can_truncate = (next_loc["home"] == loc["home"]) & (
                loc["count"] <= self.max_passages
            )
            size = least(
                loc["size"], when(can_truncate, next_loc["offset"] - loc["offset"])
            )
            return loc.withField("data", substring(data, loc["offset"] + 1, size))

        # Bind the text to a lambda argument so it is copied out of its row once rather than once per passage.
        slices = transform(
            array("data"),
            lambda data: transform("places", lambda loc, i: extract(data, loc, i)),
        )
        source_texts = attach(texts, locations_by_text, "key", "inner")
        return checkpoint(
            source_texts.select(col("key").alias("text"), inline(flatten(slices)))
        )

    def _whole(self, passages: DataFrame) -> DataFrame:
        """Return ranges for passages that share their anchor with no other passage, and so only repeat in full."""
        exploded = passages.withColumn("length", explode(lit(self.lengths))).filter(
            "length <= size"
        )
        return exploded.selectExpr(
            "digest", "length", "0 AS start", "least(size, windows + length - 1) AS end"
        )

    def _search(self, passages: DataFrame, anchor_length: int) -> DataFrame:
        """Find duplicate ranges in distinct passages, where ``count`` is the number of passages sharing the anchor.

        Passages of skewed anchors that do not fit in one shard are searched recursively as texts, one length at a time
        and with a longer anchor. The recursion terminates because an anchor as long as its window has only one passage.
        """
        skewed, regular = (
            passages.filter(f"count {op} {self.max_passages}") for op in (">", "<=")
        )
        if anchor_length == self.lengths[-1] or skewed.isEmpty():
            return self._sort_shards(passages)
        skewed = checkpoint(skewed)
        matches = self._sort_shards(regular)
        for length in self.lengths:
            texts = skewed.select(
                "key",
                substring("data", 1, col("windows") + (length - 1)).alias("data"),
                "copies",
            )
            next_anchor_length = min(
                size for size in (length - length // 12, length) if size > anchor_length
            )
            matches = matches.union(
                replace(self, lengths=[length]).ranges(texts, next_anchor_length)
            )
        return matches

    def _sort_shards(self, passages: DataFrame) -> DataFrame:
        num_shards = (
            passages.agg(F.sum(F.length("data"))).first()[0] or 0
        ) // self.shard_bytes + 1
        # Suffix sorting is expensive per byte, so partitions must not be coalesced by size.
        num_tasks = min(
            num_shards,
            int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        sharded = passages.withColumn(
            "shard", pmod("home", lit(num_shards))
        ).repartitionByRange(num_tasks, "shard")
        lengths = self.lengths
        return sharded.groupBy("shard").applyInArrow(
            lambda shard: _repeated_ranges(shard, lengths), _RANGE_SCHEMA
        )


def _merge_ranges(ranges_df: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping ranges for each ``key`` and ``length``."""
    window = Window.partitionBy("key", "length").orderBy("start")
    frames = {"reach_before": -1, "reach": Window.unboundedFollowing}
    max_ends = {
        name: F.max("end").over(
            window.rowsBetween(Window.unboundedPreceding, frames[name])
        )
        for name in frames
    }
    range_starts = ranges_df.withColumns(max_ends).filter(
        "reach_before IS NULL OR start > reach_before"
    )
    end = coalesce(lead("reach_before").over(window), "reach")
    return range_starts.select("key", "length", "start", end.alias("end"))


def _locate_passages(
    batches: Iterator[pa.RecordBatch], lengths: Sequence[int], anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Group consecutive windows that share an anchor occurrence into passages. Each text needs at least one window."""
    length = lengths[0]
    hasher = RollingHash(anchor_length, _BLOCK_SIZE + length)
    for batch in batches:
        batch = _deduplicate_batch(batch)
        data, offsets = flatten_bytes(batch["data"])
        change_points, anchors = _find_minimizers(
            data, length, length - anchor_length + 1, hasher
        )
        window_ends = offsets[1:] - length + 1
        bounds = np.union1d(change_points, np.concatenate([offsets[:-1], window_ends]))
        text_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
        is_passage = bounds[:-1] < window_ends[text_idx]
        text_idx = text_idx[is_passage]
        starts = bounds[:-1][is_passage]
        window_counts = np.diff(bounds)[is_passage]
        ends, raw_bytes = (
            np.minimum(starts + window_counts + lengths[-1] - 1, offsets[text_idx + 1]),
            data.tobytes(),
        )
        spans = zip(starts.tolist(), ends.tolist(), window_counts.tolist())
        yield pa.record_batch(
            {
                "key": batch["key"].take(text_idx),
                "copies": batch["copies"].take(text_idx),
                "anchor": anchors[np.searchsorted(change_points, starts, "right") - 1],
                "offset": (starts - offsets[text_idx]).astype(np.int32),
                "windows": window_counts.astype(np.int32),
                "size": (ends - starts).astype(np.int32),
                "digest": [
                    xxh3_128_digest(raw_bytes[start:end], seed)
                    for start, end, seed in spans
                ],
            }
        )


def _deduplicate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep one row per key and sum its ``copies``, so that heavily duplicated rows do not skew that key's task."""
    keys = batch["key"].dictionary_encode().indices.to_numpy()
    copies = np.bincount(keys, batch["copies"].to_numpy()).astype(np.int32)
    return (
        batch.take(np.unique(keys, return_index=True)[1])
        .drop_columns("copies")
        .append_column("copies", copies)
    )


def _find_minimizers(
    data: np.ndarray, length: int, n_hashes: int, hasher: RollingHash
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the minimizer (rightmost minimum of ``n_hashes`` hashes) moves, and its hash."""
    change_points, anchors = [], []
    for start in range(0, len(data) - length + 1, _BLOCK_SIZE):
        hashes = minima = hasher(data[start : start + _BLOCK_SIZE + length]).view(
            np.int64
        )
        width = 1
        while width < n_hashes:
            step = min(width, n_hashes - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        # The first window of a block is also the last window of the previous block.
        is_change = np.append(
            start == 0, (minima[1:] != minima[:-1]) | (minima[1:] == hashes[n_hashes:])
        )
        change_points.append(start + np.flatnonzero(is_change))
        anchors.append(minima[is_change])
    return np.concatenate(change_points), np.concatenate(anchors)


def _repeated_ranges(shard: pa.Table, lengths: Sequence[int]) -> pa.Table:
    """Return the ranges in a shard's passages that are covered by duplicate windows of each length."""
    # Deduplicate passages, since duplicate input rows each emit the passages of their text.
    unique_idx = np.unique(
        shard["key"].combine_chunks().dictionary_encode().indices, return_index=True
    )[1]
    shard = shard.take(unique_idx).sort_by(
        [(name, "ascending") for name in ("home", "text", "offset")]
    )
    data, offsets = flatten_bytes(shard["data"])
    suffix_order = suffix_array(data)
    lcp = permuted_common_prefixes(data, suffix_order)[suffix_order]
    ranks = np.empty(len(data), np.int32)
    ranks[suffix_order] = np.arange(len(data), dtype=np.int32)

    # Check only the suffixes that start at one of a passage's own windows.
    window_counts, sizes, copies = (
        shard[name].to_numpy() for name in ("windows", "size", "copies")
    )
    rows = np.repeat(np.arange(len(shard)), window_counts)
    starts = ranges(np.zeros_like(window_counts), window_counts)
    ranks = ranks[offsets[rows] + starts]
    bytes_left = sizes[rows] - starts
    tables = []
    for length in lengths:
        # Suffixes starting with the same window sort together. Windows that overrun their passage get zero weight.
        window_ids = np.cumsum(lcp < length, dtype=np.int32)[ranks]
        weights = copies[rows] * (bytes_left >= length)
        is_duplicate = (weights > 0) & (
            np.bincount(window_ids, weights)[window_ids] > 1
        )
        continues_range = is_duplicate[1:] & is_duplicate[:-1] & (starts[1:] > 0)
        first, last = (
            np.flatnonzero(is_duplicate & ~np.pad(continues_range, padding))
            for padding in ((1, 0), (0, 1))
        )

        start = starts[first].astype(np.int32)
        end = (starts[last] + length).astype(np.int32)
        keys = shard["key"].take(rows[first])
        tables.append(
            pa.table(
                {
                    "key": keys,
                    "length": np.full_like(start, length),
                    "start": start,
                    "end": end,
                }
            )
        )
    return pa.concat_tables(tables)
