"""Substring deduplication over word windows, using a count-min sketch to filter out unique ones before exact grouping.

Documents are partitioned once into equally sized *buckets*, and the window hash space into the same number of
*shards*. In each of two rounds, a bucket sends every shard one packed message and receives one response:

1. The bucket sends its sparse sketch. The shard merges all buckets' sketches and flags possibly repeated entries.
2. The bucket sends 128-bit digests of only the flagged windows. The shard groups them and confirms the duplicates.

The sketch width therefore scales with the corpus, and the full sketch is never materialized in one place. A bucket
sends each window at most twice, so even a passage shared by a third of all documents does not skew its shard.

Bucket size is independent of corpus size. When there are so many buckets that messages would be nearly empty, they are
routed in two hops. Shards are grouped into *lanes* and buckets into *bucket groups*. A bucket sends one message per
lane, and one *relay* per bucket group and lane merges the messages and distributes them to the lane's shards. A relay
handles about as much data as a bucket.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    nvl2,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from millbook.llm.arrays import (
    RollingHash,
    as_bytes,
    binary_slices,
    flatten_bytes,
    sizes_to_offsets,
    ranges,
    find_true_runs,
)
from millbook.llm.corpus import checkpoint, pack_other_columns, quote_columns
from millbook.sources.storage import broadcast_if_small

# Odd hash multipliers that select a window's counter in each row of the sketch.
_ROW_MULTIPLIERS = np.array(
    [0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xFF51AFD7ED558CCD], np.uint64
)
_COUNTERS_PER_ENTRY = 4

_COUNT_COLUMNS = ("n_words", "n_removed")
_CANDIDATE_DTYPE = np.dtype([("digest", "V16"), ("start", "<i4")])
_MESSAGE_SCHEMA = "bucket long, shard long, body binary"
# Bit width of a window's key within a shard and within a lane. The high bits of a lane key select the shard.
_KEY_BITS, _LANE_KEY_BITS = 32, 48
_ROW_BYTES = 64
# Keeps an 8-byte read at the last word in bounds.
_PADDING = b" " * 8


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 35,
    bucket_bytes: int = 6 << 20,
    max_direct: int = 16_384,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once in the corpus.

    Adds or replaces ``n_words`` and ``n_removed`` and preserves all other columns. Every occurrence is removed,
    including overlapping ones and those within one document. Whitespace between the remaining words is preserved, so a
    text without repeats is unchanged. A null text has no words and stays null, and a duplicate row counts as another
    occurrence. Ids may be null or duplicated, and empty input gives empty output. A text larger than a bucket is still
    searched in full.

    Each task needs roughly 30 times ``bucket_bytes`` of memory, regardless of corpus size. With more than
    ``max_direct`` buckets, messages are routed through relays. Neither setting affects the result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    rows, n_buckets = _assign_buckets(docs, bucket_bytes)
    buckets = rows.groupBy("bucket")
    schema = (
        StructType(rows.drop("bucket").schema.fields[:])
        .add("n_words", "long")
        .add("n_removed", "long")
    )
    arrow_schema = to_arrow_schema(schema)
    use_relays = n_buckets > max_direct
    n_lanes, key_bits = (
        (math.isqrt(n_buckets - 1) + 1, _LANE_KEY_BITS)
        if use_relays
        else (n_buckets, _KEY_BITS)
    )

    def build_bucket(table: pa.Table) -> _Bucket:
        return _Bucket(table, window, n_lanes, key_bits)

    sketches = buckets.applyInArrow(
        lambda table: build_bucket(table).sketch(), _MESSAGE_SCHEMA
    )
    if use_relays:
        estimates = _query_via_relays(
            sketches, n_lanes, _Relay.sketch, _estimate_repeats, _Relay.estimates
        )
    else:
        estimates = _query_shards(sketches, _estimate_repeats)
    candidates = buckets.cogroup(estimates.groupBy("bucket")).applyInArrow(
        lambda table, responses: build_bucket(table).candidates(responses),
        _MESSAGE_SCHEMA,
    )
    if use_relays:
        repeats = _query_via_relays(
            candidates, n_lanes, _Relay.candidates, _confirm_duplicates, _Relay.repeats
        )
    else:
        repeats = _query_shards(candidates, _confirm_duplicates)
    cleaned = buckets.cogroup(repeats.groupBy("bucket")).applyInArrow(
        lambda table, responses: build_bucket(table)
        .without(responses)
        .cast(arrow_schema),
        schema,
    )
    restored = cleaned.withColumn("copies", explode(sequence(lit(1), "copies")))
    return restored.select("row.*", "text", *_COUNT_COLUMNS).select(
        *quote_columns(docs.drop(*_COUNT_COLUMNS).columns), *_COUNT_COLUMNS
    )


def _query_shards(
    messages: DataFrame, handler: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    return messages.groupBy("shard").applyInArrow(
        lambda received: handler(received), _MESSAGE_SCHEMA
    )


def _query_via_relays(
    messages: DataFrame,
    n_lanes: int,
    forward: Callable,
    handler: Callable,
    reply: Callable,
) -> DataFrame:
    """Query the shards through relays with ``messages`` whose ``shard`` column holds a lane id.

    Relays call ``forward`` to send requests to the shards and ``reply`` to return the responses to the buckets.
    ``n_lanes`` is also the number of shards per lane and of buckets per bucket group.
    """
    relay_id = expr(f"if(shard < 0, shard, bucket div {n_lanes} * {n_lanes} + shard)")
    relays = messages.withColumn("relay", relay_id).groupBy("relay")
    shard_responses = _query_shards(
        relays.applyInArrow(
            lambda table: forward(_Relay(table, n_lanes)), _MESSAGE_SCHEMA
        ),
        handler,
    )
    cogrouped = relays.cogroup(shard_responses.groupBy("bucket"))
    return cogrouped.applyInArrow(
        lambda table, responses: reply(_Relay(table, n_lanes), responses),
        _MESSAGE_SCHEMA,
    )


def _assign_buckets(docs: DataFrame, bucket_bytes: int) -> tuple[DataFrame, int]:
    """Return ``row``, ``text``, ``copies`` and ``bucket`` for each document, along with the number of buckets."""
    rows = docs.select(pack_other_columns(docs, ["text", *_COUNT_COLUMNS]), "text")
    content_hash = xxhash64("text").alias("content")
    row_hash = xxhash64("row.doc_id", "text")
    row_size = coalesce(octet_length("text"), lit(0)) + _ROW_BYTES
    sizes = checkpoint(
        rows.groupBy(content_hash, row_hash).agg(
            F.sum(row_size).alias("total"), F.max(row_size).alias("each")
        )
    )
    total_bytes, max_duplicate_bytes = (
        sizes.selectExpr("sum(total)", "max(total - each)").fillna(0).first()
    )

    # Identical rows hash to the same bucket. Pre-aggregate them if they would overflow it.
    if max_duplicate_bytes > bucket_bytes:
        rows = rows.groupBy("row", "text").agg(F.count("*").alias("copies"))
    else:
        rows = rows.withColumn("copies", lit(1).cast("long"))

    # Co-locate copies of a text so it is processed once, unless it is frequent enough to skew its bucket.
    hot_keys = (
        sizes.groupBy("content")
        .agg(F.sum("total").alias("bytes"))
        .where(col("bytes") > bucket_bytes / 16)
    )
    joined = rows.select("*", content_hash).join(
        broadcast_if_small(hot_keys), "content", "left"
    )
    n_buckets = total_bytes // bucket_bytes + 1
    return (
        joined.select(
            *rows.columns,
            pmod(nvl2("bytes", row_hash, "content"), n_buckets).alias("bucket"),
        ),
        n_buckets,
    )


class _Bucket:
    """The concatenated distinct texts of one bucket. Word indices do not depend on input row order."""

    def __init__(self, rows: pa.Table, window: int, n_shards: int, key_bits: int):
        self._rows = rows
        self._window = window
        self._shards = n_shards
        self._key_bits = key_bits
        self._number = rows["bucket"][0].as_py()
        self._row_texts = as_bytes(rows["text"]).to_pylist()
        text_counts = Counter()
        for text, count in zip(self._row_texts, rows["copies"].to_pylist()):
            text_counts[text] += count
        self._texts = sorted(text_counts)

        self._data = np.frombuffer(b" ".join([*self._texts, _PADDING]), np.uint8)
        self._in_word = (self._data != ord(" ")) & (
            (self._data < ord("\t")) | (self._data > ord("\r"))
        )
        self._word_starts, self._word_ends = find_true_runs(self._in_word)
        self._text_starts = sizes_to_offsets([len(text) + 1 for text in self._texts])
        self._first_words = np.searchsorted(self._word_starts, self._text_starts)
        window_counts = np.maximum(np.diff(self._first_words) - window + 1, 0)
        self._window_starts = ranges(self._first_words[:-1], window_counts)
        self._in_copy = np.repeat(
            [text_counts[text] > 1 for text in self._texts], window_counts
        )

    def sketch(self) -> pa.Table:
        """Build one message per shard with the keys whose counters this bucket increments."""
        entries = self._sketch_entries(self._addresses())
        mask = (1 << self._key_bits) - 1
        return _build_messages(
            self._number,
            entries >> self._key_bits,
            (entries & mask).astype(np.min_scalar_type(mask)),
        )

    def candidates(self, estimates: pa.Table) -> pa.Table:
        """Build one message per shard with the digest and start of each possibly repeated window."""
        window_indices = self._estimated_repeats(estimates)
        records = np.empty(len(window_indices), _CANDIDATE_DTYPE)
        records["start"] = self._window_starts[window_indices]
        records["digest"] = self._digests(records["start"])

        group_ids = _factorize_digests(records["digest"])
        is_local_duplicate = (
            np.bincount(group_ids, 1 + self._in_copy[window_indices])[group_ids] > 1
        )
        # Duplicates within the bucket need no confirmation, so they pass through a dedicated shard with a negative id.
        confirmed = _build_messages(
            self._number,
            np.full(is_local_duplicate.sum(), ~self._number),
            records["start"][is_local_duplicate],
        )
        records["start"][is_local_duplicate] = -1
        records = records[np.unique(group_ids, return_index=True)[1]]
        shard_ids = (
            np.ascontiguousarray(records["digest"]).view("<i8")[::2] % self._shards
        )
        order = np.argsort(shard_ids, kind="stable")
        return pa.concat_tables(
            [confirmed, _build_messages(self._number, shard_ids[order], records[order])]
        )

    def without(self, repeats: pa.Table) -> pa.Table:
        """Return the bucket's rows after removing the windows whose starts are listed in ``repeats``."""
        windows_started = np.bincount(
            _unpack_messages(repeats, "<i4")[0], minlength=len(self._word_starts)
        ).cumsum()
        is_removed = (
            windows_started
            > np.append(np.zeros(self._window, int), windows_started)[
                : len(windows_started)
            ]
        )
        n_words = np.diff(self._first_words)
        n_removed = np.diff(sizes_to_offsets(is_removed)[self._first_words])
        cleaned_texts = [
            self._kept_text(i, is_removed) if count else self._texts[i]
            for i, count in enumerate(n_removed)
        ]

        index_by_text = {text: index for index, text in enumerate(self._texts)}
        text_indices = np.array([index_by_text[text] for text in self._row_texts])
        texts = pa.array(cleaned_texts, pa.string()).take(
            pa.array(text_indices, mask=self._rows["text"].is_null().to_numpy())
        )
        counts = {
            "copies": self._rows["copies"],
            "n_words": n_words[text_indices],
            "n_removed": n_removed[text_indices],
        }
        return pa.table({"row": self._rows["row"], "text": texts, **counts})

    def _addresses(self) -> np.ndarray:
        """Return each window's sketch address, with its shard in the high bits and its key in the low bits."""
        # Hash only a word's length and its first and last 8 bytes. Collisions can only cause overestimates.
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        word_hashes = (self._word_ends - self._word_starts).view(np.uint64)
        excess_bits = 64 - 8 * np.minimum(word_hashes, 8)
        for start in (
            self._word_starts,
            np.maximum(self._word_starts, self._word_ends - 8),
        ):
            word_hashes = _mix_bits(word_hashes ^ uint64_view[start] << excess_bits)
        window_hashes = RollingHash(self._window, len(word_hashes))(word_hashes)[
            self._window_starts
        ]
        bits = self._key_bits
        return (
            (window_hashes >> bits) % self._shards << bits
            | window_hashes & (1 << bits) - 1
        ).view(np.int64)

    def _sketch_entries(self, addresses: np.ndarray) -> np.ndarray:
        return _cap_duplicates(np.concatenate([addresses, addresses[self._in_copy]]))

    def _estimated_repeats(self, estimates: pa.Table) -> np.ndarray:
        """Return the indices of the windows flagged in the responses to ``sketch``."""
        addresses = self._addresses()
        entries = self._sketch_entries(addresses)
        flagged = entries[_decode_bit_responses(estimates, entries >> self._key_bits)]
        return np.flatnonzero(
            pc.is_in(addresses, pa.array(flagged)).to_numpy(zero_copy_only=False)
        )

    def _digests(self, starts: np.ndarray) -> np.ndarray:
        """Compute XXH3-128 digests of the windows, with whitespace normalized to one space after each word."""
        normalized = np.where(self._in_word, self._data, ord(" "))[
            self._in_word | np.roll(self._in_word, 1)
        ].tobytes()
        offsets = sizes_to_offsets(self._word_ends - self._word_starts + 1)
        windows = map(
            slice,
            memoryview(offsets[starts]),
            memoryview(offsets[starts + self._window]),
        )
        return np.fromiter(
            map(xxh3_128_digest, map(normalized.__getitem__, windows)),
            "S16",
            len(starts),
        ).view("V16")

    def _kept_text(self, text_index: int, is_removed: np.ndarray) -> bytes:
        """Join a text's remaining words, preserving the whitespace after each word except the last."""
        word_slice = slice(*self._first_words[text_index : text_index + 2])
        starts = np.append(
            self._word_starts[word_slice], self._text_starts[text_index + 1]
        )
        runs = zip(*find_true_runs(~is_removed[word_slice]))
        return b"".join(
            self._data[starts[run_start] : starts[run_end]].tobytes()
            for run_start, run_end in runs
        ).rstrip()


class _Relay:
    """Aggregates the messages from one bucket group to one lane, appearing to the lane's shards as a single bucket."""

    def __init__(self, received: pa.Table, n_shards: int):
        self._number, self._lane = (
            received[name][0].as_py() for name in ("relay", "shard")
        )
        self._received = received.drop_columns("relay").sort_by("bucket")
        self._shards = n_shards

    def sketch(self) -> pa.Table:
        """Merge the buckets' sketches and partition the result by shard."""
        entries, shard_ids = self._sketch_entries()
        return _build_messages(self._number, shard_ids, entries.astype("<u4"))

    def estimates(self, responses: pa.Table) -> pa.Table:
        """Build each bucket's bitmap from the responses to ``sketch``."""
        (entries, shard_ids), (keys, offsets) = (
            self._sketch_entries(),
            _unpack_messages(self._received, "<i8"),
        )
        return _encode_bit_responses(
            self._received,
            np.isin(keys, entries[_decode_bit_responses(responses, shard_ids)]),
            offsets,
        )

    def candidates(self) -> pa.Table:
        """Forward each distinct digest, with ``start`` set to its index among the received candidates."""
        if self._lane < 0:
            return self._received[:0]
        records, _ = _unpack_messages(self._received, _CANDIDATE_DTYPE)
        first_indices = np.unique(
            _factorize_digests(records["digest"]), return_index=True
        )[1]
        records = records[first_indices]
        records["start"] = first_indices
        shard_ids = (
            self._lane * self._shards
            + np.ascontiguousarray(records["digest"]).view("<i8")[1::2] % self._shards
        )
        order = np.argsort(shard_ids, kind="stable")
        return _build_messages(self._number, shard_ids[order], records[order])

    def repeats(self, responses: pa.Table) -> pa.Table:
        """Return each bucket's repeated windows, given the responses to ``candidates``."""
        return _confirm_duplicates(
            self._received, found_elsewhere=_unpack_messages(responses, "<i4")[0]
        )

    def _sketch_entries(self) -> tuple[np.ndarray, np.ndarray]:
        entries = _cap_duplicates(_unpack_messages(self._received, "<i8")[0])
        local_shard_ids = (entries >> _KEY_BITS) * self._shards >> (
            _LANE_KEY_BITS - _KEY_BITS
        )
        return entries, self._lane * self._shards + local_shard_ids


def _build_messages(sender: int, shard_ids: np.ndarray, items: np.ndarray) -> pa.Table:
    """Build one message for each run of equal ``shard_ids``."""
    starts = np.flatnonzero(np.diff(shard_ids, prepend=shard_ids[:1] - 1))
    bodies = binary_slices(items, np.append(starts, len(items)))
    return pa.table(
        {
            "bucket": np.full(len(starts), sender),
            "shard": shard_ids[starts],
            "body": bodies,
        }
    )


def _cap_duplicates(keys: np.ndarray) -> np.ndarray:
    """Sort the keys and keep at most two occurrences of each."""
    keys = np.sort(keys)
    return np.concatenate([keys[:2], keys[2:][keys[2:] != keys[:-2]]])


def _encode_bit_responses(
    messages: pa.Table, bits: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    bodies = [
        np.packbits(bits[start:end]).tobytes() for start, end in pairwise(offsets)
    ]
    return messages.drop_columns("body").append_column(
        "body", pa.array(bodies, pa.binary())
    )


def _decode_bit_responses(responses: pa.Table, shard_ids: np.ndarray) -> np.ndarray:
    """Return the response bit for each key sent. ``shard_ids`` gives each key's shard and must be ascending."""
    packed, offsets = _unpack_messages(responses.sort_by("shard"), np.uint8)
    return np.unpackbits(packed).view(bool)[
        ranges(8 * offsets[:-1], np.unique(shard_ids, return_counts=True)[1])
    ]


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for multiplier in _ROW_MULTIPLIERS[:2]:
        values ^= values >> 32
        values *= multiplier
    return values


def count_min_estimates(keys: np.ndarray) -> np.ndarray:
    """Return an upper bound on each key's frequency: its minimum counter in the merged sketch."""
    bits = (_COUNTERS_PER_ENTRY * len(keys) + 1).bit_length()
    estimates = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
    for multiplier in _ROW_MULTIPLIERS:
        indices = (keys * multiplier >> (64 - bits)).view(np.int64)
        counters = np.zeros(1 << bits, np.uint32)
        np.add.at(counters, indices, np.uint32(1))
        np.minimum(estimates, counters[indices], out=estimates)
    return estimates


def _estimate_repeats(sketches: pa.Table) -> pa.Table:
    """Respond to each bucket with one bit per key, set if the key's count in the merged sketch is at least two."""
    keys, offsets = _unpack_messages(sketches, "<u4")
    return _encode_bit_responses(sketches, count_min_estimates(keys) > 1, offsets)


def _confirm_duplicates(
    candidates: pa.Table, found_elsewhere: np.ndarray | None = None
) -> pa.Table:
    """Respond to each bucket with the starts of its windows that also occur in another bucket.

    ``found_elsewhere`` holds the indices of candidates that also occur in other bucket groups.
    """
    if candidates["shard"][0].as_py() < 0:
        return candidates
    records, offsets = _unpack_messages(candidates, _CANDIDATE_DTYPE)
    group_ids = _factorize_digests(records["digest"])
    counts = np.bincount(
        group_ids
        if found_elsewhere is None
        else np.append(group_ids, group_ids[found_elsewhere])
    )
    is_duplicate = (counts[group_ids] > 1) & (records["start"] >= 0)
    offsets = sizes_to_offsets(is_duplicate)[offsets]
    responses = candidates.drop_columns("body").append_column(
        "body", binary_slices(records["start"][is_duplicate], offsets)
    )
    return responses.filter(np.diff(offsets) > 0)


def _factorize_digests(digests: np.ndarray) -> np.ndarray:
    values = binary_slices(np.ascontiguousarray(digests), np.arange(len(digests) + 1))
    return values.dictionary_encode().indices.to_numpy()


def _unpack_messages(
    messages: pa.Table, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return the items of all message bodies as a flat array, along with each message's offset into it."""
    data, offsets = flatten_bytes(messages["body"])
    return data.view(dtype), offsets // np.dtype(dtype).itemsize
