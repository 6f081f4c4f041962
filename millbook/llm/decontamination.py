"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards, builds a word-level FM-index per shard and searches it for every benchmark
n-gram. The benchmark is broadcast, so the documents are never shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    col,
    length,
    lit,
    octet_length,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from millbook.functions.text import or_empty
from millbook.llm.arrays import (
    as_bytes,
    binary_slices,
    flatten_bytes,
    sizes_to_offsets,
    ranges,
    find_true_runs,
)
from millbook.llm.corpus import pack_other_columns, share
from millbook.llm.fm_index import FmIndex
from millbook.sources.storage import materialize

# Lowercases A-Z and maps every non-alphanumeric ASCII byte to 0.
_NORMALIZATION_TABLE = bytes(
    byte * (byte > 127 or chr(byte) in string.ascii_letters + string.digits)
    for byte in range(256)
).lower()
# Separator symbol between documents. Word ids start at the next value.
_BOUNDARY = 1

_MATCHES_SCHEMA = "struct<n_words: long, n_hit: long, item_ids: array<string>, spans: array<struct<start: int, end: int>>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Find where each document's ``text`` overlaps with a benchmark item.

    ``benchmark`` has the columns ``item_id`` and ``text``. A match is ``window`` consecutive words of an item, or all
    words of a shorter item. Words are runs of ASCII letters, digits and non-ASCII characters, and matching ignores
    ASCII case. Adds ``n_words``, ``n_hit`` (the number of words in any match), ``item_ids`` (the matching ids as sorted
    strings) and ``spans`` (maximal runs of matched words, as UTF-8 byte offsets ``start`` and exclusive ``end``).
    Existing columns with those names are overwritten and all others are preserved.

    A null text has no words, and matches never cross document or item boundaries. Rows are processed independently, so
    ids may be null or duplicated. Items that share an id are listed once, and a null id is listed as an empty string.
    Empty input gives empty output, and an empty benchmark matches nothing. A text longer than ``shard_bytes`` is
    indexed without being split.

    The benchmark is broadcast in blocks of about ``block_bytes``. Each additional block requires another pass over the
    checkpointed documents. Neither size affects the result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    df = docs.select(
        pack_other_columns(docs, ["n_words", "n_hit", "item_ids", "spans"])
    )
    df = df.withColumn(
        "found", struct(lit(0), lit(0), array(), array()).cast(_MATCHES_SCHEMA)
    )
    for block_idx, items in enumerate(_partition_benchmark(benchmark, block_bytes)):
        df = _search(
            materialize(df) if block_idx else df,
            _BenchmarkNgrams.of(items, window),
            shard_bytes,
        )
    return df.select("row.*", "found.*")


def remove_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Run ``find_contamination`` and remove the matched spans from ``text``.

    Spans and counts refer to the original text. Uncontaminated and null texts are unchanged. Words that become
    adjacent after a removal are not checked for new matches.
    """
    text_bytes = col("text").cast("binary")

    def slice_text(start: Column, end: Column) -> Column:
        return substring(text_bytes, start + 1, end - start).cast("string")

    clean_parts = zip_with(
        array_prepend("spans.end", 0),
        array_append("spans.start", length(text_bytes)),
        slice_text,
    )
    cleaned_text = when(col("n_hit") > 0, array_join(clean_parts, "")).otherwise(
        col("text")
    )
    return find_contamination(docs, benchmark, **options).withColumn(
        "text", cleaned_text
    )


def _partition_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Deduplicate the items and hash-partition them into one or more blocks of about ``block_bytes``."""
    items = benchmark.select(
        or_empty(col("item_id").cast("string")).alias("item_id"),
        or_empty("text").alias("text"),
    )
    items = materialize(items.distinct())
    num_blocks = (
        items.agg(F.sum(octet_length("item_id") + octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    for block_idx in range(num_blocks):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), num_blocks) == block_idx
        ).toArrow()


def _search(df: DataFrame, ngrams: _BenchmarkNgrams, shard_bytes: int) -> DataFrame:
    """Search each row for ``ngrams`` and merge the matches into its ``found`` column."""
    broadcast_ngrams = share(df.sparkSession, ngrams)

    @arrow_udf(_MATCHES_SCHEMA)
    def search(texts: pa.Array, prev_matches: pa.Array) -> pa.Array:
        texts = as_bytes(texts)
        _, starts = np.unique(
            flatten_bytes(texts)[1][:-1] // shard_bytes, return_index=True
        )
        shards = pairwise([*starts, len(texts)])
        return pa.concat_arrays(
            [
                _search_shard(texts[a:b], prev_matches[a:b], broadcast_ngrams.value)
                for a, b in shards
            ]
        )

    return df.withColumn("found", search("row.text", "found"))


@dataclass(frozen=True)
class _TokenizedTexts:
    """A batch of tokenized texts. Byte offsets refer to the concatenated texts, with a separator byte after each."""

    #: The words, dictionary-encoded as vocabulary indices.
    encoded: pa.DictionaryArray
    starts: np.ndarray
    ends: np.ndarray
    #: Offsets of each text's first byte and first word, with the totals as the final entries.
    first_bytes: np.ndarray
    first_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> _TokenizedTexts:
        data, offsets = flatten_bytes(texts)
        normalized = (
            np.insert(data, offsets[1:], 0).tobytes().translate(_NORMALIZATION_TABLE)
        )
        starts, ends = find_true_runs(np.frombuffer(normalized, np.uint8) != 0)
        words = binary_slices(
            np.frombuffer(normalized.translate(None, b"\0"), np.uint8),
            sizes_to_offsets(ends - starts),
        )
        first_bytes = offsets + np.arange(len(offsets))
        return cls(
            words.dictionary_encode(),
            starts,
            ends,
            first_bytes,
            np.searchsorted(starts, first_bytes),
        )


@dataclass(frozen=True)
class _BenchmarkNgrams:
    """The n-grams of a block of benchmark items, stored as start and exclusive end offsets into ``words``."""

    words: pa.DictionaryArray
    starts: np.ndarray
    ends: np.ndarray
    #: Each n-gram's source item, as an index into ``item_ids``.
    items: np.ndarray
    item_ids: list[str]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _BenchmarkNgrams:
        tokens = _TokenizedTexts.of(items["text"])
        word_counts = np.diff(tokens.first_words)
        lengths = np.minimum(word_counts, window)
        counts = (word_counts - lengths + 1) * (word_counts > 0)
        item_idx = np.repeat(np.arange(len(word_counts)), counts)
        starts = ranges(tokens.first_words[:-1], counts)
        index_arrays = (
            column.astype(np.int32)
            for column in (starts, starts + lengths[item_idx], item_idx)
        )
        return cls(tokens.encoded, *index_arrays, items["item_id"].to_pylist())

    def spelled_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Encode the words with a shard's vocabulary, mapping out-of-vocabulary words to 0."""
        symbols = pc.add(
            pc.index_in(self.words.dictionary, vocabulary), _BOUNDARY + 1
        ).fill_null(0)
        return symbols.take(self.words.indices).to_numpy()


def _search_shard(
    texts: pa.Array, prev_matches: pa.StructArray, ngrams: _BenchmarkNgrams
) -> pa.StructArray:
    tokens = _TokenizedTexts.of(texts)
    index = FmIndex(
        np.insert(
            tokens.encoded.indices.to_numpy() + _BOUNDARY + 1,
            tokens.first_words[1:],
            _BOUNDARY,
        )
    )
    rows, counts = index.search(
        ngrams.spelled_in(tokens.encoded.dictionary), ngrams.starts, ngrams.ends
    )

    # Deduplicate n-grams by index range and length, so each match is located once however many items contain it.
    hits = np.stack([rows, counts, ngrams.ends - ngrams.starts], axis=1)[counts > 0]
    matches, ngram_to_match = np.unique(hits, axis=0, return_inverse=True)
    first_rows, occurrences, lengths = matches.T
    match_idx = np.repeat(np.arange(len(matches)), occurrences)
    positions = index.locate(ranges(first_rows, occurrences))
    text_idx = (
        np.searchsorted(
            tokens.first_words + np.arange(len(texts) + 1), positions, "right"
        )
        - 1
    )

    n_hit, spans = _merge_spans(
        tokens, positions, positions + lengths[match_idx], prev_matches.field("spans")
    )
    item_ids = prev_matches.field("item_ids").to_pylist()
    items = ngrams.items[counts > 0][np.argsort(ngram_to_match)]
    ngram_counts = np.bincount(ngram_to_match)
    item_offsets = sizes_to_offsets(ngram_counts)
    for i, text_matches in _distinct_per_text(text_idx, match_idx):
        matched_items = np.unique(
            items[ranges(item_offsets[text_matches], ngram_counts[text_matches])]
        )
        item_ids[i] = sorted(
            {*item_ids[i], *(ngrams.item_ids[item] for item in matched_items)}
        )
    columns = [
        np.diff(tokens.first_words),
        n_hit,
        pa.array(item_ids, pa.list_(pa.string())),
        spans,
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_words", "n_hit", "item_ids", "spans"]
    )


def _distinct_per_text(
    text_idx: np.ndarray, match_idx: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    packed_pairs = np.unique(text_idx << 32 | match_idx)
    unique_text_idx, starts = np.unique(packed_pairs >> 32, return_index=True)
    return zip(unique_text_idx, np.split(packed_pairs & 0xFFFFFFFF, starts[1:]))


def _merge_spans(
    tokens: _TokenizedTexts,
    starts: np.ndarray,
    ends: np.ndarray,
    prev_spans: pa.ListArray,
) -> tuple[np.ndarray, pa.ListArray]:
    """Merge ranges of index positions with ``prev_spans``, returning each text's matched word count and byte spans."""
    text_idx, spans = prev_spans.value_parent_indices().to_numpy(), prev_spans.flatten()
    prev_starts, prev_ends = (
        np.searchsorted(
            tokens.starts, tokens.first_bytes[text_idx] + spans.field(bound).to_numpy()
        )
        + text_idx
        for bound in ("start", "end")
    )
    text_offsets = tokens.first_words + np.arange(len(tokens.first_words))
    start_counts, end_counts = (
        np.bincount(np.concatenate(bounds), minlength=text_offsets[-1])
        for bounds in ((starts, prev_starts), (ends, prev_ends))
    )
    # Separators never match, so a run cannot extend into the next text.
    run_starts, run_ends = find_true_runs(np.cumsum(start_counts - end_counts) > 0)
    text_idx, run_offsets = np.searchsorted(
        text_offsets, run_starts, "right"
    ) - 1, np.searchsorted(run_starts, text_offsets)
    bounds = (
        np.stack(
            [tokens.starts[run_starts - text_idx], tokens.ends[run_ends - text_idx - 1]]
        )
        - tokens.first_bytes[text_idx]
    )
    runs = pa.StructArray.from_arrays(list(bounds.astype(np.int32)), ["start", "end"])
    return np.diff(
        sizes_to_offsets(run_ends - run_starts)[run_offsets]
    ), pa.ListArray.from_arrays(run_offsets.astype(np.int32), runs)
