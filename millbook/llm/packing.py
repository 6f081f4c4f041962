"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    crc32,
    desc,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from millbook.llm.corpus import checkpoint, pack_other_columns
from millbook.llm.tokenizing import TOKEN_ID_DTYPE, packed_token_ids

SEQUENCE_LENGTH = 4096


class OpenBins:
    """Best-fit bin packer with at most ``limit`` open bins.

    Free space is indexed by a bitset, where bit ``n`` is set if an open bin has exactly ``n`` units free.
    """

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._free_spaces = 0
        self._bins: dict[int, list[int]] = defaultdict(list)
        self.n_open = self.n_used = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to the best-fitting bin and return the bin id and offset.

        If no bin fits, open a new one, closing the fullest bin if needed to stay within the limit.
        """
        if fit_mask := self._free_spaces >> length:
            free_space = length + _lowest_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            if self.n_open == self._limit and length < self._capacity:
                self._take(_lowest_bit(self._free_spaces))
            bin_id, free_space = self.n_used, self._capacity
            self.n_used += 1
        if free_space > length:
            self._bins[free_space - length].append(bin_id)
            self._free_spaces |= 1 << (free_space - length)
            self.n_open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        if len(self._bins[free_space]) == 1:
            self._free_spaces ^= 1 << free_space
        self.n_open -= 1
        return self._bins[free_space].pop()


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def split_into_chunks(
    docs: DataFrame,
    tokenizer: str = "word_bpe_49k.json",
    eos_id: int = 1,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize and chunk documents, returning ``doc_id``, ``piece``, ``start``, ``length`` and packed ``ids``.

    The full ``text`` is tokenized and ``eos_id`` is appended, so a null or empty text produces one token. Only
    documents longer than ``capacity`` are split, into full chunks plus a remainder. Every row is treated as a document,
    including duplicates and rows with a null id. Other columns are ignored.
    """
    id_bytes = TOKEN_ID_DTYPE.itemsize
    ids = concat(
        packed_token_ids(docs.sparkSession, "text", tokenizer),
        lit(eos_id.to_bytes(id_bytes, "little")),
    )

    def build_chunk(start: Column, chunk_idx: Column) -> Column:
        token_ids = substring(
            "ids", (start * id_bytes + 1).cast("int"), capacity * id_bytes
        )
        return struct(
            chunk_idx.alias("piece"), start.alias("start"), token_ids.alias("ids")
        )

    length = (F.length("ids") / id_bytes).cast("long")
    return (
        docs.select("doc_id", ids.alias("ids"))
        .select(
            "doc_id",
            inline(transform(sequence(lit(0), length - 1, lit(capacity)), build_chunk)),
        )
        .select("doc_id", "piece", "start", length.alias("length"), "ids")
    )


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``ids_crc32``, so that a packing plan can be computed without shuffling token data."""
    return chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    max_open_bins: int = 4096,
    chunks_per_stream: int = 100_000,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pack chunks contiguously into sequences of at most ``capacity`` tokens.

    Chunks are hash-partitioned into streams by ``doc_id``, ``piece`` and ``length``. Each stream is packed
    independently in one pass, with at most ``max_open_bins`` open sequences. A stream is processed in runs of about
    ``2 * max_open_bins`` chunks sorted by descending ``length``, so short chunks can fill the gaps left by long ones
    while those bins are still open. Ties are broken by ``doc_id`` and ``piece``, which makes the result independent of
    the cluster and the input order.

    Existing ``sequence_id`` and ``offset`` columns are overwritten and all other columns are preserved. A length
    outside 1 to ``capacity`` raises an error. Empty input produces an empty DataFrame.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stream = bins = None
        for batch in batches:
            sequence_ids, offsets = [], []
            for stream, length in zip(
                batch["stream"].to_pylist(), batch["row"].field("length").to_pylist()
            ):
                if not 0 < (length or 0) <= capacity:
                    raise ValueError(
                        f"a piece of length {length} cannot be packed into sequences of {capacity}"
                    )
                if stream != current_stream:
                    current_stream = stream
                    bins = OpenBins(capacity, max_open_bins)
                bin_id, offset = bins.place(length)
                sequence_ids.append(bin_id * n_streams + stream)
                offsets.append(offset)
            assignments = {
                "sequence_id": pa.array(sequence_ids, pa.int64()),
                "offset": pa.array(offsets, pa.int64()),
            }
            yield pa.record_batch({"row": batch["row"], **assignments})

    rows = checkpoint(
        chunks.select(pack_other_columns(chunks, ["sequence_id", "offset"]))
    )
    n_chunks = max(rows.count(), 1)
    n_streams = math.ceil(n_chunks / chunks_per_stream)
    n_runs = math.ceil(n_chunks / n_streams / (2 * max_open_bins))
    key_hash = xxhash64("row.doc_id", "row.piece", "row.length")
    return (
        rows.withColumn("stream", pmod(key_hash, n_streams))
        .repartition("stream")
        .sortWithinPartitions(
            "stream",
            pmod(F.hash(key_hash), n_runs),
            desc("row.length"),
            "row.doc_id",
            "row.piece",
        )
        .mapInArrow(
            pack_partition,
            StructType([rows.schema["row"]])
            .add("sequence_id", "long")
            .add("offset", "long"),
        )
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, packed ``ids``, and the ``doc_ids`` and ``offsets`` of its chunks.

    Null and duplicate document ids are preserved. Other columns are ignored. Empty input produces an empty DataFrame.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, token_ids: concat(acc, token_ids)
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            expr("parts.doc_id AS doc_ids"),
            expr("parts.offset AS offsets"),
        )
    )
