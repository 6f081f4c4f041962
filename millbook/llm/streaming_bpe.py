"""Byte-level BPE encoding and decoding of a corpus. Each runs in a single pass without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from millbook.llm.arrays import flatten_bytes, sizes_to_offsets
from millbook.llm.bpe_transducer import (
    BpeMerger,
    StreamDecoder,
    StreamEncoder,
    Vocabulary,
)
from millbook.llm.tokenizing import tokenizer_file
from millbook.llm.word_splitting import character_kinds

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def encode_texts(
    docs: DataFrame, tokenizer: str = DEFAULT_TOKENIZER, step: int = 1 << 21
) -> DataFrame:
    """Encode the full ``text`` into ``token_ids``, matching the ``tokenizers`` library with no special tokens added.

    Special token strings in the text are encoded as those tokens. The transducer reads chunks of ``step`` bytes, so its
    memory use is independent of text length; the chunk size does not affect the result. A null or empty text has no
    tokens. An existing ``token_ids`` column is replaced, other columns are preserved, and rows are processed
    independently. Empty input gives empty output.
    """
    vocabulary = _vocabulary(tokenizer)
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.ids, vocabulary.merges, character_kinds())
    )
    special_tokens = vocabulary.specials

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids, merges, char_classes = broadcast_tables.value
        encoder = StreamEncoder(BpeMerger(ids, merges), special_tokens, char_classes)
        return (_encode(encoder, texts, step) for texts in batches)

    # Mark the UDF nondeterministic, or Spark inlines it into each downstream use and encodes every text repeatedly.
    return docs.withColumn("token_ids", encode.asNondeterministic()("text"))


def decode_tokens(
    df: DataFrame, tokenizer: str = DEFAULT_TOKENIZER, step: int = 8192
) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a ``decoded`` text column in chunks of ``step`` ids.

    Null and unknown ids are skipped, a null list is treated as empty, and invalid UTF-8 becomes U+FFFD. An existing
    ``decoded`` column is replaced, other columns are preserved, and rows are processed independently. Empty input gives
    empty output.
    """
    broadcast_token_bytes = df.sparkSession.sparkContext.broadcast(
        _vocabulary(tokenizer).spellings()
    )

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = StreamDecoder(broadcast_token_bytes.value)
        for batch in batches:
            ids = batch.flatten().fill_null(-1).to_numpy()
            bounds = pairwise(
                sizes_to_offsets(batch.value_lengths().fill_null(0).to_numpy())
            )
            yield pa.array(
                [_decode(decoder, ids[start:end], step) for start, end in bounds],
                pa.string(),
            )

    return df.withColumn("decoded", decode("token_ids"))


def _vocabulary(tokenizer: str) -> Vocabulary:
    return Vocabulary(tokenizer_file(tokenizer).read_text(encoding="utf-8"))


def _encode(encoder: StreamEncoder, texts: pa.Array, step: int) -> pa.ListArray:
    data, offsets = flatten_bytes(texts)
    text_ends = offsets[1:]
    id_chunks = []
    offset_chunks = [[0]]
    n_tokens = 0
    for start in range(0, len(data) + 1, step):
        ends_in_chunk = (
            text_ends[(text_ends >= start) & (text_ends < start + step)] - start
        )
        ids, id_ends = encoder.feed(data[start : start + step].tobytes(), ends_in_chunk)
        id_chunks.append(ids)
        offset_chunks.append(n_tokens + id_ends)
        n_tokens += len(ids)
    return pa.ListArray.from_arrays(
        np.concatenate(offset_chunks), np.concatenate(id_chunks)
    )


def _decode(decoder: StreamDecoder, ids: np.ndarray, step: int) -> str:
    starts = range(0, len(ids), step)
    return "".join(
        decoder.feed(ids[start : start + step], final=start == starts[-1])
        for start in starts
    )
