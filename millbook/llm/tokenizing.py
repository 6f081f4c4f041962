"""Utilities for locating public tokenizer files and tokenizing texts efficiently in batches."""

from __future__ import annotations

import codecs
import os
import re
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer, pre_tokenizers

from millbook.functions import ColumnOrName
from millbook.llm.arrays import WordCache, binary_slices, flatten_bytes
from millbook.llm.word_splitting import BYTE_SYMBOLS

TOKEN_ID_DTYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 600_000
_WORDS_PER_CALL = 256
# Lead bytes of UTF-8 whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3"
_PUNCTUATION = b".,!"
_SEPARATOR = " \x00"
_WORD_DELIMITERS = (b" ", b"\n")
# Latin and Cyrillic letters that remain a single letter after normalization and lowercasing, regardless of context.
_PLAIN_LETTER = "[A-Za-zÀ-ÖØ-öø-įı-žƠơƯưЀ-џẠ-ỹ]"


def tokenizer_file(name: str) -> Path:
    """Resolve ``name`` against the ``TOKENIZER_DIR`` environment variable, unless it is already an absolute path."""
    return (
        Path(name) if os.path.isabs(name) else Path(os.environ["TOKENIZER_DIR"], name)
    )


def packed_token_ids(spark: SparkSession, text: ColumnOrName, tokenizer: str) -> Column:
    """Return the ``tokenizers`` library's token IDs, packed as little-endian uint32. Null text is treated as empty.

    ``tokenizer`` is the JSON file of a tokenizer that starts a new token at the whitespace before every word and at
    punctuation after a letter, as byte-level and word-level BPE do. The file is read only on the driver.
    """
    broadcast_json = spark.sparkContext.broadcast(
        tokenizer_file(tokenizer).read_text(encoding="utf-8")
    )

    @arrow_udf("binary")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(WordwiseTokenizer(broadcast_json.value).encode, batches)

    return tokenize(text)


class PlainWordEncoder:
    """Encodes plain-letter words directly with the model of a lowercasing BPE tokenizer with an end-of-word suffix.

    This skips normalization and pre-tokenization, which take twice as long as merging and are trivial for such words.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._bare = Tokenizer(tokenizer.model)
        self._bare.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        vocabulary = self._bare.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True

    @classmethod
    def suits(cls, tokenizer: Tokenizer) -> bool:
        """Check that ``tokenizer`` keeps plain letters as one word, matches ``_spell`` and can end a word on each."""
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        if not (
            suffix
            and tokenizer.normalizer is not None
            and tokenizer.pre_tokenizer is not None
        ):
            return False
        letters = "".join(re.findall(_PLAIN_LETTER, "".join(map(chr, range(0x2000)))))
        symbols = cls._spell(letters.encode())
        words = tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(f" {letters}\n{letters}")
        )
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        return (
            [word for word, _ in words] == [symbols, symbols]
            and all(
                tokenizer.token_to_id(symbol + suffix) is not None
                for symbol in set(symbols)
            )
            and not any(
                re.fullmatch(rf"\s?{_PLAIN_LETTER}*", token) for token in added_tokens
            )
        )

    @staticmethod
    def accepts(words: pa.BinaryArray) -> pa.BooleanArray:
        return pc.match_substring_regex(
            words.cast(pa.string()), rf"^[ \n]{_PLAIN_LETTER}+$"
        )

    def encode(self, words: pa.BinaryArray) -> pa.BinaryArray:
        data, offsets = flatten_bytes(words)
        batches = (
            self._spell(chunk.tobytes())
            for chunk in np.split(data, offsets[_WORDS_PER_CALL::_WORDS_PER_CALL])
        )
        ids = np.concatenate([_ids(self._bare, batch) for batch in batches])
        return binary_slices(
            ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        )

    @staticmethod
    def _spell(words: bytes) -> str:
        symbols = codecs.charmap_decode(
            words.decode().lower().replace("\n", " ").encode(), "strict", BYTE_SYMBOLS
        )[0]
        return symbols.replace(BYTE_SYMBOLS[ord(" ")], " ")


class WordwiseTokenizer:
    """Splits texts at guaranteed token boundaries and caches the results, so each distinct word is encoded once."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._starts_word = np.ones(256, bool)
        self._starts_word[
            [*_WHITESPACE_LEAD_BYTES, *(token[0] for token in added_tokens)]
        ] = False
        self._marks = set(_PUNCTUATION).difference(*added_tokens)
        self._separator = _ids(self._tokenizer, _SEPARATOR)
        self._plain = (
            PlainWordEncoder(self._tokenizer)
            if PlainWordEncoder.suits(self._tokenizer)
            else None
        )
        self._memo = WordCache(
            self._encode_by_kind if self._plain else self._encode_words,
            _WORD_CACHE_SIZE,
        )

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        is_boundary[spaces] = self._starts_word[data[spaces + 1]]
        for punct_byte in self._marks:
            prev_idx = np.flatnonzero(data[1:] == punct_byte)
            is_boundary[prev_idx + 1] = np.isin(
                data[prev_idx], list(string.ascii_letters.encode())
            )
        # Do not split at a text's last byte, since the lookahead byte belongs to the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_slices(data, boundaries).dictionary_encode()
        encoded = pa.array(
            self._memo(words.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        ids, word_offsets = flatten_bytes(encoded.take(words.indices))
        return binary_slices(
            ids, word_offsets[np.searchsorted(boundaries, text_offsets)]
        )

    def _encode_by_kind(self, words: list[bytes]) -> list[bytes]:
        word_array = pa.array(words, pa.binary())
        results = np.empty(len(words), object)
        is_plain = self._plain.accepts(word_array).to_numpy(zero_copy_only=False)
        results[is_plain] = self._plain.encode(word_array.filter(is_plain)).to_numpy(
            zero_copy_only=False
        )
        results[~is_plain] = np.array(
            self._encode_words(word_array.filter(~is_plain).to_pylist()), object
        )
        return results.tolist()

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        delimited = [word for word in words if word.startswith(_WORD_DELIMITERS)]
        batches = (
            delimited[start : start + _WORDS_PER_CALL]
            for start in range(0, len(delimited), _WORDS_PER_CALL)
        )
        results = (ids for batch in batches for ids in self._encode_together(batch))
        return [
            (
                next(results)
                if word.startswith(_WORD_DELIMITERS)
                else self._encode_alone(word)
            )
            for word in words
        ]

    def _encode_alone(self, word: bytes) -> bytes:
        return _ids(self._tokenizer, word.decode()).tobytes()

    def _encode_together(self, words: list[bytes]) -> list[bytes]:
        """Encode a batch of words in one call to amortize the call overhead. Separators mark where each word ends."""
        ids = _ids(
            self._tokenizer, _SEPARATOR.encode().join(words).decode() + _SEPARATOR
        )
        ends = (
            (np.flatnonzero(ids == self._separator[-1]) + 1) * TOKEN_ID_DTYPE.itemsize
        ).tolist()
        if len(ends) != len(words):
            return list(map(self._encode_alone, words))
        packed = ids.tobytes()
        separator_size = self._separator.nbytes
        return [
            packed[start : end - separator_size] for start, end in zip([0, *ends], ends)
        ]


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
        TOKEN_ID_DTYPE,
    )
