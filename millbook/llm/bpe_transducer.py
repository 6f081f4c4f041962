"""Streaming byte-level BPE encoder and decoder: state machines whose memory use is independent of input length."""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from millbook.llm.arrays import binary_slices, flatten_bytes, sizes_to_offsets
from millbook.llm.word_splitting import BYTE_SYMBOLS, SPLIT_LOOKAHEAD, word_starts

# Maximum word length in bytes for vectorized merging. A longer word would stall the whole batch.
_SHORT_WORD = 128


def sufficient_lookahead(merges: Sequence[tuple[bytes, bytes]]) -> int:
    """Return how many bytes must follow a token to guarantee that further input cannot change it.

    Further input can change only the last token directly. That change can propagate to the preceding token through a
    later merge of the two, and so on. The longest such chain is found in one pass in merge order (following Berglund
    and van der Merwe, 2023), which requires that every token is produced by exactly one merge before it is used.
    """
    lookahead = {bytes([byte]): 0 for byte in range(256)}
    for left, right in merges:
        if left not in lookahead or right not in lookahead or left + right in lookahead:
            raise ValueError(f"the merge of {left!r} and {right!r} is out of order")
        lookahead[left] = lookahead[left + right] = max(
            lookahead[left], len(left) + lookahead[right]
        )
    return max(lookahead.values())


class Vocabulary:
    """Byte-level BPE vocabulary parsed from a ``tokenizers`` JSON definition."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _require_plain_byte_level(config)
        symbol_to_byte = {ord(symbol): byte for byte, symbol in enumerate(BYTE_SYMBOLS)}

        def to_bytes(token: str) -> bytes:
            return token.translate(symbol_to_byte).encode("latin-1")

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self.merges = [(to_bytes(left), to_bytes(right)) for left, right in pairs]
        self.ids = {
            to_bytes(token): token_id
            for token, token_id in config["model"]["vocab"].items()
        }
        self.specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

    def spellings(self) -> list[bytes]:
        """Return the token bytes indexed by id, with empty bytes for unused ids."""
        id_to_token = {token_id: token for token, token_id in self.ids.items()}
        id_to_token |= {
            token_id: token.encode() for token, token_id in self.specials.items()
        }
        return [
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
        ]


class BpeMerger:
    """Applies BPE merges to words, using a fixed-size sliding window for long words."""

    def __init__(self, ids: dict[bytes, int], merges: Sequence[tuple[bytes, bytes]]):
        self.lookahead = sufficient_lookahead(merges)
        self.window = self.lookahead + max(self.lookahead, *map(len, ids))
        self._lengths = {token_id: len(token) for token, token_id in ids.items()}
        self._of_byte = np.array([ids[bytes([byte])] for byte in range(256)])
        self._made = np.array([ids[left + right] for left, right in merges])
        self._ranks = {
            ids[left] << 32 | ids[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self._pairs = pd.Index(list(self._ranks))

    def advance(self, data: bytes) -> tuple[list[int], int]:
        """Return a partial word's stable leading ids and the bytes consumed. Fewer than ``window`` bytes remain."""
        stable_ids, start = [], 0
        while len(data) - start >= self.window:
            limit = start + self.window - self.lookahead
            for token in self.merge(data[start : start + self.window]):
                if start + self._lengths[token] > limit:
                    break
                stable_ids.append(token)
                start += self._lengths[token]
        return stable_ids, start

    def finish(self, data: bytes) -> list[int]:
        """Return the token ids for ``data``, which ends a word."""
        stable_ids, consumed = self.advance(data)
        return stable_ids + self.merge(data[consumed:])

    def merge(self, data: bytes) -> list[int]:
        """Repeatedly merge the leftmost lowest-rank pair until no merge applies."""
        ranks, no_merge = self._ranks, len(self._ranks)
        tokens = self._of_byte[list(data)].tolist()
        pair_ranks = [
            ranks.get(left << 32 | right, no_merge)
            for left, right in zip(tokens, tokens[1:])
        ]
        while pair_ranks and (min_rank := min(pair_ranks)) < no_merge:
            index = pair_ranks.index(min_rank)
            del pair_ranks[index], tokens[index]
            tokens[index] = self._made.item(min_rank)
            for left in range(max(index - 1, 0), min(index + 1, len(pair_ranks))):
                pair_ranks[left] = ranks.get(
                    tokens[left] << 32 | tokens[left + 1], no_merge
                )
        return tokens

    def merge_each(self, words: pa.Array) -> pa.BinaryArray:
        """Vectorized ``merge`` that returns packed 32-bit ids. Each iteration applies one merge per unfinished word."""
        data, offsets = flatten_bytes(words)
        # Each word is a doubly linked list of tokens, terminated at both ends by ``sentinel``, which holds no token.
        sentinel = len(data)
        no_merge = len(self._ranks) << 32
        tokens = np.append(self._of_byte[data], -1)
        indices = np.arange(len(data) + 1)
        next_index, prev_index = indices + 1, indices - 1
        next_index[offsets - 1] = prev_index[offsets] = sentinel

        def get_priorities(left_indices: np.ndarray) -> np.ndarray:
            ranks = self._pairs.get_indexer(
                tokens[left_indices] << 32 | tokens[next_index[left_indices]]
            )
            return np.where(ranks < 0, no_merge, ranks << 32 | left_indices)

        priorities = get_priorities(indices)
        bounds = np.column_stack([offsets[:-1], offsets[1:]])
        while len(bounds):
            best = np.minimum.reduceat(priorities, bounds.ravel())[::2]
            bounds = bounds.compress(best < no_merge, axis=0)
            best = best[best < no_merge]
            left = best & 0xFFFFFFFF
            right = next_index[left]
            tokens[left], tokens[right], priorities[right] = (
                self._made[best >> 32],
                -1,
                no_merge,
            )
            next_index[left] = next_index[right]
            prev_index[next_index[left]] = left
            changed = np.concatenate([prev_index[left], left])
            priorities[changed] = get_priorities(changed)
        return binary_slices(
            tokens[tokens >= 0].astype(np.int32), sizes_to_offsets(tokens >= 0)[offsets]
        )


class StreamEncoder:
    """Encodes concatenated UTF-8 texts in chunks of any size, emitting each token once further input cannot change it.

    Between calls it buffers a few bytes whose word boundaries are undetermined, plus less than one window of a partial
    word. ``char_classes`` is the result of ``character_kinds``.
    """

    def __init__(
        self,
        merger: BpeMerger,
        special_tokens: dict[str, int],
        char_classes: np.ndarray,
    ):
        self._merger, self._kinds = merger, char_classes
        self._specials = {
            token.encode(): token_id for token, token_id in special_tokens.items()
        }
        self._special = re.compile(
            b"|".join(map(re.escape, sorted(self._specials, key=len, reverse=True)))
            or b"(?!)"
        )
        self._undecided = max(map(len, self._specials), default=0) + SPLIT_LOOKAHEAD
        #: Buffered bytes that have not been emitted yet. The first ``_in_word`` are known to belong to a single word.
        self.held, self._in_word = b"", 0

    def feed(
        self, chunk: bytes, ends: Sequence[int] = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids finalized by ``chunk``, and its end-of-text offsets ``ends`` as offsets into those ids."""
        data = self.held + chunk
        ends = np.asarray(ends, np.int64) + len(self.held)
        boundaries = (
            self._word_starts(data[self._in_word :], ends - self._in_word)
            + self._in_word
        )
        boundaries[0] = 0
        boundaries = boundaries[
            boundaries <= max(len(data) - self._undecided, ends.max(initial=0))
        ]
        words = binary_slices(
            np.frombuffer(data, np.uint8), boundaries
        ).dictionary_encode()
        packed, offsets = flatten_bytes(
            self._encode_words(words.dictionary).take(words.indices)
        )

        # Encode long words incrementally, buffering enough bytes for the remainder to be split as the same word type.
        tail = data[boundaries[-1] :]
        safe_len = len(tail) - self._undecided - SPLIT_LOOKAHEAD
        while safe_len > 0 and 0x80 <= tail[safe_len] < 0xC0:
            safe_len -= 1
        if safe_len < SPLIT_LOOKAHEAD:
            safe_len = 0 if boundaries[-1] else self._in_word
        stable_ids, consumed = self._merger.advance(tail[:safe_len])
        self.held, self._in_word = tail[consumed:], safe_len - consumed

        ids = np.concatenate([packed.view(np.int32), np.array(stable_ids, np.int32)])
        return ids, offsets[np.searchsorted(boundaries, ends)] // ids.itemsize

    def _word_starts(self, data: bytes, ends: np.ndarray) -> np.ndarray:
        special_spans = np.array(
            list(self._special_spans(data, ends.tolist())), np.int64
        )
        is_start = word_starts(
            np.frombuffer(data, np.uint8), np.append(ends, special_spans), self._kinds
        )
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        return np.flatnonzero(is_start)

    def _special_spans(self, data: bytes, ends: list[int]) -> Iterator[tuple[int, int]]:
        for start, end in zip([0, *ends], [*ends, len(data)]):
            yield from (
                match.span() for match in self._special.finditer(data, start, end)
            )

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        def encode_word(word: bytes) -> bytes:
            ids = (
                [self._specials[word]]
                if word in self._specials
                else self._merger.finish(word)
            )
            return np.array(ids, np.int32).tobytes()

        is_special = pc.is_in(words, pa.array(list(self._specials), pa.binary()))
        needs_fallback = pc.or_(
            is_special, pc.greater(pc.binary_length(words), _SHORT_WORD)
        )
        batch_ids = self._merger.merge_each(pc.if_else(needs_fallback, b" ", words))
        fallback_ids = pa.array(
            map(encode_word, words.filter(needs_fallback).to_pylist()), pa.binary()
        )
        return pc.replace_with_mask(batch_ids, needs_fallback, fallback_ids)


class StreamDecoder:
    """Decodes token ids in chunks of any size, emitting complete characters and buffering at most one partial one."""

    def __init__(self, token_bytes: Sequence[bytes]):
        self._spellings = pa.array([*token_bytes, b""], pa.binary())
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray, final: bool = False) -> str:
        """Decode ``ids``, skipping unknown ids. Invalid bytes become U+FFFD. ``final`` flushes and resets the state."""
        tokens = self._spellings.take(
            np.minimum(ids.astype(np.uint32), len(self._spellings) - 1)
        )
        return self._characters.decode(
            tokens.buffers()[2].to_pybytes()[: tokens.total_values_length], final
        )


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers can be streamed")
