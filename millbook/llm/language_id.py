"""Language identification using unigram models over the subword pieces of a fixed public vocabulary.

Each language has its own piece probabilities. A text's likelihood is marginalized over all segmentations, so no
language's score depends on a single tokenization. Pieces never span whitespace, so the likelihood factorizes over words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    exp,
    explode,
    greatest,
    lit,
    log1p,
    map_from_arrays,
    pmod,
    row_number,
    when,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from millbook.llm.arrays import WordCache, sizes_to_offsets
from millbook.llm.corpus import checkpoint, pack_other_columns, share, words
from millbook.llm.piece_lattice import Lattice, PieceTrie, long_word_likelihoods
from millbook.llm.tokenizing import tokenizer_file

UNDETERMINED = "und"

_LATTICE_CELLS = 1 << 18
_MEMO_BYTES = 100 << 20
_CACHE_BYTES = 100_000
# A lattice iterates over each byte of its longest word, so longer words are scored with long_word_likelihoods instead.
_LONG_WORD = 512

# The most likely language so far, its log-likelihood, and the log-sum-exp of all log-likelihoods.
_SCORE_SCHEMA = "struct<lang: string, best: double, total: double>"


@dataclass(frozen=True)
class LanguageBlock:
    """Model parameters for a subset of languages. ``log_probabilities`` has shape ``(len(pieces), len(languages))``."""

    languages: list[str]
    pieces: list[bytes]
    log_probabilities: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Model for any number of languages, split into broadcast blocks that are loaded one at a time."""

    blocks: list[Broadcast[LanguageBlock]]


def train_language_model(
    docs: DataFrame,
    vocabulary: str = "piece_bpe_32k.model",
    max_documents: int = 2000,
    iterations: int = 3,
    smoothing: float = 0.001,
    languages_per_block: int = 256,
) -> LanguageModel:
    """Learn piece probabilities from ``text`` and ``lang`` by expectation maximization over all segmentations.

    Samples up to ``max_documents`` full texts per language by hash. Texts are deduplicated, and rows with a null
    language or no letters are dropped. ``smoothing`` is the probability mass that each language distributes uniformly
    over the vocabulary. Returns an empty model if there are no valid rows.

    Languages are hash-partitioned into blocks of about ``languages_per_block``, at 128 kB per language. Each block
    needs its own pass over the documents, here and in ``identify_language``. Block size does not affect the result.
    """
    labelled = docs.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    labelled = labelled.withColumn("draw", pmod(xxhash64("text"), 1 << 53) / (1 << 53))
    languages = checkpoint(
        labelled.groupBy("lang").agg(approx_count_distinct("draw").alias("texts"))
    )
    n_blocks = math.ceil(languages.count() / languages_per_block)
    pieces = load_pieces(vocabulary)
    blocks = []
    for block_idx in range(n_blocks):
        if counts := dict(
            languages.filter(pmod(xxhash64("lang"), n_blocks) == block_idx).collect()
        ):
            block = _fit_block(
                _sample(labelled, counts, max_documents),
                sorted(counts),
                pieces,
                iterations,
                smoothing,
            )
            blocks.append(share(docs.sparkSession, block))
    return LanguageModel(blocks)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and ``score``, its posterior probability.

    Uses a uniform prior and breaks ties alphabetically. The result is ``und`` with score 0 if the text is null or has
    no letters, or if the model is empty. Existing ``lang_pred`` and ``score`` columns are overwritten and all other
    columns are preserved. Rows are scored independently, without a shuffle. Empty input produces an empty
    DataFrame.
    """
    rows = docs.select(
        pack_other_columns(docs, ["lang_pred", "score"]),
        lit(None).cast(_SCORE_SCHEMA).alias("standing"),
    )
    for block_idx, block in enumerate(model.blocks):
        rows = checkpoint(rows) if block_idx else rows
        rows = rows.withColumn("new", _score_block(block, "row.text")).select(
            "row", _merge_scores("standing", "new")
        )
    has_prediction = col("row.text").rlike(r"\p{L}") & col("standing").isNotNull()
    return rows.select(
        "row.*",
        when(has_prediction, col("standing.lang"))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        when(has_prediction, exp(col("standing.best") - col("standing.total")))
        .otherwise(0.0)
        .alias("score"),
    )


def load_pieces(vocabulary: str) -> list[bytes]:
    """Load a SentencePiece model's pieces, lowercased with a space as the word-start marker, plus all single bytes."""
    processor = SentencePieceProcessor(model_file=str(tokenizer_file(vocabulary)))
    special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
    regular_ids = (
        idx
        for idx in range(len(processor))
        if not any(check(idx) for check in special_checks)
    )
    pieces = {
        processor.id_to_piece(idx).replace("▁", " ").lower().encode()
        for idx in regular_ids
    }
    return sorted(pieces | {bytes([byte]) for byte in range(256)})


def _score_block(block: Broadcast[LanguageBlock], text_col: str) -> Column:
    @arrow_udf(_SCORE_SCHEMA)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_Scorer(block.value).predict, batches)

    return predict(text_col)


def _merge_scores(running_score_col: str, new: str) -> Column:
    old, new = col(running_score_col), col(new)
    is_new_best = (new["best"] > old["best"]) | (
        (new["best"] == old["best"]) & (new["lang"] < old["lang"])
    )
    total = greatest(old["total"], new["total"]) + log1p(
        exp(-F.abs(old["total"] - new["total"]))
    )
    merged = when(is_new_best, new).otherwise(old).withField("total", total)
    return when(old.isNull(), new).otherwise(merged).alias(running_score_col)


def _fit_block(
    sample: DataFrame,
    languages: list[str],
    pieces: list[bytes],
    iterations: int,
    smoothing: float,
) -> LanguageBlock:
    block = LanguageBlock(
        languages,
        pieces,
        np.full((len(pieces), len(languages)), -math.log(len(pieces)), np.float32),
    )
    word_counts = checkpoint(
        sample.select("lang", explode(words("text")).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    word_counts = word_counts.repartition(math.ceil(word_counts.count() / _CACHE_BYTES))
    for _ in range(iterations):
        piece_counts = _expected_counts(word_counts, block)
        probabilities = (1 - smoothing) * piece_counts / piece_counts.sum(
            axis=0
        ) + smoothing / len(pieces)
        block = replace(
            block, log_probabilities=np.log(probabilities).astype(np.float32)
        )
    return block


def _sample(
    labelled: DataFrame, doc_counts: dict[str, int], max_documents: int
) -> DataFrame:
    """Sample up to ``max_documents`` distinct texts per language, taking those with the lowest ``draw``.

    A pre-filter on ``draw`` limits deduplication and ranking to a small oversample.
    """
    fractions = [(2 * max_documents + 30) / count for count in doc_counts.values()]
    fraction = map_from_arrays(lit(list(doc_counts)), lit(fractions))[col("lang")]
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked = labelled.filter(col("draw") < fraction).distinct().withColumn("rank", rank)
    return ranked.filter(col("rank") <= max_documents)


def _expected_counts(word_counts: DataFrame, model: LanguageBlock) -> np.ndarray:
    """Compute expected piece counts per language (E-step). Only this model-sized table is collected to the driver."""
    broadcast_model = share(word_counts.sparkSession, model)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block = broadcast_model.value
        trie = PieceTrie(block.pieces)
        totals = np.zeros(block.log_probabilities.shape)
        for batch in batches:
            for lang in batch["lang"].unique():
                lang_rows = batch.filter(pc.equal(batch["lang"], lang))
                lang_idx = block.languages.index(lang.as_py())
                weights = lang_rows["count"].to_numpy()
                log_probs = block.log_probabilities[:, lang_idx].copy()
                for word_slice, lattice in _build_lattices(
                    trie, _spellings(lang_rows["word"]), _LATTICE_CELLS
                ):
                    totals[:, lang_idx] += lattice.expected_counts(
                        log_probs, weights[word_slice]
                    )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "uses": totals[totals != 0]}
        )

    sums = (
        word_counts.mapInArrow(compute_partial_counts, "cell long, uses double")
        .groupBy("cell")
        .agg(F.sum("uses"))
        .toArrow()
    )
    broadcast_model.destroy()
    counts = np.zeros(model.log_probabilities.shape)
    counts.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return counts


class _Scorer:
    """Per-task text scorer that caches word scores to avoid recomputing them."""

    def __init__(self, model: LanguageBlock):
        self._model = model
        self._trie = PieceTrie(model.pieces)
        self._memo = WordCache(
            self._score_words, _MEMO_BYTES // (150 + 8 * len(model.languages))
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        is_word = pc.not_equal(split.flatten(), "")
        tokens = split.flatten().filter(is_word).dictionary_encode()
        text_idx = split.value_parent_indices().filter(is_word).to_numpy()
        word_idx = tokens.indices.to_numpy()
        packed = b"".join(self._memo(_spellings(tokens.dictionary)))
        scores = np.frombuffer(packed).reshape(-1, len(self._model.languages))

        totals = np.column_stack(
            [
                np.bincount(text_idx, column.take(word_idx), len(texts))
                for column in scores.T
            ]
        )
        best = totals.max(axis=1)
        log_sum_exp = best + np.log(np.exp(totals - best[:, None]).sum(axis=1))
        predictions = pa.array(self._model.languages).take(totals.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predictions, best.astype(float), log_sum_exp], ["lang", "best", "total"]
        )

    def _score_words(self, tokens: list[bytes]) -> list[bytes]:
        log_probs = self._model.log_probabilities
        is_short = np.array([len(word) <= _LONG_WORD for word in tokens], bool)
        scores = np.empty((len(tokens), log_probs.shape[1]))
        short_idx = np.flatnonzero(is_short)
        batch_bytes = _LATTICE_CELLS // log_probs.shape[1]
        for word_slice, lattice in _build_lattices(
            self._trie, list(compress(tokens, is_short)), batch_bytes
        ):
            scores[short_idx[word_slice]] = lattice.log_likelihoods(log_probs)
        for word_idx in np.flatnonzero(~is_short):
            scores[word_idx] = long_word_likelihoods(
                self._trie, tokens[word_idx], log_probs
            )
        return scores.view(f"V{8 * log_probs.shape[1]}").ravel().tolist()


def _spellings(tokens: pa.Array) -> list[bytes]:
    """Normalize words to match the vocabulary by lowercasing them and prepending a space."""
    normalized = pc.binary_join_element_wise(
        "", pc.utf8_lower(tokens).cast(pa.string()), " "
    )
    return normalized.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def _build_lattices(
    trie: PieceTrie, tokens: Sequence[bytes], batch_bytes: int
) -> Iterator[tuple[slice, Lattice]]:
    """Group whole words into batches of about ``batch_bytes`` and yield each slice of ``tokens`` with its lattice."""
    offsets = sizes_to_offsets(list(map(len, tokens)))
    start = 0
    while start < len(tokens):
        word_slice = slice(
            start, np.searchsorted(offsets, offsets[start] + batch_bytes)
        )
        yield word_slice, Lattice(trie, tokens[word_slice])
        start = word_slice.stop
