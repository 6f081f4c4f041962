"""Queries that run each corpus operator on a full table in a folder, using production parameters.

Large outputs are hashed so that runs are easy to compare. Unlike the operators, these are complete jobs: those that
pass texts or vectors to Python also set a small batch size on the session.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    crc32,
    format_string,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from millbook.functions.text import or_empty
from millbook.llm.conversation_repair import repair_conversations
from millbook.llm.corpus import read_table
from millbook.llm.cosine_search import CosineSearch
from millbook.llm.decontamination import find_contamination
from millbook.llm.embedding_dedup import embedding_groups
from millbook.llm.language_id import identify_language, train_language_model
from millbook.llm.packing import split_into_chunks, pack_chunks, with_checksums
from millbook.llm.prefix_trie import collect_turns, prefix_trie, with_ending_digests
from millbook.llm.pseudonyms import pseudonymize
from millbook.llm.quality import score_quality
from millbook.llm.simhash import simhash_groups
from millbook.llm.streaming_bpe import decode_tokens, encode_texts
from millbook.llm.substring_dedup import remove_repeated_windows
from millbook.llm.suffix_dedup import remove_repeated_bytes
from millbook.session import use_small_batches

KEY_SETTING = "spark.millbook.pseudonym.secret"
_TRIAL_KEY = "for trials only"


def pseudonym_key(spark: SparkSession, is_trial: bool = False) -> str:
    """Read the key from the ``KEY_SETTING`` config. If unset, trial runs warn and use a public key; others raise."""
    if key := spark.conf.get(KEY_SETTING, None):
        return key
    if not is_trial:
        raise ValueError(f"set {KEY_SETTING} to a secret key")
    logging.getLogger(__name__).warning(
        "%s is not set: anyone can reverse these pseudonyms", KEY_SETTING
    )
    return _TRIAL_KEY


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with its PII pseudonymized, and the number of values replaced."""
    pseudonymized_df = pseudonymize(
        read_table(spark, folder, "documents"), pseudonym_key(spark, is_trial=True)
    )
    return pseudonymized_df.select(
        "doc_id", "text", size("pseudonyms").cast("long").alias("n_replaced")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, ``base_failed`` and ``kept`` flags, and robust Mahalanobis distance."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored_df = score_quality(read_table(spark, folder, "documents"))
    return scored_df.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate links and group within its label, at a cosine similarity of at least 0.98."""
    use_small_batches(spark)
    return embedding_groups(
        read_table(spark, folder, "embeddings"), CosineSearch(threshold=0.98)
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 400-byte substrings and return each document's removal counts and a hash of the remaining bytes.

    Passages of 50 to 70 words are often too short to be removed. ``n_repeated`` also covers those by counting the
    bytes in repeated 250-byte substrings.
    """
    use_small_batches(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    deduped_df = remove_repeated_bytes(docs, length=400, flag_length=250)
    n_flagged = aggregate(
        "flagged_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    n_bytes = octet_length(or_empty("text")).cast("long")
    return deduped_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        n_flagged.alias("n_repeated"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from model training."""
    use_small_batches(spark)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, folder, "documents").withColumn("held_out", is_held_out)
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_language(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with hashes of its token IDs and decoded text."""
    use_small_batches(spark)
    decoded_df = decode_tokens(
        encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"))
    )
    return decoded_df.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk after packing into 4096-token sequences."""
    use_small_batches(spark)
    return pack_chunks(
        with_checksums(split_into_chunks(read_table(spark, folder, "documents")))
    )


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles, and its group at a Hamming distance of at most 2."""
    use_small_batches(spark)
    groups_df = simhash_groups(
        read_table(spark, folder, "documents"), shingle_words=3, max_distance=2
    )
    return groups_df.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
        "kept",
    )


def repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 35-word windows and return each document's removal count and a hash of the remaining words."""
    deduped_df = remove_repeated_windows(
        read_table(spark, folder, "documents").select("doc_id", "text"), window=35
    )
    normalized_text = trim(
        regexp_replace(or_empty("text"), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 10-grams shared with ``benchmark``, and hash the IDs of the matched items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_contamination(
        docs, read_table(spark, folder, "benchmark"), window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def shared_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each node in the prefix trie of the ``conversations`` table."""
    return trie_summary(collect_turns(read_table(spark, folder, "conversations")))


def trie_summary(conversations: DataFrame) -> DataFrame:
    """Return the counts for each prefix trie node, and a hash of the IDs of the conversations that end there."""
    return with_ending_digests(prefix_trie(conversations)).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        "ends_sha256",
    )


def conversation_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the faults and minimum-cost repair for each conversation in the ``conversations`` table."""
    return repair_summary(read_table(spark, folder, "conversations"))


def repair_summary(
    turns_df: DataFrame, expected_df: DataFrame | None = None
) -> DataFrame:
    """Return each conversation's faults, repair cost, edit script (``audit``) and a hash of its repaired turns.

    A ``conv_id`` in ``expected_df`` that is missing from ``turns_df`` is reported as an empty conversation.
    """
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit(":"), turn["text"])
    )
    digest = sha2(array_join(lines, "\n"), 256)
    summary_df = (
        repair_conversations(turns_df)
        .withColumn("repaired_sha256", digest)
        .drop("turns")
    )
    if expected_df is None:
        return summary_df
    expected_ids_df = expected_df.select(col("conv_id").alias("expected_id")).distinct()
    return (
        summary_df.join(
            expected_ids_df, col("conv_id").eqNullSafe(col("expected_id")), "full"
        )
        .withColumn("conv_id", coalesce("conv_id", "expected_id"))
        .drop("expected_id")
        .fillna(0, summary_df.columns[1:])
        .fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
    )
