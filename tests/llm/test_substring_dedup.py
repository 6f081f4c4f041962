import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import create_map, lit, timestamp_seconds

from millbook.llm.queries import repeated_windows
from millbook.llm.substring_dedup import count_min_estimates, remove_repeated_windows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_random_text,
    add_conflicting_columns,
)


def deduplicate_brute_force(texts, window):
    """Yield the word count, removed word count and remaining words for each text."""
    corpus = [tuple((text or "").encode().split()) for text in texts]
    window_counts = Counter(
        words[start : start + window]
        for words in corpus
        for start in range(len(words) - window + 1)
    )
    for words in corpus:
        duplicate_starts = [
            start
            for start in range(len(words) - window + 1)
            if window_counts[words[start : start + window]] > 1
        ]
        removed_positions = {
            start + i for start in duplicate_starts for i in range(window)
        }
        yield len(words), len(removed_positions), [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


def test_count_min_sketch_never_underestimates_and_rarely_overestimates():
    keys = np.random.default_rng(11).integers(0, 2**32, 100_000, dtype=np.uint32)
    keys = np.concatenate([keys, keys[:5000], np.repeat(keys[0], 70_000)])
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    estimates = count_min_estimates(keys)
    assert (estimates >= counts[inverse]).all()
    assert 0 < (estimates[counts[inverse] == 1] > 1).mean() < 0.02


def test_digests_match_brute_force_at_production_window_size(spark, tmp_path):
    rng = random.Random(12)
    at_threshold, below_threshold, split_passage, self_repeat, long_passage = (
        generate_random_text(rng, size).split() for size in (35, 34, 60, 40, 40_000)
    )
    word_lists = [
        ["1", *at_threshold, "2"],
        ["3", *at_threshold],
        ["1", *below_threshold, "2"],
        ["3", *below_threshold],
        split_passage,
        split_passage[:30],
        split_passage[30:],
    ]
    word_lists += [
        [*self_repeat, "-", *self_repeat],
        ["z"] * 35,
        ["y"] * 36,
        long_passage,
        long_passage[20_000:20_100] + long_passage[-50:],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(rng.choice([" ", "\n", " \t "]).join(words) for words in word_lists),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    rows = by_id(repeated_windows(spark, str(tmp_path)))
    assert [row["n_removed"] for row in rows[len(EDGE_CASE_TEXTS) :]] == [
        35,
        35,
        0,
        0,
        0,
        0,
        0,
        80,
        0,
        36,
        150,
        150,
    ]
    expected = [
        [n_words, n_removed, hashlib.sha256(b" ".join(kept_words)).hexdigest()]
        for n_words, n_removed, kept_words in deduplicate_brute_force(texts, 35)
    ]
    assert [list(row.values())[1:] for row in rows] == expected


@pytest.mark.parametrize("max_direct", [100, 2], ids=["direct", "relayed"])
@pytest.mark.parametrize("window", [1, 4])
def test_matches_brute_force_with_many_buckets_and_skewed_input(
    spark, window, max_direct
):
    rng = random.Random(13)
    shared_passage = generate_random_text(rng, 9)
    texts = [
        f"{generate_random_text(rng, rng.randrange(40), 'ab')} {shared_passage * (i % 3 == 0)} {generate_random_text(rng, 5)}"
        for i in range(300)
    ]
    texts += texts[:20] + EDGE_CASE_TEXTS
    rows = by_id(
        remove_repeated_windows(
            documents(spark, texts), window, bucket_bytes=2500, max_direct=max_direct
        )
    )
    actual = [
        (row["n_words"], row["n_removed"], (row["text"] or "").encode().split())
        for row in rows
    ]
    assert actual == list(deduplicate_brute_force(texts, window))
    assert all(
        row["text"] == text for row, text in zip(rows, texts) if not row["n_removed"]
    )


def test_relayed_shuffle_detects_passages_shared_by_only_two_distant_documents(spark):
    rng = random.Random(14)
    texts = [
        f"{generate_random_text(rng, 6)} {passage} {generate_random_text(rng, 6)}"
        for passage in [generate_random_text(rng, 5) for _ in range(100)] * 2
    ]
    rows = by_id(
        remove_repeated_windows(
            documents(spark, texts + EDGE_CASE_TEXTS),
            5,
            bucket_bytes=1000,
            max_direct=1,
        )
    )
    assert [row["n_removed"] for row in rows] == [5] * 200 + [0] * len(EDGE_CASE_TEXTS)


def test_preserves_whitespace_between_remaining_words(spark):
    texts = [
        "Title\n\nfirst\tline\nsame old words\nlast  line\n",
        "same old\nwords lead",
        "end: same old words",
    ]
    rows = by_id(remove_repeated_windows(documents(spark, texts), 3))
    assert [row["text"] for row in rows] == [
        "Title\n\nfirst\tline\nlast  line",
        "lead",
        "end:",
    ]


@pytest.mark.parametrize("copies", [2, 200])
def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark, copies):
    docs = documents(
        spark,
        ["a b c"] * copies + ["d e f", "g a b", None],
        [1] * copies + [1, None, None],
    )
    docs = add_conflicting_columns(docs, "n_words", "bucket", "copies")
    docs = docs.withColumns(
        {"seen_at": timestamp_seconds("doc_id"), "tags": create_map(lit("a"), lit([1]))}
    )
    cleaned_df = remove_repeated_windows(docs, 2, bucket_bytes=1000)
    assert [row["text"] for row in by_id(cleaned_df)] == [""] * copies + [
        "d e f",
        "g",
        None,
    ]
    assert by_id(cleaned_df.drop("text", "n_words", "n_removed")) == by_id(
        docs.drop("text", "n_words")
    )


def test_handles_empty_input_and_blank_texts(spark):
    assert remove_repeated_windows(documents(spark, [])).isEmpty()
    assert [
        row["n_words"]
        for row in by_id(remove_repeated_windows(documents(spark, [None, " "])))
    ] == [0, 0]
