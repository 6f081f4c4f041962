import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from millbook.llm.queries import repeated_bytes
from millbook.llm.suffix_array import permuted_common_prefixes, suffix_array
from millbook.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_random_text,
    add_conflicting_columns,
)


def deduplicate_brute_force(texts, min_length):
    """Yield the removed spans and remaining bytes for each text."""
    corpus = [(text or "").encode() for text in texts]
    substring_counts = Counter(
        data[start : start + min_length]
        for data in corpus
        for start in range(len(data) - min_length + 1)
    )
    for data in corpus:
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if substring_counts[data[start : start + min_length]] > 1:
                removed_mask[start : start + min_length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        yield [{"start": run[0], "end": run[-1] + 1} for run in runs], np.frombuffer(
            data, np.uint8
        )[~removed_mask].tobytes()


@given(
    st.binary(max_size=60)
    | st.lists(st.sampled_from([b"a", b"ab", b"\0", b"\xff"]), max_size=120).map(
        b"".join
    )
)
@example(b"abaababaabaab" * 40)
@settings(max_examples=300, deadline=None, database=None)
def test_suffix_and_lcp_arrays_match_naive_sort(data):
    expected_order = sorted(range(len(data)), key=lambda start: data[start:])
    suffixes = [data[start:] for start in expected_order]
    symbols = np.frombuffer(data, np.uint8)
    order = suffix_array(symbols)
    assert order.tolist() == expected_order
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert permuted_common_prefixes(symbols, order)[order].tolist() == expected_lcp


def test_digests_match_brute_force_at_production_min_length(spark, tmp_path):
    rng = random.Random(9)
    at_threshold, below_threshold, split_passage, self_repeat = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (400, 399, 600, 450)
    )
    long_passage = generate_random_text(rng, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"1{below_threshold}2",
        f"3{below_threshold}4",
        split_passage,
        split_passage[:300],
        split_passage[300:],
    ]
    texts += [
        f"{self_repeat}-{self_repeat}",
        "z" * 400,
        "y" * 401,
        "xw" * 700,
        long_passage,
        long_passage[29_000:33_000] + long_passage[-500:],
    ]
    # The shared substring ends mid-character, on the leading UTF-8 byte of two different characters.
    texts += [self_repeat[::-1] + "é", self_repeat[::-1] + "è"]
    documents(spark, texts).coalesce(1).sort("doc_id").write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    rows = by_id(repeated_bytes(spark, str(tmp_path)))
    assert [row["n_removed"] for row in rows[len(EDGE_CASE_TEXTS) :][:10]] == [
        400,
        400,
        0,
        0,
        0,
        0,
        0,
        900,
        0,
        401,
    ]
    for row, text, (spans, kept_bytes) in zip(
        rows, texts, deduplicate_brute_force(texts, 400), strict=True
    ):
        n_bytes = len((text or "").encode())
        assert list(row.values())[1:5] == [
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        ]
    assert [row["n_repeated"] for row in rows[len(EDGE_CASE_TEXTS) :][:7]] == [
        400,
        400,
        399,
        399,
        600,
        300,
        300,
    ]
    assert [row["n_bytes"] - row["n_repeated"] for row in rows] == [
        len(kept_bytes) for _, kept_bytes in deduplicate_brute_force(texts, 250)
    ]


@pytest.mark.parametrize("flag_length", [36, 19])
def test_splitting_skewed_anchors_preserves_results(spark, flag_length):
    rng = random.Random(10)
    shared_passage = generate_random_text(rng, 20)
    texts = [
        f"{generate_random_text(rng, 8)}{shared_passage[: rng.choice([20, 34, 36, 90])]}{generate_random_text(rng, 8)}"
        for _ in range(80)
    ]
    texts += [texts[0]] * 30 + [
        "".join(rng.choices("ab", [9, 1], k=150)) for _ in range(20)
    ]
    rows = by_id(
        remove_repeated_bytes(
            documents(spark, texts), 36, flag_length, shard_bytes=3000, max_passages=4
        )
    )
    assert [(row["spans"], row["kept_bytes"]) for row in rows] == list(
        deduplicate_brute_force(texts, 36)
    )
    assert [row["flagged_spans"] for row in rows] == [
        spans for spans, _ in deduplicate_brute_force(texts, flag_length)
    ]


@pytest.mark.parametrize("shard_bytes", [2000, 1 << 20])
def test_near_duplicates_with_overlapping_passages_in_a_shard_match_brute_force(
    spark, shard_bytes
):
    rng = random.Random(11)
    originals = [generate_random_text(rng, 300).split() for _ in range(4)]
    texts = [
        " ".join(
            generate_random_text(rng, 1) if rng.random() < 0.1 else word
            for word in original
        )
        for original, n_copies in zip(originals, (2, 3, 9, 30))
        for _ in range(n_copies)
    ]
    texts, ids = [*texts, texts[-1], texts[-1]], [
        *range(len(texts)),
        len(texts) - 1,
        len(texts) - 1,
    ]
    rows = by_id(
        remove_repeated_bytes(
            documents(spark, texts, ids), 64, 40, shard_bytes=shard_bytes
        )
    )
    assert [(row["spans"], row["kept_bytes"]) for row in rows] == list(
        deduplicate_brute_force(texts, 64)
    )
    assert [row["flagged_spans"] for row in rows] == [
        spans for spans, _ in deduplicate_brute_force(texts, 40)
    ]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = documents(
        spark, ["abcdef", "abcdef", "ghijkl", "12cdef", "mnopqr"], [1, 1, 1, None, None]
    )
    rows = by_id(
        remove_repeated_bytes(
            add_conflicting_columns(docs, "spans", "data", "start", "_route"), length=4
        )
    )
    assert [row["kept_bytes"] for row in rows] == [
        b"",
        b"",
        b"ghijkl",
        b"12",
        b"mnopqr",
    ]
    assert {
        row[name]
        for row in rows
        for name in ("data", "key", "row", "_route", "odd.`name")
    } == {"mine"}


def test_handles_empty_input(spark):
    assert remove_repeated_bytes(documents(spark, [])).isEmpty()
