import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from millbook.llm.queries import simhash_duplicates
from millbook.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    fingerprint,
    simhash_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_random_text,
    find_connected_components,
    add_conflicting_columns,
)


def brute_force_fingerprint(text):
    words = (
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        .encode()
        .split()
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_groups_match_brute_force(spark, tmp_path):
    rng = random.Random(6)
    words, texts = generate_random_text(rng, 900).split(), [
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b",
        "A  b",
        "a b c d",
        "É",
        "é",
    ]
    for _ in range(80):
        words[rng.randrange(len(words))] = generate_random_text(rng, 1)
        texts += [" ".join(words)] * rng.choice([1, 1, 3])
    rng.shuffle(texts)
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    fingerprints = list(map(brute_force_fingerprint, texts))
    edges = [
        (i, j)
        for i, j in combinations(range(len(texts)), 2)
        if distance(fingerprints[i], fingerprints[j]) <= 2
    ]
    roots = find_connected_components(range(len(texts)), edges)
    assert any(
        distance(fingerprints[i], fingerprints[root]) > 2 for i, root in roots.items()
    )
    expected = [
        (i, f"{fingerprints[i]:016x}", root, i == root) for i, root in roots.items()
    ]
    assert [
        tuple(row.values()) for row in by_id(simhash_duplicates(spark, str(tmp_path)))
    ] == expected


def test_fingerprint_counts_every_shingle_in_long_text():
    text = generate_random_text(random.Random(7), 130_000)
    assert fingerprint(text.encode(), 3) % 2**64 == brute_force_fingerprint(text)


@pytest.mark.parametrize("max_distance", [0, 2, 3])
def test_splitting_skewed_buckets_preserves_all_pairs(spark, max_distance):
    rng = random.Random(8)
    base_fingerprint = rng.getrandbits(64)
    flip_masks = (
        sum(1 << bit for bit in rng.sample([*range(0, 64, 4), 63], rng.randint(0, 4)))
        for _ in range(300)
    )
    fingerprints = sorted({(base_fingerprint ^ mask) - 2**63 for mask in flip_masks})
    pairs_df = find_near_duplicate_pairs(
        spark.createDataFrame(zip(fingerprints), "fingerprint long").coalesce(2),
        max_distance,
        max_bucket=12,
    )
    expected = {
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    }
    assert set(map(tuple, pairs_df.collect())) == expected


def test_keeps_one_row_per_group_with_duplicate_rows_null_ids_and_conflicting_columns(
    spark,
):
    texts = ["a b c", "a b c", "A B C", "a b c", "d e f", "d e f", "g h i", None, ""]
    docs = documents(spark, texts, [3, 3, 4, None, None, None, 3, 8, 9])
    docs = add_conflicting_columns(docs, "fingerprint", "kept", "row_key")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = [(row["doc_id"], row["text"]) for row in by_id(deduplicated_df)]
    assert actual == [(3, "a b c"), (3, "g h i"), (8, None), (None, "d e f")]


def test_handles_empty_input(spark):
    assert simhash_groups(documents(spark, [])).isEmpty()
