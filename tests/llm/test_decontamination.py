"""All benchmark items here are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from millbook.llm.arrays import ranges
from millbook.llm.decontamination import find_contamination, remove_contamination
from millbook.llm.fm_index import FmIndex, WaveletTree
from millbook.llm.queries import benchmark_overlap
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_random_text,
    add_conflicting_columns,
)
from tests.support import get_physical_plan

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def decontaminate_brute_force(texts, items, window):
    ids_by_ngram = {}
    for item_id, text in items:
        words = WORD.findall((text or "").encode().lower())
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            ids_by_ngram.setdefault(tuple(words[start : start + window]), set()).add(
                "" if item_id is None else str(item_id)
            )
    for text in texts:
        matches = list(WORD.finditer((text or "").encode().lower()))
        words = [match[0] for match in matches]
        hit_positions = set()
        ids = set()
        spans = []
        for length in {len(ngram) for ngram in ids_by_ngram}:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    ids |= ids_by_ngram[ngram]
        for position in sorted(hit_positions):
            start = (
                spans.pop()["start"]
                if position - 1 in hit_positions
                else matches[position].start()
            )
            spans.append({"start": start, "end": matches[position].end()})
        yield {
            "n_words": len(words),
            "n_hit": len(hit_positions),
            "item_ids": sorted(ids),
            "spans": spans,
        }


def findings(result):
    return [
        {name: row[name] for name in ("n_words", "n_hit", "item_ids", "spans")}
        for row in by_id(result)
    ]


@pytest.mark.parametrize("size", [1, 63, 64, 65, 512])
def test_wavelet_ranks_match_naive_counts(size):
    symbols = np.random.default_rng(size).integers(0, 11, size)
    tree = WaveletTree(symbols)
    positions = np.arange(size + 1)
    for symbol in set(symbols):
        expected = (symbols < symbol).sum() + np.append(0, np.cumsum(symbols == symbol))
        assert (tree.leaf_rank(positions, np.full(size + 1, symbol)) == expected).all()
    assert (
        np.argsort(tree.leaf_rank(positions[:-1])) == np.argsort(symbols, kind="stable")
    ).all()


@pytest.mark.parametrize(
    ("size", "alphabet", "rate"),
    [(0, 1, 4), (300, 1, 7), (500, 2, 1), (700, 5, 16), (90, 40, 200)],
)
def test_fm_index_matches_linear_scan(size, alphabet, rate):
    rng = np.random.default_rng(size)
    text = rng.integers(1, alphabet + 1, size)
    symbols = rng.integers(0, alphabet + 3, 200)
    symbols = np.concatenate([symbols, text])
    starts = rng.integers(0, len(symbols) - 9, 300)
    ends = starts + rng.integers(1, 9, 300)
    index = FmIndex(text, rate)
    rows, counts = index.search(symbols, starts, ends)
    occurrences = np.split(index.locate(ranges(rows, counts)), np.cumsum(counts)[:-1])
    for start, end, positions in zip(starts, ends, occurrences):
        pattern, text_bytes = bytes(symbols[start:end].tolist()), bytes(text.tolist())
        assert sorted(positions) == [
            offset for offset in range(size) if text_bytes.startswith(pattern, offset)
        ]


def test_span_removal_matches_hand_computed_example(spark):
    items = [(10, "What is 2+2, then?"), (9, "2 then what"), (3, "Été")]
    texts = [
        "Héllo: WHAT is 2 2 then... what? Bye",
        "what is",
        "2 2",
        "été, Été!",
        None,
    ]
    rows = by_id(
        remove_contamination(
            documents(spark, texts).coalesce(1),
            create_benchmark_df(spark, items),
            window=3,
        )
    )
    assert [
        (row["text"], row["n_words"], row["n_hit"], row["item_ids"]) for row in rows
    ] == [
        ("Héllo: ? Bye", 8, 6, ["10", "9"]),
        ("what is", 2, 0, []),
        ("2 2", 2, 0, []),
        ("été, !", 2, 1, ["3"]),
        (None, 0, 0, []),
    ]


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 1}, {"shard_bytes": 3000, "block_bytes": 400}]
)
def test_matches_brute_force_across_shard_and_block_sizes(spark, sizes):
    rng = random.Random(3)

    def generate_text(n_words):
        return "".join(
            rng.choice(["a", "A", "b", "é", "É", "7"]) + rng.choice(" _\n.\x00\x7f")
            for _ in range(n_words)
        )

    items = [
        (rng.choice([None, *range(25)]), generate_text(rng.randint(3, 12)))
        for _ in range(40)
    ]
    items += [*items[:3], *enumerate(EDGE_CASE_TEXTS, 100)]
    texts = [*EDGE_CASE_TEXTS, *(generate_text(rng.randint(0, 60)) for _ in range(150))]
    docs = add_conflicting_columns(documents(spark, texts), "spans", "n_hit", "found")
    result = find_contamination(
        docs,
        add_conflicting_columns(create_benchmark_df(spark, items)),
        window=5,
        **sizes,
    )
    assert findings(result) == list(decontaminate_brute_force(texts, items, 5))
    assert {
        tuple(row) for row in result.select("found", "row", "`odd.``name`").collect()
    } == {("mine",) * 3}


def test_long_and_repetitive_texts_are_searched_without_truncation(spark):
    rng = random.Random(4)
    items = [
        (1, generate_random_text(rng, 15)),
        *((n, "la " * 30) for n in range(2, 200)),
    ]
    texts = [generate_random_text(rng, 200_000) + " " + items[0][1], "la " * 100_000]
    result = find_contamination(
        documents(spark, texts), create_benchmark_df(spark, items), shard_bytes=10_000
    )
    assert findings(result) == list(decontaminate_brute_force(texts, items, 10))


def test_handles_empty_tables_and_duplicate_rows(spark):
    docs = documents(spark, ["a b"] * 3, [1, 1, None])
    items = create_benchmark_df(spark, [(1, "b")])
    assert [row["n_hit"] for row in by_id(find_contamination(docs, items))] == [1, 1, 1]
    assert findings(find_contamination(docs, items.limit(0))) == list(
        decontaminate_brute_force(["a b"] * 3, [], 10)
    )
    assert find_contamination(docs.limit(0), items).collect() == []


def test_sample_matches_brute_force_without_shuffle(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id")
    items = zip(*pq.read_table(f"{sample}/benchmark.parquet").to_pydict().values())
    result = benchmark_overlap(spark, sample)
    assert "Exchange" not in get_physical_plan(result)
    rows = by_id(result)
    assert 0 < sum(row["contaminated"] for row in rows) < len(rows) / 2
    for row, expected in zip(
        rows,
        decontaminate_brute_force(docs["text"].to_pylist(), items, 10),
        strict=True,
    ):
        digest = hashlib.sha256(",".join(expected["item_ids"]).encode()).hexdigest()
        counts = [expected["n_words"], expected["n_hit"], len(expected["item_ids"])]
        assert list(row.values())[1:] == [*counts, digest, expected["n_hit"] > 0]
