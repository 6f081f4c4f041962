"""Small synthetic corpora and brute-force test helpers."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\x0b\x0c\r",
    "one",
    "a\u00a0b\u2003c\x1cd\x85e",
    "\x00",
    "ÉÀ İß 語語 🙂🙂",
    " x  y ",
]


def generate_random_text(
    rng: random.Random, n_words: int, letters: str = "aeiounrstlé"
) -> str:
    """Generate sentences of random words."""
    words = ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [40, 2, 3, 1])[0] for word in words
    ).strip()


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
    **columns,
):
    """Create a three-partition DataFrame of ``doc_id``, ``text``, ``lang`` and ``source``. Default IDs start at 0."""
    string_columns = {
        "text": texts,
        "lang": [None] * len(texts),
        "source": [None] * len(texts),
        **columns,
    }
    arrays = {
        name: pa.array(values, pa.string()) for name, values in string_columns.items()
    }
    table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            **arrays,
        }
    )
    return spark.createDataFrame(table).repartition(3)


def add_conflicting_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add constant "mine" columns for ``names`` and for names likely to cause collisions or quoting errors."""
    return rows.withColumns(
        {name: lit("mine") for name in (*names, "row", "key", "count", "odd.`name")}
    )


def by_id(rows: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect all rows as dicts, sorted by ``key`` with nulls last."""
    return sorted(
        rows.toArrow().to_pylist(),
        key=lambda row: (row[key] is None, row[key], str(row)),
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
