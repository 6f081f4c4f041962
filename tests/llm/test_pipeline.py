import random
import zlib

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from millbook.llm.pseudonyms import pseudonymize
from millbook.llm.quality import text_counts
from millbook.llm.queries import KEY_SETTING, bpe_round_trip, repeated_windows
from tests.llm.support import (
    by_id,
    documents,
    generate_random_text,
    add_conflicting_columns,
)
from tests.support import settings

# Synthetic test value, not a real card number.
CARD_NUMBER = "4111111111111111"


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input directory, the input rows and the output rows of each pipeline stage."""
    rng = random.Random(25)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [generate_random_text(rng, 200) for _ in range(60)]
    shared_passage = generate_random_text(rng, 60)
    texts[1:5] = (
        None,
        "",
        texts[3].replace(" ", "$$$ "),
        generate_random_text(rng, 20) * 8,
    )
    texts[5:7] = texts[0], texts[0].replace(". ", ".\n")
    texts[7:10] = (
        f"{texts[7]} {shared_passage}",
        f"{shared_passage} {texts[8]}",
        shared_passage,
    )
    texts[10:12] = f"{texts[10]} {CARD_NUMBER}", generate_random_text(rng, 20_000)
    docs = documents(spark, [*texts, texts[12]], [*range(59), None, 12])
    docs = docs.withColumn("n_chars", length("text").cast("long"))
    add_conflicting_columns(docs, "n_words", "pseudonyms", "kept").write.parquet(
        f"{data_dir}/documents.parquet"
    )

    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], str(data_dir)).write.parquet(f"{data_dir}/{name}")
        stage_dfs.append(spark.read.parquet(f"{data_dir}/{name}"))
    assert all(df.schema == stage_dfs[0].schema for df in stage_dfs[:-1])
    return str(data_dir), *map(by_id, stage_dfs)


def ids(rows):
    return [row["doc_id"] for row in rows]


def get_changed_rows(before, after):
    return {row["doc_id"]: row for row in after if row not in before}


def test_filters_drop_only_low_quality_and_duplicate_documents(stages):
    _, raw, filtered, deduplicated, *_ = stages
    assert ids(filtered) == [
        doc_id for doc_id in ids(raw) if doc_id not in (1, 2, 3, 4)
    ]
    assert ids(deduplicated) == [0, *range(7, 59), None]
    assert not get_changed_rows(raw, deduplicated)


def test_removes_repeated_passages_and_pii(stages):
    *_, deduplicated, trimmed, sanitized, _ = stages
    changed_rows = get_changed_rows(deduplicated, trimmed)
    assert set(ids(deduplicated)) - set(ids(trimmed)) == {9} and list(changed_rows) == [
        7,
        8,
    ]
    assert all(
        len(row["text"].split()) == 200 and row["n_chars"] == len(row["text"])
        for row in changed_rows.values()
    )
    assert ids(sanitized) == ids(trimmed) and list(
        get_changed_rows(trimmed, sanitized)
    ) == [10]
    assert not any(CARD_NUMBER in row["text"] for row in sanitized)


def test_run_packs_all_retained_documents(spark, stages):
    data_dir, *_, sanitized, packed = stages
    assert set(ids(packed)) == set(ids(sanitized))
    assert by_id(corpus_pipeline.run(spark, data_dir)) == packed


def test_prepare_corpus_writes_sequences_matching_packing_plan(spark, stages, tmp_path):
    data_dir, *_, sanitized, _ = stages
    with pytest.raises(ValueError, match=KEY_SETTING):
        corpus_pipeline.prepare_corpus(spark, data_dir, str(tmp_path))
    with settings(spark, {KEY_SETTING: "made up for the test"}):
        corpus_pipeline.prepare_corpus(spark, data_dir, str(tmp_path))
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert ids(by_id(docs)) == ids(sanitized) and list(
        get_changed_rows(sanitized, by_id(docs))
    ) == [10]
    sequences = dict(
        spark.read.parquet(f"{tmp_path}/sequences.parquet")
        .select("sequence_id", "ids")
        .collect()
    )
    chunks = corpus_pipeline.pack_sequences(spark, docs, data_dir).collect()
    assert sum(map(len, sequences.values())) == 4 * sum(
        chunk.length for chunk in chunks
    )
    for chunk in chunks:
        assert (
            zlib.crc32(
                sequences[chunk.sequence_id][4 * chunk.offset :][: 4 * chunk.length]
            )
            == chunk.ids_crc32
        )


def test_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def test_pseudonymize_and_text_counts_avoid_python_udfs_and_shuffles(spark, sample):
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    for df in (pseudonymize(docs, "test key"), text_counts(docs)):
        assert not any(
            keyword in plan(df) for keyword in ("Python", "Arrow", "Exchange")
        )


def test_queries_avoid_redundant_encoding_and_scans(spark, sample):
    assert plan(bpe_round_trip(spark, sample)).count("encode(") == 1
    cleaned_df = repeated_windows(spark, sample)
    cleaned_df.collect()
    assert plan(cleaned_df).count("FileScan") == 1
