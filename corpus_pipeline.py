"""Five-stage pipeline that turns raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes all of ``docs``. Every stage except the last returns the
retained documents with their input columns, even those whose names collide with an operator's own columns. Texts are
never truncated, and empty input yields empty output. See each stage's operator for how it handles nulls, ties and
duplicate rows.

``run`` is a trial run that returns the packing plan. ``prepare_corpus`` writes the training data and requires a key in
``spark.millbook.pseudonym.secret``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from millbook.llm.corpus import pack_other_columns, quote_columns, read_table
from millbook.llm.packing import (
    assemble_sequences,
    split_into_chunks,
    pack_chunks,
    with_checksums,
)
from millbook.llm.pseudonyms import pseudonymize
from millbook.llm.quality import drop_low_quality
from millbook.llm.queries import pseudonym_key
from millbook.llm.simhash import drop_near_duplicates
from millbook.llm.substring_dedup import remove_repeated_windows
from millbook.session import use_small_batches
from millbook.sources.storage import Location, ScratchLocation, get_checkpoint_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near-duplicates and repeated rows, keeping one row with the smallest id per group."""
    use_small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate 35-word spans and update ``n_chars``. Drop a document only if this removes all its words."""
    deduped_df = remove_repeated_windows(_nest_metadata(docs), window=35).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    if "n_chars" in docs.columns:
        n_chars = when(col("n_removed") > 0, length("text")).otherwise(
            col("row.n_chars")
        )
        deduped_df = deduped_df.withColumn(
            "row", col("row").withField("n_chars", n_chars)
        )
    return _restore_columns(docs, deduped_df)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms of the same length. No rows are dropped, and null text stays null."""
    return _restore_columns(
        docs, pseudonymize(_nest_metadata(docs), pseudonym_key(spark, is_trial=True))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every chunk of every row into 4096-token sequences. Null or empty text yields a single EOS token."""
    use_small_batches(spark)
    return pack_chunks(with_checksums(split_into_chunks(docs)))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("pii_pseudonyms", replace_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    return STAGES[-1][1](spark, _run_cleaning_stages(spark, sf_dir), sf_dir)


def prepare_corpus(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Write the cleaned ``documents.parquet`` and the packed ``sequences.parquet``. Fails if either already exists."""
    pseudonym_key(spark)
    _run_cleaning_stages(spark, sf_dir).write.parquet(f"{output_dir}/documents.parquet")
    packed_df = pack_chunks(
        split_into_chunks(read_table(spark, output_dir, "documents"))
    )
    assemble_sequences(packed_df).write.parquet(f"{output_dir}/sequences.parquet")


def _run_cleaning_stages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every stage except the last on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared checkpoint directory and deleted once the next stage
    has consumed it. The final output is kept because the returned DataFrame may still read it.
    """
    docs = read_table(spark, sf_dir, "documents")
    prev_scratch = None
    for name, stage in STAGES[:-1]:
        result = stage(spark, docs, sf_dir)
        scratch = ScratchLocation(
            Location(spark, get_checkpoint_dir(spark)), f"{name}-"
        )
        result.write.parquet(scratch.path)
        if prev_scratch:
            prev_scratch.discard()
        docs = spark.read.schema(result.schema).parquet(scratch.path)
        prev_scratch = scratch
    return docs


def _nest_metadata(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting all non-text columns in ``row`` so operators cannot overwrite them."""
    return docs.select("doc_id", "text", pack_other_columns(docs, ["text"]))


def _restore_columns(docs: DataFrame, nested_df: DataFrame) -> DataFrame:
    """Undo ``_nest_metadata``, flattening ``nested_df`` back to the columns of ``docs``."""
    return nested_df.select("text", "row.*").select(*quote_columns(docs.columns))
