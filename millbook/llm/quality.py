"""Document quality filtering with two fixed thresholds and robust outlier detection per language and source.

Uses only Spark SQL functions. Scoring reads the texts once and never shuffles them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from millbook.functions.text import or_empty
from millbook.llm.corpus import WORD, checkpoint, filter_by_keys, row_key, words
from millbook.llm.robust_covariance import (
    chi_square_quantile,
    fit_estimates,
    shrink_estimates,
    squared_distance,
    with_noisy_precision,
)
from millbook.operators.joins import attach
from millbook.sources.storage import broadcast_if_small

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_non_letters",
)

# Maps each feature expression to its sampling variance for a document of that length. Log and square-root transforms
# make the rates roughly normal: the square root of a rate over n words or lines has a variance of 1 / 4n. This keeps a
# single symbol or a repeated heading from making a document an outlier when most documents have none.
FEATURES = {
    "ln(word_chars / n_words)": "1 / (4 * n_words)",
    "sqrt(n_symbols / n_words)": "1 / (4 * n_words)",
    "sqrt(n_dup_lines / n_lines)": "1 / (4 * n_lines)",
    "sqrt(n_repeat_words / n_words)": "1 / (4 * n_lines)",
    "sqrt(n_upper / word_chars)": "1 / (4 * n_words)",
    "sqrt(n_non_letters / word_chars)": "1 / (4 * n_words)",
}

_CONTENT_COLUMNS = ("text", "lang", "source")
_MAX_BROADCAST_COHORTS = 100_000


def score_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    confidence: float = 0.99999,
    support: float = 0.5,
    language_weight: float = 200,
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept``, ``distance`` and ``row_key`` for each input row.

    A text fails the base rules if it has fewer than ``min_words`` words (null counts as zero), or if more than
    ``max_repeat_percent`` of them are in repeated trigrams; it is then not kept and its distance is null. Other texts
    are kept if their Mahalanobis ``distance`` from their cohort's robust estimate is at most the ``confidence``
    quantile for a normal population. Counts cover the full text, and long texts are not penalized.

    A cohort is a (language, source) pair, with null treated as a regular value. Its estimate is shrunk toward the
    language-level estimate, which has the weight of ``language_weight`` documents, so a source's own estimate gradually
    dominates as it grows. Duplicate rows are all counted and get the same result. Other columns are ignored, and empty
    input returns no rows.
    """
    n_words = col("n_words")
    base_failed = (n_words < max(min_words, 1)) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    feature_vector = when(~base_failed, array(*map(expr, FEATURES)))
    counts_df = checkpoint(
        text_counts(docs).withColumns(
            {"base_failed": base_failed, "point": feature_vector}
        )
    )
    estimates_df = _source_estimates(
        counts_df.filter(~col("base_failed")), support, language_weight
    )

    max_distance = chi_square_quantile(confidence, len(FEATURES)) ** 0.5
    return (
        attach(
            counts_df,
            broadcast_if_small(estimates_df, _MAX_BROADCAST_COHORTS),
            "origin",
        )
        .withColumn(
            "noise", when(~col("base_failed"), array(*map(expr, FEATURES.values())))
        )
        .transform(with_noisy_precision, len(FEATURES))
        .withColumn(
            "distance",
            when(
                ~col("base_failed"), F.round(sqrt(squared_distance(len(FEATURES))), 6)
            ),
        )
        .withColumn("kept", ~col("base_failed") & (col("distance") <= max_distance))
        .select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "distance", "row_key")
    )


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs`` that pass ``score_quality``, with all columns unchanged."""
    return filter_by_keys(
        docs,
        row_key(*_CONTENT_COLUMNS),
        score_quality(docs, **options).filter(~col("kept")),
        "left_anti",
    )


def text_counts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``origin`` (language and source) and the ``COUNT_COLUMNS`` of each full text."""
    text, tokens = or_empty("text"), col("words")
    start_tokens = F.slice(tokens, 1, greatest(size(tokens) - 2, lit(0)))

    def pack_hash_and_offset(word: Column, start: Column) -> Column:
        return (
            shiftleft(
                F.hash(word, tokens[start + 1], tokens[start + 2]).cast("long"), 32
            )
            + start
        )

    def get_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        trigram = concat_ws(" ", tokens[start], tokens[start + 1], tokens[start + 2])
        return struct(trigram.alias("window"), start.alias("start"))

    # Sorting integers is cheap, so compare trigrams by hash first, and by text only when the hashes match.
    candidates = transform(
        _duplicate_elements(col("tags"), lambda packed: shiftright(packed, 32)),
        get_trigram,
    )
    starts = _duplicate_elements(
        col("suspects"), lambda candidate: candidate["window"]
    )["start"]
    dup_positions = array_distinct(
        flatten(transform(starts, lambda start: array(start, start + 1, start + 2)))
    )
    return (
        docs.select(
            "doc_id",
            row_key(*_CONTENT_COLUMNS),
            struct("lang", "source").alias("origin"),
            words(text).alias("words"),
            F.filter(split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
            regexp_count(text, lit("[#*$%&|<>]")).alias("n_symbols"),
            regexp_count(text, lit(r"\p{Lu}")).alias("n_upper"),
            regexp_count(text, lit(r"[^\p{L}\p{M}\s]")).alias("n_non_letters"),
        )
        .withColumn("tags", sort_array(transform(start_tokens, pack_hash_and_offset)))
        .withColumns(
            {
                "suspects": sort_array(candidates),
                "n_words": size(tokens),
                "word_chars": length(concat_ws("", tokens)),
                "n_lines": size("lines"),
                "n_dup_lines": size("lines") - size(array_distinct("lines")),
            }
        )
        .withColumn("n_repeat_words", size(dup_positions))
        .select(
            "doc_id",
            "row_key",
            "origin",
            *(col(name).cast("long") for name in COUNT_COLUMNS),
        )
    )


def _duplicate_elements(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array whose key occurs more than once."""
    return F.filter(
        sorted_array,
        lambda x, i: key(x).isin(
            *(key(get(sorted_array, i + step)) for step in (-1, 1))
        ),
    )


def _source_estimates(
    features_df: DataFrame, support: float, language_weight: float
) -> DataFrame:
    """Estimate ``center`` and ``covariance`` per ``origin``, fitting source and language cohorts in the same passes."""

    def build_cohort_key(struct_name: str, is_source: bool) -> Column:
        source = when(lit(is_source), col(f"{struct_name}.source")).alias("source")
        return struct(f"{struct_name}.lang", source, lit(is_source).alias("is_source"))

    cohorts = explode(
        array(build_cohort_key("origin", True), build_cohort_key("origin", False))
    )
    estimates_df = fit_estimates(
        features_df.select(cohorts.alias("cohort"), "point"), len(FEATURES), support
    )
    sources_df = estimates_df.filter("cohort.is_source").withColumn(
        "language", build_cohort_key("cohort", False)
    )
    prior = struct("center", "covariance").alias("prior")
    languages_df = estimates_df.filter("NOT cohort.is_source").select(
        col("cohort").alias("language"), prior
    )
    origin = struct("cohort.lang", "cohort.source").alias("origin")
    return attach(sources_df, languages_df, "language").select(
        origin, *shrink_estimates(len(FEATURES), language_weight)
    )
