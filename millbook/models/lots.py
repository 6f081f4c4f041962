"""Inspection failure risk model for incoming lots.

A logistic regression estimates risk from lot size and item attributes. Supplier and item IDs have too high a
cardinality to use as features. Instead, each gets a log-odds offset estimated from its residuals and shrunk toward
zero when it has few lots (one Newton step for a random intercept).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, isnotnull, lit, log2

from millbook.functions.numbers import or_zero, positive_part
from millbook.models import default_cutoff
from millbook.operators.joins import attach
from millbook.plans import Run
from millbook.reports.quality.inspections import read_inspected_lots
from millbook.sources import Sources
from millbook.sources.storage import materialize

_ITEM_ATTRIBUTES = ["class7", "industry", "item_type"]
_FEATURES = [*_ITEM_ATTRIBUTES, "log_size", "has_size"]
_HASHED_FEATURES = 1024
_REG_PARAM = 0.01

# Prior precision (inverse variance) of the offsets. Suppliers vary more than items do.
_OFFSET_PRECISIONS = {"party_id": 1.5, "item_code": 5.0}


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def score_lots(history: DataFrame, lots: DataFrame) -> DataFrame:
    """Train on ``is_failed`` in ``history`` and add the predicted failure probability to ``lots`` as ``risk``.

    Both inputs need ``party_id``, ``item_code``, ``quantity`` and the item attributes. Lot sizes are binned in log2
    steps of 0.5, so the regression trains on count-weighted groups instead of individual lots.
    """
    bins = {
        "log_size": F.round(2 * log2(1 + positive_part("quantity"))) / 2,
        "has_size": isnotnull("quantity"),
    }
    history = history.withColumns(bins).withColumn(
        "label", col("is_failed").cast("double")
    )
    counts = materialize(
        history.groupBy(*_FEATURES, "label").agg(count("*").alias("lots"))
    )
    n_lots, n_failed = counts.select(
        or_zero(F.sum("lots")), or_zero(F.sum(col("lots") * col("label")))
    ).first()
    if n_failed in (0, n_lots):
        return lots.withColumn("risk", lit((n_failed + 1) / (n_lots + 2)))

    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_HASHED_FEATURES
    )
    model = LogisticRegression(weightCol="lots", regParam=_REG_PARAM).fit(
        hasher.transform(counts)
    )

    def with_log_odds(df: DataFrame) -> DataFrame:
        predictions = model.transform(hasher.transform(df))
        return predictions.select(
            *df.columns, vector_to_array("rawPrediction")[1].alias("log_odds")
        )

    probability = _sigmoid(col("log_odds"))
    scored_history = with_log_odds(history)
    scored_lots = with_log_odds(lots.withColumns(bins))
    for key, precision in _OFFSET_PRECISIONS.items():
        offset = F.sum(col("label") - probability) / (
            F.sum(probability * (1 - probability)) + precision
        )
        scored_lots = attach(
            scored_lots, scored_history.groupBy(key).agg(offset.alias("offset")), key
        )
        scored_lots = scored_lots.withColumn(
            "log_odds", col("log_odds") + or_zero("offset")
        ).drop("offset")
    return scored_lots.select(*lots.columns, probability.alias("risk"))


def lot_failure_model(
    spark: SparkSession,
    source: str | Sources,
    *,
    cutoff: dt.date | None = None,
    **options,
) -> DataFrame:
    """Return the predicted failure risk and actual outcome of each lot inspected on or after ``cutoff``."""
    run = Run.of(spark, source, **options)
    is_history = col("created_at") < lit(cutoff or default_cutoff(run.date))
    lots = (
        read_inspected_lots(run)
        .filter(col("outcome").isin("OK", "NG"))
        .select(
            "line_id", "created_at", "item_code", "party_id", "quantity", "is_failed"
        )
        .join(
            run.sources.items().select("item_code", *_ITEM_ATTRIBUTES),
            "item_code",
            "left",
        )
    )
    scored_lots = score_lots(lots.filter(is_history), lots.filter(~is_history))
    return scored_lots.select("line_id", col("is_failed").alias("failed"), "risk")
