"""Full-load freight cost model, trained on historical allocated costs.

Carriers charge a fee per stop, a rate per cubic metre and a rate per cubic metre-kilometre, all of which vary by
destination and transport mode. This is a linear model, which least squares fits in one pass over the data.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, exp, lit, log, when

from millbook.functions.numbers import positive_part
from millbook.models import default_cutoff
from millbook.operators.reshape import deduplicate_by_id
from millbook.plans import Run
from millbook.rules import REGIONS
from millbook.sources import Sources

_PREDICTORS = ("volume_m3", "distance_km", "is_urban", "region", "delivery_type")

# A minimal ridge penalty keeps the fit solvable when a segment is absent from the training data.
_RIDGE_PENALTY = 1e-4


def _features(typical_volume: float, typical_distance: float) -> list[Column]:
    """Build the base cost terms and their segment interactions, imputing null volume and distance as typical values."""
    volume = positive_part(
        coalesce(col("volume_m3").cast("double"), lit(typical_volume))
    )
    distance = positive_part(
        coalesce(col("distance_km").cast("double"), lit(typical_distance))
    )
    base_terms = [lit(1.0), volume, volume * distance]
    segments = [
        ~col("is_urban"),
        col("region") == REGIONS["centre"],
        col("region") == REGIONS["south"],
        col("delivery_type") == "COURIER",
        col("delivery_type") == "RAIL",
    ]
    return [
        *base_terms,
        *(
            when(segment, term).otherwise(0.0)
            for segment in segments
            for term in base_terms
        ),
    ]


@dataclass(frozen=True)
class FreightModel:
    """A fitted linear freight cost model. A single coefficient represents a flat fee."""

    typical_volume: float = 0.0
    typical_distance: float = 0.0
    coefficients: tuple[float, ...] = ()

    @classmethod
    def fit(cls, lines: DataFrame) -> FreightModel:
        """Fit the model on delivery lines with a non-null ``allocated_cost``."""
        lines = lines.filter(col("allocated_cost").isNotNull())
        cost = col("allocated_cost").cast("double")
        min_cost, max_cost, volume, distance = lines.select(
            F.min(cost),
            F.max(cost),
            *(exp(avg(log(name))) for name in ("volume_m3", "distance_km")),
        ).first()
        if min_cost == max_cost:
            return cls(coefficients=(min_cost or 0.0,))
        volume, distance = volume or 1.0, distance or 1.0
        features = _features(volume, distance)
        # Residuals grow with shipment size. Without weighting, the few largest shipments would dominate the fit.
        _, _, m3_km, *_ = features
        weight = 1 / F.pow(1 + m3_km / (volume * distance), 2)
        training_df = lines.select(
            array_to_vector(array(*features)).alias("features"),
            cost.alias("label"),
            weight.alias("weight"),
        )
        regression = LinearRegression(
            solver="normal",
            fitIntercept=False,
            regParam=_RIDGE_PENALTY,
            weightCol="weight",
        )
        return cls(
            volume,
            distance,
            tuple(map(float, regression.fit(training_df).coefficients)),
        )

    def predicted_cost(self) -> Column:
        terms = zip(
            self.coefficients, _features(self.typical_volume, self.typical_distance)
        )
        return positive_part(
            sum((coefficient * feature for coefficient, feature in terms), lit(0.0))
        )


def freight_cost_model(
    spark: SparkSession,
    source: str | Sources,
    *,
    cutoff: dt.date | None = None,
    **options,
) -> DataFrame:
    """Return the predicted and allocated cost of each full-load delivery line on or after ``cutoff``."""
    run = Run.of(spark, source, **options)
    is_history = col("delivered_on") < (cutoff or default_cutoff(run.date))
    full_load_lines = run.sources.deliveries().filter(col("charge_type") == "NET")
    lines = deduplicate_by_id(
        full_load_lines,
        "delivery_line_id",
        "delivered_on",
        "allocated_cost",
        *_PREDICTORS,
    )
    predicted = FreightModel.fit(lines.filter(is_history)).predicted_cost()
    return lines.filter(~is_history).select(
        "delivery_line_id", "allocated_cost", predicted.alias("predicted_cost")
    )
