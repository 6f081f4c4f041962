"""Minimum covariance determinant (MCD) estimation for many cohorts at once, using only DataFrame operations.

The MCD estimate is the mean and covariance of the most concentrated subset of a cohort, which makes it robust to
outliers. It is computed by running concentration steps (C-steps; Rousseeuw and Van Driessen, 1999) over all points.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    col,
    count,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    percentile,
    struct,
    transform,
    when,
)

from millbook.llm.corpus import checkpoint
from millbook.operators.reshape import union_by_name

_BINS_PER_LOG_UNIT = 64
# A cohort has converged once a step reduces its log-determinant by less than this.
_MIN_IMPROVEMENT = 0.01
# Regularization that keeps the covariance matrix invertible when a coordinate is constant.
_RIDGE = 1e-6
# Each cohort's estimate takes about 1 KB.
_MAX_BROADCAST_COHORTS = 50_000
_COHORTS_PER_PARTITION = 10_000


def fit_estimates(
    points: DataFrame, size: int, support_fraction: float = 0.5
) -> DataFrame:
    """Return the count ``n``, ``center``, ``covariance`` and its inverse ``precision`` for each ``cohort``.

    Each ``point`` is an array of length ``size``, and matrices are row-major arrays. ``support_fraction`` is the
    fraction of a cohort used for its estimate. Estimates are initialized from the quartiles of each coordinate, and
    each cohort is iterated until its determinant stops decreasing.
    """
    # An exact percentile keeps one counter per distinct value, so round to bound the cardinality.
    quartiles = (
        percentile(F.round(col("point")[i], 3), [0.25, 0.5, 0.75]).alias(f"q{i}")
        for i in range(size)
    )
    precision_exprs = (
        f"{i == j:d} / (pow(q{i}[2] - q{i}[0], 2) + {_RIDGE:e})"
        for i, j in product(range(size), repeat=2)
    )
    initial_estimates = (
        points.groupBy("cohort")
        .agg(*quartiles)
        .select(
            "cohort",
            array(*(col(f"q{i}")[1] for i in range(size))).alias("center"),
            array(*map(expr, precision_exprs)).alias("precision"),
            lit(math.inf).alias("log_determinant"),
        )
    )
    active = checkpoint(initial_estimates)
    converged = []
    is_improving = col("log_determinant") < col("previous") - _MIN_IMPROVEMENT
    n_cohorts = active.count()
    join_hint = broadcast if n_cohorts <= _MAX_BROADCAST_COHORTS else lambda rows: rows
    n_partitions = max(math.ceil(n_cohorts / _COHORTS_PER_PARTITION), 1)
    while True:
        moments = _moments_of_nearest(
            points.join(join_hint(active.drop("n")), "cohort"), size, support_fraction
        )
        # A union keeps the partitions of both inputs. Repartition so their number does not grow with every iteration.
        estimates = checkpoint(
            union_by_name(
                [_estimates_from_moments(moments, size, support_fraction), *converged]
            ).repartition(n_partitions)
        )
        active = estimates.filter(is_improving)
        converged = [estimates.filter(~is_improving)]
        if active.isEmpty():
            return estimates.select("cohort", "n", "center", "covariance", "precision")


def shrink_estimates(size: int, prior_weight: float) -> list[Column]:
    """Return ``center`` and ``covariance`` shrunk towards ``prior``, which counts as ``prior_weight`` points."""
    cohort_weight = f"(n / (n + {prior_weight:e}))"
    deltas = [f"(center[{i}] - prior.center[{i}])" for i in range(size)]
    center = (f"prior.center[{i}] + {cohort_weight} * {deltas[i]}" for i in range(size))
    covariance = (
        f"{cohort_weight} * covariance[{index}] + (1 - {cohort_weight}) * (prior.covariance[{index}] + {cohort_weight} * {deltas[i]} * {deltas[j]})"
        for index, (i, j) in enumerate(product(range(size), repeat=2))
    )
    return [
        array(*map(expr, center)).alias("center"),
        array(*map(expr, covariance)).alias("covariance"),
    ]


def with_noisy_precision(rows: DataFrame, size: int) -> DataFrame:
    """Add ``precision``, the inverse of ``covariance`` with the ``noise`` variances added to its diagonal."""
    cells = (
        f"covariance[{i * size + j}]" + f" + noise[{i}]" * (i == j)
        for i, j in product(range(size), repeat=2)
    )
    return rows.select("*", inline(array(_invert(array(*map(expr, cells)), size))))


def squared_distance(size: int) -> Column:
    """Return the squared Mahalanobis distance of ``point``, given ``center`` and ``precision``."""
    terms = (
        f"{1 if i == j else 2} * precision[{i * size + j}] * (point[{i}] - center[{i}]) * (point[{j}] - center[{j}])"
        for i, j in combinations_with_replacement(range(size), 2)
    )
    return greatest(expr(" + ".join(terms)), lit(0.0))


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    powers = (dof / 2 + term for term in range(int(value) + 100))
    return sum(
        math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
        for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _moments_of_nearest(
    points: DataFrame, size: int, support_fraction: float
) -> DataFrame:
    """Compute the first (``x_i``) and second (``x_i_j``) raw moments of the points nearest each cohort's center.

    Ranking the points would send a whole cohort to a single task. Instead, they are pre-aggregated into narrow
    distance bins before the shuffle. Bins are then selected in order, and the last one gets a fractional weight.
    """
    terms = {f"x_{i}": f"point[{i}]" for i in range(size)}
    terms |= {
        f"x_{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in combinations_with_replacement(range(size), 2)
    }
    bins = points.groupBy(
        "cohort", floor(log1p(squared_distance(size)) * _BINS_PER_LOG_UNIT).alias("bin")
    ).agg(
        F.max("log_determinant").alias("previous"),
        count("*").alias("n"),
        *(expr(f"sum({term}) AS {name}") for name, term in terms.items()),
    )
    cohort_window = Window.partitionBy("cohort")
    n_remaining = ceil(support_fraction * F.sum("n").over(cohort_window)) - (
        F.sum("n").over(cohort_window.orderBy("bin")) - col("n")
    )
    return (
        bins.withColumn(
            "share", greatest(lit(0.0), least(lit(1.0), n_remaining / col("n")))
        )
        .groupBy("cohort", "previous")
        .agg(
            F.sum("n").alias("n"),
            *(
                expr(f"sum(share * {name}) / sum(share * n) AS {name}")
                for name in terms
            ),
        )
    )


def _estimates_from_moments(
    moments: DataFrame, size: int, support_fraction: float
) -> DataFrame:
    # Correct for a truncated normal distribution having a smaller covariance than the full distribution.
    consistency_factor = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, size), size + 2
    )
    covariance = (
        f"{consistency_factor:e} * (x_{min(i, j)}_{max(i, j)} - x_{i} * x_{j}) + {_RIDGE * (i == j):e}"
        for i, j in product(range(size), repeat=2)
    )
    return moments.select(
        "cohort",
        "previous",
        "n",
        array(*(f"x_{i}" for i in range(size))).alias("center"),
        array(*map(expr, covariance)).alias("covariance"),
    ).select("*", inline(array(_invert(col("covariance"), size))))


def _invert(matrix: Column, size: int) -> Column:
    """Invert a positive definite matrix by Gauss-Jordan elimination, returning ``precision`` and ``log_determinant``."""

    def build_state(cells: Column, log_determinant: Column) -> Column:
        return struct(
            cells.alias("precision"), log_determinant.alias("log_determinant")
        )

    def eliminate(acc: Column, k: Column) -> Column:
        cells = acc["precision"]
        pivot = cells[k * size + k]

        def update_cell(cell: Column, index: Column) -> Column:
            row = floor(index / size).cast("int")
            column = index % size
            return (
                when((row == k) & (column == k), 1 / pivot)
                .when(row == k, cell / pivot)
                .when(column == k, -cell / pivot)
                .otherwise(
                    cell - cells[row * size + k] * cells[k * size + column] / pivot
                )
            )

        return build_state(
            transform(cells, update_cell), acc["log_determinant"] + log(pivot)
        )

    return aggregate(lit(list(range(size))), build_state(matrix, lit(0.0)), eliminate)
