"""Minimum covariance determinant (MCD) estimation for any number of groups at once, using DataFrame operations.

Concentration steps (Rousseeuw and Van Driessen, 1999) refit each group to the fraction of its points closest to
the current fit, until no determinant decreases further. Each step aggregates moments by group and narrow distance
bucket, so no group's points are ever sorted or held in a single task, however large the group is.

Points have a bigint group key `pool` and coordinates `x0`, `x1`, .... A fit has the mean `m<i>` and the Cholesky
factor `l<i>_<j>` of the covariance.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.operators.distributed.lookups import Lookup

_SHELLS_PER_DOUBLING = 16
# A group has converged when a step reduces its log-determinant by less than this.
_TOLERANCE = 0.02


def fit_mcd(
    points: DataFrame,
    min_stddevs: Sequence[float],
    support: float = 0.75,
    max_steps: int = 30,
) -> Lookup:
    """Fit an MCD estimate to the `support` fraction of each group, scaled for consistency with normal data.

    `points` must be materialized. The initial estimate uses medians and quartiles. The square of `min_stddevs[i]` is
    added to variance i, so that the covariance stays invertible for near-constant features, such as a count that is
    usually zero.
    """
    n_dims = len(min_stddevs)
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, n_dims), n_dims + 2
    )
    fits = Lookup.store(
        _factorize_covariances(_compute_initial_estimate(points, n_dims), min_stddevs),
        "pool",
        "points",
    )
    for _ in range(max_steps):
        refitted = _run_concentration_step(
            with_mahalanobis_distance(points, fits, n_dims, "x0"),
            n_dims,
            support,
            consistency_factor,
        )
        fits = Lookup.store(
            _factorize_covariances(refitted, min_stddevs), "pool", "points"
        )
        if fits.rows.filter(
            F.abs(F.col("earlier_log_det") - F.col("log_det")) > _TOLERANCE
        ).isEmpty():
            break
    return fits


def with_mahalanobis_distance(
    points: DataFrame, fits: Lookup, n_dims: int, salt_col: str
) -> DataFrame:
    """Add each point's fit and squared Mahalanobis distance (`squared_distance`), or nulls if its group has no fit."""
    df = fits.attach_to(points, salt_col)
    for i in range(n_dims):
        solved_terms = "".join(f" - l{i}_{j} * z{j}" for j in range(i))
        df = df.withColumn(f"z{i}", F.expr(f"(x{i} - m{i}{solved_terms}) / l{i}_{i}"))
    return df.withColumn(
        "squared_distance", F.expr(" + ".join(f"z{i} * z{i}" for i in range(n_dims)))
    )


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the lower incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    log_terms = (
        (shape + k) * math.log(half_value) - half_value - math.lgamma(shape + k + 1)
        for k in range(400)
    )
    return sum(map(math.exp, log_terms)) if value > 0 else 0.0


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute a chi-square quantile by bisection."""
    low, high = 0.0, 400.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _pairs(n_dims: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(n_dims) for j in range(i + 1)]


def _compute_initial_estimate(points: DataFrame, n_dims: int) -> DataFrame:
    # Round to limit the number of distinct values that the exact percentile holds in memory.
    quartiles = [
        F.expr(f"percentile(rint(x{i} * 100) / 100, array(0.25, 0.5, 0.75)) AS q{i}")
        for i in range(n_dims)
    ]
    return (
        points.groupBy("pool")
        .agg(F.count("*").alias("points"), *quartiles)
        .selectExpr(
            "pool",
            "points",
            "double(NULL) AS earlier_log_det",
            *(f"q{i}[1] AS m{i}" for i in range(n_dims)),
            *(
                f"{f'pow((q{i}[2] - q{i}[0]) / 1.349, 2)' if i == j else '0D'} AS c{i}_{j}"
                for i, j in _pairs(n_dims)
            ),
        )
    )


def _run_concentration_step(
    points: DataFrame, n_dims: int, support: float, consistency_factor: float
) -> DataFrame:
    """Compute the mean and covariance of the closest points. The bucket at the `support` cutoff gets partial weight."""
    moments = {f"s{i}": f"x{i}" for i in range(n_dims)} | {
        f"s{i}_{j}": f"x{i} * x{j}" for i, j in _pairs(n_dims)
    }
    distance_bucket = F.floor(
        F.log2(F.col("squared_distance") + 1e-3) * _SHELLS_PER_DOUBLING
    ).alias("shell")
    buckets = points.groupBy("pool", "points", "log_det", distance_bucket).agg(
        F.count("*").alias("n"),
        *(F.expr(f"sum({term}) AS {name}") for name, term in moments.items()),
    )
    preceding_count = "sum(n) OVER (PARTITION BY pool ORDER BY shell) - n"
    weighted = buckets.withColumn(
        "weight",
        F.expr(
            f"greatest(0D, least(1D, ({support}D * points - ({preceding_count})) / n))"
        ),
    )
    means = weighted.groupBy("pool", "points", "log_det").agg(
        *(
            F.expr(f"sum(weight * {name}) / sum(weight * n) AS {name}")
            for name in moments
        )
    )
    return means.selectExpr(
        "pool",
        "points",
        "log_det AS earlier_log_det",
        *(f"s{i} AS m{i}" for i in range(n_dims)),
        *(
            f"{consistency_factor}D * (s{i}_{j} - s{i} * s{j}) AS c{i}_{j}"
            for i, j in _pairs(n_dims)
        ),
    )


def _factorize_covariances(
    covariances: DataFrame, min_stddevs: Sequence[float]
) -> DataFrame:
    n_dims, fits = len(min_stddevs), covariances
    for j, min_stddev in enumerate(min_stddevs):
        residuals = [
            f"c{i}_{j}" + "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))
            for i in range(n_dims)
        ]
        fits = fits.withColumn(
            f"l{j}_{j}", F.expr(f"sqrt({residuals[j]} + {min_stddev**2}D)")
        )
        fits = fits.selectExpr(
            "*",
            *(f"({residuals[i]}) / l{j}_{j} AS l{i}_{j}" for i in range(j + 1, n_dims)),
        )
    log_det = F.expr(" + ".join(f"2 * ln(l{i}_{i})" for i in range(n_dims)))
    return fits.withColumn("log_det", log_det).drop(
        *(f"c{i}_{j}" for i, j in _pairs(n_dims))
    )
