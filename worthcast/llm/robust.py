"""Per-group minimum covariance determinant (MCD) estimation (Rousseeuw and Van Driessen, 1999).

The estimate is the mean and covariance of the fixed-size subset of a group with the smallest covariance determinant.
It is approximated with *concentration steps* (C-steps): select the rows nearest to the current estimate and refit on
them. Random initializations run on bounded subsamples of each group. The best one is then refined over the full group
using aggregations, so no task has to hold a large group in memory.

A floor is added to each variance, as in the regularised estimator of Boudt et al. (2020). Without it, a feature that
is 0 for most rows would make the covariance singular and give every other value an infinite distance.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement
from math import ceil, exp, inf, lgamma, log
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    lit,
    log1p,
    octet_length,
    pmod,
    sqrt,
    struct,
)

from worthcast.execution import task_count
from worthcast.llm.arrays import flatten
from worthcast.llm.dataflow import broadcast_if_measured_small, store

PART_ROWS = 2048

_STARTS, _FINALISTS = 24, 3
_CONVERGENCE_TOLERANCE = 1e-4
_BINS_PER_LOG_UNIT = 512
_ESTIMATE_SCHEMA = (
    "group string, centre array<double>, whitening array<double>, log_det double"
)


class CovarianceEstimate(NamedTuple):
    """A mean vector, a lower triangular whitening matrix, and the log determinant of the covariance."""

    centre: np.ndarray
    whitening: np.ndarray
    log_det: float

    def as_row(self, group: pa.Table) -> pa.Table:
        """Return this estimate as a single-row table, with the group key taken from ``group``."""
        columns = [
            group["group"][:1],
            [self.centre],
            [self.whitening.ravel()],
            [self.log_det],
        ]
        return pa.table(columns, names=["group", *self._fields])


@dataclass(frozen=True)
class RobustCovarianceEstimator:
    """Regularised MCD estimator. ``floors`` holds the minimum standard deviation of each feature.

    Estimates use the fraction ``support`` of a group, so up to ``1 - support`` of its rows may be outliers.
    """

    floors: Sequence[float]
    support: float = 0.75

    def shares_taken(self, weights: np.ndarray) -> np.ndarray:
        """Return the fraction of each weight (sorted nearest first) in the support. Boundary ties count partially."""
        remaining_weight = ceil(self.support * weights.sum()) - (
            np.cumsum(weights) - weights
        )
        return np.clip(remaining_weight / weights, 0, 1)

    def from_moments(self, moments: np.ndarray) -> CovarianceEstimate:
        """Compute an estimate from the summed outer products of (1, vector) with itself."""
        centre = moments[0, 1:] / moments[0, 0]
        covariance = (
            moments[1:, 1:] / moments[0, 0]
            - np.outer(centre, centre)
            + np.diag(np.square(self.floors))
        )
        cholesky_factor = np.linalg.cholesky(covariance)
        return CovarianceEstimate(
            centre,
            np.linalg.inv(cholesky_factor),
            2 * np.log(cholesky_factor.diagonal()).sum(),
        )

    def search(self, points: np.ndarray, weights: np.ndarray) -> CovarianceEstimate:
        """Run C-steps on the weighted points from random initializations and return the best estimate."""
        augmented = np.column_stack([np.ones(len(points)), points])
        by_log_det = attrgetter("log_det")

        def c_step(estimate: CovarianceEstimate) -> CovarianceEstimate:
            order = np.argsort(
                np.square((points - estimate.centre) @ estimate.whitening.T).sum(axis=1)
            )
            support_weights = weights[order] * self.shares_taken(weights[order])
            return self.from_moments(
                augmented[order].T * support_weights @ augmented[order]
            )

        def run_to_convergence(estimate: CovarianceEstimate) -> CovarianceEstimate:
            while (
                updated := c_step(estimate)
            ).log_det < estimate.log_det - _CONVERGENCE_TOLERANCE:
                estimate = updated
            return updated

        subsets = augmented[
            np.random.default_rng(0).integers(
                len(points), size=(_STARTS, augmented.shape[1])
            )
        ]
        candidates = sorted(
            (c_step(c_step(self.from_moments(x.T @ x))) for x in subsets),
            key=by_log_det,
        )
        return min(map(run_to_convergence, candidates[:_FINALISTS]), key=by_log_det)


def estimate_groups(
    vectors: DataFrame, estimator: RobustCovarianceEstimator
) -> DataFrame:
    """Estimate the ``centre``, ``whitening`` and ``log_det`` of ``vector`` for each ``group``.

    ``vectors`` must also contain ``draw``, a row hash that assigns each row to a subsample. The input is scanned once
    per C-step, and each group iterates until its determinant stops decreasing.
    """
    active_df = store(_best_initial_estimates(vectors, estimator))
    converged_dfs = []
    while not converged_dfs or active_df.count():
        updated_df = store(_concentration_step(vectors, active_df, estimator))
        converged_dfs.append(updated_df.filter("settled").drop("settled"))
        active_df = updated_df.filter("NOT settled").drop("settled")
    return reduce(DataFrame.union, converged_dfs)


def with_distances(
    vectors: DataFrame, estimates: DataFrame, estimator: RobustCovarianceEstimator
) -> DataFrame:
    """Add the Mahalanobis ``distance``, consistency-corrected for normal data, or null if the group has no estimate."""
    size = len(estimator.floors)
    support = estimator.support
    correction = chi_square_cdf(chi_square_quantile(support, size), size + 2) / support
    joined_df = vectors.join(_shared(estimates), "group", "left")
    return joined_df.withColumn(
        "distance", sqrt(_squared_distance(size) * correction)
    ).drop(*CovarianceEstimate._fields)


def _shared(estimates: DataFrame) -> DataFrame:
    return broadcast_if_measured_small(
        estimates, 64 + octet_length("group") + 16 * F.size("whitening")
    )


def _squared_distance(size: int) -> Column:
    whitened_exprs = (
        " + ".join(
            f"whitening[{i * size + j}] * (vector[{j}] - centre[{j}])"
            for j in range(i + 1)
        )
        for i in range(size)
    )
    return F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs))


def _best_initial_estimates(
    vectors: DataFrame, estimator: RobustCovarianceEstimator
) -> DataFrame:
    """Fit each subsample and return the estimate with the smallest determinant in each group."""

    def fit_subsample(subsample: pa.Table) -> pa.Table:
        points = flatten(subsample["vector"]).reshape(len(subsample), -1)
        order = np.lexsort(points.T)
        return estimator.search(
            points[order], subsample["count"].to_numpy()[order]
        ).as_row(subsample)

    counts = store(vectors.groupBy("group").count())
    joined_df = vectors.join(
        broadcast_if_measured_small(counts, octet_length("group") + 32), "group"
    )
    subsamples = joined_df.groupBy(
        "group", pmod("draw", F.ceil(col("count") / PART_ROWS)).alias("part"), "vector"
    ).count()
    repartitioned_df = subsamples.repartition(
        task_count(vectors.sparkSession), "group", "part"
    )
    estimates = repartitioned_df.groupBy("group", "part").applyInArrow(
        fit_subsample, _ESTIMATE_SCHEMA
    )
    best_df = estimates.groupBy("group").agg(
        F.min(struct("log_det", "centre", "whitening")).alias("best")
    )
    # A subsample's determinant is not comparable to the full group's, so prevent convergence on the first full C-step.
    return best_df.select(
        "group", "best.centre", "best.whitening", lit(inf).alias("log_det")
    )


def _concentration_step(
    vectors: DataFrame, estimates: DataFrame, estimator: RobustCovarianceEstimator
) -> DataFrame:
    """Run a C-step on all rows, summing moments in narrow distance bins and using the nearest bins as the support."""
    size = len(estimator.floors)

    def update_estimate(group: pa.Table) -> pa.Table:
        bin_moments = flatten(group.sort_by("bin")["moments"]).reshape(len(group), -1)
        upper = np.zeros((size + 1, size + 1))
        upper[np.triu_indices(size + 1)] = (
            estimator.shares_taken(bin_moments[:, 0]) @ bin_moments
        )
        estimate = estimator.from_moments(upper + np.triu(upper, 1).T)
        converged = (
            estimate.log_det > group["log_det"][0].as_py() - _CONVERGENCE_TOLERANCE
        )
        return estimate.as_row(group).append_column("settled", [[converged]])

    pairs = combinations_with_replacement(
        ["1D", *(f"vector[{j}]" for j in range(size))], 2
    )
    moments = array(*(F.expr(f"sum({left} * {right})") for left, right in pairs)).alias(
        "moments"
    )
    distance_bin = floor(log1p(_squared_distance(size)) * _BINS_PER_LOG_UNIT).alias(
        "bin"
    )
    binned_df = (
        vectors.join(_shared(estimates), "group")
        .groupBy("group", "log_det", distance_bin)
        .agg(moments)
    )
    return binned_df.groupBy("group").applyInArrow(
        update_estimate, f"{_ESTIMATE_SCHEMA}, settled boolean"
    )


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    probability = 0.0
    term = exp(shape * log(x) - x - lgamma(shape + 1))
    while probability + term > probability:
        probability, shape = probability + term, shape + 1
        term *= x / shape
    return probability


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection."""
    low, high = 0.0, 200.0 + 2 * dof
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high
