"""Maximum likelihood estimation for models with a few positive parameters, in very few passes over the data.

The optimizer first runs on a bounded summary of per-bin averages, then refines the result with Newton steps on the
full dataset. Each pass evaluates many parameter vectors at once, so a Newton step takes two passes.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

LogLikelihood = Callable[..., np.ndarray]
"""Takes the parameters followed by one array per column, and returns each row's log-likelihood."""

# Parameters are optimized in log space. At this bound a parameter is effectively 0 or infinity.
_LOG_LIMIT = 17.0
_START_GRID = (-3.0, 0.0, 2.0, 5.0)
_NUM_STARTS = 4
_FINITE_DIFFERENCE_STEP = 0.002
_MAX_STEP_SIZE = 2.0
_DAMPING_FACTORS = 10.0 ** np.arange(-7, 3)
_CONVERGENCE_TOLERANCE = 1e-8


def fit_likelihood(
    df: DataFrame,
    bins: Sequence[Column],
    log_likelihood: LogLikelihood,
    num_params: int,
) -> list[float]:
    """Return the maximum likelihood parameters for a materialized, non-empty ``df``. ``bins`` group similar rows."""
    count = F.count("*").alias("_size")
    means = [avg(name).alias(name) for name in df.columns]
    named_bins = [bin_col.alias(f"_bin{index}") for index, bin_col in enumerate(bins)]
    summary = df.groupBy(named_bins).agg(count, *means).toArrow()
    weights = summary["_size"].to_numpy()
    columns = [summary[name].to_numpy() for name in df.columns]

    def evaluate_on_summary(points: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.average(log_likelihood(np.exp(point), *columns), weights=weights)
                for point in points
            ]
        )

    def evaluate_on_all_rows(points: np.ndarray) -> np.ndarray:
        def sum_log_likelihoods(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = [column.to_numpy() for column in batch.columns]
                sums = [
                    log_likelihood(np.exp(point), *values).sum() for point in points
                ]
                yield pa.record_batch({"point": np.arange(len(points)), "sum": sums})

        totals = (
            df.mapInArrow(sum_log_likelihoods, "point bigint, sum double")
            .groupBy("point")
            .agg(F.sum("sum"))
            .collect()
        )
        return np.array([total for _, total in sorted(totals)]) / weights.sum()

    grid = np.array(list(product(_START_GRID, repeat=num_params)))
    starts = [
        np.zeros(num_params),
        *grid[
            np.argsort(-evaluate_on_summary(grid).round(9), kind="stable")[:_NUM_STARTS]
        ],
    ]
    local_optima = np.array(
        [_maximize_damped_newton(evaluate_on_summary, start) for start in starts]
    )
    return np.exp(
        _maximize_damped_newton(
            evaluate_on_all_rows,
            local_optima[evaluate_on_summary(local_optima).round(6).argmax()],
        )
    ).tolist()


def _maximize_damped_newton(
    objective: Callable[[np.ndarray], np.ndarray], point: np.ndarray
) -> np.ndarray:
    """Take the best of several damped Newton steps until convergence, using central differences for the derivatives."""
    deltas = _FINITE_DIFFERENCE_STEP * np.eye(len(point))
    pairs = list(combinations_with_replacement(range(len(point)), 2))
    stencil = np.array(
        [
            a * deltas[i] + b * deltas[j]
            for i, j in pairs
            for a, b in product((1, -1), repeat=2)
        ]
    )
    while True:
        gradient = np.zeros(len(point))
        neg_hessian = np.zeros_like(deltas)
        for (i, j), (f_pp, f_pm, f_mp, f_mm) in zip(
            pairs, objective(point + stencil).reshape(-1, 4), strict=True
        ):
            neg_hessian[i, j] = neg_hessian[j, i] = (f_pm + f_mp - f_pp - f_mm) / (
                4 * _FINITE_DIFFERENCE_STEP**2
            )
            if i == j:
                gradient[i] = (f_pp - f_mm) / (4 * _FINITE_DIFFERENCE_STEP)
        eigenvalues, eigenvectors = np.linalg.eigh(neg_hessian)
        step_sizes = (
            gradient @ eigenvectors / (np.abs(eigenvalues) + _DAMPING_FACTORS[:, None])
        )
        steps = step_sizes.clip(-_MAX_STEP_SIZE, _MAX_STEP_SIZE) @ eigenvectors.T
        candidates = np.vstack([point, point + steps, point + steps / 3]).clip(
            -_LOG_LIMIT, _LOG_LIMIT
        )
        values = objective(candidates)
        if not values.max() > values[0] + _CONVERGENCE_TOLERANCE:
            return point
        point = candidates[values.argmax()]
