"""Bootstrap confidence intervals for the retention rate and a fixed model's error metrics."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, pmod, sqrt, xxhash64

from worthcast.operators.features import LABEL

INTERVAL_SCHEMA = "metric string, customers bigint, estimate double, lower_bound double, upper_bound double"

_BOUNDS = (0.025, 0.975)
_REPLICATES = 1_000
_BLOCK_SIZE = 10_000


def retention_interval(customers: DataFrame, seed: int) -> tuple:
    """Compute the confidence interval for the retention percentage.

    Resampling a binary outcome is a binomial draw, so only the total and retained counts are needed.
    """
    n_customers, n_retained = customers.agg(
        F.count("*"), count_if(col("future_clv") > 0)
    ).first()
    if n_customers == 0:
        return empty_interval("retention_pct")
    replicates = np.random.default_rng(seed).binomial(
        n_customers, n_retained / n_customers, _REPLICATES
    )
    return _interval(
        "retention_pct",
        n_customers,
        100 * n_retained / n_customers,
        100 * replicates / n_customers,
    )


def error_intervals(
    predictions: DataFrame, seed: int, block_size: int = _BLOCK_SIZE
) -> list[tuple]:
    """Compute confidence intervals for MAE and RMSE on the log scale.

    Customers are hash-partitioned into blocks, and each task resamples its own block for all replicates, so a customer
    is shuffled once instead of once per replicate. Each replicate's draws are allocated to blocks multinomially, which
    makes this equivalent to the standard bootstrap for any number of blocks.
    """
    error = col("error")
    errors = predictions.select(
        "customer_id", F.abs(col("predicted_log") - col(LABEL)).alias("error")
    )
    n_customers, mae, mse = errors.agg(
        F.count("*"), avg(error), avg(error * error)
    ).first()
    block_sizes = np.zeros(math.ceil(n_customers / block_size), np.int64)
    blocks = errors.withColumn(
        "block", pmod(xxhash64("customer_id"), len(block_sizes))
    ).groupBy("block")
    for block, row_count in blocks.count().collect():
        block_sizes[block] = row_count

    def resample(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        values = block.sort_by("customer_id")["error"].to_numpy()
        block_id = key[0].as_py()
        rng = np.random.default_rng([seed, block_id])
        samples = (
            rng.choice(values, count)
            for count in block_draws(block_sizes, block_id, seed)
        )
        absolute_sums, squared_sums = zip(
            *[(sample.sum(), np.square(sample).sum()) for sample in samples],
            strict=True,
        )
        return pa.table(
            {
                "replicate": np.arange(_REPLICATES),
                "absolute": absolute_sums,
                "squared": squared_sums,
            }
        )

    replicates = (
        blocks.applyInArrow(
            resample, "replicate bigint, absolute double, squared double"
        )
        .groupBy("replicate")
        .agg(
            (F.sum("absolute") / n_customers).alias("mae"),
            sqrt(F.sum("squared") / n_customers).alias("rmse"),
        )
        .collect()
    )
    return [
        _interval("mae_log", n_customers, mae, [row["mae"] for row in replicates]),
        _interval(
            "rmse_log", n_customers, math.sqrt(mse), [row["rmse"] for row in replicates]
        ),
    ]


def block_draws(block_sizes: np.ndarray, block_id: int, seed: int) -> np.ndarray:
    """Return one block's sample count per replicate, from a multinomial draw weighted by ``block_sizes``.

    The block range is repeatedly bisected, splitting the counts with seeded binomial draws. All tasks get consistent
    splits, but each computes only those on the path to its own block.
    """
    start = 0
    stop = len(block_sizes)
    counts = np.full(_REPLICATES, block_sizes.sum())
    while stop - start > 1:
        mid = (start + stop) // 2
        left_prob = block_sizes[start:mid].sum() / block_sizes[start:stop].sum()
        left_counts = np.random.default_rng([seed, start, stop]).binomial(
            counts, left_prob
        )
        start, stop, counts = (
            (start, mid, left_counts)
            if block_id < mid
            else (mid, stop, counts - left_counts)
        )
    return counts


def empty_interval(metric: str) -> tuple:
    """Return a row with a null estimate and bounds, for a metric with no customers."""
    return metric, 0, None, None, None


def _interval(metric: str, n_customers: int, estimate: float, replicates) -> tuple:
    return (
        metric,
        n_customers,
        estimate,
        *np.quantile(replicates, _BOUNDS, method="inverted_cdf").tolist(),
    )
