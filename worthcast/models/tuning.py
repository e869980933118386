"""Cross-validated grid search over the forest's maximum depth and minimum leaf size."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import product
from statistics import fmean

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from worthcast.config import DEFAULTS, Settings
from worthcast.execution import run_concurrently
from worthcast.models.holdout import require_min_customers
from worthcast.models.trees import fit_forest_on_samples, predict, tree_samples
from worthcast.operators.features import LABEL

# A single fit leaves executors idle between tree levels, so run several concurrently.
_CONCURRENT_FITS = 4


def log_rmse(predictions: DataFrame) -> float:
    """Return the root mean squared error on the log scale."""
    return RegressionEvaluator(
        labelCol=LABEL, predictionCol="predicted_log", metricName="rmse"
    ).evaluate(predictions)


def cross_validate_forests(
    training: DataFrame,
    settings: Settings = DEFAULTS,
    depths: Sequence[int] = (5, 10),
    leaf_sizes: Sequence[int] = (1, 20),
    num_folds: int = 3,
) -> dict[Settings, float]:
    """Return the mean log RMSE for each combination of depth and leaf size, assigning folds by ``split_position``."""
    require_min_customers(training.count(), needed=num_folds)
    spark = training.sparkSession
    fold = col("split_position") % num_folds
    samples = run_concurrently(
        spark,
        [
            partial(tree_samples, training.filter(fold != k), settings)
            for k in range(num_folds)
        ],
    )

    def evaluate_fold(candidate: Settings, validation_fold: int) -> float:
        return log_rmse(
            predict(
                fit_forest_on_samples(samples[validation_fold], candidate),
                training.filter(fold == validation_fold),
            )
        )

    candidates = [
        replace(settings, max_depth=depth, min_leaf=leaf_size)
        for depth, leaf_size in product(depths, leaf_sizes)
    ]
    trials = sorted(
        product(candidates, range(num_folds)), key=lambda trial: -trial[0].max_depth
    )
    results = run_concurrently(
        spark, [partial(evaluate_fold, *trial) for trial in trials], _CONCURRENT_FITS
    )
    errors = dict(zip(trials, results, strict=True))
    return {
        candidate: fmean(errors[candidate, k] for k in range(num_folds))
        for candidate in candidates
    }


def best_candidate(errors: dict[Settings, float]) -> Settings:
    """Return the settings with the lowest error, breaking ties in favor of the simpler forest."""
    return min(
        errors,
        key=lambda candidate: (
            errors[candidate],
            candidate.max_depth,
            -candidate.min_leaf,
        ),
    )
