"""Tests for the holdout split, least squares regression and error metrics."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import to_indexed_pandas
from worthcast import Settings
from worthcast.execution import create_local_df
from worthcast.models.evaluation import error_metrics
from worthcast.models.holdout import mark_holdout, number_holdout
from worthcast.models.linear import (
    QRFactors,
    fit_least_squares,
    merge_factors,
    solve_least_squares,
)
from worthcast.operators.features import FEATURES, LABEL

_SCHEMA = "customer_id bigint, " + ", ".join(
    f"{name} double" for name in (*FEATURES, LABEL)
)


def _create_customers_df(spark, features: np.ndarray, labels: np.ndarray):
    rows = np.column_stack([features, labels]).tolist()
    return create_local_df(
        spark, [(customer_id, *row) for customer_id, row in enumerate(rows)], _SCHEMA
    )


@pytest.mark.parametrize(
    ("size", "share", "held_out"),
    [(1, 0.2, 1), (15, 0.2, 3), (16, 0.2, 4), (3000, 0.07, 210)],
)
def test_holdout_selects_by_hash_order_and_rounds_size_up(spark, size, share, held_out):
    ids = range(-3, size - 3)
    settings = Settings(test_share=share, seed=7)
    expected = sorted(
        ids,
        key=lambda customer_id: hashlib.md5(f"7:{customer_id}".encode()).hexdigest(),
    )[:held_out]
    customers_df = create_local_df(
        spark, [(customer_id,) for customer_id in ids], "customer_id bigint"
    )
    for split_fn in (mark_holdout, number_holdout):
        assert list(
            to_indexed_pandas(split_fn(customers_df, settings).where("is_test")).index
        ) == sorted(expected)


def test_fit_recovers_known_coefficients(spark):
    features = np.random.default_rng(1).lognormal(size=(300, 5)) * [
        100,
        3,
        1e5,
        10,
        200,
    ]
    weights = [-0.01, 0.2, 3e-6, 0.0, 0.004]
    model = fit_least_squares(
        _create_customers_df(spark, features, 1.5 + features @ weights)
    )
    assert [model.intercept, *model.coefficients.values()] == pytest.approx(
        [1.5, *weights], rel=1e-8, abs=1e-12
    )


@pytest.mark.parametrize("size", [1, 3, 200])
def test_fit_minimizes_error_with_collinear_and_constant_features(spark, size):
    rng = np.random.default_rng(2)
    features = rng.uniform(0, 50, (size, 5))
    labels = rng.uniform(0, 5, size)
    features[:, 1], features[:, 3] = 1, features[:, 2]
    customers_df = _create_customers_df(spark, features, labels)
    design = np.column_stack([np.ones(size), features])
    predicted = to_indexed_pandas(fit_least_squares(customers_df).score(customers_df))[
        "predicted_log"
    ]
    assert list(predicted) == pytest.approx(design @ np.linalg.lstsq(design, labels)[0])


@pytest.mark.parametrize("spend", [1e9, 1e11, 5012345678900.0])
def test_fit_minimizes_error_with_extreme_outlier(spark, spend):
    rng = np.random.default_rng(3)
    features = rng.lognormal(size=(1200, 5)) * [100, 3, 500, 10, 200]
    labels = features @ [-0.004, 0.1, 5e-4, -0.01, 0.001] + rng.normal(size=1200)
    features[700, 2:4] = spend
    customers_df = _create_customers_df(spark, features, labels).repartition(5)
    design = np.column_stack(
        [np.ones(1200), features / np.linalg.norm(features, axis=0)]
    )
    min_squared_error = np.square(
        design @ np.linalg.lstsq(design, labels)[0] - labels
    ).sum()
    predicted = to_indexed_pandas(fit_least_squares(customers_df).score(customers_df))[
        "predicted_log"
    ]
    assert np.square(predicted - labels).sum() == pytest.approx(
        min_squared_error, rel=1e-9
    )


def test_solver_recovers_coefficients_with_extreme_outlier():
    rng = np.random.default_rng(4)
    rows = np.column_stack([np.ones(300), rng.uniform(1, 100, (300, 5)), np.zeros(300)])
    rows[:, -1] = 2 + rows[:, 3] - rows[:, 4]
    rows[150, 3:5], rows[150, -1] = 2e23, 2
    model = solve_least_squares(
        merge_factors(
            QRFactors(100, block, block / block.max(axis=1, keepdims=True))
            for block in np.split(rows, 3)
        )
    )
    assert [model.intercept, *model.coefficients.values()] == pytest.approx(
        [2, 0, 0, 1, -1, 0], abs=1e-9
    )


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(0, 2), (10, 8), (20, 26), (30, 30)], (4, 2.5, math.sqrt(11), 0.912)),
        ([(1, 1), (1, 1)], (2, 0, 0, 1)),
        ([(1, 2), (1, 1)], (2, 0.5, math.sqrt(0.5), 0)),
        ([(1, 4)], (1, 3, 3, None)),
        ([(1, math.inf), (2, 2)], (2, math.inf, math.inf, -math.inf)),
    ],
)
def test_error_metrics(spark, pairs, expected):
    predictions_df = create_local_df(spark, pairs, "actual double, predicted double")
    result = predictions_df.agg(*error_metrics(col("actual"), col("predicted"))).first()
    assert tuple(result) == pytest.approx(expected)
