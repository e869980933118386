"""Tests for distributed row numbers, running totals and exact quantiles against a local sort."""

import math
import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from worthcast.execution import create_local_df
from worthcast.operators.ordering import add_row_numbers
from worthcast.operators.quantiles import quantiles

QUANTILE_PROBABILITIES = [0, 0.1, 0.25, 0.5, 0.75, 1]


def _create_series_df(spark, **series):
    rows = [(name, value) for name, values in series.items() for value in values]
    return create_local_df(spark, rows, "series string, value double")


def test_row_numbers_and_running_totals_continue_across_range_partitions(spark):
    rng = random.Random(1)
    rows = [(key, rng.choice([5, 5, rng.randrange(1000)])) for key in range(3000)]
    numbered_df = add_row_numbers(
        create_local_df(spark, rows, "key int, amount int"),
        [desc("amount"), "key"],
        running="amount",
    )

    rows.sort(key=lambda row: (-row[1], row[0]))
    running_totals = list(accumulate(amount for _, amount in rows))
    expected = [
        (*row, index + 1, len(rows), running_totals[index], running_totals[-1])
        for index, row in enumerate(rows)
    ]
    assert sorted(numbered_df.collect()) == sorted(expected)


@given(st.lists(st.floats(-1e300, 1e300), min_size=1, max_size=60))
def test_quantiles_match_numpy(spark, values):
    result = quantiles(_create_series_df(spark, x=values), QUANTILE_PROBABILITIES)["x"]
    assert result == pytest.approx(
        np.quantile(values, QUANTILE_PROBABILITIES),
        rel=1e-9,
        abs=1e-12 * max(map(abs, values)),
    )


def test_quantiles_are_exact_for_ties_and_adjacent_doubles(spark):
    rng = random.Random(2)
    series = {
        "tied": [rng.choice([3.0, 3.0, rng.lognormvariate(1, 2)]) for _ in range(6001)],
        "crowded": [1 + step * 2**-52 for step in range(6000)] + [1.01],
    }
    result = quantiles(_create_series_df(spark, **series), QUANTILE_PROBABILITIES)
    assert result == {
        name: np.quantile(values, QUANTILE_PROBABILITIES).tolist()
        for name, values in series.items()
    }


def test_quantiles_ignore_null_and_nan_but_keep_infinity(spark):
    result = quantiles(
        _create_series_df(spark, x=[None, math.nan, 1.0, 3.0, math.inf], empty=[None]),
        [0, 0.25, 0.5, 1],
    )
    assert (result["x"], result["empty"]) == ([1.0, 2.0, 3.0, math.inf], [])
