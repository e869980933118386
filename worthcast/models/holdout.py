"""Deterministic train/test split shared by all models.

Customers are ordered by a hash of the seed and their ID, and the first ``test_share`` of them, rounded up, is held out.
Unlike ``randomSplit``, this gives an exact split size and does not depend on partitioning.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, conv, lit, md5, substring

from worthcast.config import DEFAULTS, Settings
from worthcast.errors import NotEnoughCustomersError
from worthcast.execution import materialize
from worthcast.operators.ordering import add_row_numbers
from worthcast.operators.quantiles import unpivot_to_series, order_statistics

# Number of leading hex digits of the hash that a double can represent exactly.
_LEADING_DIGITS = 13


def number_holdout(customers: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``split_position``, each customer's row number in hash order, and the ``is_test`` flag."""
    test_fraction = _exact_test_fraction(settings)
    numbered_df = add_row_numbers(
        customers.withColumn("_hash", _shuffle_hash(settings)), ["_hash", "customer_id"]
    )
    is_test = (col("position") - 1) * test_fraction.denominator < col(
        "positions"
    ) * test_fraction.numerator
    return numbered_df.select(
        *customers.columns,
        col("position").alias("split_position"),
        is_test.alias("is_test"),
    )


def mark_holdout(customers: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the same ``is_test`` flag as ``number_holdout``, avoiding a sort by finding the hash at the split boundary.

    The result is materialized so that later passes do not recompute the hash.
    """
    test_fraction = _exact_test_fraction(settings)

    def get_boundary_ranks(row_count: int) -> list[int]:
        test_count = math.ceil(test_fraction * row_count)
        return [test_count - 1, min(test_count, row_count - 1)]

    # Hashes are uniformly distributed, so this offset puts the boundary near zero, where the initial bins are finest.
    expected_boundary = math.floor(test_fraction * 16**_LEADING_DIGITS)
    centered_hash = (
        conv(substring(_shuffle_hash(settings), 1, _LEADING_DIGITS), 16, 10).cast(
            "bigint"
        )
        - expected_boundary
    )
    boundary = order_statistics(
        unpivot_to_series(customers.select(centered_hash.alias("lead")), ["lead"]),
        get_boundary_ranks,
    )["lead"]
    if len(set(boundary)) < 2:
        return number_holdout(customers, settings).drop("split_position")
    return materialize(customers.withColumn("is_test", centered_hash <= boundary[0]))


def training_rows(customers: DataFrame) -> DataFrame:
    """Return the customers in the training set."""
    return customers.filter(~col("is_test"))


def holdout_rows(customers: DataFrame) -> DataFrame:
    """Return the customers in the test set."""
    return customers.filter(col("is_test"))


def require_min_customers(num_customers: int, needed: int = 1) -> None:
    """Raise ``NotEnoughCustomersError`` if there are fewer than ``needed`` training customers."""
    if num_customers < needed:
        raise NotEnoughCustomersError(
            f"found {num_customers or 'no'} training customers but need at least {needed}; "
            "the history must reach back beyond the horizon and hold more customers than are set aside for testing"
        )


def _shuffle_hash(settings: Settings) -> Column:
    return md5(concat(lit(f"{settings.seed}:"), col("customer_id").cast("string")))


def _exact_test_fraction(settings: Settings) -> Fraction:
    return Fraction(settings.test_share).limit_denominator()
