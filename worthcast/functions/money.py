"""Monetary expressions. Amounts are summed as decimals, so totals are independent of row order and compare exactly."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, when
from pyspark.sql.types import DecimalType

PRICE_TYPE = "decimal(18,4)"
MONEY_TYPE = "decimal(38,4)"

# Bounds for prices that remain positive and fit PRICE_TYPE when rounded half up to four decimal places.
_SMALLEST_PRICE = 0.00005
_PRICE_LIMIT = 1e14

_TICKS_PER_UNIT = 10_000
# Below this limit, the price in ticks times any 32-bit quantity cannot overflow a 64-bit integer.
_FAST_PATH_PRICE_LIMIT = 400_000


def is_positive_price(price: Column) -> Column:
    """Check that a raw price is positive and in range. This excludes NaN, which Spark sorts above all numbers.

    Comparing the raw value instead of the rounded one allows predicate pushdown to the Parquet scan.
    """
    return price.isNotNull() & (price >= _SMALLEST_PRICE) & (price < _PRICE_LIMIT)


def rounded_price(price: Column) -> Column:
    """Round a price half up to four decimal places. The price must satisfy ``is_positive_price``."""
    return when(_is_fast_path_price(price), price).otherwise(
        price.cast(PRICE_TYPE).cast("double")
    )


def line_value(quantity: Column, price: Column) -> Column:
    """Return quantity times ``rounded_price`` as an exact decimal.

    Spark casts double to decimal via a string, which costs more than the rest of the scan. Typical prices take an
    integer-arithmetic fast path that gives the same result.
    """
    tick_size = lit(Decimal(1) / _TICKS_PER_UNIT).cast("decimal(8,4)")
    fast_path_value = quantity * _to_ticks(price).cast("bigint") * tick_size
    return when(_is_fast_path_price(price), fast_path_value).otherwise(
        quantity * price.cast(PRICE_TYPE)
    )


def _to_ticks(price: Column) -> Column:
    return rint(price * _TICKS_PER_UNIT)


def _is_fast_path_price(price: Column) -> Column:
    """Check that a price is below the fast-path limit and has at most four decimal places."""
    return (price < _FAST_PATH_PRICE_LIMIT) & (
        _to_ticks(price) / _TICKS_PER_UNIT == price
    )


def total(amount: Column | str) -> Column:
    """Sum ``amount``, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``ratio`` as a percentage."""
    return ratio(numerator, denominator) * 100


def money_as_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Apply only after all aggregation and ranking."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
