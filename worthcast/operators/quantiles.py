"""Exact quantiles without sorting the values or collecting them in one task, unlike Spark's ``percentile``.

The first pass builds a log-scale histogram to locate the bin containing each target position. Later passes split only
those bins, until each position falls on a bin's minimum or maximum. Only bin counts are shuffled. Two passes are
typically enough for a million values, and four for a trillion.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    isnan,
    lit,
    log1p,
    rint,
    signum,
    when,
)

from worthcast.execution import create_local_df

QUARTILES = (0.25, 0.5, 0.75)

_BINS_PER_LOG_UNIT = 64
_SUB_BINS_PER_SPLIT = 2048

Positions = Callable[[int], Sequence[float]]
"""A function mapping the number of values to the zero-based target positions in sorted order."""


class _Bin(NamedTuple):
    series: str
    start: int
    size: int
    low: float
    high: float

    def value_at(self, rank: int) -> float | None:
        """Return the value at a rank within this bin, or None if the bin's bounds do not determine it."""
        if rank == self.start or self.low == self.high:
            return self.low
        return self.high if rank == self.start + self.size - 1 else None


def unpivot_to_series(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to long format: ``series`` (the column name) and ``value``."""
    return df.unpivot(
        list(keep),
        [col(name).cast("double").alias(name) for name in columns],
        "series",
        "value",
    )


def quantiles(
    series_df: DataFrame, probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute linearly interpolated quantiles per series, given input in ``unpivot_to_series`` format."""
    return order_statistics(
        series_df, lambda size: [p * (size - 1) for p in probabilities]
    )


def order_statistics(
    series_df: DataFrame, positions_fn: Positions
) -> dict[str, list[float]]:
    """Return each series' values at the sorted positions given by ``positions_fn``, interpolating fractional ones.

    Nulls and NaN are ignored, and an empty series maps to an empty list. Intended for a small number of series.
    """
    value = col("value")
    series_df = series_df.filter(value.isNotNull() & ~isnan(value))
    log_bin = rint(signum(value) * log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    histogram = _histogram(series_df.withColumn("start", lit(0)), log_bin)

    targets = {
        series: positions_fn(size)
        for series, size in {b.series: b.start + b.size for b in histogram}.items()
    }
    ranks = {
        series: {*map(math.floor, positions), *map(math.ceil, positions)}
        for series, positions in targets.items()
    }
    values_by_rank = defaultdict(dict)
    while histogram:
        unresolved_bins = []
        for bin_ in histogram:
            bin_values = {
                rank: bin_.value_at(rank)
                for rank in ranks[bin_.series]
                if 0 <= rank - bin_.start < bin_.size
            }
            values_by_rank[bin_.series].update(bin_values)
            if None in bin_values.values():
                unresolved_bins.append(bin_)
        histogram = _split(series_df, unresolved_bins) if unresolved_bins else []
    return defaultdict(
        list,
        {
            s: [_interpolate(values_by_rank[s], pos) for pos in positions]
            for s, positions in targets.items()
        },
    )


def count_edges_below(value: Column, edges: Iterable[float]) -> Column:
    """Count the ``edges`` strictly below ``value``, so a value equal to an edge falls in the lower bin."""
    return sum(((value > edge).cast("int") for edge in edges), lit(0))


def _histogram(series_df: DataFrame, bin_expr: Column) -> list[_Bin]:
    """Build a histogram per series and ``start`` rank. ``bin_expr`` must be non-decreasing in the value."""
    counts = series_df.groupBy("series", "start", bin_expr).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count("*").alias("size"),
    )
    bins, offsets = [], defaultdict(int)
    for series, start, _, low, high, size in sorted(counts.collect()):
        bins.append(_Bin(series, start + offsets[series, start], size, low, high))
        offsets[series, start] += size
    return bins


def _split(series_df: DataFrame, bins: list[_Bin]) -> list[_Bin]:
    """Split each bin into about ``_SUB_BINS_PER_SPLIT`` equal-width sub-bins.

    A bin with at most that many values gets one sub-bin per distinct value instead.
    """
    value = col("value")
    low = col("low")
    high = col("high")
    bins_df = create_local_df(
        series_df.sparkSession,
        bins,
        "series string, start bigint, size bigint, low double, high double",
    )
    equal_width_bin = floor((value - low) / (high - low) * _SUB_BINS_PER_SPLIT)
    in_range_df = series_df.join(broadcast(bins_df), "series").filter(
        value.between(low, high)
    )
    return _histogram(
        in_range_df,
        when(col("size") <= _SUB_BINS_PER_SPLIT, value).otherwise(equal_width_bin),
    )


def _interpolate(values_by_rank: dict[int, float], position: float) -> float:
    lower = values_by_rank[math.floor(position)]
    upper = values_by_rank[math.ceil(position)]
    if lower == upper or math.isinf(lower):
        return lower
    return lower + (upper - lower) * (position % 1)
