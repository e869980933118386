"""Lifetime value projection beyond the horizon, using a Markov chain over months since the last purchase."""

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from worthcast.execution import materialize
from worthcast.operators.retention import active_months


def project_lifetime_value(
    clean_df: DataFrame, horizons: Sequence[int] = (3, 12, 36), max_idle: int = 6
) -> DataFrame:
    """Return each customer's idle months, capped at ``max_idle``, and expected revenue over each horizon in months.

    Idle months are never exploded into rows. The length of a gap between purchases determines all its transitions, so
    Spark only counts gaps by length, and the number of distinct lengths is bounded by the date range.
    """
    last_month_col = when(col("next_month").isNull(), col("month")).alias("last_month")
    activity_df = materialize(
        active_months(clean_df).select(
            "customer_id", "revenue", "pause", last_month_col
        )
    )
    closed_gaps = (
        activity_df.dropna(subset="pause")
        .groupBy("pause")
        .agg(F.count("*"), F.sum("revenue"))
        .collect()
    )
    last_activity_df = activity_df.dropna(subset="last_month")
    last_month_counts = dict(last_activity_df.groupBy("last_month").count().collect())
    latest_month = max(last_month_counts, default=0)
    open_gaps = {
        latest_month - last_month: count
        for last_month, count in last_month_counts.items()
    }
    transitions, rewards = _estimate_markov_chain(
        sorted(closed_gaps), open_gaps, max_idle
    )

    state_values = [np.zeros(max_idle + 1)]
    for _ in range(max(horizons)):
        state_values.append(rewards + transitions @ state_values[-1])
    months_idle = least(latest_month - col("last_month"), lit(max_idle))
    return last_activity_df.select(
        "customer_id",
        months_idle.alias("months_idle"),
        *[
            lit(state_values[months].tolist())[months_idle].alias(f"value_{months}")
            for months in horizons
        ],
    )


def _estimate_markov_chain(
    closed_gaps: Iterable[Row], open_gaps: dict[int, int], max_idle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate transition probabilities and mean next-month revenue per state from closed and open purchase gaps."""
    transition_counts = np.zeros((max_idle + 1, max_idle + 1))
    revenue = np.zeros(max_idle + 1)

    def add_idle_transitions(months: int, count: int) -> None:
        for months_idle in range(months):
            transition_counts[
                min(months_idle, max_idle), min(months_idle + 1, max_idle)
            ] += count

    for gap_months, count, total_revenue in closed_gaps:
        add_idle_transitions(gap_months - 1, count)
        transition_counts[min(gap_months - 1, max_idle), 0] += count
        revenue[min(gap_months - 1, max_idle)] += float(total_revenue)
    for gap_months, count in open_gaps.items():
        add_idle_transitions(gap_months, count)
    state_totals = np.maximum(transition_counts.sum(axis=1), 1)
    return transition_counts / state_totals[:, None], revenue / state_totals
