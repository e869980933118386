"""Tests for the cutoff, customer features and label on a dataset small enough to verify by hand."""

import math
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parse_datetime,
    make_line,
    create_lines_df,
    stopped_before_commit,
)
from worthcast import Settings
from worthcast.operators.cleaning import clean_lines
from worthcast.operators.features import (
    FEATURE_TABLE_COLUMNS,
    attach_target,
    customer_tables,
)
from worthcast.operators.periods import cutoff_date, describe_windows, is_past
from worthcast.operators.retention import overall_retention
from worthcast.plans.customers import rolling_training_tables
from worthcast.plans.inputs import build_customers
from worthcast.plans.preparation import split_by_time

CUTOFF = parse_datetime("2011-02-28 12:00")


@pytest.fixture(scope="module")
def clean(spark):
    rows = [
        make_line(1, "2011-01-01 23:00", "1001", quantity=2, price=10.0),
        make_line(1, "2011-01-01 23:00", "1001", price=5.0),
        make_line(1, "2011-01-02 01:00", "1002", price=35.0),
        make_line(1, "2011-02-28 12:00", "1003", quantity=3, price=10.0),
        make_line(1, "2011-06-30 10:00", "C1009", price=9.0),
        make_line(2, "2010-12-01 08:00", "1004", price=8.0),
        make_line(2, "2010-12-01 08:00", "1004", price=8.0),
        make_line(2, "2011-02-28 11:59", "1005", quantity=4, price=2.0),
        make_line(3, "2011-02-01 12:00", "c1006", price=7.0),
        make_line(3, "2011-02-10 12:00", None, price=3.0),
        make_line(4, "2011-05-31 12:00", "1007", quantity=5, price=4.0),
        make_line(5, None, "1014", price=6.0),
        make_line(6, "2010-12-15 09:00", "1015", quantity=10, price=1.5),
        make_line(6, "2011-04-01 09:00", "1016", quantity=2, price=2.25),
    ]
    return clean_lines(create_lines_df(spark, rows))


def test_cutoff_preserves_time_of_day_and_clamps_to_month_end(clean):
    assert cutoff_date(clean, 3) == CUTOFF


def test_snapshot_is_one_day_after_last_line_before_cutoff(clean):
    expected = (
        parse_datetime("2011-05-31 12:00"),
        CUTOFF,
        parse_datetime("2011-03-01 11:59"),
        13,
        9,
        3,
        1,
    )
    assert describe_windows(clean, CUTOFF).first() == expected


def test_training_table_has_expected_features_and_labels(clean):
    assert_same_rows(
        build_customers(clean, Settings()).labelled,
        [
            (1, 58, 0, 2, 60.0, 20.0, 30.0, math.log(31)),
            (2, 1, 89, 2, 24.0, 8.0, 0.0, 0.0),
            (3, 18, 9, 1, 10.0, 5.0, 0.0, 0.0),
            (6, 76, 0, 1, 15.0, 15.0, 4.5, math.log(5.5)),
        ],
    )


def test_aov_can_be_computed_per_invoice(clean):
    labelled_df = build_customers(clean, Settings(aov_basis="order")).labelled
    assert dict(labelled_df.select("customer_id", "aov").collect()) == {
        1: 30.0,
        2: 12.0,
        3: 10.0,
        6: 15.0,
    }


def test_horizon_is_configurable(clean):
    labelled_df = build_customers(clean, Settings(horizon_months=5)).labelled
    assert dict(labelled_df.select("customer_id", "future_clv").collect()) == {
        2: 8.0,
        6: 4.5,
    }


def test_retention_excludes_customers_acquired_after_cutoff(clean):
    assert overall_retention(clean, CUTOFF).first() == (4, 2, 50.0, 50.0)


def test_future_revenue_does_not_leak_into_features(clean):
    inflated_df = clean.withColumn(
        "revenue", col("revenue") * when(is_past(CUTOFF), 1).otherwise(1000)
    )
    before_df, after_df = (
        build_customers(lines_df, Settings()).labelled
        for lines_df in (clean, inflated_df)
    )
    assert_same_rows(
        after_df.select(*FEATURE_TABLE_COLUMNS),
        before_df.select(*FEATURE_TABLE_COLUMNS),
    )


def test_single_pass_aggregation_matches_feature_target_join(clean):
    joined_df = attach_target(
        customer_tables(clean.filter(is_past(CUTOFF))).current,
        clean.filter(~is_past(CUTOFF)),
    )
    assert_same_rows(joined_df, customer_tables(clean, [CUTOFF]).training[0])


def test_split_output_is_partitioned_by_time_window(spark, small_dir, settings):
    split_by_time(spark, small_dir, settings)
    partitions = {
        path.parent.name for path in Path(settings.output_dir).rglob("*.parquet")
    }
    assert partitions == {"time_window=past", "time_window=future"}


def test_restarted_backfill_processes_only_missing_cutoffs(spark, small_dir, settings):
    with stopped_before_commit(after=2):
        rolling_training_tables(spark, small_dir, settings)
    assert_matches_sql(
        rolling_training_tables(spark, small_dir, settings),
        "rolling_training_tables",
        small_dir,
    )
    cutoff_dirs = sorted(Path(settings.output_dir, "rolling_training_tables").iterdir())
    assert [len(list(cutoff_dir.glob("v*"))) for cutoff_dir in cutoff_dirs] == [
        1,
        1,
        2,
        1,
    ]
