"""Job tests on small datasets with hand-computed expected values, covering ties and boundary conditions."""

from datetime import date
from math import log, sqrt

import pytest

from tests.support import assert_same_rows, parse_datetime, make_line, write_part
from worthcast.execution import create_local_df
from worthcast.models.evaluation import lift_by_decile
from worthcast.models.validation import backtest
from worthcast.operators.features import FEATURES, LABEL
from worthcast.plans import baseline, customers, live, loyalty, preparation, sales
from worthcast.sources.feed import FEED_SCHEMA
from worthcast.sources.schema import LINE_SCHEMA

# The cutoff is 10 April and the snapshot 4 March. As (recency, tenure, frequency, spend, order value, future revenue),
# the customers are (52, 10, 3, 60, 20, 20), (1, 30, 3, 60, 20, 0), (1, 0, 1, 10, 5, 8) and (1, 0, 1, 10, 10, 0).
FOUR_CUSTOMERS = [
    make_line(1, "2023-01-01", "11", price=10.0),
    make_line(1, "2023-01-03", "12", price=10.0),
    make_line(1, "2023-01-11", "13", price=40.0),
    make_line(1, "2023-04-10", "14", price=20.0),
    make_line(2, "2023-01-31 23:00", "21", price=10.0),
    make_line(2, "2023-02-01 01:00", "22", price=30.0),
    make_line(2, "2023-03-03", "23", price=20.0),
    *[make_line(3, "2023-03-03", "31", price=5.0)] * 2,
    make_line(3, "2023-07-10", "32", price=8.0),
    make_line(4, "2023-03-03", "41", price=10.0),
    make_line(4, None, "42", price=99.0),
    make_line(4, "2023-09-01", "C43"),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, lines=FOUR_CUSTOMERS, feed=()):
        write_part(tmp_path, "invoice_lines", lines, LINE_SCHEMA)
        write_part(tmp_path, "invoice_feed", feed, FEED_SCHEMA)
        return job(spark, str(tmp_path))

    return run_job


def with_month_starts(*rows) -> list[tuple]:
    return [(date(2023, month, 1), *row) for month, row in enumerate(rows, start=1)]


def test_cohort_retention_includes_inactive_months(run):
    january = [
        (2, 100, 70, 35),
        (1, 50, 30, 50),
        (1, 50, 20, 60),
        (1, 50, 20, 70),
        *[(0, 0, 0, 70)] * 3,
    ]
    march = [(2, 100, 20, 10), *[(0, 0, 0, 10)] * 3, (1, 50, 8, 14)]
    cohorts = {date(2023, 1, 1): january, date(2023, 3, 1): march}
    expected = [
        (month, offset, 2, *row)
        for month, rows in cohorts.items()
        for offset, row in enumerate(rows)
    ]
    assert sorted(run(loyalty.cohort_retention).collect()) == expected


def test_customer_flow_counts_by_calendar_month(run):
    assert sorted(run(loyalty.monthly_customer_flow).collect()) == with_month_starts(
        (2, 2, 0, 0, 0),
        (1, 0, 1, 0, 1),
        (3, 2, 1, 0, 0),
        (1, 0, 0, 1, 3),
        (0, 0, 0, 0, 1),
        [0] * 5,
        (1, 0, 0, 1, 0),
    )


def test_revenue_bridge_reconciles_month_over_month(run):
    assert sorted(run(loyalty.monthly_revenue_bridge).collect()) == with_month_starts(
        (0, 70, 0, 0, 0, 0, 70),
        (70, 0, 0, 20, 0, 60, 30),
        (30, 20, 0, 0, 10, 0, 40),
        (40, 0, 20, 0, 0, 40, 20),
        (20, 0, 0, 0, 0, 20, 0),
        (0, 0, 0, 0, 0, 0, 0),
        (0, 0, 8, 0, 0, 0, 8),
    )


def test_risk_set_includes_same_day_repurchase_and_censoring(run):
    expected = [(1, 4, 1, 0, 0.75), (2, 3, 1, 0, 0.5), (129, 2, 1, 1, 0.25)]
    assert_same_rows(run(loyalty.time_to_second_purchase), expected)


def test_purchase_gaps_use_calendar_days_before_cutoff(run):
    expected = [
        (1, 3, 5.0, 5.0, 3.0, 8, 8),
        (2, 3, 15.5, 15.5, 14.5, 30, 30),
        (3, 1, *[None] * 5),
        (4, 1, *[None] * 5),
    ]
    assert_same_rows(run(customers.purchase_gap_features), expected)


def test_feature_statistics(run):
    actual_df = run(customers.feature_statistics).filter(
        "column_name IN ('recency', 'frequency', 'tenure_days')"
    )
    expected = [
        ("recency", 4, 0, 1.0, 1.0, 52.0, 13.75, 51 * sqrt(3) / 4, 2 / sqrt(3)),
        ("frequency", 4, 0, 1.0, 2.0, 3.0, 2.0, 1.0, 0.0),
        ("tenure_days", 4, 2, 0.0, 5.0, 30.0, 10.0, sqrt(150), 1500 / 150**1.5),
    ]
    assert_same_rows(actual_df, expected)


def test_correlations_assign_equal_rank_to_ties(run):
    correlations = {
        row[:2]: row[2:] for row in run(customers.feature_correlations).collect()
    }
    assert correlations["frequency", "monetary_value"] == pytest.approx((1, 1))
    assert correlations["recency", "frequency"] == pytest.approx(
        (1 / sqrt(3), 1 / sqrt(3))
    )
    assert correlations["frequency", "tenure_days"] == pytest.approx(
        (10 / sqrt(150), 1 / sqrt(1.125))
    )


def test_feature_drift_keeps_duplicate_bin_edges(run):
    counts = {1: (2, 1), 6: (2, 2), 10: (0, 1)}
    expected = [
        ("frequency", bin_no, *counts.get(bin_no, (0, 0)), log(5) / 9)
        for bin_no in range(1, 11)
    ]
    assert_same_rows(
        run(customers.feature_drift).filter("feature = 'frequency'"), expected
    )


def test_long_run_value_is_geometric_series_at_25_percent_monthly_churn(run):
    months = {1: (1, 2, 3), 2: (1, 2)}
    lines = [
        make_line(customer, f"2023-0{month}-05", price=10.0)
        for customer in months
        for month in months[customer]
    ]
    expected = [
        (1, 0, *(30 * (1 - 0.75**horizon) for horizon in (3, 12, 36))),
        (2, 1, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(run(loyalty.long_run_value, lines), expected)


def test_at_risk_excludes_customers_at_exactly_twice_typical_gap(run):
    days = {3: ("01", "11"), 2: ("02", "12"), 1: ("01", "11"), 4: ("01", "01")}
    lines = [
        make_line(customer, f"2023-01-{day}", str(n), price=50.0)
        for customer in days
        for n, day in enumerate(days[customer])
    ]
    lines += [make_line(customer, "2023-01-31") for customer in range(10, 22)]
    expected = [(1, 21, 100.0, 10.0, 2.1, 1), (3, 21, 100.0, 10.0, 2.1, 2)]
    assert_same_rows(run(loyalty.at_risk_customers, lines), expected)


def test_cancellation_matches_latest_sale_then_lexicographically_largest_invoice_no(
    run,
):
    lines = [make_line(invoice=invoice_no) for invoice_no in ("9", "10", None)] + [
        make_line(when="2023-01-20", invoice="11")
    ]
    timestamps = {
        "C1": "2023-01-11 23:59",
        "C2": "2023-01-20",
        "C3": "2023-01-09",
        "C4": None,
    }
    lines += [
        make_line(when=ts, invoice=invoice_no) for invoice_no, ts in timestamps.items()
    ] + [make_line(invoice="C5", code="a")]
    actual_df = run(sales.match_cancellations, lines).select(
        "cancel_no", "sale_no", "days_after"
    )
    assert sorted(actual_df.collect()) == [
        ("C1", "9", 1),
        ("C2", "11", 0),
        *((f"C{n}", None, None) for n in (3, 4, 5)),
    ]


def test_net_value_subtracts_cancellations_regardless_of_sign(run):
    lines = [
        make_line(quantity=4),
        make_line(invoice="c1", quantity=4),
        make_line(invoice="C1", quantity=-3),
        make_line(invoice="C2"),
    ]
    lines += [
        make_line(2, None, "C3", price=2.5),
        make_line(3, invoice="C4", quantity=0),
        make_line(None, invoice="C5"),
    ]
    assert_same_rows(
        run(sales.net_customer_value, lines),
        [(1, 8.0, 4.0, 4.0, 50.0), (2, 0.0, 2.5, -2.5, None)],
    )


def test_outlier_threshold_is_inclusive_at_fifty_times_median(run):
    lines = [make_line(quantity=quantity) for quantity in (1, 1, 1, 2, 74, 75)] + [
        make_line(code=None, quantity=146)
    ]
    lines += [
        make_line(2, code="a", price=price)
        for price in (0.007, 0.0071, 0.3, 0.4, 17.4999, 17.5)
    ]
    lines += [make_line(3, code="only", quantity=9999)]
    actual_df = run(preparation.suspect_lines, lines).drop(
        "invoice_no", "stock_code", "invoice_date", "revenue"
    )
    expected = [
        (2, 1, price, 1.0, 0.35, False, True, 100 * price / 35.714)
        for price in (0.007, 17.5)
    ]
    assert_same_rows(actual_df, [(1, 75, 1.0, 1.5, 1.0, True, False, 25.0), *expected])


def test_cube_totals_count_distinct_customers_and_invoices(run):
    lines = [
        make_line(country=" X ", price=2.0),
        make_line(country="", price=4.0),
        make_line(2, None, None, country="x"),
    ]
    assert sorted(run(sales.revenue_cube, lines).collect()) == [
        ("2023-01", "ALL", 2, 6, 1, 1, 6),
        ("2023-01", "unknown", 1, 4, 1, 1, 4),
        ("2023-01", "x", 1, 2, 1, 1, 2),
        ("ALL", "ALL", 3, 7, 2, 1, 7),
        ("ALL", "unknown", 1, 4, 1, 1, 4),
        ("ALL", "x", 2, 3, 2, 1, 3),
        ("undated", "ALL", 1, 1, 1, 0, None),
        ("undated", "x", 1, 1, 1, 0, None),
    ]


def test_cross_sell_sums_over_purchased_products_and_breaks_ties_by_lowest_code(run):
    baskets = ["AB"] * 4 + ["AC", "AD", "AE", "BE"] * 3 + ["AF"] * 2
    lines = [
        make_line(9, invoice=str(invoice_no), code=code)
        for invoice_no, codes in enumerate(baskets)
        for code in codes
    ]
    lines += [
        make_line(1, code="A"),
        make_line(2, code="A"),
        make_line(2, invoice="101", code="B"),
        make_line(3, code="F"),
    ]
    offers = {1: [("B", 4), ("C", 3), ("D", 3)], 2: [("E", 6), ("C", 3), ("D", 3)]}
    expected = [
        (customer, rank, *offer)
        for customer in offers
        for rank, offer in enumerate(offers[customer], start=1)
    ]
    assert sorted(run(sales.cross_sell_offers, lines).collect()) == expected


def test_lift_breaks_ties_by_id_and_omits_empty_deciles(spark):
    rows = [(2, 1.0, 0.0), (1, 1.0, 10.0), (3, 2.0, 30.0), (4, 0.5, 0.0)]
    predictions_df = create_local_df(
        spark, rows, "customer_id bigint, predicted_log double, future_clv double"
    )
    expected = [
        (1, 1, 1, 30, 75, 3),
        (3, 1, 1, 10, 100, 1),
        (6, 1, 0, 0, 100, 0),
        (8, 1, 0, 0, 100, 0),
    ]
    assert sorted(lift_by_decile(predictions_df).collect()) == expected


def test_backtest_evaluates_linear_model_fitted_on_previous_quarter(spark):
    points = [(6, 1.0, 1.0), (6, 2.0, 2.0), (6, 3.0, 3.0), (3, 1.0, 2.0), (3, 4.0, 1.0)]
    schema = "months_back int, " + ", ".join(
        f"{name} double" for name in (*FEATURES, LABEL)
    )
    rolling_df = create_local_df(
        spark, [(months, x, 1.0, 1.0, 1.0, 1.0, y) for months, x, y in points], schema
    )
    assert_same_rows(backtest(rolling_df, 3), [(3, 3, 2, 2.0, sqrt(5), -19.0, 1.0)])


def test_forecast_accuracy_uses_exactly_the_next_three_months(run):
    # Customers 10, 11, 20, 21 and so on differ only in their number of invoices, n, and then spend 2 ** n - 1.
    ids = [
        10 * invoice_count + offset
        for invoice_count in (1, 2, 3, 4)
        for offset in (0, 1)
    ]
    lines = [
        make_line(customer, invoice=str(i % (customer // 10)))
        for customer in ids
        for i in range(4)
    ]
    lines += [
        make_line(customer, "2023-08-31", "new", price=2.0 ** (customer // 10) - 1)
        for customer in ids
    ]
    feed_sales = [
        (10, "2023-11-30"),
        (20, "2023-08-31"),
        (30, "2023-11-30 00:01"),
        (40, "2023-09-01"),
        (99, "2023-09-01"),
    ]
    feed = [
        (line_id, parse_datetime("2023-12-01"), *make_line(*sale, price=3.0))
        for line_id, sale in enumerate(feed_sales)
    ] * 2
    expected = [
        ("Low", 2, 1, 6.0, 3.0, log(4) / 2),
        ("Mid", 2, 0, 14.0, 0.0, log(8)),
        ("High", 2, 0, 30.0, 0.0, log(16)),
        ("VIP", 2, 1, 62.0, 3.0, (log(8) + log(32)) / 2),
    ]
    assert_same_rows(run(baseline.forecast_accuracy, lines, feed), expected)


def test_quick_cancellations_include_both_bounds_of_24_hour_window(run):
    timestamps = [
        "2023-01-10",
        "2023-01-10 00:01:59",
        "2023-01-11",
        "2023-01-11 00:00:01",
        "2023-01-09 23:59:59",
    ]
    feed = [
        (line_id, parse_datetime("2023-01-12"), *make_line(when=ts, invoice="C1"))
        for line_id, ts in enumerate(timestamps)
    ]
    feed += [
        (10, parse_datetime("2023-01-17"), *make_line(price=2.5)),
        (11, parse_datetime("2023-01-17 00:00:01"), *make_line()),
    ] * 2
    expected = [
        (10, 0, 1, "A", 0, 2.5),
        (10, 1, 1, "A", 1, 2.5),
        (10, 2, 1, "A", 1440, 2.5),
    ]
    assert sorted(run(live.stream_quick_cancellations, feed=feed).collect()) == expected
