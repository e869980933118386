"""Test input validation, cleaning rules and exact decimal revenue calculation."""

import math
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, parse_datetime, make_line, create_lines_df
from worthcast.errors import InputError
from worthcast.execution import create_local_df
from worthcast.operators.cleaning import clean_lines, count_by_rule, removed_lines
from worthcast.plans.inputs import read_raw_history
from worthcast.plans.preparation import cleaning_funnel
from worthcast.sources.schema import conform_lines
from worthcast.storage.sinks import read_published

_LEDGER_SCHEMA = "InvoiceNo int, Quantity double, InvoiceDate string, UnitPrice int, CustomerID double"


def test_only_uppercase_c_prefix_marks_cancellation(spark):
    invoice_numbers = ["C12", "c12", " C12", "1C", "", None]
    clean_df = clean_lines(
        create_lines_df(
            spark, [make_line(invoice=number) for number in invoice_numbers]
        )
    )
    assert_same_rows(
        clean_df.select("invoice_no"), [(number,) for number in invoice_numbers[1:]]
    )


def test_cancellation_prefix_is_configurable(spark):
    clean_df = clean_lines(
        create_lines_df(spark, [make_line(invoice="C1"), make_line(invoice="RET-1")]),
        prefix="RET",
    )
    assert_same_rows(clean_df.select("invoice_no"), [("C1",)])


def test_removed_line_is_attributed_to_first_failed_rule(spark):
    rows = [
        make_line(code="guest", customer=None, invoice="C1", quantity=-1),
        make_line(code="cancelled", invoice="C1", price=0.0),
        make_line(code="no quantity", quantity=None, price=math.nan),
        make_line(code="no price", price=None),
        make_line(code="undated", when=None),
    ]
    lines_df = create_lines_df(spark, rows)
    assert dict(
        removed_lines(lines_df).select("stock_code", "rule_name").collect()
    ) == {
        "guest": "missing_customer",
        "cancelled": "cancelled",
        "no quantity": "bad_quantity",
        "no price": "bad_price",
    }
    assert [row[2:] for row in count_by_rule(lines_df).collect()] == [
        (1, 1, 4),
        (2, 1, 3),
        (2, 1, 2),
        (3, 1, 1),
    ]


_PRICES = st.one_of(
    st.floats(), st.integers(0, 10**11).map(lambda unscaled: unscaled / 10**5)
)


@given(
    st.lists(st.tuples(st.integers(1, 2**31 - 1), _PRICES), min_size=50, max_size=100)
)
@example(
    [
        (2**31 - 1, price)
        for price in (
            0.00004,
            0.00005,
            1.00005,
            2.675,
            399_999.9999,
            400_000.0,
            9.9e13,
            1e14,
        )
    ]
)
def test_revenue_is_exact_with_prices_rounded_half_up(spark, sales):
    expected = []
    for quantity, price in sales:
        if 0 < price < 1e14 and (
            rounded_price := Decimal(repr(price)).quantize(
                Decimal("0.0001"), ROUND_HALF_UP
            )
        ):
            expected.append((quantity, float(rounded_price), quantity * rounded_price))
    clean_df = clean_lines(
        create_lines_df(
            spark,
            [make_line(quantity=quantity, price=price) for quantity, price in sales],
        )
    )
    assert sorted(
        clean_df.select("quantity", "unit_price", "revenue").collect()
    ) == sorted(expected)


def test_cleaning_is_idempotent(spark, awkward_dir, settings):
    clean_df = clean_lines(read_raw_history(spark, awkward_dir, settings))
    assert_same_rows(clean_lines(clean_df), clean_df)


def test_funnel_counts_match_published_removed_lines(spark, awkward_dir, settings):
    funnel_df = cleaning_funnel(spark, awkward_dir, settings)
    removed_df = read_published(spark, f"{settings.output_dir}/removed_lines")
    assert_same_rows(
        removed_df.groupBy("rule_name").count(),
        funnel_df.select("rule_name", "removed_lines"),
    )


def test_ledger_column_names_and_types_are_conformed_to_schema(spark):
    rows = [(7, 2.0, "1/12/2010 08:26", 3, 17850.0), (8, 1.0, None, 4, math.nan)]
    conformed_df = conform_lines(
        create_local_df(spark, rows, _LEDGER_SCHEMA), date_format="d/M/yyyy HH:mm"
    )
    assert conformed_df.dtypes == create_lines_df(spark, []).dtypes
    assert_same_rows(
        conformed_df,
        [
            ("7", None, None, 2, parse_datetime("2010-12-01 08:26"), 3.0, 17850, None),
            ("8", None, None, 1, None, 4.0, None, None),
        ],
    )


def test_error_lists_all_missing_required_columns(spark):
    with pytest.raises(InputError, match="quantity, customer_id"):
        conform_lines(
            create_lines_df(spark, []).drop("quantity", "customer_id", "country")
        )


@pytest.mark.parametrize("name", ["unit_price", "invoice_date", "customer_id"])
def test_string_type_is_rejected_for_numeric_and_timestamp_columns(spark, name):
    with pytest.raises(InputError, match=f"{name} has the unusable type string"):
        conform_lines(create_lines_df(spark, []).withColumn(name, lit("1")))


def test_fractional_quantity_raises_instead_of_truncating(spark):
    ledger_df = create_local_df(spark, [(7, 0.5, None, 3, 1.0)], _LEDGER_SCHEMA)
    with pytest.raises(
        SparkRuntimeException, match="quantity holds a value that is no int: 0.5"
    ):
        conform_lines(ledger_df, date_format="yyyy").collect()
