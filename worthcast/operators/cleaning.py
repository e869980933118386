"""The four cleaning rules that filter a ledger down to valid sales."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from worthcast.config import CANCELLATION_PREFIX
from worthcast.functions.money import is_positive_price, line_value, rounded_price


def is_cancellation(prefix: str = CANCELLATION_PREFIX) -> Column:
    """Check whether the invoice number starts with ``prefix`` (case-sensitive, untrimmed). False if it is null."""
    invoice_no = col("invoice_no")
    return invoice_no.isNotNull() & invoice_no.startswith(prefix)


def cleaning_rules(prefix: str = CANCELLATION_PREFIX) -> dict[str, Column]:
    """Return the ordered predicates a line must satisfy, keyed by rejection reason. They never evaluate to null."""
    quantity = col("quantity")
    return {
        "missing_customer": col("customer_id").isNotNull(),
        "cancelled": ~is_cancellation(prefix),
        "bad_quantity": quantity.isNotNull() & (quantity > 0),
        "bad_price": is_positive_price(col("unit_price")),
    }


def is_clean(prefix: str = CANCELLATION_PREFIX) -> Column:
    """Check whether a line passes every cleaning rule."""
    return reduce(operator.and_, cleaning_rules(prefix).values())


def clean_lines(lines: DataFrame, prefix: str = CANCELLATION_PREFIX) -> DataFrame:
    """Filter to sales with a known customer, round the price to four decimals and add an exact ``revenue``.

    Cancellations are dropped, not netted. Duplicate and undated lines are kept. Supports streaming DataFrames.
    """
    price = col("unit_price")
    return lines.filter(is_clean(prefix)).withColumns(
        {
            "unit_price": rounded_price(price),
            "revenue": line_value(col("quantity"), price),
        }
    )


def filter_dated_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with a non-null ``invoice_date``."""
    return lines.filter(col("invoice_date").isNotNull())


def removed_lines(lines: DataFrame, prefix: str = CANCELLATION_PREFIX) -> DataFrame:
    """Return the lines rejected by cleaning, each with its first failed rule in ``rule_name``."""
    first_failed_rule = coalesce(
        *[when(~predicate, name) for name, predicate in cleaning_rules(prefix).items()]
    )
    return lines.filter(~is_clean(prefix)).withColumn("rule_name", first_failed_rule)


def count_by_rule(lines: DataFrame, prefix: str = CANCELLATION_PREFIX) -> DataFrame:
    """Count, in a single pass, the lines that fail each rule, are first removed by it, and remain after it."""
    steps, passes_prior_rules = [], lit(True)
    for step, (name, predicate) in enumerate(cleaning_rules(prefix).items(), start=1):
        steps.append(
            struct(
                lit(step).alias("step"),
                lit(name).alias("rule_name"),
                count_if(~predicate).alias("failing_lines"),
                count_if(passes_prior_rules & ~predicate).alias("removed_lines"),
                count_if(passes_prior_rules & predicate).alias("remaining_lines"),
            )
        )
        passes_prior_rules &= predicate
    return lines.agg(array(*steps).alias("steps")).select(inline("steps"))
