"""Detect likely data entry errors: clean lines whose quantity or price is far from the product's median."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, explode, lit, map_from_arrays, when

from worthcast.execution import broadcast_if_small, materialize
from worthcast.functions.money import PRICE_TYPE, percent
from worthcast.operators.ordering import add_row_numbers

_MEASURES = {"median_quantity": "quantity", "median_price": "unit_price"}


def product_medians(clean_df: DataFrame) -> DataFrame:
    """Compute ``median_quantity`` and ``median_price`` per stock code as exact decimals.

    Lines are counted per distinct value and ranked across range partitions, so high-volume products do not cause skew.
    """
    values = map_from_arrays(lit(list(_MEASURES)), array(*_MEASURES.values()))
    long_df = clean_df.dropna(subset="stock_code").select(
        "stock_code", explode(values).alias("measure", "value")
    )
    keys = ["stock_code", "measure"]
    count = col("count")
    ranked_df = add_row_numbers(
        materialize(long_df.groupBy(*keys, "value").count()),
        [*keys, "value"],
        running="count",
    )
    ranked_df = ranked_df.select(
        *keys, "value", (col("running_total") - count).alias("before"), "running_total"
    )

    # A value contributes to the median if its cumulative count range contains the group's midpoint (bounds inclusive).
    midpoints = ranked_df.groupBy(keys).agg(
        (F.min("before") + F.max("running_total")).alias("twice_middle")
    )
    is_median_row = col("twice_middle").between(
        2 * col("before"), 2 * col("running_total")
    )
    value = col("value").cast(PRICE_TYPE)
    medians = [
        avg(when(col("measure") == name, value)).alias(name) for name in _MEASURES
    ]
    return (
        ranked_df.join(materialize(midpoints), keys)
        .filter(is_median_row)
        .groupBy("stock_code")
        .agg(*medians)
    )


def find_outlier_lines(clean_df: DataFrame, factor: int = 50) -> DataFrame:
    """Return lines whose quantity or price is an outlier for their stock code.

    An outlier is a quantity or price of at least ``factor * median``, or a price of at most ``median / factor``.
    """
    price = col("unit_price").cast(PRICE_TYPE)
    median_price = col("median_price")
    flags = {
        "odd_quantity": col("quantity") >= factor * col("median_quantity"),
        "odd_price": (price >= factor * median_price)
        | (factor * price <= median_price),
    }
    lines = clean_df.select(
        "customer_id",
        "invoice_no",
        "stock_code",
        "invoice_date",
        "quantity",
        "unit_price",
        "revenue",
    )
    flagged_df = lines.join(
        broadcast_if_small(materialize(product_medians(clean_df))), "stock_code"
    ).withColumns(flags)
    outliers = materialize(flagged_df.filter("odd_quantity OR odd_price"))

    affected_customers = broadcast_if_small(
        materialize(outliers.select("customer_id").distinct())
    )
    customer_lines = lines.join(affected_customers, "customer_id", "left_semi")
    spend = customer_lines.groupBy("customer_id").agg(F.sum("revenue").alias("spend"))
    share = percent(col("revenue"), col("spend")).alias("customer_share_pct")
    return outliers.join(materialize(spend), "customer_id").select(
        *lines.columns, *_MEASURES, *flags, share
    )
