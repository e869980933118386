"""Revenue by invoice, customer, month and country."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    row_number,
    when,
)

from worthcast.functions.dates import month_label, month_number, month_start
from worthcast.functions.money import percent, ratio, total
from worthcast.functions.text import normalize_country
from worthcast.operators.cleaning import filter_dated_lines
from worthcast.operators.ordering import add_row_numbers, top_per_group

ALL = "ALL"

_CUBE_DIMENSIONS = ("month", "country")
# The grouping set for each cube level. Levels that can share a sort are adjacent.
_CUBE_GROUPING_SETS = (_CUBE_DIMENSIONS, ("month",), (), ("country",))

# 2**14 registers: at most 16 kB per sketch, with a standard error below one percent.
_SKETCH_LOG_SIZE = 14


def aggregate_invoices(clean_df: DataFrame) -> DataFrame:
    """Return the earliest date, line count, distinct products, units and revenue per customer and invoice number."""
    return (
        clean_df.filter(col("invoice_no").isNotNull())
        .groupBy("customer_id", "invoice_no")
        .agg(
            F.min("invoice_date").alias("invoice_date"),
            count("*").alias("line_count"),
            count_distinct("stock_code").alias("products"),
            F.sum("quantity").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
    )


def order_value_quantiles(invoices: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute each month's exact mean order value and approximate percentiles (rank error at most ``1 / accuracy``)."""
    percentiles = percentile_approx(
        col("revenue").cast("double"), [0.5, 0.9, 0.99], accuracy
    )
    return (
        filter_dated_lines(invoices)
        .groupBy(month_start(col("invoice_date")).alias("month_start"))
        .agg(
            count("*").alias("invoices"),
            ratio(F.sum("revenue"), count("*")).alias("mean_value"),
            *[
                percentiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ],
        )
    )


def rank_by_revenue(clean_df: DataFrame) -> DataFrame:
    """Rank customers by revenue and add cumulative percentages of customers and revenue."""
    customers = clean_df.groupBy("customer_id").agg(F.sum("revenue").alias("revenue"))
    return add_row_numbers(
        customers, [desc("revenue"), "customer_id"], running="revenue"
    ).select(
        "customer_id",
        "revenue",
        col("position").alias("revenue_rank"),
        percent(col("position"), col("positions")).alias("customer_pct"),
        percent(col("running_total"), col("grand_total")).alias("cumulative_pct"),
    )


def top_items_by_revenue(
    totals: DataFrame, group_col: str, item_col: str, limit: int, rank_col: str
) -> DataFrame:
    """Return each group's top items by ``revenue`` with their ``share_pct``, breaking ties by ascending item."""
    group_totals = totals.groupBy(group_col).agg(
        F.sum("revenue").alias("group_revenue")
    )
    return (
        top_per_group(totals, group_col, [desc("revenue"), item_col], limit, rank_col)
        .join(group_totals, group_col)
        .withColumn("share_pct", percent(col("revenue"), col("group_revenue")))
        .select(
            group_col,
            rank_col,
            *[name for name in totals.columns if name != group_col],
            "share_pct",
        )
    )


def top_customers(clean_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top customers by revenue in each delivery country."""
    totals = clean_df.groupBy(
        normalize_country(col("country")).alias("country"), "customer_id"
    ).agg(F.sum("revenue").alias("revenue"))
    return top_items_by_revenue(totals, "country", "customer_id", limit, "country_rank")


def cube_by_month_and_country(clean_df: DataFrame) -> DataFrame:
    """Build a month-by-country cube of revenue, exact customer and invoice counts, and order value.

    Rolled-up dimensions are labelled ``ALL``. Metrics are pre-aggregated to additive measures per month and country,
    so only those few rows are replicated across grouping sets, never invoice- or customer-level rows.
    """
    lines = clean_df.withColumns(
        {
            "month": month_start(col("invoice_date")),
            "country": normalize_country(col("country")),
        }
    )
    sums = lines.groupBy(*_CUBE_DIMENSIONS).agg(
        count("*").alias("line_count"), F.sum("revenue").alias("revenue")
    )
    customers = _count_first_occurrences(lines, ["customer_id"], "customers")
    invoices = _count_first_occurrences(
        lines.filter("invoice_no IS NOT NULL"),
        ["customer_id", "invoice_no"],
        "invoices",
    )
    level = col("level")

    def label_dimension(dim: str, value: Column) -> Column:
        return when(
            lit([dim in grouping_set for grouping_set in _CUBE_GROUPING_SETS])[level],
            value,
        ).otherwise(ALL)

    return (
        sums.unionByName(customers, allowMissingColumns=True)
        .unionByName(invoices, allowMissingColumns=True)
        .withColumn("level", explode(lit(list(range(len(_CUBE_GROUPING_SETS))))))
        .groupBy(
            label_dimension("month", month_label(col("month"))).alias("invoice_month"),
            label_dimension("country", col("country")).alias("country"),
        )
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("revenue").alias("revenue"),
            total(col("customers")[level]).alias("customers"),
            total(col("invoices")[level]).alias("invoices"),
        )
        .withColumn("order_value", ratio(col("revenue"), col("invoices")))
    )


def _count_first_occurrences(
    lines: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Count first occurrences of each key per month and country, as an array indexed like ``_CUBE_GROUPING_SETS``.

    Within a rolled-up group, a key is counted only in the first month and country where it appears, so the counts sum
    to the group's exact distinct count.
    """
    flagged_df = lines.select(*keys, *_CUBE_DIMENSIONS).distinct().repartition(*keys)
    for level, dims in enumerate(_CUBE_GROUPING_SETS):
        rolled_up = [dim for dim in _CUBE_DIMENSIONS if dim not in dims]
        row_num = (
            row_number().over(Window.partitionBy(*keys, *dims).orderBy(*rolled_up))
            if rolled_up
            else lit(1)
        )
        flagged_df = flagged_df.withColumn(f"is_first_{level}", row_num == 1)
    counts = [
        count_if(f"is_first_{level}") for level in range(len(_CUBE_GROUPING_SETS))
    ]
    return flagged_df.groupBy(*_CUBE_DIMENSIONS).agg(array(*counts).alias(output_col))


def sketch_buyers(clean_df: DataFrame) -> DataFrame:
    """Compute the line count and a mergeable HyperLogLog sketch of buyers per country and month."""
    return (
        filter_dated_lines(clean_df)
        .groupBy(
            normalize_country(col("country")).alias("country"),
            month_start(col("invoice_date")).alias("month_start"),
        )
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("customer_id", _SKETCH_LOG_SIZE).alias("buyers"),
        )
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, trailing-quarter and cumulative distinct buyers using only the ``sketch_buyers`` output."""
    window = Window.partitionBy("country").orderBy(month_number(col("month_start")))
    merged_sketch = hll_union_agg("buyers")
    return sketches.select(
        "country",
        "month_start",
        "line_count",
        hll_sketch_estimate("buyers").alias("customers_month"),
        hll_sketch_estimate(merged_sketch.over(window.rangeBetween(-2, 0))).alias(
            "customers_quarter"
        ),
        hll_sketch_estimate(merged_sketch.over(window)).alias("customers_to_date"),
    )
