"""Global ranks and running totals without the single-task bottleneck of an unpartitioned window.

Rows are range-partitioned and sorted, and each partition is offset by the totals of the preceding partitions. Only
those totals, one row per shuffle partition, are collected and broadcast.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from worthcast.execution import materialize, create_local_df


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], running: str | None = None
) -> DataFrame:
    """Add ``position``, a consecutive 1-based row number, and ``positions``, the total row count.

    ``order_by`` must produce no ties. If ``running`` names an integer or decimal column, also add its
    ``running_total``, including the current row, and its ``grand_total``.
    """
    # Range boundaries are sampled, so materialize before deriving anything from the partition assignment.
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    amount = col(running) if running else lit(0)
    summary = partitioned_df.groupBy("_range").agg(
        F.min("_row"), count("*").alias("size"), F.sum(amount).alias("amount")
    )
    partition_stats = sorted(summary.collect())
    *row_offsets, row_count = accumulate(
        (stats["size"] for stats in partition_stats), initial=0
    )
    *amount_offsets, grand_total = accumulate(
        (stats["amount"] for stats in partition_stats), initial=0
    )
    offsets_df = create_local_df(
        df.sparkSession,
        [
            (*stats[:2], *offsets)
            for stats, *offsets in zip(
                partition_stats, row_offsets, amount_offsets, strict=True
            )
        ],
        f"_range int, _first_row bigint, _rows_before bigint, _amount_before {dict(summary.dtypes)['amount']}",
    )
    new_columns = {
        "position": col("_rows_before") + col("_row") - col("_first_row") + 1,
        "positions": lit(row_count).cast("bigint"),
    }
    if running:
        running_window = (
            Window.partitionBy("_range")
            .orderBy("_row")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        new_columns["running_total"] = col("_amount_before") + F.sum(amount).over(
            running_window
        )
        new_columns["grand_total"] = lit(grand_total)
    return (
        partitioned_df.join(broadcast(offsets_df), "_range")
        .withColumns(new_columns)
        .drop("_row", *offsets_df.columns)
    )


def top_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1.

    Spark applies the limit in every task before the shuffle, so a skewed group shuffles only a few rows per task.
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= limit)
