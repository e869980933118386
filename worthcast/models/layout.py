"""Deterministic partitioning for reproducible fits. MLlib samples per partition, so a seed alone is not enough."""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_get, col, expr, lit

from worthcast.execution import materialize
from worthcast.operators.ordering import add_row_numbers
from worthcast.operators.quantiles import (
    unpivot_to_series,
    count_edges_below,
    quantiles,
)

# Every partition shuffles statistics for every tree node, so partition count and partition size are scaled together.
_CUSTOMERS_PER_PARTITION_SQUARED = 200

# A forest has about 100,000 nodes. Beyond a few partitions, each needs this many customers to justify its shuffle cost.
_FEW_PARTITIONS = 12
_CUSTOMERS_PER_FOREST_PARTITION = 150_000

# Bits per feature in the Z-order key, giving eight quantile buckets per feature.
_Z_ORDER_BITS = 3


def default_partition_count(num_customers: int) -> int:
    """Return the default partition count: 8 for 12,000 customers, 71 for 1M and 2,237 for 1B."""
    return math.ceil(math.sqrt(num_customers / _CUSTOMERS_PER_PARTITION_SQUARED))


def repartition_deterministically(
    customers: DataFrame, num_partitions: int
) -> DataFrame:
    """Partition and sort by customer ID, then materialize. The layout is independent of input order and cluster."""
    return materialize(
        customers.repartition(num_partitions, "customer_id").sortWithinPartitions(
            "customer_id"
        )
    )


def forest_partition_count(num_customers: int) -> int:
    """Return the partition count for a forest: 8 for 12,000 customers, 12 for 1M, 67 for 10M and 2,237 for 1B."""
    max_partitions = max(
        _FEW_PARTITIONS, math.ceil(num_customers / _CUSTOMERS_PER_FOREST_PARTITION)
    )
    return min(default_partition_count(num_customers), max_partitions)


def repartition_for_forest(
    customers: DataFrame,
    num_customers: int,
    features: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Repartition and materialize forest training data by Z-order, or by ID if it is too small to justify the sort."""
    num_partitions = num_partitions or forest_partition_count(num_customers)
    if default_partition_count(num_customers) <= _FEW_PARTITIONS:
        return repartition_deterministically(customers, num_partitions)
    return _repartition_by_z_order(customers, features, num_partitions)


def _repartition_by_z_order(
    customers: DataFrame, features: Sequence[str], num_partitions: int
) -> DataFrame:
    """Materialize customers in equal-sized Z-order ranges of their features, independent of input order and cluster.

    Similar customers take the same branches, so each partition reaches few of a tree's nodes. The statistics it
    shuffles for all other nodes are zeros, which compress to almost nothing.
    """
    edges = quantiles(
        unpivot_to_series(customers, features),
        [bucket / 2**_Z_ORDER_BITS for bucket in range(1, 2**_Z_ORDER_BITS)],
    )
    bucketed_df = customers.withColumns(
        {
            f"_grade_{name}": count_edges_below(col(name), edges[name])
            for name in features
        }
    )
    z_order_key = lit(0).cast("bigint")
    for bit, name in product(reversed(range(_Z_ORDER_BITS)), features):
        z_order_key = z_order_key * 2 + bit_get(f"_grade_{name}", lit(bit))
    numbered_df = add_row_numbers(
        bucketed_df.select(*customers.columns, z_order_key.alias("_cell")),
        ["_cell", "customer_id"],
    )
    partition_id = expr(f"int((position - 1) * {num_partitions} div positions)")
    partitioned_df = numbered_df.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("position")
    return materialize(partitioned_df.select(customers.columns))
