"""Exact product co-occurrence counts for baskets of any size.

Regular baskets have a bounded number of lines, so pair generation has a bounded cost per line. Their pairs feed
directly into a partial aggregation and are never materialized or shuffled individually. Baskets are never truncated.
Three optimizations prevent a very large basket from causing quadratic work in a single task:

* Products too infrequent to form a qualifying pair are pruned first.
* With a minimum support of k baskets, the k - 1 largest are never exploded into pairs. A qualifying pair must also
  occur in another basket, and a per-product bitmask later recovers how many of the skipped baskets contain it.
* The remaining large baskets are split into slices, and the slice pairs (tiles) are distributed across all tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from worthcast.execution import (
    broadcast_if_small,
    materialize,
    create_local_df,
    ensure_parallelism,
    task_count,
)
from worthcast.operators.products import product_lines

_BASKET_KEY = ["customer_id", "invoice_no"]
_MASK_BITS = 62


def frequent_pairs(
    clean_df: DataFrame, min_baskets: int = 3, slice_size: int = 256
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with their counts and lift.

    A basket is the set of products on one invoice of one customer. It is large if it has over ``slice_size`` lines.
    """
    items = product_lines(clean_df).select(*_BASKET_KEY, "stock_code").dropna()
    large_baskets = materialize(
        items.groupBy(_BASKET_KEY)
        .count()
        .filter(col("count") > slice_size)
        .select(_BASKET_KEY)
    )
    large_count = large_baskets.count()
    large_baskets = broadcast_if_small(large_baskets)
    regular_baskets = materialize(
        items.join(large_baskets, _BASKET_KEY, "left_anti")
        .groupBy(_BASKET_KEY)
        .agg(collect_set("stock_code").alias("codes"))
        .select("codes")
    )
    occurrences = regular_baskets.select(
        explode("codes").alias("stock_code"), lit(0).alias("bit")
    )
    if large_count:
        large_items = _flag_largest_baskets(
            items.join(large_baskets, _BASKET_KEY, "left_semi"),
            min(min_baskets - 1, _MASK_BITS),
        )
        occurrences = occurrences.union(large_items.select("stock_code", "bit"))
    products = materialize(
        occurrences.groupBy("stock_code")
        .agg(count("*").alias("baskets"), bit_or("bit").alias("mask"))
        .filter(col("baskets") >= min_baskets)
    )
    tiles = ensure_parallelism(regular_baskets).select(array("codes").alias("sides"))
    if large_count:
        items_to_pair = large_items.filter(col("bit") == 0).join(
            products, "stock_code", "left_semi"
        )
        tiles = tiles.union(_split_into_tiles(items_to_pair, slice_size))

    total_baskets = regular_baskets.count() + large_count
    products = broadcast_if_small(products)
    lift = (
        col("baskets").cast("double")
        * total_baskets
        / (col("baskets_a").cast("double") * col("baskets_b"))
    )
    return (
        _count_cooccurrences(tiles)
        .join(products.toDF("code_a", "baskets_a", "mask_a"), "code_a")
        .join(products.toDF("code_b", "baskets_b", "mask_b"), "code_b")
        .withColumn(
            "baskets", col("count") + bit_count(col("mask_a").bitwiseAND(col("mask_b")))
        )
        .filter(col("baskets") >= min_baskets)
        .select(
            "code_a", "code_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift")
        )
    )


def _flag_largest_baskets(items: DataFrame, top_n: int) -> DataFrame:
    """Deduplicate items and add their basket's ``size`` and a ``bit``, nonzero only for the ``top_n`` largest."""
    items = materialize(items.distinct())
    sizes = materialize(items.groupBy(_BASKET_KEY).agg(count("*").alias("size")))
    baskets_by_size = sizes.orderBy(desc("size"), *_BASKET_KEY).select(_BASKET_KEY)
    bits = create_local_df(
        items.sparkSession,
        [
            (*basket, 1 << index)
            for index, basket in enumerate(baskets_by_size.take(top_n))
        ],
        f"{baskets_by_size.schema.toDDL()}, bit bigint",
    )
    return (
        items.join(broadcast_if_small(sizes), _BASKET_KEY)
        .join(broadcast(bits), _BASKET_KEY, "left")
        .fillna({"bit": 0})
    )


def _split_into_tiles(items: DataFrame, slice_size: int) -> DataFrame:
    """Return one row per basket and slice pair. ``sides`` holds both slices, or just one for a self-pair."""
    num_slices = ceil(col("size") / slice_size)
    slice_id = col("slice")
    other_id = col("other")
    return (
        items.groupBy(
            *_BASKET_KEY,
            "size",
            pmod(xxhash64("stock_code"), num_slices).alias("slice"),
        )
        .agg(collect_list("stock_code").alias("codes"))
        .withColumn("other", explode(sequence(lit(0), num_slices - 1)))
        .select(
            *_BASKET_KEY,
            least(slice_id, other_id).alias("low"),
            greatest(slice_id, other_id).alias("high"),
            "codes",
        )
        .repartition(task_count(items.sparkSession), *_BASKET_KEY, "low", "high")
        .groupBy(*_BASKET_KEY, "low", "high")
        .agg(collect_list("codes").alias("sides"))
        .select("sides")
    )


def _count_cooccurrences(tiles: DataFrame) -> DataFrame:
    left_codes = get("sides", 0)
    right_codes = get("sides", 1)
    return (
        tiles.select("sides", posexplode(left_codes).alias("place", "code"))
        .select(
            "code",
            explode(coalesce(right_codes, F.slice(left_codes, 1, col("place")))).alias(
                "partner"
            ),
        )
        .groupBy(
            least("code", "partner").alias("code_a"),
            greatest("code", "partner").alias("code_b"),
        )
        .count()
    )
