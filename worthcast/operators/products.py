"""Top products per customer tier, and product recommendations based on co-occurrence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    desc,
    inline,
    lit,
    struct,
    when,
)

from worthcast.execution import fits_broadcast, materialize, task_count
from worthcast.operators.ordering import top_per_group
from worthcast.operators.revenue import top_items_by_revenue

DELIVERY_CODE = "SHIP"


def product_lines(clean_df: DataFrame) -> DataFrame:
    """Filter out delivery charges and lines with a null stock code."""
    return clean_df.filter(col("stock_code") != DELIVERY_CODE)


def top_products(
    clean_df: DataFrame, customer_tiers: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each tier's top products by revenue. Lines are pre-aggregated by customer and product before the join."""
    totals = (
        product_lines(clean_df)
        .groupBy("customer_id", "stock_code")
        .agg(F.sum("revenue").alias("revenue"))
        .join(customer_tiers.select("customer_id", "segment"), "customer_id")
        .groupBy("segment", "stock_code")
        .agg(F.sum("revenue").alias("revenue"), count("*").alias("buyers"))
    )
    return top_items_by_revenue(
        materialize(totals), "segment", "stock_code", limit, "product_rank"
    )


def recommend(
    clean_df: DataFrame, pairs: DataFrame, max_offers: int = 3, max_neighbours: int = 10
) -> DataFrame:
    """Recommend products each customer has not yet bought, scored by basket co-occurrence with their purchases.

    Each purchased product contributes only to the scores of its top ``max_neighbours`` neighbours in ``pairs``.
    """
    candidates = materialize(_get_candidate_products(pairs, max_neighbours))
    purchases = clean_df.select("customer_id", "stock_code").distinct()
    if fits_broadcast(candidates):
        # This small table bounds the joined rows per customer, so partitioning by customer is safe and avoids
        # shuffling the join output, by far the largest intermediate result.
        candidates = broadcast(candidates)
        purchases = purchases.join(candidates, "stock_code", "left_semi").repartition(
            task_count(clean_df.sparkSession), "customer_id"
        )
    scores = (
        purchases.join(candidates, "stock_code")
        .groupBy("customer_id", col("candidate").alias("stock_code"))
        .agg(
            F.sum("baskets").alias("score"),
            bool_or(col("baskets").isNull()).alias("is_owned"),
        )
        .filter(~col("is_owned"))
    )
    top_offers = top_per_group(
        scores, "customer_id", [desc("score"), "stock_code"], max_offers, "offer_rank"
    )
    return top_offers.select("customer_id", "offer_rank", "stock_code", "score")


def _get_candidate_products(pairs: DataFrame, max_neighbours: int) -> DataFrame:
    """Return each product's top neighbours as ``candidate``, with the co-occurrence count in ``baskets``.

    Each product also gets a self-edge with null ``baskets``, used to exclude purchased products without a second join.
    """

    def make_edge(source: str, target: str, baskets: Column) -> Column:
        return struct(
            col(source).alias("stock_code"),
            col(target).alias("candidate"),
            baskets.alias("baskets"),
        )

    weight = col("baskets")
    edges = pairs.select(
        inline(
            array(
                make_edge("code_a", "code_b", weight),
                make_edge("code_b", "code_a", weight),
            )
        )
    )
    top_edges = top_per_group(
        edges, "stock_code", [weight.desc(), "candidate"], max_neighbours, "closeness"
    )
    edge = make_edge("stock_code", "candidate", weight)
    self_edge = make_edge("stock_code", "stock_code", lit(None).cast("bigint"))
    return top_edges.select(
        inline(
            when(col("closeness") == 1, array(edge, self_edge)).otherwise(array(edge))
        )
    )
