"""Revenue, cancellation and product analytics jobs."""

from pyspark.sql import DataFrame, SparkSession

from worthcast.config import DEFAULTS, Settings
from worthcast.functions.money import money_as_double
from worthcast.operators import baskets, cancellations, products, revenue
from worthcast.operators.periods import is_past
from worthcast.plans.common import baseline_tiers, output_folder, train_baseline
from worthcast.plans.inputs import clean_history, read_raw_history
from worthcast.storage.sinks import publish_table


def invoice_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate cleaned lines to invoice grain to get order values.

    Invoices are keyed by invoice number and customer, and dated by their earliest line. Lines without an invoice number
    are excluded.
    """
    return money_as_double(
        revenue.aggregate_invoices(clean_history(spark, data_dir, settings))
    )


def approx_order_value_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the mean and the approximate median, 90th and 99th percentiles of order value by month.

    Count and mean are exact. Percentiles have a rank error of at most 0.05% of the month's invoices.
    """
    return revenue.order_value_quantiles(
        revenue.aggregate_invoices(clean_history(spark, data_dir, settings))
    )


def revenue_concentration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all customers by revenue and compute cumulative shares to measure revenue concentration.

    Each row shows that the top ``customer_pct`` of customers account for ``cumulative_pct`` of revenue. Ties are broken
    by customer ID.
    """
    return money_as_double(
        revenue.rank_by_revenue(clean_history(spark, data_dir, settings))
    )


def top_customers_by_country(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top ten customers in each delivery country, with their share of its revenue.

    Revenue is attributed by delivery country, so a customer can appear under several countries.
    """
    return money_as_double(
        revenue.top_customers(clean_history(spark, data_dir, settings))
    )


def revenue_cube(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a dashboard cube of revenue, buyers, invoices and order value by month and country.

    Subtotals and the grand total are labelled ``ALL``. Buyer and invoice counts are distinct counts at each grouping
    level, so they are not additive across rows.
    """
    return money_as_double(
        revenue.cube_by_month_and_country(clean_history(spark, data_dir, settings))
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish sketches of each country's monthly buyers and merge them to estimate distinct buyers over longer periods.

    Returns one row per country and month, with buyer counts for the month, the trailing three months and all time to
    date. Estimates are typically within 1%.
    """
    sketches = revenue.sketch_buyers(clean_history(spark, data_dir, settings))
    return revenue.estimate_buyers(
        publish_table(sketches, output_folder(spark, settings, "buyer_sketches"))
    )


def net_customer_value(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each customer's sales net of cancellations, to show how much dropping cancellations overstates value.

    Dates are ignored. Net value is negative if a customer's cancellations exceed their recorded purchases.
    """
    lines = read_raw_history(spark, data_dir, settings)
    return money_as_double(cancellations.net_value(lines, settings.cancellation_prefix))


def match_cancellations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each cancelled line to the customer's most recent prior purchase of the same product.

    Quantities are not compared, and one sale may match several cancellations. Timestamp ties are broken by the highest
    invoice number. Sale columns are null for unmatched cancellations.
    """
    return cancellations.match_cancellations_to_sales(
        read_raw_history(spark, data_dir, settings), settings.cancellation_prefix
    )


def segment_top_products(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each value tier's top ten products by spend before the cutoff, for use in campaigns.

    Delivery charges are excluded. ``share_pct`` is the product's share of the tier's total product spend.
    """
    _, customers = train_baseline(spark, data_dir, settings)
    past_lines = clean_history(spark, data_dir, settings).filter(
        is_past(customers.cutoff)
    )
    return money_as_double(
        products.top_products(past_lines, baseline_tiers(customers.labelled, settings))
    )


def product_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find product pairs that co-occur in at least three baskets, with their lift, as bundle candidates.

    A lift above 1 means that two products co-occur more often than expected under independence. Counts are exact and
    cover baskets of any size.
    """
    return baskets.frequent_pairs(clean_history(spark, data_dir, settings))


def cross_sell_offers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend three products that each customer has not bought, based on co-occurrence with their purchases.

    Each purchased product contributes its top ten co-purchased products from ``product_pairs`` as candidates, weighted
    by shared basket count. Customers with no unpurchased candidates get no recommendations.
    """
    clean_lines = clean_history(spark, data_dir, settings)
    return products.recommend(clean_lines, baskets.frequent_pairs(clean_lines))
