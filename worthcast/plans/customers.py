"""Jobs that build and profile the customer tables."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from worthcast.config import DEFAULTS, FEATURE_SETTINGS, Settings
from worthcast.functions.money import money_as_double, ratio
from worthcast.operators.diagnostics import (
    correlate_columns,
    describe_columns,
    measure_drift,
)
from worthcast.operators.features import (
    FEATURE_TABLE_COLUMNS,
    FEATURES,
    LABEL,
    future_value,
)
from worthcast.operators.periods import cutoff_date, is_past
from worthcast.operators.rhythm import purchase_gaps
from worthcast.plans.common import output_folder
from worthcast.plans.inputs import (
    build_customers,
    clean_history,
    current_features,
    history_customers,
    rolling_cutoffs,
    rolling_tables,
    save_customers,
)
from worthcast.storage.releases import find_release, publish
from worthcast.storage.sinks import add_table, read_published


def training_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write one row per pre-cutoff customer, with five pre-cutoff features and subsequent revenue as the label.

    Current features are written alongside. When ``customers_dir`` points to this output, model jobs read it instead
    of rebuilding it from invoice lines.
    """
    output_path = output_folder(spark, settings, "training_table")
    save_customers(
        build_customers(clean_history(spark, data_dir, settings), settings),
        output_path,
        settings,
    )
    return read_published(spark, output_path)


def preview_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return features for the first five pre-cutoff customers by ID, to spot-check a run."""
    customers = history_customers(spark, data_dir, settings)
    return (
        customers.labelled.select(*FEATURE_TABLE_COLUMNS)
        .orderBy("customer_id")
        .limit(5)
    )


def future_clv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum each customer's revenue on or after the cutoff, including new customers that the training table omits.

    Only customers with a purchase in that period are included; ``has_past`` is false for new customers.
    """
    clean_df = clean_history(spark, data_dir, settings)
    return money_as_double(
        future_value(clean_df, cutoff_date(clean_df, settings.horizon_months))
    )


def current_customer_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build current features from the full history and add ``aov_order``, the mean value per invoice.

    These features are the input for model scoring. ``aov_order`` is null for customers with no invoice numbers.
    """
    features = current_features(spark, data_dir, settings)
    return features.withColumn(
        "aov_order", ratio(col("monetary_value"), col("frequency"))
    )


def purchase_gap_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute candidate features from the gaps between each customer's purchase dates.

    Gaps are in calendar days and use only lines before the cutoff. They are null for customers with a single
    purchase date.
    """
    clean_df = clean_history(spark, data_dir, settings)
    return purchase_gaps(
        clean_df.filter(is_past(cutoff_date(clean_df, settings.horizon_months)))
    )


def rolling_training_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill training table snapshots as of one to four horizons ago, with one directory per cutoff.

    A snapshot published by an earlier run is reused if its input fingerprint and feature settings are unchanged.
    """
    clean_df = clean_history(spark, data_dir, settings)
    cutoffs = rolling_cutoffs(clean_df, settings)
    lineage = {
        "lines": _fingerprint(clean_df),
        "settings": settings.subset(FEATURE_SETTINGS),
    }
    root = output_folder(spark, settings, "rolling_training_tables")
    paths = {
        months: f"{root}/{_cutoff_name(cutoff, months)}"
        for months, cutoff in cutoffs.items()
    }
    releases = {months: find_release(spark, path) for months, path in paths.items()}
    pending = [
        months
        for months, existing in releases.items()
        if not existing or existing.notes.get("built_from") != lineage
    ]
    if pending:
        tables = rolling_tables(clean_df, cutoffs, settings)
        for months in pending:
            with publish(spark, paths[months]) as release:
                add_table(release, tables[months])
                release.notes["built_from"] = lineage
    return reduce(
        DataFrame.union, [read_published(spark, path) for path in paths.values()]
    )


def _fingerprint(clean_df: DataFrame) -> str:
    """Compute a checksum of the columns used to build the customer tables, independent of row order."""
    line_hash = xxhash64(
        "customer_id", "invoice_no", "invoice_date", "quantity", "unit_price"
    )
    return "{}:{}".format(
        *clean_df.agg(count("*"), F.sum(line_hash.cast("decimal(20,0)"))).first()
    )


def _cutoff_name(cutoff: datetime | None, months_back: int) -> str:
    return (
        f"{cutoff:%Y-%m-%dT%H%M%S}_{months_back}m"
        if cutoff
        else f"undated_{months_back}m"
    )


def feature_statistics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute summary statistics for the features and label, showing how much the log transform reduces label skew.

    Returns one row per training table column. Medians are exact; standard deviation and skewness are population
    statistics.
    """
    customers = history_customers(spark, data_dir, settings)
    return describe_columns(customers.labelled, [*FEATURES, "future_clv", LABEL])


def feature_correlations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute Pearson and Spearman correlations for the features and label. Spearman is robust to outlier accounts.

    Returns one row per pair of training table columns, with nulls if either column is constant.
    """
    customers = history_customers(spark, data_dir, settings)
    return correlate_columns(customers.labelled, [*FEATURES, LABEL])


def feature_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure drift between training and current features by decile, to indicate when to retrain.

    Returns one row per feature and training decile. ``psi``, the population stability index, is repeated on every
    row of a feature; values above 0.25 are commonly considered a large shift.
    """
    customers = history_customers(spark, data_dir, settings)
    return measure_drift(customers.labelled, customers.current, FEATURES)
