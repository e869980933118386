"""Load invoice lines and customer tables from the data directory or from an upstream job's output."""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from worthcast.config import FEATURE_SETTINGS, Settings
from worthcast.errors import NotPublishedError, SettingsError
from worthcast.functions.dates import timestamp_ntz_literal
from worthcast.incremental.history import HISTORY, stored_lines
from worthcast.incremental.landing import (
    EXPORT_RECORDS,
    WORKBOOK_RECORDS,
    exported_lines,
    workbook_lines,
)
from worthcast.models.holdout import mark_holdout
from worthcast.operators.cleaning import clean_lines
from worthcast.operators.features import customer_tables
from worthcast.operators.ledger import current_lines
from worthcast.operators.periods import cutoff_dates, months_before_latest
from worthcast.sources.schema import conform_lines
from worthcast.sources.tables import read_lines, table_path
from worthcast.storage.releases import require_release, publish
from worthcast.storage.sinks import add_table, read_published, read_release_table
from worthcast.storage.store import Store

_LINE_READERS = {
    HISTORY: stored_lines,
    WORKBOOK_RECORDS: workbook_lines,
    EXPORT_RECORDS: exported_lines,
}
_CURRENT_FEATURES = "current_features"


@dataclass(frozen=True)
class Customers:
    """Training table as of ``cutoff`` and current features as of ``latest``, built from ``line_count`` clean lines."""

    labelled: DataFrame
    current: DataFrame
    cutoff: datetime | None
    latest: datetime | None
    line_count: int

    def with_holdout(self, settings: Settings) -> "Customers":
        """Return a copy with the ``is_test`` flag added to the labelled table."""
        return replace(self, labelled=mark_holdout(self.labelled, settings))


def read_raw_history(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Read lines from ``settings.lines_dir`` if set, otherwise from ``invoice_lines``, and validate the schema."""
    if settings.lines_dir:
        return read_output_lines(spark, settings.lines_dir)
    return read_lines(
        spark, table_path(data_dir, "invoice_lines"), settings.date_format
    )


def read_output_lines(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Read the lines written by an ingestion, cleaning, merge, correction or consolidation job."""
    store = Store(spark, lines_dir)
    for table, reader in _LINE_READERS.items():
        if store.holds(table):
            return conform_lines(reader(store))
    lines = read_published(spark, lines_dir)
    return conform_lines(current_lines(lines) if "status" in lines.columns else lines)


def clean_history(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Return the lines from ``read_raw_history`` with the cleaning rules applied."""
    return clean_lines(
        read_raw_history(spark, data_dir, settings), settings.cancellation_prefix
    )


def history_customers(
    spark: SparkSession, data_dir: str, settings: Settings
) -> Customers:
    """Load the customer tables from ``settings.customers_dir`` if set, otherwise build them from ``clean_history``."""
    if settings.customers_dir:
        return load_customers(spark, settings.customers_dir, settings)
    return build_customers(clean_history(spark, data_dir, settings), settings)


def current_features(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Return only the current features of ``history_customers``, skipping the scan that computes the cutoff."""
    if settings.customers_dir:
        return load_customers(spark, settings.customers_dir, settings).current
    return customer_tables(
        clean_history(spark, data_dir, settings), aov_basis=settings.aov_basis
    ).current


def split_customers(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Return the training table from ``history_customers`` with the ``is_test`` flag."""
    return history_customers(spark, data_dir, settings).with_holdout(settings).labelled


def build_customers(clean_df: DataFrame, settings: Settings) -> Customers:
    """Build the customer tables with the cutoff one horizon before the latest invoice date."""
    cutoff, line_count = clean_df.agg(
        months_before_latest(settings.horizon_months), count("*")
    ).first()
    tables = customer_tables(clean_df, [cutoff], settings.aov_basis)
    return Customers(
        tables.training[0], tables.current, cutoff, tables.latest, line_count
    )


def save_customers(customers: Customers, folder: str, settings: Settings) -> None:
    """Publish both customer tables with their dates, line count and feature settings as metadata."""
    with publish(customers.labelled.sparkSession, folder) as release:
        add_table(release, customers.labelled)
        add_table(release, customers.current, _CURRENT_FEATURES)
        release.notes["customers"] = {
            "dates": [
                timestamp and timestamp.isoformat()
                for timestamp in (customers.cutoff, customers.latest)
            ],
            "line_count": customers.line_count,
            "settings": settings.subset(FEATURE_SETTINGS),
        }


def load_customers(spark: SparkSession, folder: str, settings: Settings) -> Customers:
    """Load the latest ``save_customers`` release in ``folder``; its feature settings must match ``settings``."""
    release = require_release(spark, folder, "training table")
    meta = release.notes.get("customers")
    if meta is None:
        raise NotPublishedError(f"the latest output in {folder} is no training table")
    if meta["settings"] != settings.subset(FEATURE_SETTINGS):
        raise SettingsError(
            f"the customers in {folder} were built with other settings: {meta['settings']}"
        )
    tables = read_release_table(spark, release), read_release_table(
        spark, release, _CURRENT_FEATURES
    )
    return Customers(
        *tables,
        *[text and datetime.fromisoformat(text) for text in meta["dates"]],
        meta["line_count"],
    )


def rolling_cutoffs(
    clean_df: DataFrame, settings: Settings, periods: int = 4
) -> dict[int, datetime | None]:
    """Return cutoffs one horizon apart, oldest first, keyed by months before the latest invoice date."""
    months_back = [period * settings.horizon_months for period in range(periods, 0, -1)]
    return dict(zip(months_back, cutoff_dates(clean_df, months_back), strict=True))


def rolling_tables(
    clean_df: DataFrame, cutoffs: dict[int, datetime | None], settings: Settings
) -> dict[int, DataFrame]:
    """Build a training table for each of ``rolling_cutoffs``, prepending ``months_back`` and ``cutoff_date``."""
    tables = customer_tables(
        clean_df, list(cutoffs.values()), settings.aov_basis
    ).training
    return {
        months: table.select(
            lit(months).alias("months_back"),
            timestamp_ntz_literal(cutoff).alias("cutoff_date"),
            "*",
        )
        for (months, cutoff), table in zip(cutoffs.items(), tables, strict=True)
    }
