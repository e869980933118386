"""Write full tables and reports: Parquet for downstream jobs and CSV for end users."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from worthcast.errors import NotPublishedError
from worthcast.storage.releases import Release, require_release, publish

# Escape quotes by doubling them, as spreadsheets expect, and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_MAIN_TABLE = "data"


def publish_table(
    df: DataFrame, root: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish ``df`` as the current Parquet table under ``root`` and return the stored table."""
    with publish(df.sparkSession, root) as release:
        add_table(release, df, partition_by=partition_by)
    return read_release_table(df.sparkSession, release)


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest table committed by ``publish_table`` under ``root``."""
    return read_release_table(spark, require_release(spark, root, "table"))


def add_table(
    release: Release,
    df: DataFrame,
    name: str = _MAIN_TABLE,
    partition_by: Sequence[str] = (),
) -> None:
    """Write a Parquet table to an open release, recording its schema so that it is readable even when empty."""
    df.write.parquet(release.path(name), partitionBy=list(partition_by))
    release.notes.setdefault("schemas", {})[name] = df.schema.toNullable().toDDL()


def read_release_table(
    spark: SparkSession, release: Release, name: str = _MAIN_TABLE
) -> DataFrame:
    """Read a table written by ``add_table``, restoring its original column order."""
    if name not in release.notes.get("schemas", {}):
        raise NotPublishedError(f"the latest output in {release.root} is not a table")
    schema = StructType.fromDDL(release.notes["schemas"][name])
    quoted_cols = [f"`{column.replace('`', '``')}`" for column in schema.names]
    return spark.read.schema(schema).parquet(release.path(name)).select(quoted_cols)


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a table of any size in parallel as CSV files with headers."""
    df.write.partitionBy(*partition_by).csv(path, **CSV_OPTIONS)


def write_report(
    df: DataFrame, path: str, columns: Sequence[str], order: Column | str
) -> None:
    """Write a small, fixed-size report as a single sorted CSV file."""
    write_csv(df.repartition(1).sortWithinPartitions(order).select(*columns), path)
