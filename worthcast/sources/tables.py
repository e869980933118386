"""Readers for the landed Parquet tables in a data folder, each stored as ``<name>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession

from worthcast.sources.folders import file_stream
from worthcast.sources.schema import conform_lines
from worthcast.storage import files


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir``."""
    return files.exists(spark, table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_lines(
    spark: SparkSession, path: str, date_format: str | None = None
) -> DataFrame:
    """Read raw invoice lines from Parquet, then validate and conform them to the canonical schema."""
    return conform_lines(spark.read.parquet(path), date_format)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    escaped_dir = re.sub(r"[*?\[\]{}]", r"\\\g<0>", str(data_dir))
    # File streams reject single-file paths but accept a glob pattern, which matches either a file or a folder.
    return file_stream(spark, schema, files_per_batch).parquet(
        table_path(escaped_dir, f"{{{name}}}")
    )
