"""Helpers for building small inputs and comparing results."""

import csv
import math
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from worthcast.execution import create_local_df
from worthcast.plans.statements import sql_statement
from worthcast.sources.schema import LINE_SCHEMA
from worthcast.storage import files


def parse_datetime(text: str | None) -> datetime | None:
    return datetime.fromisoformat(text) if text else None


def make_line(
    customer=1,
    when="2023-01-10",
    invoice="100",
    code="A",
    quantity=1,
    price=1.0,
    country="Ixandria",
    description=None,
):
    """Build a raw invoice line in canonical column order."""
    return (
        invoice,
        code,
        description,
        quantity,
        parse_datetime(when),
        price,
        customer,
        country,
    )


def create_lines_df(spark, rows) -> DataFrame:
    return create_local_df(spark, rows, LINE_SCHEMA)


def with_read_counter(df: DataFrame):
    """Return a single-partition copy of ``df`` and an accumulator counting how many times it is scanned."""
    spark = df.sparkSession
    scan_count = spark.sparkContext.accumulator(0)

    def count_scan(records):
        scan_count.add(1)
        return records

    return (
        spark.createDataFrame(df.coalesce(1).rdd.mapPartitions(count_scan), df.schema),
        scan_count,
    )


def to_indexed_pandas(
    result: DataFrame | duckdb.DuckDBPyRelation, key: str | list[str] = "customer_id"
) -> pd.DataFrame:
    """Convert a Spark or DuckDB result to a pandas DataFrame, indexed and sorted by ``key``."""
    records = result.collect() if isinstance(result, DataFrame) else result.fetchall()
    return (
        pd.DataFrame(records, columns=result.columns)
        .set_index(key, verify_integrity=True)
        .sort_index()
    )


def rmse(predicted, actual) -> float:
    return float(np.sqrt(np.mean(np.square(predicted - actual))))


def quartile_tiers(scores) -> list[str]:
    """Compute the quartile tier of each score with NumPy."""
    bin_edges = np.quantile(scores, [0.25, 0.5, 0.75])
    return [
        ("Low", "Mid", "High", "VIP")[index]
        for index in np.searchsorted(bin_edges, scores, side="left")
    ]


def read_csv_folder(folder) -> tuple[list[str], list[list[str]]]:
    """Return the shared header and data rows of the CSV part files that Spark wrote to ``folder``."""
    parts = [
        list(csv.reader(path.read_text().splitlines(True)))
        for path in sorted(Path(folder).glob("*.csv"))
    ]
    assert len({tuple(part[0]) for part in parts}) == 1
    return parts[0][0], [row for part in parts for row in part[1:]]


@contextmanager
def stopped_before_commit(after: int = 0):
    """Allow ``after`` releases to commit, then fail the job just before the next one writes its commit marker."""
    side_effects = [mock.DEFAULT] * after + [OSError("the machine was lost")]
    with (
        mock.patch.object(
            files, "write_text", wraps=files.write_text, side_effect=side_effects
        ),
        pytest.raises(Exception, match="the machine was lost"),
    ):
        yield


def write_part(data_dir, table_name: str, rows, schema: str, part: int = 0) -> None:
    """Write one Parquet part file to a table in ``data_dir``."""
    spark_schema = StructType.fromDDL(schema)
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)),
        table_dir / f"part-{part}.parquet",
    )


def run_reference_sql(name: str, data_dir) -> duckdb.DuckDBPyRelation:
    """Run the SQL statement ``name`` in DuckDB against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection.sql(sql_statement(name))


def assert_matches_sql(result_df: DataFrame, name: str, data_dir) -> None:
    expected = run_reference_sql(name, data_dir)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that two multisets of rows are equal within floating-point tolerance."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def _sorted_rows(rows) -> list[tuple]:
    def sort_key(row):
        exact_values = [
            str(value)
            for value in row
            if not isinstance(value, float | Decimal | list | None)
        ]
        return exact_values, [
            (
                f"{float(value) + 0:.6e}"
                if isinstance(value, float | Decimal)
                else str(value)
            )
            for value in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _is_close(found, wanted) -> bool:
    if isinstance(found, tuple | list) and isinstance(wanted, tuple | list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float | Decimal) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-8, abs_tol=1e-10) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
