"""Parallel reader for invoice ledgers in xlsx files.

Workbooks are zip archives and are not splittable, so each file is decoded by a single task. The format limits a
sheet to about a million rows, which bounds the work per file.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    greatest,
    nullif,
    struct,
    when,
)

from worthcast.execution import materialize, ensure_parallelism
from worthcast.sources.folders import repartition_listing, is_listing, list_files
from worthcast.sources.schema import (
    ACCEPTED,
    HEADERS,
    LINE_COLUMNS,
    LINE_TYPES,
    REJECTED,
    REQUIRED_COLUMNS,
    cast_fields,
)
from worthcast.sources.tables import has_table, read_table
from worthcast.sources.xlsx import CORRUPT_FILE_ERRORS, FirstSheetReader, plain_digits
from worthcast.storage.files import resolve_arrow_path

WORKBOOK_TABLE = "workbooks"
WORKBOOK_SCHEMA = "workbook_id bigint, file_name string, file_bytes binary"
# Several times the size of a full million-row sheet. Larger files in a folder are quarantined without being loaded.
MAX_FILE_BYTES = 2**30

FILE_OK = "ok"
FILE_UNREADABLE = "unreadable"
FILE_MISSING_COLUMNS = "missing_columns"
FILE_OUTCOMES = (FILE_OK, FILE_UNREADABLE, FILE_MISSING_COLUMNS)

_CELLS_SCHEMA = (
    "workbook_id bigint, file_name string, status string, problem string, digest binary, "
    "row_no int, cells array<string>"
)
_CELLS_ARROW_SCHEMA = pa.schema(
    {
        "workbook_id": pa.int64(),
        "file_name": pa.string(),
        "status": pa.string(),
        "problem": pa.string(),
        "digest": pa.binary(),
        "row_no": pa.int32(),
        "cells": pa.list_(pa.string()),
    }
)
_ROWS_PER_BATCH = 10_000


def discover_workbooks(
    spark: SparkSession, folder: str, except_in: str | None = None
) -> DataFrame:
    """Return one row per workbook, from the ``workbooks`` table in ``folder`` if it exists, otherwise ``list_files``."""
    if has_table(spark, folder, WORKBOOK_TABLE):
        return read_table(spark, folder, WORKBOOK_TABLE)
    return list_files(spark, folder, except_in)


def load_workbook_files(workbooks: DataFrame) -> DataFrame:
    """Load ``file_bytes`` for each row of ``discover_workbooks``, partitioned for parallel decoding."""
    return (
        repartition_listing(workbooks).mapInArrow(_read_files, WORKBOOK_SCHEMA)
        if is_listing(workbooks)
        else ensure_parallelism(workbooks)
    )


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the bytes of each listed file, or null if it exceeds ``MAX_FILE_BYTES``."""
    for file in (file for batch in batches for file in batch.to_pylist()):
        content = None
        if file["size"] <= MAX_FILE_BYTES:
            file_system, path = resolve_arrow_path(file["file_name"])
            with file_system.open_input_file(path) as stream:
                content = stream.read()
        columns = [
            [file["file_id"]],
            [file["file_name"]],
            pa.array([content], pa.binary()),
        ]
        yield pa.record_batch(columns, ["workbook_id", "file_name", "file_bytes"])


def decode_workbooks(files: DataFrame, date_format: str | None = None) -> DataFrame:
    """Decode workbooks into one record per file and one per non-empty data row, distinguished by ``outcome``.

    A row is ``accepted``, or ``rejected`` with the invalid field in ``reason`` and its cells in ``raw_cells``.
    A file is ``ok``, ``unreadable`` or ``missing_columns``, with details in ``reason`` and a ``digest`` of its bytes.
    """
    records = files.select("workbook_id", "file_name", "file_bytes").mapInArrow(
        _decode_batches, _CELLS_SCHEMA
    )
    fields = {name: get("cells", index) for index, name in enumerate(LINE_COLUMNS)}
    typed_df = cast_fields(records.withColumns(fields), date_format)
    is_rejected = col("reason").isNotNull()
    has_content = greatest(
        *[col(name).isNotNull() for name in ("status", "reason", *LINE_COLUMNS)]
    )
    return typed_df.filter(has_content).select(
        "workbook_id",
        "file_name",
        "row_no",
        *LINE_COLUMNS,
        coalesce("status", when(is_rejected, REJECTED).otherwise(ACCEPTED)).alias(
            "outcome"
        ),
        coalesce("problem", "reason").alias("reason"),
        when(is_rejected, col("cells")).alias("raw_cells"),
        "digest",
    )


def audit_workbooks(records: DataFrame) -> DataFrame:
    """Summarise ``decode_workbooks`` output per file: status, row counts and, for duplicates, the original's ID."""
    outcome = col("outcome")
    row_count = col("count")
    # Pre-aggregate so that only a few rows per file reach the aggregation that selects the file-level record.
    counts = records.groupBy("workbook_id", "outcome", "reason", "digest").count()
    files = counts.groupBy("workbook_id").agg(
        F.max(
            when(outcome.isin(*FILE_OUTCOMES), struct("outcome", "reason", "digest"))
        ).alias("file"),
        F.sum(when(outcome == ACCEPTED, row_count).otherwise(0)).alias("accepted_rows"),
        F.sum(when(outcome == REJECTED, row_count).otherwise(0)).alias("rejected_rows"),
    )
    files = materialize(
        files.select("workbook_id", "file.*", "accepted_rows", "rejected_rows")
    )
    originals = files.groupBy("digest").agg(
        F.min("workbook_id").alias("original"), count("*").alias("copies")
    )
    return files.join(
        materialize(originals.filter(col("copies") > 1)), "digest", "left"
    ).select(
        "workbook_id",
        outcome.alias("status"),
        when(outcome == FILE_MISSING_COLUMNS, col("reason")).alias("missing_headers"),
        "accepted_rows",
        "rejected_rows",
        nullif("original", "workbook_id").alias("copy_of"),
    )


def _decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in (file for batch in batches for file in batch.to_pylist()):
        file_key = (file["workbook_id"], file["file_name"])
        content = file["file_bytes"]
        if content is None:
            yield from _to_record_batches(
                file_key,
                [(FILE_UNREADABLE, "too large to be a workbook", None, None, None)],
            )
            continue
        try:
            # Buffer the whole sheet as Arrow batches so that a corrupt file never emits partial results.
            decoded = list(_to_record_batches(file_key, _read_ledger(content)))
        except CORRUPT_FILE_ERRORS as error:
            decoded = _to_record_batches(
                file_key, [_build_file_record(content, FILE_UNREADABLE, repr(error))]
            )
        yield from decoded


def _to_record_batches(
    file_key: tuple[int, str], records: Iterable[tuple]
) -> Iterator[pa.RecordBatch]:
    records = (file_key + record for record in records)
    while chunk := list(islice(records, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            list(zip(*chunk, strict=True)), schema=_CELLS_ARROW_SCHEMA
        )


def _read_ledger(content: bytes) -> Iterator[tuple]:
    """Yield one record per data row, with cells as strings in canonical column order, then the file-level record."""
    sheet = FirstSheetReader(content)
    number_formatters = {"string": plain_digits, "timestamp_ntz": sheet.date_text}
    column_specs = [
        (HEADERS[name], number_formatters.get(dtype, str))
        for name, dtype in LINE_TYPES.items()
    ]
    column_by_header, missing = {}, [HEADERS[name] for name in REQUIRED_COLUMNS]
    for row_no, cells in sheet.rows():
        if row_no == 1:
            column_by_header = {
                text: column for column, (text, _) in reversed(cells.items())
            }
            missing = [header for header in missing if header not in column_by_header]
        elif cells and not missing:
            fields = []
            for header, format_number in column_specs:
                text, is_number = cells.get(column_by_header.get(header), (None, False))
                fields.append(format_number(text) if is_number else text)
            yield None, None, None, row_no, fields
    yield (
        _build_file_record(content, FILE_MISSING_COLUMNS, ",".join(missing))
        if missing
        else _build_file_record(content, FILE_OK)
    )


def _build_file_record(content: bytes, status: str, reason: str | None = None) -> tuple:
    return status, reason, hashlib.sha256(content).digest(), None, None
