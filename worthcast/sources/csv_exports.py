"""Reader for CSV exports of invoice lines, with one record per text line.

Uses a custom parser because Spark's CSV reader silently repairs unclosed quotes and cannot report which
field failed to parse.
"""

import codecs
import gzip
import io
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    sequence,
    size,
    when,
)

from worthcast.execution import ensure_parallelism
from worthcast.sources.folders import repartition_listing, is_listing, list_files
from worthcast.sources.schema import (
    ACCEPTED,
    HEADERS,
    LINE_COLUMNS,
    REJECTED,
    cast_fields,
)
from worthcast.sources.tables import has_table, read_table
from worthcast.storage.files import resolve_arrow_path

SKIPPED = "skipped"
MALFORMED = "malformed"
UNREADABLE_FILE = "unreadable_file"
PIECE_BYTES = 64 * 2**20

_ARCHIVE_TABLE = "export_lines"
_LINE_SCHEMA = "file_id bigint, file_name string, position bigint, raw_text string"
_LINE_ARROW_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "position": pa.int64(),
        "raw_text": pa.string(),
    }
)
_LINES_PER_BATCH = 10_000
_READ_BYTES = 2**20
_GZIP_MAGIC = b"\x1f\x8b"
# Possessive quantifiers prevent backtracking, keeping matching linear in the line length.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def discover_exports(
    spark: SparkSession, folder: str, except_in: str | None = None
) -> DataFrame:
    """Return the ``export_lines`` table in ``folder`` if it exists, otherwise a file listing from ``list_files``."""
    if has_table(spark, folder, _ARCHIVE_TABLE):
        return read_table(spark, folder, _ARCHIVE_TABLE)
    return list_files(spark, folder, except_in)


def export_lines(exports: DataFrame) -> DataFrame:
    """Read the exports found by ``discover_exports`` into one row per text line.

    ``position`` is a line number for table input or a byte offset for files. Every listed file is read as plain or
    gzipped UTF-8, regardless of its name. Large uncompressed files are split across tasks. A null ``raw_text`` marks an
    empty file, a binary file or the unreadable remainder of a corrupt gzip file.
    """
    if not is_listing(exports):
        return ensure_parallelism(
            exports.selectExpr(
                "bigint(NULL) AS file_id",
                "file_name",
                "line_no AS position",
                "raw_text",
            )
        )
    splits = exports.withColumn(
        "start", explode(sequence(lit(0), "size", lit(PIECE_BYTES)))
    )
    return repartition_listing(splits).mapInArrow(_read_splits, _LINE_SCHEMA)


def _read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lines = (
        (split["file_id"], split["file_name"], *line)
        for batch in batches
        for split in batch.to_pylist()
        for line in _read_split(split["file_name"], split["start"])
    )
    while chunk := list(islice(lines, _LINES_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk, strict=True)), schema=_LINE_ARROW_SCHEMA)


def _read_split(uri: str, start: int) -> Iterator[tuple[int, str | None]]:
    """Yield the byte offset and text of each line that begins in ``[start, start + PIECE_BYTES)``.

    Gzip files are not splittable, so the first split reads the whole file.
    """
    file_system, path = resolve_arrow_path(uri)
    with io.BufferedReader(file_system.open_input_file(path), _READ_BYTES) as file:
        first_bytes = file.readline(64)
        is_gzip = first_bytes.startswith(_GZIP_MAGIC)
        is_text = bool(first_bytes) and b"\0" not in first_bytes
        if start and (is_gzip or not is_text):
            return
        if not (is_gzip or is_text):
            yield 0, None
            return
        offset = file.seek(max(start - 1, 0))
        # Latin-1 maps each byte to one character, so string lengths are byte counts. LF, CR and CRLF all end a line.
        with io.TextIOWrapper(
            gzip.open(file) if is_gzip else file, "latin-1", newline=""
        ) as reader:
            offset += len(reader.readline()) if start else 0
            try:
                while (is_gzip or offset < start + PIECE_BYTES) and (
                    line := reader.readline()
                ):
                    line_bytes = line.rstrip("\r\n").encode("latin-1")
                    yield offset, (
                        line_bytes
                        if offset
                        else line_bytes.removeprefix(codecs.BOM_UTF8)
                    ).decode(errors="replace")
                    offset += len(line)
            except (gzip.BadGzipFile, EOFError, zlib.error):
                yield offset, None


def parse_exports(lines: DataFrame, date_format: str | None = None) -> DataFrame:
    """Parse each text line into a record with the canonical schema and an ``outcome``.

    Empty lines and headers are ``skipped``; the others are ``accepted`` or ``rejected``. A rejected record keeps its
    ``raw_text`` and has a ``reason``: ``malformed`` for invalid quoting or a wrong field count, ``unreadable_file``
    for null text, and otherwise the first field that failed to parse. Columns other than ``raw_text`` pass through.
    """
    text = col("raw_text")
    is_skipped = (text == "") | text.startswith(HEADERS["invoice_no"])
    quoted_fields = regexp_extract_all(
        concat(lit(","), text), lit(f",({_FIELD_PATTERN})")
    )
    fields = when(~text.contains('"'), F.split(text, ",")).when(
        text.rlike(_RECORD_PATTERN), quoted_fields
    )
    fields_df = lines.withColumn("fields", when(~is_skipped, fields)).withColumns(
        {
            name: _unquote(get("fields", index))
            for index, name in enumerate(LINE_COLUMNS)
        }
    )
    is_complete = size("fields") == len(LINE_COLUMNS)
    reason = (
        when(text.isNull(), UNREADABLE_FILE)
        .when(is_complete, col("reason"))
        .when(~is_skipped, MALFORMED)
    )
    return cast_fields(fields_df, date_format).select(
        *lines.drop("raw_text").columns,
        *LINE_COLUMNS,
        when(is_skipped, SKIPPED)
        .when(reason.isNull(), ACCEPTED)
        .otherwise(REJECTED)
        .alias("outcome"),
        reason.alias("reason"),
        when(reason.isNotNull(), text).alias("raw_text"),
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
