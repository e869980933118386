"""Idempotent ingestion of source files into typed landing tables.

Files are parsed in a single pass into one table per file type. Each table is partitioned by ``outcome``, which
separates accepted lines from quarantined data (rejected rows and unusable files). When a file in a source directory
changes, the new version is ingested and rows from the old version are filtered out on read.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from worthcast.execution import broadcast_if_small, materialize
from worthcast.sources.csv_exports import export_lines, parse_exports
from worthcast.sources.folders import is_listing
from worthcast.sources.schema import ACCEPTED, LINE_COLUMNS, LINE_SCHEMA, REJECTED
from worthcast.sources.workbooks import (
    FILE_MISSING_COLUMNS,
    FILE_OK,
    FILE_OUTCOMES,
    FILE_UNREADABLE,
    decode_workbooks,
    load_workbook_files,
)
from worthcast.storage.merges import read_current_rows, run_batch, upsert
from worthcast.storage.store import Changes, Partitioning, Store, Table

_BY_OUTCOME = Partitioning("outcome", lambda: col("outcome"))

WORKBOOK_RECORDS = Table(
    "workbook_records",
    f"workbook_id bigint, file_name string, row_no int, {LINE_SCHEMA}, reason string, raw_cells array<string>, "
    "digest binary",
    partitioning=_BY_OUTCOME,
)
EXPORT_RECORDS = Table(
    "export_records",
    f"file_id bigint, file_name string, position bigint, {LINE_SCHEMA}, reason string, raw_text string",
    partitioning=_BY_OUTCOME,
)
FILE_VERSIONS = Table(
    "file_versions",
    "file_id bigint, file_name string, is_replaced boolean, revision bigint",
    key=("file_id",),
)


def find_changed_files(store: Store, listing: DataFrame) -> DataFrame:
    """Return the listed files that are new or differ from their current stored version."""
    return listing.join(
        read_current_rows(store, FILE_VERSIONS).filter("NOT is_replaced"),
        "file_id",
        "left_anti",
    )


def drop_replaced_versions(store: Store, rows: DataFrame, id_column: str) -> DataFrame:
    """Filter out rows from superseded file versions, using ``id_column`` as the file id."""
    if not store.holds(FILE_VERSIONS):
        return rows
    replaced_ids = materialize(
        read_current_rows(store, FILE_VERSIONS)
        .filter("is_replaced")
        .select("file_id")
        .toDF(id_column)
    )
    return rows.join(broadcast_if_small(replaced_ids), id_column, "left_anti")


def _upsert_file_versions(changes: Changes, listing: DataFrame) -> DataFrame:
    """Mark the listed file versions as current and return those that have never been ingested."""
    store = changes.store
    changed = find_changed_files(store, listing).select(
        "file_id", "file_name", lit(False).alias("is_replaced")
    )
    outdated = (
        read_current_rows(store, FILE_VERSIONS)
        .filter("NOT is_replaced")
        .join(changed, "file_name", "left_semi")
    )
    upsert(
        changes,
        FILE_VERSIONS,
        changed.unionByName(outdated.withColumn("is_replaced", lit(True))),
    )
    return listing.join(store.read(FILE_VERSIONS), "file_id", "left_anti")


def add_workbooks(
    changes: Changes, source: DataFrame, date_format: str | None = None
) -> DataFrame:
    """Ingest new workbooks within an open batch and return their accepted lines."""
    if is_listing(source):
        new_files = load_workbook_files(_upsert_file_versions(changes, source))
    else:
        ingested_files = changes.store.read(WORKBOOK_RECORDS, FILE_OUTCOMES)
        new_files = load_workbook_files(source).join(
            ingested_files, ["workbook_id", "file_name"], "left_anti"
        )
    changes.append(
        WORKBOOK_RECORDS,
        decode_workbooks(new_files, date_format),
        slice_by="workbook_id",
    )
    return _select_line_columns(changes.added(WORKBOOK_RECORDS, [ACCEPTED]))


def land_workbooks(
    store: Store, source: DataFrame, date_format: str | None = None
) -> None:
    """Run ``add_workbooks`` in its own batch."""
    run_batch(store, lambda changes: add_workbooks(changes, source, date_format))


def workbook_lines(store: Store) -> DataFrame:
    """Return the accepted lines of all ingested workbooks, with their source workbook id and row number."""
    return _select_line_columns(
        drop_replaced_versions(
            store, store.read(WORKBOOK_RECORDS, [ACCEPTED]), "workbook_id"
        )
    )


def mark_resent(store: Store, lines: DataFrame) -> DataFrame:
    """Add ``is_resent``, flagging lines whose workbook is byte-identical to an ingested workbook with a lower id."""
    files = drop_replaced_versions(
        store, store.read(WORKBOOK_RECORDS, [FILE_OK]), "workbook_id"
    )
    originals = materialize(
        files.groupBy("digest").agg(F.min("workbook_id").alias("original"))
    )
    duplicates = files.join(originals, "digest").filter("workbook_id > original")
    resent_flags = materialize(
        duplicates.selectExpr("workbook_id", "true AS is_resent")
    )
    return lines.join(broadcast_if_small(resent_flags), "workbook_id", "left").fillna(
        {"is_resent": False}
    )


def read_workbook_quarantine(store: Store) -> DataFrame:
    """Return quarantined rows and files with their rejection reasons. ``row_no`` is null for file-level failures."""
    quarantined = store.read(
        WORKBOOK_RECORDS, [REJECTED, FILE_UNREADABLE, FILE_MISSING_COLUMNS]
    )
    columns = ["workbook_id", "file_name", "row_no", "reason", "raw_cells"]
    return drop_replaced_versions(store, quarantined, "workbook_id").select(columns)


def land_exports(
    store: Store, source: DataFrame, date_format: str | None = None
) -> None:
    """Ingest new files from a directory listing, or new lines from a table of exports."""

    def append_exports(changes: Changes) -> None:
        if is_listing(source):
            new_lines = export_lines(_upsert_file_versions(changes, source))
        else:
            new_lines = export_lines(source).join(
                store.read(EXPORT_RECORDS), ["file_name", "position"], "left_anti"
            )
        changes.append(
            EXPORT_RECORDS, parse_exports(new_lines, date_format), slice_by="invoice_no"
        )

    run_batch(store, append_exports)


def exported_lines(store: Store) -> DataFrame:
    """Return the accepted lines of all ingested exports, with their source file name."""
    return drop_replaced_versions(
        store, store.read(EXPORT_RECORDS, [ACCEPTED]), "file_id"
    ).select("file_name", *LINE_COLUMNS)


def read_export_quarantine(store: Store) -> DataFrame:
    """Return the raw rejected lines of all ingested exports. ``raw_text`` is null for empty or non-text files."""
    rejected = drop_replaced_versions(
        store, store.read(EXPORT_RECORDS, [REJECTED]), "file_id"
    )
    return rejected.select("file_name", "raw_text", "reason")


def _select_line_columns(records: DataFrame) -> DataFrame:
    return records.select("workbook_id", "row_no", *LINE_COLUMNS)
