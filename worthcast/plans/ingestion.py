"""Jobs that ingest workbooks and CSV exports and report rejected files and rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from worthcast.config import DEFAULTS, Settings
from worthcast.incremental.landing import (
    exported_lines,
    land_exports,
    land_workbooks,
    workbook_lines,
)
from worthcast.plans.common import open_store
from worthcast.sources.csv_exports import export_lines, parse_exports, discover_exports
from worthcast.sources.schema import REJECTED
from worthcast.sources.workbooks import (
    audit_workbooks,
    decode_workbooks,
    discover_workbooks,
    load_workbook_files,
)


def ingest_workbooks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest xlsx ledgers into one typed table so that downstream jobs do not have to parse spreadsheets.

    Invalid files and rows are quarantined with a reason, and previously ingested files are skipped. A modified file
    with the same name replaces its previous version. No cleaning is applied. Returns all accepted lines with their
    source workbook and sheet row.
    """
    store = open_store(spark, settings, "landed_workbooks")
    land_workbooks(
        store,
        discover_workbooks(spark, data_dir, settings.output_dir),
        settings.date_format,
    )
    return workbook_lines(store)


def workbook_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each workbook's load status, missing headers and rejected row count, and the file it duplicates, if any.

    ``status`` is ``ok``, ``unreadable`` or ``missing_columns``. ``copy_of`` is the lowest id among byte-identical
    files, and is null for the file with that id.
    """
    files = load_workbook_files(
        discover_workbooks(spark, data_dir, settings.output_dir)
    )
    return audit_workbooks(decode_workbooks(files, settings.date_format))


def ingest_csv_exports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest CSV exports into the canonical schema.

    Unparseable lines are quarantined with their raw text, and previously ingested lines are skipped. A modified file
    with the same name replaces its previous version. Returns all accepted lines, uncleaned, with the source file name.
    """
    store = open_store(spark, settings, "landed_exports")
    land_exports(
        store,
        discover_exports(spark, data_dir, settings.output_dir),
        settings.date_format,
    )
    return exported_lines(store)


def csv_export_rejects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List rejected CSV lines with their rejection reason so that they can be fixed upstream.

    ``reason`` is ``malformed``, the name of the first unparseable field, or ``unreadable_file`` for an empty or
    non-text file. Lines that parse but are not sales, such as cancellations, are filtered later during cleaning.
    """
    records = parse_exports(
        export_lines(discover_exports(spark, data_dir, settings.output_dir)),
        settings.date_format,
    )
    return records.filter(col("outcome") == REJECTED).select(
        "file_name", "raw_text", "reason"
    )
