"""Streaming jobs that clean and store invoice lines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from worthcast.config import DEFAULTS, Settings
from worthcast.functions.money import MONEY_TYPE
from worthcast.incremental.intake import BY_SENT_WEEK
from worthcast.incremental.landing import add_workbooks, drop_replaced_versions
from worthcast.operators.cleaning import clean_lines
from worthcast.sources.feed import FEED_SCHEMA
from worthcast.sources.schema import LINE_SCHEMA
from worthcast.sources.tables import has_table, stream_table
from worthcast.sources.workbooks import WORKBOOK_SCHEMA, WORKBOOK_TABLE
from worthcast.storage.merges import insert_new
from worthcast.storage.store import Changes, Store, Table
from worthcast.streaming.runner import start_stream, watch_folder

CLEAN_FEED_LINES = Table(
    "clean_feed_lines",
    f"{FEED_SCHEMA}, revenue {MONEY_TYPE}",
    ("line_id",),
    BY_SENT_WEEK,
)
CLEAN_WORKBOOK_LINES = Table(
    "clean_workbook_lines",
    f"workbook_id bigint, row_no int, {LINE_SCHEMA}, revenue {MONEY_TYPE}",
)


def store_clean_feed(
    feed_df: DataFrame, store: Store, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Append clean feed lines to ``CLEAN_FEED_LINES``, deduplicated by ``line_id``."""

    def process_batch(changes: Changes, batch_df: DataFrame) -> None:
        insert_new(changes, CLEAN_FEED_LINES, batch_df)

    clean_df = clean_lines(feed_df, settings.cancellation_prefix)
    return start_stream(clean_df, store, process_batch, settings.poll_seconds)


def store_clean_workbooks(
    folder: str, store: Store, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Ingest each new workbook once, quarantine invalid data, and append clean lines to ``CLEAN_WORKBOOK_LINES``.

    Workbooks are read from the workbook table in ``folder`` if there is one, and otherwise from the folder's files.
    """

    def process_batch(changes: Changes, batch_df: DataFrame) -> None:
        lines_df = add_workbooks(changes, batch_df, settings.date_format)
        changes.append(
            CLEAN_WORKBOOK_LINES,
            clean_lines(lines_df, settings.cancellation_prefix),
            in_place=True,
        )

    if not has_table(store.spark, folder, WORKBOOK_TABLE):
        return watch_folder(folder, store, process_batch, settings)
    workbooks_df = stream_table(
        store.spark, folder, WORKBOOK_TABLE, WORKBOOK_SCHEMA, settings.files_per_batch
    )
    return start_stream(workbooks_df, store, process_batch, settings.poll_seconds)


def read_clean_workbook_lines(store: Store) -> DataFrame:
    """Read the lines written by ``store_clean_workbooks``, excluding those from superseded file versions."""
    return drop_replaced_versions(
        store, store.read(CLEAN_WORKBOOK_LINES), "workbook_id"
    )
