"""A unified ledger of the lines from every sales channel, with row-level lineage."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from worthcast.execution import broadcast_if_small, materialize
from worthcast.operators.ordering import top_per_group
from worthcast.sources.schema import LINE_COLUMNS

CURRENT = "current"
SUPERSEDED = "superseded"
RESENT = "resent"


def correction_precedence() -> Column:
    """Return the sort key for corrections: ``issued_at``, then ``correction_id``. The highest takes precedence."""
    return struct("issued_at", "correction_id")


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each invoice."""
    return top_per_group(
        corrections, "invoice_no", [correction_precedence().desc()], 1, "place"
    ).drop("place")


def reissued_lines(latest_corrections: DataFrame) -> DataFrame:
    """Explode non-void corrections into their replacement lines, keeping the ``correction_id``."""
    header_columns = (
        "invoice_no",
        "invoice_date",
        "customer_id",
        "country",
        "correction_id",
    )
    return latest_corrections.filter("NOT is_void").select(
        *header_columns, inline(array_compact("new_lines"))
    )


def build_ledger(
    *,
    history: DataFrame,
    feed: DataFrame,
    corrections: DataFrame,
    workbooks: DataFrame,
    exports: DataFrame
) -> DataFrame:
    """Union all uncleaned lines, adding ``origin``, ``origin_ref`` (the source ID or file name) and ``status``.

    ``feed`` must be deduplicated, and ``workbooks`` must flag lines from a copy of an earlier file with ``is_resent``.
    History and feed lines are superseded if their invoice has a correction, regardless of when it was issued.
    """
    latest_corrections = materialize(get_latest_corrections(corrections))
    corrected_invoices = broadcast_if_small(
        latest_corrections.select("invoice_no", lit(SUPERSEDED).alias("status"))
    )
    channels = {
        "history": (
            history.join(corrected_invoices, "invoice_no", "left"),
            lit(None),
            "status",
        ),
        "feed": (
            feed.join(corrected_invoices, "invoice_no", "left"),
            col("line_id"),
            "status",
        ),
        "correction": (
            reissued_lines(latest_corrections),
            col("correction_id"),
            lit(None),
        ),
        "workbook": (workbooks, col("workbook_id"), when(col("is_resent"), RESENT)),
        "export": (exports, col("file_name"), lit(None)),
    }
    channel_dfs = [
        lines.select(
            lit(origin).alias("origin"),
            origin_ref.cast("string").alias("origin_ref"),
            *LINE_COLUMNS,
            coalesce(status, lit(CURRENT)).alias("status"),
        )
        for origin, (lines, origin_ref, status) in channels.items()
    ]
    return reduce(DataFrame.union, channel_dfs)


def current_lines(ledger: DataFrame) -> DataFrame:
    """Return the lines with status ``current``, from which customer value should be computed."""
    return ledger.filter(col("status") == CURRENT).select(*LINE_COLUMNS)
