"""Run streaming queries that write to a store from a streaming DataFrame or a watched folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from worthcast.config import Settings
from worthcast.execution import held, materialize
from worthcast.incremental.landing import find_changed_files
from worthcast.sources.folders import list_files
from worthcast.storage.merges import run_batch
from worthcast.storage.store import Changes, Store

BatchHandler = Callable[[Changes, DataFrame], object]


def start_stream(
    stream_df: DataFrame,
    store: Store,
    handler: BatchHandler,
    poll_seconds: int | None = None,
) -> StreamingQuery:
    """Start a query that commits each non-empty micro-batch to ``store`` as one batch.

    Spark replays interrupted micro-batches, so ``handler`` must be idempotent and skip rows it has already stored.
    Without ``poll_seconds``, the query stops after processing all available data.
    """

    def commit_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with held(batch_df):
            if not batch_df.isEmpty():
                run_batch(store, lambda changes: handler(changes, batch_df))

    return _start_query(stream_df, commit_batch, f"{store.root}/_stream", poll_seconds)


def watch_folder(
    folder: str, store: Store, handler: BatchHandler, settings: Settings
) -> StreamingQuery:
    """Poll ``folder`` on every trigger and process its new and changed files in batches.

    ``handler`` must record the files as ingested. Spark's built-in file source is not used because it processes each
    path only once and skips empty and underscore-prefixed files.
    """

    def process_changed_files(_trigger_df: DataFrame, _batch_id: int) -> None:
        listing = list_files(store.spark, folder, settings.output_dir)

        def get_next_files() -> DataFrame:
            changed_df = find_changed_files(store, listing)
            max_files = settings.files_per_batch
            return materialize(
                changed_df.orderBy("file_name").limit(max_files)
                if max_files
                else changed_df
            )

        while not (files_df := get_next_files()).isEmpty():
            run_batch(store, lambda changes: handler(changes, files_df))

    trigger_df = (
        store.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return _start_query(
        trigger_df, process_changed_files, f"{store.root}/_ticks", settings.poll_seconds
    )


def _start_query(
    stream_df: DataFrame,
    batch_func: Callable,
    checkpoint_path: str,
    poll_seconds: int | None,
) -> StreamingQuery:
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(batch_func)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )
