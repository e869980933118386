"""Inserts and upserts whose I/O scales with batch size rather than table size.

Tables that support upserts have a ``revision`` column and are merge-on-read. An upsert appends only the changed
rows, readers keep the highest revision per key, and ``compact`` periodically drops older revisions.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number

from worthcast.execution import (
    RowCounts,
    split_large_partitions,
    is_auto_broadcast,
    row_number_in_partition,
)
from worthcast.storage import files
from worthcast.storage.store import UNPARTITIONED, Changes, Store, Table, partition_of

REVISION = "revision"
MAX_FOLDERS_PER_PARTITION = 64

_MAX_KEY_RANGES = 32

# Maps each partition to the min and max of the leading key column.
KeyRanges = dict[str, list]


def run_batch(
    store: Store, apply_changes: Callable[[Changes], object], name: str | None = None
) -> None:
    """Run ``apply_changes`` as one batch and compact the tables it wrote. Skip a named batch if already committed."""
    if name in store.batches:
        return
    with store.batch(name) as changes:
        apply_changes(changes)
    for table in changes.folders:
        compact(store, table, MAX_FOLDERS_PER_PARTITION)


def insert_new(
    changes: Changes, table: Table, rows: DataFrame, *, has_copies: bool = True
) -> DataFrame:
    """Insert and return one row for each key not already in the table. ``rows`` is evaluated several times.

    Pass ``has_copies=False`` to skip deduplication when ``rows`` is already unique by key.
    """
    store, key_cols = changes.store, list(table.key)
    # Deduplication sorts each task's whole input, which is many times its compressed size. Key-only rows are hashed.
    needs_sort = has_copies and set(rows.columns) != set(key_cols)
    key_ranges, row_counts = (
        _compute_batch_stats(table, rows)
        if needs_sort and store.folders(table)
        else (None, None)
    )
    split_df = (
        split_large_partitions(rows, key_cols, row_counts) if needs_sort else rows
    )
    deduped_df = split_df.dropDuplicates(key_cols) if has_copies else rows
    return changes.append(
        table,
        deduped_df.join(
            lookup_by_keys(store, table, rows, key_ranges, exact=False),
            key_cols,
            "left_anti",
        ),
    )


def lookup_by_keys(
    store: Store,
    table: Table,
    among: DataFrame,
    key_ranges: KeyRanges | None = None,
    *,
    exact: bool = True,
) -> DataFrame:
    """Return the stored rows whose key occurs in ``among``. Rows with the same key must map to the same partition.

    Only the partitions of ``among`` are scanned, and its key ranges are pushed down to their sorted files.
    Passing precomputed ``key_ranges`` saves a pass over ``among``. Callers that join on the key anyway can save
    another with ``exact=False``, which may also return other stored rows within the ranges.
    """
    if not store.folders(table):
        return store.read(table)
    key_cols = list(table.key)
    leading_key = col(table.key[0])
    if key_ranges is None:
        key_ranges = (table.partitioning or UNPARTITIONED).summarize(
            among, F.min(leading_key), F.max(leading_key)
        )
    bounds = sorted(
        key_range for key_range in key_ranges.values() if None not in key_range
    )
    if len(bounds) > _MAX_KEY_RANGES:
        bounds = [(bounds[0][0], max(max_key for _, max_key in bounds))]
    in_range = reduce(
        or_, (leading_key.between(*key_range) for key_range in bounds), lit(False)
    )
    stored_df = store.read(table, key_ranges).filter(in_range)
    keys_df = among.select(key_cols).distinct()
    # Filtering stored rows to the batch's keys first lets a small batch be joined without shuffling the table.
    return (
        stored_df.join(keys_df, key_cols, "left_semi")
        if exact or is_auto_broadcast(keys_df)
        else stored_df
    )


def upsert(changes: Changes, table: Table, rows: DataFrame) -> DataFrame:
    """Write ``rows`` as the latest revision of their keys and return them. ``rows`` must be unique by key."""
    return changes.append(
        table, rows.withColumn(REVISION, lit(changes.release.number))
    ).drop(REVISION)


def read_current_rows(
    store: Store, table: Table, among: DataFrame | None = None
) -> DataFrame:
    """Return the latest row for each key, optionally limited to the keys in ``among``."""
    stored_df = (
        store.read(table) if among is None else lookup_by_keys(store, table, among)
    )
    return _get_latest_revisions(stored_df, table).drop(REVISION)


def upsert_aggregates(
    changes: Changes,
    table: Table,
    increments_df: DataFrame,
    folds: Mapping[str, Callable[[str], Column]],
    among: DataFrame | None = None,
) -> DataFrame:
    """Merge ``increments_df`` into the running aggregates and return the upserted rows.

    ``folds`` maps each column to its aggregate function. ``among`` is an optional DataFrame that has the same keys
    as ``increments_df`` but is cheaper to evaluate.
    """
    current_df = read_current_rows(
        changes.store, table, among=increments_df if among is None else among
    )
    combined_df = increments_df.select(*table.key, *folds).unionByName(current_df)
    totals_df = combined_df.groupBy(*table.key).agg(
        *[agg_func(name).alias(name) for name, agg_func in folds.items()]
    )
    return upsert(changes, table, totals_df)


def compact(store: Store, table: Table, max_folders: int) -> None:
    """Merge the small folders in each partition that has more than ``max_folders`` folders."""
    partitions = [
        list(group)
        for _, group in groupby(
            sorted(store.folders(table), key=partition_of), partition_of
        )
    ]
    small_folders = [
        folder
        for folders in partitions
        if len(folders) > max_folders
        for folder in _select_folders_to_compact(store, folders)
    ]
    if small_folders:
        df = store.read_folders(table, small_folders)
        with store.batch() as changes:
            changes.replace(
                table,
                small_folders,
                _get_latest_revisions(df, table) if REVISION in df.columns else df,
            )


def _compute_batch_stats(table: Table, rows: DataFrame) -> tuple[KeyRanges, RowCounts]:
    """Compute the key range per table partition and the row counts of ``rows`` in a single pass."""
    leading_key = col(table.key[0])
    numbered_df = rows.withColumn("_row", row_number_in_partition())
    aggregates = F.min(leading_key), F.max(leading_key), count("*"), F.max("_row")
    stats = (table.partitioning or UNPARTITIONED).summarize(numbered_df, *aggregates)
    key_ranges = {
        partition: [min_key, max_key]
        for partition, (min_key, max_key, _, _) in stats.items()
    }
    total_rows = sum(row_count for _, _, row_count, _ in stats.values())
    return key_ranges, RowCounts(
        total_rows, max((max_row_no for *_, max_row_no in stats.values()), default=0)
    )


def _select_folders_to_compact(store: Store, folders: list[str]) -> list[str]:
    """Return all but the oldest folders that are each larger than all newer ones combined.

    This limits write amplification: small batches never trigger a rewrite of the bulk of the data.
    """
    sizes = [
        files.get_folder_size(store.spark, f"{store.root}/{folder}")
        for folder in folders
    ]
    start_index = 0
    while start_index < len(folders) and sizes[start_index] > sum(
        sizes[start_index + 1 :]
    ):
        start_index += 1
    return folders[start_index:]


def _get_latest_revisions(rows: DataFrame, table: Table) -> DataFrame:
    revision_rank = row_number().over(
        Window.partitionBy(*table.key).orderBy(desc(REVISION))
    )
    return rows.withColumn("_age", revision_rank).filter(col("_age") == 1).drop("_age")
