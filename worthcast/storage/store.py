"""Parquet tables updated in atomic, multi-table batches.

Each batch writes only its new files, into its own release. The release's marker file is a manifest of the existing
and new folders that make up each table after the commit. A store supports only one writer at a time.
"""

import posixpath
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from worthcast.errors import ConcurrentWriteError
from worthcast.execution import create_local_df
from worthcast.storage import files
from worthcast.storage.releases import DEPENDENCIES_KEY, Release, find_release, publish

# Spark's placeholder for a null partition value in folder names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_KEY_BUCKETS = 8
_BULK_SLICES = 16


@dataclass(frozen=True)
class Partitioning:
    """Hive-style ``<name>=<value>`` partitioning on a date, number or simple string derived from each row."""

    name: str
    value: Callable[[], Column]

    def summarize(self, rows: DataFrame, *aggregates: Column) -> dict[str, list]:
        """Aggregate ``rows`` by partition and return the results keyed by partition value."""
        stats_df = rows.groupBy(self.value().alias("value")).agg(
            count("*"), *aggregates
        )
        string_keyed_df = stats_df.withColumn("value", col("value").cast("string"))
        return {
            value or _NULL_PARTITION: agg_values
            for value, _, *agg_values in string_keyed_df.collect()
        }


UNPARTITIONED = Partitioning("_whole", lambda: lit(0))


def partition_by_hash(*key_cols: str) -> Partitioning:
    """Return a partitioning that hashes ``key_cols`` into a fixed number of evenly sized buckets."""
    return Partitioning(
        "bucket", lambda: pmod(xxhash64(concat_ws("/", *key_cols)), _KEY_BUCKETS)
    )


@dataclass(frozen=True)
class Table:
    """Definition of a stored table. Its files are sorted by ``key``."""

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partitioning: Partitioning | None = None


def partition_of(folder: str) -> str:
    """Return the partition value from a table folder's name, or an empty string if the table is unpartitioned."""
    return posixpath.basename(folder).partition("=")[2]


class Store:
    """Snapshot of the tables under a root folder as of the last committed batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._release = find_release(spark, root)

    @property
    def batches(self) -> list[str]:
        """The names of committed batches, oldest first. Unnamed batches are omitted."""
        return self._release.notes.get("batches", []) if self._release else []

    @property
    def _tables(self) -> dict[str, list[str]]:
        return self._release.notes.get("tables", {}) if self._release else {}

    def holds(self, table: Table) -> bool:
        """Return whether any committed batch has written to ``table``."""
        return table.name in self._tables

    def folders(
        self, table: Table, partitions: Iterable[str] | None = None
    ) -> list[str]:
        """List a table's folders relative to the root, oldest first, optionally limited to ``partitions``."""
        return _prune_folders(self._tables.get(table.name, []), partitions)

    def read(self, table: Table, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to ``partitions``. The result is empty if the table was never written."""
        return self.read_folders(table, self.folders(table, partitions))

    def read_folders(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Read the given folders of a table."""
        if not folders:
            return create_local_df(self.spark, [], table.schema)
        return self.spark.read.schema(table.schema).parquet(
            *[f"{self.root}/{folder}" for folder in folders]
        )

    @contextmanager
    def batch(self, name: str | None = None) -> Iterator["Changes"]:
        """Stage changes and commit them atomically when the block exits. ``read`` does not see uncommitted changes."""
        with publish(self.spark, self.root) as release:
            changes = Changes(self, release)
            yield changes
            if find_release(self.spark, self.root) != self._release:
                raise ConcurrentWriteError(f"another job has changed {self.root}")
            manifest = self._tables | {
                table.name: folders for table, folders in changes.folders.items()
            }
            release.notes.update(
                batches=self.batches + ([name] if name else []), tables=manifest
            )
            release.notes[DEPENDENCIES_KEY] = sorted(
                {
                    folder.split("/")[0]
                    for folders in manifest.values()
                    for folder in folders
                }
            )
        self._release = release


class Changes:
    """Staged writes of an uncommitted batch, at most one per table.

    ``folders`` maps each written table to the folders it will consist of after the commit.
    """

    def __init__(self, store: Store, release: Release):
        self.store = store
        self.release = release
        self.folders: dict[Table, list[str]] = {}
        self._written: dict[Table, list[str]] = {}

    def append(
        self,
        table: Table,
        rows: DataFrame,
        *,
        in_place: bool = False,
        slice_by: str | None = None,
    ) -> DataFrame:
        """Append ``rows`` and return them as read back by ``added``.

        Rows are rebalanced by partition to produce a few large files regardless of the number of input tasks.
        ``in_place`` skips that shuffle and the sort for an unpartitioned table. For a partitioned table, Spark would
        still sort each task's entire input.

        Adaptive query execution splits a large partition into tasks of the advisory size, but never splits a single
        map task's shuffle block. Bulk loads should therefore set ``slice_by`` to a high-cardinality column, which
        salts the shuffle key to split those blocks.
        """
        return self.replace(table, [], rows, in_place=in_place, slice_by=slice_by)

    def replace(
        self,
        table: Table,
        folders: Iterable[str],
        rows: DataFrame,
        *,
        in_place: bool = False,
        slice_by: str | None = None,
    ) -> DataFrame:
        """Remove ``folders`` from the table's manifest and ``append`` rows. Other folders are left untouched."""
        self._written[table] = self._write(table, rows, in_place, slice_by)
        self.folders[table] = (
            sorted(set(self.store.folders(table)).difference(folders))
            + self._written[table]
        )
        return self.added(table)

    def added(self, table: Table, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read back the rows this batch wrote to ``table``, so that downstream steps do not recompute them."""
        return self.store.read_folders(
            table, _prune_folders(self._written[table], partitions)
        )

    def _write(
        self, table: Table, rows: DataFrame, in_place: bool, slice_by: str | None
    ) -> list[str]:
        path = self.release.path(table.name)
        relative_path = f"{self.release.name}/{table.name}"
        columns = [
            col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(table.schema)
        ]
        partitioning = table.partitioning or UNPARTITIONED
        rows = rows.select(*columns, partitioning.value().alias(partitioning.name))
        if slice_by:
            salted_df = rows.withColumn(
                "_slice", pmod(xxhash64(slice_by), _BULK_SLICES)
            )
            rows = salted_df.hint("rebalance", partitioning.name, "_slice").drop(
                "_slice"
            )
        elif not in_place:
            rows = rows.hint("rebalance", partitioning.name).sortWithinPartitions(
                partitioning.name, *table.key
            )
        if table.partitioning is None:
            rows.drop(partitioning.name).write.parquet(path)
            return [relative_path]
        rows.write.parquet(path, partitionBy=partitioning.name)
        return sorted(
            f"{relative_path}/{name}"
            for name in files.list_names(self.store.spark, path)
            if partition_of(name)
        )


def _prune_folders(folders: list[str], partitions: Iterable[str] | None) -> list[str]:
    """Return the folders that may contain rows of ``partitions``. Unpartitioned folders are always included."""
    if partitions is None:
        return folders
    selected_partitions = {*partitions, ""}
    return [folder for folder in folders if partition_of(folder) in selected_partitions]
