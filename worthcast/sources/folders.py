"""Distributed listing of drop folders, whose files are read on the executors.

Spark's file readers skip empty files and names that start with ``_`` or a dot. Every input file must be
accounted for, so folders are accessed through PyArrow file systems instead.
"""

from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.streaming import DataStreamReader

from worthcast.errors import InputError
from worthcast.execution import materialize, create_local_df, task_count
from worthcast.storage.files import resolve_arrow_path, exists, qualify_path

# Moved files keep their modification time, and by default a stream skips files over a week older than its newest file.
_MAX_FILE_AGE = "36500d"
_ENTRY_SCHEMA = "file_name string, size bigint, changed_at bigint"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {"file_name": pa.string(), "size": pa.int64(), "changed_at": pa.int64()}
)


def list_files(
    spark: SparkSession, folder: str, except_in: str | None = None
) -> DataFrame:
    """Recursively list the files in ``folder``, returning ``file_id``, ``file_name`` (the URI) and ``size``.

    The ID hashes the URI, size and modification time, so a file redelivered under the same name is treated as new.
    ``except_in`` excludes a subfolder, such as the job's own output.
    """
    if not exists(spark, folder):
        raise InputError(f"{folder} does not exist")
    skipped = (
        (resolve_arrow_path(qualify_path(spark, except_in))[1] + "/",)
        if except_in
        else ()
    )
    root = create_local_df(
        spark, [(qualify_path(spark, folder), None, None)], _ENTRY_SCHEMA
    )
    top_level = root.mapInArrow(
        partial(_expand_folders, recursive=False, skipped=skipped), _ENTRY_SCHEMA
    )
    repartitioned = top_level.repartition(
        spark.sparkContext.defaultParallelism, "file_name"
    )
    entries = repartitioned.mapInArrow(
        partial(_expand_folders, recursive=True, skipped=skipped), _ENTRY_SCHEMA
    )
    file_id = xxhash64(*entries.columns).alias("file_id")
    return materialize(
        entries.dropna(subset="size").select(file_id, "file_name", "size")
    )


def is_listing(df: DataFrame) -> bool:
    """Return whether ``df`` is a listing from ``list_files`` rather than a table of file contents."""
    return df.columns == ["file_id", "file_name", "size"]


def repartition_listing(listing: DataFrame) -> DataFrame:
    """Repartition a listing for parallel reads. The rows are small, but each represents a file to read."""
    return listing.repartition(task_count(listing.sparkSession), *listing.columns)


def _expand_folders(
    batches: Iterator[pa.RecordBatch], *, recursive: bool, skipped: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    """Replace each entry that has a null size with its child entries, or with its metadata if it is a file."""
    for batch in batches:
        yield batch.filter(batch["size"].is_valid())
        for uri in batch["file_name"].filter(batch["size"].is_null()).to_pylist():
            file_system, path = resolve_arrow_path(uri)
            info = file_system.get_file_info(path)
            file_infos = (
                [info]
                if info.is_file
                else file_system.get_file_info(FileSelector(path, recursive=recursive))
            )
            entries = [
                {
                    "file_name": uri + quote(item.path.removeprefix(path)),
                    "size": item.size,
                    "changed_at": item.mtime_ns,
                }
                for item in file_infos
                if item.type in (FileType.File, FileType.Directory)
                and not f"{item.path}/".startswith(skipped)
            ]
            yield pa.RecordBatch.from_pylist(entries, _ENTRY_ARROW_SCHEMA)


def file_stream(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a streaming file reader with an explicit schema."""
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
