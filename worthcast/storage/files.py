"""Small-file I/O and directory listings on the file system configured for Spark."""

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI from ``qualify_path`` to a PyArrow file system and path for use in Python tasks."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names directly under ``folder``, or return an empty list if it does not exist."""
    file_system, hadoop_path = _locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size of ``folder`` in bytes, including subfolders."""
    file_system, hadoop_path = _locate(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def create_if_absent(spark: SparkSession, path: str) -> bool:
    """Create an empty file if none exists, and return whether this call created it."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.createNewFile(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    file_system, temp_path = _locate(spark, f"{path}.draft")
    overwrite_text(spark, f"{path}.draft", text)
    if not file_system.rename(temp_path, _locate(spark, path)[1]):
        raise OSError(f"could not create {path}")


def overwrite_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file in place. Not atomic: readers may see a partial write."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
