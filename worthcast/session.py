"""Spark session setup, shared scratch paths and per-task memory estimation."""

import re
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

from worthcast.errors import SettingsError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_MEGABYTES = {"k": 2**-10, "": 1, "m": 1, "g": 2**10, "t": 2**20}
_SESSION_DEFAULTS = {
    "spark.app.name": "worthcast",
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master and resource sizing are left to ``options`` and spark-submit."""
    return SparkSession.builder.config(
        map={**_SESSION_DEFAULTS, **(options or {})}
    ).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and use it as the checkpoint directory if none is set.

    Only local sessions may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise SettingsError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="worthcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{shared_folder(spark)}/worthcast-{uuid.uuid4().hex}"


def task_memory_mb(spark: SparkSession) -> float:
    """Estimate memory per task in MB from the session config, as executor heap size divided by cores."""
    if spark.sparkContext.master.partition("[")[0] == "local":
        heap = spark.conf.get("spark.driver.memory", "1g")
        cores = spark.sparkContext.defaultParallelism
    else:
        heap = spark.conf.get("spark.executor.memory", "1g")
        cores = int(spark.conf.get("spark.executor.cores", "1"))
    amount, unit = re.match(r"(\d+)([kmgt]?)", heap.strip().lower()).groups()
    return int(amount) * _MEGABYTES[unit] / cores
