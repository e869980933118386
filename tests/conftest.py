"""Shared fixtures for the SparkSession and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import hypothesis
import pytest

from tests import awkward_shop
from worthcast import Settings
from worthcast.plans.catalog import discover_jobs
from worthcast.session import build_session
from worthcast.storage.store import Store

hypothesis.settings.register_profile(
    "spark", max_examples=8, deadline=None, database=None, derandomize=True
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local SparkSession in a time zone with daylight saving time, to expose time zone dependencies."""
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def settings(tmp_path) -> Settings:
    """Default settings with a per-test output directory."""
    return Settings(output_dir=str(tmp_path / "output"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return awkward_shop.write_shop_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def started_jobs(request, spark):
    """Submit a job for each test in the module and yield futures of ``(columns, rows)``, keyed by ``(shop, name)``.

    ``shop`` is the data directory fixture and ``name`` is the job. Spark scheduling overhead dominates on small
    inputs, so a few batch jobs run concurrently. Streaming jobs run sequentially and read one file per micro-batch.
    """

    def run_job(name: str, data_dir: str) -> tuple[list[str], list]:
        result = discover_jobs()[name](spark, data_dir, Settings(files_per_batch=1))
        return result.columns, result.collect()

    batch_pool = ThreadPoolExecutor(3)
    stream_pool = ThreadPoolExecutor(1)
    futures = {}
    for test in request.session.items:
        if test.module is request.module:
            data_fixture, name = (
                test.callspec.params["shop"],
                test.callspec.params["name"],
            )
            pool = stream_pool if name.startswith("stream_") else batch_pool
            futures[data_fixture, name] = pool.submit(
                run_job, name, request.getfixturevalue(data_fixture)
            )
    yield futures
    for pool in (batch_pool, stream_pool):
        pool.shutdown(cancel_futures=True)
