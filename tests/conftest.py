import os
from functools import cache, partial
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests import awkward_data
from tripsieve.concurrency import run_concurrently
from tripsieve.operators import joins
from tripsieve.session import build_session
from tripsieve.sources.versions import VersionStore

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # The tests run many tiny jobs, for which the JVM's optimizing JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "2",
        # Use a time zone with DST to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tripsieve-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def no_broadcasts(configure, monkeypatch) -> None:
    """Disable size-based broadcasting so that joins are planned as if both sides were large."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)


@pytest.fixture
def stop_once(monkeypatch):
    """Return a function that simulates a job crash by failing the next version commit in the named directory."""

    def inject_failure(dir_name: str) -> None:
        original_commit = VersionStore.commit

        def failing_commit(store: VersionStore, *args) -> None:
            if not store.root.endswith(dir_name):
                return original_commit(store, *args)
            monkeypatch.setattr(VersionStore, "commit", original_commit)
            raise InterruptedError("stopped by the test")

        monkeypatch.setattr(VersionStore, "commit", failing_commit)

    return inject_failure


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_data.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward_data.write_empty_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the realistic, edge-case and empty dataset directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def results_by_folder(spark, medium_dir, awkward_dir, empty_dir):
    """Return a cached function that runs a query on all three datasets concurrently, as small jobs are mostly idle."""
    data_dirs = [medium_dir, awkward_dir, empty_dir]

    def run_query(query, data_dir: str) -> pa.Table:
        return query(spark, data_dir).toArrow()

    return cache(
        lambda query: dict(
            zip(
                data_dirs,
                run_concurrently(
                    spark, (partial(run_query, query, d) for d in data_dirs)
                ),
            )
        )
    )


@pytest.fixture
def result_of(results_by_folder, any_dir):
    """Return a function that looks up a query's result for ``any_dir``."""
    return lambda query: results_by_folder(query)[any_dir]
