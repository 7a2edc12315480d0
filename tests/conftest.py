import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.awkward_tables import write_edge_case_tables
from touchline.operators.skew import GROUP_LIMIT_SETTING
from touchline.session import get_session
from touchline.sources.filesystem import FileSystem


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # The tests run many tiny queries, for which the optimising JIT compiler never pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A time zone with daylight saving exposes accidental use of timezone-aware timestamps.
            "spark.sql.session.timeZone": "America/New_York",
            # Fail on codegen compilation errors instead of falling back to slow interpreted execution.
            "spark.sql.codegen.fallback": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the generated tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def limit_groups(configure):
    """Lower the skew threshold so that groups above the given row count are too large for one task."""
    return lambda max_rows: configure(GROUP_LIMIT_SETTING, max_rows)


@pytest.fixture
def count_jobs(spark):
    """Return a function that counts the Spark jobs triggered by an action."""

    def count(action) -> int:
        scheduler = spark.sparkContext._jsc.sc().dagScheduler()
        jobs_before = scheduler.numTotalJobs()
        action()
        return scheduler.numTotalJobs() - jobs_before

    return count


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a context manager that fails a job after it writes a load to the named table, before the commit."""
    original_touch = FileSystem.touch

    @contextmanager
    def inject_commit_failure(table: str):
        def failing_touch(filesystem, path):
            if table in path:
                raise InterruptedError("stopped by the test")
            original_touch(filesystem, path)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(FileSystem, "touch", failing_touch)
            yield

    return inject_commit_failure
