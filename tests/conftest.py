from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tests.awkward import make_edge_case_tables
from tests.support import write_data_dir
from ticketlens import Store, build_session
from ticketlens.sources.files import FileSystem


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "2",
        # Fail on an implicit cross join in any step of a job.
        "spark.sql.crossJoin.enabled": "false",
        "spark.driver.memory": "3g",
        # The optimising JIT compiler (C2) costs more than it saves on jobs this short.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable partition coalescing and automatic broadcast joins so small inputs are processed like large ones."""
    configure(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def stopping_at(monkeypatch):
    """Return a context manager that injects and expects a failure just before a write to a table is committed."""

    @contextmanager
    def fail_before_commit(table: str, writes_allowed: int = 0) -> Iterator[None]:
        original_move = FileSystem.move
        remaining_writes = iter(range(writes_allowed))

        def move_or_fail(fs: FileSystem, source: str, target: str) -> None:
            if f"/{table}/" in target and next(remaining_writes, None) is None:
                raise InterruptedError("stopped by the test")
            original_move(fs, source, target)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(FileSystem, "move", move_or_fail)
            yield

    return fail_before_commit
