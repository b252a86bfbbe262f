import os
from itertools import count
from pathlib import Path

import pytest

from chalkline.session import build_session
from chalkline.sources import files
from chalkline.sources.store import StoredTable
from chalkline.streaming.batches import MicroBatch
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import Stopped, write_tables

TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    # The tests run thousands of tiny stages that finish too quickly to benefit from the optimizing JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.unix.domain.socket.dir": "/tmp",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def stop_during_write(monkeypatch):
    """Inject a one-time failure into write number ``write_no`` to a table, just before rename number ``step``.

    Writes are numbered from 1, and the renames within a write from 0.
    """
    original_new_place = StoredTable._new_place
    original_rename = files.rename

    def inject_failure(table: str, write_no: int, step: int = 0) -> None:
        work_dir, rename_counters = f"/_work/{table}/", []

        def tracking_new_place(writer, folder):
            if folder == "drafts" and writer.path.endswith(f"/{table}"):
                rename_counters.append(count())
            return original_new_place(writer, folder)

        def failing_rename(spark, source, target):
            if (
                len(rename_counters) == write_no
                and work_dir in source + target
                and next(rename_counters[-1]) == step
            ):
                monkeypatch.setattr(files, "rename", original_rename)
                raise Stopped(table)
            original_rename(spark, source, target)

        monkeypatch.setattr(StoredTable, "_new_place", tracking_new_place)
        monkeypatch.setattr(files, "rename", failing_rename)

    return inject_failure


@pytest.fixture
def stop_after_batch(monkeypatch):
    """Inject a one-time stream failure after a micro-batch is written but before Spark commits it."""
    original_exit = MicroBatch.__exit__

    def inject_failure(number: int) -> None:
        def failing_exit(batch, *exc_info):
            original_exit(batch, *exc_info)
            if batch.number == number:
                monkeypatch.setattr(MicroBatch, "__exit__", original_exit)
                raise Stopped(batch.label)

        monkeypatch.setattr(MicroBatch, "__exit__", failing_exit)

    return inject_failure
