"""Test that large jobs clean up intermediate files and return the same rows when run in passes."""

import threading
import time
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tastemesh import settings
from tastemesh.sources.workspace import SHUFFLE_CLEANUP_ENABLED, materialize
from tests.support import ratings

SMALL_RATINGS = [(f"u{n % 7}", f"b{n % 5}", n % 4 + 1.0) for n in range(30)]


@pytest.fixture
def cramped(spark):
    """Return a session in which every table exceeds the per-pass size limit."""
    session = spark.newSession()
    session.conf.set(settings.MAX_BYTES_PER_PASS, "1")
    session.conf.set(settings.SHUFFLE_PARTITIONS, "2")
    return session


@pytest.fixture
def written(monkeypatch):
    """Record the columns of every DataFrame that the test writes to Parquet."""
    written_columns = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args):
        written_columns.append(writer._df.columns)
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return written_columns


def test_materialize_removes_shuffle_files_and_restores_config(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        paths = (Path(local_dir.getPath()) for local_dir in disk_manager.localDirs())
        return {file for path in paths for file in path.glob("*/shuffle_*.data")}

    files_before = list_shuffle_files()
    deadline = time.monotonic() + 10
    materialize(spark.range(1_000).repartition(3, "id"))
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert (
        not list_shuffle_files() - files_before
        and spark.conf.get(SHUFFLE_CLEANUP_ENABLED, None) is None
    )
