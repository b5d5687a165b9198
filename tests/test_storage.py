"""Tests for the table store and scratch tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from tastemesh.operators.graph import connected_components
from tastemesh.sources.store import DELETED, TableStore
from tastemesh.sources.workspace import (
    CHECKPOINT_DIR,
    materialize,
    scratch_scope,
    shared_folder,
)
from tests.support import create_df, ratings, collect_tuples

KEYS = {"stock": ["item"]}


def create_stock_df(spark, *rows):
    return create_df(spark, rows, "item string, amount int")


def test_upserts_deletes_and_appends_are_visible_to_new_reader(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), KEYS)
    store.commit(
        {
            "stock": create_stock_df(spark, ("a", 1), ("b", 1)),
            "log": create_stock_df(spark, ("a", 1)),
        },
        day=1,
    )
    snapshot_df = store.read("stock")
    changes_df = create_stock_df(spark, ("a", 0), ("b", 2), ("c", 3)).withColumn(
        DELETED, F.col("amount") == 0
    )
    store.commit({"stock": changes_df, "log": create_stock_df(spark, ("a", 1))})
    store.commit({"stock": create_stock_df(spark, ("c", 4))})

    reader = TableStore(spark, str(tmp_path))
    assert sorted(collect_tuples(reader.read("stock"))) == [("b", 2), ("c", 4)]
    assert collect_tuples(reader.read("log")) == [("a", 1)] * 2
    assert reader.properties == {"day": 1}
    assert sorted(collect_tuples(snapshot_df)) == [("a", 1), ("b", 1)]


def test_failed_commit_leaves_all_tables_unchanged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), KEYS)
    store.commit({"stock": create_stock_df(spark, ("a", 1))})
    failing_df = spark.range(1).select(
        F.raise_error(F.lit("stopped")).cast("int").alias("amount")
    )
    with pytest.raises(Exception, match="stopped"):
        store.commit({"stock": create_stock_df(spark, ("a", 2)), "log": failing_df})

    reader = TableStore(spark, str(tmp_path))
    assert collect_tuples(reader.read("stock")) == [("a", 1)] and "log" not in reader
    reader.commit({"stock": create_stock_df(spark, ("a", 3))})
    assert collect_tuples(reader.read("stock")) == [("a", 3)]


def test_upserts_are_compacted_into_one_segment(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), KEYS, max_pieces=2)
    for amount in range(3):
        store.commit(
            {"stock": create_stock_df(spark, ("a", amount), (f"new{amount}", 0))}
        )
    stock_df = store.read("stock")
    assert len({Path(file).parent for file in stock_df.inputFiles()}) == 1
    assert sorted(collect_tuples(stock_df)) == [
        ("a", 2),
        ("new0", 0),
        ("new1", 0),
        ("new2", 0),
    ]


def test_appended_segments_are_compacted_by_generation(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), max_pieces=2)
    for amount in range(6):
        store.commit({"log": create_stock_df(spark, ("a", amount))})
    log_df = TableStore(spark, str(tmp_path)).read("log")
    assert len({Path(file).parent for file in log_df.inputFiles()}) == 2
    assert sorted(collect_tuples(log_df)) == [("a", amount) for amount in range(6)]


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    writer = TableStore(spark, str(tmp_path), KEYS)
    stale_writer = TableStore(spark, str(tmp_path), KEYS)
    writer.commit({"stock": create_stock_df(spark, ("a", 1))})
    with pytest.raises(FileExistsError):
        stale_writer.commit({"stock": create_stock_df(spark, ("a", 2))})


@pytest.fixture
def session(spark, tmp_path):
    """Return a session that uses the test's temporary directory as its checkpoint directory."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    shared_folder(new_session)
    new_session.conf.set(CHECKPOINT_DIR, str(tmp_path))
    return new_session


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    session, tmp_path
):
    def write_scratch_file():
        return Path(urlparse(materialize(session.range(1)).inputFiles()[0]).path)

    unscoped_file = write_scratch_file()
    with scratch_scope():
        scoped_file = write_scratch_file()
        assert scoped_file.is_relative_to(tmp_path) and scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
