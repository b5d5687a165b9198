"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Results that are read more than once, or reused across iterations, are written under
``spark.checkpoint.dir``. They then survive executor loss, and Spark plans downstream joins from
their actual size instead of an estimate. Their shuffle files are removed once the write finishes.
"""

from __future__ import annotations

import tempfile
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tastemesh.settings import is_local
from tastemesh.sources.filesystem import StoragePath

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_ENABLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_tables: ContextVar[list[StoragePath] | None] = ContextVar(
    "scoped_tables", default=None
)
_running_writes: Counter[SparkSession] = Counter()
_writes_lock = Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tastemesh-"))
    return configured_dir or sc.getCheckpointDir()


def new_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/tastemesh/{name}-{uuid4().hex}"


def write_parquet(
    rows: DataFrame, path: str, mode: str = "errorifexists", compact: bool = True
) -> None:
    """Write ``rows`` as Parquet and clean up the query's shuffle files.

    ``compact`` enables Zstandard compression, which unlike Snappy also compresses random IDs.
    """
    writer = rows.write.mode(mode)
    with _enable_shuffle_cleanup(rows.sparkSession):
        (writer.option("compression", "zstd") if compact else writer).parquet(path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark remove shuffle files when a query ends, without waiting for garbage collection.

    The option is enabled only during table writes. An explicit session setting takes precedence.
    """
    with _writes_lock:
        if (
            owns_setting := spark in _running_writes
            or spark.conf.get(SHUFFLE_CLEANUP_ENABLED, None) is None
        ):
            spark.conf.set(SHUFFLE_CLEANUP_ENABLED, "true")
            _running_writes[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _writes_lock:
                _running_writes[spark] -= 1
                if not _running_writes[spark]:
                    del _running_writes[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP_ENABLED)


def write_table(rows: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``rows`` as Parquet and return the written table."""
    write_parquet(rows, path, mode)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, reader: SparkSession | None = None, compact: bool = False
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back with ``reader`` (default: same session).

    The table is deleted when the enclosing :func:`scratch_scope` or the application exits.
    """
    return _write_scratch(
        rows, reader or rows.sparkSession, _scoped_tables.get(), compact
    )[0]


class IterationCheckpoint:
    """A rolling checkpoint for a loop, owned by the scratch scope in which it was created."""

    def __init__(self, compact: bool = False) -> None:
        self._scope = _scoped_tables.get()
        self._compact = compact
        self._location: StoragePath | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """:func:`materialize` ``rows``, then delete the previous checkpoint."""
        previous_location = self._location
        df, self._location = _write_scratch(
            rows, rows.sparkSession, self._scope, self._compact
        )
        if previous_location:
            previous_location.delete()
        return df


def _write_scratch(
    rows: DataFrame,
    reader: SparkSession,
    scoped_paths: list[StoragePath] | None,
    compact: bool = False,
) -> tuple[DataFrame, StoragePath]:
    path = new_folder(reader, "scratch/table")
    write_parquet(rows, path, compact=compact)
    location = StoragePath(reader, path)
    if scoped_paths is None:
        location.delete_on_exit()
    else:
        scoped_paths.append(location)
    return reader.read.schema(rows.schema).parquet(path), location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables created in the block. Write results out before then."""
    scoped_paths: list[StoragePath] = []
    token = _scoped_tables.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for path in scoped_paths:
            path.delete()


def materialize_and_clean_up(compute: Callable[[], DataFrame]) -> DataFrame:
    """:func:`materialize` the result of ``compute`` and delete its intermediate scratch tables."""
    checkpoint = IterationCheckpoint()
    with scratch_scope():
        return checkpoint.replace(compute())
