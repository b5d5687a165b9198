"""Base class and helpers for streaming jobs with exactly-once output."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastemesh.settings import SHUFFLE_PARTITIONS, get_fanout_partitions
from tastemesh.sources.store import TableStore
from tastemesh.sources.workspace import materialize, scratch_scope

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class StreamJob(ABC):
    """Applies a stream's micro-batches to the tables in one :class:`TableStore`.

    A batch's changes and its ID are committed atomically. When Spark replays the last batch after
    a restart, it is applied only if it has not already been committed.
    """

    keys: ClassVar[Mapping[str, Sequence[str]]] = {}

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.store = TableStore(spark, store_dir, self.keys)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations, including stateful ones, that precede ``foreachBatch``."""
        return stream

    @abstractmethod
    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        """Return the changes to commit for a micro-batch, keyed by table name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's main table as of the latest commit."""

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the query, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream)
            .writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", f"{self.store.folder}/_progress")
        )
        with _use_state_store_defaults(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all currently available data, stop, and return :meth:`read`."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.read()

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = self.store.properties.get("last_batch", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"the stream's progress in {self.store.folder} is behind its tables"
            )
        with scratch_scope():
            # Evaluate even an already committed batch, or Spark's state store would fall behind.
            materialized_df = materialize(batch_df, reader=self.spark)
            if batch_id > last_batch_id:
                self.store.commit(self.changes(materialized_df), last_batch=batch_id)


def deduplicate_events(events: DataFrame, dedup_ttl: str | None = None) -> DataFrame:
    """Deduplicate a stream by ``event_id`` without dropping late events.

    IDs stay in state indefinitely or, given a ``dedup_ttl`` such as ``"30 days"``, for that long
    after they are first seen. The watermark uses processing time, so no event counts as late.
    """
    if dedup_ttl is None:
        return events.dropDuplicates(["event_id"])
    watermarked_df = events.withColumn("_seen_at", F.current_timestamp()).withWatermark(
        "_seen_at", dedup_ttl
    )
    return watermarked_df.dropDuplicatesWithinWatermark(["event_id"]).drop("_seen_at")


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Default to off-heap RocksDB state and fan-out partitioning for queries started in the block.

    Explicit session settings take precedence.
    """
    defaults = {
        _STATE_PROVIDER: _ROCKSDB,
        SHUFFLE_PARTITIONS: get_fanout_partitions(spark),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
