"""Tuning parameters, read from the Spark session config so they can be set with ``--conf``.

They control how work is partitioned across tasks. None of them drops or caps rows.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MAX_JOIN_KEY_ROWS = "spark.tastemesh.crowdRows"
MAX_GROUP_ROWS = "spark.tastemesh.groupRows"
MAX_DUPLICATE_SETS = "spark.tastemesh.copySets"
BLOCK_ROWS = "spark.tastemesh.blockRows"
MAX_BYTES_PER_PASS = "spark.tastemesh.passBytes"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def get_max_join_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a join key is treated as skewed and split across tasks."""
    return _get_positive_int(spark, MAX_JOIN_KEY_ROWS, 1_000)


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is ranked in chunks."""
    return _get_positive_int(spark, MAX_GROUP_ROWS, 50_000)


def get_max_duplicate_sets(spark: SparkSession) -> int:
    """Return the number of identical sets above which only one representative is searched."""
    return _get_positive_int(spark, MAX_DUPLICATE_SETS, 100)


def get_block_rows(spark: SparkSession) -> int:
    """Return the number of ratings per task when training a factor model or finding co-raters."""
    return _get_positive_int(spark, BLOCK_ROWS, 1_000_000)


def get_max_bytes_per_pass(spark: SparkSession) -> int:
    """Return the on-disk input size above which work is split into passes to limit peak disk use."""
    return _get_positive_int(spark, MAX_BYTES_PER_PASS, 16 << 20)


def get_fanout_partitions(spark: SparkSession) -> int:
    """Return the partition count for fan-out stages, whose input size does not predict their cost."""
    cores = spark.sparkContext.defaultParallelism
    # Cluster executors may still be starting, so default to at least Spark's standard 200 partitions.
    return _get_positive_int(
        spark, SHUFFLE_PARTITIONS, cores if is_local(spark) else max(cores, 200)
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def _get_positive_int(spark: SparkSession, key: str, default: int) -> int:
    value = int(spark.conf.get(key, str(default)))
    if value < 1:
        raise ValueError(f"{key} must be at least 1, not {value}")
    return value
