"""Read files as a stream, and replay stored tables through streaming jobs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemesh.sources.filesystem import StoragePath
from tastemesh.sources.lines import with_split_metadata
from tastemesh.sources.workspace import new_folder


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory, oldest first."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def read_text_stream(
    spark: SparkSession, path: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream a directory's raw text files as ``file, split_start, line``, oldest first."""
    return with_split_metadata(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(path)
    )


def replay_as_stream(df: DataFrame, order_by: str, batches: int = 3) -> DataFrame:
    """Replay a table as a stream of roughly ``batches`` micro-batches, for backfills.

    Earlier batches contain the lower values of ``order_by``.
    """
    spark = df.sparkSession
    landing_dir = new_folder(spark, "landing")
    percentiles = [n / batches for n in range(1, batches + 1)]
    upper_bounds = df.agg(F.percentile_approx(order_by, percentiles)).first()[0] or []
    above_bound_flags = (
        F.when(F.col(order_by) > bound, 1).otherwise(0) for bound in upper_bounds[:-1]
    )
    batch_index = sum(above_bound_flags, F.lit(0))
    for index in range(batches):
        df.where(batch_index == index).write.mode("append").parquet(landing_dir)
    num_files = sum(
        name.endswith(".parquet") for name in StoragePath(spark, landing_dir).children()
    )
    return read_parquet_stream(
        spark, landing_dir, df.schema, math.ceil(num_files / batches)
    )
