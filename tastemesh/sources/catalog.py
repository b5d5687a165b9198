"""Schemas and loaders for the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATINGS_SCHEMA = "seq bigint, user_id string, business_id string, stars double"
LINES_SCHEMA = "line_no bigint, line string"
FEED_SCHEMA = (
    "event_id bigint, user_id string, business_id string, stars double, "
    "rated_at timestamp_ntz, received_at timestamp_ntz"
)

SCHEMAS = {
    "train_ratings": RATINGS_SCHEMA,
    "validation_ratings": RATINGS_SCHEMA,
    "train_lines": LINES_SCHEMA,
    "validation_lines": LINES_SCHEMA,
    "pair_lines": LINES_SCHEMA,
    "rating_feed": FEED_SCHEMA,
}


def get_table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training ratings. A higher ``seq`` means a more recent rating."""
    return load_table(spark, data_dir, "train_ratings")


def validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the held-out ratings: the pairs to predict and their ground-truth stars."""
    return load_table(spark, data_dir, "validation_ratings")


def load_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed of new rating events. Rows with the same ``event_id`` are duplicates."""
    return load_table(spark, data_dir, "rating_feed")
