"""Queries that prepare and profile the rating matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemesh.functions.ratings import PAIR, has_ids, is_valid_rating
from tastemesh.jobs.refresh import IdDictionary
from tastemesh.operators import dictionary, graph, prepare, profile
from tastemesh.sources.catalog import load_rating_feed, train, validation
from tastemesh.sources.workspace import materialize, new_folder


def id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a dictionary that maps each user and business ID to a dense integer code."""
    dictionary_store = IdDictionary(spark, new_folder(spark, "id_dictionary"))
    dictionary_store.build(train(spark, data_dir))
    return dictionary_store.read()


def encode_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid training ratings with dictionary-encoded IDs."""
    ratings = train(spark, data_dir).where(is_valid_rating())
    encoded = dictionary.encode_ids(ratings, id_dictionary(spark, data_dir))
    return encoded.select("seq", "user_code", "business_code", "stars")


def decode_validation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the validation pairs with the training dictionary, then decode them back to IDs."""
    id_mapping = id_dictionary(spark, data_dir)
    pairs = validation(spark, data_dir).where(has_ids()).select("seq", *PAIR)
    decoded = dictionary.decode_ids(
        materialize(dictionary.encode_ids(pairs, id_mapping)), id_mapping
    )
    return decoded.select("seq", "user_code", "business_code", *PAIR)


def interaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training rows for each user-business pair."""
    return prepare.interaction_counts(train(spark, data_dir))


def business_rater_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's sorted raters, in pages of 1,000 to bound the row size."""
    pages = prepare.group_members(train(spark, data_dir), "business_id", "user_id")
    return pages.withColumnsRenamed(
        {"members": "user_ids", "member_count": "rater_count"}
    )


def user_rating_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rated businesses in rating order, including duplicates."""
    return prepare.rating_histories(train(spark, data_dir))


def user_history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user rating histories in pages of 1,000, for histories too large for one row."""
    pages = prepare.group_members(
        train(spark, data_dir), "user_id", "business_id", order_by="seq"
    )
    return pages.withColumnsRenamed(
        {"members": "business_ids", "member_count": "row_count"}
    )


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid rating for each training pair."""
    return prepare.latest_ratings(train(spark, data_dir))


def cold_start_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cold-start validation pairs and whether each user, business and pair is in training."""
    return prepare.split_cold_start(validation(spark, data_dir), train(spark, data_dir))


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum and mean of each user's latest ratings."""
    return prepare.user_means(train(spark, data_dir))


def business_rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's rating count, sum and mean over all valid rows."""
    return prepare.rating_totals(train(spark, data_dir), "business_id")


def matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact size and density of the training and validation matrices."""
    summaries = {
        "train": profile.matrix_summary(train(spark, data_dir)),
        "validation": profile.matrix_summary(validation(spark, data_dir)),
    }
    return profile.union_with_labels(summaries, "dataset")


def approx_matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users, businesses and pairs in each source, to size a run cheaply."""
    sources = {
        "train": train(spark, data_dir),
        "validation": validation(spark, data_dir),
        "feed": load_rating_feed(spark, data_dir),
    }
    return profile.approx_matrix_summary(sources)


def degree_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user and business degree distributions and the resulting co-rating pair counts."""
    return profile.degree_profile(train(spark, data_dir))


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users and businesses in the k-core (k=5) of the rating graph."""
    return graph.compute_k_core(train(spark, data_dir), k=5)
