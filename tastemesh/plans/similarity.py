"""Similarity queries for businesses and users."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.functions.sketches import Banding
from tastemesh.operators import evaluation
from tastemesh.operators.similarity import (
    exact,
    groups,
    lsh,
    nearest,
    thresholds,
    tuning,
)
from tastemesh.operators.similarity.family import build_set_edges, verify_jaccard
from tastemesh.sources.catalog import (
    load_rating_feed,
    get_table_path,
    train,
    validation,
)
from tastemesh.sources.csv_output import write_similar_pairs
from tastemesh.sources.lines import read_pairs
from tastemesh.sources.store import TableStore
from tastemesh.sources.workspace import materialize, new_folder, write_table

# Exclude users who rated only one business: they carry no preference signal and match trivially.
_USER_SET_OPTIONS = {
    "set_column": "user_id",
    "member_column": "business_id",
    "min_size": 2,
}


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 120-value MinHash signature of each business's rater set."""
    return lsh.minhash_signatures(train(spark, data_dir)).withColumnRenamed(
        "size", "rater_count"
    )


def lsh_band_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each business's 40 LSH bucket keys, with the hash settings needed to probe them."""
    return _store_band_index(spark, data_dir).read("bands")


def probe_band_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the feed's new businesses in the stored LSH index to find candidate relistings."""
    store = _store_band_index(spark, data_dir)
    index = store.read("bands")
    banding = Banding(**store.properties["banding"])
    signatures = lsh.minhash_signatures(load_rating_feed(spark, data_dir), banding)
    new_signatures = signatures.join(
        index.where("band = 0"), "business_id", "left_anti"
    )
    candidates = lsh.probe_index(index, new_signatures, banding)
    return candidates.toDF("new_business_id", "old_business_id", "shared_bands")


def lsh_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LSH buckets in each band that contain two or more businesses."""
    return lsh.lsh_buckets(lsh.minhash_signatures(train(spark, data_dir))).select(
        "band",
        F.col("members")[0].alias("first_business_id"),
        "bucket_size",
        F.col("members").alias("business_ids"),
    )


def lsh_bucket_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return LSH bucket members in pages of 1,000, for buckets too large for one row."""
    pages = lsh.bucket_pages(lsh.minhash_signatures(train(spark, data_dir)))
    return pages.withColumnRenamed("members", "business_ids")


def lsh_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of businesses that share an LSH bucket, before verification."""
    return lsh.candidate_pairs(lsh.minhash_signatures(train(spark, data_dir)))


def lsh_recall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of the LSH search against the exact search."""
    return tuning.recall_report(build_set_edges(train(spark, data_dir)))


def lsh_banding_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate counts and similar pairs found across four band layouts of 120 hashes."""
    band_layouts = [(60, 2), (40, 3), (30, 4), (20, 6)]
    return tuning.banding_sweep(build_set_edges(train(spark, data_dir)), band_layouts)


def estimate_listed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Jaccard similarity of each pair in the pair file from signatures alone."""
    signatures = lsh.minhash_signatures(train(spark, data_dir))
    return lsh.estimate_jaccard(_read_listed_pairs(spark, data_dir), signatures)


def verify_listed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Jaccard similarity of each pair in the pair file, flagging those >= 0.5."""
    verified = verify_jaccard(
        _read_listed_pairs(spark, data_dir), train(spark, data_dir)
    )
    return verified.withColumnsRenamed(
        {"shared": "shared_raters", "total": "total_raters"}
    )


def similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find businesses with similar rater sets in the training table using MinHash LSH."""
    return lsh.similar_items(train(spark, data_dir))


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who rated similar sets of businesses using MinHash LSH."""
    return lsh.similar_items(train(spark, data_dir), **_USER_SET_OPTIONS)


def exact_similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all business pairs with Jaccard similarity >= 0.5, and also write them as CSV."""
    pairs = materialize(exact.exact_similar_items(train(spark, data_dir)))
    write_similar_pairs(
        pairs, new_folder(spark, "exact_similar_businesses"), escaped=True
    )
    return pairs.withColumnRenamed("shared", "shared_raters")


def exact_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of users who rated similar sets of businesses, by exact Jaccard similarity."""
    pairs = exact.exact_similar_items(train(spark, data_dir), **_USER_SET_OPTIONS)
    return pairs.withColumnRenamed("shared", "shared_businesses")


def pair_list_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact search's false positives and false negatives against the pair file."""
    similar_pairs = exact.exact_similar_items(train(spark, data_dir))
    return evaluation.pair_errors(similar_pairs, _read_listed_pairs(spark, data_dir))


def pair_list_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of the similar pairs, with the pair file as ground truth."""
    return tuning.score_against_list(
        build_set_edges(train(spark, data_dir)), _read_listed_pairs(spark, data_dir)
    )


def top_similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's top 10 neighbours by Jaccard similarity of their rater sets."""
    neighbours = nearest.nearest_businesses(train(spark, data_dir), k=10)
    return neighbours.withColumnRenamed("shared_count", "shared_raters")


def user_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 neighbours by Pearson correlation over 3+ co-rated businesses."""
    return nearest.nearest_users(train(spark, data_dir), k=10, min_shared=3)


def similarity_threshold_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the similar pairs and their distinct businesses at ten similarity thresholds."""
    return thresholds.threshold_profile(train(spark, data_dir), range(10, 101, 10))


def identical_audience_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group businesses that have identical rater sets, such as duplicate listings."""
    duplicate_groups = groups.identical_sets(build_set_edges(train(spark, data_dir)))
    return duplicate_groups.withColumnsRenamed(
        {"set_id": "business_id", "size": "rater_count"}
    )


def similar_business_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster businesses into the connected components of the similarity graph."""
    clusters = groups.similar_clusters(build_set_edges(train(spark, data_dir)))
    return clusters.withColumnRenamed("set_id", "business_id")


def match_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely relistings: new businesses in the feed with a rater set similar to an old one's."""
    matches = exact.match_new_sets(
        train(spark, data_dir), load_rating_feed(spark, data_dir)
    )
    return matches.toDF(
        "new_business_id", "old_business_id", "shared_raters", "similarity"
    )


def audience_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each user's top 10 unrated businesses, ranked by rater overlap with those they rated."""
    recommendations = nearest.recommend_by_audience(train(spark, data_dir))
    return write_table(recommendations, new_folder(spark, "audience_recommendations"))


def recommendation_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of the audience recommendations on the validation set."""
    ratings = train(spark, data_dir)
    recommendations = nearest.recommend_by_audience(ratings)
    return evaluation.list_precision_recall(
        recommendations, ratings, validation(spark, data_dir)
    )


def _build_train_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return lsh.lsh_bands(lsh.minhash_signatures(train(spark, data_dir)).drop("size"))


def _store_band_index(spark: SparkSession, data_dir: str) -> TableStore:
    store = TableStore(spark, new_folder(spark, "band_index"))
    store.replace(
        {"bands": _build_train_bands(spark, data_dir)},
        banding=asdict(lsh.DEFAULT_BANDING),
    )
    return store


def _read_listed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pairs(spark, get_table_path(data_dir, "pair_lines"))
