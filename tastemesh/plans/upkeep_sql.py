"""SQL equivalents of the queries in :mod:`tastemesh.plans.upkeep`."""

from tastemesh.plans.common_sql import (
    CURRENT_RATINGS,
    EVENTS,
    NEIGHBOURHOOD_CTES,
    SIMILAR_PAIRS,
    TRAIN_LATEST,
    TRAIN_PAIRS,
    IS_VALID_RATING,
    neighbourhood_ctes,
    unpivot_sides_sql,
    business_weights,
    latest_ratings_sql,
    overlaps,
    rating_lines,
    split_lines,
    user_based,
    distinct_pairs_sql,
)
from tastemesh.plans.similarity_sql import MATCH_NEW_LISTINGS_SQL

MERGE_RELISTINGS_JOB_SQL = f"""
WITH relistings AS (
    SELECT new_business_id AS business_id,
           first(old_business_id ORDER BY similarity DESC, old_business_id) AS surviving_id
    FROM ({MATCH_NEW_LISTINGS_SQL}) WHERE shared_raters >= 2 GROUP BY 1),
claims AS (
    SELECT user_id, business_id, stars, true AS is_event, rated_at, event_id AS place FROM {EVENTS}
    UNION ALL
    SELECT user_id, business_id, stars, false, NULL, seq FROM train_ratings WHERE {IS_VALID_RATING})
SELECT user_id, coalesce(surviving_id, rated_business_id) AS business_id, stars, rated_business_id,
       count(*) OVER pair AS row_count
FROM (SELECT * RENAME (business_id AS rated_business_id)
      FROM claims LEFT JOIN relistings USING (business_id))
WINDOW pair AS (PARTITION BY user_id, coalesce(surviving_id, rated_business_id))
QUALIFY row_number() OVER (pair ORDER BY is_event DESC, rated_at DESC NULLS LAST, place DESC) = 1
"""

MERGE_RATING_FILE_SQL = f"""
SELECT user_id, business_id, coalesce(new.stars, old.stars) AS stars, old.stars AS old_stars,
       CASE WHEN old.stars IS NULL THEN 'inserted' WHEN new.stars IS NULL THEN 'kept'
            WHEN new.stars = old.stars THEN 'confirmed' ELSE 'updated' END AS outcome
FROM {TRAIN_LATEST} old
FULL JOIN {latest_ratings_sql(rating_lines("train_lines"))} new USING (user_id, business_id)
"""

EXTEND_ID_DICTIONARY_SQL = f"""
SELECT side, id, row_number() OVER (PARTITION BY side ORDER BY is_new, id) - 1 AS code, is_new
FROM (SELECT side, id, bool_and(in_feed) AS is_new
      FROM (SELECT side, id, false AS in_feed FROM {unpivot_sides_sql("train_ratings")}
            UNION ALL SELECT side, id, true FROM {unpivot_sides_sql("rating_feed")})
      WHERE id IS NOT NULL GROUP BY ALL)
"""

REFRESH_SIMILAR_PAIRS_SQL = f"""
WITH edges AS ({TRAIN_PAIRS} UNION {distinct_pairs_sql("rating_feed")})
SELECT id_1 AS business_id_1, id_2 AS business_id_2, old.similarity AS old_similarity,
       new.similarity AS new_similarity,
       CASE WHEN old.similarity IS NULL THEN 'added' WHEN new.similarity IS NULL THEN 'removed'
            ELSE 'changed' END AS outcome
FROM {SIMILAR_PAIRS} old
FULL JOIN (FROM {overlaps("edges")} WHERE similarity >= 0.5) new USING (id_1, id_2)
WHERE old.similarity IS DISTINCT FROM new.similarity
"""

REFRESH_ITEM_PEARSON_MODEL_SQL = f"""
SELECT business_id_1, business_id_2, coalesce(old.shared_count, 0) AS old_count,
       new.shared_count AS new_count, old.weight AS old_weight, new.weight AS new_weight
FROM {business_weights(CURRENT_RATINGS)} new
LEFT JOIN {business_weights(TRAIN_LATEST)} old USING (business_id_1, business_id_2)
WHERE old_count <> new_count OR abs(old_weight - new_weight) > 1e-9
"""

ITEM_BASED_FROM_STORED_MODEL_SQL = f"""
WITH refreshed AS (SELECT *, 0 AS seq FROM {CURRENT_RATINGS}),
{neighbourhood_ctes("refreshed", "validation_ratings")}
FROM item_based
"""

STREAM_RATING_FILE_INGEST_SQL = f"""
SELECT line_no, fields[1] AS user_id, fields[2] AS business_id, number AS stars
FROM {split_lines("train_lines")} WHERE fields[1] <> '' AND fields[2] <> '' AND number IS NOT NULL
"""

STREAM_LANDING_FOLDER_JOB_SQL = f"""
SELECT user_id, business_id, arg_max(stars, line_no) AS stars, count(*) AS line_count
FROM ({STREAM_RATING_FILE_INGEST_SQL}) GROUP BY ALL
"""

STREAM_LATEST_RATINGS_SQL = f"FROM {CURRENT_RATINGS}"

STREAM_BUSINESS_TOTALS_SQL = f"""
SELECT business_id, coalesce(rated_at, received_at)::DATE AS rating_day, count(*) AS rating_count,
       sum(stars) AS stars_sum, avg(stars) AS mean_stars,
       count(*) FILTER (received_at > rated_at + INTERVAL 24 HOURS) AS late_count
FROM {EVENTS} GROUP BY 1, 2
"""

STREAM_ITEM_BASED_SCORING_SQL = f"""
WITH {NEIGHBOURHOOD_CTES}
SELECT seq, user_id, business_id, prediction
FROM validation_ratings JOIN item_based USING (user_id, business_id)
"""

STREAM_DAILY_ERROR_MONITOR_SQL = f"""
WITH {user_based("train_ratings", "rating_feed")}
SELECT received_at::DATE AS received_day, count(*) AS event_count,
       count(*) FILTER (basis = 'cold') AS cold_count, sqrt(avg((stars - prediction) ^ 2)) AS rmse
FROM {EVENTS} JOIN user_based USING (user_id, business_id) GROUP BY 1
"""
