"""SQL equivalents of the exact queries in :mod:`tastemesh.plans.similarity`."""

from tastemesh.plans.common_sql import (
    LISTED_PAIRS,
    SIMILAR_PAIRS,
    TRAIN_LATEST,
    TRAIN_PAIRS,
    correlation,
    overlaps,
    distinct_pairs_sql,
)

EXACT_SIMILAR_BUSINESSES_SQL = f"""
SELECT id_1 AS business_id_1, id_2 AS business_id_2, shared AS shared_raters, similarity
FROM {SIMILAR_PAIRS}
"""

EXACT_SIMILAR_USERS_SQL = f"""
WITH edges AS (FROM {TRAIN_PAIRS} QUALIFY count(*) OVER (PARTITION BY user_id) >= 2)
SELECT id_1 AS user_id_1, id_2 AS user_id_2, shared AS shared_businesses, similarity
FROM {overlaps("edges", "user_id", "business_id")} WHERE similarity >= 0.5
"""

_RATERS = f"""(
    SELECT business_id, list(user_id ORDER BY user_id) AS raters FROM {TRAIN_PAIRS} GROUP BY 1)"""

VERIFY_LISTED_PAIRS_SQL = f"""
WITH sets AS {_RATERS}
SELECT business_id_1, business_id_2, len(list_intersect(a.raters, b.raters)) AS shared_raters,
       len(a.raters) + len(b.raters) - shared_raters AS total_raters,
       shared_raters / total_raters AS similarity, similarity >= 0.5 AS is_similar
FROM {LISTED_PAIRS} JOIN sets a ON a.business_id = business_id_1
              JOIN sets b ON b.business_id = business_id_2
"""

_MATCHED = f"""(
    FROM (SELECT *, true AS is_listed FROM {LISTED_PAIRS})
    FULL JOIN ({EXACT_SIMILAR_BUSINESSES_SQL}) USING (business_id_1, business_id_2))"""

PAIR_LIST_ERRORS_SQL = f"""
SELECT business_id_1, business_id_2, if(is_listed, 'false_negative', 'false_positive') AS error_kind
FROM {_MATCHED} WHERE is_listed IS NULL OR similarity IS NULL
"""

PAIR_LIST_PRECISION_RECALL_SQL = f"""
SELECT count(similarity) FILTER (is_listed) AS true_positives,
       count(similarity) - true_positives AS false_positives,
       count(is_listed) - true_positives AS false_negatives,
       true_positives / nullif(count(similarity), 0) AS pair_precision,
       true_positives / nullif(count(is_listed), 0) AS pair_recall
FROM {_MATCHED}
"""

TOP_SIMILAR_BUSINESSES_SQL = f"""
WITH pairs AS {overlaps(TRAIN_PAIRS)}
SELECT id_1 AS business_id,
       row_number() OVER (PARTITION BY id_1 ORDER BY similarity DESC, id_2)::INT AS neighbour_rank,
       id_2 AS neighbour_id, shared AS shared_raters, similarity
FROM (FROM pairs UNION ALL SELECT id_2, id_1, shared, total, similarity FROM pairs)
QUALIFY neighbour_rank <= 10
"""

USER_NEAREST_NEIGHBOURS_SQL = f"""
WITH rated AS (FROM {TRAIN_LATEST} QUALIFY count(*) OVER (PARTITION BY user_id) >= 3)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id
                          ORDER BY round(weight, 9) DESC, neighbour_id)::INT AS neighbour_rank,
       neighbour_id, shared_count, weight
FROM (SELECT a.user_id, b.user_id AS neighbour_id, count(*) AS shared_count,
             {correlation("a.stars", "b.stars", "NULL")} AS weight
      FROM rated a JOIN rated b ON a.business_id = b.business_id AND a.user_id <> b.user_id
      GROUP BY 1, 2)
WHERE shared_count >= 3 AND weight > 0 QUALIFY neighbour_rank <= 10
"""

SIMILARITY_THRESHOLD_PROFILE_SQL = f"""
SELECT pct::INT AS threshold_pct, count(id) // 2 AS pair_count, count(DISTINCT id) AS business_count
FROM range(10, 101, 10) AS thresholds(pct)
LEFT JOIN (SELECT unnest([id_1, id_2]) AS id, shared, total FROM {overlaps(TRAIN_PAIRS)})
    ON 100 * shared >= pct * total
GROUP BY 1
"""

IDENTICAL_AUDIENCE_GROUPS_SQL = f"""
SELECT business_id, min(business_id) OVER (PARTITION BY raters) AS group_id,
       count(*) OVER (PARTITION BY raters) AS group_size, len(raters) AS rater_count
FROM {_RATERS} QUALIFY group_size > 1
"""

SIMILAR_BUSINESS_CLUSTERS_SQL = f"""
WITH RECURSIVE pairs AS MATERIALIZED {SIMILAR_PAIRS},
links AS MATERIALIZED (SELECT id_1, id_2 FROM pairs UNION ALL SELECT id_2, id_1 FROM pairs),
reached(business_id, other_id) AS (
    SELECT id_1, id_1 FROM links
    UNION SELECT business_id, id_2 FROM reached JOIN links ON other_id = id_1)
SELECT business_id, min(other_id) AS cluster_id, count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE id_1 = business_id) AS link_count
FROM reached GROUP BY 1
"""

MATCH_NEW_LISTINGS_SQL = f"""
WITH old AS (SELECT *, count(*) OVER (PARTITION BY business_id) AS size FROM {TRAIN_PAIRS}),
new AS (SELECT *, count(*) OVER (PARTITION BY business_id) AS size
        FROM {distinct_pairs_sql("rating_feed")} ANTI JOIN old USING (business_id))
SELECT new.business_id AS new_business_id, old.business_id AS old_business_id,
       count(*) AS shared_raters,
       shared_raters / (new.size + old.size - shared_raters) AS similarity
FROM new JOIN old USING (user_id) GROUP BY 1, 2, new.size, old.size HAVING similarity >= 0.5
"""

AUDIENCE_RECOMMENDATIONS_SQL = f"""
SELECT user_id,
       row_number() OVER (PARTITION BY user_id
                          ORDER BY round(score, 9) DESC, business_id)::INT AS list_rank,
       business_id, score
FROM (SELECT user_id, neighbour_id AS business_id, sum(similarity) AS score
      FROM {TRAIN_PAIRS} JOIN ({TOP_SIMILAR_BUSINESSES_SQL}) USING (business_id) GROUP BY 1, 2)
ANTI JOIN {TRAIN_PAIRS} USING (user_id, business_id)
QUALIFY list_rank <= 10
"""

RECOMMENDATION_PRECISION_RECALL_SQL = f"""
WITH targets AS ({distinct_pairs_sql("validation_ratings")} EXCEPT {TRAIN_PAIRS}),
listed AS (FROM ({AUDIENCE_RECOMMENDATIONS_SQL}) SEMI JOIN targets USING (user_id))
SELECT *, hit_count / nullif(listed_count, 0) AS list_precision,
       hit_count / nullif(target_count, 0) AS list_recall
FROM (SELECT (SELECT count(*) FROM targets) AS target_count,
             (SELECT count(*) FROM listed) AS listed_count,
             (SELECT count(*) FROM listed JOIN targets USING (user_id, business_id)) AS hit_count)
"""
