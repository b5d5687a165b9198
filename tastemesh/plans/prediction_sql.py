"""SQL equivalents of the queries in :mod:`tastemesh.plans.prediction`."""

from tastemesh.plans.common_sql import (
    NEIGHBOURHOOD_CTES,
    SIDE_MEAN_JOINS,
    TRAIN_LATEST,
    neighbourhood_ctes,
    business_weights,
    clip_rating,
    overlaps,
    distinct_pairs_sql,
)

USER_PEARSON_WEIGHTS_SQL = f"""
WITH {NEIGHBOURHOOD_CTES}
SELECT DISTINCT ON (user_id, neighbour_id)
       user_id, neighbour_id, shared_count, user_mean, neighbour_mean, weight
FROM user_weights
"""

USER_BASED_BREAKDOWN_SQL = f"WITH {NEIGHBOURHOOD_CTES} FROM user_based"

ITEM_PEARSON_WEIGHTS_SQL = f"WITH {NEIGHBOURHOOD_CTES} FROM item_weights"

ITEM_PEARSON_MODEL_SQL = f"FROM {business_weights(TRAIN_LATEST)}"

ITEM_TOP_HALF_NEIGHBOURS_SQL = f"""
WITH {NEIGHBOURHOOD_CTES}
SELECT user_id, business_id, neighbour_rank::INT AS neighbour_rank, neighbour_id, weight,
       neighbour_stars
FROM item_ranked WHERE neighbour_rank <= available // 2
"""

ITEM_BASED_BREAKDOWN_SQL = f"WITH {NEIGHBOURHOOD_CTES} FROM item_based"

ITEM_BASED_FIXED_K_SQL = f"""
WITH {neighbourhood_ctes("train_ratings", "validation_ratings", kept="3")}
SELECT user_id, business_id, neighbour_count, prediction FROM item_based
"""

ITEM_BASED_POSITIVE_ONLY_SQL = f"""
WITH {neighbourhood_ctes("train_ratings", "validation_ratings", among="weight > 0")}
SELECT user_id, business_id, neighbour_count, prediction FROM item_based
"""

ITEM_BASED_ON_SIMILAR_PAIRS_SQL = f"""
WITH rated AS {TRAIN_LATEST}, pairs AS (FROM {overlaps("rated")} WHERE similarity >= 0.5),
evidence AS (
    SELECT user_id, id_1 AS business_id, count(*) AS neighbours,
           sum(similarity * stars) / sum(similarity) AS value
    FROM (FROM pairs UNION ALL SELECT id_2, id_1, shared, total, similarity FROM pairs)
    JOIN rated ON id_2 = rated.business_id GROUP BY 1, 2)
SELECT user_id, business_id, coalesce(neighbours, 0) AS neighbour_count,
       {clip_rating("if(business_mean IS NULL, 2.75, coalesce(value, user_mean, 2.75))")} AS prediction
FROM {distinct_pairs_sql("validation_ratings")} {SIDE_MEAN_JOINS} LEFT JOIN evidence USING (user_id, business_id)
"""

COLD_START_MEAN_FILL_SQL = f"""
WITH rated AS {TRAIN_LATEST}
SELECT user_id, business_id,
       CASE WHEN user_mean IS NOT NULL THEN 'user_mean'
            WHEN business_mean IS NOT NULL THEN 'business_mean' ELSE 'constant' END AS basis,
       {clip_rating("coalesce(user_mean, business_mean, 2.75)")} AS prediction
FROM {distinct_pairs_sql("validation_ratings")} {SIDE_MEAN_JOINS} WHERE user_mean IS NULL OR business_mean IS NULL
"""

_BIAS_ITERATIONS = ", ".join(
    f"""
    business_{iteration} AS MATERIALIZED (
        SELECT business_id, count(*) AS rating_count, sum(excess - bias) / (count(*) + 5) AS bias
        FROM rated JOIN user_{iteration - 1} USING (user_id) GROUP BY 1),
    user_{iteration} AS MATERIALIZED (
        SELECT user_id, count(*) AS rating_count, sum(excess - bias) / (count(*) + 5) AS bias
        FROM rated JOIN business_{iteration} USING (business_id) GROUP BY 1)"""
    for iteration in range(1, 11)
)

BIAS_BASELINE_SQL = f"""
WITH rated AS MATERIALIZED (SELECT *, stars - avg(stars) OVER () AS excess FROM {TRAIN_LATEST}),
user_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM rated), {_BIAS_ITERATIONS}
SELECT side, user_id AS id, rating_count, (SELECT avg(stars) FROM rated) AS global_mean,
       if(abs(bias) < 1e-9, 0, bias) AS bias
FROM (SELECT 'user' AS side, * FROM user_10 UNION ALL SELECT 'business', * FROM business_10)
"""
