"""SQL equivalents of the queries in :mod:`tastemesh.plans.accuracy`."""

from tastemesh.plans import prediction_sql
from tastemesh.plans.common_sql import (
    NEIGHBOURHOOD_CTES,
    SIDE_MEAN_JOINS,
    TRAIN_LATEST,
    VALIDATION,
    clip_rating,
)

_MSE = "avg((stars - prediction) ^ 2)"

PREDICTION_ERRORS_SQL = f"""
WITH {NEIGHBOURHOOD_CTES}
SELECT seq, user_id, business_id, stars, prediction,
       if((stars - prediction) ^ 2 < 1e-12, 0, (stars - prediction) ^ 2) AS squared_error
FROM {VALIDATION} JOIN user_based USING (user_id, business_id)
"""

NEIGHBOURHOOD_RMSE_SQL = f"WITH {NEIGHBOURHOOD_CTES} " + " UNION ALL ".join(
    f"""
    SELECT '{method}' AS method, {warm_only} AS warm_only, count(*) AS row_count, {_MSE} AS mse,
           sqrt(mse) AS rmse
    FROM {VALIDATION} JOIN {method} USING (user_id, business_id)
    WHERE basis <> 'cold' OR NOT {warm_only}"""
    for method in ("user_based", "item_based")
    for warm_only in ("false", "true")
)

BASELINE_RMSE_SQL = f"WITH rated AS {TRAIN_LATEST} " + " UNION ALL ".join(
    f"""
    SELECT '{method}' AS method, count(*) AS row_count, count(*) - count(guess) AS filled_rows,
           avg((stars - {clip_rating("coalesce(guess, 2.75)")}) ^ 2) AS mse, sqrt(mse) AS rmse
    FROM (SELECT stars, {prediction_expr} AS guess FROM {VALIDATION} {SIDE_MEAN_JOINS})"""
    for method, prediction_expr in {
        "constant": "2.75",
        "global_mean": "(SELECT avg(stars) FROM rated)",
        "user_mean": "user_mean",
        "business_mean": "business_mean",
    }.items()
)

BIAS_BASELINE_RMSE_SQL = f"""
WITH biases AS MATERIALIZED ({prediction_sql.BIAS_BASELINE_SQL}),
scored AS (
    SELECT stars, u.bias + b.bias IS NULL AS is_cold,
           coalesce((SELECT max(global_mean) FROM biases), 2.75)
               + coalesce(u.bias, 0) + coalesce(b.bias, 0) AS value
    FROM {VALIDATION} LEFT JOIN biases u ON u.side = 'user' AND u.id = user_id
                      LEFT JOIN biases b ON b.side = 'business' AND b.id = business_id)
SELECT warm_only, count(stars) AS row_count, avg((stars - {clip_rating("value")}) ^ 2) AS mse,
       sqrt(mse) AS rmse
FROM (VALUES (false), (true)) AS choices(warm_only)
LEFT JOIN scored ON NOT (warm_only AND is_cold) GROUP BY 1
"""

RMSE_BY_USER_ACTIVITY_SQL = f"""
WITH {NEIGHBOURHOOD_CTES}
SELECT CASE WHEN n >= 20 THEN 20 WHEN n >= 5 THEN 5 WHEN n >= 2 THEN 2 WHEN n = 1 THEN 1 ELSE 0 END
           AS min_ratings,
       count(*) AS row_count, sqrt({_MSE}) AS rmse
FROM {VALIDATION} JOIN user_based USING (user_id, business_id)
LEFT JOIN (SELECT user_id, count(*) AS n FROM rated GROUP BY 1) USING (user_id)
GROUP BY 1
"""

ITEM_NEIGHBOURHOOD_SWEEP_SQL = f"WITH {NEIGHBOURHOOD_CTES} " + " UNION ALL ".join(
    f"""
    SELECT {k} AS k, count(*) AS row_count,
           sqrt(avg((stars - {clip_rating("coalesce(value, 2.75)")}) ^ 2)) AS rmse
    FROM {VALIDATION} LEFT JOIN (
        SELECT user_id, business_id,
               sum(weight * neighbour_stars) / nullif(sum(abs(weight)), 0) AS value
        FROM item_ranked WHERE neighbour_rank <= {k} GROUP BY 1, 2) USING (user_id, business_id)"""
    for k in (1, 2, 3, 5, 10, 20)
)

BLEND_NEIGHBOURHOOD_METHODS_SQL = f"""
WITH {NEIGHBOURHOOD_CTES},
scored AS (
    SELECT stars, u.prediction AS a, i.prediction AS b
    FROM {VALIDATION} JOIN user_based u USING (user_id, business_id)
                      JOIN item_based i USING (user_id, business_id)),
best AS (
    SELECT if(max(abs(a - b)) > 1e-9,
              least(greatest(sum((stars - b) * (a - b)) / sum((a - b) ^ 2), 0), 1), 0.5) AS t
    FROM scored)
SELECT count(stars) AS row_count, t AS user_share, sqrt(avg((stars - a) ^ 2)) AS user_rmse,
       sqrt(avg((stars - b) ^ 2)) AS item_rmse,
       sqrt(avg((stars - t * a - (1 - t) * b) ^ 2)) AS blend_rmse
FROM best LEFT JOIN scored ON true GROUP BY t
"""
