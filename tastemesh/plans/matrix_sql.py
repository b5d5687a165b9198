"""SQL equivalents of the queries in :mod:`tastemesh.plans.matrix`."""

from tastemesh.plans.common_sql import (
    HAS_IDS,
    TRAIN_LATEST,
    TRAIN_PAIRS,
    IS_VALID_RATING,
    unpivot_sides_sql,
    distinct_pairs_sql,
)

ID_DICTIONARY_SQL = f"""
SELECT side, id, row_number() OVER (PARTITION BY side ORDER BY id) - 1 AS code
FROM (SELECT DISTINCT side, id FROM {unpivot_sides_sql("train_ratings")} WHERE id IS NOT NULL)
"""

_CODE_JOINS = """
LEFT JOIN codes u ON u.side = 'user' AND u.id = user_id
LEFT JOIN codes b ON b.side = 'business' AND b.id = business_id
"""

ENCODE_RATINGS_SQL = f"""
WITH codes AS ({ID_DICTIONARY_SQL})
SELECT seq, u.code AS user_code, b.code AS business_code, stars
FROM train_ratings {_CODE_JOINS} WHERE {IS_VALID_RATING}
"""

DECODE_VALIDATION_PAIRS_SQL = f"""
WITH codes AS ({ID_DICTIONARY_SQL})
SELECT seq, if(b.code IS NULL, NULL, u.code) AS user_code,
       if(u.code IS NULL, NULL, b.code) AS business_code, user_id, business_id
FROM validation_ratings {_CODE_JOINS} WHERE {HAS_IDS}
"""

INTERACTION_COUNTS_SQL = f"""
SELECT business_id, user_id, count(*) AS row_count FROM train_ratings WHERE {HAS_IDS} GROUP BY ALL
"""


def _paginate_sql(
    source: str,
    key: str,
    member_column: str,
    order_by: str,
    list_alias: str,
    count_alias: str,
) -> str:
    return f"""
    SELECT {key}, page_no, list({member_column} ORDER BY {order_by}) AS {list_alias}, max(total) AS {count_alias}
    FROM (SELECT *, count(*) OVER (PARTITION BY {key}) AS total,
                 ((row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) - 1) // 1000)::INT
                     AS page_no
          FROM {source} WHERE {HAS_IDS})
    GROUP BY ALL"""


BUSINESS_RATER_SETS_SQL = _paginate_sql(
    TRAIN_PAIRS, "business_id", "user_id", "user_id", "user_ids", "rater_count"
)

USER_HISTORY_PAGES_SQL = _paginate_sql(
    "train_ratings", "user_id", "business_id", "seq", "business_ids", "row_count"
)

USER_RATING_HISTORIES_SQL = f"""
SELECT user_id, list(business_id ORDER BY seq) AS business_ids,
       count(DISTINCT business_id) AS business_count
FROM train_ratings WHERE {HAS_IDS} GROUP BY ALL
"""

LATEST_RATINGS_SQL = f"FROM {TRAIN_LATEST}"

COLD_START_SPLIT_SQL = f"""
WITH rated AS {TRAIN_LATEST}
SELECT *, NOT (user_known AND business_known) AS is_cold
FROM (SELECT user_id, business_id, user_id IN (SELECT user_id FROM rated) AS user_known,
             business_id IN (SELECT business_id FROM rated) AS business_known,
             stars IS NOT NULL AS pair_known
      FROM {distinct_pairs_sql("validation_ratings")} LEFT JOIN rated USING (user_id, business_id))
"""

_RATING_AGGREGATES = (
    "count(*) AS rating_count, sum(stars) AS stars_sum, avg(stars) AS mean_stars"
)

USER_MEANS_SQL = (
    f"SELECT user_id, {_RATING_AGGREGATES} FROM {TRAIN_LATEST} GROUP BY ALL"
)

BUSINESS_RATING_TOTALS_SQL = f"""
SELECT business_id, {_RATING_AGGREGATES} FROM train_ratings WHERE {IS_VALID_RATING} GROUP BY ALL
"""

MATRIX_SUMMARY_SQL = " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset, (SELECT count(*) FROM {dataset}_ratings) AS row_count,
           count(DISTINCT user_id) AS user_count, count(DISTINCT business_id) AS business_count,
           count(*) AS pair_count, pair_count / nullif(business_count, 0) AS raters_per_business,
           pair_count / nullif(user_count * business_count, 0) AS density
    FROM {distinct_pairs_sql(f"{dataset}_ratings")}"""
    for dataset in ("train", "validation")
)

DEGREE_PROFILE_SQL = f"""
SELECT side, degree, count(*) AS id_count, id_count * degree * (degree - 1) // 2 AS corating_pairs
FROM (SELECT side, id, count(*) AS degree FROM {unpivot_sides_sql(TRAIN_PAIRS)} GROUP BY ALL)
GROUP BY side, degree
"""

DENSE_RATING_CORE_SQL = f"""
WITH RECURSIVE passes AS (
    SELECT user_id, business_id, false AS is_final FROM {TRAIN_PAIRS}
    UNION ALL
    SELECT user_id, business_id, bool_and(stays) OVER ()
    FROM (SELECT *, least(count(*) OVER (PARTITION BY user_id),
                          count(*) OVER (PARTITION BY business_id)) >= 5 AS stays
          FROM passes WHERE NOT is_final)
    QUALIFY stays)
SELECT side, id, count(*) AS core_degree FROM {unpivot_sides_sql("passes")} WHERE is_final GROUP BY ALL
"""
