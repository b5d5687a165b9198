"""SQL equivalents of the queries in :mod:`tastemesh.plans.files`."""

from tastemesh.plans.common_sql import (
    PAIR_LINES,
    neighbourhood_ctes,
    rating_lines,
    split_lines,
)

LOAD_RATING_FILE_SQL = f"""
SELECT line_no,
       CASE WHEN is_header THEN 'header' WHEN len(fields) < 3 THEN 'too_few_fields'
            WHEN fields[1] = '' OR fields[2] = '' THEN 'empty_id'
            WHEN number IS NULL THEN 'bad_stars' ELSE 'ok' END AS status,
       if(status = 'ok', fields[1], NULL) AS user_id,
       if(status = 'ok', fields[2], NULL) AS business_id,
       if(status = 'ok', number, NULL) AS stars
FROM {split_lines("train_lines")}
"""

LOAD_PAIR_FILE_SQL = f"FROM {PAIR_LINES}"


def _file_audit_sql(dataset: str, other_dataset: str) -> str:
    return f"""
    SELECT '{dataset}' AS file_name, count(*) AS line_count,
           count(*) FILTER (is_header) AS header_lines,
           (SELECT count(*) FROM {dataset}) AS accepted_lines,
           line_count - header_lines - (SELECT count(*) FROM {dataset}) AS rejected_lines,
           (SELECT count(*) FROM {dataset} WHERE stars NOT BETWEEN 1 AND 5) AS off_scale_lines,
           (SELECT count(DISTINCT (user_id, business_id)) FROM {dataset}) AS distinct_pairs,
           (SELECT count(*) FROM (SELECT 1 FROM {dataset} GROUP BY user_id, business_id
                                  HAVING count(DISTINCT stars) > 1)) AS conflicting_pairs,
           (SELECT count(DISTINCT (user_id, business_id))
            FROM {dataset} SEMI JOIN {other_dataset} USING (user_id, business_id)) AS shared_pairs
    FROM {split_lines(f"{dataset}_lines")}"""


RATING_FILE_AUDIT_SQL = f"""
WITH train AS {rating_lines("train_lines")}, validation AS {rating_lines("validation_lines")}
{_file_audit_sql("train", "validation")} UNION ALL {_file_audit_sql("validation", "train")}
"""


def _prediction_lines_sql(method: str) -> str:
    return f"""
    WITH lines AS {rating_lines("validation_lines")},
    {neighbourhood_ctes(rating_lines("train_lines"), "lines")}
    SELECT seq AS line_no, user_id, business_id, stars, basis = 'cold' AS is_cold, prediction
    FROM lines JOIN {method} USING (user_id, business_id)"""


USER_BASED_PREDICTION_JOB_SQL = _prediction_lines_sql("user_based")
ITEM_BASED_PREDICTION_JOB_SQL = _prediction_lines_sql("item_based")
