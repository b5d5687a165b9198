"""Subqueries, CTEs and expressions shared by the SQL queries."""

IS_VALID_RATING = "user_id IS NOT NULL AND business_id IS NOT NULL AND isfinite(stars)"
HAS_IDS = "user_id IS NOT NULL AND business_id IS NOT NULL"


def split_lines(table: str) -> str:
    """Return a subquery that parses raw lines into ``is_header``, ``fields`` and ``number``.

    ``number`` is the third field as a double, or NULL if it is not a finite number.
    """
    return f"""(
        SELECT *, CASE WHEN regexp_full_match(fields[3], ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'
                                                         || '([eE][+-]?[0-9]+)? *')
                        AND isfinite(try_cast(fields[3] AS DOUBLE))
                       THEN try_cast(fields[3] AS DOUBLE) END AS number
        FROM (SELECT line_no, string_split(line, ',') AS fields,
                     line = (SELECT arg_min(line, line_no) FROM {table}) AS is_header
              FROM {table}))"""


def rating_lines(table: str) -> str:
    """Return a subquery for the accepted lines of a rating file."""
    return f"""(
        SELECT line_no AS seq, fields[1] AS user_id, fields[2] AS business_id, number AS stars
        FROM {split_lines(table)}
        WHERE NOT is_header AND fields[1] <> '' AND fields[2] <> '' AND number IS NOT NULL)"""


def latest_ratings_sql(source: str) -> str:
    """Return a subquery for the latest valid rating of each user-business pair."""
    return f"""(
        SELECT user_id, business_id, max(seq) AS seq, arg_max(stars, seq) AS stars
        FROM {source} WHERE {IS_VALID_RATING} GROUP BY ALL)"""


def distinct_pairs_sql(source: str) -> str:
    """Return a subquery for the distinct user-business pairs, regardless of ``stars``."""
    return f"(SELECT DISTINCT user_id, business_id FROM {source} WHERE {HAS_IDS})"


def unpivot_sides_sql(source: str) -> str:
    """Return a subquery that unpivots the user and business IDs into ``side`` and ``id``."""
    return f"""(
        SELECT 'user' AS side, user_id AS id, * FROM {source}
        UNION ALL SELECT 'business', business_id, * FROM {source})"""


def overlaps(
    edges: str, set_column: str = "business_id", member_column: str = "user_id"
) -> str:
    """Return a subquery for the Jaccard similarity of every pair of overlapping sets.

    The columns are ``id_1`` and ``id_2`` (with ``id_1 < id_2``), ``shared`` (intersection size),
    ``total`` (union size) and ``similarity``.
    """
    return f"""(
        WITH sized AS (SELECT *, count(*) OVER (PARTITION BY {set_column}) AS size FROM {edges})
        SELECT a.{set_column} AS id_1, b.{set_column} AS id_2, count(*) AS shared,
               a.size + b.size - shared AS total, shared / total AS similarity
        FROM sized a JOIN sized b ON a.{member_column} = b.{member_column} AND a.{set_column} < b.{set_column}
        GROUP BY id_1, id_2, a.size, b.size)"""


def correlation(x: str, y: str, fallback: str) -> str:
    """Return a Pearson correlation aggregate that yields ``fallback`` if either input is constant."""
    return f"""CASE WHEN min({x}) = max({x}) OR min({y}) = max({y}) THEN {fallback}
                    WHEN abs(corr({x}, {y})) < 1e-12 THEN 0 ELSE corr({x}, {y}) END"""


def business_weights(ratings: str) -> str:
    """Return a subquery for the Pearson weight of every co-rated pair of businesses."""
    return f"""(
        SELECT a.business_id AS business_id_1, b.business_id AS business_id_2,
               count(*) AS shared_count, {correlation("a.stars", "b.stars", "1")} AS weight
        FROM {ratings} a JOIN {ratings} b ON a.user_id = b.user_id AND a.business_id < b.business_id
        GROUP BY 1, 2)"""


def clip_rating(expr: str) -> str:
    return f"least(greatest({expr}, 1), 5)"


def user_based(train: str, target_pairs: str) -> str:
    """Return the CTEs that define ``user_weights`` and the ``user_based`` predictions."""
    return f"""
    rated AS MATERIALIZED {latest_ratings_sql(train)},
    asked AS MATERIALIZED {distinct_pairs_sql(target_pairs)},
    corated AS MATERIALIZED (
        SELECT t.user_id AS rater_id, t.business_id, t.stars AS target_stars,
               o.business_id AS other_id, o.stars AS other_stars
        FROM rated t JOIN rated o USING (user_id)),
    histories AS MATERIALIZED (
        SELECT asked.*, rated.business_id AS other_id, rated.stars AS own_stars
        FROM asked JOIN rated USING (user_id)
        WHERE asked.business_id IN (SELECT business_id FROM rated)),
    user_weights AS (
        SELECT user_id, business_id, rater_id AS neighbour_id, target_stars,
               count(*) AS shared_count, avg(own_stars) AS user_mean,
               avg(other_stars) AS neighbour_mean,
               {correlation("own_stars", "other_stars", "0.15")} AS weight
        FROM (FROM histories ANTI JOIN rated USING (user_id, business_id))
        JOIN corated USING (business_id, other_id) GROUP BY 1, 2, 3, 4),
    user_values AS (
        SELECT user_id, business_id, coalesce(neighbour_count, 0) AS neighbour_count,
               CASE WHEN mean IS NULL OR raters IS NULL THEN 'cold'
                    WHEN stars IS NOT NULL THEN 'known'
                    WHEN deviation IS NULL THEN 'user_mean' ELSE 'neighbours' END AS basis,
               CASE basis WHEN 'cold' THEN 2.75 WHEN 'known' THEN stars
                    ELSE mean + coalesce(deviation, 0) END AS value
        FROM asked LEFT JOIN rated USING (user_id, business_id)
        LEFT JOIN (SELECT user_id, avg(stars) AS mean FROM rated GROUP BY 1) USING (user_id)
        LEFT JOIN (SELECT business_id, count(*) AS raters FROM rated GROUP BY 1) USING (business_id)
        LEFT JOIN (SELECT user_id, business_id, count(*) AS neighbour_count,
                          sum(weight * (target_stars - neighbour_mean))
                              / nullif(sum(abs(weight)), 0) AS deviation
                   FROM user_weights GROUP BY 1, 2) USING (user_id, business_id)),
    user_based AS (
        SELECT user_id, business_id, basis, neighbour_count,
               abs(value - {clip_rating("value")}) > 1e-9 AS was_clipped,
               {clip_rating("value")} AS prediction
        FROM user_values)"""


def neighbourhood_ctes(
    train: str, target_pairs: str, kept: str = "available // 2", among: str = "true"
) -> str:
    """Return the :func:`user_based` CTEs plus ``item_weights``, ``item_ranked`` and ``item_based``.

    ``among`` is a predicate that filters item neighbours before ranking, and ``kept`` is an
    expression for the number of top-ranked neighbours to use.
    """
    return f"""{user_based(train, target_pairs)},
    item_weights AS (
        SELECT h.user_id, h.business_id, h.other_id AS neighbour_id, own_stars AS neighbour_stars,
               count(rater_id) AS shared_count, avg(target_stars) AS business_mean,
               avg(other_stars) AS neighbour_mean,
               coalesce({correlation("target_stars", "other_stars", "1")}, 0.1) AS weight
        FROM histories h LEFT JOIN corated c
            ON h.business_id = c.business_id AND h.other_id = c.other_id AND rater_id <> h.user_id
        GROUP BY 1, 2, 3, 4),
    item_ranked AS (
        SELECT *, count(*) OVER (PARTITION BY user_id, business_id) AS available,
               row_number() OVER (PARTITION BY user_id, business_id
                                  ORDER BY round(weight, 9) DESC, neighbour_id) AS neighbour_rank
        FROM item_weights WHERE {among}),
    item_values AS (
        SELECT user_id, business_id, count(*) FILTER (is_kept) AS neighbour_count,
               sum(weight * neighbour_stars) FILTER (is_kept)
                   / nullif(sum(abs(weight)) FILTER (is_kept), 0) AS value
        FROM (SELECT *, neighbour_rank <= {kept} AS is_kept FROM item_ranked) GROUP BY 1, 2),
    item_based AS (
        SELECT user_id, business_id,
               CASE WHEN v.neighbour_count IS NULL THEN 'cold' WHEN value IS NULL THEN 'no_weight'
                    ELSE 'neighbours' END AS basis,
               coalesce(v.neighbour_count, 0) AS neighbour_count,
               coalesce(abs(value - {clip_rating("value")}) > 1e-9, false) AS was_clipped,
               {clip_rating("coalesce(value, 2.75)")} AS prediction
        FROM asked LEFT JOIN item_values v USING (user_id, business_id))"""


TRAIN_PAIRS = distinct_pairs_sql("train_ratings")
TRAIN_LATEST = latest_ratings_sql("train_ratings")
VALIDATION = f"(FROM validation_ratings WHERE {IS_VALID_RATING})"
EVENTS = f"(SELECT DISTINCT * FROM rating_feed WHERE {IS_VALID_RATING})"
SIMILAR_PAIRS = f"(FROM {overlaps(TRAIN_PAIRS)} WHERE similarity >= 0.5)"
NEIGHBOURHOOD_CTES = neighbourhood_ctes("train_ratings", "validation_ratings")

SIDE_MEAN_JOINS = """
    LEFT JOIN (SELECT user_id, avg(stars) AS user_mean FROM rated GROUP BY 1) USING (user_id)
    LEFT JOIN (SELECT business_id, avg(stars) AS business_mean FROM rated GROUP BY 1)
        USING (business_id)"""

CURRENT_RATINGS = f"""(
    SELECT user_id, business_id, stars, event_id
    FROM (FROM {TRAIN_LATEST} UNION ALL BY NAME FROM {EVENTS})
    QUALIFY row_number() OVER (PARTITION BY user_id, business_id
                               ORDER BY rated_at DESC NULLS LAST, event_id DESC NULLS LAST) = 1)"""

PAIR_LINES = f"""(
    SELECT line_no, fields[1] AS business_id_1, fields[2] AS business_id_2
    FROM {split_lines("pair_lines")} WHERE NOT is_header AND fields[1] <> '' AND fields[2] <> '')"""
LISTED_PAIRS = f"(SELECT DISTINCT business_id_1, business_id_2 FROM {PAIR_LINES})"
