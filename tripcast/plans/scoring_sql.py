"""DuckDB SQL equivalents of the ``scoring`` jobs."""

from tripcast.plans.users_sql import COHORT_USERS, LABELLED_USERS, UNLABELLED_USERS


def reached_leaves(users_sql: str, sessions_sql: str = "SELECT * FROM sessions") -> str:
    """Build SQL returning (id, round_no, country, node_id, leaf_value) per user and tree."""
    return f"""
WITH RECURSIVE scored_users AS ({users_sql}),
their_log AS (SELECT * FROM ({sessions_sql}) WHERE user_id IN (SELECT id FROM scored_users)),
tests AS (
    SELECT DISTINCT feature, split_part(feature, '=', 1) AS column_name,
        substr(feature, strpos(feature, '=') + 1) AS text
    FROM saved_model WHERE contains(feature, '=')
),
features AS MATERIALIZED (
    SELECT id, feature, value FROM (
        SELECT id, age, signup_flow::DOUBLE AS signup_flow FROM scored_users
    ) UNPIVOT (value FOR feature IN (age, signup_flow))
    UNION ALL
    SELECT id, feature, (raw IS NOT DISTINCT FROM text)::INT
    FROM (SELECT COLUMNS(*)::VARCHAR FROM scored_users)
        UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (id))))
    JOIN tests USING (column_name)
    UNION ALL
    SELECT user_id, feature, value FROM (
        SELECT user_id, count(*)::DOUBLE AS sessions_nb, min(secs_elapsed) AS secs_elapsed_min,
            max(secs_elapsed) AS secs_elapsed_max, median(secs_elapsed) AS secs_elapsed_med
        FROM their_log GROUP BY user_id
    ) UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (user_id))))
    UNION ALL
    SELECT user_id, feature,
        CASE WHEN bool_and(raw IS NOT NULL) THEN count(*) FILTER (raw = text) / count(*) END
    FROM their_log UNPIVOT INCLUDE NULLS (
        raw FOR column_name IN (action, action_type, action_detail, device_type)
    )
    JOIN tests USING (column_name)
    GROUP BY user_id, feature
),
walk (id, node_id) AS (
    SELECT id, unnest((SELECT list(node_id) FROM saved_model WHERE depth = 0)) FROM scored_users
    UNION ALL
    SELECT id, CASE WHEN value IS NULL THEN missing_id WHEN value < threshold THEN yes_id
        ELSE no_id END
    FROM walk JOIN saved_model USING (node_id) LEFT JOIN features USING (id, feature)
    WHERE NOT is_leaf
)
SELECT id, round_no, country, node_id, leaf_value
FROM walk JOIN saved_model USING (node_id)
WHERE is_leaf
"""


def ranked_countries_sql(
    users_sql: str, sessions_sql: str = "SELECT * FROM sessions"
) -> str:
    """Build SQL returning (id, rank, country, probability, margin) per user and country."""
    return f"""
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY margin DESC, country))::INT AS rank,
    country, exp(margin) / sum(exp(margin)) OVER (PARTITION BY id) AS probability, margin
FROM (
    SELECT id, country, sum(leaf_value) AS margin FROM ({reached_leaves(users_sql, sessions_sql)}) GROUP BY ALL
)
"""


PROBABILITIES = f"SELECT id, country, margin, probability FROM ({ranked_countries_sql(COHORT_USERS)})"

SUBMISSION = f"""
SELECT * EXCLUDE (margin) FROM ({ranked_countries_sql(UNLABELLED_USERS)}) WHERE rank <= 5
"""

FEATURE_IMPORTANCE = """
SELECT feature,
    sum(gain) / nullif(sum(sum(gain)) OVER (), 0) AS gain,
    sum(cover) / nullif(sum(sum(cover)) OVER (), 0) AS cover,
    count(*) / sum(count(*)) OVER () AS frequency,
    (row_number() OVER (ORDER BY sum(gain) DESC, feature))::INT AS rank
FROM saved_model
WHERE NOT is_leaf
GROUP BY feature
"""

ERROR_BY_ROUND = f"""
WITH margins AS (
    SELECT *, sum(leaf_value) OVER (PARTITION BY id, country ORDER BY round_no) AS margin
    FROM ({reached_leaves(LABELLED_USERS)})
),
leaders AS (
    SELECT round_no, country <> country_destination AS is_wrong
    FROM margins JOIN ({LABELLED_USERS}) USING (id)
    QUALIFY row_number() OVER (PARTITION BY id, round_no ORDER BY margin DESC, country) = 1
)
SELECT round_no, count(is_wrong) AS users, count(*) FILTER (is_wrong) AS wrong,
    avg(is_wrong::INT) AS error
FROM (SELECT DISTINCT round_no FROM saved_model) LEFT JOIN leaders USING (round_no)
GROUP BY round_no
"""

_USERS_WITH_TRUE_RANK = f"""
SELECT *, list_position(countries, country_destination) AS true_rank
FROM ({LABELLED_USERS}) JOIN (
    SELECT id, list(country ORDER BY rank) AS countries
    FROM ({ranked_countries_sql(LABELLED_USERS)})
    GROUP BY id
) USING (id)
"""

NDCG_BY_LIST_LENGTH = f"""
SELECT k::INT AS k, count(id) AS users, count(*) FILTER (true_rank <= k) AS hits,
    avg(CASE WHEN true_rank <= k THEN 1 / log2(true_rank + 1) WHEN id NOTNULL THEN 0 END) AS ndcg
FROM range(1, 6) lengths (k)
LEFT JOIN (SELECT id, true_rank, unnest(range(1, 6)) AS k FROM ({_USERS_WITH_TRUE_RANK})) USING (k)
GROUP BY k
"""

CONFUSION_MATRIX = f"""
SELECT *, users / sum(users) OVER (PARTITION BY actual) AS share_of_actual,
    users / sum(users) OVER (PARTITION BY predicted) AS share_of_predicted
FROM (
    SELECT country_destination AS actual, countries[1] AS predicted, count(*) AS users
    FROM ({_USERS_WITH_TRUE_RANK})
    GROUP BY ALL
)
"""

QUALITY_BY_SEGMENT = f"""
SELECT dimension, segment, count(*) AS users, avg((true_rank IS DISTINCT FROM 1)::INT) AS error,
    avg(CASE WHEN true_rank <= 5 THEN 1 / log2(true_rank + 1) ELSE 0 END) AS ndcg
FROM (
    SELECT true_rank, strftime(first_active, '%Y-%m') AS month, signup_app, first_device_type,
        CASE WHEN id IN (SELECT user_id FROM sessions) THEN 'yes' ELSE 'no' END AS has_sessions
    FROM ({_USERS_WITH_TRUE_RANK})
) UNPIVOT INCLUDE NULLS (segment FOR dimension IN (COLUMNS(* EXCLUDE (true_rank))))
GROUP BY dimension, segment
"""
