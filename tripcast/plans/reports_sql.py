"""DuckDB reference queries for the ``reports`` jobs."""

from tripcast.plans.users_sql import (
    DATED_USERS,
    DEVICE_BROWSER_FEATURES,
    SIGNUP_FEATURES,
    STACKED_USERS,
)

_FAILURE_COUNTS = (
    ("repeated_id", "users", "count(*) - count(DISTINCT id)"),
    ("bad_first_active", "users", "count(*) - count(first_active)"),
    ("before_cohort", "users", "count(*) FILTER (active_on < DATE '2013-07-01')"),
    ("bad_created_date", "users", "count(*) - count(created_on)"),
    ("created_before_active", "users", "count(*) FILTER (created_on < active_on)"),
    ("missing_age", "users", "count(*) - count(age)"),
    ("wrong_age", "users", "count(*) FILTER (age < 14 OR age > 87)"),
    ("missing_label", "train_users", "count(*) - count(country_destination)"),
    ("blank_user", "sessions", "count(*) FILTER (coalesce(user_id, '') = '')"),
    ("unknown_user", "matched", "count(*) FILTER (user_id <> '' AND NOT known)"),
    (
        "null_category",
        "sessions",
        "count(*) - count(action || action_type || action_detail || device_type)",
    ),
    ("missing_duration", "sessions", "count(*) - count(secs_elapsed)"),
    ("negative_duration", "sessions", "count(*) FILTER (secs_elapsed < 0)"),
    ("repeated_row", "sessions", "count(*) - count(DISTINCT sessions)"),
)

INPUT_CHECKS = f"""
WITH users AS ({DATED_USERS}),
matched AS (SELECT user_id, user_id IN (SELECT id FROM users) AS known FROM sessions)
""" + " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS checked, {failed} AS failed FROM {table}"
    for name, table, failed in _FAILURE_COUNTS
)

MONTHLY_COHORTS = f"""
SELECT strftime(first_active, '%Y-%m') AS month, count(*) AS users,
    count(country_destination) AS labelled, count(n) AS with_sessions,
    coalesce(sum(n), 0)::BIGINT AS actions, median(n) AS median_actions,
    avg((country_destination = 'NDF')::INT) AS ndf_share
FROM ({DATED_USERS})
LEFT JOIN (SELECT user_id AS id, count(*) AS n FROM sessions GROUP BY user_id) USING (id)
GROUP BY month
"""

USUAL_COMBINATIONS = f"""
WITH users AS (
    SELECT * FROM ({STACKED_USERS})
    JOIN ({SIGNUP_FEATURES}) USING (id) JOIN ({DEVICE_BROWSER_FEATURES}) USING (id)
),
pairs (pair, left_value, right_value, typical) AS (
    SELECT 'method_flow', signup_method, signup_flow_factor, b_signup_flow_typical FROM users
    UNION ALL
    SELECT 'app_device', signup_app, first_device_type, b_signup_app_typical FROM users
    UNION ALL
    SELECT 'device_browser', first_device_type, first_browser_adj, 1 - b_browser_nontypical
    FROM users
)
SELECT pair, left_value, right_value, count(*) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY pair, left_value) AS share,
    (rank() OVER (PARTITION BY pair, left_value ORDER BY count(*) DESC))::INT AS rank, typical
FROM pairs
GROUP BY pair, left_value, right_value, typical
"""
