"""DuckDB reference queries for the ``feature_tables`` jobs."""

from tripcast.plans.behaviour_sql import SESSION_FEATURES
from tripcast.plans.categories_sql import USER_INDICATORS, USER_LEVELS
from tripcast.plans.users_sql import (
    CALENDAR_FEATURES,
    COHORT_USERS,
    DEVICE_BROWSER_FEATURES,
    LABELLED_USERS,
    REPAIRED_AGES,
    SIGNUP_FEATURES,
)

NUMERIC_FEATURES = f"""
SELECT * EXCLUDE (gender, signup_flow_factor, first_browser_adj, date_account_created_wday,
    first_active_date_wday)
FROM (
    SELECT id, CASE WHEN country_destination IS NULL THEN 'test' ELSE 'train' END AS split,
        country_destination, age, signup_flow
    FROM ({COHORT_USERS})
)
JOIN (SELECT * EXCLUDE (age) FROM ({REPAIRED_AGES})) USING (id)
JOIN ({SIGNUP_FEATURES}) USING (id)
JOIN ({DEVICE_BROWSER_FEATURES}) USING (id)
JOIN ({CALENDAR_FEATURES}) USING (id)
JOIN ({SESSION_FEATURES}) USING (id)
"""

FEATURE_TABLES = (
    f"SELECT * FROM ({NUMERIC_FEATURES}) JOIN ({USER_INDICATORS}) USING (id)"
)

FEATURE_VALUES = f"""
SELECT * FROM (
    SELECT id, split, country_destination,
        COLUMNS(* EXCLUDE (id, split, country_destination))::DOUBLE
    FROM ({NUMERIC_FEATURES})
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id, split, country_destination))))
"""

LABEL_DICTIONARY = f"""
SELECT country_destination AS country,
    (row_number() OVER (ORDER BY country_destination) - 1)::INT AS class_id,
    count(*) AS users, (count(*) OVER ())::INT AS num_class
FROM ({LABELLED_USERS})
GROUP BY country_destination
"""

DESIGN_MATRIX = f"""
WITH user_levels AS ({USER_LEVELS}),
numbers AS (
    SELECT id, country_destination AS country, list(value ORDER BY feature) AS numbers
    FROM ({FEATURE_VALUES})
    GROUP BY id, country_destination
),
indicators AS (
    SELECT id,
        list((own.level = known.level)::INT::DOUBLE ORDER BY column_name, known.level) AS bits
    FROM user_levels own
    JOIN (SELECT DISTINCT column_name, level FROM user_levels) known USING (column_name)
    GROUP BY id
)
SELECT id, class_id AS label, numbers || bits AS features
FROM numbers JOIN indicators USING (id) LEFT JOIN ({LABEL_DICTIONARY}) USING (country)
"""

FEATURE_SUMMARY = f"""
SELECT split, feature, count(*) AS n, count(*) - count(value) AS n_missing,
    count(DISTINCT value) AS n_distinct, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value, median(value) AS median_value
FROM ({FEATURE_VALUES})
GROUP BY split, feature
"""
