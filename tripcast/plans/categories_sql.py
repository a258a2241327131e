"""DuckDB reference queries for the ``categories`` jobs."""

from tripcast.plans.users_sql import COHORT_USERS, DEVICE_BROWSER_FEATURES

USER_VALUES = f"""
SELECT * FROM (
    SELECT id, country_destination AS country, signup_method, signup_app, site_language,
        referral_channel, referral_campaign, first_device_type, first_browser, first_browser_adj,
        CASE WHEN gender = '-unknown-' THEN 'OTHER' ELSE gender END AS gender,
        signup_flow::VARCHAR AS signup_flow_factor,
        (dayofweek(created_on) + 1)::VARCHAR AS date_account_created_wday,
        (dayofweek(active_on) + 1)::VARCHAR AS first_active_date_wday
    FROM ({COHORT_USERS}) JOIN ({DEVICE_BROWSER_FEATURES}) USING (id)
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id, country))))
"""

USER_LEVELS = f"""
SELECT id, country, column_name,
    CASE WHEN 1000 * count(*) OVER (PARTITION BY column_name, value)
        < count(*) OVER (PARTITION BY column_name)
        THEN 'Z_RARE' ELSE coalesce(value, 'NA') END AS level
FROM ({USER_VALUES})
"""

LEVEL_COUNTS = f"""
SELECT column_name, value AS level, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
    1000 * count(*) < sum(count(*)) OVER (PARTITION BY column_name) AS is_rare
FROM ({USER_VALUES})
GROUP BY column_name, value
"""

LEVEL_POSITIONS = f"""
SELECT column_name, level, count(*) AS n,
    (row_number() OVER (PARTITION BY column_name ORDER BY level) - 1)::INT AS position,
    column_name || '_' || level AS indicator
FROM ({USER_LEVELS})
GROUP BY column_name, level
"""

USER_INDICATORS = f"""
SELECT id, list_sort(list(column_name || '_' || level)) AS indicators
FROM ({USER_LEVELS})
GROUP BY id
"""

INDICATORS_BY_TRAIN_VOCABULARY = f"""
WITH user_values AS ({USER_VALUES}),
fitted AS (
    SELECT column_name, value,
        1000 * count(*) >= sum(count(*)) OVER (PARTITION BY column_name) AS kept
    FROM user_values WHERE country IS NOT NULL
    GROUP BY column_name, value
),
encoded AS (
    SELECT id, kept, u.column_name || '_' || CASE
        WHEN kept THEN coalesce(u.value, 'NA')
        WHEN u.column_name IN (SELECT column_name FROM fitted WHERE NOT kept OR value = 'Z_RARE')
        THEN 'Z_RARE' END AS indicator
    FROM user_values u
    LEFT JOIN fitted f ON u.column_name = f.column_name AND u.value IS NOT DISTINCT FROM f.value
    WHERE country IS NULL
)
SELECT id, list_sort(coalesce(list(indicator) FILTER (indicator IS NOT NULL), [])) AS indicators,
    (count(*) - count(kept))::INT AS unseen
FROM encoded
GROUP BY id
"""

DESTINATION_MIX = f"""
WITH labelled AS (SELECT * FROM ({USER_LEVELS}) WHERE country IS NOT NULL),
overall AS (SELECT country, count(*) / sum(count(*)) OVER () AS fraction FROM labelled GROUP BY 1),
mix AS (
    SELECT column_name, level, country, count(*) AS users,
        count(*) / sum(count(*)) OVER (PARTITION BY column_name, level) AS share
    FROM labelled
    GROUP BY column_name, level, country
)
SELECT mix.*, share / fraction AS lift FROM mix JOIN overall USING (country)
"""

LEVEL_SHIFT = f"""
SELECT *, test_share / nullif(train_share, 0) AS ratio
FROM (
    SELECT *,
        train_n / nullif(sum(train_n) OVER (PARTITION BY column_name), 0) AS train_share,
        test_n / nullif(sum(test_n) OVER (PARTITION BY column_name), 0) AS test_share
    FROM (
        SELECT column_name, level, count(country) AS train_n, count(*) - count(country) AS test_n
        FROM ({USER_LEVELS})
        GROUP BY column_name, level
    )
)
"""
