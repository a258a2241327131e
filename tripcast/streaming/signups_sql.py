"""DuckDB reference queries for the final results of the ``signups`` streaming jobs."""

from tripcast.plans.scoring_sql import ranked_countries_sql
from tripcast.plans.users_sql import (
    CALENDAR_FEATURES,
    COHORT_USERS,
    DEVICE_BROWSER_FEATURES,
    REPAIRED_AGES,
    SIGNUP_FEATURES,
)

NEW_USERS = f"SELECT * FROM ({COHORT_USERS}) WHERE source = 'test_users'"

USER_FEATURES = f"""
SELECT ages.*, gender, signup_flow_factor, first_browser_adj,
    signup.* EXCLUDE (id, gender, signup_flow_factor),
    device.* EXCLUDE (id, first_browser_adj),
    calendar.* EXCLUDE (id)
FROM ({REPAIRED_AGES}) ages
JOIN ({SIGNUP_FEATURES}) signup USING (id)
JOIN ({DEVICE_BROWSER_FEATURES}) device USING (id)
JOIN ({CALENDAR_FEATURES}) calendar USING (id)
"""

DAILY_COHORT = f"""
SELECT active_on AS first_active_date, count(*) AS users,
    count(*) FILTER (signup_app IN ('iOS', 'Android')) AS mobile_users,
    count(*) FILTER (age < 14 OR age > 87) AS wrong_age_users,
    count(*) FILTER (created_on > active_on) AS delayed_users
FROM ({COHORT_USERS})
GROUP BY active_on
"""

LEVEL_STATUS = f"""
WITH counts AS (
    SELECT column_name, level, count(*) FILTER (source = 'test_users') AS n,
        count(country_destination) AS train_n
    FROM ({COHORT_USERS}) UNPIVOT INCLUDE NULLS (level FOR column_name IN (
        signup_method, signup_app, site_language, referral_channel, referral_campaign,
        first_device_type, first_browser
    ))
    GROUP BY column_name, level
),
judged AS (
    SELECT *, 1000 * n >= sum(n) OVER (PARTITION BY column_name) AS is_common,
        train_n > 0 AND 1000 * train_n >= sum(train_n) OVER (PARTITION BY column_name) AS was_common
    FROM counts
)
SELECT column_name, level, n, train_n,
    CASE WHEN is_common THEN if(was_common, 'common', 'rising')
        ELSE if(was_common, 'fading', 'rare') END AS status
FROM judged
WHERE n > 0
"""

INITIAL_RANKINGS = f"""
SELECT * EXCLUDE (margin)
FROM ({ranked_countries_sql(NEW_USERS, "SELECT * FROM sessions WHERE false")})
WHERE rank <= 5
"""
