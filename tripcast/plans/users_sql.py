"""DuckDB SQL equivalents of the ``users`` jobs."""

from tripcast.preset import WEB_DEVICES

STACKED_USERS = """
SELECT * EXCLUDE (date_first_booking), 'train_users' AS source FROM train_users
UNION ALL BY NAME
SELECT * EXCLUDE (date_first_booking), 'test_users' AS source FROM test_users
"""

DATED_USERS = f"""
SELECT *,
    CASE WHEN regexp_full_match(timestamp_first_active::VARCHAR, '[0-9]{{12}}[0-5][0-9]')
        THEN try_strptime(timestamp_first_active::VARCHAR, '%Y%m%d%H%M%S') END AS first_active,
    first_active::DATE AS active_on,
    CASE WHEN regexp_full_match(date_account_created, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
        AND NOT starts_with(date_account_created, '0000')
        THEN TRY_CAST(date_account_created AS DATE) END AS created_on
FROM ({STACKED_USERS})
"""

COHORT_USERS = f"SELECT * FROM ({DATED_USERS}) WHERE active_on >= DATE '2013-07-01'"
LABELLED_USERS = f"SELECT * FROM ({COHORT_USERS}) WHERE country_destination IS NOT NULL"
UNLABELLED_USERS = f"SELECT * FROM ({COHORT_USERS}) WHERE country_destination IS NULL"

COHORT_DATES = f"""
SELECT id, first_active, active_on AS first_active_date, created_on AS date_account_created,
    country_destination
FROM ({COHORT_USERS})
"""

REPAIRED_AGES = f"""
SELECT id, age,
    (age < 14 OR age > 87)::INT AS b_age_wrong,
    (age = 105)::INT AS b_age_105,
    (age >= 2013)::INT AS b_age_2013,
    CASE WHEN age BETWEEN 14 AND 90 THEN age
        WHEN age >= 1900 AND age < 2013 THEN 2014 - age END AS age_adj
FROM ({STACKED_USERS})
"""

SIGNUP_FEATURES = f"""
SELECT id,
    CASE WHEN gender = '-unknown-' THEN 'OTHER' ELSE gender END AS gender,
    signup_flow::VARCHAR AS signup_flow_factor,
    CASE WHEN signup_app IN ('iOS', 'Android') THEN 1 ELSE 0 END AS b_signup_app_mobile,
    CASE WHEN signup_method IN ('google', 'weibo') THEN (signup_flow = 12)::INT
        WHEN signup_method IN ('basic', 'facebook') THEN (signup_flow = 0)::INT
        ELSE 0 END AS b_signup_flow_typical,
    CASE WHEN first_device_type = 'Android Phone' THEN (signup_app = 'Android')::INT
        WHEN first_device_type = 'iPhone' THEN (signup_app = 'iOS')::INT
        WHEN first_device_type IN {WEB_DEVICES} THEN (signup_app = 'Web')::INT
        ELSE 0 END AS b_signup_app_typical
FROM ({STACKED_USERS})
"""

DEVICE_BROWSER_FEATURES = f"""
SELECT id,
    CASE WHEN first_browser IN ('Apple Mail', 'Mobile Safari') THEN 'Safari'
        WHEN first_browser IN ('Chrome Mobile', 'Chromium') THEN 'Chrome'
        WHEN first_browser IN ('IE Mobile', 'Outlook 2007') THEN 'IE'
        WHEN first_browser IN ('Mobile Firefox', 'Mozilla') THEN 'Firefox'
        WHEN first_browser IN ('Opera Mini', 'Opera Mobile') THEN 'Opera'
        ELSE first_browser END AS first_browser_adj,
    (device LIKE '%Desktop%')::INT AS b_first_device_type_desktop,
    (device LIKE '%Android%')::INT AS b_first_device_type_android,
    (device LIKE '%Phone%')::INT AS b_first_device_type_phone,
    (device IN ('iPad', 'iPhone', 'Mac Desktop') IS TRUE)::INT AS b_first_device_type_apple,
    (device IN ('iPad', 'iPhone') IS TRUE)::INT AS b_first_device_type_iapple,
    (device IN ('iPad', 'Android Tablet') IS TRUE)::INT AS b_first_device_type_tablet,
    CASE first_browser_adj
        WHEN '-unknown-' THEN 0
        WHEN 'Chrome' THEN (device <> 'Android Phone')::INT
        WHEN 'IE' THEN (device <> 'Android Tablet')::INT
        WHEN 'Android Browser' THEN (device NOT IN ('Android Phone', 'Android Tablet'))::INT
        WHEN 'Safari' THEN (device NOT IN ('iPad', 'iPhone'))::INT
        ELSE CASE WHEN first_browser IS NOT NULL THEN 1 END END AS b_browser_nontypical
FROM (SELECT *, first_device_type AS device FROM ({STACKED_USERS}))
"""


def _date_features_sql(date_column: str, name: str) -> str:
    return f"""
    (dayofweek({date_column}) + 1)::INT AS {name}_wday,
    (dayname({date_column}) IN ('Friday', 'Saturday'))::INT AS {name}_is_weekend,
    (dayname({date_column}) = 'Sunday' OR {date_column} IN (SELECT holiday FROM holiday_calendar))::INT
        AS {name}_is_holiday,
    day({date_column})::INT AS {name}_day_int,
    (quarter({date_column}) IS NOT DISTINCT FROM 3)::INT AS {name}_same_season"""


CALENDAR_FEATURES = f"""
SELECT id,
    hour(first_active)::INT AS first_active_hour,
    minute(first_active)::INT AS first_active_minute,
    second(first_active)::INT AS first_active_second,
    {_date_features_sql("created_on", "date_account_created")},
    {_date_features_sql("active_on", "first_active_date")},
    (created_on - active_on)::INT AS d_date_account_created_first_active_date,
    (active_on - created_on)::INT AS d_first_active_date_date_account_created
FROM ({COHORT_USERS})
"""

EXTENDED_DATE_PARTS = f"""
WITH cohort AS ({COHORT_USERS}),
dates AS (
    SELECT id, 'first_active_date' AS date_column, active_on AS d FROM cohort
    UNION ALL
    SELECT id, 'date_account_created', created_on FROM cohort
)
SELECT id, date_column, year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month,
    ((dayofyear(d) - 1) // 7 + 1)::INT AS week, day(d)::INT AS day, dayofyear(d)::INT AS yday,
    d IS NULL AS is_missing
FROM dates
"""
