"""DuckDB SQL equivalents of the ``signals`` jobs."""

from tripcast.plans.behaviour_sql import COHORT_SESSIONS
from tripcast.plans.users_sql import LABELLED_USERS

NO_BOOKING_RATES = f"""
WITH acts AS (
    SELECT id, country_destination = 'NDF' AS ndf, action, action_detail
    FROM sessions JOIN ({LABELLED_USERS}) ON user_id = id
),
rates AS (
    SELECT column_name, value, count(DISTINCT id) AS users,
        count(DISTINCT id) FILTER (ndf) AS ndf_users
    FROM acts UNPIVOT (value FOR column_name IN (action, action_detail))
    GROUP BY column_name, value
)
SELECT *, ndf_users / users AS ndf_rate,
    ndf_users / users
        / (SELECT nullif(count(DISTINCT id) FILTER (ndf), 0) / count(DISTINCT id) FROM acts) AS lift
FROM rates
"""


def _group_share_sql(direction: str, group_size: int) -> str:
    actions_sql = (
        f"SELECT value FROM qualified ORDER BY ndf_rate {direction}, users DESC, value"
    )
    return (
        f"sum((action IN ({actions_sql} LIMIT {group_size}) IS TRUE)::INT) / count(*)"
    )


REFRESHED_SIGNAL_SHARES = f"""
WITH qualified AS (
    SELECT * FROM ({NO_BOOKING_RATES})
    WHERE column_name = 'action' AND users >= 20
        AND 100 * users >= (SELECT count(*) FROM ({LABELLED_USERS}))
)
SELECT user_id AS id,
    {_group_share_sql("DESC", 6)} AS action_ndf_high_pct,
    {_group_share_sql("ASC", 16)} AS action_ndf_low_pct,
    {_group_share_sql("ASC", 4)} AS action_ndf_very_low_pct
FROM ({COHORT_SESSIONS})
GROUP BY user_id
"""
