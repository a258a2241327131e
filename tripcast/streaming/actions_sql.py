"""DuckDB reference queries for the final results of the ``actions`` streaming jobs."""

from tripcast.plans.behaviour_sql import SESSION_FEATURES
from tripcast.plans.scoring_sql import ranked_countries_sql
from tripcast.streaming.signups_sql import NEW_USERS

ACTIVE_USER_FEATURES = (
    f"SELECT * FROM ({SESSION_FEATURES}) WHERE sessions_nb IS NOT NULL"
)

LIVE_RANKINGS = f"""
SELECT id, sessions_nb, list(country ORDER BY rank)[:5] AS top_countries,
    max(probability) AS top_probability
FROM ({ranked_countries_sql(NEW_USERS)})
LEFT JOIN (SELECT user_id AS id, count(*) AS sessions_nb FROM sessions GROUP BY user_id) USING (id)
GROUP BY id, sessions_nb
"""
