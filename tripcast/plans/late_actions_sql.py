"""DuckDB reference queries for the ``late_actions`` jobs."""

from tripcast.plans.behaviour_sql import ALL_MEASURES
from tripcast.plans.scoring_sql import ranked_countries_sql
from tripcast.plans.users_sql import COHORT_USERS, UNLABELLED_USERS

ALL_ACTIONS = "SELECT * FROM sessions UNION ALL BY NAME SELECT * FROM late_sessions"
_AFFECTED_USERS = f"SELECT * FROM ({UNLABELLED_USERS}) WHERE id IN (SELECT user_id FROM late_sessions)"

MERGED_SESSION_FEATURES = f"""
SELECT id, measures.* EXCLUDE (user_id)
FROM ({COHORT_USERS}) LEFT JOIN (
    SELECT user_id, {ALL_MEASURES}, max(delivered_on) AS last_delivery
    FROM ({ALL_ACTIONS})
    GROUP BY user_id
) measures ON id = user_id
"""

CHANGED_RANKINGS = f"""
SELECT id, rank, earlier.country AS previous_country, later.country, later.probability,
    earlier.country <> later.country AS changed
FROM ({ranked_countries_sql(_AFFECTED_USERS)}) earlier
JOIN ({ranked_countries_sql(_AFFECTED_USERS, ALL_ACTIONS)}) later USING (id, rank)
WHERE rank <= 5
"""
