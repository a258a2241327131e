"""DuckDB reference query for the final result of the ``csv_stream`` job."""

from tripcast.plans.deliveries_sql import LOADED_SESSIONS

FILE_AUDIT = f"""
SELECT file_name, count(*) - count(loaded.accepted) AS skipped,
    count(*) FILTER (loaded.accepted) AS accepted,
    count(*) FILTER (NOT loaded.accepted) AS rejected,
    count(DISTINCT user_id) AS users,
    count(*) FILTER (action_type = '') AS empty_types,
    count(*) FILTER (loaded.accepted AND action_type IS NULL) AS null_types,
    count(secs_elapsed) AS timed
FROM session_csv_lines LEFT JOIN ({LOADED_SESSIONS}) loaded USING (line_id)
GROUP BY file_name
"""
