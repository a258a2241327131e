"""DuckDB reference queries for the ``commerce`` jobs."""

from tripcast.plans.behaviour_sql import value_shares_sql, spread_measures_sql

_EVENT_TYPES = {
    event_type: event_type
    for event_type in ("click", "error", "purchase", "signup", "view")
}

CUSTOMER_ACTIVITY = f"""
SELECT c_custkey, activity.* EXCLUDE (user_id)
FROM customer LEFT JOIN (
    SELECT user_id, count(*) AS events_nb,
        {value_shares_sql("event_type", "type", **_EVENT_TYPES)},
        count(DISTINCT [event_type]) AS event_type_nb,
        {spread_measures_sql("CASE WHEN isfinite(value) THEN value END", "value")}
    FROM events
    GROUP BY user_id
) activity ON c_custkey = user_id
"""


def _indicator_sql(column: str) -> str:
    return (
        f"'{column}_' || CASE WHEN 1000 * count(*) OVER (PARTITION BY {column}) < count(*) OVER () "
        f"THEN 'Z_RARE' ELSE coalesce({column}, 'NA') END"
    )


ORDER_FEATURES = f"""
SELECT o_orderkey,
    (dayname(o_orderdate) IN ('Friday', 'Saturday'))::INT AS is_weekend,
    day(o_orderdate)::INT AS day_int,
    (quarter(o_orderdate) IS NOT DISTINCT FROM 3)::INT AS same_season,
    list_sort([
        {_indicator_sql("o_orderstatus")},
        {_indicator_sql("o_orderpriority")},
        {_indicator_sql("o_orderdate_wday")}
    ]) AS indicators,
    lines.* EXCLUDE (l_orderkey)
FROM (SELECT *, (dayofweek(o_orderdate) + 1)::VARCHAR AS o_orderdate_wday FROM orders)
LEFT JOIN (
    SELECT l_orderkey, count(*) AS lines_nb,
        CASE WHEN bool_and(l_returnflag IS NOT NULL)
            THEN avg((l_returnflag = 'R')::INT) END AS returned_pct,
        count(DISTINCT [l_suppkey]) AS supplier_nb,
        median(l_quantity) FILTER (isfinite(l_quantity)) AS quantity_med
    FROM lineitem
    GROUP BY l_orderkey
) lines ON o_orderkey = l_orderkey
"""
