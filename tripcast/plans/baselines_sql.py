"""DuckDB reference queries for the ``baselines`` jobs."""

from tripcast.plans.users_sql import LABELLED_USERS, UNLABELLED_USERS

SEGMENT_RANKING = f"""
WITH labelled AS (
    SELECT [first_device_type] AS segment, country_destination AS country FROM ({LABELLED_USERS})
),
candidates AS (
    SELECT id, [first_device_type] AS segment,
        unnest((SELECT list(DISTINCT country) FROM labelled)) AS country
    FROM ({UNLABELLED_USERS})
)
SELECT id,
    (row_number() OVER (PARTITION BY id ORDER BY coalesce(n, 0) DESC, overall DESC, country))::INT
        AS rank,
    country, coalesce(n, 0) / size AS segment_share
FROM candidates
JOIN (SELECT country, count(*) AS overall FROM labelled GROUP BY ALL) USING (country)
LEFT JOIN (SELECT segment, count(*) AS size FROM labelled GROUP BY ALL) USING (segment)
LEFT JOIN (SELECT *, count(*) AS n FROM labelled GROUP BY ALL) USING (segment, country)
QUALIFY rank <= 5
"""

BASELINE_BACKTEST = f"""
WITH labelled AS (
    SELECT strftime(first_active, '%Y-%m') AS month, country_destination AS country
    FROM ({LABELLED_USERS})
),
earlier AS (
    SELECT months.month, country, count(*) AS n
    FROM (SELECT DISTINCT month FROM labelled) months
    JOIN labelled ON labelled.month < months.month
    GROUP BY ALL
),
lists AS (
    SELECT month, list(country ORDER BY n DESC, country)[:5] AS top_countries,
        sum(n)::BIGINT AS n_train
    FROM earlier
    GROUP BY month
)
SELECT month, top_countries, n_train, count(*) AS n_holdout,
    avg((country <> top_countries[1])::INT) AS error,
    avg(coalesce(1 / log2(list_position(top_countries, country) + 1), 0)) AS ndcg
FROM labelled JOIN lists USING (month)
GROUP BY ALL
"""
