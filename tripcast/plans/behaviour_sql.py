"""DuckDB reference queries for the ``behaviour`` jobs."""

from tripcast import preset
from tripcast.plans.users_sql import COHORT_USERS


def value_shares_sql(column: str, prefix: str, **values: str) -> str:
    """Build SQL for each value's share, aliased as ``<prefix>_<name>_pct``.

    The shares are null if ``column`` is null in any row of the group.
    """
    return ", ".join(
        f"CASE WHEN bool_and({column} IS NOT NULL) "
        f"THEN count(*) FILTER ({column} = '{value}') / count(*) END AS {prefix}_{name}_pct"
        for name, value in values.items()
    )


def spread_measures_sql(expr: str, name: str) -> str:
    """Build SQL for the minimum, maximum, median and range of an expression."""
    return (
        f"min({expr}) AS {name}_min, max({expr}) AS {name}_max, median({expr}) AS {name}_med, "
        f"max({expr}) - min({expr}) AS {name}_range"
    )


def _share_sql(condition: str, name: str) -> str:
    return f"count(*) FILTER ({condition}) / count(*) AS {name}_pct"


def _summarize_by_user_sql(*measures: str) -> str:
    return f"SELECT user_id, {', '.join(measures)} FROM sessions WHERE user_id NOTNULL GROUP BY 1"


_TYPE_MEASURES = (
    "count(*) AS sessions_nb",
    value_shares_sql(
        "action_type",
        "type",
        view="view",
        data="data",
        click="click",
        null="",
        unk="-unknown-",
        submit="submit",
        message="message_post",
        request="booking_request",
    ),
    _share_sql(f"action_type IN {preset.ACTIVE_TYPES}", "type_active"),
    _share_sql(f"action_type IN {preset.PASSIVE_TYPES}", "type_passive"),
)
_ACTION_MEASURES = (
    value_shares_sql(
        "action",
        "action",
        plans="travel_plans_current",
        book="book",
        apply_coupon="apply_coupon_click",
        ask_q="ask_question",
        respond="respond",
        apply_reservation="apply_reservation",
        requested="requested",
        update="update",
        search="search",
        social_connections="social_connections",
        complete_status="complete_status",
        pending="pending",
        travel_plans_current="travel_plans_current",
        reviews="reviews",
        active="active",
        manage_listing="manage_listing",
        identity="identity",
        verify="verify",
        personalize="personalize",
    ),
    _share_sql("contains(action, 'translate')", "action_translate"),
    _share_sql("contains(action, 'message_to_host')", "action_message_host"),
)
_ACTION_SIGNAL_MEASURES = (
    _share_sql(f"action IN {preset.HIGH_NO_BOOKING_ACTIONS}", "action_ndf_high"),
    _share_sql(f"action IN {preset.LOW_NO_BOOKING_ACTIONS}", "action_ndf_low"),
    _share_sql(
        f"action IN {preset.VERY_LOW_NO_BOOKING_ACTIONS}", "action_ndf_very_low"
    ),
)
_DETAIL_SIGNAL_MEASURE = _share_sql(
    f"action_detail IN {preset.LOW_NO_BOOKING_DETAILS}", "detail_ndf_low"
)
_DETAIL_MEASURES = (
    value_shares_sql(
        "action_detail",
        "detail",
        contact_host="contact_host",
        p5="p5",
        update_listing="update_listing",
        message_thread="message_thread",
        your_trips="your_trips",
        listing_reviews="listing_reviews",
        post_checkout_action="post_checkout_action",
        create_phone_numbers="create_phone_numbers",
    ),
    _share_sql("contains(action_detail, 'list')", "detail_listing"),
)
_DEVICE_MEASURES = (
    "count(DISTINCT [device_type]) AS device_type_nb",
    value_shares_sql(
        "device_type",
        "device",
        iphone="iPhone",
        mac="Mac Desktop",
        androidapp="Android App Unknown Phone/Tablet",
        androidphone="Android Phone",
        windows="Windows Desktop",
        ipodtouch="iPodtouch",
        ipad="iPad Tablet",
        unk="-unknown-",
    ),
)
_DURATION_MEASURES = spread_measures_sql("secs_elapsed", "secs_elapsed")

ALL_MEASURES = ", ".join(
    (
        *_TYPE_MEASURES,
        *_ACTION_MEASURES,
        *_ACTION_SIGNAL_MEASURES,
        *_DETAIL_MEASURES,
        _DETAIL_SIGNAL_MEASURE,
        *_DEVICE_MEASURES,
        _DURATION_MEASURES,
    )
)

ACTION_TYPE_SHARES = _summarize_by_user_sql(*_TYPE_MEASURES)
ACTION_SHARES = _summarize_by_user_sql(*_ACTION_MEASURES)
ACTION_DETAIL_SHARES = _summarize_by_user_sql(*_DETAIL_MEASURES)
BOOKING_SIGNAL_SHARES = _summarize_by_user_sql(
    *_ACTION_SIGNAL_MEASURES, _DETAIL_SIGNAL_MEASURE
)
DEVICE_USAGE = _summarize_by_user_sql(*_DEVICE_MEASURES)
DURATION_STATS = _summarize_by_user_sql(_DURATION_MEASURES)

COHORT_SESSIONS = (
    f"SELECT * FROM sessions WHERE user_id IN (SELECT id FROM ({COHORT_USERS}))"
)

SESSION_FEATURES = f"""
SELECT id, measures.* EXCLUDE (user_id)
FROM ({COHORT_USERS}) LEFT JOIN ({_summarize_by_user_sql(ALL_MEASURES)}) measures ON id = user_id
"""

ACTION_PROFILE = f"""
SELECT id, level, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY id) AS share
FROM (
    SELECT user_id AS id,
        CASE WHEN 1000 * count(*) OVER (PARTITION BY action) < count(*) OVER ()
            THEN 'Z_RARE' ELSE coalesce(action, 'NA') END AS level
    FROM ({COHORT_SESSIONS})
)
GROUP BY id, level
"""

DURATION_BY_ACTION = f"""
SELECT action, device_type, count(*) AS n, count(DISTINCT user_id) AS users, {_DURATION_MEASURES}
FROM sessions
GROUP BY action, device_type
"""
