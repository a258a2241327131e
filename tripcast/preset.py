"""Travel site configuration: the user cohort and feature definitions."""

from __future__ import annotations

import datetime as dt

from tripcast.functions.conditions import Contains, Equals, OneOf
from tripcast.functions.dates import FRIDAY, SATURDAY, SUNDAY
from tripcast.operators.calendar import CalendarRules
from tripcast.operators.cleaning import (
    AnomalyFlags,
    AsCategory,
    Canonicalize,
    CombinationFlag,
    Flag,
    ParseDate,
    ParsePackedTimestamp,
    RepairAge,
)
from tripcast.operators.features import FeatureConfig
from tripcast.operators.measures import (
    DistinctCount,
    RowCount,
    Share,
    build_value_shares,
    build_spread_measures,
)
from tripcast.operators.tables import Cohort

LABEL = "country_destination"
NO_BOOKING = "NDF"
UNKNOWN = "-unknown-"

# Populated only after a user books, so it leaks the label.
LEAKAGE_COLUMN = "date_first_booking"

# Earlier users are excluded; experiments use the last labelled quarter as an out-of-time holdout.
COHORT = Cohort("timestamp_first_active", dt.date(2013, 7, 1))
HOLDOUT_START = dt.date(2014, 4, 1)

# Category levels below this share of users are treated as rare.
MIN_LEVEL_SHARE = 0.001

# Number of countries submitted per user.
TOP_K = 5

# Default versions for the stored features and model.
FEATURE_VERSION = "10_02"
MODEL_VERSION = "10_02_01"

DATE_RULES = (
    ParseDate("date_account_created"),
    ParsePackedTimestamp("timestamp_first_active", "first_active"),
)

# Bounds for plausible ages and for birth years entered in the age field.
PLAUSIBLE_AGES = (14, 87)
AGE_RULES = (
    AnomalyFlags("age", plausible=PLAUSIBLE_AGES, sentinel=105, year_cutoff=2013),
    RepairAge(
        "age", "age_adj", valid=(14, 90), birth_years=(1900, 2013), as_of_year=2014
    ),
)

MOBILE_SIGNUP = OneOf("signup_app", ("iOS", "Android"))

# Typical signup flow for each signup method.
TYPICAL_FLOW = CombinationFlag(
    "b_signup_flow_typical",
    (
        (OneOf("signup_method", ("google", "weibo")), Equals("signup_flow", 12)),
        (OneOf("signup_method", ("basic", "facebook")), Equals("signup_flow", 0)),
    ),
)

# Typical devices for each signup app.
WEB_DEVICES = (
    "Android Tablet",
    "Desktop (Other)",
    "iPad",
    "Mac Desktop",
    "Other/Unknown",
    "SmartPhone (Other)",
    "Windows Desktop",
)
TYPICAL_APP = CombinationFlag(
    "b_signup_app_typical",
    (
        (
            Equals("signup_app", "Android"),
            OneOf("first_device_type", ("Android Phone",)),
        ),
        (Equals("signup_app", "iOS"), OneOf("first_device_type", ("iPhone",))),
        (Equals("signup_app", "Web"), OneOf("first_device_type", WEB_DEVICES)),
    ),
)

SIGNUP_RULES = (
    Canonicalize("gender", "gender", {"OTHER": (UNKNOWN,)}),
    AsCategory("signup_flow", "signup_flow_factor"),
    Flag("b_signup_app_mobile", MOBILE_SIGNUP),
    TYPICAL_FLOW,
    TYPICAL_APP,
)

# Canonical browser families and their aliases.
BROWSER_FAMILIES = Canonicalize(
    "first_browser",
    "first_browser_adj",
    {
        "Safari": ("Apple Mail", "Mobile Safari"),
        "Chrome": ("Chrome Mobile", "Chromium"),
        "IE": ("IE Mobile", "Outlook 2007"),
        "Firefox": ("Mobile Firefox", "Mozilla"),
        "Opera": ("Opera Mini", "Opera Mobile"),
    },
)

# Typical (device, browser family) pairs; any other pair is flagged.
UNUSUAL_BROWSER = CombinationFlag(
    "b_browser_nontypical",
    (
        (Equals("first_browser_adj", UNKNOWN),),
        (
            Equals("first_device_type", "Android Phone"),
            OneOf("first_browser_adj", ("Chrome", "Android Browser")),
        ),
        (
            Equals("first_device_type", "Android Tablet"),
            OneOf("first_browser_adj", ("IE", "Android Browser")),
        ),
        (Equals("first_device_type", "iPad"), Equals("first_browser_adj", "Safari")),
        (Equals("first_device_type", "iPhone"), Equals("first_browser_adj", "Safari")),
    ),
    negate=True,
)

# Category flags for the first device; the categories are not mutually exclusive.
DEVICE_RULES = (
    BROWSER_FAMILIES,
    Flag("b_first_device_type_desktop", Contains("first_device_type", "Desktop")),
    Flag("b_first_device_type_android", Contains("first_device_type", "Android")),
    Flag("b_first_device_type_phone", Contains("first_device_type", "Phone")),
    Flag(
        "b_first_device_type_apple",
        OneOf("first_device_type", ("iPad", "iPhone", "Mac Desktop")),
    ),
    Flag("b_first_device_type_iapple", OneOf("first_device_type", ("iPad", "iPhone"))),
    Flag(
        "b_first_device_type_tablet",
        OneOf("first_device_type", ("iPad", "Android Tablet")),
    ),
    UNUSUAL_BROWSER,
)

# The season is the quarter in which the users to be scored signed up.
CALENDAR = CalendarRules(
    weekend_days=(FRIDAY, SATURDAY), closed_days=(SUNDAY,), season_months=(7, 8, 9)
)

# Active action types change state; passive ones are read-only.
ACTIVE_TYPES = (
    "booking_request",
    "booking_response",
    "message_post",
    "modify",
    "partner_callback",
    "submit",
)
PASSIVE_TYPES = ("click", "data", "view")

ACTION_COUNT = RowCount("sessions_nb")

# Feature names mapped to the action_type values they measure.
TYPE_MEASURES = (
    ACTION_COUNT,
    *build_value_shares(
        "action_type",
        {
            "type_view_pct": "view",
            "type_data_pct": "data",
            "type_click_pct": "click",
            "type_null_pct": "",
            "type_unk_pct": UNKNOWN,
            "type_submit_pct": "submit",
            "type_message_pct": "message_post",
            "type_request_pct": "booking_request",
        },
    ),
    Share("type_active_pct", OneOf("action_type", ACTIVE_TYPES)),
    Share("type_passive_pct", OneOf("action_type", PASSIVE_TYPES)),
)

# Feature names mapped to the action values they measure.
ACTION_MEASURES = (
    *build_value_shares(
        "action",
        {
            "action_plans_pct": "travel_plans_current",
            "action_book_pct": "book",
            "action_apply_coupon_pct": "apply_coupon_click",
            "action_ask_q_pct": "ask_question",
            "action_respond_pct": "respond",
            "action_apply_reservation_pct": "apply_reservation",
            "action_requested_pct": "requested",
            "action_update_pct": "update",
            "action_search_pct": "search",
            "action_social_connections_pct": "social_connections",
            "action_complete_status_pct": "complete_status",
            "action_pending_pct": "pending",
            "action_travel_plans_current_pct": "travel_plans_current",
            "action_reviews_pct": "reviews",
            "action_active_pct": "active",
            "action_manage_listing_pct": "manage_listing",
            "action_identity_pct": "identity",
            "action_verify_pct": "verify",
            "action_personalize_pct": "personalize",
        },
    ),
    Share("action_translate_pct", Contains("action", "translate")),
    Share("action_message_host_pct", Contains("action", "message_to_host")),
)

# Manually selected actions and details whose users have an unusually high or low no-booking rate.
HIGH_NO_BOOKING_ACTIONS = (
    "host_summary",
    "uptodate",
    "manage_listing",
    "phone_verification_modal",
    "set_user",
    "recommend",
)
LOW_NO_BOOKING_ACTIONS = (
    "message_to_host_focus",
    "phone_verification_success",
    "slideshow",
    "message_to_host_change",
    "agree_terms_check",
    "12",
    "pending",
    "change",
    "complete_status",
    "ajax_price_and_availability",
    "itinerary",
    "requested",
    "receipt",
    "guest_booked_elsewhere",
    "email_itinerary_colorbox",
    "add_guests",
)
VERY_LOW_NO_BOOKING_ACTIONS = (
    "receipt",
    "guest_booked_elsewhere",
    "email_itinerary_colorbox",
    "add_guests",
)
LOW_NO_BOOKING_DETAILS = (
    "at_checkpoint",
    "message_to_host_focus",
    "phone_verification_success",
    "message_to_host_change",
    "change_or_alter",
    "alteration_field",
    "guest_itinerary",
    "pending",
    "p5",
    "post_checkout_action",
    "guest_receipt",
)
ACTION_SIGNAL_MEASURES = (
    Share("action_ndf_high_pct", OneOf("action", HIGH_NO_BOOKING_ACTIONS)),
    Share("action_ndf_low_pct", OneOf("action", LOW_NO_BOOKING_ACTIONS)),
    Share("action_ndf_very_low_pct", OneOf("action", VERY_LOW_NO_BOOKING_ACTIONS)),
)
DETAIL_SIGNAL_MEASURES = (
    Share("detail_ndf_low_pct", OneOf("action_detail", LOW_NO_BOOKING_DETAILS)),
)

# Feature names mapped to the action_detail values (page or element) they measure.
DETAIL_MEASURES = (
    *build_value_shares(
        "action_detail",
        {
            "detail_contact_host_pct": "contact_host",
            "detail_p5_pct": "p5",
            "detail_update_listing_pct": "update_listing",
            "detail_message_thread_pct": "message_thread",
            "detail_your_trips_pct": "your_trips",
            "detail_listing_reviews_pct": "listing_reviews",
            "detail_post_checkout_action_pct": "post_checkout_action",
            "detail_create_phone_numbers_pct": "create_phone_numbers",
        },
    ),
    Share("detail_listing_pct", Contains("action_detail", "list")),
)

# Feature names mapped to the session log's device_type values they measure.
DEVICE_MEASURES = (
    DistinctCount("device_type_nb", "device_type"),
    *build_value_shares(
        "device_type",
        {
            "device_iphone_pct": "iPhone",
            "device_mac_pct": "Mac Desktop",
            "device_androidapp_pct": "Android App Unknown Phone/Tablet",
            "device_androidphone_pct": "Android Phone",
            "device_windows_pct": "Windows Desktop",
            "device_ipodtouch_pct": "iPodtouch",
            "device_ipad_pct": "iPad Tablet",
            "device_unk_pct": UNKNOWN,
        },
    ),
)

DURATION_MEASURES = build_spread_measures("secs_elapsed")

SESSION_MEASURES = (
    *TYPE_MEASURES,
    *ACTION_MEASURES,
    *ACTION_SIGNAL_MEASURES,
    *DETAIL_MEASURES,
    *DETAIL_SIGNAL_MEASURES,
    *DEVICE_MEASURES,
    *DURATION_MEASURES,
)

FEATURES = FeatureConfig(
    id_column="id",
    label=LABEL,
    log_key="user_id",
    cohort=COHORT,
    rules=(*DATE_RULES, *AGE_RULES, *SIGNUP_RULES, *DEVICE_RULES),
    drop=(LEAKAGE_COLUMN, "timestamp_first_active"),
    calendar=CALENDAR,
    min_level_share=MIN_LEVEL_SHARE,
    measures=SESSION_MEASURES,
)
