"""Tests for the sign-up and device rules, using synthetic accounts for every value combination."""

from itertools import product

from tests.support import collect_rows, write_table
from tripcast.plans import users

DESKTOPS = {"Desktop (Other)", "Mac Desktop", "Windows Desktop"}
WEB_DEVICES = DESKTOPS | {
    "Android Tablet",
    "iPad",
    "Other/Unknown",
    "SmartPhone (Other)",
}
DEVICES = WEB_DEVICES | {"Android Phone", "iPhone", "ipad"}
BROWSER_FAMILIES = {
    "Safari": {"Safari", "Apple Mail", "Mobile Safari"},
    "Chrome": {"Chrome", "Chrome Mobile", "Chromium"},
    "IE": {"IE", "IE Mobile", "Outlook 2007"},
    "Firefox": {"Firefox", "Mobile Firefox", "Mozilla"},
    "Opera": {"Opera", "Opera Mini", "Opera Mobile"},
    "Android Browser": {"Android Browser"},
    "-unknown-": {"-unknown-"},
    "chromium": {"chromium"},
}


def run_on_combinations(spark, data_dir, job, **column_values):
    """Run the job on every combination of column values and return rows keyed by combination."""
    combos_by_id = {repr(combo): combo for combo in product(*column_values.values())}
    records = [
        {"id": key, **dict(zip(column_values, combo))}
        for key, combo in combos_by_id.items()
    ]
    write_table(data_dir, "train_users", records)
    write_table(data_dir, "test_users", [])
    result_df = job(spark, str(data_dir))
    rows = [dict(zip(result_df.columns, row)) for row in collect_rows(result_df)]
    return {combos_by_id[row["id"]]: row for row in rows}


def get_matching_combinations(rows, column, value=1):
    return {combo for combo, row in rows.items() if row[column] == value}


def test_flags_typical_flow_per_signup_method(spark, tmp_path):
    methods = ["basic", "facebook", "google", "weibo", "Basic"]
    flows = [0, 1, 12]
    job = users.signup_features
    rows = run_on_combinations(
        spark, tmp_path, job, signup_method=methods, signup_flow=flows
    )
    typical_pairs = {("basic", 0), ("facebook", 0), ("google", 12), ("weibo", 12)}
    assert get_matching_combinations(rows, "b_signup_flow_typical") == typical_pairs


def test_flags_typical_devices_per_signup_app(spark, tmp_path):
    apps = ["Web", "iOS", "Android", "Lite"]
    job = users.signup_features
    rows = run_on_combinations(
        spark, tmp_path, job, signup_app=apps, first_device_type=DEVICES
    )
    typical_pairs = {
        ("Android", "Android Phone"),
        ("iOS", "iPhone"),
        *product(["Web"], WEB_DEVICES),
    }
    assert get_matching_combinations(rows, "b_signup_app_typical") == typical_pairs
    assert get_matching_combinations(rows, "b_signup_app_mobile") == set(
        product(["iOS", "Android"], DEVICES)
    )


def test_classifies_devices_and_typical_browsers(spark, tmp_path):
    browsers = set().union(*BROWSER_FAMILIES.values())
    job = users.device_browser_features
    rows = run_on_combinations(
        spark, tmp_path, job, first_device_type=DEVICES, first_browser=browsers
    )
    devices_by_category = {
        "desktop": DESKTOPS,
        "android": ["Android Phone", "Android Tablet"],
        "phone": ["Android Phone", "iPhone", "SmartPhone (Other)"],
        "apple": ["iPad", "iPhone", "Mac Desktop"],
        "iapple": ["iPad", "iPhone"],
        "tablet": ["iPad", "Android Tablet"],
    }
    for category, devices in devices_by_category.items():
        assert get_matching_combinations(
            rows, f"b_first_device_type_{category}"
        ) == set(product(devices, browsers))
    for family, members in BROWSER_FAMILIES.items():
        assert get_matching_combinations(rows, "first_browser_adj", family) == set(
            product(DEVICES, members)
        )
    typical_pairs = {
        *product(DEVICES, ["-unknown-"]),
        *product(["Android Phone"], [*BROWSER_FAMILIES["Chrome"], "Android Browser"]),
        *product(["Android Tablet"], [*BROWSER_FAMILIES["IE"], "Android Browser"]),
        *product(["iPad", "iPhone"], BROWSER_FAMILIES["Safari"]),
    }
    assert get_matching_combinations(rows, "b_browser_nontypical", 0) == typical_pairs
