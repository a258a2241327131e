"""Small input tables covering edge cases. All data, including malformed lines, is synthetic."""

import datetime as dt
import random
from itertools import count

from tests.support import write_table
from tripcast import preset
from tripcast.sources import schemas

SKEWED_USER_ID = "user0"
COUNTRIES = ["NDF", "NDF", "NDF", "AA", "ZZ", "other", "Other", "", "é", "only a label"]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NA",
    "Z_RARE",
    "-unknown-",
    "\xe9",
    "e\u0301",
    "𝄞",
    "\uffff",
    'a,"b"',
]

USER_VALUES = {
    "gender": ["FEMALE", "MALE", "OTHER", "other", "-unknown-", "", None],
    "age": [
        None,
        -1.0,
        13.9,
        14.0,
        30.0,
        87.0,
        87.5,
        90.0,
        90.5,
        105.0,
        1900.0,
        2012.5,
        2013.0,
    ],
    "signup_method": ["basic", "facebook", "google", "weibo", "Basic", None],
    "signup_flow": [0, 0, 12, 3, -1, None],
    "site_language": ["en", "EN", "en-GB", "en_GB", "a=b", None],
    "referral_channel": EDGE_CASE_STRINGS,
    "signup_app": ["Web", "iOS", "Android", "ios", None],
    "first_device_type": [
        *preset.WEB_DEVICES,
        "Android Phone",
        "iPhone",
        "iphone ",
        "",
        None,
    ],
    "first_browser": [
        "Chromium",
        "IE Mobile",
        "Apple Mail",
        "Android Browser",
        "-unknown-",
        None,
    ],
}
EDGE_CASE_DATES = [
    None,
    "",
    "2014-2-3",
    "2014-02-30",
    "0000-00-00",
    "03/02/2014",
    "2014-02-03 ",
    "2014",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -20140101000000,
    20140101,
    20130630235959,
    20130701000000,
    20140309023000,
    20140229120000,
    20140101240000,
    20140101120060,
    20160229120000,
    99991231235959,
    120140101000000,
]
ACTION_VALUES = {
    "action": [
        "search",
        "book",
        "12",
        "page_translate",
        "receipt",
        "set_user",
        "Search",
        "",
        "NA",
    ],
    "action_type": [
        "view",
        "data",
        "click",
        "",
        "-unknown-",
        "submit",
        "modify",
        "view ",
    ],
    "action_detail": ["p5", "wishlist", "your_trips", "pending", 'a,"b"', ""],
    "device_type": ["iPhone", "Mac Desktop", "-unknown-", ""],
}
MODEL_FEATURES = {
    "age": [14.0, 30.0, 1900.0],
    "signup_flow": [0.0, 12.0],
    "gender=-unknown-": [0.5],
    "gender=": [0.5],
    "site_language=en": [0.5],
    "site_language=EN": [0.5],
    "site_language=a=b": [0.5],
    "sessions_nb": [2.0, 3.0],
    "secs_elapsed_min": [0.0],
    "secs_elapsed_max": [50.0],
    "secs_elapsed_med": [10.0, 30.5],
    "action=search": [0.25, 0.5],
    "action=Search": [0.25],
    "action_type=": [0.25, 0.5],
}


def write_edge_case_tables(output_dir):
    rng = random.Random(7)
    users = [_generate_user(rng, index) for index in range(2600)]
    users[0]["timestamp_first_active"] = 20130701000000
    users[-1].update(
        first_device_type="unseen device", timestamp_first_active=20140801000000
    )
    write_table(output_dir, "train_users", users[:2100])
    write_table(output_dir, "test_users", users[2100:])

    actions = [_generate_action(rng) for _ in range(3000)]
    write_table(output_dir, "sessions", actions + actions[:200] + [actions[0]] * 100)
    delivery_dates = [dt.date(2014, 10, 1), dt.date(2014, 10, 20)]
    late_actions = [_generate_action(rng) for _ in range(600)] + actions[:50]
    write_table(
        output_dir,
        "late_sessions",
        [a | {"delivered_on": rng.choice(delivery_dates)} for a in late_actions],
    )

    holidays = [
        dt.date(2014, 1, 1),
        dt.date(2014, 1, 1),
        dt.date(2014, 2, 3),
        dt.date(2014, 3, 9),
    ]
    write_table(output_dir, "holiday_calendar", [{"holiday": day} for day in holidays])
    write_table(output_dir, "saved_model", _generate_model_nodes(rng))
    _write_csv_line_tables(output_dir, rng, users)
    _write_commerce_tables(output_dir, rng)


def _generate_user(rng, index):
    first_active = dt.datetime(2013, 6, 1) + dt.timedelta(
        seconds=rng.randrange(480 * 86_400)
    )
    created_date = first_active.date() + dt.timedelta(
        days=rng.choice([0, 0, -1, 3, 400])
    )
    return {
        "id": f"user{index}",
        "date_account_created": _maybe_edge_case(
            rng, EDGE_CASE_DATES, str(created_date)
        ),
        "timestamp_first_active": _maybe_edge_case(
            rng, EDGE_CASE_TIMESTAMPS, int(f"{first_active:%Y%m%d%H%M%S}")
        ),
        "date_first_booking": rng.choice([None, "", "2014-01-01"]),
        "referral_campaign": _maybe_edge_case(
            rng, EDGE_CASE_STRINGS, f"c{rng.randrange(900)}", 0.01
        ),
        "country_destination": rng.choice([*COUNTRIES, None]),
    } | {name: rng.choice(values) for name, values in USER_VALUES.items()}


def _generate_action(rng):
    user_id = (
        SKEWED_USER_ID if rng.random() < 1 / 3 else f"user{rng.randrange(0, 2600, 3)}"
    )
    seconds = _maybe_edge_case(
        rng, [None, 0.0, -5.0, 0.1, 1e12], float(rng.randrange(80)), 0.3
    )
    return {
        "user_id": _maybe_edge_case(
            rng, [None, "", "USER3", "user3 ", "nobody"], user_id, 0.05
        ),
        "secs_elapsed": seconds,
    } | {
        k: _maybe_edge_case(rng, [None], rng.choice(v), 0.02)
        for k, v in ACTION_VALUES.items()
    }


def _maybe_edge_case(rng, edge_cases, default, probability=0.1):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_model_nodes(rng):
    """Generate tree nodes with non-consecutive rounds, single-leaf trees and frequent margin ties."""
    nodes, node_ids = [], count(1)

    def build_subtree(round_no, country, depth):
        node = {
            "node_id": next(node_ids),
            "round_no": round_no,
            "country": country,
            "depth": depth,
        }
        if depth == 3 or rng.random() < 0.15:
            child_ids = [node["node_id"]] * 3
            node.update(is_leaf=True, feature="", threshold=0.0, gain=0.0)
            node.update(leaf_value=rng.randint(-2, 2) / 4)
        else:
            child_ids = [build_subtree(round_no, country, depth + 1) for _ in range(2)]
            child_ids.append(rng.choice(child_ids))
            feature, thresholds = rng.choice(list(MODEL_FEATURES.items()))
            node.update(
                is_leaf=False, feature=feature, threshold=rng.choice(thresholds)
            )
            node.update(leaf_value=0.0, gain=float(rng.randint(1, 2)))
        node.update(
            zip(("yes_id", "no_id", "missing_id"), child_ids), cover=rng.uniform(20, 90)
        )
        nodes.append(node)
        return node["node_id"]

    for round_no in (1, 2, 5):
        for country in ("NDF", "AA", "ZZ", "other", "Other", "é", "only, in the model"):
            build_subtree(round_no, country, 0)
    return nodes


def _write_csv_line_tables(output_dir, rng, users):
    def build_lines(schema, records):
        valid = [
            ",".join(_format_csv_field(rng, r[name]) for name in schema.names)
            for r in records
        ]
        numeric_edge_cases = [
            "1e2",
            "+7",
            "1.",
            "NaN",
            "Infinity",
            "1e999",
            "1d",
            "0x10",
            "3-4",
            "9" * 20,
        ]
        edge_case_lines = [
            ",".join([text] * len(schema))
            for text in ["", "NA", '"NA"', *numeric_edge_cases]
        ]
        malformed = [
            "",
            " ",
            "stray message",
            valid[0] + ",extra",
            valid[1][:9],
            valid[2] + '"',
            '"a"b',
        ]
        long_field = '"' + 'x"",' * 5000 + '"' + "," * (len(schema) - 1)
        return [
            ",".join(schema.names),
            *valid,
            *malformed,
            *edge_case_lines,
            long_field,
            valid[0],
        ]

    def generate_updates(existing_users):
        return [
            user | {"gender": rng.choice([user["gender"], None])}
            for user in existing_users
        ]

    new_users = [_generate_user(rng, 5000 + rng.randrange(120)) for _ in range(160)]
    files_by_table = {
        "user_csv_lines": {
            "train_users_0.csv": build_lines(
                schemas.TRAIN_USERS, new_users[:120] + generate_updates(users[:20])
            ),
            "test_users_0.csv": build_lines(
                schemas.TEST_USERS, new_users[120:] + generate_updates(users[-20:])
            ),
        },
        "session_csv_lines": {
            "sessions_0.csv": build_lines(
                schemas.SESSIONS, [_generate_action(rng) for _ in range(200)]
            ),
            "sessions_1.csv": build_lines(
                schemas.SESSIONS, [_generate_action(rng) for _ in range(100)]
            ),
            "sessions_2.csv": [",".join(schemas.SESSIONS.names)],
        },
    }
    for table_name, files in files_by_table.items():
        line_ids = count(1)
        records = [
            {
                "line_id": next(line_ids),
                "file_name": name,
                "line_no": line_no,
                "line": line,
            }
            for name, lines in files.items()
            for line_no, line in enumerate(lines, start=1)
        ]
        write_table(output_dir, table_name, records)


def _format_csv_field(rng, value):
    text = "NA" if value is None else str(value)
    if set(text) & set(',"') or rng.random() < 0.1:
        return '"' + text.replace('"', '""') + '"'
    return text


def _write_commerce_tables(output_dir, rng):
    amounts = [None, float("nan"), float("inf"), -float("inf"), 0.0, 1.5, 2.0, 40.0]
    event_types = ["click", "error", "purchase", "signup", "view", "View"] * 9 + [None]
    order_dates = [
        dt.datetime(1998, 6, 20, 23, 30) + dt.timedelta(days=n) for n in range(20)
    ]
    write_table(output_dir, "customer", [{"c_custkey": key} for key in range(80)])
    events = [
        {
            "user_id": _maybe_edge_case(rng, [0, 0, None, 999], rng.randrange(60), 0.5),
            "event_type": rng.choice(event_types),
            "value": rng.choice(amounts),
        }
        for _ in range(400)
    ]
    write_table(output_dir, "events", events)
    orders = [
        {
            "o_orderkey": key,
            "o_orderstatus": {0: "once", 1: None}.get(key, rng.choice("OFP")),
            "o_orderdate": _maybe_edge_case(rng, [None], rng.choice(order_dates)),
            "o_orderpriority": rng.choice(["1-URGENT", "NA", None]),
        }
        for key in range(1200)
    ]
    write_table(output_dir, "orders", orders)
    order_lines = [
        {
            "l_orderkey": _maybe_edge_case(rng, [0], rng.randrange(900, 1300), 0.3),
            "l_suppkey": rng.choice([None, 1, 2, 3]),
            "l_quantity": rng.choice(amounts),
            "l_returnflag": _maybe_edge_case(rng, [None], rng.choice("RAN"), 0.03),
        }
        for _ in range(1500)
    ]
    write_table(output_dir, "lineitem", order_lines)
