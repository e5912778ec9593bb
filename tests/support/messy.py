"""Generate a small random warehouse with as many edge cases as the schemas allow.

Low-cardinality keys and timestamps make ties, overlaps and join fan-out common. The fact table is
skewed: one group and one duplicated row each account for a large share of it. All names and
malformed lines are synthetic.
"""

import random
from datetime import datetime, timedelta

from tests.support.tables import (
    ALWAYS_VALID_RANGE,
    dim_time_rows,
    make_event,
    to_feed_line,
)

# Covers both daylight saving transitions, dates one week apart and a month boundary.
DAYS = [
    datetime(2013, month, day)
    for month, day in [
        (3, 10),
        (11, 3),
        (11, 20),
        (11, 21),
        (11, 27),
        (11, 30),
        (12, 1),
    ]
]
BIGINT_KEY = 2**33
LOCATIONS = [1, 2, 3, 4, 5, 6, BIGINT_KEY]
STAFF = [11, 12, 13, 14, 15, 16, BIGINT_KEY]
ROLES = {
    1: ("RN", 1),
    2: ("pct ", 1),
    3: ("LPN", 1),
    4: ("MD", 1),
    5: ("RN", 5),
    -5: ("RN", 5),
}
UNITS = ["Med Surg", "MED SURG  ", " Med Surg", "Test", "Telemetry", "Pédiatrie", ""]
NAMES = ["Ames", "ames ", "Šaša", "", 'O"Neil, Jr', "two\nlines", None]
BED_NAMES = [
    "1",
    "2",
    "00",
    "0 ",
    " 0",
    "",
    " ",
    "-3",
    "+150",
    "199",
    "1.5",
    "9999999999",
    "4\n",
]
EDGE_CASE_FIELDS = [
    "",
    " +7 ",
    "1.0",
    "٣",
    "7\n",
    "3000000000",
    ",",
    "2013-02-30 00:00:00",
    "2013-11-20",
]
ACTIVITIES = [
    "Staff Presence",
    "staff presence ",
    " BATH CALL ",
    "Patient Call",
    "Isolation Entry",
]


def tables(seed):
    rng = random.Random(seed)
    events = _generate_events(rng)
    return {
        "fact_event_activity": events,
        **_generate_dimensions(rng),
        "dim_time": [_inject_nulls(rng, row, 2, 0.01) for row in dim_time_rows()],
        "dim_detail_desc": [*enumerate(ACTIVITIES, 1), (6, None)],
        "report_requests": [
            _random_request(rng, request_id) for request_id in range(120)
        ],
        "event_feed": _inject_duplicates(
            rng, [_random_feed_record(rng, feed_id, events) for feed_id in range(300)]
        ),
        "staff_changes": _inject_duplicates(
            rng, [_random_change(rng, change_id) for change_id in range(40)]
        ),
    }


def _inject_nulls(rng, row, start_index=1, rate=0.04):
    return (
        *row[:start_index],
        *(None if rng.random() < rate else value for value in row[start_index:]),
    )


def _inject_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng):
    second_of_day = rng.choice([0, 7_150, 25_100, 86_000])
    second_of_day += 5 * rng.randrange(60) * rng.randrange(2)
    return rng.choice(DAYS) + timedelta(
        seconds=second_of_day + rng.choice([0, 0, 0, 0.25, 1.75])
    )


def _random_event(rng, key):
    row = make_event(
        key,
        _random_timestamp(rng),
        rng.choice(
            [-5, 0, 2, 3, 4, 10, 25, 55, 60, 61, 120, 130, 3_600] * 3 + [90_000]
        ),
        location=rng.choice([*LOCATIONS, 0, 99]),
        staff=rng.choice([*STAFF, 0, 0, -1, 99]),
        role=rng.choice([*ROLES, 0, 0, 0, 0, 99]),
        summary=rng.randrange(150),
        activity=rng.choice([1, 1, 1, 2, 3, 4, 6, 77] * 20 + [5]),
        complete=rng.choice([1] * 6 + [0]),
    )
    date_key = rng.choice([row[8]] * 40 + [-1, 20131131, 20131120])
    time_key = rng.choice([row[9]] * 40 + [-1, 90_000])
    return _inject_nulls(rng, (*row[:8], date_key, time_key, row[10]))


def _generate_events(rng):
    keys = rng.sample(range(BIGINT_KEY, BIGINT_KEY + 5_000), 1_500)
    random_events = [_random_event(rng, key) for key in keys[:1_200]]
    skewed_events = [
        make_event(
            key,
            DAYS[2] + timedelta(seconds=10 * rng.randrange(400)),
            rng.choice([1, 5, 10, 30]),
            role=rng.choice([0] * 9 + [1, None]),
            summary=7,
            activity=rng.choice([1, 1, 1, 3]),
        )
        for key in keys[1_200:]
    ]
    duplicate_events = [
        make_event(1, "2013-11-21 07:00:00", 7, location=2, staff=12, role=5)
    ] * 150
    return _inject_duplicates(rng, random_events + skewed_events + duplicate_events)


def _generate_dimensions(rng):
    def make_scd_rows(static_rows, make_row, num_versions):
        boundaries = [
            *ALWAYS_VALID_RANGE,
            *ALWAYS_VALID_RANGE,
            *DAYS,
            *(_random_timestamp(rng) for _ in DAYS),
        ]
        versions = [
            (
                *make_row(),
                *sorted(rng.choices(boundaries, k=2), reverse=rng.random() < 0.1),
            )
            for _ in range(num_versions)
        ]
        rows = [(*row, *ALWAYS_VALID_RANGE) for row in static_rows] + [
            _inject_nulls(rng, row) for row in versions
        ]
        return _inject_duplicates(rng, rows)

    choice, role_keys = rng.choice, list(ROLES)
    return {
        "dim_zone": make_scd_rows(
            [(1, "Med Surg", 1), (2, "Test", 5)],
            lambda: (rng.randint(1, 5), choice(UNITS), choice([1, 5])),
            25,
        ),
        "dim_zone_location": make_scd_rows(
            [(1, 1), (1, 2), (2, 2), (2, 3)],
            lambda: (rng.randint(1, 5), choice(LOCATIONS)),
            40,
        ),
        "dim_location": make_scd_rows(
            [(1, "101", "1", 1), (2, "Süd", "2", 2), (3, None, "1", 3)],
            lambda: (
                choice(LOCATIONS),
                choice(NAMES),
                choice(BED_NAMES),
                choice([1, 1, 1, 0]),
            ),
            35,
        ),
        "dim_service_level": make_scd_rows(
            [(key, *role) for key, role in ROLES.items()],
            lambda: (
                choice(role_keys),
                choice(["rn", "Lpn ", " RN", "MD", ""]),
                choice([1, 5]),
            ),
            10,
        ),
        "dim_staff_service_level": make_scd_rows(
            [(11, 1), (12, 5), (13, -5), (14, 1), (14, 3)],
            lambda: (choice([*STAFF, 0]), choice(role_keys)),
            30,
        ),
        "dim_staff": make_scd_rows(
            [(11, "Ames", "Kim"), (14, "Cole", None)],
            lambda: (choice([*STAFF, 0]), choice(NAMES), choice(NAMES)),
            25,
        ),
    }


def _random_request(rng, request_id):
    choice = rng.choice
    report_params = (
        choice([1, 1, 5]),
        choice([DAYS[2], DAYS[3], _random_timestamp(rng), None]),
        choice(
            [
                "Med Surg",
                "med surg ,TEST",
                "Test,,Test",
                "PÉDIATRIE, Telemetry",
                "",
                "\tTest",
            ]
        ),
        choice(
            [
                "RN, PCT, LPN",
                "lpn,pct,rn",
                "RN",
                " MD ,",
                "RN;PCT",
                ",".join(["x", "rn"] * 60),
            ]
        ),
        choice([None, 0, 25_200, 80_000]),
        choice([None, 25_200, 86_400]),
    )
    report = choice(["hourly", "hourly_all", "detail"] * 5 + ["Hourly"])
    return _inject_nulls(
        rng,
        (
            request_id,
            _random_timestamp(rng) + timedelta(days=1),
            report,
            *report_params,
        ),
        3,
    )


def _random_feed_record(rng, feed_id, events):
    existing_event = rng.choice(events[:80])
    row = rng.choice(
        [
            existing_event,
            _random_event(rng, existing_event[0]),
            _random_event(rng, rng.randrange(2, 40)),
        ]
    )
    fields = to_feed_line(row).split(",")
    if rng.random() < 0.3:
        fields[rng.choice([0, 0, 3, 6, 6, 7])] = rng.choice(EDGE_CASE_FIELDS)
    return _inject_nulls(rng, (feed_id, rng.choice(DAYS[:3]), ",".join(fields)))


def _random_change(rng, change_id):
    choice = rng.choice
    values = (
        choice([*STAFF, 0, 77]),
        choice(NAMES),
        choice(NAMES),
        _random_timestamp(rng),
        choice([True, False]),
    )
    return _inject_nulls(rng, (change_id, *values), rate=0.1)
