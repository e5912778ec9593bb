"""One small ward whose reports are worked out by hand. All people are made up for the tests."""

from datetime import datetime

from tests.support.tables import ALWAYS_VALID_RANGE, make_event

CALL = {"as_of": "2013-11-20 23:59:01", "levels": "RN, PCT, LPN", "facility": 1}

EVENTS = [
    # Stays 9 s apart merge into a visit of exactly 120 s; stays 10 s apart do not merge.
    make_event(1, "07:00:00", summary=100),
    make_event(2, "07:01:09", summary=100),
    make_event(3, "08:00:00"),
    make_event(4, "08:01:10"),
    # A different staff member with the same start time as the first stay.
    make_event(5, "07:00:00", 130, staff=12),
    # Matches on both staff and role, so the join duplicates it.
    make_event(6, "09:00:00", location=2, role=1),
    # The gap is measured from the previous stay, not from the running maximum end time.
    make_event(7, "10:00:00", 600, location=2, staff=12),
    make_event(8, "10:01:00", 10, location=2, staff=12),
    make_event(9, "10:05:00", 120, location=2, staff=12),
    # An anonymous stay with a different role splits consecutive stays.
    make_event(10, "11:00:00", 70, location=5, staff=0, role=1),
    make_event(11, "11:01:05", 5, location=5, staff=0, role=2),
    make_event(12, "11:01:12", 70, location=5, staff=0, role=1),
    # Stays with a null role never merge.
    make_event(13, "12:00:00", 70, location=5, role=None),
    make_event(14, "12:01:12", 70, location=5, role=None),
    # A visit that crosses an hour boundary and lasts more than an hour.
    make_event(15, "13:59:00", 55, location=5, staff=12),
    make_event(16, "14:00:00", 3600, location=5, staff=12),
    make_event(17, "15:00:00", 200, staff=12, complete=0),
    # This staff member has two selected roles, which duplicates the stay in the visit list only.
    make_event(18, "16:00:00", staff=14),
    # An unselected role, a non-bed location, and a bed on the last day of its validity range.
    make_event(19, "17:00:00", 300, staff=13),
    make_event(20, "17:00:00", 300, location=4),
    make_event(21, "18:00:00", 300, location=8),
    # Events with a zero or null duration are not stays.
    make_event(22, "19:00:00", 0),
    make_event(23, "06:59:00", None, staff=0, summary=100),
    # Stays with a null staff key never merge.
    make_event(24, "20:00:00", 70, location=2, staff=None, role=1),
    make_event(25, "20:01:12", 70, location=2, staff=None, role=1),
]


def _with_validity_range(*rows):
    return [(*row, *ALWAYS_VALID_RANGE) for row in rows]


TABLES = {
    "fact_event_activity": EVENTS,
    "dim_zone": _with_validity_range((1, "Test", 1), (2, "East", 1), (3, "Test", 5)),
    "dim_zone_location": [
        *_with_validity_range(
            *((1, location) for location in range(1, 7)), (2, 7), (3, 7)
        ),
        (1, 8, ALWAYS_VALID_RANGE[0], datetime(2013, 11, 20, 12)),
    ],
    "dim_location": _with_validity_range(
        (1, "101", "1", 1),
        (2, "101", "2", 2),
        (3, "102", "0", 3),
        (4, "103", "150", 4),
        (5, "104", "200", 5),
        (6, "105", "1", 0),
        (7, "201", "1", 7),
        (8, "106", "1", 8),
    ),
    "dim_service_level": _with_validity_range(
        (1, "RN", 1), (2, "PCT", 1), (3, "LPN", 1), (4, "MD", 1)
    ),
    "dim_staff": _with_validity_range(
        (11, "Adams", "Kim"),
        (12, "Young", "Lee"),
        (13, "Baker", "Sam"),
        (14, "Cole", "Pat"),
    ),
    "dim_staff_service_level": _with_validity_range(
        (11, 1), (12, 2), (13, 4), (14, 1), (14, 3)
    ),
    "dim_detail_desc": [(1, "Presence"), (2, "Bath Call"), (3, "Isolation Entry")],
}
