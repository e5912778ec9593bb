"""Tests for event paths, staff movement and data quality checks against hand-computed results."""

from datetime import datetime

import pytest

from tests.support import ward
from tests.support.compare import rows
from tests.support.tables import make_event, write_tables
from wardlens import jobs


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, *events):
        source = write_tables(tmp_path, **ward.TABLES | {"fact_event_activity": events})
        return sorted(rows(job(spark, source)))

    return run_job


def test_summary_paths_collapse_consecutive_duplicate_steps(run):
    steps = [
        (1, "07:00:00", 2),
        (1, "07:01:00", 1),
        (1, "07:02:00", 1),
        (3, "09:00:00", 99),
    ]
    steps += [(2, "08:00:30", 1), (2, "08:00:00.900", 2)]
    events = [
        make_event(key, at, summary=summary, activity=activity)
        for key, (summary, at, activity) in enumerate(steps)
    ]
    assert run(jobs.summary_paths, *events) == [
        ("bath call > presence", 2, 150),
        ("unknown", 1, 0),
    ]


def test_staff_moves_exclude_gaps_over_an_hour_and_clamp_overlaps_to_zero(run):
    arrivals = [("07:00:00", 1), ("08:01:00", 2), ("08:01:30", 1), ("09:02:31", 2)]
    events = [
        make_event(key, at, location=location)
        for key, (at, location) in enumerate(arrivals)
    ]
    assert run(jobs.staff_moves, *events, events[1]) == [
        (1, 2, 1, 1, 3_600),
        (2, 1, 1, 1, 0),
    ]


def test_badge_conflicts_include_overlapping_but_not_adjacent_intervals(run):
    long_stay = make_event(5, "07:00:00", 600)
    conflicting = [
        make_event(1, "07:01:00", location=2),
        make_event(9, "07:09:30", location=3),
    ]
    non_conflicting = [make_event(2, "06:59:00", location=2), make_event(3, "07:05:00")]
    non_conflicting += [make_event(4, "07:05:00", location=2, staff=12)]
    assert run(
        jobs.badge_conflicts, long_stay, long_stay, *conflicting, *non_conflicting
    ) == [
        (1, 5, 11, 2, 1, 60),
        (5, 9, 11, 1, 3, 30),
    ]


def test_badge_conflicts_do_not_rescan_fact_table(spark, ward_data):
    assert not any(
        ward_data in file
        for file in jobs.badge_conflicts(spark, ward_data).inputFiles()
    )


def test_event_quality_counts_every_failed_check(run):
    valid = make_event(1, "07:00:00", staff=0)
    invalid = make_event(
        2, "07:00:00", 86_400, location=99, staff=99, role=99, activity=None
    )
    missing_time = (3, *valid[1:6], None, -1, *valid[8:10], None)
    mismatched_time = (4, *valid[1:9], valid[9] + 1, 0)
    assert run(
        jobs.event_quality_by_day,
        valid,
        invalid,
        invalid,
        missing_time,
        mismatched_time,
    ) == [(20131120, 5, 2, 2, 2, 2, 1, 1, 3, 2)]


def test_event_is_late_when_over_an_hour_behind_at_same_location(run):
    events = [
        make_event(1, "09:00:00"),
        make_event(2, "08:00:00"),
        make_event(3, "07:59:59"),
    ]
    other_location_event = make_event(4, "01:00:00", location=2)
    assert run(
        jobs.late_events, *reversed(events), events[2], other_location_event
    ) == [(3, 1, 3_601)]


def test_role_mismatches_flag_roles_not_held_at_time_of_stay(run):
    early = datetime(2012, 12, 31, 23)
    morning = datetime(2013, 11, 20, 7)
    stays = [
        make_event(1, early, role=1),
        make_event(2, morning, role=1),
        make_event(3, morning, role=4),
    ]
    assert run(
        jobs.role_mismatches, *stays, make_event(4, morning, staff=12, role=2)
    ) == [
        (11, 1, 2, 1, early, early),
        (11, 4, 1, 1, morning, morning),
    ]
