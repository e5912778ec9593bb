"""Tests for each job's boundary conditions, using small inputs with hand-computed results."""

from datetime import date, datetime

import pytest

from tests.support.compare import make_df, rows
from tests.support.tables import make_event
from wardlens import jobs
from wardlens.sources.schemas import SCHEMAS
from wardlens.sources.warehouse import Warehouse

DAY = date(2013, 11, 20)


def at(time_of_day, day=20):
    return datetime.fromisoformat(f"2013-11-{day:02d} {time_of_day}")


def november_day(day):
    return datetime(2013, 11, day)


@pytest.fixture
def run(spark, ward_data):
    """Run a job on the sample ward data, overriding the events and any other given tables."""

    def run_job(job, *events, **tables):
        tables["fact_event_activity"] = events
        overrides = {
            name: make_df(spark, values, SCHEMAS[name])
            for name, values in tables.items()
        }
        return sorted(
            rows(job(spark, Warehouse.of(spark, ward_data).with_tables(**overrides)))
        )

    return run_job


def test_presence_merges_overlapping_stays_per_person_and_splits_at_midnight(run):
    stays = make_event(1, "23:59:00", 3_660), make_event(2, "23:59:30")
    assert run(jobs.presence_by_hour, *stays) == [
        (1, at("23:00"), 1, 60),
        (1, november_day(21), 1, 3_600),
    ]


def test_gap_of_exactly_six_hours_ends_shift(run):
    stays = (
        make_event(1, "00:00:00"),
        make_event(2, "06:00:59", 1, location=2),
        make_event(3, "12:01:00"),
    )
    assert run(jobs.staff_shifts, *stays, stays[0]) == [
        (11, at("00:00"), at("06:01"), 2, 2),
        (11, at("12:01"), at("12:02"), 1, 1),
    ]


def test_rounding_gap_starts_at_latest_end_and_must_exceed_an_hour(run):
    long_stay = make_event(1, "07:00:00", 3_600)
    nested_stay = make_event(2, "07:10:00", 120, staff=12)
    later_stays = make_event(3, "09:00:00", 120), make_event(4, "10:02:01", 120)
    gap_start, gap_end = (
        int((november_day(21) - at(time_of_day)).total_seconds())
        for time_of_day in ("09:02:00", "10:02:01")
    )
    assert run(jobs.rounding_gaps, long_stay, nested_stay, *later_stays) == [
        (20131120, 1, gap_start, gap_end, 3_601)
    ]


def test_exposure_propagates_within_same_second_but_not_backwards_in_time(run):
    earlier_stays = make_event(1, "06:00:00", staff=11), make_event(
        2, "06:00:00", staff=14
    )
    source_event = make_event(3, "07:00:30", None, staff=11, activity=3)
    first_bed_stays = make_event(4, "07:00:00", staff=11), make_event(
        5, "07:00:00", staff=12
    )
    second_bed_stays = [
        make_event(key, "07:00:30", 1, staff=key, location=2) for key in (12, 13)
    ]
    assert run(
        jobs.exposure_trace,
        *earlier_stays,
        source_event,
        *first_bed_stays,
        *second_bed_stays,
    ) == [
        (11, at("07:00:30"), True),
        (12, at("07:00:30"), False),
        (13, at("07:00:30"), False),
    ]


def test_call_response_only_matches_arrivals_in_same_second_or_later(run):
    call = make_event(2, "07:00:00.900", None, staff=0, activity=2, summary=1)
    before = make_event(1, "06:59:59", summary=1)
    after = make_event(3, "07:00:00", 0, staff=12, summary=1)
    assert run(jobs.call_response, call, before) == [
        (1, "bath call", 1, at("07:00"), None, None)
    ]
    assert run(jobs.call_response, call, before, after) == [
        (1, "bath call", 1, at("07:00"), 12, 0)
    ]


def test_duplicate_versions_conflict_but_adjacent_versions_do_not(run):
    periods = [(1, 5), (5, 8), (5, 8), (10, 12), (20, 15)]
    zones = [
        (1, "Test", 1, november_day(start), november_day(end)) for start, end in periods
    ]
    assert run(jobs.version_conflicts, dim_zone=zones) == [
        ("dim_zone", 1, None, 5, 0, 1, 1, 2)
    ]
    assert run(jobs.unit_bed_periods, dim_zone=zones)[:2] == [
        (1, "test", 1, date(2013, 11, 1), date(2013, 11, 7)),
        (1, "test", 1, date(2013, 11, 10), date(2013, 11, 11)),
    ]


def test_stay_funnel_counts_each_stay_once(spark, ward_data):
    (funnel,) = rows(jobs.stay_funnel(spark, ward_data))
    assert funnel[0] == 20131120 and funnel[1::2] == (23, 22, 22, 20, 19)
