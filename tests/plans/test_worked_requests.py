"""Tests for the report request jobs on the sample ward data, against hand-computed results."""

from datetime import datetime

import pytest

from tests.support import ward
from tests.support.compare import physical_plan, rows
from tests.support.tables import write_tables
from wardlens import jobs
from wardlens.sources.folders import materialize

MIDNIGHT = datetime(2013, 11, 20)
NOON = datetime(2013, 11, 20, 12)
NOW = datetime(2013, 11, 21, 12)


def make_request(
    key, report, as_of=NOON, units="Test", levels="RN, PCT, LPN", window=(None, None)
):
    return (key, NOW, report, None, as_of, units, levels, *window)


@pytest.fixture
def logged(tmp_path):
    return lambda *requests: write_tables(
        tmp_path, **ward.TABLES, report_requests=requests
    )


def test_resolve_requests_applies_defaults_and_maps_duplicates_to_first(spark, logged):
    source = logged(
        make_request(1, "hourly", None, " Test,EAST , test", "rn,"),
        make_request(2, "hourly", NOON, "east,test", " ,RN", (25_200, None)),
        make_request(3, "detail", NOON, None, "\tRN"),
    )
    defaults = NOON, 20131120, 1, 25_200, 28_800
    assert sorted(rows(jobs.resolve_requests(spark, source))) == [
        (1, *defaults, "east,test", ",rn", 1),
        (2, *defaults, "east,test", ",rn", 1),
        (3, *defaults, None, "\trn", 3),
    ]


def test_name_validation_includes_empty_and_duplicate_names(spark, logged):
    source = logged(make_request(1, "hourly", units=" tEST ,,Tset,Test", levels=None))
    assert sorted(rows(jobs.check_request_names(spark, source))) == [
        (1, "level", 1, None, 0),
        (1, "unit", 1, "tEST", 1),
        (1, "unit", 2, "", 0),
        (1, "unit", 3, "Tset", 0),
        (1, "unit", 4, "Test", 1),
    ]


def test_midnight_request_includes_bed_on_its_end_date(spark, logged):
    source = logged(
        make_request(1, "detail", NOON, levels="RN"),
        make_request(2, "detail", MIDNIGHT, levels="RN, LPN"),
        make_request(3, "detail", units="East"),
        make_request(4, "hourly"),
    )
    nurse_rows = [
        ("101-1", "07:00:00", "Adams, Kim (RN)", "02:00"),
        ("101-2", "09:00:00", "Unknown User (RN)", "02:00"),
        ("104-200", "11:00:00", "Unknown User (RN)", "02:20"),
    ]
    dual_role_row = "101-1", "16:00:00", "Cole, Pat (RN)", "02:00"
    end_date_row = "106-1", "18:00:00", "Adams, Kim (RN)", "05:00"
    expected = [(1, *row) for row in nurse_rows] + [
        (2, *row) for row in (*nurse_rows, dual_role_row, end_date_row)
    ]
    assert sorted(rows(jobs.answer_detail_requests(spark, source))) == sorted(expected)


def test_window_includes_start_and_excludes_end(spark, logged):
    windows = [(None, None), (32_400, 36_300), (50_340, 54_001), (54_001, 25_200)]
    source = logged(
        *(make_request(key, "hourly_all", window=w) for key, w in enumerate(windows))
    )
    actual = rows(jobs.window_visits(spark, source))
    assert len(actual) == 3 * len(windows)
    assert sorted(row for row in actual if row[2:] != (0, 0)) == [
        (0, 1, 2, 250),
        (1, 2, 2, 730),
        (2, 1, 1, 200),
        (2, 5, 1, 3_655),
    ]


def test_requested_date_filter_is_pushed_down_to_scan(spark, logged, monkeypatch):
    session, plans = spark.newSession(), []
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")

    def record_plan_and_materialize(df):
        plans.append(physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(
        "wardlens.plans.reports.answers.materialize", record_plan_and_materialize
    )
    record_plan_and_materialize(
        jobs.answer_hourly_requests(session, logged(make_request(1, "hourly")))
    )
    (fact_scan_plan,) = (
        plan for plan in plans if "fact_event_activity.parquet" in plan
    )
    assert "EqualTo(group_date_key,20131120)" in fact_scan_plan
