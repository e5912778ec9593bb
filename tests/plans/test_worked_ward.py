"""Tests for rosters, visits and care metrics on the sample ward data, against hand-computed results."""

import re
from collections import Counter
from datetime import date, datetime

import pytest

from tests.support import ward
from tests.support.compare import row_multiset, physical_plan, rows
from tests.support.tables import ALWAYS_VALID_RANGE, make_event, write_tables
from wardlens import jobs
from wardlens.plans.scope import matching

DAY, AS_OF = 20131120, ward.CALL["as_of"]


def write_extended_ward(folder, **extra_rows):
    return write_tables(
        folder,
        **{
            name: [*base_rows, *extra_rows.get(name, [])]
            for name, base_rows in ward.TABLES.items()
        },
    )


def test_rosters_differ_in_handling_of_roles_names_and_negative_keys(spark, tmp_path):
    source = write_extended_ward(
        tmp_path,
        dim_service_level=[
            (-7, "rn ", 1, *ALWAYS_VALID_RANGE),
            (8, " RN", 1, *ALWAYS_VALID_RANGE),
        ],
        dim_staff_service_level=[
            (15, -7, *ALWAYS_VALID_RANGE),
            (16, 8, *ALWAYS_VALID_RANGE),
            (17, 2, *ALWAYS_VALID_RANGE),
        ],
    )
    role_rows = [(1, key, False) for key in (1, 2, 3)]
    staff_rows = [(1, key, True) for key in (11, 12, 14, 17)]
    assert (
        sorted(rows(jobs.role_roster(spark, source, as_of=AS_OF)))
        == role_rows + staff_rows
    )
    staff_df = jobs.staff_roster(spark, source, as_of=AS_OF)
    assert sorted(rows(staff_df)) == [(1, key) for key in (11, 12, 14, 15, 17)]
    assert sorted(rows(jobs.named_roster(spark, source, as_of=AS_OF))) == [
        (1, 1, False, "Unknown User", "RN"),
        (1, 2, False, "Unknown User", "PCT"),
        (1, 3, False, "Unknown User", "LPN"),
        (1, 11, True, "Adams, Kim", "RN"),
        (1, 12, True, "Young, Lee", "PCT"),
        (1, 14, True, "Cole, Pat", "LPN"),
        (1, 14, True, "Cole, Pat", "RN"),
    ]


@pytest.mark.parametrize("roster", ["small", "large"])
def test_matched_stays_returns_one_row_per_match_type(
    spark, ward_data, monkeypatch, roster
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    if roster == "large":
        monkeypatch.setattr(matching, "fetch_if_small", lambda members: None)
    matched_df = jobs.matched_stays(session, ward_data)
    staff_matches = [(key, True) for key in [*range(1, 10), *range(13, 19)]]
    role_matches = [(key, False) for key in (6, 10, 11, 12, 24, 25)]
    assert row_multiset(
        matched_df.select("fact_event_activity_key", "by_staff")
    ) == Counter(staff_matches + role_matches)
    assert (1, DAY, 6, 2, "101-2", 11, 1, False, 54_000, 53_940, 60, 1) in rows(
        matched_df
    )
    expected_shuffle_joins = ["SortMergeJoin"] if roster == "large" else []
    semi_joins = re.findall(
        r"(\w+Join) .*LeftSemi", physical_plan(matched_df.select("*"))
    )
    assert semi_joins == [*expected_shuffle_joins, "BroadcastHashJoin"]


def test_visit_membership_reports_gaps_overlaps_and_running_totals(spark, ward_data):
    membership_df = jobs.visit_membership(spark, ward_data)
    assert sorted(
        rows(membership_df.filter("fact_event_activity_key IN (1, 2, 3, 4, 7, 8, 9)"))
    ) == [
        (DAY, 1, 11, 1, 1, 1, None, 60),
        (DAY, 1, 11, 2, 2, 1, 9, 120),
        (DAY, 1, 11, 3, 3, 3, 3_471, 60),
        (DAY, 1, 11, 4, 4, 4, 10, 60),
        (DAY, 2, 12, 1, 7, 1, None, 600),
        (DAY, 2, 12, 2, 8, 1, -540, 610),
        (DAY, 2, 12, 3, 9, 3, 230, 120),
    ]


def test_double_matched_stay_counts_as_visit_only_before_deduplication(
    spark, ward_data
):
    impact_df = jobs.double_match_impact(spark, ward_data)
    metric_columns = (
        "reported_visits",
        "reported_seconds",
        "single_visits",
        "single_seconds",
    )
    assert rows(impact_df.select("facility_key", *metric_columns)) == [
        (1, 6, 4_755, 5, 4_635)
    ]


def test_wider_gap_threshold_merges_stays_and_open_summaries_add_a_visit(
    spark, ward_data
):
    complete_only_metrics = {
        (10, 1): (16, 5_360),
        (10, 30): (15, 5_355),
        (10, 120): (6, 4_755),
        (20, 1): (15, 5_360),
        (20, 30): (14, 5_355),
        (20, 120): (7, 4_875),
    }
    expected = [
        (1, *thresholds, True, *metrics)
        for thresholds, metrics in complete_only_metrics.items()
    ]
    expected += [
        (1, *thresholds, False, visits + 1, seconds + 200)
        for thresholds, (visits, seconds) in complete_only_metrics.items()
    ]
    assert row_multiset(jobs.threshold_sweep(spark, ward_data)) == Counter(expected)


def test_duration_percentiles_use_nearest_rank(spark, ward_data):
    stats_df = jobs.visit_duration_stats(spark, ward_data).filter("location_key <= 2")
    assert sorted(rows(stats_df)) == [
        (1, 6, 3, 730 / 6, 7 / 6, 60, 300, 300),
        (2, 5, 2, 186.0, 6 / 5, 70, 610, 610),
    ]


def test_bed_hour_grid_and_coverage_include_unvisited_beds(spark, ward_data):
    grid = rows(jobs.bed_hour_grid(spark, ward_data))
    assert {
        row[1:5]: {hour: n for hour, n in enumerate(row[5:]) if n != 0} for row in grid
    } == {
        (1, "test", 1, "101-1"): {7: 1},
        (1, "test", 2, "101-2"): {9: 1, 10: 2},
        (1, "test", 5, "104-200"): {13: 1},
        (1, "east", 7, "201-1"): {},
        (5, "test", 7, "201-1"): {},
    }
    assert sorted(rows(jobs.rounding_coverage(spark, ward_data))) == [
        (DAY, 1, "east", 1, 0, 0, 0.0),
        (DAY, 1, "test", 3, 4, 5, 4 / 72),
        (DAY, 5, "test", 1, 0, 0, 0.0),
    ]


def test_visit_trend_and_unvisited_streaks_use_calendar_days(spark, tmp_path):
    days = ["11-24", "11-30", "12-01"]
    later_events = [
        make_event(100 + n, f"2013-{day} 10:00:00", 200) for n, day in enumerate(days)
    ]
    source = write_extended_ward(tmp_path, fact_event_activity=later_events)
    trend_df = jobs.visit_trend(spark, source).filter(
        "facility_key = 1 AND unit_name = 'test'"
    )
    assert sorted(rows(trend_df.drop("facility_key", "unit_name"))) == [
        (DAY, 5 / 3, 5 / 3, None),
        (20131124, 1 / 3, 6 / 6, None),
        (20131130, 1 / 3, 2 / 6, None),
        (20131201, 1 / 3, 2 / 6, 1 / 3),
    ]
    assert sorted(
        rows(jobs.unvisited_beds(spark, source).filter("location_key <= 2"))
    ) == [
        (1, 2, date(2013, 11, 24), date(2013, 11, 24), 1),
        (1, 2, date(2013, 11, 30), date(2013, 12, 1), 2),
    ]


def test_bed_in_two_units_counts_once_in_subtotals_and_ranks(spark, tmp_path):
    source = write_extended_ward(
        tmp_path, dim_zone_location=[(2, 2, *ALWAYS_VALID_RANGE)]
    )
    assert row_multiset(jobs.care_time_rollup(spark, source)) == Counter(
        [
            ("day", 1, "test", DAY, 6, 4_935, 3),
            ("day", 1, "east", DAY, 2, 730, 1),
            ("unit", 1, "test", None, 6, 4_935, 3),
            ("unit", 1, "east", None, 2, 730, 1),
            ("facility", 1, None, None, 6, 4_935, 3),
            ("total", None, None, None, 6, 4_935, 3),
        ]
    )
    expected_ranking = [
        (DAY, 1, 1, 5, 1, 3_655),
        (DAY, 1, 2, 2, 2, 730),
        (DAY, 1, 3, 1, 3, 550),
    ]
    assert sorted(rows(jobs.busiest_beds(spark, source))) == expected_ranking


def test_workload_does_not_double_count_staff_with_two_roles(spark, tmp_path):
    source = write_extended_ward(
        tmp_path, fact_event_activity=[make_event(99, "22:00:00", 150, staff=14)]
    )
    assert sorted(rows(jobs.staff_workload(spark, source))) == [
        (DAY, 11, "Adams, Kim", "rn", 3, 3, 720),
        (DAY, 12, "Young, Lee", "pct", 4, 3, 4_515),
        (DAY, 13, "Baker, Sam", "md", 1, 1, 300),
        (DAY, 14, "Cole, Pat", "lpn,rn", 1, 1, 150),
    ]


def test_stay_funnel_filters_open_summaries_and_out_of_scope_locations_and_roles(
    spark, ward_data
):
    stage_totals = 23, 6_400, 22, 6_200, 22, 6_200, 20, 5_600, 19, 5_300
    assert rows(jobs.stay_funnel(spark, ward_data)) == [(DAY, *stage_totals)]


def test_label_events_uses_latest_valid_dimension_version(spark, tmp_path):
    source = write_extended_ward(
        tmp_path,
        dim_staff=[
            (11, "Abel", "Kim", datetime(2013, 11, 20, 18), ALWAYS_VALID_RANGE[1])
        ],
        dim_location=[
            (2, "999", "9", 2, datetime(2013, 6, 1), datetime(2013, 11, 20, 18))
        ],
    )
    labelled_rows = sorted(rows(jobs.label_events(spark, source).drop("event_time")))
    assert len(labelled_rows) == len(ward.EVENTS)
    assert labelled_rows[5] == (6, "101-2", "Abel, Kim", "RN", "Presence")
    assert labelled_rows[22] == (23, "101-1", None, None, "Presence")
