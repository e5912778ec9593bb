"""Test the daily reports against hand-computed results for the small ward dataset."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from tests.support import ward
from tests.support.compare import row_multiset, physical_plan, rows
from tests.support.tables import (
    ALWAYS_VALID_RANGE,
    dim_time_rows,
    make_event,
    write_tables,
)
from wardlens import jobs
from wardlens.sources.folders import Folder, shared_folder
from wardlens.sources.tables import BY_DAY, StoredTable
from wardlens.sources.warehouse import Warehouse

REPORT_ARGS = {**ward.CALL, "unit": " tEST "}
HOURS = [f"{hour:02d}" for hour in range(24)]
BASELINE_COUNTS = {
    ("101-1", 7): 1,
    ("101-2", 9): 1,
    ("101-2", 10): 2,
    ("104-200", 13): 1,
}


def counts_by_bed_hour(report):
    report_rows = rows(
        report.select("room_bed", "hour_of_day_military", "num_of_staff")
    )
    assert sum(bed is None for bed, _, _ in report_rows) == 24
    return {
        (bed, int(hour)): count for bed, hour, count in report_rows if bed is not None
    }


def test_hourly_visits_are_sorted_after_one_filler_row_per_hour(spark, ward_data):
    report = jobs.hourly_visits(spark, ward_data, **REPORT_ARGS)
    report_rows = rows(report)
    filler_rows = [(bed, count, hour) for bed, count, _, hour in report_rows[:24]]
    assert filler_rows == [(None, 0, hour) for hour in HOURS]
    assert report_rows[24:] == [
        ("101-1", 1, "7 AM", "07"),
        ("101-2", 1, "9 AM", "09"),
        ("101-2", 2, "10 AM", "10"),
        ("104-200", 1, "1 PM", "13"),
    ]


def test_fact_scan_uses_predicate_pushdown_and_column_pruning(spark, ward_data):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = physical_plan(jobs.hourly_visits(session, ward_data, **REPORT_ARGS))
    (scan,) = (
        line for line in plan.splitlines() if "fact_event_activity.parquet" in line
    )
    assert (
        "EqualTo(group_date_key,20131120)" in scan
        and "GreaterThan(in_room_duration,0)" in scan
    )
    assert "event_time" not in scan and "summary_id" not in scan


def test_date_partitioned_fact_scan_uses_partition_pruning(spark, ward_data, tmp_path):
    warehouse = Warehouse.of(spark, ward_data)
    partitioned_df = (
        StoredTable(spark, tmp_path, BY_DAY).replace(warehouse.events).read()
    )
    report = jobs.hourly_visits(
        spark, warehouse.with_tables(fact_event_activity=partitioned_df), **REPORT_ARGS
    )
    assert re.search(r"PartitionFilters: \[[^]]*= 20131120", physical_plan(report))
    assert counts_by_bed_hour(report) == BASELINE_COUNTS


@pytest.mark.parametrize(
    "change, expected",
    [
        ({"as_of": "2013-11-20"}, BASELINE_COUNTS | {("106-1", 18): 1}),
        (
            {"single_match": True},
            {key: n for key, n in BASELINE_COUNTS.items() if key != ("101-2", 9)},
        ),
        ({"unit": None}, {}),
        ({"unit": "Test, East"}, {}),
        ({"levels": None}, {}),
    ],
    ids=["at midnight", "single match", "no unit", "a unit is no list", "no levels"],
)
def test_hourly_visits_arguments(spark, ward_data, change, expected):
    assert (
        counts_by_bed_hour(jobs.hourly_visits(spark, ward_data, **REPORT_ARGS | change))
        == expected
    )


def test_report_date_defaults_to_yesterday(spark, tmp_path):
    now = spark.sql("SELECT localtimestamp()").first()[0]
    events = [
        make_event(
            days_ago, (now - timedelta(days=days_ago)).replace(hour=days_ago), 200
        )
        for days_ago in range(3)
    ]
    source = write_tables(tmp_path, **ward.TABLES | {"fact_event_activity": events})
    assert counts_by_bed_hour(
        jobs.hourly_visits(spark, source, **REPORT_ARGS | {"as_of": None})
    ) == {("101-1", 1): 1}


def test_no_filler_row_when_a_visit_starts_in_every_second_of_the_hour(spark, tmp_path):
    hour_start = datetime(2013, 11, 20, 7)
    events = [
        make_event(
            n,
            hour_start + timedelta(seconds=n),
            120,
            location=1 + n % 2,
            staff=None,
            role=1,
        )
        for n in range(2 * 3600 - 1)
    ]
    request = (1, hour_start, "hourly", 1, hour_start, "Test", "RN", None, None)
    overrides = {"fact_event_activity": events, "report_requests": [request]}
    source = write_tables(tmp_path, **ward.TABLES | overrides)
    reports = jobs.hourly_visits(
        spark, source, **REPORT_ARGS
    ), jobs.answer_hourly_requests(spark, source)
    for report in reports:
        filler_rows = rows(
            report.filter("num_of_staff = 0").select("hour_of_day_military")
        )
        assert sorted(filler_rows) == [(hour,) for hour in HOURS if hour != "07"]


def test_hourly_visits_all_ignores_time_window_unless_enabled(spark, ward_data):
    def get_counts(**window_args):
        return counts_by_bed_hour(
            jobs.hourly_visits_all(spark, ward_data, **REPORT_ARGS, **window_args)
        )

    assert get_counts(start_time="09:00", end_time="10:05") == BASELINE_COUNTS | {
        ("101-1", 15): 1
    }
    assert get_counts(apply_window=True, end_time="10:05") == {
        ("101-1", 7): 1,
        ("101-2", 9): 1,
        ("101-2", 10): 1,
    }


def test_visit_detail(spark, ward_data):
    assert sorted(rows(jobs.visit_detail(spark, ward_data, **REPORT_ARGS))) == [
        ("101-1", "07:00:00", "Adams, Kim (RN)", "02:00"),
        ("101-1", "07:00:00", "Young, Lee (PCT)", "02:10"),
        ("101-1", "16:00:00", "Cole, Pat (RN)", "02:00"),
        ("101-2", "09:00:00", "Unknown User (RN)", "02:00"),
        ("101-2", "10:00:00", "Young, Lee (PCT)", "10:10"),
        ("101-2", "10:05:00", "Young, Lee (PCT)", "02:00"),
        ("104-200", "13:59:00", "Young, Lee (PCT)", "01:00:55"),
    ]


def test_single_match_removes_visits_caused_by_join_fanout(spark, ward_data):
    visits = rows(jobs.visit_detail(spark, ward_data, **REPORT_ARGS, single_match=True))
    starts = [start[:5] for _, start, _, _ in visits]
    assert starts == ["07:00", "07:00", "10:00", "10:05", "13:59"]


def test_non_numeric_bed_name_is_skipped_unless_strict(spark, tmp_path):
    locations = [
        (1, "101", "1", 1, *ALWAYS_VALID_RANGE),
        (2, "101", "2B", 2, *ALWAYS_VALID_RANGE),
    ]
    source = write_tables(tmp_path, **ward.TABLES | {"dim_location": locations})
    assert rows(jobs.unit_beds(spark, source, as_of="2013-11-20")) == [
        (1, "test", 1, "101-1")
    ]
    with pytest.raises(PySparkException, match="not a number: 2B"):
        jobs.unit_beds(spark, source, as_of="2013-11-20", strict=True).collect()


def test_staff_visits_ignore_roles_and_are_bucketed_by_last_stay_hour(spark, ward_data):
    assert counts_by_bed_hour(
        jobs.hourly_staff_visits(spark, ward_data, **ward.CALL, units="Test,East")
    ) == {
        ("101-1", 7): 2,
        ("101-1", 8): 1,
        ("101-1", 15): 1,
        ("101-1", 16): 1,
        ("101-2", 9): 1,
        ("101-2", 10): 2,
        ("104-200", 12): 1,
        ("104-200", 14): 1,
    }
    args_without_date = ward.CALL | {"as_of": None, "units": "Test"}
    assert (
        counts_by_bed_hour(
            jobs.hourly_staff_visits(spark, ward_data, **args_without_date)
        )
        == {}
    )


def test_preview_keeps_intermediate_tables_from_latest_run(spark, ward_data, tmp_path):
    job_args = ward.CALL | {"units": "Test", "output": tmp_path}
    preview = jobs.hourly_visits_preview(spark, ward_data, **job_args)
    assert counts_by_bed_hour(preview) == {("101-1", 7): 1, ("101-1", 8): 1}
    jobs.hourly_visits_preview(spark, ward_data, **job_args, limit=2)
    intermediate_tables = [
        StoredTable(spark, tmp_path / name) for name in ("beds", "stays", "visits")
    ]
    assert [table.read().count() for table in intermediate_tables] == [3, 2, 1]


def test_timeline_repeats_summary_for_each_attributed_stay(spark, ward_data):
    timeline_rows = rows(jobs.event_timeline(spark, ward_data))
    assert (len(timeline_rows), sum(row[0] == 100 for row in timeline_rows)) == (28, 6)
    assert timeline_rows == sorted(timeline_rows, key=lambda row: row[:2])
    assert jobs.event_timeline(spark, ward_data, distinct=True).count() == 25


def test_repeat_locations_and_overlaps(spark, ward_data):
    assert sorted(rows(jobs.repeat_locations(spark, ward_data))) == [
        (1, 9),
        (2, 6),
        (5, 7),
    ]
    assert jobs.stay_intervals(spark, ward_data).count() == 18
    assert rows(jobs.co_presence_seconds(spark, ward_data)) == [(3, 1)]
    assert sorted(rows(jobs.co_presence(spark, ward_data))) == [(3, 2), (4, 5), (22, 1)]
    with pytest.raises(ValueError, match="unit must be"):
        jobs.stay_intervals(spark, ward_data, unit="week")


@pytest.mark.parametrize(
    "job, arguments",
    [
        (jobs.hourly_visits, REPORT_ARGS),
        (jobs.hourly_visits_all, REPORT_ARGS),
        (jobs.visit_detail, REPORT_ARGS),
        (jobs.hourly_staff_visits, {**ward.CALL, "units": "Test"}),
        (jobs.co_presence_seconds, {}),
    ],
)
def test_hot_group_slicing_preserves_results_and_leaves_no_temp_files(
    spark, strained, tmp_path, job, arguments
):
    start = datetime(2013, 11, 20, 6)
    hot_events = [
        make_event(100 + n, start + timedelta(seconds=50 * n), 30 + n % 40)
        for n in range(150)
    ]
    events = [*ward.EVENTS, *hot_events, *hot_events[70:71] * 50]
    source = write_tables(tmp_path, **ward.TABLES | {"fact_event_activity": events})
    temp_root = Folder(spark, f"{shared_folder(spark)}/wardlens")
    dirs_before = temp_root.names()
    sliced_df = job(strained, source, **arguments)
    assert "_slice" in physical_plan(sliced_df)
    assert row_multiset(sliced_df) == row_multiset(job(spark, source, **arguments))
    assert temp_root.names() == dirs_before


def test_filler_row_label_comes_from_seconds_without_visit_starts(spark, tmp_path):
    time_rows = [
        (*row[:5], "PM", *row[6:]) if row[2] == "07:00:00" else row
        for row in dim_time_rows()
    ]
    report = jobs.hourly_visits(
        spark, write_tables(tmp_path, **ward.TABLES, dim_time=time_rows), **REPORT_ARGS
    )
    hour_seven_df = report.filter("hour_of_day_military = '07'").select(
        "room_bed", "hours"
    )
    assert rows(hour_seven_df) == [(None, "7 AM"), ("101-1", "7 PM")]
