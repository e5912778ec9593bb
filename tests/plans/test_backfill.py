import csv
from collections import Counter

import pytest

from tests.support import ward
from tests.support.compare import make_df, rows
from tests.support.tables import make_event, write_tables
from wardlens import jobs, session
from wardlens.plans.backfill import DayRange, backfill
from wardlens.plans.scope.days import get_date_keys
from wardlens.plans.scope.matching import AllFacilityBeds
from wardlens.sources.tables import BY_DAY, StoredTable

DAYS = [20131129, 20131130, 20131201]


def make_events(spark, days, value):
    return make_df(
        spark, [(day, value) for day in days], "group_date_key int, value string"
    )


def test_interrupted_backfill_resumes_with_unfinished_days(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "MAX_STEPS_AT_ONCE", 1)
    table = StoredTable(spark, tmp_path, BY_DAY).replace(
        make_events(spark, DAYS, "old")
    )
    computed_days = []

    def compute(events):
        computed_days.extend(get_date_keys(events))
        if len(computed_days) == 2:
            raise InterruptedError
        return events

    def run_backfill():
        events = make_events(spark, DAYS, "new")
        return backfill(table, events, compute, DayRange.of(), days_per_step=1)

    with pytest.raises(InterruptedError):
        run_backfill()
    assert [value for _, value in sorted(rows(table.read()))] == ["new", "old", "old"]
    assert sorted(rows(run_backfill())) == [(day, "new") for day in DAYS]
    assert computed_days == [DAYS[0], DAYS[1], DAYS[1], DAYS[2]]


@pytest.mark.parametrize(
    "options", [{}, {"days_per_step": 1}], ids=["by default", "day by day"]
)
def test_history_resumes_and_daily_steps_do_not_rescan_fact_table(
    spark, tmp_path, monkeypatch, options
):
    days = set(range(20131101, 20131115))
    events = [make_event(day, f"2013-11-{day % 100:02d} 10:00:00", 200) for day in days]
    source = write_tables(
        tmp_path / "source", **ward.TABLES | {"fact_event_activity": events}
    )
    output = tmp_path / "output"
    computed_days = []
    failing_days = {20131108}
    original_merge = AllFacilityBeds.merge

    def spy_merge(beds, stays, *args):
        step_days = get_date_keys(stays)
        if options and failing_days:
            assert not any(source in file for file in stays.inputFiles())
        if failing_days.intersection(step_days):
            raise InterruptedError
        computed_days.extend(step_days)
        return original_merge(beds, stays, *args)

    monkeypatch.setattr(AllFacilityBeds, "merge", spy_merge)
    with pytest.raises(InterruptedError):
        jobs.hourly_visits_history(spark, source, output=output, **options)
    assert (
        sorted(StoredTable(spark, output).days()) == sorted(computed_days)
        and len(computed_days) >= 7
    )
    failing_days.clear()
    resumed_df = jobs.hourly_visits_history(spark, source, output=output, **options)
    assert set(get_date_keys(resumed_df)) == days
    assert sorted(computed_days) == sorted(days)


def test_partitions_without_events_are_cleared_only_within_date_range(spark, tmp_path):
    table = StoredTable(spark, tmp_path, BY_DAY).replace(
        make_events(spark, DAYS, "old")
    )
    backfill(
        table,
        make_events(spark, DAYS[2:], "new"),
        lambda df: df,
        DayRange.of("2013-11-30"),
    )
    assert sorted(rows(table.read())) == [(DAYS[0], "old"), (DAYS[2], "new")]


@pytest.mark.parametrize("job", [jobs.merge_stays, jobs.hourly_visits_history])
def test_rerunning_a_day_overwrites_only_its_partition(spark, tmp_path, job):
    def write_warehouse(name, hours):
        times = [f"2013-11-{day} {hour}:00:00" for day in (20, 21) for hour in hours]
        events = [make_event(key, time, 200) for key, time in enumerate(times)]
        return write_tables(
            tmp_path / name, **ward.TABLES | {"fact_event_activity": events}
        )

    output = tmp_path / "output"
    job(spark, write_warehouse("first", [10]), output=output)
    one_day = {"first_day": "2013-11-21", "last_day": "2013-11-21"}
    assert (
        job(
            spark, write_warehouse("second", [10, 11]), **one_day, output=output
        ).count()
        == 2
    )
    daily_counts = StoredTable(spark, output).read().groupBy("group_date_key").count()
    assert sorted(rows(daily_counts)) == [(20131120, 1), (20131121, 2)]


def test_visit_detail_csv_has_header_and_is_partitioned_by_day_and_facility(
    spark, ward_data, tmp_path
):
    jobs.visit_detail_history(spark, ward_data, output=tmp_path)
    (csv_path,) = tmp_path.glob("group_date_key=20131120/facility_key=1/*.csv")
    header, *lines = csv_path.read_text().splitlines()
    assert header == "unit_name,location_key,room_bed,start_time,name,time_in_room"
    assert len(lines) == 7 and 'test,1,101-1,07:00:00,"Adams, Kim (RN)",02:00' in lines


def test_reexport_leaves_no_stale_rows_in_csv_files(spark, tmp_path):
    def export(name, *events, **date_range):
        source = write_tables(
            tmp_path / name, **ward.TABLES | {"fact_event_activity": events}
        )
        return jobs.visit_detail_history(
            spark, source, output=tmp_path / "export", **date_range
        ).count()

    def count_rows_by_partition():
        row_counts = Counter()
        for file in tmp_path.glob("export/**/*.csv"):
            partition = str(file.parent.relative_to(tmp_path / "export"))
            row_counts[partition] += len(
                list(csv.DictReader(file.read_text().splitlines()))
            )
        return dict(row_counts)

    visits = [make_event(day, f"2013-11-{day} 10:00:00", 200) for day in (20, 21, 22)]
    assert export("first", *visits) == 3
    assert export("second", visits[1], first_day="2013-11-21") == 1
    assert count_rows_by_partition() == {
        "group_date_key=20131120/facility_key=1": 1,
        "group_date_key=20131121/facility_key=1": 1,
        "group_date_key=20131122/facility_key=1": 0,
    }
