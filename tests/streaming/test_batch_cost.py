"""Each batch reads only nearby time ranges regardless of stream age, and results stay exact."""

import random
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests.support import ward
from tests.support.compare import assert_matches_sql, make_df, rows
from tests.support.tables import make_event, write_tables
from tests.support.work import run_with_metrics
from wardlens.operators.hot_groups import HOT_GROUP_ROWS_SETTING, per_group
from wardlens.sources.schemas import FACT_TABLE, SCHEMAS
from wardlens.sources.slots import SLOT, read_overlapping_slots, explode_time_slots
from wardlens.sources.tables import StoredTable
from wardlens.streaming import sql
from wardlens.streaming.overlaps import LiveCoPresence
from wardlens.streaming.visits import LiveHourlyVisits, LiveVisits

NUM_HOURS = 5


def generate_hourly_stays(hour):
    """Generate an hour of random stays, plus one staff member's visit that spans all hours."""
    rng = random.Random(hour)
    start_time = datetime(2013, 11, 20, 4 + hour)
    stays = [(60 * minute, 55, 1, 11) for minute in range(60)]
    for _ in range(240):
        staff = rng.choice([11, 12, 13, 100 * hour + rng.randrange(100, 140)])
        stays.append((rng.randrange(3_600), rng.choice([20, 70, 130, 400]), 2, staff))
    return [
        make_event(
            key,
            start_time + timedelta(seconds=offset),
            duration,
            location=bed,
            staff=staff,
            role=1,
        )
        for key, (offset, duration, bed, staff) in enumerate(stays, 1_000 * hour)
    ]


@pytest.mark.parametrize(
    "kind, statement",
    [
        (LiveVisits, sql.STREAM_VISITS),
        (LiveHourlyVisits, sql.STREAM_HOURLY_VISITS),
        (LiveCoPresence, sql.STREAM_CO_PRESENCE),
    ],
    ids=["visits", "hourly", "overlaps"],
)
def test_rows_read_are_bounded_and_late_rows_are_included(
    spark, tmp_path, monkeypatch, kind, statement
):
    hourly_batches = [generate_hourly_stays(hour) for hour in range(NUM_HOURS)]
    late_batch = [
        stays.pop(index) for stays in hourly_batches for index in (200, 100, 30)
    ] + [hourly_batches[-1][-1]]
    source = write_tables(
        tmp_path / "source",
        **ward.TABLES | {FACT_TABLE: sum(hourly_batches, late_batch)},
    )
    table = kind(spark, source, tmp_path / "live")
    original_read = StoredTable.read
    rows_read = []

    def counting_read(stored_table, *args):
        df = original_read(stored_table, *args)
        rows_read[-1][Path(stored_table.path).name] += df.count()
        return df

    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "read", counting_read)
        for batch_id, batch in enumerate([*hourly_batches, late_batch]):
            rows_read.append(Counter())
            table.apply(
                table.prepare(make_df(spark, batch, SCHEMAS[FACT_TABLE])), batch_id
            )

    *on_time_reads, late_reads = rows_read
    assert (
        max(counts.total() for counts in on_time_reads)
        <= 1.5 * on_time_reads[1].total()
        < len(hourly_batches[0])
    )
    assert late_reads["arrivals"] > max(counts["arrivals"] for counts in on_time_reads)
    assert assert_matches_sql(table.read(), source, statement) > 0


def test_future_dated_stays_do_not_mark_group_as_late(spark, tmp_path, monkeypatch):
    minutes_per_batch = [
        [0, 1, 2, 3, 4, 121, 240],
        [5, 6, 7, 8, 180],
        # The first two merge with a future-dated stay, and the last forms a visit with another.
        [120, 122, 125, 241],
        # This stay precedes that visit, so it counts as late data.
        [181],
    ]
    start_time = datetime(2013, 11, 20, 4)
    batches = [
        [
            make_event(
                minute,
                start_time + timedelta(minutes=minute),
                60,
                location=1,
                staff=11,
                role=1,
            )
            for minute in minutes
        ]
        for minutes in minutes_per_batch
    ]
    source = write_tables(
        tmp_path / "source", **ward.TABLES | {FACT_TABLE: sum(batches, [])}
    )
    table = LiveVisits(spark, source, tmp_path / "live")
    original_read = StoredTable.read
    tables_read = []

    def spy_read(stored_table, *args):
        tables_read[-1].add(Path(stored_table.path).name)
        return original_read(stored_table, *args)

    monkeypatch.setattr(StoredTable, "read", spy_read)
    for batch_id, batch in enumerate(batches):
        tables_read.append(set())
        table.apply(table.prepare(make_df(spark, batch, SCHEMAS[FACT_TABLE])), batch_id)
    assert ["arrivals" in names for names in tables_read] == [False, False, False, True]
    assert assert_matches_sql(table.read(), source, sql.STREAM_VISITS) == 4


def test_multi_location_batch_is_logged_to_one_file_and_read_back(spark, tmp_path):
    locations = [1, 2, *(n << 10 for n in range(1, 40))]
    tables = dict(ward.TABLES)
    for name, key_index in (("dim_location", 0), ("dim_zone_location", 1)):
        template_rows = [row for row in tables[name] if row[key_index] == 1]
        new_rows = [
            (*row[:key_index], key, *row[key_index + 1 :])
            for row in template_rows
            for key in locations[2:]
        ]
        tables[name] = [*tables[name], *new_rows]
    initial_batch = [
        make_event(key, "08:00:00", 100, location=key, role=1) for key in locations
    ]
    late_batch = [
        make_event(key + 500, "07:59:30", 30, location=key, role=1)
        for key in locations[-3:]
    ]
    very_late_batch = [
        make_event(
            locations[-1] + 600, "06:59:30", 3_600, location=locations[-1], role=1
        )
    ]
    source = write_tables(
        tmp_path / "source",
        **tables | {FACT_TABLE: initial_batch + late_batch + very_late_batch},
    )
    table = LiveHourlyVisits(spark, source, tmp_path / "live")
    file_counts = []
    for batch_id, batch in enumerate([initial_batch, late_batch, very_late_batch]):
        table.apply(table.prepare(make_df(spark, batch, SCHEMAS[FACT_TABLE])), batch_id)
        file_counts.append(len(list(tmp_path.glob("live/arrivals/data/**/*.parquet"))))
    assert file_counts == [1, 4, 5]
    assert assert_matches_sql(table.read(), source, sql.STREAM_HOURLY_VISITS) >= len(
        locations
    )


def test_batch_planning_uses_single_scan(spark, tmp_path):
    stays = [
        make_event(key, "08:00:00", 130, location=key % 500) for key in range(5_000)
    ]
    source = write_tables(tmp_path / "source", **{FACT_TABLE: stays, "dim_time": []})
    table = LiveVisits(spark, source, tmp_path / "live")
    batch_df = table.prepare(table.warehouse.events)
    _, metrics = run_with_metrics(
        spark, tmp_path / "log", lambda: table.apply(batch_df, 0)
    )
    # One pass each to ingest, summarize, log and merge the stays.
    assert metrics.rows_read < 5 * len(stays)
    assert assert_matches_sql(table.read(), source, sql.STREAM_VISITS) == 500


def test_detects_hot_groups_within_and_across_edge_case_batches(
    spark, tmp_path, monkeypatch
):
    def make_concurrent_stays(first_key, count, **kwargs):
        return [
            make_event(first_key + offset, f"08:{first_key // 100:02d}:00", **kwargs)
            for offset in range(count)
        ]

    # Synthetic edge cases: a duplicated stay with null staff, and a row that is null except for its key.
    edge_cases = [
        *[make_event(-1, "07:00:00", 130, staff=None, role=None)] * 2,
        (-2, *[None] * 10),
    ]
    batches = [
        make_concurrent_stays(900, 30) + edge_cases,
        [],
        make_concurrent_stays(800, 30),
        make_concurrent_stays(700, 30),
        make_concurrent_stays(1_000, 90, location=2),
    ]
    source = write_tables(
        tmp_path / "source", **{FACT_TABLE: sum(batches, []), "dim_time": []}
    )
    session, had_hot_groups = spark.newSession(), []
    session.conf.set(HOT_GROUP_ROWS_SETTING, "80")

    def spy_per_group(runs_df, keys, transform, hot):
        had_hot_groups.append(bool(hot))
        return per_group(runs_df, keys, transform, hot)

    monkeypatch.setattr("wardlens.streaming.tails.per_group", spy_per_group)
    table = LiveVisits(session, source, tmp_path / "live")
    for batch_id, batch in enumerate(batches):
        table.apply(
            table.prepare(make_df(session, batch, SCHEMAS[FACT_TABLE])), batch_id
        )
    assert had_hot_groups == [False, False, False, True, True]
    assert assert_matches_sql(table.read(), source, sql.STREAM_VISITS) == 4


def test_slot_lookup_finds_overlapping_intervals_of_any_length(spark, tmp_path):
    start = 10**10
    lengths = [1, 5_000, 100_000, 2**31 - 1]
    intervals_df = explode_time_slots(
        make_df(spark, [(start, start + n) for n in lengths], "start long, end long")
    )
    table = StoredTable(spark, tmp_path, [SLOT]).append(intervals_df)
    assert len(table.days()) < 35
    for offset in (0, 4_999, 99_999, 2**30):
        expected_lengths = [length for length in lengths if length > offset]
        lookup_df = make_df(
            spark, [(start + offset, start + offset + 1)], "start long, end long"
        )
        matched_df = (
            read_overlapping_slots(table, lookup_df)
            .selectExpr("end - start")
            .distinct()
        )
        assert sorted(length for (length,) in rows(matched_df)) == expected_lengths
