"""Tests for shuffle volume and per-task row counts when tables are too large to broadcast."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from tests.support import ward
from tests.support.compare import (
    assert_matches_sql,
    row_multiset,
    make_df,
    physical_plan,
    rows,
)
from tests.support.tables import make_event, to_feed_line, write_tables
from tests.support.work import run_with_metrics
from tests.test_against_sql import REFERENCE_QUERIES
from wardlens import jobs
from wardlens.operators.hot_groups import HOT_GROUP_ROWS_SETTING
from wardlens.plans import examples
from wardlens.plans.ingest.upserts import ESTIMATED_ROWS, StoredFact
from wardlens.sources.schemas import FACT_TABLE, FACT_COLUMNS, SCHEMAS
from wardlens.sources.tables import StoredTable
from wardlens.streaming.fact import LiveFact

NUM_STAYS = 20_000
STATION_KEY = 9_999


def stays(location_keys):
    """Generate synthetic stays over two days, at locations sampled from ``location_keys``."""
    rng = random.Random(0)
    return [
        make_event(
            key,
            datetime(2013, 11, 24) + timedelta(seconds=rng.randrange(2 * 86_400)),
            rng.randrange(20, 200),
            location=rng.choice(location_keys),
            staff=rng.randrange(11, 40),
        )
        for key in range(NUM_STAYS)
    ]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    events = stays(range(1, 200))
    corrections = [
        make_event(key, "2013-11-25 07:00:00") for key in range(0, NUM_STAYS + 400, 200)
    ]
    feed = [
        (feed_id, None, to_feed_line(row)) for feed_id, row in enumerate(corrections)
    ]
    tables = ward.TABLES | {FACT_TABLE: events + events[:50], "event_feed": feed}
    return write_tables(tmp_path_factory.mktemp("busy"), **tables)


@pytest.fixture
def session(spark, monkeypatch):
    """Return a session with automatic broadcast joins and the small-write threshold disabled."""
    monkeypatch.setattr("wardlens.sources.tables.SMALL_WRITE_BYTES", 0, raising=False)
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    new_session.conf.set("spark.sql.maxPlanStringLength", "20000")
    return new_session


@pytest.fixture
def work_of(session, tmp_path):
    """Run a job, compare it with its reference SQL if it has any, and return its metrics."""

    def run(job_name, source_dir):
        def run_job():
            result_df = (getattr(examples, job_name, None) or getattr(jobs, job_name))(
                session, source_dir
            )
            if job_name in REFERENCE_QUERIES:
                return assert_matches_sql(
                    result_df, source_dir, REFERENCE_QUERIES[job_name]
                )
            return len(rows(result_df))

        row_count, metrics = run_with_metrics(session, tmp_path / "log", run_job)
        assert row_count > 0
        return metrics

    return run


def test_calls_since_last_visit_avoids_shuffling_skewed_station_rows(
    session, work_of, tmp_path
):
    session.conf.set(HOT_GROUP_ROWS_SETTING, NUM_STAYS // 10)
    tables = ward.TABLES | {FACT_TABLE: stays([1, *[STATION_KEY] * 99])}
    metrics = work_of(
        "calls_since_last_visit", write_tables(tmp_path / "source", **tables)
    )
    assert metrics.shuffled_rows < NUM_STAYS / 4


def test_nightly_close_shuffles_fact_once_then_only_hashes(session, source, work_of):
    # The time dimension has a fixed size, so it is broadcast regardless of the fact table's size.
    session.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert work_of("nightly_close", source).shuffled_rows < 2.5 * NUM_STAYS


def test_nightly_close_applies_corrections_once_for_all_passes(
    session, source, work_of
):
    session.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The time dimension is read three times: once for each of the two reports and once to copy it.
    assert work_of("nightly_close", source).rows_read < 15 * NUM_STAYS + 3 * 86_401


def test_read_settled_matches_read_and_scans_table_once(session, tmp_path):
    def make_keyed_df(*values):
        return make_df(session, values, "key long, text string")

    edge_case_rows = [
        (None, "no key"),
        (None, None),
        (1, "again"),
        (1, "again"),
        (2, None),
        (2, None),
    ]
    table = StoredTable(session, tmp_path / "table", keys=["key"]).replace(
        make_keyed_df()
    )
    assert table.read_settled().isEmpty()
    table.append(make_keyed_df(*edge_case_rows, *((key, "") for key in range(1_000))))
    assert row_multiset(table.read_settled()) == row_multiset(table.read())
    table.revise(
        make_keyed_df((None, ""), (1, ""), (3, "")),
        make_keyed_df((None, "new"), (3, "old")),
    )
    table.revise(make_keyed_df((3, ""), (3, "")), make_keyed_df((3, None), (3, None)))
    settled_df = table.read_settled()
    actual, metrics = run_with_metrics(
        session, tmp_path / "log", lambda: row_multiset(settled_df)
    )
    assert actual == row_multiset(table.read()) and actual.total() == 1_003
    assert metrics.rows_read < 1_100


def test_stored_fact_tracks_estimated_row_count(session, source, tmp_path):
    fact = StoredFact(
        session, tmp_path, session.read.parquet(f"{source}/{FACT_TABLE}.parquet")
    )
    initial_estimate = fact.table.notes()[ESTIMATED_ROWS]
    assert initial_estimate == pytest.approx(NUM_STAYS, rel=0.2)
    fact.merge(session.read.parquet(f"{source}/event_feed.parquet"))
    assert fact.table.notes()[ESTIMATED_ROWS] == initial_estimate + 2


def test_archiving_copies_verifies_and_compacts_without_extra_shuffle(source, work_of):
    assert work_of("archive_old_days", source).shuffled_rows < 1.5 * NUM_STAYS


def test_co_presence_pairs_overlaps_with_one_shuffle_per_batch(
    session, work_of, tmp_path
):
    session.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    location_keys = range(1, 200)
    beds = [
        (key, "Room", "1", key, datetime(2013, 1, 1), datetime(2099, 1, 1))
        for key in location_keys
    ]
    source_dir = write_tables(
        tmp_path / "source", **{FACT_TABLE: stays(location_keys), "dim_location": beds}
    )
    assert work_of("stream_co_presence", source_dir).shuffled_rows < 5 * NUM_STAYS


def test_streaming_upserts_look_up_rows_without_shuffling_fact(source, work_of):
    assert work_of("stream_event_upserts", source).shuffled_rows < 1.5 * NUM_STAYS


def test_feed_batch_does_not_shuffle_previously_upserted_rows(
    session, source, tmp_path
):
    def make_batch(feed_id_offset, keys, duration):
        lines = [
            (
                feed_id_offset + key,
                None,
                to_feed_line(make_event(key, "07:00:00", duration)),
            )
            for key in keys
        ]
        return make_df(session, lines, SCHEMAS["event_feed"])

    fact = LiveFact(session, source, tmp_path / "live")
    num_corrected = NUM_STAYS // 4
    fact.apply(make_batch(NUM_STAYS, range(num_corrected), 1), 0)
    newer_and_stale_df = make_batch(2 * NUM_STAYS, range(5), 2).union(
        make_batch(0, range(5, 10), 3)
    )
    _, metrics = run_with_metrics(
        session, tmp_path / "log", lambda: fact.apply(newer_and_stale_df, 1)
    )
    assert metrics.shuffled_rows < num_corrected / 10
    duration_counts_df = (
        fact.read().filter("feed_id IS NOT NULL").groupBy("in_room_duration").count()
    )
    assert sorted(rows(duration_counts_df)) == [(1, num_corrected - 5), (2, 5)]
    assert fact.read().count() == NUM_STAYS


def test_upsert_events_writes_merges_and_reads_with_one_shuffle(source, work_of):
    assert work_of("upsert_events", source).shuffled_rows < 1.5 * NUM_STAYS


def test_initial_load_shuffles_keys_instead_of_full_rows(session, source, tmp_path):
    events_df = session.read.parquet(f"{source}/{FACT_TABLE}.parquet")
    fact, metrics = run_with_metrics(
        session, tmp_path / "log", lambda: StoredFact(session, tmp_path, events_df)
    )
    _, baseline_metrics = run_with_metrics(
        session, tmp_path / "whole", events_df.distinct().count
    )
    assert metrics.shuffled_bytes < baseline_metrics.shuffled_bytes / 3
    assert sorted(rows(fact.table.read().select(*FACT_COLUMNS))) == sorted(
        set(rows(events_df))
    )


def test_initial_load_deduplicates_and_writes_one_file_per_partition(session, tmp_path):
    # Synthetic edge cases: sparse keys, a key shared by two distinct rows, and a row with a null date.
    edge_case_rows = [
        make_event(n << 18, "07:00:00", 1 + m)
        for n, m in [(1, 0), (1, 1), (257, 0), (-3, 0)]
    ]
    input_rows = stays([1])[:200] + [*edge_case_rows, (-1, *[None] * 10)] * 3
    events_df = make_df(session, input_rows, SCHEMAS[FACT_TABLE]).repartition(5)
    stored_df = StoredFact(session, tmp_path, events_df).table.read()
    assert Counter(rows(stored_df.select(*FACT_COLUMNS))) == Counter(set(input_rows))
    assert set(
        Counter(file.rpartition("/")[0] for file in stored_df.inputFiles()).values()
    ) == {1}


def test_stream_visits_computes_changes_and_tails_in_one_shuffle(source, work_of):
    assert work_of("stream_visits", source).shuffled_rows < 11 * NUM_STAYS


def lower_rows_per_task(session):
    """Lower the target rows per task so that tasks outnumber cores, and return the new value."""
    rows_per_task = NUM_STAYS // (session.sparkContext.defaultParallelism + 8)
    session.conf.set("spark.wardlens.taskRows", rows_per_task)
    return rows_per_task


@pytest.fixture(scope="module")
def few_places(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("few"), **{FACT_TABLE: stays(range(1, 31))}
    )


def test_location_profiles_have_bounded_task_size(session, few_places, work_of):
    rows_per_task = lower_rows_per_task(session)
    assert (
        work_of("cluster_location_profiles", few_places).most_rows_received
        < 4_000 + rows_per_task
    )


@pytest.mark.parametrize(
    "limit, join", [(2**20, "BroadcastHashJoin"), (0, "ShuffledHashJoin")]
)
def test_label_events_uses_hash_joins_for_name_lookups(
    session, messy_data, monkeypatch, limit, join
):
    monkeypatch.setattr(
        "wardlens.plans.events.labels.MAX_BROADCAST_BYTES", limit, raising=False
    )
    labelled_df = jobs.label_events(session, messy_data)
    assert physical_plan(labelled_df).count(join) == 3
    assert (
        assert_matches_sql(labelled_df, messy_data, REFERENCE_QUERIES["label_events"])
        > 0
    )


def test_hourly_forecast_has_bounded_task_size(session, few_places, work_of):
    rows_per_task = lower_rows_per_task(session)
    assert (
        work_of("forecast_hourly_stays", few_places).most_rows_received
        < 4_000 + rows_per_task
    )


def test_refresh_visits_shuffles_unchanged_stays_once(source, work_of):
    assert work_of("refresh_visits", source).shuffled_rows < 1.5 * NUM_STAYS


def test_peak_occupancy_has_bounded_task_size(session, few_places, work_of):
    rows_per_task = lower_rows_per_task(session)
    assert (
        work_of("peak_occupancy", few_places).most_rows_received < 4_000 + rows_per_task
    )


def test_presence_by_hour_has_bounded_task_size(session, few_places, work_of):
    rows_per_task = lower_rows_per_task(session)
    assert (
        work_of("presence_by_hour", few_places).most_rows_received
        < 4_000 + rows_per_task
    )


def test_large_feed_batch_does_not_shuffle_corrections_for_other_keys(
    session, source, tmp_path
):
    def make_batch(feed_id_offset, keys):
        lines = [
            (feed_id_offset + key, None, to_feed_line(make_event(key, "07:00:00")))
            for key in keys
        ]
        return make_df(session, lines, SCHEMAS["event_feed"])

    fact = LiveFact(session, source, tmp_path / "live")
    stale_df = make_batch(0, range(0, NUM_STAYS, 14))
    fact.apply(make_batch(NUM_STAYS, range(NUM_STAYS)), 0)
    _, metrics = run_with_metrics(
        session, tmp_path / "log", lambda: fact.apply(stale_df, 1)
    )
    assert metrics.shuffled_rows < NUM_STAYS
