"""Incremental updates to live tables. The streaming query is restarted for every input batch."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import files_scanned, rows
from tests.support.tables import make_event, to_feed_line, write_table
from wardlens.session import STATE_ON_DISK
from wardlens.sources.buckets import KeyBuckets
from wardlens.sources.tables import StoredTable
from wardlens.streaming.alerts import LiveOverdueCalls
from wardlens.streaming.board import LiveLocationBoard
from wardlens.streaming.fact import LiveFact
from wardlens.streaming.files import stream_folder
from wardlens.streaming.overlaps import LiveCoPresence
from wardlens.streaming.visits import LiveHourlyVisits, LiveVisits, stream_visits

CALL_EVENT_ARGS = {"duration": None, "staff": 0, "activity": 2, "summary": 1}


@pytest.fixture
def deliver(spark, ward_data, tmp_path):
    input_dir, file_ids = tmp_path / "inbox", count()
    input_dir.mkdir()

    def run_batch(table_cls, columns, *records):
        if records:
            write_table(
                input_dir / f"{next(file_ids)}.parquet", table_cls.follows, records
            )
        table = table_cls(spark, ward_data, tmp_path / "live")
        table.start(
            stream_folder(spark, table_cls.follows, input_dir)
        ).awaitTermination()
        return sorted(rows(table.read().selectExpr(*columns)))

    return run_batch


def test_late_stays_merge_and_split_visits(deliver):
    table_spec = LiveVisits, ["duration", "stay_count"]
    separate_stays = make_event(1, "07:00:00", 120), make_event(2, "07:03:00", 130)
    assert deliver(*table_spec, *separate_stays) == [(120, 1), (130, 1)]
    assert deliver(*table_spec, make_event(3, "07:02:00")) == [(310, 3)]
    assert deliver(*table_spec, make_event(4, "07:02:30", 5, role=2)) == [
        (130, 1),
        (180, 2),
    ]


@pytest.mark.parametrize("written", [False, True], ids=["before", "after"])
@pytest.mark.parametrize("write", ["append", "revise"], ids=["logging", "publishing"])
def test_interrupted_batch_is_applied_exactly_once(
    deliver, monkeypatch, write, written
):
    table_spec = (LiveVisits, ["duration", "stay_count"])
    original_write = getattr(StoredTable, write)

    def failing_write(*args, **kwargs):
        if written:
            original_write(*args, **kwargs)
        raise InterruptedError

    deliver(*table_spec, make_event(1, "07:00:00", 120))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, write, failing_write)
        deliver(*table_spec, make_event(2, "07:02:00"))
    assert deliver(*table_spec, make_event(3, "07:03:00")) == [(240, 3)]


STAYS = [
    make_event(1, "07:00:00", 50),
    make_event(2, "07:00:40", 50),
    make_event(3, "09:00:00", 120),
]
FEED_LINES = [
    (key, None, to_feed_line(make_event(100 + key, "07:00:00"))) for key in range(3)
]

# Per table: the columns to select, three single-row batches, and the expected exactly-once result.
THREE_BATCH_CASES = {
    LiveHourlyVisits: (["hour_of_day_military"], STAYS, [("09",)]),
    LiveLocationBoard: (["in_room_duration", "stay_count"], STAYS, [(120, 3)]),
    LiveFact: (["count(*)", "count(feed_id)"], FEED_LINES, [(28, 3)]),
    LiveCoPresence: (
        ["a_key", "b_key"],
        [make_event(key, f"07:00:0{key}", staff=key) for key in (1, 2, 3)],
        [(1, 2), (1, 3), (2, 3)],
    ),
    LiveOverdueCalls: (
        ["summary_id", "wait_seconds"],
        [
            make_event(1, "07:00:00", **CALL_EVENT_ARGS),
            make_event(2, "07:06:00", summary=1),
            STAYS[2],
        ],
        [(1, 360)],
    ),
}


@pytest.mark.parametrize("kind", THREE_BATCH_CASES)
def test_tables_recover_from_failures_before_and_after_publish(
    deliver, monkeypatch, kind
):
    columns, (first, second, third), expected = THREE_BATCH_CASES[kind]
    original_publish = StoredTable._publish
    attempted_versions = []

    def failing_publish(stored_table, version):
        if stored_table.path.endswith(("arrivals", "quarantine")):
            return original_publish(stored_table, version)
        if attempted_versions:
            original_publish(stored_table, version)
        attempted_versions.append(version)
        raise InterruptedError

    deliver(kind, columns, first)
    for batch in ([second], []):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(StoredTable, "_publish", failing_publish)
            deliver(kind, columns, *batch)
    assert deliver(kind, columns, third) == expected


@pytest.mark.parametrize(
    "kind, row",
    [
        (LiveVisits, lambda n: make_event(n, "07:00:00", location=n << 10)),
        (LiveOverdueCalls, lambda n: make_event(n, "07:00:00", summary=n << 16)),
        (LiveFact, lambda n: (n, None, to_feed_line(make_event(n << 18, "07:00:00")))),
    ],
)
def test_batch_scans_only_matching_key_buckets(deliver, monkeypatch, kind, row):
    original_read_near = KeyBuckets.read_near
    scan_stats = []

    def spy_read_near(buckets, table, keys):
        df = original_read_near(buckets, table, keys)
        scan_stats.append((len(df.collect()), max(files_scanned(df))))
        return df

    deliver(kind, ["count(*)"], *map(row, range(1, 9)))
    monkeypatch.setattr(KeyBuckets, "read_near", spy_read_near)
    deliver(kind, ["count(*)"], row(1), row(9))
    assert scan_stats == [(1, 1)]


@pytest.mark.parametrize("last", ["table", "tails"])
def test_hourly_report_recovers_from_failure_after_visits_are_written(
    deliver, monkeypatch, last
):
    table_spec = (LiveHourlyVisits, ["hour_of_day_military"])
    original_publish = StoredTable._publish

    def failing_publish(stored_table, version):
        if stored_table.path.endswith(last):
            raise InterruptedError
        return original_publish(stored_table, version)

    deliver(*table_spec, make_event(1, "08:00:00", 120))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "_publish", failing_publish)
        deliver(*table_spec, make_event(2, "07:59:30", 30))
    assert deliver(*table_spec) == [("07",)]


def test_hourly_row_is_removed_when_visit_start_moves_to_earlier_hour(deliver):
    table_spec = LiveHourlyVisits, ["hour_of_day_military", "num_of_staff"]
    assert deliver(*table_spec, make_event(1, "08:00:00", 120)) == [("08", 1)]
    assert deliver(*table_spec, make_event(2, "07:59:30", 30)) == [("07", 1)]


def test_alert_is_raised_updated_and_retracted(deliver):
    table_spec = LiveOverdueCalls, ["status", "wait_seconds"]
    assert deliver(*table_spec, make_event(1, "07:00:00", **CALL_EVENT_ARGS)) == [
        ("unanswered", None)
    ]
    assert deliver(*table_spec, make_event(2, "07:05:01", summary=1)) == [("late", 301)]
    assert deliver(*table_spec, make_event(3, "07:05:00", summary=1)) == []


def test_co_presence_pair_is_unique_with_out_of_order_and_duplicate_stays(deliver):
    table_spec = LiveCoPresence, ["a_key", "b_key", "overlap_seconds"]
    overnight = make_event(1, "23:00:00", 7_200)
    next_day = make_event(2, "2013-11-21 00:30:00", staff=12)
    assert deliver(*table_spec, next_day) == []
    assert deliver(*table_spec, overnight) == [(1, 2, 60)]
    assert deliver(*table_spec, overnight, next_day) == [(1, 2, 60)]


def test_board_counts_late_stay_but_keeps_latest(deliver):
    table_spec = LiveLocationBoard, ["staff_key", "stay_count"]
    latest_stay = make_event(1, "09:00:00")
    assert deliver(*table_spec, latest_stay) == [(11, 1)]
    assert deliver(*table_spec, latest_stay, make_event(2, "07:00:00", staff=12)) == [
        (11, 2)
    ]


def test_board_does_one_state_store_lookup_per_key(spark, ward_data, tmp_path):
    input_dir = tmp_path / "inbox"
    stays = [make_event(key, "07:00:00") for key in range(200)]
    input_dir.mkdir()
    board = LiveLocationBoard(spark, ward_data, tmp_path / "live")
    write_table(input_dir / "0.parquet", board.follows, stays)
    query = board.start(stream_folder(spark, board.follows, input_dir))
    query.awaitTermination()
    operators = {
        state.operatorName: state for state in query.recentProgress[0].stateOperators
    }
    assert operators["dedupe"].customMetrics["rocksdbGetCount"] == len(stays)
    assert rows(board.read().select("stay_count")) == [(len(stays),)]


def test_board_resumes_from_row_tracking_state_and_deduplicates_edge_cases(
    deliver, monkeypatch
):
    table_spec = LiveLocationBoard, ["location_key", "staff_key", "stay_count"]
    # Synthetic edge cases: a null key, a null location, and two different rows that share a key.
    null_key = (None, *make_event(0, "08:00:00")[1:])
    null_location = make_event(2, "09:00:00", location=None)
    first = make_event(1, "07:00:00")
    duplicate_key = make_event(1, "10:00:00", location=2)
    track_rows_setting = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    with monkeypatch.context() as patch:
        patch.setitem(STATE_ON_DISK, track_rows_setting, "true")
        assert deliver(*table_spec, first, first, null_key, null_location) == [
            (1, 11, 2)
        ]
    assert deliver(*table_spec, null_location) == [(1, 11, 2)]
    assert deliver(
        *table_spec, null_key, duplicate_key, make_event(3, "08:30:00", staff=12)
    ) == [(1, 12, 3)]


def test_stale_feed_record_does_not_overwrite_newer_record(deliver):
    table_spec = LiveFact, ["fact_event_activity_key", "in_room_duration", "feed_id"]
    assert deliver(*table_spec, (8, None, to_feed_line(make_event(1, "07:00:00", 88))))[
        0
    ] == (1, 88, 8)
    assert deliver(*table_spec, (7, None, to_feed_line(make_event(1, "07:00:00", 77))))[
        0
    ] == (1, 88, 8)


def test_running_query_picks_up_new_files(spark, ward_data, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    visits = LiveVisits(spark, ward_data, tmp_path / "live")
    query = visits.start(
        stream_folder(spark, visits.follows, input_dir), every="1 second"
    )
    try:
        for key in (1, 2):
            write_table(
                tmp_path / "draft",
                visits.follows,
                [make_event(key, f"0{key}:00:00", 120)],
            )
            (tmp_path / "draft").rename(input_dir / f"{key}.parquet")
            query.processAllAvailable()
            assert visits.read().count() == key
    finally:
        query.stop()


def test_replay_runs_multiple_batches_and_is_idempotent(spark, ward_data, tmp_path):
    first_result = sorted(rows(stream_visits(spark, ward_data, output=tmp_path)))
    assert (
        sorted(rows(stream_visits(spark, ward_data, output=tmp_path))) == first_result
    )
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]*"))) == 3


def test_multi_file_table_is_replayed_in_place(spark, tmp_path):
    table_dir = tmp_path / "warehouse" / "fact_event_activity.parquet"
    table_dir.mkdir(parents=True)
    for key in range(4):
        write_table(
            table_dir / f"{key}.parquet",
            "fact_event_activity",
            [make_event(key, f"07:0{key}:00")],
        )
    visits_df = stream_visits(spark, table_dir.parent, output=tmp_path)
    assert rows(visits_df.select("duration", "stay_count")) == [(240, 4)]
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]*"))) >= 3
    assert not (tmp_path / "inbox").exists()
