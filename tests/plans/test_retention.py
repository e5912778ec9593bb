"""Tests for archiving and version repair, including stored state after failures and reruns."""

from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql.functions import col

from tests.support.compare import row_multiset, rows
from tests.support.tables import make_event, to_feed_line, write_tables
from wardlens import jobs
from wardlens.plans.ingest import retention
from wardlens.sources.schemas import FACT_TABLE, VERSION_DATE_COLUMNS
from wardlens.sources.tables import UNUSED_LIST, StoredTable
from wardlens.sources.warehouse import Warehouse

INITIAL_EVENTS = [
    make_event(key, f"2013-11-{day} 07:00:00")
    for key, day in enumerate([23, 24, 25, 25])
]
INVALID_DATE_EVENT = (*make_event(9, "07:00:00", -5)[:8], 20130231, 1, 1)
BACKDATED_EVENT = make_event(3, "2013-11-24 08:00:00", 100)
EXPECTED_TIERS = [
    ("archive", 20131123, 1, 0, 0, 60),
    ("archive", 20131124, 2, 1, 3, 160),
    ("live", 20130231, 1, 9, 9, 0),
    ("live", 20131125, 1, 2, 2, 60),
]


@pytest.fixture
def archive(spark, tmp_path):
    def run(
        *corrections, feed_id=5, job=partial(jobs.archive_old_days, as_of="2013-12-01")
    ):
        feed = [
            (feed_id + n, None, to_feed_line(row)) for n, row in enumerate(corrections)
        ]
        tables = {
            FACT_TABLE: [*INITIAL_EVENTS, INITIAL_EVENTS[0], INVALID_DATE_EVENT],
            "event_feed": feed,
        }
        source = write_tables(tmp_path / f"source-{feed_id}", **tables)
        return sorted(rows(job(spark, source, output=tmp_path)))

    return run


@pytest.mark.parametrize("stored_before", [False, True])
def test_archives_expired_partitions_and_deletes_their_files(
    spark, archive, tmp_path, stored_before
):
    if stored_before:
        archive(BACKDATED_EVENT, job=jobs.upsert_events)
    assert archive(BACKDATED_EVENT) == EXPECTED_TIERS
    assert StoredTable(spark, tmp_path / FACT_TABLE).unused_folders() == []
    data_files = [
        str(file) for file in tmp_path.glob(f"{FACT_TABLE}/data/**/*.parquet")
    ]
    assert sorted(
        rows(spark.read.parquet(*data_files).select(f"{FACT_TABLE}_key"))
    ) == [(2,), (9,)]


def test_unused_folders_from_another_process_are_listed_but_not_deleted(
    spark, archive, tmp_path, new_process
):
    archive(BACKDATED_EVENT, job=jobs.upsert_events)
    new_process()
    data_dir = tmp_path / FACT_TABLE / "data"
    for folder in (data_dir, next(data_dir.glob("write=*"))):
        (folder / "readme.txt").write_text("not the table's")
    paths_before = set(data_dir.rglob("*"))

    assert archive(BACKDATED_EVENT) == EXPECTED_TIERS
    assert paths_before <= set(data_dir.rglob("*"))
    unused_folders = (tmp_path / FACT_TABLE / UNUSED_LIST).read_text().splitlines()
    active_folders = StoredTable(spark, tmp_path / FACT_TABLE).folders()
    day_folders = {str(file.parent.parent) for file in data_dir.rglob("part-*")}
    assert sorted(unused_folders + active_folders) == sorted(day_folders)
    active_df = spark.read.option("recursiveFileLookup", True).parquet(*active_folders)
    assert sorted(rows(active_df.select(f"{FACT_TABLE}_key"))) == [(2,), (9,)]


def test_reruns_and_late_corrections_do_not_duplicate_rows(archive):
    archive(BACKDATED_EVENT)
    assert archive(INITIAL_EVENTS[3], feed_id=1) == EXPECTED_TIERS
    assert archive(make_event(0, "2013-11-25 09:00:00", 7), feed_id=20) == [
        *EXPECTED_TIERS[1:3],
        ("live", 20131125, 2, 0, 2, 67),
    ]


def test_live_partitions_are_retained_until_archive_is_verified(
    spark, archive, tmp_path, monkeypatch
):
    def write_corrupt_copy(fact, days):
        # Deliberately corrupt the copy so that verification fails.
        fact.archive.append(
            fact.table.read(days).withColumn("staff_key", col("staff_key") + 1)
        )

    with monkeypatch.context() as patch, pytest.raises(
        retention.ArchiveVerificationError, match="3 expired"
    ):
        patch.setattr(retention, "_copy_to_archive", write_corrupt_copy)
        archive(BACKDATED_EVENT)
    assert StoredTable(spark, tmp_path / FACT_TABLE).read().count() == 5
    assert archive(BACKDATED_EVENT) == EXPECTED_TIERS
    assert StoredTable(spark, tmp_path / FACT_TABLE).unused_folders() == []


def test_repair_resumes_older_version_and_quarantines_invalid_rows(spark, tmp_path):
    def make_version(name, start_day, end_day, hour=0):
        return (
            1,
            name,
            7,
            start_day and datetime(2013, 1, start_day, hour),
            datetime(2013, 1, end_day, 5),
        )

    valid_rows = [
        make_version("A", 1, 20),
        make_version("C", 5, 8),
        make_version("B", 5, 8, 9),
        make_version("A", 20, 22),
    ]
    invalid_rows = [
        make_version("X", None, 9),
        make_version("Y", 9, 3),
        make_version("Z", 9, 9),
    ]
    source = write_tables(
        tmp_path / "source",
        dim_zone=[*valid_rows, make_version("A", 25, 26), *invalid_rows],
    )
    repaired_df = jobs.repair_versions(spark, source, output=tmp_path)
    expected_periods = [(1, 5, "A"), (5, 8, "B"), (8, 22, "A"), (25, 26, "A")]
    assert sorted(rows(repaired_df)) == [
        (
            "dim_zone",
            1,
            None,
            date(2013, 1, start_day),
            date(2013, 1, end_day),
            name,
            None,
            7,
            None,
        )
        for start_day, end_day, name in expected_periods
    ]

    source_warehouse = Warehouse.of(spark, source)
    output_warehouse = Warehouse.of(spark, tmp_path)
    assert (1, "B", 7, datetime(2013, 1, 5), datetime(2013, 1, 8)) in rows(
        output_warehouse.table("dim_zone")
    )
    for name in VERSION_DATE_COLUMNS:
        assert (
            StoredTable(spark, tmp_path / name).read().dtypes
            == source_warehouse.table(name).dtypes
        )
    assert row_multiset(
        jobs.repair_versions(spark, tmp_path, output=tmp_path)
    ) == row_multiset(repaired_df)
    quarantined_df = (
        StoredTable(spark, tmp_path / "version_quarantine")
        .read()
        .select("name", "reason")
    )
    assert sorted(rows(quarantined_df)) == [
        ("X", "undated"),
        ("Y", "reversed"),
        ("Z", "same_day"),
    ]
