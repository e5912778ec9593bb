"""The pseudonymised export and the nightly close. All secrets here are made up for the tests."""

from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from tests.support import ward
from tests.support.compare import row_multiset, make_df, rows
from tests.support.tables import make_event, to_feed_line, write_tables
from wardlens import jobs
from wardlens.functions.aliases import alias_of
from wardlens.plans.ingest import nightly, pseudonyms
from wardlens.sources.schemas import FACT_TABLE
from wardlens.sources.tables import RowCountError, StoredTable
from wardlens.sources.warehouse import Warehouse

EXPORTED_TABLES = [FACT_TABLE, "dim_staff", "dim_staff_service_level"]


def test_pseudonyms_are_unique_unordered_and_secret_dependent(spark):
    keys_df = make_df(
        spark, [(key,) for key in [*range(1, 2_000), 2**32, 2**63 - 1]], "key long"
    )
    results = sorted(
        rows(keys_df.select("key", *(alias_of(col("key"), s) for s in ("one", "two"))))
    )
    assert all(len(set(row)) == 3 and min(row) > 0 for row in results)
    pseudonymized_keys = [pseudonym for _, pseudonym, _ in results]
    assert len(set(pseudonymized_keys)) == len(results)
    assert (
        0.45 < sum(a < b for a, b in pairwise(pseudonymized_keys)) / len(results) < 0.55
    )
    with pytest.raises(ValueError, match="empty"):
        alias_of(col("key"), "")


def test_export_pseudonymizes_source_tables_and_is_idempotent(
    spark, messy_data, tmp_path
):
    def run_export():
        summary_df = jobs.export_pseudonymised(
            spark, messy_data, secret="s", output=tmp_path
        )
        return sorted(rows(summary_df))

    staff_summary = run_export()
    assert run_export() == staff_summary
    pseudonym_by_key = {key: pseudonym for key, pseudonym, *_ in staff_summary}
    row_counts = Counter()
    seconds_by_key = Counter()
    for table_name in EXPORTED_TABLES:
        source_df, exported_df = (
            Warehouse.of(spark, path).table(table_name)
            for path in (messy_data, tmp_path)
        )
        expected = Counter()
        for row in source_df.toArrow().to_pylist():
            key = row["staff_key"]
            row_counts[key, table_name] += 1
            seconds_by_key[key] += max(row.get("in_room_duration") or 0, 0)
            masked = {column: None for column in row if column.endswith("_name")}
            expected[
                tuple(
                    (
                        row | masked | {"staff_key": pseudonym_by_key.get(key, key)}
                    ).values()
                )
            ] += 1
        assert row_multiset(exported_df) == expected
        assert (
            StoredTable(spark, tmp_path / table_name).read().dtypes == source_df.dtypes
        )
    assert staff_summary == [
        (
            key,
            pseudonym_by_key[key],
            *(row_counts[key, table_name] for table_name in EXPORTED_TABLES),
            seconds_by_key[key],
        )
        for key in sorted(key for key in seconds_by_key if key and key > 0)
    ]
    assert sorted(entry.name for entry in tmp_path.iterdir()) == sorted(EXPORTED_TABLES)


def test_export_publishes_no_tables_on_pseudonym_collision_or_row_loss(
    spark, ward_data, tmp_path, monkeypatch
):
    original_join = pseudonyms.join_on

    def join_with_row_loss(df, *args):
        return original_join(
            df.limit(0) if "staff_last_name" in df.columns else df, *args
        )

    faults = [("alias_of", lambda key, _: key % 2 + 1, pseudonyms.AliasCollisionError)]
    for attr_name, stub, expected_error in [
        *faults,
        ("join_on", join_with_row_loss, RowCountError),
    ]:
        with monkeypatch.context() as patch, pytest.raises(expected_error):
            patch.setattr(pseudonyms, attr_name, stub)
            jobs.export_pseudonymised(spark, ward_data, secret="s", output=tmp_path)
        assert not any(
            StoredTable(spark, tmp_path / table_name).exists()
            for table_name in EXPORTED_TABLES
        )


def test_export_is_empty_for_empty_tables(spark, empty_data):
    assert jobs.export_pseudonymised(spark, empty_data, secret="s").isEmpty()


def test_interrupted_nightly_close_restates_exactly_once_on_retry(
    spark, tmp_path, monkeypatch
):
    def make_summary_event(key, time, duration=200):
        return make_event(key, time, duration, summary=1)

    # The two 07:00 events are duplicates and only meet the minimum visit duration when summed.
    existing_events = [
        make_summary_event(1, "07:00:00", 70),
        make_summary_event(2, "07:00:00", 70),
    ]
    existing_events += [
        make_summary_event(3, "08:00:00"),
        make_summary_event(4, "09:00:00"),
    ]
    lines = [
        to_feed_line(make_summary_event(5, "09:30:00")),
        to_feed_line(make_summary_event(6, "10:00:00")),
        "a,broken,line",
    ]
    feed = [(line_number, None, line) for line_number, line in enumerate(lines)]
    tables = ward.TABLES | {FACT_TABLE: existing_events, "event_feed": feed * 2}
    source = write_tables(tmp_path / "source", **tables)

    def read_sorted_rows(table_name, *columns):
        return sorted(
            rows(StoredTable(spark, tmp_path / table_name).read().select(*columns))
        )

    def interrupt(*_):
        raise InterruptedError

    published = [("07", 1), ("08", 1), ("09", 1)]
    restated = [("08", 1), ("09", 2), ("10", 1)]
    for step, expected_report in (("_closed", published), ("_compared", restated)):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(nightly, step, interrupt)
            jobs.nightly_close(spark, source, output=tmp_path)
        assert (
            read_sorted_rows("hourly_visits", "hour_of_day_military", "num_of_staff")
            == expected_report
        )

    change_columns = [
        "hour_of_day_military",
        "published_count",
        "restated_count",
        "outcome",
    ]
    expected_changes = [
        ("07", 1, 0, "removed"),
        ("09", 1, 2, "revised"),
        ("10", 0, 1, "added"),
    ]
    result_df = jobs.nightly_close(spark, source, output=tmp_path).select(
        *change_columns
    )
    assert row_multiset(result_df) == Counter(
        [*expected_changes, ("08", 1, 1, "unchanged")]
    )
    assert read_sorted_rows("change_log", *change_columns) == expected_changes
    assert read_sorted_rows("corrected/quarantine", "reason") == [("field_count",)]
