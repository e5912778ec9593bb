from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support.compare import row_multiset, make_df, physical_plan, rows
from wardlens.sources import tables
from wardlens.sources.tables import BY_DAY, RowCountError, StoredTable
from wardlens.sources.text_export import TextExport

SCHEMA = "group_date_key int, key long, value string"
INITIAL_ROWS = [(1, 1, "a"), (1, None, "b"), (2, 1, "c"), (None, 1, "d")]


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(
        spark, tmp_path / "table", BY_DAY, keys=["group_date_key", "key"]
    )
    return stored_table.replace(make_df(spark, INITIAL_ROWS, SCHEMA))


def values(df):
    return "".join(sorted(value for *_, value in rows(df)))


def test_partition_overwrite_preserves_other_partitions_and_earlier_snapshots(
    spark, table
):
    snapshot_df = table.read()
    untouched_folders = table.folders([2])
    table.replace(make_df(spark, [(1, 5, "e")], SCHEMA), days=[1, None])
    assert values(StoredTable(spark, table.path).read()) == "ce"
    assert values(snapshot_df) == "abcd"
    assert table.folders([2]) == untouched_folders


def test_write_is_not_committed_on_failure_count_mismatch_or_unexpected_partition(
    spark, table
):
    update_df = make_df(spark, [(1, 1, "x"), (2, 1, "y")], SCHEMA)
    failing_expr = when(col("value") == "y", raise_error("lost")).otherwise(
        col("value")
    )
    with pytest.raises(PySparkException):
        table.replace(update_df.repartition(2).withColumn("value", failing_expr))
    with pytest.raises(RowCountError):
        table.replace(update_df, expected_rows=3)
    with pytest.raises(ValueError, match="outside the days"):
        table.replace(update_df, days=[1])
    assert values(table.read()) == "abcd"


def test_staged_write_is_invisible_until_published_and_not_marked_unused(spark, table):
    publish = table.stage(make_df(spark, [(2, 1, "e")], SCHEMA), [2], expected_rows=1)
    assert (values(table.read()), table.unused_folders()) == ("abcd", [])
    assert values(publish().read()) == "abde"


def test_revise_replaces_all_rows_per_key_and_compaction_preserves_result(spark, table):
    keys_df = make_df(spark, [(1, None, ""), (None, 1, "")], SCHEMA)
    table.revise(
        keys_df, make_df(spark, [(1, None, "e"), (1, None, "f"), (3, 1, "g")], SCHEMA)
    )
    assert values(table.read()) == "acefg"
    table.revise(keys_df, make_df(spark, [(None, 1, "h")], SCHEMA))
    assert values(table.read()) == "acgh"
    assert values(table.compact().read()) == "acgh"
    assert len(table.folders()) == 4


def test_partition_is_auto_compacted_after_max_writes(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_WRITES_PER_DAY", 1)
    for value in "ef":
        table.append(make_df(spark, [(2, 7, value)], SCHEMA), notes={"last": value})
    assert (values(table.read([2])), len(table.folders([2]))) == ("cef", 2)
    assert table.notes() == {"last": "f"}


def test_date_filter_prunes_partitions(table):
    plan = physical_plan(table.read().filter("group_date_key = 2"))
    assert "PartitionFilters: [isnotnull(group_date_key" in plan


def test_replace_does_not_delete_files(spark, table):
    paths_before = set(Path(table.path).rglob("*"))
    assert table.replace(make_df(spark, [], SCHEMA)).read().isEmpty()
    assert paths_before <= set(Path(table.path).rglob("*"))


def test_cleanup_deletes_own_superseded_folders_and_only_lists_others(
    spark, table, new_process
):
    new_process()
    (first_folder,), reopened_table = table.folders([2]), StoredTable(
        spark, table.path, BY_DAY
    )
    (second_folder,) = reopened_table.replace(
        make_df(spark, [(2, 1, "e")], SCHEMA), [2]
    ).folders([2])
    reopened_table.replace(make_df(spark, [(2, 1, "f")], SCHEMA), [2])
    assert reopened_table.free(versions_kept=2).unused_folders() == [
        first_folder,
        second_folder,
    ]
    assert reopened_table.free().unused_folders() == [first_folder]
    assert values(reopened_table.read()) == "abdf" and not Path(second_folder).exists()


def test_long_running_writer_cleans_up_after_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_WRITES_PER_DAY", 1)
    monkeypatch.setattr(tables, "VERSIONS_KEPT", 1)
    for value in "efg":
        table.append(make_df(spark, [(2, 7, value)], SCHEMA))
    assert (values(table.read()), table.unused_folders()) == ("abcdefg", [])


def test_text_export_round_trips_exactly(spark, tmp_path):
    texts = [None, "", " ", " a, b ", 'say "hi"', '""', "Šaša"]
    texts += ["a\nb", "a\r\nb", "\\N", "\\", "#", "007"]
    input_df = make_df(
        spark, [(1, 2**62, text) for text in texts] + [(1, None, None)], SCHEMA
    )
    input_df = input_df.withColumn("reader", lit(7))
    export = TextExport(spark, tmp_path / "text", "reader").replace(input_df, [1])
    assert row_multiset(export.read([1])) == row_multiset(input_df)


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table"):
        StoredTable(spark, tmp_path).read()
