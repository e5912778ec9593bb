from types import SimpleNamespace

import pyarrow as pa

from wardlens.llm import tasks
from wardlens.session import run_concurrently
from wardlens.sources.folders import Folder


def test_concurrent_threads_ship_library_once(spark, tmp_path, monkeypatch):
    added_files = []
    spark_context = SimpleNamespace(listFiles=added_files, addPyFile=added_files.append)
    monkeypatch.setattr(tasks, "output_folder", lambda *_: str(tmp_path))
    monkeypatch.setattr(tasks, "Folder", lambda _, path: Folder(spark, path))
    run_concurrently(
        spark,
        *[lambda: tasks.ship_library(SimpleNamespace(sparkContext=spark_context))] * 4,
    )
    assert len(added_files) == 1


def test_rebatch_splits_on_row_boundaries_and_keeps_long_text_intact():
    texts = ["ab", "", "c" * 50, "d", "efghijkl"]
    batches = tasks.rebatch_by_size([pa.record_batch({"text": texts})], size=10)
    assert [batch["text"].to_pylist() for batch in batches] == [
        texts[:2],
        texts[2:4],
        texts[4:],
    ]


def test_releases_memory_after_last_batch_of_task(monkeypatch):
    events = []
    monkeypatch.setattr(tasks, "release_memory", lambda: events.append("released"))
    for batch in tasks._run_and_release_memory(
        iter, [pa.record_batch({"n": [n]}) for n in (1, 2)]
    ):
        events += batch["n"].to_pylist()
    assert events == [1, 2, "released"]


def test_group_result_is_intact_after_memory_release():
    numbers = list(range(100_000))
    assert tasks.released(pa.table({"n": numbers}))["n"].to_pylist() == numbers
