"""Resumable, batched backfill of daily results over a date range."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardlens.plans.scope.days import get_date_keys
from wardlens.session import run_concurrently
from wardlens.sources.folders import ScratchFolder, materialization_scope
from wardlens.sources.schemas import DATE_KEY
from wardlens.sources.tables import StoredTable
from wardlens.sources.text_export import TextExport

_UNFINISHED_BACKFILL_KEY = "unfinished_backfill"

# Staging a date-partitioned copy of the events costs about as much as this many scans.
_SCANS_PER_COPY = 4


class DayRange(NamedTuple):
    """An inclusive range of date keys from ``first`` to ``last``."""

    first: int
    last: int

    @classmethod
    def of(
        cls, first: date | str | None = None, last: date | str | None = None
    ) -> DayRange:
        """Build a range from dates or ISO strings. An omitted bound leaves that end open."""
        return cls(
            _to_date_key(first, default=-(2**31)), _to_date_key(last, default=2**31 - 1)
        )


def backfill(
    table: StoredTable | TextExport,
    events: DataFrame,
    compute: Callable[[DataFrame], DataFrame],
    day_range: DayRange,
    settings: object = None,
    days_per_step: int = 31,
    prepare: Callable[[DataFrame], DataFrame] = lambda events: events,
    event_days: Collection[int] | None = None,
) -> DataFrame:
    """Overwrite ``day_range`` in ``table`` with ``compute`` applied to its events, and return it.

    Each batch of days is one write job. Batches run concurrently, and each commits its days along
    with their completion markers. Rerunning an interrupted backfill with the same ``day_range`` and
    ``settings`` skips the completed days; any other run starts from scratch. A stored day that no
    longer has events is cleared. ``prepare`` is a row-wise transformation applied before
    ``compute`` and before any staging copy. Pass the ``event_days`` within ``day_range`` if they
    are already known.
    """
    events = events.filter(col(DATE_KEY).between(*day_range))
    stored_days = (
        day for day in table.days() if day_range.first <= day <= day_range.last
    )
    target_days = sorted(
        {*(get_date_keys(events) if event_days is None else event_days), *stored_days}
    )

    metadata = table.notes()
    run_signature = repr((day_range, settings))
    run_state = metadata.get(_UNFINISHED_BACKFILL_KEY, {})
    if run_state.get("arguments") != run_signature:
        run_state = {"arguments": run_signature, "id": uuid.uuid4().hex}
    pending_days = [
        day
        for day in target_days
        if metadata.get(_completion_key(day)) != run_state["id"]
    ]
    batches = [
        pending_days[offset : offset + days_per_step]
        for offset in range(0, len(pending_days), days_per_step)
    ]

    def write_batch(source_df: DataFrame, batch: list[int]) -> None:
        progress = {_UNFINISHED_BACKFILL_KEY: run_state} | dict.fromkeys(
            map(_completion_key, batch), run_state["id"]
        )
        table.replace(
            compute(source_df.filter(col(DATE_KEY).isin(batch))), batch, progress
        )

    with materialization_scope():
        source_df = prepare(events.filter(col(DATE_KEY).isin(pending_days)))
        if len(batches) > _SCANS_PER_COPY and not _is_partitioned_by_day(events):
            source_df = (
                ScratchFolder(table.spark)
                .store(source_df, [DATE_KEY])
                .select(*source_df.columns)
            )
        run_concurrently(
            table.spark,
            *(partial(write_batch, source_df, batch) for batch in batches or [[]]),
        )
    return table.note(
        dict.fromkeys([_UNFINISHED_BACKFILL_KEY, *map(_completion_key, target_days)])
    ).read(target_days)


def _completion_key(day: int) -> str:
    return f"backfilled_{day}"


def _is_partitioned_by_day(events: DataFrame) -> bool:
    files = events.inputFiles()
    return bool(files) and all(f"/{DATE_KEY}=" in file for file in files)


def _to_date_key(day: date | str | None, default: int) -> int:
    if day is None:
        return default
    day = date.fromisoformat(day) if isinstance(day, str) else day
    return day.year * 10_000 + day.month * 100 + day.day
