"""Helpers for writing small test warehouses to disk."""

from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq

from tests.support.compare import make_arrow_table
from wardlens.sources.schemas import SCHEMAS

ALWAYS_VALID_RANGE = (datetime(2013, 1, 1), datetime(2099, 12, 31))


def make_event(
    key,
    timestamp,
    duration=60,
    *,
    location=1,
    staff=11,
    role=0,
    summary=None,
    activity=1,
    complete=1,
):
    """Build a fact row with date and time keys from ``timestamp``. The date defaults to 2013-11-20."""
    if isinstance(timestamp, str):
        timestamp = datetime.fromisoformat(
            timestamp if " " in timestamp else f"2013-11-20 {timestamp}"
        )
    date_key = timestamp.year * 10_000 + timestamp.month * 100 + timestamp.day
    time_key = 86_400 - (
        timestamp.hour * 3600 + timestamp.minute * 60 + timestamp.second
    )
    summary = 100 + key if summary is None else summary
    return (
        key,
        summary,
        activity,
        location,
        staff,
        role,
        timestamp,
        duration,
        date_key,
        time_key,
        complete,
    )


def to_feed_line(row):
    """Serialize a fact row as a comma-separated feed line."""
    return ",".join("" if value is None else str(value) for value in row)


@cache
def dim_time_rows():
    rows = [(-1, -1, None, "-1", "-1", None, None, None)]
    for second in range(86_400):
        timestamp = datetime.min + timedelta(seconds=second)
        time_str = timestamp.time().isoformat()
        am_pm = "AM" if timestamp.hour < 12 else "PM"
        hour = str(timestamp.hour % 12 or 12)
        rows.append(
            (
                86_400 - second,
                second,
                time_str,
                time_str[:2],
                hour,
                am_pm,
                time_str[3:5],
                time_str[6:],
            )
        )
    return rows


def write_table(path, table_name, rows):
    pq.write_table(make_arrow_table(rows, SCHEMAS[table_name]), path)


def write_tables(folder, **tables):
    """Write all warehouse tables as Parquet. Omitted tables are empty, except for ``dim_time``."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    tables.setdefault("dim_time", dim_time_rows())
    for name in SCHEMAS:
        write_table(Path(folder) / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)
