"""Shared helpers for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardlens.functions.predicates import all_not_null, is_stay

# Default train/test split: models train on data before this time and are evaluated on the rest.
DEFAULT_CUTOFF = "2013-11-28 00:00:00"


def select_timestamped_stays(events: DataFrame) -> DataFrame:
    """Return stays with a non-null ``event_time``, so they can be split at a cutoff."""
    return events.filter(is_stay() & all_not_null("event_time"))
