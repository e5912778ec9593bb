"""Retention: archive expired date partitions of the stored fact table."""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, isnull, lit, xxhash64

from wardlens.functions.clock import TimestampLike
from wardlens.functions.predicates import all_not_null
from wardlens.operators.joins import bloom_semi_join, union_all
from wardlens.plans.ingest.upserts import StoredFact
from wardlens.session import use_small_tasks
from wardlens.sources.buckets import FACT_KEY_BUCKETS
from wardlens.sources.folders import output_folder
from wardlens.sources.schemas import DATE_KEY, FACT_COLUMNS, FACT_KEY
from wardlens.sources.tables import UNUSED_LIST
from wardlens.sources.warehouse import WarehouseSource, Warehouse

_log = logging.getLogger(__name__)


class ArchiveVerificationError(RuntimeError):
    """Raised when archived rows do not match their source. The live partitions are not dropped."""


def archive_old_days(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    as_of: TimestampLike,
    keep_days: int = 7,
    output: str | None = None,
) -> DataFrame:
    """Merge the feed into the fact table, archive expired partitions and reclaim storage.

    A partition expires once its date is at least ``keep_days`` before ``as_of``; invalid date keys
    never expire. A live partition is dropped only after its copy has been read back and verified,
    and an interrupted run is safe to retry. Late-arriving corrections still apply to archived rows.
    Returns summary statistics per storage tier and day.

    Cleanup deletes only folders written by this process, regardless of the job. Folders from other
    processes stay on disk; each tier's ``unused_folders.txt`` lists those that are safe to delete.
    """
    warehouse = Warehouse.of(spark, source)
    fact = StoredFact(spark, output_folder(spark, output, "fact"), warehouse.events)
    fact.merge(warehouse.table("event_feed"))

    cutoff_date = datetime.fromisoformat(str(as_of)).date() - timedelta(days=keep_days)
    archived_days = fact.archive.days()
    expired_days = [
        day
        for day in fact.table.days()
        if day in archived_days or _parse_date_key(day) <= cutoff_date
    ]
    with use_small_tasks(spark):
        _copy_to_archive(fact, expired_days)
        _verify_archive(fact, expired_days)
        fact.table.replace(fact.table.read([]), expired_days).compact(file_by_file=True)

    tiers = {"live": fact.table, "archive": fact.archive}
    for table in tiers.values():
        if unused_folders := table.free().list_unused():
            _log.warning(
                "%d folders are unused: see %s/%s",
                len(unused_folders),
                table.path,
                UNUSED_LIST,
            )
    rows = union_all(
        table.read().withColumn("tier", lit(tier)) for tier, table in tiers.items()
    )
    return rows.groupBy("tier", DATE_KEY).agg(
        count("*").alias("row_count"),
        F.min(FACT_KEY).alias("first_key"),
        F.max(FACT_KEY).alias("last_key"),
        F.sum(greatest("in_room_duration", lit(0))).alias("stay_seconds"),
    )


def _copy_to_archive(fact: StoredFact, days: list[int]) -> None:
    """Copy the live rows for ``days`` to the archive and delete archived rows superseded by live ones."""
    rows = fact.table.read_placed(days)
    if not fact.archive.exists():
        fact.archive.append(rows, placed=True)
        return
    # Copies from an interrupted run are in the same partitions, but a corrected row's old
    # version may be in any partition.
    already_copied_df = fact.archive.read(days).join(
        fact.table.read(days), FACT_KEY, "left_semi"
    )
    corrected_keys = fact.table.read().filter(all_not_null("feed_id")).select(FACT_KEY)
    stale_df = bloom_semi_join(
        FACT_KEY_BUCKETS.read_near(fact.archive, corrected_keys),
        corrected_keys,
        [FACT_KEY],
    )
    fact.archive.revise(already_copied_df.unionByName(stale_df), rows, placed=True)


def _verify_archive(fact: StoredFact, days: list[int]) -> None:
    """Compare daily checksums, falling back to a row-level comparison for mismatched days."""
    tiers = fact.table, fact.archive
    expected, actual = (_compute_daily_checksums(table.read(days)) for table in tiers)
    mismatched_days = [day for day in expected if expected[day] != actual.get(day)]
    live_df, archive_df = (
        table.read(mismatched_days).select(*FACT_COLUMNS) for table in tiers
    )
    if missing_count := live_df.exceptAll(archive_df).count():
        raise ArchiveVerificationError(
            f"{missing_count} expired rows are missing or altered in {fact.archive.path}"
        )


def _compute_daily_checksums(rows: DataFrame) -> dict[int, list]:
    """Return each day's row count and the exact sums of two 64-bit row hashes."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [*FACT_COLUMNS, *map(isnull, FACT_COLUMNS)]
    hash_sums = (
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(20, 0)"))
        for seed in (0, 1)
    )
    daily_checksums = rows.groupBy(DATE_KEY).agg(count("*"), *hash_sums).collect()
    return {day: checksum for day, *checksum in daily_checksums}


def _parse_date_key(day: int | None) -> date:
    """Parse a ``yyyyMMdd`` date key, returning ``date.max`` if it is null or invalid."""
    try:
        return date(day // 10_000, day // 100 % 100, day % 100)
    except (TypeError, ValueError):
        return date.max
