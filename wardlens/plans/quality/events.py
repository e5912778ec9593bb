"""Fact table quality checks: duplicate, unmatched, inconsistent and late-arriving rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from wardlens.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    date_key,
    to_epoch_seconds,
)
from wardlens.functions.predicates import all_not_null, is_complete, is_known_key
from wardlens.functions.records import coalesce_zero
from wardlens.operators.hot_groups import HotGroups, per_group
from wardlens.operators.joins import split_by_bloom_filter, union_all
from wardlens.operators.ordered import OrderedGroups, RunningMax
from wardlens.session import use_small_tasks
from wardlens.sources.folders import materialize, output_folder, materialization_scope
from wardlens.sources.schemas import DATE_KEY, FACT_TABLE, FACT_COLUMNS, FACT_KEY
from wardlens.sources.tables import BY_DAY, StoredTable
from wardlens.sources.warehouse import WarehouseSource, Warehouse

READING_COLUMNS = [name for name in FACT_COLUMNS if name != FACT_KEY]

# At this hash width, 1% of ten billion distinct readings would collide and be compared needlessly.
_HASH_BITS = 40

_QUALITY_COUNTS = (
    "row_count",
    "unknown_location",
    "unknown_activity",
    "unknown_staff",
    "unknown_role",
    "missing_time",
    "clock_mismatch",
    "bad_duration",
    "incomplete",
)


def duplicate_events(
    spark: SparkSession, source: WarehouseSource, *, output: str | None = None
) -> DataFrame:
    """Return the readings that were loaded more than once, under the same or different fact keys.

    Duplicates inflate visits when merged. A deduplicated fact table, keeping the smallest key of
    each reading, is written to ``<output>/fact_event_activity`` with two extra columns for each
    reading's original row count and distinct key count.
    """
    events = Warehouse.of(spark, source).events
    deduplicated_table = write_deduplicated_events(
        events, output_folder(spark, output, "clean")
    )
    extra_seconds = (col("row_count") - 1) * greatest("in_room_duration", lit(0))
    return (
        deduplicated_table.read()
        .filter(col("row_count") > 1)
        .select(
            col(FACT_KEY).alias("kept_key"),
            "row_count",
            "key_count",
            extra_seconds.alias("extra_seconds"),
        )
    )


def write_deduplicated_events(
    events: DataFrame,
    folder: str,
    by_day: bool = False,
    estimated_rows: int | None = None,
) -> StoredTable:
    """Write the deduplicated fact table of :func:`duplicate_events` to the warehouse ``folder``.

    Readings are hashed to find candidate duplicates, and only those are compared in full.
    If ``events`` come from a table partitioned ``by_day``, the remaining rows are never shuffled.
    Pass ``estimated_rows`` if known; otherwise the events are counted to size the tasks.
    """

    def deduplicate(df: DataFrame, _: HotGroups | None) -> DataFrame:
        return df.groupBy(*READING_COLUMNS).agg(
            F.min(FACT_KEY).alias(FACT_KEY),
            count("*").alias("row_count"),
            count_distinct(FACT_KEY).alias("key_count"),
        )

    spark = events.sparkSession
    count_columns = ["row_count", "key_count"]
    target = StoredTable(spark, f"{folder}/{FACT_TABLE}", BY_DAY)
    hashed = events.withColumn(
        "_hash", shiftrightunsigned(xxhash64(*READING_COLUMNS), 64 - _HASH_BITS)
    )
    with materialization_scope(), use_small_tasks(
        spark, estimated_rows or events.count()
    ):
        duplicate_hashes = materialize(
            hashed.groupBy("_hash").count().filter("count > 1").drop("count")
        )
        unique_rows, candidates = (
            df.drop("_hash")
            for df in split_by_bloom_filter(hashed, duplicate_hashes, ["_hash"])
        )
        unique_rows = unique_rows.withColumns(
            dict.fromkeys(count_columns, lit(1).cast("long"))
        )
        deduplicated = per_group(
            materialize(candidates), ["location_key", "event_time"], deduplicate
        )
        readings = unique_rows.unionByName(
            target.place(deduplicated) if by_day else deduplicated
        )
        return target.replace(
            readings.select(*FACT_COLUMNS, *count_columns), placed=by_day
        )


def event_quality_by_day(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Count, per date key, events with each issue that makes reports drop or misattribute them.

    The location and staff dimensions grow with the data, so events are pre-aggregated to join them.
    """
    warehouse = Warehouse.of(spark, source)
    events = warehouse.events

    def add_match_flag(
        df: DataFrame, table: str, key: str, flag_column: str
    ) -> DataFrame:
        """Add ``flag_column``, which is null where the row's ``key`` has no match in ``table``."""
        dimension_keys = (
            warehouse.table(table).select(key, lit(True).alias(flag_column)).distinct()
        )
        return df.join(dimension_keys, key, "left")

    def count_unmatched(
        df: DataFrame, table: str, key: str, count_column: str
    ) -> DataFrame:
        key_counts = df.groupBy(DATE_KEY, key).agg(count("*").alias(count_column))
        return add_match_flag(key_counts, table, key, "found").filter(isnull("found"))

    dim_time = warehouse.table("dim_time").withColumnRenamed(
        "time_key", "group_time_key"
    )
    event_time = col("event_time")
    duration = col("in_room_duration")
    keys_match_event_time = (col(DATE_KEY) == date_key(event_time)) & (
        col("seconds_past_midnight") == to_epoch_seconds(event_time) % SECONDS_PER_DAY
    )
    issue_conditions = {
        "unknown_activity": isnull("has_activity"),
        "unknown_role": is_known_key("service_level_key") & isnull("has_role"),
        "missing_time": event_time.isNull(),
        "clock_mismatch": event_time.isNotNull()
        & _is_false_or_null(keys_match_event_time),
        "bad_duration": (duration < 0) | (duration >= SECONDS_PER_DAY),
        "incomplete": _is_false_or_null(is_complete()),
    }
    row_issue_counts = (
        events.join(dim_time, "group_time_key", "left")
        .transform(add_match_flag, "dim_detail_desc", "detail_desc_key", "has_activity")
        .transform(add_match_flag, "dim_service_level", "service_level_key", "has_role")
        .groupBy(DATE_KEY)
        .agg(
            count("*").alias("row_count"),
            *(
                count_if(condition).alias(name)
                for name, condition in issue_conditions.items()
            ),
        )
    )
    counts = union_all(
        [
            row_issue_counts,
            count_unmatched(events, "dim_location", "location_key", "unknown_location"),
            count_unmatched(
                events.filter(is_known_key("staff_key")),
                "dim_staff",
                "staff_key",
                "unknown_staff",
            ),
        ]
    )
    return counts.groupBy(DATE_KEY).agg(
        *(F.sum(coalesce_zero(name)).alias(name) for name in _QUALITY_COUNTS)
    )


def late_events(
    spark: SparkSession, source: WarehouseSource, *, later_than: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Return events over ``later_than`` seconds older than one already loaded for their location.

    The fact key gives the load order. The result shows how long a daily report must stay open.
    """
    events = Warehouse.of(spark, source).events.filter(
        all_not_null("location_key", "event_time")
    )
    events = events.select(
        "location_key", FACT_KEY, to_epoch_seconds(col("event_time")).alias("second")
    )
    return (
        OrderedGroups.of(events, ["location_key"], [FACT_KEY])
        .scan(newest=RunningMax(col("second")))
        .rows()
        .select(
            FACT_KEY,
            "location_key",
            (col("newest") - col("second")).alias("late_seconds"),
        )
        .filter(col("late_seconds") > later_than)
        .distinct()
    )


def _is_false_or_null(condition: Column) -> Column:
    """Return true where ``condition`` is false or null."""
    return ~coalesce(condition, lit(False))
