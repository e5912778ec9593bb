"""Ingestion of the raw event feed: one comma-separated line per new or corrected fact row."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, isnotnull, isnull, lit, size, struct, when
from pyspark.sql.types import StructField, TimestampNTZType

from wardlens.functions.text import parse_integer, parse_timestamp, split_list
from wardlens.operators.joins import union_all, filter_to_range_of
from wardlens.session import run_concurrently
from wardlens.sources.folders import materialize, output_folder, materialization_scope
from wardlens.sources.schemas import FACT_TABLE, FACT_COLUMNS, FACT_KEY, SCHEMAS
from wardlens.sources.tables import StoredTable
from wardlens.sources.warehouse import WarehouseSource, Warehouse

# Deduplication keeps the line with the greatest values in these columns per fact key; nulls sort lowest.
PRECEDENCE_COLUMNS = ["received_at", "feed_id"]

LOAD_COLUMN = "load"


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse each distinct delivery into fact columns, with a rejection ``reason`` if it is invalid.

    The reason is the first check that fails: ``field_count``, ``missing_key``, ``bad_number`` or
    ``bad_time``. Malformed lines never raise an error.
    """
    raw_fields = {name: get("fields", index) for index, name in enumerate(FACT_COLUMNS)}
    parse_failures = {
        name: isnull(name) & (raw_value != "") for name, raw_value in raw_fields.items()
    }
    is_invalid_time = parse_failures.pop("event_time")
    reason = (
        when(isnull("fields") | (size("fields") != len(FACT_COLUMNS)), "field_count")
        .when(raw_fields[FACT_KEY] == "", "missing_key")
        .when(reduce(or_, parse_failures.values()), "bad_number")
        .when(is_invalid_time, "bad_time")
    )
    return (
        feed.distinct()
        .withColumn("fields", split_list(col("feed_line")))
        .withColumns(
            {
                field.name: _parse_field(raw_fields[field.name], field)
                for field in SCHEMAS[FACT_TABLE]
            }
        )
        .withColumn("reason", reason)
        .drop("fields")
    )


def select_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Select the valid fact rows and their precedence columns from :func:`parse_feed` output."""
    return parsed.filter(isnull("reason")).select(*PRECEDENCE_COLUMNS, *FACT_COLUMNS)


def deduplicate_by_precedence(accepted: DataFrame) -> DataFrame:
    """Keep the highest-precedence line for each fact key."""
    columns = [*PRECEDENCE_COLUMNS, *FACT_COLUMNS]
    # Keep the key outside the struct, so a downstream join on it needs no second shuffle.
    latest_record = F.max(
        struct(*(name for name in columns if name != FACT_KEY))
    ).alias("winner")
    return (
        accepted.groupBy(FACT_KEY)
        .agg(latest_record)
        .select(FACT_KEY, "winner.*")
        .select(*columns)
    )


class FeedLedger:
    """Deduplicated history of all deliveries, stored in the ``staging`` and ``quarantine`` tables."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.staging = StoredTable(spark, f"{folder}/staging")
        self.quarantine = StoredTable(spark, f"{folder}/quarantine")

    def load(self, feed: DataFrame) -> int:
        """Stage the feed's valid lines and quarantine the invalid ones.

        Returns the load number, which is written to the ``load`` column of newly staged lines.
        """
        parsed = materialize(parse_feed(feed))
        load_number = self.staging.notes().get(LOAD_COLUMN, 0) + 1
        accepted = select_accepted_lines(parsed).withColumn(
            LOAD_COLUMN, lit(load_number)
        )
        run_concurrently(
            self.staging.spark,
            lambda: self.staging.append(
                _filter_new_deliveries(accepted, self.staging),
                notes={LOAD_COLUMN: load_number},
            ),
            lambda: self.set_aside(parsed),
        )
        return load_number

    def set_aside(self, parsed: DataFrame) -> None:
        """Quarantine the rejected lines in raw form, with the rejection reason."""
        rejected = parsed.filter(isnotnull("reason")).select(
            *PRECEDENCE_COLUMNS, "feed_line", "reason"
        )
        self.quarantine.append(_filter_new_deliveries(rejected, self.quarantine))


def load_event_feed(
    spark: SparkSession, source: WarehouseSource, *, output: str | None = None
) -> DataFrame:
    """Stage valid feed lines and quarantine invalid ones, skipping any that were already loaded.

    Returns one row per delivery across both tables, with its parsed values or rejection reason.
    """
    ledger = FeedLedger(spark, output_folder(spark, output, "feed"))
    with materialization_scope():
        ledger.load(Warehouse.of(spark, source).table("event_feed"))
    deliveries = union_all([ledger.staging.read(), ledger.quarantine.read()])
    return deliveries.select("feed_id", "reason", *FACT_COLUMNS)


def _parse_field(raw_value: Column, field: StructField) -> Column:
    if isinstance(field.dataType, TimestampNTZType):
        return parse_timestamp(raw_value)
    return parse_integer(raw_value, field.dataType.simpleString())


def _filter_new_deliveries(lines: DataFrame, table: StoredTable) -> DataFrame:
    if not table.exists():
        return lines
    existing = filter_to_range_of(table.read(), lines, "feed_id")
    return lines.join(existing, "feed_id", "left_anti").select(*lines.columns)
