"""Upsert the event feed into the stored fact table and incrementally refresh the visits table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from wardlens.operators.hot_groups import HotGroups, per_group
from wardlens.operators.joins import (
    join_on,
    bloom_semi_join,
    split_by_bloom_filter,
    union_all,
    filter_to_range_of,
)
from wardlens.operators.visits import (
    STANDARD_RULE,
    VISIT_GROUP_KEYS,
    VisitRule,
    merge_visits,
    select_stays,
)
from wardlens.plans.ingest.feed import (
    LOAD_COLUMN,
    PRECEDENCE_COLUMNS,
    FeedLedger,
    select_accepted_lines,
    parse_feed,
    deduplicate_by_precedence,
)
from wardlens.plans.scope.days import get_date_keys
from wardlens.plans.visits.table import to_visit_rows
from wardlens.session import run_concurrently, use_small_tasks
from wardlens.sources.buckets import BUCKET_COLUMN, FACT_KEY_BUCKETS
from wardlens.sources.folders import materialize, output_folder, materialization_scope
from wardlens.sources.schemas import (
    DATE_KEY,
    FACT_TABLE,
    FACT_COLUMNS,
    FACT_KEY,
    SCHEMAS,
)
from wardlens.sources.tables import BY_DAY, StoredTable, UnmergedTableView
from wardlens.sources.warehouse import WarehouseSource, Warehouse

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

# Table metadata key for the approximate number of ingested rows, used to size tasks without a scan.
ESTIMATED_ROWS = "estimated_rows"


class StoredFact:
    """Upsert target for the feed: one fact row per key, partitioned by day and key bucket.

    Each row stores the precedence of its source line. Stale and duplicate lines are ignored, so
    merges are idempotent and order-independent. An updated row also retains its ``original``
    values, so a reverted correction is reported as unchanged. Incoming lines are also compared
    with the ``archive`` of expired days, but changes are written only to the live ``table``.
    """

    def __init__(self, spark: SparkSession, folder: str, initial_df: DataFrame) -> None:
        partition_cols = DATE_KEY, BUCKET_COLUMN
        self.table, self.archive = (
            StoredTable(
                spark,
                f"{folder}/{name}",
                partition_cols,
                (*partition_cols, FACT_KEY),
                sort_by=[FACT_KEY],
            )
            for name in (FACT_TABLE, "archive")
        )
        self.ledger = FeedLedger(spark, folder)
        current_df = self.table.read() if self.table.exists() else initial_df
        if "outcome" not in current_df.columns:
            with materialization_scope(), use_small_tasks(spark):
                self._start(FACT_KEY_BUCKETS.tag(current_df.select(*FACT_COLUMNS)))

    def merge(self, feed: DataFrame) -> None:
        """Quarantine invalid feed lines and commit all changes atomically."""
        with materialization_scope():
            parsed_df = materialize(parse_feed(feed))
            _, changes = run_concurrently(
                self.table.spark,
                lambda: self.ledger.set_aside(parsed_df),
                lambda: materialize(self._changes(select_accepted_lines(parsed_df))),
            )
            # Delete each old row from its stored partition, since an update may change its date.
            deletes_df = changes.filter(isnotnull("stored")).select("stored.*")
            upserts_df = changes.select(
                *FACT_COLUMNS, *PRECEDENCE_COLUMNS, "original", "outcome"
            )
            if (estimated_rows := self.table.notes().get(ESTIMATED_ROWS)) is not None:
                estimated_rows += changes.filter(col("outcome") == INSERTED).count()
            self.table.revise(
                deletes_df,
                FACT_KEY_BUCKETS.tag(upserts_df),
                {ESTIMATED_ROWS: estimated_rows},
            )

    def _start(self, df: DataFrame) -> None:
        """Initialize the table from ``df``, dropping exact duplicates.

        Only rows that may have a duplicate key are compared on all columns.
        """
        audit_cols = {
            "received_at": lit(None).cast("timestamp_ntz"),
            "feed_id": lit(None).cast("bigint"),
            "original": lit(None).cast(SCHEMAS[FACT_TABLE]),
            "outcome": lit(UNCHANGED),
        }
        ranges, estimated_rows = FACT_KEY_BUCKETS.size_up(self.table, df)
        with use_small_tasks(self.table.spark, estimated_rows):
            duplicate_keys = (
                df.groupBy(FACT_KEY).count().filter("count > 1").select(FACT_KEY)
            )
            unique_df, possible_duplicates_df = split_by_bloom_filter(
                df, materialize(duplicate_keys), [FACT_KEY]
            )
            df = FACT_KEY_BUCKETS.place(
                self.table, unique_df, possible_duplicates_df.distinct(), ranges
            )
            df = df.withColumns(audit_cols).select(
                *FACT_COLUMNS, *audit_cols, BUCKET_COLUMN
            )
            self.table.replace(df, notes={ESTIMATED_ROWS: estimated_rows}, placed=True)

    def _stored(self, keys: DataFrame) -> DataFrame:
        """Look up the current row for each of ``keys`` and return it as a ``stored`` struct.

        The result may include Bloom filter false positives. A live row is only deleted in favor of
        one with higher precedence, so the highest-precedence row is current and there is no need
        to join the deletes from earlier batches.
        """
        tiers = [
            UnmergedTableView(self.table),
            *([self.archive] if self.archive.exists() else []),
        ]
        pruned_df = union_all(
            FACT_KEY_BUCKETS.read_near(table, keys) for table in tiers
        )
        _, candidates_df = split_by_bloom_filter(pruned_df, keys, [FACT_KEY])
        latest_row = max_by(struct(*candidates_df.columns), struct(*PRECEDENCE_COLUMNS))
        return candidates_df.groupBy(FACT_KEY).agg(latest_row.alias("stored"))

    def _changes(self, accepted_df: DataFrame) -> DataFrame:
        def select_stored_fields(columns: Sequence[str]) -> Column:
            return struct(*(col(f"stored.{name}") for name in columns))

        is_new = isnull("stored")
        is_inserted = is_new | (col("stored.outcome") == INSERTED)
        original = when(
            ~is_inserted,
            coalesce("stored.original", select_stored_fields(FACT_COLUMNS)),
        )
        outcome = (
            when(is_inserted, INSERTED)
            .when(struct(*FACT_COLUMNS) != original, UPDATED)
            .otherwise(UNCHANGED)
        )
        return (
            deduplicate_by_precedence(accepted_df)
            .join(self._stored(accepted_df.select(FACT_KEY)), FACT_KEY, "left")
            .filter(
                is_new
                | (
                    struct(*PRECEDENCE_COLUMNS)
                    > select_stored_fields(PRECEDENCE_COLUMNS)
                )
            )
            .withColumns({"original": original, "outcome": outcome})
        )


def upsert_events(
    spark: SparkSession, source: WarehouseSource, *, output: str | None = None
) -> DataFrame:
    """Upsert late-arriving and corrected events into the fact table under ``output`` and return it.

    If ``output`` is a loaded warehouse, it is updated in place. ``outcome`` gives the net change
    to each row since the initial load.
    """
    warehouse = Warehouse.of(spark, source)
    fact = StoredFact(spark, output_folder(spark, output, "fact"), warehouse.events)
    fact.merge(warehouse.table("event_feed"))
    return fact.table.read().select(*FACT_COLUMNS, "outcome")


def refresh_visits(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    rule: VisitRule = STANDARD_RULE,
    output: str | None = None,
) -> DataFrame:
    """Incrementally refresh the visits table from the feed, recomputing only affected groups.

    The first run builds the table from the fact table. Every run stages the feed and recomputes
    each (day, location, person) group that has ever contained a newly staged fact key.
    ``is_changed`` flags visits that were not in the initial table.
    """
    warehouse = Warehouse.of(spark, source)
    folder = output_folder(spark, output, "refreshed")
    table = StoredTable(spark, f"{folder}/visits", BY_DAY, keys=VISIT_GROUP_KEYS)
    ledger = FeedLedger(spark, folder)
    initial_stays = select_stays(warehouse.events, rule)

    def initialize_table() -> None:
        if not table.exists():
            visits = _build_visit_table(initial_stays, rule, by_day=True)
            table.replace(visits.withColumn("is_changed", lit(False)), placed=True)

    def stage_feed() -> tuple[int, _AffectedGroups]:
        load_id = ledger.load(warehouse.table("event_feed"))
        return load_id, _find_affected_groups(
            initial_stays,
            ledger.staging.read(),
            table.notes().get(LOAD_COLUMN, 0),
            rule,
        )

    with materialization_scope():
        _, (load_id, affected) = run_concurrently(spark, initialize_table, stage_feed)
        updated_visits, initial_visits = run_concurrently(
            spark,
            lambda: _build_visit_table(affected.stays, rule),
            lambda: _build_visit_table(affected.loaded, rule),
        )
        initial_visits = initial_visits.withColumn("is_changed", lit(False))
        flagged_visits = join_on(
            updated_visits, initial_visits, updated_visits.columns, "left"
        ).fillna({"is_changed": True})
        return table.revise(
            affected.groups, flagged_visits, notes={LOAD_COLUMN: load_id}
        ).read()


class _AffectedGroups(NamedTuple):
    """Visit groups to recompute, with their initial (``loaded``) and current (``stays``) stays."""

    groups: DataFrame
    loaded: DataFrame
    stays: DataFrame


def _find_affected_groups(
    initial_stays: DataFrame,
    staged_lines: DataFrame,
    last_applied_load: int,
    rule: VisitRule,
) -> _AffectedGroups:
    new_keys = (
        staged_lines.filter(col(LOAD_COLUMN) > last_applied_load)
        .select(FACT_KEY)
        .distinct()
    )
    stay_versions = filter_to_range_of(
        union_all([initial_stays, select_stays(staged_lines, rule)]), new_keys, FACT_KEY
    )
    stay_versions = bloom_semi_join(stay_versions, new_keys, [FACT_KEY])
    groups = materialize(stay_versions.select(*VISIT_GROUP_KEYS).distinct())
    initial_stays = initial_stays.filter(col(DATE_KEY).isin(get_date_keys(groups)))
    initial_stays = materialize(
        bloom_semi_join(initial_stays, groups, VISIT_GROUP_KEYS)
    )

    latest_lines = deduplicate_by_precedence(staged_lines)
    unchanged_stays = join_on(initial_stays, latest_lines, [FACT_KEY], "left_anti")
    upserted_stays = join_on(
        select_stays(latest_lines, rule), groups, VISIT_GROUP_KEYS, "left_semi"
    )
    return _AffectedGroups(
        groups, initial_stays, materialize(union_all([unchanged_stays, upserted_stays]))
    )


def _build_visit_table(
    stays: DataFrame, rule: VisitRule, by_day: bool = False
) -> DataFrame:
    """Build the visits table from deduplicated ``stays``, optionally range-partitioned by day."""

    def deduplicate_and_merge(df: DataFrame, hot: HotGroups | None) -> DataFrame:
        return merge_visits(df.distinct(), rule, hot=hot)

    return to_visit_rows(
        per_group(stays, VISIT_GROUP_KEYS, deduplicate_and_merge, by_range=by_day), rule
    )
