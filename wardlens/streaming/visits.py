"""Streaming tables for visits and the hourly visit report."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, sequence

from wardlens.operators.joins import join_on
from wardlens.operators.visits import STANDARD_RULE, VisitRule, select_stays
from wardlens.plans.reports.history import (
    get_beds_and_unit_periods,
    build_unit_hourly_report,
)
from wardlens.plans.reports.layout import HOUR_OF_DAY, with_start_hour
from wardlens.plans.scope.beds import FACILITY_BED_KEYS
from wardlens.plans.scope.roster import NURSING_LEVELS
from wardlens.sources.folders import materialize, output_folder
from wardlens.sources.schemas import DATE_KEY
from wardlens.sources.slots import QUARTER
from wardlens.sources.tables import StoredTable
from wardlens.sources.warehouse import WarehouseSource
from wardlens.streaming.files import REPLAY_BATCHES
from wardlens.streaming.live import BATCH_COLUMN, LiveTable, is_batch_committed
from wardlens.streaming.tails import IncrementalVisitStore, time_key_to_quarter_day

_BED_HOUR_KEYS = [DATE_KEY, *FACILITY_BED_KEYS, HOUR_OF_DAY]


class LiveVisits(LiveTable):
    """Live table of qualifying visits. Late stays may extend, merge or split existing visits."""

    def __init__(
        self,
        spark: SparkSession,
        source: WarehouseSource,
        folder: str,
        rule: VisitRule = STANDARD_RULE,
    ) -> None:
        super().__init__(spark, source, folder)
        self.rule, self.keeper = rule, IncrementalVisitStore(spark, self.folder, rule)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_stays(stream, self.rule)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.keeper.advance(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.keeper.visits.read().drop(QUARTER, "first_key")


class LiveHourlyVisits(LiveTable):
    """Live hourly visit report for all units. Rows for hours with no remaining visits are deleted.

    Visits matched to beds are stored alongside the report. Only bed-hours that gain or lose a
    visit start are recomputed, using just the visits in those hours.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: WarehouseSource,
        folder: str,
        levels: str | None = NURSING_LEVELS,
        rule: VisitRule = STANDARD_RULE,
    ) -> None:
        super().__init__(spark, source, folder)
        self.rule, self.clock = rule, self.warehouse.table("dim_time")
        self.beds, self.units = get_beds_and_unit_periods(self.warehouse, levels)
        self.keeper = IncrementalVisitStore(
            spark, self.folder, rule, ["facility_key"], ["room_bed"]
        )
        self.table = StoredTable(
            spark, f"{self.folder}/table", [QUARTER], [QUARTER, *_BED_HOUR_KEYS]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_stays(stream, self.rule)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.keeper.advance(
            self.beds.match(batch_df), batch_id, partial(self._recount, batch_id)
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(QUARTER)

    def _recount(self, batch_id: int, changes: DataFrame) -> None:
        if is_batch_committed(self.table, batch_id):
            return
        changed_hours = materialize(self._changed_hours(changes))
        report = build_unit_hourly_report(
            self._visits_during(changed_hours), self.clock, self.units
        )
        updates = join_on(
            report, changed_hours.select(*self.table.keys), _BED_HOUR_KEYS
        )
        self.table.revise(changed_hours, updates, {BATCH_COLUMN: batch_id})

    def _changed_hours(self, changes: DataFrame) -> DataFrame:
        """Return bed-hours whose visit starts changed, with their ``first`` and ``last`` time keys."""
        changes_by_start = changes.groupBy(DATE_KEY, *FACILITY_BED_KEYS, "start_key")
        net_changes = changes_by_start.agg(expr("sum(after - before) AS gain")).filter(
            "gain != 0"
        )
        hours = (
            with_start_hour(net_changes, self.clock).select(*_BED_HOUR_KEYS).distinct()
        )
        hour_bounds = self.clock.groupBy(HOUR_OF_DAY).agg(
            F.max("time_key").alias("first"), F.min("time_key").alias("last")
        )
        hours = join_on(hours, hour_bounds, [HOUR_OF_DAY])
        return hours.withColumn(QUARTER, time_key_to_quarter_day(col("first")))

    def _visits_during(self, hours: DataFrame) -> DataFrame:
        overlapping_quarters = explode(
            sequence(QUARTER, time_key_to_quarter_day(col("last")))
        )
        aggregations = collect_set(QUARTER), F.min("last"), F.max("first")
        quarters, min_key, max_key = (
            hours.withColumn(QUARTER, overlapping_quarters).agg(*aggregations).first()
        )
        return self.keeper.visits.read(
            quarters, col("start_key").between(min_key, max_key)
        )


def stream_visits(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    batches: int = REPLAY_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Stream the fact table through :class:`LiveVisits` and return the final qualifying visits."""
    return LiveVisits(
        spark, source, output_folder(spark, output, "live_visits")
    ).replay(batches)


def stream_hourly_visits(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    batches: int = REPLAY_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Stream the fact table through :class:`LiveHourlyVisits` and return the final hourly report."""
    folder = output_folder(spark, output, "live_hourly_visits")
    return LiveHourlyVisits(spark, source, folder).replay(batches)
