"""Single-day reports for one facility and selected units and roles.

``as_of`` is a timestamp. Its date filters the events, and its time of day affects which dimension
versions apply, because versions that end on that day are still valid at exactly midnight.
Unit and role names are case-insensitive. A null unit or role list matches nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    desc,
    localtimestamp,
)

from wardlens.functions.clock import (
    SECONDS_PER_HOUR,
    TimestampLike,
    date_key,
    timestamp_literal,
)
from wardlens.functions.labels import hour_label
from wardlens.functions.text import parse_name_set, lower_trim, text
from wardlens.operators.joins import fetch_if_small, join_on, union_all
from wardlens.operators.visits import (
    STANDARD_RULE,
    VisitRule,
    merge_visits,
    select_stays,
)
from wardlens.plans.reports.layout import (
    HOUR_OF_DAY,
    hour_label_agg,
    build_hour_axis,
    build_hourly_report,
    starts_between,
    with_start_hour,
    with_start_second,
    with_visit_times,
)
from wardlens.plans.reports.requests import DEFAULT_FACILITY, DEFAULT_WINDOW
from wardlens.plans.scope.beds import get_bed_versions
from wardlens.plans.scope.matching import Roster, estimate_matched_hot_groups
from wardlens.plans.scope.roster import select_roles, get_staff_members
from wardlens.session import run_concurrently
from wardlens.sources.folders import output_folder
from wardlens.sources.schemas import DATE_KEY, FACT_KEY
from wardlens.sources.tables import StoredTable
from wardlens.sources.warehouse import WarehouseSource, Warehouse

# The staff report and the preview default to a different facility and count visits of any duration.
TRIAL_FACILITY = 5
PREVIEW_RULE = VisitRule(gap=20, min_duration=1, complete_only=False)
STAFF_RULE = replace(PREVIEW_RULE, same_role=False)


@dataclass(frozen=True)
class _DailyReportContext:
    """Inputs and transformations shared by all single-day reports."""

    warehouse: Warehouse
    at: Column
    facility: int

    @property
    def clock(self) -> DataFrame:
        return self.warehouse.table("dim_time")

    def beds(self, units: Column) -> DataFrame:
        beds = get_bed_versions(self.warehouse, self.at).filter(
            col("facility_key") == self.facility
        )
        beds = beds.filter(array_contains(units, col("unit_name")))
        return beds.select("facility_key", "location_key", "room_bed").distinct()

    def roles(self, levels: str | None) -> DataFrame:
        roles = select_roles(self.warehouse, levels, self.at)
        return roles.filter(col("facility_key") == self.facility)

    def roster(self, levels: str | None, named: bool = False) -> Roster:
        return Roster.of(self.warehouse, self.roles(levels), self.at, named)

    def stays(self, rule: VisitRule) -> DataFrame:
        events = self.warehouse.events.filter(col(DATE_KEY) == date_key(self.at))
        return select_stays(events, rule).withColumn("as_of", self.at)

    def visits(
        self,
        beds: DataFrame,
        roster: Roster,
        rule: VisitRule,
        single_match: bool = False,
    ) -> DataFrame:
        """Return qualifying visits. If beds and roster are small, only matching stays are shuffled."""
        stays = self.stays(rule)
        fetched_beds, roster, hot_groups = run_concurrently(
            self.warehouse.spark,
            lambda: fetch_if_small(beds),
            roster.fetched,
            lambda: estimate_matched_hot_groups(stays, beds),
        )
        matched = roster.match(join_on(stays, fetched_beds or beds, ["location_key"]))
        if single_match:
            matched = roster.single_copies(matched)
        return merge_visits(matched, rule, labels=roster.labels, hot=hot_groups).filter(
            rule.qualifies()
        )

    def hourly(self, visits: DataFrame) -> DataFrame:
        report = build_hourly_report(
            with_start_hour(visits, self.clock), build_hour_axis(self.clock)
        )
        report = report.select("room_bed", "num_of_staff", "hours", HOUR_OF_DAY)
        return report.orderBy("room_bed", HOUR_OF_DAY)


def hourly_visits(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    as_of: TimestampLike | None = None,
    unit: str | None = None,
    levels: str | None = None,
    facility: int = DEFAULT_FACILITY,
    rule: VisitRule = STANDARD_RULE,
    single_match: bool = False,
) -> DataFrame:
    """Count qualifying visits per bed and hour for one day, one unit and a list of roles.

    ``num_of_staff`` counts the distinct seconds in which a visit starts. Each hour also has a
    filler row with a null bed. ``as_of`` defaults to this time yesterday. With ``single_match``,
    stays with multiple matches are deduplicated so that each counts once.
    """
    context = _DailyReportContext(
        Warehouse.of(spark, source), _as_of_or_yesterday(spark, as_of), facility
    )
    return context.hourly(
        context.visits(
            context.beds(_single_unit_array(unit)),
            context.roster(levels),
            rule,
            single_match,
        )
    )


def hourly_visits_all(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    as_of: TimestampLike | None = None,
    start_time: time | str | None = None,
    end_time: time | str | None = None,
    unit: str | None = None,
    levels: str | None = None,
    facility: int = DEFAULT_FACILITY,
    rule: VisitRule = STANDARD_RULE,
    apply_window: bool = False,
) -> DataFrame:
    """Build the hourly report, including events from incomplete summaries.

    ``start_time`` and ``end_time`` default to 07:00:00 and 08:00:00. They have no effect unless
    ``apply_window`` is set, in which case only visits starting in ``[start_time, end_time)`` count.
    """
    window = [
        _parse_seconds_of_day(*bound)
        for bound in zip((start_time, end_time), DEFAULT_WINDOW)
    ]
    context = _DailyReportContext(
        Warehouse.of(spark, source), _as_of_or_yesterday(spark, as_of), facility
    )
    rule = replace(rule, complete_only=False)
    visits = context.visits(
        context.beds(_single_unit_array(unit)), context.roster(levels), rule
    )
    if apply_window:
        visits = with_start_second(visits, context.clock).filter(
            starts_between(*window)
        )
    return context.hourly(visits)


def visit_detail(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    as_of: TimestampLike | None = None,
    unit: str | None = None,
    levels: str | None = None,
    facility: int = DEFAULT_FACILITY,
    rule: VisitRule = STANDARD_RULE,
    single_match: bool = False,
) -> DataFrame:
    """List qualifying visits for one day and unit, with bed, start time, staff name and duration.

    Takes the same arguments as :func:`hourly_visits`. A staff member with two of the selected roles
    matches twice here, so the two reports can disagree unless ``single_match`` is set.
    """
    context = _DailyReportContext(
        Warehouse.of(spark, source), _as_of_or_yesterday(spark, as_of), facility
    )
    visits = context.visits(
        context.beds(_single_unit_array(unit)),
        context.roster(levels, named=True),
        rule,
        single_match,
    )
    detail = with_visit_times(visits, context.clock)
    detail = detail.select("room_bed", "start_time", "name", "time_in_room")
    return detail.orderBy("room_bed", "start_time")


def hourly_staff_visits(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    as_of: TimestampLike | None = None,
    units: str | None = None,
    levels: str | None = None,
    facility: int = TRIAL_FACILITY,
    rule: VisitRule = STAFF_RULE,
) -> DataFrame:
    """Count visits by identified staff per bed and hour for one day and multiple units.

    Visits of any duration count, and each is assigned to the hour of its last stay. Each hour also
    has a row with a null bed and count. Without ``as_of``, only those rows are returned.
    """
    context = _DailyReportContext(
        Warehouse.of(spark, source), timestamp_literal(as_of), facility
    )
    roster = Roster(
        get_staff_members(context.warehouse, context.roles(levels), context.at)
    )
    visits = _with_last_stay_start(
        context.visits(context.beds(parse_name_set(text(units))), roster, rule)
    )
    dim_time = context.clock.withColumn(HOUR_OF_DAY, col(HOUR_OF_DAY).try_cast("int"))
    counts = with_start_hour(visits, dim_time).groupBy("location_key", HOUR_OF_DAY)
    counts = counts.agg(
        hour_label_agg(),
        F.max("room_bed").alias("room_bed"),
        count("*").alias("num_of_staff"),
    )
    hours = dim_time.filter(col("hour_of_day_ampm").try_cast("int") > 0)
    hours = hours.select(HOUR_OF_DAY, hour_label().alias("hours")).distinct()
    return union_all([hours, counts]).select(
        HOUR_OF_DAY, "hours", "room_bed", "num_of_staff"
    )


def hourly_visits_preview(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    as_of: TimestampLike | None = None,
    units: str | None = None,
    levels: str | None = None,
    limit: int = 4,
    facility: int = TRIAL_FACILITY,
    rule: VisitRule = PREVIEW_RULE,
    output: str | None = None,
) -> DataFrame:
    """Build the hourly report from the first ``limit`` stays, as a quick check of a unit list.

    Intermediate results are written to the ``beds``, ``stays`` and ``visits`` tables under
    ``output``, overwriting the previous run. Each visit is assigned to the hour of its last stay.
    """
    context = _DailyReportContext(
        Warehouse.of(spark, source), _as_of_or_yesterday(spark, as_of), facility
    )
    output_dir = output_folder(spark, output, "preview")

    def save_intermediate(table_name: str, df: DataFrame) -> DataFrame:
        return StoredTable(spark, f"{output_dir}/{table_name}").replace(df).read()

    beds = save_intermediate("beds", context.beds(parse_name_set(text(units))))
    sort_columns = "location_key", "staff_key", desc("start_key"), FACT_KEY, "room_bed"
    matched = context.roster(levels).match(
        context.stays(rule).join(beds, "location_key")
    )
    stays = save_intermediate("stays", matched.orderBy(*sort_columns).limit(limit))
    visits = save_intermediate(
        "visits",
        merge_visits(stays, rule, labels=["room_bed"]).filter(rule.qualifies()),
    )
    return context.hourly(_with_last_stay_start(visits))


def _as_of_or_yesterday(spark: SparkSession, as_of: TimestampLike | None) -> Column:
    """Return ``as_of``, or this time yesterday, as a literal so all steps use the same timestamp."""
    if as_of is None:
        now: datetime = spark.range(1).select(localtimestamp()).first()[0]
        as_of = now - timedelta(days=1)
    return timestamp_literal(as_of)


def _single_unit_array(unit: str | None) -> Column:
    return array(lower_trim(text(unit)))


def _parse_seconds_of_day(time_of_day: time | str | None, default: int) -> int:
    if time_of_day is None:
        return default
    parsed = time.fromisoformat(str(time_of_day))
    return parsed.hour * SECONDS_PER_HOUR + parsed.minute * 60 + parsed.second


def _with_last_stay_start(visits: DataFrame) -> DataFrame:
    return visits.withColumn("start_key", col("last_start_key"))
