"""Batch processing of the entire report request log.

Work is deduplicated at two levels, so frequently requested units are not recomputed:

* Requests with identical arguments share a ``question`` id, and their result is computed once.
* Requests that differ only in units and time window share a ``view`` id, which identifies an
  as-of timestamp, facility, role set and completeness rule. A bed's stays are merged once per view.

Both ids are the lowest ``request_id`` in their group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
)

from wardlens.functions.clock import date_key, day_cutoff, day_start
from wardlens.functions.predicates import is_complete
from wardlens.operators.joins import join_on, union_all
from wardlens.operators.periods import join_as_of
from wardlens.operators.visits import STANDARD_RULE, merge_visits, select_stays
from wardlens.plans.reports.layout import (
    HOUR_OF_DAY,
    build_filler_rows,
    build_hour_axis,
    starts_between,
    aggregate_starts_per_hour,
    with_start_hour,
    with_start_second,
    with_visit_times,
)
from wardlens.plans.reports.requests import (
    WINDOW_COLUMNS,
    with_defaults,
    with_first_request_id,
)
from wardlens.plans.scope.beds import UNIT_KEYS, get_bed_versions
from wardlens.plans.scope.days import get_date_keys
from wardlens.plans.scope.matching import ANY_STAY, Roster, estimate_matched_hot_groups
from wardlens.plans.scope.roster import get_role_versions
from wardlens.session import run_concurrently
from wardlens.sources.folders import materialize
from wardlens.sources.schemas import DATE_KEY
from wardlens.sources.warehouse import WarehouseSource, Warehouse

# The values of report_name in the request log.
HOURLY = "hourly"
HOURLY_ALL = "hourly_all"
DETAIL = "detail"

_VIEW_KEYS = ["as_of", "facility_key", "levels", "complete_only"]
_VIEW_BED_KEYS = ["view", "location_key"]


@dataclass(frozen=True)
class _RequestLog:
    warehouse: Warehouse
    requests: DataFrame
    beds: DataFrame

    @classmethod
    def of(
        cls,
        warehouse: Warehouse,
        report_names: Sequence[str],
        extra_keys: Sequence[str] = (),
    ) -> _RequestLog:
        """Load the requests for ``report_names``, adding ``extra_keys`` to the deduplication key."""
        requests = warehouse.table("report_requests").filter(
            col("report_name").isin(*report_names)
        )
        # Safe to normalize: versions change only at midnight, and unknown role names match nothing.
        as_of = col("as_of")
        role_names = get_role_versions(warehouse).agg(collect_set("level")).scalar()
        requests = with_defaults(requests).select(
            "request_id",
            when(as_of == day_start(as_of), as_of)
            .otherwise(day_cutoff(as_of))
            .alias("as_of"),
            "facility_key",
            array_intersect("levels", role_names).alias("levels"),
            (col("report_name") != HOURLY_ALL).alias("complete_only"),
            "units",
            *extra_keys,
        )
        requests = with_first_request_id(requests, _VIEW_KEYS, "view")
        requests = with_first_request_id(
            requests, ["view", "units", *extra_keys], "question"
        )
        requests = materialize(requests)

        units = _distinct_requests(requests).withColumn("unit_name", explode("units"))
        beds = join_as_of(units, get_bed_versions(warehouse).distinct(), UNIT_KEYS)
        beds = beds.select(
            "question", *extra_keys, *_VIEW_BED_KEYS, *_VIEW_KEYS, "room_bed"
        ).distinct()
        return cls(warehouse, requests, materialize(beds))

    def visits(self, named: bool = False) -> DataFrame:
        """Return the qualifying visits to the requested beds of each view."""
        view_beds = self.beds.select(
            *_VIEW_BED_KEYS, *_VIEW_KEYS, "room_bed"
        ).distinct()
        view_beds = view_beds.withColumn(DATE_KEY, date_key(col("as_of")))
        events = self.warehouse.events.filter(
            col(DATE_KEY).isin(get_date_keys(view_beds))
        )
        stays = select_stays(events, ANY_STAY)
        completeness_filter = is_complete() | ~col("complete_only")
        bed_stays = join_on(
            stays, view_beds, [DATE_KEY, "location_key"], where=completeness_filter
        )

        roster = Roster.of(
            self.warehouse, get_role_versions(self.warehouse), named=named
        )
        roster, hot_groups = run_concurrently(
            self.warehouse.spark,
            roster.stored,
            lambda: estimate_matched_hot_groups(stays, self.beds),
        )
        matched = roster.match(bed_stays, where=array_contains("levels", col("level")))
        visits = merge_visits(
            matched, scope=["view"], labels=roster.labels, hot=hot_groups
        )
        return visits.filter(STANDARD_RULE.qualifies())

    def locations(self, *extra_columns: str) -> DataFrame:
        """Return the distinct locations for each deduplicated request."""
        return self.beds.select("question", *extra_columns, *_VIEW_BED_KEYS).distinct()

    def hand_out(self, results: DataFrame, *columns: str) -> DataFrame:
        """Join the results of deduplicated requests back to every original request."""
        request_mapping = self.requests.select("request_id", "question")
        return join_on(results, request_mapping, ["question"]).select(
            "request_id", *columns
        )


def answer_hourly_requests(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Build the hourly report, with filler rows, for every logged request for either variant."""
    warehouse = Warehouse.of(spark, source)
    request_log = _RequestLog.of(warehouse, [HOURLY, HOURLY_ALL])
    dim_time = warehouse.table("dim_time")
    view_counts = materialize(
        aggregate_starts_per_hour(
            with_start_hour(request_log.visits(), dim_time), _VIEW_BED_KEYS
        )
    )
    hourly_counts = join_on(view_counts, request_log.locations(), _VIEW_BED_KEYS)
    hours = build_hour_axis(dim_time).agg(collect_list(struct("*"))).scalar()
    hour_axis = _distinct_requests(request_log.requests).select(
        "question", hours.alias("hours")
    )
    hour_axis = hour_axis.select("question", inline("hours"))
    results = union_all(
        [
            hourly_counts,
            build_filler_rows(hourly_counts, dim_time, hour_axis, "question"),
        ]
    )
    return request_log.hand_out(
        results, "location_key", HOUR_OF_DAY, "room_bed", "num_of_staff", "hours"
    )


def answer_detail_requests(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Build the visit detail report for every logged ``detail`` request."""
    warehouse = Warehouse.of(spark, source)
    request_log = _RequestLog.of(warehouse, [DETAIL])
    visits = with_visit_times(
        request_log.visits(named=True), warehouse.table("dim_time")
    )
    results = join_on(visits, request_log.locations(), _VIEW_BED_KEYS)
    return request_log.hand_out(
        results, "room_bed", "start_time", "name", "time_in_room"
    )


def window_visits(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Aggregate visits per bed within the time window of each ``hourly_all`` request.

    A visit that starts in the window contributes its full duration. Beds with no visits show 0.
    """
    warehouse = Warehouse.of(spark, source)
    request_log = _RequestLog.of(warehouse, [HOURLY_ALL], WINDOW_COLUMNS)
    totals_per_second = (
        with_start_second(request_log.visits(), warehouse.table("dim_time"))
        .groupBy(*_VIEW_BED_KEYS, "start_second")
        .agg(count("*").alias("visit_count"), F.sum("duration").alias("total_seconds"))
    )
    in_window = starts_between(col("window_start"), col("window_end"))
    beds = request_log.locations(*WINDOW_COLUMNS)
    metric_columns = ["visit_count", "total_seconds"]
    results = (
        join_on(totals_per_second, beds, _VIEW_BED_KEYS, where=in_window)
        .unionByName(beds, allowMissingColumns=True)
        .groupBy("question", "location_key")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in metric_columns))
    )
    return request_log.hand_out(results, "location_key", *metric_columns)


def _distinct_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(col("request_id") == col("question"))
