"""Patient call rates by time since a bed was last visited."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from wardlens.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from wardlens.functions.predicates import all_not_null, is_known_key
from wardlens.operators.hot_groups import HotGroups, per_group
from wardlens.operators.joins import union_all
from wardlens.operators.ordered import OrderedGroups, RunningMax
from wardlens.operators.periods import join_as_of
from wardlens.operators.visits import (
    STANDARD_RULE,
    VISIT_GROUP_KEYS,
    merge_visits,
    select_stays,
)
from wardlens.plans.events.calls import get_first_calls
from wardlens.plans.scope.beds import UNIT_KEYS, UNIT_BED_KEYS, get_bed_periods
from wardlens.plans.scope.days import with_as_of_time
from wardlens.session import run_concurrently
from wardlens.sources.folders import materialize
from wardlens.sources.schemas import DATE_KEY
from wardlens.sources.warehouse import WarehouseSource, Warehouse

_BED_DAY_KEYS = ["location_key", DATE_KEY]


def calls_since_last_visit(
    spark: SparkSession, source: WarehouseSource, *, band_seconds: int = 900
) -> DataFrame:
    """Compute each unit's patient calls per hour, by time since the bed's last qualifying visit.

    A second is idle if no visit covers it and a visit ended earlier that day. ``band`` is the
    number of whole ``band_seconds`` intervals since that visit ended. A rising call rate indicates
    that rounds are too far apart.
    """
    warehouse = Warehouse.of(spark, source)
    unit_beds, hot = run_concurrently(
        spark,
        lambda: get_bed_periods(warehouse, UNIT_BED_KEYS),
        lambda: HotGroups.find(warehouse.events, _BED_DAY_KEYS),
    )
    hot_beds = hot.among(unit_beds, ["location_key"])
    hot_non_beds = hot.outside(unit_beds, ["location_key"])
    totals = [F.sum(name).alias(name) for name in ("idle_seconds", "call_count")]

    def aggregate_by_band(timeline: DataFrame, hot: HotGroups | None) -> DataFrame:
        ordered = OrderedGroups.of(timeline, _BED_DAY_KEYS, ["start", "is_call"], hot)
        with_last_visit_end = ordered.scan(
            reach=RunningMax(col("end"), include_current=False)
        ).rows()
        return (
            _bucket_idle_time(with_last_visit_end, band_seconds)
            .groupBy(*_BED_DAY_KEYS, "band")
            .agg(*totals)
        )

    # Hot and regular beds read the timeline separately; materialize it to merge visits only once.
    timeline = _build_timeline(warehouse, hot_non_beds)
    per_bed = per_group(
        materialize(timeline) if hot_beds else timeline,
        _BED_DAY_KEYS,
        aggregate_by_band,
        hot_beds,
    )
    return (
        join_as_of(with_as_of_time(per_bed), unit_beds, ["location_key"])
        .groupBy(*UNIT_KEYS, "band")
        .agg(*totals)
        .withColumn(
            "calls_per_hour", SECONDS_PER_HOUR * col("call_count") / col("idle_seconds")
        )
    )


def _build_timeline(warehouse: Warehouse, hot_non_beds: HotGroups) -> DataFrame:
    """Union visits, calls and end-of-day markers, negating time keys so they increase towards 0.

    ``hot_non_beds`` are high-volume locations in no unit, excluded to avoid needless sorting.
    """

    def exclude_hot_non_beds(df: DataFrame) -> DataFrame:
        return hot_non_beds.split(df)[0] if hot_non_beds else df

    stays = exclude_hot_non_beds(select_stays(warehouse.events))
    visits = per_group(
        stays, VISIT_GROUP_KEYS, lambda df, hot: merge_visits(df, hot=hot)
    )
    visits = visits.filter(STANDARD_RULE.qualifies() & is_known_key("start_key"))
    visits = visits.selectExpr(*_BED_DAY_KEYS, "-start_key AS start", "-end_key AS end")
    day_ends = stays.select(*_BED_DAY_KEYS).distinct().withColumn("start", lit(0))
    has_valid_time = col("group_time_key").between(1, SECONDS_PER_DAY)
    calls = exclude_hot_non_beds(
        get_first_calls(warehouse, [*_BED_DAY_KEYS, "group_time_key"])
    )
    calls = calls.filter(all_not_null(*_BED_DAY_KEYS) & has_valid_time)
    calls = calls.selectExpr(
        *_BED_DAY_KEYS, "-group_time_key AS start", "true AS is_call"
    )
    return union_all([visits, day_ends, calls]).fillna({"is_call": False})


def _bucket_idle_time(timeline: DataFrame, band_seconds: int) -> DataFrame:
    """Bucket the idle time before each visit or end of day, and the calls within it, into bands."""
    is_call = col("is_call")
    start = col("start")
    last_visit_end = col("reach")
    first_offset = (
        when(is_call, start).otherwise(greatest(last_visit_end, lit(-SECONDS_PER_DAY)))
        - last_visit_end
    )
    last_offset = when(is_call, start).otherwise(start - 1) - last_visit_end
    band_start = col("band") * band_seconds
    overlap_seconds = least(last_offset + 1, band_start + band_seconds) - greatest(
        first_offset, band_start
    )
    return (
        timeline.filter(first_offset.between(0, last_offset))
        .withColumn(
            "band",
            explode(
                sequence(
                    floor(first_offset / band_seconds),
                    floor(last_offset / band_seconds),
                )
            ),
        )
        .withColumn("idle_seconds", when(is_call, 0).otherwise(overlap_seconds))
        .withColumn("call_count", is_call.cast("long"))
    )
