"""Sessionize fragmented stays into visits.

A badge reader loses and regains a person's signal many times during one bedside visit, so the fact
table holds short *stays*. A *visit* is a sequence of one person's stays at one location on one day,
each starting less than a few seconds after the previous one ends.

Time keys decrease through the day: a stay runs from ``start_key`` down to ``end_key``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, lit, when

from wardlens.functions.predicates import all_not_null, is_complete, is_stay
from wardlens.operators.hot_groups import HotGroups
from wardlens.operators.ordered import OrderedGroups, Lag, RunningMax, RunningSum
from wardlens.sources.schemas import DATE_KEY, FACT_KEY

VISIT_GROUP_KEYS = (DATE_KEY, "location_key", "staff_key")


@dataclass(frozen=True)
class VisitRule:
    """Sessionization settings that define a visit.

    Attributes:
        gap: A stay continues a visit if it starts less than this many seconds after the
            previous stay ends. Overlapping stays always meet this condition.
        min_duration: A visit qualifies if its stays add up to at least this many seconds.
        complete_only: Exclude events whose summary has not been closed.
        same_role: End the visit when the role changes or is null.
    """

    gap: int = 10
    min_duration: int = 120
    complete_only: bool = True
    same_role: bool = True

    def continues(self) -> Column:
        """Return whether a row from :func:`order_stays` continues the previous row's visit."""
        within_gap = all_not_null("staff_key") & (
            col("previous_end_key") - col("start_key") < self.gap
        )
        if self.same_role:
            return within_gap & (col("previous_role") == col("service_level_key"))
        return within_gap

    def first_row(self) -> RunningMax:
        """Return a scan that labels each stay with the row number of its visit's first stay."""
        return RunningMax(when(self.continues(), None).otherwise(col("stay_row")))

    def qualifies(self, duration_col: str = "duration") -> Column:
        """Return whether a visit meets the minimum duration."""
        return col(duration_col) >= self.min_duration


STANDARD_RULE = VisitRule()


def select_stays(events: DataFrame, rule: VisitRule = STANDARD_RULE) -> DataFrame:
    """Select the fact rows that make up visits, adding ``start_key`` and ``end_key``."""
    stays = events.filter(is_stay() & all_not_null(DATE_KEY, "location_key"))
    if rule.complete_only:
        stays = stays.filter(is_complete())
    return stays.select(
        FACT_KEY,
        *VISIT_GROUP_KEYS,
        "service_level_key",
        col("group_time_key").alias("start_key"),
        (col("group_time_key") - col("in_room_duration")).alias("end_key"),
        "in_room_duration",
        "group_complete_indr",
    )


def order_stays(
    stays: DataFrame, scope: Sequence[str] = (), hot: HotGroups | None = None
) -> OrderedGroups:
    """Number each group's stays chronologically and add lag columns for the previous stay.

    ``scope`` lists additional partition columns, such as the facility or the request the stays
    were selected for. Stays with a null time key are dropped.
    """
    timed_stays = stays.filter(all_not_null("start_key")).withColumn(
        "_elapsed", bitwise_not("start_key")
    )
    # Put the highest-cardinality key first: Spark resolves most sort comparisons on that key alone.
    keys = ["location_key", "staff_key", DATE_KEY, *scope]
    return OrderedGroups.of(timed_stays, keys, ["_elapsed", FACT_KEY], hot).scan(
        stay_row=RunningSum(lit(1)),
        previous_key=Lag(col(FACT_KEY)),
        previous_end_key=Lag(col("end_key")),
        previous_role=Lag(col("service_level_key")),
    )


def merge_visits(
    stays: DataFrame,
    rule: VisitRule = STANDARD_RULE,
    *,
    scope: Sequence[str] = (),
    labels: Sequence[str] = (),
    hot: HotGroups | None = None,
) -> DataFrame:
    """Merge stays into one row per visit, without applying the minimum duration.

    ``duration`` is the sum of the stay durations, so gaps are excluded and overlaps count twice.
    ``last_start_key`` is the start of the last stay. Each column in ``labels`` keeps its maximum.
    """
    sessionized = order_stays(stays, scope, hot).scan(first_row=rule.first_row())
    return sessionized.aggregate(
        ["first_row"],
        F.max("service_level_key").alias("service_level_key"),
        F.max("stay_row").alias("last_row"),
        count("*").alias("stay_count"),
        F.max("start_key").alias("start_key"),
        F.min("start_key").alias("last_start_key"),
        F.min("end_key").alias("end_key"),
        F.sum("in_room_duration").alias("duration"),
        *(F.max(label).alias(label) for label in labels),
    )


def build_qualifying_visits(
    events: DataFrame, rule: VisitRule = STANDARD_RULE
) -> DataFrame:
    """Return the visits in ``events`` that meet the minimum duration, for all staff and locations."""
    return merge_visits(select_stays(events, rule), rule).filter(rule.qualifies())
