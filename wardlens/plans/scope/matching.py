"""Point-in-time joins of stays to the beds and roster valid at their ``as_of`` timestamp.

Each match produces one row. A stay that matches by both staff and role, or whose bed has two
labels, is therefore duplicated, and the duplicates merge into a longer visit. This is part of
the report definition; ``double_match_impact`` measures the effect.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from wardlens.functions.labels import visitor_label
from wardlens.functions.predicates import all_not_null, is_known_key
from wardlens.functions.records import explode_structs, make_struct
from wardlens.operators.hot_groups import HotGroups
from wardlens.operators.joins import fetch_if_small
from wardlens.operators.periods import PERIOD_COLUMNS, join_as_of
from wardlens.operators.visits import (
    VISIT_GROUP_KEYS,
    VisitRule,
    merge_visits,
    select_stays,
)
from wardlens.plans.scope.beds import FACILITY_BED_KEYS, get_bed_periods
from wardlens.plans.scope.days import with_as_of_time
from wardlens.plans.scope.roster import (
    MEMBER_COLUMNS,
    NURSING_LEVELS,
    build_named_roster_periods,
    build_roster_periods,
    select_roles,
)
from wardlens.session import run_concurrently
from wardlens.sources.folders import materialize
from wardlens.sources.schemas import DATE_KEY, FACT_KEY
from wardlens.sources.warehouse import WarehouseSource, Warehouse

ANY_STAY = VisitRule(complete_only=False)


@dataclass(frozen=True)
class Roster:
    """Roster members with validity periods, used to match stays.

    An unnamed roster matches a stay at most once by staff and once by role. A ``named`` roster
    matches once per staff name and role name, and adds a ``name`` label to each matched row.
    """

    members: DataFrame
    named: bool = False
    is_small: bool = False

    @classmethod
    def of(
        cls,
        warehouse: Warehouse,
        roles: DataFrame,
        at: Column | None = None,
        named: bool = False,
    ) -> Roster:
        build_members = build_named_roster_periods if named else build_roster_periods
        return cls(build_members(warehouse, roles, at), named)

    def stored(self) -> Roster:
        """Return a materialized roster: ready to broadcast if small, otherwise written to disk."""
        roster = self.fetched()
        return (
            roster if roster.is_small else Roster(materialize(self.members), self.named)
        )

    def fetched(self) -> Roster:
        """Return a broadcast-ready roster if small, otherwise ``self``. Does not write to disk."""
        members = fetch_if_small(self.members)
        return self if members is None else Roster(members, self.named, is_small=True)

    @property
    def labels(self) -> list[str]:
        """The label columns of matched stays."""
        return ["room_bed", "name"] if self.named else ["room_bed"]

    def match(self, stays: DataFrame, where: Column | None = None) -> DataFrame:
        """Return one row per stay and roster match. Requires ``facility_key`` and ``as_of`` columns.

        An OR condition on staff and role would plan as a nested loop join, so each stay is exploded
        into one row per join key for an equi-join. Unknown keys are very common and are filtered
        out first. Roles are a fixed table and always broadcast, so only the staff join can shuffle.
        """
        by_staff = make_struct(member_key=col("staff_key"), is_staff=True)
        by_role = make_struct(member_key=col("service_level_key"), is_staff=False)
        if self.is_small:
            return self._join(
                stays.select("*", explode_structs(by_staff, by_role)),
                self.members,
                where,
            )
        staff = self.members.filter("is_staff")
        roles = self.members.filter("NOT is_staff")
        staff_stays = stays.filter(is_known_key("staff_key")).select(
            "*", explode_structs(by_staff)
        )
        role_stays = stays.filter(is_known_key("service_level_key")).select(
            "*", explode_structs(by_role)
        )
        staff_matches = self._join(staff_stays, staff, where)
        return staff_matches.unionByName(
            self._join(role_stays, broadcast(roles), where)
        )

    def _join(
        self, keyed_stays: DataFrame, members: DataFrame, where: Column | None
    ) -> DataFrame:
        keyed_stays = keyed_stays.filter(is_known_key("member_key"))
        if self.named:
            members = members.select(
                *MEMBER_COLUMNS, *PERIOD_COLUMNS, "level", visitor_label().alias("name")
            )
            matched = join_as_of(keyed_stays, members, MEMBER_COLUMNS, where=where)
        else:
            matched = join_as_of(
                keyed_stays, members, MEMBER_COLUMNS, how="left_semi", where=where
            )
        return matched.withColumnRenamed("is_staff", "by_staff").drop(
            "member_key", "level"
        )

    def single_copies(self, matched: DataFrame) -> DataFrame:
        """Deduplicate matched stays, preferring a staff match over a role match."""
        match_columns = ["by_staff", *self.labels]
        group_columns = [name for name in matched.columns if name not in match_columns]
        deduplicated = matched.groupBy(*group_columns).agg(
            F.max(struct(*match_columns)).alias("best")
        )
        return deduplicated.select(*group_columns, "best.*")


@dataclass(frozen=True)
class AllFacilityBeds:
    """Full bed and roster history for all facilities. Stays are matched at their daily cutoff."""

    beds: DataFrame
    roster: Roster

    @classmethod
    def of(
        cls, warehouse: Warehouse, levels: str | None, named: bool = False
    ) -> AllFacilityBeds:
        beds, roster = run_concurrently(
            warehouse.spark,
            lambda: get_bed_periods(warehouse, [*FACILITY_BED_KEYS, "room_bed"]),
            lambda: Roster.of(
                warehouse, select_roles(warehouse, levels), named=named
            ).stored(),
        )
        return cls(beds, roster)

    def match(self, stays: DataFrame) -> DataFrame:
        return self.roster.match(
            join_as_of(with_as_of_time(stays), self.beds, ["location_key"])
        )

    def visits(self, stays: DataFrame, rule: VisitRule) -> DataFrame:
        """Match ``stays`` and merge them into qualifying visits per facility."""
        return self.merge(
            self.match(stays), rule, estimate_matched_hot_groups(stays, self.beds)
        )

    def merge(self, matched: DataFrame, rule: VisitRule, hot: HotGroups) -> DataFrame:
        """Merge already ``matched`` stays into qualifying visits, as in :meth:`visits`."""
        labels = self.roster.labels
        visits = merge_visits(
            matched, rule, scope=["facility_key"], labels=labels, hot=hot
        )
        return visits.filter(rule.qualifies())


def estimate_matched_hot_groups(stays: DataFrame, beds: DataFrame) -> HotGroups:
    """Estimate which visit groups will be skewed after matching, without running the match."""
    return HotGroups.find(stays, VISIT_GROUP_KEYS).among(beds, ["location_key"])


def matched_stays(
    spark: SparkSession, source: WarehouseSource, *, levels: str | None = NURSING_LEVELS
) -> DataFrame:
    """Return the matched stays behind the reports, complete or not, for all days and facilities."""
    warehouse = Warehouse.of(spark, source)
    stays = select_stays(warehouse.events, ANY_STAY).filter(all_not_null("start_key"))
    matched = AllFacilityBeds.of(warehouse, levels).match(stays)
    return matched.select(
        "facility_key",
        DATE_KEY,
        FACT_KEY,
        "location_key",
        "room_bed",
        "staff_key",
        "service_level_key",
        "by_staff",
        "start_key",
        "end_key",
        "in_room_duration",
        "group_complete_indr",
    )
