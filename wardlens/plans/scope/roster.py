"""Rosters of the roles requested by a report and the staff assigned to them.

Each roster row is a *member*: a role key (``is_staff`` false) or a staff key (``is_staff`` true).
``level`` is the normalized role name used to match requested roles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, lit

from wardlens.functions.clock import TimestampLike, timestamp_literal
from wardlens.functions.labels import UNKNOWN_PERSON, person_label
from wardlens.functions.predicates import all_not_null, is_known_key
from wardlens.functions.text import normalize_for_match, parse_name_set, text
from wardlens.operators.periods import PERIOD_COLUMNS, intersect_periods
from wardlens.plans.scope.days import deduplicate_periods, get_versions
from wardlens.sources.warehouse import WarehouseSource, Warehouse

# Roles included in the standard reports.
NURSING_LEVELS = "RN, PCT, LPN"

MEMBER_COLUMNS = ["facility_key", "member_key", "is_staff"]
NAMED_MEMBER_COLUMNS = [*MEMBER_COLUMNS, "staff_name", "level_name"]


def get_role_versions(warehouse: Warehouse, at: Column | None = None) -> DataFrame:
    """Return the role versions that have a non-null facility key and name."""
    roles = get_versions(warehouse, "dim_service_level", at)
    return roles.filter(all_not_null("facility_key", "service_level_name")).select(
        "facility_key",
        "service_level_key",
        col("service_level_name").alias("level_name"),
        normalize_for_match(col("service_level_name")).alias("level"),
        *PERIOD_COLUMNS,
    )


def select_roles(
    warehouse: Warehouse, levels: str | None, at: Column | None = None
) -> DataFrame:
    """Filter role versions to the comma-separated names in ``levels``. ``None`` matches no roles."""
    is_requested = array_contains(parse_name_set(text(levels)), col("level"))
    return get_role_versions(warehouse, at).filter(is_requested)


def get_staff_members(
    warehouse: Warehouse, roles: DataFrame, at: Column | None = None
) -> DataFrame:
    """Return staff with a known key assigned to any of ``roles``, once per assignment version."""
    assignments = get_versions(warehouse, "dim_staff_service_level", at).filter(
        is_known_key("staff_key")
    )
    assignments = assignments.select(
        col("staff_key").alias("member_key"), "service_level_key", *PERIOD_COLUMNS
    )
    assigned_staff = intersect_periods(assignments, roles, "service_level_key")
    return assigned_staff.withColumn("is_staff", lit(True)).drop("service_level_key")


def build_roster_periods(
    warehouse: Warehouse, roles: DataFrame, at: Column | None = None
) -> DataFrame:
    """Build a roster of known ``roles`` and their staff, one row per member and level at any time."""
    roles = roles.filter(is_known_key("service_level_key"))
    members = _get_role_members(roles).unionByName(
        get_staff_members(warehouse, roles, at)
    )
    return deduplicate_periods(members, [*MEMBER_COLUMNS, "level"], at)


def build_named_roster_periods(
    warehouse: Warehouse, roles: DataFrame, at: Column | None = None
) -> DataFrame:
    """Build a roster with one row per member, staff name and role name at any point in time.

    Staff without a valid ``dim_staff`` row are excluded.
    """
    roles = roles.filter(is_known_key("service_level_key"))
    staff = get_versions(warehouse, "dim_staff", at).select(
        col("staff_key").alias("member_key"),
        person_label().alias("staff_name"),
        *PERIOD_COLUMNS,
    )
    # Merge assignment periods first to avoid join fan-out between assignment and staff versions.
    assignments = deduplicate_periods(
        get_staff_members(warehouse, roles, at),
        [*MEMBER_COLUMNS, "level_name", "level"],
        at,
    )
    staff_members = intersect_periods(assignments, staff.distinct(), "member_key")
    role_members = _get_role_members(roles).withColumn(
        "staff_name", lit(UNKNOWN_PERSON)
    )
    return deduplicate_periods(
        role_members.unionByName(staff_members), [*NAMED_MEMBER_COLUMNS, "level"], at
    )


def role_roster(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    as_of: TimestampLike,
    levels: str | None = NURSING_LEVELS,
) -> DataFrame:
    """Return each facility's selected roles and the staff assigned to them at ``as_of``."""
    warehouse = Warehouse.of(spark, source)
    at = timestamp_literal(as_of)
    roster = build_roster_periods(warehouse, select_roles(warehouse, levels, at), at)
    return roster.select(*MEMBER_COLUMNS).distinct()


def named_roster(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    as_of: TimestampLike,
    levels: str | None = NURSING_LEVELS,
) -> DataFrame:
    """Return each facility's roster at ``as_of``, with the staff and role names that label visits."""
    warehouse = Warehouse.of(spark, source)
    at = timestamp_literal(as_of)
    return build_named_roster_periods(
        warehouse, select_roles(warehouse, levels, at), at
    ).select(*NAMED_MEMBER_COLUMNS)


def staff_roster(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    as_of: TimestampLike,
    levels: str | None = NURSING_LEVELS,
) -> DataFrame:
    """Return each facility's staff in a selected role at ``as_of``, even if the role key is unknown."""
    warehouse = Warehouse.of(spark, source)
    at = timestamp_literal(as_of)
    staff = get_staff_members(warehouse, select_roles(warehouse, levels, at), at)
    return staff.select("facility_key", col("member_key").alias("staff_key")).distinct()


def _get_role_members(roles: DataFrame) -> DataFrame:
    members = roles.withColumnRenamed("service_level_key", "member_key")
    return members.withColumn("is_staff", lit(False))
