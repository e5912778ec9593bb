"""Apply defaults to the report request log and validate the requested unit and role names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    posexplode_outer,
)

from wardlens.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    add_seconds,
    date_key,
)
from wardlens.functions.predicates import all_not_null, is_known_key
from wardlens.functions.text import normalize_for_match, parse_name_set, split_list
from wardlens.operators.joins import with_group_aggregates
from wardlens.operators.periods import (
    PERIOD_COLUMNS,
    count_overlapping_periods,
    join_as_of,
    merge_periods,
)
from wardlens.plans.scope.days import get_versions
from wardlens.sources.warehouse import WarehouseSource, Warehouse

# Defaults for omitted request arguments. The window is in seconds past midnight.
DEFAULT_FACILITY = 1
DEFAULT_WINDOW = (7 * SECONDS_PER_HOUR, 8 * SECONDS_PER_HOUR)

WINDOW_COLUMNS = ["window_start", "window_end"]


def with_defaults(requests: DataFrame) -> DataFrame:
    """Fill in missing arguments, and add ``as_of`` and the ``units`` and ``levels`` name sets."""
    previous_day = add_seconds(col("requested_at"), lit(-SECONDS_PER_DAY))
    return requests.withColumns(
        {
            "as_of": coalesce("report_date", previous_day),
            "facility_key": coalesce("facility_key", lit(DEFAULT_FACILITY)),
            "window_start": coalesce("window_start", lit(DEFAULT_WINDOW[0])),
            "window_end": coalesce("window_end", lit(DEFAULT_WINDOW[1])),
            "units": parse_name_set(col("unit_names")),
            "levels": parse_name_set(col("level_names")),
        }
    )


def with_first_request_id(
    requests: DataFrame, group_keys: list[str], output_column: str
) -> DataFrame:
    """Add ``output_column``, the lowest ``request_id`` among requests with the same ``group_keys``."""
    return with_group_aggregates(
        requests, group_keys, F.min("request_id").alias(output_column)
    )


def resolve_requests(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Normalize every request. ``same_as`` holds the id of the first equivalent request."""
    requests = with_defaults(Warehouse.of(spark, source).table("report_requests"))
    requests = requests.withColumns(
        {name: array_join(name, ",") for name in ("units", "levels")}
    )
    argument_columns = ["facility_key", *WINDOW_COLUMNS, "units", "levels"]
    return with_first_request_id(
        requests, ["report_name", "as_of", *argument_columns], "same_as"
    ).select(
        "request_id",
        "as_of",
        date_key(col("as_of")).alias("date_key"),
        *argument_columns,
        "same_as",
    )


def check_request_names(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Count the zones or roles matching each requested name. Unmatched names cause empty reports.

    Match counts are pre-aggregated per name and period before the join. Joining the list items
    directly to the zones would fan out a popular unit's requests by its number of zones.
    """
    warehouse = Warehouse.of(spark, source)
    join_keys = ["list_name", "facility_key", "name"]
    zones = _select_list_members(
        get_versions(warehouse, "dim_zone"), "unit", "zone_key", "zone_name"
    )
    roles = get_versions(warehouse, "dim_service_level").filter(
        is_known_key("service_level_key")
    )
    roles = _select_list_members(
        roles, "level", "service_level_key", "service_level_name"
    )
    members = merge_periods(zones.unionByName(roles), [*join_keys, "member_key"])
    match_counts = count_overlapping_periods(members, join_keys, "match_count")

    name_lists = create_map(lit("unit"), "unit_names", lit("level"), "level_names")
    items = (
        with_defaults(warehouse.table("report_requests"))
        .select("*", explode(name_lists).alias("list_name", "typed"))
        .select("*", posexplode_outer(split_list(col("typed"))).alias("index", "item"))
        .withColumn("name", normalize_for_match(col("item")))
    )
    return join_as_of(items, match_counts, join_keys, how="left").select(
        "request_id",
        "list_name",
        coalesce(col("index") + 1, lit(1)).alias("position"),
        "item",
        coalesce("match_count", lit(0)).alias("match_count"),
    )


def _select_list_members(
    versions: DataFrame, list_name: str, key_column: str, name_column: str
) -> DataFrame:
    return versions.filter(all_not_null(name_column, "facility_key")).select(
        lit(list_name).alias("list_name"),
        "facility_key",
        normalize_for_match(col(name_column)).alias("name"),
        col(key_column).alias("member_key"),
        *PERIOD_COLUMNS,
    )
