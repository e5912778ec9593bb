"""Point-in-time enrichment of events with dimension labels."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length

from wardlens.functions.clock import timestamp_literal
from wardlens.functions.labels import bed_label, person_label
from wardlens.functions.records import make_struct
from wardlens.operators.periods import (
    PERIOD_COLUMNS,
    clip_periods,
    join_as_of,
    resolve_periods_by_rank,
)
from wardlens.plans.scope.days import get_versions
from wardlens.session import run_concurrently
from wardlens.sources.folders import materialize
from wardlens.sources.schemas import FACT_KEY, VERSION_DATE_COLUMNS
from wardlens.sources.warehouse import WarehouseSource, Warehouse

# In-memory size limit for broadcasting a lookup, and the estimated per-row overhead excluding text.
MAX_BROADCAST_BYTES = 64 * 2**20
_ROW_BYTES = 64


def label_events(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Add bed, staff, role and activity names to every event, without dropping or duplicating rows.

    Overlapping versions are resolved by latest start date, then greatest label. This is done in
    the dimensions, so the fact table needs only lookup joins and no aggregation.
    """
    warehouse = Warehouse.of(spark, source)
    lookup_specs = {
        "room_bed": ("dim_location", "location_key", bed_label()),
        "staff_name": ("dim_staff", "staff_key", person_label()),
        "level_name": (
            "dim_service_level",
            "service_level_key",
            col("service_level_name"),
        ),
    }
    events = warehouse.events
    min_time, max_time = map(
        timestamp_literal, events.agg(F.min("event_time"), F.max("event_time")).first()
    )

    def build_lookup(name: str) -> tuple[int, DataFrame]:
        table, key, label = lookup_specs[name]
        start_column, _ = VERSION_DATE_COLUMNS[table]
        versions = clip_periods(get_versions(warehouse, table), min_time, max_time)
        versions = versions.withColumn(
            "rank", make_struct(started=col(start_column), **{name: label})
        )
        resolved = resolve_periods_by_rank(versions, [key], "rank")
        periods = materialize(resolved.select(key, *PERIOD_COLUMNS, f"rank.{name}"))
        row_count, text_bytes = periods.agg(
            count("*"), F.sum(octet_length(name))
        ).first()
        return row_count * _ROW_BYTES + (text_bytes or 0), periods

    # Join the largest lookups first, so the fact rows carry the least text through any shuffle.
    sized_lookups = run_concurrently(
        spark, *(partial(build_lookup, name) for name in lookup_specs)
    )
    for size_bytes, periods in sorted(sized_lookups, key=lambda lookup: -lookup[0]):
        # Both hints give a hash join with the lookup as build side, so the fact table is never sorted.
        hinted_lookup = periods.hint(
            "broadcast" if size_bytes <= MAX_BROADCAST_BYTES else "shuffle_hash"
        )
        events = join_as_of(
            events, hinted_lookup, periods.columns[:1], "event_time", "left"
        )
    labeled_events = events.join(
        warehouse.table("dim_detail_desc"), "detail_desc_key", "left"
    )
    return labeled_events.select(
        FACT_KEY, "event_time", *lookup_specs, "activity_type_desc"
    )
