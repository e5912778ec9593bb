"""Data quality checks on the validity periods of the versioned dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    when,
)

from wardlens.functions.records import make_struct
from wardlens.operators.joins import union_all
from wardlens.sources.schemas import VERSION_DATE_COLUMNS
from wardlens.sources.warehouse import WarehouseSource, Warehouse

MEMBER_KEYS = ["table_name", "member_key", "other_key"]
VALUE_COLUMN_TYPES = {
    "name": "string",
    "second_name": "string",
    "facility_key": "bigint",
    "bed_id": "bigint",
}

# Maps each table's columns, by position, to their names in the common schema.
COMMON_COLUMNS_BY_TABLE = {
    "dim_zone": ["member_key", "name", "facility_key", "start", "end"],
    "dim_zone_location": ["member_key", "other_key", "start", "end"],
    "dim_location": ["member_key", "name", "second_name", "bed_id", "start", "end"],
    "dim_service_level": ["member_key", "name", "facility_key", "start", "end"],
    "dim_staff_service_level": ["member_key", "other_key", "start", "end"],
    "dim_staff": ["member_key", "name", "second_name", "start", "end"],
}

_VIOLATION_COLUMNS = ["undated", "reversed", "overlap_pairs", "gap_days"]


def version_conflicts(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return members whose versions overlap, have gaps, lack a date or end before they start.

    Overlaps duplicate stays in the reports and gaps drop them. Overlapping pairs are counted with
    a single sweep-line pass over each member's start and end dates, which avoids a self-join.
    """
    warehouse = Warehouse.of(spark, source)
    versions = union_all(
        to_common_schema(warehouse.table(name), name) for name in VERSION_DATE_COLUMNS
    )
    versions = versions.select(
        *MEMBER_KEYS, col("start").cast("date"), col("end").cast("date")
    )
    start, end = col("start"), col("end")
    has_duration = coalesce(start < end, lit(False))
    start_event = make_struct(day=start, is_row=True)
    boundary_events = when(
        has_duration, array(start_event, make_struct(day=end, is_row=False))
    ).otherwise(array(start_event))
    is_start = col("is_row")
    daily_counts = (
        versions.select("*", inline(boundary_events))
        .groupBy(*MEMBER_KEYS, "day")
        .agg(
            count_if(is_start).alias("version_count"),
            count_if(start.isNull() | end.isNull()).alias("undated"),
            count_if(start > end).alias("reversed"),
            count_if(is_start & has_duration).alias("opened"),
            count_if(~is_start).alias("closed"),
        )
    )

    member_window = Window.partitionBy(*MEMBER_KEYS).orderBy("day")
    opened = col("opened")
    daily_counts = daily_counts.withColumns(
        {
            "running": F.sum(opened - col("closed")).over(member_window) - opened,
            "last_close": F.max(when(col("closed") > 0, col("day"))).over(
                member_window
            ),
        }
    )
    is_reopened = (opened > 0) & (col("running") == 0) & isnotnull("last_close")
    daily_counts = daily_counts.withColumns(
        {
            "overlap_pairs": opened * col("running")
            + expr("opened * (opened - 1) div 2"),
            "gap_days": when(is_reopened, datediff("day", "last_close")).otherwise(0),
        }
    )
    return (
        daily_counts.groupBy(*MEMBER_KEYS)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ["version_count", *_VIOLATION_COLUMNS]
            )
        )
        .filter(greatest(*_VIOLATION_COLUMNS) > 0)
    )


def to_common_schema(versions: DataFrame, table_name: str) -> DataFrame:
    """Map a versioned table to the common schema, filling missing columns with nulls."""
    renamed = versions.toDF(*COMMON_COLUMNS_BY_TABLE[table_name]).withColumn(
        "table_name", lit(table_name)
    )
    optional = {"other_key": "bigint", **VALUE_COLUMN_TYPES}.items()
    missing = {
        name: lit(None).cast(dtype)
        for name, dtype in optional
        if name not in renamed.columns
    }
    return renamed.withColumns(missing).select(
        *MEMBER_KEYS, *VALUE_COLUMN_TYPES, "start", "end"
    )
