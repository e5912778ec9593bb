"""Schema definitions for all input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FACT_TABLE = "fact_event_activity"
FACT_KEY = "fact_event_activity_key"
DATE_KEY = "group_date_key"

_KEY = LongType()
_INT = IntegerType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


STAR_SCHEMA = {
    FACT_TABLE: _build_schema(
        fact_event_activity_key=_KEY,
        summary_id=_KEY,
        detail_desc_key=_KEY,
        location_key=_KEY,
        staff_key=_KEY,
        service_level_key=_KEY,
        event_time=_TIME,
        in_room_duration=_INT,
        group_date_key=_INT,
        group_time_key=_KEY,
        group_complete_indr=_INT,
    ),
    "dim_zone": _build_schema(
        zone_key=_KEY,
        zone_name=_TEXT,
        facility_key=_KEY,
        activate_date=_TIME,
        inactivate_date=_TIME,
    ),
    "dim_zone_location": _build_schema(
        zone_key=_KEY,
        location_key=_KEY,
        activate_date=_TIME,
        inactivate_date=_TIME,
    ),
    "dim_location": _build_schema(
        location_key=_KEY,
        room_name=_TEXT,
        bed_name=_TEXT,
        bed_id=_KEY,
        activate_date=_TIME,
        inactivate_date=_TIME,
    ),
    "dim_service_level": _build_schema(
        service_level_key=_KEY,
        service_level_name=_TEXT,
        facility_key=_KEY,
        row_start_date=_TIME,
        row_end_date=_TIME,
    ),
    "dim_staff_service_level": _build_schema(
        staff_key=_KEY,
        service_level_key=_KEY,
        activate_date=_TIME,
        inactivate_date=_TIME,
    ),
    "dim_staff": _build_schema(
        staff_key=_KEY,
        staff_last_name=_TEXT,
        staff_first_name=_TEXT,
        row_start_date=_TIME,
        row_end_date=_TIME,
    ),
    "dim_time": _build_schema(
        time_key=_KEY,
        seconds_past_midnight=_INT,
        time_of_day_military=_TEXT,
        hour_of_day_military=_TEXT,
        hour_of_day_ampm=_TEXT,
        ampm=_TEXT,
        minute_of_hour=_TEXT,
        second_of_minute=_TEXT,
    ),
    "dim_detail_desc": _build_schema(detail_desc_key=_KEY, activity_type_desc=_TEXT),
}

SCHEMAS = {
    **STAR_SCHEMA,
    "report_requests": _build_schema(
        request_id=_KEY,
        requested_at=_TIME,
        report_name=_TEXT,
        facility_key=_KEY,
        report_date=_TIME,
        unit_names=_TEXT,
        level_names=_TEXT,
        window_start=_INT,
        window_end=_INT,
    ),
    "event_feed": _build_schema(feed_id=_KEY, received_at=_TIME, feed_line=_TEXT),
    "staff_changes": _build_schema(
        change_id=_KEY,
        staff_key=_KEY,
        staff_last_name=_TEXT,
        staff_first_name=_TEXT,
        changed_at=_TIME,
        has_left=BooleanType(),
    ),
}

FACT_COLUMNS = tuple(SCHEMAS[FACT_TABLE].names)

# Slowly changing dimensions, mapped to the start and end columns of each version's validity period.
VERSION_DATE_COLUMNS = {
    "dim_zone": ("activate_date", "inactivate_date"),
    "dim_zone_location": ("activate_date", "inactivate_date"),
    "dim_location": ("activate_date", "inactivate_date"),
    "dim_service_level": ("row_start_date", "row_end_date"),
    "dim_staff_service_level": ("activate_date", "inactivate_date"),
    "dim_staff": ("row_start_date", "row_end_date"),
}
