"""DuckDB SQL queries for the reports.

Single-day reports and logged requests are both represented as a row of the ``calls`` CTE with the
additional columns ``facility_key``, ``units`` and ``complete_only``.
"""

from wardlens.plans.scope.sql import (
    BEDS,
    DAILY_CALLS,
    HOLDERS,
    NURSING,
    ROSTER,
    ROSTER_WITH_NAMES,
    active_predicate,
    copies,
    current_predicate,
)
from wardlens.plans.visits.sql import merged

_BED_LABEL = "max(room_bed) AS room_bed,"
_BOTH_LABELS = f"{_BED_LABEL} max(staff_name || ' (' || level_name || ')') AS name,"
_HOURS = "max(hour_of_day_ampm) || ' ' || max(ampm) AS hours"
_KNOWN_HOUR = "try_cast(hour_of_day_military AS INTEGER) >= 0"

_CALLED_BEDS = f"""
    SELECT DISTINCT call, facility_key, location_key, room_bed
    FROM ({BEDS}) JOIN calls USING (call, facility_key)
    WHERE list_contains(units, unit_name)"""

_CALLED_STAYS = f"""
    SELECT f.*, b.call, b.facility_key, b.room_bed
    FROM calls c
    JOIN ({_CALLED_BEDS}) b USING (call)
    JOIN fact_event_activity f
      ON f.location_key = b.location_key AND f.group_date_key = strftime(c.as_of, '%Y%m%d')::INTEGER
    WHERE f.in_room_duration > 0 AND (f.group_complete_indr = 1 OR NOT c.complete_only)"""

_CALLED_VISITS = f"""
    FROM ({merged(copies(_CALLED_STAYS, ROSTER), "call,", _BED_LABEL)}) WHERE duration >= 120"""


def _single_request_sql(
    day: str, facility: int, units: list[str], complete_only: bool
) -> str:
    return f"""
        SELECT 0 AS call, TIMESTAMP '{day} 23:59:01' AS as_of, {NURSING} AS levels,
               {facility} AS facility_key, {units} AS units, {complete_only} AS complete_only"""


def _hourly_report_sql(visits_sql: str, start: str = "start_key") -> str:
    return f"""
        WITH starts AS (
            SELECT * FROM ({visits_sql}) JOIN dim_time ON time_key = {start} WHERE {_KNOWN_HOUR}
        ), axis AS (
            SELECT hour_of_day_military, hour_of_day_ampm, ampm, count(*) AS seconds
            FROM dim_time WHERE {_KNOWN_HOUR} GROUP BY ALL
        )
        SELECT call, location_key, hour_of_day_military, max(room_bed) AS room_bed,
               count(DISTINCT time_key) AS num_of_staff, {_HOURS}
        FROM starts GROUP BY ALL
        UNION ALL
        SELECT call, NULL, hour_of_day_military, NULL, 0, {_HOURS}
        FROM (SELECT call, unnest((SELECT list(axis) FROM axis), recursive := true) FROM calls) a
        WHERE seconds > (
            SELECT count(DISTINCT time_key) FROM starts s
            WHERE s.call = a.call AND s.hour_of_day_military = a.hour_of_day_military
              AND s.hour_of_day_ampm IS NOT DISTINCT FROM a.hour_of_day_ampm
              AND s.ampm IS NOT DISTINCT FROM a.ampm)
        GROUP BY call, hour_of_day_military"""


def _detail_report_sql(visits_sql: str, extra_columns: str = "") -> str:
    return f"""
        SELECT {extra_columns} room_bed, s.time_of_day_military AS start_time, name,
               if(duration < 3600, d.minute_of_hour || ':' || d.second_of_minute,
                  d.time_of_day_military) AS time_in_room
        FROM ({visits_sql})
        JOIN dim_time s ON s.time_key = start_key
        JOIN dim_time d ON d.seconds_past_midnight = duration
        WHERE duration >= 120"""


def _name_set_sql(column: str) -> str:
    items = f"[lower(trim(item, ' ')) FOR item IN string_split({column}, ',')]"
    return f"list_sort(list_distinct({items}))"


_NAMED_VISITS = merged(copies(_CALLED_STAYS, ROSTER_WITH_NAMES), "call,", _BOTH_LABELS)

HOURLY_VISITS = f"""
    WITH calls AS ({_single_request_sql("2013-11-20", 1, ["med surg"], True)})
    SELECT room_bed, num_of_staff, hours, hour_of_day_military FROM ({_hourly_report_sql(_CALLED_VISITS)})"""

HOURLY_VISITS_ALL = f"""
    WITH calls AS ({_single_request_sql("2013-11-20", 1, ["med surg"], False)})
    SELECT room_bed, num_of_staff, hours, hour_of_day_military FROM ({_hourly_report_sql(_CALLED_VISITS)})"""

VISIT_DETAIL = f"""
    WITH calls AS ({_single_request_sql("2013-11-20", 1, ["med surg"], True)}) {_detail_report_sql(_NAMED_VISITS)}"""

HOURLY_STAFF_VISITS = f"""
    WITH calls AS ({_single_request_sql("2013-11-21", 5, ["telemetry", "test"], False)}), stays AS (
        FROM ({_CALLED_STAYS}) SEMI JOIN ({HOLDERS}) USING (facility_key, staff_key)
    )
    SELECT hour_of_day_military::INTEGER AS hour_of_day_military, {_HOURS},
           max(room_bed) AS room_bed, count(*) AS num_of_staff
    FROM ({merged("SELECT * REPLACE (0 AS service_level_key) FROM stays", "", _BED_LABEL, "20")})
    JOIN dim_time ON time_key = last_start_key
    WHERE {_KNOWN_HOUR}
    GROUP BY location_key, dim_time.hour_of_day_military
    UNION ALL
    SELECT DISTINCT hour_of_day_military::INTEGER, hour_of_day_ampm || ' ' || ampm, NULL, NULL
    FROM dim_time WHERE try_cast(hour_of_day_ampm AS INTEGER) > 0"""

HOURLY_VISITS_PREVIEW = f"""
    WITH calls AS ({_single_request_sql("2013-11-20", 5, ["test"], False)}), stays AS (
        FROM ({copies(_CALLED_STAYS, ROSTER)})
        ORDER BY location_key, staff_key NULLS FIRST, group_time_key DESC NULLS LAST,
                 fact_event_activity_key, room_bed NULLS FIRST
        LIMIT 4
    )
    SELECT room_bed, num_of_staff, hours, hour_of_day_military
    FROM ({_hourly_report_sql(merged("FROM stays", "call,", _BED_LABEL, "20"), "last_start_key")})"""

_UNIT_STAYS = f"""
    SELECT f.*, b.call, b.facility_key, b.unit_name, b.room_bed
    FROM fact_event_activity f
    JOIN ({BEDS}) b ON b.call = f.group_date_key AND b.location_key = f.location_key
    WHERE f.in_room_duration > 0 AND f.group_complete_indr = 1"""

_UNIT = "facility_key, unit_name,"
_NAMED_UNIT_VISITS = merged(copies(_UNIT_STAYS, ROSTER_WITH_NAMES), _UNIT, _BOTH_LABELS)

HOURLY_VISITS_HISTORY = f"""
    WITH calls AS ({DAILY_CALLS})
    SELECT group_date_key, facility_key, unit_name, location_key, hour_of_day_military,
           max(room_bed) AS room_bed, count(DISTINCT start_key) AS num_of_staff
    FROM ({merged(copies(_UNIT_STAYS, ROSTER), _UNIT, _BED_LABEL)})
    JOIN dim_time ON time_key = start_key
    WHERE duration >= 120 AND {_KNOWN_HOUR}
    GROUP BY ALL"""

VISIT_DETAIL_HISTORY = f"""
    WITH calls AS ({DAILY_CALLS})
    {_detail_report_sql(_NAMED_UNIT_VISITS, f"group_date_key, {_UNIT} location_key,")}"""

_REQUESTS = f"""
    SELECT request_id AS call, report_name, report_name <> 'hourly_all' AS complete_only,
           coalesce(report_date, requested_at - INTERVAL 24 HOUR) AS as_of,
           coalesce(facility_key, 1) AS facility_key,
           coalesce(window_start, 25200) AS window_start, coalesce(window_end, 28800) AS window_end,
           {_name_set_sql("unit_names")} AS units, {_name_set_sql("level_names")} AS levels,
           unit_names, level_names
    FROM report_requests"""

RESOLVE_REQUESTS = f"""
    SELECT call AS request_id, as_of, strftime(as_of, '%Y%m%d')::INTEGER AS date_key, facility_key,
           window_start, window_end,
           array_to_string(r.units, ',') AS units, array_to_string(r.levels, ',') AS levels,
           min(call) OVER (
               PARTITION BY report_name, as_of, facility_key, window_start, window_end,
                            r.units, r.levels
           ) AS same_as
    FROM ({_REQUESTS}) r"""

CHECK_REQUEST_NAMES = f"""
    WITH calls AS ({_REQUESTS}), lists AS (
        SELECT *, 'unit' AS list_name, coalesce(string_split(unit_names, ','), [NULL]) AS items
        FROM calls
        UNION ALL
        SELECT *, 'level', coalesce(string_split(level_names, ','), [NULL]) FROM calls
    ), typed AS (
        SELECT call, as_of, facility_key, list_name,
               generate_subscripts(items, 1)::INTEGER AS position, trim(unnest(items), ' ') AS item
        FROM lists
    )
    SELECT call AS request_id, list_name, position, item,
           CASE list_name WHEN 'unit' THEN (
               SELECT count(DISTINCT zone_key) FROM dim_zone z
               WHERE z.facility_key = c.facility_key AND {active_predicate("z")}
                 AND lower(rtrim(zone_name, ' ')) = lower(item)
           ) ELSE (
               SELECT count(DISTINCT service_level_key) FROM dim_service_level r
               WHERE r.facility_key = c.facility_key AND {current_predicate("r")} AND service_level_key > 0
                 AND lower(rtrim(service_level_name, ' ')) = lower(item)
           ) END AS match_count
    FROM typed c"""

ANSWER_HOURLY_REQUESTS = f"""
    WITH calls AS ({_REQUESTS} WHERE report_name IN ('hourly', 'hourly_all'))
    SELECT call AS request_id, * EXCLUDE (call) FROM ({_hourly_report_sql(_CALLED_VISITS)})"""

ANSWER_DETAIL_REQUESTS = f"""
    WITH calls AS ({_REQUESTS} WHERE report_name = 'detail')
    {_detail_report_sql(_NAMED_VISITS, "call AS request_id,")}"""

WINDOW_VISITS = f"""
    WITH calls AS ({_REQUESTS} WHERE report_name = 'hourly_all'), kept AS (
        SELECT call, location_key, duration
        FROM ({_CALLED_VISITS}) JOIN calls USING (call) JOIN dim_time ON time_key = start_key
        WHERE seconds_past_midnight >= greatest(window_start, 0)
          AND seconds_past_midnight < window_end
    )
    SELECT call AS request_id, location_key, count(duration) AS visit_count,
           coalesce(sum(duration), 0)::BIGINT AS total_seconds
    FROM (SELECT DISTINCT call, location_key FROM ({_CALLED_BEDS}))
    LEFT JOIN kept USING (call, location_key)
    GROUP BY ALL"""
