"""DuckDB queries for the data quality checks."""

from wardlens.plans.scope.sql import active_predicate
from wardlens.sources.schemas import FACT_COLUMNS, STAR_SCHEMA

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
    FROM {table}""" for table, schema in STAR_SCHEMA.items() for column in schema.names)

DUPLICATE_EVENTS = f"""
    SELECT min(fact_event_activity_key) AS kept_key, count(*) AS row_count,
           count(DISTINCT fact_event_activity_key) AS key_count,
           (count(*) - 1) * if(in_room_duration > 0, in_room_duration, 0) AS extra_seconds
    FROM fact_event_activity GROUP BY {", ".join(FACT_COLUMNS[1:])} HAVING count(*) > 1"""

EVENT_QUALITY_BY_DAY = """
    SELECT group_date_key, count(*) AS row_count,
           count(*) FILTER (
               (location_key IN (SELECT location_key FROM dim_location)) IS NOT TRUE
           ) AS unknown_location,
           count(*) FILTER (
               (detail_desc_key IN (SELECT detail_desc_key FROM dim_detail_desc)) IS NOT TRUE
           ) AS unknown_activity,
           count(*) FILTER (
               staff_key > 0 AND staff_key NOT IN (SELECT staff_key FROM dim_staff)
           ) AS unknown_staff,
           count(*) FILTER (
               service_level_key > 0
               AND service_level_key NOT IN (SELECT service_level_key FROM dim_service_level)
           ) AS unknown_role,
           count(*) FILTER (event_time IS NULL) AS missing_time,
           count(event_time) FILTER (
               group_date_key IS DISTINCT FROM strftime(event_time, '%Y%m%d')::INTEGER
               OR seconds_past_midnight IS DISTINCT FROM
                  hour(event_time) * 3600 + minute(event_time) * 60 + second(event_time)
           ) AS clock_mismatch,
           count(*) FILTER (in_room_duration NOT BETWEEN 0 AND 86399) AS bad_duration,
           count(*) FILTER (group_complete_indr IS DISTINCT FROM 1) AS incomplete
    FROM fact_event_activity LEFT JOIN dim_time ON time_key = group_time_key
    GROUP BY group_date_key"""

LATE_EVENTS = """
    SELECT fact_event_activity_key, location_key,
           date_diff('second', at_second, max(at_second) OVER (
               PARTITION BY location_key ORDER BY fact_event_activity_key
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS late_seconds
    FROM (
        SELECT DISTINCT *, date_trunc('second', event_time) AS at_second FROM fact_event_activity
        WHERE location_key IS NOT NULL AND event_time IS NOT NULL
    )
    QUALIFY late_seconds > 3600"""

ROLE_MISMATCHES = f"""
    SELECT staff_key, service_level_key, count(*) AS stay_count,
           count(*) FILTER (uncovered) AS mismatch_count,
           min(event_time) FILTER (uncovered) AS first_at,
           max(event_time) FILTER (uncovered) AS last_at
    FROM (
        SELECT *, NOT EXISTS (
            FROM dim_staff_service_level h
            WHERE h.staff_key = f.staff_key AND h.service_level_key = f.service_level_key
              AND {active_predicate("h", "f.event_time")}) AS uncovered
        FROM fact_event_activity f
        WHERE in_room_duration > 0 AND staff_key > 0 AND service_level_key > 0
          AND event_time IS NOT NULL
    )
    GROUP BY ALL HAVING mismatch_count > 0"""

VERSION_CONFLICTS = """
    WITH versions(table_name, member_key, other_key, since, until) AS (
        SELECT 'dim_zone', zone_key, NULL::BIGINT, activate_date::DATE, inactivate_date::DATE
        FROM dim_zone
        UNION ALL
        SELECT 'dim_zone_location', zone_key, location_key,
               activate_date::DATE, inactivate_date::DATE
        FROM dim_zone_location
        UNION ALL
        SELECT 'dim_location', location_key, NULL, activate_date::DATE, inactivate_date::DATE
        FROM dim_location
        UNION ALL
        SELECT 'dim_service_level', service_level_key, NULL,
               row_start_date::DATE, row_end_date::DATE
        FROM dim_service_level
        UNION ALL
        SELECT 'dim_staff_service_level', staff_key, service_level_key,
               activate_date::DATE, inactivate_date::DATE
        FROM dim_staff_service_level
        UNION ALL
        SELECT 'dim_staff', staff_key, NULL, row_start_date::DATE, row_end_date::DATE FROM dim_staff
    ), members AS (
        SELECT table_name, member_key, other_key, count(*) AS version_count,
               count(*) FILTER (since IS NULL OR until IS NULL) AS undated,
               count(*) FILTER (since > until) AS reversed
        FROM versions GROUP BY ALL
    ), covering AS (
        SELECT *, row_number() OVER (ORDER BY since) AS place FROM versions WHERE since < until
    ), successors AS (
        SELECT b.*, count(*) FILTER (a.until > b.since) AS overlapped,
               greatest(b.since - max(a.until), 0) AS gap
        FROM covering a JOIN covering b USING (table_name, member_key)
        WHERE a.other_key IS NOT DISTINCT FROM b.other_key AND a.place < b.place
        GROUP BY b.table_name, b.member_key, b.other_key, b.since, b.until, b.place
    )
    SELECT m.*, coalesce(sum(overlapped), 0)::BIGINT AS overlap_pairs,
           coalesce(sum(gap), 0)::BIGINT AS gap_days
    FROM members m LEFT JOIN successors s
      ON s.table_name = m.table_name AND s.member_key = m.member_key
     AND s.other_key IS NOT DISTINCT FROM m.other_key
    GROUP BY ALL HAVING undated + reversed + overlap_pairs + gap_days > 0"""

REPAIR_VERSIONS = """
    WITH versions(table_name, member_key, other_key, name, second_name, facility_key, bed_id,
                  since, until) AS (
        SELECT 'dim_zone', zone_key, NULL::BIGINT, zone_name, NULL::VARCHAR, facility_key,
               NULL::BIGINT, activate_date, inactivate_date FROM dim_zone
        UNION ALL
        SELECT 'dim_zone_location', zone_key, location_key, NULL, NULL, NULL, NULL,
               activate_date, inactivate_date FROM dim_zone_location
        UNION ALL
        SELECT 'dim_location', location_key, NULL, room_name, bed_name, NULL, bed_id,
               activate_date, inactivate_date FROM dim_location
        UNION ALL
        SELECT 'dim_service_level', service_level_key, NULL, service_level_name, NULL, facility_key,
               NULL, row_start_date, row_end_date FROM dim_service_level
        UNION ALL
        SELECT 'dim_staff_service_level', staff_key, service_level_key, NULL, NULL, NULL, NULL,
               activate_date, inactivate_date FROM dim_staff_service_level
        UNION ALL
        SELECT 'dim_staff', staff_key, NULL, staff_last_name, staff_first_name, NULL, NULL,
               row_start_date, row_end_date FROM dim_staff
    ), covering AS (
        SELECT {table_name: table_name, member_key: member_key, other_key: other_key} AS member,
               * EXCLUDE (table_name, member_key, other_key)
        FROM versions WHERE since::DATE < until::DATE
    ), pieces AS (
        SELECT member, day, lead(day) OVER (PARTITION BY member ORDER BY day) AS next_day
        FROM (SELECT DISTINCT member, unnest([since::DATE, until::DATE]) AS day FROM covering)
    ), winners AS (
        SELECT member, day, next_day, name, second_name, facility_key, bed_id
        FROM pieces JOIN covering USING (member)
        WHERE since::DATE <= day AND day < until::DATE
        QUALIFY row_number() OVER (
            PARTITION BY member, day
            ORDER BY since DESC, name DESC, second_name DESC, facility_key DESC, bed_id DESC
        ) = 1
    ), runs AS (
        SELECT *, next_day - sum(next_day - day) OVER (
                   PARTITION BY member, name, second_name, facility_key, bed_id ORDER BY day
               )::INTEGER AS run
        FROM winners
    )
    SELECT member.table_name, member.member_key, member.other_key, min(day) AS start_day,
           max(next_day) AS end_day, name, second_name, facility_key, bed_id
    FROM runs
    GROUP BY member, name, second_name, facility_key, bed_id, run"""
