"""DuckDB queries for the visit jobs and the sessionization rule."""

from wardlens.plans.scope.sql import DAILY_CALLS, ROSTER, STAYS_AT_BEDS, copies


def chained_stays_sql(stays_sql: str, scope: str = "", gap: str = "10") -> str:
    """Build SQL that adds each stay's row number, preceding gap and its visit's first row number."""
    partition_keys = f"{scope} group_date_key, location_key, staff_key"
    return f"""
        SELECT *, max(CASE WHEN gap_seconds < {gap} AND staff_key IS NOT NULL
                                AND previous_role = service_level_key THEN NULL ELSE stay_row END)
                  OVER (PARTITION BY {partition_keys} ORDER BY stay_row) AS first_row
        FROM (
            SELECT *, row_number() OVER w AS stay_row,
                   lag(group_time_key - in_room_duration) OVER w - group_time_key AS gap_seconds,
                   lag(service_level_key) OVER w AS previous_role
            FROM ({stays_sql}) WHERE group_time_key IS NOT NULL
            WINDOW w AS (PARTITION BY {partition_keys} ORDER BY group_time_key DESC, fact_event_activity_key)
        )"""


def merged(stays_sql: str, scope: str = "", labels: str = "", gap: str = "10") -> str:
    """Build SQL that merges stays into visits.

    ``scope`` and ``labels`` are SELECT list fragments and must end in a comma if non-empty.
    """
    return f"""
        SELECT {scope} {labels} group_date_key, location_key, staff_key, service_level_key,
               first_row, max(stay_row) AS last_row, max(group_time_key) AS start_key,
               min(group_time_key) AS last_start_key,
               min(group_time_key - in_room_duration) AS end_key,
               sum(in_room_duration)::BIGINT AS duration
        FROM ({chained_stays_sql(stays_sql, scope, gap)})
        GROUP BY ALL"""


def complete_stays_sql(events_table: str = "fact_event_activity") -> str:
    """Build SQL that selects the complete stays in ``events_table`` that feed the visit table."""
    return f"""
        SELECT * FROM {events_table}
        WHERE in_room_duration > 0 AND group_complete_indr = 1
          AND location_key IS NOT NULL AND group_date_key IS NOT NULL"""


def visit_table_sql(events_table: str = "fact_event_activity") -> str:
    """Build SQL that computes the visit table from ``events_table``."""
    return f"""
        SELECT * EXCLUDE (last_start_key), duration >= 120 AS qualifies
        FROM ({merged(complete_stays_sql(events_table))})"""


_MATCHED = copies(STAYS_AT_BEDS, ROSTER)

MERGE_STAYS = visit_table_sql()

REAL_VISITS = f"SELECT * FROM ({MERGE_STAYS}) WHERE qualifies"

VISIT_MEMBERSHIP = f"""
    SELECT group_date_key, location_key, staff_key, stay_row, fact_event_activity_key, first_row,
           gap_seconds,
           sum(in_room_duration) OVER (
               PARTITION BY group_date_key, location_key, staff_key, first_row ORDER BY stay_row
           )::BIGINT AS running_duration
    FROM ({chained_stays_sql(complete_stays_sql())})"""

DOUBLE_MATCH_IMPACT = f"""
    WITH calls AS ({DAILY_CALLS}), matched AS (
        SELECT * EXCLUDE (room_bed, member_key, is_staff)
        FROM ({_MATCHED}) WHERE group_complete_indr = 1
    ), both_ways AS (
        SELECT true AS reported, * FROM matched
        UNION ALL SELECT DISTINCT false, * FROM matched
    )
    SELECT facility_key, group_date_key,
           count(*) FILTER (reported AND duration >= 120) AS reported_visits,
           sum(if(reported AND duration >= 120, duration, 0))::BIGINT AS reported_seconds,
           count(*) FILTER (NOT reported AND duration >= 120) AS single_visits,
           sum(if(NOT reported AND duration >= 120, duration, 0))::BIGINT AS single_seconds
    FROM ({merged("FROM both_ways", "reported, facility_key,")})
    GROUP BY ALL"""

THRESHOLD_SWEEP = f"""
    WITH calls AS ({DAILY_CALLS}), settings AS (
        SELECT *, unnest([10, 20]) AS gap
        FROM (SELECT *, unnest([true, false]) AS complete_only FROM ({_MATCHED}))
        WHERE group_complete_indr = 1 OR NOT complete_only
    ), visits AS (
        SELECT facility_key, gap, complete_only, duration
        FROM ({merged("FROM settings", "facility_key, gap, complete_only,", gap="gap")})
        UNION ALL SELECT DISTINCT facility_key, gap, true, 0 FROM settings
    )
    SELECT facility_key, gap, min_duration, complete_only,
           count(*) FILTER (duration >= min_duration) AS visit_count,
           sum(if(duration >= min_duration, duration, 0))::BIGINT AS total_seconds
    FROM (SELECT *, unnest([1, 30, 120]) AS min_duration FROM visits)
    GROUP BY ALL"""

VISIT_DURATION_STATS = f"""
    SELECT location_key, count(*) AS visit_count, count(*) FILTER (qualifies) AS qualifying_count,
           avg(duration) AS mean_seconds, avg(last_row - first_row + 1) AS mean_stays,
           list(duration ORDER BY duration)[(count(*) + 1) // 2] AS p50_seconds,
           list(duration ORDER BY duration)[(9 * count(*) + 9) // 10] AS p90_seconds,
           max(duration) AS max_seconds
    FROM ({MERGE_STAYS})
    GROUP BY location_key"""

_FUNNEL = ", ".join(
    f"""count(*) FILTER ({step}) AS {step}_stays,
        sum(if({step}, in_room_duration, 0))::BIGINT AS {step}_seconds"""
    for step in ("recorded", "complete", "timed", "at_bed", "on_roster")
)

STAY_FUNNEL = f"""
    WITH calls AS ({DAILY_CALLS})
    SELECT group_date_key, {_FUNNEL}
    FROM (
        SELECT *, true AS recorded, group_complete_indr = 1 AS complete,
               complete AND group_time_key IS NOT NULL AS timed,
               timed AND fact_event_activity_key IN (
                   SELECT fact_event_activity_key FROM ({STAYS_AT_BEDS})) AS at_bed,
               timed AND fact_event_activity_key IN (
                   SELECT fact_event_activity_key FROM ({_MATCHED})) AS on_roster
        FROM fact_event_activity WHERE in_room_duration > 0
    )
    GROUP BY group_date_key"""
