"""DuckDB queries for the coverage and workload jobs."""

from wardlens.plans.events.sql import DESCRIBED
from wardlens.plans.reports.sql import HOURLY_VISITS_HISTORY
from wardlens.plans.scope.sql import (
    BEDS,
    DAILY_CALLS,
    active_predicate,
    current_predicate,
)
from wardlens.plans.visits.sql import REAL_VISITS

_UNIT_DAY = "group_date_key, facility_key, unit_name"

_DAILY_BEDS = f"""
    WITH calls AS ({DAILY_CALLS}) SELECT call AS group_date_key, * EXCLUDE (call) FROM ({BEDS})"""

_FACILITY_BEDS = (
    f"SELECT DISTINCT group_date_key, facility_key, location_key FROM ({_DAILY_BEDS})"
)

_BED_HOURS = f"""
    (SELECT {_UNIT_DAY}, location_key, max(room_bed) AS label FROM ({_DAILY_BEDS}) GROUP BY ALL)
    LEFT JOIN ({HOURLY_VISITS_HISTORY}) USING ({_UNIT_DAY}, location_key)"""

_CELLS = ", ".join(
    f"sum(if(hour_of_day_military = '{hour:02d}', num_of_staff, 0))::BIGINT AS h{hour:02d}"
    for hour in range(24)
)

BED_HOUR_GRID = f"""
    SELECT {_UNIT_DAY}, location_key, label AS room_bed, {_CELLS} FROM {_BED_HOURS} GROUP BY ALL"""

ROUNDING_COVERAGE = f"""
    SELECT *, covered_hours / (24 * bed_count) AS coverage
    FROM (
        SELECT {_UNIT_DAY}, count(DISTINCT location_key) AS bed_count,
               count(num_of_staff) AS covered_hours,
               coalesce(sum(num_of_staff), 0)::BIGINT AS visit_starts
        FROM {_BED_HOURS} GROUP BY ALL
    )"""

VISIT_TREND = f"""
    WITH days AS (
        SELECT *, strptime(group_date_key::VARCHAR, '%Y%m%d')::DATE AS day
        FROM ({ROUNDING_COVERAGE})
    )
    SELECT a.group_date_key, facility_key, unit_name, a.visit_starts / a.bed_count AS per_bed,
           sum(b.visit_starts) FILTER (a.day - b.day < 7)
               / sum(b.bed_count) FILTER (a.day - b.day < 7) AS per_bed_7d,
           max(b.visit_starts / b.bed_count) FILTER (a.day - b.day = 7) AS week_before
    FROM days a JOIN days b USING (facility_key, unit_name)
    WHERE a.day - b.day BETWEEN 0 AND 7
    GROUP BY ALL"""

UNVISITED_BEDS = f"""
    WITH unvisited AS (
        SELECT *, strptime(group_date_key::VARCHAR, '%Y%m%d')::DATE AS day
        FROM ({_FACILITY_BEDS}) ANTI JOIN ({REAL_VISITS}) USING (group_date_key, location_key)
    )
    SELECT facility_key, location_key, min(day) AS first_day, max(day) AS last_day,
           count(*) AS day_count
    FROM (
        SELECT *, day - row_number() OVER (
            PARTITION BY facility_key, location_key ORDER BY day)::INTEGER AS run
        FROM unvisited
    )
    GROUP BY facility_key, location_key, run"""

ROUNDING_GAPS = f"""
    SELECT DISTINCT group_date_key, location_key, from_key, start_key AS to_key,
           from_key - start_key AS gap_seconds
    FROM (
        SELECT *, min(end_key) OVER (
            PARTITION BY group_date_key, location_key ORDER BY start_key
            RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS from_key
        FROM ({REAL_VISITS}) WHERE start_key > 0
    )
    WHERE from_key - start_key > 3600"""

_GRAINS = {
    "day": _UNIT_DAY,
    "unit": "facility_key, unit_name",
    "facility": "facility_key",
    "total": "",
}

_GRAIN_TOTALS = " UNION ALL BY NAME ".join(f"""
    SELECT grain, count(*) AS visit_count, sum(visit.duration)::BIGINT AS total_seconds,
           count(DISTINCT visit.staff_key) FILTER (visit.staff_key > 0) AS staff_count, {keys}
    FROM (SELECT DISTINCT '{grain}' AS grain, visit, {keys} FROM placed)
    GROUP BY ALL""" for grain, keys in _GRAINS.items())

CARE_TIME_ROLLUP = f"""
    WITH placed AS (
        SELECT {_UNIT_DAY}, visit
        FROM ({REAL_VISITS}) visit JOIN ({_DAILY_BEDS}) USING (group_date_key, location_key)
    )
    SELECT grain, facility_key, unit_name, group_date_key, visit_count, total_seconds, staff_count
    FROM ({_GRAIN_TOTALS})"""

BUSIEST_BEDS = f"""
    SELECT group_date_key, facility_key,
           row_number() OVER (
               PARTITION BY group_date_key, facility_key ORDER BY sum(duration) DESC, location_key
           )::INTEGER AS bed_rank,
           location_key, count(*) AS visit_count, sum(duration)::BIGINT AS total_seconds
    FROM ({REAL_VISITS}) JOIN ({_FACILITY_BEDS}) USING (group_date_key, location_key)
    GROUP BY group_date_key, facility_key, location_key
    QUALIFY bed_rank <= 10"""

STAFF_WORKLOAD = f"""
    SELECT group_date_key, staff_key,
           (SELECT max(staff_last_name || ', ' || staff_first_name) FROM dim_staff s
            WHERE s.staff_key = c.staff_key AND {current_predicate("s")}) AS staff_name,
           (SELECT string_agg(role, ',' ORDER BY role) FROM (
                SELECT DISTINCT lower(trim(service_level_name, ' ')) AS role
                FROM dim_staff_service_level h JOIN dim_service_level r USING (service_level_key)
                WHERE h.staff_key = c.staff_key AND service_level_key > 0
                  AND {active_predicate("h")} AND {current_predicate("r")})) AS roles,
           visit_count, location_count, total_seconds
    FROM (
        SELECT group_date_key, as_of, staff_key, count(*) AS visit_count,
               count(DISTINCT location_key) AS location_count,
               sum(duration)::BIGINT AS total_seconds
        FROM ({REAL_VISITS}) JOIN ({DAILY_CALLS}) ON call = group_date_key
        WHERE staff_key > 0
        GROUP BY ALL
    ) c"""

CALLS_SINCE_LAST_VISIT = f"""
    WITH visits AS ({REAL_VISITS}), first_calls AS (
        FROM ({DESCRIBED} AND summary_id IS NOT NULL) WHERE activity LIKE '% call'
        QUALIFY row_number() OVER (
            PARTITION BY summary_id ORDER BY at_second, fact_event_activity_key) = 1
    ), gaps AS (
        SELECT group_date_key, location_key, a.end_key, least(a.end_key, 86400) AS high,
               greatest(max(b.start_key) FILTER (b.end_key < a.end_key), 0) + 1 AS low
        FROM visits a JOIN visits b USING (group_date_key, location_key)
        GROUP BY group_date_key, location_key, a.end_key
    ), bands AS (
        SELECT *, least(high, end_key - 900 * band) AS first_key,
               greatest(low, end_key - 900 * band - 899) AS last_key
        FROM (
            SELECT *, unnest(range((end_key - high) // 900, (end_key - low) // 900 + 1)) AS band
            FROM gaps WHERE low <= high
        )
    ), counted AS (
        SELECT *, (
            SELECT count(*) FROM first_calls c
            WHERE c.group_date_key = b.group_date_key AND c.location_key = b.location_key
              AND c.group_time_key BETWEEN last_key AND first_key) AS n
        FROM bands b
    )
    SELECT facility_key, unit_name, band, sum(first_key - last_key + 1)::BIGINT AS idle_seconds,
           sum(n)::BIGINT AS call_count, 3600 * call_count / idle_seconds AS calls_per_hour
    FROM counted
    JOIN (SELECT DISTINCT {_UNIT_DAY}, location_key FROM ({_DAILY_BEDS}))
    USING (group_date_key, location_key)
    GROUP BY facility_key, unit_name, band"""
