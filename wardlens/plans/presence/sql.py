"""DuckDB queries for the presence jobs."""

SPANS = """
    SELECT DISTINCT fact_event_activity_key AS key, location_key, staff_key,
           epoch(date_trunc('second', event_time))::BIGINT AS since,
           epoch(date_trunc('second', event_time))::BIGINT + in_room_duration AS until
    FROM fact_event_activity
    WHERE in_room_duration > 0 AND staff_key > 0
      AND location_key IS NOT NULL AND event_time IS NOT NULL"""


def at(second: str) -> str:
    """Return SQL that converts epoch seconds, as used in ``SPANS``, to a timestamp."""
    return f"make_timestamp(({second})::BIGINT * 1000000)"


def overlapping_stays_sql(events_table: str, unit: str) -> str:
    """Build a query for ordered pairs of overlapping stays, with durations in ``unit``."""
    return f"""
        WITH stays AS (
            SELECT *, event_time + to_{unit}s(in_room_duration) AS end_time
            FROM {events_table} WHERE in_room_duration > 2 AND staff_key > 0
        )
        SELECT a.fact_event_activity_key AS a_key, b.fact_event_activity_key AS b_key, location_key,
               date_diff('{unit}', date_trunc('{unit}', b.event_time),
                         date_trunc('{unit}', least(a.end_time, b.end_time))) AS overlap_{unit}s
        FROM stays a JOIN stays b USING (location_key)
        WHERE b.event_time BETWEEN a.event_time AND a.end_time AND overlap_{unit}s > 2
          AND (a.staff_key <> b.staff_key OR a.service_level_key <> b.service_level_key)"""


# Splits each location's timeline at hour boundaries and span endpoints, giving one row per
# segment and staff member present in it.
PRESENT = f"""
    WITH spans AS ({SPANS}), cuts AS (
        SELECT DISTINCT location_key,
               unnest([since, until] || range(next_hour, until, 3600)) AS since
        FROM (SELECT *, ceil(since / 3600)::BIGINT * 3600 AS next_hour FROM spans)
    ), pieces AS (
        SELECT *, lead(since) OVER w AS until, row_number() OVER w AS piece
        FROM cuts WINDOW w AS (PARTITION BY location_key ORDER BY since)
    )
    SELECT location_key, staff_key, since, until
    FROM (
        SELECT DISTINCT s.location_key, s.staff_key, unnest(range(a.piece, b.piece)) AS piece
        FROM spans s
        LEFT JOIN pieces a ON a.location_key = s.location_key AND a.since = s.since
        LEFT JOIN pieces b ON b.location_key = s.location_key AND b.since = s.until
    )
    JOIN pieces USING (location_key, piece)"""

_HEADS = f"""
    SELECT location_key, {at("since")}::DATE AS calendar_day, since, until, count(*) AS heads
    FROM ({PRESENT}) GROUP BY ALL"""

STAY_INTERVALS = """
    SELECT location_key, event_time, staff_key, event_time + to_hours(in_room_duration) AS end_time,
           fact_event_activity_key, service_level_key
    FROM fact_event_activity WHERE in_room_duration > 2 AND staff_key > 0"""

CO_PRESENCE = f"""
    SELECT count(*) AS overlap_count, location_key
    FROM ({overlapping_stays_sql("fact_event_activity", "hour")}) GROUP BY ALL"""

CO_PRESENCE_SECONDS = f"""
    SELECT count(*) AS overlap_count, location_key
    FROM ({overlapping_stays_sql("fact_event_activity", "second")}) GROUP BY ALL"""

ATTENDED_TIME = f"""
    SELECT location_key, calendar_day, sum(until - since)::BIGINT AS attended_seconds,
           count(*) FILTER (since IS DISTINCT FROM previous_until) AS stretch_count
    FROM (
        SELECT *, lag(until) OVER (PARTITION BY location_key, calendar_day ORDER BY since)
                  AS previous_until
        FROM ({_HEADS})
    )
    GROUP BY ALL"""

PEAK_OCCUPANCY = f"""
    SELECT location_key, calendar_day, max(heads) AS peak_staff,
           {at("first(since ORDER BY heads DESC, since)")} AS peak_at,
           sum(if(heads >= 2, until - since, 0))::BIGINT AS shared_seconds
    FROM ({_HEADS}) GROUP BY ALL"""

PRESENCE_BY_HOUR = f"""
    SELECT location_key, date_trunc('hour', {at("since")}) AS hour_start,
           count(DISTINCT staff_key) AS staff_count, sum(until - since)::BIGINT AS staff_seconds
    FROM ({PRESENT}) GROUP BY ALL"""

STAFF_SHIFTS = f"""
    WITH rested AS (
        SELECT *, coalesce(since - max(until) OVER (
            PARTITION BY staff_key ORDER BY since RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) >= 21600, true) AS opens
        FROM ({SPANS})
    )
    SELECT staff_key, {at("min(since)")} AS shift_start, {at("max(until)")} AS shift_end,
           count(*) AS span_count, count(DISTINCT location_key) AS location_count
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY staff_key ORDER BY since) AS shift
        FROM rested
    )
    GROUP BY staff_key, shift"""

STAFF_MOVES = f"""
    SELECT from_location, location_key AS to_location, count(*) AS move_count,
           count(DISTINCT staff_key) AS staff_count,
           sum(greatest(transit, 0))::BIGINT AS transit_seconds
    FROM (
        SELECT *, lag(location_key) OVER w AS from_location, since - lag(until) OVER w AS transit
        FROM ({SPANS}) WINDOW w AS (PARTITION BY staff_key ORDER BY since, key)
    )
    WHERE from_location <> location_key AND transit <= 3600
    GROUP BY ALL"""

BADGE_CONFLICTS = f"""
    WITH spans AS ({SPANS})
    SELECT a.key AS first_key, b.key AS second_key, staff_key,
           a.location_key AS first_location, b.location_key AS second_location,
           least(a.until, b.until) - greatest(a.since, b.since) AS overlap_seconds
    FROM spans a JOIN spans b USING (staff_key)
    WHERE a.key < b.key AND a.location_key <> b.location_key AND overlap_seconds > 0"""
