"""DuckDB queries for the scope jobs, and SQL fragments shared with other queries.

The fragments read from a ``calls(call, as_of, levels)`` table and include ``call`` in their output.
"""

NURSING = "['lpn', 'pct', 'rn']"
SAMPLE_CALL = (
    f"SELECT 0 AS call, TIMESTAMP '2013-11-20 23:59:01' AS as_of, {NURSING} AS levels"
)

DAILY_CALLS = f"""
    SELECT group_date_key AS call, day + INTERVAL 86341 SECOND AS as_of, {NURSING} AS levels
    FROM (
        SELECT DISTINCT group_date_key, try_strptime(group_date_key::VARCHAR, '%Y%m%d') AS day
        FROM fact_event_activity WHERE group_date_key BETWEEN 10000101 AND 99991231
    )
    WHERE day IS NOT NULL"""


def active_predicate(alias: str, as_of: str = "c.as_of") -> str:
    """Build a predicate that checks ``as_of`` is between a row's activation and inactivation dates."""
    return (
        f"{as_of} BETWEEN {alias}.activate_date::DATE AND {alias}.inactivate_date::DATE"
    )


def current_predicate(alias: str, as_of: str = "c.as_of") -> str:
    """Build a predicate that checks ``as_of`` is between a row's start and end dates."""
    return (
        f"{as_of} BETWEEN {alias}.row_start_date::DATE AND {alias}.row_end_date::DATE"
    )


IS_BED = """
    l.bed_id > 0 AND rtrim(l.bed_name, ' ') <> '0' AND (
        trim(l.bed_name, ' ') = ''
        OR regexp_full_match(trim(l.bed_name, ' '), '[+-]?[0-9]+')
           AND try_cast(l.bed_name AS INTEGER) NOT BETWEEN 100 AND 199)"""

BEDS = f"""
    SELECT DISTINCT c.call, z.facility_key, lower(rtrim(z.zone_name, ' ')) AS unit_name,
           l.location_key, l.room_name || '-' || l.bed_name AS room_bed
    FROM calls c
    JOIN dim_zone z ON {active_predicate("z")}
    JOIN dim_zone_location zl ON zl.zone_key = z.zone_key AND {active_predicate("zl")}
    JOIN dim_location l ON l.location_key = zl.location_key AND {active_predicate("l")}
    WHERE z.zone_name IS NOT NULL AND z.facility_key IS NOT NULL AND {IS_BED}"""

ROLES = f"""
    SELECT c.call, c.as_of, r.facility_key, r.service_level_key, r.service_level_name
    FROM calls c
    JOIN dim_service_level r
      ON {current_predicate("r")} AND list_contains(c.levels, lower(rtrim(r.service_level_name, ' ')))
    WHERE r.facility_key IS NOT NULL"""

HOLDERS = f"""
    SELECT c.*, h.staff_key
    FROM ({ROLES}) c
    JOIN dim_staff_service_level h ON h.service_level_key = c.service_level_key AND {active_predicate("h")}
    WHERE h.staff_key > 0"""

ROSTER = f"""
    SELECT call, facility_key, service_level_key AS member_key, false AS is_staff
    FROM ({ROLES}) WHERE service_level_key > 0
    UNION
    SELECT call, facility_key, staff_key, true FROM ({HOLDERS}) WHERE service_level_key > 0"""

ROSTER_WITH_NAMES = f"""
    SELECT call, facility_key, service_level_key AS member_key, false AS is_staff,
           'Unknown User' AS staff_name, service_level_name AS level_name
    FROM ({ROLES}) WHERE service_level_key > 0
    UNION
    SELECT call, facility_key, c.staff_key, true,
           s.staff_last_name || ', ' || s.staff_first_name, service_level_name
    FROM ({HOLDERS}) c JOIN dim_staff s ON s.staff_key = c.staff_key AND {current_predicate("s")}
    WHERE service_level_key > 0"""


def copies(placed: str, roster: str) -> str:
    """Build SQL joining the fact rows in ``placed`` to ``roster``, one row per staff or role match."""
    return " UNION ALL ".join(
        f"""
        SELECT p.*, m.* EXCLUDE (call, facility_key)
        FROM ({placed}) p JOIN ({roster}) m
          ON m.call = p.call AND m.facility_key = p.facility_key AND {join_condition}"""
        for join_condition in (
            "m.is_staff AND m.member_key = p.staff_key",
            "NOT m.is_staff AND m.member_key = p.service_level_key",
        )
    )


STAYS_AT_BEDS = f"""
    SELECT f.*, b.call, b.facility_key, b.room_bed
    FROM fact_event_activity f
    JOIN (SELECT DISTINCT call, facility_key, location_key, room_bed FROM ({BEDS})) b
      ON b.call = f.group_date_key AND b.location_key = f.location_key
    WHERE f.in_room_duration > 0 AND f.group_time_key IS NOT NULL"""

UNIT_BEDS = f"WITH calls AS ({SAMPLE_CALL}) SELECT * EXCLUDE (call) FROM ({BEDS})"

ROLE_ROSTER = f"WITH calls AS ({SAMPLE_CALL}) SELECT * EXCLUDE (call) FROM ({ROSTER})"

NAMED_ROSTER = (
    f"WITH calls AS ({SAMPLE_CALL}) SELECT * EXCLUDE (call) FROM ({ROSTER_WITH_NAMES})"
)

STAFF_ROSTER = f"""
    WITH calls AS ({SAMPLE_CALL}) SELECT DISTINCT facility_key, staff_key FROM ({HOLDERS})"""

UNIT_BED_PERIODS = f"""
    WITH paths AS (
        SELECT z.facility_key, lower(rtrim(z.zone_name, ' ')) AS unit_name, l.location_key,
               greatest(z.activate_date, zl.activate_date, l.activate_date)::DATE AS first_day,
               least(z.inactivate_date, zl.inactivate_date, l.inactivate_date)::DATE - 1 AS last_day
        FROM dim_zone z
        JOIN dim_zone_location zl USING (zone_key)
        JOIN dim_location l USING (location_key)
        WHERE z.zone_name IS NOT NULL AND z.facility_key IS NOT NULL AND {IS_BED}
          AND z.activate_date < z.inactivate_date AND zl.activate_date < zl.inactivate_date
          AND l.activate_date < l.inactivate_date AND first_day <= last_day
    ), limits AS (
        SELECT p.*,
               NOT bool_or(p.first_day - 1 BETWEEN q.first_day AND q.last_day) AS opens,
               NOT bool_or(p.last_day + 1 BETWEEN q.first_day AND q.last_day) AS closes
        FROM paths p JOIN paths q USING (facility_key, unit_name, location_key)
        GROUP BY ALL
    )
    SELECT facility_key, unit_name, location_key, a.first_day, min(b.last_day) AS last_day
    FROM limits a JOIN limits b USING (facility_key, unit_name, location_key)
    WHERE a.opens AND b.closes AND b.last_day >= a.first_day
    GROUP BY ALL"""

MATCHED_STAYS = f"""
    WITH calls AS ({DAILY_CALLS})
    SELECT facility_key, group_date_key, fact_event_activity_key, location_key, room_bed,
           staff_key, service_level_key, is_staff AS by_staff, group_time_key AS start_key,
           group_time_key - in_room_duration AS end_key, in_room_duration, group_complete_indr
    FROM ({copies(STAYS_AT_BEDS, ROSTER)})"""
