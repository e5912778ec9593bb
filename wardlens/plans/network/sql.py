"""DuckDB queries for the contact network jobs."""

from wardlens.plans.events.sql import DESCRIBED
from wardlens.plans.presence.sql import PRESENT, at

AT_BEDSIDE = "location_key IN (SELECT location_key FROM dim_location WHERE bed_id > 0)"

_TOGETHER = f"""
    WITH present AS (FROM ({PRESENT}) WHERE {AT_BEDSIDE})
    SELECT a.staff_key AS staff_a, b.staff_key AS staff_b, location_key, since, until
    FROM present a JOIN present b USING (location_key, since, until)
    WHERE a.staff_key <> b.staff_key"""

STAFF_CONTACTS = f"""
    SELECT staff_a, staff_b, sum(until - since)::BIGINT AS shared_seconds,
           count(DISTINCT location_key) AS location_count, {at("min(since)")} AS first_at
    FROM ({_TOGETHER}) WHERE staff_a < staff_b GROUP BY ALL"""

CARE_TEAMS = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT staff_a, staff_b FROM ({_TOGETHER}) GROUP BY ALL HAVING sum(until - since) >= 120
    ), teams(staff_key, team_key) USING KEY (staff_key) AS (
        SELECT DISTINCT staff_key, staff_key FROM fact_event_activity WHERE staff_key > 0
        UNION ALL
        SELECT staff_b, min(t.team_key)
        FROM teams t JOIN links ON staff_a = t.staff_key
        JOIN recurring.teams other ON other.staff_key = staff_b
        WHERE t.team_key < other.team_key
        GROUP BY staff_b
    )
    SELECT *, count(*) OVER (PARTITION BY team_key) AS team_size FROM teams"""

EXPOSURE_TRACE = f"""
    WITH RECURSIVE together AS MATERIALIZED ({_TOGETHER}), sources AS (
        SELECT staff_key, epoch(min(at_second))::BIGINT AS own
        FROM ({DESCRIBED}) WHERE staff_key > 0 AND activity = 'isolation entry' GROUP BY ALL
    ), exposed(staff_key, reached) USING KEY (staff_key) AS (
        FROM sources
        UNION ALL
        SELECT staff_b, min(greatest(e.reached, since))
        FROM exposed e JOIN together ON staff_a = e.staff_key AND e.reached < until
        LEFT JOIN recurring.exposed other ON other.staff_key = staff_b
        WHERE other.reached IS NULL OR greatest(e.reached, since) < other.reached
        GROUP BY staff_b
    )
    SELECT staff_key, {at("reached")} AS exposed_at, reached IS NOT DISTINCT FROM own AS is_source
    FROM exposed LEFT JOIN sources USING (staff_key)"""
