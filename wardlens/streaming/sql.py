"""DuckDB reference queries for each live table's expected contents after processing all input."""

from wardlens.plans.events.sql import ATTRIBUTED, CALL_RESPONSE
from wardlens.plans.ingest.sql import FED_FACT
from wardlens.plans.network.sql import AT_BEDSIDE
from wardlens.plans.presence.sql import overlapping_stays_sql
from wardlens.plans.reports.sql import HOURLY_VISITS_HISTORY
from wardlens.plans.visits.sql import REAL_VISITS

STREAM_VISITS = f"""
    SELECT group_date_key, location_key, staff_key, service_level_key, start_key, end_key, duration,
           last_row - first_row + 1 AS stay_count
    FROM ({REAL_VISITS})"""

STREAM_HOURLY_VISITS = HOURLY_VISITS_HISTORY

STREAM_EVENT_UPSERTS = FED_FACT

STREAM_CO_PRESENCE = overlapping_stays_sql(
    f"(SELECT DISTINCT * FROM fact_event_activity WHERE {AT_BEDSIDE})", "second"
)

STREAM_LOCATION_BOARD = f"""
    SELECT location_key, event_time AS last_at, staff_key, service_level_key, in_room_duration,
           count(*) OVER (PARTITION BY location_key) AS stay_count
    FROM (SELECT DISTINCT * FROM fact_event_activity)
    WHERE location_key IS NOT NULL AND event_time IS NOT NULL AND in_room_duration > 0
      AND {ATTRIBUTED}
    QUALIFY row_number() OVER (
        PARTITION BY location_key ORDER BY event_time DESC, fact_event_activity_key DESC) = 1"""

STREAM_OVERDUE_CALLS = f"""
    SELECT * EXCLUDE (responder_key), if(wait_seconds IS NULL, 'unanswered', 'late') AS status
    FROM ({CALL_RESPONSE}) WHERE wait_seconds IS NULL OR wait_seconds > 300"""
