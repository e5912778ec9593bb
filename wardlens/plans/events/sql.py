"""DuckDB queries for the event and summary jobs."""

from wardlens.plans.scope.sql import active_predicate, current_predicate

ATTRIBUTED = "in_room_duration IS NOT NULL AND (staff_key > 0 OR service_level_key > 0)"

DESCRIBED = """
    SELECT *, date_trunc('second', event_time) AS at_second,
           lower(trim(activity_type_desc, ' ')) AS activity
    FROM fact_event_activity LEFT JOIN dim_detail_desc USING (detail_desc_key)
    WHERE event_time IS NOT NULL"""

EVENT_TIMELINE = f"""
    SELECT summary_id, event_time, location_key, in_room_duration, activity_type_desc,
           staff_key, service_level_key
    FROM (
        SELECT *, unnest(range(repeats))
        FROM (
            SELECT *, count(*) FILTER ({ATTRIBUTED}) OVER (PARTITION BY summary_id) AS repeats
            FROM fact_event_activity WHERE summary_id IS NOT NULL
        )
    )
    JOIN dim_detail_desc USING (detail_desc_key)"""

REPEAT_LOCATIONS = f"""
    SELECT location_key, count(summary_id) FILTER ({ATTRIBUTED}) AS stay_count
    FROM fact_event_activity GROUP BY ALL HAVING stay_count > 1"""

SUMMARY_PATHS = f"""
    WITH steps AS (
        SELECT *, coalesce(activity, 'unknown') AS step,
               lag(coalesce(activity, 'unknown')) OVER w AS previous_step,
               row_number() OVER w AS place
        FROM ({DESCRIBED}) WHERE summary_id IS NOT NULL
        WINDOW w AS (PARTITION BY summary_id ORDER BY event_time, fact_event_activity_key)
    )
    SELECT path, count(*) AS summary_count, sum(seconds)::BIGINT AS total_seconds
    FROM (
        SELECT string_agg(step, ' > ' ORDER BY place)
                   FILTER (step IS DISTINCT FROM previous_step) AS path,
               date_diff('second', min(at_second), max(at_second)) AS seconds
        FROM steps GROUP BY summary_id
    )
    GROUP BY path"""

CALL_RESPONSE = f"""
    WITH timed AS ({DESCRIBED} AND summary_id IS NOT NULL), first_calls AS (
        FROM timed WHERE activity LIKE '% call'
        QUALIFY row_number() OVER (
            PARTITION BY summary_id ORDER BY at_second, fact_event_activity_key) = 1
    )
    SELECT c.summary_id, c.activity AS call_type, c.location_key, c.at_second AS called_at,
           r.staff_key AS responder_key,
           date_diff('second', c.at_second, r.at_second) AS wait_seconds
    FROM first_calls c
    LEFT JOIN (FROM timed WHERE {ATTRIBUTED}) r
      ON r.summary_id = c.summary_id AND r.at_second >= c.at_second
    QUALIFY row_number() OVER (
        PARTITION BY c.summary_id ORDER BY r.at_second, r.fact_event_activity_key) = 1"""

LABEL_EVENTS = f"""
    SELECT fact_event_activity_key, event_time,
           (SELECT room_name || '-' || bed_name AS label FROM dim_location l
            WHERE l.location_key = f.location_key AND {active_predicate("l", "f.event_time")}
            ORDER BY activate_date DESC, label DESC NULLS LAST LIMIT 1) AS room_bed,
           (SELECT staff_last_name || ', ' || staff_first_name AS label FROM dim_staff s
            WHERE s.staff_key = f.staff_key AND {current_predicate("s", "f.event_time")}
            ORDER BY row_start_date DESC, label DESC NULLS LAST LIMIT 1) AS staff_name,
           (SELECT service_level_name AS label FROM dim_service_level r
            WHERE r.service_level_key = f.service_level_key AND {current_predicate("r", "f.event_time")}
            ORDER BY row_start_date DESC, label DESC NULLS LAST LIMIT 1) AS level_name,
           activity_type_desc
    FROM fact_event_activity f LEFT JOIN dim_detail_desc USING (detail_desc_key)"""
