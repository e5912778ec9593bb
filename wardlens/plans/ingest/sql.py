"""DuckDB queries for the feed and staff merges, retention and the nightly close."""

from wardlens.plans.quality.sql import REPAIR_VERSIONS
from wardlens.plans.quality.versions import COMMON_COLUMNS_BY_TABLE
from wardlens.plans.reports.sql import HOURLY_VISITS_HISTORY
from wardlens.plans.visits.sql import visit_table_sql
from wardlens.sources.schemas import FACT_TABLE, FACT_COLUMNS, SCHEMAS

COLUMNS = ", ".join(FACT_COLUMNS)

_FORMS = {
    "bigint": ("[+-]?[0-9]+", "BIGINT"),
    "int": ("[+-]?[0-9]+", "INTEGER"),
    "timestamp_ntz": (
        r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?",
        "TIMESTAMP",
    ),
}
_PARSED = ", ".join(
    f"if(regexp_full_match(fields[{position}], '{pattern}'), try_cast(fields[{position}] AS {sql_type}), NULL)"
    f" AS {column.name}"
    for position, column in enumerate(SCHEMAS[FACT_TABLE], 1)
    for pattern, sql_type in [_FORMS[column.dataType.simpleString()]]
)
_BAD_NUMBER = " OR ".join(
    f"fields[{position}] <> '' AND {name} IS NULL"
    for position, name in enumerate(FACT_COLUMNS, 1)
    if name != "event_time"
)
_IF_ACCEPTED = ", ".join(
    f"if(reason IS NULL, {name}, NULL) AS {name}" for name in FACT_COLUMNS
)

_LINES = f"""
    SELECT feed_id, received_at, reason, {_IF_ACCEPTED}
    FROM (
        SELECT *, CASE WHEN len(fields) IS DISTINCT FROM 11 THEN 'field_count'
                       WHEN fields[1] = '' THEN 'missing_key'
                       WHEN {_BAD_NUMBER} THEN 'bad_number'
                       WHEN fields[7] <> '' AND event_time IS NULL OR year(event_time) < 1
                       THEN 'bad_time' END AS reason
        FROM (
            SELECT *, {_PARSED}
            FROM (
                SELECT DISTINCT *,
                       [trim(field, ' ') FOR field IN string_split(feed_line, ',')] AS fields
                FROM event_feed
            )
        )
    )"""

FED_FACT = f"""
    WITH winners AS (
        SELECT {COLUMNS}, feed_id FROM ({_LINES}) WHERE reason IS NULL
        QUALIFY row_number() OVER (
            PARTITION BY fact_event_activity_key ORDER BY received_at DESC NULLS LAST, feed_id DESC
        ) = 1
    )
    FROM winners
    UNION ALL
    SELECT DISTINCT *, NULL
    FROM fact_event_activity ANTI JOIN winners USING (fact_event_activity_key)"""

LOAD_EVENT_FEED = f"SELECT * EXCLUDE (received_at) FROM ({_LINES})"

UPSERT_EVENTS = f"""
    SELECT fed.*, CASE WHEN given.fact_event_activity_key IS NULL THEN 'inserted'
                       WHEN fed IS DISTINCT FROM given THEN 'updated'
                       ELSE 'unchanged' END AS outcome
    FROM (SELECT {COLUMNS} FROM ({FED_FACT})) fed
    LEFT JOIN (SELECT DISTINCT * FROM fact_event_activity) given
      ON given.fact_event_activity_key = fed.fact_event_activity_key"""

REFRESH_VISITS = f"""
    WITH earlier AS ({visit_table_sql("(SELECT DISTINCT * FROM fact_event_activity)")}),
         later AS ({visit_table_sql(f"({FED_FACT})")})
    SELECT *, true AS is_changed FROM (FROM later EXCEPT FROM earlier)
    UNION ALL
    SELECT *, false FROM (FROM later INTERSECT FROM earlier)"""

MERGE_STAFF_CHANGES = """
    WITH winners AS (
        FROM staff_changes WHERE changed_at IS NOT NULL AND staff_key > 0
        QUALIFY row_number() OVER (
            PARTITION BY staff_key, changed_at::DATE ORDER BY changed_at DESC, change_id DESC) = 1
    )
    SELECT staff_key, staff_last_name, staff_first_name, row_start_date,
           if(row_end_date > cut, cut, row_end_date) AS row_end_date
    FROM dim_staff
    LEFT JOIN (SELECT staff_key, min(changed_at) AS cut FROM winners GROUP BY ALL) USING (staff_key)
    WHERE (row_end_date > cut AND row_start_date >= cut) IS NOT TRUE
    UNION ALL
    SELECT staff_key, staff_last_name, staff_first_name, changed_at,
           lead(changed_at, 1, TIMESTAMP '2099-12-31')
               OVER (PARTITION BY staff_key ORDER BY changed_at)
    FROM winners QUALIFY has_left IS NOT TRUE"""

ARCHIVE_OLD_DAYS = f"""
    SELECT if(try_strptime(printf('%08d', group_date_key), '%Y%m%d')
                  BETWEEN '0001-01-01' AND '2013-11-24', 'archive', 'live') AS tier,
           group_date_key, count(*) AS row_count,
           min(fact_event_activity_key) AS first_key, max(fact_event_activity_key) AS last_key,
           sum(if(in_room_duration > 0, in_room_duration, 0))::BIGINT AS stay_seconds
    FROM ({FED_FACT})
    GROUP BY group_date_key"""

_REPAIRED_TABLES = ", ".join(
    f"""{table}({", ".join(SCHEMAS[table].names)}) AS (
        SELECT {", ".join(columns[:-2])}, start_day::TIMESTAMP, end_day::TIMESTAMP
        FROM repaired WHERE table_name = '{table}')"""
    for table, columns in COMMON_COLUMNS_BY_TABLE.items()
)
_FIGURE = "group_date_key, facility_key, unit_name, location_key, hour_of_day_military"

NIGHTLY_CLOSE = f"""
    WITH readings AS MATERIALIZED (
        SELECT min(fact_event_activity_key) AS fact_event_activity_key,
               * EXCLUDE (fact_event_activity_key, feed_id)
        FROM ({FED_FACT}) GROUP BY ALL
    ), repaired AS MATERIALIZED ({REPAIR_VERSIONS})
    SELECT {_FIGURE}, if(r.num_of_staff IS NULL, p.room_bed, r.room_bed) AS room_bed,
           coalesce(p.num_of_staff, 0) AS published_count,
           coalesce(r.num_of_staff, 0) AS restated_count,
           CASE WHEN p.num_of_staff IS NULL THEN 'added'
                WHEN r.num_of_staff IS NULL THEN 'removed'
                WHEN p.num_of_staff <> r.num_of_staff OR p.room_bed IS DISTINCT FROM r.room_bed
                THEN 'revised' ELSE 'unchanged' END AS outcome
    FROM ({HOURLY_VISITS_HISTORY}) p
    FULL JOIN (
        WITH fact_event_activity AS (FROM readings), {_REPAIRED_TABLES}
        FROM ({HOURLY_VISITS_HISTORY})
    ) r USING ({_FIGURE})"""
