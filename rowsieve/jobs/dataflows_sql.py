"""DuckDB reference queries for the spec-driven jobs."""

from rowsieve.jobs.people_sql import (
    IS_ACCEPTED,
    CLOSING_TIME,
    any_fails,
    errors,
    fails,
    utc,
)

FAILURES_PER_SOURCE_ROW = f"""
WITH judged AS (
    SELECT 'person_events' AS source, CAST(event_id AS VARCHAR) AS record_key,
           {fails("office", "notEmpty")}::INT + {fails("age", "notNull")}::INT AS n_failed
    FROM person_events
    UNION ALL
    SELECT 'person_profiles', CAST(profile_id AS VARCHAR),
           {fails("name", "notEmpty")}::INT + {fails("email", "notEmpty")}::INT
    FROM person_profiles
    UNION ALL
    SELECT 'offices', office, {fails("city", "notEmpty")}::INT + {fails("region", "notNull")}::INT
    FROM offices
)
SELECT source || if(n_failed = 0, '_ok', '_ko') AS dataset, record_key, n_failed FROM judged
"""

_IDENTITY_CHECKS = (("name", "notEmpty"), ("age", "notNull"))
_PLACEMENT_CHECKS = (("office", "notEmpty"), ("email", "notEmpty"))

PROFILES_BY_LAST_STAGE = f"""
SELECT profile_id,
       CASE WHEN {any_fails(*_IDENTITY_CHECKS)} THEN 'identity_ko'
            WHEN {any_fails(*_PLACEMENT_CHECKS)} THEN 'placement_ko' ELSE 'stamped' END AS dataset,
       if({any_fails(*_IDENTITY_CHECKS, *_PLACEMENT_CHECKS)}, {utc("dt")}, {CLOSING_TIME}) AS dt,
       coalesce({errors(*_IDENTITY_CHECKS)}, {errors(*_PLACEMENT_CHECKS)}) AS errors
FROM person_profiles
"""

TOTALS_PER_SINK = f"""
WITH sinks(sink, takes_accepted) AS (
    VALUES ('archive', NULL), ('ok_files', true), ('ok_topic', true),
           ('ko_files', false), ('ko_topic', false)
)
SELECT sink, count(event_id) AS n_rows, count(DISTINCT event_id) AS n_events,
       count(event_id) FILTER (takes_accepted) AS n_stamped,
       count(event_id) FILTER (NOT takes_accepted AND {fails("office", "notEmpty")})
           + count(event_id) FILTER (NOT takes_accepted AND age IS NULL) AS n_errors
FROM sinks LEFT JOIN person_events ON coalesce(takes_accepted = {IS_ACCEPTED}, true)
GROUP BY sink
"""

FOLDER_RECEIPTS = f"""
SELECT topic, 'folder' AS transport,
       (SELECT count(*) FROM person_events WHERE {IS_ACCEPTED}) AS n_messages
FROM (VALUES ('person'), ('person_audit')) topics(topic)
"""
