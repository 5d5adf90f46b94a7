"""DuckDB SQL queries for the expected output of the batch load jobs."""

from rowsieve.jobs.people_sql import IS_ACCEPTED, day, utc

EVENTS_BY_LOADING_RUN = f"""
SELECT event_id, name, age, office, if({IS_ACCEPTED}, 'accepted', 'discards') AS sink,
       CASE WHEN {utc("received_at")} < TIMESTAMP '2024-03-21' THEN 1
            WHEN {utc("received_at")} < TIMESTAMP '2024-04-10' THEN 2 ELSE 3 END AS run_no
FROM person_events
"""

DAYS_AFTER_BACKFILL = f"""
WITH dated AS (
    SELECT *, {day("received_at")} AS day,
           if(day BETWEEN DATE '2024-03-15' AND DATE '2024-03-21', 2, 1) AS rule_version
    FROM person_events
), judged AS (
    SELECT day, rule_version,
           if(rule_version = 1, {IS_ACCEPTED}, coalesce(office <> '' AND name <> '', false))
               AS accepted
    FROM dated
)
SELECT day, rule_version, count(*) FILTER (accepted) AS n_accepted,
       count(*) FILTER (NOT accepted) AS n_rejected
FROM judged GROUP BY day, rule_version
"""

CURRENT_PEOPLE = f"""
WITH versions AS (
    SELECT name, age, office, NULL AS event_id, NULL AS happened_at, profile_id FROM person_profiles
    UNION ALL
    SELECT name, age, office, event_id, coalesce(event_ts, received_at), NULL FROM person_events
)
SELECT name, age, office, event_id FROM versions WHERE {IS_ACCEPTED} AND name <> ''
QUALIFY row_number() OVER (
    PARTITION BY name ORDER BY happened_at DESC NULLS LAST, event_id DESC, profile_id DESC
) = 1
"""

BATCH_DECISIONS = f"""
SELECT *, if(4 * n_rejected > n_rows, 'held', 'released') AS decision,
       if(4 * n_rejected > n_rows, 0, n_rows - n_rejected) AS n_published
FROM (
    SELECT batch_id, count(*) AS n_rows, count(*) FILTER (NOT {IS_ACCEPTED}) AS n_rejected
    FROM person_events GROUP BY batch_id
)
"""
