"""DuckDB SQL for the expected output of the intake jobs."""

from rowsieve.jobs.people_sql import (
    CLOSING_TIME,
    LANDED_CTE,
    PERSON_ERRORS,
    day,
    json_text,
    utc,
)

ROUTED_RECORDS = f"""{LANDED_CTE}
SELECT if(accepted, 'topic', 'discards') AS sink, if(accepted, name, NULL) AS message_key,
       name, age, office, if(accepted, {CLOSING_TIME}, NULL) AS dt, {PERSON_ERRORS} AS errors
FROM records
"""

ROUTED_EXPORT_RECORDS = f"""{LANDED_CTE.replace("FROM person_files", "FROM bulk_files")}
SELECT if(accepted, 'topic', 'discards') AS sink, name, age, office,
       {json_text("element", "notes")} AS notes, if(accepted, {CLOSING_TIME}, NULL) AS dt,
       CAST(coalesce(office, '') = '' AS INT) + CAST(age IS NULL AS INT) AS n_errors
FROM records
"""

SINKS_AFTER_EACH_DELIVERY = f"""{LANDED_CTE}, delivered AS (
    SELECT name, accepted,
           CASE WHEN {utc("landed_at")} < TIMESTAMP '2024-03-21' THEN 1
                WHEN {utc("landed_at")} < TIMESTAMP '2024-04-10' THEN 2 ELSE 3 END AS delivery
    FROM records
)
SELECT run_no, 'topic' AS sink, count(delivery) AS n_rows, count(DISTINCT name) AS n_names
FROM (VALUES (1), (2), (3)) runs(run_no) LEFT JOIN delivered ON accepted AND delivery <= run_no
GROUP BY run_no
UNION ALL
SELECT run_no, 'discards', count(delivery), count(DISTINCT name)
FROM (VALUES (1), (2), (3)) runs(run_no) LEFT JOIN delivered ON NOT accepted AND delivery = run_no
GROUP BY run_no
"""

RECORD_COUNTS_AFTER_RETRY = f"""{LANDED_CTE}
SELECT name, age, office, if(accepted, 'topic', 'discards') AS sink, count(*) AS n_input,
       count(*) * if(accepted, 2, 1) AS n_delivered
FROM records GROUP BY name, age, office, accepted
"""

ATOMIC_DAILY_LOADS = f"""{LANDED_CTE}, days AS (
    SELECT {day("landed_at")} AS run_date, count(*) AS n_files,
           count(*) FILTER (status <> 'read') AS n_broken
    FROM files GROUP BY 1
)
SELECT run_date, n_files, n_broken, if(n_broken > 0, 'aborted', 'done') AS status,
       count(*) FILTER (n_broken = 0 AND accepted) AS n_published,
       count(*) FILTER (n_broken = 0 AND NOT accepted) AS n_discarded
FROM days LEFT JOIN records ON run_date = {day("landed_at")}
GROUP BY run_date, n_files, n_broken
"""
