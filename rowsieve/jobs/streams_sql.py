"""DuckDB SQL queries for the expected final output of the streaming jobs."""

from rowsieve.jobs.people_sql import (
    IS_ACCEPTED,
    DECODED_CTE,
    LANDED_CTE,
    PERSON_ERRORS,
    utc,
)

_DELAY_MICROS = "epoch_us(received_at) - epoch_us(event_ts)"
_MICROS_PER_DAY = 24 * 3600 * 1_000_000

ROUTED_EVENTS = f"""
SELECT event_id, name, age, office, if({IS_ACCEPTED}, 'topic', 'discards') AS sink,
       {IS_ACCEPTED} AS stamped, {PERSON_ERRORS} AS errors
FROM person_events
"""

RECORDS_PER_WATCHED_FILE = f"""{LANDED_CTE}
SELECT file_id, if(files.status = 'read', 'read', 'broken') AS status,
       count(*) FILTER (accepted) AS n_accepted, count(*) FILTER (NOT accepted) AS n_rejected
FROM files LEFT JOIN records USING (file_id) GROUP BY file_id, files.status
"""

DISTINCT_ON_TIME_RECORDS = f"""
SELECT DISTINCT {utc("event_ts")} AS event_ts, name, age, office
FROM person_events WHERE {IS_ACCEPTED} AND {_DELAY_MICROS} BETWEEN 0 AND {7 * _MICROS_PER_DAY}
"""

SLIDING_REJECT_RATES = f"""
SELECT date_trunc('hour', {utc("event_ts")}) - to_hours(back) AS window_start, count(*) AS n_rows,
       count(*) FILTER (NOT {IS_ACCEPTED}) AS n_rejected,
       count(*) FILTER (NOT {IS_ACCEPTED}) / count(*) AS reject_rate
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM person_events)
WHERE {_DELAY_MICROS} BETWEEN 0 AND {_MICROS_PER_DAY}
GROUP BY 1
"""

LATEST_RECORD_PER_KEY = f"""{DECODED_CTE}
SELECT msg_key, msg_offset, name, age, office
FROM decoded WHERE msg_key IS NOT NULL AND (well_formed OR msg_value IS NULL)
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY msg_offset DESC, partition_no DESC) = 1
    AND msg_value IS NOT NULL
"""

FIRST_CORRECTIONS = f"""
WITH rejects AS (SELECT DISTINCT event_id, received_at FROM person_events WHERE NOT {IS_ACCEPTED}),
     fixes AS (SELECT * FROM person_events WHERE {IS_ACCEPTED})
SELECT r.event_id, f.event_id AS fix_event_id,
       (epoch_us(f.received_at) - epoch_us(r.received_at)) // 1000000 AS wait_seconds
FROM rejects r LEFT JOIN fixes f
    ON f.corrects_id = r.event_id
    AND epoch_us(f.received_at) - epoch_us(r.received_at) BETWEEN 0 AND {_MICROS_PER_DAY}
QUALIFY row_number() OVER (PARTITION BY r.event_id ORDER BY f.received_at, f.event_id) = 1
"""
