"""DuckDB reference queries for the delivery failure simulations."""

from rowsieve.jobs.people_sql import IS_ACCEPTED, CLOSING_TIME, utc

MESSAGES_PER_ATTEMPT = f"""
SELECT attempt, name AS message_key, event_id, batch_id, age, office, {CLOSING_TIME} AS dt
FROM person_events, (VALUES (1), (2)) attempts(attempt)
WHERE {IS_ACCEPTED} AND if(attempt = 1, batch_id % 7 <> 0, batch_id % 7 = 0 OR batch_id % 5 = 0)
"""

DISCARDS_AFTER_EACH_OVERWRITE = f"""
SELECT run_no, copy_no, event_id, name, age, office,
       CAST(coalesce(office, '') = '' AS INT) + CAST(age IS NULL AS INT) AS n_errors
FROM person_events, (VALUES (1), (2), (3)) runs(run_no), (VALUES (1), (2)) copies(copy_no)
WHERE NOT {IS_ACCEPTED} AND ({utc("received_at")} < TIMESTAMP '2024-04-01') = (run_no < 3)
"""
