"""DuckDB SQL for the expected output of the rejected-record jobs."""

from rowsieve.jobs.people_sql import IS_ACCEPTED, CLOSING_TIME, PERSON_ERRORS, utc

REPLAYED_DISCARDS = f"""
SELECT discard_id, name, age, office, if({IS_ACCEPTED}, 'released', 'rejected') AS outcome,
       if({IS_ACCEPTED}, {CLOSING_TIME}, NULL) AS dt, {PERSON_ERRORS} AS errors
FROM past_discards
"""

REASONS_PER_WEEK = f"""
WITH reasons AS (
    SELECT DISTINCT discard_id, CAST(date_trunc('week', {utc("run_at")}) AS DATE) AS week_start,
           slot.field AS field, slot.validation AS validation
    FROM (SELECT *, unnest(arraycoderrorbyfield) AS slot FROM past_discards)
    WHERE slot IS NOT NULL
)
SELECT week_start, field, validation, count(*) AS n_discards,
       count(*) FILTER (n_reasons = 1) AS n_sole
FROM (SELECT *, count(*) OVER (PARTITION BY discard_id) AS n_reasons FROM reasons)
GROUP BY ALL
"""

REPAIRED_REJECTS = f"""
WITH rejects AS (
    SELECT DISTINCT * FROM person_events WHERE NOT {IS_ACCEPTED}
), donors AS (
    SELECT * FROM person_events WHERE {IS_ACCEPTED} AND name <> ''
    QUALIFY row_number() OVER (PARTITION BY name, received_at ORDER BY event_id DESC) = 1
)
SELECT r.event_id, r.name, coalesce(r.age, d.age) AS age,
       if(coalesce(r.office, '') = '' AND d.event_id IS NOT NULL, d.office, r.office) AS office,
       d.event_id AS donor_event_id
FROM rejects r ASOF LEFT JOIN donors d ON r.name = d.name AND r.received_at > d.received_at
"""

NEXT_PUBLICATIONS = f"""
SELECT discard_id, {utc("sent_at")} AS published_at,
       (epoch_us(sent_at) - epoch_us(run_at)) // 1000000 AS wait_seconds
FROM past_discards ASOF LEFT JOIN (
    SELECT msg_key, sent_at FROM topic_messages WHERE msg_value IS NOT NULL AND msg_key <> ''
) ON name = msg_key AND run_at < sent_at
"""

DISCARD_ERASURE_OUTCOMES = f"""
SELECT discard_id, if(run_at <= sent_at AND msg_value IS NULL, 'erased', 'kept') AS outcome,
       if(outcome = 'erased', {utc("sent_at")}, NULL) AS deleted_at
FROM past_discards LEFT JOIN (
    SELECT * FROM topic_messages
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY msg_offset DESC, partition_no DESC) = 1
) ON name = msg_key
"""

CORRECTION_FAMILIES = f"""
WITH RECURSIVE events AS (
    SELECT DISTINCT event_id, corrects_id, {IS_ACCEPTED} AS accepted FROM person_events
), linked AS (
    SELECT e.event_id, e.accepted, p.event_id AS parent_id
    FROM events e LEFT JOIN events p ON e.corrects_id = p.event_id AND p.event_id < e.event_id
), members AS (
    SELECT event_id AS root_id, event_id, accepted, 0 AS depth FROM linked WHERE parent_id IS NULL
    UNION ALL
    SELECT root_id, child.event_id, child.accepted, depth + 1
    FROM members JOIN linked child ON child.parent_id = members.event_id
)
SELECT root_id, count(*) AS n_events, max(depth) AS max_depth, max(event_id) AS last_event_id,
       min(event_id) FILTER (accepted) AS first_accepted_id,
       arg_min(depth, event_id) FILTER (accepted) AS first_accepted_depth
FROM members GROUP BY root_id HAVING count(*) > 1
"""

REJECTS_PER_RETURN_FILE = f"""
SELECT batch_id || '.json' AS file_name,
       CAST(row_number() OVER (PARTITION BY batch_id ORDER BY event_id) - 1 AS INT) AS position,
       event_id, name, age, office, {PERSON_ERRORS} AS errors
FROM (SELECT DISTINCT batch_id, event_id, name, age, office FROM person_events)
WHERE NOT {IS_ACCEPTED}
"""
