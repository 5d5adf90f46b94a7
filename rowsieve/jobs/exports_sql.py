"""DuckDB SQL for the expected output of the export jobs."""

from rowsieve.jobs.people_sql import IS_ACCEPTED, PERSON_ERRORS

# concat_ws omits null fields, matching the JSON sinks.
_PERSON_JSON = (
    """'"age":' || age, '"name":' || to_json(name), '"office":' || to_json(office)"""
)

REJECT_LINES = f"""
SELECT event_id,
       '{{' || concat_ws(',', '"event_id":' || event_id, {_PERSON_JSON},
                         '"arraycoderrorbyfield":' || {PERSON_ERRORS}) || '}}' AS line
FROM person_events WHERE NOT {IS_ACCEPTED}
"""

REJECTED_PROFILE_TEXTS = f"""
SELECT profile_id, name, age, office, notes, address.city AS city, {PERSON_ERRORS} AS errors
FROM person_profiles WHERE NOT {IS_ACCEPTED}
"""

REJECTED_PROFILE_STRUCTURES = f"""
SELECT profile_id, name, age, office, hired_on, address IS NOT NULL AS has_address,
       CAST(len(tags) AS INT) AS n_tags, {PERSON_ERRORS} AS errors
FROM person_profiles WHERE NOT {IS_ACCEPTED}
"""

FOLDER_AFTER_EACH_SAVE_MODE = f"""
SELECT step_no, mode, outcome,
       holds_accepted * (SELECT count(*) FROM person_events WHERE {IS_ACCEPTED}) AS n_accepted,
       holds_rejected * (SELECT count(*) FROM person_events WHERE NOT {IS_ACCEPTED}) AS n_rejected
FROM (VALUES (1, 'error', 'written', 0, 1), (2, 'append', 'written', 1, 1),
             (3, 'ignore', 'skipped', 1, 1), (4, 'error', 'refused', 1, 1),
             (5, 'overwrite', 'written', 1, 0)
) steps(step_no, mode, outcome, holds_accepted, holds_rejected)
"""

MESSAGES_PER_TOPIC = f"""
SELECT unnest(['person', 'person_audit']) AS topic, name AS message_key,
       '{{' || concat_ws(',', {_PERSON_JSON}, '"dt":"2024-05-01T00:00:00.000Z"') || '}}'
           AS message_value
FROM person_events WHERE {IS_ACCEPTED}
"""
