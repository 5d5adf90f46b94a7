"""DuckDB reference queries for the expected output of the topic jobs."""

from rowsieve.jobs.people_sql import IS_ACCEPTED, DECODED_CTE, json_text, utc

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z"

DECODED_MESSAGES = f"""{DECODED_CTE}
SELECT partition_no, msg_offset,
       CASE WHEN msg_value IS NULL THEN 'tombstone' WHEN NOT well_formed THEN 'malformed'
            WHEN {IS_ACCEPTED} THEN 'ok' ELSE 'rejected' END AS status,
       if(well_formed, name, NULL) AS name, if(well_formed, age, NULL) AS age,
       if(well_formed, office, NULL) AS office,
       CASE WHEN well_formed AND regexp_full_match({json_text("doc", "dt")}, '{_TIMESTAMP_PATTERN}')
            THEN TRY_CAST(doc ->> '$.dt' AS TIMESTAMP) END AS dt,
       if(well_formed, msg_key IS NOT DISTINCT FROM name, NULL) AS key_matches
FROM decoded
"""

REPUBLISHED_MESSAGES = f"""{DECODED_CTE}
SELECT partition_no, msg_offset, msg_key, lag(msg_offset) OVER same_record AS previous_offset
FROM decoded WHERE well_formed
WINDOW same_record AS (PARTITION BY partition_no, msg_key, name, age, office ORDER BY msg_offset)
QUALIFY abs(epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER same_record) <= 15 * 60 * 1000000
"""

VERSIONS_PER_KEY = f"""{DECODED_CTE}, states AS (
    SELECT msg_key, msg_offset, partition_no, {utc("sent_at")} AS sent_at, age, office,
           well_formed AS lives
    FROM decoded WHERE msg_key IS NOT NULL AND (well_formed OR msg_value IS NULL)
), marked AS (
    SELECT *, row_number() OVER history AS place, count(*) OVER (PARTITION BY msg_key) AS n_in_key,
           lag(lives) OVER history IS DISTINCT FROM lives
               OR lag(age) OVER history IS DISTINCT FROM age
               OR lag(office) OVER history IS DISTINCT FROM office AS starts
    FROM states WINDOW history AS (PARTITION BY msg_key ORDER BY msg_offset, partition_no)
), runs AS (
    SELECT *, lead(place, 1, n_in_key + 1) OVER history - place AS n_messages,
           lead(sent_at) OVER history AS valid_to, lead(lives) OVER history AS next_lives
    FROM marked WHERE starts WINDOW history AS (PARTITION BY msg_key ORDER BY place)
)
SELECT msg_key, row_number() OVER (PARTITION BY msg_key ORDER BY place) AS version_no, age, office,
       n_messages, sent_at AS valid_from, valid_to,
       CASE next_lives WHEN true THEN 'change' WHEN false THEN 'delete' END AS ended_by
FROM runs WHERE lives
"""

PARTITION_LOADS = """
WITH totals AS (
    SELECT partition_no, count(*) AS n_messages,
           CAST(sum(coalesce(strlen(msg_key), 0) + coalesce(strlen(msg_value), 0)) AS BIGINT)
               AS n_bytes,
           count(DISTINCT msg_key) AS n_keys
    FROM topic_messages GROUP BY partition_no
), busiest AS (
    SELECT partition_no, msg_key AS top_key, count(*) AS n
    FROM topic_messages WHERE msg_key IS NOT NULL GROUP BY partition_no, msg_key
    QUALIFY row_number() OVER (PARTITION BY partition_no ORDER BY count(*) DESC, msg_key) = 1
)
SELECT partition_no, n_messages, n_bytes, n_keys, top_key, coalesce(n, 0) AS top_key_messages,
       n_messages / avg(n_messages) OVER () AS load_ratio
FROM totals LEFT JOIN busiest USING (partition_no)
"""

NEW_OR_CHANGED_PEOPLE = f"""{DECODED_CTE}, exported AS (
    SELECT * FROM person_profiles WHERE {IS_ACCEPTED} AND name IS NOT NULL
    QUALIFY profile_id = max(profile_id) OVER (PARTITION BY name)
), last_said AS (
    SELECT * FROM decoded
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY msg_offset DESC, partition_no DESC) = 1
)
SELECT p.name, profile_id, p.age, p.office, if(msg_value IS NULL, 'new', 'changed') AS change
FROM exported p LEFT JOIN last_said m ON p.name = msg_key
WHERE p.age IS DISTINCT FROM m.age OR p.office IS DISTINCT FROM m.office
"""
