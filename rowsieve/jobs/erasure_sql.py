"""DuckDB SQL for the expected output of the erasure job."""

from rowsieve.jobs.people_sql import utc

ROWS_ERASED_BY_TOMBSTONES = f"""
WITH tombstones AS (
    SELECT * FROM topic_messages WHERE msg_value IS NULL AND msg_key <> ''
), judged AS (
    SELECT 'discards' AS store, discard_id AS record_id, CAST(NULL AS INT) AS partition_no, name,
           min(t.sent_at) AS deleted_at
    FROM past_discards LEFT JOIN tombstones t ON t.msg_key = name AND t.sent_at >= run_at
    GROUP BY discard_id, name
    UNION ALL
    SELECT 'topic', m.msg_offset, m.partition_no, m.msg_key, min(t.sent_at) FILTER (
        m.msg_value IS NOT NULL
        AND (t.msg_offset, t.partition_no) > (m.msg_offset, m.partition_no)
    )
    FROM topic_messages m LEFT JOIN tombstones t ON t.msg_key = m.msg_key
    GROUP BY m.msg_offset, m.partition_no, m.msg_key
)
SELECT store, record_id, partition_no, if(deleted_at IS NULL, 'kept', 'erased') AS outcome,
       if(deleted_at IS NULL, name, NULL) AS name, {utc("deleted_at")} AS erased_at
FROM judged
"""
