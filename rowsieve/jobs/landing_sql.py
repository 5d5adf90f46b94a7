"""DuckDB SQL for the expected output of the landing zone jobs."""

from rowsieve.jobs.people_sql import (
    LANDED_CTE,
    day,
    json_integer,
    json_type_mismatch,
    json_text,
)

LISTED_SOURCE_FILES = """
SELECT folder, file_id, strlen(body) AS n_bytes, strlen(body) > 1048576 AS is_split
FROM (
    SELECT 'person_files' AS folder, * FROM person_files
    UNION ALL SELECT 'partner_files', * FROM partner_files
    UNION ALL SELECT 'bulk_files', * FROM bulk_files
)
WHERE ends_with(file_name, '.json') AND NOT contains(file_name, '/')
"""

FILE_STATUSES = f"""{LANDED_CTE}
SELECT file_id, coalesce(f.status, 'skipped') AS status,
       CASE WHEN f.status = 'read' THEN count(accepted) END AS n_records,
       CASE WHEN f.status = 'read' THEN count(*) FILTER (NOT accepted) END AS n_rejected
FROM person_files LEFT JOIN files f USING (file_id) LEFT JOIN records USING (file_id)
GROUP BY file_id, f.status
"""

RECORDS_WITH_ORIGIN = f"""{LANDED_CTE}
SELECT file_id, position, name, age, office, {json_text("element", "email")} AS email FROM records
"""

_AGE_AS_INT = json_integer("element", "age", "INT")

RECORDS_WITH_TYPE_MISMATCHES = f"""{LANDED_CTE}
SELECT file_id, position, name, {_AGE_AS_INT} AS age, office,
       concat_ws(',', if({json_type_mismatch("element", "name", "name")}, 'name', NULL),
                      if({json_type_mismatch("element", "age", _AGE_AS_INT)}, 'age', NULL),
                      if({json_type_mismatch("element", "office", "office")}, 'office', NULL)) AS misfits
FROM objects
"""

_KEYS_CTE = f"""{LANDED_CTE}, keys AS (
    SELECT file_id, landed_at, element, field,
           CASE json_type(element -> field)
               WHEN 'BOOLEAN' THEN 'boolean' WHEN 'BIGINT' THEN 'integer'
               WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'fraction'
               WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'array'
               WHEN 'OBJECT' THEN 'object' ELSE 'null' END AS json_type,
           TRY_CAST(element ->> field AS BIGINT) IS NOT NULL AS fits_64_bits
    FROM (SELECT *, unnest(list_distinct(json_keys(element))) AS field FROM objects)
)"""

INFERRED_FIELDS = f"""{_KEYS_CTE}, counted AS (
    SELECT field, count(*) FILTER (json_type <> 'null') AS n_values,
           count(*) FILTER (json_type = 'boolean') AS n_booleans,
           count(*) FILTER (json_type = 'integer' AND fits_64_bits) AS n_integers,
           count(*) FILTER (json_type IN ('integer', 'fraction')) AS n_numbers,
           count(*) FILTER (json_type = 'object') AS n_objects,
           count(*) FILTER (json_type = 'array') AS n_arrays
    FROM keys GROUP BY field
)
SELECT field,
       CASE n_values WHEN 0 THEN 'string' WHEN n_booleans THEN 'boolean'
                     WHEN n_integers THEN 'bigint' WHEN n_numbers THEN 'double'
                     WHEN n_objects THEN 'object' WHEN n_arrays THEN 'array'
                     ELSE 'string' END AS inferred_type,
       n_values, (SELECT count(*) FROM objects) - n_values AS n_null
FROM counted
"""

KEY_TYPES_BY_DAY = f"""{_KEYS_CTE}, daily AS (
    SELECT {day("landed_at")} AS day, field, json_type, count(*) AS n_records,
           count(DISTINCT file_id) AS n_files
    FROM keys GROUP BY ALL
)
SELECT *, day = min(day) OVER (PARTITION BY field, json_type) AS is_new FROM daily
"""

DUPLICATE_FILES = f"""{LANDED_CTE}
SELECT file_id, min(file_id) OVER same_body AS first_file_id,
       count(*) OVER same_body AS n_deliveries, n_records
FROM (SELECT file_id, count(*) AS n_records FROM records GROUP BY file_id)
JOIN person_files USING (file_id)
WINDOW same_body AS (PARTITION BY body)
QUALIFY file_id <> first_file_id
"""

MISSING_FIELDS_PER_KEY = f"""{_KEYS_CTE}
SELECT *, n_lacking / n_records AS share
FROM (
    SELECT keys.field AS key, declared AS field, count(*) AS n_records,
           count(*) FILTER (coalesce(json_type(element -> declared), 'NULL') = 'NULL') AS n_lacking
    FROM keys, (VALUES ('name'), ('age'), ('office')) fields(declared)
    WHERE json_type <> 'null' AND keys.field NOT IN ('name', 'age', 'office')
    GROUP BY keys.field, declared
)
"""
