"""DuckDB SQL queries for the expected output of the data quality reports."""

from rowsieve.jobs.people_sql import IS_ACCEPTED, NORMALIZED_OFFICE, day, fails, utc

_NO_OFFICE = fails("office", "notEmpty")
_NO_AGE = fails("age", "notNull")

FAILURES_PER_DAY_AND_CHECK = f"""
SELECT {day("received_at")} AS day, field, validation, count(*) AS n_rows,
       count(*) FILTER (failed) AS n_failed, count(*) FILTER (failed AND NOT other) AS n_only,
       count(*) FILTER (failed) / count(*) AS fail_rate
FROM person_events, LATERAL (VALUES
    ('office', 'notEmpty', {_NO_OFFICE}, {_NO_AGE}), ('age', 'notNull', {_NO_AGE}, {_NO_OFFICE})
) checks(field, validation, failed, other)
GROUP BY ALL
"""

FAILURE_PATTERNS = f"""
WITH patterns AS (
    SELECT concat_ws(',', if({fails("name", "notEmpty")}, 'name', NULL),
                     if({_NO_OFFICE}, 'office', NULL), if({_NO_AGE}, 'age', NULL),
                     if({fails("email", "notEmpty")}, 'email', NULL),
                     if({fails("address.city", "notEmpty")}, 'address.city', NULL),
                     if(hired_on IS NULL, 'hired_on', NULL)) AS pattern,
           count(*) AS n_rows
    FROM person_profiles GROUP BY 1
)
SELECT pattern, n_rows, n_rows / (SELECT count(*) FROM person_profiles) AS share,
       (SELECT CAST(coalesce(sum(part.n_rows), 0) AS BIGINT) FROM patterns part
        WHERE part.pattern <> ''
          AND list_has_all(string_split(whole.pattern, ','), string_split(part.pattern, ','))
       ) AS n_released
FROM patterns whole
"""

REJECT_RATES_BY_OFFICE = f"""
WITH placed AS (
    SELECT o.office, region, rejected
    FROM (SELECT office AS code, NOT {IS_ACCEPTED} AS rejected FROM person_events)
    LEFT JOIN offices o ON code = o.office
)
SELECT CASE grouping(region, office) WHEN 0 THEN 'office' WHEN 1 THEN 'region' ELSE 'all' END
           AS level,
       region, office, count(*) AS n_rows, count(*) FILTER (rejected) AS n_rejected,
       count(*) FILTER (rejected) / count(*) AS reject_rate
FROM placed GROUP BY ROLLUP (region, office) HAVING count(*) > 0
"""

UNREGISTERED_CODES = f"""
SELECT office, count(*) AS n_rows, min({day("received_at")}) AS first_day,
       max({day("received_at")}) AS last_day,
       if({NORMALIZED_OFFICE} IN (SELECT office FROM offices), {NORMALIZED_OFFICE}, NULL) AS probably_meant
FROM person_events WHERE office <> '' AND office NOT IN (SELECT office FROM offices)
GROUP BY office
"""

_PROFILED_FIELDS = (
    "name age office email address.street address.city address.postcode grade hired_on notes"
).split()

FIELD_COMPLETENESS = " UNION ALL ".join(f"""
    SELECT '{field}' AS field, count(*) AS n_rows, count(*) FILTER (value IS NULL) AS n_null,
           count(*) FILTER (value = '') AS n_empty,
           count(*) FILTER (regexp_full_match(value, '[ \\t\\r\\n\\x{{A0}}]+')) AS n_blank,
           count(DISTINCT value) AS n_distinct
    FROM (SELECT CAST({field} AS VARCHAR) AS value FROM person_profiles)
    """ for field in _PROFILED_FIELDS)

CHANGED_VERDICTS = f"""
SELECT event_id, if(proposed = '', 'newly_accepted', 'newly_rejected') AS change,
       today || proposed AS causes
FROM (
    SELECT event_id,
           concat_ws(',', if({_NO_OFFICE}, 'office:notEmpty', NULL),
                     if({_NO_AGE}, 'age:notNull', NULL)) AS today,
           concat_ws(',', if({fails("name", "notEmpty")}, 'name:notEmpty', NULL),
                     if(office IS NULL, 'office:notNull', NULL), if({_NO_AGE}, 'age:notNull', NULL),
                     if(event_ts IS NULL, 'event_ts:notNull', NULL)) AS proposed
    FROM person_events
)
WHERE (today = '') <> (proposed = '')
"""

HOURLY_SPIKES = f"""
WITH hours AS (
    SELECT date_trunc('hour', {utc("received_at")}) AS hour_start, count(*) AS n_rows,
           count(*) FILTER (NOT {IS_ACCEPTED}) AS n_rejected
    FROM person_events GROUP BY 1
)
SELECT hour_start, n_rows, n_rejected,
       sum(n_rejected) OVER week / sum(n_rows) OVER week AS baseline_rate,
       coalesce(n_rejected * sum(n_rows) OVER week > 2 * n_rows * sum(n_rejected) OVER week, false)
           AS is_spike
FROM hours
WINDOW week AS (
    ORDER BY hour_start RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING
)
"""

# Fields of each table. A trailing `*` marks a string field.
_FIELDS_BY_TABLE = {
    "person_events": "event_id batch_id received_at event_ts name* age office* corrects_id",
    "person_profiles": "profile_id name* age office* email* address address.street* address.city*"
    " address.postcode* tags grade hired_on fte active notes* dt",
    "offices": "office* city* region* opened_on closed_on",
}

PROPOSED_RULES = " UNION ALL ".join(
    f"""SELECT '{table}' AS source, '{field}' AS field, count(*) AS n_rows,
               count(*) - count({field}) AS n_null,
               count(*) FILTER ({f"{field} = ''" if is_text else "false"}) AS n_empty,
               CASE WHEN {is_text} AND 20 * (n_null + n_empty) <= n_rows THEN 'notEmpty'
                    WHEN 20 * n_null <= n_rows THEN 'notNull' END AS rule
        FROM {table}"""
    for table, fields in _FIELDS_BY_TABLE.items()
    for field, is_text in (
        (name.rstrip("*"), name.endswith("*")) for name in fields.split()
    )
)
