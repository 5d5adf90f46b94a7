"""DuckDB reference queries for the expected output of the validation jobs."""

from rowsieve.jobs.people_sql import (
    IS_ACCEPTED,
    WHITESPACE_CHARS,
    NORMALIZED_OFFICE,
    any_fails,
    day,
    errors,
    fails,
)

_EVENT_CHECKS = (
    ("office", "notNull"),
    ("office", "notEmpty"),
    ("age", "notNull"),
    ("name", "notEmpty"),
)

EVENTS_WITH_BRANCH = f"""
SELECT event_id, name, age, office, if({any_fails(*_EVENT_CHECKS)}, 'ko', 'ok') AS branch,
       {errors(*_EVENT_CHECKS)} AS errors
FROM person_events
"""

FAILED_PROFILE_CHECKS = f"""
SELECT profile_id, slot, field, validation,
       if(validation = 'notNull', 'Field is null', 'Field is empty') AS error_message
FROM person_profiles, LATERAL (VALUES
    (0, 'name', 'notNull', {fails("name", "notNull")}),
    (1, 'name', 'notEmpty', {fails("name", "notEmpty")}),
    (2, 'office', 'notEmpty', {fails("office", "notEmpty")}),
    (3, 'age', 'notNull', {fails("age", "notNull")}),
    (4, 'email', 'notEmpty', {fails("email", "notEmpty")}),
    (5, 'office', 'notEmpty', {fails("office", "notEmpty")})
) checks(slot, field, validation, failed)
WHERE failed
"""

_ADDRESS_CHECKS = (
    ("address", "notNull"),
    ("address.city", "notEmpty"),
    ("address.postcode", "notNull"),
    ("address.postcode", "notEmpty"),
)

INCOMPLETE_ADDRESSES = f"""
SELECT profile_id, address.city AS city, address.postcode AS postcode,
       {errors(*_ADDRESS_CHECKS)} AS errors
FROM person_profiles WHERE {any_fails(*_ADDRESS_CHECKS)}
"""

EMPTY_FIELDS_OF_ANY_TYPE = """
SELECT profile_id, if(failed_fields = '', 'ok', 'ko') AS branch, failed_fields
FROM (
    SELECT profile_id,
           concat_ws(',', if(age IS NULL, 'age', NULL), if(fte IS NULL, 'fte', NULL),
                     if(active IS NULL, 'active', NULL), if(hired_on IS NULL, 'hired_on', NULL),
                     if(tags IS NULL, 'tags', NULL), if(coalesce(notes, '') = '', 'notes', NULL)
           ) AS failed_fields
    FROM person_profiles
)
"""

IMPLAUSIBLE_EVENTS = f"""
SELECT event_id, CAST(len(string_split(failed, ',')) AS INT) AS n_failed, failed
FROM (
    SELECT event_id,
           concat_ws(',',
               if(age IS NOT NULL, NULL, 'age:notNull'),
               if(trim(name, {WHITESPACE_CHARS}) <> '', NULL, 'name:notBlank'),
               if(age BETWEEN 16 AND 100, NULL, 'age:inRange'),
               if(regexp_full_match(office, '[A-Z]{{3}}[0-9]{{3}}'), NULL, 'office:matches'),
               if(event_ts <= received_at, NULL, 'event_ts:notAfter')) AS failed
    FROM person_events
)
WHERE failed <> ''
"""

OFFICE_STATUSES = f"""
SELECT event_id, e.office,
       CASE WHEN coalesce(e.office, '') = '' THEN 'missing'
            WHEN o.office IS NULL THEN 'unknown'
            WHEN {day("received_at")} < opened_on OR {day("received_at")} > closed_on
            THEN 'not_open' ELSE 'ok' END AS status,
       region
FROM person_events e LEFT JOIN offices o ON e.office = o.office AND e.office <> ''
"""

PROFILES_WITH_DUPLICATE_NAMES = """
SELECT profile_id, name, min(profile_id) OVER same_name AS kept_profile_id,
       count(*) OVER same_name AS n_sharing
FROM person_profiles WHERE name <> ''
WINDOW same_name AS (PARTITION BY name)
QUALIFY profile_id <> kept_profile_id
"""

NORMALIZED_OFFICES = f"""
WITH cleaned AS (SELECT *, {NORMALIZED_OFFICE} AS clean_office FROM person_events)
SELECT event_id, office AS raw_office, clean_office, {IS_ACCEPTED} AS accepted_before,
       clean_office IS NOT NULL AND age IS NOT NULL AS accepted_after
FROM cleaned WHERE office IS DISTINCT FROM clean_office
"""

FIRST_ROWS_PER_BRANCH = f"""
SELECT branch, CAST(row_number() OVER (PARTITION BY branch ORDER BY event_id) AS INT) AS position,
       event_id, name, age, office, count(*) OVER (PARTITION BY branch) AS branch_rows
FROM (SELECT *, if({IS_ACCEPTED}, 'ok', 'ko') AS branch FROM person_events)
QUALIFY position <= 20
"""
