"""DuckDB SQL fragments shared by the job queries. Each table is exposed as a same-named view."""

IS_ACCEPTED = "(coalesce(office, '') <> '' AND age IS NOT NULL)"
CLOSING_TIME = "TIMESTAMP '2024-05-01 00:00:00'"

_ERROR_MESSAGES = {"notNull": "Field is null", "notEmpty": "Field is empty"}


def utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def day(timestamp: str) -> str:
    return f"CAST({utc(timestamp)} AS DATE)"


def fails(field: str, rule: str) -> str:
    return (
        f"({field} IS NULL)" if rule == "notNull" else f"(coalesce({field}, '') = '')"
    )


def any_fails(*checks: tuple[str, str]) -> str:
    return "(" + " OR ".join(fails(*check) for check in checks) + ")"


def errors(*checks: tuple[str, str]) -> str:
    """Return SQL for the error array as a JSON string, which is null if all checks pass."""
    error_exprs = ", ".join(
        f"if({fails(field, rule)}, "
        f"""'{{"field":"{field}","validation":"{rule}","error_message":"{_ERROR_MESSAGES[rule]}"}}', """
        "'null')"
        for field, rule in checks
    )
    return f"CASE WHEN {any_fails(*checks)} THEN '[' || concat_ws(',', {error_exprs}) || ']' END"


def json_text(value: str, key: str) -> str:
    return f"CASE WHEN json_type({value}, '$.{key}') = 'VARCHAR' THEN {value} ->> '$.{key}' END"


def json_integer(value: str, key: str, sql_type: str = "BIGINT") -> str:
    return (
        f"CASE WHEN json_type({value}, '$.{key}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST({value} ->> '$.{key}' AS {sql_type}) END"
    )


def json_type_mismatch(value: str, key: str, typed_expr: str) -> str:
    return f"(coalesce(json_type({value}, '$.{key}'), 'NULL') <> 'NULL' AND ({typed_expr}) IS NULL)"


def person_fields(value: str) -> str:
    """Return SQL selecting `name`, `age`, `office` and `misfit` (type mismatch) from JSON."""
    field_exprs = {
        "name": json_text(value, "name"),
        "age": json_integer(value, "age"),
        "office": json_text(value, "office"),
    }
    mismatch = " OR ".join(
        json_type_mismatch(value, key, sql) for key, sql in field_exprs.items()
    )
    return (
        ", ".join(f"{sql} AS {key}" for key, sql in field_exprs.items())
        + f", ({mismatch}) AS misfit"
    )


WHITESPACE_CHARS = "' ' || chr(9) || chr(13) || chr(10) || chr(160)"

_UPPERCASE_OFFICE = f"translate(trim(office, {WHITESPACE_CHARS}), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
NORMALIZED_OFFICE = (
    f"if({_UPPERCASE_OFFICE} IN ('', 'NULL', 'N/A'), NULL, {_UPPERCASE_OFFICE})"
)

PERSON_ERRORS = errors(("office", "notEmpty"), ("age", "notNull"))

# Defines `files` (each source file with its status), `objects` (the elements of the files that
# are arrays of objects) and `records` (the objects from successfully ingested files).
LANDED_CTE = f"""
WITH sources AS (
    SELECT file_id, landed_at, CASE WHEN json_valid(body) THEN body END AS doc
    FROM person_files
    WHERE ends_with(file_name, '.json') AND NOT contains(file_name, '/')
), elements AS (
    SELECT file_id, position, element, {person_fields("element")}
    FROM (
        SELECT file_id, CAST(generate_subscripts(items, 1) - 1 AS INT) AS position,
               unnest(items) AS element
        FROM (SELECT file_id, json_extract(doc, '$[*]') AS items FROM sources)
    )
), files AS (
    SELECT file_id, landed_at,
           CASE WHEN doc IS NULL THEN 'not_json'
                WHEN json_type(doc) <> 'ARRAY' OR has_non_object THEN 'not_array'
                WHEN has_misfit THEN 'bad_types'
                ELSE 'read' END AS status
    FROM sources LEFT JOIN (
        SELECT file_id, bool_or(json_type(element) IS DISTINCT FROM 'OBJECT') AS has_non_object,
               bool_or(misfit) AS has_misfit
        FROM elements GROUP BY file_id
    ) USING (file_id)
), objects AS (
    SELECT * FROM elements JOIN files USING (file_id) WHERE status IN ('read', 'bad_types')
), records AS (
    SELECT *, {IS_ACCEPTED} AS accepted FROM objects WHERE status = 'read'
)"""

# Defines `decoded`: each message with its parsed person fields and a `well_formed` flag.
DECODED_CTE = f"""
WITH parsed AS (
    SELECT *, {person_fields("doc")}
    FROM (SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS doc FROM topic_messages)
), decoded AS (
    SELECT *, coalesce(json_type(doc) = 'OBJECT' AND NOT misfit, false) AS well_formed FROM parsed
)"""
