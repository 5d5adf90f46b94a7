"""DuckDB SQL queries for the expected output of the nonstandard-source ingestion jobs."""

from rowsieve.jobs.people_sql import LANDED_CTE, json_integer, json_text

_ALIASES = {
    "name": ("nombre", "Name"),
    "age": ("edad",),
    "office": ("oficina", "Office", "OFICINA", "sede"),
}


def _usable_value_sql(field: str, key: str) -> str:
    if field == "age":
        return json_integer("element", key)
    return f"nullif({json_text('element', key)}, '')"


def _resolve_alias_sql(field: str) -> str:
    exprs = {key: _usable_value_sql(field, key) for key in (field, *_ALIASES[field])}
    when_clauses = " ".join(
        f"WHEN ({expr}) IS NOT NULL THEN '{key}'" for key, expr in exprs.items()
    )
    return (
        f"coalesce({', '.join(exprs.values())}, {field}) AS new_{field},"
        f" nullif(CASE {when_clauses} END, '{field}') AS {field}_alias"
    )


RECORDS_WITH_RESOLVED_ALIASES = f"""{LANDED_CTE.replace("FROM person_files", "FROM partner_files")}
SELECT file_id, position, new_name AS name, new_age AS age, new_office AS office,
       concat_ws(',', name_alias, age_alias, office_alias) AS mapped,
       CASE WHEN accepted THEN 'accepted'
            WHEN new_office <> '' AND new_age IS NOT NULL THEN 'released'
            ELSE 'rejected' END AS outcome
FROM (SELECT file_id, position, accepted, {", ".join(map(_resolve_alias_sql, _ALIASES))} FROM records)
"""
