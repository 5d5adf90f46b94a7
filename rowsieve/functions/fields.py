"""Find the column that a dotted field name such as `address.city` stands for."""

from __future__ import annotations

import difflib
import operator
import re
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructType

from rowsieve.errors import WiringError
from rowsieve.frames import quote

_PATH_SEGMENT = r"`(?:[^`]|``)*`|[^.`]+"
_PATH_PATTERN = re.compile(rf"(?:{_PATH_SEGMENT})(?:\.(?:{_PATH_SEGMENT}))*")


class Field(NamedTuple):
    value: Column
    data_type: DataType


def unknown_name_error(kind: str, name: str, known_names: Iterable[str]) -> WiringError:
    """Build the error for an unknown name, suggesting the closest match if there is one."""
    by_lower_case = {candidate.lower(): candidate for candidate in known_names}
    matches = difflib.get_close_matches(name.lower(), by_lower_case, n=1)
    hint = f"; did you mean {by_lower_case[matches[0]]!r}?" if matches else ""
    return WiringError(f"unknown {kind} {name!r}{hint}")


def field_steps(name: str) -> list[str]:
    """Split a dotted field path into unquoted segments."""
    return [
        segment[1:-1].replace("``", "`") if segment.startswith("`") else segment
        for segment in re.findall(_PATH_SEGMENT, name)
    ]


def find_field(schema: StructType, name: str, parent: Column | None = None) -> Field:
    """Resolve `name` case-sensitively against the `schema` of a DataFrame or the struct `parent`.

    Dots access struct fields and string-keyed map entries. Use backticks to escape a literal dot.
    """
    if not _PATH_PATTERN.fullmatch(name):
        raise unknown_name_error("field", name, schema.names)
    segments = field_steps(name)
    data_type: DataType = schema
    for segment in segments:
        if isinstance(data_type, StructType) and segment in data_type.names:
            data_type = data_type[segment].dataType
        elif isinstance(data_type, MapType) and isinstance(
            data_type.keyType, StringType
        ):
            data_type = data_type.valueType
        else:
            raise unknown_name_error("field", name, field_names(schema))
    if parent is not None:
        return Field(reduce(operator.getitem, segments, parent), data_type)
    return Field(F.col(".".join(map(quote, segments))), data_type)


def field_names(schema: StructType, prefix: str = "") -> Iterator[str]:
    """Yield every field path in `schema`, including nested ones, in `find_field` syntax."""
    for field in schema:
        name = prefix + (
            field.name if re.fullmatch("[^.`]+", field.name) else quote(field.name)
        )
        yield name
        if isinstance(field.dataType, StructType):
            yield from field_names(field.dataType, f"{name}.")
