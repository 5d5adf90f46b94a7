"""Canonicalize JSON objects so that equivalent objects can be compared by hash.

Whitespace, escaping, key order and null-valued keys are ignored at every depth. For duplicate keys,
the last value is used. Numbers are compared by exact value, and array order is significant.

Spark's serialization of a parsed value is already canonical, except for null-valued keys. A Python
UDF produces the same form for the few objects that contain wrapped values (see `json_text`).
"""

from __future__ import annotations

import json
import re
import sys
from decimal import MAX_EMAX, MAX_PREC, Context, Decimal

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from rowsieve.functions.json_text import (
    LONGEST_NUMBER,
    MARKER,
    STRING_PATTERN,
    TOKEN_PATTERN,
    vectorize_skipping_nulls,
)
from rowsieve.functions.json_values import unwrap_json

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NUMBER_PATTERN = re.compile(r"(-?)(\d+)\.?(\d*)(?:[eE]([+-]?\d+))?")
_ESCAPE_OR_SURROGATE_PATTERN = re.compile(r"\\u(....)|\\.|([\ud800-\udfff])")

# Matches null-valued entries with their leading comma, or trailing comma at the start of an object.
# String literals are captured whole so that their contents are left unchanged.
_NULL_ENTRY_PATTERN = (
    rf"(\{{)(?:{STRING_PATTERN}:null,?)++|,{STRING_PATTERN}:null|({STRING_PATTERN})"
)


def _canonicalize_number(token: str) -> str:
    sign, int_part, fraction, exponent = _NUMBER_PATTERN.fullmatch(token).groups("0")
    trimmed = (int_part + fraction).rstrip("0")
    if not (digits := trimmed.lstrip("0")):
        return "0"
    power = Context(MAX_PREC, Emax=MAX_EMAX).add(
        Decimal(exponent), len(int_part) - len(trimmed)
    )
    scientific = f"{sign}{digits}e{power}"
    return (
        f"{Decimal(scientific):f}" if power.copy_abs() <= LONGEST_NUMBER else scientific
    )


def _canonicalize_string(text: str) -> str:
    def normalize_escape(match: re.Match) -> str:
        hex_code = match[1] or match[2] and f"{ord(match[2]):x}"
        return f"\\u{hex_code.upper()}" if hex_code else match[0]

    return _ESCAPE_OR_SURROGATE_PATTERN.sub(
        normalize_escape, json.dumps(text, ensure_ascii=False)
    )


def _canonicalize_object(keys_and_values: list[str]) -> str:
    entries = dict(zip(keys_and_values[::2], keys_and_values[1::2], strict=True))
    sorted_keys = sorted(
        entries, key=lambda key: json.loads(key).encode("utf-16-be", "surrogatepass")
    )
    return (
        "{"
        + ",".join(f"{k}:{entries[k]}" for k in sorted_keys if entries[k] != "null")
        + "}"
    )


def canonical_text(value: str) -> str:
    """Return the canonical form of `value`, which must be valid JSON."""
    stack: list[list[str]] = [[]]
    for token in TOKEN_PATTERN.findall(value):
        if token in ("[", "{"):
            stack.append([])
        elif token in ("]", "}"):
            items = stack.pop()
            stack[-1].append(
                _canonicalize_object(items) if token == "}" else f"[{','.join(items)}]"
            )
        elif token[0] == '"':
            stack[-1].append(_canonicalize_string(json.loads(token)))
        elif token not in (",", ":"):
            stack[-1].append(
                _canonicalize_number(token) if token[-1].isdigit() else token
            )
    return stack[0][0]


def content_digest(json_col: Column) -> Column:
    """Return the SHA-256 of the canonical form, given `to_json` of a losslessly parsed value."""
    canonicalize_udf = F.arrow_udf(
        vectorize_skipping_nulls(canonical_text, pa.string()), "string"
    )
    canonicalized = canonicalize_udf(
        F.when(json_col.contains(MARKER), unwrap_json(json_col))
    )
    without_nulls = F.when(
        json_col.contains(":null"),
        F.regexp_replace(json_col, _NULL_ENTRY_PATTERN, "$1$2"),
    )
    return F.sha2(F.coalesce(canonicalized, without_nulls, json_col), 256)
