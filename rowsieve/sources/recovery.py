"""Recover records from JSON files that are truncated or are not a single array of objects."""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from rowsieve.functions import json_values
from rowsieve.functions.json_text import WHITESPACE_PATTERN, JsonScanner, in_pieces
from rowsieve.sources.json_arrays import STATUS_READ, audit_files, raw_elements

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ARRAY_START = re.compile(r"[ \t\r\n]*\[")

# Suffixes that could complete a truncated token: none, the end of a number, escape or string,
# or the rest of true, false or null.
_TOKEN_ENDINGS = (
    "",
    "0",
    'n"',
    '0000"',
    "rue",
    "ue",
    "e",
    "alse",
    "lse",
    "se",
    "ull",
    "ll",
    "l",
)


def repair_truncated_array(text: str) -> str | None:
    """If `text` is a truncated JSON array, return an array of its complete elements, else None."""
    array_start = _ARRAY_START.match(text)
    if not array_start:
        return None
    scanner = JsonScanner()
    valid_end = start = array_start.end()
    while True:
        try:
            end = scanner.value_end(text, WHITESPACE_PATTERN.match(text, start).end())
        except ValueError:
            break
        valid_end = end
        next_pos = WHITESPACE_PATTERN.match(text, end).end()
        if not text.startswith(",", next_pos):
            break
        start = next_pos + 1
    # Use a placeholder element to validate the remainder without rescanning the valid prefix.
    remainder = ("[" if start == array_start.end() else "[0,") + text[start:]
    if any(
        _fails_only_at_end(scanner, remainder + suffix) for suffix in _TOKEN_ENDINGS
    ):
        return text[:valid_end] + "]"
    return None


def _fails_only_at_end(scanner: JsonScanner, text: str) -> bool:
    try:
        scanner.value_end(text)
    except json.JSONDecodeError as error:
        return error.pos == len(text)
    except ValueError:
        pass
    return False


def _is_json_object(line: str) -> bool:
    return (
        line.startswith("{", WHITESPACE_PATTERN.match(line).end())
        and in_pieces(line, 0) is not None
    )


def _recover_text(text: str | None) -> tuple[str | None, str | None]:
    """Return the layout of malformed JSON text and a JSON array of its recoverable elements."""
    if text is None:
        return None, None
    if repaired := repair_truncated_array(text):
        return "truncated", repaired
    objects = filter(_is_json_object, text.split("\n"))
    return "lines", f"[{','.join(objects)}]"


def _recover_text_udf(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(
        map(_recover_text, texts), columns=["layout", "array"], dtype=object
    )


def recover_records(
    files_df: DataFrame, schema: StructType, keep: Sequence[str]
) -> DataFrame:
    """Return one row per object recovered from files that are not a single JSON array of objects.

    The result has the `keep` columns, `layout`, `position` among the file's recovered objects, and
    the fields of `schema`, which are null on a type mismatch. The layout is the first that applies:

    - `mixed_array`: a complete array; yields the elements that are objects
    - `object`: a single object; yields that object
    - `truncated`: a truncated array; yields the complete objects before the truncation
    - `lines`: anything else; yields each line that is a valid JSON object

    The Python UDF only receives the text of files that are not valid JSON, and only extracts their
    complete elements or lines.
    """
    variant_schema = json_values.to_variant_schema(schema)
    document, text = F.col("document"), F.col("_text")
    audited_df = audit_files(files_df.withColumn("_text", F.col("body")))
    unreadable_df = audited_df.where(F.col("status") != STATUS_READ)
    recover_udf = F.pandas_udf(_recover_text_udf, "layout string, array string")
    recovered_df = unreadable_df.withColumn(
        "_saved", recover_udf(F.when(document.isNull(), text))
    )
    recovered_df = json_values.with_parsed_json(
        recovered_df, "_salvaged", "_saved.array"
    )
    elements = raw_elements(schema)
    single_object = json_values.cast_document(document, variant_schema)
    layout = F.when(elements.isNotNull(), "mixed_array").when(
        single_object.isNotNull(), "object"
    )
    recovered_df = recovered_df.withColumn(
        "layout", layout.otherwise(F.col("_saved.layout"))
    )
    recovered_elements = json_values.cast_document(
        F.col("_salvaged"), ArrayType(variant_schema)
    )
    objects = F.coalesce(elements, recovered_elements, F.array(single_object))

    records_df = recovered_df.select(
        *keep,
        "layout",
        F.posexplode(F.array_compact(objects)).alias("position", "_record"),
    )
    record = F.col("_record")
    fields = [
        json_values.strict_cast(record[f.name], f.dataType).alias(f.name)
        for f in schema
    ]
    return records_df.select(*keep, "layout", "position", *fields)
