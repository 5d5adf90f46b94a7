"""Split a large JSON file so that multiple tasks can parse it in place.

A task that starts in the middle of a file does not know its nesting depth or whether it is inside
a string. Each byte range is therefore first scanned in parallel for both cases: starting outside
and inside a string. Running totals over the scan results then determine which case applies, and
so locate the commas between top-level elements. The splits between those commas are all valid if
and only if the file is.

Only scan results and offsets are shuffled or stored. Each split is read from the source file.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsieve.sources.file_tasks import map_files
from rowsieve.storage import Workspace

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WHITESPACE = b" \t\r\n"
_ESCAPE = re.compile(rb"\\.", re.DOTALL)
_EMPTY_CONTAINER = re.compile(rb"\s*[\[{]\s*[\]}]\s*")
_NON_STRUCTURAL_BYTES = bytes(byte for byte in range(256) if byte not in b'"[]{},')
_DEPTH_DELTAS = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)

# For each starting state: the net depth change, plus the depth, first offset and count of the
# shallowest commas.
_STRUCTURE_FIELDS = (
    "change: bigint, comma_depth: bigint, comma_at: bigint, n_commas: bigint"
)
_RANGE_SCAN_SCHEMA = (
    "file_name string, size bigint, start bigint, opens_object boolean, n_quotes bigint,"
    f" outlines array<struct<{_STRUCTURE_FIELDS}>>"
)


def split_files(
    files_df: DataFrame, folder: str, range_bytes: int, n_tasks: int
) -> DataFrame:
    """Read files in `folder` as splits of about `range_bytes`.

    `files_df` lists each `file_name` and `size`. Each output row has the `file_name`, the split's
    `start` offset, the number of preceding elements as `n_before`, and its `content` wrapped in the
    brackets of the file's top-level value. The content is null where invalid JSON is detected.
    """
    ranges_df = files_df.selectExpr(
        "file_name", "size", f"explode(sequence(0L, size - 1, {range_bytes}L)) AS start"
    )
    scanned_df = map_files(
        ranges_df.repartition(n_tasks, "file_name", "start"),
        folder,
        lambda file, row: _scan_range(file, row, range_bytes),
        _RANGE_SCAN_SCHEMA,
    )
    bounds_df = Workspace(files_df.sparkSession, "large-files").save(
        _compute_split_bounds(scanned_df), "spans"
    )
    return map_files(
        bounds_df.repartition(n_tasks, "file_name", "start"),
        folder,
        _read_split,
        "file_name string, start bigint, n_before bigint, content binary",
    )


def _compute_split_bounds(scanned_df: DataFrame) -> DataFrame:
    """Compute the `start` and `stop` offsets of each split.

    A file with unbalanced quotes or brackets yields a single split with a null `stop`.
    """
    file_window = Window.partitionBy("file_name")
    ordered_window = file_window.orderBy("start")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    in_string = (F.zeroifnull(F.sum("n_quotes").over(preceding_window)) % 2).cast("int")
    depth = F.zeroifnull(F.sum("outline.change").over(preceding_window)) + F.col(
        "outline.comma_depth"
    )
    n_quotes, final_depth = (
        F.sum(name).over(file_window) for name in ("n_quotes", "outline.change")
    )
    starts_with_brace = F.expr("min_by(opens_object, nvl2(opens_object, start, NULL))")
    resolved_df = scanned_df.withColumn(
        "outline", F.col("outlines")[in_string]
    ).withColumns(
        {
            "after_cut": F.when(depth == 1, F.expr("start + outline.comma_at + 1")),
            "n_commas": F.when(depth == 1, F.col("outline.n_commas")),
            "is_balanced": (n_quotes % 2 == 0) & (final_depth == 0),
            "is_object": starts_with_brace.over(file_window),
        }
    )
    starts = F.expr("array(if(start = 0, 0L, NULL), if(is_balanced, after_cut, NULL))")
    stop = F.when(
        F.col("is_balanced"),
        F.coalesce(F.lead("start").over(ordered_window) - 1, "size"),
    )
    return (
        resolved_df.withColumn(
            "n_earlier", F.zeroifnull(F.sum("n_commas").over(preceding_window))
        )
        .withColumn("start", F.explode(F.array_compact(starts)))
        .withColumns(
            {"stop": stop, "n_before": F.expr("if(start = 0, 0, n_earlier + 1)")}
        )
        .select("file_name", "size", "is_object", "start", "stop", "n_before")
    )


def scan_structure(data: bytes) -> tuple[int, list[dict]]:
    """Return the number of unescaped quotes in `data` and two summaries of its structure.

    The first summary assumes that `data` starts outside a string, the second inside one.
    """
    data = _ESCAPE.sub(b"__", data)
    comma_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(","))
    tokens = np.frombuffer(data.translate(None, _NON_STRUCTURAL_BYTES), np.uint8)
    is_quote = tokens == ord('"')
    is_comma = tokens == ord(",")
    depth_deltas = _DEPTH_DELTAS[tokens]
    quote_parity = np.logical_xor.accumulate(is_quote)
    summaries = []
    for starts_in_string in (False, True):
        outside_string = quote_parity == starts_in_string
        depths = np.cumsum(depth_deltas * outside_string, dtype=np.int32)
        summary = {"change": int(depths[-1]) if len(depths) else 0}
        if len(comma_depths := depths[is_comma & outside_string]):
            min_index = np.argmin(comma_depths)
            offset = comma_offsets[outside_string[is_comma]][min_index]
            summary |= {
                "comma_depth": int(comma_depths[min_index]),
                "comma_at": int(offset),
            }
            summary["n_commas"] = int(
                np.count_nonzero(comma_depths == comma_depths[min_index])
            )
        summaries.append(summary)
    return int(np.count_nonzero(is_quote)), summaries


def _is_escaped(file: pa.NativeFile, offset: int) -> bool:
    """Return whether an odd number of backslashes immediately precedes `offset`."""
    lookback = 16
    while True:
        preceding = file.read_at(min(lookback, offset), max(offset - lookback, 0))
        if (stripped := preceding.rstrip(b"\\")) or lookback >= offset:
            return (len(preceding) - len(stripped)) % 2 == 1
        lookback *= 16


def _scan_range(file: pa.NativeFile, row: dict, range_bytes: int) -> Iterator[dict]:
    data = file.read_at(min(range_bytes, row["size"] - row["start"]), row["start"])
    first_byte = data.lstrip(_WHITESPACE)[:1]
    n_quotes, summaries = scan_structure(
        b"_" + data[1:] if _is_escaped(file, row["start"]) else data
    )
    opens_object = first_byte == b"{" if first_byte else None
    yield row | {
        "opens_object": opens_object,
        "n_quotes": n_quotes,
        "outlines": summaries,
    }


def _read_split(file: pa.NativeFile, row: dict) -> Iterator[dict]:
    start = row["start"]
    stop = row["stop"]
    content = None
    if stop is not None:
        open_bracket, close_bracket = (b"{", b"}") if row["is_object"] else (b"[", b"]")
        added_brackets = open_bracket * (start > 0), close_bracket * (
            stop < row["size"]
        )
        content = file.read_at(stop - start, start).join(added_brackets)
        # An empty split is valid JSON on its own, but means the source file has an extra comma.
        if any(added_brackets) and _EMPTY_CONTAINER.fullmatch(content):
            content = None
    yield row | {"content": content}
