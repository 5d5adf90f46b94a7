"""Helpers for comparing results and inspecting query plans."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(f"set TEST_DATA_DIR to the folder that holds {scale}")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def _to_comparable(value):
    if isinstance(value, datetime) and value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    if isinstance(value, float):
        return round(value, 12)
    if isinstance(value, dict):
        return tuple(map(_to_comparable, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_comparable, value))
    return value


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of tuples, with timestamps in UTC and nested values as tuples."""
    if isinstance(rows, DataFrame):
        rows = records(rows)
    return Counter(map(_to_comparable, rows))


def records(table: DataFrame) -> list[dict]:
    return table.toArrow().to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def _normalize_type(data_type: pa.DataType) -> str:
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_equals_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    actual_rows = to_multiset(actual.to_pylist())
    expected_rows = to_multiset(expected.to_pylist())
    extra = list((actual_rows - expected_rows).items())[:3]
    missing = list((expected_rows - actual_rows).items())[:3]
    assert not extra and not missing, f"surplus {extra}, missing {missing}"


def physical_plan(table: DataFrame) -> str:
    return table._jdf.queryExecution().executedPlan().toString()


def assert_distributed(table: DataFrame) -> None:
    """Assert that the physical plan avoids operators that scale poorly.

    Rejects Cartesian products, nested loop joins, row-at-a-time Python UDFs and
    single-partition sorts, such as those of unpartitioned windows.
    """
    plan = physical_plan(table)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan), plan
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan), plan


def total_shuffle_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session's tasks so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def lines_in(folder: Path) -> list[str]:
    """Return the sorted, non-empty lines of all part files under `folder`, recursively."""
    texts = (path.read_text("utf-8") for path in folder.rglob("part-*"))
    return sorted(line for text in texts for line in text.split("\n") if line)
