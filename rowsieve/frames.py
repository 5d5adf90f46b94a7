"""Small DataFrame helpers shared across the library."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def quote(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def create_report_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame that summarizes a run, for example with one row per sink."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def with_column_evaluated_once(table: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated exactly once per row.

    The optimizer inlines a regular column's expression into every filter that references it, which
    would parse the same text several times. Wrapping the expression in a generator prevents this.
    """
    return table.select("*", F.explode(F.array(expr)).alias(name))


@contextmanager
def cached(table: DataFrame, enabled: bool = True) -> Iterator[DataFrame]:
    """Persist `table` within the context. Partitions lost with an executor are recomputed."""
    if not enabled or table.storageLevel != StorageLevel.NONE:
        yield table
        return
    table.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield table
    finally:
        table.unpersist()


def run_in_parallel(
    spark: SparkSession,
    action: Callable,
    arg_tuples: Iterable[Sequence],
    max_jobs: int = 4,
) -> list:
    """Call `action` on each argument tuple, running the resulting Spark jobs concurrently.

    Intended for independent writes, where straggler tasks and commits would otherwise leave the
    cluster idle. The first exception is raised after all calls finish. With `max_jobs=1`, the calls
    run sequentially and stop at the first failure.
    """
    if max_jobs == 1:
        return [action(*args) for args in arg_tuples]

    def run_with_session(*args):
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return action(*args)

    with ThreadPoolExecutor(max_jobs) as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = [
            pool.submit(wrap_target(run_with_session), *args) for args in arg_tuples
        ]
    return [future.result() for future in futures]
