"""List folders and read files on executors, driven by a DataFrame of file names.

Spark's built-in readers hold the file listing on the driver, recurse into every subfolder, skip
empty and hidden files, and cannot read a byte range. These tasks use `pyarrow.fs` instead.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowsieve import storage

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = "file_name string, size bigint"

_BYTES_PER_BATCH = 4 << 20
_ROWS_PER_BATCH = 10_000


def is_readable_by_pyarrow(spark: SparkSession, folder: str) -> bool:
    """Return whether `pyarrow.fs`, which ignores the session config, can access the folder."""
    try:
        file_system, root = FileSystem.from_uri(storage.to_arrow_uri(spark, folder))
        return file_system.get_file_info(root).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _map_with_filesystem(
    df: DataFrame, folder: str, func: Callable, schema_ddl: str
) -> DataFrame:
    """Flat-map `func(file_system, root, row)` over the rows of `df`."""
    uri = storage.to_arrow_uri(df.sparkSession, folder)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs_and_root = FileSystem.from_uri(uri)
        buffer = []
        n_bytes = 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            for result in func(*fs_and_root, row):
                buffer.append(result)
                n_bytes += len(result.get("content") or b"")
                if n_bytes >= _BYTES_PER_BATCH or len(buffer) >= _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, n_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def _to_listing_row(file_info: FileInfo) -> dict:
    try:
        return {"file_name": file_info.base_name, "size": file_info.size}
    except UnicodeDecodeError as error:
        # A file with a non-UTF-8 name cannot be opened. List it as empty so it counts as invalid.
        return {"file_name": error.object.decode(errors="backslashreplace"), "size": 0}


def list_child_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the `file_name` and `size` of the files in `folder`, non-recursively."""

    def list_files(file_system: FileSystem, root: str, _: dict) -> Iterator[dict]:
        file_infos = file_system.get_file_info(FileSelector(root))
        return (_to_listing_row(info) for info in file_infos if info.is_file)

    return _map_with_filesystem(
        spark.range(1, numPartitions=1), folder, list_files, LISTING_SCHEMA
    )


def map_files(
    df: DataFrame,
    folder: str,
    func: Callable[[pa.NativeFile, dict], Iterable[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Open each row's `file_name` in `folder` and return the rows yielded by `func(file, row)`.

    The task fails if a file no longer matches the row's `size`, because its splits would be
    inconsistent.
    """

    def process_file(file_system: FileSystem, root: str, row: dict) -> Iterator[dict]:
        path = f"{root}/{row['file_name']}"
        with (
            file_system.open_input_file(path) if row["size"] else pa.BufferReader(b"")
        ) as file:
            if file.size() != row["size"]:
                raise OSError(f"{path} has changed since it was listed")
            yield from func(file, row)

    return _map_with_filesystem(df, folder, process_file, schema_ddl)
