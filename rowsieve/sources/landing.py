"""List, read and write files in landing folders.

A folder's *source files* are its direct children whose name ends in `.json` (case-sensitive).
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve import storage
from rowsieve.errors import WiringError
from rowsieve.frames import create_report_df, union_all
from rowsieve.functions.json_values import WHOLE_TEXT_BYTES
from rowsieve.sources.file_tasks import (
    LISTING_SCHEMA,
    list_child_files,
    map_files,
    is_readable_by_pyarrow,
)
from rowsieve.sources.splitting import split_files
from rowsieve.storage import Workspace

_SUFFIX = ".json"
_CONTENT_SCHEMA = "file_name string, content binary"

# By default, a file stream skips incoming files dated more than a week before the newest file.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}

_BYTES_PER_TASK = 128 * 1024 * 1024
_FILES_PER_TASK = 1000

# Separates the `file_id` from the sender-supplied name in a landed file name.
_ID_SEPARATOR = "~"


def is_source_file(file_name: Column) -> Column:
    """Return whether `file_name`, relative to the landing folder, is a source file."""
    return file_name.endswith(_SUFFIX) & ~file_name.contains("/")


def normalize_landing_path(path: str) -> str:
    """Normalize a source path to its folder, dropping a trailing `/*` that would add subfolders."""
    return path.removesuffix("/*").rstrip("/") or "/"


def estimate_num_tasks(spark: SparkSession, n_bytes: int, n_files: int = 0) -> int:
    """Estimate the number of tasks needed to read `n_bytes` across `n_files`.

    Spark assumes an open cost of several megabytes per file, so small files lead to many tiny
    tasks and output files. This estimate uses the actual size and file count instead.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_bytes / _BYTES_PER_TASK),
        math.ceil(n_files / _FILES_PER_TASK),
    )


def list_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the `file_name` and `size` of each source file.

    The listing runs on an executor unless the folder is only accessible through Hadoop.
    """
    if is_readable_by_pyarrow(spark, folder):
        return list_child_files(spark, folder).filter(
            is_source_file(F.col("file_name"))
        )
    return create_report_df(
        spark, storage.find_files(spark, folder, f"*{_SUFFIX}"), LISTING_SCHEMA
    )


class LandingZone:
    """A snapshot of a folder's source files, listed once and materialized as `manifest`.

    One task lists the folder's direct children, and the manifest is then partitioned across reader
    tasks. Every action therefore sees the same files, and only totals are collected to the driver.
    `path` may also be a single file, and a supplied `listing` is used instead of listing the folder.
    Files larger than `split_above` bytes are read in splits.

    A folder that requires Hadoop or the session config is listed on the driver and read with
    Spark's built-in reader, without splitting files across tasks. The results are the same.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        split_above: int = WHOLE_TEXT_BYTES,
        listing: DataFrame | None = None,
    ):
        self.spark = spark
        self.folder = normalize_landing_path(path)
        self.split_above = split_above
        if not storage.exists(spark, self.folder):
            raise WiringError(f"the landing folder {self.folder} does not exist")
        if not storage.is_folder(spark, self.folder):
            self.folder, _, name = storage.qualify_path(spark, self.folder).rpartition(
                "/"
            )
            listing = create_report_df(
                spark, [(name, storage.size_in_bytes(spark, path))], LISTING_SCHEMA
            )
        self._is_direct = is_readable_by_pyarrow(spark, self.folder)
        listing = list_source_files(spark, self.folder) if listing is None else listing
        is_large = F.col("size") > split_above
        self.manifest, self.totals = Workspace(spark, "listing").save_measuring(
            listing.filter(is_source_file(F.col("file_name"))),
            "manifest",
            F.count("*").alias("n_files"),
            F.zeroifnull(F.sum(F.when(~is_large, F.col("size")))).alias("small_bytes"),
            F.zeroifnull(F.sum(F.when(is_large, F.col("size")))).alias("large_bytes"),
        )

    def bodies(self) -> DataFrame:
        """Return the `file_name` and `body` of each file or split, for `json_files.parse_files`."""
        return decode_file_contents(
            self._read_in_tasks() if self._is_direct else self._read_by_spark()
        )

    def _read_in_tasks(self) -> DataFrame:
        n_tasks = estimate_num_tasks(
            self.spark, self.totals["small_bytes"], self.totals["n_files"]
        )
        small_files = self.manifest.filter(F.col("size") <= self.split_above)
        unsplit_df = map_files(
            small_files.repartition(
                min(n_tasks, self.totals["n_files"] or 1), "file_name"
            ),
            self.folder,
            lambda file, row: [row | {"content": file.read()}],
            _CONTENT_SCHEMA,
        )
        if not self.totals["large_bytes"]:
            return unsplit_df
        large_files = self.manifest.filter(F.col("size") > self.split_above)
        n_tasks = estimate_num_tasks(self.spark, self.totals["large_bytes"])
        splits_df = split_files(
            large_files, self.folder, self.split_above // 8 + 1, n_tasks
        )
        return union_all([unsplit_df, splits_df])

    def _read_by_spark(self) -> DataFrame:
        patterns, driver_rows = [], []
        for name, size in self.manifest.toLocalIterator():
            path = storage.join(self.folder, name)
            # Spark's reader skips empty and hidden files, so read those on the driver.
            if size and not name.startswith((".", "_")):
                patterns.append(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path))
            else:
                driver_rows.append((name, storage.read_bytes(self.spark, path)))
        dfs = [create_report_df(self.spark, driver_rows, _CONTENT_SCHEMA)]
        if patterns:
            encoded_name = F.substring_index("_metadata.file_path", "/", -1)
            name = F.url_decode(F.regexp_replace(encoded_name, "[+]", "%2B")).alias(
                "file_name"
            )
            dfs.append(
                self.spark.read.load(patterns, "binaryFile").select(name, "content")
            )
        return union_all(dfs)


def decode_file_contents(files: DataFrame) -> DataFrame:
    """Replace binary `content` with a string `body`, which is null if it is not valid UTF-8."""
    body = F.try_validate_utf8(F.col("content").cast("string"))
    return files.withColumn("body", body).drop("content")


def land_files(deliveries: DataFrame, folder: str) -> None:
    """Write each row of `file_id`, `file_name` and `body` as a file under `folder`.

    Sender-supplied names are untrusted, so each is prefixed with its `file_id` and sanitized,
    keeping the subfolder and extension. This prevents name collisions, path traversal and files
    hidden by a leading `_` or `.`.

    Writes are atomic and idempotent: a retried task writes the same bytes to the same names.
    """
    spark = deliveries.sparkSession
    storage.make_folder(spark, folder)
    uri = storage.to_arrow_uri(spark, folder)

    def write_partition(batches):
        import posixpath
        import uuid

        from pyarrow.fs import FileSystem

        file_system, root = FileSystem.from_uri(uri)
        temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
        created_subfolders = {""}
        for batch in batches:
            for name, body in zip(batch["name"].to_pylist(), batch["body"]):
                if (subfolder := posixpath.dirname(name)) not in created_subfolders:
                    file_system.create_dir(f"{root}/{subfolder}")
                    created_subfolders.add(subfolder)
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(body.as_buffer())
                file_system.move(temp_path, f"{root}/{name}")
        return iter(())

    files = deliveries.select(landed_file_name().alias("name"), "body")
    files.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()


def landed_file_name() -> Column:
    """Build the sanitized name that `land_files` uses for a row's `file_id` and `file_name`."""
    subfolder = F.regexp_extract("file_name", r"(?s)\A.*/", 0)
    subfolder = F.regexp_replace(F.right(subfolder, F.lit(100)), "[^A-Za-z0-9/-]", "-")
    subfolder = F.regexp_replace(subfolder, "(?<![^/])/", "-/")
    name = F.right(F.substring_index("file_name", "/", -1), F.lit(100))
    name = F.regexp_replace(name, "[^A-Za-z0-9._-]", "-")
    return F.concat(
        subfolder, F.col("file_id").cast("string"), F.lit(_ID_SEPARATOR), name
    )


def extract_file_id(file_name: Column | str) -> Column:
    """Extract the `file_id` from the name of a file written by `land_files`."""
    return F.substring_index(file_name, _ID_SEPARATOR, 1).try_cast("bigint")
