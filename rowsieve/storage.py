"""Path and small-file utilities for any file system Spark is configured for (HDFS, S3, local)."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rowsieve.errors import RowsieveError

log = logging.getLogger(__name__)

_SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*:/")

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _to_jvm_sequence(spark: SparkSession, array):
    """Wrap a JVM array in a Scala sequence to avoid fetching it into Python element by element."""
    return getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        array
    )


def join(folder: str, *names: str) -> str:
    return "/".join([folder.rstrip("/"), *names])


def is_absolute(path: str) -> bool:
    return path.startswith("/") or bool(_SCHEME.match(path))


def resolve_path(path: str, root: str | None) -> str:
    """Resolve a relative path against `root`. Absolute paths and URIs are returned unchanged."""
    return path if root is None or is_absolute(path) else join(root, path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, and with `.` and `..` segments resolved."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the qualified path as a percent-encoded URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a `pyarrow.fs` URI, for Python tasks that open files directly."""
    return re.sub("^s3a:", "s3:", to_uri(spark, path))


def contains(parent: str, child: str) -> bool:
    """Return whether the qualified path `child` equals `parent` or is nested under it."""
    return join(child, "").startswith(join(parent, ""))


def paths_overlap(first: str, second: str) -> bool:
    return contains(first, second) or contains(second, first)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names in a folder of bookkeeping size; none if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = _to_jvm_sequence(spark, paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)


def find_files(spark: SparkSession, folder: str, pattern: str) -> list[tuple[str, int]]:
    """Return the name and size of each file directly in `folder` that matches glob `pattern`."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    name_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    statuses = fs.listStatus(hadoop_path, name_filter)
    return [
        (status.getPath().getName(), status.getLen())
        for status in statuses
        if status.isFile()
    ]


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or folder within one file system. The destination must not exist."""
    (fs, src_path), (_, dst_path) = _get_fs_and_path(spark, source), _get_fs_and_path(
        spark, destination
    )
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise RowsieveError(f"could not rename {source} to {destination}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a spec or a progress marker."""
    return read_bytes(spark, path).decode("utf-8")


def create_text(spark: SparkSession, path: str, text: str) -> None:
    create_file(spark, path, [text.encode()])


def create_file(spark: SparkSession, path: str, parts: Iterable[bytes]) -> None:
    """Create a file atomically by renaming a temporary file. The path must not already exist."""
    folder, _, name = path.rpartition("/")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(spark, join(folder, f".{name}.{uuid.uuid4().hex}"))
    stream = fs.create(temp_path, False)
    try:
        for part in parts:
            stream.write(bytearray(part))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise RowsieveError(f"could not create {path}; is another run writing there?")


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: the session's `spark.checkpoint.dir`.

    A local session without that setting gets a temporary folder. A cluster session does not,
    because whatever one machine keeps on its own disk is lost with it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RowsieveError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir("file://" + tempfile.mkdtemp(prefix="rowsieve-"))
    return sc.getCheckpointDir()


@contextmanager
def workspaces_removed_by(cleanup: ExitStack) -> Iterator[None]:
    """Register workspaces that this thread creates within the block for removal by `cleanup`."""
    token = _cleanup.set(cleanup)
    try:
        yield
    finally:
        _cleanup.reset(token)


class Workspace:
    """A unique folder for the outputs and intermediate tables of a single run.

    It is located under `within`, which defaults to the shared folder.
    """

    def __init__(self, spark: SparkSession, label: str, within: str | None = None):
        name = f"{label}-{uuid.uuid4().hex[:12]}"
        self.spark = spark
        self.root = qualify_path(spark, join(within or get_shared_folder(spark), name))
        log.info("%s writes under %s", label, self.root)
        if cleanup := _cleanup.get():
            cleanup.callback(self.remove)

    def path(self, *names: str) -> str:
        return join(self.root, *names)

    def save(self, table: DataFrame, name: str, **write_options) -> DataFrame:
        """Materialize `table` and read it back, so it is computed once and survives executor loss.

        `write_options`, such as `partitionBy` or `compression`, are passed to the Parquet writer.
        """
        table.write.parquet(self.path(name), **write_options)
        return self.spark.read.schema(table.schema).parquet(self.path(name))

    def save_measuring(
        self, table: DataFrame, name: str, *metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like `save`, but also return the `metrics` observed during the write."""
        observation = Observation()
        saved_df = self.save(table.observe(observation, *metrics), name)
        return saved_df, observation.get

    def empty(self, name: str) -> str:
        """Clear or create the subfolder `name` and return its path."""
        folder = qualify_path(self.spark, self.path(name))
        if contains(folder, self.root) or not contains(self.root, folder):
            raise ValueError(f"{name!r} is not a subfolder of the workspace")
        fs, hadoop_path = _get_fs_and_path(self.spark, folder)
        fs.delete(hadoop_path, True)
        fs.mkdirs(hadoop_path)
        return folder

    def remove(self) -> None:
        """Recursively delete the workspace folder."""
        fs, hadoop_path = _get_fs_and_path(self.spark, self.root)
        fs.delete(hadoop_path, True)
