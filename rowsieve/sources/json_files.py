"""Parse JSON array files once and share the result between record-level and file-level consumers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowsieve.frames import cached, union_all
from rowsieve.operators.skew import lookup_join
from rowsieve.sources.json_arrays import STATUS_READ, STATUSES, audit_files
from rowsieve.sources.landing import LandingZone
from rowsieve.storage import Workspace


class ParsedFiles(NamedTuple):
    """Parsed `arrays` for the `json_arrays` readers, and each file's status and size in `files`."""

    arrays: DataFrame
    files: DataFrame


@contextmanager
def parse_files(
    files: DataFrame, schema: StructType | None, cache: bool = True, exact: bool = False
) -> Iterator[ParsedFiles]:
    """Parse a DataFrame of `file_name` and `body`, caching the result within the `with` block.

    Rows with a `start` are splits of a large file, which is accepted or rejected as a whole.
    Without `cache`, no executor disk is used, but every action parses the files again.
    """
    with cached(audit_files(files, schema, exact), cache) as audited_df:
        yield ParsedFiles(*merge_split_files(audited_df, audited_df.drop("document")))


def parse_landing(
    landing: LandingZone,
    schema: StructType | None,
    cache: bool = True,
    exact: bool = False,
) -> AbstractContextManager[ParsedFiles]:
    """Parse every source file in a landing folder with `parse_files`."""
    return parse_files(landing.bodies(), schema, cache, exact)


def merge_split_files(
    df: DataFrame, summaries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Give each split file the worst status among its splits.

    Returns `df` without the rows of invalid split files, and one summary row per file.

    `summaries` has the `file_name`, `status` and `n_records` of each file or split, plus `start`
    for splits. Only the names of invalid split files are joined to `df`.
    """
    if "start" not in summaries.columns:
        return df, summaries
    status_order = F.lit(list(STATUSES))
    worst_status = F.element_at(
        status_order, F.min(F.array_position(status_order, F.col("status"))).cast("int")
    )
    n_records = F.when(worst_status == STATUS_READ, F.sum("n_records")).alias(
        "n_records"
    )
    by_file = summaries.filter("start IS NOT NULL").groupBy("file_name")
    is_invalid = F.col("status") != STATUS_READ
    split_files, metrics = Workspace(df.sparkSession, "split-files").save_measuring(
        by_file.agg(worst_status.alias("status"), n_records),
        "judged",
        F.count_if(is_invalid).alias("n"),
    )
    if metrics["n"]:
        invalid_files = split_files.filter(is_invalid).select("file_name")
        df = lookup_join(df, invalid_files, ["file_name"], "left_anti")
    unsplit_files = summaries.filter("start IS NULL").drop("start", "n_before")
    return df, union_all([unsplit_files, split_files])
