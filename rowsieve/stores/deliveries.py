"""Track delivered files by content fingerprint to detect duplicates regardless of layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve import storage
from rowsieve.frames import union_all
from rowsieve.operators.skew import lookup_join
from rowsieve.storage import Workspace

# A file is identified by its source and its name within that source.
FILE_KEY_COLUMNS = ["source", "file_name"]

_ENTRY_SCHEMA = "fingerprint string, source string, file_name string"


def compute_file_fingerprints(
    records_df: DataFrame, key_cols: Sequence[str], digest_col: str
) -> DataFrame:
    """Compute a `fingerprint` per file (`key_cols`) from the multiset of its records' hex digests.

    Digests are summed, so the result is order-independent but sensitive to duplicates. Each task
    shuffles one partial sum per file, so a file can be any size and span any number of tasks.
    """
    chunks = (F.substring(digest_col, start, 16) for start in range(1, 64, 16))
    sums = [F.sum(F.conv(chunk, 16, 10).cast("decimal(28)")) for chunk in chunks]
    fingerprint = F.sha2(F.concat_ws(",", F.count("*"), *sums), 256)
    return records_df.groupBy(*key_cols).agg(fingerprint.alias("fingerprint"))


class DeliveryLedger:
    """A Parquet table under `root` that records the first file ingested for each fingerprint."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def entries(self) -> DataFrame:
        storage.make_folder(self.spark, self.root)
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(self.root)

    def judge(self, files_df: DataFrame) -> DataFrame:
        """Flag duplicates by adding `original_source` and `original_file`, null for new files.

        `files_df` must be materialized and have `FILE_KEY_COLUMNS`, `fingerprint` and `arrival`.
        Duplicates within this run are ordered by `arrival`, with ties broken by source and file
        name. Files already in the ledger always come first.
        """
        workspace = Workspace(self.spark, "ledger")
        is_new = F.col("is_new")
        all_files_df = union_all(
            [self.entries(), files_df.withColumn("is_new", F.lit(True))]
        )
        originals_df = all_files_df.groupBy("fingerprint").agg(
            F.min(F.struct(is_new, "arrival", *FILE_KEY_COLUMNS)).alias("first"),
            ((F.count("*") > 1) & F.bool_or(is_new)).alias("is_repeated"),
        )
        duplicated_df = workspace.save(
            originals_df.filter("is_repeated").drop("is_repeated"), "repeated"
        )
        is_original = F.expr("first <=> struct(true, arrival, source, file_name)")
        flagged_df = lookup_join(files_df, duplicated_df, ["fingerprint"]).select(
            *files_df.columns,
            F.when(~is_original, F.col("first.source")).alias("original_source"),
            F.when(~is_original, F.col("first.file_name")).alias("original_file"),
        )
        return workspace.save(flagged_df, "judged")

    def remember(self, flagged_df: DataFrame) -> None:
        """Append the new files in `flagged_df`. Call this after their records are delivered."""
        new_files_df = flagged_df.filter("original_file IS NULL").select(
            "fingerprint", *FILE_KEY_COLUMNS
        )
        new_files_df.write.parquet(self.root, "append")
