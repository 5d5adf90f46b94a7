"""Day-partitioned `accepted` and `discards` tables that support reprocessing any date range."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowsieve import storage
from rowsieve.frames import run_in_parallel
from rowsieve.functions.time import utc_midnight, utc_day
from rowsieve.operators.validate import Check, validate_fields
from rowsieve.stores.incremental import TABLES


class DailyTables:
    """Two tables under `root`, partitioned by the UTC `day` of `arrival_col`.

    Every row records the `rule_version` it was validated against.
    """

    def __init__(self, spark: SparkSession, root: str, arrival_col: str):
        self.spark = spark
        self.root = root
        self.arrival = arrival_col

    def process(
        self,
        df: DataFrame,
        checks: Sequence[Check],
        rule_version: int,
        first_day: date | None = None,
        last_day: date | None = None,
    ) -> None:
        """Validate a date range (all days by default) and overwrite its partitions in both tables.

        Other days are neither read nor modified. The call is idempotent, so it is safe to retry
        after an interruption.
        """
        if first_day:
            df = df.filter(F.col(self.arrival) >= utc_midnight(first_day))
        if last_day:
            df = df.filter(
                F.col(self.arrival) < utc_midnight(last_day + timedelta(days=1))
            )
        dated_df = df.withColumns(
            {"rule_version": F.lit(rule_version), "day": utc_day(self.arrival)}
        )
        date_range = (first_day or date.min, last_day or date.max)
        run_in_parallel(
            self.spark,
            lambda name, output_df: self._replace_days(name, output_df, *date_range),
            zip(TABLES, validate_fields(dated_df, checks)),
        )

    def _replace_days(
        self, name: str, df: DataFrame, first_day: date, last_day: date
    ) -> None:
        table_path = storage.join(self.root, name)
        existing_days = {
            date.fromisoformat(entry.removeprefix("day="))
            for entry in storage.list_names(self.spark, table_path)
            if entry.startswith("day=")
        }
        observation = Observation()
        writer = df.observe(observation, F.collect_set("day").alias("days")).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            table_path, "overwrite", "day"
        )
        # Dynamic overwrite skips partitions with no new rows, so clear those explicitly.
        for day in sorted(existing_days - set(observation.get["days"])):
            if first_day <= day <= last_day:
                empty_df = df.drop("day").limit(0)
                empty_df.write.parquet(
                    storage.join(table_path, f"day={day}"), "overwrite"
                )

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read the `accepted` or `discards` table. `schema` is required if it never had rows."""
        return self.spark.read.load(storage.join(self.root, name), "parquet", schema)
