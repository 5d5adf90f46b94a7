"""Run a dataflow, skipping files that duplicate an earlier file from this or any previous run."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.frames import union_all
from rowsieve.functions.records import SIDECAR_METADATA
from rowsieve.operators.skew import lookup_join, estimate_table_bytes
from rowsieve.plans.dataflow import (
    Delivery,
    DeliveryListener,
    open_attempt,
    write_sinks,
)
from rowsieve.plans.folders import validate_output_folders
from rowsieve.plans.inputs import dataset_names, holds_json_arrays
from rowsieve.plans.settings import RunSettings
from rowsieve.plans.spec import Dataflow
from rowsieve.plans.wiring import dataset_roots
from rowsieve.sources.json_arrays import DIGEST, LINEAGE_COLUMNS, STATUS_READ
from rowsieve.storage import Workspace
from rowsieve.stores.deliveries import (
    FILE_KEY_COLUMNS,
    DeliveryLedger,
    compute_file_fingerprints,
)

RESENT = "resent"

# Added alongside the lineage columns, since two sources may have files with the same name.
SOURCE_NAME = "source_name"


def run_without_resends(
    spark: SparkSession,
    flow: Dataflow,
    settings: RunSettings,
    ledger: DeliveryLedger,
    arrivals: DataFrame | None = None,
    on_delivery: DeliveryListener | None = None,
) -> list[Delivery]:
    """Like `run_dataflow`, but skip each JSON file with exactly the same records as an earlier one.

    The comparison ignores order and formatting but counts repeated records, and a file without
    records is never a duplicate. JSON sources must declare their schemas. Their `NAME_files` and
    `NAME_broken` datasets list a duplicate as `resent`, with `original_source` and `original_file`.

    Within a run, files are ordered by the `arrival` that `arrivals` gives for their `source` and
    `file_name`, and then by name. New files are recorded in the ledger only after the last sink is
    written, so a retry does not treat the files of a failed run as duplicates.
    """
    json_sources = [source for source in flow.sources if holds_json_arrays(source)]
    required_options = {"origin": True, "digest": True}
    sources = [
        (
            replace(source, options={**source.options, **required_options})
            if source in json_sources
            else source
        )
        for source in flow.sources
    ]
    validate_output_folders(spark, flow.sources, flow.sinks, settings)
    settings = settings.started()
    with open_attempt(
        spark, replace(flow, sources=tuple(sources)), settings
    ) as datasets:
        if not json_sources:
            return write_sinks(spark, flow, datasets, settings, on_delivery)
        classified_df = ledger.judge(
            _compute_fingerprints(
                {s.name: datasets[s.name] for s in json_sources}, arrivals
            )
        )
        for source in json_sources:
            resent_df = classified_df.filter(F.col("source") == source.name).dropna(
                subset="original_file"
            )
            lookup_df = resent_df.select(
                "file_name", "original_source", "original_file"
            )
            lookup_bytes, (_, files_dataset, broken_dataset) = estimate_table_bytes(
                lookup_df
            ), dataset_names(source)
            for name, root in dataset_roots(flow).items():
                if root == source.name:
                    records_df = _exclude_files(
                        datasets[name], lookup_df, lookup_bytes, source.name
                    )
                    keep_lineage = source.options.get("origin")
                    datasets[name] = (
                        records_df
                        if keep_lineage
                        else records_df.drop(SOURCE_NAME, *LINEAGE_COLUMNS)
                    )
            files_df = lookup_join(
                datasets[files_dataset], lookup_df, ["file_name"], "left", lookup_bytes
            )
            files_df = files_df.withColumn(
                "status", F.expr(f"nvl2(original_file, '{RESENT}', status)")
            )
            datasets[files_dataset] = files_df
            datasets[broken_dataset] = files_df.filter(
                F.col("status") != STATUS_READ
            ).drop("n_records")
        deliveries = write_sinks(spark, flow, datasets, settings, on_delivery)
    ledger.remember(classified_df)
    return deliveries


def _compute_fingerprints(
    records_by_source: dict[str, DataFrame], arrivals: DataFrame | None
) -> DataFrame:
    digests_df = union_all(
        df.select(
            F.lit(name).alias("source"), F.col("source_file").alias("file_name"), DIGEST
        )
        for name, df in records_by_source.items()
    )
    fingerprints_df = compute_file_fingerprints(digests_df, FILE_KEY_COLUMNS, DIGEST)
    if arrivals is None:
        fingerprints_df = fingerprints_df.withColumn("arrival", F.lit(0))
    else:
        fingerprints_df = fingerprints_df.join(
            arrivals.hint("merge"), FILE_KEY_COLUMNS, "left"
        )
    return Workspace(digests_df.sparkSession, "resends").save(
        fingerprints_df, "fingerprints"
    )


def _exclude_files(
    records_df: DataFrame, files_df: DataFrame, lookup_bytes: int, source_name: str
) -> DataFrame:
    file_names_df = files_df.select(F.col("file_name").alias("source_file"))
    filtered_df = lookup_join(
        records_df, file_names_df, ["source_file"], "left_anti", lookup_bytes
    ).drop(DIGEST)
    return filtered_df.select(
        F.lit(source_name).alias(SOURCE_NAME, metadata=SIDECAR_METADATA), "*"
    )
