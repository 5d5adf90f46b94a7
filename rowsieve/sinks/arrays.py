"""Write rows as JSON array files, the format expected in a landing directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from rowsieve import storage
from rowsieve.frames import quote
from rowsieve.functions.records import record_to_json


def write_json_arrays(
    df: DataFrame,
    folder: str,
    file_name: Column,
    fields: Sequence[str],
    order: str,
    keep_nulls: bool = False,
) -> None:
    """Write one UTF-8 JSON array per `file_name` to `folder`, sorted ascending by `order`.

    Each record contains `fields`, omitting nulls unless `keep_nulls` is set. Each file is written
    by a single task that streams rows from a spillable sort, so file size is not limited by
    memory. Files are committed atomically and task retries are idempotent.
    """
    spark = df.sparkSession
    storage.make_folder(spark, folder)
    uri = storage.to_arrow_uri(spark, folder)

    def write_partition(batches):
        import uuid
        from itertools import groupby

        import pyarrow as pa
        import pyarrow.compute as pc
        from pyarrow.fs import FileSystem

        def iter_chunks():
            """Yield a (file name, comma-separated records) pair for each file in each batch."""
            for batch in batches:
                names = pc.run_end_encode(batch["name"])
                json_records = batch["json"]
                records_by_file = pa.ListArray.from_arrays(
                    [0, *names.run_ends.to_pylist()], json_records
                )
                joined = pc.binary_join(
                    records_by_file, pa.scalar(",", json_records.type)
                )
                yield from zip(names.values.to_pylist(), joined)

        file_system, root = FileSystem.from_uri(uri)
        temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
        for name, chunks in groupby(iter_chunks(), lambda chunk: chunk[0]):
            with file_system.open_output_stream(
                temp_path, None, buffer_size=1 << 20
            ) as stream:
                for index, (_, records) in enumerate(chunks):
                    stream.write(b"," if index else b"[")
                    stream.write(records.as_buffer())
                stream.write(b"]")
            file_system.move(temp_path, f"{root}/{name}")
        return iter(())

    options = {"timeZone": "UTC"} | (
        {"ignoreNullFields": "false"} if keep_nulls else {}
    )
    json_df = df.select(
        file_name.alias("name"),
        df[order].alias("place"),
        record_to_json(df.select(*map(quote, fields)).schema, options).alias("json"),
    )
    sorted_df = json_df.repartition("name").sortWithinPartitions(
        "name", "place", "json"
    )
    sorted_df.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()
