"""Apply NumPy functions to bounded parts of a DataFrame: row chunks, groups and shuffled arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A batch of rows, as one array per column. String, binary and list columns are object arrays.
ColumnBatch = Mapping[str, np.ndarray]
BatchFunction = Callable[[ColumnBatch], Iterable[Mapping[str, Sequence]]]

CHUNK_BYTES = 1 << 20


def _to_numpy(batch: pa.RecordBatch) -> ColumnBatch:
    return {
        name: batch[name].to_numpy(zero_copy_only=False) for name in batch.schema.names
    }


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], max_rows: int, max_bytes: int | None = None
) -> Iterator[ColumnBatch]:
    for batch in batches:
        row_sizes = np.zeros(len(batch), np.int64)
        for column in batch.columns:
            if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        row_ends = np.cumsum(row_sizes)
        start = 0
        while start < len(batch):
            stop = int(
                np.searchsorted(
                    row_ends, row_ends[start] + (max_bytes or CHUNK_BYTES), "right"
                )
            )
            stop = min(stop, start + max_rows)
            yield _to_numpy(batch.slice(start, stop - start))
            start = stop


def _iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Iterator[ColumnBatch]]:
    def split_by_key() -> Iterator[ColumnBatch]:
        for rows in _iter_chunks(batches, max_rows=1 << 16):
            key_changed = np.logical_or.reduce(
                [rows[key][1:] != rows[key][:-1] for key in keys]
            )
            bounds = [
                0,
                *(np.flatnonzero(key_changed) + 1).tolist(),
                len(key_changed) + 1,
            ]
            for start, stop in pairwise(bounds):
                yield {name: column[start:stop] for name, column in rows.items()}

    return (
        group
        for _, group in groupby(
            split_by_key(), lambda chunk: [chunk[key][0] for key in keys]
        )
    )


def _concat_chunks(stream: Iterable[ColumnBatch]) -> ColumnBatch:
    chunks = list(stream)
    return {
        name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]
    }


def _map_in_arrow(
    df: DataFrame, split_batches: Callable, func: BatchFunction, schema: str
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered, n_bytes = [], 0
        for rows in split_batches(batches):
            for result in func(rows):
                buffered.append(pa.RecordBatch.from_pydict(result, arrow_schema))
                n_bytes += buffered[-1].get_total_buffer_size()
                if n_bytes >= CHUNK_BYTES or len(buffered) >= 1024:
                    yield pa.concat_batches(buffered)
                    buffered, n_bytes = [], 0
        if buffered:
            yield pa.concat_batches(buffered)

    return df.mapInArrow(process_partition, spark_schema)


def map_chunks(
    df: DataFrame,
    func: BatchFunction,
    schema: str,
    max_rows: int = 4096,
    max_bytes: int | None = None,
) -> DataFrame:
    """Apply `func` to chunks of rows with up to `max_bytes` of binary data (1 MiB by default).

    A chunk's first row does not count toward the byte limit. `func` yields any number of results,
    each mapping every column of `schema` to a sequence of values.
    """
    return _map_in_arrow(
        df, lambda batches: _iter_chunks(batches, max_rows, max_bytes), func, schema
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: BatchFunction, schema: str
) -> DataFrame:
    """Like `map_chunks`, but call `func` once per `keys` group. The caller must bound group sizes.

    Groups are sliced from sorted batches, which has far less per-group overhead than `applyInArrow`.
    """
    return stream_groups(df, keys, lambda stream: func(_concat_chunks(stream)), schema)


def stream_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable,
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Like `map_groups` for groups of any size: stream each to `func` in chunks sorted by `order`."""
    partitioned_df = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return _map_in_arrow(
        partitioned_df, lambda batches: _iter_groups(batches, keys), func, schema
    )


def shard_for_hashes(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition 64-bit hashes into equal-width shards, preserving their order."""
    return ((hashes >> 32) * np.uint64(n_shards) >> 32).astype(np.int64)


def scatter(shards: np.ndarray, **arrays: np.ndarray) -> dict[str, Sequence]:
    """Return one row per shard with its slice of each array as bytes. Reassemble with `gather`.

    Shuffling packed slices avoids Spark's per-row overhead on billions of tiny rows.
    """
    order = np.argsort(shards, kind="stable")
    shard_ids, starts = np.unique(shards[order], return_index=True)
    bounds = list(zip(starts, [*starts[1:], len(order)], strict=False))
    rows: dict[str, Sequence] = {"shard": shard_ids}
    for name, array in arrays.items():
        sorted_array = array[order]
        rows[name] = [sorted_array[start:stop].tobytes() for start, stop in bounds]
    return rows


def gather(slices: Iterable[bytes], dtype) -> np.ndarray:
    return np.frombuffer(b"".join(slices), dtype)


def compress_slices(slices: Iterable[bytes]) -> list[bytes]:
    """Compress each slice with Zstandard. Effective on slices of mostly small numbers."""
    return list(map(zstandard.ZstdCompressor(1).compress, slices))


def decompress_slices(slices: Iterable[bytes]) -> Iterator[bytes]:
    return map(zstandard.ZstdDecompressor().decompress, slices)
