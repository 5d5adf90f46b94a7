"""On-disk token id storage, with one Zstandard frame per document and a shared dictionary.

Short documents compress poorly on their own. A dictionary trained on token id arrays exploits
redundancy across documents while preserving random access. A store is a directory of three Parquet
tables, so it works on any file system that Spark supports:

- `dictionary`: the compression dictionary, its SHA-256 and the number of bytes per token id.
- `blocks`: one row per roughly 1 MiB of text, sorted by `doc_id`. Each row holds its documents'
  concatenated `frames`, an index of their ids and offsets, and the dictionary hash.
- `shards`: the starting token offset of each task's blocks. This table is written last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Sequence
from itertools import accumulate

import numpy as np
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve import storage
from rowsieve.frames import create_report_df
from rowsieve.llm.arrays import ID_DTYPE
from rowsieve.llm.tables import join_materialized, select_text_bytes
from rowsieve.llm.tasks import ColumnBatch, map_chunks
from rowsieve.llm.tokens import TextEncoder, pack_ids, broadcast_tokenizer

_BLOCKS_SCHEMA = (
    "shard int, tokens_before long, n_tokens long, first_doc_id long, last_doc_id long, "
    "doc_ids array<long>, token_offsets array<long>, byte_offsets array<long>, "
    "dictionary_hash string, frames binary"
)
_SHARDS_SCHEMA = "shard int, shard_start long"


def train_dictionary(samples: list[bytes], max_bytes: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw samples if there are too few."""
    try:
        return zstandard.train_dictionary(max_bytes, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return (bytes(8) + b"".join(samples))[:max_bytes]


def _sample_texts(df: DataFrame, n_documents: int, n_bytes: int) -> list[bytes]:
    modulus = max(1, df.count() // n_documents)
    id_hash = F.xxhash64("doc_id")
    prefix = F.substring("text", 1, n_bytes).alias("text")
    sampled_df = df.filter(id_hash % modulus == 0).select(id_hash.alias("draw"), prefix)
    return [
        bytes(row.text)
        for row in sampled_df.orderBy("draw", "text").limit(n_documents).collect()
    ]


def _serialize(
    encoder: TextEncoder, texts: Sequence[bytes], end_id: int, id_bytes: int
) -> list[bytes]:
    end_token = pack_ids([end_id])
    storage_dtype = np.dtype(f"<u{id_bytes}")
    encoded = encoder.encode_all(texts)
    return [
        np.frombuffer(ids + end_token, ID_DTYPE).astype(storage_dtype).tobytes()
        for ids in encoded
    ]


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    sample_documents: int = 1000,
    sample_bytes: int = 4096,
    dictionary_bytes: int = 112_640,
    level: int = 3,
) -> None:
    """Tokenize each text in full, append `end_id`, and write a new store at `path`.

    The dictionary is trained on at most `sample_documents` documents, sampled by id hash. Only the
    first `sample_bytes` of each are used, since that is where a dictionary helps most. Both settings
    affect only compression. Null or blank text is stored as just `end_id`. Rows with duplicate ids
    are all stored, sorted by text. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    texts_df = select_text_bytes(docs)
    get_encoder = broadcast_tokenizer(spark, tokenizer)
    encoder = get_encoder()
    id_bytes = 2 if max(end_id, encoder.greatest_id) < 1 << 16 else 4
    sampled_texts = _sample_texts(texts_df, sample_documents, sample_bytes)
    samples = _serialize(encoder, sampled_texts, end_id, id_bytes)
    dictionary = train_dictionary(samples, dictionary_bytes)
    digest = hashlib.sha256(dictionary).hexdigest()
    dictionary_rows = [(digest, id_bytes, dictionary)]
    create_report_df(
        spark, dictionary_rows, "hash string, id_bytes int, content binary"
    ).write.parquet(storage.join(path, "dictionary"))

    tokens_by_attempt: dict[int, int] = {}

    def compress(block: ColumnBatch):
        task_context = TaskContext.get()
        compressor = zstandard.ZstdCompressor(
            level, zstandard.ZstdCompressionDict(dictionary)
        )
        arrays = _serialize(get_encoder(), block["text"], end_id, id_bytes)
        frames = list(map(compressor.compress, arrays))
        token_offsets = [0, *accumulate(len(array) // id_bytes for array in arrays)]
        tokens_before = tokens_by_attempt.get(task_context.taskAttemptId(), 0)
        tokens_by_attempt[task_context.taskAttemptId()] = (
            tokens_before + token_offsets[-1]
        )
        yield {
            "shard": [task_context.partitionId()],
            "tokens_before": [tokens_before],
            "n_tokens": token_offsets[-1:],
            "first_doc_id": block["doc_id"][:1],
            "last_doc_id": block["doc_id"][-1:],
            "doc_ids": [block["doc_id"]],
            "token_offsets": [token_offsets],
            "byte_offsets": [[0, *accumulate(map(len, frames))]],
            "dictionary_hash": [digest],
            "frames": [b"".join(frames)],
        }

    # Sort before tokenizing, because range partitioning evaluates its input an extra time.
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    blocks_path = storage.join(path, "blocks")
    map_chunks(sorted_df, compress, _BLOCKS_SCHEMA).write.options(
        **{"parquet.block.size": 8 << 20, "parquet.block.size.row.check.min": 4}
    ).parquet(blocks_path, compression="none")

    # One row for each task that wrote blocks.
    totals = (
        spark.read.schema(_BLOCKS_SCHEMA)
        .parquet(blocks_path)
        .groupBy("shard")
        .sum("n_tokens")
    )
    shard_sizes = dict(sorted(totals.collect()))
    shard_starts = list(
        zip(shard_sizes, accumulate(shard_sizes.values(), initial=0), strict=False)
    )
    create_report_df(spark, shard_starts, _SHARDS_SCHEMA).write.parquet(
        storage.join(path, "shards")
    )


def read_token_store(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read each document's `doc_id`, `start`, `n_tokens`, `n_stored_bytes` and `ids` (as bytes).

    `start` is the document's global token offset. If `doc_ids` is given, only blocks that may
    contain those documents are read, and only their frames are decompressed. A block written with
    a different dictionary raises an error.
    """
    _, id_bytes, content = spark.read.parquet(storage.join(path, "dictionary")).first()
    dictionary = bytes(content)
    digest = hashlib.sha256(dictionary).hexdigest()
    blocks = spark.read.schema(_BLOCKS_SCHEMA).parquet(storage.join(path, "blocks"))
    requested_ids = None if doc_ids is None else sorted(doc_ids)
    if requested_ids is not None:
        overlaps_range = (F.col("last_doc_id") >= min(requested_ids, default=0)) & (
            F.col("first_doc_id") <= max(requested_ids, default=0)
        )
        blocks = blocks.filter(
            overlaps_range
            & F.arrays_overlap("doc_ids", F.lit(requested_ids).cast("array<long>"))
        )
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(storage.join(path, "shards"))

    def decompress(rows: ColumnBatch):
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        for row, ids in enumerate(rows["doc_ids"]):
            if rows["dictionary_hash"][row] != digest:
                raise ValueError(f"{path} holds blocks that need another dictionary")
            selected = (
                np.arange(len(ids))
                if requested_ids is None
                else np.flatnonzero(np.isin(ids, requested_ids))
            )
            frames, bounds = memoryview(rows["frames"][row]), rows["byte_offsets"][row]
            arrays = [
                decompressor.decompress(frames[bounds[i] : bounds[i + 1]])
                for i in selected
            ]
            block_start = rows["shard_start"][row] + rows["tokens_before"][row]
            yield {
                "doc_id": ids[selected],
                "start": block_start + rows["token_offsets"][row][selected],
                "n_tokens": [len(array) // id_bytes for array in arrays],
                "n_stored_bytes": np.diff(bounds)[selected],
                "ids": [
                    np.frombuffer(a, f"<u{id_bytes}").astype(ID_DTYPE).tobytes()
                    for a in arrays
                ],
            }

    schema = "doc_id long, start long, n_tokens long, n_stored_bytes long, ids binary"
    return map_chunks(join_materialized(blocks, shards, "shard"), decompress, schema)
