"""Pack documents into training sequences with little padding and no unnecessary splits.

Only a histogram of lengths is collected to the driver. A cutting-stock plan for that histogram
gives the number of sequences to fill with each pattern of lengths, and pieces are assigned to slots
by rank. When whole pieces cannot fill the sequences, for example when all are just over half the
sequence length, some are split in two.
"""

from __future__ import annotations

import zlib
from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsieve.frames import create_report_df
from rowsieve.llm.arrays import ID_DTYPE
from rowsieve.llm.cutting_stock import Pattern, plan_bins
from rowsieve.llm.tables import join_materialized, deduplicate_by_id, select_text_bytes
from rowsieve.llm.tasks import ColumnBatch, map_chunks
from rowsieve.llm.tokens import pack_ids, broadcast_tokenizer
from rowsieve.storage import Workspace

# Lengths that share this many leading bits form one size class, planned at its longest length. This
# bounds the linear program, wastes under 2% of any piece, and keeps short lengths exact.
SIZE_BITS = 7

# Approximate limits on the pieces of one size, and their total tokens, that a single task ranks.
PIECES_PER_RANKING = 100_000
TOKENS_PER_RANKING = 1 << 21

_SLOTS_SCHEMA = (
    "size_class long, size long, first_rank long, end_rank long, per_bin long, first_place long, "
    "stride long"
)
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids_crc32 long, ids binary"
)


def tokenize_and_split(
    docs: DataFrame, tokenizer: str, end_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into pieces of at most `max_tokens` ids."""
    get_encoder = broadcast_tokenizer(docs.sparkSession, tokenizer)
    end_bytes = pack_ids([end_id])
    max_bytes = max_tokens * ID_DTYPE.itemsize

    def tokenize_batch(batch: ColumnBatch):
        encoded = [ids + end_bytes for ids in get_encoder().encode_all(batch["text"])]
        positions = [
            (row, offset)
            for row, ids in enumerate(encoded)
            for offset in range(0, len(ids), max_bytes)
        ]
        pieces = [
            encoded[row][offset : offset + max_bytes] for row, offset in positions
        ]
        yield {
            "doc_id": [batch["doc_id"][row] for row, _ in positions],
            "start": [offset // ID_DTYPE.itemsize for _, offset in positions],
            "length": [len(piece) // ID_DTYPE.itemsize for piece in pieces],
            "doc_tokens": [
                len(encoded[row]) // ID_DTYPE.itemsize for row, _ in positions
            ],
            "ids_crc32": list(map(zlib.crc32, pieces)),
            "ids": pieces,
        }

    return map_chunks(
        select_text_bytes(deduplicate_by_id(docs)), tokenize_batch, _PIECES_SCHEMA
    )


def _compute_strides(
    plan: Counter[Pattern], capacity: int, max_padding: float
) -> dict[Pattern, int]:
    """Return the stride between each pattern's bins in the concatenation of all sequences.

    A bin normally occupies one sequence. If the resulting padding fraction exceeds `max_padding`,
    the underfilled bins are laid out contiguously and split at sequence boundaries.
    """
    strides = dict.fromkeys(plan, capacity)
    underfilled = {p: sum(p) for p in plan if sum(p) < (1 - max_padding) * capacity}
    n_saved = (
        sum((capacity - filled) * plan[p] for p, filled in underfilled.items())
        // capacity
    )
    return strides | underfilled if n_saved > max_padding * plan.total() else strides


def _compute_slots(
    plan: Counter[Pattern], strides: dict[Pattern, int]
) -> list[tuple[int, ...]]:
    """Return the rank range, count per bin, first position and stride for each pattern and size."""
    slots, next_rank, bin_start = [], Counter(), 0
    for stride, pattern in sorted(
        ((strides[pattern], pattern) for pattern in plan), reverse=True
    ):
        position = bin_start
        for size, per_bin in Counter(pattern).items():
            first_rank, next_rank[size] = (
                next_rank[size],
                next_rank[size] + per_bin * plan[pattern],
            )
            slots.append((size, first_rank, next_rank[size], per_bin, position, stride))
            position += per_bin * size
        bin_start += stride * plan[pattern]
    return slots


def _with_rank(pieces: DataFrame, histogram: list[tuple[int, int, int]]) -> DataFrame:
    """Add a zero-based `rank` per size class, salting because one class may hold most pieces."""
    buckets_per_class = ", ".join(
        f"{size_class}L, {max(n // PIECES_PER_RANKING, n * size // TOKENS_PER_RANKING) + 1}"
        for size_class, size, n in [(0, 0, 0), *histogram]
    )
    piece_hash = F.xxhash64("doc_id", "start")
    salted = pieces.withColumn(
        "lot", F.pmod(piece_hash, F.expr(f"map({buckets_per_class})[size_class]"))
    )
    class_window = Window.partitionBy("size_class").orderBy("lot")
    bucket_offset = (F.sum("count").over(class_window) - F.col("count")).alias(
        "lot_start"
    )
    bucket_offsets = (
        salted.groupBy("size_class", "lot")
        .count()
        .select("size_class", "lot", bucket_offset)
    )
    bucket_window = Window.partitionBy("size_class", "lot").orderBy(
        piece_hash, "doc_id", "start"
    )
    rank = F.col("lot_start") + F.row_number().over(bucket_window) - 1
    return salted.join(bucket_offsets, ["size_class", "lot"]).withColumn("rank", rank)


def _split_at_sequence_boundaries(placed: DataFrame, max_tokens: int) -> DataFrame:
    remaining = f"{max_tokens} - place % {max_tokens}"
    exploded = placed.withColumn(
        "skip",
        F.expr(f"explode(if(length > {remaining}, array(0L, {remaining}), array(0L)))"),
    )
    length = F.expr(f"if(skip = 0, least(length, {remaining}), length - skip)")
    ids = F.substring(
        "ids", F.col("skip") * ID_DTYPE.itemsize + 1, length * ID_DTYPE.itemsize
    )
    shifted = {name: F.col(name) + F.col("skip") for name in ("start", "place")}
    return exploded.withColumns(
        {**shifted, "length": length, "ids": ids, "ids_crc32": F.crc32(ids)}
    )


def place_pieces(pieces: DataFrame, max_tokens: int, max_padding: float) -> DataFrame:
    """Assign each of the materialised `pieces` a `sequence_id` and a contiguous `offset` in it."""
    dropped_bits = f"greatest(length(bin(length - 1)) - {SIZE_BITS}, 0)"
    classified = pieces.withColumn(
        "size_class",
        F.expr(
            f"shiftleft(shiftright(length - 1, {dropped_bits}) + 1, {dropped_bits})"
        ),
    )
    histogram = (
        classified.groupBy("size_class").agg(F.max("length"), F.count("*")).collect()
    )
    class_by_size = {size: size_class for size_class, size, _ in histogram}
    plan = plan_bins({size: n for _, size, n in histogram}, max_tokens)
    strides = _compute_strides(plan, max_tokens, max_padding)
    # Small enough to broadcast: at most a few rows per size, regardless of the number of pieces.
    slots = [(class_by_size[slot[0]], *slot) for slot in _compute_slots(plan, strides)]
    local_rank = "(rank - first_rank)"
    position = F.expr(
        f"first_place + {local_rank} div per_bin * stride + {local_rank} % per_bin * size"
    )
    positions = (
        _with_rank(classified, histogram)
        .join(
            F.broadcast(create_report_df(pieces.sparkSession, slots, _SLOTS_SCHEMA)),
            "size_class",
        )
        .filter("rank >= first_rank AND rank < end_rank")
        .select("doc_id", "start", position.alias("place"))
    )
    saved_positions = Workspace(pieces.sparkSession, "places").save(positions, "places")
    placed = join_materialized(pieces, saved_positions, ["doc_id", "start"])
    if any(stride < max_tokens for stride in strides.values()):
        placed = _split_at_sequence_boundaries(placed, max_tokens)
    sequence_window = Window.partitionBy("sequence_id").orderBy("place")
    offset = F.sum("length").over(sequence_window) - F.col("length")
    placed = placed.withColumn("sequence_id", F.expr(f"place div {max_tokens}"))
    return placed.select(*pieces.columns, "sequence_id", offset.alias("offset"))


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    max_tokens: int = 4096,
    max_padding: float = 0.02,
) -> DataFrame:
    """Return one row per document piece, with its `ids` as bytes and its position in a sequence.

    The columns are `doc_id`, `start`, `length`, `doc_tokens`, `ids_crc32`, `ids`, `sequence_id`
    and `offset`. A document is split only if it exceeds `max_tokens`, or if whole pieces would push
    the padding fraction above `max_padding`. A null or blank text yields only the end id. Rows are
    deduplicated by id, keeping the greatest text, and empty input produces no pieces. Unless pieces
    are split to reduce padding, the `ids` column is shuffled only if it is selected.
    """
    pieces = tokenize_and_split(docs, tokenizer, end_id, max_tokens)
    saved_pieces = Workspace(docs.sparkSession, "packing").save(
        pieces, "pieces", compression="zstd"
    )
    return place_pieces(saved_pieces, max_tokens, max_padding)


def assemble_sequences(
    placed: DataFrame, pad_id: int, max_tokens: int = 4096
) -> DataFrame:
    """Return each sequence's `n_tokens`, `ids`, and its pieces' `doc_ids`, `starts` and `offsets`.

    The ids are packed as four bytes each. They are padded to `max_tokens` unless the token
    count is a power of two.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "start", "ids"))
    )
    sequences = placed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate("pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece.ids))
    padded = F.rpad(ids, max_tokens * ID_DTYPE.itemsize, F.lit(pack_ids([pad_id])))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        *(
            F.col("pieces")[name].alias(f"{name}s")
            for name in ("doc_id", "start", "offset")
        ),
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )
