"""Align the output of two tokenizers by byte offset, for cross-tokenizer distillation.

Each text is split into fixed-size byte ranges, and each range yields one `Fragment` per
tokenizer. A single-range text is aligned in the task that reads it. The ranges of a longer text
are distributed across tasks, and their fragments are merged with a tree reduction, a few adjacent
fragments at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.llm.arrays import ID_DTYPE, concat_ranges
from rowsieve.llm.fragments import GROUP_END_FLAG, Fragment
from rowsieve.llm.tables import deduplicate_by_id, select_text_bytes
from rowsieve.llm.tasks import ColumnBatch, gather, map_chunks, map_groups
from rowsieve.llm.tokenizer_pair import LOST_TOKEN_ID, TokenizerPair, find_split_points
from rowsieve.llm.tokens import read_tokenizer_definition, broadcast_factory
from rowsieve.storage import Workspace

_SIDES = "ab"
_FRAGMENT_COLUMNS = [f"{side}_{field}" for side in _SIDES for field in Fragment._fields]

_RANGES_DDL = (
    "doc_id long, position long, height int, passage binary, first long, last long"
)
_FRAGMENTS_DDL = "doc_id long, position long, height int, " + ", ".join(
    f"{name} binary" for name in _FRAGMENT_COLUMNS
)
_ALIGNED_DDL = "doc_id long, a_groups binary, b_groups binary"
_SUMMARIES_DDL = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
    "groups_sha256 string"
)


def split_into_ranges(
    text: bytes, range_bytes: int
) -> Iterator[tuple[bytes, int, int]]:
    """Yield each range's enclosing passage and the range's start and end offsets within it.

    A passage is the range extended to the nearest split point on each side. A range with no split
    point is merged into the next, so no byte appears in more than two passages.
    """
    splits = np.concatenate(
        [[0], find_split_points(np.frombuffer(text, np.uint8)), [len(text)]]
    )
    bounds = np.arange(range_bytes, len(text), range_bytes)
    bounds = bounds[np.diff(np.searchsorted(splits, bounds, "right"), prepend=1) > 0]
    for start, end in pairwise([0, *bounds.tolist(), len(text)]):
        offset = splits[np.searchsorted(splits, start, "right") - 1]
        yield text[
            offset : splits[np.searchsorted(splits, end)]
        ], start - offset, end - offset


def _split_long_texts(rows: ColumnBatch, range_bytes: int, fan_in: int):
    for doc_id, text in zip(rows["doc_id"], rows["passage"], strict=True):
        passages, starts, ends = zip(*split_into_ranges(text, range_bytes), strict=True)
        height = next(
            height for height in range(1, 64) if fan_in**height >= len(passages)
        )
        yield {
            "doc_id": np.repeat(doc_id, len(passages)),
            "position": np.arange(len(passages)),
            "height": [height] * len(passages),
            **{"passage": passages, "first": starts, "last": ends},
        }


def _build_fragments(
    rows: ColumnBatch, tokenizers: TokenizerPair
) -> list[list[Fragment]]:
    """Build a fragment for each row's range, returning one list per tokenizer (A, then B)."""
    encoded = tokenizers.encode(rows["passage"])
    starts = np.cumsum([0, *map(len, rows["passage"])])
    end_counts = np.zeros(starts[-1] + 1, np.uint8)
    for _, ends in encoded:
        end_counts[ends] += 1
    bounds = starts[:-1, None] + np.stack([rows["first"], rows["last"]], axis=1)
    fragments = []
    for ids, ends in encoded:
        is_group_end, spans = (
            end_counts[ends] == 2,
            np.searchsorted(ends, bounds, "right").tolist(),
        )
        fragments.append(
            [Fragment.of(ids[low:high], is_group_end[low:high]) for low, high in spans]
        )
    return fragments


def _fragments_to_columns(
    rows: ColumnBatch, sides: Sequence[Sequence[Fragment]]
) -> dict:
    columns = [column for side in sides for column in zip(*side, strict=True)]
    metadata = {
        name: rows[name][: len(sides[0])] for name in ("doc_id", "position", "height")
    }
    return metadata | dict(zip(_FRAGMENT_COLUMNS, columns, strict=True))


def _fragments_from_columns(rows: ColumnBatch) -> list[list[Fragment]]:
    return [
        list(map(Fragment, *(rows[f"{side}_{field}"] for field in Fragment._fields)))
        for side in _SIDES
    ]


def _to_aligned_columns(rows: ColumnBatch, sides: Sequence[Sequence[Fragment]]) -> dict:
    groups = np.array(
        [[fragment.finish() for fragment in side] for side in sides], object
    )
    for side in groups:
        tokens = _TokenBatch(side)
        lost_indices = np.flatnonzero(tokens.ids == LOST_TOKEN_ID)
        groups[:, np.searchsorted(tokens.bounds, lost_indices, "right") - 1] = b""
    return {
        "doc_id": rows["doc_id"][: len(sides[0])],
        "a_groups": groups[0],
        "b_groups": groups[1],
    }


def _merge_fragments(rows: ColumnBatch, emit: Callable):
    sort_order = np.argsort(rows["child"])
    sides = _fragments_from_columns(
        {name: column[sort_order] for name, column in rows.items()}
    )
    yield emit(rows, [[reduce(Fragment.then, side, Fragment())] for side in sides])


def _align_long_texts(
    rows: DataFrame,
    get_tokenizers: Callable[[], TokenizerPair],
    range_bytes: int,
    fan_in: int,
) -> DataFrame:
    ranges = map_chunks(
        rows,
        partial(_split_long_texts, range_bytes=range_bytes, fan_in=fan_in),
        _RANGES_DDL,
    )
    leaves, metrics = Workspace(rows.sparkSession, "fragments").save_measuring(
        map_chunks(
            ranges.repartition("doc_id", "position"),
            lambda chunk: [
                _fragments_to_columns(chunk, _build_fragments(chunk, get_tokenizers()))
            ],
            _FRAGMENTS_DDL,
        ),
        "leaves",
        F.expr("nvl(max(height), 1) AS height"),
    )
    # Each text enters the reduction at its own tree height, so all texts finish in the same round.
    nodes = leaves.limit(0)
    for height in range(metrics["height"], 0, -1):
        children = nodes.union(leaves.filter(F.col("height") == height)).withColumns(
            {"child": F.col("position"), "position": F.expr(f"position div {fan_in}")}
        )
        emit, schema = (
            (_fragments_to_columns, _FRAGMENTS_DDL)
            if height > 1
            else (_to_aligned_columns, _ALIGNED_DDL)
        )
        nodes = map_groups(
            children,
            ["doc_id", "position"],
            partial(_merge_fragments, emit=emit),
            schema,
        )
    return nodes


def align_tokens(
    docs: DataFrame,
    bpe_path: str,
    spm_path: str,
    range_bytes: int = 32 << 10,
    fan_in: int = 8,
) -> DataFrame:
    """Write and return a table of `doc_id`, `a_groups` and `b_groups` for the functions below.

    Tokenizer A is the byte-level BPE at `bpe_path` and encodes the text with a leading space. B is
    the SentencePiece model at `spm_path`, which adds that space itself. Special tokens are treated
    as plain text. Each groups column holds one tokenizer's ids packed as bytes, with
    `GROUP_END_FLAG` set on the last id of every group.

    A text has no tokens if it is null, empty, or fails to round-trip byte for byte through either
    tokenizer. Rows are deduplicated by id, keeping the maximum text; empty input gives empty
    output. `range_bytes` and `fan_in` only tune execution and never affect the result.
    """
    if range_bytes < 1 or fan_in < 2:
        raise ValueError(
            "ranges need at least one byte, and a tree at least two branches"
        )
    spark = docs.sparkSession
    size = F.octet_length("passage")
    definitions = [
        read_tokenizer_definition(spark, path) for path in (bpe_path, spm_path)
    ]
    get_tokenizers = broadcast_factory(spark, TokenizerPair, *definitions)
    rows = select_text_bytes(deduplicate_by_id(docs)).selectExpr(
        "doc_id", "if(length(text) = 0, text, concat(X'20', text)) AS passage"
    )

    def align_short_texts(chunk: ColumnBatch):
        sides = [[Fragment()] * len(chunk["doc_id"])] * 2
        yield _to_aligned_columns(
            chunk,
            _build_fragments(chunk, get_tokenizers()) if chunk["last"].any() else sides,
        )

    short_texts = rows.filter(size <= range_bytes).withColumns(
        {"first": F.lit(0), "last": size}
    )
    aligned = map_chunks(short_texts, align_short_texts, _ALIGNED_DDL).union(
        _align_long_texts(
            rows.filter(size > range_bytes), get_tokenizers, range_bytes, fan_in
        )
    )
    return Workspace(spark, "alignment").save(aligned, "aligned", compression="zstd")


class _TokenBatch:
    """One tokenizer's ids for a batch, flattened: `bounds` delimits texts and `stops` groups."""

    def __init__(self, column: Sequence[bytes]):
        flagged_ids = gather(column, ID_DTYPE)
        self.ids = flagged_ids & ~GROUP_END_FLAG
        self.stops = np.flatnonzero(flagged_ids >= GROUP_END_FLAG) + 1
        self.bounds = np.cumsum([0, *map(len, column)]) // ID_DTYPE.itemsize
        self.group_bounds = np.searchsorted(self.stops, self.bounds, "right")


def _load_token_batches(rows: ColumnBatch) -> tuple[_TokenBatch, _TokenBatch]:
    return _TokenBatch(rows["a_groups"]), _TokenBatch(rows["b_groups"])


def _link_keys(a: _TokenBatch, b: _TokenBatch) -> np.ndarray:
    """Pack the last A id and last B id of each group into one 64-bit key."""
    return a.ids[a.stops - 1].astype(np.int64) << 32 | b.ids[b.stops - 1]


def list_groups(aligned: DataFrame) -> DataFrame:
    """Return one row per group: `doc_id`, `group_no`, and `a_ids`/`b_ids` for the same bytes."""

    def explode_groups(rows: ColumnBatch):
        a, b = _load_token_batches(rows)
        n_groups = np.diff(a.group_bounds)
        yield {
            "doc_id": np.repeat(rows["doc_id"], n_groups),
            "group_no": concat_ranges(np.zeros_like(n_groups), n_groups),
            "a_ids": pa.ListArray.from_arrays(
                np.append(0, a.stops), a.ids.astype(np.int32)
            ),
            "b_ids": pa.ListArray.from_arrays(
                np.append(0, b.stops), b.ids.astype(np.int32)
            ),
        }

    schema = "doc_id long, group_no long, a_ids array<int>, b_ids array<int>"
    return map_chunks(aligned, explode_groups, schema)


def count_links(aligned: DataFrame) -> DataFrame:
    """Count how often each (`a_id`, `b_id`) token pair ends at the same byte, as `n_links`.

    When two tokens end at the same byte, one is a suffix of the other. The output therefore has at
    most a few rows per byte of the two vocabularies, regardless of corpus size.
    """

    def count_batch(rows: ColumnBatch):
        links, counts = np.unique(
            _link_keys(*_load_token_batches(rows)), return_counts=True
        )
        yield {"a_id": links >> 32, "b_id": links & 0xFFFFFFFF, "n_links": counts}

    partial_counts = map_chunks(
        aligned, count_batch, "a_id long, b_id long, n_links long"
    )
    return partial_counts.groupBy("a_id", "b_id").agg(F.sum("n_links").alias("n_links"))


def _format_groups(
    a: _TokenBatch, b: _TokenBatch, id_strings: np.ndarray
) -> Iterator[bytes]:
    """Format each text as `a1,a2|b1;a3|b2,b3`.

    `id_strings` maps each id to its decimal string, NUL-padded with room for a trailing delimiter.
    """
    formatted = np.empty(len(a.ids) + len(b.ids), id_strings.dtype)
    delimiters = np.full(len(formatted), ord(","), np.uint8)
    for side, offsets, delimiter in (
        (a, np.append(0, b.stops)[:-1], "|"),
        (b, a.stops, ";"),
    ):
        indices = np.arange(len(side.ids)) + np.repeat(
            offsets, np.diff(side.stops, prepend=0)
        )
        formatted[indices], delimiters[indices[side.stops - 1]] = id_strings[
            side.ids
        ], ord(delimiter)
    formatted.view(np.uint8)[
        id_strings.itemsize - 1 :: id_strings.itemsize
    ] = delimiters
    for start, stop in pairwise((a.bounds + b.bounds).tolist()):
        yield formatted[start:stop].tobytes().translate(None, b"\0")[:-1]


def summarise_alignment(aligned: DataFrame) -> DataFrame:
    """Summarise each aligned text's groups and the corpus-wide frequency of its links.

    `n_a`, `n_b` and `n_groups` count tokens and groups. A link is the pair of tokens that end a
    group, and its count is how often that id pair occurs as a link in the whole table. `count_sum`
    totals these counts over the text's `n_links` links, of which `n_best` have the highest count
    for their B id, ties included. `groups_sha256` hashes the groups formatted as
    `a1,a2|b1;a3|b2,b3`. A text with no tokens gets zero counts and an empty hash.
    """
    links = (
        count_links(aligned)
        .toArrow()
        .sort_by([("a_id", "ascending"), ("b_id", "ascending")])
    )
    a_ids, b_ids, counts = (column.to_numpy() for column in links.columns)
    max_counts = np.zeros(b_ids.max(initial=0) + 1, np.int64)
    np.maximum.at(max_counts, b_ids, counts)
    broadcast_links = aligned.sparkSession.sparkContext.broadcast(
        (a_ids << 32 | b_ids, counts, counts == max_counts[b_ids])
    )
    id_strings = np.empty(0, "S8")

    def summarise_batch(rows: ColumnBatch):
        nonlocal id_strings
        (a, b), (link_keys, link_counts, is_best) = (
            _load_token_batches(rows),
            broadcast_links.value,
        )
        if (max_id := int(max(a.ids.max(initial=0), b.ids.max(initial=0)))) >= len(
            id_strings
        ):
            id_strings = np.arange(2 * max_id + 1).astype(
                f"S{max(len(str(max_id)) + 2, 8)}"
            )
        indices = np.searchsorted(link_keys, _link_keys(a, b))

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.diff(
                np.append(0, np.cumsum(values[indices], dtype=np.int64))[a.group_bounds]
            )

        formatted = _format_groups(a, b, id_strings)
        yield {
            "doc_id": rows["doc_id"],
            "n_a": np.diff(a.bounds),
            "n_b": np.diff(b.bounds),
            **dict.fromkeys(["n_groups", "n_links"], np.diff(a.group_bounds)),
            "n_best": sum_per_text(is_best),
            "count_sum": sum_per_text(link_counts),
            "groups_sha256": [
                hashlib.sha256(text).hexdigest() if text else "" for text in formatted
            ],
        }

    return map_chunks(aligned, summarise_batch, _SUMMARIES_DDL)
