"""Byte-pair encoding (BPE) and decoding, using a contiguous rank array to select merges."""

from __future__ import annotations

import heapq
import json
from collections.abc import Mapping, Sequence

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.llm.arrays import ID_DTYPE
from rowsieve.llm.tables import select_text_bytes
from rowsieve.llm.tasks import ColumnBatch, map_chunks
from rowsieve.llm.tokens import TextEncoder, pack_ids, broadcast_tokenizer

NO_MERGE = 1 << 62

# Scanning is quadratic in word length, so longer words use a heap, which gives the same merges.
MAX_SCANNED_WORD_LENGTH = 256

MergeRanks = Mapping[tuple[int, int], int]


def merge_by_scanning(
    parts: list[int], rank_of: MergeRanks, merged: Sequence[int]
) -> list[int]:
    """Apply BPE merges to a short word in place.

    `ranks[i]` is the merge rank of `parts[i]` and `parts[i + 1]`. Each step merges the leftmost
    pair with the lowest rank and recomputes only the two adjacent ranks.
    """
    get_rank = rank_of.get
    ranks = [get_rank(pair, NO_MERGE) for pair in zip(parts, parts[1:], strict=False)]
    while ranks and (min_rank := min(ranks)) != NO_MERGE:
        pos = ranks.index(min_rank)
        parts[pos] = token = merged[min_rank]
        del parts[pos + 1], ranks[pos]
        if pos:
            ranks[pos - 1] = get_rank((parts[pos - 1], token), NO_MERGE)
        if pos < len(ranks):
            ranks[pos] = get_rank((token, parts[pos + 1]), NO_MERGE)
    return parts


def merge_by_heap(
    parts: list[int], rank_of: MergeRanks, merged: Sequence[int]
) -> list[int]:
    """Apply the same merges as `merge_by_scanning` in O(n log n) time, for long words."""
    tombstone, n_parts = -1, len(parts)
    parts = [*parts, tombstone]
    prev_pos = list(range(-1, n_parts))
    next_pos = list(range(1, n_parts + 2))
    pairs = enumerate(zip(parts, parts[1:], strict=False))
    heap = sorted((rank_of[pair], pos) for pos, pair in pairs if pair in rank_of)
    while heap:
        rank, pos = heapq.heappop(heap)
        if rank_of.get((parts[pos], parts[next_pos[pos]])) != rank:
            continue
        parts[pos], parts[next_pos[pos]] = merged[rank], tombstone
        next_pos[pos] = next_pos[next_pos[pos]]
        prev_pos[next_pos[pos]] = pos
        for left in (prev_pos[pos], pos):
            if left >= 0 and (pair := (parts[left], parts[next_pos[left]])) in rank_of:
                heapq.heappush(heap, (rank_of[pair], left))
    return [part for part in parts if part != tombstone]


class BytePairCodec(TextEncoder):
    """Encoder and decoder built from the vocabulary and merges of a byte-level `tokenizers` file.

    The library is only used to normalize and pre-tokenize unusual text, so that its Unicode tables
    apply.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        config = json.loads(definition)
        _validate_tokenizer_config(config)
        model = config["model"]
        self.vocabulary = vocabulary = model["vocab"]
        self.word_end = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.rank_of = {
            (vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)
        }
        self.merged = [vocabulary[a + b] for a, b in pairs]

        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        longest_first = map(regex.escape, sorted(self.added, key=len, reverse=True))
        self.split_at_added = regex.compile(
            f"({'|'.join(longest_first) or '(?!)'})"
        ).split

        byte_map = {ord(symbol): byte for byte, symbol in enumerate(self.symbols)}
        self.separator = b"" if config["decoder"] else b" "
        self.spellings = np.full(
            max((vocabulary | self.added).values()) + 1, None, object
        )
        for token, token_id in (vocabulary | self.added).items():
            as_bytes = config["decoder"] and all(
                ord(symbol) in byte_map for symbol in token
            )
            token_bytes = (
                token.translate(byte_map).encode("latin-1")
                if as_bytes
                else token.encode()
            )
            self.spellings[token_id] = token_bytes

    def encode_piece(self, symbols: str) -> bytes:
        parts = list(map(self.vocabulary.__getitem__, symbols))
        parts[-1] = self.vocabulary[symbols[-1] + self.word_end]
        merge = (
            merge_by_scanning
            if len(parts) <= MAX_SCANNED_WORD_LENGTH
            else merge_by_heap
        )
        return pack_ids(merge(parts, self.rank_of, self.merged))

    def encode_anything(self, text: str) -> bytes:
        normalizer = self.library.normalizer
        pre_tokenizer = self.library.pre_tokenizer
        ids = []
        for segment in filter(None, self.split_at_added(text)):
            if segment in self.added:
                ids.append(pack_ids([self.added[segment]]))
                continue
            pieces = pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(segment) if normalizer else segment
            )
            ids.extend(self.encode_piece(symbols) for symbols, _ in pieces)
        return b"".join(ids)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids, keeping special tokens and skipping unknown ids as the library does."""
        valid_ids = ids[(ids >= 0) & (ids < len(self.spellings))]
        text_bytes = self.separator.join(
            filter(None, self.spellings[valid_ids].tolist())
        )
        return text_bytes.decode(errors="replace")


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        or (config["decoder"] or {}).get("type") not in (None, "ByteLevel")
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def encode_texts(
    docs: DataFrame, tokenizer: str, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row's full text with the `tokenizer` file, returning `doc_id` and `ids`.

    With `round_trip`, also return the text `decoded` from those ids. Null or blank text yields no
    ids, duplicate rows are preserved, and empty input gives empty output. No shuffle is needed.
    """
    get_codec = broadcast_tokenizer(docs.sparkSession, tokenizer, BytePairCodec)

    def encode_batch(batch: ColumnBatch):
        codec = get_codec()
        ids = [
            np.frombuffer(packed, ID_DTYPE).view(np.int32)
            for packed in codec.encode_all(batch["text"])
        ]
        decoded = {"decoded": list(map(codec.decode, ids))} if round_trip else {}
        yield {"doc_id": batch["doc_id"], "ids": ids, **decoded}

    schema = "doc_id long, ids array<int>" + (", decoded string" if round_trip else "")
    return map_chunks(select_text_bytes(docs), encode_batch, schema)


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `text`.

    A null array decodes to an empty string, and null token ids are skipped.
    """
    get_codec = broadcast_tokenizer(encoded.sparkSession, tokenizer, BytePairCodec)

    def decode_batch(batch: ColumnBatch):
        yield {
            "doc_id": batch["doc_id"],
            "text": list(map(get_codec().decode, batch["ids"])),
        }

    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<long>").alias("ids")
    rows = encoded.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), ids
    )
    return map_chunks(rows, decode_batch, "doc_id long, text string", max_rows=256)
