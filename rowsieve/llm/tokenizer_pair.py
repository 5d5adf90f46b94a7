"""Encode the same bytes with two tokenizers: a byte-level BPE (A) and a SentencePiece model (B).

Neither allows a token to span non-whitespace text and a following space, which is validated on
load. Text can therefore be split before such a space, at a *split point*, and the resulting words
encoded independently.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rowsieve.llm.arrays import ID_DTYPE, concat_ranges
from rowsieve.llm.tokens import byte_symbols

# The symbol SentencePiece uses for a space.
_SPACE_PIECE = "▁"

# The last two UTF-8 bytes of each non-ASCII whitespace character and of `_SPACE_PIECE`.
_UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200C),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
]
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(point).encode()[-2:])
    for point in [*_UNICODE_SPACES, 0x3000, ord(_SPACE_PIECE)]
]

# Placeholder id for each byte of a word that does not round-trip through a tokenizer.
LOST_TOKEN_ID = np.uint32((1 << 31) - 1)

# Words are batched because a call to either library costs as much as encoding several words.
_WORDS_PER_CALL = 32


def _ends_with_non_whitespace(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return whether the character just before each offset in `ends` is non-whitespace."""
    last_two = data[np.maximum(ends - 2, 0)].astype(np.uint16) << 8 | data[ends - 1]
    return (data[ends - 1] > ord(" ")) & ~np.isin(last_two, _UNICODE_SPACE_SUFFIXES)


def find_split_points(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces that follow non-whitespace, excluding the last byte of `data`."""
    spaces = np.flatnonzero(data[1:-1] == ord(" ")) + 1
    return spaces[_ends_with_non_whitespace(data, spaces)]


class Vocabulary:
    """A tokenizer's encode function and the byte sequence for each of its token ids."""

    def __init__(
        self, token_bytes: list[bytes], encode: Callable[[list[str]], list[list[int]]]
    ):
        self.spellings, self.encode = token_bytes, encode
        self.lengths = np.array([*map(len, token_bytes), 1], np.int64)

    def ends(self, ids: np.ndarray) -> np.ndarray:
        return np.cumsum(self.lengths.take(ids, mode="clip"))

    def encode_phrases(self, phrases: Sequence[Sequence[bytes]]) -> Iterator[list[int]]:
        texts = [b"".join(words) for words in phrases]
        encoded = self.encode([text.decode(errors="replace") for text in texts])
        for words, text, ids in zip(phrases, texts, encoded, strict=True):
            if b"".join(map(self.spellings.__getitem__, ids)) == text:
                yield ids
            elif len(words) > 1:
                yield from self.encode_phrases([[word] for word in words])
            else:
                yield [LOST_TOKEN_ID] * len(text)


def load_byte_level_vocabulary(definition: bytes) -> Vocabulary:
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain = not config["normalizer"] and all(
        t["special"] for t in config["added_tokens"]
    )
    if not (
        is_plain
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError(
            "the first tokenizer must be a byte-level BPE that splits at spaces"
        )
    # Disable parallelism: a task has one core, and each extra thread would retain memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    to_latin = {ord(symbol): byte for byte, symbol in enumerate(byte_symbols())}
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return Vocabulary(
        [t.translate(to_latin).encode("latin-1", "replace") for t in tokens], encode
    )


def load_sentencepiece_vocabulary(definition: bytes) -> Vocabulary:
    model = SentencePieceProcessor(model_proto=definition)
    pieces = model.id_to_piece(list(range(len(model))))
    if any(re.search(f"[^{_SPACE_PIECE}]{_SPACE_PIECE}", piece) for piece in pieces):
        raise ValueError("the second tokenizer must not have pieces that span words")
    token_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(i)
            else piece.replace(_SPACE_PIECE, " ").encode()
        )
        for i, piece in enumerate(pieces)
    ]
    # Strip the leading space, since the model adds its own.
    return Vocabulary(
        token_bytes, lambda texts: model.encode([t[1:] for t in texts], num_threads=1)
    )


class TokenizerPair:
    def __init__(self, bpe_definition: bytes, sentencepiece_definition: bytes):
        self.sides = load_byte_level_vocabulary(
            bpe_definition
        ), load_sentencepiece_vocabulary(sentencepiece_definition)

    def encode(self, passages: Sequence[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the concatenated token ids of `passages` and their end offsets, for A and for B.

        Each passage must be a space followed by text. Each distinct word is encoded only once.
        """
        joined = b"".join(passages)
        data = np.frombuffer(joined, np.uint8)
        ends = np.cumsum([0, *map(len, passages)])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[find_split_points(data)] = True
        is_boundary[ends - 1] = False
        is_boundary[ends] = True
        bounds = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(joined)]
        word_array = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
        word_array = word_array.dictionary_encode()
        words = word_array.dictionary.to_numpy(zero_copy_only=False)
        indices = word_array.indices.to_numpy()

        word_ends = np.cumsum(list(map(len, words)))
        is_phrase_end = ~_ends_with_non_whitespace(
            np.frombuffer(b"".join(words), np.uint8), word_ends
        )
        is_phrase_end[::-_WORDS_PER_CALL] = True
        phrases = [
            words[a:b] for a, b in pairwise([0, *(np.flatnonzero(is_phrase_end) + 1)])
        ]
        encoded = []
        for vocab in self.sides:
            word_token_ids = np.fromiter(
                chain.from_iterable(vocab.encode_phrases(phrases)), ID_DTYPE
            )
            stops = np.searchsorted(vocab.ends(word_token_ids), word_ends, "right")
            counts = np.diff(stops, prepend=0)
            ids = word_token_ids[
                concat_ranges((stops - counts)[indices], counts[indices])
            ]
            encoded.append((ids, vocab.ends(ids)))
        return encoded
