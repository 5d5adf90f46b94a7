"""Tokenization with the `tokenizers` library and a per-worker word cache.

Token ids are serialized as little-endian uint32. Read them with `numpy.frombuffer(ids, ID_DTYPE)`.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rowsieve import storage
from rowsieve.llm.word_table import WordCache

# About 15 MB per worker. Frequent words appear early, so a full cache stops growing and never evicts.
MAX_CACHED_WORDS = 100_000
_MAX_CACHED_WORD_LENGTH = 64

# `WordCache` needs about 30x the input size in memory, so larger inputs are encoded word by word.
MAX_BYTES_AT_ONCE = 4 << 20

_TRAILING_PUNCTUATION = ".,;:!?"

# Serialized normalizer and pre-tokenizer config of lowercasing tokenizers that drop whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Printable Latin-1, which all Unicode versions normalize, lowercase and classify identically.
_PRINTABLE = frozenset(map(chr, [*range(0x21, 0x7F), *range(0xA1, 0x100)]))


def byte_symbols() -> list[str]:
    """Return the character that represents each byte in a byte-level vocabulary."""
    printable_bytes = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    placeholders = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable_bytes else next(placeholders))
        for byte in range(0x100)
    ]


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of `name` in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return storage.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder(dict):
    """Encodes UTF-8 text as `tokenizers` does, without special tokens, truncation or padding.

    If the tokenizer drops whitespace, a text's ids are the concatenated ids of its words, which
    this dict caches by word. `encode_all` adds a much larger `WordCache` in front of it. Other
    tokenizers encode whole texts.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.model = self.library.model
        config = json.loads(definition)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self.by_words = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_PRE_TOKENIZERS
            and all(
                _PRINTABLE.issuperset(token) and not token[0].isalpha()
                for token in added_tokens
            )
        )
        # A plain word cannot contain an added token, so it is pre-tokenized without the library.
        self.is_plain = (_PRINTABLE - {token[0] for token in added_tokens}).issuperset
        letters, numbers = (
            "".join(filter(predicate, _PRINTABLE))
            for predicate in (str.isalpha, str.isnumeric)
        )
        latin_pattern = _PRE_TOKENIZER_PATTERN.replace(r"\p{L}", letters).replace(
            r"\p{N}", numbers
        )
        self.find_pieces = re.compile(latin_pattern).findall
        self.symbols = byte_symbols()
        self.greatest_id = max(self.library.get_vocab().values())
        punctuation = "".join(set(_TRAILING_PUNCTUATION).difference(*added_tokens))
        self.table = WordCache(self.greatest_id, punctuation.encode())

    def encode_all(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode a batch of texts. Equivalent to calling `encode` on each, but much faster."""
        if self.by_words and sum(map(len, texts)) <= MAX_BYTES_AT_ONCE:
            return self.table.encode(texts, self.__getitem__)
        return list(map(self.encode, texts))

    def encode(self, text: bytes) -> bytes:
        if self.by_words:
            return b"".join(map(self.__getitem__, text.split()))
        return self.encode_anything(text.decode(errors="replace"))

    def encode_anything(self, text: str) -> bytes:
        return pack_ids(self.library.encode(text, add_special_tokens=False).ids)

    def encode_piece(self, symbols: str) -> bytes:
        return pack_ids([token.id for token in self.model.tokenize(symbols)])

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if word.isalpha() and word.islower():
            ids = self.encode_piece(text)
        elif not self.is_plain(text):
            ids = self.encode_anything(text)
        elif (pieces := self.find_pieces(text.lower())) == [text]:
            ids = self.encode_piece(word.decode("latin-1").translate(self.symbols))
        else:
            ids = b"".join([self[piece.encode()] for piece in pieces])
        if len(self) < MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


def read_tokenizer_definition(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from a URI or a local path on the driver."""
    return storage.read_bytes(spark, path) if ":/" in path else Path(path).read_bytes()


def broadcast_factory(spark: SparkSession, build: Callable, *definitions) -> Callable:
    """Broadcast `definitions` and return a getter that lazily calls `build(*definitions)`.

    Each worker builds the object once and stores it on the broadcast value, so its caches are
    reused across that worker's tasks.
    """
    broadcast = spark.sparkContext.broadcast({"definitions": definitions})

    def get_or_build():
        state = broadcast.value
        if "built" not in state:
            state["built"] = build(*state["definitions"])
        return state["built"]

    return get_or_build


def broadcast_tokenizer(
    spark: SparkSession, path: str, kind: type[TextEncoder] = TextEncoder
) -> Callable[[], TextEncoder]:
    """Broadcast the tokenizer file at `path` and return a getter for the worker's encoder."""
    return broadcast_factory(
        spark, kind, read_tokenizer_definition(spark, path).decode()
    )
