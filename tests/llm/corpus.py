"""Helpers for building small test tables. All texts and vectors are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.llm.jobs import TOKENIZER
from rowsieve.llm.tokens import tokenizer_path

WORD_TOKENIZER = tokenizer_path(TOKENIZER)
BYTE_TOKENIZER = tokenizer_path("byte_bpe_50k.json")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "12345 !!! 6.5",
    "It's THEY'LL don't 'S !'s ''",
    "ÉCOLE e\u0301cole J\u030c İstanbul ΟΔΟΣ Straße ª²¼µÿ",
    "no\u00a0break\u2003em\u0085next \x1cfile\x00nul\u200bzero \u0301",
    "日本語のテキスト 🙂👍🏽 العربية",
    "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|> <|",
    "ab" * 3000,
    "-" * 700,
]

# Column names that operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "ids",
    "key",
    "shard",
    "bucket",
    "size",
    "start",
    "starts",
    "kept",
    "row",
    "score",
    "rank",
    "host",
    "path",
    "rule",
    "verdict",
    "original",
    "vector",
    "group",
    "n_rows",
    "held_out",
)


def random_text(n_words: int, seed: int, alphabet: str = "aeioubdklmnprst") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: pa.DataType
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose column name collisions."""
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))
    return df.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMN_NAMES}
    ).repartition(3)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def make_embeddings_df(
    spark: SparkSession, rows: Iterable[Sequence], element_type=pa.float32
) -> DataFrame:
    return table(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(element_type()),
        label=pa.int32(),
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
