"""A multi-index Hamming join on signatures of 16-bit symbols."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.llm.buckets import find_candidate_buckets, find_spanning_links
from rowsieve.llm.components import connected_components
from rowsieve.llm.tasks import ColumnBatch, gather

SYMBOL_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class HammingIndex:
    """Splits signatures into `n_chunks` chunks, each indexed to tolerate `errors` mismatches.

    Two signatures that differ in more than `errors` symbols in every chunk have a Hamming distance
    above `radius`. By the pigeonhole principle, any two within the radius share a bucket.
    """

    n_chunks: int = 24
    chunk_symbols: int = 5
    errors: int = 1

    @property
    def n_symbols(self) -> int:
        return self.n_chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        return self.n_chunks * (self.errors + 1) - 1

    def postings(self, signatures: DataFrame) -> DataFrame:
        """Return one (`id`, `bucket`) row per chunk and combination of omitted symbols."""
        chunk_bytes = self.chunk_symbols * SYMBOL_DTYPE.itemsize
        chunk_index = F.explode(F.sequence(F.lit(0), F.lit(self.n_chunks - 1)))
        chunks = signatures.withColumn("chunk", chunk_index).withColumn(
            "symbols",
            F.expr(f"substring(signature, chunk * {chunk_bytes} + 1, {chunk_bytes})"),
        )
        positions = range(1, chunk_bytes + 1, SYMBOL_DTYPE.itemsize)
        symbols = [
            F.substring("symbols", pos, SYMBOL_DTYPE.itemsize) for pos in positions
        ]
        subsets = combinations(symbols, self.chunk_symbols - self.errors)
        buckets = [
            F.xxhash64("chunk", F.lit(i), *subset) for i, subset in enumerate(subsets)
        ]
        return chunks.select("id", F.explode(F.array(*buckets)).alias("bucket"))

    def within_radius(self, batch: ColumnBatch):
        signatures = gather(batch["signature"], SYMBOL_DTYPE).reshape(
            -1, self.n_symbols
        )

        def is_match(query: int, candidates: np.ndarray) -> np.ndarray:
            mismatches = (signatures[candidates] != signatures[query]).view(np.uint8)
            return mismatches.sum(axis=1, dtype=np.uint16) <= self.radius

        return is_match


def hamming_components(signatures: DataFrame, index: HammingIndex) -> DataFrame:
    """Return `id` and `component_id` for each stored signature with a neighbour within the radius.

    Any two signatures within the radius end up in the same component. Bucket sizes are not capped,
    and candidate pairs are never materialized.
    """
    signatures = signatures.select("id", "signature")
    n_bytes = F.lit(index.n_symbols * SYMBOL_DTYPE.itemsize).cast("long")
    members = find_candidate_buckets(index.postings(signatures)).withColumn(
        "n_bytes", n_bytes
    )
    return connected_components(
        find_spanning_links(members, signatures, index.within_radius)
    )
