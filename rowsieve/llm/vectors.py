"""Input preparation for vector operators and helpers for double-precision cosine similarity."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from rowsieve.llm.tables import deduplicate_by_id


def prepare_vectors(vectors_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return `id` and `vector`, deduplicated by id, keeping the row with the greatest embedding.

    `vector` is null unless all components are finite and at least one is non-zero.
    """
    is_float32 = (
        vectors_df.select("embedding").schema[0].dataType.elementType == FloatType()
    )
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = is_finite & F.exists(vector, lambda x: x != 0)
    return deduplicate_by_id(vectors_df, "vec_id", "embedding").select(
        F.col("vec_id").cast("long").alias("id"),
        F.when(is_valid, vector).alias("vector"),
        *extra_cols,
    )


def to_unit_matrix(vectors: Sequence[np.ndarray]) -> np.ndarray:
    """Stack vectors of equal dimension into a float64 matrix with L2-normalized rows."""
    matrix = np.concatenate(vectors, dtype=np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def group_by_dimension(vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the vector indices and their `to_unit_matrix` result for each distinct dimension."""
    dims = np.array(list(map(len, vectors)))
    for dim in np.unique(dims).tolist():
        indices = np.flatnonzero(dims == dim)
        yield indices, to_unit_matrix(vectors[indices])


def random_rotation(
    n_rows: int, n_columns: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a uniformly random matrix with orthonormal rows or columns, whichever are fewer."""
    u, _, vh = np.linalg.svd(
        rng.standard_normal((n_rows, n_columns)), full_matrices=False
    )
    return u @ vh
