"""Nearest neighbours by multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each vector gets a binary code: its signs under a rotation learned by iterative quantisation. The
code is split into substrings, each the key of a hash table. By the pigeonhole principle, probing
all `m` tables with up to `e` flipped bits finds every code within the Hamming radius
`m * (e + 1) - 1`. These candidates are reranked by exact cosine similarity.

The search is a join on substrings. Each table is partitioned into cells by key prefix, and a query
is routed only to the cells within its bit error budget. Cells store codes, not floats. Candidate
ids are then sent to the shard that stores their vectors, so each round shuffles every code and
vector once, regardless of the number of queries.

The radius is adaptive. Each query expands it until a vector as close as its current k-th best would
have been found with probability `recall`. This terminates early on clustered data; on unstructured
data, probing ends up scanning most codes and saves only the floating-point arithmetic.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsieve.frames import union_all
from rowsieve.llm.arrays import mix64, concat_ranges
from rowsieve.llm.tables import join_materialized
from rowsieve.llm.tasks import (
    ColumnBatch,
    gather,
    map_chunks,
    scatter,
    shard_for_hashes,
    stream_groups,
)
from rowsieve.llm.vectors import (
    group_by_dimension,
    random_rotation,
    to_unit_matrix,
    prepare_vectors,
)
from rowsieve.operators.skew import lookup_join
from rowsieve.storage import Workspace

N_TABLES, SUBSTRING_BITS = 8, 16
CODE_BITS = N_TABLES * SUBSTRING_BITS

# Each task keeps one cell of codes or one shard of vectors in memory and streams the queries.
CELL_CODES = 1 << 16
SHARD_VECTORS, SHARD_COMPONENTS = 1 << 15, 1 << 22

# Maximum number of dimensions used for encoding. Any further dimensions are folded onto these.
_MAX_DIMENSIONS = 4096

_ROTATION_ITERATIONS = 20

# Minimum number of candidates to rerank per requested neighbour.
_MIN_CANDIDATES = 8

# Allows two bit errors per table, enough to reach a query's own cluster.
_INITIAL_RADIUS = 3 * N_TABLES - 1

_CELL = ["table", "prefix"]
_PROBE = ("id", "code", "beyond", "radius")
_RESULTS_SCHEMA = "query_id long, vec_id long, score double, n_ranked long"


def learn_rotation(sample: np.ndarray, seed: int = 0) -> np.ndarray:
    """Learn a rotation for sign-quantising the unit vectors in `sample` (Gong and Lazebnik, 2011).

    Codes and rotation are optimised alternately. For low-dimensional vectors, several rotations
    are concatenated to fill the code.
    """
    rng = np.random.default_rng(seed)
    width = sample.shape[1]
    rotations = []
    for start_bit in range(0, CODE_BITS, width):
        rotation = random_rotation(width, min(width, CODE_BITS - start_bit), rng)
        # The rotation is underdetermined with fewer vectors than dimensions.
        for _ in range(_ROTATION_ITERATIONS if len(sample) > width else 0):
            u, _, vt = np.linalg.svd(
                sample.T @ np.sign(sample @ rotation), full_matrices=False
            )
            rotation = u @ vt
        rotations.append(rotation)
    return np.hstack(rotations)


def _resize_vectors(vectors: np.ndarray, width: int) -> np.ndarray:
    """Normalise vectors and resize them to `width` by zero-padding or folding with random signs."""
    matrix = np.zeros((len(vectors), width))
    for indices, unit_vectors in group_by_dimension(vectors):
        blocks = np.pad(
            unit_vectors, ((0, 0), (0, -unit_vectors.shape[1] % width))
        ).reshape(len(unit_vectors), -1, width)
        blocks[:, 1:] *= np.random.default_rng(0).choice([-1, 1], blocks[0, 1:].shape)
        matrix[indices] = blocks.sum(axis=1)
    return matrix


def encode(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Return each vector's binary code as a row of substrings."""
    return np.packbits(
        _resize_vectors(vectors, len(rotation)) @ rotation > 0, axis=1
    ).view(np.uint16)


class BitFlipMasks:
    """All XOR masks over `n_bits` bits, ordered by the number of bits they flip."""

    def __init__(self, n_bits: int):
        popcounts = np.bitwise_count(np.arange(1 << n_bits))
        self.masks = np.argsort(popcounts, kind="stable")
        self.ends = np.cumsum(np.bincount(popcounts))

    def up_to(self, n_errors: int) -> np.ndarray:
        return self.masks[: self.ends[min(n_errors, len(self.ends) - 1)]]


class IndexCell:
    """Codes that share the first `prefix_bits` of substring `table`, indexed by its other bits."""

    def __init__(self, codes: np.ndarray, table: int, prefix_bits: int):
        self.codes = codes
        self.table = table
        self.n_bits = SUBSTRING_BITS - prefix_bits
        self.words = np.ascontiguousarray(codes.view(np.uint64).T)
        keys = codes[:, table].astype(np.int64) % (1 << self.n_bits)
        self.rows, self.sizes = np.argsort(keys), np.bincount(
            keys, minlength=1 << self.n_bits
        )
        self.starts, self.flips = np.cumsum(self.sizes) - self.sizes, BitFlipMasks(
            self.n_bits
        )

    def probe(self, code: np.ndarray, prev_radius: int, radius: int) -> np.ndarray:
        """Return rows at a distance in `(prev_radius, radius]` that no earlier table would find."""
        max_errors = radius // N_TABLES
        query_key = int(code[self.table])
        prefix_errors = (
            (query_key ^ int(self.codes[0, self.table])) >> self.n_bits
        ).bit_count()
        buckets = query_key % (1 << self.n_bits) ^ self.flips.up_to(
            max_errors - prefix_errors
        )
        buckets = buckets[self.sizes[buckets] > 0]
        hits = self.rows[concat_ranges(self.starts[buckets], self.sizes[buckets])]
        word_pairs = zip(self.words, code.view(np.uint64), strict=True)
        distances = sum(
            np.bitwise_count(words[hits] ^ word) for words, word in word_pairs
        )
        hits = hits[(distances > prev_radius) & (distances <= radius)]
        earlier_errors = np.bitwise_count(
            self.codes[hits, : self.table] ^ code[: self.table]
        )
        return hits[(earlier_errors > max_errors).all(axis=1)]


def hamming_radius_for_recall(cosine: float, recall: float) -> int:
    """Return the Hamming radius that contains a vector at `cosine` with probability `recall`.

    Each bit differs with probability angle / pi, so the radius is a binomial quantile.
    """
    p = math.acos(min(1.0, max(-1.0, cosine))) / math.pi
    cdf = 0.0
    for radius in range(CODE_BITS):
        cdf += (
            math.comb(CODE_BITS, radius) * p**radius * (1 - p) ** (CODE_BITS - radius)
        )
        if cdf >= recall:
            return radius
    return CODE_BITS


@dataclass(frozen=True)
class VectorIndex:
    """Two materialised tables: `rows` (`id`, `vector`, `code`, `shard`) and the non-empty `cells`.

    An oversized cell, such as one from a very large cluster, is split into `n_parts` partitions.
    """

    rows: DataFrame
    cells: DataFrame
    rotation: np.ndarray
    n_vectors: int
    n_shards: int
    prefix_bits: int


def _assign_cells(rows: DataFrame, prefix_bits: int) -> DataFrame:
    entries = rows.selectExpr("id", "code", "posexplode(substrings) AS (table, key)")
    prefix = F.shiftright("key", SUBSTRING_BITS - prefix_bits)
    return entries.withColumn("prefix", prefix).drop("key")


def build_index(vectors: DataFrame, sample_size: int = 10_000) -> VectorIndex:
    """Index all vectors, learning the rotation from at most `sample_size` sampled by id hash.

    Vectors that are null, zero, or contain a null or non-finite component are skipped. A few
    outliers with far more dimensions than the rest cost only their own storage. Rows are
    deduplicated by id, keeping the greatest embedding. Empty input produces an empty index.
    """
    rows = prepare_vectors(vectors).filter("vector IS NOT NULL")
    n_vectors, n_components, width = rows.selectExpr(
        "count(*)",
        "zeroifnull(sum(size(vector)))",
        f"least(nvl(percentile_approx(size(vector), 0.99), 1), {_MAX_DIMENSIONS})",
    ).first()
    id_hash = F.xxhash64("id")
    is_sampled = (id_hash % max(1, n_vectors // sample_size) == 0) & (
        F.size("vector") <= width
    )
    sample = (
        rows.filter(is_sampled).orderBy(id_hash).limit(sample_size).toArrow()["vector"]
    )
    rotation = learn_rotation(
        _resize_vectors(sample.to_numpy(zero_copy_only=False), width)
    )
    n_shards = max(n_vectors // SHARD_VECTORS, n_components // SHARD_COMPONENTS) + 1
    prefix_bits = min((n_vectors // CELL_CODES).bit_length(), SUBSTRING_BITS)

    def encode_batch(batch: ColumnBatch):
        codes = encode(batch["vector"], rotation)
        yield {
            **batch,
            "code": [code.tobytes() for code in codes],
            "substrings": list(codes.astype(np.int32)),
            "shard": _shard_for_ids(batch["id"], n_shards),
        }

    workspace = Workspace(vectors.sparkSession, "index")
    vector_type = dict(rows.dtypes)["vector"]
    schema = (
        f"id long, vector {vector_type}, code binary, substrings array<int>, shard long"
    )
    encoded = workspace.save(map_chunks(rows, encode_batch, schema), "rows")
    n_parts = F.ceil(F.count("*") / CELL_CODES).alias("n_parts")
    cells = workspace.save(
        _assign_cells(encoded, prefix_bits).groupBy(*_CELL).agg(n_parts), "cells"
    )
    return VectorIndex(encoded, cells, rotation, n_vectors, n_shards, prefix_bits)


def _shard_for_ids(ids: np.ndarray, n_shards: int) -> np.ndarray:
    return shard_for_hashes(mix64(ids.view(np.uint64)), n_shards)


def _cogroup_apply(
    held: DataFrame, queries: DataFrame, keys: list[str], func, schema: str
) -> DataFrame:
    """Cogroup by `keys` and call `func` with the buffered `held` rows and a stream of `queries`."""

    def process_group(batches: Iterator[ColumnBatch]):
        buffered = []
        for batch in batches:
            buffered.append(
                {name: column[~batch["asks"]] for name, column in batch.items()}
            )
            if batch["asks"].any():
                build_side = {
                    name: np.concatenate([part[name] for part in buffered])
                    for name in batch
                }
                first_queries = {
                    name: column[batch["asks"]] for name, column in batch.items()
                }
                yield from (
                    func(build_side, chain([first_queries], batches))
                    if len(build_side["id"])
                    else ()
                )
                return

    sides = [
        held.withColumn("asks", F.lit(False)),
        queries.withColumn("asks", F.lit(True)),
    ]
    return stream_groups(
        union_all(sides), keys, process_group, schema, order=["asks", "id"]
    )


def _generate_probes(rows: ColumnBatch, rotation: np.ndarray, prefix_bits: int):
    flip_masks = BitFlipMasks(prefix_bits)
    codes = encode(rows["vector"], rotation)
    for i, code in enumerate(codes):
        query_prefixes = code.astype(np.int32)[:, None] >> SUBSTRING_BITS - prefix_bits
        prefixes = query_prefixes ^ flip_masks.up_to(
            rows["radius"][i] // N_TABLES
        ).astype(np.int32)
        yield {
            **{
                key: np.repeat(rows[key][i], prefixes.size)
                for key in ("id", "beyond", "radius")
            },
            "code": [code.tobytes()] * prefixes.size,
            "table": np.repeat(np.arange(N_TABLES, dtype=np.int32), prefixes.shape[1]),
            "prefix": prefixes.ravel(),
        }


def _find_candidates(
    index: VectorIndex, rows: DataFrame, queries: DataFrame
) -> DataFrame:
    """Find the candidates at a Hamming distance in `(beyond, radius]` of each query.

    Returns one row per query `id` and `shard`, with the candidate ids packed as bytes in `found`.
    """
    prefix_bits = index.prefix_bits
    n_shards = index.n_shards

    def probe_cell(held: ColumnBatch, batches: Iterable[ColumnBatch]):
        codes = gather(held["code"], np.uint16).reshape(-1, N_TABLES)
        cell = IndexCell(codes, int(held["table"][0]), prefix_bits)
        for probes in batches:
            for query_id, code, prev_radius, radius in zip(
                *map(probes.get, _PROBE), strict=True
            ):
                hits = cell.probe(
                    np.frombuffer(code, np.uint16), int(prev_radius), int(radius)
                )
                if len(ids := held["id"][hits]):
                    by_shard = scatter(_shard_for_ids(ids, n_shards), found=ids)
                    yield {
                        "id": np.repeat(query_id, len(by_shard["shard"])),
                        **by_shard,
                    }

    probes = map_chunks(
        queries,
        partial(_generate_probes, rotation=index.rotation, prefix_bits=prefix_bits),
        "id long, code binary, beyond int, radius int, table int, prefix int",
    )
    entries, probes = (
        lookup_join(side, index.cells, _CELL, "inner") for side in (rows, probes)
    )
    candidates = _cogroup_apply(
        entries.withColumn("part", F.pmod(F.xxhash64("id"), "n_parts")).drop("n_parts"),
        probes.withColumn("part", F.expr("explode(sequence(0, n_parts - 1))")).drop(
            "n_parts"
        ),
        [*_CELL, "part"],
        probe_cell,
        "id long, shard long, found binary",
    )
    return candidates.groupBy("id", "shard").agg(F.listagg("found").alias("found"))


def _rerank(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return the top `k` ids in `found` per query and shard, scanning the shard if it is null."""

    def rerank_shard(held: ColumnBatch, batches: Iterable[ColumnBatch]):
        by_dimension = {
            matrix.shape[1]: (held["id"][idx], matrix)
            for idx, matrix in group_by_dimension(held["vector"])
        }
        for batch in batches:
            for query_id, vector, packed_ids in zip(
                *map(batch.get, ("id", "vector", "found"))
            ):
                if len(vector) not in by_dimension:
                    continue
                (ids, matrix), (query,) = by_dimension[len(vector)], to_unit_matrix(
                    [vector]
                )
                if packed_ids is not None:
                    candidate_ids = np.sort(np.frombuffer(packed_ids, np.int64))
                    idx = np.searchsorted(ids, candidate_ids).clip(max=len(ids) - 1)
                    ids, matrix = (
                        column[idx[ids[idx] == candidate_ids]]
                        for column in (ids, matrix)
                    )
                non_self = np.flatnonzero(ids != query_id)
                shortlist = _top_k_with_ties(non_self, (matrix @ query)[non_self], k)
                # Sum row by row so that equal vectors get equal scores regardless of position.
                scores = (matrix[shortlist] * query).sum(axis=1).clip(-1, 1)
                top_k = np.lexsort((ids[shortlist], -scores))[:k]
                yield {
                    "query_id": np.repeat(query_id, len(top_k)),
                    "vec_id": ids[shortlist[top_k]],
                    "score": scores[top_k],
                    "n_ranked": len(non_self) * (np.arange(len(top_k)) == 0),
                }

    vectors = rows.select("id", "vector", "shard")
    return _cogroup_apply(
        vectors,
        queries.select(*vectors.columns, "found"),
        ["shard"],
        rerank_shard,
        _RESULTS_SCHEMA,
    )


def _top_k_with_ties(rows: np.ndarray, cosines: np.ndarray, k: int) -> np.ndarray:
    """Return the top `k` rows, plus any that tie with them within rounding error."""
    return (
        rows
        if len(rows) <= k
        else rows[cosines >= np.partition(cosines, -k)[-k] - 1e-12]
    )


def _top_k_per_query(found: DataFrame, k: int) -> DataFrame:
    """Keep the top `k` rows per query, with the query's total `n_ranked` on the first row."""
    query_window = Window.partitionBy("query_id")
    rank = F.row_number().over(query_window.orderBy(F.desc("score"), "vec_id"))
    n_ranked = F.when(
        F.col("rank") == 1, F.sum("n_ranked").over(query_window)
    ).otherwise(0)
    return (
        found.withColumn("rank", rank)
        .withColumn("n_ranked", n_ranked)
        .filter(f"rank <= {k}")
    )


def nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int = 5, recall: float = 0.97
) -> DataFrame:
    """Return each query's approximate `k` nearest: `query_id`, `rank`, `vec_id`, cosine `score`.

    `queries` has the columns `vec_id` and `embedding`. A query never matches its own id or a vector
    of a different dimension, and one that cannot be normalised matches nothing. Ties are broken by
    the smaller id. If there are fewer than `k` candidates, all are returned. An empty index or
    empty `queries` produces no rows.

    The search takes at most three rounds of increasing radius: the query's own cluster, the radius
    at which random codes would yield enough candidates, and the radius its k-th best requires.
    """
    workspace = Workspace(queries.sparkSession, "search")
    min_candidates = _MIN_CANDIDATES * k
    # Only the first k + 1 duplicates of a vector can appear in a result, so tasks keep no more.
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    rows = workspace.save(
        index.rows.withColumn("copy", duplicate_rank).filter(f"copy <= {k + 1}"), "rows"
    )
    active_queries = (
        prepare_vectors(queries)
        .filter("vector IS NOT NULL")
        .withColumn("radius", F.lit(-1))
    )
    results = index.rows.sparkSession.range(0).selectExpr(
        "id AS query_id", "id AS vec_id", "0D AS score", "id AS n_ranked", "0 AS rank"
    )
    radius_by_angle = F.lit(
        [
            hamming_radius_for_recall(math.cos(math.radians(angle)), recall)
            for angle in range(181)
        ]
    )
    baseline_radius = hamming_radius_for_recall(
        0, 2 * min_candidates / max(index.n_vectors, 1)
    )
    for max_radius in sorted(
        {_INITIAL_RADIUS, max(baseline_radius, _INITIAL_RADIUS), CODE_BITS}
    ):
        required_radius = radius_by_angle[
            F.ceil(F.degrees(F.acos(F.min("score")))).cast("int")
        ]
        query_radii = results.groupBy(F.col("query_id").alias("id")).agg(
            F.when(F.sum("n_ranked") >= min_candidates, required_radius).alias("needed")
        )
        expanded = active_queries.join(
            query_radii.hint("merge"), "id", "left"
        ).selectExpr(
            "id", "vector", "radius AS beyond", f"least(needed, {max_radius}) AS radius"
        )
        active_queries, metrics = workspace.save_measuring(
            expanded.filter("radius > beyond"),
            f"asking-{max_radius}",
            F.count("*").alias("n_queries"),
        )
        if not metrics["n_queries"]:
            break
        candidates = _find_candidates(
            index, _assign_cells(rows, index.prefix_bits), active_queries
        )
        reranked = _rerank(
            rows,
            join_materialized(candidates, active_queries.select("id", "vector"), "id"),
            k,
        )
        results = workspace.save(
            _top_k_per_query(results.drop("rank").union(reranked), k),
            f"found-{max_radius}",
        )
    return results.select("query_id", "rank", "vec_id", "score")


def measure_recall(
    index: VectorIndex, queries: DataFrame, found: DataFrame, k: int = 5
) -> float:
    """Return the recall at `k` of `found`, measured against a brute-force search of every shard."""
    all_shards = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(index.n_shards - 1)))
    shard_queries = (
        prepare_vectors(queries)
        .filter("vector IS NOT NULL")
        .withColumn("shard", all_shards)
    )
    ground_truth = _top_k_per_query(
        _rerank(
            index.rows, shard_queries.withColumn("found", F.lit(None).cast("binary")), k
        ),
        k,
    )
    hits = found.select("query_id", "vec_id", F.lit(1).alias("hit"))
    joined = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    return joined.selectExpr("nvl(avg(nvl(hit, 0)), 1.0D)").first()[0]
