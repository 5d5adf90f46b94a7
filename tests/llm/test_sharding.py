import math
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from rowsieve.llm import jobs
from rowsieve.llm.sharding import assign_shards, build_hash_ring, write_shards
from rowsieve.session import session_setting
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_documents_df
from tests.support import to_multiset, read_table_rows

# A third of the rows share the same text.
TEXTS = dict(
    enumerate([*EDGE_CASE_TEXTS, *["copy"] * 200, *("x" * n for n in range(400))], -50)
)


def reference_shard_assignments(spark, weights, n_shards, slack, n_replicas):
    """Return each key's (shard, slot) using sequential consistent hashing with bounded loads."""
    ring = sorted(
        row[::-1] for row in build_hash_ring(spark, n_shards, n_replicas).collect()
    )
    keys_df = spark.createDataFrame([(key,) for key in weights], "id long")
    pending = sorted(
        keys_df.selectExpr("xxhash64(id, 1)", "id", "xxhash64(id)").collect()
    )
    total_capacity = math.ceil(sum(weights.values()) * (1 + slack))
    free_capacity = [
        (total_capacity + n_shards - 1 - shard) // n_shards for shard in range(n_shards)
    ]
    assignments, n_rows = {}, Counter()
    while pending:
        had_capacity, queue, pending = (
            [capacity > 0 for capacity in free_capacity],
            pending,
            [],
        )
        for priority, key, position in queue:
            start = bisect_left(ring, (position, 0))
            shard = next(
                shard for _, shard in ring[start:] + ring[:start] if had_capacity[shard]
            )
            if free_capacity[shard] > 0:
                assignments[key] = shard, n_rows[shard]
                free_capacity[shard] -= weights[key]
                n_rows[shard] += 1
            else:
                pending.append((priority, key, position))
    return assignments


def slots_by_shard(rows):
    slots = defaultdict(list)
    for row in rows.values():
        slots[row["shard"]].append(row["slot"])
    assert all(
        sorted(assigned) == list(range(len(assigned))) for assigned in slots.values()
    )
    return slots


@pytest.mark.parametrize(
    ("n_shards", "balance", "slack", "n_replicas"),
    [
        (8, "rows", 0, 512),
        (5, "rows", Fraction(1, 10), 1),
        (7, "bytes", 0, 3),
        (1, "rows", 0, 1),
    ],
)
def test_shard_assignments_match_reference(spark, n_shards, balance, slack, n_replicas):
    docs = make_documents_df(spark, TEXTS.items())
    actual = collect_by_id(assign_shards(docs, n_shards, balance, slack, n_replicas))
    encoded = {key: (text or "").encode() for key, text in TEXTS.items()}
    weights = {
        key: len(text) + 1 if balance == "bytes" else 1 for key, text in encoded.items()
    }
    expected = reference_shard_assignments(spark, weights, n_shards, slack, n_replicas)
    assert to_multiset(actual.values()) == to_multiset(
        (key, len(text) + 1, zlib.crc32(text), *expected[key])
        for key, text in encoded.items()
    )
    loads = Counter()
    for key, (shard, _) in expected.items():
        loads[shard] += weights[key]
    assert (
        max(loads.values())
        < (1 + slack) * loads.total() / n_shards + max(weights.values()) + 1
    )


def test_adding_shard_or_rows_reassigns_few_keys(spark):
    def get_assignments(n_rows, n_shards):
        docs = spark.range(n_rows).selectExpr("id AS doc_id", "'' AS text")
        return dict(assign_shards(docs, n_shards).select("doc_id", "shard").collect())

    before = get_assignments(18_000, 8)
    more_shards = get_assignments(18_000, 9)
    more_rows = get_assignments(20_000, 8)
    moved = Counter(
        more_shards[key] == 8 for key in before if more_shards[key] != before[key]
    )
    assert moved[True] == 2000 and moved[False] < 0.04 * len(before)
    assert sum(more_rows[key] != before[key] for key in before) < 0.02 * len(before)


def test_assignments_are_independent_of_partitioning(spark):
    docs = make_documents_df(spark, TEXTS.items())
    expected = to_multiset(assign_shards(docs, 3))
    with session_setting(spark, "spark.sql.shuffle.partitions", 23):
        assert to_multiset(assign_shards(docs.coalesce(1), 3)) == expected


def test_handles_empty_input_few_rows_and_duplicate_ids(spark):
    assert assign_shards(make_documents_df(spark, []), 8).count() == 0
    actual = collect_by_id(
        assign_shards(
            make_documents_df(spark, [(None, "a"), (1, "b"), (1, "cc"), (2, None)]), 8
        )
    )
    assert {key: row["size"] for key, row in actual.items()} == {1: 3, 2: 1}
    assert sorted(map(len, slots_by_shard(actual).values())) == [1, 1]
    with pytest.raises(ValueError):
        assign_shards(make_documents_df(spark, []), 0)


def test_writes_texts_in_slot_order(spark, tmp_path):
    docs = make_documents_df(spark, TEXTS.items())
    write_shards(docs, assign_shards(docs, 3), str(tmp_path / "shards"))
    written = {}
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        files = sorted(shard_dir.glob("part-*"))
        rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        assert [row["slot"] for row in rows] == list(range(len(TEXTS) // 3))
        written |= {row["doc_id"]: row["text"] for row in rows}
    assert written == TEXTS


def test_job_shard_row_counts_differ_by_at_most_one(spark, sample_data):
    actual = collect_by_id(jobs.ring_shards(spark, sample_data))
    assert actual.keys() == {
        row["doc_id"] for row in read_table_rows(sample_data, "documents")
    }
    assert {(row["law"], row["grown_shard"]) for row in actual.values()} == {
        ("rows", None)
    }
    counts = [len(slots_by_shard(actual)[shard]) for shard in range(8)]
    assert max(counts) - min(counts) <= 1
