"""Check that skew-aware operators match brute force and spread hot keys across partitions."""

import random
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from rowsieve.jobs import people
from rowsieve.operators import skew
from rowsieve.operators.chains import find_roots
from rowsieve.operators.gate import gate_batches
from rowsieve.operators.reconcile import reconcile
from rowsieve.operators.sequence import nearest_match, number_runs, with_previous_row
from rowsieve.operators.uniqueness import find_key_conflicts
from rowsieve.session import session_setting
from rowsieve.storage import Workspace
from tests.support import assert_distributed, to_multiset, physical_plan, utc


@pytest.fixture(params=["broadcast", "split"])
def either_join(request, monkeypatch):
    if request.param == "split":
        monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", -1)


@pytest.fixture
def shuffles_only(spark):
    """Disable auto-broadcast and AQE so plans keep the shuffles they would have on large data."""
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        yield


def largest_partition_share(df):
    counts = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, either_join, how):
    facts_df = spark.createDataFrame(
        [
            (key, id // 2)
            for id, key in enumerate(["hot"] * 40 + [*"abcdefgh", None] * 2)
        ],
        "key string, id int",
    )
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("a", None), *zip("cdefgz", range(6))], "key string, value int"
    )
    assert to_multiset(
        skew.lookup_join(facts_df, lookup_df, ["key"], how)
    ) == to_multiset(facts_df.join(lookup_df, "key", how))


def test_full_lookup_is_broadcast_only_within_size_limit(spark, shuffles_only):
    facts_df = spark.range(10).selectExpr("id AS key", "id")

    def get_join_plan(text_length):
        lookup_df = spark.range(1000).selectExpr(
            "id AS key", f"array(repeat('x', {text_length})) AS text"
        )
        return physical_plan(skew.lookup_join(facts_df, lookup_df, ["key"]))

    assert "SortMergeJoin" not in get_join_plan(10)
    assert "SortMergeJoin" in get_join_plan(40_000)


def test_heavy_key_condition_matches_only_skewed_keys(spark):
    keys_df = spark.range(9000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    assert to_multiset(
        keys_df.filter(skew.build_heavy_key_condition(keys_df, ["key"])).distinct()
    ) == to_multiset([(-1,), (None,)])
    uniform_df = keys_df.filter("key >= 0")
    assert uniform_df.filter(
        skew.build_heavy_key_condition(uniform_df, ["key"])
    ).isEmpty()


def test_single_hot_key_is_spread_across_partitions(spark, shuffles_only):
    skewed_df = spark.range(4000).selectExpr(
        "'hot' AS key", "id", "timestamp_seconds(9) AS at"
    )
    lookup_df = spark.sql("SELECT 'hot' AS key, timestamp_seconds(1) AS since")
    matched_df = nearest_match(
        skewed_df,
        lookup_df,
        key="key",
        probe_time="at",
        candidate_time="since",
        payload=["since"],
        spread_by="id",
    )
    assert (
        largest_partition_share(
            skew.skew_join(skewed_df, lookup_df, ["key"]).filter("since IS NOT NULL")
        )
        < 0.5
    )
    assert largest_partition_share(find_key_conflicts(skewed_df, "key", "id")) < 0.5
    assert largest_partition_share(matched_df.filter("match IS NOT NULL")) < 0.5


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("bucket_micros", [1, 7, 10**9])
def test_nearest_match_equals_brute_force(spark, forward, bucket_micros):
    rng = random.Random(1)

    def generate_rows(n):
        times = [
            None,
            *(utc(1970, 1, 1) + timedelta(microseconds=m) for m in range(-30, 30)),
        ]
        return [
            (rng.choice(["hot"] * 4 + [*"abcdefg", None]), rng.choice(times), id)
            for id in range(n)
        ]

    probes = generate_rows(200)
    candidates = generate_rows(70)

    def find_nearest_id(key, ts):
        eligible = [c for c in candidates if key and ts and c[0] == key and c[1]]
        if forward:
            return max(
                ((ts - c[1], c[2]) for c in eligible if c[1] > ts), default=(0, None)
            )[1]
        return max(((c[1], c[2]) for c in eligible if c[1] < ts), default=(0, None))[1]

    schema = "key string, at timestamp, id int"
    matched_df = nearest_match(
        spark.createDataFrame(probes, schema),
        spark.createDataFrame(candidates, schema),
        key="key",
        probe_time="at",
        candidate_time="at",
        payload=["id"],
        spread_by="id",
        forward=forward,
        bucket=timedelta(microseconds=bucket_micros),
    )
    assert to_multiset(
        matched_df.select("id", F.col("match.id").alias("found"))
    ) == to_multiset((id, find_nearest_id(key, ts)) for key, ts, id in probes)


@pytest.mark.parametrize("bucket_size", [1, 5, 1000])
def test_previous_row_is_found_across_buckets(spark, bucket_size):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot", "hot", "a", None]), ts)
        for ts in rng.sample(range(-60, 60), 80)
    ]
    lagged_df = with_previous_row(
        spark.createDataFrame(rows, "key string, at long"),
        ["key"],
        "at",
        ["at"],
        bucket_size,
    )
    earlier_times = {
        (key, ts): [other_ts for k, other_ts in rows if k == key and other_ts < ts]
        for key, ts in rows
    }
    assert to_multiset(lagged_df) == to_multiset(
        (*row, (max(times),)) for row, times in earlier_times.items() if times
    )


def test_find_roots_handles_long_chains_and_high_fan_out(spark, either_join):
    edges = (
        [(n, n - 1) for n in range(1, 41)]
        + [(n, 20) for n in range(100, 150)]
        + [(-5, -9)]
    )
    roots_df = find_roots(
        spark.createDataFrame(edges, "id long, up long"),
        "id",
        "up",
        Workspace(spark, "t"),
    )
    assert to_multiset(roots_df.select("id", "root", "depth")) == to_multiset(
        [
            *((n, 0, n) for n in range(1, 41)),
            *((n, 0, 21) for n in range(100, 150)),
            (-5, -9, 1),
        ]
    )


def test_find_roots_raises_on_cycle(spark):
    edges_df = spark.createDataFrame([(1, 2), (2, 1)], "id long, up long")
    with pytest.raises(ValueError, match="cycle"):
        find_roots(edges_df, "id", "up", Workspace(spark, "t"))


def test_quality_gate_holds_entire_batches_above_reject_threshold(spark, either_join):
    ages_by_batch = {1: [None, 1, 1, 1], 2: [None, 1, 1], 3: [1]}
    rows = [
        (7, batch, age, "A") for batch, ages in ages_by_batch.items() for age in ages
    ]
    df = spark.createDataFrame(rows, "id int, batch int, age int, office string")
    result = gate_batches(
        df, people.person_verdict(df), "batch", Fraction(1, 4), Workspace(spark, "t")
    )
    assert to_multiset(result.held) == to_multiset(row for row in rows if row[1] == 2)
    assert to_multiset(result.released) == to_multiset(
        row for row in rows if row[1] != 2
    )


def test_reconciliation_counts_duplicates_and_treats_nulls_as_equal(spark):
    def make_names_df(*names):
        return spark.createDataFrame([(name,) for name in names], "name string")

    source_df = make_names_df(None, None, "same", "same", "lost", "lost", "doubled")
    target_df = make_names_df(
        None, None, "same", "same", "lost", "doubled", "doubled", "new"
    )
    assert to_multiset(reconcile(source_df, target_df, ["name"])) == to_multiset(
        [
            ("lost", 2, 1, "lost"),
            ("doubled", 1, 2, "doubled"),
            ("new", 0, 1, "unexpected"),
        ]
    )


@pytest.mark.parametrize(
    "query",
    [
        "SELECT * FROM range(9) a CROSS JOIN range(9) b",
        "SELECT rank() OVER (ORDER BY -id) FROM range(9)",
    ],
)
def test_assert_distributed_rejects_unscalable_plans(spark, query):
    with pytest.raises(AssertionError):
        assert_distributed(spark.sql(query))


@pytest.mark.parametrize("bucket_size", [1, 7, 1000])
def test_run_numbering_is_independent_of_bucket_size(spark, bucket_size):
    values = [n * n // 23 % 3 for n in range(60)]
    rows = [
        (key, n // 2 - 9, n % 2, value, value > 0)
        for key in "ab"
        for n, value in enumerate(values)
    ]
    df = spark.createDataFrame(
        rows, "key string, at long, tie int, value int, counted boolean"
    )
    numbered_df = number_runs(df, "key", ["at", "tie"], "value", "counted", bucket_size)
    run_starts = [n == 0 or value != values[n - 1] for n, value in enumerate(values)]
    counted_starts = [
        is_start and value > 0 for is_start, value in zip(run_starts, values)
    ]
    assert to_multiset(numbered_df) == to_multiset(
        (
            *row,
            run_starts[n % 60],
            sum(run_starts[: n % 60 + 1]),
            sum(counted_starts[: n % 60 + 1]),
        )
        for n, row in enumerate(rows)
    )
