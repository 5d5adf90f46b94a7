"""Compare approximate aggregates and samples with exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from rowsieve.jobs import estimates
from rowsieve.jobs.discards import reject_review_sample
from tests import awkward
from tests.support import to_multiset, physical_plan, records, read_table_rows, utc

pytestmark = pytest.mark.parametrize(
    "data_dir", ["sample", "awkward", "crowded", "empty"], indirect=True
)


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory):
    """Write a dataset whose cardinality is too high for any of the sketches to be exact."""
    rng, noon = random.Random(3), utc(2024, 3, 1, 12)
    hot_keys = ["", None, "hot"] + [f"near {n}" for n in range(6)]
    weights = [2, 5, 30, 0.4, 0.45, 0.7, 0.8, 1.1, 1.2]
    rows = [
        {
            "event_id": n,
            "batch_id": 1,
            "received_at": noon + timedelta(days=n % 2),
            "event_ts": noon - timedelta(seconds=rng.paretovariate(1.5) * 1000),
            "name": rng.choices(
                [*hot_keys, f"rare {n // 2}"], [*weights, 100 - sum(weights)]
            )[0],
            "age": None if n % 11 == 0 else 30,
            "office": f"O{int(rng.paretovariate(0.5))}",
        }
        for n in range(80_000)
    ]
    return awkward.write_tables(
        tmp_path_factory.mktemp("crowded"), {"person_events": rows}
    )


def is_accepted(row):
    return bool(row["office"]) and row["age"] is not None


def test_approx_distinct_count_is_within_five_percent(spark, data_dir):
    names = defaultdict(list)
    for row in read_table_rows(data_dir, "person_events"):
        for day in (row["received_at"].date(), None):
            names[day, "ok" if is_accepted(row) else "ko"].append(row["name"])
    actual = records(estimates.approx_distinct_keys(spark, data_dir))
    assert to_multiset(
        (row["day"], row["branch"], row["n_rows"]) for row in actual
    ) == to_multiset((*key, len(values)) for key, values in names.items())
    for row in actual:
        exact_count = len(set(names[row["day"], row["branch"]]) - {None})
        assert abs(row["approx_names"] - exact_count) <= 0.05 * exact_count


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    delays = defaultdict(list)
    for row in read_table_rows(data_dir, "person_events"):
        if row["event_ts"]:
            delay = (row["received_at"] - row["event_ts"]) // timedelta(seconds=1)
            delays[row["received_at"].date()].append(delay)
    actual = records(estimates.approx_delay_quantiles(spark, data_dir))
    assert {row["day"]: row["n_rows"] for row in actual} == {
        day: len(d) for day, d in delays.items()
    }
    for row in actual:
        sorted_delays = sorted(delays[row["day"]])
        for name, quantile in estimates.DELAY_QUANTILES.items():
            assert row[name] in sorted_delays
            assert bisect_right(sorted_delays, row[name]) >= (quantile - 0.005) * len(
                sorted_delays
            )
            assert bisect_left(sorted_delays, row[name]) <= (quantile + 0.005) * len(
                sorted_delays
            )


def test_hot_keys_include_all_above_one_percent_and_none_below_half_a_percent(
    spark, data_dir
):
    accepted = list(filter(is_accepted, read_table_rows(data_dir, "person_events")))
    exact_counts = Counter(
        (f, row[f])
        for row in accepted
        for f in ("name", "office")
        if row[f] is not None
    )
    actual = {
        (f, value): n
        for f, value, n in estimates.approx_hot_keys(spark, data_dir).collect()
    }
    assert {
        key for key, n in exact_counts.items() if n >= 0.01 * len(accepted)
    } <= actual.keys()
    for key, n in actual.items():
        assert exact_counts[key] >= 0.005 * len(accepted)
        assert abs(n - exact_counts[key]) <= 0.0025 * len(accepted)


def test_review_sample_fills_strata_and_is_unbiased_and_deterministic(spark, data_dir):
    strata = defaultdict(dict)
    for row in read_table_rows(data_dir, "person_events"):
        if not is_accepted(row):
            reason = (
                "age"
                if row["office"]
                else "office" if row["age"] is not None else "both"
            )
            strata[row["received_at"].date(), reason][row["event_id"]] = row
    sample_df = reject_review_sample(spark, data_dir)
    sampled_rows = records(sample_df)

    assert len({row["event_id"] for row in sampled_rows}) == len(sampled_rows)
    assert Counter((row["day"], row["reason"]) for row in sampled_rows) == {
        key: min(10, len(rows)) for key, rows in strata.items()
    }
    centered_ranks = []
    for row in sampled_rows:
        stratum = strata[row["day"], row["reason"]]
        assert row["stratum_events"] == len(stratum)
        assert all(
            row[f] == stratum[row["event_id"]][f] for f in ("name", "age", "office")
        )
        centered_ranks.append(
            (sorted(stratum).index(row["event_id"]) + 0.5) / len(stratum) - 0.5
        )
    assert abs(sum(centered_ranks)) <= 1.5 * math.sqrt(len(centered_ranks))
    assert to_multiset(reject_review_sample(spark, data_dir)) == to_multiset(
        sampled_rows
    )
    assert "10, Partial" in physical_plan(reject_review_sample(spark, data_dir))
