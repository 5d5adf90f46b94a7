"""Test rule matching on edge-case URLs and reputation scores on synthetic hosts of known quality."""

import re
from collections import defaultdict
from statistics import fmean, variance

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rowsieve.llm import jobs
from rowsieve.llm.url_filter import classify_urls, estimate_prior_strength
from rowsieve.operators import skew
from tests.llm.corpus import collect_by_id, table
from tests.support import physical_plan, records, read_table_rows

EXPECTED_VERDICTS = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://a.net": ("a.net", "", None, "allow"),
    "http://a.net?x=/en/": ("a.net", "", None, "allow"),
    "http://planet/": ("planet", "/", None, "allow"),
    "HTTP://M.Example.NET/en/É?q#f": (
        "m.example.net",
        "/en/É",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://É.example.com/de/#x://y": (
        "É.example.com",
        "/de/",
        "example.com/de/",
        "block",
    ),
    "x?y://u@example.com:80/de/\n": ("u@example.com:80", "/de/\n", None, "allow"),
    "://a.org/fr/"
    + "x" * 100_000: ("a.org", "/fr/" + "x" * 100_000, "org/fr/", "allow"),
}


def make_pages_df(spark, urls):
    return table(spark, enumerate(urls), page_id=pa.int64(), url=pa.string())


def outcomes(spark, rows):
    return table(spark, rows, url=pa.string(), bad=pa.bool_())


def test_rules_handle_edge_case_urls(spark):
    urls = [*EXPECTED_VERDICTS, "http://net/"]
    actual = collect_by_id(
        classify_urls(make_pages_df(spark, urls), outcomes(spark, []), jobs.URL_RULES),
        "page_id",
    )
    assert [tuple(actual[n].values())[1:5] for n in range(len(urls))] == [
        EXPECTED_VERDICTS[url] for url in urls
    ]


def get_verdicts(spark, labelled_urls, urls):
    """Classify `urls` after adding 20 good domains and one bad one, each with uniform host quality."""
    labelled_urls = [
        *labelled_urls,
        *[(None, True), ("no scheme", True), ("http://h0.site0.co.uk/", None)] * 99,
    ]
    labelled_urls += [
        (f"http://h{n % 3}.site{n % 20}.co.uk/", n % 19 == 0) for n in range(1200)
    ]
    labelled_urls += [(f"http://h{n % 8}.spam.co.uk/", n % 21 != 0) for n in range(400)]
    actual = collect_by_id(
        classify_urls(make_pages_df(spark, urls), outcomes(spark, labelled_urls)),
        "page_id",
    )
    assert all(
        0 < row["bad_share_bound"] < row["bad_share"] < 1 for row in actual.values()
    )
    return {url: actual[n]["verdict"] for n, url in enumerate(urls)}


@pytest.mark.parametrize("limit", [1 << 20, -1])
def test_unseen_host_inherits_domain_reputation(spark, monkeypatch, limit):
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", limit)
    expected = {
        "http://h1.spam.co.uk/": "block",
        "http://new.spam.co.uk:8080/": "block",
        "http://new.site1.co.uk/": "allow",
        "http://unknown.co.uk/": "allow",
        "http://192.0.2.1/": "allow",
        None: "allow",
    }
    assert get_verdicts(spark, [], expected) == expected


def test_blocking_host_requires_evidence_and_does_not_block_domain(spark):
    labelled_urls = [("http://rotten.site1.co.uk/", True)] * 900 + [
        ("http://unlucky.site2.co.uk/", True)
    ]
    expected = {
        "http://rotten.site1.co.uk/": "block",
        "http://h1.spam.co.uk/": "block",
        "http://h1.site1.co.uk/": "allow",
        "http://new.site1.co.uk/": "allow",
        "http://unlucky.site2.co.uk/": "allow",
    }
    assert get_verdicts(spark, labelled_urls, expected) == expected


def test_recovers_known_prior_strength(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 4000)
    rows = zip(
        sizes.tolist(), rng.binomial(sizes, rng.beta(3, 9, 4000)).tolist(), strict=True
    )
    groups = table(spark, rows, n=pa.float64(), bad=pa.float64())
    assert estimate_prior_strength(groups, []) == pytest.approx(12, rel=0.15)


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(
        make_pages_df(spark, []), outcomes(spark, []), jobs.URL_RULES
    ).isEmpty()


def test_job_classifies_all_pages_without_python_udfs(spark, sample_data):
    result = jobs.url_verdicts(spark, sample_data)
    assert not re.search("Python|Arrow|Pandas|Exchange hash", physical_plan(result))
    actual = {row["page_id"]: row for row in records(result)}
    assert any(row["n_labelled"] for row in actual.values())
    for page in read_table_rows(sample_data, "pages"):
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = [
            (rule.host + rule.path, rule.verdict)
            for rule in jobs.URL_RULES
            if f".{host.lower()}".endswith(f".{rule.host}")
            and path.startswith(rule.path)
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )
        assert tuple(actual[page["page_id"]].values())[1:5] == (
            host.lower(),
            path,
            *longest_match,
        )


def reference_prior_strength(groups):
    by_parent = defaultdict(list)
    excess_var = 0
    max_excess_var = 0
    for key, (n, n_bad) in groups.items():
        by_parent[key[1:]] += [(n, n_bad / n)] if n else []
    for siblings in (siblings for siblings in by_parent.values() if len(siblings) > 1):
        sizes, bad_rates = zip(*siblings, strict=True)
        mean_inverse_size = fmean(1 / n for n in sizes)
        observed_var = variance(bad_rates)
        bernoulli_var = fmean(bad_rates) * (1 - fmean(bad_rates)) + observed_var / len(
            siblings
        )
        excess_var += (len(siblings) - 1) * (
            observed_var - bernoulli_var * mean_inverse_size
        )
        max_excess_var += (len(siblings) - 1) * bernoulli_var * (1 - mean_inverse_size)
    return min(max(max_excess_var / excess_var - 1, 1), 100) if excess_var > 0 else 100


def reference_posteriors(groups):
    """Return the Beta posterior parameters for each group, keyed by (group, *ancestors)."""
    if () in groups:
        n, n_bad = groups[()]
        return {(): (n_bad + 0.5, n - n_bad + 0.5)}
    strength = reference_prior_strength(groups)
    parents = defaultdict(lambda: np.zeros(2))
    for key, counts in groups.items():
        parents[key[1:]] += (
            np.array(counts) * (strength + 1) / (strength + max(counts[0], 1))
        )
    priors = {key: a / (a + b) for key, (a, b) in reference_posteriors(parents).items()}
    return {
        key: (
            n_bad + strength * priors[key[1:]],
            n - n_bad + strength * (1 - priors[key[1:]]),
        )
        for key, (n, n_bad) in groups.items()
    }


def test_job_blocks_hosts_when_posterior_lower_bound_exceeds_threshold(spark, tmp_path):
    rng = np.random.default_rng(0)
    groups = {}
    urls = []
    for suffix in ("com", "io", "com.pe"):
        for domain in (f"d{n}.{suffix}" for n in range(12)):
            domain_bad_rate = rng.beta(1, 1)
            for host in (f"h{n}.{domain}" for n in range(4)):
                is_bad = rng.random(rng.choice([0, 1, 5, 40])) < rng.beta(
                    9 * domain_bad_rate, 9 - 9 * domain_bad_rate
                )
                groups[host, domain, suffix] = len(is_bad), int(is_bad.sum())
                urls += [
                    f"http://{host}/{doc_id}.html" for doc_id in [*map(int, is_bad), 2]
                ]
    labels = {"doc_id": [0, 1], "quality": [1, 0], "toxic": [0, 0]}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"page_id": [7] * len(urls), "url": urls}), tmp_path / "pages.parquet"
    )

    rows = records(jobs.url_verdicts(spark, str(tmp_path)))
    actual = {row["host"]: row for row in rows}
    assert (
        len(rows) == len(urls)
        and 20 < sum(r["verdict"] == "block" for r in actual.values()) < 90
    )
    for (host, *_), (a, b) in reference_posteriors(groups).items():
        quantile = np.quantile(rng.beta(a, b, 20_000), 0.05)
        assert actual[host]["bad_share"] == pytest.approx(a / (a + b))
        assert actual[host]["bad_share_bound"] == pytest.approx(quantile, abs=0.12)
        assert (actual[host]["verdict"] == "block") == (
            actual[host]["bad_share_bound"] > 0.5
        )
