"""URL filtering by rules and by host reputation estimated from labelled pages.

Most hosts have few labels, so each host's bad-page rate is shrunk towards its registered domain's
rate, the domain's towards its suffix's, and the suffix's towards the global rate. Each level uses
a beta-binomial prior whose strength is estimated from the data. The implementation uses only the
DataFrame API.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.operators.skew import lookup_join
from rowsieve.storage import Workspace

ALLOW, BLOCK = "allow", "block"

# Labels that form a public suffix with a two-letter country code, as in `co.uk` or `com.br`.
SECOND_LEVEL_LABELS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gob",
    "gov",
    "mil",
    "ne",
    "net",
    "or",
    "org",
)

HOST_LEVELS = ("host", "domain", "suffix")

# Prior strength bounds in pseudo-counts (labelled pages), and the default if it can't be estimated.
_WEAKEST_PRIOR = 1.0
_STRONGEST_PRIOR = 100.0
_DEFAULT_PRIOR = 10.0


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}"
            )


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first `://` up to `/`, `?` or `#`, else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    """Return the longest matching `rule` and its `verdict`, or null. Ties go to the first rule."""
    candidates = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *candidates, F.lit(None).cast("struct<rule:string,verdict:string>")
    )


def _with_domain_and_suffix(
    hosts_df: DataFrame, compound_suffixes: Sequence[str]
) -> DataFrame:
    """Add the registered `domain` and its `suffix`. An IP address is its own domain."""
    hostname = F.regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    is_ip_address = hostname.rlike(r"^[\d.]+$|^\[")
    last_two_labels = F.substring_index(hostname, ".", -2)
    is_country_sld = last_two_labels.rlike(
        rf"^({'|'.join(SECOND_LEVEL_LABELS)})\.[a-z]{{2}}$"
    )
    is_compound = is_country_sld | last_two_labels.isin(list(compound_suffixes))

    def extract_trailing_labels(n_labels: int) -> Column:
        compound, simple = (
            F.substring_index(hostname, ".", -n) for n in (n_labels + 1, n_labels)
        )
        return F.when(is_compound, compound).otherwise(simple)

    return hosts_df.withColumns(
        {
            "domain": F.when(is_ip_address, hostname).otherwise(
                extract_trailing_labels(2)
            ),
            "suffix": F.when(is_ip_address, "").otherwise(extract_trailing_labels(1)),
        }
    )


def estimate_prior_strength(groups_df: DataFrame, parent_cols: Sequence[str]) -> float:
    """Estimate prior strength, in pages, from the variance of group rates within each parent.

    Uses the method-of-moments estimate of the beta-binomial intraclass correlation: the variance
    of the groups' rates in excess of sampling variance. Groups are weighted equally, regardless
    of size.
    """
    bad_rate = F.col("bad") / F.col("n")
    parent_stats_df = (
        groups_df.filter("n > 0")
        .groupBy(*parent_cols)
        .agg(
            (F.count("*") - 1).alias("freedom"),
            F.var_samp(bad_rate).alias("spread"),
            F.avg(1 / F.col("n")).alias("chance"),
            F.avg(bad_rate).alias("mean"),
        )
        .filter("freedom > 0")
        .withColumn("variance", F.expr("mean * (1 - mean) + spread / (freedom + 1)"))
    )
    excess_var, max_excess_var = parent_stats_df.selectExpr(
        "sum(freedom * (spread - variance * chance))",
        "sum(freedom * variance * (1 - chance))",
    ).first()
    if not max_excess_var or max_excess_var < 1e-9:
        return _DEFAULT_PRIOR
    strength = max_excess_var / excess_var - 1 if excess_var > 0 else _STRONGEST_PRIOR
    return min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR)


def _wilson_lower_bound(rate: Column, n: Column, z: float) -> Column:
    """Return the Wilson lower bound, close to the beta quantile even for weak or skewed betas."""
    margin = z * F.sqrt(rate * (1 - rate) * n + z * z / 4)
    return (rate * n + z * z / 2 - margin) / (n + z * z)


def compute_host_reputation(
    urls_df: DataFrame,
    labels_df: DataFrame,
    z: float = 1.645,
    compound_suffixes: Sequence[str] = (),
) -> DataFrame:
    """Return `n_labelled`, `bad_share` and `bad_share_bound` for each host in either input.

    `labels_df` has `url` and a boolean `bad`; rows with a null in either do not count as labels.
    `bad_share` is the posterior mean, and `bad_share_bound` approximates the posterior quantile
    `z` standard deviations below it. A group's contribution to its parent is limited by the prior
    strength, so one very large host cannot dominate its domain.
    """
    workspace = Workspace(urls_df.sparkSession, "reputation")
    host = extract_host(F.col("url")).alias("host")
    observed_df = labels_df.select(
        host, F.when(host != "", F.col("bad").cast("int")).alias("bad")
    )
    counts_df = (
        observed_df.unionByName(urls_df.select(host), allowMissingColumns=True)
        .groupBy("host")
        .agg(
            F.count("bad").cast("double").alias("n"),
            F.zeroifnull(F.sum("bad")).alias("bad"),
        )
    )

    groups_df = _with_domain_and_suffix(counts_df, compound_suffixes)
    levels = []
    for depth, level in enumerate(HOST_LEVELS):
        groups_df = workspace.save(groups_df, level)
        parent_cols = HOST_LEVELS[depth + 1 :]
        strength = estimate_prior_strength(groups_df, parent_cols)
        levels.append((level, groups_df, strength))
        weight = (strength + 1) / (strength + F.greatest("n", F.lit(1.0)))
        groups_df = groups_df.groupBy(*parent_cols).agg(
            F.sum(F.col("n") * weight).alias("n"),
            F.sum(F.col("bad") * weight).alias("bad"),
        )
    global_rate = groups_df.select(
        (F.zeroifnull("bad") + 0.5) / (F.zeroifnull("n") + 1)
    ).first()[0]

    prior_df = None
    for level, groups_df, strength in reversed(levels):
        if prior_df is None:
            groups_df = groups_df.withColumn("prior", F.lit(global_rate))
        else:
            groups_df = lookup_join(groups_df, prior_df, prior_df.columns[:1])
        effective_n = F.col("n") + strength
        rate = (F.col("bad") + strength * F.col("prior")) / effective_n
        if level != "host":
            prior_df = workspace.save(
                groups_df.select(level, rate.alias("prior")), f"{level}-share"
            )
    reputation_df = groups_df.select(
        "host",
        F.col("n").cast("long").alias("n_labelled"),
        rate.alias("bad_share"),
        _wilson_lower_bound(rate, effective_n + 1, z).alias("bad_share_bound"),
    )
    return workspace.save(reputation_df, "reputation")


def classify_urls(
    pages_df: DataFrame,
    labels_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
    compound_suffixes: Sequence[str] = (),
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, `rule`, `verdict` and host reputation.

    `pages_df` has `page_id` and `url`. The longest matching rule sets the verdict. If none matches,
    a page is blocked when the lower bound of its host's bad-page rate exceeds `max_bad_share`. A
    null URL, or one without `://`, has an empty host and path and no labels of its own. If there
    are no labels at all, only rules block pages.

    The output has exactly one row per input row, regardless of id, so empty input gives empty
    output. Pages are not shuffled unless the host table is too large to broadcast.
    `compound_suffixes` adds public suffixes beyond those covered by `SECOND_LEVEL_LABELS`.
    """
    url = F.col("url")
    parsed_df = pages_df.select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    reputation_df = compute_host_reputation(
        pages_df, labels_df, compound_suffixes=compound_suffixes
    )
    matched_rule = match_longest_rule(rules, F.col("host"), F.col("path"))
    reputation_verdict = F.when(
        F.col("bad_share_bound") > max_bad_share, BLOCK
    ).otherwise(ALLOW)
    return lookup_join(parsed_df, reputation_df, ["host"]).select(
        *parsed_df.columns,
        matched_rule["rule"].alias("rule"),
        F.coalesce(matched_rule["verdict"], reputation_verdict).alias("verdict"),
        *reputation_df.columns[1:],
    )
