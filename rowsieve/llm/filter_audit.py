"""Audit how a corpus's quality filters overlap and what each removes under every filter order.

All filters are evaluated once per document. Documents are then counted by `part` and by the set of
filters they fail, and the metrics for every order are derived from this small aggregate.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.llm.tables import deduplicate_by_id
from rowsieve.llm.term_matrix import build_term_matrix
from rowsieve.operators.skew import lookup_join
from rowsieve.storage import Workspace

# Each filter's failure condition, as SQL over the columns of `compute_document_metrics`.
DEFAULT_QUALITY_FILTERS = {
    "A": "n_words < 50",
    "B": "100 * n_distinct < 65 * n_words",
    "C": "100 * n_capitals > 5 * n_characters",
    "D": "has_symbol",
    "E": "is_copy",
}

_SYMBOLS = "#$%&*|"

_STEPS_SCHEMA = "array<struct<filter_order: string, step: int, own: int, earlier: int>>"


def compute_document_metrics(docs: DataFrame, part_col: str = "source") -> DataFrame:
    """Compute the per-document metrics used by the quality filters.

    `n_words` and `n_distinct` are the sum and nonzero count of the document's row in the
    document-term matrix. `n_capitals` counts A to Z, `n_characters` counts code points, and
    `has_symbol` checks for any of `#$%&*|`. `is_copy` is true if a smaller id in any `part` has the
    same text.

    Null text and null `part_col` values are treated as empty strings. Rows are deduplicated by id,
    keeping the greatest text.
    """
    workspace = Workspace(docs.sparkSession, "filter-audit")
    docs = deduplicate_by_id(docs)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    features = workspace.save(
        docs.select(
            F.col("doc_id").cast("long"),
            F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
            F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
            F.length(text).cast("long").alias("n_characters"),
            text.rlike(f"[{_SYMBOLS}]").alias("has_symbol"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        ),
        "features",
    )
    digest_groups = features.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("n_copies")
    )
    duplicates = workspace.save(
        digest_groups.filter("n_copies > 1").drop("n_copies"), "copies"
    )
    return (
        lookup_join(features, duplicates, ["digest"])
        .withColumn("is_copy", F.expr("doc_id > nvl(original, doc_id)"))
        .drop("digest", "original")
        .join(build_term_matrix(docs).row_totals().hint("merge"), "doc_id")
    )


def audit_filter_orders(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    loss_conditions: Mapping[str, Column],
) -> DataFrame:
    """Return filter counts per `part`, `filter_order` and 1-based `step`, including zero counts.

    `fail_conditions` maps each filter's letter to its failure condition; null counts as passing.
    The count columns are:

    - `kept`: rows remaining after this step
    - `removed`: rows removed by this step
    - `redundant`: rows that fail this step's filter but were removed earlier
    - `unique_fails`: rows that fail only this filter
    - one per entry in `loss_conditions`: rows removed by this step that match the condition
    - `shapley`: this filter's `removed`, summed over all orders

    A row that fails `k` filters is removed by each of them in `1 / k` of the orders, so `shapley`
    needs no second pass. The output covers every permutation, so use only a few filters.
    """
    bits = {letter: 1 << index for index, letter in enumerate(fail_conditions)}
    steps = [
        {
            "filter_order": "".join(order),
            "step": n_earlier + 1,
            "own": bits[letter],
            "earlier": sum(map(bits.get, order[:n_earlier])),
        }
        for order in permutations(fail_conditions)
        for n_earlier, letter in enumerate(order)
    ]
    failure_mask = sum(
        F.when(fail_conditions[letter], bit).otherwise(0)
        for letter, bit in bits.items()
    )
    mask_counts = df.groupBy("part", failure_mask.alias("failed")).agg(
        F.count("*").alias("n"),
        *(F.count_if(cond).alias(name) for name, cond in loss_conditions.items()),
    )
    reaches_step = "(failed & earlier) = 0"
    fails_step = "(failed & own) > 0"
    count_specs = {
        "kept": (f"{reaches_step} AND NOT {fails_step}", "n"),
        "removed": (f"{reaches_step} AND {fails_step}", "n"),
        "redundant": (f"NOT {reaches_step} AND {fails_step}", "n"),
        "unique_fails": ("failed = own", "n"),
        **{
            name: (f"{reaches_step} AND {fails_step}", name) for name in loss_conditions
        },
        "shapley": (
            fails_step,
            f"n * ({factorial(len(fail_conditions))} div bit_count(failed))",
        ),
    }
    return (
        mask_counts.select(
            "*", F.inline(F.from_json(F.lit(json.dumps(steps)), _STEPS_SCHEMA))
        )
        .groupBy("part", "filter_order", "step")
        .agg(
            *(
                F.expr(f"sum(if({cond}, {n}, 0)) AS {name}")
                for name, (cond, n) in count_specs.items()
            )
        )
    )


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, str] = DEFAULT_QUALITY_FILTERS,
    part_col: str = "source",
) -> DataFrame:
    """Run `audit_filter_orders` on full documents, adding `good_lost` and `toxic_lost` counts.

    `labels` has `doc_id`, `quality` and `toxic`. A document is good or toxic if any of its label
    rows has 1 in the corresponding column, and neither if it is unlabelled. Empty input has no
    `part` values and so gives empty output.
    """
    label_flags = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.bool_or(F.col("quality") == 1).alias("is_good"),
        F.bool_or(F.col("toxic") == 1).alias("is_toxic"),
    )
    return audit_filter_orders(
        compute_document_metrics(docs, part_col).join(
            label_flags.hint("merge"), "doc_id", "left"
        ),
        {letter: F.expr(condition) for letter, condition in filters.items()},
        {"good_lost": F.col("is_good"), "toxic_lost": F.col("is_toxic")},
    )
