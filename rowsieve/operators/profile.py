"""Data profiling summaries for choosing a source's validation checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rowsieve.frames import create_report_df, union_all
from rowsieve.functions.fields import field_names, find_field
from rowsieve.functions.text import trim_whitespace
from rowsieve.operators.validate import Verdict

# A pattern of n failed checks has 2^n subsets to look up.
_MAX_PATTERN_CHECKS = 20


def completeness(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return exact counts of rows and of null, empty, blank and distinct values for each field.

    All fields are profiled in a single scan. Values are aggregated map-side, so even a frequent
    value is shuffled only once per task.
    """
    resolved_fields = [find_field(df.schema, name) for name in fields]
    values = F.array(*(field.value.cast("string") for field in resolved_fields))
    value_counts_df = (
        df.select(F.posexplode(values).alias("slot", "value"))
        .groupBy("slot", "value")
        .agg(F.count("*").alias("n"))
    )
    # A zero-count row keeps each field in the report when the input is empty.
    zero_counts_df = create_report_df(
        df.sparkSession, [(i, 0) for i in range(len(fields))], "slot int, n bigint"
    )
    value = F.col("value")
    is_string = F.lit(
        [isinstance(field.data_type, StringType) for field in resolved_fields]
    )[F.col("slot")]

    def count_where(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return (
        union_all([value_counts_df, zero_counts_df])
        .groupBy("slot")
        .agg(
            F.sum("n").alias("n_rows"),
            count_where(value.isNull()).alias("n_null"),
            count_where(is_string & (value == "")).alias("n_empty"),
            count_where(
                is_string & (value != "") & (trim_whitespace(value) == "")
            ).alias("n_blank"),
            F.count("value").alias("n_distinct"),
        )
        .withColumn("slot", F.lit(list(fields))[F.col("slot")])
        .withColumnRenamed("slot", "field")
    )


def propose_checks(df: DataFrame, max_fail_share: float) -> DataFrame:
    """Suggest each field's strictest built-in `rule` that at most `max_fail_share` of rows fail.

    Returns `field`, `n_rows`, `n_null`, `n_empty` and `rule`, which is null if no rule meets the
    threshold. Runs in a single scan and shuffles one row of counts per task.
    """
    field_stats = []
    for name in field_names(df.schema):
        value, data_type = find_field(df.schema, name)
        is_string = isinstance(data_type, StringType)
        field_stats.append(
            F.struct(
                F.lit(name).alias("field"),
                F.lit(is_string).alias("is_text"),
                F.count(value).alias("n_filled"),
                (F.count_if(value == "") if is_string else F.lit(0))
                .cast("long")
                .alias("n_empty"),
            )
        )
    counts_df = (
        df.agg(F.count("*").alias("n_rows"), F.array(*field_stats).alias("fields"))
        .select("n_rows", F.inline("fields"))
        .withColumn("n_null", F.col("n_rows") - F.col("n_filled"))
    )
    max_failures = F.col("n_rows") * max_fail_share
    meets_not_empty = F.col("is_text") & (
        F.col("n_null") + F.col("n_empty") <= max_failures
    )
    rule = F.when(meets_not_empty, "notEmpty").when(
        F.col("n_null") <= max_failures, "notNull"
    )
    return counts_df.select("field", "n_rows", "n_null", "n_empty", rule.alias("rule"))


def count_failure_combinations(df: DataFrame, verdict: Verdict) -> DataFrame:
    """Count rows per `pattern`: the set of checks they fail, labelled by those checks' fields.

    `n_released` is the number of rejected rows that would pass if the pattern's checks were
    removed: the rows of the pattern and of its non-empty subsets. Subsets are enumerated and
    matched with an equi-join, which avoids a cross join of the patterns.
    """
    if len(verdict.checks) > _MAX_PATTERN_CHECKS:
        raise ValueError(
            f"patterns can be counted for up to {_MAX_PATTERN_CHECKS} checks"
        )
    bits = [1 << i for i in range(len(verdict.checks))]
    mask = sum(
        (F.when(f, bit).otherwise(0) for f, bit in zip(verdict.fails, bits)), F.lit(0)
    )
    patterns_df = df.groupBy(mask.alias("mask")).agg(F.count("*").alias("n_rows"))

    def is_bit_set(bit):
        return F.col("mask").bitwiseAND(bit) != 0

    subsets = F.aggregate(
        F.filter(F.lit(bits).cast("array<int>"), is_bit_set),
        F.array(F.lit(0)),
        lambda acc, bit: F.concat(acc, F.transform(acc, lambda subset: subset + bit)),
    )
    failed_fields = (
        F.when(is_bit_set(bit), check.field) for bit, check in zip(bits, verdict.checks)
    )
    return (
        patterns_df.withColumn("subset", F.explode(subsets))
        .join(patterns_df.toDF("subset", "subset_rows"), "subset")
        .groupBy("mask", "n_rows")
        .agg(F.expr("sum(if(subset <> 0, subset_rows, 0)) AS n_released"))
        .select(
            F.concat_ws(",", *failed_fields).alias("pattern"),
            "n_rows",
            (F.col("n_rows") / df.agg(F.count("*")).scalar()).alias("share"),
            "n_released",
        )
    )
