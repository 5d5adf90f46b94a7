"""As-of joins and ordered lookups that avoid a single window over all rows of a skewed key.

Each key's rows are split into buckets that are processed in parallel. Only per-bucket boundary
values then pass through a second window.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsieve.frames import union_all
from rowsieve.functions.time import floor_div, to_micros
from rowsieve.operators.skew import SALT_COLUMN, build_heavy_key_condition, with_salt


def nearest_match(
    probes_df: DataFrame,
    candidates_df: DataFrame,
    *,
    key: str,
    probe_time: str,
    candidate_time: str,
    payload: Sequence[str],
    spread_by: str,
    forward: bool = False,
    heavy: Column | None = None,
    bucket: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """As-of join each probe to its key's last strictly earlier candidate.

    The candidate's `payload` is added as `match`. With `forward`, the first strictly later
    candidate is used instead. Timestamp ties are broken by the greatest payload. Null keys and
    timestamps never match.

    Non-skewed keys need one shuffle and one window pass. Heavy keys are matched in time buckets,
    and their probes are salted by `spread_by`, such as a unique id. Heavy keys are detected by
    counting both inputs unless the `heavy` condition is given; it affects only performance.
    """

    def to_position(time_col: str) -> Column:
        return (-F.unix_micros(time_col) if forward else F.unix_micros(time_col)).alias(
            "_position"
        )

    left_df = probes_df.select("*", to_position(probe_time))
    right_df = candidates_df.dropna(subset=[key, candidate_time]).select(
        key, to_position(candidate_time), F.struct(*payload).alias("match")
    )
    if heavy is None:
        heavy = build_heavy_key_condition(
            union_all([probes_df.select(key), right_df.select(key)]), [key]
        )

    timeline_df = union_all(
        [left_df.withColumn("_asks", F.lit(True)), right_df]
    ).filter(~heavy)
    non_skewed_df = _forward_fill_match(timeline_df, key).filter("_asks")
    skewed_df = _match_in_buckets(
        with_salt(left_df.filter(heavy), spread_by),
        right_df.filter(heavy),
        key,
        to_micros(bucket),
    )
    return union_all([non_skewed_df, skewed_df]).select(*probes_df.columns, "match")


def _forward_fill_match(timeline_df: DataFrame, *partition_cols: str) -> DataFrame:
    """Replace `match` with the last non-null value before each row. Probes sort first on ties."""
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(F.asc_nulls_first("_position"), F.asc_nulls_first("match"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return timeline_df.withColumn(
        "match", F.last("match", ignorenulls=True).over(preceding_window)
    )


def _match_in_buckets(
    left_df: DataFrame, right_df: DataFrame, key: str, width: int
) -> DataFrame:
    """Forward-fill over distinct positions rather than rows, then join the matches back by salt.

    Window size is then bounded by the bucket width or the number of buckets, regardless of how
    many rows share a key or a timestamp.
    """
    timeline_df = (
        union_all([left_df.select(key, "_position", SALT_COLUMN), right_df])
        .dropna(subset=[key, "_position"])
        .groupBy(key, "_position", SALT_COLUMN)
        .agg(F.max("match").alias("match"))
        .withColumn("_bucket", floor_div(F.col("_position"), width))
    )
    last_match_df = timeline_df.groupBy(key, F.col("_bucket").alias("_position")).agg(
        F.expr("max_by(match, if(match IS NULL, NULL, _position)) AS match")
    )
    # The match carried over from earlier buckets has a null position, so it sorts first.
    carryover_df = _forward_fill_match(last_match_df, key).withColumnRenamed(
        "_position", "_bucket"
    )
    matches_df = _forward_fill_match(
        union_all([timeline_df, carryover_df]), key, "_bucket"
    ).drop("_bucket")
    return left_df.join(matches_df, [key, "_position", SALT_COLUMN], "left")


def min_at_or_after(
    probes_df: DataFrame,
    candidates_df: DataFrame,
    key: str,
    order: Sequence[str],
    value_col: str,
    bucket_size: int = 1 << 16,
) -> DataFrame:
    """Return each distinct probe's minimum `value_col` among its key's candidates at or after it.

    Both inputs have the `key` and `order` columns; the first `order` column must be an integer.
    Probes without such a candidate are dropped, as are null keys and positions.
    """
    tagged_probes_df = probes_df.dropna().distinct().withColumn("_asks", F.lit(True))
    bucket = floor_div(F.col(order[0]), bucket_size)
    timeline_df = union_all([tagged_probes_df, candidates_df.dropna()]).withColumn(
        "_bucket", bucket
    )
    key_window = Window.partitionBy(key).orderBy(F.desc("_bucket"))
    carryover_df = (
        timeline_df.groupBy(key, "_bucket")
        .agg(F.min(value_col).alias(value_col))
        .withColumn(
            value_col,
            F.min(value_col).over(
                key_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .dropna()
    )
    # In descending order, the carried-over minimum sorts first, and candidates precede tied probes.
    bucket_window = (
        Window.partitionBy(key, "_bucket")
        .orderBy(*map(F.desc_nulls_first, [*order, "_asks"]))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_min_df = union_all([timeline_df, carryover_df]).withColumn(
        value_col, F.min(value_col).over(bucket_window)
    )
    return running_min_df.filter("_asks").select(key, *order, value_col).dropna()


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    payload: Sequence[str],
    bucket_size: int = 1 << 16,
) -> DataFrame:
    """Return rows that have a predecessor within their key, adding its `payload` as `previous`.

    `position_col` must be an integer that is unique within each key, so a bucket has at most
    `bucket_size` rows. Null keys compare equal.
    """
    payload_struct = F.struct(*payload)
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(position_col)
    lagged_df = df.withColumn(
        "_bucket", floor_div(F.col(position_col), bucket_size)
    ).withColumns(
        {
            "previous": F.lag(payload_struct).over(bucket_window),
            "_next": F.lead(position_col).over(bucket_window),
        }
    )
    # The predecessor of a bucket's first row is the last row of the nearest earlier bucket.
    first_rows_df = (
        lagged_df.filter("previous IS NULL OR _next IS NULL")
        .withColumn(
            "_before",
            F.lag(payload_struct).over(Window.partitionBy(*keys).orderBy(position_col)),
        )
        .filter("previous IS NULL")
        .withColumn("previous", F.col("_before"))
    )
    return (
        union_all([lagged_df, first_rows_df])
        .filter("previous IS NOT NULL")
        .drop("_bucket", "_next", "_before")
    )


def number_runs(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value_col: str,
    flag_col: str,
    bucket_size: int = 1 << 16,
) -> DataFrame:
    """Number runs of consecutive equal `value_col` per key, sorted by `order` (gaps and islands).

    Adds `starts_run`, a 1-based `run_no`, and `counted_no`, which counts only the runs where
    `flag_col` is true. `value_col` must not be null. The first `order` column must be an integer
    with few duplicates per key. Rows are bucketed on it and numbered per bucket, so only bucket
    totals pass through a window over the whole key.
    """
    bucket_cols = [key, "_bucket"]
    sort_key = F.struct(*order)
    bucket_window = Window.partitionBy(*bucket_cols).orderBy(*order)
    bucketed_df = df.withColumn(
        "_bucket", floor_div(F.col(order[0]), bucket_size)
    ).withColumn("_changes", F.lag(value_col).over(bucket_window) != F.col(value_col))
    totals_df = bucketed_df.groupBy(*bucket_cols).agg(
        F.min_by(F.struct(value_col, flag_col), sort_key).alias("first"),
        F.max_by(value_col, sort_key).alias("last"),
        F.count_if("_changes").alias("n_runs"),
        F.count_if(F.col("_changes") & F.col(flag_col)).alias("n_counted"),
    )
    key_window = Window.partitionBy(key).orderBy("_bucket")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    bucket_starts_run = F.col("_opens")
    totals_df = totals_df.withColumn(
        "_opens", ~F.lag("last").over(key_window).eqNullSafe(F.col("first")[value_col])
    )
    run_counts = {
        "_runs": F.col("n_runs") + bucket_starts_run.cast("int"),
        "_counted": F.col("n_counted")
        + (bucket_starts_run & F.col("first")[flag_col]).cast("int"),
    }
    offsets = [
        F.zeroifnull(F.sum(n).over(preceding_window)).alias(name)
        for name, n in run_counts.items()
    ]
    starts_run = F.col("starts_run")
    n_started, n_counted = (
        F.count_if(cond).over(bucket_window)
        for cond in (starts_run, starts_run & F.col(flag_col))
    )
    return (
        bucketed_df.join(
            totals_df.select(*bucket_cols, bucket_starts_run, *offsets).hint("merge"),
            bucket_cols,
        )
        .withColumn("starts_run", F.coalesce("_changes", bucket_starts_run))
        .select(
            *df.columns,
            starts_run,
            (F.col("_runs") + n_started).alias("run_no"),
            (F.col("_counted") + n_counted).alias("counted_no"),
        )
    )
