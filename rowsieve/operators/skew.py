"""Skew-tolerant joins and per-key aggregations, for data where one key has a large share of rows.

Partitioning is deterministic: it depends only on a row's own values, so a task retried after
executor loss sends every row to the same partition as before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from rowsieve.frames import quote
from rowsieve.operators.sketches import find_heavy_hitters

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

SALT_COLUMN = "_salt"

# Conservative estimate of the hash table overhead per value, excluding variable-length data.
_BYTES_PER_VALUE = 16

# Upper bound on the number of heavy keys, and therefore on the lookup rows broadcast for them.
_MAX_HEAVY_KEYS = 20_000


def _get_shuffle_partitions(table: DataFrame) -> int:
    return int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_salt(table: DataFrame, spread_by: str) -> DataFrame:
    """Add a salt column, hashed from `spread_by`, to spread a key over all shuffle partitions."""
    n_salts = 4 * _get_shuffle_partitions(table)
    return table.withColumn(SALT_COLUMN, F.pmod(F.xxhash64(spread_by), F.lit(n_salts)))


def build_heavy_key_condition(table: DataFrame, keys: Sequence[str]) -> Column:
    """Scan `table` and return a filter condition that matches its heavy (frequent) keys.

    Every unmatched key has fewer rows than an average shuffle partition. The scan shuffles only
    sketches and collects only hashes. The condition also applies to other tables whose key
    columns have the same names and types.
    """
    key_hash = f"xxhash64({', '.join(map(quote, keys))})"
    min_share = 1 / min(2 * _get_shuffle_partitions(table), _MAX_HEAVY_KEYS)
    heavy_df = find_heavy_hitters(
        table.selectExpr(f"{key_hash} AS key"), ["key"], min_share, min_share / 4
    )
    hashes = ", ".join(f"{row.value}L" for row in heavy_df.collect())
    return F.expr(f"{key_hash} IN ({hashes})" if hashes else "false")


def estimate_row_bytes(schema: StructType) -> Column:
    """Return a column estimating the in-memory broadcast size of a row with `schema`."""
    size: Column = F.lit(_BYTES_PER_VALUE * len(schema))
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size = size + F.zeroifnull(F.octet_length(quote(field.name)))
        elif not isinstance(field.dataType, AtomicType):
            size = size + F.zeroifnull(F.octet_length(F.to_json(quote(field.name))))
    return size


def estimate_table_bytes(table: DataFrame) -> int:
    """Scan `table` and return its estimated in-memory broadcast size."""
    return table.agg(F.sum(estimate_row_bytes(table.schema))).first()[0] or 0


def fits_broadcast(n_bytes: int) -> bool:
    return n_bytes <= BROADCAST_LIMIT_BYTES


def skew_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a skewed `fact_df` to a `lookup_df` of any size that has one row per join key.

    Rows with a heavy key are broadcast-joined to their few lookup rows, avoiding a shuffle. The
    remaining rows are evenly distributed and use a sort-merge join. The merge hint is needed
    because Spark might otherwise broadcast the whole lookup based on its compressed file size.
    """
    keys = list(keys)
    if fact_df.select(keys).dtypes != lookup_df.select(keys).dtypes:
        raise TypeError(f"the keys {keys} must have the same types on both sides")
    is_heavy = build_heavy_key_condition(fact_df, keys)
    heavy_df = fact_df.filter(is_heavy).join(
        F.broadcast(lookup_df.filter(is_heavy)), keys, how
    )
    return heavy_df.unionByName(
        fact_df.filter(~is_heavy).join(lookup_df.hint("merge"), keys, how)
    )


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Broadcast-join `lookup_df` if it is small enough, otherwise fall back to `skew_join`.

    Estimating the size scans the lookup, so pass a materialized table, or `lookup_bytes` if known.
    """
    if lookup_bytes is None:
        lookup_bytes = estimate_table_bytes(lookup_df)
    if fits_broadcast(lookup_bytes):
        return fact_df.join(F.broadcast(lookup_df), list(keys), how)
    return skew_join(fact_df, lookup_df, keys, how)


def latest_per_key(
    table: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order` per key. Each task shuffles one row per key."""
    value_columns = [quote(name) for name in table.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order)).alias("_latest")
    return table.groupBy(*keys).agg(latest).select(*keys, "_latest.*")
