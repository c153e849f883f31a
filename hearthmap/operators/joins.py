"""Null-safe, skew-tolerant joins for attaching per-key aggregates to their source rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmap.functions import sql

BROADCAST_BYTES = 16 << 20

# Conservative size estimate for a lookup entry's numeric values and hash table overhead.
_ENTRY_BYTES = 96


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the left side's key columns."""
    aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{sql.name(key)} <=> {alias}" for key, alias in aliases.items()
    )
    joined_df = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined_df.drop(*aliases.values())


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Left-join `lookup_df` onto `df` on `key`, using null-safe equality.

    `lookup_df` has one row per key, with the key's frequency in `n_rows` and a few numeric columns.
    It is broadcast if it fits in `broadcast_bytes`. Otherwise, only keys whose share of the rows is
    at least their share of that budget are broadcast. These always fit and include every hot key.
    The remaining keys use a shuffle join, with already matched rows salted to avoid skew.
    `lookup_df` is read more than once, so stage or cache it first.
    """
    entry_bytes = f"{_ENTRY_BYTES} + coalesce(octet_length(string({sql.name(key)})), 0)"
    (totals,) = lookup_df.selectExpr(f"sum({entry_bytes})", "sum(n_rows)").collect()
    total_bytes, total_rows = totals
    if (total_bytes or 0) <= broadcast_bytes:
        return join_null_safe(df, F.broadcast(lookup_df.drop("n_rows")), [key], "left")

    payload = F.struct(
        *sql.names(c for c in lookup_df.columns if c not in (key, "n_rows"))
    )
    is_hot = F.expr(f"n_rows / {total_rows} >= ({entry_bytes}) / {broadcast_bytes}")
    hot_df = lookup_df.filter(is_hot).select(sql.name(key), payload.alias("_hot"))
    rare_df = lookup_df.filter(~is_hot).select(
        sql.name(key), payload.alias("_rare"), F.expr("0L AS _salt")
    )
    hashable_columns = [
        column for column, data_type in df.dtypes if "map<" not in data_type
    ]
    salt = F.when(F.col("_hot").isNull(), 0).otherwise(
        F.xxhash64(*sql.names(hashable_columns))
    )
    salted_df = join_null_safe(df, F.broadcast(hot_df), [key], "left").withColumn(
        "_salt", salt
    )
    return (
        join_null_safe(salted_df, rare_df, [key, "_salt"], "left")
        .withColumn("_facts", F.coalesce("_hot", "_rare"))
        .select(*sql.names(df.columns), "_facts.*")
    )
