"""Single-row lookups: deduplicate a table to one row per key, then join it without fan-out."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.operators.frames import aggregate, with_columns


def first_row_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the lowest ``order_by`` for each key. Partial aggregation avoids skew from hot keys."""
    value_cols = [name for name in df.columns if name not in keys]
    first_rows_df = aggregate(
        df, keys, _first=f"min_by(struct({', '.join(value_cols)}), {order_by})"
    )
    return first_rows_df.selectExpr(*keys, "_first.*")


def unique_value_per_key(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the value of each key that has exactly one row. Duplicate keys are dropped even if their values match."""
    counts_df = aggregate(
        df, keys, **{value_col: f"min({value_col})"}, _rows="count(*)"
    )
    return counts_df.filter("_rows = 1").drop("_rows")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nullable: Collection[str] = (),
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table on identically named join keys.

    Null keys never match, except in the ``nullable`` keys, where null matches null. Also list computed
    non-null keys there; otherwise Spark pushes down their null check and evaluates them twice.

    Spark broadcasts the lookup table only if it is small enough. Otherwise adaptive query execution splits
    the skewed partition, but only if both sides come directly from a shuffle, which is not true of a table
    just grouped by the join key. Null-safe equality hashes on different expressions than the
    grouping, so both sides are shuffled and the skew join optimization applies.
    """
    aliases = {key: f"_key_{key}" for key in keys}
    conditions = [f"{key} <=> {alias}" for key, alias in aliases.items()]
    conditions += [
        f"{alias} IS NOT NULL" for key, alias in aliases.items() if key not in nullable
    ]
    return df.join(
        lookup_df.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    ).drop(*aliases.values())


def sparse_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Apply a left :func:`lookup_join` on a key that may be null in most rows.

    Null keys match nothing but would all be sorted in a single task. To avoid that skew, they are salted with
    ``spread_by``, a high-cardinality column of the same type as the key.
    """
    salted_df = with_columns(df, _lane=f"coalesce({key}, {spread_by})")
    return lookup_join(
        salted_df,
        with_columns(lookup_df, _lane=key),
        [key, "_lane"],
        nullable=["_lane"],
    ).drop("_lane")
