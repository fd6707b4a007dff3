"""Running totals, ranks and lags over window partitions that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.operators.frames import aggregate, with_columns, project
from feedmart.operators.lookups import lookup_join
from feedmart.sources.scratch import ScratchDir


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, str],
    scratch: ScratchDir,
) -> DataFrame:
    """Add running sums per key, scaling to heavily skewed keys.

    A plain window would sort each key in a single task. Instead, rows are split into balanced range
    partitions, so a key may span several. Each partition is summed independently, and one that starts
    partway through a key adds that key's total from the preceding partitions. Range boundaries are
    sampled, so the partitions are materialized before being read twice.

    Args:
        df: The input rows.
        keys: The columns that identify a series; empty for a single series over all rows.
        order_by: Expressions that order a series without ties, ascending with nulls first.
        totals: Maps each new column to a non-null SQL expression to sum. ``"1"`` gives row numbers.
        scratch: Scratch directory for the materialized partitions.
    """
    partitioned_df = df.repartitionByRange(*map(F.expr, [*keys, *order_by]))
    materialized_df = scratch.materialize(
        with_columns(partitioned_df, _series="0", _slice="spark_partition_id()")
    )
    series_keys = list(keys) or ["_series"]
    slice_keys = [*series_keys, "_slice"]

    preceding_window = f"OVER (PARTITION BY {', '.join(series_keys)} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    offsets_df = project(
        aggregate(
            materialized_df,
            slice_keys,
            **{f"_sum_{name}": f"sum({expr})" for name, expr in totals.items()},
        ),
        *slice_keys,
        _earlier=f"count(*) {preceding_window}",
        **{
            f"_carried_{name}": f"sum(_sum_{name}) {preceding_window}"
            for name in totals
        },
    ).filter("_earlier > 0")

    # Only a partition's first key can start in an earlier one, so there is at most one offset row per partition.
    joined_df = lookup_join(
        materialized_df, F.broadcast(offsets_df), slice_keys, nullable=slice_keys
    )
    slice_window = f"OVER (PARTITION BY {', '.join(slice_keys)} ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING)"
    return project(
        joined_df,
        *df.columns,
        **{
            name: f"coalesce(_carried_{name}, 0) + sum({expr}) {slice_window}"
            for name, expr in totals.items()
        },
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    bucket_expr: str | None = None,
) -> DataFrame:
    """Add ``previous``: the ``value`` of the preceding row in the same series, or null for the first row.

    Without ``bucket_expr``, one task sorts each series. With it, the lag is computed per bucket, and only boundary
    rows are windowed across buckets. It is SQL for a value that consecutive rows share, such as their hour.
    """
    keys_sql = ", ".join(keys)
    order_clause = f"ORDER BY {', '.join(order_by)}"
    if bucket_expr is None:
        return with_columns(
            df, previous=f"lag({value}) OVER (PARTITION BY {keys_sql} {order_clause})"
        )
    bucket_window = f"OVER (PARTITION BY {keys_sql}, _stretch {order_clause})"
    flagged_df = with_columns(
        with_columns(df, _stretch=f"struct({bucket_expr})"),
        previous=f"lag({value}) {bucket_window}",
        _is_first=f"lag(false, 1, true) {bucket_window}",
        _is_last=f"lead(false, 1, true) {bucket_window}",
    )
    boundary_window = f"OVER (PARTITION BY {keys_sql}, IF(_is_first OR _is_last, NULL, _stretch) {order_clause}, _is_last)"
    return project(
        flagged_df,
        *df.columns,
        previous=f"IF(_is_first, lag({value}) {boundary_window}, previous)",
    )
