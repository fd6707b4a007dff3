"""Compute exact medians without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedmart.operators.frames import aggregate, project
from feedmart.operators.lookups import lookup_join
from feedmart.operators.running import running_totals
from feedmart.sources.scratch import ScratchDir


def lower_median(
    df: DataFrame, keys: Sequence[str], value_col: str, scratch: ScratchDir
) -> DataFrame:
    """Return the ``median`` and ``count`` of each key's non-null values, using the lower median for even counts.

    Equal values are pre-aggregated before the shuffle. The median is where the cumulative count reaches half the total.
    """
    counts_df = scratch.materialize(
        aggregate(
            df.filter(f"{value_col} IS NOT NULL"), [*keys, value_col], _count="count(*)"
        )
    )
    cumulative_df = running_totals(
        counts_df, keys, [value_col], {"_reached": "_count"}, scratch
    )
    joined_df = lookup_join(
        cumulative_df,
        aggregate(counts_df, keys, count="sum(_count)"),
        keys,
        "inner",
        nullable=keys,
    )
    median_df = joined_df.filter(
        "2 * _reached >= count AND 2 * (_reached - _count) < count"
    )
    return project(median_df, *keys, "count", median=value_col)
