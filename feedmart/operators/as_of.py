"""As-of joins that avoid joining each row to every earlier version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedmart.operators.frames import with_columns, project, union_by_name
from feedmart.operators.lookups import lookup_join


def as_of(
    rows: DataFrame, versions: DataFrame, keys: Sequence[str], day: str, valid_from: str
) -> DataFrame:
    """Join each row to its key's latest version with ``valid_from`` on or before ``day``. Unmatched rows get nulls.

    Rows and versions are unioned into one timeline per key, and the latest version is forward-filled.
    Pass rows already aggregated by key and day, so that the number of days bounds each window partition.
    If several versions start on the same day, the one that sorts lowest is used.
    """
    value_cols = [name for name in versions.columns if name not in keys]
    timeline = union_by_name(
        [
            with_columns(rows, _day=day),
            project(
                versions,
                *keys,
                _day=valid_from,
                _version=f"struct({', '.join(value_cols)})",
            ),
        ]
    )
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY _day, _version DESC NULLS LAST ROWS UNBOUNDED PRECEDING"
    filled_df = with_columns(
        timeline, _current=f"last(_version, true) OVER ({window_spec})"
    )
    return filled_df.filter("_version IS NULL").selectExpr(*rows.columns, "_current.*")


def as_of_by_day(
    rows: DataFrame, versions: DataFrame, keys: Sequence[str], day: str, valid_from: str
) -> DataFrame:
    """Run :func:`as_of` on the distinct (key, day) pairs and join back, allowing any number of rows per pair."""
    distinct_days = rows.selectExpr(*keys, day).distinct()
    return lookup_join(
        rows, as_of(distinct_days, versions, keys, day, valid_from), [*keys, day]
    )
