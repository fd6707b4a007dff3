"""Upserts and deletes expressed as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from feedmart.functions.measures import exact_add
from feedmart.operators.frames import project
from feedmart.operators.lookups import lookup_join


def added(*columns: str) -> dict[str, str]:
    """Build update expressions that add the source value to the target value. The result is null if either is null."""
    return {name: exact_add(f"stored.{name}", name) for name in columns}


def overwrite_updates(*columns: str) -> dict[str, str]:
    """Build update expressions that overwrite the target value with the source value."""
    return {name: name for name in columns}


def merge_changes(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    updates: Mapping[str, str],
    when: str = "true",
) -> DataFrame:
    """Return the rows inserted or updated by upserting ``source_df`` into ``target_df``, in the target schema.

    Args:
        target_df: The current contents of the table.
        source_df: One row per key. Unmatched rows are inserted, with missing columns set to null.
        keys: The merge keys, compared with null-safe equality.
        updates: SQL for each column to update on a match, over the source columns and the target row struct
            ``stored``. All other columns, such as ids and lineage, keep their target values.
        when: The update condition. Matched rows that do not satisfy it are left unchanged and are not returned.
    """
    joined_df = lookup_join(
        source_df, project(target_df, *keys, stored="struct(*)"), keys, nullable=keys
    )
    source_cols = set(source_df.columns)

    def merge_column_sql(name: str, dtype: str) -> str:
        insert_expr = name if name in source_cols else "NULL"
        update_expr = updates.get(name, f"stored.{name}")
        return f"IF(stored IS NULL, CAST({insert_expr} AS {dtype}), CAST({update_expr} AS {dtype}))"

    changed_df = joined_df.filter(f"stored IS NULL OR ({when})")
    return project(
        changed_df,
        **{name: merge_column_sql(name, dtype) for name, dtype in target_df.dtypes},
    )


def delete_where(df: DataFrame, predicate: str) -> DataFrame:
    """Drop rows that match the predicate. As in SQL DELETE, rows where it evaluates to null are kept."""
    # A non-nullable predicate simplifies to its negation, which can be pushed down to the scan to skip row groups.
    return df.filter(f"NOT coalesce({predicate}, false)")
