"""Helpers for applying named SQL expressions to DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.literals import literal
from feedmart.functions.text import blank_to_null


def with_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the original column values."""
    return rows.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def project(rows: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select the ``kept`` columns, followed by named expressions."""
    return rows.selectExpr(*kept, *_alias_expressions(columns))


def aggregate(rows: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by the keys, each a column or ``"expression AS name"``, and compute named aggregates."""
    return rows.groupBy(*map(F.expr, keys)).agg(
        *map(F.expr, _alias_expressions(measures))
    )


def aggregate_grouping_sets(
    rows: DataFrame, levels: Mapping[str, Sequence[str]], /, **measures: str
) -> DataFrame:
    """Aggregate several grouping sets in one pass. ``level`` names each row's set; keys outside it are null."""
    keys = list(dict.fromkeys(key for level in levels.values() for key in level))
    grouping_sets = [list(map(F.expr, level)) for level in levels.values()]
    when_clauses = " ".join(
        f"WHEN {' AND '.join(f'grouping({key}) = {int(key not in level)}' for key in keys)} THEN {literal(name)}"
        for name, level in levels.items()
    )
    agg_exprs = {"level": f"CASE {when_clauses} END", **measures}
    totals_df = rows.groupingSets(grouping_sets, *map(F.expr, keys)).agg(
        *map(F.expr, _alias_expressions(agg_exprs))
    )
    return totals_df.selectExpr("level", *keys, *measures)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def spread(rows: DataFrame, *keys: str, at_most: int | None = None) -> DataFrame:
    """Repartition on evenly distributed keys to parallelize a step that is expensive relative to its input size."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        min(num_partitions, at_most or num_partitions), *map(F.expr, keys)
    )


def empty_strings_to_null(rows: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    return project(
        rows,
        **{
            name: blank_to_null(name) if dtype == "string" else name
            for name, dtype in rows.dtypes
        },
    )


def lowest(rows: DataFrame, column: str) -> Any:
    """Return the minimum non-null value of a column, or None. Triggers a job without a shuffle."""
    return _min_or_max(rows, column, ascending=True)


def column_max(rows: DataFrame, column: str) -> Any:
    """Return the maximum non-null value of a column, or None. Triggers a job without a shuffle."""
    return _min_or_max(rows, column, ascending=False)


def _alias_expressions(columns: Mapping[str, str]) -> list[str]:
    return [
        name if sql == name else f"{sql} AS {name}" for name, sql in columns.items()
    ]


def _min_or_max(rows: DataFrame, column: str, ascending: bool) -> Any:
    row = (
        rows.selectExpr(column)
        .filter(f"{column} IS NOT NULL")
        .orderBy(column, ascending=ascending)
        .first()
    )
    return row[0] if row else None
