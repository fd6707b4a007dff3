"""Shared helpers for trial loads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from feedmart.domain.feed import file_span
from feedmart.functions.literals import literal
from feedmart.functions.measures import plain_sum
from feedmart.operators.frames import aggregate, project, union_by_name
from feedmart.schemas import FACT_TABLES, QTY, VALUE
from feedmart.settings import Settings
from feedmart.sources.scratch import make_temp_path
from feedmart.sources.tables import Tables
from feedmart.sources.warehouse import Warehouse

# Tables included in the load summary, keyed by their summary label.
SUMMARY_TABLES = {
    name: name for name in [*FACT_TABLES, "steward_worklist", "reject_message", "xref"]
} | {"pending_street_sales": "staged_street"}


def create_trial_warehouse(
    spark: SparkSession, data_dir: str, settings: Settings
) -> Warehouse:
    """Create a warehouse in the shared directory as a zero-copy clone of the given tables."""
    return Warehouse.create(
        spark, make_temp_path(spark, "warehouse"), data_dir, settings
    )


def split_off_last_file(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Split the landed feed into records from files before the report date and records from that date's file."""
    records = tables.scan("feed")
    report_date = file_span(tables).last
    return records.filter(f"file_date < {report_date}"), records.filter(
        f"file_date = {report_date}"
    )


def change_type_expr(batch_id: int) -> str:
    """Return SQL that classifies a row of an additive table as inserted, updated or kept by the batch."""
    return f"""CASE {literal(batch_id)}
        WHEN batch_id THEN 'inserted'
        WHEN updated_batch_id THEN 'updated'
        ELSE 'kept'
    END"""


def preexisting_id_expr(batch_id: int, id_column: str) -> str:
    """Return SQL for a row's id if the row existed before the batch, otherwise null."""
    return f"IF(batch_id <=> {literal(batch_id)}, NULL, {id_column})"


def summarize_tables(tables: Tables) -> DataFrame:
    """Return each loaded table's ``row_count``, and its total ``qty`` if it has that column."""
    return count_rows(
        tables.spark,
        {label: tables.scan(name) for label, name in SUMMARY_TABLES.items()},
    )


def count_rows(
    spark: SparkSession,
    dfs: Mapping[str, DataFrame],
    value_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Count the rows of several DataFrames in one aggregation. Uncounted placeholder rows keep empty ones in the result.

    If given, ``value_columns`` maps some of the labels to a column whose sum is returned as ``value``.
    """
    placeholders = spark.sql(
        f"SELECT explode(array({', '.join(map(literal, dfs))})) AS table_name"
    )
    labelled_dfs = (
        project(
            df,
            table_name=literal(label),
            counted="true",
            qty="qty" if "qty" in df.columns else f"CAST(NULL AS {QTY})",
            value=f"CAST({(value_columns or {}).get(label, 'NULL')} AS {VALUE})",
        )
        for label, df in dfs.items()
    )
    sums = {"qty": plain_sum("qty", QTY)} | (
        {"value": plain_sum("value", VALUE)} if value_columns else {}
    )
    return aggregate(
        union_by_name([*labelled_dfs, placeholders]),
        ["table_name"],
        row_count="count(counted)",
        **sums,
    )
