"""Parquet file layout that enables data skipping for reads by key or by source system.

Each partition is a directory. For a table with an ``order``, the files in a partition, and the row groups in each
file, hold consecutive ranges of that sort key. Parquet stores min/max statistics and a dictionary or Bloom filter
for each row group's keys. In tables shared by several sources, this feed's rows are written to separate files.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameWriter

from feedmart.functions.literals import literal
from feedmart.operators.frames import aggregate, with_columns, spread
from feedmart.operators.ids import assign_ids_by_offset, assign_ids_by_partition
from feedmart.schemas import TABLES
from feedmart.settings import Settings

ROW_GROUPS_PER_FILE = 16


def partition_name_sql(table: str) -> str:
    """Return the SQL expression for a row's partition name."""
    return f"coalesce(CAST({TABLES[table].partition or 'NULL'} AS string), 'none')"


def count_rows_by_partition(table: str, df: DataFrame) -> dict[str, int]:
    """Count the rows in each partition. Partitions are days, weeks or months, so the result is safe to collect."""
    return dict(
        aggregate(
            df, [f"{partition_name_sql(table)} AS part"], size="count(*)"
        ).collect()
    )


def get_partition_columns(table: str, settings: Settings) -> dict[str, str]:
    """Return the SQL expression for each output partition column."""
    spec = TABLES[table]
    source_flag = (
        {"own": f"source_system <=> {literal(settings.feed_system)}"}
        if spec.shared
        else {}
    )
    return {"part": partition_name_sql(table), **source_flag} if spec.partition else {}


def sort_within_partitions(table: str, df: DataFrame, settings: Settings) -> DataFrame:
    """Add the partition columns and sort each Spark partition into write order, without a shuffle."""
    partition_columns = get_partition_columns(table, settings)
    sort_columns = TABLES[table].order
    output_df = with_columns(df, **partition_columns) if partition_columns else df
    return (
        output_df.sortWithinPartitions(*partition_columns, *sort_columns)
        if sort_columns
        else output_df
    )


def gathered(
    table: str,
    df: DataFrame,
    settings: Settings,
    row_counts: Mapping[str, int] | None = None,
    last_id: int | None = None,
) -> DataFrame:
    """Add the partition columns, cluster rows by output file in a single shuffle, and sort them into write order.

    If every partition is known to fit in one file, each goes to a single task. Otherwise rows are range-partitioned
    on the full sort key, which also splits a hot key. With ``last_id``, missing ids are assigned in the same pass.

    Args:
        table: The target table.
        df: The rows to write, in the table's schema.
        settings: The site's settings.
        row_counts: An upper bound on the row count of each partition. Required to assign ids.
        last_id: The highest id in use.
    """
    spec = TABLES[table]
    partition_columns = get_partition_columns(table, settings)
    output_df = with_columns(df, **partition_columns) if partition_columns else df
    sort_columns = [*partition_columns, *spec.order]
    if (
        partition_columns
        and row_counts is not None
        and max(row_counts.values(), default=0) <= settings.rows_per_file
    ):
        # Spark would coalesce a small input into one task, which would then write all the files sequentially.
        repartitioned_df = spread(output_df, "part", at_most=max(len(row_counts), 2))
        if last_id is None:
            return repartitioned_df.sortWithinPartitions(*sort_columns)
        return assign_ids_by_offset(
            repartitioned_df, spec.id, "part", row_counts, sort_columns[1:], last_id
        )
    if last_id is not None:
        return assign_ids_by_partition(
            output_df,
            spec.id,
            sort_columns,
            math.ceil(sum(row_counts.values()) / settings.rows_per_file),
            last_id,
        )
    if spec.order:
        return output_df.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
    return output_df.hint("rebalance", "part")


def build_file_writer(table: str, df: DataFrame, settings: Settings) -> DataFrameWriter:
    """Build a writer in the table's format. Files of keyed tables are capped, as an update rewrites the whole file."""
    spec = TABLES[table]
    if not spec.order:
        return df.write.format(spec.format)
    rows_per_group = max(settings.rows_per_file // ROW_GROUPS_PER_FILE, 1)
    options = {
        "maxRecordsPerFile": settings.rows_per_file,
        "parquet.block.row.count.limit": rows_per_group,
        f"parquet.bloom.filter.enabled#{spec.order[0]}": True,
        # Each filter is probed with many keys, so allow four bytes per row. It shrinks if there are few distinct keys.
        f"parquet.bloom.filter.fpp#{spec.order[0]}": 0.00001,
        "parquet.bloom.filter.max.bytes": max(4 * rows_per_group, 1 << 13),
        "parquet.bloom.filter.adaptive.enabled": True,
    }
    return df.write.format(spec.format).options(**options)
