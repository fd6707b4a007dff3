"""Look up stored rows by key, at a cost that scales with the number of keys rather than the table size.

Small key sets are pushed down as an IN predicate, so Parquet can skip row groups using min/max statistics,
dictionaries and Bloom filters. Larger key sets would prune few row groups, so the scan tasks apply a broadcast
Bloom filter instead, which at least drops non-matching rows before any shuffle or aggregation.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import DataFrame

from feedmart.functions.literals import Scalar, is_in
from feedmart.operators.frames import union_by_name
from feedmart.operators.key_filters import bloom_prefilter
from feedmart.schemas import TABLES
from feedmart.settings import Settings
from feedmart.sources.layout import partition_name_sql, count_rows_by_partition
from feedmart.sources.tables import Tables


@dataclass(frozen=True)
class LookupKeys:
    """Key values to look up in a table's leading sort column. Create instances with :meth:`of`.

    Attributes:
        rows: A single-column DataFrame of keys. May contain duplicates.
        listed: The distinct keys, or None if there are too many to collect.
    """

    rows: DataFrame
    listed: list[Scalar] | None

    @classmethod
    def of(
        cls, df: DataFrame, column: str, settings: Settings, with_null: bool = False
    ) -> LookupKeys:
        """Build lookup keys from a column of ``df``, which should be cheap to recompute."""
        keys_df = (df if with_null else df.filter(f"{column} IS NOT NULL")).selectExpr(
            column
        )
        keys = [
            row[0]
            for row in keys_df.distinct().limit(settings.listed_keys + 1).collect()
        ]
        # Invalid UTF-8 is collected with replacement characters and would not match as a literal.
        is_exact = len(keys) <= settings.listed_keys and not any(
            "\ufffd" in str(key) for key in keys
        )
        return cls(keys_df, keys if is_exact else None)

    def read(
        self,
        tables: Tables,
        table: str,
        where: str = "true",
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the rows that match these keys and ``where``, with their ``_file``. May include false positives."""
        column = TABLES[table].order[0]
        if self.listed is None:
            return bloom_prefilter(
                tables.read(table, where, partitions, located=True),
                self.rows.toDF(column),
            )
        keys = sorted(key for key in self.listed if key is not None)
        # Scan for nulls separately: neither dictionaries nor Bloom filters can prune on "IN (...) OR IS NULL".
        predicates = [
            is_in(column, keys) if keys else "false",
            *[f"{column} IS NULL"] * (None in self.listed),
        ]
        return union_by_name(
            tables.read(table, f"({where}) AND {predicate}", partitions, located=True)
            for predicate in predicates
        )


def stored_rows(
    tables: Tables,
    table: str,
    lookup_df: DataFrame,
    row_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Read stored rows matching ``lookup_df`` on the table's grain, with their ``_file``. May include false positives.

    ``lookup_df`` is evaluated several times; pass its :func:`count_rows_by_partition` as ``row_counts`` if known. A
    daily file has many keys in the current week and a few late-arriving keys in other weeks. The late keys are
    looked up separately, so that the large key set does not force a full scan of their partitions.
    """
    spec = TABLES[table]
    if not tables.paths(table):
        return tables.read(table, located=True)
    if not spec.placed_by_grain:
        df = LookupKeys.of(
            lookup_df, spec.order[0], tables.settings, with_null=True
        ).read(tables, table)
        return (
            df
            if len(spec.grain) == 1
            else bloom_prefilter(df, lookup_df.selectExpr(*spec.grain))
        )

    def filter_to_partitions(partitions: list[str]) -> DataFrame:
        return lookup_df.filter(is_in(partition_name_sql(table), [None, *partitions]))

    row_counts = (
        count_rows_by_partition(table, lookup_df) if row_counts is None else row_counts
    )
    existing = sorted(row_counts.keys() & tables.partitions(table), key=row_counts.get)
    sparse = existing[
        : sum(
            total <= tables.settings.listed_keys
            for total in accumulate(map(row_counts.get, existing))
        )
    ]
    # Unpartitioned segments can contain any key, so they are scanned with the dense partitions.
    partitioned_segments = [
        segment for segment in tables.segments[table] if segment.partition
    ]
    scan_dfs = [tables.read(table, partitions=existing[len(sparse) :], located=True)]
    if sparse:
        late_keys = LookupKeys.of(
            filter_to_partitions(sparse), spec.order[0], tables.settings, with_null=True
        )
        scan_dfs.append(
            late_keys.read(
                replace(tables, segments={table: partitioned_segments}),
                table,
                partitions=sparse,
            )
        )
    candidates_df = (
        filter_to_partitions(existing)
        if len(partitioned_segments) == len(tables.segments[table])
        else lookup_df
    )
    return bloom_prefilter(
        union_by_name(scan_dfs), candidates_df.selectExpr(*spec.grain)
    )
