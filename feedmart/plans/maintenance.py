"""Warehouse maintenance: compact tables and find unreferenced files."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import PurePosixPath

from feedmart.operators.frames import with_columns
from feedmart.schemas import TABLES
from feedmart.sources.layout import partition_name_sql
from feedmart.sources.warehouse import Warehouse


def compact(warehouse: Warehouse, tables: Iterable[str]) -> None:
    """Compact tables fragmented by repeated loads into a few evenly sized files, without changing their rows."""
    with warehouse.change() as batch:
        for table in tables:
            spec = TABLES[table]
            df = batch.tables.read(table) if spec.totals else batch.tables.scan(table)
            if not (spec.partition or spec.order):
                df = df.hint("rebalance")
            elif not spec.gathered:
                df = with_columns(df, part=partition_name_sql(table)).hint(
                    "rebalance", "part"
                )
            batch.replace(table, df)


def find_unreferenced_paths(warehouse: Warehouse) -> list[str]:
    """Return the data directories and files that are no longer referenced by any table.

    They contain earlier table versions and the output of failed flows. The library never deletes them, because
    an earlier version may still have readers. An operator can delete them while no load is running.
    """
    root = warehouse.folder.path("")
    referenced_paths = {
        s.path.removeprefix(root)
        for segments in warehouse.tables().segments.values()
        for s in segments
    }
    ancestor_dirs = {
        str(folder)
        for path in referenced_paths
        for folder in PurePosixPath(path).parents
    }

    def iter_unreferenced(folder: str) -> Iterator[str]:
        for entry in (
            f"{folder}/{name}" for name in warehouse.folder.names(f"{folder}/[^_]*")
        ):
            if entry in ancestor_dirs:
                yield from iter_unreferenced(entry)
            elif entry not in referenced_paths:
                yield root + entry

    return [path for table in TABLES for path in iter_unreferenced(table)]
