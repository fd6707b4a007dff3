"""Keep ``current_stock`` in sync with the snapshots. Any change to them updates it in the same commit."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedmart.domain import current_stock
from feedmart.domain.current_stock import TABLE
from feedmart.operators.lookups import lookup_join
from feedmart.sources.batch import Batch
from feedmart.sources.keyed import LookupKeys
from feedmart.sources.warehouse import Warehouse


def rebuild_current_stock(warehouse: Warehouse) -> None:
    """Rebuild the current balances from all snapshots. The first stock load does this automatically."""
    with warehouse.change() as batch:
        write_all(batch)


def write_all(batch: Batch) -> DataFrame:
    """Overwrite the table with balances computed from all snapshots, and return its rows."""
    return batch.replace(
        TABLE, current_stock.build_from_snapshots(batch.tables.read("product_stock"))
    ).result()


def get_rows_to_update(batch: Batch, movements_df: DataFrame) -> DataFrame:
    """Return the balances that loading the movements will rewrite, or all balances if the table is uninitialized."""
    tables = batch.tables
    balances_df = (
        current_stock.get_facility_balances(tables, movements_df)
        if current_stock.is_initialized(tables)
        else current_stock.get_current_balances(tables)
    )
    return tables.scratch.materialize(balances_df)


def repair_current_stock(
    batch: Batch, deleted_df: DataFrame, keep_predicate: str = "true"
) -> None:
    """Recompute balances for the products in ``deleted_df`` from the snapshots that match ``keep_predicate``.

    Balances with no remaining snapshot are deleted. Only the affected products' snapshots are read.
    """
    tables = batch.tables
    if not current_stock.is_initialized(tables):
        return
    products_df = tables.scratch.materialize(
        deleted_df.selectExpr("product_id").distinct()
    )
    keys = LookupKeys.of(products_df, "product_id", batch.settings)
    snapshots_df, stale_df = (
        lookup_join(df, products_df, ["product_id"], "left_semi")
        for df in (
            keys.read(tables, "product_stock", keep_predicate),
            keys.read(tables, TABLE),
        )
    )
    batch.upsert(
        TABLE, current_stock.build_from_snapshots(snapshots_df), replaced=stale_df
    )
