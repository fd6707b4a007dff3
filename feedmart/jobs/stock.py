"""Trial loads of stock per product and per lot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedmart.domain.feed import filter_by_file_date
from feedmart.domain.stock import get_movements
from feedmart.jobs.trial import (
    change_type_expr,
    preexisting_id_expr,
    split_off_last_file,
    create_trial_warehouse,
)
from feedmart.operators.frames import with_columns, project, union_by_name
from feedmart.operators.lookups import lookup_join
from feedmart.plans.flow import SCREENING_FLOW_CODE, Flow, run_flows
from feedmart.plans.lots import LOTS
from feedmart.plans.stock import STOCK, merge_balances, merge_lot_nets
from feedmart.plans.unload import unload
from feedmart.settings import DEFAULTS, Settings
from feedmart.sources.warehouse import Warehouse

# The lot-level and product-level steps of the stock flow, for jobs that need only one of its tables.
LOT_STOCK_FLOW = Flow(SCREENING_FLOW_CODE, merge_lot_nets)
PRODUCT_STOCK_FLOW = Flow(
    SCREENING_FLOW_CODE,
    lambda batch, feed: merge_balances(
        batch, batch.tables.scratch.materialize(get_movements(feed))
    ),
)


def load_stock(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the lot and stock flows once over the full feed and return all product snapshots."""
    warehouse = create_trial_warehouse(spark, data_dir, settings)
    return _read_snapshots(warehouse, run_flows(warehouse, [LOTS, STOCK])[STOCK.code])


def backfill_stock(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Backfill ``start_date`` through ``end_date`` as if loading file by file, and return all product snapshots."""
    warehouse = create_trial_warehouse(spark, data_dir, settings)
    records = filter_by_file_date(warehouse.tables().scan("feed"), start_date, end_date)
    return _read_snapshots(
        warehouse, PRODUCT_STOCK_FLOW.run(warehouse, records, file_by_file=True)
    )


def reload_after_unload(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Purge a bad stock load while keeping street sales, then reload and return all product snapshots."""
    warehouse = create_trial_warehouse(spark, data_dir, settings)
    unload(warehouse, keep_street_sales=True)
    return _read_snapshots(warehouse, run_flows(warehouse, [LOTS, STOCK])[STOCK.code])


def load_lot_stock(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the full feed in one run and return the daily net movement of each known lot."""
    warehouse = create_trial_warehouse(spark, data_dir, settings)
    run_flows(warehouse, [LOTS, LOT_STOCK_FLOW])
    return warehouse.read("lot_stock").selectExpr(
        "lot_code", "as_at_date", "qty", "amount", "facility_id", "location"
    )


def merge_lot_stock_file(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge the last file into the lot stock loaded from earlier files, and return each row with its change type."""
    warehouse = create_trial_warehouse(spark, data_dir, settings)
    earlier_records, latest_records = split_off_last_file(warehouse.tables())
    run_flows(warehouse, [LOTS, LOT_STOCK_FLOW], earlier_records)
    batch_id = run_flows(warehouse, [LOTS, LOT_STOCK_FLOW], latest_records)[
        LOT_STOCK_FLOW.code
    ]
    # Simulate a scheduler retry: rerunning with the same batch id must be idempotent.
    LOT_STOCK_FLOW.run(warehouse, latest_records, batch_id=batch_id)
    return project(
        warehouse.read("lot_stock"),
        "lot_code",
        "as_at_date",
        "qty",
        change=change_type_expr(batch_id),
    )


def stock_movement_ledger(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the full feed in one run and return each ledger movement with its snapshot's lot or product."""
    warehouse = create_trial_warehouse(spark, data_dir, settings)
    run_flows(warehouse, [LOTS, STOCK])
    tables = warehouse.tables()
    ledger = with_columns(
        tables.read("stock_movement"),
        level="IF(lot_stock_id IS NULL, 'product', 'lot')",
        snapshot_id="coalesce(lot_stock_id, product_stock_id)",
    )
    snapshots = [
        project(
            tables.read("product_stock"),
            "product_id",
            level="'product'",
            snapshot_id="product_stock_id",
        ),
        project(
            tables.read("lot_stock"),
            "lot_code",
            level="'lot'",
            snapshot_id="lot_stock_id",
        ),
    ]
    # Put the high-cardinality join key first to speed up the join's sort.
    return lookup_join(
        ledger, union_by_name(snapshots), ["snapshot_id", "level"]
    ).selectExpr(
        *(
            "level",
            "src_seq",
            "product_id",
            "lot_code",
            "movement_date",
            "qty",
            "amount",
        ),
        *("movement_type", "reason_code", "movement_id", "snapshot_id"),
    )


def _read_snapshots(warehouse: Warehouse, batch_id: int) -> DataFrame:
    return warehouse.read("product_stock").selectExpr(
        *("facility_id", "product_id", "as_at_date"),
        f"{preexisting_id_expr(batch_id, 'product_stock_id')} AS stored_stock_id",
        *("qty", "status", "location", "source_system"),
    )
