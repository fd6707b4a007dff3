"""Flow CSTK: load consignment stock per lot and per product, and write the movement ledger for both."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedmart.domain import current_stock, events, stock
from feedmart.domain.feed import Feed
from feedmart.functions import routes
from feedmart.functions.literals import id_literal, literal
from feedmart.operators.frames import with_columns, union_by_name
from feedmart.plans.current_stock import get_rows_to_update
from feedmart.plans.flow import Flow, PreparedInputs, validate_dates
from feedmart.plans.quarantine import report_rejects, write_rejects
from feedmart.sources.batch import Batch
from feedmart.sources.keyed import LookupKeys


def load_balances(batch: Batch, feed: Feed) -> PreparedInputs:
    """Merge product snapshots from the staged stock lines, and reject the lines that cannot be applied."""
    staged = feed.staged(routes.STOCK)
    validate_dates(staged, batch.settings)
    lots_future = batch.start(LookupKeys.of, staged, "lot", batch.settings)
    lines = batch.tables.scratch.materialize(stock.get_nonzero_stock_lines(feed))
    rejects_future = batch.start(
        write_rejects, batch, stock.build_stock_rejects(lines, batch.settings)
    )
    movements = lines.filter(stock.IS_MOVEMENT)
    snapshots = merge_balances(batch, movements)
    return {
        "moves": movements,
        "snapshots": snapshots,
        "rejects": rejects_future.result(),
        "lots": lots_future.result(),
    }


def load_movements(batch: Batch, feed: Feed) -> None:
    """Merge the lot snapshots once the lots are registered, and append product and lot movements to the ledger."""
    movements = feed.prepared["moves"]
    snapshots = feed.prepared["snapshots"]
    batch.start(report_rejects, batch, feed.prepared["rejects"])
    net_movements, lot_rows = merge_lot_nets(batch, feed, feed.prepared["lots"])

    batch.append(
        "stock_movement",
        union_by_name(
            [
                stock.build_product_ledger(movements, snapshots),
                stock.build_lot_ledger(net_movements, lot_rows),
            ]
        ),
    )
    is_new = f"batch_id = {literal(batch.batch_id)}"
    stock_events = [
        events.build_snapshot_events(movements, snapshots, is_new),
        events.build_lot_day_events(net_movements, lot_rows, is_new),
    ]
    translation_events = events.build_translation_events(
        feed.staged(routes.STOCK), literal(routes.STOCK.flow)
    )
    batch.append("event_log", union_by_name([translation_events, *stock_events]))


def merge_lot_nets(
    batch: Batch, feed: Feed, lots: LookupKeys | None = None
) -> tuple[DataFrame, DataFrame]:
    """Add the daily net movements of known lots to ``lot_stock``. Return the net movements and the merged rows."""
    net_movements = batch.tables.scratch.materialize(
        stock.get_known_lot_nets(feed, lots)
    )
    daily_rows = stock.build_lot_stock_rows(net_movements, batch.settings)
    keys = with_columns(
        net_movements, facility_id=id_literal(batch.settings.facility_id)
    )
    return (
        net_movements,
        batch.merge(
            "lot_stock", daily_rows, stock.LOT_DAY_UPDATES, scope=keys
        ).result(),
    )


def merge_balances(batch: Batch, movements: DataFrame) -> DataFrame:
    """Upsert the product snapshot for each day with movements and return those snapshots.

    Opening balances come from ``current_stock``, which is then updated from the new snapshots.
    """
    current_rows = get_rows_to_update(batch, movements)
    opening_balances = current_stock.to_opening_balances(
        current_rows.filter(f"facility_id = {id_literal(batch.settings.facility_id)}")
    )
    closing_balances = batch.tables.scratch.materialize(
        stock.compute_closing_balances(movements, batch.tables, opening_balances)
    )
    snapshots = batch.merge(
        "product_stock", closing_balances, stock.SNAPSHOT_UPDATES
    ).result()
    batch.upsert(
        current_stock.TABLE,
        current_stock.apply_snapshot_changes(current_rows, snapshots),
    )
    return snapshots


STOCK = Flow(
    routes.STOCK.flow,
    load_movements,
    load_balances,
    needs_products=True,
    route=routes.STOCK,
)
