"""Consignment stock: daily net movements per lot, daily closing balances per product, and the ledger for both.

A movement is added to the product's *latest* snapshot, regardless of its own date, and the result is
stored under the movement date. A movement dated before that snapshot is *backdated*: it overwrites its own
day and is never carried forward. ``domain.positions`` computes the history without this limitation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedmart.domain import current_stock
from feedmart.domain.feed import Feed
from feedmart.domain.lots import HAS_STOCK_LOT_NUMBER, with_lot_link
from feedmart.functions.literals import id_literal, literal
from feedmart.functions.measures import LOCAL_VALUE, exact_add, plain_sum
from feedmart.functions.rejects import all_missing_keys, missing_key_when, status
from feedmart.functions.routes import STOCK
from feedmart.operators.frames import aggregate, with_columns, project
from feedmart.operators.lookups import lookup_join
from feedmart.operators.merges import added, merge_changes, overwrite_updates
from feedmart.operators.running import running_totals
from feedmart.schemas import QTY, TABLES, VALUE
from feedmart.settings import Settings
from feedmart.sources.keyed import LookupKeys
from feedmart.sources.tables import Tables

# A product's movements are applied by day, then by item with nulls last, then in order of arrival.
MOVEMENT_ORDER = ("day", "nordic_item_number IS NULL", "nordic_item_number", "src_seq")
LACKS_DATA = "(day IS NULL OR qty IS NULL)"
IS_MOVEMENT = "day IS NOT NULL AND product_id IS NOT NULL"
MISSING_KEYS = all_missing_keys(
    missing_key_when("day IS NOT NULL AND product_id IS NULL", "PRODUCT", "item_key")
)

SNAPSHOT_UPDATES = overwrite_updates("qty")

# Later runs add to the existing row for a lot and day. Null amounts are ignored.
LOT_DAY_UPDATES = added("qty") | {
    "amount": f"coalesce({exact_add('stored.amount', 'amount')}, stored.amount, amount)"
}

_ORDER_IN_DAY = f"struct({', '.join(MOVEMENT_ORDER[1:])})"
_LEDGER_COLUMNS = (
    "src_seq",
    "file_date",
    "qty",
    "amount",
    "document_type AS movement_type",
    "reason_code2 AS reason_code",
)


def get_nonzero_stock_lines(feed: Feed) -> DataFrame:
    """Return stock lines whose translated quantity is neither null nor zero, with ``product_id`` and ``amount``."""
    lines = feed.with_product(feed.staged(STOCK).filter("qty != 0"))
    columns = (
        "src_seq",
        "file_date",
        "run_date",
        "day",
        "nordic_item_number",
        "item_key",
        "product_id",
        "qty",
    )
    return project(lines, *columns, "document_type", "reason_code2", amount=LOCAL_VALUE)


def get_movements(feed: Feed) -> DataFrame:
    """Return the nonzero stock lines that have a day and a product."""
    return get_nonzero_stock_lines(feed).filter(IS_MOVEMENT)


def build_stock_rejects(lines: DataFrame, settings: Settings) -> dict[str, DataFrame]:
    """Build rejects for nonzero stock lines missing a day (status E) or a product (status H), keyed by reject table."""
    rejects = project(
        lines.filter(f"NOT ({IS_MOVEMENT})"),
        "src_seq",
        "file_date",
        as_at_date="day",
        reject_status=status(LACKS_DATA, "product_id IS NULL"),
        missing=MISSING_KEYS,
        **_snapshot_attributes(settings),
    )
    return {"product_stock_reject": rejects}


def get_facility_snapshots(tables: Tables, table: str = "product_stock") -> DataFrame:
    """Read the stored snapshots for the feed's facility."""
    return tables.read(
        table, f"facility_id = {id_literal(tables.settings.facility_id)}"
    )


def get_opening_balances(tables: Tables) -> DataFrame:
    """Return the ``opening_date`` and ``opening_qty`` that each product's next movement starts from."""
    return current_stock.to_opening_balances(
        current_stock.get_facility_balances(tables)
    )


def compute_closing_balances(
    movements: DataFrame, tables: Tables, opening_balances: DataFrame | None = None
) -> DataFrame:
    """Compute the closing snapshot, after all runs, for each product and day with movements.

    Movements are pre-aggregated by run and day, so the windows see at most one row per file and day, even
    for high-volume products. Each run starts from the latest day written by any earlier run, and from the
    sum of all earlier movements that were not backdated. A backdated day keeps only its last movement.

    ``src_seq`` identifies the movement that first writes the day, and ``opening_assumed`` flags the day on which a
    product with no snapshot starts from 0. Pass ``opening_balances`` to reuse precomputed opening balances.
    """
    daily_movements = aggregate(
        movements,
        ["product_id", "run_date", "day"],
        day_qty="sum(qty)",
        last_qty=f"max_by(qty, {_ORDER_IN_DAY})",
        src_seq=f"min_by(src_seq, {_ORDER_IN_DAY})",
        file_date="min(file_date)",
    ).join(
        get_opening_balances(tables) if opening_balances is None else opening_balances,
        "product_id",
        "left",
    )
    prior_runs_window = "PARTITION BY product_id ORDER BY run_date RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    cumulative_window = (
        "PARTITION BY product_id ORDER BY run_date, day ROWS UNBOUNDED PRECEDING"
    )
    flagged = with_columns(
        daily_movements,
        backdated=f"(day < greatest(opening_date, max(day) OVER ({prior_runs_window}))) IS TRUE",
    )
    balances = with_columns(
        flagged,
        qty=f"coalesce(opening_qty, 0) + sum(IF(backdated, 0, day_qty)) OVER ({cumulative_window}) + IF(backdated, last_qty, 0)",
        opening_assumed=f"opening_date IS NULL AND count(*) OVER ({cumulative_window}) = 1",
    )
    closing_balances = aggregate(
        balances,
        ["product_id", "day AS as_at_date"],
        qty=f"CAST(max_by(qty, run_date) AS {QTY})",
        day_qty=plain_sum("day_qty", QTY),
        src_seq="min_by(src_seq, run_date)",
        file_date="min(file_date)",
        opening_assumed="bool_or(opening_assumed)",
    )
    return with_columns(closing_balances, **_snapshot_attributes(tables.settings))


def compute_snapshot_changes(feed: Feed) -> DataFrame:
    """Compute the product snapshots that loading the feed would upsert. New rows have no id."""
    balances = compute_closing_balances(get_movements(feed), feed.tables)
    return merge_changes(
        get_facility_snapshots(feed.tables),
        balances,
        TABLES["product_stock"].grain,
        SNAPSHOT_UPDATES,
    )


def compute_running_balances(movements: DataFrame, tables: Tables) -> DataFrame:
    """Compute the ``position``, resulting ``balance`` and ``backdated`` flag for each movement in a single run."""
    projected = movements.selectExpr(
        "src_seq", "product_id", "day", "nordic_item_number", "qty"
    )
    with_opening = with_columns(
        lookup_join(projected, get_opening_balances(tables), ["product_id"]),
        backdated="(day < opening_date) IS TRUE",
    )
    total_exprs = {"position": "1", "applied": "IF(backdated, 0, qty)"}
    with_totals = running_totals(
        with_opening, ["product_id"], MOVEMENT_ORDER, total_exprs, tables.scratch
    )
    return with_columns(
        with_totals,
        balance=f"CAST(coalesce(opening_qty, 0) + IF(backdated, qty, applied) AS {QTY})",
    )


def aggregate_lot_nets(feed: Feed) -> DataFrame:
    """Aggregate net quantity and amount by lot, run and day, taking other attributes from the first line.

    A day with a net quantity of zero is kept if its net amount is nonzero.
    """
    lot_nets = aggregate(
        feed.staged(STOCK).filter(f"{HAS_STOCK_LOT_NUMBER} AND day IS NOT NULL"),
        ["lot AS lot_code", "run_date", "day AS as_at_date"],
        qty=plain_sum("qty", QTY),
        amount=plain_sum(LOCAL_VALUE, VALUE),
        first="min_by(struct(src_seq, file_date, document_type, reason_code2), src_seq)",
    )
    return lot_nets.filter("qty IS NOT NULL AND (qty != 0 OR amount != 0)").selectExpr(
        "* EXCEPT (first)", "first.*"
    )


def get_known_lot_nets(feed: Feed, lot_codes: LookupKeys | None = None) -> DataFrame:
    """Return net movements with ``lot_id`` for lots known as of their run. Unmatched rows are dropped without a reject."""
    return with_lot_link(aggregate_lot_nets(feed), feed, lot_codes).filter(
        "lot_link IS NOT NULL"
    )


def build_lot_stock_rows(lot_nets: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate net movements from all runs into lot stock rows. ``qty`` is the day's net movement, not a balance."""
    daily_totals = aggregate(
        lot_nets,
        ["lot_code", "as_at_date"],
        lot_id="min_by(lot_id, run_date)",
        qty=plain_sum("qty", QTY),
        amount=plain_sum("amount", VALUE),
        src_seq="min_by(src_seq, run_date)",
        file_date="min(file_date)",
    )
    return with_columns(
        daily_totals,
        facility_id=id_literal(settings.facility_id),
        location=literal(settings.stock_location),
    )


def build_product_ledger(movements: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Build one ledger row per movement, referencing the product snapshot for its day."""
    snapshot_ids = aggregate(
        snapshots,
        ["product_id", "as_at_date AS day"],
        product_stock_id="min(product_stock_id)",
    )
    return project(
        lookup_join(movements, snapshot_ids, ["product_id", "day"]),
        "product_stock_id",
        *_LEDGER_COLUMNS,
        movement_date="day",
    )


def build_lot_ledger(lot_nets: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Build one ledger row per net lot movement, referencing its lot stock row.

    A line with a lot is therefore counted at both the product and the lot level.
    """
    join_keys = ["lot_code", "as_at_date"]
    with_stock_id = lookup_join(
        lot_nets, snapshots.selectExpr(*join_keys, "lot_stock_id"), join_keys
    )
    return project(
        with_stock_id, "lot_stock_id", *_LEDGER_COLUMNS, movement_date="as_at_date"
    )


def _snapshot_attributes(settings: Settings) -> dict[str, str]:
    return {
        "facility_id": id_literal(settings.facility_id),
        "status": literal(settings.stock_status),
        "location": literal(settings.stock_location),
    }
