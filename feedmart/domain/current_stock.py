"""Stock summary with one row per facility and product, holding its latest snapshot and the first one written.

This is all the product history needed to load stock or to trace a shipment to a snapshot.
Both aggregations are associative, so the table is updated incrementally from the snapshots that a load writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedmart.functions.literals import id_literal
from feedmart.operators.frames import aggregate, with_columns, project, union_by_name
from feedmart.sources.keyed import LookupKeys
from feedmart.sources.tables import FILE_PATH_COLUMN, Tables

TABLE = "current_stock"
KEYS = ("facility_id", "product_id")

_LATEST_COLUMNS = ("product_stock_id", "as_at_date", "qty", "source_system")
_FIRST_SEEN_COLUMNS = ("first_batch_id", "first_file_date", "first_stock_id")


def build_from_snapshots(snapshots: DataFrame) -> DataFrame:
    """Build one current stock row per facility and product, using only the given snapshots."""
    return _aggregate_by_key(_to_current_rows(snapshots))


def apply_snapshot_changes(
    balances: DataFrame, upserted_snapshots: DataFrame
) -> DataFrame:
    """Merge upserted snapshots into the current stock rows, preserving each row's ``_file``.

    A backdated snapshot leaves its product's row unchanged. A product's first snapshot adds a new row.
    """
    rows = union_by_name(
        [with_columns(balances, is_new="false"), _to_current_rows(upserted_snapshots)]
    )
    return _aggregate_by_key(
        rows,
        **(
            {FILE_PATH_COLUMN: f"max({FILE_PATH_COLUMN})"}
            if FILE_PATH_COLUMN in rows.columns
            else {}
        ),
    )


def get_current_balances(tables: Tables) -> DataFrame:
    """Return all current stock rows, computing them from all snapshots until a stock load initializes the table."""
    return (
        tables.read(TABLE)
        if is_initialized(tables)
        else build_from_snapshots(tables.read("product_stock"))
    )


def get_facility_balances(
    tables: Tables, products: DataFrame | None = None
) -> DataFrame:
    """Return current stock at the feed's facility. With ``products``, other ``product_id`` values may be pruned."""
    facility_filter = f"facility_id = {id_literal(tables.settings.facility_id)}"
    if products is None or not is_initialized(tables):
        return get_current_balances(tables).filter(facility_filter)
    return LookupKeys.of(products, "product_id", tables.settings).read(
        tables, TABLE, facility_filter
    )


def to_opening_balances(balances: DataFrame) -> DataFrame:
    """Return the ``opening_date`` and ``opening_qty`` for each product's next movement at a single facility."""
    return project(balances, "product_id", opening_date="as_at_date", opening_qty="qty")


def is_initialized(tables: Tables) -> bool:
    """Return whether the current stock table has been initialized."""
    return TABLE in tables.segments


def _to_current_rows(snapshots: DataFrame) -> DataFrame:
    # Snapshots not written by a load have no file date and sort first, regardless of their batch id.
    first_seen_exprs = (
        "IF(file_date IS NULL, NULL, batch_id)",
        "file_date",
        "product_stock_id",
    )
    return project(
        snapshots,
        *KEYS,
        *_LATEST_COLUMNS,
        **dict(zip(_FIRST_SEEN_COLUMNS, first_seen_exprs, strict=True)),
        is_new="true",
    )


def _aggregate_by_key(rows: DataFrame, **extra_aggs: str) -> DataFrame:
    latest_expr = f"max_by(struct({', '.join(_LATEST_COLUMNS)}), struct(as_at_date, ~product_stock_id, is_new))"
    aggregated = aggregate(
        rows,
        KEYS,
        latest=latest_expr,
        first=f"min(struct({', '.join(_FIRST_SEEN_COLUMNS)}))",
        **extra_aggs,
    )
    return aggregated.selectExpr(*KEYS, "latest.*", "first.*", *extra_aggs)
