"""Consignment sales: the distributor's purchases from the stock it holds for the manufacturer.

Each feed line produces its own order, shipment, order line and shipment line. All four are computed as
columns of the same row, so a parent's rejection propagates to its children without a join.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedmart.domain import current_stock, lots, masters
from feedmart.domain.feed import Feed
from feedmart.functions.dates import parse_date
from feedmart.functions.keys import order_number, shipment_number
from feedmart.functions.literals import id_literal, literal
from feedmart.functions.measures import EURO_VALUE, LOCAL_VALUE
from feedmart.functions.rejects import (
    all_missing_keys,
    first_missing_key,
    missing_key_when,
    status,
)
from feedmart.functions.routes import CONSIGNMENT
from feedmart.operators.frames import aggregate, with_columns, project
from feedmart.operators.ids import assign_ids
from feedmart.operators.lookups import lookup_join
from feedmart.schemas import TABLES
from feedmart.settings import Settings
from feedmart.sources.keyed import LookupKeys
from feedmart.sources.tables import Tables

# Status column for each document table. Order lines and shipment lines are accepted or rejected together.
STATUS_COLUMN_BY_TABLE = {
    "cust_order": "order_status",
    "shipment": "shipment_status",
    "order_line": "line_status",
    "shipment_line": "line_status",
}

# Unlike the other flows, headers trim the date and accept a blank one.
ORDER_DATE = parse_date("trim(transaction_date)")
HAS_INVALID_DATE = "(trim(transaction_date) != '' AND order_date IS NULL)"
LINE_MISSING_DATA = "qty IS NULL"

# Columns added by :func:`with_stock_links`.
STOCK_LINK_COLUMNS = ("lot_code", "lot_id", "lot_stock_id", "product_stock_id")


@dataclass(frozen=True)
class Buyer:
    """Master data ids for the buyer (the distributor) and its default currency. An id is None if its row is missing."""

    org_id: int | None
    address_id: int | None
    default_currency_id: int | None

    @classmethod
    def find(cls, tables: Tables) -> Buyer:
        """Look up the organisation, address and default currency ids in the master data."""
        org_id = masters.distributor(tables)
        return cls(
            org_id,
            masters.get_first_address_id(tables, org_id),
            masters.default_currency(tables),
        )


def validate_consignment_lines(feed: Feed, buyer: Buyer) -> DataFrame:
    """Return the consignment lines with their foreign keys and their order, shipment and line statuses."""
    enriched = feed.with_product(
        masters.with_currency(
            feed.staged(CONSIGNMENT), feed.tables, buyer.default_currency_id
        )
    )
    lines = project(
        enriched,
        *(
            "src_seq",
            "file_date",
            "run_date",
            "transaction_date",
            "item_key",
            "product_id",
            "currency_id",
        ),
        *("lot", "qty", "list_price_purchase", "list_price_sales"),
        order_date=ORDER_DATE,
        buyer_org_id=id_literal(buyer.org_id),
        address_id=id_literal(buyer.address_id),
    )
    return with_columns(
        lines,
        order_status=status(HAS_INVALID_DATE, "buyer_org_id IS NULL"),
        shipment_status=status(HAS_INVALID_DATE, "address_id IS NULL"),
        line_status=status(
            LINE_MISSING_DATA,
            f"{HAS_INVALID_DATE} OR address_id IS NULL OR product_id IS NULL",
        ),
    )


def missing_key_exprs(settings: Settings) -> dict[str, str]:
    """Return SQL for a validated line's missing keys, per document table. The array is empty unless on hold."""
    missing_buyer = missing_key_when(
        "buyer_org_id IS NULL", "ORG", literal(settings.distributor_name)
    )
    missing_address = missing_key_when(
        "address_id IS NULL", "ORG_ADDRESS", literal(settings.distributor_name)
    )
    missing_product = missing_key_when("product_id IS NULL", "PRODUCT", "item_key")
    missing_order = missing_key_when("order_status != 'OK'", "CUST_ORDER")
    missing_shipment = missing_key_when("shipment_status != 'OK'", "SHIPMENT")
    missing_order_line = missing_key_when("line_status != 'OK'", "ORDER_LINE")
    exprs_by_table = {
        "cust_order": first_missing_key(missing_buyer),
        "shipment": first_missing_key(missing_buyer, missing_address),
        "order_line": first_missing_key(
            missing_order, missing_address, missing_product
        ),
        "shipment_line": f"concat({all_missing_keys(missing_order_line)}, {first_missing_key(missing_product, missing_shipment)})",
    }
    return {
        table: f"IF({STATUS_COLUMN_BY_TABLE[table]} = 'H', {expr}, array())"
        for table, expr in exprs_by_table.items()
    }


def with_stock_links(
    lines: DataFrame, feed: Feed, lot_codes: LookupKeys | None = None
) -> DataFrame:
    """Add each line's lot, if known, and a stock snapshot reference for traceability.

    Here a lot counts as known only if its link has a target id. Lines with a known lot reference a snapshot of that
    lot, if any; only the other lines reference a product snapshot. The first snapshot written is used regardless of
    its date, and a missing link never rejects a line. Lookups are limited to the lines' lots, which can be passed as
    ``lot_codes``, and product stock history is not read. ``lines`` is evaluated several times.
    """
    tables = feed.tables
    lot_codes = lot_codes or LookupKeys.of(lines, "lot", feed.settings)
    snapshot_expr = f"struct({feed.written_since()} AS since, id)"
    lot_stock = lot_codes.read(
        tables, "lot_stock", f"facility_id = {id_literal(feed.settings.facility_id)}"
    )
    lot_snapshots = aggregate(
        with_columns(lot_stock, id="lot_stock_id"),
        ["lot_code"],
        lot_snapshot=f"min({snapshot_expr})",
    )
    balances = current_stock.get_facility_balances(tables, lines)
    product_snapshots = project(
        balances,
        "product_id",
        batch_id="first_batch_id",
        file_date="first_file_date",
        id="first_stock_id",
    )
    enriched = lookup_join(
        lines,
        project(product_snapshots, "product_id", product_snapshot=snapshot_expr),
        ["product_id"],
    )
    linked = lots.with_lot_link(with_columns(enriched, lot_code="lot"), feed, lot_codes)
    joined = lookup_join(linked, lot_snapshots, ["lot_code"])

    def is_visible_to_run(since: str) -> str:
        return f"({since} > run_date) IS NOT TRUE"

    is_known = "(lot_id IS NOT NULL)"
    return project(
        joined,
        *lines.columns,
        lot_code=f"IF({is_known}, lot, NULL)",
        lot_id="lot_id",
        lot_stock_id=f"IF({is_known} AND {is_visible_to_run('lot_snapshot.since')}, lot_snapshot.id, NULL)",
        product_stock_id=f"IF(NOT {is_known} AND {is_visible_to_run('product_snapshot.since')}, product_snapshot.id, NULL)",
    )


def with_row_numbers(lines: DataFrame) -> DataFrame:
    """Assign a row number, shared by all four tables, to each line that has an accepted document."""
    return assign_ids(
        lines, "ordinal", ["src_seq"], after=0, where="order_status = 'OK'"
    )


def with_surrogate_ids(
    numbered_lines: DataFrame, last_ids: Mapping[str, int]
) -> DataFrame:
    """Assign surrogate ids to the accepted documents of each table in ``last_ids``, offset by its last id."""
    id_exprs = {
        TABLES[
            table
        ].id: f"IF({STATUS_COLUMN_BY_TABLE[table]} = 'OK', {id_literal(last_id)} + ordinal, NULL)"
        for table, last_id in last_ids.items()
    }
    return with_columns(numbered_lines, **id_exprs)


def with_document_fields(lines: DataFrame, settings: Settings) -> DataFrame:
    """Add the fields of the four documents that are derived from the line and, if present, its ids."""
    fields = {
        "to_org_id": "buyer_org_id",
        "facility_id": id_literal(settings.facility_id),
        "transaction_date_text": "transaction_date",
        "unit": literal(settings.unit),
        "list_price": "list_price_purchase",
        "local_value": LOCAL_VALUE,
        "euro_value": EURO_VALUE,
    }
    if "order_id" in lines.columns:
        fields["order_number"] = order_number("order_id")
        fields["shipment_number"] = (
            f"IF(shipment_id IS NULL, NULL, {shipment_number('order_id')})"
        )
        fields["line_number"] = "order_line_id"
    return with_columns(lines, **fields)


def build_accepted_documents(documents: DataFrame) -> dict[str, DataFrame]:
    """Return the accepted rows for each of the four document tables."""
    return {
        table: documents.filter(f"{column} = 'OK'")
        for table, column in STATUS_COLUMN_BY_TABLE.items()
    }


def build_document_rejects(
    documents: DataFrame, settings: Settings
) -> dict[str, DataFrame]:
    """Return the rows for each of the four reject tables. Rejecting a line does not reject its headers."""
    missing_keys = missing_key_exprs(settings)
    return {
        f"{table}_reject": with_columns(
            documents.filter(f"{column} != 'OK'"),
            reject_status=column,
            missing=missing_keys[table],
        )
        for table, column in STATUS_COLUMN_BY_TABLE.items()
    }
