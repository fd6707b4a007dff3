"""Foreign key resolution for each entity, with missing keys listed in order as ``TARGET:key``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.domain import consignment, crosswalk, lots, stock, street
from feedmart.domain.feed import Feed, open_feed
from feedmart.functions.literals import id_literal
from feedmart.functions.rejects import all_missing_keys, missing_key_when
from feedmart.functions.routes import STREET
from feedmart.operators.frames import project
from feedmart.operators.lookups import lookup_join
from feedmart.settings import DEFAULTS, Settings


def lot_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve the product key for each lot's first line."""
    outcomes = lots.classify_lots(open_feed(spark, data_dir, settings))
    return _select_with_missing_keys(
        outcomes, lots.MISSING_KEYS, "lot_code", "outcome", "product_id"
    )


def street_sale_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve the sales fact keys for each street line that has a calendar period."""
    feed = open_feed(spark, data_dir, settings)
    keyed_lines = street.with_fact_keys(
        feed.lines(STREET), feed.tables, street.Seller.find(feed.tables)
    )
    return _select_with_missing_keys(
        keyed_lines.filter("period_id IS NOT NULL"),
        street.MISSING_KEYS,
        *street.FACT_KEYS,
    )


def order_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve the buyer and currency keys for each consignment line's order."""
    return _resolve_document_keys(
        open_feed(spark, data_dir, settings),
        "cust_order",
        "buyer_org_id",
        "currency_id",
    )


def shipment_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve the receiver, address and facility keys for each consignment line's shipment."""
    return _resolve_document_keys(
        open_feed(spark, data_dir, settings),
        "shipment",
        "to_org_id",
        "address_id",
        "facility_id",
    )


def order_line_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve the address and product keys for each consignment line's order line."""
    return _resolve_document_keys(
        open_feed(spark, data_dir, settings), "order_line", "address_id", "product_id"
    )


def shipment_line_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve the product key for each consignment shipment line, which also requires its order line and shipment."""
    return _resolve_document_keys(
        open_feed(spark, data_dir, settings), "shipment_line", "product_id"
    )


def lot_stock_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve the lot key for each daily lot net. The load drops nets with missing lots unless lots load first."""
    feed = open_feed(spark, data_dir, settings)
    linked_nets = lookup_join(
        stock.aggregate_lot_nets(feed),
        crosswalk.get_lot_links(feed.tables),
        ["lot_code"],
    )
    facility_expr = f"{id_literal(settings.facility_id)} AS facility_id"
    missing_keys_expr = all_missing_keys(
        missing_key_when("lot_link IS NULL", "LOT", "lot_code")
    )
    return _select_with_missing_keys(
        linked_nets,
        missing_keys_expr,
        "lot_code",
        "as_at_date",
        "lot_id",
        facility_expr,
    )


def product_stock_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve the product key and stored opening balance for each dated stock line with a nonzero quantity."""
    feed = open_feed(spark, data_dir, settings)
    lines = stock.get_nonzero_stock_lines(feed).filter("day IS NOT NULL")
    lines_with_opening = lookup_join(
        lines, stock.get_opening_balances(feed.tables), ["product_id"]
    )
    return _select_with_missing_keys(
        lines_with_opening,
        stock.MISSING_KEYS,
        "product_id",
        "opening_date",
        "opening_qty",
    )


def _resolve_document_keys(feed: Feed, table: str, *keys: str) -> DataFrame:
    validated_lines = consignment.validate_consignment_lines(
        feed, consignment.Buyer.find(feed.tables)
    )
    documents = consignment.with_document_fields(validated_lines, feed.settings)
    status_expr = f"{consignment.STATUS_COLUMN_BY_TABLE[table]} AS status"
    return _select_with_missing_keys(
        documents,
        consignment.missing_key_exprs(feed.settings)[table],
        status_expr,
        *keys,
    )


def _select_with_missing_keys(
    df: DataFrame, missing_keys_expr: str, *columns: str
) -> DataFrame:
    summary_expr = f"array_join(transform({missing_keys_expr}, m -> concat_ws('', m.target_table, ':', m.source_key)), ', ')"
    return project(df, "src_seq", *columns, missing=f"nullif({summary_expr}, '')")
