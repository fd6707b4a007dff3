"""Results of the individual crosswalk and master data lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.domain import (
    consignment,
    crosswalk,
    current_stock,
    masters,
    prices,
    stewardship,
)
from feedmart.domain.feed import open_feed
from feedmart.functions.literals import id_literal
from feedmart.functions.routes import CONSIGNMENT, STREET
from feedmart.jobs.trial import create_trial_warehouse
from feedmart.operators.frames import project
from feedmart.operators.lookups import (
    first_row_per_key,
    lookup_join,
    sparse_lookup_join,
)
from feedmart.plans.current_stock import rebuild_current_stock
from feedmart.plans.flow import run_flows
from feedmart.plans.lots import LOTS
from feedmart.plans.stock import STOCK
from feedmart.settings import DEFAULTS, Settings
from feedmart.sources.warehouse import open_tables


def winning_links(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate usable crosswalk rows by source system, target table and key, keeping the lowest ``xref_id``."""
    keys = ["source_system", "target_table", "source_key"]
    usable_links = open_tables(spark, data_dir, settings).read(
        "xref", crosswalk.IS_USABLE_LINK
    )
    return first_row_per_key(
        usable_links.selectExpr(*keys, "xref_id", "target_id", "hold_flag"),
        keys,
        "xref_id",
    )


def xref_lookup(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    source_table: str | None = None,
) -> DataFrame:
    """Look up each line's lot in the crosswalk. A link counts as found even if its lot ID is null."""
    feed = open_feed(spark, data_dir, settings)
    usable_links = crosswalk.usable_rows(
        feed.tables, settings.feed_system, "lot", source_table
    )
    linked_lines = lookup_join(
        feed.lines(), crosswalk.links(usable_links, "lot", target="lot_id"), ["lot"]
    )
    return linked_lines.selectExpr(
        "src_seq", "lot AS lot_code", "xref_id IS NOT NULL AS found", "lot_id"
    )


def xref_lookup_scoped(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run :func:`xref_lookup` using only links whose source table is the feed table."""
    return xref_lookup(spark, data_dir, settings, settings.feed_table)


def resolve_product(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve each line's product ID."""
    feed = open_feed(spark, data_dir, settings)
    return feed.with_product(feed.lines()).selectExpr(
        "src_seq", "item_key", "principal_item_number", "product_id"
    )


def calendar_join(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join street lines to their calendar periods by day, dropping unmatched lines."""
    feed = open_feed(spark, data_dir, settings)
    lines_with_period = masters.with_period(feed.lines(STREET), feed.tables)
    return lines_with_period.filter("period_id IS NOT NULL").selectExpr(
        "src_seq", "day", "period_id"
    )


def resolve_customer(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve each street line's organisation ID and type, if the customer has a crosswalk link."""
    feed = open_feed(spark, data_dir, settings)
    lines_with_org = masters.with_org_type(
        crosswalk.with_customer_link(feed.lines(STREET), feed.tables), feed.tables
    )
    is_linked = "customer_link IS NOT NULL"
    return project(
        lines_with_org,
        "src_seq",
        "customer_key",
        "org_id",
        found=is_linked,
        org_type=f"IF({is_linked}, org_type, NULL)",
    )


def resolve_brick(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve each street line's territory, flagging fallbacks to the default."""
    feed = open_feed(spark, data_dir, settings)
    lines_with_area = masters.with_area(
        feed.lines(STREET), feed.tables, masters.default_area(feed.tables)
    )
    return lines_with_area.selectExpr(
        "src_seq", "brick_number", "area_id", "area_defaulted"
    )


def resolve_currency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve each street or consignment line's currency, flagging fallbacks to the default."""
    feed = open_feed(spark, data_dir, settings)
    lines_with_currency = masters.with_currency(
        feed.lines(STREET, CONSIGNMENT),
        feed.tables,
        masters.default_currency(feed.tables),
    )
    return lines_with_currency.selectExpr(
        "src_seq", "currency", "currency_id", "currency_defaulted"
    )


def attach_constants(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the constant buyer, buyer address and country IDs to each consignment line."""
    feed = open_feed(spark, data_dir, settings)
    buyer = consignment.Buyer.find(feed.tables)
    constant_ids = {
        "buyer_org_id": buyer.org_id,
        "address_id": buyer.address_id,
        "country_area_id": masters.country_area(feed.tables),
    }
    return project(
        feed.lines(CONSIGNMENT),
        "src_seq",
        **{name: id_literal(value) for name, value in constant_ids.items()},
    )


def price_source_join(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Expand each eligible price line to one row per matching product."""
    feed = open_feed(spark, data_dir, settings)
    product_prices = prices.expand_to_products(prices.get_price_lines(feed), feed)
    return product_prices.selectExpr(
        "src_seq", "product_id", "day", "currency_id", "list_price_purchase"
    )


def latest_balance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each feed product's opening balance from the materialized current stock, defaulting to 0."""
    warehouse = create_trial_warehouse(spark, data_dir, settings)
    if not current_stock.is_initialized(warehouse.tables()):
        rebuild_current_stock(warehouse)
    feed = open_feed(spark, warehouse.location, settings)
    products = (
        feed.item_products()
        .filter("product_id IS NOT NULL")
        .selectExpr("product_id")
        .distinct()
    )
    opening_balances = current_stock.to_opening_balances(
        current_stock.get_facility_balances(feed.tables, products)
    )
    products_with_opening = products.join(opening_balances, "product_id", "left")
    return project(
        products_with_opening,
        "product_id",
        "opening_date",
        opening_qty="coalesce(opening_qty, 0)",
    )


def link_inventory(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load lots and stock, then return each consignment line's lot and snapshots, with their lot and product keys."""
    warehouse = create_trial_warehouse(spark, data_dir, settings)
    run_flows(warehouse, [LOTS, STOCK])
    feed = open_feed(spark, warehouse.location, settings)
    linked_lines = consignment.with_stock_links(
        feed.with_product(feed.lines(CONSIGNMENT)), feed
    )
    linked_lines = linked_lines.selectExpr(
        "src_seq",
        "product_id",
        "lot_code",
        "lot_id",
        "lot_stock_id",
        "product_stock_id",
    )
    for table, key_column in (
        ("lot_stock", "lot_code"),
        ("product_stock", "product_id"),
    ):
        snapshots = feed.tables.read(table).selectExpr(
            f"{table}_id", f"{key_column} AS snapshot_{key_column}"
        )
        linked_lines = sparse_lookup_join(
            linked_lines, snapshots, f"{table}_id", spread_by="src_seq"
        )
    return linked_lines


def held_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return customer holds with their directory entries."""
    return stewardship.get_held_customers(open_tables(spark, data_dir, settings))


def unique_brick(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve each directory entry's brick, if its brick number has exactly one match."""
    tables = open_tables(spark, data_dir, settings)
    entries_with_brick = stewardship.with_unique_brick(
        stewardship.get_customer_directory(tables), tables
    )
    return entries_with_brick.selectExpr(
        "directory_key", "brick_number", "brick_area_id"
    )


def match_organisation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the organisation the worklist would suggest for each directory entry, whether or not it is on hold."""
    tables = open_tables(spark, data_dir, settings)
    suggestions = stewardship.with_suggested_org(
        stewardship.get_customer_directory(tables), tables
    )
    return suggestions.selectExpr(
        "directory_key", "name", "postcode", "brick_number", "suggested_org_id"
    )
