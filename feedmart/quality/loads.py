"""Data quality checks for issues masked by the load rules: silent defaults, dropped lines and pending sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.domain import crosswalk, lots, masters, stock, street
from feedmart.domain.feed import open_feed
from feedmart.domain.products import ITEM_KEY_COLUMNS
from feedmart.functions.dates import parse_date
from feedmart.functions.literals import literal
from feedmart.functions.measures import total
from feedmart.functions.routes import ROUTES
from feedmart.operators.frames import aggregate, with_columns, project, union_by_name
from feedmart.operators.lookups import lookup_join
from feedmart.schemas import QTY, VALUE
from feedmart.settings import DEFAULTS, Settings

# Maps each kind of default to the source column whose lookup failed.
DEFAULTED_VALUES = {
    "area": "subgeoreg_1",
    "currency": "currency",
    "org_type": "customer_key",
}


def defaulted_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum street sales booked to the default territory, currency or organisation type, by unmatched source value."""
    feed = open_feed(spark, data_dir, settings)
    tables = feed.tables
    sales = masters.with_currency(
        masters.with_area(street.get_valid_sales(feed), tables, None), tables, None
    )
    default_structs = ", ".join(
        f"IF({kind}_defaulted, named_struct('kind', {literal(kind)}, 'raw_value', {source_column}), NULL)"
        for kind, source_column in DEFAULTED_VALUES.items()
    )
    any_default = " OR ".join(f"{kind}_defaulted" for kind in DEFAULTED_VALUES)
    defaulted = masters.with_org_type(sales, tables).filter(any_default)
    return aggregate(
        defaulted.selectExpr(
            "qty", "local_value", f"inline(array({default_structs}))"
        ).filter("kind IS NOT NULL"),
        ["kind", "raw_value"],
        lines="count(*)",
        qty=total("qty", QTY),
        local_value=total("local_value", VALUE),
    )


def price_load_drops(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the routed lines that the price flow drops without writing a reject, by item and reason."""
    feed = open_feed(spark, data_dir, settings)
    lines = masters.with_currency(feed.lines(*ROUTES), feed.tables, None)
    fault_expr = (
        "CASE WHEN day IS NULL THEN 'date' WHEN currency_defaulted THEN 'currency' END"
    )
    items = aggregate(
        lines,
        ["item_key", f"{fault_expr} AS fault"],
        lines="count(*)",
        last_file_date="max(file_date)",
    )
    usable_links = crosswalk.usable_rows(
        feed.tables, settings.product_system, "PRODUCT"
    )
    link_status = aggregate(
        usable_links, ["source_key AS item_key"], has_product="count(target_id) > 0"
    )
    reasons = with_columns(
        lookup_join(items, link_status, ["item_key"]),
        reason="coalesce(fault, IF(has_product, NULL, 'link'))",
    )
    return reasons.filter("reason IS NOT NULL").selectExpr(
        "item_key", "reason", "lines", "last_file_date"
    )


def lot_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return lots with conflicting products or expiry dates, or whose invalid first line masks later valid lines."""
    feed = open_feed(spark, data_dir, settings)
    variants = aggregate(
        feed.lines().filter(lots.HAS_LOT_NUMBER),
        ["lot AS lot_code", "expiry_date AS expiry_text", *ITEM_KEY_COLUMNS],
        copies="count(*)",
        src_seq="min(src_seq)",
    )
    parsed = with_columns(
        feed.with_product(variants),
        expiry=f"IF(product_id IS NULL, NULL, {parse_date('expiry_text')})",
    )
    is_valid = "expiry IS NOT NULL"
    summary = aggregate(
        parsed,
        ["lot_code"],
        lines="sum(copies)",
        good_lines=f"sum(IF({is_valid}, copies, 0))",
        products=f"count(DISTINCT IF({is_valid}, product_id, NULL))",
        expiry_dates="count(DISTINCT expiry)",
        min_expiry="min(expiry)",
        max_expiry="max(expiry)",
        hidden=f"bool_or({is_valid}) AND NOT min_by({is_valid}, src_seq)",
    )
    return summary.filter("hidden OR products > 1 OR expiry_dates > 1")


def lot_product_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the products and days where product-level and lot-level stock movements do not reconcile."""
    feed = open_feed(spark, data_dir, settings)
    valid_lots = (
        lots.classify_lots(feed)
        .filter(f"NOT {lots.IS_REJECTED}")
        .selectExpr("lot_code", "product_id")
    )
    lot_movements = stock.aggregate_lot_nets(feed).join(valid_lots, "lot_code")
    movements_by_level = [
        project(
            stock.get_movements(feed),
            "product_id",
            movement_date="day",
            by_product="qty",
        ),
        project(lot_movements, "product_id", movement_date="as_at_date", by_lot="qty"),
    ]
    daily_totals = aggregate(
        union_by_name(movements_by_level),
        ["product_id", "movement_date"],
        product_qty=total("by_product", QTY),
        lot_qty=total("by_lot", QTY),
    )
    return with_columns(
        daily_totals, difference=f"CAST(product_qty - lot_qty AS {QTY})"
    ).filter("difference != 0")
