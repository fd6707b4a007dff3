"""Aggregations and order-dependent steps that derive prices, lots, balances and sales from feed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.domain import lots, prices, stock, street
from feedmart.domain.feed import open_feed
from feedmart.functions.routes import STREET
from feedmart.jobs.trial import create_trial_warehouse
from feedmart.operators.frames import column_max, project, union_by_name
from feedmart.operators.lookups import lookup_join
from feedmart.operators.running import running_totals
from feedmart.plans.flow import run_flows
from feedmart.plans.lots import LOTS
from feedmart.plans.stock import STOCK
from feedmart.settings import DEFAULTS, Settings

_PRICE_POINT_COLUMNS = (
    "product_id",
    "day",
    "currency_id",
    "list_price_purchase",
    "src_seq",
)


def distinct_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate price lines by product, day, currency and price, keeping the first of each."""
    return prices.get_price_points(open_feed(spark, data_dir, settings)).selectExpr(
        *_PRICE_POINT_COLUMNS
    )


def price_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each product's first price and every price that differs from the previous one."""
    return prices.detect_price_changes(
        prices.get_price_points(open_feed(spark, data_dir, settings))
    ).selectExpr(*_PRICE_POINT_COLUMNS)


def first_row_per_lot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first line for each lot, which supplies the lot's attributes."""
    first_lines = lots.get_first_lot_lines(open_feed(spark, data_dir, settings))
    return first_lines.selectExpr(
        "lot_code",
        "src_seq",
        "file_date",
        "expiry_text",
        "item_key",
        "principal_item_number",
    )


def lot_daily_net(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate net quantity and amount by lot and day, including unknown lots."""
    return stock.aggregate_lot_nets(open_feed(spark, data_dir, settings)).selectExpr(
        "lot_code", "as_at_date", "qty", "amount"
    )


def lot_movement_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the line that supplies the ledger's document type and reason code for each daily lot net."""
    daily_nets = stock.aggregate_lot_nets(open_feed(spark, data_dir, settings))
    return daily_nets.selectExpr(
        "lot_code", "as_at_date", "src_seq", "document_type", "reason_code2"
    )


def processing_order(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign row numbers within each key for the four order-dependent passes.

    The lot master orders each lot's lines by arrival, and lot stock orders its nets by day. Each product's price
    points are ordered by day and arrival, and its stock movements by day, item and arrival.
    """
    feed = open_feed(spark, data_dir, settings)
    product_key_expr = "CAST(product_id AS string)"
    inputs_by_pass = {
        "lot": project(
            feed.lines().filter(lots.HAS_LOT_NUMBER), "src_seq", sort_key="lot"
        ),
        "lot_stock": project(
            stock.aggregate_lot_nets(feed),
            "src_seq",
            sort_key="lot_code",
            day="as_at_date",
        ),
        "price": project(
            prices.get_price_points(feed), "src_seq", "day", sort_key=product_key_expr
        ),
        "product_stock": project(
            stock.get_movements(feed),
            "src_seq",
            "day",
            "nordic_item_number",
            sort_key=product_key_expr,
        ),
    }
    combined_inputs = union_by_name(
        df.selectExpr(f"'{name}' AS ordered_pass", "*")
        for name, df in inputs_by_pass.items()
    )
    partition_keys = ["ordered_pass", "sort_key"]
    return running_totals(
        combined_inputs,
        partition_keys,
        stock.MOVEMENT_ORDER,
        {"position": "1"},
        feed.tables.scratch,
    )


def stock_running_balance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each product's running balance as the stock load does, flagging backdated movements."""
    feed = open_feed(spark, data_dir, settings)
    balances = stock.compute_running_balances(stock.get_movements(feed), feed.tables)
    return balances.selectExpr(
        "src_seq",
        "product_id",
        "day AS movement_date",
        "position",
        "qty",
        "balance",
        "backdated",
    )


def closing_balance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the closing balance snapshot that the stock load writes for each product and day with movements."""
    feed = open_feed(spark, data_dir, settings)
    return stock.compute_closing_balances(
        stock.get_movements(feed), feed.tables
    ).selectExpr("product_id", "as_at_date", "qty")


def movement_ledger(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ledger rows appended by a load, each with its snapshot's ID and stored quantity."""
    warehouse = create_trial_warehouse(spark, data_dir, settings)
    max_existing_id = column_max(warehouse.read("stock_movement"), "movement_id") or 0
    run_flows(warehouse, [LOTS, STOCK])
    ledger = warehouse.read("stock_movement", f"movement_id > {max_existing_id}")
    for table in ("product_stock", "lot_stock"):
        ledger = lookup_join(
            ledger,
            warehouse.read(table).selectExpr(f"{table}_id", f"qty AS {table}_qty"),
            [f"{table}_id"],
        )
    return ledger.selectExpr(
        "IF(lot_stock_id IS NULL, 'product', 'lot') AS level",
        "* EXCEPT (movement_id, file_date)",
    )


def sales_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the feed's sales to the sales fact grain, before they are merged into the fact table."""
    facts = street.build_feed_facts(open_feed(spark, data_dir, settings))
    return facts.selectExpr(
        *street.FACT_KEYS, "org_type", "qty", "local_value", "euro_value", "lines"
    )


def pending_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the street lines that a load would leave in staging, with the unresolved key blocking each one."""
    feed = open_feed(spark, data_dir, settings)
    pending_lines = street.with_required_keys(feed.lines(STREET), feed.tables).filter(
        "waits_for IS NOT NULL"
    )
    return pending_lines.selectExpr("src_seq", "file_date", "waits_for")
