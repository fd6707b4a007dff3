"""Consignment stock reports. All but the first use the recomputed daily balances from ``domain.positions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.domain import current_stock, positions, prices, stock
from feedmart.domain.feed import file_span, open_feed
from feedmart.functions.dates import month_start
from feedmart.functions.measures import safe_ratio, total
from feedmart.functions.routes import STREET
from feedmart.operators.as_of import as_of
from feedmart.operators.frames import aggregate, with_columns, project
from feedmart.schemas import QTY, VALUE
from feedmart.settings import DEFAULTS, Settings
from feedmart.sources.warehouse import open_tables


def latest_stock_balance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest stored stock snapshot for each product and facility."""
    balances = current_stock.get_current_balances(
        open_tables(spark, data_dir, settings)
    )
    return balances.selectExpr(
        *current_stock.KEYS, "product_stock_id", "as_at_date", "qty"
    )


def daily_stock_positions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each product's receipts, issues and balance for every day in the feed's date range."""
    feed = open_feed(spark, data_dir, settings)
    intervals = positions.build_balance_intervals(feed, file_span(feed.tables))
    return project(
        project(intervals, "*", as_at_date="explode(sequence(first_day, last_day))"),
        "product_id",
        "as_at_date",
        qty_in="IF(as_at_date = first_day, qty_in, 0)",
        qty_out="IF(as_at_date = first_day, qty_out, 0)",
        qty="balance",
    )


def stockout_spells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per stockout: a maximal run of consecutive days with a product's balance at or below zero."""
    feed = open_feed(spark, data_dir, settings)
    date_range = file_span(feed.tables)
    restock_count_sql = (
        "count_if(balance > 0) OVER (PARTITION BY product_id ORDER BY first_day)"
    )
    out_of_stock = with_columns(
        positions.build_balance_intervals(feed, date_range), restocks=restock_count_sql
    ).filter("balance <= 0")
    stockouts = aggregate(
        out_of_stock,
        ["product_id", "restocks"],
        first_day="min(first_day)",
        last_day="max(last_day)",
        days="datediff(max(last_day), min(first_day)) + 1",
        lowest_qty="min(balance)",
        ongoing=f"max(last_day) = {date_range.last}",
    )
    return stockouts.drop("restocks")


def stock_days_of_cover(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, days: int = 28
) -> DataFrame:
    """Return each product's days of cover as of the report date, based on its recent street sales rate."""
    feed = open_feed(spark, data_dir, settings)
    date_range = file_span(feed.tables)
    current_balances = positions.build_balance_intervals(feed, date_range).filter(
        f"last_day = {date_range.last}"
    )
    recent_sales = feed.staged(STREET).filter(
        f"datediff({date_range.last}, day) BETWEEN 0 AND {days - 1}"
    )
    sales_by_product = aggregate(
        feed.with_product(recent_sales), ["product_id"], sold=total("qty", QTY)
    )
    return project(
        current_balances.join(sales_by_product, "product_id", "left"),
        "product_id",
        qty="balance",
        sold_qty="coalesce(sold, 0)",
        days_of_cover=safe_ratio(f"{days} * greatest(balance, 0)", "sold"),
    )


def month_end_stock_value(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Value each product's month-end stock at the effective purchase price, using the post-load price history."""
    feed = open_feed(spark, data_dir, settings)
    intervals = positions.build_balance_intervals(feed, file_span(feed.tables))
    month_end_intervals = intervals.filter(
        "balance != 0 AND last_day(first_day) <= last_day"
    )
    months = project(
        month_end_intervals,
        "*",
        month=f"explode(sequence({month_start('first_day')}, last_day, INTERVAL 1 MONTH))",
    )
    month_end_balances = with_columns(
        months, month_end="last_day(month)", qty="balance"
    ).filter("month_end <= last_day")
    price_history = prices.get_purchase_prices(
        prices.preview_price_history(feed), settings
    )
    return as_of(
        month_end_balances, price_history, ["product_id"], "month_end", "effective_date"
    ).selectExpr(
        *(
            "product_id",
            "month_end",
            "qty",
            "unit_price",
            "effective_date AS price_date",
            "currency_id",
        ),
        f"CAST(qty * unit_price AS {VALUE}) AS stock_value",
    )


def restate_stock_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the recomputed balance with the one the stock load writes, for each product and day with movements."""
    feed = open_feed(spark, data_dir, settings)
    loaded_balances = stock.compute_closing_balances(
        stock.get_movements(feed), feed.tables
    )
    return project(
        positions.compute_balance_changes(loaded_balances, feed.tables).filter(
            "day_qty IS NOT NULL"
        ),
        "product_id",
        "as_at_date",
        "day_qty",
        restated_qty="balance",
        loaded_qty="qty",
        correction=f"CAST(balance - qty AS {QTY})",
    )
