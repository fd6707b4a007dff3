"""Reports on lots: expiry exposure, recall tracing and stock rotation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.domain import crosswalk, lots
from feedmart.domain.feed import file_span, open_feed
from feedmart.functions.dates import month_start, parse_date
from feedmart.functions.keys import customer_key
from feedmart.functions.measures import sum_negative_abs, plain_sum, sum_positive
from feedmart.functions.routes import STOCK, STREET
from feedmart.operators.frames import aggregate, with_columns
from feedmart.operators.lookups import lookup_join
from feedmart.schemas import QTY
from feedmart.settings import DEFAULTS, Settings


def lot_expiry_exposure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum the net stock received in the feed by product and days-to-expiry bucket, as of the report date."""
    feed = open_feed(spark, data_dir, settings)
    report_date = file_span(feed.tables).last
    lines = feed.staged(STOCK).filter(
        f"{lots.HAS_STOCK_LOT_NUMBER} AND day <= {report_date}"
    )
    balances = aggregate(lines, ["lot AS lot_code"], net="sum(qty)").filter("net > 0")
    in_stock = feed.with_product(
        lots.get_first_lot_lines(feed)
        .filter("expiry_date IS NOT NULL")
        .join(balances, "lot_code")
    )
    bucket = """CASE
        WHEN days_left < 0 THEN 'expired'
        WHEN days_left <= 90 THEN '0_90'
        WHEN days_left <= 180 THEN '91_180'
        WHEN days_left <= 365 THEN '181_365'
        ELSE 'later'
    END"""
    return aggregate(
        with_columns(
            in_stock.filter("product_id IS NOT NULL"),
            days_left=f"datediff(expiry_date, {report_date})",
        ),
        ["product_id", f"{bucket} AS bucket"],
        lots="count(*)",
        qty=plain_sum("net", QTY),
        first_expiry="min(expiry_date)",
    )


def lot_recall_trace(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Trace each lot to every customer that received it, linked or not, with returns and post-expiry deliveries."""
    feed = open_feed(spark, data_dir, settings)
    lines = feed.staged(STREET).filter(
        f"{lots.HAS_STOCK_LOT_NUMBER} AND customer_number_1 IS NOT NULL"
    )
    deliveries = aggregate(
        lines,
        ["lot AS lot_code", "customer_number_1 AS customer_number"],
        delivered_qty=sum_positive("qty", QTY),
        returned_qty=sum_negative_abs("qty", QTY),
        first_day="min(IF(qty > 0, day, NULL))",
        last_day="max(IF(qty > 0, day, NULL))",
        expired_qty=sum_positive(f"IF(day > {parse_date('expiry_date')}, qty, 0)", QTY),
    ).filter("delivered_qty > 0")
    linked = crosswalk.with_customer_link(
        with_columns(deliveries, customer_key=customer_key("customer_number")),
        feed.tables,
    )
    return linked.selectExpr(
        "lot_code", "customer_number", "org_id", *deliveries.columns[2:]
    )


def lot_rotation_breaches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum the packs delivered ahead of earlier-expiring packs of the same product, per product and month.

    Medicines should ship first-expired, first-out (FEFO) to avoid writing off older lots.
    """
    feed = open_feed(spark, data_dir, settings)
    lines = feed.staged(STREET).filter(
        f"{lots.HAS_STOCK_LOT_NUMBER} AND day IS NOT NULL AND qty > 0"
    )
    keys = ["product_id", "day"]
    grouped = aggregate(
        feed.with_product(lines),
        [*keys, f"{parse_date('expiry_date')} AS expiry"],
        qty="sum(qty)",
    )
    deliveries = feed.tables.scratch.materialize(
        grouped.filter("product_id IS NOT NULL AND expiry IS NOT NULL")
    )
    later_days_window = "PARTITION BY product_id ORDER BY day DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    min_remaining_expiry = aggregate(
        deliveries, keys, soonest_left=f"min(min(expiry)) OVER ({later_days_window})"
    )
    monthly_totals = aggregate(
        lookup_join(deliveries, min_remaining_expiry, keys),
        ["product_id", f"{month_start('day')} AS month"],
        delivered_qty=plain_sum("qty", QTY),
        out_of_turn_qty=plain_sum("IF(expiry > soonest_left, qty, 0)", QTY),
        most_days_skipped="max(datediff(expiry, soonest_left))",
    )
    return monthly_totals.filter("out_of_turn_qty > 0")
