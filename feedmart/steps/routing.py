"""Steps that route feed lines to flows and apply code translation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.domain import lots
from feedmart.domain.feed import open_feed
from feedmart.domain.translation import CODE_COLUMNS, MULTIPLIED_COLUMNS, translate
from feedmart.functions.measures import EURO_VALUE, LOCAL_VALUE
from feedmart.functions.routes import (
    CONSIGNMENT,
    ROUTES,
    STOCK,
    STREET,
    flow_multiplier,
    matches_any_route,
)
from feedmart.operators.frames import with_columns, project
from feedmart.settings import DEFAULTS, Settings
from feedmart.sources.warehouse import open_tables

_ROUTING_COLUMNS = ("src_seq", *CODE_COLUMNS, "customer_number_1", "qty")


def lines_without_reason(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return feed rows with a null or empty reason code, including headers and footers."""
    records = open_tables(spark, data_dir, settings).scan("feed")
    return records.filter("reason_code IS NULL OR reason_code = ''").selectExpr(
        "src_seq"
    )


def drop_control_records(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the feed's data lines, excluding control records."""
    return (
        open_feed(spark, data_dir, settings)
        .lines()
        .selectExpr("src_seq", "file_date", "start_tag")
    )


def route_stock(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return lines that record consignment stock movements."""
    return (
        open_feed(spark, data_dir, settings).lines(STOCK).selectExpr(*_ROUTING_COLUMNS)
    )


def route_street_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return lines that record distributor sales to end customers."""
    return (
        open_feed(spark, data_dir, settings).lines(STREET).selectExpr(*_ROUTING_COLUMNS)
    )


def route_consignment_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return lines that record distributor purchases from consignment stock."""
    return (
        open_feed(spark, data_dir, settings)
        .lines(CONSIGNMENT)
        .selectExpr(*_ROUTING_COLUMNS)
    )


def route_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return lines that match any route, which are the source of purchase prices."""
    return (
        open_feed(spark, data_dir, settings)
        .lines(*ROUTES)
        .selectExpr(*_ROUTING_COLUMNS, "list_price_purchase")
    )


def eligible_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag each line's eligibility for the lot master, lot stock and product stock loads."""
    feed = open_feed(spark, data_dir, settings)
    flagged_lines = with_columns(
        feed.lines(), is_stock=matches_any_route([STOCK], settings)
    )
    return project(
        translate(flagged_lines, feed.tables, STOCK.multiplier),
        "src_seq",
        for_lot_master=f"({lots.HAS_LOT_NUMBER}) IS TRUE",
        for_lot_stock=f"(is_stock AND {lots.HAS_STOCK_LOT_NUMBER}) IS TRUE",
        for_product_stock="(is_stock AND qty != 0) IS TRUE",
    )


def translate_codes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the matching translation rule, event codes and flow multiplier for each routed line."""
    staged_lines = open_feed(spark, data_dir, settings).staged_by_flow()
    translation_columns = ("translation_id", "event_code", "event_type", "reason_code2")
    return project(
        staged_lines,
        "flow",
        "src_seq",
        *translation_columns,
        multiplier=flow_multiplier("flow"),
    )


def untranslated_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return routed lines with no matching translation rule. These are loaded with their raw values."""
    staged_lines = open_feed(spark, data_dir, settings).staged_by_flow()
    return staged_lines.filter("NOT translated").selectExpr(
        "flow", "src_seq", *CODE_COLUMNS, "qty"
    )


def apply_multiplier(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply the flow multiplier to each routed line's quantity and invoice amounts."""
    staged_lines = open_feed(spark, data_dir, settings).staged_by_flow(all_columns=True)
    return staged_lines.selectExpr("flow", "src_seq", *MULTIPLIED_COLUMNS)


def extended_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each routed line's extended value at the purchase and sales list prices."""
    staged_lines = open_feed(spark, data_dir, settings).staged_by_flow()
    return project(
        staged_lines,
        "flow",
        "src_seq",
        "qty",
        local_value=LOCAL_VALUE,
        euro_value=EURO_VALUE,
    )
