"""Preview key and name normalization, date parsing and required-field validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.domain import consignment, lots, stewardship, stock
from feedmart.domain.feed import open_feed
from feedmart.domain.rejects import union_rejects, build_feed_rejects, with_messages
from feedmart.functions.dates import invalid_date_reason, parse_date
from feedmart.functions.keys import brick_number, directory_key
from feedmart.functions.literals import literal
from feedmart.functions.routes import CONSIGNMENT, STOCK
from feedmart.operators.frames import with_columns, project
from feedmart.settings import DEFAULTS, Settings
from feedmart.sources.warehouse import open_tables


def normalize_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each line's normalized item, customer and territory lookup keys."""
    lines_df = open_feed(spark, data_dir, settings).lines()
    padded_keys = {
        "directory_key": directory_key("customer_key"),
        "brick_number": brick_number("subgeoreg_1"),
    }
    return project(lines_df, "src_seq", "item_key", "customer_key", **padded_keys)


def parse_dates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each line's parsed business date and expiry date, or the reason parsing failed."""
    return project(
        open_feed(spark, data_dir, settings).lines(),
        "src_seq",
        "day",
        day_problem=invalid_date_reason("transaction_date"),
        expiry=parse_date("expiry_date"),
        expiry_problem=invalid_date_reason("expiry_date"),
    )


def normalize_names(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer directory entry's name, normalized for worklist matching."""
    directory_df = stewardship.get_customer_directory(
        open_tables(spark, data_dir, settings)
    )
    return project(
        directory_df,
        "directory_key",
        "name",
        match_name=stewardship.match_name("name", settings),
    )


def validate_lots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag whether each lot's first line has the expiry date required by the lot master."""
    first_lines_df = lots.get_first_lot_lines(open_feed(spark, data_dir, settings))
    return project(
        first_lines_df,
        "lot_code",
        "src_seq",
        "expiry_date",
        complete=f"NOT ({lots.IS_MISSING_DATA})",
    )


def validate_headers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag whether each consignment line's date is valid for an order and a shipment. Blank dates are accepted."""
    lines_df = with_columns(
        open_feed(spark, data_dir, settings).lines(CONSIGNMENT),
        order_date=consignment.ORDER_DATE,
    )
    return project(
        lines_df,
        "src_seq",
        "order_date",
        complete=f"{consignment.HAS_INVALID_DATE} IS NOT TRUE",
    )


def validate_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag whether each consignment line has the converted quantity required for order and shipment lines."""
    lines_df = open_feed(spark, data_dir, settings).staged(CONSIGNMENT)
    return project(
        lines_df,
        "src_seq",
        "qty",
        unit=literal(settings.unit),
        complete=f"NOT {consignment.LINE_MISSING_DATA}",
    )


def validate_stock(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag whether each stock line has the date and converted quantity required for a snapshot."""
    lines_df = open_feed(spark, data_dir, settings).staged(STOCK)
    return project(
        lines_df, "src_seq", "day", "qty", complete=f"NOT {stock.LACKS_DATA}"
    )


def reject_reasons(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the error message for each row that a load would reject. Nothing is quarantined."""
    rejects_df = with_messages(
        union_rejects(build_feed_rejects(open_feed(spark, data_dir, settings)))
    )
    return rejects_df.selectExpr(
        "reject_table", "src_seq", "size(missing) AS misses", "message"
    )
