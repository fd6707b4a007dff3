"""Reports on the stored purchase price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.domain import prices
from feedmart.domain.feed import open_feed
from feedmart.functions.dates import month_start
from feedmart.functions.measures import plain_sum, total
from feedmart.functions.routes import CONSIGNMENT
from feedmart.operators.as_of import as_of_by_day
from feedmart.operators.frames import aggregate, with_columns, project
from feedmart.schemas import QTY, VALUE
from feedmart.settings import DEFAULTS, Settings
from feedmart.sources.warehouse import open_tables


def price_validity_periods(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return contiguous price validity periods, merging consecutive rows with the same price and currency."""
    history = open_tables(spark, data_dir, settings).read(
        "item_price", prices.HAS_PRODUCT_AND_DATE
    )
    window_spec = "PARTITION BY product_id ORDER BY effective_date, price_id"
    numbered = with_columns(
        history,
        position=f"row_number() OVER ({window_spec})",
        size=f"count(*) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
        continues=f"(unit_price, currency_id) <=> lag((unit_price, currency_id)) OVER ({window_spec})",
    )
    return project(
        numbered.filter("NOT continues"),
        "product_id",
        valid_from="effective_date",
        valid_to=f"date_sub(lead(effective_date) OVER ({window_spec}), 1)",
        unit_price="unit_price",
        currency_id="currency_id",
        price_rows=f"coalesce(lead(position) OVER ({window_spec}), size + 1) - position",
        previous_price=f"lag(unit_price) OVER ({window_spec})",
    )


def purchase_price_variance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare consignment line prices with the stored price effective on each line's date, per product and month.

    Lines are pre-aggregated by product, day and price before the as-of join to the price history.
    """
    feed = open_feed(spark, data_dir, settings)
    lines = feed.staged(CONSIGNMENT).filter(
        "day IS NOT NULL AND qty IS NOT NULL AND list_price_purchase IS NOT NULL"
    )
    purchases = aggregate(
        feed.with_product(lines).filter("product_id IS NOT NULL"),
        ["product_id", "day", "list_price_purchase"],
        quoted="count(*)",
        qty=plain_sum("qty", QTY),
    )
    history = prices.get_purchase_prices(feed.tables.scan("item_price"), settings)
    return aggregate(
        as_of_by_day(
            feed.tables.scratch.materialize(purchases),
            history,
            ["product_id"],
            "day",
            "effective_date",
        ),
        ["product_id", f"{month_start('day')} AS month"],
        lines="sum(quoted)",
        unpriced_lines="sum(IF(unit_price IS NULL, quoted, 0))",
        differing_lines="sum(IF(list_price_purchase != unit_price, quoted, 0))",
        variance=total("qty * (list_price_purchase - unit_price)", VALUE),
    )
