"""The effective-dated history of purchase prices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedmart.domain import crosswalk, masters
from feedmart.domain.feed import Feed
from feedmart.functions.literals import id_literal, literal
from feedmart.functions.routes import ROUTES
from feedmart.operators.frames import aggregate, with_columns, project, union_by_name
from feedmart.operators.lookups import lookup_join
from feedmart.operators.running import with_lag
from feedmart.settings import Settings

HAS_PRODUCT_AND_DATE = "product_id IS NOT NULL AND effective_date IS NOT NULL"

# True for a product's first price in a run and any price that differs from the previous one. Nulls never compare equal.
IS_PRICE_CHANGE = "(list_price_purchase = previous) IS NOT TRUE"

# Each bucket holds at most 65,536 of a product's price points, regardless of how many prices it has.
PRICE_POINT_BUCKET = "(day, src_seq DIV 65536)"

_PRICE_POINT_COLUMNS = ("run_date", "day", "currency_id", "list_price_purchase")


def get_price_lines(feed: Feed) -> DataFrame:
    """Return routed lines that can set a price: those with a day and a known currency. No default currency applies."""
    lines = feed.lines(*ROUTES).filter("day IS NOT NULL")
    return lookup_join(
        lines, masters.get_currency_lookup(feed.tables), ["currency"], "inner"
    )


def expand_to_products(df: DataFrame, feed: Feed) -> DataFrame:
    """Fan out each row to every product mapped to its item, using all usable crosswalk rows, not just the first."""
    usable_links = crosswalk.usable_rows(
        feed.tables, feed.settings.product_system, "PRODUCT"
    )
    products = project(
        usable_links.filter("target_id IS NOT NULL"),
        item_key="source_key",
        product_id="target_id",
    )
    return lookup_join(df, products.distinct(), ["item_key"], "inner")


def get_price_points(feed: Feed) -> DataFrame:
    """Return each distinct day, currency and price per product and run, with its earliest ``src_seq``.

    Lines are pre-aggregated by item before the product lookup, so high-volume items do not skew the join.
    """
    item_prices = aggregate(
        get_price_lines(feed),
        ["item_key", *_PRICE_POINT_COLUMNS],
        src_seq="min(src_seq)",
    )
    return aggregate(
        expand_to_products(item_prices, feed),
        ["product_id", *_PRICE_POINT_COLUMNS],
        src_seq="min(src_seq)",
    )


def select_boundary_points(points: DataFrame) -> DataFrame:
    """Keep the first two and last two price points per product, run, day and currency.

    A daily price row depends only on the first point, the first different price and the last point, all of
    which are kept. The per-product window therefore sees only a few rows per day, regardless of price count.
    """
    day_window = "PARTITION BY product_id, run_date, day, currency_id ORDER BY src_seq"
    ranked = with_columns(
        points,
        decides=f"row_number() OVER ({day_window}) <= 2 OR lead(src_seq, 2) OVER ({day_window}) IS NULL",
    )
    return ranked.filter("decides").drop("decides")


def detect_price_changes(
    points: DataFrame, stretch: str | None = PRICE_POINT_BUCKET
) -> DataFrame:
    """Return the points at which a product's price changes.

    ``stretch`` is the bucketing expression, and can be None when there are few points per product.
    """
    with_previous = with_lag(
        points,
        ["product_id", "run_date"],
        ["day", "src_seq"],
        "list_price_purchase",
        stretch,
    )
    return with_previous.filter(IS_PRICE_CHANGE)


def build_daily_prices(
    changes: DataFrame, settings: Settings, area_id: int | None
) -> DataFrame:
    """Build one price row per product and day with a change, using the day's last price and first currency.

    ``activated_by`` is the latest run in which the day is the product's most recent change, if any.
    """
    flagged = with_columns(
        changes, is_newest="day = max(day) OVER (PARTITION BY product_id, run_date)"
    )
    daily_prices = aggregate(
        flagged,
        ["product_id", "day AS effective_date"],
        unit_price="max_by(list_price_purchase, struct(run_date, src_seq))",
        currency_id="min_by(currency_id, struct(run_date, src_seq))",
        activated_by="max(IF(is_newest, run_date, NULL))",
    )
    return with_columns(
        daily_prices,
        price_type=literal(settings.price_type),
        org_type=literal(settings.price_org_type),
        source_system=literal(settings.feed_system),
        area_id=id_literal(area_id),
    )


def compute_feed_prices(feed: Feed, area_id: int | None) -> DataFrame:
    """Compute the feed's daily prices for a country's area. The per-product windows share a single shuffle."""
    points = select_boundary_points(get_price_points(feed)).repartition("product_id")
    return build_daily_prices(
        detect_price_changes(points, stretch=None), feed.settings, area_id
    )


def merged_history(
    history: DataFrame, prices: DataFrame, only_changes: bool = True
) -> DataFrame:
    """Upsert daily prices into the history and return the inserted or updated rows in the history's schema.

    If ``only_changes`` is false, return all dated rows instead.

    An existing row for the same day takes the new price and keeps its other attributes. Each run activates
    its latest day, deactivates all earlier rows from any source, and leaves later rows unchanged. A row is
    therefore active if the last run to affect it activated it, and a run of late-arriving lines leaves two
    active prices.
    """
    merge_keys = ["product_id", "effective_date"]
    existing = project(
        history.filter(HAS_PRODUCT_AND_DATE), *merge_keys, stored="struct(*)"
    )
    timeline = union_by_name([existing, project(prices, *merge_keys, new="struct(*)")])
    date_desc_window = "PARTITION BY product_id ORDER BY effective_date DESC RANGE"
    aligned = with_columns(
        timeline,
        new=f"first(new, true) OVER ({date_desc_window} CURRENT ROW)",
        stored_rows=f"count(stored) OVER ({date_desc_window} CURRENT ROW)",
        deactivated_by=f"max(new.activated_by) OVER ({date_desc_window} BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
    )
    merged = with_columns(
        aligned.filter("stored IS NOT NULL OR stored_rows = 0"),
        status="""CASE
            WHEN new.activated_by >= coalesce(deactivated_by, new.activated_by) THEN 'A'
            WHEN deactivated_by IS NOT NULL THEN 'I'
            ELSE stored.status
        END""",
        unit_price="IF(new IS NULL, stored.unit_price, new.unit_price)",
    )
    if only_changes:
        merged = merged.filter(
            "NOT (status <=> stored.status AND unit_price <=> stored.unit_price)"
        )
    column_exprs = {
        name: f"IF(stored IS NULL, {f'new.{name}' if name in prices.columns else 'NULL'}, stored.{name})"
        for name in history.columns
    }
    return project(
        merged, **column_exprs | {"status": "status", "unit_price": "unit_price"}
    )


def preview_price_history(feed: Feed) -> DataFrame:
    """Return all dated price history rows as they would be after loading the feed. New rows have no id."""
    prices = compute_feed_prices(feed, masters.country_area(feed.tables))
    return merged_history(feed.tables.read("item_price"), prices, only_changes=False)


def get_purchase_prices(history: DataFrame, settings: Settings) -> DataFrame:
    """Return the dated history rows that have a purchase price, regardless of status or source."""
    purchase_prices = history.filter(
        f"{HAS_PRODUCT_AND_DATE} AND unit_price IS NOT NULL AND price_type = {literal(settings.price_type)}"
    )
    return purchase_prices.selectExpr(
        "product_id", "price_id", "effective_date", "unit_price", "currency_id"
    )
