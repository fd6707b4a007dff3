"""Reports on the distributor's sales and purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.domain import masters, street
from feedmart.domain.feed import Feed, open_feed
from feedmart.functions.dates import month_start
from feedmart.functions.literals import literal
from feedmart.functions.measures import (
    LOCAL_VALUE,
    sum_negative_abs,
    sum_positive,
    safe_ratio,
    strict_sum,
    total,
)
from feedmart.functions.routes import CONSIGNMENT, STREET
from feedmart.operators.frames import (
    aggregate,
    with_columns,
    project,
    aggregate_grouping_sets,
)
from feedmart.operators.lookups import lookup_join
from feedmart.operators.running import running_totals
from feedmart.schemas import QTY, VALUE
from feedmart.settings import DEFAULTS, Settings

MONTH_EXPR = f"{month_start('day')} AS month"


def territory_sales_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up street sales by month, territory and product group, with subtotals and exact distinct customer counts.

    Sales are pre-aggregated per customer before being expanded into the four grouping sets.
    """
    keys = ["month", "area_id", "product_group_id"]
    customer_sales = aggregate(
        _sales_with_area(open_feed(spark, data_dir, settings)),
        [MONTH_EXPR, "area_id", "product_group_id", "org_id"],
        lines="count(*)",
        qty="sum(qty)",
        local_value="sum(local_value)",
        unvalued_lines="count_if(local_value IS NULL)",
    )
    return aggregate_grouping_sets(
        customer_sales,
        {"group": keys, "area": keys[:2], "month": keys[:1], "total": []},
        lines="sum(lines)",
        orgs="count(DISTINCT org_id)",
        qty=total("qty", QTY),
        local_value=total("local_value", VALUE),
        unvalued_lines="sum(unvalued_lines)",
    )


def top_customers_per_area(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, top_n: int = 5
) -> DataFrame:
    """Return the top N organisations by sales value per territory and month, with their share of its sales.

    Totals are aggregated separately so that each task shuffles only its local top N rows for ranking.
    """
    feed = open_feed(spark, data_dir, settings)
    keys = ["month", "area_id"]
    sales = _sales_with_area(feed).filter("org_id IS NOT NULL")
    customer_sales = aggregate(
        sales,
        [MONTH_EXPR, "area_id", "org_id"],
        local_value=total("local_value", VALUE),
    )
    window_spec = "PARTITION BY month, area_id ORDER BY local_value DESC, org_id"
    ranked = with_columns(customer_sales, position=f"row_number() OVER ({window_spec})")
    area_totals = aggregate(customer_sales, keys, area_value="sum(local_value)")
    top_customers = lookup_join(
        ranked.filter(f"position <= {top_n}"), area_totals, keys, nullable=keys
    )
    enriched = lookup_join(
        top_customers,
        feed.tables.read("org").selectExpr("org_id", "business_name"),
        ["org_id"],
    )
    return project(
        enriched,
        *keys,
        "position",
        "org_id",
        "business_name",
        "local_value",
        share=safe_ratio("local_value", "area_value"),
    )


def moving_sales_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily street sales per product group, with trailing 7-day, 28-day and month-to-date totals."""
    sales = street.get_valid_sales(open_feed(spark, data_dir, settings)).filter(
        "product_group_id IS NOT NULL"
    )
    daily_totals = aggregate(
        sales, ["product_group_id", "day AS sales_date"], qty=total("qty", QTY)
    )

    def rolling_sum(partition_by: str, lookback: str) -> str:
        return f"CAST(sum(qty) OVER (PARTITION BY {partition_by} ORDER BY sales_date RANGE {lookback} PRECEDING) AS {QTY})"

    return with_columns(
        daily_totals,
        qty_7d=rolling_sum("product_group_id", "6"),
        qty_28d=rolling_sum("product_group_id", "27"),
        qty_month_to_date=rolling_sum(
            f"product_group_id, {month_start('sales_date')}", "UNBOUNDED"
        ),
    )


def return_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the return rate per product group and month, with the top reason code by returned quantity."""
    sales = street.get_valid_sales(open_feed(spark, data_dir, settings)).filter(
        "product_group_id IS NOT NULL AND qty != 0"
    )
    reason_totals = aggregate(
        sales,
        ["product_group_id", MONTH_EXPR, "reason_code"],
        sold=sum_positive("qty", QTY),
        returned=sum_negative_abs("qty", QTY),
    )
    has_return_reason = "returned > 0 AND reason_code IS NOT NULL"
    return aggregate(
        reason_totals,
        ["product_group_id", "month"],
        sold_qty=total("sold", QTY),
        returned_qty=total("returned", QTY),
        return_rate=safe_ratio("sum(returned)", "sum(sold)"),
        top_reason=f"min_by(reason_code, (-returned, reason_code)) FILTER (WHERE {has_return_reason})",
    )


def sell_in_vs_sell_out(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare consignment purchases (sell-in) with street sales (sell-out) per product and month."""
    feed = open_feed(spark, data_dir, settings)
    lines = feed.with_product(
        feed.staged_by_flow(CONSIGNMENT, STREET).filter("day IS NOT NULL")
    )
    measures = {
        f"{prefix}_{name}": total(
            f"IF(flow = {literal(route.flow)}, {expr}, NULL)", data_type
        )
        for prefix, route in (("sell_in", CONSIGNMENT), ("sell_out", STREET))
        for name, expr, data_type in (
            ("qty", "qty", QTY),
            ("value", LOCAL_VALUE, VALUE),
        )
    }
    monthly_totals = aggregate(
        lines.filter("product_id IS NOT NULL"), ["product_id", MONTH_EXPR], **measures
    )
    gap_expr = "sell_in_qty - sell_out_qty"
    return with_columns(
        monthly_totals,
        gap_qty=f"CAST({gap_expr} AS {QTY})",
        cumulative_gap_qty=f"CAST(sum({gap_expr}) OVER (PARTITION BY product_id ORDER BY month) AS {QTY})",
    )


def abc_product_classes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank and classify products by street sales value: A covers the first 80%, B the next 15%, and C the rest.

    Shares are based on positive values only. Products with a zero or negative net value are in class C.
    """
    feed = open_feed(spark, data_dir, settings)
    scratch = feed.tables.scratch
    lines = feed.with_product(feed.staged(STREET)).filter("product_id IS NOT NULL")
    product_sales = aggregate(
        lines, ["product_id"], local_value=total(LOCAL_VALUE, VALUE)
    )
    products = scratch.materialize(
        with_columns(product_sales, earned="greatest(local_value, 0)")
    )
    measures = {"position": "1", "reached": "earned"}
    ranked = running_totals(
        products, [], ["-local_value", "product_id"], measures, scratch
    )
    scaled_prior = "100 * (reached - earned)"
    return project(
        ranked.withColumn(
            "whole", aggregate(products, [], whole="sum(earned)").scalar()
        ),
        "product_id",
        "position",
        "local_value",
        cumulative_share=safe_ratio("reached", "whole"),
        abc_class=f"CASE WHEN {scaled_prior} < 80 * whole THEN 'A' WHEN {scaled_prior} < 95 * whole THEN 'B' ELSE 'C' END",
    )


def consignment_orders_by_number(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate consignment lines by the distributor's order number. The load itself creates one order per line."""
    feed = open_feed(spark, data_dir, settings)
    lines = feed.with_product(
        feed.staged(CONSIGNMENT).filter("order_number IS NOT NULL")
    )
    return aggregate(
        with_columns(lines, complete="product_id IS NOT NULL AND qty IS NOT NULL"),
        ["order_number"],
        order_date="min(day)",
        customer_number="min_by(customer_number_1, src_seq)",
        lines="count(*)",
        complete_lines="count_if(complete)",
        products="count(DISTINCT IF(complete, product_id, NULL))",
        qty=strict_sum("IF(complete, qty, 0)", QTY),
        local_value=strict_sum(f"IF(complete, {LOCAL_VALUE}, 0)", VALUE),
    )


def _sales_with_area(feed: Feed) -> DataFrame:
    return masters.with_area(
        street.get_valid_sales(feed), feed.tables, masters.default_area(feed.tables)
    )
