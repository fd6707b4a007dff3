"""Feed stream definitions. Results are independent of arrival order, batch size and restarts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from feedmart.domain import crosswalk, current_stock, prices, stock, street
from feedmart.domain.feed import Feed
from feedmart.functions.dates import week_of
from feedmart.functions.literals import literal
from feedmart.functions.measures import sum_negative_abs, total
from feedmart.functions.routes import ROUTES, STOCK, STREET
from feedmart.functions.text import content_digest
from feedmart.operators.frames import aggregate, with_columns, project
from feedmart.operators.key_filters import key_size_sql, without_keys
from feedmart.operators.merges import added
from feedmart.plans.current_stock import write_all
from feedmart.plans.street_sales import load_sales
from feedmart.schemas import FILE_COLUMNS, QTY
from feedmart.sources.batch import Batch
from feedmart.sources.layout import count_rows_by_partition
from feedmart.streaming.runner import FeedStream

# Compact a merge-on-read table into its aggregates once this many micro-batches have appended to it.
ADDITIONS_PER_REWRITE = 100


def stage_arrivals(batch: Batch, feed: Feed) -> None:
    """Append routed and translated lines with all columns to ``staged_line``, which is partitioned by flow.

    Each flow is written separately. A combined write would make every task sort its lines by flow and spill them.
    """
    for route in ROUTES:
        lines = with_columns(
            feed.staged(route, all_columns=True), flow=literal(route.flow)
        )
        batch.append_to("staged_line", route.flow, lines)


def keep_first_copies(batch: Batch, feed: Feed) -> None:
    """Deduplicate lines by content and append the previously unseen ones to ``distinct_line``.

    Seen content is tracked by digest. Duplicates share a business day, so only the weekly digest partitions
    covered by this micro-batch are read. Duplicates are then filtered out by ``src_seq`` to avoid shuffling
    the remaining lines with all their columns.
    """
    lines = feed.lines(all_columns=True)
    digests = aggregate(
        lines,
        [f"{content_digest(FILE_COLUMNS)} AS digest", "day"],
        src_seq="min(src_seq)",
    )
    batch_digests = batch.tables.scratch.materialize(digests)
    seen_digests = batch.tables.read(
        "seen_content",
        partitions=count_rows_by_partition("seen_content", batch_digests),
    ).selectExpr("digest")
    new_digests = batch.append(
        "seen_content", batch_digests.join(seen_digests, "digest", "left_anti")
    ).result()
    duplicate_keys = batch.tables.scratch.materialize(
        lines.selectExpr("src_seq").join(new_digests, "src_seq", "left_anti")
    )
    key_bytes = duplicate_keys.selectExpr(
        f"coalesce(sum({key_size_sql(['src_seq'])}), 0)"
    ).first()[0]
    batch.append("distinct_line", without_keys(lines, duplicate_keys, key_bytes))


def raise_holds(batch: Batch, feed: Feed) -> None:
    """Add a hold for each unknown customer and product group without one, and log its line in ``raised_hold``."""
    unmatched_lines = street.with_required_keys(
        feed.lines(STREET), batch.tables
    ).filter("waits_for != 'period'")
    missing_keys = unmatched_lines.selectExpr(
        "src_seq", "'SALES_FACT_REJECT' AS log_table", f"inline({street.MISSING_KEYS})"
    )
    new_holds = batch.append(
        "raised_hold",
        crosswalk.build_hold_requests(missing_keys, batch.tables).filter("is_new"),
    ).result()
    batch.append(
        "xref",
        crosswalk.build_new_holds(
            with_columns(new_holds, is_new="true"), batch.settings
        ),
    )


def update_current_prices(batch: Batch, feed: Feed) -> None:
    """Maintain the latest purchase price per item and currency in ``current_price``. Late lines never overwrite it."""
    price_lines = prices.get_price_lines(feed).filter(
        "nordic_item_number IS NOT NULL AND list_price_purchase IS NOT NULL"
    )
    keys = ["nordic_item_number", "currency_id"]
    price_struct = (
        "struct(day AS price_date, src_seq, list_price_purchase AS unit_price)"
    )
    latest_prices = aggregate(price_lines, keys, newest=f"max({price_struct})")
    _append_batch_totals(
        batch, "current_price", latest_prices.selectExpr(*keys, "newest.*")
    )


def update_stock_positions(batch: Batch, feed: Feed) -> None:
    """Maintain each product's balance in ``stock_position``.

    Movements dated before the product's latest snapshot are counted but not applied.
    """
    daily_totals = aggregate(
        stock.get_movements(feed),
        ["product_id", "day"],
        day_qty="sum(qty)",
        movements="count(*)",
    )
    daily_totals = batch.tables.scratch.materialize(daily_totals)
    if not current_stock.is_initialized(batch.tables):
        write_all(batch)
        batch.settle()
    totals_with_opening = daily_totals.join(
        current_stock.to_opening_balances(
            current_stock.get_facility_balances(batch.tables, daily_totals)
        ),
        "product_id",
        "left",
    )
    position_deltas = aggregate(
        with_columns(totals_with_opening, backdated="(day < opening_date) IS TRUE"),
        ["product_id", "opening_qty"],
        as_at_date="max(greatest(day, opening_date))",
        qty=total("IF(backdated, 0, day_qty)", QTY),
        applied_movements="sum(IF(backdated, 0, movements))",
        backdated_movements="sum(IF(backdated, movements, 0))",
    )
    _append_batch_totals(batch, "stock_position", position_deltas)


def update_weekly_demand(batch: Batch, feed: Feed) -> None:
    """Aggregate street lines into ``weekly_demand`` by the week of their business day, including late arrivals."""
    valid_lines = feed.staged(STREET).filter(
        "day IS NOT NULL AND nordic_item_number IS NOT NULL AND qty IS NOT NULL"
    )
    lines = project(valid_lines, "nordic_item_number", "qty", week_start=week_of("day"))
    weekly_totals = aggregate(
        lines,
        ["nordic_item_number", "week_start"],
        lines="count(*)",
        qty=total("qty", QTY),
        returned_qty=sum_negative_abs("qty", QTY),
    )
    batch.merge(
        "weekly_demand",
        batch.tables.scratch.materialize(weekly_totals),
        added("lines", "qty", "returned_qty"),
    )


def _append_batch_totals(batch: Batch, table: str, rows: DataFrame) -> None:
    """Append a micro-batch's totals. Existing data is only touched by periodic compaction, which keeps reads fast."""
    if len(batch.tables.paths(table)) >= ADDITIONS_PER_REWRITE:
        batch.replace(table, with_columns(batch.tables.read(table), batch_id="NULL"))
    batch.append(table, rows)


STAGING = FeedStream("STAGE_STREAM", stage_arrivals, ROUTES, all_columns=True)
DISTINCT_LINES = FeedStream("DISTINCT_STREAM", keep_first_copies, all_columns=True)
STREET_SALES = FeedStream(
    "SSAL_STREAM", partial(load_sales, keep_pending=True), (STREET,), all_columns=True
)
UNKNOWN_KEYS = FeedStream("HOLD_STREAM", raise_holds, (STREET,))
CURRENT_PRICES = FeedStream("PRICE_STREAM", update_current_prices, ROUTES)
STOCK_POSITIONS = FeedStream("STOCK_STREAM", update_stock_positions, (STOCK,))
WEEKLY_DEMAND = FeedStream("DEMAND_STREAM", update_weekly_demand, (STREET,))

STREAMS = {
    "staging": STAGING,
    "distinct-lines": DISTINCT_LINES,
    "street-sales": STREET_SALES,
    "unknown-keys": UNKNOWN_KEYS,
    "current-prices": CURRENT_PRICES,
    "stock-positions": STOCK_POSITIONS,
    "weekly-demand": WEEKLY_DEMAND,
}
