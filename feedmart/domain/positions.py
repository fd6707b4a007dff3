"""Reconstruct actual daily stock balances.

A product's balance on a day is its latest stored snapshot on or before that day, plus its movements
from the snapshot date through that day; without a snapshot it starts from 0. Balances change only on
days with a snapshot or a movement, so they are kept as intervals and expanded only when a report needs it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from feedmart.domain import stock
from feedmart.domain.feed import Feed, DateRange
from feedmart.functions.literals import literal
from feedmart.functions.measures import sum_negative_abs, plain_sum, sum_positive
from feedmart.operators.frames import aggregate, with_columns, project
from feedmart.schemas import QTY
from feedmart.sources.tables import Tables

_PRODUCT_DATE_WINDOW = "PARTITION BY product_id ORDER BY as_at_date"


def aggregate_daily_movements(feed: Feed) -> DataFrame:
    """Aggregate movements by product and day into net (``day_qty``), inbound and outbound quantities."""
    return aggregate(
        stock.get_movements(feed),
        ["product_id", "day AS as_at_date"],
        day_qty=plain_sum("qty", QTY),
        qty_in=sum_positive("qty", QTY),
        qty_out=sum_negative_abs("qty", QTY),
    )


def compute_balance_changes(daily_movements: DataFrame, tables: Tables) -> DataFrame:
    """Compute the actual ``balance`` for each day that has a ``day_qty`` or a stored snapshot."""
    join_keys = ["product_id", "as_at_date"]
    snapshots = aggregate(
        stock.get_facility_snapshots(tables),
        join_keys,
        counted_qty="min_by(qty, product_stock_id)",
    )
    timeline = with_columns(
        daily_movements.join(snapshots, join_keys, "full"),
        counts_so_far=f"count(counted_qty) OVER ({_PRODUCT_DATE_WINDOW})",
    )
    since_snapshot_window = "PARTITION BY product_id, counts_so_far ORDER BY as_at_date"
    balance = f"sum(coalesce(counted_qty, 0) + coalesce(day_qty, 0)) OVER ({since_snapshot_window})"
    return with_columns(timeline, balance=f"CAST({balance} AS {QTY})")


def build_balance_intervals(feed: Feed, date_range: DateRange) -> DataFrame:
    """Split the date range into intervals of constant ``balance`` for each product with a movement or snapshot.

    ``qty_in`` and ``qty_out`` are the movements on an interval's ``first_day``; its remaining days, through
    ``last_day``, have none.
    """
    changes = with_columns(
        compute_balance_changes(aggregate_daily_movements(feed), feed.tables),
        next_change=f"lead(as_at_date) OVER ({_PRODUCT_DATE_WINDOW})",
        is_first=f"lag(as_at_date) OVER ({_PRODUCT_DATE_WINDOW}) IS NULL",
    )
    initial_interval = f"named_struct('since', {literal(date.min)}, 'until', as_at_date, 'level', CAST(0 AS {QTY}))"
    current_interval = (
        "named_struct('since', as_at_date, 'until', next_change, 'level', balance)"
    )
    intervals = changes.selectExpr(
        "*",
        f"inline(IF(is_first, array({initial_interval}, {current_interval}), array({current_interval})))",
    )
    clipped = project(
        intervals,
        "product_id",
        first_day=f"greatest(since, {date_range.first})",
        last_day=f"least(date_sub(until, 1), {date_range.last})",
        balance="level",
        qty_in=f"CAST(IF(since >= {date_range.first}, coalesce(qty_in, 0), 0) AS {QTY})",
        qty_out=f"CAST(IF(since >= {date_range.first}, coalesce(qty_out, 0), 0) AS {QTY})",
    )
    return clipped.filter(f"first_day <= last_day AND {date_range.last} IS NOT NULL")
