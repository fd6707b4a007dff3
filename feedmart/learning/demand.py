"""A two-week forecast of each item's daily street demand.

Demand is modelled as an item's level times a weekday seasonality factor shared by all items. The level
is a weighted median of the item's history, with exponentially decaying weights. The median minimises
absolute error: it is robust to outliers such as mistyped quantities, and forecasts 0 for items that rarely sell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.domain.feed import file_span, open_feed
from feedmart.functions.measures import total
from feedmart.functions.routes import STREET
from feedmart.operators.frames import aggregate, project
from feedmart.schemas import QTY
from feedmart.settings import DEFAULTS, Settings

DAYS_PER_WEEK = 7
HORIZON_DAYS = 2 * DAYS_PER_WEEK

# Number of days over which an observation's weight halves.
HALF_LIFE_DAYS = 4 * DAYS_PER_WEEK


def forecast_item_demand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest on the feed's last two weeks, returning the forecast, actual demand and a seasonal naive baseline.

    The baseline repeats the last week of the training period.
    """
    feed = open_feed(spark, data_dir, settings)
    span = file_span(feed.tables)
    origin = f"date_sub({span.last}, {HORIZON_DAYS - 1})"
    lines = feed.staged(STREET).filter(
        f"nordic_item_number IS NOT NULL AND day <= {span.last}"
    )
    # Day 0 is the first day of the forecast horizon.
    daily_demand = aggregate(
        lines,
        ["nordic_item_number", f"datediff(day, {origin}) AS day_number"],
        qty=total("qty", QTY),
    )
    first_file_day = spark.sql(
        f"SELECT coalesce(datediff({span.first}, {origin}), 0)"
    ).first()[0]
    return project(
        forecast_demand(feed.tables.scratch.materialize(daily_demand), first_file_day),
        "nordic_item_number",
        sales_date=f"date_add({origin}, day_number)",
        actual_qty="coalesce(demand[day_number], 0)",
        baseline_qty=f"coalesce(demand[day_number % {DAYS_PER_WEEK} - {DAYS_PER_WEEK}], 0)",
        forecast_qty="forecast_qty",
    )


def forecast_demand(daily_demand: DataFrame, first_file_day: int) -> DataFrame:
    """Return ``forecast_qty`` from day 0 for each item with history, fitted on its ``qty`` at negative day numbers.

    From ``first_file_day`` onwards, missing days count as zero demand. Earlier days count only if they have a row.
    """
    factors = compute_weekday_factors(daily_demand)
    factors_sql = f"array({', '.join(f'{factor}D' for factor in factors)})"
    history_weight = sum(
        factors[day % DAYS_PER_WEEK] * 2 ** (day / HALF_LIFE_DAYS)
        for day in range(first_file_day, 0)
    )
    # The collected list is bounded: an item has at most one row per day, regardless of sales volume.
    series = aggregate(
        daily_demand,
        ["nordic_item_number"],
        demand="map_from_entries(collect_list(struct(day_number, qty)))",
        known="min(day_number) < 0",
    )
    levels = project(
        series.filter("known"),
        "*",
        level=_weighted_median_level(factors_sql, first_file_day, history_weight),
    )
    horizon = project(
        levels, "*", day_number=f"explode(sequence(0, {HORIZON_DAYS - 1}))"
    )
    return project(
        horizon,
        "*",
        forecast_qty=f"level * {factors_sql}[day_number % {DAYS_PER_WEEK}]",
    )


def compute_weekday_factors(daily_demand: DataFrame) -> list[float]:
    """Return each weekday's share of time-decayed demand across all items, starting with the weekday of day 0."""
    # Sum as decimals so the result does not depend on row order.
    decayed_sum = (
        f"sum(CAST(qty * pow(2, day_number / {HALF_LIFE_DAYS}) AS decimal(28,9)))"
    )
    history = daily_demand.filter("day_number < 0 AND qty > 0")
    totals = dict(
        aggregate(
            history, [f"pmod(day_number, {DAYS_PER_WEEK}) AS weekday"], qty=decayed_sum
        ).collect()
    )
    return [
        float(totals[weekday] / sum(totals.values())) if totals.get(weekday) else 0.0
        for weekday in range(DAYS_PER_WEEK)
    ]


def _weighted_median_level(
    factors_sql: str, first_file_day: int, history_weight: float
) -> str:
    """Return SQL for the median of an item's deseasonalised daily demand, weighted by weekday factor times decay.

    Weights accumulate in descending order of level, so zero-demand days need no rows. ``history_weight`` is the
    total weight of all training days from ``first_file_day`` onwards.
    """
    factor = f"{factors_sql}[pmod(day.key, {DAYS_PER_WEEK})]"
    weight = f"{factor} * pow(2, day.key / {HALF_LIFE_DAYS})"
    history = (
        f"array_sort(filter(map_entries(demand), day -> day.key < 0 AND {factor} > 0))"
    )
    half_weight = f"aggregate({history}, {history_weight}D, (sum, day) -> sum + IF(day.key < {first_file_day}, {weight}, 0D)) / 2"
    weighted_levels = f"transform({history}, day -> struct(greatest(day.value, 0) / {factor} AS level, {weight} AS weight))"
    return f"""aggregate(
        sort_array({weighted_levels}, false),
        struct(0D AS level, {half_weight} AS lacking),
        (above, day) -> IF(above.lacking < 0, above, struct(day.level, above.lacking - day.weight AS lacking)),
        above -> IF(above.lacking < 0, above.level, 0D)
    )"""
