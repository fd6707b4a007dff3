"""Trial loads of the price history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedmart.domain.feed import filter_by_file_date
from feedmart.jobs.trial import preexisting_id_expr, create_trial_warehouse
from feedmart.plans.prices import PRICES
from feedmart.settings import DEFAULTS, Settings
from feedmart.sources.warehouse import Warehouse


def load_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the full feed in one run and return the price history."""
    warehouse = create_trial_warehouse(spark, data_dir, settings)
    return _read_price_history(warehouse, PRICES.run(warehouse))


def backfill_prices(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Backfill ``start_date`` through ``end_date`` as if loading file by file, and return the price history."""
    warehouse = create_trial_warehouse(spark, data_dir, settings)
    records = filter_by_file_date(warehouse.tables().scan("feed"), start_date, end_date)
    return _read_price_history(
        warehouse, PRICES.run(warehouse, records, file_by_file=True)
    )


def _read_price_history(warehouse: Warehouse, batch_id: int) -> DataFrame:
    return warehouse.read("item_price").selectExpr(
        "product_id",
        "effective_date",
        f"{preexisting_id_expr(batch_id, 'price_id')} AS stored_price_id",
        *(
            "unit_price",
            "status",
            "currency_id",
            "price_type",
            "org_type",
            "area_id",
            "source_system",
        ),
    )
