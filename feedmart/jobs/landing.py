"""Trial landing of raw text delivery lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.jobs.trial import create_trial_warehouse
from feedmart.operators.frames import with_columns, project, union_by_name
from feedmart.operators.lookups import lookup_join
from feedmart.plans.landing import land_files
from feedmart.schemas import FILE_COLUMNS
from feedmart.settings import DEFAULTS, Settings
from feedmart.sources.deliveries import DELIVERY_KEY, LINE_NUMBER_SQL


def land_deliveries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Land each day's latest complete delivery and return its lines: landed unchanged, or quarantined as malformed."""
    warehouse = create_trial_warehouse(spark, data_dir, settings)
    batch_id = land_files(
        warehouse, warehouse.read("delivery_line"), keep_other_days=True
    )
    tables = warehouse.tables()
    landed_deliveries = tables.read(
        "delivery", f"landed AND batch_id = {batch_id}"
    ).select(DELIVERY_KEY)
    line_dfs = [
        with_columns(
            tables.scan("feed"), line_number=LINE_NUMBER_SQL, status="'landed'"
        ),
        project(
            tables.read("damaged_line"),
            "file_date",
            "line_number",
            status="'quarantined'",
        ),
    ]
    delivery_lines = lookup_join(
        union_by_name(line_dfs), landed_deliveries, ["file_date"], "inner"
    )
    return delivery_lines.select(*DELIVERY_KEY, "line_number", "status", *FILE_COLUMNS)
