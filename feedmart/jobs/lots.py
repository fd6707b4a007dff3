"""Trial loads of the lot master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.domain import lots
from feedmart.domain.feed import Feed
from feedmart.jobs.trial import create_trial_warehouse
from feedmart.operators.frames import aggregate, with_columns, project
from feedmart.plans.flow import SCREENING_FLOW_CODE, Flow
from feedmart.plans.lots import LOTS
from feedmart.settings import DEFAULTS, Settings
from feedmart.sources.batch import Batch


def load_lots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the full feed in one run and return each lot code's outcome, joined to the lot master."""
    warehouse = create_trial_warehouse(spark, data_dir, settings)
    LOTS.run(warehouse)
    outcomes = warehouse.read("staged_lot").drop("product_id", "expiry_date")
    lot_master = warehouse.read("lot").selectExpr(
        "lot_code", "product_id", "expiry_date"
    )
    return project(
        outcomes.join(lot_master, "lot_code", "left"),
        "lot_code",
        "src_seq",
        "outcome",
        product_id=f"IF({lots.IS_ACCEPTED}, product_id, NULL)",
        expiry_date=f"IF({lots.IS_ACCEPTED}, expiry_date, NULL)",
        linked_lot_id="linked_lot_id",
        new_lot_id="new_lot_id",
    )


def backfill_lots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill the lot master file by file and return it with change and reject counts per lot."""
    warehouse = create_trial_warehouse(spark, data_dir, settings)
    LOTS.run(warehouse, file_by_file=True)
    version = f"IF({lots.IS_ACCEPTED}, struct(product_id, expiry_date), NULL)"
    previous_version = (
        f"lag({version}) IGNORE NULLS OVER (PARTITION BY lot_code ORDER BY file_date)"
    )
    history = aggregate(
        with_columns(
            warehouse.read("staged_lot"), changed=f"{version} != {previous_version}"
        ),
        ["lot_code"],
        first_file_date=f"min(file_date) FILTER (WHERE {lots.IS_ACCEPTED})",
        changes="count_if(changed)",
        rejects=f"count_if({lots.IS_REJECTED})",
    )
    lot_master = warehouse.read("lot").selectExpr(
        "lot_code", "product_id", "expiry_date"
    )
    return lot_master.join(history.filter("first_file_date IS NOT NULL"), "lot_code")


def revalidate_lot_links(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Mark the links of lots confirmed by the feed as valid, and return each crosswalk row's old and new hold flag."""

    def revalidate(batch: Batch, feed: Feed) -> None:
        batch.upsert(
            "xref",
            lots.build_revalidated_links(
                lots.classify_lots(feed), batch.tables, batch.batch_id
            ),
        )

    warehouse = create_trial_warehouse(spark, data_dir, settings)
    old_flags = warehouse.read("xref").selectExpr("xref_id", "hold_flag AS old_flag")
    Flow(SCREENING_FLOW_CODE, revalidate).run(warehouse)
    return old_flags.join(
        warehouse.read("xref").selectExpr("xref_id", "hold_flag"), "xref_id"
    )
