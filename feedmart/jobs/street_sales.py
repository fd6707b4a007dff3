"""Trial loads of street sales and the related data stewardship workflow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.domain import stewardship, street
from feedmart.domain.feed import Feed
from feedmart.functions.keys import customer_key, item_key
from feedmart.functions.measures import LOCAL_VALUE, strict_sum
from feedmart.functions.routes import STREET
from feedmart.jobs.trial import (
    change_type_expr,
    split_off_last_file,
    create_trial_warehouse,
)
from feedmart.operators.frames import aggregate, with_columns, project
from feedmart.operators.lookups import lookup_join
from feedmart.plans.flow import SCREENING_FLOW_CODE, Flow
from feedmart.plans.staging import stage_pending_lines
from feedmart.plans.stewardship import link_customers, run_worklist
from feedmart.plans.street_sales import (
    STREET_STAGING_TABLE,
    retract_sales,
    run_street_sales,
)
from feedmart.schemas import QTY, VALUE
from feedmart.settings import DEFAULTS, Settings
from feedmart.sources.batch import Batch

MEASURES = ("qty", "local_value", "euro_value")


def load_street_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the full feed in one run and return the sales fact: packs and value per day, territory, customer and group."""
    warehouse = create_trial_warehouse(spark, data_dir, settings)
    run_street_sales(warehouse)
    fact = warehouse.read("sales_fact")
    return fact.selectExpr(
        *street.FACT_KEYS,
        "org_type",
        *MEASURES,
        "provider_org_id",
        "unit",
        "sales_type",
    )


def merge_street_sales_file(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge the last file into the sales fact loaded from earlier files, and return each row with its change type."""
    warehouse = create_trial_warehouse(spark, data_dir, settings)
    earlier_records, latest_records = split_off_last_file(warehouse.tables())
    run_street_sales(warehouse, earlier_records)
    batch_id = run_street_sales(warehouse, latest_records)
    # Simulate a scheduler retry: rerunning with the same batch id must be idempotent.
    run_street_sales(warehouse, latest_records, batch_id=batch_id)
    return project(
        warehouse.read("sales_fact"),
        *street.FACT_KEYS,
        *MEASURES,
        change=change_type_expr(batch_id),
    )


def retract_sales_file(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the sales fact, retract the first and last files, and return each row marked kept, updated or deleted."""
    warehouse = create_trial_warehouse(spark, data_dir, settings)
    load_batch_id = run_street_sales(warehouse)
    fact_before = warehouse.read("sales_fact").selectExpr("sales_id", *street.FACT_KEYS)
    for file_date in filter(
        None,
        warehouse.read("feed").selectExpr("min(file_date)", "max(file_date)").first(),
    ):
        retract_sales(warehouse, file_date)
    change_type = f"IF(updated_batch_id > {load_batch_id}, 'updated', 'kept')"
    fact_after = project(
        warehouse.read("sales_fact"), "sales_id", *MEASURES, change=change_type
    )
    comparison = fact_before.join(fact_after, "sales_id", "left")
    return project(
        comparison, *street.FACT_KEYS, *MEASURES, change="coalesce(change, 'deleted')"
    )


def pending_street_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the street sales lines that a load stages for replay, with the reason each is pending."""

    def stage_pending(batch: Batch, feed: Feed) -> None:
        lines = street.with_required_keys(
            feed.staged(STREET, all_columns=True), batch.tables
        )
        stage_pending_lines(batch, feed, lines.filter(f"NOT ({street.IS_SALE})"))

    warehouse = create_trial_warehouse(spark, data_dir, settings)
    Flow(SCREENING_FLOW_CODE, stage_pending).run(warehouse)
    return project(
        warehouse.read(STREET_STAGING_TABLE),
        "src_seq",
        reason="waits_for",
        customer_key=customer_key("customer_number_1"),
        item_key=item_key("nordic_item_number"),
        transaction_date="transaction_date",
        qty="qty",
    )


def load_steward_worklist(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild and return the worklist: held customers with their directory details and any suggested organisation."""
    warehouse = create_trial_warehouse(spark, data_dir, settings)
    run_worklist(warehouse)
    return warehouse.read("steward_worklist").drop("chosen_org_id")


def link_suggestions_and_replay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load sales, link all unambiguous suggestions and replay, then summarise released and pending lines per customer."""
    warehouse = create_trial_warehouse(spark, data_dir, settings)
    run_street_sales(warehouse)
    run_worklist(warehouse)
    snapshot = warehouse.tables()
    decisions = snapshot.scratch.materialize(
        stewardship.get_unambiguous_suggestions(
            snapshot.read("steward_worklist"), snapshot
        )
    )
    link_customers(warehouse, decisions)
    run_street_sales(warehouse, mode="replay")

    pending_before = with_columns(
        snapshot.read(STREET_STAGING_TABLE),
        value=LOCAL_VALUE,
        customer_key=customer_key("customer_number_1"),
    )
    pending_after = project(
        warehouse.read(STREET_STAGING_TABLE), "src_seq", pending="true"
    )
    outcomes = aggregate(
        lookup_join(pending_before, decisions, ["customer_key"], "left_semi").join(
            pending_after, "src_seq", "left"
        ),
        ["customer_key"],
        released_lines="count_if(pending IS NULL)",
        pending_lines="count(pending)",
        qty=strict_sum("IF(pending, 0, qty)", QTY),
        local_value=strict_sum("IF(pending, 0, value)", VALUE),
    )
    measures = {
        name: f"IF(pending_lines IS NULL, 0, {name})" for name in outcomes.columns[1:]
    }
    return project(
        decisions.join(outcomes, "customer_key", "left"),
        "customer_key",
        "org_id",
        **measures,
    )
