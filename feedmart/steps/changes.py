"""Preview the rows that each merge, update and delete would affect, without modifying the input tables.

Lot, stock and sales merges run in a trial warehouse. The lot master, lot stock and sales fact tables are populated
only by the loads, so their previews merge the last file into the result of loading all earlier files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.domain import consignment, lots, masters, prices, purge, street
from feedmart.domain.feed import open_feed
from feedmart.domain.rejects import build_holds_for_rejects, build_feed_rejects
from feedmart.functions.literals import literal
from feedmart.jobs.stock import LOT_STOCK_FLOW, PRODUCT_STOCK_FLOW
from feedmart.jobs.trial import (
    change_type_expr,
    preexisting_id_expr,
    split_off_last_file,
    create_trial_warehouse,
)
from feedmart.operators.frames import with_columns, column_max, project, union_by_name
from feedmart.plans.flow import Flow, run_flows
from feedmart.plans.lots import LOTS
from feedmart.plans.street_sales import STREET_SALES
from feedmart.schemas import TABLES
from feedmart.settings import DEFAULTS, Settings
from feedmart.sources.tables import Tables
from feedmart.sources.warehouse import Warehouse, open_tables

_XREF_ENTRY_COLUMNS = (
    "source_system",
    "source_table",
    "source_key",
    "target_table",
    "hold_flag",
    "log_table",
)


def xref_register(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the crosswalk entries that a load would insert for new lots."""
    feed = open_feed(spark, data_dir, settings)
    classified_df = lots.with_new_ids(
        lots.classify_lots(feed), lots.last_lot_id(feed.tables)
    )
    return lots.build_new_lot_links(classified_df, settings).selectExpr(
        *_XREF_ENTRY_COLUMNS, "target_id"
    )


def xref_hold(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the hold entries that a load would insert into the crosswalk."""
    feed = open_feed(spark, data_dir, settings)
    return build_holds_for_rejects(build_feed_rejects(feed), feed.tables).selectExpr(
        *_XREF_ENTRY_COLUMNS
    )


def xref_set_flag(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the crosswalk rows that a load would mark as valid."""
    feed = open_feed(spark, data_dir, settings)
    return lots.build_revalidated_links(
        lots.classify_lots(feed), feed.tables
    ).selectExpr("xref_id", *_XREF_ENTRY_COLUMNS, "target_id")


def merge_price_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the price rows that a load would upsert. Inserted rows have a null id."""
    feed = open_feed(spark, data_dir, settings)
    daily_prices_df = prices.compute_feed_prices(
        feed, masters.country_area(feed.tables)
    )
    changes_df = prices.merged_history(feed.tables.read("item_price"), daily_prices_df)
    return changes_df.selectExpr(
        "price_id",
        "product_id",
        "effective_date",
        "unit_price",
        "status",
        "currency_id",
    )


def merge_product_stock(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the product snapshots that a load would upsert. Inserted rows have a null id."""
    snapshots_df = _get_written_snapshots(
        create_trial_warehouse(spark, data_dir, settings)
    )
    columns = ("facility_id", "product_id", "as_at_date", "qty", "status", "location")
    return snapshots_df.selectExpr("stored_id AS product_stock_id", *columns)


def surrogate_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the existing or newly assigned surrogate key of each product snapshot that a load would write."""
    snapshots_df = _get_written_snapshots(
        create_trial_warehouse(spark, data_dir, settings)
    )
    return snapshots_df.selectExpr(
        "product_id", "as_at_date", "stored_id", "product_stock_id"
    )


def document_numbers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the document ids and numbers that a load would assign to each consignment line."""
    feed = open_feed(spark, data_dir, settings)
    validated_df = consignment.with_row_numbers(
        consignment.validate_consignment_lines(
            feed, consignment.Buyer.find(feed.tables)
        )
    )
    with_ids_df = consignment.with_surrogate_ids(
        validated_df,
        {
            table: _get_max_id(feed.tables, table)
            for table in consignment.STATUS_COLUMN_BY_TABLE
        },
    )
    documents_df = consignment.with_document_fields(with_ids_df, settings).filter(
        "order_status = 'OK'"
    )
    return documents_df.selectExpr(
        "src_seq",
        "order_id",
        "order_number",
        "shipment_number",
        "order_line_id",
        "line_number",
    )


def merge_lots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the lots that the last file inserts, or updates with a different product or expiry date."""
    changes_df = _get_last_file_changes(
        create_trial_warehouse(spark, data_dir, settings), LOTS, "lot"
    )
    return changes_df.selectExpr("lot_code", "product_id", "expiry_date", "change")


def merge_lot_stock(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the lot stock rows that the last file inserts or increments, with their id and any pre-merge id."""
    warehouse = create_trial_warehouse(spark, data_dir, settings)
    earlier_files, last_file = split_off_last_file(warehouse.tables())
    run_flows(warehouse, [LOTS, LOT_STOCK_FLOW], earlier_files)
    grain = list(TABLES["lot_stock"].grain)
    existing_df = project(warehouse.read("lot_stock"), *grain, stored_id="lot_stock_id")
    batch_id = run_flows(warehouse, [LOTS, LOT_STOCK_FLOW], last_file)[
        LOT_STOCK_FLOW.code
    ]
    merged_df = warehouse.read("lot_stock", f"updated_batch_id = {batch_id}").join(
        existing_df, grain, "left"
    )
    columns = ("lot_code", "as_at_date", "qty", "amount", "lot_stock_id", "stored_id")
    return project(merged_df, *columns, change=change_type_expr(batch_id))


def merge_sales_additive(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the sales fact rows that the last file inserts or increments."""
    changes_df = _get_last_file_changes(
        create_trial_warehouse(spark, data_dir, settings), STREET_SALES, "sales_fact"
    )
    return changes_df.selectExpr(
        *street.FACT_KEYS, "qty", "local_value", "euro_value", "lines", "change"
    )


def delete_where(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ids of the rows that a full purge of the feed's data would delete."""
    tables = open_tables(spark, data_dir, settings)

    def select_ids_to_delete(table: str, predicate: str) -> DataFrame:
        return project(
            tables.scan(table).filter(predicate),
            table_name=literal(table),
            row_id=TABLES[table].id,
        )

    rules = purge.purge_rules(settings, keep_street_sales=False)
    return union_by_name(
        select_ids_to_delete(table, predicate)
        for table, predicate in rules.items()
        if TABLES[table].id and table in tables.segments
    )


def _get_max_id(tables: Tables, table: str) -> int:
    return column_max(tables.scan(table), TABLES[table].id) or 0


def _get_written_snapshots(warehouse: Warehouse) -> DataFrame:
    batch_id = PRODUCT_STOCK_FLOW.run(warehouse)
    snapshots_df = warehouse.read("product_stock", f"updated_batch_id = {batch_id}")
    return with_columns(
        snapshots_df, stored_id=preexisting_id_expr(batch_id, "product_stock_id")
    )


def _get_last_file_changes(warehouse: Warehouse, flow: Flow, table: str) -> DataFrame:
    earlier_files, last_file = split_off_last_file(warehouse.tables())
    flow.run(warehouse, earlier_files)
    batch_id = flow.run(warehouse, last_file)
    return with_columns(
        warehouse.read(table, f"updated_batch_id = {batch_id}"),
        change=change_type_expr(batch_id),
    )
