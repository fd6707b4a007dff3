"""Trial loads of consignment orders and shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.domain.consignment import STATUS_COLUMN_BY_TABLE, build_accepted_documents
from feedmart.domain.feed import Feed
from feedmart.functions.literals import literal
from feedmart.jobs.trial import create_trial_warehouse
from feedmart.operators.frames import aggregate, project, union_by_name
from feedmart.plans.consignment import CONSIGNMENT_SALES, judge_lines, number_documents
from feedmart.plans.flow import SCREENING_FLOW_CODE, Flow, run_flows
from feedmart.plans.lots import LOTS
from feedmart.plans.stock import STOCK
from feedmart.settings import DEFAULTS, Settings
from feedmart.sources.batch import Batch


def load_consignment_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load consignment sales and return each line's outcome, reconstructed from the document and reject tables."""
    warehouse = create_trial_warehouse(spark, data_dir, settings)
    batch_filter = _batch_predicate(
        run_flows(warehouse, [LOTS, STOCK, CONSIGNMENT_SALES])[CONSIGNMENT_SALES.code]
    )
    tables = warehouse.tables()
    fields_by_table = {
        "cust_order": ["order_date", "currency_id"],
        "shipment": [],
        "order_line": ["product_id", "qty", "local_value", "euro_value"],
    }
    dfs = []
    for table, fields in fields_by_table.items():
        status_column = STATUS_COLUMN_BY_TABLE[table]
        dfs.append(
            project(
                tables.read(table, batch_filter),
                "src_seq",
                *fields,
                **{status_column: "'OK'"},
            )
        )
        dfs.append(
            project(
                tables.read(f"{table}_reject", batch_filter),
                "src_seq",
                **{status_column: "reject_status"},
            )
        )
    columns = [
        *map(STATUS_COLUMN_BY_TABLE.get, fields_by_table),
        *fields_by_table["cust_order"],
        *fields_by_table["order_line"],
    ]
    # A line's rows come from different tables, so sorting and partially aggregating before the shuffle would merge nothing.
    return aggregate(
        union_by_name(dfs).repartition("src_seq"),
        ["src_seq"],
        **{name: f"max({name})" for name in columns},
    )


def consignment_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the feed's orders and return them with their ids and numbers, left-joined to their accepted lines."""

    def write_orders(batch: Batch, feed: Feed) -> None:
        documents = build_accepted_documents(number_documents(batch, judge_lines(feed)))
        for table in ("cust_order", "order_line"):
            batch.append(table, documents[table])

    warehouse = create_trial_warehouse(spark, data_dir, settings)
    batch_filter = _batch_predicate(
        Flow(SCREENING_FLOW_CODE, write_orders).run(warehouse)
    )
    orders = warehouse.read("cust_order", batch_filter)
    lines = warehouse.read("order_line", batch_filter).drop("src_seq")
    return orders.join(lines, "order_id", "left").selectExpr(
        *(
            "src_seq",
            "order_id",
            "order_number",
            "buyer_org_id",
            "currency_id",
            "order_date",
        ),
        *(
            "order_line_id",
            "line_number",
            "address_id",
            "unit",
            "product_id",
            "qty",
            "list_price",
        ),
    )


def consignment_shipments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the feed and return each shipment line with its shipment and its linked lot and stock snapshot."""
    warehouse = create_trial_warehouse(spark, data_dir, settings)
    batch_filter = _batch_predicate(
        run_flows(warehouse, [LOTS, STOCK, CONSIGNMENT_SALES])[CONSIGNMENT_SALES.code]
    )
    lines = warehouse.read("shipment_line", batch_filter)
    shipments = warehouse.read("shipment", batch_filter).drop("src_seq")
    return project(
        lines.join(shipments, "shipment_id"),
        *(
            "src_seq",
            "shipment_number",
            "to_org_id",
            "address_id",
            "facility_id",
            "transaction_date_text",
        ),
        *("product_id", "qty", "lot_code"),
        stock_link="""CASE
            WHEN lot_stock_id IS NOT NULL THEN 'lot'
            WHEN product_stock_id IS NOT NULL THEN 'product'
            ELSE 'none'
        END""",
        snapshot_id="coalesce(lot_stock_id, product_stock_id)",
    )


def _batch_predicate(batch_id: int) -> str:
    return f"batch_id = {literal(batch_id)}"
