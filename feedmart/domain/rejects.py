"""Collect rejected rows across all flows and entities.

Rejects are passed as a mapping from reject table name to DataFrame. Each row has its ``src_seq``, its
``reject_status``, an array of ``missing`` keys, and any entity columns that could be populated.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from feedmart.domain import consignment, crosswalk, lots, stock, street
from feedmart.domain.feed import Feed
from feedmart.functions.literals import literal
from feedmart.functions.rejects import message, message_type
from feedmart.functions.routes import STREET
from feedmart.operators.frames import with_columns, project, union_by_name
from feedmart.sources.tables import Tables


def build_feed_rejects(feed: Feed) -> dict[str, DataFrame]:
    """Build the rejects that each flow would produce. No flow's rejects depend on another flow's output."""
    tables, settings = feed.tables, feed.settings
    seller = street.Seller.find(tables)
    validated_lines = consignment.validate_consignment_lines(
        feed, consignment.Buyer.find(tables)
    )
    invalid_lines = tables.scratch.materialize(
        validated_lines.filter("line_status != 'OK'")
    )
    return (
        lots.build_lot_rejects(lots.classify_lots(feed), settings)
        | stock.build_stock_rejects(stock.get_nonzero_stock_lines(feed), settings)
        | consignment.build_document_rejects(
            consignment.with_document_fields(invalid_lines, settings), settings
        )
        | street.build_sales_rejects(
            street.with_fact_keys(feed.staged(STREET), tables, seller),
            tables,
            seller.org_id,
        )
    )


def union_rejects(rejects: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Union all rejects into one DataFrame, tagging each row with its ``reject_table``."""
    return union_by_name(
        project(
            df,
            "src_seq",
            "reject_status",
            "missing",
            *columns,
            reject_table=literal(table.upper()),
        )
        for table, df in rejects.items()
    )


def with_messages(rejects: DataFrame) -> DataFrame:
    """Add ``message_type`` and ``message`` to the unioned rejects."""
    message_expr = message("reject_table", "reject_status", "missing")
    return with_columns(
        rejects, message_type=message_type("reject_status"), message=message_expr
    )


def explode_missing_keys(rejects: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per reject and missing key."""
    return union_rejects(rejects).selectExpr(
        "reject_table AS log_table", "src_seq", "inline(missing)"
    )


def build_holds_for_rejects(
    rejects: Mapping[str, DataFrame], tables: Tables
) -> DataFrame:
    """Build crosswalk hold rows for the rejects' missing keys, skipping keys that are already on hold."""
    return crosswalk.build_new_holds(
        crosswalk.build_hold_requests(explode_missing_keys(rejects), tables),
        tables.settings,
    )
