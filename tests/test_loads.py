"""End-to-end load tests: restarts, backfills and purges."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest

from feedmart import STREET_SALES
from feedmart.domain.feed import filter_by_file_date
from feedmart.schemas import (
    CONTROL_TABLES,
    FACT_TABLES,
    REJECT_TABLES,
    REVISION_COLUMNS,
    TABLES,
)
from feedmart.settings import DEFAULTS
from tests.builders import day, line, collect_sorted

OUTPUT_TABLES = [
    *FACT_TABLES,
    *REJECT_TABLES,
    *CONTROL_TABLES,
    "xref",
    "staged_stock",
    "staged_consignment",
    "staged_street",
]
THREE_FILES = [
    line(day_number, qty=qty) for day_number, qty in ((1, 1), (2, 10), (3, 100))
]

# Generated ids and timestamps differ between loads, so only their nullness is compared.
IGNORED_COLUMNS = {TABLES[table].id for table in OUTPUT_TABLES} | {
    *("lot_id", "target_id", "order_number", "shipment_number", "line_number"),
    *(
        "batch_id",
        "updated_batch_id",
        "loaded_at",
        "created_at",
        "first_batch_id",
        "first_stock_id",
    ),
}


def get_comparable_columns(table):
    """Return the column expressions to compare, omitting revision and update history, which depends on batching."""
    history_columns = REVISION_COLUMNS if TABLES[table].shared else ("revisions",)
    return [
        f"{name} IS NULL" if name in IGNORED_COLUMNS else name
        for name in TABLES[table].columns
        if name not in history_columns
    ]


def run_concurrently(*loads):
    with ThreadPoolExecutor() as executor:
        for future in [executor.submit(load) for load in loads]:
            future.result()


def get_total_sales_qty(warehouse):
    return sum(qty for (qty,) in collect_sorted(warehouse.read("sales_fact"), "qty"))


@pytest.mark.parametrize(
    ("keep_pending", "pending"), [(False, [(2,)]), (True, [(1,), (2,)])]
)
def test_prestaged_lines_replace_or_append_to_pending_lines(
    make_warehouse, keep_pending, pending
):
    feed = [
        line(day_number, qty=day_number, customer_number_1=42) for day_number in (1, 2)
    ]
    warehouse = make_warehouse(
        settings=replace(DEFAULTS, keep_pending=keep_pending),
        feed=[*feed, line(2, qty=5)],
    )
    for day_number in (1, 2):
        STREET_SALES.run(
            warehouse,
            filter_by_file_date(
                warehouse.read("feed"), day(day_number), day(day_number)
            ),
        )
    assert collect_sorted(warehouse.read("staged_street"), "qty") == pending
    assert get_total_sales_qty(warehouse) == 5
