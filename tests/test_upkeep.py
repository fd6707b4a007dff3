"""Tests for current balances, change exports and organisation merges."""

from __future__ import annotations

from dataclasses import replace

import pytest

from feedmart import STOCK, STREET_SALES, merge_organisations, retract_sales
from feedmart.domain.feed import filter_by_file_date
from feedmart.errors import WarehouseError
from feedmart.plans.flow import Flow, run_flows
from tests.builders import (
    CUSTOMER,
    MASTER_DATA,
    PHARMACY,
    day,
    line,
    link,
    collect_sorted,
    make_stock_snapshot,
)

OTHER_PRODUCT = {"nordic_item_number": 9, "principal_item_number": "AB2"}


def read_feed_for_day(warehouse, file_day):
    return filter_by_file_date(warehouse.read("feed"), day(file_day), day(file_day))


def test_prepared_flow_does_not_overwrite_table_changed_by_earlier_flow(make_warehouse):
    warehouse = make_warehouse(
        feed=[line()], product_stock=[make_stock_snapshot(1, 100)]
    )
    with pytest.raises(WarehouseError, match="product_stock has changed"):
        run_flows(
            warehouse,
            [
                Flow("TEST", lambda batch, feed: batch.delete("product_stock", "true")),
                STOCK,
            ],
        )
    assert warehouse.read("product_stock").isEmpty()


def test_org_merge_keeps_survivor_sales_row_and_allows_later_loads_and_retractions(
    make_warehouse,
):
    # Organisation 0 has the lowest ID but no row in the org table, so the pharmacy is the surviving record.
    links = [
        link("FEED", "ORG", 501, 0),
        link("FEED", "ORG", CUSTOMER, 0),
        link("FEED", "ORG", 502, 9),
    ]
    feed = [
        line(qty=qty, customer_number_1=customer)
        for qty, customer in ((1, CUSTOMER), (5, 502))
    ]
    feed += [
        line(
            file_day,
            transaction_date="20240301",
            qty=10**file_day,
            customer_number_1=501,
        )
        for file_day in (2, 3)
    ]
    warehouse = make_warehouse(
        feed=feed, xref=[*MASTER_DATA["xref"], *links, link("CRM", "ORG", "x", 0, "H")]
    )
    STREET_SALES.run(
        warehouse, filter_by_file_date(warehouse.read("feed"), last=day(2))
    )
    _, survivor_row, unrelated_row = collect_sorted(
        warehouse.read("sales_fact"), "org_id", "sales_id", "batch_id"
    )

    def collect_sales_fact():
        return collect_sorted(
            warehouse.read("sales_fact"), "org_id", "sales_id", "batch_id", "qty"
        )

    for _ in range(2):
        merge_organisations(warehouse)
        assert collect_sales_fact() == [(*survivor_row, 101), (*unrelated_row, 5)]
    assert collect_sorted(warehouse.read("merged_org"), "org_id", "survivor_id") == [
        (0, PHARMACY)
    ]
    assert warehouse.read("xref", "target_id = 0").isEmpty()
    STREET_SALES.run(warehouse, read_feed_for_day(warehouse, 3))
    retract_sales(warehouse, day(2))
    assert collect_sales_fact() == [(*survivor_row, 1_001), (*unrelated_row, 5)]
