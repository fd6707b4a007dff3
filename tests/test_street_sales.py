"""Tests for the street sales flow and the data steward workflow to hold, link and replay unmatched lines."""

from __future__ import annotations

from dataclasses import replace

import pytest

from feedmart import run_street_sales
from feedmart.domain.feed import filter_by_file_date
from feedmart.domain.street import FACT_KEYS
from feedmart.errors import MissingMasterDataError
from feedmart.reports.sales import abc_product_classes
from tests.builders import (
    BRICK,
    DEFAULT_BRICK,
    MASTER_DATA,
    SEK,
    day,
    line,
    link,
    collect_sorted,
)

OAK = {
    "customer_key": "00000042",
    "name": "APOTEKET Oak",
    "postcode": "11122",
    "region": "1",
}


def stop(portion):
    raise InterruptedError(f"portion {portion}")


def test_null_price_keeps_local_value_null_across_loads(make_warehouse):
    warehouse = make_warehouse(
        feed=[
            line(qty=2),
            line(qty=3, list_price_purchase=None),
            line(file_date=day(2)),
        ]
    )
    for file_day in (1, 2):
        run_street_sales(
            warehouse,
            filter_by_file_date(warehouse.read("feed"), day(file_day), day(file_day)),
        )
    assert collect_sorted(
        warehouse.read("sales_fact"), "qty", "local_value", "euro_value", "lines"
    ) == [(6, None, 72, 3)]


def test_defaults_apply_to_unmatched_lookups_but_not_to_null_org_type(make_warehouse):
    unmatched_line = line(customer_number_1=1, subgeoreg_1="77", currency="XXX")
    warehouse = make_warehouse(
        feed=[unmatched_line, line(customer_number_1=2), line(customer_number_1=3)],
        xref=[
            *MASTER_DATA["xref"],
            link("FEED", "ORG", 1, 404),
            link("FEED", "ORG", 2, 3),
            link("FEED", "ORG", 3, None),
        ],
        org=[*MASTER_DATA["org"], {"org_id": 3}],
    )
    run_street_sales(warehouse)
    assert collect_sorted(
        warehouse.read("sales_fact"), "org_id", "org_type", "area_id", "currency_id"
    ) == [
        (None, "IP", BRICK, SEK),
        (3, None, BRICK, SEK),
        (404, "IP", DEFAULT_BRICK, SEK),
    ]


@pytest.mark.parametrize("table", ["org", "geo_area", "currency"])
def test_flow_fails_when_distributor_or_required_default_is_missing(
    make_warehouse, table
):
    warehouse = make_warehouse(feed=[line()], **{table: []})
    with pytest.raises(MissingMasterDataError):
        run_street_sales(warehouse)
    assert warehouse.read("sales_fact").isEmpty()


def test_products_with_zero_or_negative_net_sales_are_in_class_c(spark, make_tables):
    sales = {"AB1": [9], "AB2": [1, -1], "AB3": [-2]}
    feed = [
        line(nordic_item_number=9, principal_item_number=code, qty=qty)
        for code in sales
        for qty in sales[code]
    ]
    classes_df = abc_product_classes(
        spark,
        make_tables(feed=feed, product=[{"product_code": code} for code in sales]),
    )
    assert collect_sorted(classes_df) == [
        (1, 1, 90, 1, "A"),
        (2, 2, 0, 1, "C"),
        (3, 3, -20, 1, "C"),
    ]


def test_chunked_load_resumes_when_retried_with_same_batch_id(make_warehouse):
    warehouse = make_warehouse(feed=[line(qty=qty) for qty in (1, 2, 4, 8)])
    for _ in range(2):
        with pytest.raises(InterruptedError):
            run_street_sales(warehouse, portions=2, on_portion=stop, batch_id=7)
    run_street_sales(warehouse, portions=2, batch_id=7)
    assert collect_sorted(warehouse.read("sales_fact"), "qty", "lines") == [(15, 4)]
