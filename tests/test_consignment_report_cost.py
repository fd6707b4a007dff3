"""Test that the consignment report sorts only once, when combining the records for each line."""

from __future__ import annotations

from feedmart.jobs.consignment import load_consignment_sales
from tests.builders import line, collect_sorted
from tests.costs import measured


def test_written_documents_are_sorted_once(spark, make_tables, tmp_path):
    report_df = load_consignment_sales(
        spark, make_tables(feed=[line(qty=2), line(nordic_item_number=999)])
    )
    with measured(spark, tmp_path) as metrics:
        outcomes = collect_sorted(
            report_df,
            "src_seq",
            "order_status",
            "shipment_status",
            "line_status",
            "qty",
        )
    assert outcomes == [(1, "OK", "OK", "OK", 2), (2, "OK", "OK", "H", None)]
    assert [node["nodeName"] for node in metrics.nodes("Sort")].count("Sort") == 1
