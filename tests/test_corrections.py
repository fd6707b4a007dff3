"""Tests for detecting changes in resent files and applying corrections to the warehouse."""

from __future__ import annotations
from itertools import count

import pytest

from feedmart import (
    STREET_SALES,
    land_files,
)
from feedmart.quality.deliveries import compare_resent_deliveries
from feedmart.schemas import FILE_COLUMNS, TABLES
from tests.builders import day, line, price, make_raw_line, collect_sorted

ORIGINAL_DELIVERY = [
    line(list_price_purchase=None, list_price_sales=10),
    line(),
    line(list_price_purchase=20),
]
CHANGES = {
    "moved price": [line(list_price_sales=None), *ORIGINAL_DELIVERY[1:]],
    "swapped lines": [ORIGINAL_DELIVERY[index] for index in (0, 2, 1)],
    "carried column": [
        *ORIGINAL_DELIVERY[:2],
        ORIGINAL_DELIVERY[2] | {"ean_code": "0123"},
    ],
}


def as_text(fields):
    if isinstance(fields, str):
        return fields
    non_null = {
        name: str(fields[name]) for name in FILE_COLUMNS if fields.get(name) is not None
    }
    return make_raw_line(
        **{"start_tag": ""}
        | {
            name: '"{}"'.format(text.replace('"', '""'))
            for name, text in non_null.items()
        }
    )


def make_delivery_lines(*deliveries):
    """Build delivery_line rows, including headers and trailers, from (file_date, delivery_no, lines) tuples."""
    line_ids = count()
    return [
        {
            "line_id": next(line_ids),
            "file_date": file_date,
            "delivery_no": delivery_no,
            "text": text,
        }
        for file_date, delivery_no, lines in deliveries
        for text in ("HDR,", *map(as_text, lines), "END,")
    ]


def make_deliveries_df(spark, *deliveries):
    return spark.createDataFrame(
        make_delivery_lines(*deliveries), TABLES["delivery_line"].ddl
    )


def land_deliveries(warehouse, *deliveries):
    land_files(
        warehouse,
        make_deliveries_df(warehouse.spark, *deliveries),
        keep_other_days=True,
    )


def test_differences_are_reported_only_for_affected_flows(spark, make_tables):
    receipt = line(document_type="OP", lot="L1")
    free_goods = line(document_type="SF")
    deliveries = [
        [receipt, free_goods, free_goods],
        [free_goods, receipt, free_goods],
        [free_goods, receipt],
    ]
    data_dir = make_tables(
        delivery_line=make_delivery_lines(
            *((day(1), n, lines) for n, lines in enumerate(deliveries, 1))
        )
    )
    diff_df = compare_resent_deliveries(spark, data_dir).filter("verdict != 'same'")
    assert collect_sorted(
        diff_df, "delivery_no", "flow", "verdict", "added", "removed"
    ) == [
        *((2, flow, "reordered", 0, 0) for flow in ("ALL", "CIFP")),
        *((3, flow, "changed", 0, 1) for flow in ("ALL", "CIFP", "SSAL")),
    ]
