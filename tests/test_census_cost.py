"""Test that the file digest scan collects distinct items only for flows that resolve products."""

from __future__ import annotations

import pytest

from feedmart import LOTS, STREET_SALES
from feedmart.domain.feed import compute_file_digests
from feedmart.plans.flow import opened_feed
from tests.builders import line
from tests.costs import measured


@pytest.mark.parametrize(("flow", "gathered"), [(STREET_SALES, False), (LOTS, True)])
def test_items_are_collected_only_when_required_by_flow(
    spark, make_warehouse, tmp_path, flow, gathered
):
    warehouse = make_warehouse(feed=[line(1), line(2)])
    with opened_feed(warehouse, [flow], None) as feed, measured(
        spark, tmp_path
    ) as metrics:
        digests = feed.files()
    assert digests == compute_file_digests(
        warehouse.tables().scan("feed"), warehouse.settings
    )
    assert (
        any(
            "collect_set" in node["simpleString"]
            for node in metrics.nodes("ObjectHashAggregate")
        )
        == gathered
    )
