"""Tests that the per-line steps of the lot and stock flows avoid unnecessary sorting."""

from __future__ import annotations

from feedmart.domain.feed import open_feed
from feedmart.domain.lots import get_first_lot_lines
from tests.builders import day, line, collect_sorted
from tests.costs import measured


def test_lot_lines_are_deduplicated_before_sort(spark, make_tables, tmp_path):
    first_line = line(2, lot="L001", expiry_date="20240309")
    feed = open_feed(
        spark,
        make_tables(
            feed=[
                first_line,
                first_line | {"file_date": day(1)},
                *[line(lot="L001")] * 50,
            ]
        ),
    )
    with measured(spark, tmp_path) as cost:
        assert collect_sorted(
            get_first_lot_lines(feed), "src_seq", "file_date", "expiry_date"
        ) == [(1, day(2), day(9))]
    assert cost.rows(cost.nodes("HashAggregate", cost.nodes("Sort")[-1])[:1]) == 2
