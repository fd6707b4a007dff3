"""Only files containing changed rows are rewritten, regardless of the size of the table's history."""

from __future__ import annotations

from contextlib import contextmanager

import pytest

from feedmart import LOTS, STREET_SALES, retract_sales
from feedmart.domain.feed import filter_by_file_date
from feedmart.streaming import streams
from feedmart.streaming.runner import read_feed_stream
from feedmart.streaming.streams import STREAMS
from tests.builders import (
    MASTER_DATA,
    day,
    line,
    link,
    collect_sorted,
    make_stock_snapshot,
    write_table,
)
from tests.costs import measured


@contextmanager
def rewriting(warehouse, table, rewritten, spared):
    """Assert that the block drops segments from exactly the `rewritten` partitions and retains `spared` segments."""
    segments_before = warehouse.tables().segments[table]
    yield
    paths_after = {segment.path for segment in warehouse.tables().segments[table]}
    assert {
        segment.partition
        for segment in segments_before
        if segment.path not in paths_after
    } == rewritten
    assert sum(segment.path in paths_after for segment in segments_before) == spared


def load_file(flow, warehouse, file_day):
    flow.run(
        warehouse,
        filter_by_file_date(warehouse.read("feed"), day(file_day), day(file_day)),
    )


def test_lot_update_rewrites_its_week_partition_and_insert_rewrites_nothing(
    make_warehouse,
):
    updated_line = line(25, lot="AAA", expiry_date="20300101")
    warehouse = make_warehouse(
        feed=[
            line(4, lot="AAA"),
            line(11, lot="BBB"),
            line(12, lot="CCC"),
            updated_line,
        ]
    )
    LOTS.run(warehouse, filter_by_file_date(warehouse.read("feed"), last=day(11)))
    with rewriting(warehouse, "lot", set(), spared=2), rewriting(
        warehouse, "xref", set(), spared=3
    ):
        load_file(LOTS, warehouse, 12)
    with rewriting(warehouse, "lot", {"2024-03-04"}, spared=2):
        load_file(LOTS, warehouse, 25)
    expiry_years = collect_sorted(
        warehouse.read("lot"), "lot_code", "year(expiry_date)"
    )
    assert expiry_years == [("AAA", 2030), ("BBB", 2026), ("CCC", 2026)]


@pytest.mark.parametrize(
    ("name", "table"),
    [("current-prices", "current_price"), ("stock-positions", "stock_position")],
)
def test_micro_batch_writes_only_its_own_aggregates_until_compaction(
    spark, make_warehouse, tmp_path, monkeypatch, name, table
):
    monkeypatch.setattr(streams, "ADDITIONS_PER_REWRITE", 2)
    links = [link("ERP", "PRODUCT", f"{item:06d}", item) for item in range(400)]
    warehouse = make_warehouse(
        xref=links, product_stock=[make_stock_snapshot(1, 100, product_id=0)]
    )
    rows_written = []
    for file_day, item_count in enumerate([400, 20, 1], 1):
        lines = [
            line(file_day, nordic_item_number=item, list_price_purchase=100 + file_day)
            for item in range(item_count)
        ]
        write_table(tmp_path / f"{file_day}.parquet", "feed", lines)
        with measured(spark, tmp_path) as metrics:
            STREAMS[name].catch_up(read_feed_stream(spark, str(tmp_path)), warehouse)
        rows_written.append(metrics.rows_written(table))
    assert rows_written == [400, 20, 400 + 1]
    first_row, *other_rows = collect_sorted(warehouse.read(table))
    assert len(other_rows) == 399 and {day(3), 103} < set(first_row)


def test_retraction_drops_its_sales_share_partition_without_rewriting_others(
    make_warehouse,
):
    warehouse = make_warehouse(
        feed=[line(file_day, transaction_date="20240301") for file_day in (1, 2, 3)]
    )
    STREET_SALES.run(warehouse)
    with rewriting(warehouse, "sales_share", {"2024-03-02"}, spared=2):
        retract_sales(warehouse, day(2))
    assert len(warehouse.tables().paths("sales_share")) == 2


@pytest.mark.parametrize(
    ("name", "table"),
    [("weekly-demand", "weekly_demand"), ("street-sales", "sales_fact")],
)
def test_micro_batch_rewrites_only_updated_segments(
    spark, make_warehouse, tmp_path, name, table
):
    other_item_links = [
        link("ERP", "PRODUCT", "000009", 71),
        link("ERP", "PRODUCT_GROUP", "000009", 701),
    ]
    warehouse = make_warehouse(xref=[*MASTER_DATA["xref"], *other_item_links])
    segment_paths = []
    for batch_index, lines in enumerate(
        [[line(4, nordic_item_number=9), line(11)], [line(11, src_seq=3)]]
    ):
        write_table(tmp_path / f"{batch_index}.parquet", "feed", lines)
        STREAMS[name].catch_up(read_feed_stream(spark, str(tmp_path)), warehouse)
        segment_paths.append(
            {segment.path for segment in warehouse.tables().segments[table]}
        )
    assert (
        len(segment_paths[0]),
        len(segment_paths[0] & segment_paths[1]),
        len(segment_paths[1]),
    ) == (2, 1, 2)
