"""Tests for linking consignment lines to their stock snapshots."""

from __future__ import annotations

from collections import Counter

from feedmart.steps.lookups import link_inventory
from tests.builders import configured, line


def test_lines_without_product_snapshot_do_not_cause_partition_skew(spark, make_tables):
    lines = [
        line(src_seq=n, lot=f"LOT{n}", expiry_date="20300101") for n in range(1, 201)
    ]
    linked_df = link_inventory(spark, make_tables(feed=lines))
    with configured(
        spark, autoBroadcastJoinThreshold=-1, adaptive_coalescePartitions_enabled=False
    ):
        rows = linked_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert sorted((row.src_seq, row.snapshot_lot_code) for row in rows) == [
        (n, f"LOT{n}") for n in range(1, 201)
    ]
    assert {(row.product_stock_id, row.snapshot_product_id) for row in rows} == {
        (None, None)
    }
    assert max(Counter(row.task for row in rows).values()) < 100
