"""Tests that each stream's output is independent of arrival order, micro-batching and restarts."""

from __future__ import annotations

from contextlib import contextmanager

import pytest

from feedmart import Warehouse
from feedmart.domain.street import FACT_KEYS
from feedmart.operators import key_filters
from feedmart.schemas import FILE_COLUMNS
from feedmart.streaming.runner import read_feed_stream
from feedmart.streaming.streams import STREAMS
from tests.builders import (
    configured,
    day,
    line,
    collect_sorted,
    make_stock_snapshot,
    write_table,
)
from tests.costs import measured

# Each stream's output table, and the columns that don't depend on which micro-batch wrote a row.
OUTPUTS = {
    "staging": ("staged_line", ["* EXCEPT (batch_id)"]),
    "distinct-lines": ("distinct_line", FILE_COLUMNS),
    "street-sales": (
        "sales_fact",
        [*FACT_KEYS, "qty", "local_value", "euro_value", "lines"],
    ),
    "unknown-keys": (
        "xref",
        ["* EXCEPT (xref_id, created_at, batch_id, updated_batch_id)"],
    ),
    "current-prices": ("current_price", ["*"]),
    "stock-positions": ("stock_position", ["*"]),
    "weekly-demand": ("weekly_demand", ["*"]),
}


class CrashingWarehouse(Warehouse):
    """Warehouse that simulates a crash after a micro-batch is committed but before the stream checkpoints it."""

    @contextmanager
    def run(self, flow, batch_id=None):
        with super().run(flow, batch_id) as batch:
            yield batch
        raise InterruptedError("crash")


def write_to_inbox(inbox, rows):
    inbox.mkdir(exist_ok=True)
    write_table(inbox / f"{len(list(inbox.iterdir()))}.parquet", "feed", rows)
    return str(inbox)


def test_late_line_does_not_change_current_price_or_stock_balance(
    spark, make_warehouse, tmp_path
):
    warehouse = make_warehouse(product_stock=[make_stock_snapshot(3, 100)])
    for feed_line in (
        line(5, qty=2, list_price_purchase=12, src_seq=1),
        line(1, qty=50, src_seq=2),
    ):
        stream_df = read_feed_stream(spark, write_to_inbox(tmp_path, [feed_line]))
        queries = [
            STREAMS[name].start(stream_df, warehouse)
            for name in ("current-prices", "stock-positions")
        ]
        for query in queries:
            query.awaitTermination()
    assert collect_sorted(
        warehouse.read("current_price"), "price_date", "unit_price"
    ) == [(day(5), 12)]
    assert collect_sorted(warehouse.read("stock_position").drop("product_id")) == [
        (day(5), 102, 1, 1)
    ]


def test_deduplication_avoids_full_row_shuffle_for_unique_lines(
    spark, make_warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(key_filters, "BROADCAST_BYTES", 0)
    warehouse = make_warehouse()
    lines = [line(qty=1 + n % 290, src_seq=n) for n in range(300)]
    with configured(spark, autoBroadcastJoinThreshold=-1), measured(
        spark, tmp_path
    ) as cost:
        STREAMS["distinct-lines"].catch_up(
            read_feed_stream(spark, write_to_inbox(tmp_path / "inbox", lines)),
            warehouse,
        )
    assert collect_sorted(warehouse.read("distinct_line"), "src_seq") == [
        (n,) for n in range(290)
    ]
    (write,) = cost.writes("distinct_line")
    metrics = [
        metric for node in cost.nodes("Exchange", write) for metric in node["metrics"]
    ]
    assert (
        0
        < sum(
            cost.totals[m["accumulatorId"]]
            for m in metrics
            if m["name"] == "shuffle records written"
        )
        < 100
    )


def test_staged_lines_are_partitioned_by_flow_without_sorting(
    spark, make_warehouse, tmp_path
):
    warehouse = make_warehouse()
    lines = [line(src_seq=1), line(src_seq=2, document_type="OP")]
    with measured(spark, tmp_path) as cost:
        STREAMS["staging"].catch_up(
            read_feed_stream(spark, write_to_inbox(tmp_path / "inbox", lines)),
            warehouse,
        )
    assert collect_sorted(
        warehouse.tables().read("staged_line", partitions=["SSAL"]), "flow", "src_seq"
    ) == [("SSAL", 1)]
    assert collect_sorted(
        warehouse.tables().read("staged_line", partitions=["CSTK"]), "src_seq"
    ) == [(1,), (2,)]
    sort_nodes = [
        node
        for write in cost.writes("staged_line")
        for node in cost.nodes("Sort", write)
    ]
    assert cost.writes("staged_line") and not any(
        "part#" in node["simpleString"] for node in sort_nodes
    )
