"""Test that movements join to snapshots on the sequence number alone, without shuffling string columns."""

from __future__ import annotations

from feedmart.domain.events import build_snapshot_events
from tests.builders import configured, day, collect_sorted
from tests.costs import measured


def test_snapshot_events_sort_movements_by_sequence_number_only(spark, tmp_path):
    schema = "src_seq long, file_date date, nordic_item_number long, item_key string"
    rows = [(src_seq, day(1), 42, "000042") for src_seq in (1, 2, 3)]
    movements_df = spark.createDataFrame([*rows, (4, day(1), None, None)], schema)
    snapshots_df = spark.createDataFrame(
        [(1, True), (3, False), (4, True)], "src_seq long, opening_assumed boolean"
    )
    with configured(spark, autoBroadcastJoinThreshold=-1), measured(
        spark, tmp_path
    ) as metrics:
        assert collect_sorted(
            build_snapshot_events(movements_df, snapshots_df, "true"),
            "src_seq",
            "message",
        ) == [
            (1, "000042 :Initial stock value assumed 0"),
            (2, "Updated row"),
            (4, " :Initial stock value assumed 0"),
        ]
    assert [
        node["simpleString"].count(" ASC ")
        for node in metrics.nodes("Sort")
        if node["nodeName"] == "Sort"
    ] == [1, 1]
