"""Tests for warehouse commits, audit rows, merges and maintenance."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from feedmart import Warehouse
from feedmart.errors import FeedmartError, WarehouseError
from feedmart.operators.merges import added
from feedmart.sources.files import Folder
from feedmart.sources.scratch import ScratchDir, get_checkpoint_folder
from tests.builders import price, collect_sorted, make_stock_snapshot


def make_lot_days_df(spark, *dates):
    rows = [(9999, "L001", as_at_date, 1) for as_at_date in dates]
    return spark.createDataFrame(
        rows, "facility_id bigint, lot_code string, as_at_date date, qty int"
    )


def add_lot_days(warehouse, *dates):
    with warehouse.run("TEST") as batch:
        batch.merge(
            "lot_stock", make_lot_days_df(warehouse.spark, *dates), added("qty")
        )
    return batch.batch_id


def test_batch_ids_continue_from_max_in_initial_tables(make_warehouse):
    warehouse = make_warehouse(
        item_price=[price(1, 10, batch_id=40)],
        product_stock=[make_stock_snapshot(1, 5, batch_id=41)],
    )
    assert add_lot_days(warehouse) == 42


def test_merge_rewrites_only_week_partitions_with_updated_rows(make_warehouse):
    warehouse = make_warehouse()
    january = date(2024, 1, 5)
    february = date(2024, 2, 5)
    first_batch_id = add_lot_days(warehouse, january, february, date(2024, 2, 6))
    before = warehouse.tables()
    second_batch_id = add_lot_days(warehouse, february, date(2024, 1, 4))

    def get_segment_paths(tables, week):
        return {
            segment.path
            for segment in tables.segments["lot_stock"]
            if segment.partition == week
        }

    assert (
        set()
        < get_segment_paths(before, "2024-01-01")
        < get_segment_paths(warehouse.tables(), "2024-01-01")
    )
    assert get_segment_paths(before, "2024-02-05").isdisjoint(
        get_segment_paths(warehouse.tables(), "2024-02-05")
    )
    assert collect_sorted(
        warehouse.read("lot_stock"), "as_at_date", "qty", "batch_id", "updated_batch_id"
    ) == [
        (date(2024, 1, 4), 1, second_batch_id, second_batch_id),
        (january, 1, first_batch_id, first_batch_id),
        (february, 2, first_batch_id, second_batch_id),
        (date(2024, 2, 6), 1, first_batch_id, first_batch_id),
    ]
    old_ids, new_ids = (
        collect_sorted(view.read("lot_stock"), "as_at_date", "lot_stock_id")
        for view in (before, warehouse)
    )
    assert new_ids[1:] == old_ids
    assert new_ids[0][1] > max(row_id for _, row_id in old_ids)


def test_merge_fails_on_table_with_uncommitted_writes(spark, make_warehouse):
    with pytest.raises(WarehouseError, match="open writes"), make_warehouse().run(
        "TEST"
    ) as batch:
        for _ in range(2):
            batch.merge(
                "lot_stock", make_lot_days_df(spark, date(2024, 1, 1)), added("qty")
            )


def test_creating_existing_warehouse_or_reading_missing_warehouse_fails(
    spark, make_warehouse, make_tables, tmp_path
):
    with pytest.raises(WarehouseError):
        Warehouse.create(spark, make_warehouse().location, make_tables())
    with pytest.raises(WarehouseError, match="no warehouse"):
        Warehouse(spark, str(tmp_path)).tables()


def test_writes_to_branch_do_not_modify_origin(make_warehouse):
    origin = make_warehouse()
    add_lot_days(origin, date(2024, 1, 1))
    branch = make_warehouse(origin.location)
    add_lot_days(branch, date(2024, 1, 1))
    assert (
        collect_sorted(origin.read("lot_stock"), "qty"),
        collect_sorted(branch.read("lot_stock"), "qty"),
    ) == ([(1,)], [(2,)])


def test_scratch_dir_is_under_checkpoint_dir_and_removed_on_exit(spark):
    with ScratchDir(spark) as scratch:
        output_path = Path(
            urlparse(scratch.materialize(spark.range(1)).inputFiles()[0]).path
        )
        assert output_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not output_path.exists()


def test_non_temporary_folder_is_never_removed(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    folder = Folder(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        folder.create_temporary("theirs")
    folder.remove_temporary("theirs")
    assert (tmp_path / "theirs").exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(FeedmartError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
