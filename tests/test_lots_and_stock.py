"""Tests for the lot and stock flows, using worked examples and a row-by-row reference implementation."""

from __future__ import annotations

from datetime import date
from random import Random

from feedmart import LOTS, STOCK
from feedmart.domain.feed import filter_by_file_date
from feedmart.jobs.stock import stock_movement_ledger
from tests.builders import (
    MASTER_DATA,
    PRODUCT,
    day,
    line,
    link,
    collect_sorted,
    make_stock_snapshot,
)


def read_balances(warehouse, *columns):
    return collect_sorted(
        warehouse.read("product_stock"), *columns, "day(as_at_date)", "qty"
    )


def test_invalid_first_line_rejects_lot_and_only_missing_product_is_held(
    make_warehouse,
):
    feed = [
        line(lot="BAD", expiry_date="00000000", nordic_item_number=8),
        line(lot="BAD"),
        line(lot="LOST", nordic_item_number=9),
        line(lot="OK", nordic_item_number=9, principal_item_number="AB2"),
        line(lot="-"),
    ]
    warehouse = make_warehouse(
        feed=feed, xref=[*MASTER_DATA["xref"], link("PLANT", "LOT", "P1", 900)]
    )
    batch_id = LOTS.run(warehouse)

    [(lot_id, *lot)] = collect_sorted(
        warehouse.read("lot"),
        "lot_id",
        "lot_code",
        "product_id",
        "purchased_flag",
        "batch_id",
    )
    assert lot_id > 900
    assert lot == ["OK", PRODUCT + 1, 0, batch_id]
    new_xref_df = warehouse.read("xref", "xref_id > 4")
    assert collect_sorted(
        new_xref_df, "source_key", "target_table", "target_id", "hold_flag", "log_table"
    ) == [
        ("000009", "PRODUCT", None, "H", "LOT_REJECT"),
        ("OK", "LOT", lot_id, "V", None),
    ]
    assert new_xref_df.filter("created_at IS NULL OR created_by IS NULL").isEmpty()
    rejects_df = warehouse.read("lot_reject").join(
        warehouse.read("reject_message"), "reject_id"
    )
    assert collect_sorted(rejects_df, "lot_code", "lot_id", "message_type") == [
        ("BAD", None, "N"),
        ("LOST", None, "H"),
    ]


def test_existing_lot_keeps_id_on_update_and_confirms_other_systems_xrefs(
    make_warehouse,
):
    feed = [
        line(1, lot="L1"),
        line(2, lot="L1", expiry_date="20270101"),
        line(3, lot="L1", expiry_date=None),
    ]
    links = [
        link("FEED", "LOT", "L1", 5, "L"),
        link("PLANT", "LOT", "P1", 5, "H"),
        link("CRM", "ORG", "C1", 5, "H"),
    ]
    warehouse = make_warehouse(feed=feed, xref=[*MASTER_DATA["xref"], *links])
    batch_ids = [
        LOTS.run(warehouse, filter_by_file_date(warehouse.read("feed"), day(n), day(n)))
        for n in (1, 2, 3)
    ]

    assert collect_sorted(
        warehouse.read("lot"), "lot_id", "expiry_date", "batch_id"
    ) == [(5, date(2027, 1, 1), batch_ids[0])]
    flags = collect_sorted(
        warehouse.read("xref", "target_id = 5"), "source_key", "hold_flag"
    )
    assert flags == [("C1", "H"), ("L1", "V"), ("P1", "V")]
    assert warehouse.read("lot_reject").isEmpty()


def test_backdated_movement_overwrites_its_snapshot_and_is_not_carried_forward(
    make_warehouse,
):
    feed = [line(1, qty=5), line(1, qty=7), line(3, qty=1), line(4, qty=-2)]
    warehouse = make_warehouse(
        feed=feed,
        product_stock=[
            make_stock_snapshot(3, 100),
            make_stock_snapshot(9, 1, facility_id=1),
        ],
    )
    STOCK.run(warehouse)
    assert read_balances(warehouse, "source_system") == [
        ("FEED", 1, 107),
        ("FEED", 4, 99),
        ("WMS", 3, 101),
        ("WMS", 9, 1),
    ]


def test_every_movement_references_the_unique_snapshot_for_its_day(spark, messy_dir):
    ledger = stock_movement_ledger(spark, messy_dir).collect()
    stored = (
        spark.read.parquet(f"{messy_dir}/product_stock.parquet")
        .filter("facility_id = 9999")
        .collect()
    )
    stored_ids = {
        ("product", row.product_id, None, row.as_at_date): row.product_stock_id
        for row in stored
    }

    assert len({row.movement_id for row in ledger}) == len(ledger)
    references = {
        ((row.level, row.product_id, row.lot_code, row.movement_date), row.snapshot_id)
        for row in ledger
    }
    assert (
        len(references)
        == len(dict(references))
        == len({(key[0], snapshot_id) for key, snapshot_id in references})
    )
    assert all(
        snapshot_id is not None and snapshot_id == stored_ids.get(key, snapshot_id)
        for key, snapshot_id in references
    )
    assert stored_ids.keys() & dict(references).keys()


def test_backfill_in_two_date_ranges_matches_row_by_row_load(make_warehouse):
    rng, items = Random(1), range(2, 62)
    feed = [
        line(rng.randint(1, 9), file_date=day(rng.randint(1, 5)), src_seq=seq)
        | {"nordic_item_number": rng.choice(items), "qty": rng.choice([-3, 1, 20])}
        for seq in range(400)
    ]
    stored = [
        make_stock_snapshot(n, 100 * n, product_id=product)
        for product in range(1, 20)
        for n in rng.sample(range(1, 8), 2)
    ]
    xref = [link("ERP", "PRODUCT", f"{item:06d}", item // 2) for item in items]
    warehouse = make_warehouse(feed=feed, product_stock=stored, xref=xref)
    for start_date, end_date in ((None, day(2)), (day(3), None)):
        STOCK.run(
            warehouse,
            filter_by_file_date(warehouse.tables().scan("feed"), start_date, end_date),
            file_by_file=True,
        )

    balances = {
        (row["product_id"], row["as_at_date"].day): row["qty"] for row in stored
    }
    for movement in sorted(
        feed,
        key=lambda row: (
            row["file_date"],
            row["transaction_date"],
            row["nordic_item_number"],
        ),
    ):
        product = movement["nordic_item_number"] // 2
        latest_key = max((key for key in balances if key[0] == product), default=None)
        balances[product, int(movement["transaction_date"][6:])] = (
            balances.get(latest_key, 0) + movement["qty"]
        )
    assert read_balances(warehouse, "product_id") == sorted(
        (*key, qty) for key, qty in balances.items()
    )
