"""Tests that a load's read and shuffle volumes scale with its input rather than the stored history."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from itertools import pairwise
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from feedmart import LOTS, STOCK, STREET_SALES, rebuild_current_stock
from feedmart.domain.consignment import with_stock_links
from feedmart.domain.feed import open_feed
from feedmart.operators.merges import added
from feedmart.plans import lots
from feedmart.settings import DEFAULTS
from feedmart.sources.layout import ROW_GROUPS_PER_FILE
from tests.builders import (
    BRICK,
    GROUP,
    PHARMACY,
    PRODUCT,
    SEK,
    configured,
    day,
    line,
    collect_sorted,
)
from tests.costs import measured

ROWS_PER_FILE = 1_600
ROWS_PER_GROUP = ROWS_PER_FILE // ROW_GROUPS_PER_FILE
SMALL_FILE_SETTINGS = replace(DEFAULTS, rows_per_file=ROWS_PER_FILE)
CALENDAR = [
    {"period_type": "CALENDAR_DAYS", "start_date": day(28) - timedelta(days=offset)}
    for offset in range(800)
]


@pytest.fixture(autouse=True)
def large_tables(spark):
    """Disable automatic broadcast joins to simulate cluster-scale tables."""
    with configured(spark, autoBroadcastJoinThreshold=-1):
        yield


def seed_history(warehouse, table, count, **columns):
    """Append historical rows and run the one-time scan of their ids, as an earlier load would have."""
    history_df = warehouse.spark.range(count).selectExpr(
        *(f"{value} AS {name}" for name, value in columns.items())
    )
    with warehouse.run("TEST") as batch:
        batch.append(table, history_df).result()
        batch.last_id(table)


def make_dated_line(transaction_date: date, file_date: date | None = None, **fields):
    return line(
        file_date=file_date or transaction_date,
        transaction_date=f"{transaction_date:%Y%m%d}",
        **fields,
    )


@pytest.mark.parametrize("listed_keys", [0, 100])
def test_late_lines_do_not_shuffle_unaffected_fact_rows(
    spark, make_warehouse, tmp_path, listed_keys
):
    lines = [
        make_dated_line(day(28) - timedelta(days=days_late), day(28))
        for days_late in range(46)
    ]
    settings = replace(DEFAULTS, listed_keys=listed_keys)
    shuffle_counts = []
    for org_count in (PHARMACY + 1, 500):
        warehouse = make_warehouse(
            settings=settings, feed=lines, calendar_period=CALENDAR[:50]
        )
        keys = {
            "period_id": "1 + id % 46",
            "org_id": "id DIV 46",
            "area_id": BRICK,
            "product_group_id": GROUP,
        }
        date_expr = f"date_sub(DATE '{day(28)}', int(id % 46))"
        seed_history(
            warehouse,
            "sales_fact",
            46 * org_count,
            **keys,
            sales_date=date_expr,
            org_type="'CP'",
            currency_id=SEK,
            qty=1,
        )
        with measured(spark, tmp_path) as cost:
            STREET_SALES.run(warehouse)
        shuffle_counts.append(cost.rows_shuffled)
        assert dict(warehouse.read("sales_fact").groupBy("qty").count().collect()) == {
            1: 46 * (org_count - 1),
            2: 46,
        }
    assert shuffle_counts[1] == pytest.approx(shuffle_counts[0], abs=10)


def test_lot_load_prunes_row_groups_and_rewrites_only_changed_file(
    spark, make_warehouse, tmp_path
):
    # These codes span nearly the whole key range, so only the Bloom filters can prune row groups.
    lines = [
        line(lot="L7777", expiry_date="20300101"),
        *(line(lot=f"L{n}") for n in range(1, 16_000, 1_100)),
    ]
    warehouse = make_warehouse(settings=SMALL_FILE_SETTINGS, feed=lines)
    lot_columns = {
        "lot_id": 1,
        "product_id": PRODUCT,
        "expiry_date": "DATE '2026-12-31'",
    }
    seed_history(
        warehouse,
        "lot",
        16_000,
        lot_code="'L' || id",
        file_date=f"DATE '{day(1)}' - 7 * int(id % 4)",
        **lot_columns,
    )
    with warehouse.change() as batch:
        batch.progress[lots.BOOKMARK] = 1
    with measured(spark, tmp_path) as cost:
        LOTS.run(warehouse)
    assert 0 < cost.rows_written("lot") <= ROWS_PER_FILE
    assert (
        cost.rows_read("lot")
        <= cost.rows_written("lot") + len(lines) * ROWS_PER_GROUP + 5
    )
    assert collect_sorted(
        warehouse.read("lot", "year(expiry_date) = 2030"), "lot_code"
    ) == [("L7777",)]
    assert warehouse.read("lot").count() == 16_000


def test_late_line_in_large_file_reads_one_row_group_of_its_week(
    spark, make_warehouse, tmp_path
):
    lines = [
        make_dated_line(day(5), day(20), lot="L70"),
        *(line(20, lot=f"L{number}") for number in range(0, 2_000, 40)),
    ]
    warehouse = make_warehouse(
        settings=replace(SMALL_FILE_SETTINGS, listed_keys=10), feed=lines
    )
    snapshot_columns = {
        "facility_id": 9999,
        "as_at_date": f"date_add(DATE '{day(4)}', int(id % 5))",
        "qty": 5,
    }
    seed_history(
        warehouse, "product_stock", 10_000, product_id="id DIV 5", **snapshot_columns
    )
    seed_history(
        warehouse, "lot_stock", 10_000, lot_code="'L' || id DIV 5", **snapshot_columns
    )
    rebuild_current_stock(warehouse)
    LOTS.run(warehouse)
    with measured(spark, tmp_path) as cost:
        STOCK.run(warehouse)
    for table in ("product_stock", "lot_stock"):
        assert cost.rows_read(table) <= ROWS_PER_FILE + 3 * ROWS_PER_GROUP
        assert collect_sorted(
            warehouse.read(table, f"qty != 5 AND as_at_date < '{day(20)}'"), "qty"
        ) == [(6,)]


def test_snapshots_are_filtered_before_aggregation_when_day_has_many_lots(
    spark, make_warehouse, tmp_path
):
    lines = [line(lot=f"L{number}") for number in range(30)]
    warehouse = make_warehouse(settings=replace(DEFAULTS, listed_keys=10), feed=lines)
    LOTS.run(warehouse)
    snapshot_columns = {
        "facility_id": 9999,
        "as_at_date": f"date_add(DATE '{day(1)}', int(id % 10))",
    }
    seed_history(
        warehouse, "lot_stock", 30_000, lot_code="'L' || id DIV 10", **snapshot_columns
    )
    seed_history(
        warehouse, "product_stock", 30_000, product_id="id DIV 10", **snapshot_columns
    )
    rebuild_current_stock(warehouse)
    feed = open_feed(spark, warehouse.location, warehouse.settings)
    shipments_df = feed.tables.scratch.materialize(feed.with_product(feed.lines()))
    with measured(spark, tmp_path) as cost:
        assert (
            len(
                set(
                    collect_sorted(
                        with_stock_links(shipments_df, feed),
                        "lot_stock_id",
                        "product_stock_id",
                    )
                )
            )
            == 30
        )
    assert cost.rows(cost.nodes("BroadcastHashJoin")) <= 30 * 10 + 30
    assert cost.rows_shuffled < 500
    assert cost.rows_read("product_stock") == 0


@pytest.mark.parametrize(
    "settings", [DEFAULTS, SMALL_FILE_SETTINGS], ids=["whole weeks", "ranges"]
)
def test_single_shuffle_assigns_unique_ids_and_writes_disjoint_key_ranges(
    spark, make_warehouse, tmp_path, settings
):
    warehouse = make_warehouse(settings=settings)
    # Skew the data so that one lot has a third of the rows.
    columns = (
        "id AS facility_id",
        "IF(id % 3 = 0, 'HOT', 'L' || hash(id)) AS lot_code",
        "1 AS qty",
    )
    for start_id in (0, 9_000):
        df = spark.range(start_id, start_id + 9_000).selectExpr(
            *columns, "DATE '2024-03-03' + int(id % 2) AS as_at_date"
        )
        with measured(spark, tmp_path) as cost, warehouse.run("TEST") as batch:
            written_df = batch.merge("lot_stock", df, added("qty")).result()
        assert start_id or [
            len(cost.nodes("Exchange", write)) for write in cost.writes("lot_stock")
        ] == [1]
    id_stats = (
        warehouse.read("lot_stock")
        .selectExpr("count(DISTINCT lot_stock_id)", "max(lot_stock_id)")
        .first()
    )
    assert id_stats[0] == 18_000 and id_stats[1] < 1.5 * 18_000

    files = [
        pq.ParquetFile(unquote(urlparse(file).path)).read().to_pylist()
        for file in written_df.inputFiles()
    ]
    ranges = sorted(
        [(row["as_at_date"], row["lot_code"], row["facility_id"]) for row in file]
        for file in files
    )
    assert all(
        low < high for low, high in pairwise(key for keys in ranges for key in keys)
    )
    assert max(map(len, files)) <= settings.rows_per_file
