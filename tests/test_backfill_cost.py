"""Test that a backfill materializes only the columns its flows read."""

from __future__ import annotations

from feedmart.domain.feed import Feed
from feedmart.functions.routes import STOCK
from feedmart.plans.staging import stage
from tests.builders import line, collect_sorted, rule


def test_invoice_amounts_are_written_only_to_staging_table(spark, make_warehouse):
    feed_rows = [line(day_number, qty=day_number, net_value=5) for day_number in (1, 2)]
    warehouse = make_warehouse(feed=feed_rows, code_translation=[rule("SO", -1)])
    with warehouse.change() as batch:
        feed = Feed.of(batch.tables.scan("feed"), batch.tables, file_by_file=True)
        staged_df = stage(batch, feed, STOCK).staged(STOCK)
        assert collect_sorted(staged_df, "qty") == [(-2,), (-1,)]
        assert not {"gross_value", "discount", "net_value"} & set(
            spark.read.parquet(*staged_df.inputFiles()).columns
        )
    assert collect_sorted(warehouse.read("staged_stock"), "qty", "net_value") == [
        (-2, -5)
    ]
