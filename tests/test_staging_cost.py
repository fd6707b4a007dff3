"""Tests that staging joins full-width lines to their rules at scan time, with no extra projection for cleansing."""

from __future__ import annotations

from feedmart.domain.feed import Feed
from feedmart.domain.translation import translate
from feedmart.functions.routes import STOCK
from feedmart.plans.staging import stage
from tests.builders import line, collect_sorted, rule
from tests.costs import measured


def test_rule_join_skips_projection_and_matches_cleansing_first(
    spark, make_warehouse, tmp_path
):
    lines = [
        line(reason_code=reason, lot="", net_value=4)
        for reason in (None, "", "R1", "R2", " ")
    ]
    rules = [
        rule("SO", 2, ""),
        rule("SO", 5),
        rule("SO", 3, "R1"),
        rule("SO", None, "R2"),
    ]
    warehouse = make_warehouse(
        feed=[*lines, line(transaction_date="")], code_translation=rules
    )
    with measured(spark, tmp_path) as cost, warehouse.change() as batch:
        stage(batch, feed := Feed.of(batch.tables.scan("feed"), batch.tables), STOCK)
    staged_df = warehouse.read("staged_stock")
    assert collect_sorted(staged_df, "src_seq", "qty") == [
        (1, 2),
        (2, 2),
        (3, 3),
        (4, None),
        (5, 1),
        (6, 2),
    ]
    expected_df = translate(
        feed.lines(STOCK, all_columns=True), feed.tables, STOCK.multiplier
    )
    assert collect_sorted(staged_df) == collect_sorted(expected_df, *staged_df.columns)

    (write,) = cost.writes("staged_stock")
    (join_node,) = cost.nodes("BroadcastHashJoin", write)
    assert not cost.nodes("Project", join_node["children"][0])
