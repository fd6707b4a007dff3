"""Tests that the ordered scan of a product's prices sees each daily boundary point exactly once."""

from __future__ import annotations

from feedmart.domain.prices import select_boundary_points
from tests.builders import day, collect_sorted


def test_point_in_both_first_two_and_last_two_is_not_duplicated(spark):
    seqs_by_day = {1: [10], 2: [20, 21, 22], 3: [30, 31, 32, 33, 34, 35]}
    rows = [
        (1, day(9), day(day_number), 1, seq)
        for day_number, seqs in seqs_by_day.items()
        for seq in seqs
    ]
    points_df = spark.createDataFrame(
        rows, "product_id long, run_date date, day date, currency_id long, src_seq long"
    )
    assert collect_sorted(select_boundary_points(points_df), "src_seq") == [
        (seq,) for seq in (10, 20, 21, 22, 30, 31, 34, 35)
    ]
