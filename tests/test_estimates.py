"""Validate the approximate reports against exact results."""

from __future__ import annotations

from decimal import Decimal
from random import Random

import pytest

from feedmart.reports.estimates import (
    QUANTILES,
    approx_buying_customers,
    approx_heavy_keys,
    approx_line_value_quantiles,
)
from tests.builders import line, collect_sorted, write_tables
from tests.compare import DuckDBOracle


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a skewed feed whose cardinality exceeds sketch capacity, with a third of the rows on one item."""
    rng = Random(1)
    feed = [
        line(
            nordic_item_number=rng.choice([7, rng.randrange(60), rng.randrange(3000)]),
            customer_number_1=rng.choice(
                [*rng.sample(range(30_000), 9), rng.randrange(25)]
            ),
            lot=f"L{int(rng.paretovariate(0.3))}",
            qty=rng.randint(-5, 9000),
        )
        for _ in range(40_000)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), feed=feed)


@pytest.fixture(params=["messy_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_customer_counts_are_within_five_percent(spark, data_dir):
    exact = DuckDBOracle(data_dir).rows("""
        SELECT ['item_month', 'item', 'month', 'total'][grouping(nordic_item_number, month) + 1],
            nordic_item_number, month, count(DISTINCT customer_number_1)
        FROM (SELECT *, date_trunc('month', day)::DATE AS month FROM data_lines)
        WHERE is_street AND day IS NOT NULL AND nordic_item_number IS NOT NULL AND customer_number_1 IS NOT NULL
        GROUP BY CUBE (nordic_item_number, month)""")
    estimated = {
        row[:3]: row[3]
        for row in collect_sorted(approx_buying_customers(spark, data_dir))
    }
    assert estimated.keys() == {row[:3] for row in exact}
    assert all(abs(estimated[row[:3]] - row[3]) <= 0.05 * row[3] for row in exact)


def test_persisting_sketches_is_idempotent(spark, messy_dir, tmp_path):
    first, second = (
        collect_sorted(
            approx_buying_customers(spark, messy_dir, sketch_dir=str(tmp_path))
        )
        for _ in range(2)
    )
    assert first == second


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    values_by_item = dict(
        DuckDBOracle(data_dir).rows(
            """
            SELECT nordic_item_number, list(local_value ORDER BY local_value) FROM staged_lines
            WHERE flow = 'SSAL' AND nordic_item_number IS NOT NULL AND local_value IS NOT NULL GROUP BY ALL"""
        )
    )
    estimates = approx_line_value_quantiles(spark, data_dir).collect()
    assert sorted(row.nordic_item_number for row in estimates) == sorted(values_by_item)
    for row in estimates:
        item_values = values_by_item[row.nordic_item_number]
        assert row.lines == len(item_values)
        for name, quantile in QUANTILES.items():
            ranks = [
                rank for rank, value in enumerate(item_values, 1) if value == row[name]
            ]
            assert any(
                abs(rank - quantile * len(item_values)) <= 0.005 * len(item_values) + 1
                for rank in ranks
            )


def test_quantiles_preserve_decimals_beyond_double_precision(spark, make_tables):
    qty = Decimal("123456789.123")
    unit_price = Decimal("987654321.9876")
    estimates_df = approx_line_value_quantiles(
        spark, make_tables(feed=[line(qty=qty, list_price_purchase=unit_price)])
    )
    assert collect_sorted(estimates_df, *QUANTILES) == [(qty * unit_price,) * 3]


def test_heavy_hitters_match_exact_counts(spark, data_dir):
    exact = DuckDBOracle(data_dir).rows(
        """
        SELECT kind, key_value, count(*) FROM (
            SELECT unnest(['item', 'customer', 'lot']) AS kind, unnest([item_key, customer_key, lot]) AS key_value
            FROM data_lines)
        WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) >= 0.004 * (SELECT count(*) FROM data_lines)"""
    )
    assert collect_sorted(approx_heavy_keys(spark, data_dir)) == sorted(exact)
