"""Tests for the ML models: holdout accuracy, label leakage and determinism."""

from __future__ import annotations

import shutil
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from feedmart.learning.demand import HORIZON_DAYS, forecast_demand, forecast_item_demand
from feedmart.learning.org_match import learn_org_match
from feedmart.learning.org_type import learn_org_type
from feedmart.learning.segments import MEASURES, segment_customers
from tests.builders import (
    INPUT_TABLES,
    PHARMACY,
    configured,
    line,
    link,
    collect_sorted,
)
from tests.compare import DuckDBOracle

MODELS = [learn_org_match, learn_org_type, forecast_item_demand, segment_customers]


@pytest.fixture
def altered(larger_sample_dir, tmp_path):
    """Return a function that copies the sample tables, replacing one table with a query's result."""

    def copy_with_override(table, query):
        for name in set(INPUT_TABLES) - {table}:
            shutil.copy(Path(larger_sample_dir) / f"{name}.parquet", tmp_path)
        DuckDBOracle(larger_sample_dir).connection.execute(
            f"COPY ({query}) TO '{tmp_path / table}.parquet'"
        )
        return str(tmp_path)

    return copy_with_override


@pytest.mark.parametrize("model", MODELS)
def test_predictions_on_messy_data_are_independent_of_partitioning(
    spark, messy_dir, model
):
    predictions = collect_sorted(model(spark, messy_dir))
    with configured(
        spark, shuffle_partitions=3, adaptive_coalescePartitions_enabled=False
    ):
        assert collect_sorted(model(spark, messy_dir)) == predictions
    assert predictions


def test_org_match_beats_exact_matching_without_leaking_manual_links(
    spark, larger_sample_dir, altered
):
    suggestions = learn_org_match(spark, larger_sample_dir)
    [(test_count, suggested_count, model_correct, rule_correct)] = DuckDBOracle(
        larger_sample_dir
    ).rows(
        """SELECT count(*), count(suggested_org_id), count(*) FILTER (suggested_org_id = target_id),
            count(*) FILTER (EXISTS (
                SELECT 1 FROM directory_suggestions d
                WHERE d.directory_key = lpad(source_key, 8, '0') AND d.suggested_org_id = target_id))
        FROM answers JOIN customer_links USING (source_key) WHERE role = 'test'""",
        answers=suggestions.toArrow(),
    )
    assert test_count >= 50
    assert model_correct >= 0.75 * suggested_count
    assert model_correct > rule_correct
    assert suggestions.filter(
        "(score IS NULL) != (suggested_org_id IS NULL) OR score NOT BETWEEN 0 AND 1"
    ).isEmpty()

    relinked = "if(hold_flag = 'L' AND target_id IN (SELECT org_id FROM org), (SELECT min(org_id) FROM org), target_id)"
    relinked_dir = altered(
        "xref", f"SELECT * REPLACE ({relinked} AS target_id) FROM xref"
    )
    assert collect_sorted(learn_org_match(spark, relinked_dir)) == collect_sorted(
        suggestions
    )


def test_org_match_covers_every_held_or_manually_linked_directory_key(spark, messy_dir):
    expected = DuckDBOracle(messy_dir).rows(
        """
        SELECT * FROM (
            SELECT source_key, 'test' FROM customer_links
            WHERE hold_flag = 'L' AND target_id IN (SELECT org_id FROM org)
            UNION SELECT source_key, 'held' FROM stored_holds ANTI JOIN customer_links USING (source_key)
            WHERE target_table = 'ORG')
        WHERE lpad(source_key, 8, '0') IN (SELECT customer_key FROM customer_directory)"""
    )
    assert collect_sorted(
        learn_org_match(spark, messy_dir), "source_key", "role"
    ) == sorted(expected)


def test_org_match_suggests_nothing_without_training_links(spark, make_tables):
    entry = {"customer_key": "00000042", "name": "Oak", "postcode": "11122"}
    data_dir = make_tables(
        xref=[link("FEED", "ORG", 42, None, "H")], customer_directory=[entry]
    )
    assert collect_sorted(learn_org_match(spark, data_dir)) == [
        ("42", "held", None, None)
    ]


def test_org_match_disambiguates_misspelled_name_by_brick(spark, make_tables):
    # Each postcode has two orgs with the same name. The correct match is the second, in the directory entry's brick.
    shops = range(10, 30)
    orgs = [
        {"org_id": 2 * n + i, "short_name": "Oakwood", "brick_area_id": (99, 1)[i]}
        for n in shops
        for i in (0, 1)
    ]
    data_dir = make_tables(
        org=orgs,
        org_address=[
            {"org_id": org["org_id"], "postcode": str(org["org_id"] // 2)}
            for org in orgs
        ],
        customer_directory=[
            {
                "customer_key": f"{n:08d}",
                "name": "Oakwod",
                "postcode": str(n),
                "region": "1",
            }
            for n in shops
        ],
        xref=[
            link("FEED", "ORG", 10, None, "H"),
            *(link("FEED", "ORG", n, 2 * n + 1) for n in shops[1:]),
        ],
    )
    assert collect_sorted(
        learn_org_match(spark, data_dir), "source_key", "suggested_org_id"
    ) == [("10", 21)]


def test_org_type_beats_majority_class_without_label_leakage(
    spark, larger_sample_dir, altered
):
    predictions = learn_org_type(spark, larger_sample_dir).collect()
    expected = DuckDBOracle(larger_sample_dir).rows(
        "SELECT org_id, if(has_org, org_type, NULL), count(*) FROM street_lines WHERE org_id IS NOT NULL GROUP BY ALL"
    )
    assert {row[:3] for row in predictions} == set(expected)
    assert all(row.predicted_type and 0 <= row.confidence <= 1 for row in predictions)

    labelled = [row for row in predictions if row.known_type]
    [(_, majority_count)] = Counter(row.known_type for row in labelled).most_common(1)
    assert sum(row.predicted_type != row.known_type for row in labelled) <= 0.6 * (
        len(labelled) - majority_count
    )

    least_confident = min(labelled, key=lambda row: row.confidence)
    relabelled_dir = altered(
        "org",
        f"SELECT * REPLACE (if(org_id = {least_confident.org_id}, 'NEW', org_type) AS org_type) FROM org",
    )
    new_prediction = (
        learn_org_type(spark, relabelled_dir)
        .filter(f"org_id = {least_confident.org_id}")
        .first()
    )
    assert new_prediction.asDict() == least_confident.asDict() | {"known_type": "NEW"}


def test_org_type_prediction_requires_another_labelled_org(spark, make_tables):
    assert collect_sorted(
        learn_org_type(spark, make_tables(feed=[line()], org=[]))
    ) == [(PHARMACY, None, 1, None, None)]
    assert collect_sorted(learn_org_type(spark, make_tables(feed=[line()]))) == [
        (PHARMACY, "CP", 1, None, None)
    ]


def test_forecast_beats_last_week_and_zero_baselines_without_leakage(
    spark, larger_sample_dir, altered
):
    forecasts = forecast_item_demand(spark, larger_sample_dir)
    error_exprs = [
        f"sum(abs(double(actual_qty) - {predicted}))"
        for predicted in ("forecast_qty", "baseline_qty", 0)
    ]
    [(model_error, baseline_error, zero_error, min_forecast)] = collect_sorted(
        forecasts, *error_exprs, "min(forecast_qty)"
    )
    assert model_error <= 0.95 * min(baseline_error, zero_error)
    assert min_forecast >= 0

    is_holdout = (
        "transaction_date > (SELECT strftime(max(file_date) - 14, '%Y%m%d') FROM feed)"
    )
    inflated_dir = altered(
        "feed",
        f"SELECT * REPLACE (if({is_holdout}, qty * 3, qty)::DECIMAL(18,3) AS qty) FROM feed",
    )
    assert collect_sorted(
        forecast_item_demand(spark, inflated_dir).drop("actual_qty")
    ) == collect_sorted(forecasts.drop("actual_qty"))


def test_forecast_uses_history_older_than_a_month(spark):
    def get_mean_forecast(earlier_qty):
        rows = [
            (1, day, earlier_qty if day < -28 else 4 + 4 * (day % 2))
            for day in range(-84, 0)
        ]
        demand_df = spark.createDataFrame(
            rows, "nordic_item_number bigint, day_number int, qty int"
        )
        return (
            sum(row.forecast_qty for row in forecast_demand(demand_df, -84).collect())
            / HORIZON_DAYS
        )

    assert get_mean_forecast(4) < 5.5 < 6.5 < get_mean_forecast(8)


def test_forecast_includes_actual_demand_and_baseline(spark, sample_dir):
    expected = DuckDBOracle(sample_dir).rows("""
        WITH demand AS (SELECT nordic_item_number AS item, day, sum(qty) AS qty FROM street_lines GROUP BY ALL)
        SELECT item, report_date - back::INT AS tested,
            coalesce((SELECT qty FROM demand d WHERE d.item = i.item AND d.day = report_date - back::INT), 0),
            coalesce((SELECT qty FROM demand d WHERE d.item = i.item AND d.day = report_date - 14 - back::INT % 7), 0)
        FROM (SELECT item, min(day) AS since FROM demand GROUP BY ALL) i, file_span, range(14) days(back)
        WHERE item IS NOT NULL AND since <= report_date - 14""")
    assert collect_sorted(
        forecast_item_demand(spark, sample_dir).drop("forecast_qty")
    ) == sorted(expected)


def test_segments_have_lower_inertia_than_size_quintiles(spark, larger_sample_dir):
    rows = collect_sorted(
        segment_customers(spark, larger_sample_dir),
        "lines",
        "org_id",
        *MEASURES[1:],
        "segment",
    )
    expected = DuckDBOracle(larger_sample_dir).rows("""
        SELECT count(*), org_id, count(DISTINCT day), count(DISTINCT product_group_id), coalesce(sum(local_value), 0)
        FROM sales WHERE org_id IS NOT NULL GROUP BY org_id""")
    assert [row[:-1] for row in rows] == sorted(expected)

    log_features = np.log1p(
        np.array([(row[0], *row[2:-1]) for row in rows], float).clip(0)
    )
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    segments = np.array([row[-1] for row in rows])
    quintiles = np.arange(len(rows)) * 5 // len(rows)

    def squared_distances(labels):
        return np.stack(
            [
                ((points - points[labels == label].mean(0)) ** 2).sum(1)
                for label in range(5)
            ]
        )

    assert (squared_distances(segments).argmin(0) == segments).mean() >= 0.95
    assert (
        np.choose(segments, squared_distances(segments)).sum()
        < np.choose(quintiles, squared_distances(quintiles)).sum()
    )


def test_segmentation_handles_single_customer(spark, make_tables):
    assert collect_sorted(
        segment_customers(spark, make_tables(feed=[line(qty=-1)]))
    ) == [(PHARMACY, 1, 1, 1, -10, 0)]
