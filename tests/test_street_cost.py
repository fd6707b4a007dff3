"""Street sales lookups run without copying rows at each join."""

from __future__ import annotations

from feedmart.plans.street_sales import run_street_sales
from tests.builders import configured, line, collect_sorted
from tests.costs import measured


def test_street_lookups_use_whole_stage_codegen_and_staged_lines_are_cleansed(
    spark, make_warehouse, tmp_path
):
    warehouse = make_warehouse(
        feed=[
            line(),
            line(customer_number_1=42, ean_code="", currency="", warehouse="W1"),
        ]
    )
    with configured(spark, codegen_hugeMethodLimit=8_000), measured(
        spark, tmp_path
    ) as metrics:
        run_street_sales(warehouse)
    (write,) = metrics.writes("staged_street")
    (duration_metric,) = metrics.nodes("WholeStageCodegen", write)[0]["metrics"]
    assert duration_metric["accumulatorId"] in metrics.totals
    assert (
        len(
            [
                node
                for node in metrics.nodes("Sort", write)
                if "portion" in node["simpleString"]
            ]
        )
        == 1
    )
    staged_df = warehouse.tables().scan("staged_street")
    assert collect_sorted(
        staged_df, "src_seq", "ean_code", "currency", "warehouse"
    ) == [(2, None, None, "W1")]
