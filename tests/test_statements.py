"""Tests comparing each query with its DuckDB reference SQL on the sample and messy datasets."""

from __future__ import annotations

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from feedmart import catalog
from feedmart.statements import load_statement, statement_path
from tests.compare import DuckDBOracle

QUERIES = {
    name: query
    for name, query in catalog.discover_queries().items()
    if statement_path(query).exists()
}
DATA_FIXTURES = ("sample_dir", "messy_dir")

# Columns that hold or derive from generated ids, each with an invariant checked over the whole result.
UNUSED_LOT_IDS_CHECK = """count(DISTINCT {0}) = count({0})
    AND min({0}) > (SELECT max(target_id) FROM xref WHERE target_table = 'LOT')"""
ORDER_ID_CHECKS = {
    "order_id": "count(DISTINCT order_id) = count(*) AND min(order_id) > 0 AND max(order_id) < 1e10",
    "order_number": "bool_and(order_number IS NOT DISTINCT FROM order_id::VARCHAR)",
    "order_line_id": """count(DISTINCT order_line_id) = count(order_line_id)
        AND count(order_line_id) = (SELECT count(*) FROM consignment_lines WHERE line_status = 'OK')""",
    "line_number": "bool_and(line_number IS NOT DISTINCT FROM order_line_id)",
}
GENERATED_COLUMN_CHECKS = {
    "load_lots": {
        "new_lot_id": UNUSED_LOT_IDS_CHECK.format("new_lot_id")
        + " AND count(new_lot_id) = countif(outcome = 'new')",
    },
    "xref_register": {"target_id": UNUSED_LOT_IDS_CHECK.format("target_id")},
    "stock_movement_ledger": {
        "movement_id": "count(DISTINCT movement_id) = count(*)",
        "snapshot_id": "count(snapshot_id) = count(*)",
    },
    "surrogate_keys": {
        "product_stock_id": "count(DISTINCT product_stock_id) = count(*) AND bool_and(product_stock_id = stored_id)"
    },
    "consignment_orders": ORDER_ID_CHECKS,
    "document_numbers": ORDER_ID_CHECKS
    | {"shipment_number": "bool_and(shipment_number = order_number)"},
    "consignment_shipments": {
        "shipment_number": "count(DISTINCT shipment_number) = count(*)",
        "snapshot_id": "bool_and((snapshot_id IS NULL) = (stock_link = 'none'))",
    },
    "movement_ledger": {
        "product_stock_id": "bool_and((product_stock_id IS NULL) = (level = 'lot'))",
        "lot_stock_id": "count(DISTINCT lot_stock_id) = countif(level = 'lot')",
    },
    "link_inventory": {
        "lot_id": "bool_and((lot_id IS NULL) = (lot_code IS NULL))",
        "lot_stock_id": "count(lot_stock_id) = count(snapshot_lot_code) AND count(lot_stock_id) > 0",
        "product_stock_id": "count(product_stock_id) = count(snapshot_product_id)",
    },
    "merge_lot_stock": {
        "lot_stock_id": "count(DISTINCT lot_stock_id) = count(*)",
        "stored_id": "bool_and(stored_id IS NOT DISTINCT FROM if(change = 'updated', lot_stock_id, NULL))",
    },
}

# Matches Cartesian and nested loop joins, Python UDFs, and single-partition windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|Window .*\n.*Sort .*\n.*SinglePartition"
)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Map each selected case to a future of its result and the physical plans of the query and all its writes.

    Small queries mostly wait, so several run concurrently. The job description attributes each write to its case.
    """
    plans = defaultdict(list)

    def record_plan(df):
        plans[spark.sparkContext.getLocalProperty("spark.job.description")].append(
            get_physical_plan(df)
        )

    def with_plan_recording(write):
        def wrapper(writer, *args, **kwargs):
            record_plan(writer._df)
            return write(writer, *args, **kwargs)

        return wrapper

    def run_query(name, data_dir):
        spark.sparkContext.setJobDescription(f"{name} {data_dir}")
        record_plan(result := QUERIES[name](spark, data_dir))
        return result.toArrow(), "\n".join(plans.pop(f"{name} {data_dir}"))

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    executor = ThreadPoolExecutor(6)
    with pytest.MonkeyPatch.context() as patch:
        for method in ("save", "parquet"):
            patch.setattr(
                DataFrameWriter,
                method,
                with_plan_recording(getattr(DataFrameWriter, method)),
            )
        yield {
            (case["name"], case["data"]): executor.submit(
                run_query, case["name"], request.getfixturevalue(case["data"])
            )
            for case in selected_cases
        }
        executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", DATA_FIXTURES)
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql_and_has_scalable_plan(
    outcomes, request, name, data
):
    result, plan = outcomes[name, data].result()
    oracle = DuckDBOracle(request.getfixturevalue(data))
    column_checks = GENERATED_COLUMN_CHECKS.get(name, {})
    oracle.assert_matches(result, load_statement(QUERIES[name]), tuple(column_checks))
    for invariant in column_checks.values():
        assert oracle.rows(f"SELECT {invariant} FROM result", result=result) == [
            (True,)
        ], invariant
    assert result.num_rows or data != "messy_dir"
    assert not UNSCALABLE_PLAN_PATTERN.search(plan)
    assert name != "load_stock" or "Window" in plan
