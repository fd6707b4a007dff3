"""Compare Spark results against DuckDB reference queries."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from feedmart.statements import prepend_ctes
from tests.builders import INPUT_TABLES


class DuckDBOracle:
    """An in-process DuckDB database with a view for each input table in a directory."""

    def __init__(self, data_dir: str | Path):
        self.connection = duckdb.connect()
        for table in INPUT_TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            self.connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{file_pattern}'"
            )

    def rows(self, query: str, **results: pa.Table) -> list[tuple]:
        """Run a query and return its rows. It can reference the shared CTEs and the given results by name."""
        for name, table in results.items():
            self.connection.register(name, table)
        return self.connection.execute(prepend_ctes(query)).fetchall()

    def assert_matches(
        self,
        result: DataFrame | pa.Table,
        query: str,
        ignored_columns: tuple[str, ...] = (),
    ) -> None:
        """Assert that the result, excluding ``ignored_columns``, has the same schema and rows as the query."""
        actual = (
            result.toArrow() if isinstance(result, DataFrame) else result
        ).drop_columns(list(ignored_columns))
        expected = self.connection.sql(query).to_arrow_table()
        assert _get_schema(actual) == _get_schema(expected)
        actual_rows = _to_row_multiset(actual)
        expected_rows = _to_row_multiset(expected)
        extra_rows = list(actual_rows - expected_rows)
        missing_rows = list(expected_rows - actual_rows)
        message = f"{len(extra_rows)} surplus, as {extra_rows[:3]}; {len(missing_rows)} lacking, as {missing_rows[:3]}"
        assert not extra_rows and not missing_rows, message


def _get_schema(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _to_row_multiset(table: pa.Table) -> Counter:
    columns = [column.to_pylist() for column in table.columns]
    return Counter(
        tuple(map(_normalize_value, row)) for row in zip(*columns, strict=True)
    )


def _normalize_value(value: object) -> object:
    """Format floats to ten significant digits, scaling by pi first so short decimals avoid rounding boundaries."""
    return f"{value * math.pi + 0.0:.9e}" if isinstance(value, float) else value
