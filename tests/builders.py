"""Builders for small test tables. All names and numbers are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from feedmart.schemas import FILE_COLUMNS, REVISION_COLUMNS, SOURCE_TABLES, TABLES

INPUT_TABLES = (*SOURCE_TABLES, "delivery_line")

DISTRIBUTOR = 1
DISTRIBUTOR_ADDRESS = 11
PHARMACY = 2
CUSTOMER, ITEM, PRODUCT, GROUP = 500, 7, 70, 700
SEK, EUR = 1, 2
BRICK, DEFAULT_BRICK, COUNTRY = 1, 99, 100

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
}


def day(day_of_month: int) -> date:
    """Return the given day in March 2024."""
    return date(2024, 3, day_of_month)


def line(day_of_month: int = 1, **fields: object) -> dict:
    """Build a valid one-pack delivery line that matches all three routes. ``fields`` overrides the defaults."""
    return {
        "file_date": day(day_of_month),
        "start_tag": "TMR",
        "transaction_date": f"{day(day_of_month):%Y%m%d}",
        "nordic_item_number": ITEM,
        "principal_item_number": "NONE",
        "customer_number_1": CUSTOMER,
        "subgeoreg_1": "1",
        "document_type": "SO",
        "owner": "P",
        "currency": "SEK",
        "expiry_date": "20261231",
        "qty": 1,
        "list_price_purchase": 10,
        "list_price_sales": 12,
    } | fields


def make_raw_line(**fields: str) -> str:
    """Build a raw data line in the distributor's file format. Unspecified fields are empty."""
    return ",".join(
        ({"start_tag": "TMR"} | fields).get(name, "") for name in FILE_COLUMNS
    )


def link(
    system: str,
    target_table: str,
    key: object,
    target_id: int | None,
    flag: str = "V",
    **fields: object,
) -> dict:
    """Build a crosswalk row."""
    row = {
        "source_system": system,
        "source_table": system,
        "source_key": str(key),
        "target_table": target_table,
    }
    return row | {"target_id": target_id, "hold_flag": flag} | fields


def rule(
    document_type: str, multiplier: object, reason: str | None = None, **fields: object
) -> dict:
    """Build a translation rule for manufacturer-owned goods with the same multiplier for all flows."""
    multipliers = dict.fromkeys(
        ("stock_mult", "street_mult", "consign_mult"), multiplier
    )
    return {
        "doc_type": document_type,
        "owner": "P",
        "reason_code": reason,
        **multipliers,
    } | fields


def make_stock_snapshot(day_of_month: int, qty: object, **fields: object) -> dict:
    """Build a stock count snapshot for the default product."""
    row = {
        "facility_id": 9999,
        "product_id": PRODUCT,
        "as_at_date": day(day_of_month),
        "qty": qty,
        "source_system": "WMS",
    }
    return row | fields


def price(
    day_of_month: int, unit_price: object, status: str = "A", **fields: object
) -> dict:
    """Build a stored purchase price row for the default product."""
    row = {
        "product_id": PRODUCT,
        "effective_date": day(day_of_month),
        "unit_price": unit_price,
        "status": status,
    }
    return (
        row | {"price_type": "CIF", "currency_id": SEK, "source_system": "ERP"} | fields
    )


MASTER_DATA = {
    "xref": [
        link("FEED", "ORG", CUSTOMER, PHARMACY),
        link("ERP", "PRODUCT", f"{ITEM:06d}", PRODUCT),
        link("ERP", "PRODUCT_GROUP", f"{ITEM:06d}", GROUP),
    ],
    "product": [
        {"product_id": PRODUCT, "product_code": "AB1"},
        {"product_id": PRODUCT + 1, "product_code": "AB2"},
    ],
    "org": [
        {"org_id": DISTRIBUTOR, "business_name": "Distributor", "org_type": "WLSR"},
        {
            "org_id": PHARMACY,
            "business_name": "Oak AB",
            "short_name": "oak",
            "org_type": "CP",
            "brick_area_id": BRICK,
        },
    ],
    "org_address": [
        {
            "address_id": DISTRIBUTOR_ADDRESS,
            "org_id": DISTRIBUTOR,
            "address_type": "BILL",
        },
        {
            "address_id": 12,
            "org_id": PHARMACY,
            "address_type": "MAIN",
            "postcode": "11122",
        },
    ],
    "code_translation": [rule("SO", 1), rule("CR", -1)],
    "geo_area": [
        {"area_id": BRICK, "area_type": "BRICK", "brick_number": "001"},
        {"area_id": DEFAULT_BRICK, "area_type": "BRICK", "brick_number": "099"},
        {"area_id": COUNTRY, "area_type": "COUNTRY", "iso_code": "SE"},
    ],
    "currency": [
        {"currency_id": SEK, "currency_code": "SEK"},
        {"currency_id": EUR, "currency_code": "EUR"},
    ],
    "calendar_period": [
        {"period_type": "CALENDAR_DAYS", "start_date": day(day_of_month)}
        for day_of_month in range(1, 29)
    ],
}


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write every input table to a folder. Unspecified tables use the default master data, if any, or are empty."""
    for table in INPUT_TABLES:
        write_table(
            folder / f"{table}.parquet",
            table,
            rows.get(table, MASTER_DATA.get(table, [])),
        )
    return str(folder)


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to one Parquet file. Missing IDs default to the row number; other missing fields are null."""
    spec = TABLES[table]
    rows_with_ids = [
        {spec.id or "src_seq": row_number, "line_id": row_number} | row
        for row_number, row in enumerate(rows, 1)
    ]
    input_columns = (name for name in spec.columns if name not in REVISION_COLUMNS)
    arrays = {
        name: _to_arrow_array(
            spec.columns[name], [row.get(name) for row in rows_with_ids]
        )
        for name in input_columns
    }
    pq.write_table(pa.table(arrays), path)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=_sort_key)


@contextmanager
def configured(spark: SparkSession, **settings: object) -> Iterator[None]:
    """Temporarily override ``spark.sql`` settings. Underscores in names become dots, and None unsets a setting."""

    def apply_config(config: dict[str, object]) -> None:
        for name, value in config.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

    overrides = {
        f"spark.sql.{name.replace('_', '.')}": value for name, value in settings.items()
    }
    original_config = {name: spark.conf.get(name, None) for name in overrides}
    apply_config(overrides)
    try:
        yield
    finally:
        apply_config(original_config)


def _sort_key(value: object) -> tuple:
    return value is not None, (
        list(map(_sort_key, value)) if isinstance(value, tuple | list) else value
    )


def _to_arrow_array(sql_type: str, values: list) -> pa.Array:
    if sql_type.startswith("decimal"):
        decimals = [None if value is None else Decimal(str(value)) for value in values]
        return pa.array(
            decimals, pa.decimal128(*map(int, re.findall(r"\d+", sql_type)))
        )
    return pa.array(values, _ARROW_TYPES.get(sql_type, pa.timestamp("us", "UTC")))
