"""Tests for row-level business rules."""

from __future__ import annotations

import tomllib
from contextlib import suppress
from datetime import date
from decimal import Decimal

import pytest

from feedmart.functions import dates, keys, measures, rejects, text
from feedmart.functions.literals import literal
from feedmart.functions.routes import (
    CONSIGNMENT,
    STOCK,
    STREET,
    is_data_line,
    matches_any_route,
)
from feedmart.schemas import QTY, VALUE
from feedmart.settings import DEFAULTS, RouteRule, Settings


@pytest.fixture
def value_of(spark):
    """Return a helper that evaluates a SQL expression on a single row with the given columns."""

    def evaluate(expression, **columns):
        literals = {
            name: "string(NULL)" if value is None else literal(value)
            for name, value in columns.items()
        }
        select_list = ", ".join(
            f"{value} AS {name}" for name, value in literals.items()
        )
        return spark.sql(
            f"SELECT {expression} FROM (SELECT {select_list or 1})"
        ).first()[0]

    return evaluate


# Synthetic dates that are intentionally invalid.
@pytest.mark.parametrize(
    ("raw", "problem"),
    [
        (None, "absent"),
        ("   ", "absent"),
        ("00000000", "zero_led"),
        ("09990101", "zero_led"),
        (" 20240229", "padded"),
        ("20240229 ", "padded"),
        ("20230229", "malformed"),
        ("20241301", "malformed"),
        ("2024031 ", "malformed"),
        ("+9990101", "malformed"),
        ("-2020101", "malformed"),
        ("2.0241e7", "malformed"),
        ("20240229\n", "malformed"),
        ("2024-02-29", "malformed"),
        ("２０２４０２２９", "malformed"),
    ],
)
def test_invalid_date_parses_to_null_with_reason(value_of, raw, problem):
    assert value_of(dates.parse_date("raw"), raw=raw) is None
    assert value_of(dates.invalid_date_reason("raw"), raw=raw) == problem


def test_parse_date_matches_python_date_for_sample_years(spark):
    def to_date_or_none(number):
        with suppress(ValueError):
            return date(number // 10000, number // 100 % 100, number % 100)

    numbers = [
        year * 10000 + mmdd
        for year in (1000, 1582, 1900, 2000, 2023, 2024, 9999)
        for mmdd in range(1400)
    ]
    raw_df = spark.createDataFrame([(str(number),) for number in numbers], "raw string")
    parsed = raw_df.selectExpr("int(raw)", dates.parse_date("raw")).collect()
    assert dict(parsed) == {number: to_date_or_none(number) for number in numbers}


def test_parses_valid_date(value_of):
    assert value_of(dates.parse_date("raw"), raw="20240229") == date(2024, 2, 29)
    assert value_of(dates.invalid_date_reason("raw"), raw="20240229") is None
    assert value_of(dates.week_of("day"), day=date(2024, 3, 3)) == date(2024, 2, 26)


@pytest.mark.parametrize(
    ("number", "key"),
    [(0, "000000"), (999999, "999999"), (1234567, "1234567"), (-5, "-5")],
)
def test_item_key_is_zero_padded_without_truncation(value_of, number, key):
    assert value_of(keys.item_key("number"), number=number) == key


def test_shipment_number_is_truncated_to_ten_digits(value_of):
    assert value_of(keys.shipment_number("id"), id=123456789012) == "1234567890"
    assert value_of(keys.order_number("id"), id=123456789012) == "123456789012"


@pytest.mark.parametrize(
    "value", ["O'Brien", "a\\'b", "x' OR '1' = '1", "${env:HOME}", "Å\n\0"]
)
def test_sql_literal_round_trips_special_characters(value_of, value):
    assert value_of(literal(value)) == value


@pytest.mark.parametrize(
    ("tag", "is_data"),
    [("TMR", True), (None, True), ("", True), ("HDR", False), ("TMR ", False)],
)
def test_untagged_row_is_treated_as_data(value_of, tag, is_data):
    assert value_of(is_data_line(DEFAULTS), start_tag=tag) is is_data


@pytest.mark.parametrize(
    ("fields", "routes"),
    [
        ({}, {STOCK, STREET, CONSIGNMENT}),
        ({"qty": 0}, {STOCK, CONSIGNMENT}),
        ({"document_type": "T1", "customer_number_1": 3387}, {STOCK, CONSIGNMENT}),
        ({"document_type": "T1", "customer_number_1": 3388}, {STOCK}),
        ({"document_type": "I1", "reason_code": "W07"}, {STOCK, CONSIGNMENT}),
        ({"document_type": "ZZ", "owner": None, "reason_code": "I21"}, {CONSIGNMENT}),
        ({"document_type": "so"}, set()),
    ],
)
def test_row_can_match_multiple_routes(value_of, fields, routes):
    row = {
        "document_type": "SO",
        "owner": "P",
        "reason_code": None,
        "customer_number_1": 1,
        "qty": 1,
    } | fields
    assert {
        route
        for route in (STOCK, STREET, CONSIGNMENT)
        if value_of(matches_any_route([route], DEFAULTS), **row)
    } == routes


def test_sum_variants_differ_in_null_handling(spark):
    sum_exprs = [
        sum_fn("qty", QTY)
        for sum_fn in (measures.plain_sum, measures.total, measures.strict_sum)
    ]
    some_null, all_null = (
        tuple(
            spark.sql(
                f"SELECT {', '.join(sum_exprs)} FROM VALUES {values} AS lines(qty)"
            ).first()
        )
        for values in ("(2), (NULL)", "(int(NULL))")
    )
    assert (some_null, all_null) == ((2, 2, None), (None, 0, None))


def test_exact_add_preserves_seven_decimal_places(value_of):
    epsilon = f"CAST(0.0000001 AS {VALUE})"
    assert value_of(measures.exact_add(epsilon, epsilon)) == Decimal("0.0000002")


def test_content_digest_distinguishes_values_shifted_across_columns(value_of):
    digest_expr = text.content_digest(["a", "b"])
    rows = [("x", None), (None, "x"), ("x", "y"), ("xy", None), ('x","b":"y', None)]
    assert len({bytes(value_of(digest_expr, a=a, b=b)) for a, b in rows}) == len(rows)


@pytest.mark.parametrize(
    ("table", "status", "misses", "message"),
    [
        (
            "SALES_FACT_REJECT",
            "H",
            [("ORG", "42"), ("PRODUCT_GROUP", "000007")],
            "Missing FKs   ORG:42PRODUCT_GROUP:000007",
        ),
        ("ORDER_LINE_REJECT", "H", [("CUST_ORDER", None)], "Missing FKs  CUST_ORDER:"),
        ("LOT_REJECT", "H", [("PRODUCT", "000007")], "Missing FKs PRODUCT: 000007"),
        ("LOT_REJECT", "H", [("PRODUCT", None)], "Missing FKs PRODUCT:"),
        ("LOT_REJECT", "E", [("PRODUCT", None)], "Missing mandatory data"),
    ],
)
def test_reject_messages_preserve_whitespace(value_of, table, status, misses, message):
    missing_keys = rejects.all_missing_keys(
        *(
            rejects.missing_key_when("true", target, literal(key))
            for target, key in misses
        )
    )
    assert (
        value_of(rejects.message(literal(table), literal(status), missing_keys))
        == message
    )


def test_settings_are_read_from_toml():
    config_toml = """
        facility_id = 12
        [[street_rules]]
        document_types = ["INV"]
        needs_quantity = true
    """
    expected = Settings(
        facility_id=12, street_rules=(RouteRule(("INV",), needs_quantity=True),)
    )
    assert Settings.from_mapping(tomllib.loads(config_toml)) == expected
    with pytest.raises(TypeError):
        Settings.from_mapping({"facilty_id": 12})
