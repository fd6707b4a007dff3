"""Master data lookups: calendar, territories, currencies and organisations.

When several rows match, the lowest id is used, so lookups never fan out or depend on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedmart.functions.keys import brick_number
from feedmart.functions.literals import id_literal, literal
from feedmart.operators.frames import aggregate, with_columns, lowest, project
from feedmart.operators.lookups import lookup_join
from feedmart.sources.tables import Tables


def distributor(tables: Tables) -> int | None:
    """Return the distributor's organisation id."""
    return lowest(
        tables.scan("org").filter(
            f"business_name = {literal(tables.settings.distributor_name)}"
        ),
        "org_id",
    )


def get_first_address_id(tables: Tables, org_id: int | None) -> int | None:
    """Return an organisation's lowest address id, regardless of address type."""
    return lowest(
        tables.scan("org_address").filter(f"org_id = {id_literal(org_id)}"),
        "address_id",
    )


def country_area(tables: Tables) -> int | None:
    """Return the area id of the country for which purchase prices are recorded."""
    country_filter = (
        f"area_type = 'COUNTRY' AND iso_code = {literal(tables.settings.price_country)}"
    )
    return lowest(tables.scan("geo_area").filter(country_filter), "area_id")


def default_area(tables: Tables) -> int | None:
    """Return the fallback area id for sales with an unknown territory."""
    return lowest(
        tables.scan("geo_area").filter(
            f"brick_number = {literal(tables.settings.default_brick)}"
        ),
        "area_id",
    )


def default_currency(tables: Tables) -> int | None:
    """Return the fallback currency id for lines with an unknown currency."""
    code = literal(tables.settings.default_currency)
    return lowest(
        tables.scan("currency").filter(f"currency_code = {code}"), "currency_id"
    )


def with_period(df: DataFrame, tables: Tables) -> DataFrame:
    """Add the ``period_id`` for ``day``; null if the date is not in the calendar."""
    calendar_days = tables.read("calendar_period", "period_type = 'CALENDAR_DAYS'")
    return lookup_join(
        df,
        aggregate(calendar_days, ["start_date AS day"], period_id="min(period_id)"),
        ["day"],
    )


def with_area(df: DataFrame, tables: Tables, default_id: int | None) -> DataFrame:
    """Add ``area_id`` and ``area_defaulted`` by looking up ``subgeoreg_1`` across all area types."""
    areas = aggregate(tables.read("geo_area"), ["brick_number"], area_id="min(area_id)")
    joined = lookup_join(
        with_columns(df, brick_number=brick_number("subgeoreg_1")),
        areas,
        ["brick_number"],
    )
    return _fill_default_id(joined, "area", default_id)


def get_currency_lookup(tables: Tables) -> DataFrame:
    """Return the ``currency_id`` for each ``currency`` code."""
    return aggregate(
        tables.read("currency"),
        ["currency_code AS currency"],
        currency_id="min(currency_id)",
    )


def with_currency(df: DataFrame, tables: Tables, default_id: int | None) -> DataFrame:
    """Add ``currency_id`` and ``currency_defaulted`` by looking up ``currency``."""
    return _fill_default_id(
        lookup_join(df, get_currency_lookup(tables), ["currency"]),
        "currency",
        default_id,
    )


def with_org_type(df: DataFrame, tables: Tables) -> DataFrame:
    """Add ``org_type`` and ``org_type_defaulted``. The default applies to a missing organisation, not a null type."""
    joined = lookup_join(
        df,
        project(tables.read("org"), "org_id", "org_type", org_type_defaulted="false"),
        ["org_id"],
    )
    return with_columns(
        joined,
        org_type=f"IF(org_type_defaulted IS NULL, {literal(tables.settings.default_org_type)}, org_type)",
        org_type_defaulted="org_type_defaulted IS NULL",
    )


def _fill_default_id(df: DataFrame, prefix: str, default_id: int | None) -> DataFrame:
    id_col = f"{prefix}_id"
    return with_columns(
        df,
        **{
            id_col: f"coalesce({id_col}, {id_literal(default_id)})",
            f"{prefix}_defaulted": f"{id_col} IS NULL",
        },
    )
