"""Street sales: the distributor's sales to pharmacies, hospitals and other end customers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedmart.domain import crosswalk, masters
from feedmart.domain.feed import Feed
from feedmart.functions.keys import customer_key, item_key
from feedmart.functions.literals import id_literal, literal
from feedmart.functions.measures import EURO_VALUE, LOCAL_VALUE, exact_add, strict_sum
from feedmart.functions.rejects import all_missing_keys, missing_key_when
from feedmart.functions.routes import STREET
from feedmart.operators.frames import aggregate, with_columns, project
from feedmart.operators.lookups import lookup_join
from feedmart.operators.merges import added
from feedmart.schemas import QTY, TABLES, VALUE
from feedmart.settings import Settings
from feedmart.sources.tables import Tables

FACT_KEYS = ("period_id", "area_id", "org_id", "currency_id", "product_group_id")
FACT_MEASURES = {
    "qty": QTY,
    "local_value": VALUE,
    "euro_value": VALUE,
    "lines": "bigint",
    "replayed_lines": "bigint",
}
FACT_UPDATES = added(*FACT_MEASURES)
FACT_SUMS = {
    name: strict_sum(name, data_type) for name, data_type in FACT_MEASURES.items()
}

IS_SALE = (
    "period_id IS NOT NULL AND customer_link IS NOT NULL AND group_link IS NOT NULL"
)

# Missing keys for a line that has a period. Both are reported so that stewards can resolve them in one pass.
MISSING_KEYS = all_missing_keys(
    missing_key_when(
        "waits_for IN ('customer', 'both')", "ORG", customer_key("customer_number_1")
    ),
    missing_key_when(
        "waits_for IN ('group', 'both')",
        "PRODUCT_GROUP",
        item_key("nordic_item_number"),
    ),
)


@dataclass(frozen=True)
class Seller:
    """The distributor's organisation id and sales defaults. Each id is None if its master data row is missing."""

    org_id: int | None
    default_area_id: int | None
    default_currency_id: int | None

    @classmethod
    def find(cls, tables: Tables) -> Seller:
        """Look up the distributor, default area and default currency in the master data."""
        return cls(
            masters.distributor(tables),
            masters.default_area(tables),
            masters.default_currency(tables),
        )


def with_required_keys(lines: DataFrame, tables: Tables) -> DataFrame:
    """Add the required period, organisation and product group keys, and record failed lookups in ``waits_for``.

    ``waits_for`` is period, customer, group or both, or null for a valid sale. A link counts even if its target is null.
    """
    linked_lines = crosswalk.with_product_group_link(
        crosswalk.with_customer_link(masters.with_period(lines, tables), tables), tables
    )
    failed_lookup = """CASE
        WHEN period_id IS NULL THEN 'period'
        WHEN customer_link IS NULL THEN IF(group_link IS NULL, 'both', 'customer')
        WHEN group_link IS NULL THEN 'group'
    END"""
    return with_columns(linked_lines, waits_for=failed_lookup)


def with_fact_keys(lines: DataFrame, tables: Tables, seller: Seller) -> DataFrame:
    """Add all sales fact keys: the required keys, plus territory and currency, which fall back to defaults."""
    lines_with_area = masters.with_area(lines, tables, seller.default_area_id)
    return with_required_keys(
        masters.with_currency(lines_with_area, tables, seller.default_currency_id),
        tables,
    )


def get_valid_sales(feed: Feed) -> DataFrame:
    """Return the feed's valid street sales lines with their ``local_value``."""
    return with_columns(
        with_required_keys(feed.staged(STREET), feed.tables).filter(IS_SALE),
        local_value=LOCAL_VALUE,
    )


def aggregate_sales_facts(
    sales: DataFrame,
    tables: Tables,
    provider_id: int | None,
    replayed: bool = False,
    per_file: bool = False,
) -> DataFrame:
    """Aggregate keyed sales to the fact grain, optionally per file. A sum is null if any input is null."""
    totals = aggregate(
        sales,
        ["day AS sales_date", *FACT_KEYS, *["file_date"] * per_file],
        qty=strict_sum("qty", QTY),
        local_value=strict_sum(LOCAL_VALUE, VALUE),
        euro_value=strict_sum(EURO_VALUE, VALUE),
        lines="count(*)",
    )
    attributes = _fact_attributes(tables.settings, provider_id)
    return with_columns(
        masters.with_org_type(totals, tables),
        replayed_lines="lines" if replayed else "0L",
        **attributes,
    )


def roll_up_file_shares(
    shares: DataFrame, settings: Settings, provider_id: int | None
) -> DataFrame:
    """Aggregate file shares (per-file subtotals) to the fact grain."""
    totals = aggregate(shares, ["sales_date", *TABLES["sales_fact"].grain], **FACT_SUMS)
    return with_columns(totals, **_fact_attributes(settings, provider_id))


def subtract_file_shares(
    facts: DataFrame, retracted_shares: DataFrame, remaining_shares: DataFrame
) -> DataFrame:
    """Subtract the retracted file shares and return the affected fact rows. ``lines`` may drop to zero.

    Non-null measures are decremented. Null measures are recomputed from the remaining shares if those cover all lines.
    """
    grain = TABLES["sales_fact"].grain
    sum_exprs = FACT_SUMS

    def sum_shares(shares: DataFrame, alias: str) -> DataFrame:
        return project(
            aggregate(shares, grain, **sum_exprs),
            *grain,
            **{alias: f"struct({', '.join(sum_exprs)})"},
        )

    affected_facts = lookup_join(
        facts, sum_shares(retracted_shares, "gone"), grain, "inner", nullable=grain
    )
    null_measure_keys = affected_facts.filter(
        " OR ".join(f"{name} IS NULL" for name in sum_exprs)
    ).selectExpr(*grain)
    remaining_totals = sum_shares(
        lookup_join(
            remaining_shares, null_measure_keys, grain, "left_semi", nullable=grain
        ),
        "rest",
    )
    adjusted_measures = {
        name: f"coalesce({exact_add(name, f'-gone.{name}')}, IF(rest.lines = lines - gone.lines, rest.{name}, NULL))"
        for name in sum_exprs
    }
    return with_columns(
        lookup_join(affected_facts, remaining_totals, grain, nullable=grain),
        **adjusted_measures,
    ).drop("gone", "rest")


def build_feed_facts(feed: Feed) -> DataFrame:
    """Build fact rows for all valid sales in the feed."""
    seller = Seller.find(feed.tables)
    return aggregate_sales_facts(
        with_fact_keys(feed.staged(STREET), feed.tables, seller).filter(IS_SALE),
        feed.tables,
        seller.org_id,
    )


def build_sales_rejects(
    lines: DataFrame, tables: Tables, provider_id: int | None
) -> dict[str, DataFrame]:
    """Build rejects for lines that have a period but are missing a crosswalk link, keyed by reject table."""
    unmatched_lines = lines.filter("waits_for != 'period'")
    rejects = project(
        masters.with_org_type(unmatched_lines, tables),
        "src_seq",
        "file_date",
        *FACT_KEYS,
        "qty",
        sales_date="day",
        org_type="IF(waits_for = 'group', org_type, NULL)",
        local_value=LOCAL_VALUE,
        euro_value=EURO_VALUE,
        reject_status="'H'",
        missing=MISSING_KEYS,
        **_fact_attributes(tables.settings, provider_id),
    )
    return {"sales_fact_reject": rejects}


def _fact_attributes(settings: Settings, provider_id: int | None) -> dict[str, str]:
    return {
        "provider_org_id": id_literal(provider_id),
        "unit": literal(settings.unit),
        "sales_type": literal(settings.sales_type),
    }
