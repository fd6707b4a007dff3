"""Resolve distributor items to warehouse products."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedmart.domain import crosswalk
from feedmart.functions.keys import item_key
from feedmart.operators.frames import with_columns, project
from feedmart.operators.lookups import lookup_join
from feedmart.operators.prefixes import match_prefixes
from feedmart.sources.tables import Tables

ITEM_KEY_COLUMNS = ("nordic_item_number", "principal_item_number")


def resolve_items(items: DataFrame, tables: Tables) -> DataFrame:
    """Add ``method``, ``candidates`` and ``product_id`` to distinct pairs of item and principal item number.

    A crosswalk link takes precedence, even if its target is null. Otherwise the principal item number is
    matched as a product code prefix, and resolves only if exactly one product matches.
    """
    usable_links = crosswalk.usable_rows(
        tables, tables.settings.product_system, "PRODUCT"
    )
    keyed_items = with_columns(items, item_key=item_key("nordic_item_number"))
    linked_items = tables.scratch.materialize(
        lookup_join(
            keyed_items, crosswalk.links(usable_links, "item_key"), ["item_key"]
        )
    )

    prefixes = project(
        linked_items.filter("xref_id IS NULL"), pattern="principal_item_number"
    ).distinct()
    product_codes = project(
        tables.read("product"), code="product_code", code_id="product_id"
    )
    matches = match_prefixes(prefixes, product_codes).withColumnRenamed(
        "pattern", "principal_item_number"
    )
    return project(
        lookup_join(
            linked_items, matches, ["principal_item_number"], nullable=ITEM_KEY_COLUMNS
        ),
        *items.columns,
        method="""CASE
            WHEN xref_id IS NOT NULL THEN 'link'
            WHEN candidates = 1 THEN 'prefix'
            WHEN candidates > 1 THEN 'ambiguous'
            ELSE 'unknown'
        END""",
        candidates="IF(xref_id IS NULL, coalesce(candidates, 0), NULL)",
        product_id="CASE WHEN xref_id IS NOT NULL THEN target_id WHEN candidates = 1 THEN code_id END",
    )
