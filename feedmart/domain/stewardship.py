"""Data stewardship: map unknown customer numbers to organisations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedmart.domain import crosswalk
from feedmart.functions.keys import brick_number, directory_key
from feedmart.functions.revisions import revision_updates
from feedmart.functions.text import remove_word
from feedmart.operators.frames import aggregate, with_columns, project
from feedmart.operators.lookups import lookup_join, unique_value_per_key
from feedmart.settings import Settings
from feedmart.sources.tables import Tables

CUSTOMER_DETAIL_COLUMNS = ("name", "address", "city", "postcode", "brick_number")


def get_customer_directory(tables: Tables) -> DataFrame:
    """Read the distributor's customer directory, keyed by ``directory_key``. It may contain duplicate keys and rows."""
    entries = tables.read("customer_directory")
    return project(
        entries,
        "customer_key AS directory_key",
        *CUSTOMER_DETAIL_COLUMNS[:-1],
        brick_number=brick_number("region"),
    )


def join_directory(
    keys: DataFrame, directory: DataFrame, how: str = "left"
) -> DataFrame:
    """Join rows to the directory by ``source_key``, producing one row per matching entry."""
    return lookup_join(
        with_columns(keys, directory_key=directory_key("source_key")),
        directory,
        ["directory_key"],
        how,
    )


def get_held_customers(tables: Tables) -> DataFrame:
    """Return each customer key hold once per matching directory entry, or once with null details if unmatched."""
    holds = crosswalk.get_holds(tables, "ORG").selectExpr("xref_id", "source_key")
    return project(
        join_directory(holds, get_customer_directory(tables)),
        "xref_id",
        "source_key",
        *CUSTOMER_DETAIL_COLUMNS,
        reviewed="'N'",
    )


def with_unique_brick(entries: DataFrame, tables: Tables) -> DataFrame:
    """Add ``brick_area_id`` where the entry's brick number matches exactly one brick. No default applies."""
    bricks = project(
        tables.read("geo_area", "area_type = 'BRICK'"),
        "brick_number",
        brick_area_id="area_id",
    )
    return lookup_join(
        entries,
        unique_value_per_key(bricks, ["brick_number"], "brick_area_id"),
        ["brick_number"],
    )


def match_name(name: str, settings: Settings) -> str:
    """Normalise a directory name for matching: remove the noise word (case-sensitive), trim and uppercase."""
    return f"upper({remove_word(name, settings.name_noise_word)})"


def get_org_addresses(tables: Tables) -> DataFrame:
    """Return one row per organisation and visiting or main address."""
    addresses = tables.read(
        "org_address", "address_type IN ('VISIT', 'MAIN')"
    ).selectExpr("org_id", "postcode")
    return lookup_join(addresses, tables.read("org"), ["org_id"], "inner")


def with_suggested_org(entries: DataFrame, tables: Tables) -> DataFrame:
    """Add ``suggested_org_id`` where brick, postcode and name match exactly one address.

    Uniqueness is checked per address, so two matching addresses of the same organisation yield no suggestion.
    """
    join_keys = ["brick_area_id", "postcode", "match_name"]
    candidates = project(
        get_org_addresses(tables),
        *join_keys[:2],
        match_name="upper(short_name)",
        suggested_org_id="org_id",
    )
    keyed_entries = with_columns(
        with_unique_brick(entries, tables),
        match_name=match_name("name", tables.settings),
    )
    suggestions = lookup_join(
        keyed_entries,
        unique_value_per_key(candidates, join_keys, "suggested_org_id"),
        join_keys,
    )
    return suggestions.selectExpr(*entries.columns, "suggested_org_id")


def build_worklist(tables: Tables) -> DataFrame:
    """Return the customers on hold with their suggested organisations."""
    return with_suggested_org(get_held_customers(tables), tables)


def get_unambiguous_suggestions(worklist: DataFrame, tables: Tables) -> DataFrame:
    """Return ``customer_key`` and ``org_id`` for unlinked worklist keys whose suggestions all agree."""
    suggestions = aggregate(
        worklist,
        ["source_key AS customer_key"],
        low="min(suggested_org_id)",
        high="max(suggested_org_id)",
    )
    unlinked = crosswalk.with_customer_link(
        suggestions.filter("low = high"), tables
    ).filter("customer_link IS NULL")
    return project(unlinked, "customer_key", org_id="low")


def evaluate_decisions(decisions: DataFrame, tables: Tables) -> DataFrame:
    """Return one row per decided ``source_key``, with its ``chosen`` organisation and the conflict flag ``lost``.

    ``lost`` is true if the decisions disagree, or if a link to another organisation would still take precedence.
    """
    valid_decisions = decisions.filter(
        "customer_key IS NOT NULL AND org_id IS NOT NULL"
    )
    decisions_by_key = aggregate(
        valid_decisions, ["customer_key"], chosen="min(org_id)", other="max(org_id)"
    )
    holds = aggregate(
        crosswalk.get_holds(tables, "ORG"),
        ["source_key AS customer_key"],
        first_hold="min(xref_id)",
    )
    link_has_precedence = (
        "customer_link IS NOT NULL AND (first_hold < customer_link) IS NOT TRUE"
    )
    return project(
        lookup_join(
            crosswalk.with_customer_link(decisions_by_key, tables),
            holds,
            ["customer_key"],
        ),
        "chosen",
        source_key="customer_key",
        lost=f"chosen != other OR ({link_has_precedence} AND NOT org_id <=> chosen)",
        is_unlisted="customer_link IS NULL AND first_hold IS NULL",
    )


def build_links_from_decisions(
    decisions: DataFrame, tables: Tables, batch_id: int
) -> tuple[DataFrame, DataFrame]:
    """Convert evaluated decisions to links (flag L), returning updated holds and new rows for keys with no hold or link."""
    matched_holds = lookup_join(
        crosswalk.get_holds(tables, "ORG", located=True),
        decisions,
        ["source_key"],
        "inner",
    )
    new_mappings = project(
        decisions.filter("is_unlisted"),
        "source_key",
        target_table="'ORG'",
        target_id="chosen",
    )
    new_links = crosswalk.build_new_links(new_mappings, tables.settings)
    resolved_holds = with_columns(
        matched_holds,
        target_id="chosen",
        hold_flag="'L'",
        **revision_updates("xref", batch_id),
    )
    return resolved_holds, with_columns(new_links, hold_flag="'L'")
