"""The crosswalk (xref) that maps source system keys to warehouse ids.

Rows flagged V (valid) or L (linked by a data steward) are usable. A row flagged H is a *hold*, a key
awaiting steward review. A key's *link* is its usable row with the lowest id, even if the target id is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedmart.functions.literals import literal
from feedmart.functions.revisions import revision_updates
from feedmart.operators.frames import aggregate, with_columns, project
from feedmart.operators.lookups import lookup_join
from feedmart.settings import Settings
from feedmart.sources.keyed import LookupKeys
from feedmart.sources.tables import Tables

IS_USABLE_LINK = "hold_flag IN ('V', 'L')"
HOLD_KEY = ("log_table", "target_table", "source_key")


def usable_rows(
    tables: Tables,
    system: str,
    target_table: str,
    source_table: str | None = None,
    keys: LookupKeys | None = None,
) -> DataFrame:
    """Return a system's usable rows for a target table and optional source table. Table names are upper-cased.

    If ``keys`` is given, rows for other source keys may be pruned.
    """
    conditions = [
        IS_USABLE_LINK,
        f"source_system = {literal(system)}",
        f"target_table = {literal(target_table.upper())}",
    ]
    if source_table is not None:
        conditions.append(f"source_table = {literal(source_table.upper())}")
    predicate = " AND ".join(conditions)
    return (
        keys.read(tables, "xref", predicate) if keys else tables.read("xref", predicate)
    )


def get_unusable_links(tables: Tables, target_table: str) -> DataFrame:
    """Return the feed system's rows for a target table that have a target id but are unusable, such as holds."""
    feed_filter = f"source_system = {literal(tables.settings.feed_system)} AND target_table = {literal(target_table)}"
    return tables.read(
        "xref",
        f"{feed_filter} AND target_id IS NOT NULL AND ({IS_USABLE_LINK}) IS NOT TRUE",
    )


def links(
    usable_xrefs: DataFrame,
    key_col: str = "source_key",
    link_col: str = "xref_id",
    target: str = "target_id",
) -> DataFrame:
    """Deduplicate usable rows to one link per key, returning the key, xref id and target id under the given names."""
    return aggregate(
        usable_xrefs,
        [f"source_key AS {key_col}"],
        **{link_col: "min(xref_id)", target: "min_by(target_id, xref_id)"},
    )


def with_customer_link(df: DataFrame, tables: Tables) -> DataFrame:
    """Add ``customer_link`` and ``org_id`` by joining on ``customer_key``."""
    usable_xrefs = usable_rows(tables, tables.settings.feed_system, "ORG")
    return lookup_join(
        df,
        links(usable_xrefs, "customer_key", "customer_link", "org_id"),
        ["customer_key"],
    )


def with_product_group_link(df: DataFrame, tables: Tables) -> DataFrame:
    """Add ``group_link`` and ``product_group_id`` by joining on ``item_key``."""
    usable_xrefs = usable_rows(tables, tables.settings.product_system, "PRODUCT_GROUP")
    return lookup_join(
        df,
        links(usable_xrefs, "item_key", "group_link", "product_group_id"),
        ["item_key"],
    )


def get_lot_links(tables: Tables, lot_codes: LookupKeys | None = None) -> DataFrame:
    """Return ``lot_link`` and ``lot_id`` per ``lot_code``. If ``lot_codes`` is given, other codes may be pruned."""
    return links(
        usable_rows(tables, tables.settings.feed_system, "LOT", keys=lot_codes),
        "lot_code",
        "lot_link",
        "lot_id",
    )


def get_holds(
    tables: Tables, target_table: str | None = None, located: bool = False
) -> DataFrame:
    """Return the feed system's holds, optionally filtered by target table."""
    hold_filter = (
        f"hold_flag = 'H' AND source_system = {literal(tables.settings.feed_system)}"
    )
    predicate = (
        f"{hold_filter} AND target_table = {literal(target_table)}"
        if target_table
        else hold_filter
    )
    return tables.read("xref", predicate, located=located)


def build_hold_requests(missing_keys: DataFrame, tables: Tables) -> DataFrame:
    """Return one row per missing key with its ``rejects`` count, its first line and whether it needs a new hold."""
    reject_counts = aggregate(
        missing_keys, HOLD_KEY, rejects="count(*)", src_seq="min(src_seq)"
    )
    existing_holds = aggregate(get_holds(tables), HOLD_KEY, hold_id="min(xref_id)")
    return project(
        lookup_join(reject_counts, existing_holds, HOLD_KEY, nullable=HOLD_KEY),
        *reject_counts.columns,
        is_new="hold_id IS NULL",
    )


def build_new_holds(requests: DataFrame, settings: Settings) -> DataFrame:
    """Build crosswalk rows for requests with no existing hold. The source system is the feed, even for products."""
    return _with_source_and_flag(
        requests.filter("is_new").selectExpr(*HOLD_KEY), "H", settings
    )


def build_new_links(mappings: DataFrame, settings: Settings) -> DataFrame:
    """Build valid crosswalk rows from mappings with ``source_key``, ``target_table`` and ``target_id``."""
    return _with_source_and_flag(
        with_columns(mappings, log_table="CAST(NULL AS string)"), "V", settings
    )


def build_flag_updates(
    tables: Tables,
    target_table: str,
    target_ids: DataFrame,
    flag: str,
    batch_id: int | None = None,
) -> DataFrame:
    """Build a batch's updates that set ``flag`` on rows of any system that match on ``target_id`` and lack it."""
    predicate = (
        f"target_table = {literal(target_table)} AND NOT hold_flag <=> {literal(flag)}"
    )
    matched_xrefs = lookup_join(
        tables.read("xref", predicate, located=True),
        target_ids.distinct(),
        ["target_id"],
        "left_semi",
    )
    return with_columns(
        matched_xrefs, hold_flag=literal(flag), **revision_updates("xref", batch_id)
    )


def _with_source_and_flag(df: DataFrame, flag: str, settings: Settings) -> DataFrame:
    system = literal(settings.feed_system)
    table = literal(settings.feed_table)
    return with_columns(
        df, source_system=system, source_table=table, hold_flag=literal(flag)
    )
