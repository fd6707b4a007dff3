"""Detect duplicate organisations and reassign their sales when they are merged."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedmart.domain import masters
from feedmart.domain.crosswalk import IS_USABLE_LINK
from feedmart.domain.street import FACT_SUMS
from feedmart.operators.components import connected_components
from feedmart.operators.frames import aggregate, with_columns, project
from feedmart.operators.lookups import lookup_join
from feedmart.schemas import TABLES
from feedmart.sources.tables import Tables

_GRAIN = TABLES["sales_fact"].grain


def find_org_clusters(tables: Tables) -> DataFrame:
    """Cluster organisations that share source keys, directly or transitively. ``cluster_id`` is the lowest ``org_id``.

    Each id is connected only to the lowest id for its key, so a key shared by n ids yields n edges, not all pairs.
    """
    key_columns = ["source_system", "source_key"]
    org_links = tables.read(
        "xref", f"{IS_USABLE_LINK} AND target_table = 'ORG' AND target_id IS NOT NULL"
    )
    id_ranges = aggregate(
        org_links, key_columns, lowest_id="min(target_id)", highest_id="max(target_id)"
    )
    edges = lookup_join(
        org_links, id_ranges.filter("lowest_id < highest_id"), key_columns, "inner"
    )
    members = connected_components(edges, "target_id", "lowest_id", tables.scratch)
    return project(members, org_id="node", cluster_id="component")


def select_survivors(tables: Tables) -> DataFrame:
    """Map each clustered ``org_id`` to its ``survivor_id``.

    The survivor is the cluster's lowest id present in ``org``, falling back to its lowest id overall.
    """
    members = lookup_join(
        find_org_clusters(tables),
        project(tables.scan("org"), "org_id", is_listed="true"),
        ["org_id"],
    )
    survivors = aggregate(
        members,
        ["cluster_id"],
        survivor_id="min_by(org_id, struct(is_listed IS NULL, org_id))",
    )
    return lookup_join(members, survivors, ["cluster_id"], "inner").selectExpr(
        "org_id", "survivor_id"
    )


def reassign_to_survivors(
    sales: DataFrame, members: DataFrame, tables: Tables
) -> DataFrame:
    """Reassign cluster members' fact rows or file shares to their survivors, adding ``former_org_id`` and ``moved``.

    Rows whose ``org_id`` changes also take the survivor's ``org_type``.
    """
    typed_members = masters.with_org_type(
        project(members, former_org_id="org_id", org_id="survivor_id"), tables
    )
    survivor_lookup = project(
        typed_members, "former_org_id", heir="struct(org_id, org_type)"
    )
    member_sales = lookup_join(
        with_columns(sales, former_org_id="org_id"),
        survivor_lookup,
        ["former_org_id"],
        "inner",
    )
    is_reassigned = "org_id != heir.org_id"
    return with_columns(
        member_sales,
        moved=is_reassigned,
        org_id="heir.org_id",
        org_type=f"IF({is_reassigned}, heir.org_type, org_type)",
    )


def merge_reassigned_facts(facts: DataFrame) -> DataFrame:
    """Merge facts into one row per grain key that received a reassigned row. A sum is null if any input is null.

    The merged row keeps the id and lineage of the survivor's own row, falling back to the row with the lowest id.
    """
    attribute_columns = [
        name
        for name in TABLES["sales_fact"].columns
        if name not in (*_GRAIN, *FACT_SUMS)
    ]
    retained_attributes = (
        f"min_by(struct({', '.join(attribute_columns)}), struct(moved, sales_id))"
    )
    groups = aggregate(
        facts, _GRAIN, kept=retained_attributes, gained="bool_or(moved)", **FACT_SUMS
    )
    return groups.filter("gained").selectExpr(*_GRAIN, *FACT_SUMS, "kept.*")


def get_superseded_facts(facts: DataFrame, merged_facts: DataFrame) -> DataFrame:
    """Return the fact rows that contributed to a merged row, with that row's id as ``into_sales_id``."""
    return lookup_join(
        facts,
        project(merged_facts, *_GRAIN, into_sales_id="sales_id"),
        _GRAIN,
        "inner",
        nullable=_GRAIN,
    )
