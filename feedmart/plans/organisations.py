"""Merge duplicate organisations in a loaded warehouse without reloading any files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedmart.domain import organisations
from feedmart.operators.frames import with_columns, project
from feedmart.operators.key_filters import bloom_prefilter
from feedmart.operators.lookups import lookup_join
from feedmart.plans.staging import require_no_unfinished_portions
from feedmart.sources.batch import Batch
from feedmart.sources.keyed import LookupKeys
from feedmart.sources.warehouse import Warehouse

MERGE_FLOW_CODE = "MORG"


def merge_organisations(warehouse: Warehouse) -> int:
    """Merge each cluster of organisations linked by the crosswalk into one survivor and return the batch id.

    A single commit repoints each duplicate's crosswalk rows and reassigns its sales to the survivor, so that later
    loads and retractions both resolve to it. ``merged_org`` maps each merged id to its survivor, and ``merged_sale``
    does the same for fact rows. All other rows are unchanged. The operation is idempotent, because no clusters
    remain afterwards.
    """
    with warehouse.run(MERGE_FLOW_CODE) as batch:
        require_no_unfinished_portions(batch.tables)
        members = batch.tables.scratch.materialize(
            organisations.select_survivors(batch.tables)
        )
        merged = members.filter("org_id != survivor_id")
        if not merged.isEmpty():
            batch.append("merged_org", merged)
            _repoint_links(batch, merged)
            batch.start(_reassign_shares, batch, merged)
            _reassign_facts(batch, members)
    return batch.batch_id


def _repoint_links(batch: Batch, merged: DataFrame) -> None:
    links = batch.revise(
        "xref", batch.tables.read("xref", "target_table = 'ORG'", located=True)
    )
    affected_links = lookup_join(
        links,
        project(merged, "survivor_id", target_id="org_id"),
        ["target_id"],
        "inner",
    )
    batch.upsert("xref", with_columns(affected_links, target_id="survivor_id"))


def _reassign_facts(batch: Batch, members: DataFrame) -> None:
    tables = batch.tables
    existing_facts = batch.revise(
        "sales_fact",
        LookupKeys.of(members, "org_id", batch.settings).read(tables, "sales_fact"),
    )
    reassigned_facts = tables.scratch.materialize(
        organisations.reassign_to_survivors(existing_facts, members, tables)
    )
    merged_facts = tables.scratch.materialize(
        organisations.merge_reassigned_facts(reassigned_facts)
    )
    superseded_facts = organisations.get_superseded_facts(
        reassigned_facts, merged_facts
    )
    batch.upsert("sales_fact", merged_facts, replaced=superseded_facts)
    batch.append(
        "merged_sale",
        project(
            superseded_facts,
            "sales_id",
            "into_sales_id",
            "moved",
            org_id="former_org_id",
        ),
    )


def _reassign_shares(batch: Batch, merged: DataFrame) -> None:
    tables = batch.tables
    candidates = bloom_prefilter(
        tables.read("sales_share", located=True), merged.select("org_id")
    )
    shares = tables.scratch.materialize(
        lookup_join(candidates, merged, ["org_id"], "left_semi")
    )
    batch.upsert(
        "sales_share",
        organisations.reassign_to_survivors(shares, merged, tables),
        replaced=shares,
    )
