"""Flow LOT: maintain the lot master. Runs before the stock and consignment sales flows, which look up lots."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedmart.domain import lots
from feedmart.domain.feed import Feed
from feedmart.domain.rejects import build_holds_for_rejects
from feedmart.operators.frames import union_by_name
from feedmart.operators.merges import overwrite_updates
from feedmart.plans.flow import Flow, PreparedInputs
from feedmart.plans.quarantine import log_rejects, write_rejects
from feedmart.sources.batch import Batch
from feedmart.sources.keyed import LookupKeys

# Tracks a lot id known to be in use, so that the max id query can skip all older rows.
BOOKMARK = "used_lot_id"


def maintain_master(batch: Batch, feed: Feed) -> PreparedInputs:
    """Upsert lots into the master and reject new lots whose first line is invalid.

    Only crosswalk and master rows matching the feed's lot codes are read. The outcome for each lot is stored
    in ``staged_lot`` until the next run.
    """
    last_id_future = batch.start(
        lots.last_lot_id, batch.tables, batch.progress.get(BOOKMARK, 0)
    )
    first_lines = batch.tables.scratch.materialize(lots.get_first_lot_lines(feed))
    lot_codes = LookupKeys.of(first_lines, "lot_code", batch.settings)
    actions = _resolve_lot_actions(
        batch, feed.with_product(first_lines), lot_codes, feed.file_by_file
    )
    outcomes = batch.replace(
        "staged_lot", lots.with_new_ids(actions, last_id_future.result())
    ).result()

    master_rows = lots.build_lot_master_rows(outcomes, batch.settings)
    updates = overwrite_updates("product_id", "expiry_date")
    batch.start(
        batch.merge,
        "lot",
        master_rows,
        updates,
        lots.DIFFERS_FROM_STORED,
        outcomes.filter(lots.IS_ACCEPTED),
    )
    rejects = write_rejects(batch, lots.build_lot_rejects(outcomes, batch.settings))
    return {
        "outcomes": outcomes,
        "rejects": rejects,
        "last_id": last_id_future.result(),
    }


def register_lots(batch: Batch, feed: Feed) -> None:
    """Add new lots and holds for missing products to the crosswalk, and revalidate the links of confirmed lots."""
    outcomes = feed.prepared["outcomes"]
    rejects = feed.prepared["rejects"]
    batch.progress[BOOKMARK] = feed.prepared["last_id"]
    log_rejects(batch, rejects)
    new_entries = union_by_name(
        [
            lots.build_new_lot_links(outcomes, batch.settings),
            build_holds_for_rejects(rejects, batch.tables),
        ]
    )
    revalidated = lots.build_revalidated_links(outcomes, batch.tables, batch.batch_id)
    batch.upsert("xref", union_by_name([revalidated, batch.stamp("xref", new_entries)]))


def _resolve_lot_actions(
    batch: Batch, first_lines: DataFrame, lot_codes: LookupKeys, file_by_file: bool
) -> DataFrame:
    """Classify each lot. ``revived_link`` gives downstream flows the first file to which a reactivated link applies."""
    if not file_by_file:
        return lots.classify_lots_for_run(first_lines, batch.tables, lot_codes)
    reactivated = batch.replace(
        "revived_link",
        lots.find_reactivated_links(first_lines, batch.tables, lot_codes),
    ).result()
    return lots.classify_lots_by_file(first_lines, reactivated, batch.tables, lot_codes)


LOTS = Flow("LOT", register_lots, maintain_master, needs_products=True)
