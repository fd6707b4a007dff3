"""SQL expressions for row-level revision history.

In tables with ``watched`` columns, each row has a ``revisions`` array with one entry per batch that updated it, oldest
first. An entry holds the batch id and the previous values. Storing history inline needs no extra write and keeps it
with the row. It is used to export a load's changes with their old values and to roll back a load.
"""

from __future__ import annotations

from collections.abc import Collection

from feedmart.functions.literals import id_literal, is_in
from feedmart.schemas import TABLES


def revision_updates(table: str, batch_id: int | None) -> dict[str, str]:
    """Return column updates that record one revision per batch. Apply them before changing the watched values."""
    batch_id_sql = id_literal(batch_id)
    revision = f"struct({batch_id_sql} AS batch_id, {', '.join(TABLES[table].watched)})"
    appended = f"IF(revisions IS NULL, array({revision}), concat(revisions, array({revision})))"
    return {
        "revisions": f"IF(updated_batch_id = {batch_id_sql}, revisions, {appended})",
        "updated_batch_id": batch_id_sql,
    }


def first_revision(condition: str) -> str:
    """Return SQL for a row's oldest ``revision`` matching the condition, or null if there is none."""
    return f"get(filter(revisions, revision -> {condition}), 0)"


def rollback_updates(table: str, batch_ids: Collection[int]) -> dict[str, str]:
    """Return column updates that restore a row updated by any of the batches to its state before the first of them."""
    is_rolled_back = is_in("revision.batch_id", sorted(batch_ids))
    remaining = f"filter(revisions, revision -> NOT {is_rolled_back})"
    return {
        name: f"{first_revision(is_rolled_back)}.{name}"
        for name in TABLES[table].watched
    } | {
        "revisions": f"IF(size({remaining}) > 0, {remaining}, NULL)",
        "updated_batch_id": f"coalesce(try_element_at({remaining}, -1).batch_id, batch_id)",
    }
