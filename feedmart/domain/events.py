"""Line-level events for the event log. An event never prevents its line from loading."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedmart.functions.keys import item_key
from feedmart.functions.literals import literal
from feedmart.functions.routes import STOCK
from feedmart.operators.frames import aggregate, project


def build_translation_events(staged_lines: DataFrame, flow_expr: str) -> DataFrame:
    """Build a warning for each staged line without a translation. ``flow_expr`` is SQL for the flow code."""
    message = "concat_ws('', 'No Translation for: ', document_type, owner, reason_code)"
    return _build_events(
        staged_lines.filter("NOT translated"),
        flow_expr,
        "'translation'",
        "'W'",
        message,
    )


def build_snapshot_events(
    movements: DataFrame, snapshots: DataFrame, is_new: str
) -> DataFrame:
    """Build a warning for each opening balance assumed to be 0, and an info event for each snapshot overwrite.

    Args:
        movements: The stock movements.
        snapshots: The merged product snapshots for the movement dates.
        is_new: SQL predicate that distinguishes snapshots created by these movements from existing ones.
    """
    new_snapshots = snapshots.filter(is_new).selectExpr("src_seq", "opening_assumed")
    # Line numbers are not skewed, and a single numeric join key allows a radix sort.
    joined = movements.selectExpr("src_seq", "file_date", "nordic_item_number").join(
        new_snapshots, "src_seq", "left"
    )
    opening_message = f"concat_ws('', {item_key('nordic_item_number')}, ' :Initial stock value assumed 0')"
    return _build_events(
        joined.filter("opening_assumed IS NOT FALSE"),
        literal(STOCK.flow),
        "IF(opening_assumed, 'opening', 'update')",
        "IF(opening_assumed, 'W', 'I')",
        f"IF(opening_assumed, {opening_message}, 'Updated row')",
    )


def build_lot_day_events(
    net_movements: DataFrame, snapshots: DataFrame, is_new: str
) -> DataFrame:
    """Build an info event for each net lot movement added to a row written by an earlier run."""
    updates = net_movements.join(
        snapshots.filter(is_new).selectExpr("src_seq"), "src_seq", "left_anti"
    )
    return _build_events(
        updates, literal(STOCK.flow), "'lot_update'", "'I'", "'Updated row'"
    )


def build_discard_events(pending_lines: DataFrame, flow: str) -> DataFrame:
    """Build a warning for each pending line that a new file evicts from staging before it can be replayed."""
    return _build_events(
        pending_lines,
        literal(flow),
        "'discarded'",
        "'W'",
        "'Pending line replaced by a later file'",
    )


def build_run_events(audit: DataFrame) -> DataFrame:
    """Build start and end events for each run in the audit trail."""
    return project(
        audit,
        "flow",
        "source_system",
        "batch_id",
        kind="'run'",
        severity="IF(status = 'KO', 'E', 'I')",
        message="CASE status WHEN 'RU' THEN 'Started' WHEN 'OK' THEN 'Finished' ELSE 'Failed: ' || error_message END",
    )


def get_latest_run_states(audit: DataFrame) -> DataFrame:
    """Return one row per run in the audit trail, with its latest status and attempt count."""
    return aggregate(
        audit,
        ["batch_id", "flow", "source_system"],
        status="max_by(status, step)",
        attempts="count_if(status = 'RU')",
        error_code="max_by(error_code, step)",
        error_message="max_by(error_message, step)",
        started_at="min(recorded_at)",
        ended_at="max_by(IF(status = 'RU', NULL, recorded_at), step)",
    )


def _build_events(
    df: DataFrame, flow: str, kind: str, severity: str, message: str
) -> DataFrame:
    return project(
        df,
        "src_seq",
        "file_date",
        flow=flow,
        kind=kind,
        severity=severity,
        message=message,
    )
