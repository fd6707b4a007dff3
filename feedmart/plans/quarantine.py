"""Quarantine rejected rows, log the reasons, and put missing keys on hold for data steward review."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from feedmart.domain.rejects import (
    union_rejects,
    build_holds_for_rejects,
    with_messages,
)
from feedmart.sources.batch import Batch


def quarantine(batch: Batch, rejects: Mapping[str, DataFrame]) -> None:
    """Write the rejects with their messages, and register a hold for each missing key not already on hold."""
    report_rejects(batch, write_rejects(batch, rejects))


def store_rejects(batch: Batch, rejects: Mapping[str, DataFrame]) -> None:
    """Write the rejects with their messages."""
    log_rejects(batch, write_rejects(batch, rejects))


def write_rejects(
    batch: Batch, rejects: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Append the rejects to their reject tables and return the written rows by table."""
    futures = {table: batch.append(table, rows) for table, rows in rejects.items()}
    return {table: future.result() for table, future in futures.items()}


def log_rejects(batch: Batch, written: Mapping[str, DataFrame]) -> None:
    """Append one message per written reject to the log shared by all flows."""
    batch.append(
        "reject_message",
        with_messages(union_rejects(written, "reject_id", "file_date")),
    )


def report_rejects(batch: Batch, written: Mapping[str, DataFrame]) -> None:
    """Log the written rejects and put their missing keys on hold."""
    log_rejects(batch, written)
    batch.append("xref", build_holds_for_rejects(written, batch.tables))
