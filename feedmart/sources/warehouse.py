"""A warehouse of plain Parquet directories in which each flow commits atomically.

Data files are never modified or deleted. A flow writes new directories, then a single commit file lists
the active ones, so a failed flow's writes are never visible to readers. A warehouse supports one
writing application at a time and any number of readers.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from threading import RLock
from typing import Any
from uuid import uuid4

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from feedmart.errors import WarehouseError
from feedmart.functions.literals import literal
from feedmart.operators.frames import column_max, union_by_name
from feedmart.schemas import TABLES
from feedmart.session import limit_codegen_method_size
from feedmart.settings import DEFAULTS, Settings
from feedmart.sources.batch import Batch
from feedmart.sources.commits import CommitState, commit_state, read_state
from feedmart.sources.files import Folder
from feedmart.sources.scratch import ScratchDir
from feedmart.sources.tables import Segment, Tables, read_segments, discover_segments

MAX_ERROR_MESSAGE_LENGTH = 200

# Each new audit row is compacted into one file with the preceding rows, up to this many per file.
AUDIT_ROWS_PER_FILE = 1_000

_log = logging.getLogger(__name__)


class Warehouse:
    """Read and write access to the tables at one location. The ``writer`` lock gives a thread exclusive write access."""

    def __init__(
        self, spark: SparkSession, location: str, settings: Settings = DEFAULTS
    ):
        limit_codegen_method_size(spark)
        self.spark = spark
        self.settings = settings
        self.folder = Folder(spark, location)
        self.writer = RLock()

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        location: str,
        start_from: str,
        settings: Settings = DEFAULTS,
    ) -> Warehouse:
        """Initialize a warehouse from a directory of ``<table>.parquet`` entries, or from another warehouse.

        The initial tables are referenced in place, so they must not be moved or deleted. They are never modified.
        """
        warehouse = cls(spark, location, settings)
        state = _load_state(spark, start_from)
        if not state.version:
            state.last_batch_id = _get_last_batch_id(spark, state)
        state.version, state.progress = 0, {}
        commit_state(warehouse.folder, state)
        return warehouse

    @property
    def location(self) -> str:
        """The root path of the warehouse."""
        return self.folder.location

    def tables(self) -> Tables:
        """Return a snapshot of the current tables, isolated from later commits."""
        return Tables(
            self.spark, self._state().segments, self.settings, ScratchDir(self.spark)
        )

    def read(self, table: str, where: str | None = None) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.tables().read(table, where)

    def progress(self, name: str, default: Any = None) -> Any:
        """Return the committed value of a progress bookmark."""
        return self._state().progress.get(name, default)

    def version(self) -> int:
        """Return the latest commit version."""
        return self._state().version

    def last_batch_id(self) -> int:
        """Return the highest batch id allocated so far."""
        return self._state().last_batch_id

    def has_finished(self, flow: str, batch_id: int) -> bool:
        """Return whether the flow completed successfully under this batch id."""
        if batch_id > self.last_batch_id():
            return False
        success_predicate = f"batch_id = {literal(batch_id)} AND flow = {literal(flow)} AND status = 'OK'"
        return not self.read("batch_audit", success_predicate).isEmpty()

    @contextmanager
    def run(self, flow: str, batch_id: int | None = None) -> Iterator[Batch]:
        """Open a batch for an audited flow run.

        Status RU is recorded at the start, and OK is committed atomically with the run's writes. On failure, KO is
        recorded with the error, uncommitted writes are discarded, and the exception is re-raised.
        """
        with self.writer:
            state = self._state()
            batch_id = state.last_batch_id + 1 if batch_id is None else batch_id
            state.last_batch_id = max(state.last_batch_id, batch_id)
            self._commit_status(state, batch_id, flow, "RU")
            try:
                with Batch(
                    self.spark, self.folder, state, self.settings, batch_id
                ) as batch:
                    yield batch
                    batch.wait()
                self._commit_status(state, batch_id, flow, "OK")
            except BaseException as error:
                self._commit_status(
                    self._state(), batch_id, flow, "KO", **_describe_error(error)
                )
                raise

    @contextmanager
    def change(self) -> Iterator[Batch]:
        """Open a batch for a change outside a flow run, such as a purge. It has no batch id and is not audited."""
        with self.writer, self.drafts() as batch:
            yield batch
            batch.commit()

    def drafts(self, batch_id: int | None = None) -> Batch:
        """Return a batch for staging writes ahead of the run with this id, which will commit them."""
        return Batch(self.spark, self.folder, self._state(), self.settings, batch_id)

    def _state(self) -> CommitState:
        state = read_state(self.folder)
        if not state.version:
            raise WarehouseError(f"There is no warehouse at {self.location}")
        return state

    def _commit_status(
        self,
        state: CommitState,
        batch_id: int,
        flow: str,
        status: str,
        **error_fields: str,
    ) -> None:
        """Commit the state with a new audit row. No Spark job is used, so KO is recorded even when no job can run."""
        row = {
            "batch_id": batch_id,
            "flow": flow,
            "source_system": self.settings.feed_system,
            "step": state.version + 1,
            "status": status,
            "loaded_by": self.spark.sparkContext.sparkUser(),
            "recorded_at": datetime.now(UTC).isoformat(timespec="milliseconds"),
            **error_fields,
        }
        name = f"batch_audit/{row['step']:010d}-{uuid4().hex[:12]}.json"
        closed_segments, previous_rows = self._audit_trail(state)
        self.folder.create_text(name, "\n".join([*previous_rows, json.dumps(row)]))
        state.segments["batch_audit"] = [
            *closed_segments,
            Segment(self.folder.path(name)),
        ]
        commit_state(self.folder, state)
        _log.info("Flow %s, batch %d: %s", flow, batch_id, status)

    def _audit_trail(self, state: CommitState) -> tuple[list[Segment], list[str]]:
        """Return the audit segments to keep unchanged, and the rows of the last file if it is not yet full."""
        segments = state.segments.get("batch_audit", [])
        name = segments[-1].path.removeprefix(self.folder.path("")) if segments else ""
        if name.startswith("batch_audit/") and name.endswith(".json"):
            rows = self.folder.read_text(name).split("\n")
            if len(rows) < AUDIT_ROWS_PER_FILE:
                return segments[:-1], rows
        return segments, []


def open_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> Tables:
    """Open a snapshot of a warehouse, or of a plain directory of ``<table>.parquet`` entries."""
    return Tables(
        spark, _load_state(spark, data_dir).segments, settings, ScratchDir(spark)
    )


def _load_state(spark: SparkSession, data_dir: str) -> CommitState:
    state = read_state(Folder(spark, data_dir))
    if not state.version:
        state.segments = discover_segments(spark, data_dir)
    if not state.segments:
        raise WarehouseError(f"There are no tables at {data_dir}")
    return state


def _get_last_batch_id(spark: SparkSession, state: CommitState) -> int:
    batch_id_dfs = [
        read_segments(spark, table, segments).selectExpr("batch_id")
        for table, segments in state.segments.items()
        if "batch_id" in TABLES[table].columns
    ]
    return (
        max(column_max(union_by_name(batch_id_dfs), "batch_id") or 0, 0)
        if batch_id_dfs
        else 0
    )


def _describe_error(error: BaseException) -> dict[str, str]:
    code = (
        error.getCondition() if isinstance(error, PySparkException) else None
    ) or type(error).__name__
    return {
        "error_code": code,
        "error_message": (str(error) or code)[:MAX_ERROR_MESSAGE_LENGTH],
    }
