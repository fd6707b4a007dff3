"""Warehouse transactions: batches of writes that are committed atomically."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial
from threading import RLock
from typing import Any, TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from feedmart.errors import WarehouseError
from feedmart.functions.literals import id_literal, literal
from feedmart.functions.revisions import revision_updates
from feedmart.operators.frames import aggregate, with_columns, column_max, project
from feedmart.operators.ids import assign_ids
from feedmart.operators.key_filters import key_size_sql, without_keys
from feedmart.operators.merges import merge_changes, delete_where
from feedmart.schemas import TABLES
from feedmart.settings import Settings
from feedmart.sources import layout
from feedmart.sources.commits import CommitState, commit_state
from feedmart.sources.files import Folder
from feedmart.sources.keyed import stored_rows
from feedmart.sources.scratch import ScratchDir
from feedmart.sources.tables import (
    FILE_PATH_COLUMN,
    Segment,
    Tables,
    read_segments,
    split_segments_by_files,
)

T = TypeVar("T")

# The segments written for each table, whether or not they have been committed.
SegmentsByTable = dict[str, list[Segment]]

# Threads only block on Spark or on each other, so the pool needs one thread for every step of a flow.
MAX_WRITE_THREADS = 64


class Batch:
    """Stages writes in new directories that are invisible to readers until :meth:`commit`.

    Every write is submitted asynchronously and returns a future of the written rows, so a flow's
    independent outputs are written concurrently. Writes to the same table run in submission
    order. Get a batch from :class:`~feedmart.sources.warehouse.Warehouse`.

    Attributes:
        batch_id: The id recorded in the audit columns of new rows.
        tables: A snapshot of the warehouse that excludes this batch's pending writes.
        progress: Checkpoints that are committed atomically with the writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        state: CommitState,
        settings: Settings,
        batch_id: int | None,
    ):
        self.batch_id = batch_id
        self.settings = settings
        self.tables = Tables(spark, dict(state.segments), settings, ScratchDir(spark))
        self.progress = state.progress
        self._spark = spark
        self._folder = folder
        self._state = state
        self._threads = ThreadPoolExecutor(MAX_WRITE_THREADS)
        self._lock = RLock()
        self._started: list[Future] = []
        self._last_queued: dict[str, Future] = {}
        now = literal(datetime.now(UTC))
        user = literal(spark.sparkContext.sparkUser())
        self._stamps = {
            "source_system": literal(settings.feed_system),
            "batch_id": id_literal(batch_id),
            "updated_batch_id": id_literal(batch_id),
            "loaded_at": now,
            "loaded_by": user,
            "created_at": now,
            "created_by": user,
        }

    def append(
        self, table: str, df: DataFrame, segment_cache: SegmentsByTable | None = None
    ) -> Future[DataFrame]:
        """Append rows, adding any missing audit columns and the surrogate key if its column is absent.

        If ``segment_cache`` has segments for the table, they are assumed to hold these exact rows and are reused.
        Otherwise the new segments are recorded in it. Only use the cache for tables without audit columns or ids.
        """
        return self._queue(
            table, partial(self._add, table, df, segment_cache, keep_stored=True)
        )

    def append_to(self, table: str, partition: str, df: DataFrame) -> None:
        """Append rows to a single partition, avoiding a sort on the partition column.

        The table must have no surrogate key and no rows from other sources.
        """

        def append_segment() -> None:
            (segment,) = self._write(
                table, self._arranged(table, df).drop("part"), f"/part={partition}"
            )
            self._state.segments[table] = [
                *self._segments(table),
                replace(segment, partition=partition),
            ]

        self._queue(table, append_segment)

    def replace(
        self, table: str, df: DataFrame, segment_cache: SegmentsByTable | None = None
    ) -> Future[DataFrame]:
        """Overwrite the table with the given rows. See :meth:`append` for ``segment_cache``."""
        return self._queue(
            table, partial(self._add, table, df, segment_cache, keep_stored=False)
        )

    def adopt(self, staging_batch: Batch) -> None:
        """Take ownership of the table writes of another batch, which will never commit them itself."""

        def transfer_writes() -> None:
            staging_batch.wait()
            for table in staging_batch._last_queued:
                if (
                    self.tables.paths(table) != staging_batch.tables.paths(table)
                    or table in self._last_queued
                ):
                    raise WarehouseError(
                        f"Table {table} has changed since a flow began to prepare it"
                    )
                self._state.segments[table] = staging_batch._segments(table)
                self._state.last_ids[table] = staging_batch._state.last_ids.get(
                    table, 0
                )

        self.start(transfer_writes)

    def upsert(
        self,
        table: str,
        df: DataFrame,
        row_counts: Mapping[str, int] | None = None,
        replaced: DataFrame | None = None,
    ) -> Future[DataFrame]:
        """Upsert rows. Each replaces the row with the same key in its ``_file``, or is inserted if it has none.

        Args:
            table: The target table. Only the referenced files are rewritten.
            df: The rows to write. Rows with a null id are assigned one.
            row_counts: An upper bound on the number of rows to write to each partition, if known.
            replaced: The key and ``_file`` of every existing row to remove. Needed if some have no replacement.
        """
        new_segments: list[Segment] = []

        def write_changes() -> DataFrame:
            new_segments.extend(
                self._write(table, self._arranged(table, df, row_counts, numbered=True))
            )
            return read_segments(self._spark, table, new_segments)

        with self._lock:
            changes_future = self._queue(table, write_changes)
            self._queue(table, lambda: self._supersede(table, new_segments, replaced))
        return changes_future

    def merge(
        self,
        table: str,
        df: DataFrame,
        updates: Mapping[str, str],
        condition: str = "true",
        scope: DataFrame | None = None,
    ) -> Future[DataFrame]:
        """Insert new rows and update existing rows that match on the grain; see ``operators.merges.merge_changes``.

        The target is pruned to the incoming keys before the join, which also identifies the files to rewrite. The keys
        are read several times, so ``scope`` can supply a cheaper DataFrame with at least one row per incoming row.
        """
        if table in self._last_queued:
            raise WarehouseError(
                f"A merge would not see this batch's open writes to {table}; commit them first"
            )
        spec = TABLES[table]
        keys_df = df if scope is None else scope
        row_counts = layout.count_rows_by_partition(table, keys_df)
        existing_df = self.revise(
            table, stored_rows(self.tables, table, keys_df, row_counts)
        )
        return self.upsert(
            table,
            merge_changes(
                existing_df, self.stamp(table, df), spec.grain, updates, condition
            ),
            row_counts,
        )

    def delete(
        self, table: str, condition: str, partitions: Collection[str] | None = None
    ) -> None:
        """Delete rows whose stored values match a condition, optionally only in the given partitions.

        The predicate is pushed down to the scan, and only files that contain a matching row are rewritten.
        """

        def delete_rows() -> None:
            if candidates := [
                s
                for s in self._segments(table)
                if partitions is None or s.overlaps(partitions)
            ]:
                files = (
                    read_segments(self._spark, table, candidates, located=True)
                    .filter(condition)
                    .select(FILE_PATH_COLUMN)
                    .distinct()
                )
                self._rewrite(
                    table,
                    (row[0] for row in files.collect()),
                    lambda df: delete_where(df, condition),
                )

        self._queue(table, delete_rows)

    def drop_partition(self, table: str, partition: str) -> None:
        """Drop a partition from a table. This is a metadata-only operation."""

        def drop_segments() -> None:
            self._state.segments[table] = [
                s for s in self._segments(table) if s.partition != partition
            ]

        self._queue(table, drop_segments)

    def stamp(self, table: str, df: DataFrame) -> DataFrame:
        """Add any of the table's audit columns (source, batch, user, timestamp) that are missing from ``df``."""
        missing_columns = (TABLES[table].columns.keys() & self._stamps.keys()) - set(
            df.columns
        )
        return (
            project(
                df,
                "*",
                **{name: self._stamps[name] for name in sorted(missing_columns)},
            )
            if missing_columns
            else df
        )

    def revise(self, table: str, existing_df: DataFrame) -> DataFrame:
        """Record this batch's id and the current tracked values in the revision columns, ahead of an update."""
        return (
            with_columns(existing_df, **revision_updates(table, self.batch_id))
            if TABLES[table].watched
            else existing_df
        )

    def last_id(self, table: str) -> int:
        """Return the highest id the table has ever held. Each segment is scanned for ids only once."""
        if segments := self._segments(table):
            self._count_ids(table, segments)
            self._state.segments[table] = [
                replace(segment, counted=True) for segment in segments
            ]
        return self._state.last_ids.get(table, 0)

    def start(self, step: Callable[..., T], *args: Any) -> Future[T]:
        """Run a step asynchronously. The commit waits for it and fails if the step fails."""
        future = self._threads.submit(
            inheritable_thread_target(self._spark)(step), *args
        )
        self._started.append(future)
        return future

    def commit(self) -> None:
        """Wait for all writes and publish them atomically. The batch remains usable afterwards."""
        self.settle()
        commit_state(self._folder, self._state)

    def settle(self) -> None:
        """Wait for all writes and make them visible in :attr:`tables` without committing."""
        self.wait()
        self._last_queued.clear()
        self.tables = replace(self.tables, segments=dict(self._state.segments))

    def wait(self) -> None:
        """Wait for all steps, including those started by other steps, and raise the first failure."""
        while self._started:
            self._started.pop(0).result()

    def __enter__(self) -> Batch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        with self.tables.scratch:
            self._threads.shutdown(cancel_futures=True)

    def _segments(self, table: str) -> list[Segment]:
        return self._state.segments.get(table, [])

    def _queue(self, table: str, step: Callable[[], T]) -> Future[T]:
        def run_after(previous: Future | None) -> T:
            if previous:
                previous.result()
            return step()

        with self._lock:
            self._last_queued[table] = self.start(
                run_after, self._last_queued.get(table)
            )
            return self._last_queued[table]

    def _count_ids(self, table: str, segments: list[Segment]) -> None:
        """Update the id high-water mark from the segments, so their ids are never reused even if they are removed."""
        if TABLES[table].id and (
            unscanned := [segment for segment in segments if not segment.counted]
        ):
            max_id = column_max(
                read_segments(self._spark, table, unscanned), TABLES[table].id
            )
            self._state.last_ids[table] = max(
                self._state.last_ids.get(table, 0), max_id or 0
            )

    def _add(
        self,
        table: str,
        df: DataFrame,
        segment_cache: SegmentsByTable | None,
        keep_stored: bool,
    ) -> DataFrame:
        if not keep_stored:
            self._count_ids(table, self._segments(table))
        segment_cache = {} if segment_cache is None else segment_cache
        if table not in segment_cache:
            output_df = self._arranged(
                table, df, numbered=TABLES[table].id not in df.columns
            )
            segment_cache[table] = self._write(table, output_df)
        self._state.segments[table] = (
            self._segments(table) if keep_stored else []
        ) + segment_cache[table]
        return read_segments(self._spark, table, segment_cache[table])

    def _supersede(
        self, table: str, new_segments: list[Segment], replaced: DataFrame | None
    ) -> None:
        """Rewrite the affected files without the replaced rows (copy-on-write), then register the new segments."""
        spec = TABLES[table]
        if self._segments(table) and (new_segments or replaced is not None):
            if replaced is None:
                key_schema = ", ".join(
                    [
                        *(f"{name} {spec.columns[name]}" for name in spec.key),
                        f"{FILE_PATH_COLUMN} string",
                    ]
                )
                replaced = self._spark.read.schema(key_schema).parquet(
                    *(segment.path for segment in new_segments)
                )
            replaced = replaced.filter(f"{FILE_PATH_COLUMN} IS NOT NULL")
            key_bytes_by_file = dict(
                aggregate(
                    replaced, [FILE_PATH_COLUMN], size=f"sum({key_size_sql(spec.key)})"
                ).collect()
            )
            filter_rows = partial(
                without_keys,
                keys=replaced.selectExpr(*spec.key),
                key_bytes=sum(key_bytes_by_file.values()),
            )
            self._rewrite(
                table, key_bytes_by_file, filter_rows, lay_out=bool(spec.partition)
            )
        self._state.segments[table] = self._segments(table) + new_segments

    def _rewrite(
        self,
        table: str,
        files: Iterable[str],
        filter_rows: Callable[[DataFrame], DataFrame],
        lay_out: bool = False,
    ) -> None:
        """Rewrite the given files with only the rows that ``filter_rows`` retains, without repartitioning.

        With ``lay_out``, all unpartitioned segments are also rewritten as a one-time migration to the table's layout.
        """
        stale, unchanged = split_segments_by_files(
            self._spark, table, self._segments(table), files
        )
        if lay_out:
            stale, unchanged = stale + [s for s in unchanged if not s.partition], [
                s for s in unchanged if s.partition
            ]
        self._count_ids(table, stale)
        rewritten = []
        if conforming := [
            segment
            for segment in stale
            if segment.partition or not TABLES[table].partition
        ]:
            df = filter_rows(read_segments(self._spark, table, conforming))
            rewritten += self._write(
                table, layout.sort_within_partitions(table, df, self.settings)
            )
        if unpartitioned := [
            segment
            for segment in stale
            if TABLES[table].partition and not segment.partition
        ]:
            existing_df = read_segments(self._spark, table, unpartitioned)
            df = filter_rows(existing_df)
            if lay_out:
                row_counts = (
                    layout.count_rows_by_partition(table, existing_df)
                    if TABLES[table].gathered
                    else None
                )
                df = self._arranged(table, df, row_counts)
            rewritten += self._write(table, df)
        self._state.segments[table] = unchanged + [
            replace(segment, counted=True) for segment in rewritten
        ]

    def _arranged(
        self,
        table: str,
        df: DataFrame,
        row_counts: Mapping[str, int] | None = None,
        numbered: bool = False,
    ) -> DataFrame:
        """Conform rows to the table's schema and layout with at most one shuffle, adding missing audit columns."""
        spec = TABLES[table]
        last_id = self.last_id(table) if numbered and spec.id and spec.grain else None
        exprs = self._stamps | {name: name for name in df.columns}
        dtypes = {**spec.columns, FILE_PATH_COLUMN: "string"}
        typed_df = project(
            df,
            **{
                name: f"CAST({exprs[name]} AS {dtypes[name]})"
                for name in dtypes
                if name in exprs
            },
        )
        if not (spec.gathered and (spec.partition or spec.order)):
            typed_df = (
                typed_df
                if last_id is None
                else assign_ids(typed_df, spec.id, spec.grain, last_id)
            )
            return layout.sort_within_partitions(table, typed_df, self.settings)
        if last_id is not None and row_counts is None:
            typed_df = self.tables.scratch.materialize(typed_df)
            row_counts = layout.count_rows_by_partition(table, typed_df)
        return layout.gathered(table, typed_df, self.settings, row_counts, last_id)

    def _write(self, table: str, df: DataFrame, subfolder: str = "") -> list[Segment]:
        """Write rows to a new directory, partitioned by whichever partition columns ``df`` contains."""
        relative_path = (
            f"{table}/{self._state.version + 1:010d}-{uuid4().hex[:12]}{subfolder}"
        )
        path = self._folder.path(relative_path)
        writer = layout.build_file_writer(table, df, self.settings)
        partition_columns = [
            column
            for column in layout.get_partition_columns(table, self.settings)
            if column in df.columns
        ]
        writer.save(path, partitionBy=partition_columns or None)
        if not partition_columns:
            return [Segment(path)]
        partition_dirs = self._folder.names(
            "/".join([relative_path, *(f"{column}=*" for column in partition_columns)]),
            len(partition_columns),
        )
        return [
            Segment(f"{path}/{subdir}", subdir.split("/")[0].removeprefix("part="))
            for subdir in partition_dirs
        ]
