"""Apply a step to each micro-batch of a feed stream with exactly-once semantics.

Late-arriving lines must never be dropped, so watermarks cannot be used to evict state. To avoid an
unbounded state store, the streams keep their state in the warehouse tables they maintain, where
old partitions are left untouched.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedmart.domain.feed import Feed
from feedmart.functions.routes import Route, matches_any_route
from feedmart.schemas import FEED_COLUMNS, TABLES, WORKING_COLUMNS
from feedmart.sources.batch import Batch
from feedmart.sources.warehouse import Warehouse


def read_feed_stream(
    spark: SparkSession, input_dir: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream feed rows from Parquet files arriving in a directory, using the declared schema."""
    reader = spark.readStream.schema(TABLES["feed"].ddl).option(
        "recursiveFileLookup", True
    )
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(input_dir)


@dataclass(frozen=True)
class FeedStream:
    """A streaming job that applies a step to each micro-batch of the feed.

    Attributes:
        code: The flow code used to audit micro-batches and name the stream's checkpoint.
        apply: The function that processes each micro-batch.
        routes: The routes to read. Other lines are filtered out in the scan. If empty, all lines are read.
        all_columns: Whether the step also needs the pass-through columns.
    """

    code: str
    apply: Callable[[Batch, Feed], object]
    routes: tuple[Route, ...] = ()
    all_columns: bool = False

    def start(
        self, records: DataFrame, warehouse: Warehouse, interval: str | None = None
    ) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint.

        Spark replays any micro-batch whose completion was not checkpointed. Each epoch ID is committed
        atomically with the micro-batch's writes, so replays are detected and skipped.

        Args:
            records: A streaming DataFrame of feed rows.
            warehouse: The warehouse that stores the tables and the stream's checkpoint.
            interval: The trigger interval, such as ``"1 minute"``. If omitted, the stream processes
                all available data and stops.
        """
        progress_key = f"stream_{self.code}"

        def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
            if epoch_id > warehouse.progress(progress_key, -1):
                with warehouse.run(self.code) as batch:
                    self.apply(batch, Feed.of(batch_df, batch.tables))
                    batch.progress[progress_key] = epoch_id

        if self.routes:
            records = records.filter(matches_any_route(self.routes, warehouse.settings))
        projected_records = records.selectExpr(
            *(FEED_COLUMNS if self.all_columns else WORKING_COLUMNS)
        )
        writer = projected_records.writeStream.foreachBatch(process_batch)
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.start(
            checkpointLocation=warehouse.folder.path(f"_streams/{self.code}")
        )

    def catch_up(self, records: DataFrame, warehouse: Warehouse) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(records, warehouse).awaitTermination()
