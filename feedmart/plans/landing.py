"""Ingest the distributor's text files into the typed feed table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from feedmart.domain.feed import line_hash
from feedmart.errors import FeedmartError, NoCompleteDeliveryError
from feedmart.functions.literals import is_in
from feedmart.operators.digests import ordered_digests
from feedmart.operators.frames import aggregate, with_columns, union_by_name
from feedmart.operators.lookups import lookup_join
from feedmart.operators.running import running_totals
from feedmart.plans import file_digests
from feedmart.sources import deliveries
from feedmart.sources.batch import Batch
from feedmart.sources.deliveries import DELIVERY_KEY, STANDARD_LAYOUT, FileLayout
from feedmart.sources.files import Folder
from feedmart.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


def land_files(
    warehouse: Warehouse,
    source: str | DataFrame,
    layout: FileLayout = STANDARD_LAYOUT,
    keep_other_days: bool = False,
    only_whole: bool = True,
) -> int:
    """Land each day's latest complete delivery in ``feed`` and return the batch id.

    Headers, footers and well-formed lines with another tag are dropped. Malformed lines are written unchanged to
    ``damaged_line``. Every delivery, landed or not, is recorded in ``delivery`` with its line counts.

    Args:
        warehouse: The target warehouse.
        source: A directory of deliveries, or raw lines with ``line_id``, ``file_date``, ``delivery_no`` and ``text``.
        layout: The format of the input files.
        keep_other_days: Overwrite only the landed days, so that the feed accumulates history for reporting.
            A delivery never replaces one with a higher number. Load such a feed with a backfill.
        only_whole: Whether a delivery must begin with a header and end with a footer.

    Raises:
        NoCompleteDeliveryError: If the feed would be overwritten but no delivery is complete. The deliveries are
            recorded and the feed is unchanged. Returning silently would let the next load double-count the previous file.
    """
    with warehouse.run("LAND") as batch:
        if (
            not land_in_batch(batch, source, layout, keep_other_days, only_whole)
            and not keep_other_days
        ):
            batch.commit()
            raise NoCompleteDeliveryError(
                "No delivery is whole, so the feed still holds the files that were landed before"
            )
    return batch.batch_id


def land_in_batch(
    batch: Batch,
    source: str | DataFrame,
    layout: FileLayout,
    keep_other_days: bool,
    only_whole: bool,
) -> bool:
    """Run :func:`land_files` in an existing batch, making the writes visible to it. Return whether anything landed."""
    tables = batch.tables
    lines = deliveries.parse_lines(
        _read_numbered_lines(batch, source, layout), layout, batch.settings
    )
    parsed = tables.scratch.materialize(lines)
    incoming = tables.scratch.materialize(
        batch.stamp("delivery", deliveries.summarize_deliveries(parsed))
    )
    incoming = with_columns(incoming, landed="whole" if only_whole else "true")
    preserve_feed = keep_other_days or incoming.filter("landed").isEmpty()
    delivery_log = batch.replace(
        "delivery",
        _merge_deliveries(tables.read("delivery", str(preserve_feed)), incoming),
    ).result()
    incoming = delivery_log.filter(f"batch_id = {batch.batch_id}")
    landed_by_day = dict(
        aggregate(incoming, ["file_date"], landed="bool_or(landed)").collect()
    )
    if skipped_days := sorted(
        str(day) for day in landed_by_day if not landed_by_day[day]
    ):
        _log.warning("No delivery landed for %s", ", ".join(skipped_days))
    if not (landed_days := [day for day in landed_by_day if landed_by_day[day]]):
        batch.settle()
        return False

    landed_lines = lookup_join(
        parsed,
        incoming.filter("landed").select(DELIVERY_KEY),
        DELIVERY_KEY,
        "left_semi",
        nullable=DELIVERY_KEY,
    )
    for table, rows in (
        ("feed", deliveries.to_feed_rows(landed_lines)),
        ("damaged_line", landed_lines.filter("kind = 'damaged'")),
    ):
        if preserve_feed:
            batch.delete(
                table,
                is_in("file_date", landed_days),
                partitions=set(map(str, landed_days)),
            )
        (batch.append if preserve_feed else batch.replace)(table, rows)
    existing_digests = file_digests.get_landed_digests(batch) if preserve_feed else {}
    new_digests = dict(
        ordered_digests(
            landed_lines, ["file_date"], "line_number", line_hash("kind = 'data'")
        ).collect()
    )
    batch.settle()
    file_digests.record_digests(batch, existing_digests | new_digests)
    return True


def _read_numbered_lines(
    batch: Batch, source: str | DataFrame, layout: FileLayout
) -> DataFrame:
    if isinstance(source, DataFrame):
        lines = source.select("line_id", *DELIVERY_KEY, "text")
        return running_totals(
            lines, DELIVERY_KEY, ["line_id"], {"line_number": "1"}, batch.tables.scratch
        )
    if not Folder(batch.tables.spark, source).names("file_date=*"):
        raise FeedmartError(f"There are no deliveries in {source}")
    return deliveries.read_lines(batch.tables.spark, str(source), layout)


def _merge_deliveries(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming deliveries into the delivery log. An incoming delivery without a number counts as the latest."""
    combined = union_by_name(
        [with_columns(existing, is_new="false"), with_columns(incoming, is_new="true")]
    )
    recency_order = (
        "is_new AND delivery_no IS NULL DESC, delivery_no DESC NULLS LAST, is_new DESC"
    )
    is_latest = f"row_number() OVER (PARTITION BY file_date ORDER BY landed DESC, {recency_order}) = 1"
    version = (
        "row_number() OVER (PARTITION BY file_date, delivery_no ORDER BY batch_id DESC)"
    )
    return with_columns(
        combined, landed=f"landed AND {is_latest}", version=version
    ).filter("landed OR version = 1")
