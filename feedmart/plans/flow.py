"""Shared logic for running flows, individually or in sequence, and validating their inputs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from datetime import date
from itertools import count
from typing import Any

from pyspark.sql import DataFrame

from feedmart.domain.feed import HAS_UNPARSEABLE_DATE, Feed
from feedmart.errors import MalformedDatesError, MissingMasterDataError
from feedmart.functions.routes import Route
from feedmart.operators.frames import lowest
from feedmart.plans import file_digests
from feedmart.plans.staging import stage
from feedmart.settings import Settings
from feedmart.sources.batch import Batch
from feedmart.sources.warehouse import Warehouse

PreparedInputs = Mapping[str, Any]

# Flow code for runs that execute only part of a flow. Their files are not recorded as loaded.
SCREENING_FLOW_CODE = "SCRN"


@dataclass(frozen=True)
class Flow:
    """A unit of the load that is audited under its own code and commits atomically.

    Attributes:
        code: The flow's name in the audit trail.
        apply: The sequential step, which sees all writes from earlier flows.
        prepare: The concurrent step, run first, for all work on tables that no other flow modifies. Its result is
            passed to ``apply`` in ``Feed.prepared``. Its writes and errors are deferred until the sequential step.
        needs_products: Whether the flow resolves the feed's items to products.
        route: The route to stage for the flow, if any. The flow reads that route's lines from staging.
    """

    code: str
    apply: Callable[[Batch, Feed], object] = lambda batch, feed: None
    prepare: Callable[[Batch, Feed], PreparedInputs | None] = lambda batch, feed: None
    needs_products: bool = False
    route: Route | None = None

    def begin(self, batch: Batch, feed: Feed) -> Feed:
        """Stage the flow's route, run ``prepare``, and return the feed to pass to :meth:`finish`."""
        staged_feed = stage(batch, feed, self.route) if self.route else feed
        return replace(staged_feed, prepared=self.prepare(batch, staged_feed) or {})

    def finish(self, batch: Batch, feed: Feed) -> None:
        """Run ``apply`` and, unless this is a screening run, record the feed's files as loaded."""
        if self.code != SCREENING_FLOW_CODE:
            batch.start(
                lambda: file_digests.record_loaded_files(batch, self.code, feed.files())
            )
        self.apply(batch, feed)

    def run(
        self,
        warehouse: Warehouse,
        records: DataFrame | None = None,
        *,
        batch_id: int | None = None,
        file_by_file: bool = False,
    ) -> int:
        """Run this flow on its own and return its batch id.

        Args:
            warehouse: The target warehouse.
            records: Feed rows, including headers and footers. Defaults to the landed feed.
            batch_id: The id to run under. If the flow has already finished under it, the call is a no-op, so
                scheduler retries are idempotent. Without an id, every call is a new run and loads its lines again.
            file_by_file: Produce the same result as loading each file separately in date order.
        """
        if batch_id is not None and warehouse.has_finished(self.code, batch_id):
            return batch_id
        with opened_feed(warehouse, [self], records, file_by_file) as feed:
            return run_remaining_flows(warehouse, [self], feed, {}, batch_id)[self.code]


def run_flows(
    warehouse: Warehouse,
    flows: Sequence[Flow],
    records: DataFrame | None = None,
    *,
    file_by_file: bool = False,
) -> dict[str, int]:
    """Run flows in order, each seeing the writes of earlier ones, and return their batch ids by flow code."""
    with opened_feed(warehouse, flows, records, file_by_file) as feed:
        return run_remaining_flows(warehouse, flows, feed, {})


def run_remaining_flows(
    warehouse: Warehouse,
    flows: Sequence[Flow],
    feed: Feed,
    completed: Mapping[str, int],
    batch_id: int | None = None,
    before_commit: Callable[[], None] = lambda: None,
) -> dict[str, int]:
    """Run the flows not in ``completed`` and return the batch ids of all flows. A failure aborts the remaining ones.

    No flow modifies translations or product and customer links, and most tables are owned by one flow. All flows
    are therefore prepared concurrently under preassigned batch ids, then finished and committed sequentially.
    ``before_commit`` is called once, after preparation starts and before anything is committed.
    """
    pending_flows = [flow for flow in flows if flow.code not in completed]
    with warehouse.writer, ExitStack() as stack:
        batch_ids = count(
            warehouse.last_batch_id() + 1 if batch_id is None else batch_id
        )
        drafts = [
            stack.enter_context(warehouse.drafts(next(batch_ids)))
            for _ in pending_flows
        ]
        flow_drafts = list(zip(pending_flows, drafts, strict=True))
        load_id = min(
            [*completed.values(), *(draft.batch_id for draft in drafts)], default=None
        )
        futures = [
            draft.start(flow.begin, draft, feed.against(draft.tables, load_id))
            for flow, draft in flow_drafts
        ]
        for flow, draft in flow_drafts:
            if flow.needs_products:
                draft.start(feed.item_products)
            if flow.code != SCREENING_FLOW_CODE:
                draft.start(feed.files)
        before_commit()
        for (flow, draft), future in zip(flow_drafts, futures, strict=True):
            with warehouse.run(flow.code, draft.batch_id) as batch:
                prepared_feed = future.result()
                batch.adopt(draft)
                flow.finish(batch, prepared_feed.against(batch.tables, load_id))
    return {**completed, **{flow.code: draft.batch_id for flow, draft in flow_drafts}}


@contextmanager
def opened_feed(
    warehouse: Warehouse,
    flows: Sequence[Flow],
    records: DataFrame | None,
    file_by_file: bool = False,
    digests: dict[date, int] | None = None,
) -> Iterator[Feed]:
    """Yield a load's shared feed over ``records`` (default: the landed feed), reusing any known digests."""
    tables = warehouse.tables()
    to_load = any(flow.code != SCREENING_FLOW_CODE for flow in flows) and any(
        flow.needs_products for flow in flows
    )
    recorded_digests = file_digests.read_recorded_digests(
        tables, warehouse.progress(file_digests.BOOKMARK)
    )
    if recorded_digests is not None and file_digests.is_landed_feed(records, tables):
        digests = recorded_digests
    with tables.scratch:
        yield Feed.of(
            tables.scan("feed") if records is None else records,
            tables,
            file_by_file,
            to_load,
            digests,
        )


def require_master_row(
    master_id: int | None, description: str, needed_by: DataFrame | None = None
) -> None:
    """Raise if a master data row is missing. If ``needed_by`` is given, raise only when it is non-empty."""
    if master_id is None and (needed_by is None or not needed_by.isEmpty()):
        raise MissingMasterDataError(f"The master data has no {description}")


def validate_dates(lines_df: DataFrame, settings: Settings) -> None:
    """Raise if ``strict_dates`` is enabled and any line has an unparseable date."""
    if settings.strict_dates:
        first_invalid_seq = lowest(lines_df.filter(HAS_UNPARSEABLE_DATE), "src_seq")
        if first_invalid_seq is not None:
            raise MalformedDatesError(
                f"Malformed transaction dates, first on the line with src_seq {first_invalid_seq}"
            )
