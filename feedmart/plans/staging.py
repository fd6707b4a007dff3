"""Manage the staging tables, which hold the translated lines of each route's latest run.

The street staging table also holds lines that have not been loaded yet, so all new lines must be staged through
:func:`stage_street_lines` and :func:`get_replaced_lines`.
"""

from __future__ import annotations

from concurrent.futures import Future

from pyspark.sql import DataFrame

from feedmart.domain import events
from feedmart.domain.feed import Feed
from feedmart.domain.products import ITEM_KEY_COLUMNS
from feedmart.domain.translation import CODE_COLUMNS
from feedmart.errors import WarehouseError
from feedmart.functions.literals import literal
from feedmart.functions.routes import ROUTES, STREET, Route
from feedmart.operators.frames import with_columns, union_by_name
from feedmart.sources.batch import Batch, SegmentsByTable
from feedmart.sources.tables import Tables

# Street staging portion numbers: pending lines, lines replaced by a later file, and the first sales portion.
PENDING_PORTION = 0
REPLACED = PENDING_PORTION - 1
FIRST_PORTION = PENDING_PORTION + 1

# Staging columns read by the stock and consignment flows.
_FLOW_INPUT_COLUMNS = (
    *(
        "src_seq",
        "file_date",
        "transaction_date",
        "day",
        *ITEM_KEY_COLUMNS,
        "customer_number_1",
        *CODE_COLUMNS,
        "translated",
    ),
    *(
        "reason_code2",
        "currency",
        "lot",
        "qty",
        "list_price_purchase",
        "list_price_sales",
    ),
)


def stage(batch: Batch, feed: Feed, route: Route) -> Feed:
    """Overwrite a route's staging table with its translated lines and return a feed backed by the staged data.

    The table holds the last run's lines with all columns. For a multi-run feed, the lines of every run are also
    materialized to scratch, pruned to the columns that the flows read.
    """
    lines = feed.staged(route, all_columns=True)
    if route is STREET:
        return feed.reading(route, stage_pending_lines(batch, feed, lines))
    write_future = batch.replace(
        route.staging_table,
        lines.filter(last_run_predicate(feed)),
        feed.staging_folders,
    )
    if feed.file_by_file:
        return feed.reading(
            route,
            batch.tables.scratch.materialize(
                feed.staged(route).selectExpr(*_FLOW_INPUT_COLUMNS)
            ),
        )
    return feed.reading(route, write_future.result())


def stage_all(batch: Batch, feed: Feed) -> None:
    """Overwrite the staging tables of all three routes."""
    for route in ROUTES:
        batch.start(stage, batch, feed, route)


def stage_pending_lines(batch: Batch, feed: Feed, lines: DataFrame) -> DataFrame:
    """Stage street lines for a later run. Existing pending lines are either kept, or replaced with one warning each."""
    keep_pending = batch.settings.keep_pending
    staged = stage_street_lines(
        batch,
        with_columns(lines, portion=pending_portion_sql(feed, keep_pending)),
        keep_pending,
    ).result()
    if not keep_pending:
        batch.append(
            "event_log",
            events.build_discard_events(
                get_replaced_lines(batch.tables, staged), STREET.flow
            ),
        )
    return staged


def stage_street_lines(
    batch: Batch,
    lines: DataFrame,
    keep_pending: bool,
    folders: SegmentsByTable | None = None,
) -> Future[DataFrame]:
    """Write street lines with their portions. Raise if an interrupted load still has sales in staging."""
    require_no_unfinished_portions(batch.tables)
    write_future = (batch.append if keep_pending else batch.replace)(
        STREET.staging_table, lines, folders
    )
    batch.drop_partition(STREET.staging_table, str(REPLACED))
    return write_future


def get_replaced_lines(previous_tables: Tables, staged: DataFrame) -> DataFrame:
    """Return the pending lines being replaced: those already stored, and those from every new file except the last."""
    replaced_dfs = (
        previous_tables.read(STREET.staging_table),
        staged.filter(f"portion = {REPLACED}"),
    )
    return union_by_name(df.selectExpr("src_seq", "file_date") for df in replaced_dfs)


def pending_portion_sql(feed: Feed, keep_pending: bool) -> str:
    """Return the SQL expression for the portion of a street line that is not loaded by its own run."""
    return f"IF({'true' if keep_pending else last_run_predicate(feed)}, {PENDING_PORTION}, {REPLACED})"


def get_unfinished_portions(tables: Tables) -> list[int]:
    """Return the sales portions left in staging by an interrupted load."""
    return sorted(
        portion
        for portion in map(int, tables.partitions(STREET.staging_table))
        if portion >= FIRST_PORTION
    )


def require_no_unfinished_portions(tables: Tables) -> None:
    """Raise ``WarehouseError`` if staging still contains unloaded sales portions."""
    if get_unfinished_portions(tables):
        raise WarehouseError(
            "A stopped street sales load has sales left in staging; resume it first"
        )


def last_run_predicate(feed: Feed) -> str:
    """Return a SQL predicate matching the lines that remain in staging after the feed's last run."""
    return (
        f"file_date = {literal(max(feed.files(), default=None))}"
        if feed.file_by_file
        else "true"
    )
