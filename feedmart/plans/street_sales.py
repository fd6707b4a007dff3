"""Flow SSAL: load street sales into the daily sales fact table, and keep the other street lines for replay.

Lines are translated, resolved to their keys and staged once, in partitions called *portions*. Portion 0 holds
pending lines that cannot be loaded yet; the others hold sales. Loading a portion merges it into the fact table
and drops its staging partition in the same commit, so a line is always in exactly one of the two. Sales are
staged only temporarily, so columns that no rule reads are stored for pending lines only.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.domain import events, street
from feedmart.domain.feed import Feed
from feedmart.domain.translation import CODE_COLUMNS
from feedmart.functions.keys import customer_key, item_key
from feedmart.functions.literals import literal, is_in
from feedmart.functions.routes import STREET
from feedmart.functions.text import blank_to_null
from feedmart.operators.frames import aggregate, with_columns, project, union_by_name
from feedmart.plans import staging
from feedmart.plans.flow import Flow, PreparedInputs, validate_dates, require_master_row
from feedmart.plans.quarantine import quarantine, report_rejects, write_rejects
from feedmart.plans.staging import FIRST_PORTION, PENDING_PORTION
from feedmart.schemas import FEED_COLUMNS, TABLES
from feedmart.sources.batch import Batch
from feedmart.sources.keyed import stored_rows
from feedmart.sources.layout import partition_name_sql
from feedmart.sources.tables import Tables
from feedmart.sources.warehouse import Warehouse

STREET_STAGING_TABLE = STREET.staging_table
RETRACTION_FLOW_CODE = "RTRC"
BOOKMARK = "street_sales_staged_by"

# Staging columns needed to build facts, rejects and events.
_LOAD_COLUMNS = (
    *(
        "src_seq",
        "file_date",
        "day",
        "customer_number_1",
        "nordic_item_number",
        *CODE_COLUMNS,
        "translated",
    ),
    *("qty", "list_price_purchase", "list_price_sales", "waits_for", *street.FACT_KEYS),
)

# String columns not used by any lookup. They are cleansed only for the lines that retain them.
_PASSTHROUGH_STRING_COLUMNS = [
    name
    for name, dtype in FEED_COLUMNS.items()
    if dtype == "string" and name not in (*_LOAD_COLUMNS, "subgeoreg_1", "currency")
]

LoadMode = Literal["load", "replay", "resume"]
PortionListener = Callable[[int], None]


def run_street_sales(
    warehouse: Warehouse,
    records: DataFrame | None = None,
    *,
    mode: LoadMode = "load",
    portions: int = 1,
    on_portion: PortionListener | None = None,
    batch_id: int | None = None,
) -> int:
    """Run only the street sales flow and return its batch id.

    Args:
        warehouse: The target warehouse.
        records: The feed rows to load. Defaults to the landed feed. Only used in ``load`` mode.
        mode: ``load`` stages the feed and loads it. ``replay`` retries the stored pending lines after data
            stewards have linked keys. ``resume`` loads the portions left in staging by an interrupted load.
        portions: The number of commits to split the load into. With one, the load is atomic.
        on_portion: Callback invoked with each portion's number after its own commit. It can raise to stop the run.
        batch_id: The batch id to use. The call is a no-op if the flow has already finished under this id.
    """
    if mode == "load":
        flow = Flow(
            STREET.flow, partial(load_sales, portions=portions, on_portion=on_portion)
        )
        return flow.run(warehouse, records, batch_id=batch_id)
    step = {
        "replay": replay_pending,
        "resume": partial(load_portions, on_portion=on_portion),
    }[mode]
    if batch_id is not None and warehouse.has_finished(STREET.flow, batch_id):
        return batch_id
    with warehouse.run(STREET.flow, batch_id) as batch:
        step(batch)
    return batch.batch_id


def retract_sales(warehouse: Warehouse, file_date: date) -> int:
    """Reverse one file's contribution to the sales fact table and return the batch id.

    Subtracts exactly what the file's loads and replays added, regardless of later feed or crosswalk changes.
    Rows with no contribution from other files are deleted; the rest keep their id and batch id. The file's pending
    lines are also deleted, and it is no longer marked as loaded by this flow. Its rejects and holds are retained.
    """
    with warehouse.run(RETRACTION_FLOW_CODE) as batch:
        retract_files(batch, [file_date])
    return batch.batch_id


def retract_files(batch: Batch, file_dates: Collection[date]) -> None:
    """Retract several files as in :func:`retract_sales`. Dropping each file's share partition is metadata-only."""
    tables = batch.tables
    file_predicate = is_in("file_date", file_dates)
    partitions = set(map(str, file_dates))
    staging.require_no_unfinished_portions(tables)
    shares = tables.read("sales_share", partitions=partitions)
    if sales_dates := [
        row.sales_date for row in shares.select("sales_date").distinct().collect()
    ]:
        remaining_shares = tables.read(
            "sales_share",
            is_in("sales_date", sales_dates),
            tables.partitions("sales_share") - partitions,
        )
        facts = batch.revise("sales_fact", stored_rows(tables, "sales_fact", shares))
        adjusted_facts = tables.scratch.materialize(
            street.subtract_file_shares(facts, shares, remaining_shares)
        )
        batch.upsert(
            "sales_fact",
            adjusted_facts.filter("NOT lines <=> 0"),
            replaced=adjusted_facts,
        )
        for partition in partitions:
            batch.drop_partition("sales_share", partition)
    batch.delete(STREET_STAGING_TABLE, file_predicate)
    batch.delete("loaded_file", f"{file_predicate} AND flow = {literal(STREET.flow)}")


def load_sales(
    batch: Batch,
    feed: Feed,
    portions: int = 1,
    on_portion: PortionListener | None = None,
    keep_pending: bool = False,
) -> None:
    """Stage the feed's street lines, load the sales, and leave the rest pending.

    Pending lines from earlier runs are replaced with one warning each, unless ``keep_pending`` is set here or in settings.
    """
    if batch.progress.get(BOOKMARK) == batch.batch_id:
        # This is a retry of a run that already committed its staging, and possibly some portions.
        load_portions(batch, on_portion)
        return
    report_line_issues(batch, stage_sales(batch, feed, portions, keep_pending))
    if portions > 1:
        batch.progress[BOOKMARK] = batch.batch_id
        batch.commit()
        load_portions(batch, on_portion)


def stage_sales(
    batch: Batch, feed: Feed, portions: int = 1, keep_pending: bool = False
) -> PreparedInputs:
    """Stage street lines with their keys and portions, and write the rejects. A single portion is loaded immediately."""
    lines = feed.staged(STREET, all_columns=True, raw=_PASSTHROUGH_STRING_COLUMNS)
    validate_dates(lines, batch.settings)
    seller = _get_seller(batch.tables)
    retain_pending = keep_pending or feed.settings.keep_pending
    assigned = _assign_portions(
        lines,
        batch.tables,
        seller,
        _sale_portion_sql(feed, portions),
        staging.pending_portion_sql(feed, retain_pending),
    )
    # Lines split into a caller-specific number of portions cannot be reused by another attempt.
    folders = feed.staging_folders if portions == 1 else None
    staged = staging.stage_street_lines(
        batch, assigned, retain_pending, folders
    ).result()
    rejects_future = batch.start(
        write_rejects,
        batch,
        street.build_sales_rejects(staged, batch.tables, seller.org_id),
    )
    if portions == 1:
        _load_portion(batch, staged, FIRST_PORTION, seller.org_id)
    discard_events = (
        []
        if retain_pending
        else [
            events.build_discard_events(
                staging.get_replaced_lines(batch.tables, staged), STREET.flow
            )
        ]
    )
    warnings = union_by_name(
        [events.build_translation_events(staged, literal(STREET.flow)), *discard_events]
    )
    return {"rejects": rejects_future.result(), "warnings": warnings}


def report_line_issues(batch: Batch, prepared: PreparedInputs) -> None:
    """Report the rejects, untranslated lines and replaced pending lines from :func:`stage_sales`."""
    batch.append("event_log", prepared["warnings"])
    report_rejects(batch, prepared["rejects"])


def load_portions(batch: Batch, on_portion: PortionListener | None = None) -> None:
    """Load the staged portions sequentially, committing after each."""
    seller = _get_seller(batch.tables)
    for portion in staging.get_unfinished_portions(batch.tables):
        _load_portion(
            batch,
            batch.tables.read(STREET_STAGING_TABLE, partitions={str(portion)}),
            portion,
            seller.org_id,
        )
        batch.commit()
        if on_portion:
            on_portion(portion)


def load_staged_sales(batch: Batch, feed: Feed) -> None:
    """Load sales from lines staged without resolved keys, and leave the rest pending."""
    new_lines = feed.staged(STREET).filter("waits_for IS NULL")
    validate_dates(new_lines, batch.settings)
    batch.append(
        "event_log", events.build_translation_events(new_lines, literal(STREET.flow))
    )
    replay_pending(batch, replayed=False)


def replay_pending(batch: Batch, replayed: bool = True) -> None:
    """Retry key lookups for the staged lines and load those that now resolve. The lines are already translated."""
    staging.require_no_unfinished_portions(batch.tables)
    seller = _get_seller(batch.tables)
    lines = with_columns(
        batch.tables.read(STREET_STAGING_TABLE).drop(*street.FACT_KEYS),
        customer_key=customer_key("customer_number_1"),
        item_key=item_key("nordic_item_number"),
    )
    assigned = _assign_portions(
        lines, batch.tables, seller, str(FIRST_PORTION), str(PENDING_PORTION)
    )
    staged = batch.replace(STREET_STAGING_TABLE, assigned).result()
    batch.start(
        quarantine,
        batch,
        street.build_sales_rejects(staged, batch.tables, seller.org_id),
    )
    _load_portion(batch, staged, FIRST_PORTION, seller.org_id, replayed)


def _load_portion(
    batch: Batch,
    staged: DataFrame,
    portion: int,
    provider_id: int | None,
    replayed: bool = False,
) -> None:
    sales = staged.filter(f"portion = {portion}")
    shares_future = batch.append(
        "sales_share",
        street.aggregate_sales_facts(
            sales, batch.tables, provider_id, replayed, per_file=True
        ),
    )
    facts = street.roll_up_file_shares(
        shares_future.result(), batch.settings, provider_id
    )
    batch.merge("sales_fact", facts, street.FACT_UPDATES, scope=shares_future.result())
    batch.drop_partition(STREET_STAGING_TABLE, str(portion))


def _get_seller(tables: Tables) -> street.Seller:
    seller = street.Seller.find(tables)
    require_master_row(
        seller.org_id, f"organisation named {tables.settings.distributor_name}"
    )
    return seller


def _resolve_keys(lines: DataFrame, tables: Tables, seller: street.Seller) -> DataFrame:
    """Add the fact keys to the lines. Raise if a line with a period needs a default that is missing."""
    resolved = street.with_fact_keys(lines, tables, seller)
    for default_id, description, key_column in (
        (
            seller.default_area_id,
            f"default brick {tables.settings.default_brick}",
            "area_id",
        ),
        (
            seller.default_currency_id,
            f"default currency {tables.settings.default_currency}",
            "currency_id",
        ),
    ):
        require_master_row(
            default_id,
            description,
            resolved.filter(f"period_id IS NOT NULL AND {key_column} IS NULL"),
        )
    return resolved


def _assign_portions(
    lines: DataFrame,
    tables: Tables,
    seller: street.Seller,
    sale_portion_expr: str,
    pending_portion_expr: str,
) -> DataFrame:
    """Resolve keys and assign ``portion`` from the given SQL expressions. Sales keep only the values needed to load."""
    passthrough_columns = [
        name
        for name in TABLES[STREET_STAGING_TABLE].columns
        if name in set(lines.columns) - {*_LOAD_COLUMNS, "portion"}
    ]
    # Pack the passthrough columns: every lookup copies the row, and a struct is copied as a single block.
    packed = with_columns(lines, _carried=f"struct({', '.join(passthrough_columns)})")
    assigned = project(
        _resolve_keys(packed, tables, seller),
        *_LOAD_COLUMNS,
        _carried="IF(waits_for IS NULL, NULL, _carried)",
        portion=f"IF(waits_for IS NULL, {sale_portion_expr}, {pending_portion_expr})",
    )
    # The write needs this sort anyway. Unpacking after it lets all lookups fit in one whole-stage codegen method.
    ordered = assigned.sortWithinPartitions(
        F.expr(partition_name_sql(STREET_STAGING_TABLE))
    )
    unpacked = ordered.selectExpr(*_LOAD_COLUMNS, "_carried.*", "portion")
    return with_columns(
        unpacked,
        **{
            name: blank_to_null(name)
            for name in passthrough_columns
            if name in _PASSTHROUGH_STRING_COLUMNS
        },
    )


def _sale_portion_sql(feed: Feed, portions: int) -> str:
    """Return SQL that splits sales into equal-sized ranges by arrival order, so each touches few fact partitions."""
    if portions < 1:
        raise ValueError("portions must be at least 1")
    if portions == 1:
        return str(FIRST_PORTION)
    percentiles = ", ".join(f"{i} / {portions}" for i in range(1, portions))
    bounds = (
        aggregate(
            feed.lines(STREET),
            [],
            bounds=f"percentile_approx(src_seq, array({percentiles}))",
        )
        .first()
        .bounds
    )
    return " + ".join(
        [
            str(FIRST_PORTION),
            *(f"IF(src_seq > {bound}, 1, 0)" for bound in bounds or []),
        ]
    )


STREET_SALES = Flow(
    STREET.flow,
    lambda batch, feed: report_line_issues(batch, feed.prepared),
    stage_sales,
)
