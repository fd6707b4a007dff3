"""The lot master: production lots with their products and expiry dates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedmart.domain import crosswalk
from feedmart.domain.feed import Feed
from feedmart.domain.products import ITEM_KEY_COLUMNS
from feedmart.functions.dates import parse_date
from feedmart.functions.keys import item_key
from feedmart.functions.literals import literal
from feedmart.functions.rejects import all_missing_keys, missing_key_when
from feedmart.operators.frames import (
    aggregate,
    with_columns,
    column_max,
    project,
    union_by_name,
)
from feedmart.operators.ids import assign_ids
from feedmart.operators.lookups import first_row_per_key, lookup_join
from feedmart.settings import Settings
from feedmart.sources.keyed import LookupKeys
from feedmart.sources.tables import Tables

# Shorter lot values are placeholders. Stock uses a stricter minimum length than the lot master.
HAS_LOT_NUMBER = "length(lot) > 1"
HAS_STOCK_LOT_NUMBER = "length(lot) > 2"

IS_MISSING_DATA = "expiry_date IS NULL"
_IS_VALID = f"NOT ({IS_MISSING_DATA}) AND product_id IS NOT NULL"

IS_ACCEPTED = "outcome IN ('new', 'refreshed')"
IS_REJECTED = "outcome IN ('E', 'H')"
MISSING_KEYS = all_missing_keys(
    missing_key_when("outcome = 'H'", "PRODUCT", "item_key")
)

# A refreshed lot is written only if it differs from the stored row.
DIFFERS_FROM_STORED = (
    "NOT (product_id <=> stored.product_id AND expiry_date <=> stored.expiry_date)"
)


def get_first_lot_lines(feed: Feed) -> DataFrame:
    """Return the first line per lot and run, across all document types, with ``expiry_date`` parsed."""
    lines = feed.lines().filter(HAS_LOT_NUMBER)
    projected = project(
        lines,
        "run_date",
        "src_seq",
        "file_date",
        *ITEM_KEY_COLUMNS,
        lot_code="lot",
        expiry_text="expiry_date",
    )
    # Picking a row with string columns needs a sort. A lot's lines are mostly duplicates, so hash-aggregate first.
    first_seen_aggs = {
        "src_seq": "min(src_seq)",
        "file_date": "min_by(file_date, src_seq)",
    }
    deduplicated = aggregate(
        projected,
        ["lot_code", "run_date", *ITEM_KEY_COLUMNS, "expiry_text"],
        **first_seen_aggs,
    )
    first_lines = first_row_per_key(
        deduplicated.selectExpr(*projected.columns), ["lot_code", "run_date"], "src_seq"
    )
    return with_columns(
        first_lines,
        expiry_date=parse_date("expiry_text"),
        item_key=item_key("nordic_item_number"),
    )


def classify_lots(feed: Feed) -> DataFrame:
    """Classify each lot for a single run over the feed. Only its first line is used, even if a later one is valid.

    A line is valid if it has a valid expiry date and a product. For a known lot, ``outcome`` is refreshed if the
    line is valid, otherwise skipped. For an unknown lot it is new if valid, otherwise E (bad date) or H (no product).
    """
    return classify_lots_for_run(
        feed.with_product(get_first_lot_lines(feed)), feed.tables
    )


def classify_lots_for_run(
    first_lines: DataFrame, tables: Tables, lot_codes: LookupKeys | None = None
) -> DataFrame:
    """Like :func:`classify_lots`, given one run's first lines with their products and, optionally, their lot codes."""
    return _assign_outcomes(
        lookup_join(
            first_lines, crosswalk.get_lot_links(tables, lot_codes), ["lot_code"]
        ),
        known="lot_link IS NOT NULL",
    )


def classify_lots_by_file(
    first_lines: DataFrame,
    reactivated: DataFrame,
    tables: Tables,
    lot_codes: LookupKeys,
) -> DataFrame:
    """Like :func:`classify_lots`, given the first lines of multiple runs. Each run sees the writes of earlier runs."""
    dated_links = project(
        reactivated,
        "lot_code",
        "lot_id",
        lot_link="xref_id",
        since="date_add(file_date, 1)",
    )
    lines = _with_link_as_of_run(
        first_lines,
        union_by_name([crosswalk.get_lot_links(tables, lot_codes), dated_links]),
    )
    is_registered = (
        f"min(IF({_IS_VALID}, run_date, NULL)) OVER (PARTITION BY lot_code) < run_date"
    )
    return _assign_outcomes(lines, known=f"lot_link IS NOT NULL OR {is_registered}")


def find_reactivated_links(
    first_lines: DataFrame, tables: Tables, lot_codes: LookupKeys
) -> DataFrame:
    """Return the feed's unusable lot xref rows that a run reactivates, with the ``file_date`` of the first such run.

    A code's first valid line confirms its linked lot, which reactivates every row that references that lot.
    A reactivated row can supersede another code's link before that code has confirmed its own lot. Each conflict
    depends only on earlier files, so the fixed-point iteration converges, usually in the first pass.
    """
    unusable_links = project(
        crosswalk.get_unusable_links(tables, "LOT"),
        "xref_id",
        lot_code="source_key",
        lot_id="target_id",
    )
    first_valid = aggregate(
        first_lines.filter(_IS_VALID), ["lot_code"], confirmed_on="min(run_date)"
    )
    candidates = lookup_join(
        first_valid.join(crosswalk.get_lot_links(tables, lot_codes), "lot_code"),
        unusable_links,
        ["lot_id"],
        "left_semi",
    )
    confirmed = candidates = tables.scratch.materialize(candidates)
    while True:
        reactivated = lookup_join(
            unusable_links,
            aggregate(confirmed, ["lot_id"], file_date="min(confirmed_on)"),
            ["lot_id"],
            "inner",
        )
        conflicts = lookup_join(
            reactivated.drop("lot_id"), candidates, ["lot_code"], "inner"
        )
        superseded = conflicts.filter(
            "xref_id < lot_link AND file_date < confirmed_on"
        ).selectExpr("lot_code")
        previous_count = confirmed.count()
        confirmed = lookup_join(candidates, superseded, ["lot_code"], "left_anti")
        if (
            not previous_count
            or (confirmed := tables.scratch.materialize(confirmed)).count()
            == previous_count
        ):
            return reactivated


def _assign_outcomes(lines: DataFrame, known: str) -> DataFrame:
    return project(
        with_columns(lines, known=known),
        "lot_code",
        "src_seq",
        "file_date",
        "item_key",
        outcome=f"""CASE
            WHEN known THEN IF({_IS_VALID}, 'refreshed', 'skipped')
            WHEN {IS_MISSING_DATA} THEN 'E'
            WHEN product_id IS NULL THEN 'H'
            ELSE 'new'
        END""",
        product_id=f"IF({_IS_VALID}, product_id, NULL)",
        expiry_date="expiry_date",
        linked_lot_id="lot_id",
    )


def last_lot_id(tables: Tables, at_least: int = 0) -> int:
    """Return the highest lot id in the lot master or any system's xref rows. Skips row groups below ``at_least``."""
    linked_ids = project(
        tables.scan("xref").filter("target_table = 'LOT'"), lot_id="target_id"
    )
    used_ids = union_by_name([linked_ids, tables.scan("lot").selectExpr("lot_id")])
    return column_max(used_ids.filter(f"lot_id > {at_least}"), "lot_id") or at_least


def with_new_ids(outcomes: DataFrame, last_id: int) -> DataFrame:
    """Add ``new_lot_id``, populated for new lots only."""
    return assign_ids(
        outcomes, "new_lot_id", ["src_seq"], last_id, where="outcome = 'new'"
    )


def build_lot_master_rows(outcomes: DataFrame, settings: Settings) -> DataFrame:
    """Build a master row per accepted code, with its first run's id and last run's values. Requires ``new_lot_id``."""
    lots = aggregate(
        outcomes.filter(IS_ACCEPTED),
        ["lot_code"],
        lot_id="min_by(coalesce(new_lot_id, linked_lot_id), file_date)",
        product_id="max_by(product_id, file_date)",
        expiry_date="max_by(expiry_date, file_date)",
        file_date="min(file_date)",
    )
    return with_columns(lots, purchased_flag=literal(settings.purchased_flag))


def build_new_lot_links(outcomes: DataFrame, settings: Settings) -> DataFrame:
    """Build the crosswalk rows that register the new lots."""
    mappings = project(
        outcomes.filter("outcome = 'new'"),
        source_key="lot_code",
        target_table="'LOT'",
        target_id="new_lot_id",
    )
    return crosswalk.build_new_links(mappings, settings)


def build_revalidated_links(
    outcomes: DataFrame, tables: Tables, batch_id: int | None = None
) -> DataFrame:
    """Build updates that mark crosswalk rows of any system as valid when the feed has confirmed their lot."""
    confirmed_ids = project(
        outcomes.filter("outcome = 'refreshed'"), target_id="linked_lot_id"
    )
    return crosswalk.build_flag_updates(tables, "LOT", confirmed_ids, "V", batch_id)


def build_lot_rejects(outcomes: DataFrame, settings: Settings) -> dict[str, DataFrame]:
    """Build the reject table rows for new lots that could not be registered."""
    rejects = project(
        outcomes.filter(IS_REJECTED),
        "src_seq",
        "file_date",
        "lot_code",
        "expiry_date",
        purchased_flag=literal(settings.purchased_flag),
        reject_status="outcome",
        missing=MISSING_KEYS,
    )
    return {"lot_reject": rejects}


def with_lot_link(
    df: DataFrame, feed: Feed, lot_codes: LookupKeys | None = None
) -> DataFrame:
    """Add ``lot_link`` and ``lot_id`` by ``lot_code``, as of the end of the lot flow in each row's run.

    If ``lot_codes`` is given, only the matching part of the crosswalk is read.
    """
    tables = feed.tables
    visible_since = feed.written_since()
    if not feed.file_by_file:
        return lookup_join(df, crosswalk.get_lot_links(tables, lot_codes), ["lot_code"])
    usable_xrefs = crosswalk.usable_rows(
        tables, feed.settings.feed_system, "LOT", keys=lot_codes
    )
    new_lots = project(
        tables.read("staged_lot", "outcome = 'new'"),
        target_id="new_lot_id",
        added=visible_since,
    )
    reactivated = project(tables.read("revived_link"), "xref_id", revived=visible_since)
    dated_links = project(
        lookup_join(
            lookup_join(usable_xrefs, new_lots, ["target_id"]), reactivated, ["xref_id"]
        ),
        lot_code="source_key",
        lot_link="xref_id",
        lot_id="target_id",
        since="coalesce(added, revived)",
    )
    return _with_link_as_of_run(df, dated_links)


def _with_link_as_of_run(df: DataFrame, links: DataFrame) -> DataFrame:
    """Join each row to the lowest-id link effective on its run date. A null ``since`` means always effective."""
    links_by_date = aggregate(
        links, ["lot_code", "since"], link="min(struct(lot_link, lot_id, since))"
    )
    # The collected list is bounded: a lot code has at most one entry per file.
    joined = lookup_join(
        df,
        aggregate(links_by_date, ["lot_code"], links="collect_list(link)"),
        ["lot_code"],
    )
    resolved = with_columns(
        joined,
        link="array_min(filter(links, link -> (link.since > run_date) IS NOT TRUE))",
    )
    return resolved.selectExpr(*df.columns, "link.lot_link", "link.lot_id")
