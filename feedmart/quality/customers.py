"""Reports that help data stewards prioritise unmatched customers and find candidate matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.domain import crosswalk, stewardship, street
from feedmart.domain.feed import open_feed
from feedmart.functions.measures import LOCAL_VALUE, total
from feedmart.functions.routes import STREET
from feedmart.functions.text import remove_spaces, remove_word
from feedmart.operators.frames import aggregate, with_columns, project
from feedmart.operators.lookups import lookup_join
from feedmart.operators.running import running_totals
from feedmart.operators.similarity import fuzzy_match_names
from feedmart.schemas import QTY, VALUE
from feedmart.settings import DEFAULTS, Settings
from feedmart.sources.warehouse import open_tables


def held_sales_priority(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank unmatched customers by the value of their pending street sales."""
    feed = open_feed(spark, data_dir, settings)
    lines = street.with_required_keys(
        feed.staged(STREET).filter("customer_number_1 IS NOT NULL"), feed.tables
    )
    pending_sales = aggregate(
        lines.filter("period_id IS NOT NULL AND customer_link IS NULL"),
        ["customer_key"],
        lines="count(*)",
        releasable_lines="count(group_link)",
        qty=total("qty", QTY),
        local_value=total(LOCAL_VALUE, VALUE),
        first_day="min(day)",
        last_day="max(day)",
    )
    holds = aggregate(
        crosswalk.get_holds(feed.tables, "ORG"),
        ["source_key AS customer_key"],
        has_hold="count(*) > 0",
    )
    flagged = with_columns(
        pending_sales.join(holds, "customer_key", "left"), has_hold="has_hold IS TRUE"
    )
    order_by = ["-local_value", "CAST(customer_key AS bigint)"]
    return running_totals(flagged, [], order_by, {"priority": "1"}, feed.tables.scratch)


def scoped_customer_lookup(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    source_table: str = "feed",
    target_table: str = "org",
) -> DataFrame:
    """Look up each line's customer link using only crosswalk rows from the given source table."""
    feed = open_feed(spark, data_dir, settings)
    scoped_xref = crosswalk.usable_rows(
        feed.tables, settings.feed_system, target_table, source_table
    )
    linked = lookup_join(
        feed.lines(),
        crosswalk.links(scoped_xref, "customer_key", target="org_id"),
        ["customer_key"],
    )
    return linked.selectExpr(
        "src_seq", "xref_id IS NOT NULL AS found", "xref_id", "org_id"
    )


def near_name_org_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, top: int = 3
) -> DataFrame:
    """Return each held customer's closest organisation name matches in the same postcode, within edit distance 2.

    Each distinct name is matched once, however many organisations share it. Ties between same-name organisations
    are broken by lowest id, so only the first ``top`` can rank and the rest are pruned before the join.
    """
    tables = open_tables(spark, data_dir, settings)

    def normalize_name(column: str) -> str:
        return remove_word(f"upper({column})", settings.name_noise_word.upper())

    def get_top_per_group(df: DataFrame, partition_by: str, order_by: str) -> DataFrame:
        ranked = with_columns(
            df,
            position=f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})",
        )
        return ranked.filter(f"position <= {top}")

    held_keys = crosswalk.get_holds(tables, "ORG").selectExpr("source_key").distinct()
    directory_entries = stewardship.join_directory(
        held_keys, stewardship.get_customer_directory(tables), "inner"
    )
    blocking_key = remove_spaces("postcode")
    customers = tables.scratch.materialize(
        project(
            directory_entries,
            "source_key",
            block=blocking_key,
            name=normalize_name("name"),
        ).distinct()
    )
    orgs = project(
        stewardship.get_org_addresses(tables),
        "org_id",
        block=blocking_key,
        candidate=normalize_name("short_name"),
    )
    same_postcode_orgs = lookup_join(
        orgs, customers.selectExpr("block").distinct(), ["block"], "left_semi"
    ).distinct()
    candidate_orgs = tables.scratch.materialize(
        get_top_per_group(same_postcode_orgs, "block, candidate", "org_id").drop(
            "position"
        )
    )

    matches = lookup_join(
        fuzzy_match_names(customers, candidate_orgs, tables.scratch),
        candidate_orgs,
        ["block", "candidate"],
        "inner",
    )
    candidate_pairs = lookup_join(
        customers,
        get_top_per_group(matches, "block, name", "distance, org_id"),
        ["block", "name"],
        "inner",
    )
    return get_top_per_group(
        aggregate(candidate_pairs, ["source_key", "org_id"], distance="min(distance)"),
        "source_key",
        "distance, org_id",
    )
