"""Data quality checks on the crosswalk, translation rules and other tables that the loads depend on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.domain import prices, products, translation
from feedmart.domain.crosswalk import IS_USABLE_LINK, get_holds, links, usable_rows
from feedmart.domain.feed import file_span, open_feed
from feedmart.domain.organisations import find_org_clusters
from feedmart.functions.literals import literal
from feedmart.functions.measures import plain_sum
from feedmart.functions.routes import ROUTES, flow_multiplier
from feedmart.operators.frames import aggregate, with_columns, project, union_by_name
from feedmart.operators.lookups import lookup_join
from feedmart.schemas import QTY, TABLES
from feedmart.settings import DEFAULTS, Settings
from feedmart.sources.warehouse import open_tables

# Foreign keys as (child table, column, parent table, row filter).
FOREIGN_KEYS = (
    ("xref", "target_id", "product", f"{IS_USABLE_LINK} AND target_table = 'PRODUCT'"),
    ("xref", "target_id", "org", f"{IS_USABLE_LINK} AND target_table = 'ORG'"),
    ("org", "brick_area_id", "geo_area", "true"),
    ("org_address", "org_id", "org", "true"),
    ("item_price", "product_id", "product", "true"),
    ("item_price", "currency_id", "currency", "true"),
    ("item_price", "area_id", "geo_area", "true"),
    ("product_stock", "product_id", "product", "true"),
)

# Upserted tables, which must be unique on their natural key (grain) as well as their id.
NATURAL_KEY_TABLES = ("item_price", "lot_stock", "product_stock", "sales_fact")


def dangling_references(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return rows whose foreign key references a missing product, organisation, area or currency."""
    tables = open_tables(spark, data_dir, settings)
    references = union_by_name(
        project(
            tables.scan(table).filter(f"{column} IS NOT NULL AND {row_filter}"),
            table_name=literal(table),
            column_name=literal(column),
            row_id=TABLES[table].id,
            missing_id=column,
            parent=literal(parent),
        )
        for table, column, parent, row_filter in FOREIGN_KEYS
    )
    parent_keys = union_by_name(
        project(
            tables.scan(parent), parent=literal(parent), missing_id=TABLES[parent].id
        )
        for parent in sorted({parent for _, _, parent, _ in FOREIGN_KEYS})
    )
    return lookup_join(
        references, parent_keys, ["parent", "missing_id"], "left_anti"
    ).drop("parent")


def table_key_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count duplicate primary and natural keys per table, since Parquet does not enforce uniqueness."""
    tables = open_tables(spark, data_dir, settings)
    unique_keys = [
        (table, TABLES[table].key)
        for table in sorted(tables.segments)
        if TABLES[table].key
    ]
    unique_keys += [
        (table, TABLES[table].grain)
        for table in NATURAL_KEY_TABLES
        if table in tables.segments
    ]
    key_values = union_by_name(
        project(
            tables.scan(table),
            table_name=literal(table),
            key_columns=literal(", ".join(key_columns)),
            key_value=f"CAST(struct({', '.join(key_columns)}) AS string)",
        )
        for table, key_columns in unique_keys
    )
    return aggregate(
        aggregate(key_values, key_values.columns, copies="count(*)"),
        ["table_name", "key_columns"],
        row_count="sum(copies)",
        repeated_keys="count_if(copies > 1)",
        surplus_rows="sum(copies - 1)",
    )


def xref_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return crosswalk keys with ambiguous or null targets, or with redundant or duplicate holds."""
    key_stats = aggregate(
        open_tables(spark, data_dir, settings).read("xref"),
        ["source_system", "target_table", "source_key"],
        usable_rows=f"count_if({IS_USABLE_LINK})",
        targets=f"count(DISTINCT IF({IS_USABLE_LINK}, target_id, NULL))",
        null_targets=f"count_if({IS_USABLE_LINK} AND target_id IS NULL)",
        holds="count_if(hold_flag = 'H')",
        chosen_target_id=f"min_by(target_id, IF({IS_USABLE_LINK}, xref_id, NULL))",
    )
    return key_stats.filter(
        "targets > 1 OR null_targets > 0 OR holds > 1 OR (holds > 0 AND usable_rows > 0)"
    )


def ineffective_links(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return product and product group links stored under the feed's source system, where no load reads them.

    Holds are created under the feed system but items are looked up under the product system, so linking
    such a hold releases no lines. ``verdict`` shows whether the product system's link is absent, agrees or differs.
    """
    feed = open_feed(spark, data_dir, settings)

    def get_system_links(
        system: str, link_column: str, target_column: str
    ) -> DataFrame:
        usable = {
            table: usable_rows(feed.tables, system, table)
            for table in ("PRODUCT", "PRODUCT_GROUP")
        }
        return union_by_name(
            with_columns(
                links(df, "item_key", link_column, target_column),
                target_table=literal(table),
            )
            for table, df in usable.items()
        )

    feed_links = get_system_links(settings.feed_system, "xref_id", "target_id")
    effective_links = get_system_links(
        settings.product_system, "effective_link", "effective_id"
    )
    line_counts = aggregate(feed.lines(*ROUTES), ["item_key"], lines="count(*)")
    return project(
        feed_links.join(effective_links, ["target_table", "item_key"], "left").join(
            line_counts, "item_key", "left"
        ),
        *("xref_id", "target_table", "item_key", "target_id", "effective_id"),
        verdict="IF(effective_link IS NULL, 'absent', IF(effective_id <=> target_id, 'agrees', 'differs'))",
        lines="coalesce(lines, 0)",
    )


def hold_ageing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the held keys in the data stewards' backlog by target table and age bucket, as of the report date."""
    tables = open_tables(spark, data_dir, settings)
    created_date = "date_from_unix_date(int(floor(unix_seconds(created_at) / 86400)))"
    held_keys = aggregate(
        get_holds(tables),
        ["target_table", "source_key"],
        holds="count(*)",
        since=f"min({created_date})",
    )
    age_days = f"datediff({file_span(tables).last}, since)"
    bucket = f"""CASE
        WHEN {age_days} <= 30 THEN '0_30'
        WHEN {age_days} <= 90 THEN '31_90'
        WHEN {age_days} <= 365 THEN '91_365'
        WHEN {age_days} > 365 THEN 'older'
        ELSE 'unknown'
    END"""
    return aggregate(
        held_keys,
        ["target_table", f"{bucket} AS age"],
        keys="count(*)",
        holds="sum(holds)",
        oldest="min(since)",
    )


def active_price_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return products with missing, multiple or stale active prices, which late-arriving lines and purges can cause."""
    price_stats = aggregate(
        open_tables(spark, data_dir, settings).read(
            "item_price", prices.HAS_PRODUCT_AND_DATE
        ),
        ["product_id"],
        active_prices="count_if(status = 'A')",
        latest_date="max(effective_date)",
        latest_active_date="max(IF(status = 'A', effective_date, NULL))",
    )
    problem_expr = """CASE
        WHEN active_prices = 0 THEN 'none_active'
        WHEN active_prices > 1 THEN 'several_active'
        WHEN latest_active_date < latest_date THEN 'outdated'
    END"""
    audited = price_stats.selectExpr(
        "product_id", f"{problem_expr} AS problem", "* EXCEPT (product_id)"
    )
    return audited.filter("problem IS NOT NULL")


def translation_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return volumes for code combinations whose translation rules are missing, conflict or have no multiplier."""
    feed = open_feed(spark, data_dir, settings)
    usage = aggregate(
        feed.lines_by_flow(),
        ["flow", *translation.CODE_COLUMNS],
        lines="count(*)",
        raw_qty=plain_sum("qty", QTY),
        first_file_date="min(file_date)",
        last_file_date="max(file_date)",
    )
    checks = {column: f"""CASE
            WHEN count({column}) = 0 THEN 'null_multiplier'
            WHEN count({column}) < count(*) OR min({column}) < max({column}) THEN 'conflict'
        END""" for column in (route.multiplier for route in ROUTES)}
    rules = aggregate(
        translation.get_translation_rules(feed.tables),
        translation.CODE_COLUMNS,
        rules="count(*)",
        **checks,
    )
    audited = with_columns(
        translation.join_rules_by_code(usage, rules),
        problem=f"IF(rules IS NULL, 'missing', {flow_multiplier('flow')})",
        rules="coalesce(rules, 0)",
    )
    return audited.filter("problem IS NOT NULL").selectExpr(
        *usage.columns[:4], "problem", "rules", *usage.columns[4:]
    )


def resolve_item_products(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve each feed item to a product and report the match method: link, unique code prefix or unmatched."""
    feed = open_feed(spark, data_dir, settings)
    return products.resolve_items(
        aggregate(feed.lines(), products.ITEM_KEY_COLUMNS, lines="count(*)"),
        feed.tables,
    )


def org_identity_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return merge candidates: clusters of organisations connected directly or transitively by shared source keys."""
    members = find_org_clusters(open_tables(spark, data_dir, settings))
    return lookup_join(
        members,
        aggregate(members, ["cluster_id"], cluster_size="count(*)"),
        ["cluster_id"],
        "inner",
    )
