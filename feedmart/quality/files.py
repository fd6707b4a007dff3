"""Data quality checks on the feed files: completeness, validity, timeliness, outliers and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.domain import lots, masters, stock, street
from feedmart.domain.feed import HAS_UNPARSEABLE_DATE, open_feed
from feedmart.domain.translation import translate
from feedmart.functions.dates import invalid_date_reason, month_start
from feedmart.functions.literals import literal
from feedmart.functions.measures import EURO_VALUE, exact_add, total
from feedmart.functions.routes import (
    CONSIGNMENT,
    STOCK,
    STREET,
    is_data_line,
    matches_any_route,
)
from feedmart.functions.text import content_digest
from feedmart.operators.frames import aggregate, with_columns, project, union_by_name
from feedmart.operators.lookups import first_row_per_key, lookup_join
from feedmart.operators.quantiles import lower_median
from feedmart.operators.running import running_totals
from feedmart.schemas import FILE_COLUMNS, VALUE
from feedmart.settings import DEFAULTS, Settings
from feedmart.sources.tables import Tables
from feedmart.sources.warehouse import open_tables

# Outlier detection: minimum number of values per item and measure, and thresholds as factors of the median.
MIN_SAMPLE_SIZE = 20
QTY_OUTLIER_FACTOR = 20
PRICE_OUTLIER_FACTOR = 2

# Maximum factor by which a file's line count may differ from its weekday median, in either direction.
SIZE_OUTLIER_FACTOR = 2


def check_load_preconditions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check the master data and dates that the flows require, and count the lines each check affects."""
    feed = open_feed(spark, data_dir, settings)
    tables = feed.tables
    seller = street.Seller.find(tables)
    master_checks = {
        "distributor": (seller.org_id, "is_street OR is_consignment"),
        "distributor_address": (
            masters.get_first_address_id(tables, seller.org_id),
            "is_consignment",
        ),
        "country_area": (
            masters.country_area(tables),
            "is_stock OR is_street OR is_consignment",
        ),
        "default_area": (seller.default_area_id, "is_street AND area_defaulted"),
        "default_currency": (
            seller.default_currency_id,
            "(is_street OR is_consignment) AND currency_defaulted",
        ),
    }
    checks = {
        name: (literal(master_id is not None), affected)
        for name, (master_id, affected) in master_checks.items()
    }
    for route in ("street", "stock"):
        checks[f"{route}_dates"] = (
            f"{route}_dates = 0",
            f"is_{route} AND {HAS_UNPARSEABLE_DATE}",
        )

    lines = masters.with_currency(
        masters.with_area(_with_route_flags(feed.lines(), settings), tables, None),
        tables,
        None,
    )
    counts = aggregate(
        lines,
        [],
        **{name: f"count_if({affected})" for name, (_, affected) in checks.items()},
    )
    stack_args = ", ".join(
        f"{literal(name)}, {passed}, {name}" for name, (passed, _) in checks.items()
    )
    return counts.selectExpr(
        f"stack({len(checks)}, {stack_args}) AS (check_name, passed, lines)"
    )


def feed_file_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile each daily file's row counts by outcome: dropped, unrouted, routed, accepted as a movement or sale."""
    feed = open_feed(spark, data_dir, settings)
    translated = translate(
        _with_route_flags(feed.lines(), settings), feed.tables, STOCK.multiplier
    )
    is_routed = "(is_stock OR is_street OR is_consignment)"
    conditions = {
        "unrouted_lines": f"NOT {is_routed}",
        "routed_lines": is_routed,
        "stock_lines": "is_stock",
        "street_lines": "is_street",
        "consignment_lines": "is_consignment",
        "untranslated_lines": f"{is_routed} AND NOT translated",
        "movement_lines": f"is_stock AND qty != 0 AND {stock.IS_MOVEMENT}",
        "sold_lines": "is_street AND waits_for IS NULL",
        "pending_lines": "is_street AND waits_for IS NOT NULL",
    }
    line_counts = aggregate(
        street.with_required_keys(feed.with_product(translated), feed.tables),
        ["file_date"],
        **{name: f"count_if({condition})" for name, condition in conditions.items()},
    )
    files = _summarize_daily_files(feed.tables).filter("landed")
    return project(
        files.join(line_counts, "file_date", "left"),
        "file_date",
        "file_rows",
        dropped_rows="file_rows - coalesce(unrouted_lines + routed_lines, 0)",
        **{name: f"coalesce({name}, 0)" for name in conditions},
    )


def feed_delivery_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each day's file is missing, truncated, or far from the median size for its weekday.

    Covers the first to the last file date. A complete file begins with a header and ends with a footer.
    """
    tables = open_tables(spark, data_dir, settings)
    files = tables.scratch.materialize(_summarize_daily_files(tables))
    date_spine = aggregate(
        files, [], file_date="explode(sequence(min(file_date), max(file_date)))"
    )
    median_expr = "bigint(percentile_disc(0.5) WITHIN GROUP (ORDER BY data_lines))"
    medians = aggregate(
        files, ["weekday(file_date) AS weekday"], usual_lines=median_expr
    )
    return project(
        lookup_join(
            with_columns(
                date_spine.join(files, "file_date", "left"),
                weekday="weekday(file_date)",
            ),
            medians,
            ["weekday"],
        ),
        "file_date",
        data_lines="coalesce(data_lines, 0)",
        usual_lines="usual_lines",
        verdict=f"""CASE
            WHEN data_lines IS NULL THEN 'missing'
            WHEN NOT whole THEN 'cut_off'
            WHEN data_lines * {SIZE_OUTLIER_FACTOR} < usual_lines THEN 'thin'
            WHEN data_lines > {SIZE_OUTLIER_FACTOR} * usual_lines THEN 'swollen'
            ELSE 'ok'
        END""",
    )


def validate_feed_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per data line and failed rule: invalid date, invalid lot expiry date, or missing quantity."""
    rules = {
        "transaction_date": (
            invalid_date_reason("transaction_date"),
            "transaction_date",
        ),
        "expiry_date": (
            f"IF({lots.HAS_LOT_NUMBER}, {invalid_date_reason('expiry_date')}, NULL)",
            "expiry_date",
        ),
        "qty": ("IF(qty IS NULL, 'absent', NULL)", "CAST(NULL AS string)"),
    }
    rule_structs = ", ".join(
        f"named_struct('rule', {literal(rule)}, 'problem', {problem}, 'raw_value', {raw_value})"
        for rule, (problem, raw_value) in rules.items()
    )
    lines = open_feed(spark, data_dir, settings).lines()
    results = lines.selectExpr("src_seq", "file_date", f"inline(array({rule_structs}))")
    return results.filter("problem IS NOT NULL").selectExpr(
        "src_seq", "rule", "file_date", "problem", "raw_value"
    )


def resent_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return lines that duplicate an earlier line in all file columns. The loads do not deduplicate these.

    The wide rows are read only once, to compute a content hash. Duplicates are numbered in slices to handle
    skew, such as a single line sent a billion times.
    """
    feed = open_feed(spark, data_dir, settings)
    scratch = feed.tables.scratch
    lines = scratch.materialize(
        project(
            feed.lines(all_columns=True),
            "src_seq",
            "file_date",
            digest=content_digest(FILE_COLUMNS),
        )
    )
    digest_stats = aggregate(
        lines,
        ["digest"],
        first_src_seq="min(src_seq)",
        first_file_date="min_by(file_date, src_seq)",
        copies="count(*)",
    )
    occurrences = lookup_join(
        lines, digest_stats.filter("copies > 1"), ["digest"], "inner"
    )
    duplicates = occurrences.filter("src_seq > first_src_seq").drop("digest", "copies")
    numbered = running_totals(
        duplicates, ["first_src_seq"], ["src_seq"], {"copy_number": "1"}, scratch
    )
    return with_columns(numbered, copy_number="copy_number + 1")


def late_line_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile late-arriving lines per daily file: their delay and the number of earlier business days affected."""
    lines = open_feed(spark, data_dir, settings).lines()
    delay_counts = aggregate(
        lines, ["file_date", "datediff(file_date, day) AS delay"], lines="count(*)"
    )
    late_sum = "sum(IF(delay > 0, lines, 0)) OVER (PARTITION BY file_date{})"
    flagged = with_columns(
        delay_counts,
        past_middle=f"2 * {late_sum.format(' ORDER BY delay')} >= {late_sum.format('')}",
    )
    return aggregate(
        flagged,
        ["file_date"],
        undated_lines="sum(IF(delay IS NULL, lines, 0))",
        early_lines="sum(IF(delay < 0, lines, 0))",
        on_time_lines="sum(IF(delay = 0, lines, 0))",
        late_lines="sum(IF(delay > 0, lines, 0))",
        reopened_days="count_if(delay > 0)",
        max_delay="max(IF(delay > 0, delay, NULL))",
        median_delay="min(IF(delay > 0 AND past_middle, delay, NULL))",
    )


def unusual_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return street lines whose quantity or purchase price is an outlier relative to the item's exact median."""
    feed = open_feed(spark, data_dir, settings)
    lines = feed.lines(STREET).filter("nordic_item_number IS NOT NULL")
    observations = project(
        lines,
        "src_seq",
        "nordic_item_number",
        qty="CAST(abs(qty) AS decimal(19,4))",
        price="CAST(list_price_purchase AS decimal(19,4))",
    ).unpivot(
        ["src_seq", "nordic_item_number"], ["qty", "price"], "measure", "observed"
    )
    keys = ["nordic_item_number", "measure"]
    medians = lower_median(observations, keys, "observed", feed.tables.scratch)
    baselines = medians.filter(f"count >= {MIN_SAMPLE_SIZE} AND median > 0")
    qty_outlier = f"observed > {QTY_OUTLIER_FACTOR} * median"
    price_outlier = f"observed > {PRICE_OUTLIER_FACTOR} * median OR observed * {PRICE_OUTLIER_FACTOR} < median"
    outliers = lookup_join(observations, baselines, keys, "inner").filter(
        f"IF(measure = 'qty', {qty_outlier}, {price_outlier})"
    )
    return outliers.selectExpr(
        "src_seq", "measure", "nordic_item_number", "observed", "median AS typical"
    )


def invoice_value_gap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare list-price and invoiced values per month and currency. The warehouse stores only the former."""
    feed = open_feed(spark, data_dir, settings)
    lines = with_columns(
        feed.lines(STREET).filter("day IS NOT NULL"),
        unbalanced="gross_value - discount != net_value",
    )
    is_comparable = (
        "qty IS NOT NULL AND list_price_sales IS NOT NULL AND net_value IS NOT NULL"
    )
    list_total, invoiced_total = (
        total(f"IF({is_comparable}, {value}, NULL)", VALUE)
        for value in (EURO_VALUE, "net_value")
    )
    return aggregate(
        translate(lines, feed.tables, STREET.multiplier),
        [f"{month_start('day')} AS month", "currency AS currency_code"],
        lines="count(*)",
        compared_lines=f"count_if({is_comparable})",
        list_value=list_total,
        invoiced_value=invoiced_total,
        gap=exact_add(list_total, f"-{invoiced_total}"),
        unbalanced_lines="count_if(unbalanced)",
    )


def _with_route_flags(lines: DataFrame, settings: Settings) -> DataFrame:
    routes = {"is_stock": STOCK, "is_street": STREET, "is_consignment": CONSIGNMENT}
    return with_columns(
        lines,
        **{
            name: f"{matches_any_route([route], settings)} IS TRUE"
            for name, route in routes.items()
        },
    )


def _summarize_daily_files(tables: Tables) -> DataFrame:
    """Return ``file_rows``, ``data_lines`` and the ``whole`` (complete) and ``landed`` flags for each file date.

    Landing keeps only data lines, so the delivery record takes precedence for days it has landed. Other days
    fall back to their rows in the feed, then to their latest delivery.
    """
    settings = tables.settings
    is_header, is_footer = (
        f"start_tag <=> {literal(tag)}"
        for tag in (settings.header_tag, settings.footer_tag)
    )
    feed_stats = aggregate(
        tables.scan("feed"),
        ["file_date"],
        file_rows="count(*)",
        data_lines=f"count_if({is_data_line(settings)})",
        whole=f"min_by({is_header}, src_seq) AND max_by({is_footer}, src_seq)",
    )
    candidates = union_by_name(
        [tables.read("delivery"), with_columns(feed_stats, landed="true")]
    )
    return first_row_per_key(
        candidates,
        ["file_date"],
        "struct(NOT landed, batch_id IS NULL, ~batch_id, ~delivery_no)",
    )
