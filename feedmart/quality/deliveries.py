"""Detect changes between successive deliveries of the same day's file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.domain.lots import HAS_LOT_NUMBER
from feedmart.functions.literals import literal
from feedmart.functions.routes import ROUTES, matches_any_route
from feedmart.functions.text import content_digest
from feedmart.operators.digests import ordered_digests
from feedmart.operators.frames import aggregate, with_columns, project
from feedmart.operators.lookups import lookup_join
from feedmart.schemas import FILE_COLUMNS
from feedmart.settings import DEFAULTS, Settings
from feedmart.sources.deliveries import (
    DELIVERY_KEY,
    STANDARD_LAYOUT,
    FileLayout,
    parse_lines,
    find_complete_deliveries,
)
from feedmart.sources.scratch import ScratchDir
from feedmart.sources.warehouse import open_tables

_DELIVERY_FLOW_KEYS = [*DELIVERY_KEY, "flow"]


def compare_resent_deliveries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each resent file as same, reordered or changed, both overall and for the lines that each flow reads."""
    tables = open_tables(spark, data_dir, settings)
    lines = project(
        tables.read("delivery_line"), *DELIVERY_KEY, "text", line_number="line_id"
    )
    return compare_deliveries(lines, tables.scratch, settings=settings)


def compare_deliveries(
    lines: DataFrame,
    scratch: ScratchDir,
    layout: FileLayout = STANDARD_LAYOUT,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare the data lines of consecutive complete deliveries for the same day, returning one row per pair and flow.

    Lines are equal if their 41 typed fields match, regardless of quoting or formatting. Equal lines are matched
    one-to-one, and unmatched lines count as ``added`` or ``removed``. The flow ALL covers every line.

    Only resent days are parsed, and lines are shuffled as digests. No delivery is sorted in a single task.

    Args:
        lines: Raw lines, as returned by ``read_lines``. Line numbers must be ordered but need not be consecutive.
        scratch: The scratch directory for materialized digests.
        layout: The format of the input files.
        settings: The site's tags and routes.
    """
    flow_predicates = {
        "ALL": "true",
        "CIFP": matches_any_route(ROUTES, settings),
        "LOT": HAS_LOT_NUMBER,
    }
    flow_predicates |= {
        route.flow: matches_any_route([route], settings) for route in ROUTES
    }
    versions = scratch.materialize(_get_delivery_versions(lines, layout, settings))
    resent_lines = lookup_join(lines, versions, DELIVERY_KEY, "left_semi")
    line_digests = project(
        parse_lines(resent_lines, layout, settings).filter("kind = 'data'"),
        *DELIVERY_KEY,
        "line_number",
        content=content_digest(FILE_COLUMNS),
        flows=f"array({', '.join(f'IF({predicate}, {literal(flow)}, NULL)' for flow, predicate in flow_predicates.items())})",
    )
    flow_lines = project(
        scratch.materialize(line_digests), "*", flow="explode(flows)"
    ).filter("flow IS NOT NULL")
    flow_digests = scratch.materialize(
        ordered_digests(
            flow_lines, _DELIVERY_FLOW_KEYS, "line_number", "xxhash64(content)"
        )
    )
    previous_digests = project(
        flow_digests,
        "file_date",
        "flow",
        previous_delivery_no="delivery_no",
        previous_digest="digest",
    )

    flow_expr = f"explode(array({', '.join(map(literal, flow_predicates))}))"
    compared = (
        project(
            versions.filter("previous_delivery_no IS NOT NULL"),
            *DELIVERY_KEY,
            "previous_delivery_no",
            flow=flow_expr,
        )
        .join(_diff_deliveries(flow_lines, versions), _DELIVERY_FLOW_KEYS, "left")
        .join(flow_digests, _DELIVERY_FLOW_KEYS, "left")
        .join(previous_digests, ["file_date", "previous_delivery_no", "flow"], "left")
    )
    counts = {
        name: f"coalesce({name}, 0)"
        for name in ("previous_lines", "lines", "added", "removed")
    }
    verdict = "IF(added + removed > 0, 'changed', IF(digest <=> previous_digest, 'same', 'reordered'))"
    return project(
        compared,
        *_DELIVERY_FLOW_KEYS,
        "previous_delivery_no",
        **counts,
        verdict=verdict,
    )


def _get_delivery_versions(
    lines: DataFrame, layout: FileLayout, settings: Settings
) -> DataFrame:
    """Return the complete deliveries of days that have several, with the previous and next delivery numbers."""
    complete_deliveries = find_complete_deliveries(lines, layout, settings)
    window_suffix = "(delivery_no) OVER (PARTITION BY file_date ORDER BY delivery_no)"
    versions = with_columns(
        complete_deliveries,
        previous_delivery_no=f"lag{window_suffix}",
        next_delivery_no=f"lead{window_suffix}",
    )
    return versions.filter(
        "previous_delivery_no IS NOT NULL OR next_delivery_no IS NOT NULL"
    )


def _diff_deliveries(flow_lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Count added and removed lines. Each line counts as new in its own delivery's diff and as old in the next one's."""
    current_delivery_expr = "IF(previous_delivery_no IS NULL, NULL, delivery_no)"
    stack_expr = f"stack(2, {current_delivery_expr}, true, next_delivery_no, false) AS (number, is_new)"
    stacked = lookup_join(flow_lines, versions, DELIVERY_KEY, "inner").selectExpr(
        "file_date", "flow", "content", stack_expr
    )
    content_counts = aggregate(
        stacked.filter("number IS NOT NULL"),
        ["file_date", "number AS delivery_no", "flow", "content"],
        new="count_if(is_new)",
        old="count_if(NOT is_new)",
    )
    diff_aggs = {
        "added": "sum(greatest(new - old, 0))",
        "removed": "sum(greatest(old - new, 0))",
    }
    return aggregate(
        content_counts,
        _DELIVERY_FLOW_KEYS,
        previous_lines="sum(old)",
        lines="sum(new)",
        **diff_aggs,
    )
