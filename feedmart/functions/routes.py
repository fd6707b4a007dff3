"""SQL predicates that identify data lines and route them to flows.

Routes overlap: an ordinary delivery is a stock movement, a purchase by the distributor and a sale to a
customer. The predicates treat empty strings as null, so they can be pushed down to scans of raw files.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from feedmart.functions.literals import literal, is_in
from feedmart.settings import RouteRule, Settings


@dataclass(frozen=True)
class Route:
    """Routing configuration for a flow: its rules setting, multiplier column and staging table."""

    flow: str
    rules: str
    multiplier: str
    staging_table: str


STOCK = Route("CSTK", "stock_rules", "stock_mult", "staged_stock")
STREET = Route("SSAL", "street_rules", "street_mult", "staged_street")
CONSIGNMENT = Route("CSAL", "consignment_rules", "consign_mult", "staged_consignment")
ROUTES = (STOCK, STREET, CONSIGNMENT)


def is_data_line(settings: Settings) -> str:
    """Return a SQL predicate that excludes headers, footers and corrupt records. Untagged lines count as data."""
    return f"(start_tag IS NULL OR {is_in('start_tag', [settings.record_tag, ''])})"


def matches_any_route(routes: Iterable[Route], settings: Settings) -> str:
    """Return a SQL predicate that is true for lines matching any of the routes, and false or null otherwise."""
    rules = [rule for route in routes for rule in getattr(settings, route.rules)]
    return f"({' OR '.join(map(_rule_predicate, rules)) or 'false'})"


def matching_flow_codes(routes: Iterable[Route], settings: Settings) -> str:
    """Return SQL for an array with one entry per route: its flow code if the line matches, otherwise null."""
    codes = (
        f"IF({matches_any_route([route], settings)}, {literal(route.flow)}, NULL)"
        for route in routes
    )
    return f"array({', '.join(codes)})"


def flow_multiplier(flow_column: str) -> str:
    """Return SQL that selects the translation multiplier for the flow code in ``flow_column``."""
    return f"CASE {flow_column} {' '.join(f'WHEN {literal(route.flow)} THEN {route.multiplier}' for route in ROUTES)} END"


def _rule_predicate(rule: RouteRule) -> str:
    conditions = []
    if rule.document_types:
        conditions.append(is_in("document_type", rule.document_types))
    if rule.owner:
        conditions.append(f"owner = {literal(rule.owner)}")
    if rule.customers:
        conditions.append(is_in("customer_number_1", rule.customers))
    if rule.reasons:
        conditions.append(is_in("reason_code", rule.reasons))
    if rule.reason_prefix:
        conditions.append(f"startswith(reason_code, {literal(rule.reason_prefix)})")
    if rule.needs_quantity:
        conditions.append("qty != 0")
    return f"({' AND '.join(conditions) or 'true'})"
