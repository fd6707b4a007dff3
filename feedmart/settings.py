"""Site settings: all values that vary by distributor or country."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any


@dataclass(frozen=True)
class RouteRule:
    """A routing rule. A feed line matches when it satisfies every condition that is set."""

    document_types: tuple[str, ...] = ()
    owner: str | None = None
    customers: tuple[int, ...] = ()
    reasons: tuple[str, ...] = ()
    reason_prefix: str | None = None
    needs_quantity: bool = False


def _split_codes(text: str) -> tuple[str, ...]:
    return tuple(text.split())


# The distributor's document types for consignment stock movements.
STOCK_RULES = (
    RouteRule(
        _split_codes(
            "OP O4 O1 T1 TU TP CN SA SG SO TE CO OS S5 S8 I1 I2 IA IE IF IG IH IO"
        )
    ),
)

# The document types for deliveries and credits to end customers.
STREET_RULES = (
    RouteRule(_split_codes("SO SA SF SG SD CO CR CU TE"), needs_quantity=True),
)

# The document types, owners, house accounts and reason codes that identify distributor purchases from consignment.
CONSIGNMENT_RULES = (
    RouteRule(_split_codes("T1 TU"), owner="P", customers=(3384, 3385, 3386, 3387)),
    RouteRule(_split_codes("T1 T8"), owner="T", customers=(3389, 3390, 3391)),
    RouteRule(_split_codes("T9"), owner="T"),
    RouteRule(_split_codes("I1"), owner="P", reason_prefix="W"),
    RouteRule(
        _split_codes("CR"), owner="P", reasons=_split_codes("R02 R03 R04 R05 R11")
    ),
    RouteRule(_split_codes("IF S8 SA SO SD SG CO PI IM TA"), owner="P"),
    RouteRule(reasons=_split_codes("I21")),
)


@dataclass(frozen=True)
class Settings:
    """Per-site configuration for a distributor's feed. The defaults describe a Swedish pharmaceutical wholesaler."""

    # Identifiers for the feed's sender, and the source names used for its keys in the crosswalk.
    feed_system: str = "FEED"
    feed_table: str = "FEED"
    product_system: str = "ERP"
    distributor_name: str = "Distributor"
    facility_id: int = 9999
    record_tag: str = "TMR"
    header_tag: str = "HDR"
    footer_tag: str = "END"

    # Fallbacks used when a sale's value has no match in the master data.
    default_brick: str = "099"
    default_currency: str = "SEK"
    default_org_type: str = "IP"

    # Constant column values written by the loads.
    price_country: str = "SE"
    price_type: str = "CIF"
    price_org_type: str = "WLSR"
    unit: str = "PACKS"
    sales_type: str = "STRTSLS"
    stock_location: str = "Unknown"
    stock_status: str = "A"
    purchased_flag: int = 0

    # Stop words in customer names, which do not help identify the customer.
    name_noise_word: str = "APOTEKET"
    legal_forms: tuple[str, ...] = ("AB",)

    stock_rules: tuple[RouteRule, ...] = STOCK_RULES
    street_rules: tuple[RouteRule, ...] = STREET_RULES
    consignment_rules: tuple[RouteRule, ...] = CONSIGNMENT_RULES

    # Fail the price, stock and street sales flows on a malformed date, instead of excluding the line.
    strict_dates: bool = False
    # Keep earlier files' pending street lines when a new file is loaded, instead of replacing them.
    keep_pending: bool = False

    # Maximum rows per file in updatable tables, and maximum keys listed in a scan predicate.
    # Neither affects results.
    rows_per_file: int = 2_000_000
    listed_keys: int = 5_000

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> Settings:
        """Build settings from parsed TOML or JSON. Unknown keys raise an error."""
        fields = _lists_to_tuples(values)
        for name in fields.keys() & {
            "stock_rules",
            "street_rules",
            "consignment_rules",
        }:
            fields[name] = tuple(
                RouteRule(**_lists_to_tuples(rule)) for rule in fields[name]
            )
        return cls(**fields)


def _lists_to_tuples(values: Mapping[str, Any]) -> dict[str, Any]:
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in values.items()
    }


DEFAULTS = Settings()
