"""Explicit schemas and storage layouts for all tables. Schemas are never inferred from files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from feedmart.functions.dates import month_start, week_of

QTY = "decimal(18,3)"
MONEY = "decimal(18,4)"
VALUE = "decimal(38,7)"
MISSING_KEYS_TYPE = "array<struct<target_table:string,source_key:string>>"

# Added to tables with change-tracked columns: the batch that last wrote each row, and the row's previous values.
REVISION_COLUMNS = ("updated_batch_id", "revisions")


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, keys and write options.

    Attributes:
        columns: Column names and their SQL types, in order.
        id: The surrogate key column assigned to new rows, if any.
        grain: The columns that uniquely identify new rows within one write. Used as the merge key.
        partition: SQL expression for a row's partition value.
        placed_by_grain: Whether the grain determines the partition, which lets merges prune partitions.
        gathered: Whether to repartition by output file before writing, to avoid one file per task per partition.
        found_by: The grain column used as the lookup key, and therefore as the leading sort key within a partition.
        shared: Whether the table also holds rows from other sources. If so, this feed's rows go in separate files.
        watched: The columns that updates modify. Their previous values are retained; see ``functions.revisions``.
        totals: For append-only tables, the aggregate expressions that readers apply when grouping by the grain.
        format: The file format.
    """

    columns: Mapping[str, str]
    id: str | None = None
    grain: tuple[str, ...] = ()
    partition: str | None = None
    placed_by_grain: bool = True
    gathered: bool = True
    found_by: str | None = None
    shared: bool = False
    watched: tuple[str, ...] = ()
    totals: Mapping[str, str] | None = None
    format: str = "parquet"

    def __post_init__(self) -> None:
        if self.watched:
            tracked_fields = ",".join(
                f"{name}:{self.columns[name]}" for name in self.watched
            )
            revision_types = (
                "bigint",
                f"array<struct<batch_id:bigint,{tracked_fields}>>",
            )
            object.__setattr__(
                self,
                "columns",
                {
                    **self.columns,
                    **dict(zip(REVISION_COLUMNS, revision_types, strict=True)),
                },
            )

    @property
    def order(self) -> tuple[str, ...]:
        """The sort columns within a partition: ``found_by``, then the rest of the grain. Empty if unsorted."""
        return (
            tuple(dict.fromkeys([self.found_by, *self.grain])) if self.found_by else ()
        )

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def key(self) -> tuple[str, ...]:
        """The primary key columns: the surrogate key if there is one, otherwise the grain."""
        return (self.id,) if self.id else self.grain


def _parse_columns(column_defs: str) -> dict[str, str]:
    """Parse definitions like ``"org_id, name, founded date"``. Types default to bigint for ``*_id``, else string."""
    columns = {}
    for column_def in column_defs.split(", "):
        name, _, dtype = column_def.partition(" ")
        columns[name] = dtype or ("bigint" if name.endswith("_id") else "string")
    return columns


def _latest_price_field_sql(column: str) -> str:
    return f"max(struct(price_date, src_seq, unit_price)).{column}"


# Loads update prices that are not yet inactive, about one per product. Historical prices are partitioned by month.
OPEN_PRICES_PARTITION = "open"
PRICE_MONTH = "date_format(effective_date, 'yyyy-MM')"

# Partition the crosswalk by target table and by ranges of one million ids.
_XREF_PARTITION = """concat_ws('-',
    IF(target_table IN ('LOT', 'ORG'), target_table, 'other'), pmod(xref_id DIV 1000000, 64))"""

# The 41 fields of a line in the distributor's file, in file order.
FILE_COLUMNS = _parse_columns(
    "start_tag, transaction_date, principal_number, item_number, nordic_item_number bigint, "
    "principal_item_number, ean_code, customer_number_1 bigint, georeg_1, subgeoreg_1, country_1, "
    "customer_number_2, georeg_2, subgeoreg_2, country_2, warehouse, transaction_type, "
    "simplified_document_type, document_type, reason_code, return_reason, order_date, order_number, "
    "order_line, customer_order_number, principals_order_number, currency, owner, lot, expiry_date, "
    f"lot_status, qty {QTY}, backorder_date, gross_value {MONEY}, discount {MONEY}, net_value {MONEY}, "
    f"vat_value {MONEY}, vat_percentage, list_price_purchase {MONEY}, list_price_sales {MONEY}, product_class"
)

_ARRIVAL_COLUMNS = "src_seq bigint, file_date date"
_LINEAGE_COLUMNS = "source_system, batch_id"
_SALES_MEASURES = f"qty {QTY}, local_value {VALUE}, euro_value {VALUE}"

FEED_COLUMNS = _parse_columns(_ARRIVAL_COLUMNS) | FILE_COLUMNS

# The feed columns used by business rules. The rest are only passed through to staging.
WORKING_COLUMNS = {
    name: FEED_COLUMNS[name]
    for name in (
        "src_seq file_date start_tag transaction_date nordic_item_number principal_item_number customer_number_1 "
        "subgeoreg_1 document_type reason_code order_number currency owner lot expiry_date qty gross_value discount "
        "net_value list_price_purchase list_price_sales product_class"
    ).split()
}

_STAGED_COLUMNS = FEED_COLUMNS | _parse_columns(
    "day date, translated boolean, event_code, event_type, reason_code2"
)

MASTER_TABLES = {
    "xref": TableSpec(
        _parse_columns(
            "xref_id, source_system, source_table, source_key, target_table, target_id, hold_flag, log_table, "
            "created_at timestamp, created_by, batch_id"
        ),
        id="xref_id",
        grain=("source_system", "target_table", "source_key", "log_table"),
        partition=_XREF_PARTITION,
        placed_by_grain=False,
        gathered=False,
        found_by="source_key",
        shared=True,
        watched=("hold_flag", "target_id"),
    ),
    "product": TableSpec(_parse_columns("product_id, product_code"), id="product_id"),
    "org": TableSpec(
        _parse_columns("org_id, business_name, short_name, org_type, brick_area_id"),
        id="org_id",
    ),
    "org_address": TableSpec(
        _parse_columns("address_id, org_id, address_type, postcode"), id="address_id"
    ),
    "customer_directory": TableSpec(
        _parse_columns("customer_key, name, address, city, postcode, region")
    ),
    "code_translation": TableSpec(
        _parse_columns(
            "translation_id, doc_type, owner, reason_code, event_code, event_type, reason_code2, "
            f"stock_mult {QTY}, street_mult {QTY}, consign_mult {QTY}"
        ),
        id="translation_id",
    ),
    "geo_area": TableSpec(
        _parse_columns("area_id, area_type, brick_number, iso_code"), id="area_id"
    ),
    "currency": TableSpec(
        _parse_columns("currency_id, currency_code"), id="currency_id"
    ),
    "calendar_period": TableSpec(
        _parse_columns("period_id, period_type, start_date date"), id="period_id"
    ),
}

_DELIVERY_COLUMNS = "file_date date, delivery_no bigint"

STAGING_TABLES = {
    "delivery_line": TableSpec(_parse_columns(f"line_id, {_DELIVERY_COLUMNS}, text")),
    "delivery": TableSpec(
        _parse_columns(
            f"{_DELIVERY_COLUMNS}, has_header boolean, has_footer boolean, whole boolean, landed boolean"
        )
        | _parse_columns(
            "file_rows bigint, data_lines bigint, dropped_rows bigint, damaged_rows bigint, batch_id"
        )
    ),
    "damaged_line": TableSpec(
        _parse_columns(f"{_DELIVERY_COLUMNS}, line_number bigint, text, batch_id")
    ),
    "feed": TableSpec(FEED_COLUMNS, partition="file_date", gathered=False),
    "staged_stock": TableSpec(_STAGED_COLUMNS),
    "staged_consignment": TableSpec(_STAGED_COLUMNS),
    "staged_street": TableSpec(
        _STAGED_COLUMNS
        | _parse_columns(
            "period_id, area_id, org_id, currency_id, product_group_id, waits_for, portion int"
        ),
        partition="portion",
        gathered=False,
    ),
    "staged_lot": TableSpec(
        _parse_columns(
            f"lot_code, {_ARRIVAL_COLUMNS}, item_key, outcome, product_id, expiry_date date"
        )
        | _parse_columns("linked_lot_id, new_lot_id, batch_id")
    ),
    "revived_link": TableSpec(
        _parse_columns("xref_id, lot_code, lot_id, file_date date, batch_id")
    ),
}

FACT_TABLES = {
    "item_price": TableSpec(
        _parse_columns(
            f"price_id, price_type, currency_id, area_id, product_id, effective_date date, unit_price {MONEY}, "
            f"status, org_type, business_group_id, {_LINEAGE_COLUMNS}"
        ),
        id="price_id",
        grain=("product_id", "effective_date"),
        partition=f"IF(status = 'I', {PRICE_MONTH}, '{OPEN_PRICES_PARTITION}')",
        placed_by_grain=False,
        found_by="product_id",
        shared=True,
        watched=("unit_price", "status"),
    ),
    # Lots are keyed by lot_code because lot_id comes from the crosswalk, where it can be null or non-unique.
    "lot": TableSpec(
        _parse_columns(
            f"lot_id, lot_code, product_id, purchased_flag int, expiry_date date, {_LINEAGE_COLUMNS}, file_date date"
        ),
        grain=("lot_code",),
        partition=week_of("file_date"),
        placed_by_grain=False,
        found_by="lot_code",
        watched=("product_id", "expiry_date"),
    ),
    "lot_stock": TableSpec(
        _parse_columns(
            f"lot_stock_id, facility_id, lot_id, lot_code, as_at_date date, qty {QTY}, amount {VALUE}, location, "
            f"{_LINEAGE_COLUMNS}, {_ARRIVAL_COLUMNS}"
        ),
        id="lot_stock_id",
        grain=("facility_id", "lot_code", "as_at_date"),
        partition=week_of("as_at_date"),
        found_by="lot_code",
        watched=("qty", "amount"),
    ),
    "product_stock": TableSpec(
        _parse_columns(
            f"product_stock_id, facility_id, product_id, as_at_date date, qty {QTY}, status, location, "
            f"{_LINEAGE_COLUMNS}, {_ARRIVAL_COLUMNS}, opening_assumed boolean"
        ),
        id="product_stock_id",
        grain=("facility_id", "product_id", "as_at_date"),
        partition=week_of("as_at_date"),
        found_by="product_id",
        shared=True,
        watched=("qty",),
    ),
    "stock_movement": TableSpec(
        _parse_columns(
            f"movement_id, product_stock_id, lot_stock_id, movement_date date, qty {QTY}, amount {VALUE}, "
            f"movement_type, reason_code, {_ARRIVAL_COLUMNS}"
        ),
        id="movement_id",
        grain=("src_seq", "lot_stock_id"),
    ),
    "cust_order": TableSpec(
        _parse_columns(
            f"order_id, buyer_org_id, currency_id, order_number, order_date date, {_LINEAGE_COLUMNS}, {_ARRIVAL_COLUMNS}"
        ),
        id="order_id",
    ),
    "shipment": TableSpec(
        _parse_columns(
            "shipment_id, facility_id, address_id, shipper_org_id, to_org_id, shipment_number, "
            f"transaction_date_text, {_LINEAGE_COLUMNS}, {_ARRIVAL_COLUMNS}"
        ),
        id="shipment_id",
    ),
    "order_line": TableSpec(
        _parse_columns(
            f"order_line_id, order_id, line_number bigint, address_id, product_id, unit, list_price {MONEY}, "
            f"{_SALES_MEASURES}, {_LINEAGE_COLUMNS}, {_ARRIVAL_COLUMNS}"
        ),
        id="order_line_id",
    ),
    "shipment_line": TableSpec(
        _parse_columns(
            f"shipment_line_id, shipment_id, order_line_id, line_number bigint, product_id, unit, qty {QTY}, "
            f"lot, lot_id, lot_code, product_stock_id, lot_stock_id, {_LINEAGE_COLUMNS}, {_ARRIVAL_COLUMNS}"
        ),
        id="shipment_line_id",
    ),
    "sales_fact": TableSpec(
        _parse_columns(
            "sales_id, sales_date date, period_id, area_id, org_id, org_type, currency_id, product_group_id, "
            f"provider_org_id, unit, sales_type, {_SALES_MEASURES}, lines bigint, replayed_lines bigint, {_LINEAGE_COLUMNS}"
        ),
        id="sales_id",
        grain=(
            "period_id",
            "area_id",
            "org_id",
            "org_type",
            "currency_id",
            "product_group_id",
        ),
        partition=week_of("sales_date"),
        found_by="org_id",
        watched=("qty", "local_value", "euro_value"),
    ),
}

# Each reject table holds partially built rows of its entity, with no entity id assigned.
REJECT_TABLES = {
    f"{entity}_reject": TableSpec(
        _parse_columns(
            f"reject_id, reject_status, missing {MISSING_KEYS_TYPE}, {_ARRIVAL_COLUMNS}"
        )
        | {
            name: dtype
            for name, dtype in FACT_TABLES[entity].columns.items()
            if name not in REVISION_COLUMNS
        }
        | _parse_columns("loaded_by, loaded_at timestamp"),
        id="reject_id",
        grain=("src_seq",),
    )
    for entity in (
        "lot",
        "product_stock",
        "sales_fact",
        "cust_order",
        "shipment",
        "order_line",
        "shipment_line",
    )
}

CONTROL_TABLES = {
    "steward_worklist": TableSpec(
        _parse_columns(
            "xref_id, source_key, name, address, city, postcode, brick_number, suggested_org_id, chosen_org_id, "
            "reviewed"
        )
    ),
    "reject_message": TableSpec(
        _parse_columns(
            f"message_id, reject_table, reject_id, {_ARRIVAL_COLUMNS}, reject_status, message_type, message, {_LINEAGE_COLUMNS}"
        ),
        id="message_id",
        grain=("reject_table", "reject_id"),
    ),
    # Each file's contribution to each sales fact row, so that a file can be rolled back.
    "sales_share": TableSpec(
        _parse_columns(
            "file_date date, sales_date date, period_id, area_id, org_id, org_type, currency_id"
        )
        | _parse_columns(
            f"product_group_id, {_SALES_MEASURES}, lines bigint, replayed_lines bigint, {_LINEAGE_COLUMNS}"
        ),
        grain=("file_date", *FACT_TABLES["sales_fact"].grain),
        partition="file_date",
    ),
    "current_stock": TableSpec(
        _parse_columns(
            f"facility_id, product_id, product_stock_id, as_at_date date, qty {QTY}, source_system"
        )
        | _parse_columns("first_batch_id, first_file_date date, first_stock_id"),
        grain=("facility_id", "product_id"),
        found_by="product_id",
    ),
    "loaded_file": TableSpec(
        _parse_columns(f"flow, file_date date, checksum bigint, {_LINEAGE_COLUMNS}"),
        partition=month_start("file_date"),
        gathered=False,
    ),
    "corrected_file": TableSpec(
        _parse_columns(
            f"file_date date, previous_checksum bigint, checksum bigint, {_LINEAGE_COLUMNS}"
        )
    ),
    "row_change": TableSpec(
        _parse_columns(
            f"table_name, row_key, column_name, change, old_value, new_value, {_LINEAGE_COLUMNS}"
        )
    ),
    "merged_org": TableSpec(_parse_columns("org_id, survivor_id, batch_id")),
    "merged_sale": TableSpec(
        _parse_columns(
            f"sales_id, into_sales_id, org_id, moved boolean, {_LINEAGE_COLUMNS}"
        )
    ),
    "event_log": TableSpec(
        _parse_columns(
            f"flow, kind, {_ARRIVAL_COLUMNS}, severity, message, {_LINEAGE_COLUMNS}"
        )
    ),
    "batch_audit": TableSpec(
        _parse_columns(
            "batch_id, flow, source_system, step bigint, status, error_code, error_message, loaded_by, "
            "recorded_at timestamp"
        ),
        format="json",
    ),
}

STREAM_TABLES = {
    "staged_line": TableSpec(
        _parse_columns("flow, batch_id") | _STAGED_COLUMNS,
        partition="flow",
        gathered=False,
    ),
    "distinct_line": TableSpec(FEED_COLUMNS | _parse_columns("batch_id")),
    "seen_content": TableSpec(
        _parse_columns("digest binary, day date, src_seq bigint"),
        partition=week_of("day"),
    ),
    "raised_hold": TableSpec(
        _parse_columns("log_table, target_table, source_key, src_seq bigint, batch_id")
    ),
    "current_price": TableSpec(
        _parse_columns(
            f"nordic_item_number bigint, currency_id, price_date date, unit_price {MONEY}, src_seq bigint"
        ),
        grain=("nordic_item_number", "currency_id"),
        totals={
            name: _latest_price_field_sql(name)
            for name in ("price_date", "unit_price", "src_seq")
        },
    ),
    # Only a product's first row supplies its opening balance. Compacted rows include that balance in qty.
    "stock_position": TableSpec(
        _parse_columns(f"product_id, as_at_date date, opening_qty {QTY}, qty {QTY}")
        | _parse_columns(
            "applied_movements bigint, backdated_movements bigint, batch_id"
        ),
        grain=("product_id",),
        totals={
            "as_at_date": "max(as_at_date)",
            "qty": f"CAST(coalesce(min_by(opening_qty, struct(batch_id)), 0) + sum(qty) AS {QTY})",
            "applied_movements": "sum(applied_movements)",
            "backdated_movements": "sum(backdated_movements)",
        },
    ),
    "weekly_demand": TableSpec(
        _parse_columns(
            f"nordic_item_number bigint, week_start date, lines bigint, qty {QTY}, returned_qty {QTY}"
        ),
        grain=("nordic_item_number", "week_start"),
        partition="week_start",
        found_by="nordic_item_number",
    ),
}

TABLES = (
    MASTER_TABLES
    | STAGING_TABLES
    | FACT_TABLES
    | REJECT_TABLES
    | CONTROL_TABLES
    | STREAM_TABLES
)

# Tables that other systems also write. They can contain empty strings, which readers normalize to null.
SOURCE_TABLES = frozenset({*MASTER_TABLES, "feed", "item_price", "product_stock"})

# Input tables that no load can create. A missing one raises an error instead of being read as empty.
REQUIRED_TABLES = frozenset({*MASTER_TABLES, "feed"})
