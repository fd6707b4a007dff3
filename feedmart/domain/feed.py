"""Feed access for flows and reports: data lines that are routed, translated and resolved to products."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cache
from threading import Lock
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from feedmart.domain.products import ITEM_KEY_COLUMNS, resolve_items
from feedmart.domain.translation import translate, translate_raw
from feedmart.functions.dates import parse_date
from feedmart.functions.keys import customer_key, item_key
from feedmart.functions.literals import literal, is_in
from feedmart.functions.routes import (
    ROUTES,
    Route,
    matching_flow_codes,
    is_data_line,
    flow_multiplier,
    matches_any_route,
)
from feedmart.functions.text import blank_to_null
from feedmart.operators.digests import (
    combine_chunk_digests,
    ordered_digests,
    row_hash,
    compute_chunk_digests,
)
from feedmart.operators.frames import aggregate, with_columns, project, union_by_name
from feedmart.operators.lookups import lookup_join
from feedmart.schemas import FEED_COLUMNS, FILE_COLUMNS, WORKING_COLUMNS
from feedmart.settings import DEFAULTS, Settings
from feedmart.sources.batch import SegmentsByTable
from feedmart.sources.tables import Tables
from feedmart.sources.warehouse import open_tables

HAS_UNPARSEABLE_DATE = "transaction_date IS NOT NULL AND day IS NULL"

T = TypeVar("T")


@dataclass(frozen=True)
class Feed:
    """The data lines of one or more files and the tables used to resolve them. Build one with :meth:`of`.

    Some rules depend on other lines in the same *run*, such as a lot's first line or a product's first
    price, and group by each line's ``run_date``. By default all lines belong to one run. With
    ``file_by_file`` each file is a separate run, so a single pass over many files gives the same result as
    loading them sequentially.

    Attributes:
        rows: The raw data lines.
        tables: The tables used for lookups.
        item_products: Returns the feed's item-to-product mapping; computed lazily.
        files: Returns the digest of each file by date, including files without data lines; computed lazily.
        file_by_file: Whether each file is treated as a separate run.
        load_id: The first batch id of the load that these lines belong to, if any.
        written: Persisted translated lines by route, which are read instead of being recomputed.
        prepared: Results precomputed by the consuming flow before it runs.
        staging_folders: The folders where the attempts of a restartable load have staged the lines.
    """

    rows: DataFrame
    tables: Tables
    item_products: Callable[[], DataFrame]
    files: Callable[[], dict[date, int]]
    file_by_file: bool = False
    load_id: int | None = None
    written: Mapping[Route, DataFrame] = field(default_factory=dict)
    prepared: Mapping[str, Any] = field(default_factory=dict)
    staging_folders: SegmentsByTable | None = None

    @classmethod
    def of(
        cls,
        records: DataFrame,
        tables: Tables,
        file_by_file: bool = False,
        for_load: bool = False,
        digests: dict[date, int] | None = None,
    ) -> Feed:
        """Build a feed from raw records, filtering out headers and footers once for all consumers.

        A feed opened with ``for_load`` needs both its distinct items and its file digests. Unless ``digests``
        is provided, both are computed in a single scan.
        """
        is_data = is_data_line(tables.settings)
        rows = records.filter(is_data)

        @_memoize
        def get_chunk_summaries() -> DataFrame:
            items_expr = f"collect_set(struct({', '.join(ITEM_KEY_COLUMNS)})) FILTER (WHERE {is_data})"
            extra_aggs = {"items": items_expr} if for_load else {}
            chunk_digests = compute_chunk_digests(
                records, ["file_date"], "src_seq", line_hash(is_data), **extra_aggs
            )
            return tables.scratch.materialize(chunk_digests)

        @_memoize
        def get_item_products() -> DataFrame:
            lines = (
                get_chunk_summaries().selectExpr("inline(items)")
                if for_load and digests is None
                else rows
            )
            items = project(
                lines, **{name: _cleanse_column(name) for name in ITEM_KEY_COLUMNS}
            ).distinct()
            return tables.scratch.materialize(
                resolve_items(items, tables).selectExpr(*ITEM_KEY_COLUMNS, "product_id")
            )

        @_memoize
        def get_file_digests() -> dict[date, int]:
            return (
                dict(
                    combine_chunk_digests(
                        get_chunk_summaries(), ["file_date"]
                    ).collect()
                )
                if digests is None
                else digests
            )

        return cls(rows, tables, get_item_products, get_file_digests, file_by_file)

    @classmethod
    def landed(cls, tables: Tables, digests: dict[date, int]) -> Feed:
        """Build a feed from the landed files in ``digests``, with one run per file. No other files are read."""
        records = tables.scan("feed", set(map(str, digests))).filter(
            is_in("file_date", [None, *digests])
        )
        return cls.of(records, tables, file_by_file=True, digests=digests)

    @classmethod
    def in_staging(cls, tables: Tables, digests: dict[date, int]) -> Feed:
        """Build a feed from the lines stored in the three staging tables."""
        staged_by_route = {route: tables.read(route.staging_table) for route in ROUTES}
        feed = cls.of(union_by_name(staged_by_route.values()), tables, digests=digests)
        for route, lines in staged_by_route.items():
            feed = feed.reading(route, lines)
        return feed

    @property
    def settings(self) -> Settings:
        """The site's settings."""
        return self.tables.settings

    def against(self, tables: Tables, load_id: int) -> Feed:
        """Return a copy for a later flow of a load. The product lookup is reused, as no flow modifies products."""
        return replace(self, tables=tables, load_id=load_id)

    def reading(self, route: Route, staged_lines: DataFrame) -> Feed:
        """Return a copy that reads a route's translated lines from the persisted ``staged_lines``."""
        return replace(
            self,
            written={**self.written, route: with_columns(staged_lines, **self._keys)},
        )

    def lines(
        self, *routes: Route, all_columns: bool = False, raw: Collection[str] = ()
    ) -> DataFrame:
        """Return the lines on ``routes`` (or all lines) with ``day``, ``item_key``, ``customer_key`` and ``run_date``.

        Empty strings become null, except in the ``raw`` columns, which are left for the caller to cleanse.
        """
        rows = (
            self.rows.filter(matches_any_route(routes, self.settings))
            if routes
            else self.rows
        )
        return project(
            rows,
            **self._line_columns(FEED_COLUMNS if all_columns else WORKING_COLUMNS, raw),
        )

    def lines_by_flow(self, *routes: Route, all_columns: bool = False) -> DataFrame:
        """Return one row per line and matching route, with its ``flow``, in a single scan. Defaults to all routes."""
        routes = routes or ROUTES
        lines = self.lines(*routes, all_columns=all_columns)
        return project(
            lines, "*", flow=f"explode({matching_flow_codes(routes, self.settings)})"
        ).filter("flow IS NOT NULL")

    def staged(
        self, route: Route, all_columns: bool = False, raw: Collection[str] = ()
    ) -> DataFrame:
        """Return a route's lines, translated with its multiplier."""
        if route in self.written:
            return self.written[route]
        if all_columns and not raw:
            # Every step copies the full row, so cleanse in the same step that applies the multiplier.
            rows = self.rows.filter(
                matches_any_route([route], self.settings)
            ).selectExpr(*FEED_COLUMNS)
            return with_columns(
                translate_raw(rows, self.tables, route.multiplier),
                **self._line_columns(FEED_COLUMNS),
            )
        return translate(
            self.lines(route, all_columns=all_columns, raw=raw),
            self.tables,
            route.multiplier,
        )

    def staged_by_flow(self, *routes: Route, all_columns: bool = False) -> DataFrame:
        """Return the lines from :meth:`lines_by_flow`, each translated with its flow's multiplier."""
        return translate(
            self.lines_by_flow(*routes, all_columns=all_columns),
            self.tables,
            flow_multiplier("flow"),
        )

    def with_product(self, lines: DataFrame) -> DataFrame:
        """Add ``product_id`` to lines from this feed; null for unresolved items."""
        return lookup_join(
            lines, self.item_products(), ITEM_KEY_COLUMNS, nullable=ITEM_KEY_COLUMNS
        )

    def written_since(self) -> str:
        """Return SQL for the first run date a stored row is visible: its file date if this load wrote it, else null."""
        if not self.file_by_file:
            return "CAST(NULL AS date)"
        return f"IF(batch_id >= {literal(self.load_id)}, file_date, NULL)"

    def _line_columns(
        self, names: Collection[str], raw: Collection[str] = ()
    ) -> dict[str, str]:
        columns = {
            name: name if name in raw else _cleanse_column(name) for name in names
        }
        return columns | {"day": parse_date("transaction_date")} | self._keys

    @property
    def _keys(self) -> dict[str, str]:
        return {
            "item_key": item_key("nordic_item_number"),
            "customer_key": customer_key("customer_number_1"),
            "run_date": "file_date" if self.file_by_file else literal(date.max),
        }


@dataclass(frozen=True)
class DateRange:
    """SQL for the earliest file date and the latest (the report date). Both are null for an empty feed."""

    first: str
    last: str


def open_feed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> Feed:
    """Open the landed feed from a warehouse or a plain directory of tables."""
    tables = open_tables(spark, data_dir, settings)
    return Feed.of(tables.scan("feed"), tables)


def file_span(tables: Tables) -> DateRange:
    """Return the date range of the landed files, including files without data lines."""
    bounds = aggregate(
        tables.scan("feed"), [], first="min(file_date)", last="max(file_date)"
    ).first()
    return DateRange(*(f"CAST({literal(day)} AS date)" for day in bounds))


def filter_by_file_date(
    records: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Filter records to an inclusive range of file dates. Both bounds are optional."""
    conditions = [
        f"file_date {op} {literal(day)}"
        for op, day in ((">=", first), ("<=", last))
        if day
    ]
    return records.filter(" AND ".join(conditions)) if conditions else records


def compute_file_digests(records: DataFrame, settings: Settings) -> dict[date, int]:
    """Compute a digest of each file's data lines, covering all fields and the line order but not line numbers."""
    return dict(
        ordered_digests(
            records, ["file_date"], "src_seq", line_hash(is_data_line(settings))
        ).collect()
    )


def line_hash(is_data: str = "true") -> str:
    """Return SQL that hashes a data line's 41 file columns, treating empty strings as null; null for other records."""
    return f"IF({is_data}, {row_hash(FILE_COLUMNS)}, NULL)"


def _cleanse_column(column: str) -> str:
    return blank_to_null(column) if FEED_COLUMNS[column] == "string" else column


def _memoize(compute: Callable[[], T]) -> Callable[[], T]:
    """Cache the result of ``compute`` on first use. Concurrent callers block until it is available."""
    lock, cached = Lock(), cache(compute)

    def wrapper() -> T:
        with lock:
            return cached()

    return wrapper
