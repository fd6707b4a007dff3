"""Translate distributor document codes into warehouse event codes and signed quantities."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedmart.operators.frames import with_columns
from feedmart.operators.lookups import first_row_per_key, lookup_join
from feedmart.schemas import FILE_COLUMNS
from feedmart.sources.tables import Tables

CODE_COLUMNS = ("document_type", "owner", "reason_code")
MULTIPLIED_COLUMNS = ("qty", "gross_value", "discount", "net_value", "vat_value")


def get_translation_rules(tables: Tables) -> DataFrame:
    """Read all translation rules, with code columns renamed to match the feed."""
    return tables.read("code_translation").withColumnRenamed(
        "doc_type", "document_type"
    )


def join_rules_by_code(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Left-join rules by code, null-safe on ``reason_code``. An unmatched reason does not fall back to the null rule."""
    return lookup_join(df, rules, CODE_COLUMNS, nullable=["reason_code"])


def translate(lines: DataFrame, tables: Tables, multiplier: str) -> DataFrame:
    """Add each line's event codes and apply the multiplier to its quantity and invoice amounts.

    A line with no matching rule has ``translated`` set to false and keeps its values. A null multiplier
    makes the values null, because their sign is unknown. List prices are never multiplied.
    """
    return _apply_multiplier(
        join_rules_by_code(lines, _deduplicate_rules(tables)), multiplier
    )


def translate_raw(lines: DataFrame, tables: Tables, multiplier: str) -> DataFrame:
    """Translate uncleansed lines like :func:`translate`, treating an empty reason code as null."""
    reason_codes = (
        "explode(IF(reason_code IS NULL, array(NULL, ''), array(reason_code)))"
    )
    return _apply_multiplier(
        join_rules_by_code(
            lines, with_columns(_deduplicate_rules(tables), reason_code=reason_codes)
        ),
        multiplier,
    )


def _deduplicate_rules(tables: Tables) -> DataFrame:
    return first_row_per_key(
        get_translation_rules(tables), CODE_COLUMNS, "translation_id"
    )


def _apply_multiplier(lines: DataFrame, multiplier: str) -> DataFrame:
    amount_exprs = {
        name: f"IF(translation_id IS NULL, {name}, CAST({name} * ({multiplier}) AS {FILE_COLUMNS[name]}))"
        for name in MULTIPLIED_COLUMNS
        if name in lines.columns
    }
    return with_columns(lines, translated="translation_id IS NOT NULL", **amount_exprs)
