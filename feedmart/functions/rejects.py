"""SQL expressions for reject statuses, missing keys and reject messages.

A row is rejected with status E if mandatory data is missing, or otherwise with status H if foreign keys
are missing. Rows with status H are held until a data steward supplies the keys.
"""

from __future__ import annotations

from feedmart.functions.literals import literal


def missing_key_when(
    condition: str, target_table: str, source_key: str = "NULL"
) -> str:
    """Return SQL for a struct recording a key missing from the target table, or null unless the condition holds."""
    entry = f"named_struct('target_table', {literal(target_table)}, 'source_key', CAST({source_key} AS string))"
    return f"IF({condition}, {entry}, NULL)"


def all_missing_keys(*missing_keys: str) -> str:
    """Return SQL for an array of all non-null missing-key entries, in order."""
    return f"array_compact(array({', '.join(missing_keys)}))"


def first_missing_key(*missing_keys: str) -> str:
    """Return SQL for an array containing only the first non-null missing-key entry."""
    return all_missing_keys(f"coalesce({', '.join(missing_keys)})")


def status(has_missing_data: str, has_missing_keys: str) -> str:
    """Return SQL for the status: E, H or OK. Missing data takes precedence, so a row failing both checks is not held."""
    return f"CASE WHEN {has_missing_data} THEN 'E' WHEN {has_missing_keys} THEN 'H' ELSE 'OK' END"


def message_type(reject_status: str) -> str:
    """Return SQL that maps a reject status to its type code in the message log."""
    return f"CASE {reject_status} WHEN 'H' THEN 'H' WHEN 'E' THEN 'N' ELSE 'P' END"


def message(reject_table: str, reject_status: str, missing_keys: str) -> str:
    """Return SQL for the reject message. Downstream consumers match on its exact spacing, which differs for lots."""
    pairs = f"array_join(transform({missing_keys}, m -> concat_ws('', m.target_table, ':', m.source_key)), '')"
    lot_pair = f"concat_ws(' ', get({missing_keys}, 0).target_table || ':', get({missing_keys}, 0).source_key)"
    return f"""CASE
        WHEN {reject_status} = 'E' THEN 'Missing mandatory data'
        WHEN {reject_table} = 'LOT_REJECT' THEN 'Missing FKs ' || {lot_pair}
        ELSE 'Missing FKs ' || repeat(' ', size({missing_keys})) || {pairs}
    END"""
