"""Text cleansing expressions. Empty strings are treated as null throughout the warehouse."""

from __future__ import annotations

from collections.abc import Iterable

from feedmart.functions.literals import literal


def blank_to_null(text: str) -> str:
    """Return SQL that converts an empty string to null. Whitespace is preserved."""
    return f"CASE WHEN {text} != '' THEN {text} END"


def remove_word(text: str, word: str) -> str:
    """Return SQL that removes every exact occurrence of a word and trims the text. An empty result becomes null."""
    return blank_to_null(f"trim(replace({text}, {literal(word)}, ''))")


def remove_spaces(text: str) -> str:
    """Return SQL that removes all spaces, e.g. to compare postcodes. An empty result becomes null."""
    return blank_to_null(f"replace({text}, ' ', '')")


def content_digest(columns: Iterable[str]) -> str:
    """Return SQL for a SHA-256 hash of the column names and values, so wide rows can be compared using 32 bytes."""
    return f"unhex(sha2(to_json(struct({', '.join(columns)})), 256))"
