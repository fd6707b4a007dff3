"""Strictly parse a delivery line into its 41 typed fields, preserving text values.

A field is either unquoted, with no delimiter or double quote, or fully double-quoted with embedded
quotes doubled. Spark's CSV reader tolerates stray quotes and rounds numbers, so lines are parsed with
a regex instead. Each step is a single expression over the array of fields, because repeating it per
field would make the generated code too large for the JVM to compile. Lines without quotes or escapes
skip the regex and unquoting, and are simply split on the delimiter.
"""

from __future__ import annotations

import re

from feedmart.functions.literals import literal
from feedmart.functions.text import blank_to_null
from feedmart.schemas import FILE_COLUMNS

# Percent-encodings for characters a line-based reader would split on or drop, and for the escape character itself.
ESCAPES = {"%": "%25", "\n": "%0A", "\r": "%0D", "\0": "%00", "\ufeff": "%EF%BB%BF"}

_BIGINT_DIGITS = 18


def split_raw_fields(line: str, delimiter: str) -> str:
    """Return SQL that splits a line into an array of raw fields, stopping at the first malformed one."""
    delimiter_regex = _regex_escape(delimiter)
    pattern = rf'\G("(?:[^"]++|"")*+"|[^"{delimiter_regex}]*+){delimiter_regex}'
    matches = (
        f"regexp_extract_all({line} || {literal(delimiter)}, {literal(pattern)}, 1)"
    )
    return f"""IF(contains({line}, '"'), {matches}, split({line}, {literal(re.escape(delimiter))}, -1))"""


def decode_fields(line: str, raw_fields: str, percent_escapes: bool) -> str:
    """Return SQL that unquotes a line's raw fields and optionally percent-decodes them."""
    needs_decoding = f"""contains({line}, '"')"""
    value = """IF(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    if percent_escapes:
        decoded = apply_replacements(
            value, {code: character for character, code in reversed(ESCAPES.items())}
        )
        value = f"IF(contains(field, '%'), {decoded}, {value})"
        needs_decoding += f" OR contains({line}, '%')"
    return (
        f"IF({needs_decoding}, transform({raw_fields}, field -> {value}), {raw_fields})"
    )


def is_well_formed(line: str, raw_fields: str, values: str) -> str:
    """Return a non-null SQL predicate: the line has exactly 41 fields and each number fits its type without rounding."""
    numeric_checks = [
        f"({values}[{index}] = '' OR {_is_parseable(f'{values}[{index}]', data_type)})"
        for index, data_type in enumerate(FILE_COLUMNS.values())
        if data_type != "string"
    ]
    is_fully_parsed = f"""(NOT contains({line}, '"') OR length(array_join({raw_fields}, ' ')) = length({line}))"""
    is_complete = f"size({raw_fields}) = {len(FILE_COLUMNS)} AND {is_fully_parsed}"
    return f"IF({is_complete}, {' AND '.join(numeric_checks)}, false)"


def cast_fields(values: str) -> dict[str, str]:
    """Return a cast expression per file column, given a well-formed line's values or null. Empty fields become null."""
    return {
        name: f"CAST({blank_to_null(f'{values}[{index}]')} AS {data_type})"
        for index, (name, data_type) in enumerate(FILE_COLUMNS.items())
    }


def escape_text_columns(columns: list[str]) -> str:
    """Return SQL for an array of percent-encoded text columns. One regex search per row checks if encoding is needed."""
    column_list = ", ".join(columns)
    special_chars = f"[{''.join(map(_regex_escape, ESCAPES))}]"
    escaped = f"transform(array({column_list}), text -> {apply_replacements('text', ESCAPES)})"
    return f"IF(concat_ws('', {column_list}) RLIKE {literal(special_chars)}, {escaped}, array({column_list}))"


def apply_replacements(text: str, replacements: dict[str, str]) -> str:
    """Return SQL that applies the string replacements in order."""
    for old, new in replacements.items():
        text = f"replace({text}, {literal(old)}, {literal(new)})"
    return text


def _regex_escape(character: str) -> str:
    return rf"\x{{{ord(character):x}}}"


def _is_parseable(value: str, data_type: str) -> str:
    decimal_match = re.fullmatch(r"decimal\((\d+),(\d+)\)", data_type)
    fraction_pattern = f"([.][0-9]{{1,{decimal_match[2]}}}0*)?" if decimal_match else ""
    # Values up to this length cannot overflow, so they skip the try_cast.
    max_safe_length = (
        int(decimal_match[1]) - int(decimal_match[2])
        if decimal_match
        else _BIGINT_DIGITS
    )
    in_range = f"(octet_length({value}) <= {max_safe_length} OR try_cast({value} AS {data_type}) IS NOT NULL)"
    return (
        f"({value} RLIKE {literal(rf'^-?[0-9]+{fraction_pattern}\z')} AND {in_range})"
    )
