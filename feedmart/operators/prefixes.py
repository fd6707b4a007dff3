"""Match codes against prefix patterns with an equi-join, avoiding the all-pairs comparison of a LIKE join."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedmart.operators.frames import aggregate, with_columns, project, union_by_name
from feedmart.operators.lookups import lookup_join

# The n-gram lengths used to index codes, longest first.
NGRAM_WIDTHS = (7, 3, 2, 1)

# Prefix anchors are truncated to this length to limit the number of distinct widths.
MAX_PREFIX_LENGTH = 32


def match_prefixes(patterns_df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Count the codes that start with each pattern.

    In a pattern, ``%`` matches any string and ``_`` matches one character. There is no escape character,
    and a null pattern matches every code.

    Args:
        patterns_df: Distinct values in column ``pattern``. Evaluated twice.
        codes_df: Columns ``code`` and ``code_id``.

    Returns:
        ``pattern``, ``candidates`` and the lowest matching ``code_id``, for patterns with at least one match.
    """
    # A code joins once per occurrence of the anchor, so count only the first occurrence.
    is_match = "instr(code, anchor) = start AND (like_pattern IS NULL OR code LIKE like_pattern)"
    matches_df = find_anchored_pairs(patterns_df, codes_df).filter(is_match)
    return aggregate(
        matches_df, ["pattern"], candidates="sum(copies)", code_id="min(code_id)"
    )


def find_anchored_pairs(patterns_df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Return the candidate (pattern, code) pairs to verify.

    Each pattern is keyed by an anchor, a substring that all its matches must contain: the prefix before the
    first wildcard, or an inner n-gram if that is longer. Codes are exploded into their prefixes and
    n-grams, only at widths used by some anchor. A wildcard-only pattern constrains just the
    length, so it joins to one aggregated placeholder row per code length.
    """
    anchors_df = _extract_anchors(patterns_df)
    codes_df = codes_df.filter("code IS NOT NULL")
    anchor_specs = (
        anchors_df.filter("anchor != ''")
        .selectExpr("is_inner", "length(anchor) AS width")
        .distinct()
        .collect()
    )
    by_length_df = aggregate(
        codes_df,
        ["repeat(' ', length(code)) AS code"],
        code_id="min(code_id)",
        copies="count(*)",
    )
    index_dfs = [with_columns(by_length_df, is_inner="false", start="1", anchor="''")]
    if anchor_specs:
        specs_sql = ", ".join(
            f"struct({is_inner} AS is_inner, {width} AS width)"
            for is_inner, width in sorted(anchor_specs)
        )
        widths_df = codes_df.selectExpr(
            "code", "code_id", f"inline(array({specs_sql}))"
        ).filter("width <= length(code)")
        positions_df = project(
            widths_df,
            "*",
            start="explode(sequence(1, IF(is_inner, length(code) - width + 1, 1)))",
        )
        index_dfs.append(
            with_columns(positions_df, anchor="substr(code, start, width)", copies="1L")
        )
    keys = ["is_inner", "anchor"]
    return lookup_join(
        union_by_name(index_dfs), anchors_df, keys, "inner", nullable=keys
    )


def _extract_anchors(patterns_df: DataFrame) -> DataFrame:
    stem = "trim(TRAILING '%' FROM coalesce(pattern, ''))"
    segments = f"split({stem}, '[%_]')"
    longest = f"array_max(transform({segments}, part -> named_struct('size', length(part), 'text', part))).text"
    parsed_df = with_columns(
        patterns_df,
        stem=stem,
        head=f"left({segments}[0], {MAX_PREFIX_LENGTH})",
        longest=longest,
    )
    ngram_width = f"CASE {' '.join(f'WHEN length(longest) >= {width} THEN {width}' for width in NGRAM_WIDTHS)} ELSE 0 END"
    return project(
        parsed_df,
        "pattern",
        is_inner=f"{ngram_width} > length(head)",
        anchor=f"IF({ngram_width} > length(head), right(longest, {ngram_width}), head)",
        like_pattern=r"IF(head = stem, NULL, replace(stem, '\\', '\\\\') || '%')",
    )
