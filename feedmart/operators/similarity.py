"""An exact edit-distance join that avoids all-pairs comparison within large blocks."""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import DataFrame

from feedmart.operators.frames import (
    aggregate,
    with_columns,
    project,
    spread,
    union_by_name,
)
from feedmart.operators.lookups import lookup_join
from feedmart.sources.scratch import ScratchDir

MAX_EDITS = 2

# Blocks with up to this many candidate names are compared directly; larger ones are split.
DIRECT_BLOCK_SIZE = 100

# Strings are split into this many segments. Two edits affect at most two, and the rest form a signature.
NUM_SEGMENTS = 6

# Strings up to this length are not segmented. They are indexed by their variants with up to two characters deleted.
SHORT_TEXT_LENGTH = 12

_EDITED_SEGMENTS = list(combinations(range(NUM_SEGMENTS), MAX_EDITS))
_LENGTH_DELTAS = [
    deltas
    for deltas in product(range(-MAX_EDITS, MAX_EDITS + 1), repeat=MAX_EDITS)
    if sum(map(abs, deltas)) <= MAX_EDITS
]
_BLOCKING_KEYS = ["block", "signature"]


def fuzzy_match_names(
    probes_df: DataFrame,
    candidates_df: DataFrame,
    scratch: ScratchDir,
    direct_block_size: int = DIRECT_BLOCK_SIZE,
) -> DataFrame:
    """Return all (probe, candidate) pairs in the same block with a Levenshtein distance of at most two.

    Args:
        probes_df: Columns ``block`` and ``name``.
        candidates_df: Columns ``block`` and ``candidate``.
        scratch: Scratch directory for the list of oversized blocks.
        direct_block_size: Maximum number of candidates to compare with a probe without further blocking.

    Returns:
        Distinct rows of ``block``, ``name``, ``candidate`` and ``distance``.
    """
    pairs_df = candidate_pairs(probes_df, candidates_df, scratch, direct_block_size)
    return (
        with_columns(pairs_df, distance=f"levenshtein(name, candidate, {MAX_EDITS})")
        .filter("distance >= 0")
        .distinct()
    )


def candidate_pairs(
    probes_df: DataFrame,
    candidates_df: DataFrame,
    scratch: ScratchDir,
    direct_block_size: int = DIRECT_BLOCK_SIZE,
) -> DataFrame:
    """Generate the pairs to score. The result may contain duplicates and includes every pair within two edits.

    In an oversized block, a candidate gets one signature per pair of segments: a hash of the text without them.
    A probe does the same for every possible length change of those two segments. Both edits then fall in the
    deleted text, so a block that is still oversized (such as the branches of a chain) is split again on that
    text alone. The text shrinks to a third on each iteration until single characters are deleted, at which
    point only names within four edits are paired.
    """
    sides = [
        project(
            df.selectExpr("block", name_col).dropna().distinct(),
            "block",
            whole=name_col,
            rest=name_col,
            signature="0L",
        )
        for df, name_col in ((probes_df, "name"), (candidates_df, "candidate"))
    ]
    join_inputs: list[list[DataFrame]] = [[], []]
    while sides:
        block_stats_df = aggregate(
            sides[1],
            _BLOCKING_KEYS,
            names="count(*)",
            is_short=f"max(length(rest)) <= {SHORT_TEXT_LENGTH}",
        )
        oversized_df = scratch.materialize(
            block_stats_df.filter(f"names > {direct_block_size}").drop("names")
        )
        is_short_values = {
            row.is_short for row in oversized_df.select("is_short").distinct().collect()
        }
        flagged_sides = [
            (
                lookup_join(side, oversized_df, _BLOCKING_KEYS, nullable=_BLOCKING_KEYS)
                if is_short_values
                else side
            )
            for side in sides
        ]
        for dfs, side in zip(join_inputs, flagged_sides, strict=True):
            dfs.append(
                side.filter("is_short IS NULL").drop("is_short")
                if is_short_values
                else side
            )
            dfs += (
                [_character_deletion_variants(side.filter("is_short"))]
                if True in is_short_values
                else []
            )
        sides_with_deltas = zip(flagged_sides, (_LENGTH_DELTAS, [(0, 0)]), strict=True)
        sides = [
            _segment_deletion_variants(side.filter("NOT is_short"), deltas)
            for side, deltas in sides_with_deltas
            if False in is_short_values
        ]
    probe_keys_df = project(
        union_by_name(join_inputs[0]), *_BLOCKING_KEYS, name="whole"
    )
    candidate_keys_df = project(
        union_by_name(join_inputs[1]), *_BLOCKING_KEYS, candidate="whole"
    )
    return lookup_join(
        probe_keys_df,
        candidate_keys_df,
        _BLOCKING_KEYS,
        "inner",
        nullable=_BLOCKING_KEYS,
    ).drop("signature")


def _segment_deletion_variants(
    df: DataFrame, length_deltas: list[tuple[int, ...]]
) -> DataFrame:
    """Explode rows by deleted segment pair (``a``, ``b``) and length deltas. ``size`` is the pre-edit length."""
    variants_sql = ", ".join(
        f"named_struct('a', {a}, 'b', {b}, 'grew_a', {delta_a}, 'grew_b', {delta_b})"
        for (a, b), (delta_a, delta_b) in product(_EDITED_SEGMENTS, length_deltas)
    )
    variants_df = spread(df, "signature", "whole").selectExpr(
        "*", f"inline(array({variants_sql}))"
    )

    def segment_start_sql(segment: str) -> str:
        return f"int(size * ({segment}) DIV {NUM_SEGMENTS})"

    def substring_sql(start: str, end: str) -> str:
        return f"substr(rest, {start} + 1, {end} - ({start}))"

    bounds_df = with_columns(
        with_columns(variants_df, size="length(rest) - grew_a - grew_b"),
        a_start=segment_start_sql("a"),
        a_end=f"{segment_start_sql('a + 1')} + grew_a",
        b_start=f"{segment_start_sql('b')} + grew_a",
        b_end=f"{segment_start_sql('b + 1')} + grew_a + grew_b",
    )
    retained_parts = f"left(rest, a_start), {substring_sql('a_end', 'b_start')}, substr(rest, b_end + 1)"
    deleted_text = (
        f"{substring_sql('a_start', 'a_end')} || {substring_sql('b_start', 'b_end')}"
    )
    return project(
        bounds_df,
        "block",
        "whole",
        rest=deleted_text,
        signature=f"xxhash64(signature, size, a, b, {retained_parts})",
    )


def _character_deletion_variants(df: DataFrame) -> DataFrame:
    """Explode each row into its distinct variants with zero, one or two characters deleted."""

    def deletions_sql(text: str, start: str) -> str:
        return f"transform(sequence({start}, length(rest) + 1), place -> overlay({text}, '', place, 1))"

    variants_sql = f"flatten(transform({deletions_sql('rest', '1')}, (text, before) -> {deletions_sql('text', 'before + 1')}))"
    short_df = spread(
        df.filter(f"length(rest) <= {SHORT_TEXT_LENGTH + MAX_EDITS}"),
        "signature",
        "whole",
    )
    variants_df = project(
        short_df,
        "block",
        "whole",
        "signature",
        rest=f"explode(array_distinct({variants_sql}))",
    )
    return with_columns(variants_df, signature="xxhash64(signature, rest)")
