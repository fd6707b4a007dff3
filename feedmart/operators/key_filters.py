"""Prefilter a large table before a join to avoid shuffling it when few of its rows can match.

The other side's keys are summarized in a split-block Bloom filter (Putze, Sanders and Singler, 2007), built as an
ordinary aggregate with one row per non-empty block. It is broadcast and probed during the table scan. Spark's built-in
runtime filter is unsuitable here: it is limited to a few million keys and is not applied to null-safe joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.operators.frames import aggregate, project
from feedmart.operators.lookups import lookup_join

# The filter has at most 2**BLOCK_BITS blocks of 32 bytes, regardless of key count or width. The false positive
# rate is about 1% for 50 million keys and negligible for 1 million.
BLOCK_BITS = 21

# Maximum size in bytes for broadcasting the keys directly.
BROADCAST_BYTES = 64 << 20

# A key sets one bit in each half of its block's four words. Each position comes from five of the hash's low bits.
_BLOOM_MASKS = {
    f"_word{word}": " | ".join(
        f"shiftleft({1 << 32 * half}L, int(shiftright(_hash, {10 * word + 5 * half}) & 31))"
        for half in (0, 1)
    )
    for word in range(4)
}
_MIGHT_CONTAIN_SQL = " AND ".join(
    f"(~{word} & ({mask})) = 0" for word, mask in _BLOOM_MASKS.items()
)


def bloom_prefilter(
    rows: DataFrame, keys: DataFrame, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Return rows with a null-safe match in ``keys``, plus a few false positives, without shuffling ``rows``."""
    return _join_bloom_filter(rows, keys, "left_semi", block_bits)


def without_keys(
    rows: DataFrame, keys: DataFrame, key_bytes: int, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Apply an exact null-safe anti join against ``keys``, whose total :func:`key_size_sql` is ``key_bytes``.

    If the keys are too large to broadcast, the rows are scanned twice and only possible matches are shuffled.
    """
    if key_bytes <= BROADCAST_BYTES:
        return lookup_join(
            rows, F.broadcast(keys), keys.columns, "left_anti", nullable=keys.columns
        )
    unmatched_df, candidates_df = (
        _join_bloom_filter(rows, keys, how, block_bits)
        for how in ("left_anti", "left_semi")
    )
    return unmatched_df.unionByName(
        lookup_join(
            candidates_df, keys, keys.columns, "left_anti", nullable=keys.columns
        )
    )


def build_id_bitmap(ids: DataFrame, column: str) -> DataFrame:
    """Encode ids as a bitmap, with one row per 64 consecutive ids and combination of the other columns."""
    group_cols = [name for name in ids.columns if name != column]
    return aggregate(
        ids,
        [f"shiftright({column}, 6) AS _word", *group_cols],
        _bits=f"bit_or({_bit_mask_sql(column)})",
    )


def exclude_ids(rows: DataFrame, column: str, words: DataFrame) -> DataFrame:
    """Drop rows whose id is in ``words``, a stored :func:`build_id_bitmap` result. Rows with a null id are kept.

    The bitmap is exact and packs 64 compact ids per row, so ``rows`` is shuffled only above roughly 60 million ids.
    """
    keys = [name for name in words.columns if name != "_bits"]
    can_broadcast = words.count() * 16 * (len(words.columns) + 1) <= BROADCAST_BYTES
    joined_df = lookup_join(
        project(rows, "*", _word=f"shiftright({column}, 6)"),
        F.broadcast(words) if can_broadcast else words,
        keys,
    )
    return joined_df.filter(f"coalesce(_bits & {_bit_mask_sql(column)}, 0) = 0").drop(
        "_word", "_bits"
    )


def key_size_sql(columns: Sequence[str]) -> str:
    """Return SQL for an upper bound on a key's broadcast size in bytes."""
    return f"octet_length(concat_ws('', {', '.join(columns)})) + {16 * (len(columns) + 1)}L"


def _bit_mask_sql(column: str) -> str:
    return f"shiftleft(1L, int({column} & 63))"


def _join_bloom_filter(
    rows: DataFrame, keys: DataFrame, how: str, block_bits: int
) -> DataFrame:
    """Semi or anti join to the filter. Spark would push a later semi/anti join and its shuffle below an inner join."""
    dtypes = dict(rows.dtypes)
    key_hash = f"xxhash64({', '.join(f'CAST({name} AS {dtypes[name]})' for name in keys.columns)})"
    block_index = f"shiftrightunsigned(_hash, {64 - block_bits})"
    word_aggs = {word: f"bit_or({mask})" for word, mask in _BLOOM_MASKS.items()}
    bloom_df = aggregate(
        project(keys, _hash=key_hash), [f"{block_index} AS _block"], **word_aggs
    )
    might_contain = F.expr(f"{block_index} = _block AND {_MIGHT_CONTAIN_SQL}")
    # explode() stops Spark from pushing the join below the hash projection, which would compute the hash nine times.
    return (
        project(rows, "*", _hash=f"explode(array({key_hash}))")
        .join(F.broadcast(bloom_df), might_contain, how)
        .drop("_hash")
    )
