"""Order-sensitive digests of long row sequences, computed without sorting a whole sequence in one task.

The digest is a polynomial rolling hash of the row hashes (Karp and Rabin, 1987). The digest of two adjacent chunks
can be derived from their digests and lengths, so chunks are hashed independently and then combined. Only the row
order matters, not the position values, which may have gaps. It detects accidental corruption, not tampering.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from feedmart.operators.frames import aggregate, with_columns, project

# A chunk covers 2**CHUNK_BITS positions, which bounds the number of rows sorted together.
CHUNK_BITS = 16

# Two primes whose squares fit in 63 bits, each with a primitive root. Together they give a 62-bit digest.
_BASE_BY_MODULUS = {2_147_483_647: 950_706_376, 2_147_483_563: 40_014}


def row_hash(column_types: Mapping[str, str]) -> str:
    """Return SQL for a 64-bit row hash, given a mapping of column names to types.

    Spark's hash skips nulls, so a value could shift to the next column without changing the hash. To prevent this,
    null strings are hashed as empty strings, and values of other types are followed by a null indicator.
    """
    exprs = (
        (
            f"coalesce({name}, '')"
            if column_types[name] == "string"
            else f"{name}, {name} IS NULL"
        )
        for name in column_types
    )
    return f"xxhash64({', '.join(exprs)})"


def ordered_digests(
    rows: DataFrame, keys: Sequence[str], position: str, value: str
) -> DataFrame:
    """Compute one ``digest`` per key from 64-bit row hashes ordered by a unique ``position``. Nulls are skipped."""
    return combine_chunk_digests(
        compute_chunk_digests(rows, keys, position, value), keys
    )


def compute_chunk_digests(
    rows: DataFrame, keys: Sequence[str], position: str, value: str, **extra_aggs: str
) -> DataFrame:
    """Compute a partial digest and any extra aggregates per key and chunk (step one of :func:`ordered_digests`)."""
    # Pack each row into one bigint: its offset within the chunk in the high bits, then as many value bits as fit.
    value_bits = 63 - CHUNK_BITS
    shifted_offset = (
        f"shiftleft(bigint({position}) & {(1 << CHUNK_BITS) - 1}, {value_bits})"
    )
    entries = project(
        rows,
        "*",
        _entry=f"{shifted_offset} | shiftrightunsigned({value}, {64 - value_bits})",
    )
    chunk_aggs = {
        "piece": "sort_array(collect_list(_entry))",
        "_length": "count(_entry)",
    }
    chunks = aggregate(
        entries,
        [*keys, f"shiftright({position}, {CHUNK_BITS}) AS stretch"],
        **chunk_aggs | extra_aggs,
    )
    # Spark interprets aggregate() row by row, so keep each accumulator a scalar. The scales depend only on the length.
    addend = f"(entry & {(1 << value_bits) - 1}L)"
    fields = ", ".join(
        f"'sum{index}', aggregate(piece, 0L, (so_far, entry) -> (so_far * {base}L + {addend}) % {modulus}L), "
        f"'scale{index}', {_mod_pow_sql(base, '_length', modulus)}"
        for index, (modulus, base) in enumerate(_BASE_BY_MODULUS.items())
    )
    return with_columns(chunks, piece=f"named_struct({fields})").drop("_length")


def combine_chunk_digests(chunks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge chunks into larger chunks, then into one ``digest`` per key (step two of :func:`ordered_digests`)."""
    terms = [
        (f"entry.piece.sum{index}", f"entry.piece.scale{index}")
        for index in range(len(_BASE_BY_MODULUS))
    ]
    merge_expr = _horner_sql("collect_list(struct(stretch, piece))", terms)
    merged_chunks = aggregate(
        chunks,
        [*keys, f"shiftright(stretch, {CHUNK_BITS}) AS stretch"],
        piece=merge_expr,
    )
    return aggregate(merged_chunks, keys, digest=f"xxhash64({merge_expr})")


def _mod_pow_sql(base: int, exponent: str, modulus: int) -> str:
    """Return SQL for modular exponentiation by squaring, with a 31-bit exponent."""
    factors = ", ".join(
        f"IF(getbit({exponent}, {bit}) = 1, {pow(base, 1 << bit, modulus)}L, 1L)"
        for bit in range(31)
    )
    return f"aggregate(array({factors}), 1L, (so_far, factor) -> so_far * factor % {modulus}L)"


def _horner_sql(entries: str, terms: Sequence[tuple[str, str]]) -> str:
    """Return SQL that applies Horner's rule to the sorted entries, each with one sum and one scale per modulus."""
    initial_fields = ", ".join(
        f"'sum{index}', 0L, 'scale{index}', 1L" for index in range(len(terms))
    )
    merge_fields = ", ".join(
        f"'sum{index}', (so_far.sum{index} * {scale} + {addend}) % {modulus}, "
        f"'scale{index}', so_far.scale{index} * {scale} % {modulus}"
        for index, (modulus, (addend, scale)) in enumerate(
            zip(_BASE_BY_MODULUS, terms, strict=True)
        )
    )
    return f"aggregate(sort_array({entries}), named_struct({initial_fields}), (so_far, entry) -> named_struct({merge_fields}))"
