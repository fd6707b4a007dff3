"""Align the tokens of two tokenizers, per text and across a corpus.

Used to distill a model into one with a different vocabulary. Both tokenizers encode the text with a leading space
and treat special token strings as plain text. Token boundaries shared by both tokenizers split a text into
*groups*. A *link* is an A token and a B token whose byte spans overlap, and a *pair* is a link's two token ids.

A text yields no tokens if it is null or empty, or if it does not round-trip exactly through both tokenizers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.diagonals import Alignment
from feedmart.llm.tasks import Kernel, annotate, temp_column_name, iter_slices
from feedmart.llm.token_bytes import TokenizerPair, get_pair_encoder
from feedmart.llm.words import (
    as_bytes,
    binary_array_from_buffer,
    concat_binary_runs,
    lengths_to_offsets,
)
from feedmart.operators.frames import aggregate, with_columns, project
from feedmart.operators.lookups import lookup_join
from feedmart.sources.scratch import ScratchDir

# Broadcast counts for up to this many of the most frequent pairs (34 MB). The rest are looked up with a join.
MAX_BROADCAST_PAIRS = 2_000_000

# A pair is packed into one integer, with A's id shifted left by this many bits.
ID_BITS = 20
_PAIR_BITS = 2 * ID_BITS
_PAIR_MASK = (1 << _PAIR_BITS) - 1

# Number of pair counts a task buffers before merging them and, if still large, flushing the result.
_PAIRS_PER_TASK = 1 << 21


@dataclass(frozen=True)
class AlignmentView:
    """A DDL schema and a function that extracts its per-text column values from an alignment."""

    columns: str
    read: Callable[[Alignment], Sequence]

    def __add__(self, other: AlignmentView) -> AlignmentView:
        return AlignmentView(
            f"{self.columns}, {other.columns}",
            lambda aligned: [*self.read(aligned), *other.read(aligned)],
        )


def _extract_spans(aligned: Alignment) -> list[pa.Array]:
    a, b = aligned.a, aligned.b
    text_byte_offsets = np.append(0, a.ends)[a.bounds]

    def build_struct_lists(
        offsets: np.ndarray, **fields: tuple[np.ndarray, np.ndarray]
    ) -> pa.Array:
        relative = [
            values - np.repeat(starts[:-1], np.diff(offsets))
            for values, starts in fields.values()
        ]
        return pa.ListArray.from_arrays(
            offsets,
            pa.StructArray.from_arrays(list(map(np.int32, relative)), list(fields)),
        )

    group_ends = {
        "a_end": (aligned.last_a + 1, a.bounds),
        "b_end": (aligned.last_b + 1, b.bounds),
    }
    return [
        pa.ListArray.from_arrays(a.bounds, a.ids),
        pa.ListArray.from_arrays(b.bounds, b.ids),
        build_struct_lists(
            aligned.group_bounds,
            **group_ends,
            byte_end=(a.ends[aligned.last_a], text_byte_offsets),
        ),
        build_struct_lists(
            aligned.link_bounds,
            a=(aligned.links[0], a.bounds),
            b=(aligned.links[1], b.bounds),
        ),
    ]


# Token ids, group end offsets (in tokens and in bytes, counting the leading space), and 0-based token indices per link.
SPANS_VIEW = AlignmentView(
    "a_ids array<int>, b_ids array<int>, groups array<struct<a_end: int, b_end: int, byte_end: int>>, "
    "links array<struct<a: int, b: int>>",
    _extract_spans,
)

SIZES_VIEW = AlignmentView(
    "n_a bigint, n_b bigint, n_groups bigint, n_links bigint",
    lambda aligned: np.diff(
        [aligned.a.bounds, aligned.b.bounds, aligned.group_bounds, aligned.link_bounds]
    ),
)


@dataclass(frozen=True)
class AlignedCorpus:
    """The result of :func:`align_corpus`.

    Attributes:
        documents: One row per document: ``doc_id``, the view's columns, ``n_best`` (number of links whose pair has
            ``is_best`` set) and ``count_sum`` (the pairs' ``documents`` counts, summed over its links).
        pairs: One row per pair: ``a_id``, ``b_id``, ``documents`` (its document frequency) and ``is_best``
            (whether it has the highest document frequency for its A id, including ties).
    """

    documents: DataFrame
    pairs: DataFrame


def align_tokens(
    docs: DataFrame, tokenizers: TokenizerPair, view: AlignmentView = SPANS_VIEW
) -> DataFrame:
    """Align each full text and add the view's columns. Texts without tokens get empty arrays and zero sizes.

    Does not shuffle. Duplicate rows get identical values. Existing columns are kept unless the view overwrites them.
    """
    tokenizers_bc = docs.sparkSession.sparkContext.broadcast(tokenizers)

    def make_kernel() -> Kernel:
        encoder = get_pair_encoder(tokenizers_bc.value)
        return lambda texts: view.read(Alignment.of(*encoder.encode(texts)))

    return annotate(docs, view.columns, make_kernel)


def align_corpus(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    view: AlignmentView = SIZES_VIEW,
    broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> AlignedCorpus:
    """Compute each pair's document frequency, and score each document's links against those frequencies.

    Every row counts as a document, including duplicates and null ids. Documents without tokens get zeros, and empty
    input returns two empty DataFrames. Reads only ``doc_id`` and ``text``, in one scan. ``broadcast_pairs`` affects
    the query plan but not the result.
    """
    scratch = ScratchDir(docs.sparkSession)
    counts_col = temp_column_name("tally")
    row_id_col = temp_column_name("row")
    aligned = align_tokens(
        docs.select("doc_id", "text"),
        tokenizers,
        view + AlignmentView(f"{counts_col} binary", _count_pairs_per_text),
    )
    aligned = scratch.materialize(
        aligned.drop("text").withColumn(row_id_col, F.monotonically_increasing_id()),
        "zstd",
    )

    partial_counts = aligned.select(counts_col).mapInArrow(
        _count_pairs, "pair bigint, documents bigint"
    )
    doc_freqs = aggregate(partial_counts, ["pair"], documents="sum(documents)")
    # Window partitions are bounded: each A id has at most one pair per B id.
    is_best = (
        f"documents = max(documents) OVER (PARTITION BY shiftright(pair, {ID_BITS}))"
    )
    doc_freqs = scratch.materialize(with_columns(doc_freqs, is_best=is_best))

    id_exprs = {
        "a_id": f"int(shiftright(pair, {ID_BITS}))",
        "b_id": f"int(pair % {1 << ID_BITS})",
    }
    pairs = project(doc_freqs, **id_exprs, documents="documents", is_best="is_best")
    return AlignedCorpus(
        _with_pair_support(
            aligned, counts_col, row_id_col, doc_freqs, broadcast_pairs
        ).drop(row_id_col),
        pairs,
    )


def format_groups(aligned: Alignment) -> pa.Array:
    """Format each text's groups as ASCII ``a1,a2|b1;a3|b2,b3`` with decimal ids, or an empty string if it has no tokens."""
    a = aligned.a
    b = aligned.b
    group_offsets = aligned.group_bounds
    # Encode each token as 4 * id plus the index of its trailing delimiter: comma, pipe, semicolon or none.
    a_codes, b_codes = 4 * a.ids, 4 * b.ids
    a_codes[aligned.last_a] += 1
    b_codes[aligned.last_b] += 2
    b_codes[b.bounds[1:][np.diff(group_offsets) > 0] - 1] += 1
    group_sizes = np.diff(
        np.column_stack([aligned.last_a, aligned.last_b]), axis=0, prepend=-1
    )
    is_a = np.repeat(np.tile([True, False], len(group_sizes)), group_sizes.ravel())
    codes = np.empty(len(is_a), np.int32)
    codes[np.flatnonzero(is_a)], codes[np.flatnonzero(~is_a)] = a_codes, b_codes
    return concat_binary_runs(
        _build_id_strings(int(codes.max(initial=0)).bit_length()).take(codes),
        a.bounds + b.bounds,
    )


@cache
def _build_id_strings(bits: int) -> pa.Array:
    return pa.array(
        [f"{code // 4}{',|;'[code % 4 :][:1]}" for code in range(1 << bits)],
        pa.large_string(),
    )


def _count_pairs_per_text(aligned: Alignment) -> list[pa.Array]:
    """Return each text's distinct pairs and their link counts, packed as two 64-bit integers per pair."""
    a_ids, b_ids = (
        tokens.ids[indices]
        for tokens, indices in zip((aligned.a, aligned.b), aligned.links, strict=True)
    )
    if max(a_ids.max(initial=0), b_ids.max(initial=0)) >> ID_BITS:
        raise ValueError(f"Token ids must be below {1 << ID_BITS}")
    text_prefixes = np.arange(len(aligned.link_bounds)) << _PAIR_BITS
    keys = (
        np.repeat(text_prefixes[:-1], np.diff(aligned.link_bounds))
        | a_ids.astype(np.int64) << ID_BITS
        | b_ids
    )
    keys, link_counts = np.unique(keys, return_counts=True)
    entries = np.column_stack([keys & _PAIR_MASK, link_counts])
    return [
        binary_array_from_buffer(
            entries.ravel(), np.searchsorted(keys, text_prefixes) * 2 * entries.itemsize
        ).cast(pa.binary())
    ]


def _entries(packed_counts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack per-text pair counts into flat arrays of pairs, link counts and per-text offsets."""
    entries = np.frombuffer(
        b"".join(as_bytes(packed_counts)), [("pair", np.int64), ("repeats", np.int64)]
    )
    return (
        entries["pair"],
        entries["repeats"],
        lengths_to_offsets(pc.binary_length(packed_counts).to_numpy())
        // entries.itemsize,
    )


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate document frequencies within a task, emitting one row per pair on each flush."""
    partial_counts: list[pa.Table] = []

    def merge_counts() -> pa.Table:
        merged = (
            pa.concat_tables(partial_counts)
            .group_by("pair", use_threads=False)
            .aggregate([("documents", "sum")])
        )
        return merged.rename_columns({"documents_sum": "documents"})

    for batch in batches:
        for packed_counts in iter_slices(batch.column(0)):
            partial_counts.append(
                pa.table(
                    np.unique(_entries(packed_counts)[0], return_counts=True),
                    ["pair", "documents"],
                )
            )
            if sum(map(len, partial_counts)) > _PAIRS_PER_TASK:
                partial_counts = [merge_counts()]
                if len(partial_counts[0]) > _PAIRS_PER_TASK // 2:
                    yield from partial_counts.pop().to_batches()
    if partial_counts:
        yield from merge_counts().to_batches()


def _with_pair_support(
    aligned: DataFrame,
    counts_col: str,
    row_id_col: str,
    doc_freqs: DataFrame,
    broadcast_pairs: int,
) -> DataFrame:
    """Replace ``counts_col`` with ``n_best`` and ``count_sum``. Frequent pairs are broadcast to avoid join skew."""
    has_rare_pairs = doc_freqs.count() > broadcast_pairs
    frequent_pairs = (
        doc_freqs.orderBy(F.desc("documents"), "pair").limit(broadcast_pairs)
        if has_rare_pairs
        else doc_freqs
    )
    lookup = [
        column.to_numpy() for column in frequent_pairs.toArrow().sort_by("pair").columns
    ]
    # Append a sentinel that sorts after every pair to handle lookup misses.
    lookup = [
        np.append(column, sentinel)
        for column, sentinel in zip(lookup, (1 << _PAIR_BITS, 0, False), strict=True)
    ]
    lookup_bc = aligned.sparkSession.sparkContext.broadcast(lookup)
    rare_col = temp_column_name("rare")

    def compute_support(packed_counts: pa.Array) -> list:
        (lookup_keys, doc_counts, is_best), (pairs, link_counts, offsets) = (
            lookup_bc.value,
            _entries(packed_counts),
        )
        indices = np.searchsorted(lookup_keys, pairs)
        is_rare = lookup_keys[indices] != pairs
        indices[is_rare] = -1
        rare_pairs = pa.StructArray.from_arrays(
            [pairs[is_rare], link_counts[is_rare]], ["pair", "repeats"]
        )
        sums = (
            np.diff(lengths_to_offsets(values[indices] * link_counts)[offsets])
            for values in (is_best, doc_counts)
        )
        return [
            *sums,
            pa.ListArray.from_arrays(lengths_to_offsets(is_rare)[offsets], rare_pairs),
        ]

    schema = f"n_best bigint, count_sum bigint, {rare_col} array<struct<pair: bigint, repeats: bigint>>"
    scored = annotate(aligned, schema, lambda: compute_support, F.col(counts_col)).drop(
        counts_col
    )
    if not has_rare_pairs:
        return scored.drop(rare_col)
    scored = ScratchDir(aligned.sparkSession).materialize(scored)
    rare_matches = lookup_join(
        scored.selectExpr(row_id_col, f"inline({rare_col})"),
        doc_freqs,
        ["pair"],
        "inner",
    )
    sums_expr = "named_struct('n_best', sum(IF(is_best, repeats, 0)), 'count_sum', sum(documents * repeats))"
    combined = scored.drop(rare_col).join(
        aggregate(rare_matches, [row_id_col], **{rare_col: sums_expr}),
        row_id_col,
        "left",
    )
    total_exprs = {
        name: f"{name} + coalesce({rare_col}.{name}, 0)"
        for name in ("n_best", "count_sum")
    }
    return with_columns(combined, **total_exprs).drop(rare_col)
