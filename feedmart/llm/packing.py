"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

``split_into_pieces`` tokenizes, ``pack_pieces`` assigns each piece a sequence and offset, and ``assemble_sequences``
concatenates the pieces of each sequence.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedmart.llm import bins
from feedmart.llm.tasks import annotate, ship_package
from feedmart.llm.token_ids import ID_TYPE, Encoder, TokenizerConfig, get_encoder
from feedmart.llm.words import lengths_to_offsets
from feedmart.operators.frames import aggregate, with_columns, project, union_by_name
from feedmart.sources.scratch import ScratchDir

# Approximate number of pieces per bin-packing run, drawn uniformly from the whole corpus.
PIECES_PER_SHARD = 8_192

# Low bits of a sequence id that hold its index within the shard. The high bits hold the shard id.
_SEQUENCE_BITS = 24


def split_into_pieces(
    docs: DataFrame, tokenizer_config: TokenizerConfig, capacity: int
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids`` (32-bit little-endian).

    A document is encoded as its token ids plus the end token, so null or empty text yields one piece of length 1. Only
    documents over the capacity are split, into full pieces and a remainder. Duplicate rows each produce their own pieces.
    Other columns are not read.
    """
    config_bc = docs.sparkSession.sparkContext.broadcast(tokenizer_config)
    piece_bytes = capacity * ID_TYPE.itemsize

    def tokenize_and_split(
        encoder: Encoder, texts: pa.Array
    ) -> list[list[list[bytes]]]:
        encoded = encoder.encode(texts)
        return [
            [
                [
                    ids[start : start + piece_bytes]
                    for start in range(0, len(ids), piece_bytes)
                ]
                for ids in encoded
            ]
        ]

    texts = docs.select("doc_id", "text")
    tokenized = annotate(
        texts,
        "pieces array<binary>",
        lambda: partial(tokenize_and_split, get_encoder(config_bc.value)),
    )
    pieces = tokenized.selectExpr("doc_id", "posexplode(pieces) AS (piece, ids)")
    length_expr = f"length(ids) DIV {ID_TYPE.itemsize}"
    return project(
        pieces,
        "doc_id",
        "piece",
        start=f"piece * {capacity}L",
        length=length_expr,
        ids="ids",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = PIECES_PER_SHARD
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` for rows with a ``length`` between 1 and the capacity.

    Each row is assigned exactly once, regardless of its other columns, and offsets are contiguous. Rows are
    hash-partitioned into shards by position to avoid key skew. Bin packing concentrates each shard's free space
    in one sequence; the pieces of those sequences are then pooled and repacked. Ties between pieces of equal
    length are broken arbitrarily. A null or out-of-range length raises an error.
    """
    ship_package(pieces.sparkSession)
    scratch = ScratchDir(pieces.sparkSession)

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        sequence_indices, offsets = _places(table["length"].to_pylist(), capacity)
        assignments = {
            "sequence_id": table["shard"].to_numpy() << _SEQUENCE_BITS
            | sequence_indices,
            "offset": offsets,
        }
        input_columns = {name: table[name] for name in table.column_names}
        return pa.table(
            {
                **input_columns,
                **assignments,
                "open": sequence_indices == sequence_indices.max(),
            }
        )

    unassigned = project(
        pieces.drop("sequence_id", "offset"), "length", given="struct(*)"
    )
    pending = scratch.materialize(
        with_columns(unassigned, position="monotonically_increasing_id()")
    )
    completed = []
    first_shard = 0
    num_pending = pending.count()
    while True:
        num_shards = max(1, math.ceil(num_pending / shard_pieces))
        shard_expr = (
            f"{first_shard} + pmod(xxhash64(position, {first_shard}), {num_shards})"
        )
        sharded = project(
            pending, "length", "given", "position", shard=shard_expr
        ).repartition(num_shards, "shard")
        schema = with_columns(
            sharded, sequence_id="0L", offset="0L", open="true"
        ).schema
        packed = scratch.materialize(
            sharded.groupBy("shard").applyInArrow(pack_shard, schema)
        )
        pending = packed.filter("open")
        prev_num_pending = num_pending
        if num_shards == 1 or 2 * (num_pending := pending.count()) > prev_num_pending:
            return union_by_name([*completed, packed]).select(
                "given.*", "sequence_id", "offset"
            )
        completed.append(packed.filter("NOT open"))
        first_shard += num_shards


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, ``ids``, and its pieces' ``doc_ids`` and ``offsets``."""
    pieces_expr = "sort_array(collect_list(struct(offset, doc_id, ids)))"
    return project(
        aggregate(packed, ["sequence_id"], length="sum(length)", pieces=pieces_expr),
        "sequence_id",
        "length",
        ids="aggregate(pieces.ids, X'', (joined, part) -> concat(joined, part))",
        doc_ids="pieces.doc_id",
        offsets="pieces.offset",
    )


def _places(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence index and offset. The last sequence has the most free space."""
    sequence_indices, offsets = np.zeros((2, len(lengths)), np.int64)
    for sequence_index, piece_indices in enumerate(bins.pack(lengths, capacity)):
        sequence_indices[piece_indices] = sequence_index
        offsets[piece_indices] = lengths_to_offsets(
            [lengths[i] for i in piece_indices]
        )[:-1]
    return sequence_indices, offsets
