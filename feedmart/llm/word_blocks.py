"""Distributed lookup and aggregation of word vectors, for vocabularies of any size.

Texts are grouped into *blocks*, each with its own word dictionary, and words are hash-partitioned into *shards*.
All data exchanged between a block and a shard is shuffled as one row of packed arrays, with one entry per word
regardless of its frequency. As the corpus grows, blocks and shards increase in number rather than in size.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmart.llm.tasks import prepare_session, sanitize_text
from feedmart.llm.words import (
    Words,
    as_bytes,
    binary_array_from_buffer,
    lengths_to_offsets,
)
from feedmart.operators.frames import aggregate, with_columns
from feedmart.sources.scratch import ScratchDir

BLOCK_BYTES = 16 << 20

# Packed array dtypes for indices (into a block dictionary or a shard), counts, and vector components.
PLACE = np.dtype("<i4")
COUNT = np.dtype("<i8")
WEIGHT = np.dtype("<f4")

# Schema of the partial vector sums that sum_vectors aggregates.
PARTIAL_SUMS_SCHEMA = "shard bigint, slots binary, vectors binary"

# Per-row overhead added to each text's size, so that empty texts also count toward the block size.
_ROW_BYTES = 64

# Approximate limit on the blocks one task handles for a shard, even if every block has a word in that shard.
_BLOCKS_PER_TASK = 1 << 18

_ENCODED_SCHEMA = "block bigint, places binary, shard bigint, words array<string>, occurrences array<bigint>"


@dataclass(frozen=True)
class BlockedCorpus:
    """A materialized, dictionary-encoded corpus. Texts are ASCII-lowercased and split on ASCII whitespace.

    Attributes:
        texts: Each row's passthrough columns, ``block``, and word indices (``places``) into the block dictionary.
        lists: The ``words`` and their ``occurrences`` per ``block`` and ``shard``. Concatenated in shard order,
            a block's lists form its dictionary.
        shards: The number of shards.
        lanes: The number of salt buckets that spread one shard's lookups across tasks.
    """

    texts: DataFrame
    lists: DataFrame
    shards: int
    lanes: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        scratch: ScratchDir,
        block_bytes: int,
        num_shards: int | None = None,
    ) -> BlockedCorpus:
        """Tokenize each ``text`` in full, and count word occurrences in the rows where ``counted`` is true.

        The number of shards defaults to roughly the number of full blocks.
        """
        prepare_session(docs.sparkSession)
        docs = docs.withColumn("text", sanitize_text())
        num_full_blocks = (
            docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
            // block_bytes
        )
        num_shards = num_shards or num_full_blocks + 1
        passthrough_schema = docs.drop("text").schema
        output_schema = StructType(
            [*passthrough_schema, *StructType.fromDDL(_ENCODED_SCHEMA)]
        ).toNullable()
        arrow_schema = to_arrow_schema(output_schema)

        def encode_blocks(batches):
            first_block_id = TaskContext.get().partitionId() << 32
            for block_id, rows in enumerate(
                _rebatch_by_bytes(batches, block_bytes), first_block_id
            ):
                for part in _encode_block(rows, num_shards):
                    columns = {
                        field.name: pa.nulls(len(part), field.type)
                        for field in arrow_schema
                    }
                    columns |= dict(
                        zip(part.column_names, part.columns, strict=True),
                        block=np.full(len(part), block_id),
                    )
                    yield from pa.table(columns).cast(arrow_schema).to_batches()

        encoded_df = scratch.materialize(
            docs.mapInArrow(encode_blocks, output_schema), compression="zstd"
        )
        return cls(
            encoded_df.filter("shard IS NULL").select(
                *passthrough_schema.names, "block", "places"
            ),
            encoded_df.filter("shard IS NOT NULL").select(
                "block", "shard", "words", "occurrences"
            ),
            num_shards,
            max(1, num_full_blocks // min(num_shards, _BLOCKS_PER_TASK)),
        )

    def vocabulary(self, min_count: int) -> DataFrame:
        """Return each counted ``word`` with its ``shard``, ``occurrences`` and ``slot`` (-1 if below ``min_count``)."""
        exploded_df = self.lists.selectExpr(
            "shard", "inline(arrays_zip(words, occurrences)) AS (word, occurrences)"
        )
        counts_df = aggregate(
            exploded_df.filter("occurrences > 0"),
            ["shard", "word"],
            occurrences="sum(occurrences)",
        )
        rank = "row_number() OVER (PARTITION BY shard ORDER BY occurrences DESC, word)"
        return with_columns(
            counts_df, slot=f"if(occurrences >= {min_count}, {rank} - 1, -1)"
        )

    def look_up(self, vocabulary: DataFrame) -> DataFrame:
        """Look up vocabulary ``slots`` and ``occurrences`` per ``block`` and ``shard``. Unknown words get -1 and 0."""

        def look_up_shard(word_lists: pa.Table, shard_vocab: pa.Table) -> pa.Table:
            offsets = lengths_to_offsets(
                pc.list_value_length(word_lists["words"]).to_numpy()
            )
            indices = pc.index_in(
                pc.list_flatten(word_lists["words"]),
                value_set=shard_vocab["word"].combine_chunks(),
            )
            slots = (
                shard_vocab["slot"].take(indices).fill_null(-1).to_numpy().astype(PLACE)
            )
            occurrences = (
                shard_vocab["occurrences"]
                .take(indices)
                .fill_null(0)
                .to_numpy()
                .astype(COUNT)
            )
            columns = [
                word_lists["block"],
                word_lists["shard"],
                pack(slots, offsets),
                pack(occurrences, offsets),
            ]
            return pa.table(columns, names=["block", "shard", "slots", "occurrences"])

        output_schema = "block bigint, shard bigint, slots binary, occurrences binary"
        return self._by_shard(self.lists.drop("occurrences"), vocabulary).applyInArrow(
            look_up_shard, output_schema
        )

    def with_vectors(
        self, lookup_df: DataFrame, vectors_df: DataFrame, dim: int
    ) -> PandasCogroupedOps:
        """Attach each slot's summed ``vectors`` to the lookup results, and cogroup the texts with them by block."""

        def fetch_vectors(rows: pa.Table, shard: pa.Table) -> pa.Table:
            slots, offsets = non_empty_slots(rows)
            vectors = unpack_binaries(shard["vectors"], WEIGHT).reshape(-1, dim)
            return rows.drop_columns("lane").append_column(
                "vectors", pack(vectors[slots], offsets)
            )

        fetched_df = self._by_shard(lookup_df, vectors_df).applyInArrow(
            fetch_vectors, StructType([*lookup_df.schema, vectors_df.schema["vectors"]])
        )
        return self.texts.groupBy("block").cogroup(fetched_df.groupBy("block"))

    def _by_shard(
        self, blocks_df: DataFrame, shards_df: DataFrame
    ) -> PandasCogroupedOps:
        salted_df = with_columns(
            blocks_df, lane=f"CAST(pmod(xxhash64(block), {self.lanes}) AS int)"
        )
        replicated_df = with_columns(
            shards_df, lane=f"explode(sequence(0, {self.lanes - 1}))"
        )
        return salted_df.groupBy("shard", "lane").cogroup(
            replicated_df.groupBy("shard", "lane")
        )


def build_partial_sums(
    shards: Iterable[int],
    slots: np.ndarray,
    vectors: np.ndarray,
    offsets: np.ndarray | None = None,
) -> pa.Table:
    """Build one ``PARTIAL_SUMS_SCHEMA`` row per shard, split at ``offsets``. By default, one shard gets everything."""
    offsets = np.array([0, len(slots)]) if offsets is None else offsets
    columns = [
        pa.array(shards, pa.int64()),
        pack(slots.astype(PLACE), offsets),
        pack(vectors.astype(WEIGHT), offsets),
    ]
    return pa.table(columns, names=["shard", "slots", "vectors"])


def sum_vectors(partial_sums: DataFrame, dim: int) -> DataFrame:
    """Sum the ``vectors`` of ``PARTIAL_SUMS_SCHEMA`` rows by slot, giving one row per ``shard``. Input is streamed."""

    def sum_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((0, dim))
        for batch in batches:
            slots = unpack_binaries(batch["slots"], PLACE)
            total = np.pad(
                total, ((0, max(0, slots.max(initial=-1) + 1 - len(total))), (0, 0))
            )
            for sums, values in zip(
                total.T,
                unpack_binaries(batch["vectors"], WEIGHT).reshape(-1, dim).T,
                strict=True,
            ):
                sums += np.bincount(slots, values, len(total))
        yield pa.record_batch(
            {"shard": batch["shard"][:1], "vectors": [total.astype(WEIGHT).tobytes()]}
        )

    return partial_sums.groupBy("shard").applyInArrow(
        sum_shard, "shard bigint, vectors binary"
    )


def to_partial_sums(sums: DataFrame, dim: int) -> DataFrame:
    """Convert the output of :func:`sum_vectors` back to ``PARTIAL_SUMS_SCHEMA`` for further aggregation."""

    def add_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, packed in zip(
                batch["shard"].to_pylist(), batch["vectors"], strict=True
            ):
                vectors = np.frombuffer(packed.as_buffer(), WEIGHT).reshape(-1, dim)
                yield from build_partial_sums(
                    [shard], np.arange(len(vectors)), vectors
                ).to_batches()

    return sums.mapInArrow(add_slots, PARTIAL_SUMS_SCHEMA)


def wave_predicate(wave: int, num_waves: int) -> str:
    """Return a SQL predicate that selects one of ``num_waves`` roughly equal subsets of the blocks.

    A block ID holds the partition ID in its high 32 bits and the index within that partition in its low 32 bits.
    """
    return f"(shiftright(block, 32) + (block & 4294967295)) % {num_waves} = {wave}"


def non_empty_slots(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the assigned (non-negative) slots in the lookup results, and each row's offset into them."""
    slots = unpack_binaries(rows["slots"], PLACE)
    return (
        slots[slots >= 0],
        lengths_to_offsets(slots >= 0)[lengths_to_offsets(lengths(rows["slots"]))],
    )


def lengths(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the number of dictionary indices or slots packed in each binary value."""
    return pc.binary_length(packed).to_numpy() // PLACE.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the scalars or vectors between each pair of consecutive offsets into one binary value."""
    return binary_array_from_buffer(values.tobytes(), offsets * values[:1].nbytes).cast(
        pa.binary()
    )


def unpack_binaries(packed: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Unpack all binary values into one flat array of ``dtype``."""
    return np.frombuffer(b"".join(as_bytes(packed)), dtype)


def _rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Group consecutive rows into tables, ending each at the row whose text brings it to ``target_bytes``."""
    pending, pending_bytes = [], 0
    for batch in filter(len, batches):
        start = 0
        end_offsets = pending_bytes + np.cumsum(
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        )
        while end_offsets[-1] >= target_bytes:
            stop = int(np.searchsorted(end_offsets, target_bytes)) + 1
            yield pa.Table.from_batches([*pending, batch[start:stop]])
            pending = []
            start = stop
            end_offsets = end_offsets - end_offsets[stop - 1]
        pending = [*pending, batch[start:]]
        pending_bytes = end_offsets[-1]
    if pending_bytes:
        yield pa.Table.from_batches(pending)


def _encode_block(rows: pa.Table, num_shards: int) -> tuple[pa.Table, pa.Table]:
    """Dictionary-encode a block, returning its encoded texts and its per-shard word lists."""
    words = Words.of(pc.ascii_lower(rows["text"].combine_chunks()))
    shard_ids = (words.distinct_hashes % np.uint64(num_shards)).astype(np.int64)
    order = np.argsort(shard_ids, kind="stable")
    distinct_shards, shard_starts = np.unique(shard_ids[order], return_index=True)
    offsets = np.append(shard_starts, len(order)).astype(np.int32)
    counted_ids = words.ids[np.repeat(rows["counted"].to_numpy(), words.counts)]
    word_lists = {
        "shard": distinct_shards,
        "words": pa.ListArray.from_arrays(offsets, words.distinct.take(order)),
        "occurrences": pa.ListArray.from_arrays(
            offsets, np.bincount(counted_ids, minlength=len(order))[order]
        ),
    }
    texts = {name: rows[name] for name in rows.column_names if name != "text"}
    texts["places"] = pack(np.argsort(order).astype(PLACE)[words.ids], words.bounds)
    return pa.table(texts), pa.table(word_lists)
