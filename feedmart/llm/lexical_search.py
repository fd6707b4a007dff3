"""Rank a corpus against many query items using integer-arithmetic BM25.

A *term* is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. N is the number of
documents with at least one term, and L is their total length in terms. A term with document frequency ``df`` has
the IDF *weight* floor(1000 ln((2N + 2) / (2 df + 1))). With term frequency ``tf`` in a document of length ``n``, its
*impact* is 10^9 tf div (1000 tf + k1 m), where m = 100 - b + (b n N div L). A score is the sum of weight times impact
over an item's terms, including repeats. Integer arithmetic makes scores, and thus ties, reproducible across machines.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedmart.llm.items import iter_item_blocks
from feedmart.llm.tasks import annotate, sum_arrays, sanitize_text
from feedmart.llm.tiles import TopKDocuments, CsrMatrix, Tiling, build_item_tiles
from feedmart.llm.words import (
    Words,
    as_bytes,
    binary_array_from_buffer,
    lengths_to_offsets,
)
from feedmart.operators.frames import with_columns, union_by_name
from feedmart.sources.scratch import ScratchDir

# Bytes of item text per block, which bounds the broadcast size. Each block scans the corpus once.
BLOCK_BYTES = 8 << 20

# Upper bound on a term's impact.
MAX_IMPACT = 10**6

# Lowercases term bytes and maps all other bytes to spaces.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_POSTING_DTYPE = np.dtype([("term", "<i4"), ("repeats", "<i4")])


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters: term frequency saturation (k1, in tenths) and length normalization (b, in percent)."""

    k1_tenths: int = 8
    b_percent: int = 75

    def impacts(
        self, term_freqs: CsrMatrix, doc_lengths: list[int], documents: int, terms: int
    ) -> CsrMatrix:
        """Compute term impacts per document. ``documents`` and ``terms`` are corpus-wide totals."""
        # The product exceeds 64 bits on a large corpus, although the quotient always fits.
        norms = np.array(
            [
                100 - self.b_percent + self.b_percent * length * documents // terms
                for length in doc_lengths
            ]
        )
        scaled_tf = 1_000 * term_freqs.values.astype(np.int64)
        values = (
            MAX_IMPACT
            * scaled_tf
            // (scaled_tf + self.k1_tenths * norms[term_freqs.rows])
        )
        return CsrMatrix(
            term_freqs.bounds, term_freqs.columns, values, term_freqs.width
        )


def search(
    docs: DataFrame,
    items: DataFrame,
    depth: int = 10,
    ranking: Bm25Params = Bm25Params(),
    tiling: Tiling = Tiling(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return up to ``depth`` top-scoring documents with a positive score for each item (item_id, text).

    Output columns: ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``. Scoring is exhaustive.
    Ties are broken by ascending id, nulls last. Null or empty text on either side matches nothing.
    Rows are not deduplicated: a duplicate document takes several ranks, and items with duplicate or null ids are
    ranked separately. The result is empty if either input is empty. Other columns are not read.

    Text is never shuffled. Each task emits only its local top-k documents, regardless of ties.
    """
    if depth < 1:
        raise ValueError("depth must be at least 1")
    docs, items = docs.select("doc_id", "text"), items.select(
        "item_id", sanitize_text().alias("text")
    )
    schema = f"item bigint, doc_id {docs.dtypes[0][1]}, score bigint, item_id {items.dtypes[0][1]}"
    block_results = [
        with_columns(
            _top_docs_per_task(docs, item_block, schema, depth, ranking, tiling),
            block=str(block_id),
        )
        for block_id, item_block in enumerate(iter_item_blocks(items, block_bytes))
    ]
    candidates = union_by_name(
        block_results or [docs.sparkSession.createDataFrame([], f"{schema}, block int")]
    )
    rank_expr = "row_number() OVER (PARTITION BY block, item ORDER BY score DESC, doc_id NULLS LAST)"
    return (
        with_columns(candidates, rank=rank_expr)
        .filter(f"rank <= {depth}")
        .select("item_id", "rank", "doc_id", "score")
    )


def compute_idf_weights(doc_freqs: np.ndarray, documents: int) -> np.ndarray:
    """Compute integer IDF weights from document frequencies and the total document count."""
    ratios = (2 * documents + 2) / (2 * doc_freqs + 1)
    return np.array(
        [math.floor(1_000 * math.log(ratio)) for ratio in ratios.tolist()], np.int64
    )


def _top_docs_per_task(
    docs: DataFrame,
    item_block: pa.Table,
    schema: str,
    depth: int,
    ranking: Bm25Params,
    tiling: Tiling,
) -> DataFrame:
    """Return each task's top documents for one item block, materialized so that the broadcast can be released."""
    spark = docs.sparkSession
    words = _tokenize(item_block["text"].combine_chunks())
    vocab_size = len(words.distinct)
    with ScratchDir(spark) as scratch:
        index = _materialize_postings(docs, words.distinct, scratch)
        num_docs, total_terms = index.selectExpr("count(*)", "sum(length)").first()
        postings = index.select("postings")
        doc_freqs = sum_arrays(
            postings,
            lambda chunk: np.bincount(
                _unpack_postings(chunk, vocab_size).columns, None, vocab_size
            ),
            vocab_size,
        )
        weights = _compute_item_weights(
            _count_terms(words, words.ids, vocab_size),
            compute_idf_weights(doc_freqs, num_docs),
        )
        items_bc = spark.sparkContext.broadcast(
            (build_item_tiles(weights, tiling), item_block["item_id"].combine_chunks())
        )

        def rank_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tiles, item_ids = items_bc.value
            top_k = TopKDocuments(len(item_ids), depth)
            for batch in batches:
                for start in range(0, len(batch), tiling.documents):
                    chunk = batch.slice(start, tiling.documents)
                    term_freqs = _unpack_postings(chunk["postings"], vocab_size)
                    doc_lengths = chunk["length"].to_pylist()
                    impacts = ranking.impacts(
                        term_freqs, doc_lengths, num_docs, total_terms
                    ).transposed()
                    for tile in tiles:
                        top_k.offer(tile.first, tile.scores(impacts), chunk["doc_id"])
            for hits in top_k.settle():
                yield hits.append_column("item_id", item_ids.take(hits["item"]))

        top_docs = ScratchDir(spark).materialize(
            index.mapInArrow(rank_documents, schema)
        )
    items_bc.destroy()
    return top_docs


def _materialize_postings(
    docs: DataFrame, vocabulary: pa.Array, scratch: ScratchDir
) -> DataFrame:
    """Materialize the id, ``length`` in terms and in-vocabulary ``postings`` of each document that has any terms."""
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def build_postings(texts: pa.Array) -> list:
        words = _tokenize(texts)
        term_freqs = _count_terms(
            words, words.places_in(vocab_bc.value), len(vocab_bc.value)
        )
        entries = np.rec.fromarrays(
            [term_freqs.columns, term_freqs.values], dtype=_POSTING_DTYPE
        )
        return [
            words.counts,
            binary_array_from_buffer(
                entries.tobytes(), term_freqs.bounds * _POSTING_DTYPE.itemsize
            ).cast(pa.binary()),
        ]

    with_postings = annotate(
        docs, "length bigint, postings binary", lambda: build_postings
    )
    index = scratch.materialize(with_postings.filter("length > 0").drop("text"))
    vocab_bc.destroy()
    return index


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(
        pa.array(
            [text.translate(_TERM_TRANSLATION_TABLE) for text in as_bytes(texts)],
            pa.binary(),
        ).view(pa.string())
    )


def _count_terms(words: Words, term_ids: np.ndarray, vocab_size: int) -> CsrMatrix:
    """Count term frequencies per text. ``term_ids`` has one id per word; ids >= ``vocab_size`` are ignored."""
    keys, counts = np.unique(
        (words.owners << 32 | term_ids)[term_ids < vocab_size], return_counts=True
    )
    return CsrMatrix(
        np.searchsorted(keys, np.arange(len(words.bounds)) << 32),
        keys & 0xFFFFFFFF,
        counts,
        vocab_size,
    )


def _unpack_postings(postings: pa.Array, vocab_size: int) -> CsrMatrix:
    entries = np.frombuffer(b"".join(as_bytes(postings)), _POSTING_DTYPE)
    offsets = (
        lengths_to_offsets(pc.binary_length(postings).to_numpy())
        // _POSTING_DTYPE.itemsize
    )
    return CsrMatrix(offsets, entries["term"].copy(), entries["repeats"], vocab_size)


def _compute_item_weights(term_freqs: CsrMatrix, idf_weights: np.ndarray) -> CsrMatrix:
    values = term_freqs.values * idf_weights[term_freqs.columns]
    if (
        int(np.diff(lengths_to_offsets(values)[term_freqs.bounds]).max()) * MAX_IMPACT
        >= 1 << 63
    ):
        raise OverflowError(
            "An item has so many terms that its scores might not fit in 64 bits"
        )
    return CsrMatrix(term_freqs.bounds, term_freqs.columns, values, term_freqs.width)
