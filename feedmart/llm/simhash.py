"""Near-duplicate detection using SimHash fingerprints (Charikar, STOC 2002)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.hamming import find_hamming_links
from feedmart.llm.tasks import annotate, row_key, exclude_documents
from feedmart.llm.words import as_bytes
from feedmart.operators.components import connected_components
from feedmart.operators.frames import aggregate, with_columns
from feedmart.operators.key_filters import bloom_prefilter
from feedmart.operators.lookups import lookup_join
from feedmart.sources.scratch import ScratchDir

_SHINGLE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class SimHash:
    """Fingerprint settings and the maximum Hamming distance between near duplicates."""

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42

    def fingerprint(self, text: bytes) -> int:
        """Return a signed 64-bit fingerprint of the bits set in more than half of the shingles' XXH64 hashes.

        ASCII letters are lowercased, and a shingle's words are joined by spaces. Repeated shingles count each time.
        A text shorter than ``shingle_words`` forms a single shingle, and a text with no words has fingerprint 0.
        """
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*(islice(words, start, None) for start in range(width)), strict=False),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(self.seed)), ">u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
        )


def with_fingerprints(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed over each document's full text."""

    def fingerprint_texts(texts: pa.Array) -> list[list[int]]:
        return [[simhash.fingerprint(text) for text in as_bytes(texts)]]

    return annotate(docs, "fingerprint bigint", lambda: fingerprint_texts)


def near_duplicate_groups(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (its connected component's lowest id).

    Null texts and texts with no words share fingerprint 0, which is matched like any other. Null ids sort last,
    so ``component_id`` is null only if every id in the group is null. Only ``doc_id`` and ``text`` are read.
    """
    return _assign_duplicate_groups(docs, simhash).selectExpr(
        "doc_id", "fingerprint", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep only the row with the lowest id in each near-duplicate group, preserving all columns.

    Null ids sort last. Ties are broken by text hash, then arbitrarily among rows with the same id and text.
    Few texts are shuffled other than those being dropped, and none if the dropped keys can be broadcast.
    """
    key_stats = aggregate(
        _assign_duplicate_groups(docs, simhash),
        ["key"],
        stays="bool_or(key = keeper.key)",
        copies="count(*)",
    )
    duplicates = ScratchDir(docs.sparkSession).materialize(
        key_stats.filter("NOT stays OR copies > 1").drop("copies")
    )
    unique_docs = exclude_documents(docs, duplicates.select("key"))
    tied_keys = duplicates.filter("stays").select("key")
    if tied_keys.isEmpty():
        return unique_docs
    candidates = bloom_prefilter(
        docs.select(row_key().alias("key"), F.struct("*").alias("given")), tied_keys
    )
    return unique_docs.union(
        _deduplicate_by_key(candidates.join(tied_keys, "key", "left_semi")).select(
            "given.*"
        )
    )


def _deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep one row per key, deduplicating map-side. The cast forces a new shuffle, so an upstream join can be split."""
    ranked = with_columns(
        df, copy="row_number() OVER (PARTITION BY CAST(key AS binary) ORDER BY key)"
    )
    return ranked.filter("copy = 1").drop("copy")


def _assign_duplicate_groups(docs: DataFrame, simhash: SimHash) -> DataFrame:
    """Return each document's id, key and fingerprint, with its group's canonical id and key as ``keeper``.

    Fingerprints are deduplicated before the Hamming search, so exact duplicates add nothing to its cost.
    """
    scratch = ScratchDir(docs.sparkSession)
    keyed = docs.select("doc_id", "text", row_key().alias("key"))
    hashed = scratch.materialize(with_fingerprints(keyed, simhash).drop("text"))
    hashed = with_columns(
        hashed,
        own="named_struct('is_last', doc_id IS NULL, 'doc_id', doc_id, 'key', key)",
    )
    with ScratchDir(docs.sparkSession) as work_dir:
        distinct = work_dir.materialize(
            aggregate(hashed, ["fingerprint"], lowest="min(own)", copies="count(*)")
        )
        edges = find_hamming_links(
            distinct.select("fingerprint"), simhash.max_distance, work_dir
        )
        components = connected_components(
            edges, "member", "probe", work_dir
        ).withColumnRenamed("node", "fingerprint")
        duplicates = distinct.join(components, "fingerprint", "left").filter(
            "copies > 1 OR component IS NOT NULL"
        )
        duplicates = work_dir.materialize(
            with_columns(duplicates, component="coalesce(component, fingerprint)")
        )
        canonical = lookup_join(
            duplicates,
            aggregate(duplicates, ["component"], keeper="min(lowest)"),
            ["component"],
        )
        canonical = scratch.materialize(canonical.select("fingerprint", "keeper"))
    return with_columns(
        lookup_join(hashed, canonical, ["fingerprint"]), keeper="coalesce(keeper, own)"
    )
