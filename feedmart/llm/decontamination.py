"""Find documents that contain benchmark items, verbatim or paraphrased.

Every passage of every document is searched in a latent semantic space. Each candidate is then verified
lexically, by its longest common subsequence (LCS) with the item and by whether the item's answer appears
nearby. Case and punctuation are ignored. In scripts without spaces, such as Chinese, each character
counts as a word.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.items import iter_item_blocks
from feedmart.llm.latent import (
    LatentIndex,
    LatentSpace,
    RetrievalConfig,
    build_passages,
    tokenize_texts,
)
from feedmart.llm.tasks import annotate, row_key, sanitize_text, exclude_documents
from feedmart.llm.words import Words, lengths_to_offsets
from feedmart.operators.frames import union_by_name
from feedmart.sources.scratch import ScratchDir

# Bytes of text per benchmark block, about 25,000 typical items. Each block is broadcast for one search.
BLOCK_BYTES = 8 << 20

_FINDING_SCHEMA = "kind string, coverage double, answer_found boolean, cosine double, first_word bigint"
_TARGET_CACHE_SIZE = 4_096

# Each word occurrence is packed into one integer: the upper 32 bits of its term hash, then its position.
_TERM_BITS = np.uint64(0xFFFFFFFF << 32)


@dataclass(frozen=True)
class MatchConfig:
    """Leak detection thresholds. An item's *coverage* is the fraction of its words found in order in a text window.

    The window is at most twice as long as the item. Every item with at least one word is searched for, so an item
    such as "Yes" flags every document containing that word as a copy.

    Attributes:
        copy_coverage: Minimum coverage for a copy.
        paraphrase_coverage: Minimum coverage for a paraphrase, which also requires the item's answer.
        paraphrase_words: Minimum shared words for a paraphrase, to avoid chance matches on common words.
        paraphrase_surprise: Minimum total surprisal of the shared words, which lets fewer but rarer words qualify.
        part_words: Maximum words per part. Longer items are split evenly, and a match on any part is a leak.
    """

    copy_coverage: float = 0.85
    paraphrase_coverage: float = 0.5
    paraphrase_words: int = 10
    paraphrase_surprise: float = 30.0
    part_words: int = 64


class Target:
    """The terms and answer of an item, or of one part of a long item, prepared for matching against text spans."""

    def __init__(
        self,
        terms: list[int],
        answer: list[int],
        key_terms: Iterable[int],
        surprise: Mapping[int, float],
    ):
        self.terms = terms
        self.answer = answer
        self._surprise = surprise
        self._key_terms = frozenset(key_terms)
        self._places = defaultdict(int)
        for position, term in enumerate(terms):
            self._places[term] |= 1 << position

    def coverage(self, span: Iterable[int]) -> float:
        """Return the LCS length divided by the part's length, using the bit vectors of Crochemore et al. (2001)."""
        unmatched = full_mask = (1 << len(self.terms)) - 1
        for term_mask in filter(None, map(self._places.get, span)):
            matches = unmatched & term_mask
            unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
        return (len(self.terms) - unmatched.bit_count()) / len(self.terms)

    def is_answered_in(self, span: list[int]) -> bool:
        """Return whether a span contains the answer verbatim or, if there is no answer, at least half the key terms."""
        if not self.answer:
            return 2 * len(self._key_terms.intersection(span)) >= len(self._key_terms)
        return any(
            span[start : start + len(self.answer)] == self.answer
            for start in range(len(span))
        )

    def check(
        self, span: list[int], config: MatchConfig
    ) -> tuple[str, float, bool] | None:
        """Return the leak kind, the coverage and whether the answer was found, or None if there is no leak."""
        size = len(self.terms)
        if self.coverage(span) < config.paraphrase_coverage:
            return None
        windows = (
            span[start : start + 2 * size]
            for start in range(0, len(span), math.ceil(size / 2))
        )
        best_window = max(windows, key=self.coverage)
        coverage = self.coverage(best_window)
        answer_found = self.is_answered_in(span)
        if coverage >= config.copy_coverage:
            return "copy", coverage, answer_found
        surprise = sum(
            self._surprise[term] for term in self._surprise.keys() & best_window
        )
        is_significant = (
            coverage >= config.paraphrase_words / size
            or surprise >= config.paraphrase_surprise
        )
        is_similar = coverage >= config.paraphrase_coverage and is_significant
        return (
            ("paraphrase", coverage, answer_found)
            if is_similar and answer_found
            else None
        )


class LeakFinder:
    """Retrieves and verifies leak candidates for one benchmark block (item_id, text, answer) using a latent index."""

    def __init__(self, items: pa.Table, space: LatentSpace, matching: MatchConfig):
        words, answers = (
            tokenize_texts(items[name].combine_chunks()) for name in ("text", "answer")
        )
        parts, self._items = _parts(words, matching.part_words)
        self.index = LatentIndex.of(parts, space)
        self._terms = parts.hashes()
        self._bounds = parts.bounds
        self._is_key = _mark_rare_words(parts, space.counts.surprise(self._terms))
        self._answers = answers.hashes()
        self._answer_bounds = answers.bounds
        self._answer_sizes = answers.counts[self._items]
        self._margins = parts.counts + self._answer_sizes
        self._item_ids = items["item_id"].to_pylist()
        self._matching = matching

    def find(self, texts: pa.Array) -> list[list[list[tuple]]]:
        """Return a single column holding, for each text, the best finding per leaked part."""
        passages = build_passages(texts, self.index.space.retrieval)
        stride = passages.halves.shape[1]
        words = passages.terms[passages.halves.ravel()]
        postings = np.append(
            np.sort(words & _TERM_BITS | np.arange(len(words), dtype=np.uint64)),
            ~np.uint64(0),
        )
        get_target = lru_cache(_TARGET_CACHE_SIZE)(self._target)
        best: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for rows, parts, cosines in self.index.candidates(passages):
            # A candidate's span is its passage, extended on both sides by the length of the part plus its answer.
            doc_indices = passages.owners[rows]
            offsets = stride * passages.firsts[rows]
            starts = np.maximum(
                offsets - self._margins[parts], stride * passages.bounds[doc_indices]
            )
            stops = np.minimum(
                offsets + 2 * stride + self._margins[parts],
                stride * passages.bounds[doc_indices + 1],
            )
            shortlist = np.flatnonzero(
                self._has_enough_terms(postings, parts, starts, stops)
            )
            shortlist, cosines = shortlist[
                np.argsort(-cosines[shortlist])
            ], cosines.astype(float).round(3)
            columns = (
                doc_indices,
                parts,
                starts,
                stops,
                cosines,
                offsets - stride * passages.bounds[doc_indices],
            )
            candidates = zip(
                *(column[shortlist].tolist() for column in columns), strict=True
            )
            for doc_idx, part, start, stop, cosine, first_word in candidates:
                previous = best[doc_idx].get(part)
                if previous and _finding_rank_key(previous) >= (
                    1.0,
                    True,
                    cosine,
                    -first_word,
                ):
                    continue
                if leak := get_target(part).check(
                    words[start:stop].tolist(), self._matching
                ):
                    finding = (
                        self._item_ids[self._items[part]],
                        *leak,
                        cosine,
                        first_word,
                    )
                    best[doc_idx][part] = max(
                        previous or finding, finding, key=_finding_rank_key
                    )
        return [[list(findings.values()) for findings in best]]

    def _has_enough_terms(
        self,
        postings: np.ndarray,
        parts: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of spans with enough term overlap, ignoring order. This prefilter has no false negatives."""
        sizes = self._bounds[parts + 1] - self._bounds[parts]
        config = self._matching
        span_ids = np.repeat(np.arange(len(parts)), sizes)
        positions = (
            np.arange(len(span_ids))
            + (self._bounds[parts] - lengths_to_offsets(sizes)[:-1])[span_ids]
        )
        low, high = (
            self._terms[positions] & _TERM_BITS | ends[span_ids].astype(np.uint64)
            for ends in (starts, stops)
        )
        is_present = postings[np.searchsorted(postings, low)] < high
        is_key = self._is_key[positions]
        masks = (is_present, is_key, is_present & is_key)
        num_found, num_keys, num_keys_found = (
            np.bincount(span_ids, mask, len(parts)) for mask in masks
        )
        may_have_answer = (self._answer_sizes[parts] > 0) | (
            2 * num_keys_found >= num_keys
        )
        return num_found / sizes >= np.where(
            may_have_answer, config.paraphrase_coverage, config.copy_coverage
        )

    def _target(self, part: int) -> Target:
        word_slice = slice(*self._bounds[part : part + 2])
        item = self._items[part]
        terms = self._terms[word_slice]
        answer = self._answers[slice(*self._answer_bounds[item : item + 2])]
        surprise = zip(
            terms.tolist(),
            self.index.space.counts.surprise(terms).tolist(),
            strict=True,
        )
        return Target(
            terms.tolist(),
            answer.tolist(),
            terms[self._is_key[word_slice]].tolist(),
            dict(surprise),
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    retrieval: RetrievalConfig = RetrievalConfig(),
    matching: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document and leaked item of ``benchmark`` (item_id, text, and optionally answer).

    Columns: ``doc_id``, ``item_id``, and the best match's ``kind`` (copy or paraphrase), ``coverage``,
    ``answer_found``, latent ``cosine`` and ``first_word`` (the zero-based offset of its passage). Ties on
    coverage prefer a match with the answer, then the higher cosine, then the earlier passage.

    Null or empty texts on either side match nothing. Rows with the same id and text are reported once, and null
    document ids are preserved. Items with equal ids count as one, as do items with null ids. If either table is
    empty, so is the result. Other columns are not read. ``block_bytes`` affects only the number of searches.
    """
    findings = _search_benchmark(docs, benchmark, retrieval, matching, block_bytes)
    order = "coverage DESC, answer_found DESC, cosine DESC, first_word"
    ranked = findings.selectExpr(
        "*", f"row_number() OVER (PARTITION BY key, item_id ORDER BY {order}) AS rank"
    )
    return ranked.filter("rank = 1").drop("key", "rank")


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    retrieval: RetrievalConfig = RetrievalConfig(),
    matching: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows flagged by :func:`find_leaks`, keeping all columns. Duplicate rows are all kept or all dropped."""
    return exclude_documents(
        docs,
        _search_benchmark(docs, benchmark, retrieval, matching, block_bytes).select(
            "key"
        ),
    )


def _search_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    retrieval: RetrievalConfig,
    matching: MatchConfig,
    block_bytes: int,
) -> DataFrame:
    spark = docs.sparkSession
    scratch = ScratchDir(docs.sparkSession)
    answer = sanitize_text("answer") if "answer" in benchmark.columns else F.lit("")
    items = benchmark.select(
        "item_id", sanitize_text().alias("text"), answer.alias("answer")
    ).distinct()
    space = LatentSpace.fit(
        docs.select(sanitize_text().alias("text")).union(items.select("text")),
        retrieval,
    )
    findings_type = f"array<struct<item_id {items.dtypes[0][1]}, {_FINDING_SCHEMA}>>"
    keyed = docs.select("doc_id", "text", row_key().alias("key"))

    def search_block(block: pa.Table) -> DataFrame:
        finder = spark.sparkContext.broadcast(LeakFinder(block, space, matching))
        annotated = annotate(keyed, f"found {findings_type}", lambda: finder.value.find)
        findings = scratch.materialize(
            annotated.selectExpr("doc_id", "key", "inline(found)")
        )
        finder.destroy()
        return findings

    empty_df = keyed.selectExpr(
        "doc_id", "key", f"inline(CAST(NULL AS {findings_type}))"
    ).limit(0)
    return union_by_name(
        [empty_df, *map(search_block, iter_item_blocks(items, block_bytes))]
    )


def _finding_rank_key(finding: tuple) -> tuple:
    *_, coverage, answer_found, cosine, first_word = finding
    return coverage, answer_found, cosine, -first_word


def _parts(items: Words, part_words: int) -> tuple[Words, np.ndarray]:
    """Split items evenly into parts, and return them with each part's item index. Items with no words have no parts."""
    counts = -(-items.counts // part_words)
    item_indices = np.repeat(np.arange(len(counts)), counts)
    part_indices = (
        np.arange(len(item_indices)) - lengths_to_offsets(counts)[item_indices]
    )
    starts = (
        items.bounds[item_indices]
        + items.counts[item_indices] * part_indices // counts[item_indices]
    )
    return (
        Words(items.distinct, items.ids, np.append(starts, items.bounds[-1])),
        item_indices,
    )


def _mark_rare_words(parts: Words, surprise: np.ndarray) -> np.ndarray:
    """Mark one occurrence of each term in the rarer half of a part's distinct terms."""
    order = np.lexsort((parts.hashes(), -surprise, parts.owners))
    order = order[
        (np.diff(parts.ids[order], prepend=-1) != 0)
        | (np.diff(parts.owners, prepend=-1) != 0)
    ]
    part_ids = parts.owners[order]
    num_distinct = np.bincount(part_ids, minlength=len(parts.counts))
    is_key = np.zeros(len(parts.ids), bool)
    is_key[order] = (
        2 * (np.arange(len(order)) - lengths_to_offsets(num_distinct)[part_ids])
        < num_distinct[part_ids]
    )
    return is_key
