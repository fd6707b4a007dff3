"""Tests for BM25 search, using brute-force scoring with Python integers and SQL as references."""

from __future__ import annotations

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from feedmart.llm.items import ITEM_BYTES, iter_item_blocks
from feedmart.llm.lexical_search import Bm25Params, search
from feedmart.llm.queries import benchmark_search_results
from feedmart.llm.tiles import TopKDocuments, CsrMatrix, Tiling, exact_matmul
from feedmart.statements import load_statement
from tests.compare import DuckDBOracle
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    LONG_TEXT,
    *(generate_text(Random(seed), 5 + seed) for seed in range(60)),
    *["Same, same_words"] * 25,
]
IDS = [*range(200, 200 + len(TEXTS) - 25), None, 7, 7, *range(30, 8, -1)]
ITEMS = [
    *EDGE_CASE_TEXTS,
    "same words",
    "unknown",
    LONG_TEXT[:20_000],
    *(generate_text(Random(-seed), seed) for seed in range(1, 9)),
]


def benchmark(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def count_terms(text):
    return Counter(
        re.findall(
            rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
    )


def reference_search(docs, items, top_k=10):
    doc_terms = [
        (doc_id, count_terms(text)) for doc_id, text in docs if count_terms(text)
    ]
    doc_freqs = Counter(term for _, terms in doc_terms for term in terms)
    total_terms = sum(t.total() for _, t in doc_terms)

    def bm25_score(item_terms, terms):
        length_norm = 25 + 75 * terms.total() * len(doc_terms) // total_terms
        return sum(
            item_terms[term]
            * math.floor(
                1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * terms[term] // (1000 * terms[term] + 8 * length_norm))
            for term in item_terms.keys() & terms.keys()
        )

    rows = Counter()
    for item_id, item_terms in (
        (item_id, count_terms(text)) for item_id, text in items
    ):
        ranked = sorted(
            (-bm25_score(item_terms, terms), doc_id is None, doc_id)
            for doc_id, terms in doc_terms
        )[:top_k]
        rows.update(
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(ranked, 1)
            if neg_score
        )
    return rows


def to_sparse(matrix):
    num_rows, num_cols = matrix.shape
    return CsrMatrix(
        np.arange(num_rows + 1) * num_cols,
        np.tile(np.arange(num_cols), num_rows),
        matrix.ravel(),
        num_cols,
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"tiling": Tiling(3, 50, 4), "block_bytes": 9_000}],
    ids=["whole", "tiled"],
)
def test_ranks_match_reference_with_ties_edge_cases_and_any_tiling(spark, options):
    item_ids = [None, None, 1, 1, None, *range(2, len(ITEMS) - 3)]
    docs = add_conflicting_columns(
        documents(spark, TEXTS, IDS), "score", "rank", "item", "length", "postings"
    )
    actual = search(
        docs,
        add_conflicting_columns(benchmark(spark, ITEMS, item_ids), "doc_id", "block"),
        **options,
    )
    assert actual.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    expected = reference_search(
        zip(IDS, TEXTS, strict=True), zip(item_ids, ITEMS, strict=True)
    )
    assert Counter(map(tuple, actual.collect())) == expected


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], ["a"]), (["a"], []), ([None, "?"], ["a"]), (["a"], [None, "?"])],
)
def test_returns_no_rows_when_either_input_has_no_terms(spark, texts, items):
    actual = search(documents(spark, texts), benchmark(spark, items))
    assert (actual.columns, actual.count()) == (
        ["item_id", "rank", "doc_id", "score"],
        0,
    )


def test_matmul_is_exact_beyond_double_precision():
    rng = np.random.default_rng(0)
    left = rng.integers(1 << 36, size=(60, 5))
    right = rng.integers(10**6, size=(60, 7))
    exact = left.T.astype(object) @ right.astype(object)
    assert (exact_matmul(to_sparse(left), to_sparse(right)) == exact).all()
    assert ((left.T.astype(float) @ right).astype(np.int64) != exact).any()


def test_length_norms_do_not_overflow_in_a_huge_corpus():
    impacts = Bm25Params().impacts(
        to_sparse(np.array([[3]])), [10**8], documents=10**11, terms=10**14
    )
    assert impacts.values.tolist() == [3 * 10**9 // (3_000 + 8 * (25 + 75 * 10**5))]


def test_top_k_breaks_ties_by_lowest_doc_id():
    top_docs = TopKDocuments(items=1, depth=3)
    for start_id in range(900, -1, -100):
        top_docs.offer(
            0, np.full((1, 100), 5), pa.array(range(start_id + 99, start_id - 1, -1))
        )
    assert pa.Table.from_batches(top_docs.settle())["doc_id"].to_pylist() == [0, 1, 2]


def test_item_blocks_contain_each_item_once_and_respect_size_limit(spark):
    texts = [
        None,
        "x" * 3_000,
        *["same"] * 40,
        *(generate_text(Random(seed), 20) for seed in range(20)),
    ]
    blocks = [
        block["text"].to_pylist()
        for block in iter_item_blocks(benchmark(spark, texts).select("text"), 1_000)
    ]
    assert Counter(text for block in blocks for text in block) == Counter(texts)
    for sizes in ([ITEM_BYTES + len(text or "") for text in block] for block in blocks):
        assert sum(sizes) - max(sizes) <= 1_000


def test_query_matches_reference_sql(spark, sample_dir):
    oracle = DuckDBOracle(sample_dir)
    for table in ("documents", "benchmark"):
        oracle.connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{sample_dir}/{table}.parquet'"
        )
    oracle.assert_matches(
        benchmark_search_results(spark, sample_dir),
        load_statement(benchmark_search_results),
    )
