"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

from __future__ import annotations

import re
from random import Random

import pytest
import xxhash

from feedmart.llm.hamming import find_hamming_links, plan_segments
from feedmart.llm.queries import simhash_groups
from feedmart.llm.simhash import drop_near_duplicates, near_duplicate_groups
from feedmart.sources.scratch import ScratchDir
from tests.builders import configured, collect_sorted
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
    split_words,
)

ALL_BITS = (1 << 64) - 1


def fingerprint(text):
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    bits = "".join(
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    )
    return int(
        "".join(
            str(int(2 * bits[position::64].count("1") > len(shingles)))
            for position in range(64)
        ),
        2,
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def find_close_pairs(fingerprints, max_distance=4):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]


def reference_simhash_groups(texts_by_id):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts_by_id.items()}
    components = find_connected_components(
        fingerprints.values(), find_close_pairs(set(fingerprints.values()))
    )
    min_doc_ids = {
        value: doc_id for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    return sorted(
        (doc_id, value, min(map(min_doc_ids.get, components[value])))
        for doc_id, value in fingerprints.items()
    )


@pytest.mark.parametrize("count", [2, 3, 5])
def test_segment_radii_cover_all_pairs_within_hamming_distance(count):
    for distance in range(9):
        assert (
            sum(segment.radius + 1 for segment in plan_segments(count, distance))
            == distance + 1
        )


@pytest.mark.parametrize(("segments", "tile"), [(2, 1024), (3, 64)])
def test_hamming_links_match_brute_force_components_in_sparse_and_dense_buckets(
    spark, segments, tile
):
    rng = Random(segments)

    def flip_random_bits(value, n_bits, width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(width), n_bits))

    centre = rng.getrandbits(64)
    seeds = [rng.getrandbits(64) for _ in range(150)]
    values = [
        *seeds,
        *(flip_random_bits(seed, rng.randint(3, 5)) for seed in seeds),
        0,
        1 << 63,
        ALL_BITS,
    ]
    values += [flip_random_bits(centre, rng.randint(1, 6)) for _ in range(500)]
    values += [
        flip_random_bits(centre ^ ALL_BITS, rng.randint(1, 5), width=12)
        for _ in range(900)
    ]
    fingerprints = {value - (value >> 63 << 64) for value in values}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    links = collect_sorted(
        find_hamming_links(fingerprints_df, 4, ScratchDir(spark), segments, tile)
    )
    close_pairs = find_close_pairs(fingerprints)
    assert find_connected_components(fingerprints, links) == find_connected_components(
        fingerprints, close_pairs
    )
    assert len(links) < len(close_pairs) / 4


def test_groups_edge_case_rows_and_keeps_one_row_per_group(spark):
    rng = Random(1)
    revisions = [generate_text(rng, 3000)]
    for _ in range(30):
        revisions.append(f"{revisions[-1][40:]} {generate_text(rng, 6)}")
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO\nwords",
        LONG_TEXT,
        f"{LONG_TEXT} more",
        *rng.sample(revisions, len(revisions)),
    ]
    expected = reference_simhash_groups(dict(enumerate(texts)))
    docs_df = add_conflicting_columns(
        documents(spark, texts), "fingerprint", "keeper", "component_id"
    )
    actual = collect_sorted(near_duplicate_groups(docs_df))
    assert [
        (doc_id, value & ALL_BITS, group_id) for doc_id, value, group_id in actual
    ] == expected

    null_id_df = documents(spark, ["x", "alone", "alone"], [None] * 3)
    deduped_df = drop_near_duplicates(
        docs_df.union(docs_df).unionByName(null_id_df, allowMissingColumns=True)
    )
    assert deduped_df.columns == docs_df.columns
    representatives = [
        (doc_id, texts[doc_id])
        for doc_id, _, group_id in expected
        if doc_id == group_id
    ]
    assert collect_sorted(deduped_df, "doc_id", "text") == [
        (None, "alone"),
        *representatives,
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_sample_corpus_groups_match_brute_force(spark, larger_sample_dir):
    expected = reference_simhash_groups(
        {
            doc["doc_id"]: doc["text"]
            for doc in read_table_rows(larger_sample_dir, "documents")
        }
    )
    actual = collect_sorted(simhash_groups(spark, larger_sample_dir))
    assert actual == [
        (doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in expected
    ]


def test_hot_key_is_partially_deduplicated_before_shuffle(spark):
    rng = Random(9)
    hot_text, *other_texts = (generate_text(rng, 40) for _ in range(21))
    docs_df = documents(
        spark,
        [*other_texts, other_texts[0], *[hot_text] * 3_000],
        [*range(21), *[None] * 3_000],
    )
    with configured(spark, autoBroadcastJoinThreshold=-1):
        deduped_df = drop_near_duplicates(docs_df)
        assert sorted(map(tuple, deduped_df.collect()), key=str) == sorted(
            [*enumerate(other_texts), (None, hot_text)], key=str
        )
    plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert re.search(
        r"Exchange.*WindowGroupLimit[^\n]*Partial.*LeftSemi",
        plan.partition("Window ")[2],
        re.DOTALL,
    )
