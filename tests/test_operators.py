"""Tests comparing the generic operators with brute-force results on random inputs with hot keys and nulls."""

from __future__ import annotations

import re
import statistics
import string
from itertools import accumulate, groupby, pairwise
from random import Random

import pytest

from feedmart.operators.as_of import as_of, as_of_by_day
from feedmart.operators.components import connected_components
from feedmart.operators.frames import aggregate, aggregate_grouping_sets
from feedmart.operators.ids import assign_ids
from feedmart.operators.lookups import (
    first_row_per_key,
    lookup_join,
    unique_value_per_key,
)
from feedmart.operators.merges import (
    added,
    merge_changes,
    overwrite_updates,
    delete_where,
)
from feedmart.operators.prefixes import find_anchored_pairs, match_prefixes
from feedmart.operators.quantiles import lower_median
from feedmart.operators.running import running_totals, with_lag
from feedmart.operators.similarity import candidate_pairs, fuzzy_match_names
from feedmart.sources.scratch import ScratchDir
from tests.builders import configured, collect_sorted


@pytest.fixture
def scratch(spark):
    with ScratchDir(spark) as scratch_dir:
        yield scratch_dir


def random_text(rng, alphabet, min_length, max_length):
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        previous, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (a != b)))
    return row[-1]


def test_first_row_per_key_keeps_first_row_even_if_value_is_null(spark):
    df = spark.createDataFrame(
        [("a", 2, 20), ("a", 1, None), ("b", 3, 30)], "key string, id int, value int"
    )
    assert collect_sorted(first_row_per_key(df, ["key"], "id")) == [
        ("a", 1, None),
        ("b", 3, 30),
    ]


def test_unique_value_per_key_drops_keys_with_duplicate_rows(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "key string, id int")
    assert collect_sorted(unique_value_per_key(df, ["key"], "id")) == [("b", 2)]


def test_lookup_join_is_null_safe_only_for_nullable_keys(spark):
    df = spark.createDataFrame([(None,), ("",)], "key string")
    lookup_df = spark.createDataFrame([(None, 1)], "key string, id int")
    assert collect_sorted(lookup_join(df, lookup_df, ["key"])) == [
        (None, None),
        ("", None),
    ]
    assert collect_sorted(lookup_join(df, lookup_df, ["key"], nullable=["key"])) == [
        (None, 1),
        ("", None),
    ]


def test_lookup_join_uses_skew_join_when_table_is_too_large_to_broadcast(spark):
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 5000) AS key"
    )
    lookup_df = aggregate(spark.range(10_000), ["id % 5000 AS key"], value="min(id)")
    with configured(
        spark,
        autoBroadcastJoinThreshold=-1,
        shuffle_partitions=64,
        adaptive_forceOptimizeSkewedJoin=False,
        adaptive_skewJoin_skewedPartitionThresholdInBytes="10k",
        adaptive_advisoryPartitionSizeInBytes="10k",
    ):
        totals = aggregate(
            lookup_join(skewed_df, lookup_df, ["key"]), ["key"], total="sum(id + value)"
        )
        assert len(totals.collect()) == 5000
    assert "skew=true" in totals._jdf.queryExecution().executedPlan().toString()


def test_match_prefixes_agrees_with_regex_matching(spark):
    rng = Random(1)
    codes = [(code_id, random_text(rng, "ab\\%é", 1, 14)) for code_id in range(400)] + [
        (400, None),
        (401, "a\nb"),
    ]
    patterns = {None, "%", "__", "a_b"}
    for _, code in codes[:300]:
        start, end = sorted(rng.choices(range(len(code) + 1), k=2))
        patterns |= {
            code[:end],
            code[:start] + "%" + code[end:],
            code[:start] + "_" + code[start + 1 :],
        }

    expected = []
    for pattern in patterns:
        regex = "".join(
            {"%": ".*", "_": "."}.get(character, re.escape(character))
            for character in pattern or ""
        )
        ids = [
            code_id
            for code_id, code in codes
            if code is not None and re.match(regex, code, re.DOTALL)
        ]
        expected += [(pattern, len(ids), min(ids))] if ids else []
    result_df = match_prefixes(
        spark.createDataFrame([(pattern,) for pattern in patterns], "pattern string"),
        spark.createDataFrame(codes, "code_id int, code string"),
    )
    assert set(collect_sorted(result_df)) == set(expected)


def test_short_wildcard_patterns_join_only_codes_containing_their_literal(spark):
    codes = spark.range(4000).selectExpr(
        "id AS code_id", "format_string('P%04d', id) AS code"
    )
    texts = [None, "%", "__", *(f"%{number:02d}" for number in range(100))]
    patterns = spark.createDataFrame([(text,) for text in texts], "pattern string")
    assert find_anchored_pairs(patterns, codes).count() == 3 * 4000 + 3
    counts = dict(
        collect_sorted(match_prefixes(patterns, codes), "pattern", "candidates")
    )
    assert [counts[pattern] for pattern in (None, "%", "__")] == [4000] * 3
    assert counts["%07"] == sum("07" in f"{number:04d}" for number in range(4000))


@pytest.mark.parametrize("direct_block_size", [0, 50, 10_000])
def test_fuzzy_match_agrees_with_brute_force_with_and_without_signatures(
    spark, scratch, direct_block_size
):
    rng = Random(2)

    def add_typo(name):
        position = rng.randrange(len(name) + 1)
        return (
            name[:position]
            + rng.choice(["", "a", "ö"])
            + name[position + rng.randint(0, 1) :]
        )

    candidates = {
        (rng.choice("xxxxy"), random_text(rng, "abö", 1, 16)) for _ in range(200)
    } | {("x", "ab" * 150)}
    probes = {(block, add_typo(add_typo(name))) for block, name in candidates}
    expected = {
        (block, name, candidate, distance)
        for block, name in probes
        for other_block, candidate in candidates
        if block == other_block and abs(len(name) - len(candidate)) <= 2
        if (distance := edit_distance(name, candidate)) <= 2
    }
    result_df = fuzzy_match_names(
        spark.createDataFrame(
            [*probes, (None, "a"), ("x", None)], "block string, name string"
        ),
        spark.createDataFrame(
            [*candidates, *candidates, (None, "a")], "block string, candidate string"
        ),
        scratch,
        direct_block_size,
    )
    assert collect_sorted(result_df) == sorted(expected)


def test_fuzzy_match_prunes_candidate_pairs_in_large_block_with_shared_prefix(
    spark, scratch
):
    rng = Random(5)
    towns = sorted(
        {random_text(rng, string.ascii_uppercase, 6, 6) for _ in range(3000)}
    )
    names = [("x", f"THE GREAT NORTHERN PHARMACY CHAIN {town}") for town in towns]
    candidates = spark.createDataFrame(names, "block string, candidate string")
    probes = candidates.limit(60).selectExpr(
        "block", "replace(left(candidate, 39), 'GREAT', 'GREET') AS name"
    )
    probes = scratch.materialize(probes.union(candidates.limit(60)))
    all_pairs = probes.join(candidates, "block").selectExpr(
        "*", "levenshtein(name, candidate, 2) AS distance"
    )
    assert collect_sorted(
        fuzzy_match_names(probes, candidates, scratch)
    ) == collect_sorted(all_pairs.filter("distance >= 0"))
    compared_pairs = collect_sorted(candidate_pairs(probes, candidates, scratch))
    assert len(set(compared_pairs)) < 120 * 10
    assert len(compared_pairs) < 120 * 1000


def test_connected_components_handles_long_chains_hubs_and_cycles(spark, scratch):
    rng = Random(3)
    shuffled = rng.sample(range(1000, 1200), 200)
    components = [list(range(150)), shuffled, list(range(2000, 2300)), [-3, -2, -1]]
    edges = [
        *pairwise(components[0]),
        *pairwise(shuffled),
        *((2299, node) for node in components[2]),
        (-1, -2),
        (-2, -3),
        (-3, -1),
    ]
    edges_df = spark.createDataFrame(
        [*edges, *edges, (5000, 5000), (5001, None)], "a bigint, b bigint"
    )
    expected = sorted(
        (node, min(component)) for component in components for node in component
    )
    assert collect_sorted(connected_components(edges_df, "a", "b", scratch)) == expected


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_accumulate_across_partitions(spark, scratch, keys):
    rng = Random(4)
    rows = [
        (rng.choice([1, 1, 1, None, rng.randrange(50)]), position, rng.randint(-9, 9))
        for position in range(3000)
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key int, place int, amount int"
    )
    with configured(spark, adaptive_coalescePartitions_enabled=False):
        result_df = running_totals(
            df, keys, ["place"], {"number": "1", "total": "amount"}, scratch
        )

    def get_group_key(row):
        return str(row[0]) if keys else ""

    expected = []
    for _, group in groupby(sorted(rows, key=get_group_key), get_group_key):
        series = list(group)
        totals = accumulate(amount for _, _, amount in series)
        expected += [
            (row[1], number, total)
            for number, (row, total) in enumerate(zip(series, totals, strict=True), 1)
        ]
    assert collect_sorted(result_df, "place", "number", "total") == sorted(expected)


def test_assigned_ids_are_unique_compact_and_independent_of_partitioning(spark):
    df = spark.range(50_000).selectExpr(
        "id AS line", "1 AS hot", "IF(id < 100, id, NULL) AS row_id"
    )
    first, second = (
        collect_sorted(
            assign_ids(
                input_df, "row_id", ["hot", "line"], after=99, where="line != 100"
            ),
            "line",
            "row_id",
        )
        for input_df in (df, df.repartition(3))
    )
    assert first == second
    ids = [row_id for _, row_id in first]
    assert ids[:101] == [*range(100), None]
    assert len(set(ids[101:])) == len(ids[101:])
    assert min(ids[101:]) == 100
    assert max(ids[101:]) < 1.25 * len(ids)


def test_merge_updates_only_specified_columns_and_rows(spark):
    target_df = spark.createDataFrame(
        [(1, "a", 5, "old"), (2, None, 5, "old"), (3, "c", 5, "old")],
        "id int, key string, qty int, note string",
    )
    source_df = spark.createDataFrame(
        [("a", 5, "new"), (None, None, "new"), ("d", 1, "new")],
        "key string, qty int, note string",
    )
    assert collect_sorted(
        merge_changes(target_df, source_df, ["key"], added("qty"))
    ) == [
        (None, "d", 1, "new"),
        (1, "a", 10, "old"),
        (2, None, None, "old"),
    ]
    changed_df = merge_changes(
        target_df,
        source_df,
        ["key"],
        overwrite_updates("qty"),
        when="NOT qty <=> stored.qty",
    )
    assert collect_sorted(changed_df, "key") == [(None,), ("d",)]


def test_delete_keeps_rows_where_predicate_is_null(spark):
    df = spark.createDataFrame([("FEED",), ("ERP",), (None,)], "source string")
    assert collect_sorted(delete_where(df, "source = 'FEED'")) == [(None,), ("ERP",)]


@pytest.mark.parametrize("join", [as_of, as_of_by_day])
def test_as_of_join_uses_latest_version_on_or_before_day(spark, join):
    df = spark.createDataFrame(
        [(1, 1), (1, 2), (1, 4), (1, 9), (2, 9)], "key int, day int"
    )
    versions_df = spark.createDataFrame(
        [(1, 2, "b"), (1, 2, "a"), (1, 5, None), (3, 1, "c")],
        "key int, since int, label string",
    )
    assert collect_sorted(join(df, versions_df, ["key"], "day", "since")) == [
        (1, 1, None, None),
        (1, 2, 2, "a"),
        (1, 4, 2, "a"),
        (1, 9, 5, None),
        (2, 9, None, None),
    ]


def test_lower_median_returns_lower_middle_value(spark, scratch):
    rng = Random(5)
    groups = {size: [rng.randrange(8) for _ in range(size)] for size in range(1, 30)}
    df = spark.createDataFrame(
        [(key, value) for key, values in groups.items() for value in [*values, None]],
        "key int, value int",
    )
    expected = [
        (key, len(values), statistics.median_low(values))
        for key, values in groups.items()
    ]
    assert collect_sorted(lower_median(df, ["key"], "value", scratch)) == expected


def test_grouping_sets_distinguish_null_key_from_grand_total(spark):
    df = spark.createDataFrame([("a", 1), (None, 2)], "key string, qty int")
    totals = aggregate_grouping_sets(df, {"key": ["key"], "total": []}, qty="sum(qty)")
    assert collect_sorted(totals) == [
        ("key", None, 2),
        ("key", "a", 1),
        ("total", None, 3),
    ]


@pytest.mark.parametrize(
    "stretch", [None, "turn", "turn DIV 7", "(turn DIV 50, turn DIV 2)"]
)
def test_lag_crosses_bucket_boundaries(spark, stretch):
    rng = Random(8)
    rows_by_key = {
        key: [
            (key, seq, rng.choice([1, 2, 3, None]))
            for seq in [None, *sorted(rng.sample(range(400), size))]
        ]
        for key, size in (("hot", 300), (None, 20), ("single", 0))
    }
    df = spark.createDataFrame(
        [row for rows in rows_by_key.values() for row in rows],
        "key string, turn int, value int",
    )
    expected = {
        (*row, previous[2])
        for rows in rows_by_key.values()
        for previous, row in pairwise([(None,) * 3, *rows])
    }
    assert (
        set(collect_sorted(with_lag(df, ["key"], ["turn"], "value", stretch)))
        == expected
    )
