"""Tests for key filters, order-sensitive digests and ID assignment during the write shuffle."""

from __future__ import annotations

from itertools import product
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from feedmart.operators.digests import ordered_digests, row_hash
from feedmart.operators.ids import assign_ids_by_offset, assign_ids_by_partition
from feedmart.operators.key_filters import (
    BROADCAST_BYTES,
    bloom_prefilter,
    without_keys,
)
from feedmart.sources.keyed import LookupKeys
from tests.builders import collect_sorted


def pairs(spark, numbers):
    rows = [(n % 7 or None, f"k{n}" if n % 50 else None, n) for n in numbers]
    return spark.createDataFrame(rows, "a int, b string, n int")


@pytest.mark.parametrize(("block_bits", "others"), [(21, 0), (4, 100), (1, 4_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, block_bits, others
):
    df = pairs(spark, range(4_000))
    keys_df = pairs(spark, range(0, 4_000, 10)).selectExpr("CAST(a AS bigint) a", "b")
    candidates = {
        n for (n,) in collect_sorted(bloom_prefilter(df, keys_df, block_bits), "n")
    }
    assert candidates >= set(range(0, 4_000, 10)) and len(candidates) <= 400 + others
    for key_bytes in (0, BROADCAST_BYTES + 1):
        assert collect_sorted(
            without_keys(df, keys_df, key_bytes, block_bits), "n"
        ) == [(n,) for n in range(4_000) if n % 10]


def test_lookup_keys_match_nulls_and_special_characters(spark, make_warehouse):
    # All lot codes are synthetic, including the one with invalid UTF-8.
    warehouse = make_warehouse()
    codes = ["NULL", r"'it\'s'", r"'\\'", "'$' || '{x}'", "'😀'", "string(X'61FF')"]
    lots_df = spark.sql(
        f"SELECT current_date() AS file_date, posexplode(array({', '.join(codes)})) AS (lot_id, lot_code)"
    )
    with warehouse.run("TEST") as batch:
        batch.append("lot", lots_df)
    for num_keys in (5, 6):
        keys = LookupKeys.of(
            lots_df.filter(f"lot_id < {num_keys}"),
            "lot_code",
            warehouse.settings,
            with_null=True,
        )
        assert collect_sorted(keys.read(warehouse.tables(), "lot"), "lot_id") == [
            (lot_id,) for lot_id in range(num_keys)
        ]


def test_ordered_digests_match_only_for_equal_sequences_regardless_of_position_gaps(
    spark,
):
    rng = Random(0)
    sequences = [
        values for size in range(6) for values in product(range(3), repeat=size)
    ]
    rows = [
        (sequence_id, spread, position - spread // 2, value)
        for sequence_id, values in enumerate(sequences)
        for spread in (10, 200_000, 2**62)
        for position, value in zip(
            sorted(rng.sample(range(spread), 7)), (None, *values, None), strict=False
        )
    ]
    rng.shuffle(rows)
    df = spark.createDataFrame(
        rows, "number int, spread bigint, position bigint, value bigint"
    )
    hash_expr = "IF(value IS NULL, NULL, xxhash64(value))"
    digests = collect_sorted(
        ordered_digests(df, ["number", "spread"], "position", hash_expr),
        "number",
        "digest",
    )
    assert len(digests) == 3 * len(sequences)
    assert len(set(digests)) == len({digest for _, digest in digests}) == len(sequences)


def test_row_hash_is_sensitive_to_column_position(spark):
    column_types = {"a": "int", "b": "int", "c": "string", "d": "string"}
    values = product(
        [None, 0, 1], [None, 0, 1], [None, "", "x", "xx"], [None, "x", "xx"]
    )
    df = spark.createDataFrame(
        list(values), ", ".join(map(" ".join, column_types.items()))
    )
    assert len(set(collect_sorted(df, row_hash(column_types)))) == 3**4


def test_assign_ids_by_offset_is_consecutive_and_raises_on_undercount(spark):
    df = spark.range(10).selectExpr(
        "id AS n", "string(id % 2) AS part", "IF(id = 9, 3, NULL) AS row_id"
    )
    actual = collect_sorted(
        assign_ids_by_offset(df, "row_id", "part", {"0": 5, "1": 5}, ["n"], after=100),
        "part",
        "n",
        "row_id",
    )
    assert [row[2] for row in actual] == [*range(101, 110), 3]
    with pytest.raises(PySparkException, match="more rows than were counted"):
        assign_ids_by_offset(
            df, "row_id", "part", {"0": 4, "1": 5}, ["n"], after=100
        ).collect()


def test_assign_ids_by_partition_is_unique_across_task_retries(spark):
    def fail_odd_partitions_once(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() % 2
        ):
            raise InterruptedError("executor lost")

    with_ids_df = assign_ids_by_partition(
        spark.range(5_000).selectExpr("hash(id) AS n"),
        "row_id",
        ["n"],
        tasks=4,
        after=100,
    )
    ids = {
        row_id
        for (row_id,) in collect_sorted(
            with_ids_df.mapInArrow(fail_odd_partitions_once, with_ids_df.schema),
            "row_id",
        )
    }
    assert len(ids) == 5_000 and 100 < min(ids) and max(ids) < 7_500
