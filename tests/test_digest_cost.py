"""Test that chunk digests compute the expected polynomial hash using scalar accumulators."""

from __future__ import annotations

import re

from feedmart.operators.digests import compute_chunk_digests
from tests.builders import collect_sorted


def test_chunk_digests_avoid_per_row_struct_allocation(spark):
    lengths = [0, 1, 1000, 65_536]
    keys_df = spark.createDataFrame([(length,) for length in lengths], "length long")
    input_df = keys_df.selectExpr("length", "explode(sequence(65535L, 0L)) AS place")
    digests_df = compute_chunk_digests(
        input_df, ["length"], "place", "IF(place < length, shiftleft(~place, 17), NULL)"
    )

    def compute_polynomial_hash(length, modulus, base):
        acc = 0
        for position in range(length):
            acc = (acc * base + 2**47 - 1 - position) % modulus
        return acc, pow(base, length, modulus)

    expected = [
        (
            n,
            *compute_polynomial_hash(n, 2_147_483_647, 950_706_376),
            *compute_polynomial_hash(n, 2_147_483_563, 40_014),
        )
        for n in lengths
    ]
    assert collect_sorted(digests_df, "length", "piece.*") == expected
    assert not re.search(
        r"lambdafunction\((named_)?struct",
        digests_df._jdf.queryExecution().analyzed().toString(),
    )
