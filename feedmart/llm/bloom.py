"""Exact set membership without a join, using a Bloom filter cascade built from native Spark SQL functions.

The construction follows Larisch et al., "CRLite" (IEEE S&P 2017). The first filter holds the listed
keys. The second holds the first filter's false positives within the universe, the third the listed keys
that pass the second, and so on until a filter has no false positives. The first filter that rejects a
key determines whether it is listed. The result is exact only for keys in the universe.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.operators.frames import aggregate, project, union_by_name
from feedmart.sources.scratch import ScratchDir

# A cascade takes about two bytes per listed key and is embedded in the query plan. Longer lists take several passes.
KEYS_PER_PASS = 4_000_000

# A filter with k hashes has a false positive rate of 1 in 2^k.
MIN_HASHES = 6


@dataclass(frozen=True)
class BloomFilter:
    """A bit array, as 64-bit words, in which each key sets ``hashes`` bits that depend on the ``seed``."""

    words: tuple[int, ...]
    hashes: int
    seed: int

    @classmethod
    def build(
        cls, keys: DataFrame, num_keys: int, num_hashes: int, seed: int
    ) -> BloomFilter:
        """Build a filter from the ``key`` column, sized so that ``num_keys`` values set about half its bits."""
        num_words = math.ceil(max(num_keys, 1) * num_hashes / math.log(2) / 64)
        bits = keys.select(
            F.explode(_bits(F.col("key"), num_hashes, seed, num_words)).alias("bit")
        )
        words = aggregate(
            bits,
            ["bit DIV 64 AS place"],
            word="bit_or(shiftleft(1L, CAST(bit % 64 AS int)))",
        )
        words_by_index = dict(words.collect())
        return cls(
            tuple(words_by_index.get(idx, 0) for idx in range(num_words)),
            num_hashes,
            seed,
        )

    def passes(self, key: Column) -> Column:
        """Return whether all of a key's bits are set."""
        # The optimiser constant-folds this into a single array literal.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast(
            "array<bigint>"
        )
        bits = _bits(key, self.hashes, self.seed, len(self.words))
        return F.forall(
            bits,
            lambda bit: F.getbit(F.get(words, F.shiftright(bit, 6)), bit % 64) == 1,
        )


@dataclass(frozen=True)
class BloomFilterCascade:
    """Bloom filters that hold listed keys at even levels and false positives at odd levels."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame) -> BloomFilterCascade:
        """Build a cascade from two DataFrames with a non-null ``key``. Keys may repeat, and need not be in both.

        The first filter is sized to give fewer false positives than there are listed keys, and only keys that pass
        it are shuffled. The cascade therefore grows linearly with the list and logarithmically with the universe.
        """
        num_keys = listed.count()
        num_hashes = max(
            MIN_HASHES,
            math.ceil(math.log2(1 + universe.count() / max(num_keys, 1_000))),
        )
        levels = [BloomFilter.build(listed, num_keys, num_hashes, seed=0)]
        positives = universe.filter(levels[0].passes(F.col("key")))
        tagged = union_by_name(
            [
                project(listed, "key", is_listed="true"),
                project(positives, "key", is_listed="false"),
            ]
        )
        with ScratchDir(listed.sparkSession) as scratch:
            candidates = scratch.materialize(
                aggregate(tagged, ["key"], is_listed="bool_or(is_listed)")
            )
            members, false_positives = candidates.filter(
                "is_listed"
            ), candidates.filter("NOT is_listed")
            while num_keys := false_positives.count():
                levels.append(
                    BloomFilter.build(
                        false_positives, num_keys, MIN_HASHES, seed=len(levels)
                    )
                )
                members, false_positives = false_positives, members.filter(
                    levels[-1].passes(F.col("key"))
                )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Return whether a key from the universe is listed."""
        is_listed = F.lit(len(self.levels) % 2 == 1)
        for depth, level in reversed(list(enumerate(self.levels))):
            is_listed = F.when(level.passes(key), is_listed).otherwise(depth % 2 == 1)
        return is_listed


def filter_listed_keys(
    df: DataFrame, column: str, listed: DataFrame, keys_per_pass: int = KEYS_PER_PASS
) -> DataFrame:
    """Filter an array column of non-null keys to those in the ``key`` column of ``listed``.

    ``df`` is scanned again to build the universe, so it must be deterministic.
    A list of more than ``keys_per_pass`` keys is hash-partitioned, and ``df`` is materialized between passes.
    """
    num_passes = max(1, math.ceil(listed.count() / keys_per_pass))
    scratch = ScratchDir(df.sparkSession)

    def in_partition(key: Column, partition: int) -> Column:
        return F.pmod(F.hash(key), F.lit(num_passes)) == partition

    def filter_keys(cascade: BloomFilterCascade, partition: int) -> Column:
        return F.filter(
            column, lambda key: ~in_partition(key, partition) | cascade.contains(key)
        )

    for partition in range(num_passes):
        df = scratch.materialize(df) if partition else df
        key_dfs = (listed, df.select(F.explode(column).alias("key")))
        cascade = BloomFilterCascade.build(
            *(keys.filter(in_partition(F.col("key"), partition)) for keys in key_dfs)
        )
        df = df.withColumn(column, filter_keys(cascade, partition))
    return df


def _bits(key: Column, num_hashes: int, seed: int, num_words: int) -> Column:
    salts = F.sequence(F.lit(seed << 8), F.lit((seed << 8) + num_hashes - 1))
    return F.transform(
        salts, lambda salt: F.pmod(F.xxhash64(salt, key), F.lit(64 * num_words))
    )
