"""Link 64-bit fingerprints within a small Hamming distance, using multi-index hashing.

The method follows Norouzi, Punjani and Fleet (CVPR 2012). Fingerprints are split into segments, and
each segment indexes a table. Two fingerprints that are close overall must be very close in some
segment, so probing a small Hamming ball in each table finds every pair. Matches are verified on all 64 bits.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedmart.llm.tasks import ship_package
from feedmart.operators.frames import aggregate, project, union_by_name
from feedmart.operators.key_filters import bloom_prefilter
from feedmart.operators.lookups import lookup_join
from feedmart.sources.scratch import ScratchDir

# Three segments need few probes, but above this many fingerprints random collisions fill the buckets, so two are used.
THREE_SEGMENT_LIMIT = 1 << 23

# A probe is joined to each member of a bucket up to this size. Larger buckets are treated as skewed.
MAX_BUCKET_SIZE = 32

# Skewed buckets are compared in tiles of about this many members by this many probes.
TILE_SIZE = 1_024

# The low bits of a bucket id hold its table number.
_TABLE_BITS = 6


@dataclass(frozen=True)
class Segment:
    """A range of ``width`` bits from bit ``start`` that indexes table ``table`` and is probed within ``radius``."""

    table: int
    start: int
    width: int
    radius: int

    @property
    def bucket(self) -> str:
        """SQL for a fingerprint's bucket id in this table."""
        value = f"(shiftrightunsigned(fingerprint, {self.start}) & {(1 << self.width) - 1}L)"
        return f"(shiftleft({value}, {_TABLE_BITS}) | {self.table})"

    @property
    def ball(self) -> str:
        """SQL for the array of all XOR masks that flip at most ``radius`` of a bucket's segment bits."""
        flips = (
            bits
            for count in range(self.radius + 1)
            for bits in combinations(range(self.width), count)
        )
        return f"array({', '.join(f'{sum(1 << bit for bit in bits) << _TABLE_BITS}L' for bits in flips)})"


def plan_segments(count: int, max_distance: int) -> list[Segment]:
    """Plan segments with ``sum(radius + 1) > max_distance``, so that a close pair is within at least one radius."""
    bounds = [64 * table // count for table in range(count + 1)]
    radii = [(max_distance - table) // count for table in range(count)]
    return [
        Segment(n, bounds[n], bounds[n + 1] - bounds[n], radius)
        for n, radius in enumerate(radii)
        if radius >= 0
    ]


def find_hamming_links(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: ScratchDir,
    num_segments: int | None = None,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges (member, probe) between distinct ``fingerprint`` values.

    The edges give the same connected components as all pairs within ``max_distance``. A probe yields at most
    ``MAX_BUCKET_SIZE`` edges in a regular bucket, and one per tile in a skewed bucket. ``num_segments``, two or
    more, affects the cost but not the components.
    """
    plan = plan_segments(
        num_segments or (3 if fingerprints.count() <= THREE_SEGMENT_LIMIT else 2),
        max_distance,
    )
    buckets = ", ".join(segment.bucket for segment in plan)
    members = project(
        fingerprints, member="fingerprint", bucket=f"explode(array({buckets}))"
    )
    bucket_sizes = aggregate(members, ["bucket"], members="count(*)")
    skewed = scratch.materialize(bucket_sizes.filter(f"members > {MAX_BUCKET_SIZE}"))
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    probes = union_by_name(
        _generate_probes(
            fingerprints.repartition(num_partitions, "fingerprint"), segment
        )
        for segment in plan
    )
    if len(plan) < 3:
        # With segments this wide, nearly all buckets are empty. Drop their probes before the shuffle.
        probes = bloom_prefilter(probes, members.select("bucket"))
    matches = lookup_join(
        probes,
        lookup_join(members, skewed, ["bucket"], "left_anti"),
        ["bucket"],
        "inner",
    )
    links = matches.filter(
        f"bit_count(member ^ probe) BETWEEN 1 AND {max_distance}"
    ).select("member", "probe")
    if skewed.isEmpty():
        return links
    return links.unionByName(
        _link_skewed_buckets(members, probes, skewed, max_distance, tile_size, scratch)
    )


def _generate_probes(fingerprints: DataFrame, segment: Segment) -> DataFrame:
    """Generate a segment's probes. Distance is symmetric, so a fingerprint probes only its own and lower buckets."""
    flipped = project(
        fingerprints,
        probe="fingerprint",
        home=segment.bucket,
        flip=f"explode({segment.ball})",
    )
    return project(
        flipped.filter("(home ^ flip) <= home"), "probe", bucket="home ^ flip"
    )


def _link_skewed_buckets(
    members: DataFrame,
    probes: DataFrame,
    skewed: DataFrame,
    max_distance: int,
    tile_size: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Link each skewed bucket using a grid of bounded tiles that compares every member with every probe once."""
    ship_package(members.sparkSession)
    probes = scratch.materialize(lookup_join(probes, skewed, ["bucket"], "inner"))
    grids = aggregate(
        probes,
        ["bucket"],
        height=f"ceil(max(members) / {tile_size})",
        width=f"ceil(count(*) / {tile_size})",
    )
    grids = scratch.materialize(grids)
    tiled_members = project(
        lookup_join(members, grids, ["bucket"], "inner"),
        "bucket",
        "member",
        tile_row="pmod(xxhash64(member), height)",
        tile_column="explode(sequence(0L, width - 1))",
    )
    tiled_probes = project(
        lookup_join(probes, grids, ["bucket"], "inner"),
        "bucket",
        "probe",
        tile_row="explode(sequence(0L, height - 1))",
        tile_column="pmod(xxhash64(probe), width)",
    )

    def link_tile(entries: pa.Table) -> pa.Table:
        sides = (entries[side].drop_null().to_numpy() for side in ("member", "probe"))
        return pa.table(
            _find_spanning_links(*sides, max_distance), names=["member", "probe"]
        )

    tiles = union_by_name([tiled_members, tiled_probes]).groupBy(
        "bucket", "tile_row", "tile_column"
    )
    return tiles.applyInArrow(link_tile, "member bigint, probe bigint")


def _find_spanning_links(
    members: np.ndarray, probes: np.ndarray, max_distance: int
) -> list[np.ndarray]:
    """Link each fingerprint in a tile to the smallest fingerprint in its connected component."""
    distances = np.bitwise_count((members[:, None] ^ probes).view(np.uint64))
    nodes, node_indices = np.unique(
        np.concatenate([members, probes]), return_inverse=True
    )
    rows, columns = np.nonzero(distances <= max_distance)
    endpoints = node_indices[rows], node_indices[len(members) + columns]
    roots = np.arange(len(nodes))
    while (unmerged := roots[endpoints[0]] != roots[endpoints[1]]).any():
        endpoints = roots[endpoints[0][unmerged]], roots[endpoints[1][unmerged]]
        np.minimum.at(roots, np.maximum(*endpoints), np.minimum(*endpoints))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_child = nodes != nodes[roots]
    return [nodes[roots][is_child], nodes[is_child]]
