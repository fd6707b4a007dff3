"""Split a DataFrame of search items into size-bounded blocks that can be broadcast."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from feedmart.operators.frames import with_columns, column_max
from feedmart.operators.running import running_totals
from feedmart.sources.scratch import ScratchDir

# Per-item overhead on top of the size of its values. This also caps the number of items in a block.
ITEM_BYTES = 64


def iter_item_blocks(items_df: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Lazily yield all rows as Arrow tables, each at most ``block_bytes`` plus one row in size.

    Row sizes and block assignments are computed in Spark. An empty DataFrame yields no blocks.
    """
    length_exprs = (
        f"coalesce(octet_length(CAST({column} AS string)), 0)"
        for column in items_df.columns
    )
    row_size_expr = " + ".join([f"{ITEM_BYTES}L", *length_exprs])
    total_bytes = items_df.selectExpr(f"sum({row_size_expr})").first()[0]
    if total_bytes is None:
        return
    if total_bytes <= block_bytes:
        yield items_df.toArrow()
        return
    with ScratchDir(items_df.sparkSession) as scratch:
        cumulative_df = running_totals(
            items_df, [], items_df.columns, {"_through": row_size_expr}, scratch
        )
        assigned_df = scratch.materialize(
            with_columns(cumulative_df, _block=f"(_through - 1) DIV {block_bytes}")
        )
        for block_id in range(column_max(assigned_df, "_block") + 1):
            if len(
                block := assigned_df.filter(f"_block = {block_id}")
                .select(items_df.columns)
                .toArrow()
            ):
                yield block
