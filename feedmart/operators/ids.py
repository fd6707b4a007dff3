"""Generate compact surrogate ids without a sequence server or a global sort.

Each function needs one shuffle, and a task retried after executor loss assigns the same ids.
The offset and partition variants leave rows partitioned and sorted for writing, so the write needs no extra shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from feedmart.functions.literals import id_literal, literal
from feedmart.operators.frames import with_columns

# Buckets are hash-partitioned across tasks, so each task needs several to keep the load balanced.
BUCKETS_PER_TASK = 16

_PARTITION_COUNT_CONFS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def assign_ids(
    df: DataFrame, column: str, grain: Sequence[str], after: int, where: str = "true"
) -> DataFrame:
    """Assign ids greater than ``after`` to rows that match ``where`` and have no id in ``column``.

    Rows are hashed by their grain into B buckets, and the n-th row of bucket k gets the k-th id
    of the n-th block of B ids. The grain is unique, so buckets fill evenly regardless of skew in any
    one column, and only the last few blocks have gaps. Ids are deterministic for the same rows.
    """
    num_buckets = BUCKETS_PER_TASK * max(
        int(df.sparkSession.conf.get(name) or 1) for name in _PARTITION_COUNT_CONFS
    )
    existing_id = column if column in df.columns else id_literal(None)
    needs_id = f"({existing_id} IS NULL AND ({where}) IS TRUE)"
    grain_sql = ", ".join(grain)
    bucket = f"pmod(xxhash64({grain_sql}, {existing_id}), {num_buckets})"
    row_number = f"row_number() OVER (PARTITION BY {bucket} ORDER BY {needs_id} DESC, {grain_sql})"
    new_id = f"{id_literal(after)} + (CAST({row_number} AS bigint) - 1) * {num_buckets} + {bucket} + 1"
    return with_columns(df, **{column: f"IF({needs_id}, {new_id}, {existing_id})"})


def assign_ids_by_offset(
    df: DataFrame,
    column: str,
    group_col: str,
    group_sizes: Mapping[str, int],
    order_by: Sequence[str],
    after: int,
) -> DataFrame:
    """Fill missing ids with values above ``after``, partitioning by ``group_col`` and sorting by ``order_by``.

    Each group reserves an id range sized by its maximum row count in ``group_sizes`` and is numbered from that
    range's offset. A group that exceeds its size fails the job. Ids are deterministic for the same rows and sizes.
    """
    group_names = sorted(group_sizes)
    offsets = dict(
        zip(
            group_names,
            accumulate(map(group_sizes.get, group_names), initial=after),
            strict=False,
        )
    )

    def group_lookup_sql(values: Mapping[str, int]) -> str:
        entries = ", ".join(f"{literal(name)}, {values[name]}L" for name in group_names)
        return (
            f"try_element_at(CAST(map({entries}) AS map<string, bigint>), {group_col})"
        )

    numbered_df = with_columns(
        df,
        _place=f"row_number() OVER (PARTITION BY {group_col} ORDER BY {', '.join(order_by)})",
    )
    overflow_error = (
        f"raise_error('There are more rows than were counted for ' || {group_col})"
    )
    new_id = f"IF(_place <= {group_lookup_sql(group_sizes)}, {group_lookup_sql(offsets)} + _place, {overflow_error})"
    return _fill_missing_ids(numbered_df, column, new_id).drop("_place")


def assign_ids_by_partition(
    df: DataFrame, column: str, order_by: Sequence[str], tasks: int, after: int
) -> DataFrame:
    """Fill missing ids with values above ``after``, range-partitioning and sorting by the unique key ``order_by``.

    Partition k takes the k-th id of every block of ``tasks`` ids. Partitions are balanced, so there are few
    gaps. Range boundaries are sampled once, before the shuffle, and stay the same when a task is retried.
    """
    sorted_df = df.repartitionByRange(tasks, *order_by).sortWithinPartitions(*order_by)
    # The low 33 bits of monotonically_increasing_id() hold the row index within the partition.
    row_index = f"(monotonically_increasing_id() & {(1 << 33) - 1}L)"
    return _fill_missing_ids(
        sorted_df,
        column,
        f"{id_literal(after)} + {row_index} * {tasks} + spark_partition_id() + 1",
    )


def _fill_missing_ids(df: DataFrame, column: str, new_id: str) -> DataFrame:
    return with_columns(
        df,
        **{column: f"coalesce({column}, {new_id})" if column in df.columns else new_id},
    )
