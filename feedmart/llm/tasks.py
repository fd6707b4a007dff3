"""Utilities for running NumPy and Arrow code inside Spark tasks with bounded memory."""

from __future__ import annotations

import gc
import io
import zipfile
from collections import defaultdict
from collections.abc import Callable, Hashable, Sequence
from contextlib import contextmanager
from functools import cache
from itertools import batched
from pathlib import Path
from typing import Iterator, TypeVar
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from feedmart.operators.key_filters import key_size_sql, without_keys
from feedmart.sources.scratch import get_checkpoint_folder

# Input bytes a task processes at a time. Intermediate arrays can use up to 40x as much memory.
SLICE_BYTES = 1 << 20

# Size of the Arrow batches Spark sends to Python. The JVM and the worker each hold several copies of a batch.
BATCH_BYTES = 4 * SLICE_BYTES
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Partial sums are shuffled in chunks of this many elements so that they can be merged in parallel.
STRIP_LENGTH = 1 << 14

# Maps a slice of texts to one sequence per output column, each with one value per text.
Kernel = Callable[[pa.Array], Sequence]

T = TypeVar("T")

# Per-worker resources: those requested by the current task, and those left over from the previous task.
_worker_cache: dict[Hashable, object] = {}
_previous_task_cache: dict[Hashable, object] = {}


class BoundedCache:
    """Memoizes a batch function for short keys. The whole cache is cleared when it exceeds ``limit`` bytes."""

    # Python's per-entry memory overhead, and the maximum length of a key that is likely to recur.
    _ENTRY_BYTES = 120
    _KEY_BYTES = 256

    def __init__(self, compute: Callable[[list[bytes]], list[bytes]], limit: int):
        self._compute = compute
        self._limit = limit
        self._values: dict[bytes, bytes] = {}
        self.size = 0

    def values_of(self, keys: list[bytes]) -> list[bytes]:
        """Return the value for each key, computing cache misses in batches."""
        results = list(map(self._values.get, keys))
        for miss_indices in batched(
            [i for i, value in enumerate(results) if value is None], 256
        ):
            for i, value in zip(
                miss_indices,
                self._compute([keys[i] for i in miss_indices]),
                strict=True,
            ):
                results[i], key = value, keys[i]
                if len(key) <= self._KEY_BYTES:
                    self._values[key] = value
                    self.size += len(key) + len(value) + self._ENTRY_BYTES
            if self.size > self._limit:
                self._values, self.size = {}, 0
        return results


def get_worker_resource(factory: Callable[[Hashable], T], config: Hashable) -> T:
    """Get or create a large resource, cached on the worker while consecutive tasks request it during kernel setup."""
    key = (factory, config)
    if key not in _worker_cache:
        _worker_cache[key] = _previous_task_cache.pop(key, None) or factory(config)
    return _worker_cache[key]


def _init_task_kernel(kernel_factory: Callable[[], T]) -> T:
    """Create a task's kernel and evict cached resources it does not use, since workers are reused across jobs."""
    _previous_task_cache.update(_worker_cache)
    _worker_cache.clear()
    kernel = kernel_factory()
    if _previous_task_cache:
        _previous_task_cache.clear()
        gc.collect()
    return kernel


def sanitize_text(column: str = "text") -> Column:
    """Coerce a text column to valid UTF-8 and replace nulls with empty strings, as the operators expect."""
    return F.expr(f"coalesce(make_valid_utf8(CAST({column} AS string)), '')")


def row_key() -> Column:
    """Return a compact, non-null key that distinguishes documents even when ids are duplicated or null."""
    return F.expr("concat_ws(':', xxhash64(text), text IS NULL, doc_id)")


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on :func:`row_key` against the materialized ``keys``. Only likely matches are shuffled."""
    key_bytes = keys.selectExpr(f"coalesce(sum({key_size_sql(['key'])}), 0)").first()[0]
    keyed = docs.select(row_key().alias("key"), F.struct("*").alias("given"))
    return without_keys(keyed, keys, key_bytes).select("given.*")


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"{prefix}_{uuid4().hex[:12]}"


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Split a string or binary array into slices of at most ``SLICE_BYTES``. An oversized value gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(values):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + SLICE_BYTES, side="right")),
        )
        yield values[start:stop]
        start = stop


def annotate(
    docs: DataFrame,
    schema_ddl: str,
    kernel_factory: Callable[[], Kernel],
    text: Column | None = None,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying a kernel to the texts. Each task creates its own kernel.

    No shuffle is needed, and only the text column is serialized to Python.
    """
    prepare_session(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = _init_task_kernel(kernel_factory)
        for batch in batches:
            for texts in iter_slices(batch):
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(kernel(texts), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic, or Spark duplicates the call in every filter on its result.
    kernel_udf = F.arrow_udf(apply_kernel, schema).asNondeterministic()
    result_col = temp_column_name("result")
    annotated = docs.withColumn(
        result_col, kernel_udf(sanitize_text() if text is None else text)
    )
    return annotated.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def sum_arrays(
    df: DataFrame, partial_sum: Callable[[pa.Array], np.ndarray], size: int
) -> np.ndarray:
    """Sum ``partial_sum(slice)``, an array of length ``size``, over all slices of a single-column DataFrame.

    Each task emits one partial sum regardless of its input size. These are merged chunk by chunk on the
    executors, so the driver collects only a single array.
    """
    prepare_session(df.sparkSession)

    def serialize_chunks(totals: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for start, total in totals.items():
            if total.any():
                yield pa.record_batch({"start": [start], "numbers": [total.tobytes()]})

    def sum_slices(batches):
        total = _init_task_kernel(lambda: np.zeros(size))
        for batch in batches:
            for batch_slice in iter_slices(batch.column(0)):
                total += partial_sum(batch_slice)
        pa.default_memory_pool().release_unused()
        yield from serialize_chunks(
            {
                start: total[start : start + STRIP_LENGTH]
                for start in range(0, size, STRIP_LENGTH)
            }
        )

    def merge_chunks(batches):
        totals = defaultdict(float)
        for batch in batches:
            for start, chunk in zip(batch["start"], batch["numbers"], strict=True):
                totals[start.as_py()] += np.frombuffer(chunk.as_py())
        yield from serialize_chunks(totals)

    schema = "start bigint, numbers binary"
    result = np.zeros(size)
    for row in (
        df.mapInArrow(sum_slices, schema)
        .repartition("start")
        .mapInArrow(merge_chunks, schema)
        .collect()
    ):
        result[row.start : row.start + STRIP_LENGTH] = np.frombuffer(row.numbers)
    return result


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors, and cap the Arrow batch size unless the session already sets a limit."""
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query so that the files do not accumulate."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@cache
def ship_package(spark: SparkSession) -> None:
    """Distribute the package source to the executors so that it does not have to be installed on them."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    folder = get_checkpoint_folder(spark)
    name = f"feedmart-code-{uuid4().hex}"
    folder.create_temporary(name)
    folder.create_bytes(f"{name}/{name}.zip", archive.getvalue())
    spark.sparkContext.addPyFile(folder.path(f"{name}/{name}.zip"))
