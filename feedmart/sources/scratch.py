"""Materialize intermediate results on shared storage, so that they survive executor loss."""

from __future__ import annotations

import tempfile
from functools import cache
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from feedmart.errors import FeedmartError
from feedmart.sources.files import Folder


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the directory set in ``spark.checkpoint.dir``. The setting is optional only in local mode."""
    location = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if location:
        return Folder(spark, location)
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise FeedmartError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Folder(spark, _create_local_temp_dir())


def make_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return get_checkpoint_folder(spark).path(_make_unique_name(purpose))


class ScratchDir:
    """A private subdirectory of the checkpoint directory, created on first use.

    It is deleted on exit when used as a context manager, and otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._name = _make_unique_name("scratch")
        self._parent: Folder | None = None
        self._lock = Lock()

    def materialize(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        """Write the DataFrame to Parquet and read it back. ``compression`` defaults to the session's codec.

        Use this for results that are reused. It truncates the lineage, allows column pruning for each
        reader, and gives the planner accurate size statistics for choosing broadcast joins.
        """
        path = self._new_path()
        df.write.parquet(path, compression=compression)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._parent:
            self._parent.remove_temporary(self._name)

    def _new_path(self) -> str:
        with self._lock:
            if not self._parent:
                self._parent = get_checkpoint_folder(self._spark)
                self._parent.create_temporary(self._name)
        return self._parent.path(f"{self._name}/{uuid4().hex}")


def _make_unique_name(purpose: str) -> str:
    return f"feedmart-{purpose}-{uuid4().hex}"


@cache
def _create_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="feedmart-")
