"""An immutable snapshot of the tables, read with their declared schemas."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from pathlib import PurePosixPath
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from feedmart.errors import WarehouseError
from feedmart.operators.frames import aggregate, empty_strings_to_null, project
from feedmart.schemas import REQUIRED_TABLES, SOURCE_TABLES, TABLES
from feedmart.settings import Settings
from feedmart.sources.files import Folder
from feedmart.sources.scratch import ScratchDir

# The column that holds each row's source file path when reading with located=True.
FILE_PATH_COLUMN = "_file"

_URI_PREFIX_PATTERN = re.compile(r"^[^:/]+:(//[^/]*)?")


@dataclass(frozen=True)
class Segment:
    """An immutable file or directory that holds part of a table.

    Attributes:
        path: The file or directory path.
        partition: The partition it belongs to, or None if it can contain rows of any partition.
        counted: Whether its ids are covered by the table's recorded id high-water mark.
    """

    path: str
    partition: str | None = None
    counted: bool = False

    def overlaps(self, partitions: Collection[str | None]) -> bool:
        """Return whether the segment can contain rows of any of the given partitions."""
        return self.partition is None or self.partition in partitions


@dataclass(frozen=True)
class Tables:
    """A snapshot of the tables, with the site's settings and a scratch directory for intermediate results."""

    spark: SparkSession
    segments: Mapping[str, Sequence[Segment]]
    settings: Settings
    scratch: ScratchDir

    def read(
        self,
        table: str,
        where: str | None = None,
        partitions: Collection[str] | None = None,
        located: bool = False,
    ) -> DataFrame:
        """Read a table, converting empty strings to null in source tables. A table not yet loaded is empty.

        ``where`` is applied to the stored values, so that it is pushed down to the file scan.
        """
        spec = TABLES[table]
        df = self.scan(table, partitions, located)
        if spec.totals:
            df = aggregate(df, spec.grain, **spec.totals)
        if where:
            df = df.filter(where)
        return empty_strings_to_null(df) if table in SOURCE_TABLES else df

    def scan(
        self,
        table: str,
        partitions: Collection[str] | None = None,
        located: bool = False,
    ) -> DataFrame:
        """Read a table exactly as stored, pruning segments outside the given partitions."""
        if table in REQUIRED_TABLES and table not in self.segments:
            raise WarehouseError(f"Table {table} is missing")
        segments = [
            s
            for s in self.segments.get(table, ())
            if partitions is None or s.overlaps(partitions)
        ]
        return read_segments(self.spark, table, segments, located)

    def paths(self, table: str) -> set[str]:
        """Return the paths of a table's segments."""
        return {segment.path for segment in self.segments.get(table, ())}

    def partitions(self, table: str) -> set[str]:
        """Return the names of a table's existing partitions."""
        return {
            segment.partition
            for segment in self.segments.get(table, ())
            if segment.partition is not None
        }


def read_segments(
    spark: SparkSession, table: str, segments: Sequence[Segment], located: bool = False
) -> DataFrame:
    """Read the given segments of a table, adding the ``_file`` column if ``located`` is set."""
    spec = TABLES[table]
    if not segments:
        columns = (
            {**spec.columns, FILE_PATH_COLUMN: "string"} if located else spec.columns
        )
        null_columns = ", ".join(
            f"CAST(NULL AS {data_type}) AS {column}"
            for column, data_type in columns.items()
        )
        return spark.sql(f"SELECT {null_columns} WHERE false")
    df = spark.read.load(
        [segment.path for segment in segments], format=spec.format, schema=spec.ddl
    )
    return (
        project(df, "*", **{FILE_PATH_COLUMN: "_metadata.file_path"}) if located else df
    )


def split_segments_by_files(
    spark: SparkSession, table: str, segments: Sequence[Segment], files: Iterable[str]
) -> tuple[list[Segment], list[Segment]]:
    """Return segments for the given files and for the rest. Spark reports URIs, while segment paths are unescaped."""
    segments_by_path = {
        PurePosixPath(_URI_PREFIX_PATTERN.sub("", segment.path)): segment
        for segment in segments
    }

    def resolve_segment_paths(
        uris: Iterable[str],
    ) -> dict[PurePosixPath, PurePosixPath]:
        paths = (PurePosixPath(unquote(urlsplit(uri).path)) for uri in uris)
        return {
            path: next(
                filter(segments_by_path.__contains__, (path, *path.parents)), None
            )
            for path in paths
        }

    segment_path_by_file = resolve_segment_paths(files)
    if None in segment_path_by_file.values():
        raise WarehouseError(
            f"Rows of {table} were read from a file that has been rewritten since"
        )
    affected_paths = set(segment_path_by_file.values())
    matched = []
    remaining = [
        segment
        for root, segment in segments_by_path.items()
        if root not in affected_paths
    ]
    input_files = (
        read_segments(
            spark, table, [segments_by_path[root] for root in affected_paths]
        ).inputFiles()
        if affected_paths
        else []
    )
    for path, root in sorted(resolve_segment_paths(input_files).items()):
        file_segment = replace(
            segments_by_path[root],
            path=segments_by_path[root].path + str(path).removeprefix(str(root)),
        )
        (matched if path in segment_path_by_file else remaining).append(file_segment)
    return matched, remaining


def discover_segments(spark: SparkSession, data_dir: str) -> dict[str, list[Segment]]:
    """Return the segments of each known table stored as ``<name>.parquet`` in a directory."""
    folder = Folder(spark, data_dir)
    names = (entry.removesuffix(".parquet") for entry in folder.names("*.parquet"))
    return {
        name: [Segment(folder.path(f"{name}.parquet"))]
        for name in names
        if name in TABLES
    }
