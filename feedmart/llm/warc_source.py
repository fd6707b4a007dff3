"""The ``warc`` Spark data source, for WARC archives on any file system that Arrow supports.

The reader parses a record's headers first and evaluates pushed-down predicates against them. The content
block is never decoded if the record is filtered out or its payload is not requested. In uncompressed files and
files written by this source, the reader seeks past it; in other gzip files, it is decompressed and discarded.
"""

from __future__ import annotations

import io
import operator
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from urllib.parse import quote, urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmart.llm.tasks import SLICE_BYTES, ship_package
from feedmart.llm.warc_records import Record, encode_record, read_records
from feedmart.sources.files import Folder

# Hadoop URI schemes mapped to their Arrow equivalents, where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}

# Columns that each map to one WARC header. These support predicate pushdown.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}

COLUMNS = dict.fromkeys(HEADER_COLUMNS, "string") | {
    "content_length": "bigint",
    "headers": "map<string, string>",
    "file": "string",
    "http_status": "int",
    "http_headers": "map<string, string>",
    "payload": "binary",
}

# Default for the "partitionBytes" option: the target size of output files and input partitions.
PARTITION_BYTES = 128 << 20

_COMPARISONS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    location: str,
    where: str | Column | None = None,
    columns: Iterable[str] = COLUMNS,
) -> DataFrame:
    """Read records matching ``where`` from a file, or from all ``.warc`` and ``.warc.gz`` files under a directory.

    Only ``columns`` are decoded, and ``where`` can reference only those. Missing headers are null, and the keys of
    both header maps are lowercased. A directory without archives yields no rows. A corrupt file raises an error
    that includes its path.
    """
    register(spark)
    reader = spark.read.format("warc").schema(
        ", ".join(f"{name} {COLUMNS[name]}" for name in columns)
    )
    reader = reader.options(
        pushdown=True, minPartitions=spark.sparkContext.defaultParallelism
    )
    records = reader.load(_qualify_location(spark, location))
    # The last filter blocks further predicate pushdown, so the DataFrame is safe to reuse; see WarcDataSource.
    return (records if where is None else records.filter(where)).filter(
        "spark_partition_id() >= 0"
    )


def write_warc(
    records: DataFrame,
    location: str,
    compress: bool = True,
    file_bytes: int = PARTITION_BYTES,
) -> None:
    """Append WARC files to a directory, one record per row. Files become visible only after all tasks succeed.

    Rows have a binary ``block``, any of ``HEADER_COLUMNS``, and an optional ``headers`` map of additional headers.
    Null headers are omitted, a null block is written as empty, and other columns are ignored.
    """
    register(records.sparkSession)
    output_df = records.select(
        *(
            name
            for name in (*HEADER_COLUMNS, "headers", "block")
            if name in records.columns
        )
    )
    writer = output_df.write.format("warc").options(
        compress=compress, partitionBytes=file_bytes
    )
    writer.mode("append").save(_qualify_location(records.sparkSession, location))


def register(spark: SparkSession) -> None:
    """Register the ``warc`` data source with a session."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


class WarcDataSource(source.DataSource):
    """Spark data source for WARC archives.

    Options: ``partitionBytes`` (read and write), ``minPartitions`` and ``pushdown`` (read), ``compress`` (write).

    Spark 4.1 reuses one reader per loaded DataFrame, so predicates pushed down by one query would leak into the
    next query on it. ``pushdown`` is therefore disabled by default; :func:`read_warc` enables it safely.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {data_type}" for name, data_type in COLUMNS.items())

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "Archives are only added to; write to a new folder instead"
            )
        return WarcWriter(self.options)


class WarcReader(source.DataSourceReader):
    """Reads groups of whole files. Files are not splittable, since payload bytes can look like a record boundary."""

    def __init__(self, options: dict[str, str], schema: StructType):
        self._options = options
        self._schema = schema
        self._filters: list[source.Filter] = []

    def pushFilters(self, filters: list[source.Filter]) -> Iterator[source.Filter]:
        for condition in filters:
            if self._options.get("pushdown") == "true" and _supports_pushdown(
                condition
            ):
                self._filters.append(condition)
            else:
                yield condition

    def partitions(self) -> list[source.InputPartition]:
        files = _list_archives(self._options["path"])
        bytes_per_partition = sum(file.size for file in files) // int(
            self._options.get("minPartitions", 1)
        )
        target_bytes = min(
            bytes_per_partition,
            int(self._options.get("partitionBytes", PARTITION_BYTES)),
        )
        groups, group_bytes = [[]], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if groups[-1] and group_bytes + file.size > target_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(file.path)
            group_bytes += file.size
        return [source.InputPartition(paths) for paths in groups]

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._read_file, partition.value)):
            rows.append(row)
            batch_bytes += 1_000 + len(row.get("payload", b""))
            if batch_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _read_file(self, path: str) -> Iterator[dict]:
        filesystem, _ = _resolve_filesystem(self._options["path"])
        getters = {name: _make_column_getter(name, path) for name in self._schema.names}
        try:
            with io.BufferedReader(filesystem.open_input_file(path), 1 << 18) as file:
                for record in read_records(file):
                    if all(
                        _evaluate_filter(condition, record)
                        for condition in self._filters
                    ):
                        yield {name: getter(record) for name, getter in getters.items()}
        except (ValueError, EOFError, struct.error, zlib.error) as error:
            raise ValueError(f"{path} is damaged: {error}") from error


@dataclass
class WarcCommitMessage(source.WriterCommitMessage):
    """The final names of the files written by one task attempt."""

    names: list[str]


class WarcWriter(source.DataSourceArrowWriter):
    """Writes hidden temporary files per task attempt. Only files from committed attempts are renamed into place."""

    def __init__(self, options: dict[str, str]):
        self._location = options["path"]
        self._compress = options.get("compress", "true") == "true"
        self._file_bytes = int(options.get("partitionBytes", PARTITION_BYTES))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, directory = _resolve_filesystem(self._location)
        filesystem.create_dir(directory)
        records = (self._encode(row) for batch in iterator for row in _rows(batch))
        names = []
        for first_record in records:
            names.append(f"{uuid4().hex}.warc{'.gz' * self._compress}")
            with filesystem.open_output_stream(
                _temp_file_path(directory, names[-1]),
                compression=None,
                buffer_size=1 << 20,
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self._file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return WarcCommitMessage(names)

    def commit(self, messages: Sequence[WarcCommitMessage]) -> None:
        filesystem, directory = _resolve_filesystem(self._location)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(_temp_file_path(directory, name), f"{directory}/{name}")

    def abort(self, messages: Sequence[WarcCommitMessage | None]) -> None:
        filesystem, directory = _resolve_filesystem(self._location)
        for name in chain.from_iterable(
            message.names for message in messages if message
        ):
            filesystem.delete_file(_temp_file_path(directory, name))

    def _encode(self, row: dict) -> bytes:
        column_headers = [
            (header, row.get(column)) for column, header in HEADER_COLUMNS.items()
        ]
        headers = {}
        for name, value in [*column_headers, *(row.get("headers") or ())]:
            if value is not None and name.lower() != "content-length":
                headers.setdefault(name.lower(), (name, value))
        return encode_record(
            dict(headers.values()), row.get("block") or b"", self._compress
        )


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for start in range(0, len(batch), 256):
        yield from batch.slice(start, 256).to_pylist()


def _temp_file_path(directory: str, name: str) -> str:
    return f"{directory}/.{name}.draft"


def to_arrow_uri(location: str) -> str:
    """Convert a Hadoop URI to an Arrow URI. Hadoop uses different schemes and leaves paths unescaped."""
    scheme, _, rest = location.partition(":")
    return f"{_ARROW_SCHEMES.get(scheme.lower(), scheme)}:{quote(rest, safe=':/@')}"


def _qualify_location(spark: SparkSession, location: str) -> str:
    """Resolve a location without a scheme against Spark's default file system, not each executor's local disk."""
    return location if urlsplit(location).scheme else Folder(spark, location).location


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(location).scheme:
        return fs.FileSystem.from_uri(to_arrow_uri(location))
    return fs.LocalFileSystem(), str(Path(location).absolute())


def _list_archives(location: str) -> list[fs.FileInfo]:
    filesystem, path = _resolve_filesystem(location)
    if (entry := filesystem.get_file_info(path)).is_file:
        return [entry]
    entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
    return [
        entry
        for entry in entries
        if entry.is_file and entry.base_name.endswith((".warc", ".warc.gz"))
    ]


def _make_column_getter(column: str, path: str) -> Callable[[Record], object]:
    if column in HEADER_COLUMNS:
        return lambda record: _get_header_value(record, column)
    return {
        "headers": lambda record: record.headers,
        "file": lambda record: path,
        "http_status": lambda record: record.http[0],
        "http_headers": lambda record: record.http[1],
        "payload": lambda record: record.payload,
    }[column]


def _get_header_value(record: Record, column: str) -> str | int | None:
    value = record.headers.get(HEADER_COLUMNS[column].lower())
    return int(value) if column == "content_length" else value


def _supports_pushdown(condition: source.Filter) -> bool:
    if isinstance(condition, source.Not):
        return _supports_pushdown(condition.child)
    is_supported = type(condition) in (
        *_COMPARISONS,
        source.EqualNullSafe,
        source.IsNull,
        source.IsNotNull,
    )
    return is_supported and condition.attribute[0] in HEADER_COLUMNS


def _evaluate_filter(condition: source.Filter, record: Record) -> bool | None:
    """Evaluate a predicate against a record using SQL's three-valued logic."""
    if isinstance(condition, source.Not):
        child_result = _evaluate_filter(condition.child, record)
        return None if child_result is None else not child_result
    value = _get_header_value(record, condition.attribute[0])
    if isinstance(condition, source.IsNull | source.IsNotNull):
        return (value is None) == isinstance(condition, source.IsNull)
    if isinstance(condition, source.EqualNullSafe):
        return value == condition.value
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )
