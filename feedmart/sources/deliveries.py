"""Read and write the distributor's daily delimited text files.

A delivery is a ``file_date=YYYY-MM-DD`` directory, or a ``delivery_no=N`` subdirectory if the date was
delivered more than once. Its files are ordered by the first number in their names. Each record is a single
line with the 41 file columns, so large files can be split across tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions import records
from feedmart.functions.literals import literal
from feedmart.operators.frames import aggregate, with_columns, project
from feedmart.schemas import FILE_COLUMNS
from feedmart.session import limit_codegen_method_size
from feedmart.settings import DEFAULTS, Settings

DELIVERY_KEY = ["file_date", "delivery_no"]

# src_seq is the file date's epoch day times this, plus the line number, so it is unique and follows arrival order.
LINES_PER_DELIVERY = 10**12
SRC_SEQ_SQL = f"unix_date(file_date) * {LINES_PER_DELIVERY} + line_number"
LINE_NUMBER_SQL = f"src_seq - unix_date(file_date) * {LINES_PER_DELIVERY}"

_FILE_SPLIT_COLUMNS = ["_file", "_start", "_length"]


@dataclass(frozen=True)
class FileLayout:
    """File format options. Fields are quoted as in RFC 4180 and never span multiple lines.

    Attributes:
        delimiter: The field separator character.
        encoding: The character set: UTF-8 or a single-byte encoding.
        percent_escapes: Whether text fields encode line breaks as ``%0A`` and ``%0D``, and ``%`` as ``%25``.
    """

    delimiter: str = ","
    encoding: str = "UTF-8"
    percent_escapes: bool = False


STANDARD_LAYOUT = FileLayout()


def write_deliveries(
    feed_df: DataFrame, folder: str, layout: FileLayout = STANDARD_LAYOUT
) -> None:
    """Write feed rows to a new directory, one delivery per file date. Embedded line breaks require percent escapes."""
    df = feed_df.orderBy("file_date", "src_seq").selectExpr("file_date", *FILE_COLUMNS)
    if layout.percent_escapes:
        string_columns = [
            name for name, data_type in FILE_COLUMNS.items() if data_type == "string"
        ]
        escaped = {
            name: f"_texts[{index}]" for index, name in enumerate(string_columns)
        }
        df = with_columns(
            with_columns(df, _texts=records.escape_text_columns(string_columns)),
            **escaped,
        ).drop("_texts")
    csv_options = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.options(
        sep=layout.delimiter, encoding=layout.encoding, **csv_options
    ).partitionBy("file_date").csv(folder)


def read_deliveries(
    spark: SparkSession,
    folder: str,
    layout: FileLayout = STANDARD_LAYOUT,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Read the well-formed data lines of all deliveries in a directory, including incomplete ones, as feed rows."""
    return to_feed_rows(
        parse_lines(read_lines(spark, folder, layout), layout, settings)
    )


def read_lines(
    spark: SparkSession, folder: str, layout: FileLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Read each line's ``file_date``, ``delivery_no`` (null if absent), ``line_number`` and ``text``.

    The lines are not shuffled. A scan yields the lines of a file split in order and with consecutive row ids,
    so a first pass counts the lines per split and derives each split's line offset from the counts.
    """
    is_utf8 = layout.encoding.upper() == "UTF-8"
    text_sql = (
        "value" if is_utf8 else f"decode(binary(value), {literal(layout.encoding)})"
    )
    lines_df = project(
        spark.read.text(folder, lineSep="\n", recursiveFileLookup=True),
        text=rf"IF(endswith(value, '\r'), left({text_sql}, length({text_sql}) - 1), {text_sql})",
        _file="_metadata.file_path",
        _start="_metadata.file_block_start",
        _length="_metadata.file_block_length",
        _row="monotonically_increasing_id()",
    )
    path_pattern = "'/file_date=([^/]+)/(?:delivery_no=([0-9]+)/)?(?:%[0-9A-F]{2}|[^/0-9])*+([0-9]*)[^/]*$'"
    splits_df = with_columns(
        aggregate(
            lines_df, _FILE_SPLIT_COLUMNS, _records="count(*)", _first_row="min(_row)"
        ),
        file_date=f"try_cast(regexp_extract(_file, {path_pattern}, 1) AS date)",
        delivery_no=f"try_cast(regexp_extract(_file, {path_pattern}, 2) AS bigint)",
        _number=f"try_cast(regexp_extract(_file, {path_pattern}, 3) AS bigint)",
    )
    offset_sql = "sum(_records) OVER (PARTITION BY file_date, delivery_no ORDER BY _number, _file, _start) - _records"
    # Safe to broadcast: one row per input split is no larger than the scan's own task list.
    joined_df = lines_df.join(
        F.broadcast(with_columns(splits_df, _before=offset_sql)),
        _FILE_SPLIT_COLUMNS,
        "left",
    )
    error_sql = "raise_error('Cannot place the lines of ' || _file || ': it changed, or lies outside a delivery')"
    in_split = (
        "file_date IS NOT NULL AND _row >= _first_row AND _row < _first_row + _records"
    )
    return project(
        joined_df,
        *DELIVERY_KEY,
        "text",
        line_number=f"IF({in_split}, _before + _row - _first_row + 1, {error_sql})",
    )


def starts_with_tag(tag: str, layout: FileLayout) -> str:
    """Return a SQL predicate that detects a header or footer line by its leading tag alone. Never null."""
    return f"(startswith(text, {literal(tag + layout.delimiter)}) IS TRUE)"


def find_complete_deliveries(
    lines_df: DataFrame, layout: FileLayout, settings: Settings
) -> DataFrame:
    """Return the deliveries that start with a header and end with a footer, without parsing any lines."""
    is_header, is_footer = (
        starts_with_tag(tag, layout)
        for tag in (settings.header_tag, settings.footer_tag)
    )
    deliveries_df = aggregate(
        lines_df,
        DELIVERY_KEY,
        whole=f"min_by({is_header}, line_number) AND max_by({is_footer}, line_number)",
    )
    return deliveries_df.filter("whole").select(DELIVERY_KEY)


def parse_lines(
    lines_df: DataFrame, layout: FileLayout, settings: Settings
) -> DataFrame:
    """Classify numbered lines by ``kind``, keeping the file columns of data lines and the ``text`` of malformed ones.

    ``kind`` is one of ``header``, ``footer``, ``damaged`` (malformed), ``foreign`` (unexpected tag) or ``data``.
    """
    limit_codegen_method_size(lines_df.sparkSession)
    split_df = with_columns(
        lines_df, raw=records.split_raw_fields("text", layout.delimiter)
    )
    decoded_df = with_columns(
        split_df, fields=records.decode_fields("text", "raw", layout.percent_escapes)
    )
    kind_sql = f"""CASE
        WHEN {starts_with_tag(settings.header_tag, layout)} THEN 'header'
        WHEN {starts_with_tag(settings.footer_tag, layout)} THEN 'footer'
        WHEN NOT {records.is_well_formed("text", "raw", "fields")} THEN 'damaged'
        WHEN fields[0] NOT IN ('', {literal(settings.record_tag)}) THEN 'foreign'
        ELSE 'data'
    END"""
    # The explode blocks predicate pushdown on kind, which would cause every line to be split again.
    classified_df = with_columns(
        project(decoded_df, "*", kind=f"explode(array({kind_sql}))"),
        fields="IF(kind = 'data', fields, NULL)",
    )
    output_columns = {
        "text": "IF(kind = 'damaged', text, NULL)",
        **records.cast_fields("fields"),
    }
    return project(
        classified_df, *DELIVERY_KEY, "line_number", "kind", **output_columns
    )


def to_feed_rows(parsed_df: DataFrame) -> DataFrame:
    """Filter parsed lines to data lines and project them to the feed schema."""
    return parsed_df.filter("kind = 'data'").selectExpr(
        f"{SRC_SEQ_SQL} AS src_seq", "file_date", *FILE_COLUMNS
    )


def summarize_deliveries(parsed_df: DataFrame) -> DataFrame:
    """Return one row per delivery with line counts by kind and a ``whole`` flag (has both header and footer)."""
    counts_df = aggregate(
        parsed_df,
        DELIVERY_KEY,
        has_header="min_by(kind = 'header', line_number)",
        has_footer="max_by(kind = 'footer', line_number)",
        file_rows="count(*)",
        data_lines="count_if(kind = 'data')",
        dropped_rows="count_if(kind NOT IN ('data', 'damaged'))",
        damaged_rows="count_if(kind = 'damaged')",
    )
    return with_columns(counts_df, whole="has_header AND has_footer")
