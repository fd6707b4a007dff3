"""Test WARC reading and writing with round trips. All pages and corrupt archives are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import io
from random import Random

import duckdb
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.datasource import EqualTo, IsNull
from pyspark.sql.types import StructType

from feedmart.llm.page_archive import archive_pages, read_archived_pages
from feedmart.llm.queries import page_archive_index
from feedmart.llm.warc_records import encode_record, read_records
from feedmart.llm.warc_source import WarcReader, to_arrow_uri, read_warc, write_warc
from feedmart.statements import load_statement
from tests.builders import collect_sorted
from tests.llm.corpus import LONG_TEXT, add_conflicting_columns


def make_warc_record(record_type, block, extra_headers=b""):
    return b"WARC/1.0\r\nwarc-type: %b\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        record_type,
        extra_headers,
        len(block),
        block,
    )


EXTERNAL_RECORDS = [
    make_warc_record(b"warcinfo", b"software: none"),
    make_warc_record(
        b"response",
        b"HTTP/1.1 404 Not Found\r\nVary: a\r\nvary: b\r\n\r\n"
        + make_warc_record(b"nested", b"x"),
        b"WARC-Target-URI: x://a/1\r\nContent-Type: application/http;\r\n\tmsgtype=response\r\n",
    ),
    make_warc_record(b"resource", b"", b"WARC-Target-URI: x://b/2\r\n"),
]
WARC_FILES = {
    "plain.warc": b"".join(EXTERNAL_RECORDS),
    "members.warc.gz": b"".join(map(gzip.compress, EXTERNAL_RECORDS)),
    "whole.warc.gz": gzip.compress(b"".join(EXTERNAL_RECORDS)),
}


@pytest.mark.parametrize("name", WARC_FILES)
def test_reads_external_files_with_or_without_loading_payloads(name):
    def iter_records():
        return read_records(io.BytesIO(WARC_FILES[name]))

    assert [record.headers["warc-type"] for record in iter_records()] == [
        "warcinfo",
        "response",
        "resource",
    ]
    assert [(record.payload, *record.http) for record in iter_records()] == [
        (b"software: none", None, None),
        (make_warc_record(b"nested", b"x"), 404, {"vary": "a, b"}),
        (b"", None, None),
    ]


@pytest.mark.parametrize("compress", [False, True])
def test_truncated_file_raises_even_if_no_payload_is_read(compress):
    record = encode_record(
        {"WARC-Type": "resource"}, Random(1).randbytes(9000), compress
    )
    with pytest.raises(ValueError, match="cut off"):
        list(read_records(io.BytesIO(record + record[:-100])))


def test_filtered_or_pruned_payload_is_not_decompressed(spark, tmp_path):
    corrupt_record = bytearray(
        encode_record({"WARC-Type": "resource"}, LONG_TEXT.encode(), compress=True)
    )
    corrupt_record[50_000:-8] = b"\xff" * (len(corrupt_record) - 50_008)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record
        + encode_record({"WARC-Type": "metadata"}, b"fine", compress=True)
    )
    assert collect_sorted(
        read_warc(spark, str(tmp_path), "record_type = 'metadata'"), "payload"
    ) == [(b"fine",)]
    assert collect_sorted(
        read_warc(spark, str(tmp_path), columns=["content_length"])
    ) == [(4,), (len(LONG_TEXT),)]
    with pytest.raises(PySparkException, match="a.warc.gz is damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_predicate_pushdown_matches_spark_filter_and_does_not_leak_into_later_queries(
    spark, tmp_path
):
    (tmp_path / "a.warc").write_bytes(WARC_FILES["plain.warc"])
    unfiltered_df = read_warc(spark, str(tmp_path))
    for condition, expected_count in (
        ("target_uri != 'x://a/1'", 1),
        (
            "record_type IN ('response', 'warcinfo') AND content_length > 14 AND target_uri LIKE 'x://a%'",
            1,
        ),
        (
            "NOT target_uri <=> 'x://b/2' AND (http_status = 404 OR content_type IS NULL)",
            2,
        ),
    ):
        actual = collect_sorted(
            read_warc(spark, str(tmp_path), condition), "record_type"
        )
        assert (
            actual == collect_sorted(unfiltered_df.filter(condition), "record_type")
            and len(actual) == expected_count
        )
    assert unfiltered_df.count() == 3


def test_reader_pushes_down_header_predicates_and_partitions_files_by_size(
    spark, tmp_path
):
    for i, size in enumerate([900, 500, 400, 300, 300, 100]):
        (tmp_path / f"{i}.warc").write_bytes(bytes(size))
    (tmp_path / ".6.warc.draft").write_bytes(bytes(10))
    options = {"path": str(tmp_path), "partitionBytes": "1000", "pushdown": "true"}
    reader = WarcReader(options, StructType.fromDDL("record_type string"))
    assert list(
        reader.pushFilters([EqualTo(("record_type",), "x"), IsNull(("payload",))])
    ) == [IsNull(("payload",))]
    assert [len(partition.value) for partition in reader.partitions()] == [1, 2, 3]


def test_write_is_idempotent_on_task_retry_and_prevents_header_injection(
    spark, tmp_path
):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("executor lost")

    uri_expr = r"'x://a\r\nWARC-Type: forged' AS target_uri"
    records_df = spark.range(0, 30_000, 1, 2).selectExpr(
        "'resource' AS record_type", uri_expr, "binary(string(id)) AS block"
    )
    write_warc(
        records_df.mapInArrow(fail_on_first_attempt, records_df.schema),
        str(tmp_path),
        compress=False,
        file_bytes=500_000,
    )
    assert len(list(tmp_path.glob("*.warc"))) > 4
    actual = collect_sorted(
        read_warc(spark, str(tmp_path)), "int(string(payload))", "record_type"
    )
    assert actual == [(i, "resource") for i in range(30_000)]


def test_edge_case_pages_round_trip_with_revisits_for_large_duplicate_payloads(
    spark, tmp_path
):
    large = "é" * 50
    small = "é" * 49 + "e"
    nested = make_warc_record(b"response", b"\r\n" * 80).decode()
    pages = [
        (9, large, 2),
        (2, large, None),
        (2, large, None),
        (5, large, 2),
        (5, large, 2),
        (None, large, None),
    ]
    pages += [
        (3, small, None),
        (4, small, None),
        (6, None, None),
        (7, "", None),
        (8, nested, None),
    ]
    pages += [(-1, LONG_TEXT, None), (10, LONG_TEXT, -1)]
    rows = [(page_id, None if html else "x://å", html) for page_id, html, _ in pages]
    location = f"file:{tmp_path}/a name, 100%"
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    archive_pages(add_conflicting_columns(pages_df, "digest", "payload"), location)

    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, html, original_id in pages
        for payload in [(html or "").encode()]
    ]
    actual = collect_sorted(read_archived_pages(spark, location))
    assert [row[:-1] for row in actual] == sorted(
        expected, key=lambda row: (row[0] is not None, row[0])
    )
    assert {row[-1] for row in actual} == {"about:blank", "x://å"}
    records = read_warc(spark, location).collect()
    response_digests = {
        record.record_id: record.payload_digest
        for record in records
        if record.record_type == "response"
    }
    revisits = [record for record in records if record.record_type == "revisit"]
    assert all(
        not record.payload
        and response_digests[record.refers_to] == record.payload_digest
        for record in revisits
    )


def test_invalid_utf8_is_preserved_in_payload_and_replaced_in_url(spark, tmp_path):
    archive_pages(
        spark.sql(
            "SELECT 1 AS page_id, string(X'61FF') AS url, string(X'FF62') AS html"
        ),
        str(tmp_path),
    )
    actual = collect_sorted(
        read_archived_pages(spark, str(tmp_path)), "url", "payload_digest"
    )
    assert actual == [
        ("a\N{REPLACEMENT CHARACTER}", hashlib.sha256(b"\xffb").hexdigest())
    ]


def test_converts_hadoop_paths_to_arrow_uris():
    assert to_arrow_uri("s3a://bucket/a b") == "s3://bucket/a%20b"
    assert to_arrow_uri("hdfs://names:8020/100%") == "hdfs://names:8020/100%25"


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive_pages(
        spark.sql("SELECT 1L AS page_id, '' AS url, '' AS html").limit(0),
        str(tmp_path / "new"),
    )
    assert read_archived_pages(spark, str(tmp_path / "new")).collect() == []


def test_sample_archive_index_matches_reference_sql(spark, larger_sample_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW pages AS SELECT * FROM '{larger_sample_dir}/pages.parquet'"
    )
    expected = connection.execute(load_statement(page_archive_index)).fetchall()
    assert collect_sorted(page_archive_index(spark, larger_sample_dir)) == sorted(
        expected
    )
