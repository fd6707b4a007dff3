"""Archive web pages as WARC records, deduplicating large payloads, and read back an archive's metadata."""

from __future__ import annotations

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from feedmart.llm.warc_source import read_warc, write_warc
from feedmart.operators.frames import aggregate, with_columns, project, union_by_name
from feedmart.operators.lookups import lookup_join
from feedmart.sources.scratch import ScratchDir

# WARC profile URI for a revisit record whose payload is identical to the original's.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(pages: DataFrame, path: str, min_revisit_bytes: int = 100) -> None:
    """Write one WARC record per page (page_id, url, html), with the UTF-8 encoded HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is written as a response,
    and the others as revisits that refer to it and have no payload. Smaller payloads are always responses.

    Null HTML becomes an empty payload, and a null URL becomes ``about:blank``. A page with a null id is
    always a response and never a revisit target. Rows with the same id and payload each get a record, with the same
    type and record id. Empty input produces an empty directory. Other columns are not read. Invalid
    UTF-8 bytes are preserved in payloads and replaced with U+FFFD in URLs.
    """
    payloads = project(
        pages,
        "page_id",
        "url",
        payload="CAST(coalesce(CAST(html AS string), '') AS binary)",
    )
    payloads = with_columns(
        payloads, digest="sha2(payload, 256)", size="length(payload)"
    )
    with ScratchDir(pages.sparkSession) as scratch:
        candidates = scratch.materialize(
            payloads.filter(f"size >= {min_revisit_bytes}").select("page_id", "digest")
        )
        id_ranges = aggregate(
            candidates, ["digest"], original="min(page_id)", latest="max(page_id)"
        )
        revisits = lookup_join(
            candidates, id_ranges.filter("original < latest"), ["digest"], "inner"
        ).filter("page_id > original")
        revisits = scratch.materialize(
            revisits.select("page_id", "digest", "original").distinct()
        )
        write_warc(
            _build_warc_records(lookup_join(payloads, revisits, ["page_id", "digest"])),
            path,
        )


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read :func:`archive_pages` output as page_id, payload_bytes, payload_digest, record_type, refers_to and url.

    For a response, the size and SHA-256 are computed from the stored payload. For a revisit, they are read from the
    headers and describe the original payload, and ``refers_to`` is the id of the original page.
    """
    common_columns = ["record_type", "target_uri", "headers"]
    responses = with_columns(
        read_warc(
            spark, path, "record_type = 'response'", [*common_columns, "payload"]
        ),
        size="CAST(length(payload) AS bigint)",
        digest="sha2(payload, 256)",
    )
    revisits = with_columns(
        read_warc(
            spark,
            path,
            "record_type = 'revisit'",
            [*common_columns, "payload_digest", "http_headers"],
        ),
        size="CAST(http_headers['content-length'] AS bigint)",
        digest="substring_index(payload_digest, ':', -1)",
    )
    return project(
        union_by_name([responses, revisits]),
        page_id="CAST(headers['page-id'] AS bigint)",
        payload_bytes="size",
        payload_digest="digest",
        record_type="record_type",
        refers_to="CAST(headers['refers-to-page-id'] AS bigint)",
        url="target_uri",
    )


def _build_warc_records(pages: DataFrame) -> DataFrame:
    capture_id = uuid4().hex

    def build_record_id_expr(page_id_column: str) -> str:
        """Build SQL for a name-based UUID, so that a revisit can derive its response's record id without a join."""
        md5_expr = f"md5(concat_ws(':', '{capture_id}', digest, {page_id_column}))"
        return f"regexp_replace({md5_expr}, '(.{{8}})(....).(...).(...)(.+)', '<urn:uuid:$1-$2-3$3-8$4-$5>')"

    http_header_expr = r"'HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ' || size || '\r\n\r\n'"
    return project(
        pages,
        record_type="IF(original IS NULL, 'response', 'revisit')",
        record_id=build_record_id_expr("page_id"),
        date=f"'{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}'",
        target_uri="coalesce(make_valid_utf8(CAST(url AS string)), 'about:blank')",
        refers_to=f"IF(original IS NULL, NULL, {build_record_id_expr('original')})",
        payload_digest="'sha256:' || digest",
        content_type="'application/http; msgtype=response'",
        headers=f"""map(
            'Page-ID', CAST(page_id AS string),
            'Refers-To-Page-ID', CAST(original AS string),
            'WARC-Profile', IF(original IS NULL, NULL, '{IDENTICAL_PAYLOAD}'))""",
        block=f"concat(CAST({http_header_expr} AS binary), IF(original IS NULL, payload, X''))",
    )
