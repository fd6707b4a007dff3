"""Tests for landing text files. All corrupted text and malformed records are synthetic."""

from __future__ import annotations

from decimal import Decimal
from itertools import groupby
from random import Random

import pytest

from feedmart import FileLayout, land_files
from feedmart.errors import FeedmartError
from feedmart.quality.files import feed_delivery_gaps, feed_file_reconciliation
from feedmart.schemas import FILE_COLUMNS
from feedmart.sources.deliveries import (
    LINE_NUMBER_SQL,
    read_deliveries,
    write_deliveries,
)
from feedmart.sources.warehouse import open_tables
from tests.builders import configured, day, line, make_raw_line, collect_sorted

SPECIAL_STRINGS = [
    " ",
    "  ",
    ";",
    ",",
    '"',
    '""',
    "\\",
    "\\n",
    "\t",
    "%",
    "%0A",
    "%25",
    "#",
    "007",
    "Å",
    "😀",
    "NULL",
]
LINE_BREAKING_STRINGS = ["\n", "\r", "\r\n", "\0", "\ufeff"]


def whole(*records):
    return ["HDR,20240301", *records, "END,"]


def write_delivery_files(base_dir, day_number, delivery_no=None, **files):
    delivery_dir = (
        base_dir
        / f"file_date={day(day_number)}"
        / ("" if delivery_no is None else f"delivery_no={delivery_no}")
    )
    delivery_dir.mkdir(parents=True)
    for name, records in files.items():
        (delivery_dir / f"{name}.txt").write_text("\n".join(records) + "\n")
    return str(base_dir)


@pytest.mark.parametrize(
    ("layout", "pieces"),
    [
        (FileLayout(), SPECIAL_STRINGS),
        (
            FileLayout(";", percent_escapes=True),
            SPECIAL_STRINGS + LINE_BREAKING_STRINGS,
        ),
    ],
    ids=["plain", "escaped"],
)
def test_round_trip_preserves_text_and_row_order(
    spark, make_tables, tmp_path, layout, pieces
):
    rng = Random(1)

    def random_text():
        return "".join(rng.choices(pieces, k=rng.randrange(4)))

    lines = [
        line(
            rng.randint(1, 3),
            start_tag=rng.choice(["TMR", "TMR", None, random_text()]),
            qty="-999999999999999.001",
        )
        | {
            "lot": random_text(),
            "return_reason": random_text() * rng.choice([1, 3000]),
            "product_class": random_text(),
        }
        for _ in range(900)
    ]
    tables = open_tables(spark, make_tables(feed=[*lines, {"file_date": day(1)}]))
    base_dir = str(tmp_path / "deliveries")
    with configured(
        spark, adaptive_coalescePartitions_enabled=False, files_maxPartitionBytes="64k"
    ):
        write_deliveries(tables.scan("feed"), base_dir, layout)
        actual = collect_sorted(
            read_deliveries(spark, base_dir, layout),
            "file_date",
            LINE_NUMBER_SQL,
            *FILE_COLUMNS,
        )

    source_rows = collect_sorted(
        tables.read("feed"), "file_date", "src_seq", *FILE_COLUMNS
    )
    numbered_rows = [
        (date, n, *row[2:])
        for date, rows in groupby(source_rows, lambda row: row[0])
        for n, row in enumerate(rows, 1)
    ]
    assert actual == [row for row in numbered_rows if row[2] in ("TMR", None)]


def test_reads_files_in_numeric_order_and_allows_short_control_records(spark, tmp_path):
    base_dir = write_delivery_files(
        tmp_path,
        1,
        part10=[make_raw_line(qty="2"), "END,2"],
        part9=["HDR,20240301", make_raw_line(qty="1.5")],
    )
    assert collect_sorted(read_deliveries(spark, base_dir), LINE_NUMBER_SQL, "qty") == [
        (2, Decimal("1.5")),
        (3, 2),
    ]


def test_plain_file_is_read_in_parallel_without_percent_decoding(spark, tmp_path):
    lines = [
        make_raw_line(qty=str(number), principal_item_number="AB%25", lot="10%0Ak")
        for number in range(2, 2000)
    ]
    with configured(spark, files_maxPartitionBytes="16k"):
        parsed_df = read_deliveries(
            spark, write_delivery_files(tmp_path, 1, all=whole(*lines))
        )
        actual = collect_sorted(
            parsed_df,
            "spark_partition_id()",
            f"{LINE_NUMBER_SQL} = qty",
            "principal_item_number",
            "lot",
        )
    assert len({row[0] for row in actual}) >= 6
    assert [row[1:] for row in actual] == [(True, "AB%25", "10%0Ak")] * len(lines)


def test_supports_crlf_line_endings_and_custom_encoding(spark, tmp_path):
    base_dir = write_delivery_files(tmp_path, 1)
    text = make_raw_line(lot="Å\rÖ", product_class="RX") + "\r\n"
    (tmp_path / f"file_date={day(1)}" / "a.txt").write_bytes(text.encode("latin-1"))
    parsed_df = read_deliveries(spark, base_dir, FileLayout(encoding="ISO-8859-1"))
    assert collect_sorted(parsed_df, "lot", "product_class") == [("Å\rÖ", "RX")]


def test_landing_overwrites_feed_and_quarantines_malformed_lines(
    make_warehouse, tmp_path
):
    warehouse = make_warehouse(feed=[line(), line()])
    malformed = [
        make_raw_line(qty="many"),
        make_raw_line(qty="1.0001"),
        "TMR,20240301",
        make_raw_line(lot='a"b'),
        "",
    ]
    base_dir = write_delivery_files(
        tmp_path,
        2,
        all=whole(
            *malformed, make_raw_line(start_tag="XYZ"), make_raw_line(qty="1.0000")
        ),
    )
    for _ in range(2):
        land_files(warehouse, base_dir)
        assert collect_sorted(
            warehouse.read("feed"), "file_date", LINE_NUMBER_SQL, "qty"
        ) == [(day(2), 8, 1)]
        assert collect_sorted(
            warehouse.read("damaged_line"), "line_number", "text"
        ) == list(enumerate(malformed, 2))
        audit_columns = (
            "landed",
            "file_rows",
            "data_lines",
            "dropped_rows",
            "damaged_rows",
        )
        assert collect_sorted(warehouse.read("delivery"), *audit_columns) == [
            (True, 9, 1, 3, 5)
        ]


def test_corrected_delivery_overwrites_only_its_date_partition(
    make_warehouse, tmp_path
):
    warehouse = make_warehouse(feed=[line(1)])
    write_delivery_files(tmp_path / "first", 3, all=whole(make_raw_line(qty="7")))
    land_files(
        warehouse,
        write_delivery_files(
            tmp_path / "first", 2, all=whole(make_raw_line(qty="2"), "cut")
        ),
        keep_other_days=True,
    )
    old_segments = set(warehouse.tables().segments["feed"])
    land_files(
        warehouse,
        write_delivery_files(tmp_path / "again", 2, all=whole(make_raw_line(qty="3"))),
        keep_other_days=True,
    )
    assert collect_sorted(warehouse.read("feed"), "file_date", "qty") == [
        (day(1), 1),
        (day(2), 3),
        (day(3), 7),
    ]
    assert {
        segment.partition
        for segment in old_segments ^ set(warehouse.tables().segments["feed"])
    } == {str(day(2))}
    assert warehouse.read("damaged_line").isEmpty()


def test_stale_or_truncated_delivery_does_not_replace_latest_complete_delivery(
    make_warehouse, tmp_path
):
    warehouse = make_warehouse()
    for delivery_no, records in (
        (2, whole(make_raw_line(qty="2"))),
        (1, whole(make_raw_line(qty="1"))),
        (3, whole(make_raw_line(qty="3"))[:-1]),
    ):
        land_files(
            warehouse,
            write_delivery_files(
                tmp_path / str(delivery_no), 1, delivery_no, all=records
            ),
            keep_other_days=True,
        )
    assert collect_sorted(warehouse.read("feed"), "qty") == [(2,)]
    audit_rows = collect_sorted(
        warehouse.read("delivery"), "delivery_no", "whole", "landed"
    )
    assert audit_rows == [(1, True, False), (2, True, True), (3, False, False)]


@pytest.mark.parametrize("only_whole", [True, False])
def test_file_checks_report_data_dropped_during_landing(
    spark, make_warehouse, tmp_path, only_whole
):
    warehouse = make_warehouse()
    write_delivery_files(
        tmp_path,
        1,
        all=whole(make_raw_line(), make_raw_line(start_tag="XYZ"), make_raw_line()),
    )
    write_delivery_files(tmp_path, 2, all=whole(make_raw_line(), make_raw_line())[:-1])
    land_files(
        warehouse,
        write_delivery_files(
            tmp_path, 4, all=[make_raw_line(start_tag="XYZ"), make_raw_line(), "END,"]
        ),
        only_whole=only_whole,
    )
    verdicts = collect_sorted(
        feed_delivery_gaps(spark, warehouse.location), "day(file_date)", "verdict"
    )
    assert verdicts == [(1, "ok"), (2, "cut_off"), (3, "missing"), (4, "cut_off")]
    counts = collect_sorted(
        feed_file_reconciliation(spark, warehouse.location),
        "day(file_date)",
        "file_rows",
        "dropped_rows",
    )
    assert counts == [(1, 5, 3), (2, 3, 1), (4, 3, 2)][: 1 if only_whole else 3]


def test_empty_directory_raises_and_preserves_feed(make_warehouse, tmp_path):
    warehouse = make_warehouse(feed=[line()])
    with pytest.raises(FeedmartError, match="no deliveries"):
        land_files(warehouse, str(tmp_path))
    assert warehouse.read("feed").count() == 1


@pytest.mark.parametrize("delimiter", [",", "|", "\t", "\\", "§"])
def test_unquoted_lines_use_split_and_parse_like_quoted_lines(
    spark, tmp_path, delimiter
):
    valid = [
        {"qty": "9" * 15},
        {"qty": "-000" + "9" * 15},
        {"nordic_item_number": str(2**63 - 1)},
        {"start_tag": ""},
    ]
    invalid = [
        {"qty": "9" * 16},
        {"discount": "9" * 15},
        {"nordic_item_number": str(2**63)},
        {"lot": "a,b"},
    ]
    layout, parsed_dfs = FileLayout(delimiter), []
    for name, last_field in (("bare", ""), ("quoted", '""')):
        lines = [
            make_raw_line(**fields, product_class=last_field).replace(",", delimiter)
            for fields in valid + invalid
        ]
        parsed_dfs.append(
            read_deliveries(
                spark, write_delivery_files(tmp_path / name, 1, part=lines), layout
            )
        )
    unquoted, quoted = (
        collect_sorted(df, LINE_NUMBER_SQL, *FILE_COLUMNS) for df in parsed_dfs
    )
    assert unquoted == quoted and [row[0] for row in unquoted] == [1, 2, 3, 4]
    assert "split(" in parsed_dfs[0]._jdf.queryExecution().analyzed().toString()
