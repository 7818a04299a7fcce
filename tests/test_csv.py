"""Tests for reading CSV feeds and writing CSV reports. The malformed lines are synthetic."""

from __future__ import annotations

import gzip

import pytest
from pyspark.errors import AnalysisException

from tapledger.jobs.csv_load import load_feed, quarantine_lines
from tapledger.schemas import PURCHASES_SCHEMA, MissingColumnError
from tapledger.sources.csv_feeds import CLICKSTREAM_FEED, PURCHASES_FEED, read_records
from tapledger.sources.csv_reports import (
    ESCAPE_CHARS,
    read_report,
    read_raw_report,
    write_report,
)
from tapledger.sources.replay import restore_csv_files
from tapledger.sources.tables import ARCHIVED_LINES_SCHEMA
from tests.compare import assert_rows_equal
from tests.files import snapshot, write_csv_files
from tests.stories import time_at, table


def test_parses_quoted_values_and_records_with_missing_or_extra_fields(spark, tmp_path):
    lines = [
        CLICKSTREAM_FEED.header,
        '"ann", e1 ,2025-03-03 8:00:00,app_open,"{{""a"": ""x,\\""y\\""""}}"',
        "",
        'bo,"",2025-03-03 08:00:00,purchase,{{"a": "b\\"}},surplus',
        CLICKSTREAM_FEED.header,
        "#cy,e3",
    ]
    loaded = load_feed(
        spark,
        write_csv_files(tmp_path / "in", a=lines),
        CLICKSTREAM_FEED,
        str(tmp_path / "out"),
    )
    assert_rows_equal(
        loaded.accepted,
        [
            ("ann", " e1 ", time_at(hours=8), "app_open", '{{"a": "x,\\"y\\""}}'),
            ("bo", None, time_at(hours=8), "purchase", '{{"a": "b\\"}}'),
            ("#cy", "e3", None, None, None),
        ],
    )
    assert loaded.rejected.isEmpty()


def test_rejects_only_invalid_records_and_keeps_declared_schema(spark, tmp_path):
    lines = [
        PURCHASES_FEED.header,
        "1,,200,TRUE",
        "2,2025-02-30 1:00:00,n/a,TRUE",
        '3,,"12,50",no',
        "4,,5,pending",
    ]
    loaded = load_feed(
        spark,
        write_csv_files(tmp_path / "in", a=lines),
        PURCHASES_FEED,
        str(tmp_path / "out"),
    )
    assert loaded.accepted.schema == PURCHASES_SCHEMA
    assert_rows_equal(loaded.accepted, [("1", None, 200.0, True)])
    assert_rows_equal(
        loaded.rejected.select("fileName", "purchaseId", "badColumn", "badValue"),
        [
            ("a.csv", "2", "purchaseTime", "2025-02-30 1:00:00"),
            ("a.csv", "3", "billingCost", "12,50"),
            ("a.csv", "4", "isConfirmed", "pending"),
        ],
    )


def test_accounts_for_all_lines_including_wide_and_header_like_ones(spark, tmp_path):
    header = CLICKSTREAM_FEED.header
    wide_lines = [
        '"a,""b",e1,,,' + "," * 300_000,
        "bo,e2,soon" + ',"x"' * 30_000,
        f'cy,e3,,,"{"," * 30_000}"',
    ]
    lines = [
        header,
        *wide_lines,
        header + ",x",
        header.replace("userId", '"userId"'),
        header,
        "  ",
    ]
    input_dir = write_csv_files(tmp_path / "in", a=lines)
    loaded = load_feed(spark, input_dir, CLICKSTREAM_FEED, str(tmp_path / "out"))
    assert_rows_equal(
        loaded.accepted.select("userId", "attributes"),
        [('a,"b', None), ("cy", "," * 30_000)],
    )
    assert_rows_equal(
        loaded.rejected.select("badValue"), [("soon",), ("eventTime",), ("eventTime",)]
    )
    assert_rows_equal(
        *(
            read_records(spark, input_dir, CLICKSTREAM_FEED, same_header=same_header)
            for same_header in (True, False)
        )
    )
    archive_df = table(
        spark,
        ARCHIVED_LINES_SCHEMA,
        [("a.csv", *line) for line in enumerate(lines, start=1)],
    )
    quarantined_df = quarantine_lines(
        archive_df, CLICKSTREAM_FEED, str(tmp_path / "quarantine")
    )
    assert_rows_equal(
        quarantined_df.select("badValue"), loaded.rejected.select("badValue")
    )


def test_resolves_columns_from_each_file_header(spark, tmp_path):
    reordered = [
        "",
        '"isConfirmed",shop,BILLINGCOST,purchaseTime,purchaseId',
        "false,north,2,,p2",
    ]
    input_dir = write_csv_files(
        tmp_path,
        a=["﻿" + PURCHASES_FEED.header, "p1,,1,true"],
        **{"b [50%]": reordered},
        c=[],
    )
    (tmp_path / "d.csv.gz").write_bytes(
        gzip.compress(f"{PURCHASES_FEED.header}\r\np3,,3,true\r\n".encode())
    )
    assert_rows_equal(
        read_records(spark, input_dir, PURCHASES_FEED).drop("fileName"),
        [
            ("p1", None, "1", "true"),
            ("p2", None, "2", "false"),
            ("p3", None, "3", "true"),
        ],
    )


def test_same_header_resolves_columns_by_name_and_raises_on_mismatch(spark, tmp_path):
    input_dir = write_csv_files(
        tmp_path, a=["billingCost,purchaseId,purchaseTime,isConfirmed", "1,p1,,true"]
    )
    assert_rows_equal(
        read_records(spark, input_dir, PURCHASES_FEED, same_header=True),
        [("a.csv", "p1", None, "1", "true")],
    )
    write_csv_files(tmp_path, b=[PURCHASES_FEED.header, "p2,,2,true"])
    with pytest.raises(Exception, match="header does not conform"):
        read_records(spark, input_dir, PURCHASES_FEED, same_header=True).collect()


@pytest.mark.parametrize(
    "lines",
    [["purchaseId,purchaseTime,isConfirmed"], ["p2,,2,true", PURCHASES_FEED.header]],
)
def test_missing_column_in_any_file_raises(spark, tmp_path, lines):
    input_dir = write_csv_files(
        tmp_path, a=[PURCHASES_FEED.header, "p1,,1,true"], b=lines
    )
    with pytest.raises(MissingColumnError, match=r"b\.csv .*billingCost"):
        read_records(spark, input_dir, PURCHASES_FEED)


def test_missing_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_records(spark, str(tmp_path / "absent"), PURCHASES_FEED)


def test_restore_splits_long_archived_file_into_parts_with_headers(spark, tmp_path):
    records = [f"p{line_number},,1,true" for line_number in range(2, 9)]
    archive_rows = [
        ("a.csv", line_number, line)
        for line_number, line in enumerate([PURCHASES_FEED.header, *records], start=1)
    ]
    restore_csv_files(
        table(spark, ARCHIVED_LINES_SCHEMA, archive_rows),
        PURCHASES_FEED.header,
        str(tmp_path),
        lines_per_file=4,
    )
    parts = [
        path.read_text().splitlines() for path in sorted(tmp_path.glob("**/part-*"))
    ]
    assert [part[0] for part in parts] == [PURCHASES_FEED.header] * 3
    assert [line for part in parts for line in part[1:]] == records


@pytest.mark.parametrize(
    ("options", "line"), [({}, r'"a\\\"b"'), ({"quoting": "doubled"}, r'"a\""b"')]
)
def test_write_report_escapes_quotes(spark, tmp_path, options, line):
    write_report(
        table(spark, "id string", [('a\\"b',)]), str(tmp_path / "report"), **options
    )
    assert [path.read_text() for path in (tmp_path / "report").glob("part-*")] == [
        f"id\n{line}\n"
    ]


@pytest.mark.parametrize("quoting", ESCAPE_CHARS)
def test_report_round_trips_ids_with_special_characters(spark, tmp_path, quoting):
    ids = [
        " a ",
        "a,b",
        'say "hi"',
        '"',
        "back\\",
        '\\"',
        "#1",
        "two\nlines",
        "cr\r\nlf",
        "é",
        "id",
        " ",
        ",\\",
    ]
    report_df = table(
        spark,
        "id string, revenue double",
        [(row_id, 12345678.125) for row_id in [*ids, "", None]],
    )
    write_report(report_df, str(tmp_path / "report"), quoting=quoting)
    actual_df = read_report(spark, str(tmp_path / "report"), report_df.schema, quoting)
    assert_rows_equal(
        read_raw_report(
            spark, str(tmp_path / "report"), report_df.schema, quoting
        ).drop("written"),
        actual_df,
    )
    assert_rows_equal(
        actual_df, [(row_id, 12345678.125) for row_id in [*ids, None, None]]
    )
    assert all(
        path.read_text().startswith("id,revenue\n")
        for path in (tmp_path / "report").glob("part-*")
    )


@pytest.mark.parametrize(
    ("mode", "held"), [((), [2]), (("Append",), [1, 2]), (("ignore",), [1])]
)
def test_save_modes(spark, tmp_path, mode, held):
    output_dir = str(tmp_path / "report")
    write_report(spark.range(1, 2), output_dir)
    write_report(spark.range(2, 3), output_dir, *mode)
    assert_rows_equal(
        read_report(spark, output_dir, spark.range(0).schema),
        [(row_id,) for row_id in held],
    )


@pytest.mark.parametrize(
    ("mode", "error"),
    [
        ("error", FileExistsError),
        ("errorifexists", FileExistsError),
        ("upsert", ValueError),
    ],
)
def test_rejected_write_leaves_output_dir_unchanged(spark, tmp_path, mode, error):
    output_dir = write_csv_files(tmp_path, old=["id", "1"])
    before = snapshot(tmp_path)
    with pytest.raises(error):
        write_report(spark.range(3), output_dir, mode)
    assert snapshot(tmp_path) == before
