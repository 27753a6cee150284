"""Tests for ingesting CSV export files. The malformed lines are synthetic test data."""

import csv
import io

from tests.support.frames import column, make_dataframe, rows
from tidytill.schemas import EXPORT_LINES_SCHEMA, LINE_COLUMNS
from tidytill.sources import exports
from tidytill.sources.tables import Table

VALID_LINE = "100,A,mug,5,2024-01-10,2.00,1,North"


def make_export_lines(spark, **lines_by_file):
    records = [
        {"file_name": file_name, "line_no": line_no, "line_text": line}
        for file_name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return make_dataframe(spark, EXPORT_LINES_SCHEMA, records)


def test_csv_writer_output_round_trips(spark):
    fields = (
        "a,b",
        '"',
        " padded ",
        "back\\slash",
        None,
        "grün 𝄞",
        '","',
        'x"' * 20_000,
    )
    buffer = io.StringIO()
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        csv.writer(buffer, quoting=quoting).writerow(fields)
    scanned = exports.scan_export_files(
        make_export_lines(spark, one=buffer.getvalue().splitlines())
    )
    assert rows(scanned, *LINE_COLUMNS) == [fields, fields]


def test_malformed_lines_are_preserved_verbatim(spark):
    malformed = [" ", "100,A", VALID_LINE + ",", VALID_LINE.replace(",", ";")]
    malformed += [
        VALID_LINE.replace("mug", field) for field in ('"mug', '7" mug', '"mug" ')
    ]
    scanned = exports.scan_export_files(
        make_export_lines(spark, one=[exports.HEADER, "", *malformed])
    )
    assert column(scanned, "malformed_line") == sorted(malformed)
    assert set(rows(scanned, *LINE_COLUMNS)) == {(None,) * 8}


def test_each_line_in_folder_is_loaded_or_quarantined(spark, tmp_path):
    invalid_price_line = VALID_LINE.replace("2.00", "free")
    (tmp_path / "in").mkdir()
    text = "\r\n".join(
        [
            exports.HEADER,
            VALID_LINE,
            VALID_LINE,
            "100,A",
            exports.HEADER,
            invalid_price_line,
        ]
    )
    (tmp_path / "in" / "week 1+2.csv").write_bytes(text.encode("utf-8-sig"))
    working = Table(spark, tmp_path / "working")
    quarantine = Table(spark, tmp_path / "quarantine")

    lines = exports.read_export_folder(spark, tmp_path / "in")
    loaded = exports.load_export_files(lines, working, quarantine)

    assert column(loaded, "file_name") == ["week 1+2.csv"] * 2
    assert len(set(column(loaded, "row_id"))) == 2
    assert rows(working.read()) == rows(loaded)
    rejected = rows(quarantine.read(), "reason", "line_text")
    assert rejected == [("MALFORMED", "100,A"), ("UNPARSABLE", invalid_price_line)]


def test_detects_duplicate_files_regardless_of_line_order(spark):
    lines = make_export_lines(
        spark,
        a=[VALID_LINE, "x"],
        b=["x", exports.HEADER, VALID_LINE],
        c=[VALID_LINE, VALID_LINE],
        d=[""],
    )
    assert rows(exports.find_duplicate_export_files(lines)) == [("b", "a", 2)]
