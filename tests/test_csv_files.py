"""Reading delivered files. The damaged lines are made up for the tests."""

import gzip

import pytest
from pyspark.errors import PySparkException

from tallyhouse.errors import DataQualityError
from tallyhouse.sources.csv_files import (
    malformed_lines,
    parse_lines,
    read_roster,
    read_transactions,
)
from tallyhouse.sources.csv_lines import read_lines
from tests.support import HEADER, settings, format_rows, write_lines


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = [
        "" if line_no % 7 == 0 else f"line {line_no}" for line_no in range(1, 2001)
    ]
    path = write_lines(tmp_path / "100% a+b.csv", *lines)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        actual = read_lines(spark, path).collect()
    assert sorted(actual) == [
        ("100% a+b.csv", *line) for line in enumerate(lines, start=1)
    ]


def test_line_numbers_are_preserved_when_split_size_changes_before_collect(
    spark, tmp_path
):
    path = write_lines(tmp_path / "a.csv", *map(str, range(1, 2001)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_lines(spark, path)
    assert sorted(lines_df.collect()) == [("a.csv", n, str(n)) for n in range(1, 2001)]


def test_input_files_are_not_silently_skipped(spark, tmp_path):
    literal_path, hidden_path = (
        write_lines(tmp_path / name, "x") for name in ("c[1].csv", "_b.csv")
    )
    write_lines(tmp_path / "c1.csv", "not listed")
    assert format_rows(read_lines(spark, literal_path)) == ["c[1].csv 1 x"]
    for paths in ([literal_path, hidden_path], str(tmp_path), f"{tmp_path}/*.csv"):
        with pytest.raises(DataQualityError, match="_b.csv"):
            read_transactions(spark, paths)

    write_lines(tmp_path / "_inbox" / "a.csv", "x")
    assert format_rows(read_lines(spark, f"{tmp_path}/_inbox")) == ["a.csv 1 x"]


def test_reads_part_files_gzip_and_crlf_line_endings(spark, tmp_path):
    write_lines(tmp_path / "file_name=big.csv" / "part-2", "three")
    write_lines(tmp_path / "file_name=big.csv" / "part-1", "one", "two")
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress("one\r\n\r\nthree".encode("utf-8-sig"))
    )
    assert format_rows(read_lines(spark, str(tmp_path))) == [
        "big.csv 1 one",
        "big.csv 2 two",
        "big.csv 3 three",
        "packed.csv.gz 1 one",
        "packed.csv.gz 2 ",
        "packed.csv.gz 3 three",
    ]


def test_duplicate_file_names_raise_error(spark, tmp_path):
    paths = [
        write_lines(tmp_path / subdir / "a.csv", HEADER)
        for subdir in ("north", "south")
    ]
    with pytest.raises(PySparkException, match="Two input files are called a.csv"):
        read_lines(spark, paths)


def test_columns_are_matched_by_name(spark, tmp_path):
    write_lines(
        tmp_path / "a.csv", HEADER, '1,"1/2/2020","Acme, Inc.","Patch 2""",3,NA,"",9'
    )
    write_lines(
        tmp_path / "b.csv",
        "repID,memo,country,unitcost,qty,prod,cust,date,txnID",
        '9,ignored,,"NA","3","Patch 2""","Acme, Inc.",1/2/2020,1',
    )
    values = (1, "1/2/2020", "Acme, Inc.", 'Patch 2"', 3, None, None, 9)
    actual = (
        read_transactions(spark, f"{tmp_path}/*.csv").orderBy("file_name").collect()
    )
    assert actual == [(*values, "a.csv", 2), (*values, "b.csv", 2)]


def test_each_malformed_line_reports_its_first_parse_error(spark, tmp_path):
    valid_line = "1,1/2/2020,c,p,3,1.5,x,9"
    invalid_line = "1,never,,,,$1,,"
    write_lines(
        tmp_path / "a.csv",
        HEADER,
        valid_line,
        "",
        valid_line + ",",
        'x,"cut',
        HEADER,
        invalid_line,
    )
    write_lines(tmp_path / "b.csv", HEADER.replace("qty", "Qty"), valid_line)
    malformed_df = malformed_lines(parse_lines(read_lines(spark, str(tmp_path))))
    assert format_rows(malformed_df.drop("raw_line")) == [
        "a.csv 4 bad_shape",
        "a.csv 5 bad_shape",
        "a.csv 6 bad_number",
        "b.csv 2 bad_header",
    ]


ROSTER_HEADER = "repLN,repID,repFN,repTR,repPh,repCm,repHireDate,memo"


def test_roster_columns_are_matched_by_name(spark, tmp_path):
    path = write_lines(
        tmp_path / "r.csv", ROSTER_HEADER, '"Okafor ",1,Ada,NA,"ask\ndesk",0.1,"",x'
    )
    [rep] = read_roster(spark, path).collect()
    assert rep == (1, "Ada", "Okafor ", None, "ask\ndesk", 0.1, None)


def test_invalid_roster_raises_error(spark, tmp_path):
    with pytest.raises(DataQualityError, match="repCm"):
        read_roster(
            spark,
            write_lines(tmp_path / "a.csv", ROSTER_HEADER.replace("repCm", "rate")),
        )
    with pytest.raises(PySparkException, match="repID is no bigint: one"):
        read_roster(
            spark, write_lines(tmp_path / "b.csv", ROSTER_HEADER, "a,one,,,,,,")
        ).collect()
