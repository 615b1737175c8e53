"""Dates, prices, names and CSV fields. The damaged values are made up for the tests."""

import csv
import itertools
import re
from datetime import date
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import functions as F

from tallyhouse.functions.csv_fields import field_text, split_fields, parse_value
from tallyhouse.functions.dates import (
    parse_hire_date,
    parse_sale_date,
    quarter_of_month,
)
from tallyhouse.functions.money import divide_to_cents, parse_price
from tallyhouse.functions.names import full_name, plain_form


def evaluate(spark, column_fn, inputs) -> dict:
    df = spark.createDataFrame(pa.table({"x": list(inputs)}))
    return dict(df.select("x", column_fn(F.col("x"))).collect())


def test_parse_sale_date(spark):
    invalid = [
        "2/29/2021",
        "2/29/1500",
        "13/1/2021",
        "2021-02-03",
        "5/3/23",
        "1/1/0999",
        "",
    ]
    invalid += ["1/1/2021 8:00", " 1/1/2021", "1/1/2021\n", "001/1/2021", None]
    expected = dict.fromkeys(invalid) | {
        "5/3/2023": date(2023, 5, 3),
        "05/03/2023": date(2023, 5, 3),
        "2/29/2020": date(2020, 2, 29),
        "10/10/1582": date(1582, 10, 10),
    }
    assert evaluate(spark, parse_sale_date, expected) == expected


def test_parse_hire_date(spark):
    invalid = [
        "Feb 30 2020",
        "Sept 1 2020",
        "May  5 2020",
        "May 5 20",
        "unknown",
        "",
        None,
    ]
    expected = dict.fromkeys(invalid) | {
        "Apr 09 2012": date(2012, 4, 9),
        "OCTOBER 1 1999": date(1999, 10, 1),
        "may 5 2020": date(2020, 5, 5),
    }
    assert evaluate(spark, parse_hire_date, expected) == expected


def test_quarter_of_month(spark):
    expected = {
        0: None,
        1: "Q1",
        3: "Q1",
        4: "Q2",
        9: "Q3",
        12: "Q4",
        13: None,
        None: None,
    }
    assert evaluate(spark, quarter_of_month, expected) == expected


def test_parse_price(spark):
    invalid = [
        "1,25",
        "$3.1",
        "+1",
        "1.",
        ".5",
        "1e2",
        "1.00001",
        "10000000000",
        " 1",
        "NA",
        "",
    ]
    valid = ["1.5", "1.5000", "-0.0001", "007", "9999999999.9999"]
    expected = dict.fromkeys(invalid) | {text: Decimal(text) for text in valid}
    assert evaluate(spark, parse_price, expected) == expected


def test_divide_to_cents_avoids_double_rounding(spark):
    cases = [
        ("20.0100", 2, "10.01"),
        ("-20.0100", 2, "-10.01"),
        ("49999.9999", 10_000_000, "0.00"),
        ("21474836469999785251.6353", 3, "7158278823333261750.55"),
    ]
    result_cols = [
        divide_to_cents(
            F.lit(amount).cast("decimal(38,4)"), F.lit(divisor).cast("bigint")
        )
        for amount, divisor, _ in cases
    ]
    assert list(spark.range(1).select(result_cols).first()) == [
        Decimal(case[2]) for case in cases
    ]


def test_full_name_keeps_separator_when_last_name_is_null(spark):
    expected = {"Okafor": "Ada Okafor", None: "Ada "}
    assert (
        evaluate(spark, lambda last_name: full_name(F.lit("Ada"), last_name), expected)
        == expected
    )


def test_plain_form_normalizes_names(spark):
    expected = {
        " CAFE\N{COMBINING ACUTE ACCENT}  Ltd": "caféltd",
        "a\tb": "a\tb",
        "": "",
    }
    assert evaluate(spark, plain_form, expected) == expected


def test_split_fields_on_all_short_lines(spark):
    valid_line_pattern = re.compile(r'(("([^"]|"")*"|[^",]*),)+')
    expected = {}
    for length in range(1, 9):
        for line in map("".join, itertools.product('a,"', repeat=length)):
            fields = [field or None for field in next(csv.reader([line]))]
            expected[line] = (
                fields if valid_line_pattern.fullmatch(line + ",") else None
            )
    actual = evaluate(
        spark, lambda line: F.transform(split_fields(line), field_text), expected
    )
    assert actual == expected


def test_split_fields_does_not_truncate_long_lines(spark):
    line = '"' + 'a""' * 100_000 + '"' + ",b" * 100_000
    assert (
        evaluate(spark, lambda text: F.size(split_fields(text)), [line])[line]
        == 100_001
    )


def test_parse_value_as_int(spark):
    expected = {"+7": 7, "-007": -7, "2147483647": 2**31 - 1}
    expected |= dict.fromkeys(["2147483648", "1.0", " 1", "1e2", "-", "ten"])
    assert evaluate(spark, lambda text: parse_value(text, "int"), expected) == expected
