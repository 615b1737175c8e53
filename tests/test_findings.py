"""Tests for the data quality checks on dates, senders and reps, with hand-computed results.

The malformed values are synthetic.
"""

from datetime import date, datetime, timedelta

from tallyhouse.quality import audit, deliveries, repairs
from tests.support import make_feed_df, make_sales_df, make_table_df, format_rows


def test_sales_are_validated_against_roster_as_of_sale_date(spark):
    hire_fields = {"rep_hire_date": "Jun 01 2021"}
    roster_df = make_table_df(
        spark, "rep_feed", *({"rep_id": n} | hire_fields for n in (1, 2, 4))
    )
    changes = [
        (1, "put", date(2021, 1, 1), hire_fields),
        (2, "put", date(2021, 1, 1), {"rep_hire_date": "Jan 01 2020"}),
        (3, "put", date(2021, 3, 1), hire_fields),
        (4, "leave", date(2021, 7, 1), {}),
    ]
    updates = (
        {
            "update_id": rep_id,
            "rep_id": rep_id,
            "kind": kind,
            "effective_on": effective_on,
        }
        | fields
        for rep_id, kind, effective_on, fields in changes
    )
    sale_dates = ("2/1/2021", "5/31/2021", "6/1/2021", "7/1/2021")
    sales_df = make_sales_df(
        spark,
        *({"rep_id": n, "date_text": d} for n in (1, 2, 3, 4) for d in sale_dates),
    )
    result_df = audit.find_off_roster_sales(
        sales_df, roster_df, make_table_df(spark, "rep_updates", *updates)
    )
    assert format_rows(result_df, "rep_id", "problem", "n_sales", "last_date") == [
        "1 before_hiring 2 2021-05-31",
        "3 before_hiring 1 2021-05-31",
        "3 not_on_roster 1 2021-02-01",
        "4 after_leaving 1 2021-07-01",
        "4 before_hiring 2 2021-05-31",
    ]


def test_distinguishes_late_arriving_sales_from_mistyped_years(spark):
    received_at = datetime(2020, 1, 10)
    late_date = f"{received_at - timedelta(days=800):%m/%d/%Y}"
    sale_dates = [
        "1/5/2020",
        "1/10/2018",
        late_date,
        "1/5/2010",
        "1/5/2030",
        "12/30/2020",
        "1/5/1987",
    ]
    files_df = make_table_df(
        spark, "txn_files", {"file_name": "a.csv", "received_at": received_at}
    )
    result_df = repairs.find_mistyped_years(
        make_feed_df(spark, *({"date_text": d} for d in sale_dates)), files_df
    )
    assert format_rows(result_df, "txn_date", "finding", "likely_date") == [
        "1987-01-05 unexplained None",
        "2010-01-05 mistyped_year 2020-01-05",
        "2017-11-01 late None",
        "2020-12-30 mistyped_year 2019-12-30",
        "2030-01-05 mistyped_year 2020-01-05",
    ]


def test_suggests_repairs_only_for_values_with_a_single_format_error(spark):
    dates = [
        "2021-03-04",
        "3/4/2021 9:05",
        "3/4/21",
        "25/3/2021",
        "3/4/2021",
        "2/30/2021",
        "soon",
    ]
    prices = ["$3.1", "1,25", "1,250", "$1,25", None]
    rows = [
        *({"date_text": text} for text in dates),
        *({"unitcost": text} for text in prices),
    ]
    assert format_rows(
        repairs.suggested_repairs(make_feed_df(spark, *rows)),
        "slip",
        "sent",
        "suggested",
    ) == [
        "currency_sign $3.1 3.1",
        "day_first 25/3/2021 3/25/2021",
        "decimal_comma 1,25 1.25",
        "iso_order 2021-03-04 03/04/2021",
        "time_of_day 3/4/2021 9:05 3/4/2021",
        "two_digit_year 3/4/21 3/4/2021",
    ]


def test_scorecard_counts_each_row_under_its_first_validation_error(spark):
    invalid_rows = [
        {"date_text": "x", "qty": None},
        {"cust": None},
        {"unitcost": "x"},
        {"txn_id": 1},
    ]
    other_file_rows = [
        {"file_name": name} for name in ("b.csv", "b.csv", "b.csv", "unlisted.csv")
    ]
    registered_files = (
        {"file_name": name, "sender": "North", "received_at": datetime(2021, 2, day)}
        for name, day in (("a.csv", 1), ("b.csv", 28), ("never.csv", 2))
    )
    feed_df = make_feed_df(spark, {}, *invalid_rows, *other_file_rows)
    files_df = make_table_df(spark, "txn_files", *registered_files)
    assert format_rows(deliveries.build_sender_scorecard(feed_df, files_df)) == [
        "None None None 1 1 0 0 0 0 0.0",
        "North 2021 2 2 8 1 1 1 1 0.5",
    ]
