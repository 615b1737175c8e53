"""Test incremental maintenance of the warehouse after its initial build."""

import shutil
from datetime import datetime

import pytest

from tallyhouse.plans import closing
from tallyhouse.plans.quarantine import replay_rejects
from tests.support import DEFAULT_SALE, make_feed_df, make_table_df, format_rows

FIRST_BATCH = [
    {"txn_id": 1, "unitcost": "0.004"},
    {"txn_id": 2, "cust": "Nord AG", "country": "Sudland", "prod": "Beta", "rep_id": 2},
    {"txn_id": 3, "date_text": "7/1/2023", "rep_id": 404},
    {"txn_id": 4, "date_text": "2021-05-06", "unitcost": "$7"},
]
SECOND_BATCH = [
    {"file_name": "b.csv", "txn_id": 1, "unitcost": "0.004", "country": "Estland"},
    {
        "file_name": "b.csv",
        "txn_id": 2,
        "cust": "Bay Health",
        "country": "Estland",
        "prod": "Eta",
    },
    {"file_name": "b.csv", "txn_id": 3, "date_text": "1/1/2020"},
]
NEW_CUSTOMER_SALE = {"txn_id": 9, "cust": "Bay Health", "country": "Westland", "qty": 5}
MOVED_SALE = FIRST_BATCH[1] | {"date_text": "3/3/2022", "qty": -(2**31)}


def make_roster_df(spark):
    return make_table_df(
        spark, "rep_feed", {"rep_id": 1, "rep_ln": "Okafor"}, {"rep_id": 2}
    )


def make_corrections_df(spark, *corrections: tuple[int, str, dict]):
    rows = (
        DEFAULT_SALE
        | overrides
        | {"kind": kind, "correction_id": n, "issued_at": datetime(2024, n, 1)}
        for n, kind, overrides in corrections
    )
    return make_table_df(spark, "txn_corrections", *rows)


def make_default_corrections_df(spark):
    voids = [(3, "void", FIRST_BATCH[2]), (4, "void", SECOND_BATCH[2])]
    return make_corrections_df(
        spark, (1, "put", MOVED_SALE), (2, "put", NEW_CUSTOMER_SALE), *voids
    )


def test_closed_months_are_immutable(spark):
    feed_df = make_feed_df(spark, {}, {}, {"file_name": "unlisted.csv"})
    file_record = {"file_name": "a.csv", "received_at": datetime(2024, 2, 9)}
    files_df = make_table_df(spark, "txn_files", file_record)
    moved_sale = {"txn_id": 1, "qty": 3, "date_text": "6/1/2021"}
    corrections_df = make_corrections_df(
        spark,
        (1, "void", {"txn_id": 2}),
        *[(3, "put", moved_sale)] * 2,
        (4, "put", moved_sale)
    )
    assert format_rows(
        closing.build_close_ledger(feed_df, files_df, corrections_df)
    ) == [
        "2021-01-01 2021-01-01 1 1 10.0000 10.0000",
        "2021-01-01 2024-02-01 1 1 10.0000 20.0000",
        "2021-01-01 2024-03-01 -1 -1 -10.0000 10.0000",
        "2021-06-01 2024-03-01 1 3 30.0000 30.0000",
    ]
