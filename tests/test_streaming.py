"""Test streaming queries with a restart after each input batch and with injected failures."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.cli import main
from tallyhouse.plans.facts import read_labelled_product_facts
from tallyhouse.sources.scratch import materialize, get_checkpoint_folder
from tallyhouse.sources.store import Draft
from tallyhouse.streaming import corrections, customers, totals
from tests.support import (
    HEADER,
    DEFAULT_SALE,
    make_feed_df,
    make_table_df,
    format_rows,
    write_lines,
)


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a helper that appends rows to the inbox and runs a stream until it processes them."""

    def write_and_run_stream(start, df) -> None:
        inbox = str(tmp_path / "inbox")
        df.write.mode("append").parquet(inbox)
        start(
            spark.readStream.schema(df.schema).parquet(inbox), store
        ).awaitTermination()

    return write_and_run_stream


def test_csv_files_are_deduplicated_by_name_across_folders(spark, store, tmp_path):
    sale_line = "1,1/2/2020,Zeta Clinic,Alpha,3,1.5,Norland,9"
    watch_args = ["watch", store.path, "--inbox", str(tmp_path / "in")]
    write_lines(tmp_path / "in" / "b.csv", HEADER, sale_line, sale_line, sale_line[:9])
    main(watch_args)
    write_lines(tmp_path / "in" / "a.csv", HEADER, sale_line)
    write_lines(tmp_path / "in" / "again" / "b.csv", HEADER, sale_line)
    main(watch_args)
    sales_df = store.read("sales")
    assert format_rows(sales_df, "file_name", "amount") == [
        "a.csv 4.5000",
        "b.csv 4.5000",
    ]
    assert format_rows(store.read("rejected_rows"), "line_no", "reason") == [
        "3 duplicate_key"
    ]
    assert format_rows(store.read("malformed_lines"), "line_position", "reason") == [
        "4 bad_shape"
    ]


def test_paths_with_special_characters_are_loaded_or_reported(
    spark, store, tmp_path, capsys
):
    inbox = tmp_path / "in{box}"
    for name in ("_b.csv", "c[1].csv"):
        write_lines(
            inbox / "north" / name,
            HEADER,
            "1,1/2/2020,Zeta Clinic,Alpha,3,1.5,Norland,9",
        )
    write_lines(inbox / "_SUCCESS")
    main(["watch", store.path, "--inbox", str(inbox)])
    assert format_rows(store.read("sales"), "file_name") == ["c[1].csv"]
    assert format_rows(store.read("skipped_files")) == [f"file:{inbox}/north/_b.csv"]
    assert "_b.csv" in capsys.readouterr().err


@pytest.mark.parametrize(
    "start, read",
    [
        (
            totals.track_sliding_revenue,
            lambda snapshot: snapshot.read(totals.SLIDING_REVENUE),
        ),
        (customers.track_buying_spells, customers.BUYING_SPELLS.read),
        (customers.register_customers, customers.CUSTOMER_REGISTER.read),
    ],
)
def test_file_redelivery_is_idempotent(spark, store, deliver, start, read):
    deliver(start, make_feed_df(spark, {}, {"line_no": 63}, {"line_no": -1}))
    initial_rows = format_rows(read(store.snapshot()))
    deliver(start, make_feed_df(spark, {}, {"line_no": 63}, {"line_no": -1}))
    assert format_rows(read(store.snapshot())) == initial_rows != []


def test_late_sale_updates_its_month_using_stored_country(spark, store, deliver):
    sub_cent_sale = {"unitcost": "0.004"}
    deliver(
        totals.track_product_facts,
        make_feed_df(spark, sub_cent_sale, {"date_text": "1/1/2031"}),
    )
    deliver(
        totals.track_product_facts,
        make_feed_df(spark, sub_cent_sale | {"file_name": "b", "country": "X"}),
    )
    facts_df = read_labelled_product_facts(store.snapshot())
    assert format_rows(facts_df, "country_name", "month", "total_revenue") == [
        "Norland 1 0.01"
    ]


@pytest.mark.parametrize("is_published", [False, True])
def test_interrupted_batch_is_applied_exactly_once(
    spark, store, deliver, monkeypatch, is_published
):
    original_publish = Draft.publish

    def fail_on_publish(draft):
        if is_published:
            original_publish(draft)
        raise OSError("a failure made up for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Draft, "publish", fail_on_publish)
        deliver(
            totals.track_sliding_revenue,
            make_feed_df(spark, {"date_text": "1/17/2021"}),
        )
    monday_sale = {"file_name": "b.csv", "date_text": "1/18/2021"}
    deliver(totals.track_sliding_revenue, make_feed_df(spark, monday_sale))
    assert format_rows(
        store.read(totals.SLIDING_REVENUE), "period_start", "n_sales"
    ) == [
        "2020-12-21 1",
        "2020-12-28 2",
        "2021-01-04 2",
        "2021-01-11 2",
        "2021-01-18 1",
    ]


def test_customer_ids_are_stable_when_rows_arrive_out_of_order(spark, store, deliver):
    deliver(
        customers.register_customers,
        make_feed_df(spark, {"cust": "z", "file_name": "b.csv"}),
    )
    earlier_df = make_feed_df(
        spark, {"cust": "y"}, {"cust": "z", "country": "Sudland"}, {"country": None}
    )
    deliver(customers.register_customers, earlier_df)
    customers_df = customers.CUSTOMER_REGISTER.read(store.snapshot())
    assert format_rows(
        customers_df, "customer_id", "customer_name", "country_name", "n_rows"
    ) == [
        "1 z Sudland 2",
        "2 y Norland 1",
    ]


def test_batch_cleans_up_only_its_own_checkpoint_files(spark, deliver):
    unrelated_df = materialize(spark.range(3))
    files_before = set(Path(get_checkpoint_folder(spark)).rglob("part-*"))
    for name in ("a.csv", "b.csv"):
        deliver(customers.register_customers, make_feed_df(spark, {"file_name": name}))
    assert (
        set(Path(get_checkpoint_folder(spark)).rglob("part-*")) == files_before
        and unrelated_df.count() == 3
    )


def test_late_sale_merges_adjacent_buying_spells(spark, store, deliver):
    def ingest_and_read_spells(file_name: str, *sale_dates: str) -> list[str]:
        rows = (
            {"file_name": file_name, "date_text": sale_date} for sale_date in sale_dates
        )
        deliver(customers.track_buying_spells, make_feed_df(spark, *rows))
        spells_df = customers.BUYING_SPELLS.read(store.snapshot())
        return format_rows(spells_df, "first_date", "last_date", "n_sales")

    assert len(ingest_and_read_spells("a.csv", "1/1/2021", "3/2/2021", "4/2/2021")) == 3
    expected = ["2021-01-01 2021-03-02 3", "2021-04-02 2021-04-02 1"]
    assert ingest_and_read_spells("b.csv", "1/31/2021") == expected
    assert ingest_and_read_spells("c.csv", "1/2/2021", "3/3/2021") == [
        "2021-01-01 2021-04-02 6"
    ]


def test_handles_duplicate_and_out_of_order_corrections_across_batches(
    spark, store, deliver
):
    def make_correction(correction_id: int, kind: str) -> dict:
        metadata = {
            "correction_id": correction_id,
            "issued_at": datetime(2024, 1, correction_id),
            "kind": kind,
        }
        return {**DEFAULT_SALE, "txn_id": 1, **metadata}

    first_batch = [make_correction(2, "void"), make_correction(3, "note")]
    for batch in (first_batch, [*first_batch, make_correction(1, "put")]):
        deliver(
            corrections.track_corrections,
            make_table_df(spark, "txn_corrections", *batch),
        )
    latest_df = corrections.LATEST_CORRECTIONS.read(store.snapshot())
    assert format_rows(latest_df, "correction_id", "kind", "qty", "n_corrections") == [
        "2 void None 2"
    ]
    assert format_rows(store.read("unusable_corrections"), "correction_id") == ["3"]
