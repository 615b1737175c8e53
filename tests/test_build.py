"""End-to-end build tests on twelve sales with known results. Names and phone numbers are synthetic.

The sales include duplicate IDs across files, a customer in two countries, an unknown rep,
a tie for fifth place and a mean that falls exactly on a half-cent rounding boundary.
"""

import json
import shutil

import pytest
from pyspark.sql import DataFrame

from tallyhouse.cli import main
from tallyhouse.sources.csv_files import read_regions
from tests.support import HEADER, format_rows, write_lines

ROSTER = [
    '"repID","repFN","repLN","repTR","repPh","repCm","repHireDate"',
    '1,"Ada","Okafor","North","+1 555 0100",0.1,"Jan 05 2019"',
    '2,"Liam","O\'Neill","South","+1 555 0101",1.25,"Oct 15 2021"',
    '3,"Mei","Tanaka","North","+1 555 0102",0.9,"unknown"',
]
FILE_A = [
    '1,"1/1/2020","Zeta Clinic","Alpha",100,1.25,"USA",1',
    '2,"3/31/2020","Acme, Inc.","Beta",200,0.04,"Brazil",1',
    '3,"4/1/2021","Zeta Clinic","Gamma",10,39,"USA",2',
    '4,"12/31/2022","Nord AG","Alpha",300,1.25,"Germany",2',
    '5,"6/30/2023","Acme, Inc.","Delta",1,10.01,"Brazil",1',
    '6,"6/1/2023","Nord AG","Beta",250,0.04,"Germany",1',
]
FILE_B = [
    '1,"1/15/2020","Zeta Clinic","Alpha",100,1.25,"Canada",1',
    '2,"7/1/2023","Bay Health","Epsilon",7,1.43,"USA",2',
    '3,"9/30/2023","Nord AG","Alpha",40,1.25,"Germany",9',
    '4,"10/1/2023","Bay Health","Omega",50,2,"USA",2',
    '5,"2/28/2022","Acme, Inc.","Gamma",5,39,"Brazil",1',
    '6,"12/24/2023","Zeta Clinic","Alpha",20,1.25,"USA",2',
]


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> tuple[list[str], str]:
    input_dir = tmp_path_factory.mktemp("inputs")
    files = {"a.csv": FILE_A, "b.csv": FILE_B}
    txn_paths = [
        write_lines(input_dir / name, HEADER, *lines) for name, lines in files.items()
    ]
    return txn_paths, write_lines(input_dir / "reps.csv", *ROSTER)


@pytest.fixture(scope="module")
def regions(spark, tmp_path_factory) -> DataFrame:
    path = tmp_path_factory.mktemp("regions") / "regions.csv"
    return read_regions(
        spark, write_lines(path, "country,region_name", "Germany,Europe")
    )


def test_cli_build_keeps_file_order_and_rejects_invalid_rows(
    spark, inputs, store, tmp_path, capsys
):
    (path_a, path_b), roster_path = inputs
    invalid_path = write_lines(
        tmp_path / "c.csv",
        HEADER,
        '1,"2/30/2021","Nord AG","Alpha",1,1.25,"Germany",1',
        '2,"1/1/2021","Nord AG","Alpha",1,"","Germany",1',
        '3,"1/1/2021","Nord AG","Alpha",x,1.25,"Germany",1',
        '4,"1/1/2024","Nord AG","Alpha",1,1.30,"Germany",1',
    )
    command = [
        "build",
        store.path,
        "--transactions",
        path_b,
        path_a,
        invalid_path,
        "--roster",
        roster_path,
    ]
    assert main([*command, "--strict"]) == 1
    assert "bad_number" in capsys.readouterr().err
    assert store.snapshot().tables == []

    assert main([*command, "--keep-order", "--all-years"]) == 0
    assert "Zeta Clinic Canada" in format_rows(
        store.read("customers"), "customer_name", "country_name"
    )
    rejected_df = store.read("rejected_rows")
    assert format_rows(rejected_df, "line_no", "reason") == [
        "2 bad_date",
        "3 missing_value",
    ]
    assert format_rows(store.read("malformed_lines"), "line_position") == ["4"]
    alpha_df = store.read("products").filter("product_name = 'Alpha'")
    assert format_rows(alpha_df, "unit_cost") == ["0.0000", "1.2500", "1.3000"]
    assert format_rows(store.read("report_top_products"))[0] == "1 Alpha 701.30 561"


def test_every_input_file_is_loaded_or_reported_as_skipped(
    spark, inputs, store, tmp_path, capsys
):
    paths = [
        write_lines(tmp_path / name, HEADER, FILE_A[0])
        for name in ("_b.csv", "c[1].csv")
    ]
    command = ["build", store.path, "--transactions", *paths, "--roster", inputs[1]]
    assert main([*command, "--strict"]) == 1
    assert "_b.csv" in capsys.readouterr().err

    assert main(command) == 0
    assert "_b.csv" in capsys.readouterr().err
    assert format_rows(store.read("sales"), "file_name") == ["c[1].csv"]
    assert format_rows(store.read("skipped_files")) == [f"file:{paths[0]}"]

    write_lines(tmp_path / "in" / "c[1].csv", HEADER, FILE_A[0])
    write_lines(tmp_path / "in" / "d.csv", HEADER, FILE_A[0], FILE_B[3])
    assert main(["watch", store.path, "--inbox", str(tmp_path / "in")]) == 0
    assert format_rows(store.read("report_top_products")) == [
        "1 Alpha 250.00 200",
        "2 Omega 100.00 50",
    ]
