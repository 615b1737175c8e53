"""Small feed tables covering edge cases: ties, duplicates, boundary values and malformed text.

All names, numbers and malformed lines are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT, LONG = pa.string(), pa.int64()
_SALE_SCHEMA = {
    "txn_id": LONG,
    "date_text": TEXT,
    "cust": TEXT,
    "prod": TEXT,
    "qty": pa.int32(),
    "unitcost": TEXT,
    "country": TEXT,
    "rep_id": LONG,
}
_REP_SCHEMA = {
    "rep_id": LONG,
    "rep_fn": TEXT,
    "rep_ln": TEXT,
    "rep_tr": TEXT,
    "rep_ph": TEXT,
    "rep_cm": pa.float64(),
    "rep_hire_date": TEXT,
}
_CORRECTION_SCHEMA = {
    "correction_id": LONG,
    "issued_at": pa.timestamp("us"),
    "kind": TEXT,
}
_UPDATE = {"update_id": LONG, "effective_on": pa.date32(), "kind": TEXT}
SCHEMAS = {
    "txn_feed": pa.schema({**_SALE_SCHEMA, "file_name": TEXT, "line_no": LONG}),
    "txn_csv_lines": pa.schema({"file_name": TEXT, "line_no": LONG, "raw_line": TEXT}),
    "txn_files": pa.schema(
        {"file_name": TEXT, "sender": TEXT, "received_at": pa.timestamp("us")}
    ),
    "txn_corrections": pa.schema(
        {**_CORRECTION_SCHEMA, "file_name": TEXT, **_SALE_SCHEMA}
    ),
    "rep_feed": pa.schema(_REP_SCHEMA),
    "rep_updates": pa.schema({**_UPDATE, **_REP_SCHEMA}),
    "country_regions": pa.schema({"country": TEXT, "region_name": TEXT}),
}

EDGE_CASE_NAMES = [
    "",
    " ",
    "NA",
    "null",
    "alpha",
    "Alpha ",
    "Café",
    "Cafe\u0301",
    "O'Neill",
    "a,b",
    *(
        '"',
        '""',
        'say "hi"',
        "back\\",
        "#hash",
        "two\nlines",
        "cr\rlf\r\n",
        "nul\0",
        "\ttab",
    ),
    "\ufeffmark",
    "\uffee",
    "\U0001f48a",
    "long " * 300,
]
EDGE_CASE_DATES = [
    "2/29/2020",
    "2/29/2021",
    "02/03/2021",
    "13/1/2021",
    "0/1/2021",
    "1/0/2021",
    "4/31/2022",
    "2021-02-03",
    "5/3/23",
    "1/1/2021 ",
    " 1/1/2021",
    "1/1/2021\n",
    "1/1/02021",
    "",
    "NA",
    "\u0661/1/2021",
    "1/1/1000",
    "1/1/0999",
    "10/10/1582",
    "2/29/1500",
    "12/31/9999",
    "12/31/2019",
    "1/1/2020",
    "12/31/2023",
    "1/1/2024",
]
EDGE_CASE_PRICES = [
    "",
    "NA",
    "na",
    "0",
    "-0",
    "-1.5",
    "+1",
    "1.",
    ".5",
    "1e2",
    "1,25",
    " 1",
    "1\n",
    "NaN",
    "0.0049",
    "0.0050",
    "1.00001",
    "0000000001.5",
    "9999999999.9999",
    "10000000000",
]
EDGE_CASE_NUMBERS = [
    "+7",
    "-0",
    "007",
    "1.0",
    " 1",
    "1e2",
    "ten",
    "2147483648",
    "9223372036854775808",
]
HIRE_DATES = [
    "Apr 09 2012",
    "MARCH 31 2021",
    "apr 1 2021",
    "Feb 29 2020",
    "Feb 29 2021",
    "Sept 1 2020",
    "May 5 0999",
    "May  5 2020",
    "Jan 5 2020\n",
    "dec 31 2030",
    "",
    None,
]
RATES = [0.1, 0.1, 1.23456, 0.0, 100.0, 100.1, -1.0, float("nan"), 1e300, None]
REGIONS = {"Norland": "Rim", "": "Rim", "Sudland": None, "Farland": "Sea"}
FILE_NAMES = [
    "",
    "Txn 100%+[1].csv",
    "_hidden.csv.gz",
    "txn-2021.csv",
    "txn-2022",
    "txn-20220101.csv",
    "txn-2023.csv",
    "txn-2024:é=%41.csv",
]
HEADER_NAMES = ["txnID", "date", "cust", "prod", "qty", "unitcost", "country", "repID"]


def _generate_sale(rng: random.Random, oddness: float = 0.04) -> dict:
    def choose_value(default, edge_cases):
        return rng.choice([*edge_cases, None]) if rng.random() < oddness else default

    day = date(rng.randint(2020, 2023), 1, 1) + timedelta(
        rng.choice([0, 1, 31, 62, 90, 91, 200])
    )
    use_hot_key = rng.random() < 1 / 3
    return {
        "txn_id": choose_value(rng.randint(1, 1500), [0, -1, 2**63 - 1, -(2**63)]),
        "date_text": choose_value(f"{day.month}/{day.day}/{day.year}", EDGE_CASE_DATES),
        "cust": choose_value(
            "Busy Ltd" if use_hot_key else f"Clinic {rng.randint(1, 25) ** 3}",
            EDGE_CASE_NAMES,
        ),
        "prod": choose_value(f"Remedy {int(rng.expovariate(0.2))}", EDGE_CASE_NAMES),
        "qty": choose_value(
            rng.choice([-2, -1, 1, 1, 2, 3, 5, 40]), [0, 2**31 - 1, -(2**31)]
        ),
        "unitcost": choose_value(
            rng.choice(["1.5", "1.5000", "0.005", "2.3333"]), EDGE_CASE_PRICES
        ),
        "country": choose_value(
            rng.choice(["Norland", "Sudland", "Ostland"]), EDGE_CASE_NAMES
        ),
        "rep_id": choose_value(
            1 if use_hot_key else rng.randint(1, 14), [0, -5, 2**63 - 1]
        ),
    }


def _generate_transactions(rng: random.Random) -> list[dict]:
    clean_file, *other_files = FILE_NAMES
    files = {
        clean_file: [
            {**_generate_sale(rng, oddness=0), "txn_id": txn_id} for txn_id in range(30)
        ]
    }
    files |= {name: [_generate_sale(rng) for _ in range(400)] for name in other_files}
    files[other_files[1]] += [{**_generate_sale(rng), "txn_id": 7} for _ in range(200)]
    files[other_files[2]] += files[other_files[2]][:20]
    files[clean_file][0] |= {
        "qty": 2**31 - 1,
        "unitcost": "9999999999.9999",
        "country": "Richland",
    }
    for index, name in enumerate(EDGE_CASE_NAMES):
        overrides = {
            "txn_id": 2000 + index,
            "cust": name + "!",
            "rep_id": 50 + index // 2,
        }
        files[other_files[3]].append(
            {**_generate_sale(rng, oddness=0), **overrides, "prod": name}
        )
    files["whole copy"] = files[clean_file][::-1]
    files["half copy"] = files[clean_file][:5] + [
        _generate_sale(rng, oddness=0) for _ in range(5)
    ]
    files["less than half"] = files[clean_file][5:9] + [
        _generate_sale(rng, oddness=0) for _ in range(5)
    ]
    return [
        {**sale, "file_name": name, "line_no": 3 * line_index - 4}
        for name, sales in files.items()
        for line_index, sale in enumerate(sales)
    ]


def _generate_csv_line(rng: random.Random, header: list[str]) -> str:
    values = dict(zip(HEADER_NAMES, _generate_sale(rng).values()))
    if rng.random() < 0.1:
        values[rng.choice(["txnID", "qty", "repID"])] = rng.choice(EDGE_CASE_NUMBERS)
    fields = []
    for name in header:
        text = rng.choice(["", "NA"]) if values.get(name) is None else str(values[name])
        text = text.replace("\n", "").replace("\r", "")
        should_quote = '"' in text or "," in text or rng.random() < 0.5
        fields.append('"' + text.replace('"', '""') + '"' if should_quote else text)
    line = ",".join(fields)
    offset = rng.randrange(len(line))
    malformed_lines = [
        "",
        " ",
        ",".join(header),
        line[:offset],
        line + ",",
        f'{line[:offset]}"{line[offset:]}',
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.15 else line


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    headers = [
        HEADER_NAMES,
        HEADER_NAMES[::-1],
        ["memo", *HEADER_NAMES, "memo", ""],
        [*HEADER_NAMES, "qty"],
        HEADER_NAMES[1:-1],
        ['"txnID', *HEADER_NAMES[1:]],
        ["\ufefftxnID", *HEADER_NAMES[1:]],
        rng.sample(HEADER_NAMES, len(HEADER_NAMES)),
    ]
    files = {
        name: [",".join(header), *(_generate_csv_line(rng, header) for _ in range(150))]
        for name, header in zip(FILE_NAMES, headers)
    }
    files["only a header"] = files[FILE_NAMES[0]][:1]
    files["blank header"] = ["", *files[FILE_NAMES[0]][:3]]
    return [
        {
            "file_name": name,
            "line_no": 5 + line_index * (1 + file_index % 2),
            "raw_line": line,
        }
        for file_index, (name, lines) in enumerate(files.items())
        for line_index, line in enumerate(lines)
    ]


def _generate_rep(rng: random.Random, rep_id: int | None) -> dict:
    return {
        "rep_id": rep_id,
        "rep_fn": rng.choice(["Ada", "Ada", "NA", "", None]),
        "rep_ln": rng.choice(["O'Neill", "O'Neill ", None]),
        "rep_tr": rng.choice(["North", "North", "north", None]),
        "rep_ph": rng.choice([*EDGE_CASE_NAMES, None]),
        "rep_cm": rng.choice(RATES),
        "rep_hire_date": rng.choice(HIRE_DATES),
    }


def _generate_corrections(rng: random.Random, transactions: list[dict]) -> list[dict]:
    targets = [*rng.sample(transactions, 80), {"file_name": None, "txn_id": 1}]
    targets += [{"file_name": "unknown.csv", "txn_id": txn_id} for txn_id in range(10)]
    corrections = [
        {
            **_generate_sale(rng),
            "file_name": target["file_name"],
            "txn_id": target["txn_id"],
            "correction_id": correction_id,
            "issued_at": datetime(2024, 1, 1, microsecond=rng.randint(0, 2)),
            "kind": rng.choice(["put", "put", "put", "void", "void", "PUT", None]),
        }
        for correction_id, target in enumerate(rng.choices(targets, k=250))
    ]
    return corrections + rng.choices(corrections, k=40)


def _generate_updates(rng: random.Random) -> list[dict]:
    effective_dates = [
        date(year, month, 1) for year in range(2020, 2024) for month in (1, 4)
    ]
    updates = [
        {
            **_generate_rep(rng, rng.choice([*range(2, 14), None])),
            "update_id": update_id,
            "effective_on": rng.choice([*effective_dates, date.min, date.max, None]),
            "kind": rng.choice(["put", "put", "put", "leave", "note", None]),
        }
        for update_id in range(120)
    ]
    return updates + rng.choices(updates, k=20)


def write_edge_case_feeds(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    transactions = _generate_transactions(rng)
    arrival_times = [
        datetime(2021, 1, 31, 23, 59, 59),
        datetime(2022, 2, 1),
        datetime(1969, 12, 31, 12),
    ]
    tables = {
        "txn_feed": transactions,
        "txn_csv_lines": _generate_csv_lines(rng),
        "txn_files": [
            {
                "file_name": name,
                "sender": rng.choice(["a", "A", None]),
                "received_at": received_at,
            }
            for name, received_at in zip(
                ["lost", "blank", *FILE_NAMES[1:]], [None, *arrival_times] * 3
            )
        ],
        "txn_corrections": _generate_corrections(rng, transactions),
        "rep_feed": [_generate_rep(rng, rep_id) for rep_id in [-5, *range(1, 12), 99]],
        "rep_updates": _generate_updates(rng),
        "country_regions": [
            {"country": country, "region_name": region}
            for country, region in REGIONS.items()
        ],
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rng.sample(rows, len(rows)), SCHEMAS[name])
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_empty_feeds(output_dir: Path) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)
