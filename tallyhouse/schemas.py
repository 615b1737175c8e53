"""Table names, column types and keys shared by all jobs."""

from collections.abc import Collection
from dataclasses import dataclass

PRICE = "decimal(14,4)"
AMOUNT = "decimal(25,4)"
EXACT_MONEY = "decimal(38,4)"
CENTS = "decimal(38,2)"

# The default years covered by facts, reports and models.
REPORTING_YEARS = range(2020, 2024)

# The years to include, or None for all years with sales.
Years = Collection[int] | None

# A transaction id is unique only within its file, so the file is part of a sale's key.
SALE_KEY = ("file_name", "txn_id")

# Uniquely identifies a feed row and defines the sort order for "first" and "last".
FEED_ORDER = ("file_name", "line_no")

# Tables written by several jobs. A store has one of each, regardless of which job created it.
SALES = "sales"
LOADED_FILES = "loaded_files"
SKIPPED_FILES = "skipped_files"
MALFORMED_LINES = "malformed_lines"
REJECTED_ROWS = "rejected_rows"
SUPERSEDED_SALES = "superseded_sales"


@dataclass(frozen=True)
class CsvColumn:
    """A mapping from a source CSV header to its internal column name and type."""

    header: str
    name: str
    type: str = "string"


# The columns of a transaction file, in their usual order.
TRANSACTION_COLUMNS = (
    CsvColumn("txnID", "txn_id", "bigint"),
    CsvColumn("date", "date_text"),
    CsvColumn("cust", "cust"),
    CsvColumn("prod", "prod"),
    CsvColumn("qty", "qty", "int"),
    CsvColumn("unitcost", "unitcost"),
    CsvColumn("country", "country"),
    CsvColumn("repID", "rep_id", "bigint"),
)

# The columns of the sales rep roster, in their usual order.
ROSTER_COLUMNS = (
    CsvColumn("repID", "rep_id", "bigint"),
    CsvColumn("repFN", "rep_fn"),
    CsvColumn("repLN", "rep_ln"),
    CsvColumn("repTR", "rep_tr"),
    CsvColumn("repPh", "rep_ph"),
    CsvColumn("repCm", "rep_cm", "double"),
    CsvColumn("repHireDate", "rep_hire_date"),
)

# The columns of the country-to-region lookup file.
REGION_COLUMNS = (
    CsvColumn("country", "country"),
    CsvColumn("region_name", "region_name"),
)

# The required columns of a sale.
TRANSACTION_VALUES = tuple(column.name for column in TRANSACTION_COLUMNS)
