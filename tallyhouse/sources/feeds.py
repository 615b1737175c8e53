"""Access to the raw feeds, landed as Parquet tables in one folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import (
    REGION_COLUMNS,
    ROSTER_COLUMNS,
    TRANSACTION_COLUMNS,
    CsvColumn,
)
from tallyhouse.sources.csv_files import (
    parse_lines,
    read_regions,
    read_roster,
    get_valid_records,
)
from tallyhouse.sources.csv_lines import read_lines

# Feed rows are about 15x larger in memory than in Parquet, so sorting a split of Spark's default
# 128 MB spills to disk.
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
SPLIT_SIZE = "32m"


def use_small_splits(spark: SparkSession) -> None:
    """Set the input split size to `SPLIT_SIZE` unless the session already configures one."""
    if spark.conf.get(_SPLIT_SETTING, None) is None:
        spark.conf.set(_SPLIT_SETTING, SPLIT_SIZE)


def _to_ddl_schema(columns: tuple[CsvColumn, ...]) -> str:
    return ", ".join(f"{column.name} {column.type}" for column in columns)


class Feeds:
    """Reads `<folder>/<table>.parquet` with explicit schemas to avoid schema inference jobs.

    Sets `spark.sql.files.maxPartitionBytes` to `SPLIT_SIZE` unless it is already configured.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        use_small_splits(spark)

    def _path(self, table: str) -> str:
        return f"{self._folder}/{table}.parquet"

    def _read(self, table: str, *schema: str) -> DataFrame:
        return self._spark.read.schema(", ".join(schema)).parquet(self._path(table))

    def land(
        self,
        transaction_paths: Sequence[str],
        roster_path: str,
        regions_path: str | None = None,
    ) -> None:
        """Ingest CSV files into the feed tables. Fails if the tables already exist."""
        read_lines(self._spark, transaction_paths).write.parquet(
            self._path("txn_csv_lines")
        )
        get_valid_records(parse_lines(self.csv_lines())).write.parquet(
            self._path("txn_feed")
        )
        read_roster(self._spark, roster_path).write.parquet(self._path("rep_feed"))
        if regions_path:
            read_regions(self._spark, regions_path).write.parquet(
                self._path("country_regions")
            )

    def transactions(self) -> DataFrame:
        """Read the rows of all depot files, parsed into columns but not yet validated."""
        return self._read(
            "txn_feed",
            _to_ddl_schema(TRANSACTION_COLUMNS),
            "file_name string, line_no bigint",
        )

    def csv_lines(self) -> DataFrame:
        """Read the raw text lines of agency files, including headers."""
        return self._read(
            "txn_csv_lines", "file_name string, line_no bigint, raw_line string"
        )

    def file_register(self) -> DataFrame:
        """Read the list of expected depot files and their arrival times."""
        return self._read(
            "txn_files", "file_name string, sender string, received_at timestamp_ntz"
        )

    def corrections(self) -> DataFrame:
        """Read transaction corrections: a `put` upserts a full row, a `void` cancels one."""
        return self._read(
            "txn_corrections",
            "correction_id bigint, issued_at timestamp_ntz, kind string, file_name string",
            _to_ddl_schema(TRANSACTION_COLUMNS),
        )

    def roster(self) -> DataFrame:
        """Read the initial sales rep roster, before any updates."""
        return self._read("rep_feed", _to_ddl_schema(ROSTER_COLUMNS))

    def roster_updates(self) -> DataFrame:
        """Read dated roster changes: a `put` upserts a rep's full row, a `leave` deletes it."""
        return self._read(
            "rep_updates",
            "update_id bigint, effective_on date, kind string",
            _to_ddl_schema(ROSTER_COLUMNS),
        )

    def regions(self) -> DataFrame:
        """Read the country-to-region mapping."""
        return self._read("country_regions", _to_ddl_schema(REGION_COLUMNS))
