"""Build, load, inspect and export a sales warehouse."""

import argparse
import json
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from tallyhouse.catalog import named_queries
from tallyhouse.errors import ConcurrentWriteError, DataQualityError, MissingTableError
from tallyhouse.plans import build, corrections, exports, quarantine, shards, syncing
from tallyhouse.schemas import REPORTING_YEARS, SKIPPED_FILES
from tallyhouse.session import get_session
from tallyhouse.sources.csv_files import read_regions
from tallyhouse.sources.database import DEFAULT_BATCH_SIZE, Database
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.store import Snapshot, Store
from tallyhouse.streaming.ingest import ingest_csv_files


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build every table and report from CSV files, replacing the earlier build."""
    options = build.BuildOptions(
        years=None if args.all_years else range(args.years[0], args.years[1] + 1),
        strict=args.strict,
        file_order=[
            path.rpartition("/")[2] for path in args.transactions if args.keep_order
        ],
    )
    regions = read_regions(spark, args.regions) if args.regions else None
    built = build.build_warehouse(
        spark, args.transactions, args.roster, args.store, regions, options
    )
    print(f"Published version {built.version}: {', '.join(built.tables)}")
    _warn_of_skipped_files(built, args.rows)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the transaction files that land in a folder, each exactly once."""
    store = Store(spark, args.store)
    ingest_csv_files(store, args.inbox, args.every).awaitTermination()
    _warn_of_skipped_files(store.snapshot(), args.rows)


def _warn_of_skipped_files(tables: Snapshot, rows: int) -> None:
    if SKIPPED_FILES in tables.tables:
        for [path] in tables.read(SKIPPED_FILES).take(rows):
            print(
                f"tallyhouse: not read, as its name is hidden: {path}", file=sys.stderr
            )


def _correct(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a log of corrections to the stored sales, facts and reports."""
    corrections.apply_corrections(
        Store(spark, args.store), spark.read.parquet(args.log)
    )


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair the rejected rows, and load those that are then valid and whose key is free."""
    quarantine.replay_rejects(Store(spark, args.store)).groupBy(
        "outcome"
    ).count().show()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files of a table that is split by year."""
    files = shards.compact(Store(spark, args.store), args.table)
    files.orderBy("year").show(args.rows)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the star schema to a relational database and verify what arrived."""
    tables = Store(spark, args.store).snapshot()
    exports.export_star_schema(tables, _database_from_args(args), args.batch_size)


def _sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the star schema current, with keys, in a relational database; send only changes."""
    tables = Store(spark, args.store).snapshot()
    sent = syncing.sync_star_schema(tables, _database_from_args(args), args.batch_size)
    sent.orderBy("table_name", "year").show(args.rows)


def _database_from_args(args: argparse.Namespace) -> Database:
    return Database(
        args.url, json.loads(args.properties.read_text()) if args.properties else {}
    )


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the first rows of a stored table, or without one, list the tables."""
    tables = Store(spark, args.store).snapshot()
    if args.table:
        rows = tables.read(args.table)
        if rows.columns[0] in ("rank_no", "row_no"):
            rows = rows.orderBy(rows.columns[0])
        rows.show(args.rows, truncate=60)
    else:
        for table in tables.tables:
            print(f"{table}: {', '.join(tables.read(table).columns)}")


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn CSV files into a folder of feed tables, on which queries can run."""
    Feeds(spark, args.data).land(args.transactions, args.roster, args.regions)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named check, analysis or model on a folder of feed tables."""
    result = named_queries()[args.name](spark, args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=60)


def _add_csv_arguments(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
    add = command.add_argument
    add(
        "--transactions",
        nargs="+",
        required=True,
        help="CSV files, folders or glob patterns",
    )
    add("--roster", required=True, help="the CSV file of sales reps")
    add("--regions", help="a CSV file with the columns country and region_name")
    return command


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    parser.add_argument("--rows", type=int, default=20, help="how many rows to print")
    commands = parser.add_subparsers(required=True)

    def command(run, with_store: bool = True) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        if with_store:
            added.add_argument("store", help="the warehouse's folder")
        return added

    add = _add_csv_arguments(command(_build)).add_argument
    default_years = [REPORTING_YEARS[0], REPORTING_YEARS[-1]]
    add(
        "--years",
        nargs=2,
        type=int,
        default=default_years,
        help="first and last reported year",
    )
    add("--all-years", action="store_true", help="report on every year that has sales")
    add(
        "--strict",
        action="store_true",
        help="fail on bad data instead of setting it aside",
    )
    add(
        "--keep-order",
        action="store_true",
        help="take the files as listed, not in name order",
    )

    add = command(_watch).add_argument
    add("--inbox", required=True, help="the folder in which files land")
    add("--every", help='keep running and look again after, say, "1 minute"')

    command(_correct).add_argument(
        "--log", required=True, help="the corrections, as Parquet"
    )

    command(_replay)

    command(_compact).add_argument("table", help="such as sales or product_facts")

    for run in (_export, _sync):
        add = command(run).add_argument
        add("--url", required=True, help="the JDBC address")
        add(
            "--properties",
            type=Path,
            help="a JSON file of connection properties, such as user",
        )
        add(
            "--batch-size", type=int, default=DEFAULT_BATCH_SIZE, help="rows per insert"
        )

    command(_show).add_argument("table", nargs="?")

    add = _add_csv_arguments(command(_land, with_store=False)).add_argument
    add("data", help="a new folder for the feed tables")

    add = command(_query, with_store=False).add_argument
    add(
        "name",
        choices=sorted(named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    add("--data", required=True, help="the folder of feed tables")
    add(
        "--out",
        help="a new folder for the result, as Parquet; without it, rows are printed",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(get_session(args.local), args)
    except (ConcurrentWriteError, DataQualityError, MissingTableError) as error:
        print(f"tallyhouse: {error}", file=sys.stderr)
        return 1
    return 0
