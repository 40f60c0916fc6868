"""Turn school-enrollment exports into audited, query-ready tables."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import regions
from rollbook.catalog import all_queries
from rollbook.incremental import dimensions, silver_runs
from rollbook.plans import bronze, exports, gold, rebuild, report, silver, views
from rollbook.quality import feed, integrity
from rollbook.schemas import REGISTER_SCHEMA
from rollbook.session import build_session
from rollbook.sources.landing import Landing
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import read_lookup
from rollbook.sources.warehouse import Change, Warehouse
from rollbook.streaming import layers
from rollbook.streaming.sink import Sink
from rollbook.vocabulary import REPORT_YEAR

MAX_DISPLAY_ROWS = 100

_ARGUMENTS = {
    "landing": {"help": "folder with the CSV exports"},
    "warehouse": {"help": "folder with the stored tables"},
    "data_dir": {"help": "a warehouse, or a folder with the input tables"},
    "query": {
        "help": "a name that the list command shows",
        "choices": all_queries(),
        "metavar": "query",
    },
    "entries": {"help": "Parquet table of school register entries"},
    "text": {"help": "a Spark SQL query"},
    "--aliases": {
        "help": "CSV or Parquet table of spelling, region_name to use from now on"
    },
    "--islands": {
        "help": "CSV or Parquet table of region_name, island_group to use from now on"
    },
    "--run-id": {
        "help": "name of the run; repeat a stopped run's to skip the stages that it finished"
    },
    "--new-only": {
        "help": "process only what earlier runs have not",
        "action": "store_true",
    },
    "--year": {
        "help": "calendar year in which the reported school year starts",
        "type": int,
        "default": REPORT_YEAR,
    },
    "--every": {
        "help": "keep running and look this often, such as '1 minute' (default: look once)"
    },
    "--output": {
        "help": f"new folder for the whole result as Parquet (default: show {MAX_DISPLAY_ROWS} rows)"
    },
}


class Commands:
    """CLI handlers, one method per subcommand. A handler returns True if it found a problem."""

    def __init__(self, spark: SparkSession, options: Namespace):
        self.spark = spark
        self.options = options

    @property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    def _aliases(self, txn: Change) -> DataFrame:
        return _resolve_lookup(
            txn,
            "region_aliases",
            self.options.aliases,
            regions.default_aliases(self.spark),
        )

    def _islands(self, txn: Change) -> DataFrame:
        return _resolve_lookup(
            txn,
            "region_islands",
            self.options.islands,
            regions.default_islands(self.spark),
        )

    def _deliver(self, result: DataFrame) -> None:
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(MAX_DISPLAY_ROWS, truncate=False)

    def rebuild(self) -> None:
        """Rebuild Bronze, Silver and Gold from the exports and print the report."""
        with self._warehouse.change() as txn:
            aliases = self._aliases(txn)
            islands = self._islands(txn)
        _print_sections(
            rebuild.rebuild(
                self._warehouse,
                self.options.landing,
                aliases,
                islands,
                self.options.run_id,
            )
        )

    def headers(self) -> bool:
        """Show the exports that are empty or lack an expected column."""
        file_headers = (
            Landing(self.spark, self.options.landing)
            .headers()
            .withColumnRenamed("source_file", "file_name")
        )
        return _show_problems(feed.check_headers(file_headers).filter("status <> 'OK'"))

    def bronze(self) -> None:
        """Append the exports to Bronze and log each file."""
        load = bronze.load_new_files if self.options.new_only else bronze.load
        with self._warehouse.change() as txn:
            load(txn, Landing(self.spark, self.options.landing))

    def watch(self) -> None:
        """Load each export into Bronze as it arrives."""
        sink = Sink(self._warehouse, self.options.every)
        layers.ingest_files(self.spark, self.options.landing, sink).awaitTermination()

    def silver(self) -> None:
        """Clean the Bronze table and write the Silver, quarantine and quality log tables."""
        with self._warehouse.change() as txn:
            if self.options.new_only:
                silver_runs.catch_up(txn, self._aliases(txn))
            else:
                silver.rebuild(txn, txn.read(bronze.BRONZE), self._aliases(txn))

    def replay(self) -> None:
        """Reprocess rows quarantined for an unknown region using an updated alias lookup."""
        with self._warehouse.change() as txn:
            silver_runs.replay_unknown_regions(txn, self._aliases(txn))

    def gold(self) -> None:
        """Rebuild the star schema from the Silver table and publish the six views."""
        with self._warehouse.change() as txn:
            gold.rebuild(txn, txn.read(silver.SILVER), self._islands(txn))

    def register(self) -> None:
        """Merge school register entries into the school dimension, tracking validity periods."""
        entries = self.spark.read.schema(REGISTER_SCHEMA).parquet(self.options.entries)
        with self._warehouse.change() as txn:
            dimensions.merge_school_entries(txn, entries)

    def report(self) -> None:
        """Print the load summary and the KPIs."""
        _print_sections(
            report.build_sections(self._warehouse.snapshot(), year=self.options.year)
        )

    def check(self) -> bool:
        """Show constraint violations in the Silver and Gold tables."""
        return _show_problems(
            integrity.check_layers(self._warehouse.snapshot()).filter("violations > 0")
        )

    def export(self) -> None:
        """Export Bronze as CSV and the star schema as one wide table, both by school year, and print their paths."""
        with self._warehouse.change() as txn:
            exports.export_csv(txn, txn.read(bronze.BRONZE))
            exports.export_wide(txn, gold.load_star_schema(txn))
        print(
            exports.get_csv_export_path(txn),
            *txn.folders(exports.WIDE_EXPORT),
            sep="\n",
        )

    def compact(self) -> None:
        """Compact small files in appended tables and print the directories that are no longer needed."""
        with self._warehouse.change() as txn:
            for table in txn:
                txn.compact(table)
        print(*txn.retired_folders(), sep="\n")

    def sql(self) -> None:
        """Run SQL against the warehouse tables and the six Gold views."""
        snapshot = self._warehouse.snapshot()
        for table in snapshot:
            snapshot.read(table).createOrReplaceTempView(table)
        if gold.FACT in snapshot:
            views.register(gold.cube(snapshot))
        self._deliver(self.spark.sql(self.options.text))

    def query(self) -> None:
        """Run a named query against a warehouse or a directory of input tables."""
        self._deliver(
            all_queries()[self.options.query](self.spark, self.options.data_dir)
        )


_COMMAND_ARGUMENTS: dict[Callable, Sequence[str]] = {
    Commands.rebuild: ("landing", "warehouse", "--aliases", "--islands", "--run-id"),
    Commands.headers: ("landing",),
    Commands.bronze: ("landing", "warehouse", "--new-only"),
    Commands.watch: ("landing", "warehouse", "--every"),
    Commands.silver: ("warehouse", "--aliases", "--new-only"),
    Commands.replay: ("warehouse", "--aliases"),
    Commands.gold: ("warehouse", "--islands"),
    Commands.register: ("entries", "warehouse"),
    Commands.report: ("warehouse", "--year"),
    Commands.check: ("warehouse",),
    Commands.export: ("warehouse",),
    Commands.compact: ("warehouse",),
    Commands.sql: ("warehouse", "text", "--output"),
    Commands.query: ("query", "data_dir", "--output"),
}


def _resolve_lookup(
    txn: Change, table: str, path: str | None, default: DataFrame
) -> DataFrame:
    """Load a lookup from ``path``, falling back to the warehouse table, then ``default``. Persist it for later runs."""
    if path:
        txn.replace(table, read_lookup(txn.spark, path, *default.columns))
    elif table not in txn:
        txn.replace(table, default)
    return txn.read(table)


def _print_sections(sections: Mapping[str, DataFrame]) -> None:
    for name, section in sections.items():
        print(report.TITLES[name])
        rounded_columns = {
            column: F.round(column, 4)
            for column, dtype in section.dtypes
            if dtype == "double"
        }
        section.withColumns(rounded_columns).show(MAX_DISPLAY_ROWS, truncate=False)


def _show_problems(problems: DataFrame) -> bool:
    problems = materialize(problems)
    if problems.isEmpty():
        print("No problems found.")
        return False
    problems.show(MAX_DISPLAY_ROWS, truncate=False)
    return True


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rollbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMAND_ARGUMENTS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a check found problems."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    return 1 if options.command(Commands(build_session(), options)) else 0
