"""Screen a bank ledger for fraud and money laundering."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, time, timedelta
from functools import cached_property
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.cleaning.books import Books
from ledgersieve.cleaning.master_data import MasterData
from ledgersieve.configuration import Configuration
from ledgersieve.plans import export_audit, loading, restatement, runs, validation
from ledgersieve.plans.archive import LedgerArchive
from ledgersieve.plans.deliveries import MergedLedger
from ledgersieve.plans.register import AlertRegister
from ledgersieve.reports import stored, tuning
from ledgersieve.reports.screening import Screening
from ledgersieve.settings import Period
from ledgersieve.sources.dated_reports import FORMATS, DatedReports
from ledgersieve.sources.inbox import ExportInbox
from ledgersieve.sources.inputs import Inputs, find_input_tables
from ledgersieve.sources.outputs import OutputFolder
from ledgersieve.sources.trees import ExportFiles
from ledgersieve.sources.workbooks import list_workbook_files
from ledgersieve.streaming import ingest, new_accounts, reversals, windows

_INPUTS = (
    "ledger",
    "loans",
    "signups",
    "account_info",
    "catalogue",
    "own_accounts",
    "wallet_limits",
)
_STREAMS = {
    "ledger": ingest.LedgerIngest,
    "signups": ingest.SignupUpsert,
    "entry-alerts": ingest.EntryAlerts,
    "new-accounts": new_accounts.NewAccountAlerts,
    "reversals": reversals.ReversalStatus,
    "daily-limit": windows.DailyLimitMonitor,
    "velocity": windows.VelocityMonitor,
    "turnover": windows.TurnoverMonitor,
    "shared-receivers": windows.SharedReceiverMonitor,
}
_PACKAGES = (
    "cleaning",
    "rules",
    "reports",
    "plans",
    "streaming",
    "network",
    "learning",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of every ``queries`` module, by name."""
    modules = [import_module(f"ledgersieve.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


class Commands:
    """One method per command. Its docstring is the command's help text."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.output = OutputFolder(spark, options.output)

    def daily(self) -> None:
        """Screen the week that ended a day before the run time and store three reports."""
        runs.screen_daily(
            self._screened, self.options.run_time, self._reports, self._config.rules
        )

    def screen(self) -> None:
        """Screen a chosen period and store three reports."""
        period = Period(self.options.start, self.options.end)
        run_date = self.options.run_date
        runs.screen(self._screened, period, run_date, self._reports, self._config.rules)

    def backfill(self) -> None:
        """Catch up on the daily runs that are not finished, each as it would have looked."""
        runs.backfill(self._books, self._run_times, self._reports, self._config.rules)

    def restate(self) -> None:
        """Redo stored daily runs with all rows recorded since, and store the alerts that differ."""
        rules = self._config.rules
        restatement.restate(
            self._books, self._run_times, self._stored, self.output, rules
        )

    def versions(self) -> None:
        """List the published versions of one date's reports, the current one first."""
        print(*self._reports.versions(self.options.run_date), sep="\n")

    def restore(self) -> None:
        """Publish an earlier version of one date's reports again."""
        self._reports.restore(self.options.run_date, self.options.version)

    def dashboard(self) -> None:
        """Bring the dashboard's views and the trend across runs up to date with stored reports."""
        stored.refresh_views(self._stored, self.output)
        self.output.write(
            "dashboard/levels_across_runs", stored.levels_across_runs(self._stored)
        )

    def compare(self) -> None:
        """Screen a period under the present and the proposed settings, and store what differs."""
        books = self._books.with_history()
        proposed = _read_settings(self.options.proposed)
        period = Period(self.options.start, self.options.end)
        before = Screening(books, period, self._config.rules)
        after = Screening(books.of_bank(proposed.bank), period, proposed.rules)
        self.output.write(
            "impact", tuning.compute_change_impact(before, after, self.output)
        )

    def register(self) -> None:
        """Merge the hits of daily runs into one register of alerts."""
        AlertRegister(self.output).catch_up(
            self._books, self._run_times, self._config.rules
        )

    def load(self) -> None:
        """Store the cleaned entries and the accounts."""
        loading.load(self._books, self.output)

    def collect(self) -> None:
        """Store the new and changed exports of a folder tree as the next delivery."""
        options = self.options
        found = ExportFiles.below(self.spark, self.options.folder)
        inbox = ExportInbox(self.output, self._inputs.layout(options.input))
        inbox.collect(
            found.unchanged_for(timedelta(seconds=options.min_age)), options.source
        )

    def merge(self) -> None:
        """Merge one delivery, or all newly collected ones, into the stored, cleaned ledger."""
        merged = MergedLedger(self.output)
        if self.options.inbox:
            merged.catch_up(
                ExportInbox(OutputFolder(self.spark, self.options.inbox)), self._master
            )
        else:
            merged.merge(self.options.delivery, self._books)

    def archive(self) -> None:
        """Add one delivery of the ledger to the searchable archive."""
        LedgerArchive(self.output).add(self.options.delivery, self._books)

    def find(self) -> None:
        """Find archived entries by pieces of their narration or by transaction ids."""
        archive = LedgerArchive(OutputFolder(self.spark, self.options.archive))
        self.output.write("found", archive.find(self.options.text, self.options.txn_id))

    def validate(self) -> None:
        """Check the inputs, store the failing records and show how many there are."""
        delivered = Books(
            self._inputs["ledger"].where("entry_id IS NOT NULL"), self._master
        )
        validation.validate(delivered, self.output).orderBy("check_name").show(
            truncate=False
        )

    def audit(self) -> None:
        """List the given inputs' files, their united columns, and all that cannot be read."""
        trees = {
            name: path for name in _INPUTS if (path := getattr(self.options, name))
        }
        if not trees:
            raise SystemExit("Name the folder of at least one input, such as --ledger")
        export_audit.audit(
            export_audit.in_folders(self.spark, trees), self._inputs, self.output
        )

    def workbooks(self) -> None:
        """Decode a folder tree of ledger workbooks into one typed table."""
        contents = list_workbook_files(self.spark, self.options.folder)
        loading.ingest_workbooks(contents, self.output, self._inputs.layout("ledger"))

    def stream(self) -> None:
        """Keep a table current with the Parquet files that arrive for an input."""
        job = _STREAMS[self.options.job](self._master, self.output, self._config.rules)
        if self.options.every is None:
            job.catch_up()
        else:
            job.start(every=timedelta(seconds=self.options.every))
            self.spark.streams.awaitAnyTermination()

    def query(self) -> None:
        """Run a ready-made query, and store the result under its name."""
        options = self.options
        function = discover_queries()[self.options.name]
        accepted = inspect.signature(function).parameters
        usual = accepted["config"].default.period
        period = Period(options.start or usual.start, options.end or usual.end)
        given = {
            "config": replace(self._config, period=period),
            "output": self.output.path,
            "run_time": options.run_time,
            "run_times": options.first and self._run_times,
            "hold_out_from": options.hold_out_from,
        }
        arguments = {
            name: value for name, value in given.items() if value and name in accepted
        }
        self.output.write(
            options.name, function(self.spark, options.tables, **arguments)
        )

    @cached_property
    def _config(self) -> Configuration:
        return _read_settings(self.options.settings)

    @cached_property
    def _inputs(self) -> Inputs:
        paths = (
            find_input_tables(self.spark, self.options.tables)
            if self.options.tables
            else {}
        )
        paths.update(
            {name: path for name in _INPUTS if (path := getattr(self.options, name))}
        )
        config = self._config
        if self.options.strict:
            config = replace(config, exports=replace(config.exports, strict=True))
        return config.inputs(self.spark, paths, keep_extras=not self.options.no_extras)

    @property
    def _master(self) -> MasterData:
        return MasterData(self._inputs, self._config.bank)

    @property
    def _books(self) -> Books:
        return Books.of(self._inputs, self._config.bank)

    @property
    def _screened(self) -> Books:
        if self.options.loaded:
            return loading.read_loaded_books(
                OutputFolder(self.spark, self.options.loaded), self._master
            )
        if self.options.merged:
            return MergedLedger(OutputFolder(self.spark, self.options.merged)).books(
                self._master
            )
        if self.options.workbooks:
            contents = list_workbook_files(self.spark, self.options.workbooks)
            return loading.append_workbook_entries(self._books, contents, self.output)
        return self._books

    @property
    def _reports(self) -> DatedReports:
        return DatedReports(self.output, self.options.format)

    @property
    def _stored(self) -> DatedReports:
        return DatedReports(
            OutputFolder(self.spark, self.options.reports), self.options.format
        )

    @property
    def _run_times(self) -> list[datetime]:
        first = datetime.combine(self.options.first, self.options.at)
        return runs.daily_run_times(first, self.options.last or first.date())


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgersieve", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(method: Callable, *option_sets: Callable) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            method.__name__, help=method.__doc__, description=method.__doc__
        )
        sub.set_defaults(run=method)
        sub.add_argument("--output", required=True, help="folder for the results")
        for add_options in option_sets:
            add_options(sub)
        return sub

    moment = datetime.fromisoformat
    day = date.fromisoformat
    daily = command(Commands.daily, _input_options, _source_options, _report_options)
    daily.add_argument(
        "--run-time", type=moment, default=datetime.now(), help="default: now"
    )
    screen = command(
        Commands.screen,
        _input_options,
        _source_options,
        _report_options,
        _period_options,
    )
    screen.add_argument(
        "--run-date", type=day, default=date.today(), help="default: today"
    )
    command(Commands.backfill, _input_options, _run_options, _report_options)
    command(Commands.restate, _input_options, _run_options, _stored_options)
    command(Commands.versions, _report_options).add_argument("run_date", type=day)
    restore = command(Commands.restore, _report_options)
    restore.add_argument("run_date", type=day)
    restore.add_argument("version", help="as the versions command names it")
    command(Commands.dashboard, _stored_options)
    compare = command(Commands.compare, _input_options, _period_options)
    compare.add_argument(
        "--proposed", type=Path, required=True, help="TOML file of new settings"
    )
    command(Commands.register, _input_options, _run_options)
    command(Commands.load, _input_options)
    collect = command(Commands.collect, _input_options)
    collect.add_argument("input", choices=export_audit.EXPORTED_INPUTS)
    collect.add_argument("folder", help="searched recursively")
    collect.add_argument(
        "--source", default="", help="a name for the tree, if there are several"
    )
    collect.add_argument(
        "--min-age", type=int, default=0, help="seconds; fresher files wait"
    )
    deliveries = command(Commands.merge, _input_options).add_mutually_exclusive_group(
        required=True
    )
    _delivery_option(deliveries, required=False)
    deliveries.add_argument("--inbox", help="output of the collect command")
    command(Commands.archive, _input_options, _delivery_option)
    find = command(Commands.find)
    find.add_argument("--archive", required=True, help="output of the archive command")
    find.add_argument(
        "--text", action="append", default=[], help="may be given several times"
    )
    find.add_argument(
        "--txn-id", action="append", default=[], type=int, help="likewise"
    )
    command(Commands.validate, _input_options)
    command(Commands.audit, _input_options)
    command(Commands.workbooks, _input_options).add_argument(
        "folder", help="searched recursively"
    )
    stream = command(Commands.stream, _input_options)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--every", type=int, help="seconds between looks; default: look once"
    )
    query = command(Commands.query)
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="%(choices)s"
    )
    query.add_argument(
        "--tables", required=True, help="folder with the inputs as NAME.parquet"
    )
    query.add_argument(
        "--settings", type=Path, help="TOML file of bank settings and thresholds"
    )
    query.add_argument(
        "--run-time", type=moment, help="for queries about one daily run"
    )
    query.add_argument(
        "--hold-out-from", type=moment, help="verdicts from then on only test models"
    )
    _period_options(query, required=False)
    _run_options(query, required=False)
    return parser


def _read_settings(path: Path | None) -> Configuration:
    return Configuration.from_toml(path.read_text(encoding="utf-8") if path else "")


def _input_options(parser: argparse.ArgumentParser) -> None:
    inputs = parser.add_argument_group(
        "inputs", "Files or folder trees of Parquet, CSV or .xlsx."
    )
    inputs.add_argument("--tables", help="folder with inputs as NAME.parquet")
    for name in _INPUTS:
        inputs.add_argument(f"--{name.replace('_', '-')}", metavar="PATH")
    inputs.add_argument(
        "--no-extras", action="store_true", help="leave undeclared columns out"
    )
    inputs.add_argument(
        "--strict", action="store_true", help="take only the core system's formats"
    )
    parser.add_argument(
        "--settings", type=Path, help="TOML file of bank settings and thresholds"
    )


def _source_options(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group()
    source.add_argument(
        "--workbooks", help="folder tree of branch workbooks to add to the ledger"
    )
    source.add_argument(
        "--loaded", help="output of the load command, in place of the raw ledger"
    )
    source.add_argument(
        "--merged", help="output of the merge command, in place of the raw ledger"
    )


def _delivery_option(parser: argparse.ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--delivery", type=int, required=required, help="higher than all before"
    )


def _report_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--format", choices=FORMATS, default="parquet", help="of the reports"
    )


def _stored_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--reports", required=True, help="output of the daily runs")
    _report_options(parser)


def _period_options(parser: argparse.ArgumentParser, required: bool = True) -> None:
    moment = datetime.fromisoformat
    parser.add_argument(
        "--start", type=moment, required=required, help="first booking time"
    )
    parser.add_argument(
        "--end", type=moment, required=required, help="last booking time, included"
    )


def _run_options(parser: argparse.ArgumentParser, required: bool = True) -> None:
    day = date.fromisoformat
    parser.add_argument("--first", type=day, required=required, help="first run date")
    parser.add_argument("--last", type=day, required=required, help="last run date")
    parser.add_argument(
        "--at", type=time.fromisoformat, default=time(6), help="default: 06:00"
    )


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgersieve").setLevel(logging.INFO)
    options.run(
        Commands(SparkSession.builder.appName("ledgersieve").getOrCreate(), options)
    )
