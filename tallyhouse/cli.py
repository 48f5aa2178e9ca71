"""Run, check and query the warehouse of an online shop."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import JOBS
from tallyhouse.loads.incremental import ingest_increment
from tallyhouse.loads.shop import LoadedShop
from tallyhouse.plans.assets import ASSETS, LAYER_BY_PREFIX, select_assets
from tallyhouse.plans.figures import preview_table
from tallyhouse.plans.increments import run_backfill, run_increment
from tallyhouse.plans.run import Run, resume_run, run_warehouse
from tallyhouse.quality.declared import read_checks
from tallyhouse.session import build_session
from tallyhouse.sources.catalog import run_sql
from tallyhouse.sources.database import Database, list_connection_names
from tallyhouse.sources.export import SNAPSHOT_DATE, Export, Source
from tallyhouse.sources.warehouse import Warehouse

Command = Callable[[SparkSession, Namespace], int | None]


def run(spark: SparkSession, args: Namespace) -> int:
    """Build and check all assets, one layer or single assets. Ends with status 1 if a check fails."""
    selection = {
        "layer": args.layer,
        "names": args.asset,
        "start": args.start,
        "end": args.end,
    }
    declared = read_checks(spark, args.checks) if args.checks else []
    checking = {
        "gated": not args.no_gate,
        "quarantine": args.quarantine,
        "checks": declared,
    }
    return _report_results(
        run_warehouse(
            Warehouse(spark, args.warehouse_dir),
            _get_source(spark, args),
            **selection,
            **checking,
        )
    )


def backfill(spark: SparkSession, args: Namespace) -> int:
    """A gated run that replaces the orders of one day or interval, and keeps all other history."""
    warehouse = Warehouse(spark, args.warehouse_dir)
    return _report_results(
        run_backfill(
            warehouse, _require_source(spark, args), args.start, args.end or args.start
        )
    )


def refresh(spark: SparkSession, args: Namespace) -> int:
    """Carry what the feeds have delivered since the last refresh through raw, staging and marts."""
    return _report_results(
        run_increment(
            Warehouse(spark, args.warehouse_dir),
            Export(spark, args.data_dir),
            args.cut_off,
        )
    )


def resume(spark: SparkSession, args: Namespace) -> int:
    """Continue a run that was stopped: the latest, or the one with the given id."""
    warehouse = Warehouse(spark, args.warehouse_dir)
    stopped = Run(warehouse, args.run_id) if args.run_id else Run.latest(warehouse)
    return _report_results(resume_run(stopped, _get_source(spark, args)))


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Merge into the raw layer only the rows that were written since it was last copied or ingested."""
    ingest_increment(
        Warehouse(spark, args.warehouse_dir), _require_source(spark, args)
    ).show(truncate=False)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the named tables, or all, so that their readers no longer have to merge changes."""
    warehouse = Warehouse(spark, args.warehouse_dir)
    for name in args.table or warehouse.table_names():
        warehouse.table(name).compact()


def sql(spark: SparkSession, args: Namespace) -> None:
    """Answer a Spark SQL query over the warehouse's tables."""
    _write_or_show(run_sql(Warehouse(spark, args.warehouse_dir), args.text), args)


def preview(spark: SparkSession, args: Namespace) -> None:
    """Show the first rows, in order, of the named tables or of the five marts."""
    warehouse = Warehouse(spark, args.warehouse_dir)
    for name in args.table or [asset.name for asset in select_assets("mart")]:
        print(name)
        preview_table(warehouse.table(name), args.show).show(args.show, truncate=False)


def tables(spark: SparkSession, args: Namespace) -> None:
    """List the warehouse's tables, or the folders that they no longer use."""
    warehouse = Warehouse(spark, args.warehouse_dir)
    for name in warehouse.table_names():
        for line in (
            warehouse.table(name).unused_folders() if args.unused_folders else [name]
        ):
            print(line)


def connections(spark: SparkSession, args: Namespace) -> int:
    """List the configured database connections, or test that one of them has the shop's tables."""
    if not args.test:
        print(*list_connection_names(spark), sep="\n")
        return 0
    missing = Database.named(spark, args.test).missing_columns()
    print(
        f"{args.test} lacks {', '.join(missing)}" if missing else f"{args.test} works"
    )
    return 1 if missing else 0


def job(spark: SparkSession, args: Namespace) -> None:
    """Run a load, check, report, model or stream by name."""
    function = JOBS[args.job]
    _write_or_show(
        function(
            spark,
            **{
                option.name: getattr(args, option.name)
                for option in _get_job_parameters(function)
            },
        ),
        args,
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *shared: ArgumentParser) -> ArgumentParser:
        added = commands.add_parser(
            command.__name__,
            parents=shared,
            help=command.__doc__,
            description=command.__doc__,
        )
        added.set_defaults(command=command)
        return added

    warehouse, source, result = (ArgumentParser(add_help=False) for _ in range(3))
    warehouse.add_argument("--warehouse-dir", required=True)
    origin = source.add_mutually_exclusive_group()
    origin.add_argument("--data-dir", help="copy the raw layer from this export")
    origin.add_argument("--connection", help="copy the raw layer from this database")
    origin.add_argument(
        "--loaded",
        action="store_true",
        help="copy the raw layer from the warehouse's shop tables",
    )
    source.add_argument(
        "--copied-at", default=SNAPSHOT_DATE, help="when the export was taken"
    )
    result.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to print"
    )
    result.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder instead",
    )

    running = add(run, warehouse, source)
    running.add_argument("--layer", choices=list(LAYER_BY_PREFIX.values()))
    running.add_argument(
        "--asset", action="append", default=[], choices=list(ASSETS), metavar="NAME"
    )
    running.add_argument(
        "--start", help="copy only the orders placed from this UTC date or instant on"
    )
    running.add_argument(
        "--end", help="copy only the orders placed up to this UTC date or instant"
    )
    running.add_argument(
        "--no-gate",
        action="store_true",
        help="record failed checks, but build on regardless",
    )
    running.add_argument(
        "--quarantine",
        action="store_true",
        help="set bad rows aside and build from the clean ones",
    )
    running.add_argument(
        "--checks",
        metavar="FILE",
        help="further checks, declared as SQL in a TOML file",
    )
    filling = add(backfill, warehouse, source)
    filling.add_argument("--start", required=True, help="the first UTC day")
    filling.add_argument("--end", help="the last UTC day, if it is another")
    refreshing = add(refresh, warehouse)
    refreshing.add_argument(
        "--data-dir", required=True, help="the export that holds the feeds"
    )
    refreshing.add_argument(
        "--cut-off",
        help="leave the deliveries from this UTC instant on for the next refresh",
    )
    add(compact, warehouse).add_argument("table", nargs="*")
    add(resume, warehouse, source).add_argument("--run-id")
    add(ingest, warehouse, source)
    add(sql, warehouse, result).add_argument("text")
    previewing = add(preview, warehouse)
    previewing.add_argument("table", nargs="*")
    previewing.add_argument("--show", type=int, default=10, metavar="ROWS")
    add(tables, warehouse).add_argument("--unused-folders", action="store_true")
    add(connections).add_argument("--test", metavar="NAME")
    _add_job_subcommands(add(job), result)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    try:
        return args.command(spark, args) or 0
    except (LookupError, ValueError) as mistake:
        parser.exit(2, f"{parser.prog}: {mistake}\n")


def _add_job_subcommands(parser: ArgumentParser, shared: ArgumentParser) -> None:
    """One subcommand per job, with an option for each of its parameters."""
    jobs = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, function in JOBS.items():
        description = inspect.getdoc(function).replace("``", "")
        added = jobs.add_parser(
            name,
            parents=[shared],
            help=description.partition("\n")[0],
            description=description,
        )
        for option in _get_job_parameters(function):
            flag = f"--{option.name.replace('_', '-')}"
            default = option.default
            if default is option.empty:
                added.add_argument(flag, required=True)
            elif isinstance(default, bool):
                added.add_argument(flag, action="store_true")
            else:
                convert = {"int": int, "float": float}.get(option.annotation, str)
                count = "+" if isinstance(default, tuple) else None
                added.add_argument(
                    flag,
                    default=default,
                    type=convert,
                    nargs=count,
                    help="default: %(default).40s",
                )


def _get_job_parameters(function: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())[1:]


def _get_source(spark: SparkSession, args: Namespace) -> Source | None:
    if args.connection:
        return Database.named(spark, args.connection)
    if args.loaded:
        return LoadedShop(Warehouse(spark, args.warehouse_dir))
    return Export(spark, args.data_dir, args.copied_at) if args.data_dir else None


def _require_source(spark: SparkSession, args: Namespace) -> Source:
    if (source := _get_source(spark, args)) is None:
        raise ValueError(
            "This command needs a source: --data-dir, --connection or --loaded."
        )
    return source


def _report_results(finished: Run) -> int:
    finished.report().orderBy("asset").show(2 * len(ASSETS), truncate=False)
    failures = finished.check_results().filter("NOT passed").collect()
    for check in failures:
        place = ".".join(filter(None, [check.table_name, check.column_name]))
        print(
            f"{place} failed {check.check_name}: expected {check.expected}, found {check.actual}"
        )
    return 1 if failures else 0


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.show, truncate=False)
