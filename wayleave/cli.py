"""Run the jobs, streams and queries from a shell or from `spark-submit`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wayleave.jobs.compensation import (
    JOBS,
    RegisterViolationError,
    run_compensation,
    run_job,
    run_summary,
)
from wayleave.jobs.conveyance import apply_conveyance
from wayleave.jobs.delivery import export_results, list_stored_copies
from wayleave.jobs.loading import (
    InputError,
    TableExistsError,
    load_layers,
    load_registry,
)
from wayleave.jobs.updates import merge_changes, refresh_registers
from wayleave.plans.changes import apply_changes
from wayleave.queries import catalogue
from wayleave.session import build_spark_session
from wayleave.sources.registry import Registry
from wayleave.sources.schemas import ATTRIBUTE_TABLES
from wayleave.sources.store import NotPublishedError, Store
from wayleave.streaming import STREAMS
from wayleave.streaming.feed import Feed, finish


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in catalogue().items():
            print(f"{name:26}{query.__doc__}")
        return
    try:
        options.action(
            SparkSession.getActiveSession() or build_spark_session(options.master),
            options,
        )
    except (
        InputError,
        NotPublishedError,
        RegisterViolationError,
        TableExistsError,
    ) as error:
        raise SystemExit(f"wayleave: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wayleave", description="Land-acquisition compensation on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(
        name: str, action, choices: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        if choices:
            subparser.add_argument("name", choices=choices, metavar="name")
        if action not in (_cmd_export, _cmd_stored):
            subparser.add_argument("input", help="folder of the input tables")
        subparser.add_argument(
            "output", nargs="?" if name == "query" else None, help="folder to write to"
        )
        subparser.set_defaults(action=action)
        return subparser

    run_parser = add_command("run", _cmd_run)
    for job_parser in (run_parser, add_command("job", _cmd_job, JOBS)):
        job_parser.add_argument(
            "--strict",
            action="store_true",
            help="fail on values beyond the registers' limits",
        )
    run_parser.add_argument(
        "--run-id",
        help="give a stopped run's id again to skip the jobs that it finished",
    )
    add_command("load", _load)
    add_command("merge", _cmd_merge)
    add_command("refresh", _cmd_refresh)
    add_command("export", _cmd_export)
    add_command("stored", _cmd_stored)
    add_command("convey", _cmd_convey)
    add_command("query", _cmd_query, list(catalogue()))
    follow_parser = add_command("follow", _cmd_follow, list(STREAMS))
    follow_parser.add_argument(
        "--feed", required=True, help="folder in which the files arrive"
    )
    follow_parser.add_argument(
        "--interval", help="keep running with this trigger interval, such as '1 minute'"
    )
    return parser


def _cmd_run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the registers, fault tables and reports."""
    snapshot = run_compensation(
        spark,
        options.input,
        options.output,
        strict=options.strict,
        run_id=options.run_id,
    )
    run_summary(snapshot).show(truncate=False)
    _cmd_stored(spark, options)


def _cmd_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a single job: field, pond, house or totals."""
    registry = Registry.open(spark, options.input)
    store = Store(spark, options.output)
    run_summary(run_job(options.name, registry, store, strict=options.strict)).show(
        truncate=False
    )


def _cmd_export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the current registers and reports to stable paths for downstream tools."""
    for name, path in export_results(Store(spark, options.output)).items():
        print(f"{name:24}{path}")


def _cmd_stored(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the path of each result, and the replaced folders that can be deleted."""
    store = Store(spark, options.output)
    for copy in list_stored_copies(store):
        print(f"{copy.name:24}{copy.state:13}{store.folder.locate(copy.part)}")


def _cmd_convey(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the post-acquisition map and records."""
    apply_conveyance(Registry.open(spark, options.input), Store(spark, options.output))
    _cmd_stored(spark, options)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the attribute tables and map layers, quarantining rejected rows."""
    registry = Registry.open(spark, options.input)
    store = Store(spark, options.output)
    load_registry(registry, store).show()
    load_layers(registry, store)


def _cmd_merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the input's change feed into the loaded attribute tables."""
    merge_changes(
        Registry.open(spark, options.input).changes, Store(spark, options.output)
    )


def _cmd_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update published registers for the feed's owner, record and price changes."""
    updated_registry = apply_changes(
        Registry.open(spark, options.input), ATTRIBUTE_TABLES
    )
    refresh_registers(updated_registry, Store(spark, options.output)).groupBy(
        "kind", "action"
    ).count().show()


def _cmd_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one query; write its result as Parquet to a new folder, or show its first rows."""
    result_df = catalogue()[options.name](spark, options.input)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _cmd_follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update a stored table from a file stream, resuming where it last stopped."""
    table, start_stream = STREAMS[options.name]
    feed = Feed(spark, table, options.feed, interval=options.interval)
    finish(
        start_stream(
            Registry.open(spark, options.input), feed, Store(spark, options.output)
        )
    )
