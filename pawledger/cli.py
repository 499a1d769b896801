"""Command-line interface to load the lakehouse, repair it, or run a built-in query."""

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from pawledger.catalog import QUERIES
from pawledger.plans.audit import read_audit
from pawledger.plans.bronze.archive import stream_archive
from pawledger.plans.gold.refresh import control_totals, refresh_gold
from pawledger.plans.history.withdrawal import withdraw_deliveries
from pawledger.plans.silver.store import SilverStore
from pawledger.session import start_session
from pawledger.sources.config import Source, get_enabled_sources, read_sources
from pawledger.storage import Lakehouse
from pawledger.streaming.bronze import refresh_bronze
from pawledger.streaming.silver import refresh_silver, track_owner_history
from pawledger.workflow import correct_column_map, run_workflow


def _load_sources(config_file: str) -> list[Source]:
    """Load the enabled sources during argument parsing, so config errors are reported before Spark starts."""
    try:
        return get_enabled_sources(read_sources(config_file))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or start_session()


def _get_lakehouse(arguments: argparse.Namespace) -> Lakehouse:
    return Lakehouse(_get_spark_session(), arguments.root, arguments.prefix)


def _table(path: str | None) -> DataFrame | None:
    return _get_spark_session().read.parquet(path) if path else None


def _run_pipeline(arguments: argparse.Namespace) -> None:
    """Process newly landed files through bronze, silver and gold."""
    lookup_tables = {
        "lookup_codes": _table(arguments.lookup_codes),
        "holiday_calendar": _table(arguments.holidays),
    }
    published = run_workflow(
        _get_lakehouse(arguments), arguments.sources, arguments.as_of, **lookup_tables
    )
    control_totals(published).show(truncate=False)


def _run_bronze(arguments: argparse.Namespace) -> None:
    """Load newly landed files into the raw archive and the bronze tables."""
    refresh_bronze(_get_lakehouse(arguments), arguments.sources)


def _run_silver(arguments: argparse.Namespace) -> None:
    """Merge newly archived rows into the master and fact tables."""
    lakehouse = _get_lakehouse(arguments)
    refresh_silver(lakehouse, stream_archive(lakehouse))


def _run_history(arguments: argparse.Namespace) -> None:
    """Merge newly archived rows into the owner history."""
    lakehouse = _get_lakehouse(arguments)
    track_owner_history(lakehouse, stream_archive(lakehouse))


def _run_gold(arguments: argparse.Namespace) -> None:
    """Rebuild and publish the reports."""
    published = refresh_gold(
        _get_lakehouse(arguments), arguments.as_of, _table(arguments.lookup_codes)
    )
    control_totals(published).show(truncate=False)


def _run_withdraw(arguments: argparse.Namespace) -> None:
    """Roll back faulty deliveries from silver."""
    _run_silver(arguments)
    withdraw_deliveries(SilverStore(_get_lakehouse(arguments)), arguments.where)


def _run_remap(arguments: argparse.Namespace) -> None:
    """Reload one source's files with its corrected column mapping and repair silver."""
    sources_by_name = {source.name: source for source in arguments.sources}
    if arguments.source not in sources_by_name:
        raise SystemExit(
            f"{arguments.source} is not among the enabled sources: {', '.join(sources_by_name)}"
        )
    correct_column_map(_get_lakehouse(arguments), sources_by_name[arguments.source])


def _show_audit_log(arguments: argparse.Namespace) -> None:
    """Show the audit log for the latest runs."""
    audit_df = read_audit(_get_lakehouse(arguments))
    audit_df.orderBy(audit_df.start_time.desc(), "job_name", "source_system").show(
        arguments.rows, truncate=60
    )


def _run_query(arguments: argparse.Namespace) -> None:
    """Run a built-in query against a data directory."""
    result_df = QUERIES[arguments.name](_get_spark_session(), arguments.data)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(arguments.rows, truncate=40)


def _list_queries(_arguments: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in QUERIES.items():
        print(f"{name:30}{query.__doc__}")


_OPTIONS = {
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "one of the queries that the list command shows",
    },
    "--root": {
        "required": True,
        "help": "the lakehouse folder, on any Hadoop file system",
    },
    "--prefix": {
        "default": "",
        "help": "what the names of the catalog schemas begin with",
    },
    "--sources": {
        "required": True,
        "type": _load_sources,
        "help": "a YAML or JSON file with the sources",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the reporting date; by default today in UTC",
    },
    "--lookup-codes": {"help": "a Parquet table with the code lists"},
    "--holidays": {"help": "a Parquet table with the holiday calendar"},
    "--source": {"required": True, "help": "the name of one of the sources"},
    "--where": {
        "required": True,
        "help": "a SQL condition on source_system, file_path and landed_at",
    },
    "--data": {"required": True, "help": "the folder with the input tables"},
    "--output": {
        "help": "a new folder for the whole result as Parquet; without it, the first rows are shown"
    },
    "--rows": {"type": int, "default": 20, "help": "how many rows to show"},
}

_COMMANDS = {
    "run": (
        _run_pipeline,
        "--root --prefix --sources --as-of --lookup-codes --holidays",
    ),
    "bronze": (_run_bronze, "--root --prefix --sources"),
    "silver": (_run_silver, "--root --prefix"),
    "history": (_run_history, "--root --prefix"),
    "gold": (_run_gold, "--root --prefix --as-of --lookup-codes"),
    "withdraw": (_run_withdraw, "--root --prefix --where"),
    "remap": (_run_remap, "--root --prefix --sources --source"),
    "audit": (_show_audit_log, "--root --prefix --rows"),
    "query": (_run_query, "name --data --output --rows"),
    "list": (_list_queries, ""),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="pawledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(action=handler, as_of=datetime.now(UTC).date())
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pawledger").setLevel(logging.INFO)
    arguments.action(arguments)
