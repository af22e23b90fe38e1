"""Warehouse loads for a telecom ordering and billing system."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from inspect import signature
from pathlib import Path
from pkgutil import resolve_name

from pyspark.sql import SparkSession

from nightload.plans import transfer
from nightload.plans.journal import Stopped
from nightload.plans.nightly import JOBS, run_jobs
from nightload.plans.runs import Run
from nightload.session import create_session
from nightload.sources.database import Database
from nightload.sources.schemas import SCHEMAS, SOURCE_EXTRACTS
from nightload.sources.warehouse import Warehouse
from nightload.streaming import items, parties
from nightload.streaming.batches import read_extract_stream

logger = logging.getLogger(__name__)

# Each streaming job and the extracts that it reads.
_STREAMS = {
    "items": (items.keep_items_current, ["cust_ord_item"]),
    "sales": (items.land_sale_states, ["cust_ord_item"]),
    "changes": (items.count_daily_changes, ["cust_ord_item"]),
    "carriers": (items.match_item_carriers, ["cust_ord_item", "char_val"]),
    "parties": (parties.keep_party_history, ["party"]),
}


def run(spark: SparkSession, options: Namespace) -> None:
    """Load the warehouse for one run time, or resume a stopped run."""
    nightly = Run(
        spark,
        options.source,
        options.warehouse,
        options.run_time,
        until=options.until,
        stop_after=options.stop_after,
        predecessor=options.continue_from
        and _load_database_config(spark, options.continue_from),
    )
    try:
        run_jobs(nightly, [job for job in JOBS if job.name in options.jobs])
    except Stopped:
        logger.info(
            "stopped after %s; run again with the same run time to resume",
            options.stop_after,
        )


def report(spark: SparkSession, options: Namespace) -> None:
    """Compute an audit, mart, model or single load step, and show or write its result."""
    compute = resolve_name(f"nightload.{options.function}")
    given = {
        name: value
        for name in ("warehouse", "run_time")
        if (value := getattr(options, name))
    }
    if refused := given.keys() - signature(compute).parameters.keys():
        raise SystemExit(f"{options.function} takes no {' or '.join(sorted(refused))}")
    rows = compute(spark, options.source, **given)
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show()


def stream(spark: SparkSession, options: Namespace) -> None:
    """Take in the extracts that have arrived under INBOX/<extract>, once or at an interval."""
    job, extracts = _STREAMS[options.job]
    streams = [
        read_extract_stream(
            spark, f"{options.inbox}/{name}", name, options.files_per_batch
        )
        for name in extracts
    ]
    static = [options.source] if "source" in signature(job).parameters else []
    if None in static:
        raise SystemExit(f"streaming job {options.job} needs --source")
    job(
        *streams, *static, Warehouse(spark, options.warehouse), options.every
    ).awaitTermination()


def pull(spark: SparkSession, options: Namespace) -> None:
    """Fill a staging folder from a database."""
    database = _load_database_config(spark, options.database)
    totals = transfer.pull_extracts(
        database, options.source, options.extracts, options.run_time
    )
    if options.control_totals:
        totals.write.parquet(options.control_totals)


def push(spark: SparkSession, options: Namespace) -> None:
    """Overwrite database tables with warehouse tables."""
    transfer.push_tables(
        Warehouse(spark, options.warehouse),
        _load_database_config(spark, options.database),
        options.tables,
    )


def unused(spark: SparkSession, options: Namespace) -> None:
    """List the files and folders that no recent state of any table needs, for housekeeping to remove."""
    for table in Warehouse(spark, options.warehouse).tables().values():
        for path in table.unused_paths(options.keep):
            print(path)


def _load_database_config(spark: SparkSession, settings: Path) -> Database:
    """The settings come from a file, which keeps the password off the command line."""
    return Database(spark, **json.loads(settings.read_text()))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="nightload", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    shared = {
        "source": {"help": "the staging folder"},
        "warehouse": {"help": "the warehouse folder"},
        "run-time": {
            "type": datetime.fromisoformat,
            "help": "the time that stamps the run, as in 2025-01-01T00:00",
        },
        "database": {
            "type": Path,
            "help": "a JSON file with the database's url and further settings",
        },
    }

    def command(
        action: Callable, required: Sequence[str], optional: Sequence[str] = ()
    ) -> ArgumentParser:
        arguments = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        arguments.set_defaults(action=action)
        for name in (*required, *optional):
            arguments.add_argument(
                f"--{name}", required=name in required, **shared[name]
            )
        return arguments

    job_names = [job.name for job in JOBS]
    tables = [table for job in JOBS for table in job.tables]
    arguments = command(run, ["source", "warehouse", "run-time"])
    arguments.add_argument("--jobs", nargs="+", choices=job_names, default=job_names)
    arguments.add_argument(
        "--until",
        type=datetime.fromisoformat,
        help="ignore rows extracted after this time",
    )
    arguments.add_argument(
        "--stop-after",
        choices=tables,
        metavar="TABLE",
        help="stop once this table is published",
    )
    arguments.add_argument(
        "--continue-from",
        type=Path,
        metavar="DATABASE",
        help="where the tables were kept so far",
    )

    arguments = command(report, ["source"], ["warehouse", "run-time"])
    arguments.add_argument(
        "function", help="its module and name, as in marts.sales.campaign_revenue"
    )
    arguments.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )

    arguments = command(stream, ["warehouse"], ["source"])
    arguments.add_argument("job", choices=_STREAMS)
    arguments.add_argument("--inbox", required=True)
    arguments.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '5 minutes', say",
    )
    arguments.add_argument("--files-per-batch", type=int)

    arguments = command(pull, ["database", "source", "run-time"])
    arguments.add_argument(
        "--extracts",
        nargs="+",
        choices=SCHEMAS,
        default=SOURCE_EXTRACTS,
        metavar="EXTRACT",
    )
    arguments.add_argument(
        "--control-totals",
        metavar="FOLDER",
        help="a new folder for totals per source and column",
    )

    arguments = command(unused, ["warehouse"])
    arguments.add_argument(
        "--keep",
        type=int,
        default=2,
        help="how many states of each table stay readable",
    )

    command(push, ["database", "warehouse"]).add_argument("tables", nargs="+")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, by default the one on the command line."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("nightload").setLevel(logging.INFO)
    options.action(
        SparkSession.getActiveSession() or create_session("nightload"), options
    )
