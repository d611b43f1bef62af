"""The command line. It exits with 0 on success, 1 if the work failed and 2 for bad arguments."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from tallyline import commands
from tallyline.catalog import QUERIES
from tallyline.intake.merges import STORES
from tallyline.intake.quality import TABLE_LAYOUTS
from tallyline.plans import CHAINS, JOBS
from tallyline.session import start_session
from tallyline.streaming import STREAMS

AddCommand = Callable[..., ArgumentParser]

_VERIFIABLE_JOBS = JOBS | {name: chain.fused() for name, chain in CHAINS.items()}
_INPUT_HELP = "a text file, folder or glob"
_NEW_FOLDER_HELP = "a folder that does not exist yet"
_STRICT_HELP = "fail on a malformed line, quoting it, instead of setting it aside"
_EXPORT_HELP = "afterwards, write the current result to this new Parquet folder"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    try:
        args = _parse_args(argv)
    except SystemExit as stop:
        return stop.code
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyline").setLevel(logging.INFO)
    try:
        args.handler(start_session(f"tallyline {args.command}"), args)
    except Exception as error:
        print(
            f"tallyline {args.command} failed: {type(error).__name__}: {error}",
            file=sys.stderr,
        )
        return 1
    return 0


def _parse_args(argv: Sequence[str] | None) -> Namespace:
    parser = ArgumentParser(prog="tallyline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(
        name: str,
        purpose: str,
        handler: Callable[[SparkSession, Namespace], None],
        **options,
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=purpose, description=purpose, **options
        )
        command.set_defaults(handler=handler)
        return command

    for add_group in (_add_job_commands, _add_intake_commands, _add_analysis_commands):
        add_group(add)
    args = parser.parse_args(argv)
    try:
        _resolve_args(args)
    except ValueError as error:
        parser.error(str(error))
    return args


def _resolve_args(args: Namespace) -> None:
    """Settle the arguments that depend on each other, before any session is started."""
    if args.command in ("replay", "verify"):
        args.plan = _VERIFIABLE_JOBS[args.name]
    if getattr(args, "by", None) is not None:
        args.plan = args.plan.ordered_by(args.by.split(","))
    if args.command == "all" and not any(getattr(args, name) for name in JOBS):
        raise ValueError("name the inputs of at least one job")
    if (
        args.command == "query"
        and args.cutoff
        and "cutoff" not in inspect.signature(QUERIES[args.name]).parameters
    ):
        raise ValueError(f"{args.name} takes no cutoff")
    if args.command == "stream" and bool(args.stations) != (
        args.name == "station_status"
    ):
        raise ValueError(
            "station_status needs --stations, and no other stream takes it"
        )
    if args.command == "stream" and args.layout and args.name != "delivery_monitor":
        raise ValueError("only delivery_monitor takes --layout")
    if getattr(args, "show", 1) < 1:
        raise ValueError("--show must be at least 1")


def _add_job_commands(add: AddCommand) -> None:
    for name, plan in (JOBS | CHAINS).items():
        command = add(
            name, plan.purpose, commands.chain if name in CHAINS else commands.job
        )
        command.set_defaults(plan=plan)
        command.add_argument("inputs", nargs="+", metavar="INPUT", help=_INPUT_HELP)
        command.add_argument("output", metavar="OUTPUT", help=_NEW_FOLDER_HELP)
        _add_record_options(command)
        command.add_argument(
            "--rejects",
            metavar="DIR",
            help="where malformed lines go (default: OUTPUT.rejects)",
        )
        command.add_argument("--strict", action="store_true", help=_STRICT_HELP)
        if name in CHAINS:
            command.add_argument(
                "--handoff",
                metavar="DIR",
                help="keep the first job's records here, to resume from",
            )

    command = add(
        "all",
        "Run several jobs; after a stop, go on with the unfinished ones.",
        commands.suite,
    )
    command.add_argument("run_dir", help="gets one folder per job")
    for name in JOBS:
        command.add_argument(
            f"--{name.replace('_', '-')}",
            nargs="+",
            metavar="INPUT",
            help=f"the inputs of {name}",
        )
    command.add_argument("--strict", action="store_true", help=_STRICT_HELP)

    command = add(
        "replay",
        "Mend a job's rejected lines and write its output anew with them.",
        commands.replay,
    )
    command.add_argument(
        "name", choices=[name for name, job in JOBS.items() if job.layout]
    )
    command.add_argument("output", help="the job's finished output")
    command.add_argument("updated", help=_NEW_FOLDER_HELP)
    command.add_argument(
        "--replace",
        nargs=2,
        action="append",
        required=True,
        metavar=("OLD", "NEW"),
        help="a rule",
    )
    command.add_argument(
        "--rejects", metavar="DIR", help="the rejected lines (default: OUTPUT.rejects)"
    )
    _add_record_options(command)

    command = add(
        "verify", "Check that a job's output is complete and in order.", commands.verify
    )
    command.add_argument("name", choices=_VERIFIABLE_JOBS)
    command.add_argument("output", help="the folder to check")
    _add_record_options(command)

    command = add(
        "compare",
        "Check that two outputs hold the same lines, in any order.",
        commands.compare,
    )
    command.add_argument("first", help=_INPUT_HELP)
    command.add_argument("second", help=_INPUT_HELP)
    command.add_argument(
        "--show",
        type=int,
        default=10,
        metavar="N",
        help="how many differing lines to quote",
    )


def _add_record_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--by",
        metavar="KEYS",
        help="the order of the records, as in max_temp:desc,year",
    )
    command.add_argument(
        "--sep", default="\t", help="the separator of the output fields (default: tab)"
    )


def _add_intake_commands(add: AddCommand) -> None:
    command = add(
        "import",
        "Add text files to a line table, for the commands below.",
        commands.import_files,
    )
    command.add_argument("input", help=_INPUT_HELP)
    command.add_argument(
        "table", help="a Parquet folder, such as DATA_DIR/access_lines.parquet"
    )

    logs = add(
        "load_access_log",
        "Load whole months of login logs into a typed table.",
        commands.load_access_log,
    )
    readings = add(
        "load_station_readings",
        "Load station lines into a new typed table.",
        commands.load_stations,
    )
    for command in (logs, readings):
        command.add_argument("lines", help="a line table")
        command.add_argument(
            "table", help="the folder of the typed table and its rejects"
        )
    readings.add_argument("--strict", action="store_true", help=_STRICT_HELP)

    command = add(
        "quarantine",
        "Split line tables into clean text and malformed rows.",
        commands.quarantine_tables,
    )
    command.add_argument("data_dir", help="the folder of the tables")
    command.add_argument("root", help=_NEW_FOLDER_HELP)
    command.add_argument(
        "--tables", nargs="+", choices=TABLE_LAYOUTS, default=list(TABLE_LAYOUTS)
    )

    command = add(
        "merge",
        "Merge one batch of lines into a stored result, exactly once.",
        commands.merge,
    )
    command.add_argument("name", choices=STORES)
    command.add_argument("lines", help="the batch, as a line table")
    command.add_argument("root", help="the folder of the stored result")
    command.add_argument(
        "--batch",
        required=True,
        help="the batch's name; for rolling_words a quarter, as in 2024Q3",
    )
    command.add_argument("--export", metavar="DIR", help=_EXPORT_HELP)

    command = add(
        "purge",
        "Reduce old login lines to counts, and list the folders to remove.",
        commands.purge,
    )
    command.add_argument("root", help="the folder of the merge retained_log")
    command.add_argument(
        "--as-of", type=date.fromisoformat, required=True, help="the date of the purge"
    )
    command.add_argument(
        "--keep-days",
        type=int,
        default=365,
        help="how long a line may stay (default: 365)",
    )

    command = add(
        "stream",
        "Keep a stored result current as line-table files land.",
        commands.stream,
    )
    command.add_argument("name", choices=STREAMS)
    command.add_argument("landing", help="the folder to watch")
    command.add_argument(
        "root", help="the folder of the stored result and the checkpoint"
    )
    ending = command.add_mutually_exclusive_group()
    ending.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, as in '1 minute'; else stop when drained",
    )
    ending.add_argument("--export", metavar="DIR", help=_EXPORT_HELP)
    command.add_argument(
        "--max-files", type=int, help="the most files to take in one batch"
    )
    command.add_argument(
        "--stations", metavar="TABLE", help="the station directory, for station_status"
    )
    command.add_argument(
        "--layout",
        choices=TABLE_LAYOUTS,
        help="what the lines are, for delivery_monitor",
    )


def _add_analysis_commands(add: AddCommand) -> None:
    listing = "\n".join(
        f"  {name}\n      {query.__doc__}" for name, query in QUERIES.items()
    )
    options = {
        "epilog": f"queries:\n{listing}",
        "formatter_class": RawDescriptionHelpFormatter,
    }
    command = add(
        "query",
        "Run a query over stored tables and write its result as Parquet.",
        commands.query,
        **options,
    )
    command.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    command.add_argument("data_dir", help="the folder of the tables")
    command.add_argument("output", help=_NEW_FOLDER_HELP)
    command.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="for a model: learn only from before this date",
    )

    command = add(
        "index", "Index the words of a line table, for searching.", commands.index
    )
    command.add_argument("lines", help="a line table")
    command.add_argument("index", help=_NEW_FOLDER_HELP)

    command = add(
        "search", "Find the files that best match some words.", commands.search
    )
    command.add_argument(
        "index", help="the output of the command index, or of the query inverted_index"
    )
    command.add_argument("words", nargs="+", metavar="WORD")
    command.add_argument(
        "--show", type=int, default=10, metavar="N", help="how many files to list"
    )
