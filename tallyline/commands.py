"""CLI command handlers. Each takes a Spark session and the parsed arguments."""

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, explode, lit

from tallyline.catalog import QUERIES
from tallyline.intake.importing import import_lines
from tallyline.intake.loading import AccessLogTable, StationReadingsTable
from tallyline.intake.merges import STORES
from tallyline.intake.quality import TABLE_LAYOUTS, Quarantine
from tallyline.intake.retention import RetainedLog
from tallyline.jobs import (
    compare_outputs,
    replay_rejects,
    run_chain,
    run_job,
    run_suite,
    verify_output,
)
from tallyline.plans import JOBS
from tallyline.sources.files import require_absent
from tallyline.sources.tables import read_line_table, read_table
from tallyline.streaming import STREAMS, read_line_stream
from tallyline.text.index import read_inverted_index, search_index, write_inverted_index


class CheckFailed(Exception):
    """Raised when a validation check completes and finds a problem in the data."""


def job(spark: SparkSession, args: Namespace) -> None:
    run_job(
        spark,
        args.plan,
        args.inputs,
        args.output,
        rejects=args.rejects,
        strict=args.strict,
        sep=args.sep,
    )


def chain(spark: SparkSession, args: Namespace) -> None:
    options = {
        "handoff": args.handoff,
        "rejects": args.rejects,
        "strict": args.strict,
        "sep": args.sep,
    }
    run_chain(spark, args.plan, args.inputs, args.output, **options)


def suite(spark: SparkSession, args: Namespace) -> None:
    inputs = {name: getattr(args, name) for name in JOBS if getattr(args, name)}
    run_suite(spark, inputs, args.run_dir, strict=args.strict).orderBy("job_name").show(
        truncate=False
    )


def replay(spark: SparkSession, args: Namespace) -> None:
    replay_rejects(
        spark,
        args.plan,
        args.output,
        args.updated,
        dict(args.replace),
        rejects=args.rejects,
        sep=args.sep,
    )


def verify(spark: SparkSession, args: Namespace) -> None:
    report = verify_output(spark, args.plan, args.output, args.sep).first()
    if report.unreadable:
        raise CheckFailed(
            f"{report.unreadable} of {report.record_count} records cannot be read"
        )
    if report.expected_count not in (None, report.record_count):
        raise CheckFailed(
            f"{report.expected_count} records were written, but {report.record_count} are there"
        )
    if not report.complete:
        raise CheckFailed(
            f"{args.output} has no success marker, or not the size that it was written with"
        )
    if report.out_of_order:
        raise CheckFailed(
            f"{report.out_of_order} of {report.record_count} records are out of order"
        )
    print(f"{report.record_count} records, complete and in order")


def compare(spark: SparkSession, args: Namespace) -> None:
    if mismatches := compare_outputs(spark, args.first, args.second).take(args.show):
        diff = "".join(
            f"\n  {left_count} against {right_count}: {line!r}"
            for line, left_count, right_count in mismatches
        )
        raise CheckFailed(
            f"the outputs differ in how often they hold these lines:{diff}"
        )
    print("the outputs hold the same lines")


def import_files(spark: SparkSession, args: Namespace) -> None:
    import_lines(spark, args.input).write.parquet(args.table, mode="append")


def load_access_log(spark: SparkSession, args: Namespace) -> None:
    AccessLogTable(spark, args.table).load(read_line_table(spark, args.lines))


def load_stations(spark: SparkSession, args: Namespace) -> None:
    StationReadingsTable(spark, args.table).load(
        read_line_table(spark, args.lines), args.strict
    )


def quarantine_tables(spark: SparkSession, args: Namespace) -> None:
    quarantine = Quarantine(spark, args.root)
    quarantine.split(
        {name: read_table(spark, args.data_dir, name) for name in args.tables}
    )
    for name in args.tables:
        print(f"the valid lines of {name} are in {quarantine.clean_folder(name)}")


def query(spark: SparkSession, args: Namespace) -> None:
    require_absent(spark, args.output)
    options = {"cutoff": args.cutoff} if args.cutoff else {}
    QUERIES[args.name](spark, args.data_dir, **options).write.parquet(args.output)


def index(spark: SparkSession, args: Namespace) -> None:
    write_inverted_index(read_line_table(spark, args.lines), args.index)


def search(spark: SparkSession, args: Namespace) -> None:
    search_terms = spark.range(1).select(
        col("id").alias("search"), explode(lit(args.words)).alias("word")
    )
    hits = search_index(read_inverted_index(spark, args.index), search_terms, args.show)
    hits.drop("search").orderBy("pos").show(args.show, truncate=False)


def merge(spark: SparkSession, args: Namespace) -> None:
    store = STORES[args.name](spark, args.root)
    store.merge(read_line_table(spark, args.lines), args.batch)
    if args.export:
        store.result().write.parquet(args.export)


def purge(spark: SparkSession, args: Namespace) -> None:
    for folder in RetainedLog(spark, args.root).purge(args.as_of, args.keep_days):
        print(folder)


def stream(spark: SparkSession, args: Namespace) -> None:
    options = {}
    if args.stations:
        options["stations"] = spark.read.parquet(args.stations)
    if args.layout:
        options["layout"] = TABLE_LAYOUTS[args.layout]
    streaming_job = STREAMS[args.name](spark, args.root, **options)
    streaming_job.start(
        read_line_stream(spark, args.landing, args.max_files), args.every
    ).awaitTermination()
    if args.export:
        streaming_job.result().write.parquet(args.export)
