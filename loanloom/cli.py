"""Command-line interface: one subcommand per job, each taking paths on any Hadoop file system."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs import evaluation, exports, history, records, requests, updates
from loanloom.jobs.features import (
    build_feature_matrix_at_cutoffs,
    write_feature_records,
)
from loanloom.jobs.open_schema import FIELD_TYPES, write_open_features
from loanloom.jobs.summary import write_customer_summary
from loanloom.logical_types import LogicalType
from loanloom.models.default_risk import score_defaults
from loanloom.operators.joins import Ids
from loanloom.primitives import UnknownPrimitiveError
from loanloom.sources.documents import read_document_lines, read_documents
from loanloom.sources.sinks import require_new, write_all, write_parquet
from loanloom.streaming import feed, files, gaps, runner
from loanloom.workspace import default_settings

log = logging.getLogger(__name__)

# Spark's default packs at most 32 small files into a task, so task startup overhead would dominate.
SESSION_DEFAULTS = {"spark.sql.files.openCostInBytes": "256k"}

Job = Callable[[SparkSession, argparse.Namespace], object]

_FILE_STREAMS = {
    "customer-features": files.start_customer_summary,
    "documents": files.start_document_ingest,
}
_FEED_STREAMS = {
    "loans": feed.start_loan_upsert,
    "days": feed.start_daily_summary,
    "pace": feed.start_borrowing_pace,
    "gaps": gaps.start_message_gaps,
}

_PATH_HELP = {
    "csv": "folder of headed loan CSV files",
    "documents": "folder of nested JSON documents",
    "loans": "Parquet loan table",
    "feed": "Parquet table of loan messages",
    "requests": "Parquet table of requests",
    "cutoffs": "Parquet table of cutoff_id, customer_id and cutoff_date",
    "source": "folder in which input files arrive",
    "output": "folder for the results",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. The master and all other settings come from ``spark-submit`` or Spark's defaults."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)

    spark = SparkSession.builder.appName(f"loanloom {args.command}").getOrCreate()
    try:
        with default_settings(spark, SESSION_DEFAULTS):
            args.job(spark, args)
    except (FileExistsError, FileNotFoundError, UnknownPrimitiveError) as error:
        parser.error(str(error))
    log.info(
        "Finished %s",
        {name: value for name, value in vars(args).items() if name != "job"},
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="loanloom", description="Feature engineering for loan data on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, job: Job, *paths: str) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for path in (*paths, "output"):
            command.add_argument(path, help=_PATH_HELP[path])
        if "documents" in paths:
            command.add_argument(
                "--lines",
                action="store_true",
                help="each line, not each file, is a document",
            )
        return command

    summary = add_command("customer-features", _customer_features, "csv")
    summary.add_argument(
        "--variances", action="store_true", help="add the variances of fee and amount"
    )

    features = add_command("features", _features, "documents")
    infer_features = add_command("infer-features", _infer_features, "documents")
    infer_features.add_argument(
        "--declare",
        nargs="+",
        type=_declared_field,
        default=[],
        metavar="NAME=TYPE",
        help="override inferred types",
    )
    at_cutoffs = add_command(
        "features-at-cutoffs", _features_at_cutoffs, "loans", "cutoffs"
    )
    drift = add_command("drift", _drift, "loans")
    drift.add_argument(
        "--days",
        nargs=2,
        type=date.fromisoformat,
        required=True,
        metavar=("EARLIER", "LATER"),
    )
    for command in (
        features,
        infer_features,
        at_cutoffs,
        drift,
        add_command("correlations", _correlations, "loans"),
    ):
        command.add_argument(
            "--transforms",
            nargs="*",
            metavar="NAME",
            help="omit for the defaults; empty for none",
        )
        command.add_argument(
            "--aggregations", nargs="*", metavar="NAME", help="as for --transforms"
        )
    for command in (features, infer_features, at_cutoffs):
        command.add_argument(
            "--scope",
            choices=("table", "entity"),
            default="table",
            help="reach of lags and ranks",
        )
        command.add_argument(
            "--calendar", help="Parquet holiday calendar for the holiday primitives"
        )
    for command in (features, infer_features):
        command.add_argument(
            "--max-depth",
            type=int,
            default=2,
            help="how many primitives may be stacked",
        )
        command.add_argument(
            "--cutoff", type=date.fromisoformat, help="ignore loans after this day"
        )

    for command in (features, add_command("raw-records", _raw_records, "documents")):
        selection = command.add_mutually_exclusive_group()
        selection.add_argument(
            "--customers",
            nargs="*",
            metavar="ID",
            help="keep only these; by default everyone",
        )
        selection.add_argument(
            "--customer-table",
            help="Parquet table whose first column lists the customers to keep",
        )

    add_command("validate", _validate, "documents")
    add_command("normalize", _normalize, "loans")
    add_command("time-order", _time_order, "loans")
    add_command("answer-requests", _answer_requests, "requests", "loans")
    add_command("at-cutoffs", _at_cutoffs, "loans", "cutoffs")
    add_command("loan-history", _loan_history, "loans")
    add_command("backfill", _backfill, "loans").add_argument(
        "--dates", nargs="+", type=date.fromisoformat, required=True
    )
    add_command("merge", _merge, "loans", "feed")
    add_command("refresh", _refresh, "loans", "feed")
    add_command("score", _score, "loans").add_argument(
        "--since", type=date.fromisoformat, required=True
    )
    add_command("backtest", _backtest, "loans").add_argument(
        "--since", type=date.fromisoformat, required=True
    )

    stream = add_command("stream", _stream, "source")
    stream.add_argument(
        "--keep",
        choices=[*_FILE_STREAMS, *_FEED_STREAMS],
        required=True,
        help="what to keep current",
    )
    stream.add_argument(
        "--interval",
        help='keep running, with a batch every "1 minute" or so; by default catch up',
    )
    stream.add_argument("--max-files", type=int, help="the most files in one batch")

    for command in (summary, infer_features, stream):
        command.add_argument(
            "--date-pattern",
            help="Spark pattern of the dates, if they are not day/month/year",
        )
    return parser


def _customer_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Summarise loan CSV files into the income and eleven fixed features per customer, as Parquet."""
    write_customer_summary(
        spark, args.csv, args.output, args.variances, args.date_pattern
    )


def _features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Synthesise features per customer from JSON documents, as JSON records."""
    request = (args.transforms, args.aggregations, _customers(spark, args))
    write_feature_records(
        _documents(spark, args),
        args.output,
        *request,
        **_synthesis_options(spark, args),
    )
    _warn_on_rejected_documents(spark, args)


def _infer_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Synthesise features per customer from whatever fields the loans in JSON documents have."""
    request = (
        args.transforms,
        args.aggregations,
        dict(args.declare),
        args.date_pattern,
    )
    write_open_features(
        _documents(spark, args),
        args.output,
        *request,
        **_synthesis_options(spark, args),
    )
    _warn_on_rejected_documents(spark, args)


def _features_at_cutoffs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Synthesise features for each listed customer as of the listed day, as Parquet."""
    require_new(spark, args.output)
    tables = map(spark.read.parquet, (args.loans, args.cutoffs))
    matrix, _ = build_feature_matrix_at_cutoffs(
        *tables, args.transforms, args.aggregations, **_synthesis_options(spark, args)
    )
    write_parquet(matrix, args.output)


def _raw_records(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the typed, valid loans in JSON documents as flat JSON records."""
    records.write_raw_records(
        _documents(spark, args), args.output, _customers(spark, args)
    )
    _warn_on_rejected_documents(spark, args)


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split the loans in JSON documents into a valid table and a quarantine."""
    records.write_validated_loans(_documents(spark, args), args.output)


def _normalize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split the flat loan table into a customer table and a related loan table."""
    exports.write_normalized(spark.read.parquet(args.loans), args.output)


def _time_order(spark: SparkSession, args: argparse.Namespace) -> None:
    """Number the loans in time order and export them in that order."""
    exports.write_in_time_order(spark.read.parquet(args.loans), args.output)


def _answer_requests(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a table of raw-record and feature requests at once."""
    require_new(spark, args.output)
    requests_df = spark.read.parquet(args.requests)
    loans = spark.read.parquet(args.loans)
    results = (
        *requests.answer_raw_requests(requests_df, loans),
        *requests.answer_feature_requests(requests_df, loans),
    )
    write_all(
        dict(
            zip(("records", "invalid_records", "features", "voided_requests"), results)
        ),
        args.output,
    )


def _at_cutoffs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Summarise each listed customer's loans as of the listed day."""
    write_parquet(
        history.summarize_at_cutoffs(
            *map(spark.read.parquet, (args.loans, args.cutoffs))
        ),
        args.output,
    )


def _loan_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Give every loan the features of the customer's strictly earlier loans."""
    write_parquet(history.loan_history(spark.read.parquet(args.loans)), args.output)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the missing dates to a table of snapshots of the customer summary."""
    history.backfill_snapshots(spark.read.parquet(args.loans), args.dates, args.output)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the message feed into a stored copy of the loan table."""
    updates.merge_feed(
        spark.read.parquet(args.loans), spark.read.parquet(args.feed), args.output
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the stored summaries of the customers whom the message feed affects."""
    updates.refresh_features(
        spark.read.parquet(args.loans), spark.read.parquet(args.feed), args.output
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Learn default risk from the loans before a day and score all loans from that day on."""
    write_parquet(
        score_defaults(spark.read.parquet(args.loans), args.since), args.output
    )


def _backtest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Measure how well each fixed feature, taken before a day, predicts default on the next loan."""
    write_parquet(
        evaluation.backtest_summary(spark.read.parquet(args.loans), args.since),
        args.output,
    )


def _drift(spark: SparkSession, args: argparse.Namespace) -> None:
    """Measure how far each numeric synthesised feature's distribution has moved between two days."""
    loans = spark.read.parquet(args.loans)
    write_parquet(
        evaluation.measure_drift(loans, *args.days, args.transforms, args.aggregations),
        args.output,
    )


def _correlations(spark: SparkSession, args: argparse.Namespace) -> None:
    """Correlate every two numeric synthesised features across customers."""
    loans = spark.read.parquet(args.loans)
    write_parquet(
        evaluation.correlate_features(loans, args.transforms, args.aggregations),
        args.output,
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep stored tables current while CSV files, JSON documents or feed messages arrive."""
    options = {"maxFilesPerTrigger": args.max_files} if args.max_files else {}
    if args.date_pattern:
        if args.keep != "customer-features":
            raise SystemExit(
                "Of the streams, only customer-features takes a --date-pattern."
            )
        options["date_pattern"] = args.date_pattern
    if args.keep in _FILE_STREAMS:
        start_query = partial(_FILE_STREAMS[args.keep], spark, args.source, **options)
    else:
        start_query = partial(
            _FEED_STREAMS[args.keep], feed.stream_feed(spark, args.source, **options)
        )
    runner.run_stream(spark, lambda: start_query(args.output, args.interval))


def _documents(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (read_document_lines if args.lines else read_documents)(
        spark, args.documents
    )


def _declared_field(text: str) -> tuple[str, LogicalType]:
    name, _, label = text.rpartition("=")
    types = {logical_type.label: logical_type for logical_type in FIELD_TYPES}
    if not name or label not in types:
        raise argparse.ArgumentTypeError(
            f"expected NAME=TYPE with one of the types {', '.join(types)}"
        )
    return name, types[label]


def _synthesis_options(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, object]:
    options = {
        name: value
        for name, value in vars(args).items()
        if name in ("max_depth", "scope", "cutoff")
    }
    return options | {
        "calendar": spark.read.parquet(args.calendar) if args.calendar else None
    }


def _customers(spark: SparkSession, args: argparse.Namespace) -> Ids:
    return (
        spark.read.parquet(args.customer_table)
        if args.customer_table
        else args.customers
    )


def _warn_on_rejected_documents(spark: SparkSession, args: argparse.Namespace) -> None:
    report_path = f"{args.output}/rejected"
    rejected_count = spark.read.text(report_path).count()
    if rejected_count:
        log.warning(
            "%d document(s) were rejected, and none of their loans count; see %s",
            rejected_count,
            report_path,
        )
