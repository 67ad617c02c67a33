"""Command-line interface with one subcommand per schedulable job."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from comeback import schema
from comeback.cleaning.lines import clean_lines
from comeback.features.table import aggregate_features
from comeback.functions.csv_fields import TIME_FORMAT
from comeback.incremental.features import CustomerFeatureStore
from comeback.incremental.order_log import OrderLog
from comeback.modelling.bundle import ModelBundle
from comeback.plans.repurchase import (
    JobSettings,
    score_exports,
    score_order_log,
    sheet_folder,
)
from comeback.session import build_session
from comeback.settings import CUTOFFS, Cutoffs
from comeback.sources.exports import load_exports
from comeback.sources.score_sheet import complete_sheet, write_score_sheet
from comeback.sources.scratch import materialize
from comeback.streaming import aggregates, feeds
from comeback.streaming.ingest import ExportLoader
from comeback.streaming.lines import CleanedLines, LatestLineVersions
from comeback.streaming.rescoring import CustomerScores

Arguments = argparse.Namespace

_STREAMS = {
    "exports": ExportLoader,
    "line-versions": LatestLineVersions,
    "clean": CleanedLines,
    "customers": aggregates.CustomerActivity,
    "item-months": aggregates.ItemMonthCounts,
    "repeat-buyers": aggregates.ItemRepeatBuyers,
    "labels": aggregates.RepurchaseLabels,
    "scores": CustomerScores,
}


def _run(spark: SparkSession, args: Arguments) -> None:
    """Clean, build features, train and publish all scores. Resumes a run that was stopped."""
    job = score_exports if args.format == "csv" else score_order_log
    settings = JobSettings(
        Cutoffs(args.train_cutoff, args.score_cutoff),
        refit=args.refit,
        recency_from_cutoff=args.recency_from_cutoff,
        time_format=args.time_format,
    )
    print(json.dumps(job(spark, args.input, args.output, settings), indent=2))


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Load a folder of CSV exports into a typed order log and a quarantine."""
    tables = load_exports(spark, args.input, args.output, args.time_format)
    print(json.dumps({name: table.count() for name, table in tables._asdict().items()}))


def _train(spark: SparkSession, args: Arguments) -> None:
    """Fit a model with its codes and embeddings on a Parquet order log, and store it."""
    lines = materialize(clean_lines(spark.read.parquet(args.input)))
    ModelBundle.fit(lines, args.train_cutoff).save(args.output)


def _score(spark: SparkSession, args: Arguments) -> None:
    """Publish scores for a Parquet order log from a stored model, fitting nothing."""
    bundle = ModelBundle.load(spark, args.model)
    lines = materialize(clean_lines(spark.read.parquet(args.input)))
    features = aggregate_features(lines, args.score_cutoff)
    scores = bundle.score(features.customers, features.items)
    write_score_sheet(complete_sheet(lines, scores), sheet_folder(args.output))


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Apply a Parquet delivery of changes to a stored order log and refresh its features."""
    order_log = OrderLog(spark, f"{args.output}/order_log")
    if args.first_version:
        order_log.create(spark.read.parquet(args.first_version))
    order_log.apply(spark.read.parquet(args.input))
    features_path = f"{args.output}/customer_features"
    CustomerFeatureStore(spark, features_path, cutoff=args.score_cutoff).refresh(
        order_log
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Keep tables current from the files that are delivered into a folder."""
    options = {}
    if args.job == "labels":
        options = {"cutoff": args.train_cutoff}
    elif args.job == "scores":
        options = {
            "bundle": ModelBundle.load(spark, args.model),
            "cutoff": args.score_cutoff,
        }
    if args.job == "exports":
        options = {"time_format": args.time_format}
        source = feeds.export_feed(spark, args.input, args.files_per_batch)
    else:
        input_schema = (
            schema.LINE_CHANGE if args.job == "line-versions" else schema.ORDER_LINE
        )
        source = feeds.parquet_feed(
            spark, args.input, input_schema, args.files_per_batch
        )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    _STREAMS[args.job](spark, args.output, **options).start(
        source, **trigger
    ).awaitTermination()


def _normalize_path(text: str) -> str:
    return text.rstrip("/") or text


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="comeback", description="Customer repurchase analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable[[SparkSession, Arguments], None], *cutoffs: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.add_argument(
            "input", type=_normalize_path, help="file or folder to read"
        )
        subparser.add_argument(
            "output", type=_normalize_path, help="folder for the job's results"
        )
        for cutoff in cutoffs:
            subparser.add_argument(
                f"--{cutoff}-cutoff",
                type=date.fromisoformat,
                default=getattr(CUTOFFS, cutoff),
                help=f"first day left out of the history to {cutoff} on (default %(default)s)",
            )
        subparser.set_defaults(action=action)
        return subparser

    run = add_command("run", _run, "train", "score")
    run.add_argument("--format", choices=["csv", "parquet"], default="csv")
    run.add_argument(
        "--refit",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="fit codes and embeddings anew for scoring instead of reusing those of training",
    )
    run.add_argument(
        "--recency-from-cutoff",
        action="store_true",
        help="measure recency from each snapshot's last day instead of the end of the year",
    )
    ingest = add_command("ingest", _ingest)
    add_command("train", _train, "train")
    score = add_command("score", _score, "score")
    score.add_argument(
        "--model", required=True, help="output folder of the train command"
    )
    merge = add_command("merge", _merge, "score")
    merge.add_argument(
        "--first-version", help="Parquet order log to start the stored one from"
    )
    stream = add_command("stream", _stream, "train", "score")
    stream.add_argument("--job", choices=_STREAMS, required=True)
    stream.add_argument(
        "--model", help="output folder of the train command, for --job scores"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream.add_argument("--files-per-batch", type=int, default=feeds.FILES_PER_BATCH)
    for command in (run, ingest, stream):
        command.add_argument(
            "--time-format", default=TIME_FORMAT, help="of pay times in CSV files"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.action is _stream and args.job == "scores" and not args.model:
        parser.error("--job scores needs --model")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("comeback").setLevel(logging.INFO)
    args.action(build_session(), args)
