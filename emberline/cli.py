"""Run a batch job, streaming job or predefined query from an input to an output directory."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from emberline.jobs import loads, merges, publishing, training
from emberline.jobs.refresh import MonthlyRefresh
from emberline.operators.relational import column_ddl
from emberline.operators.scoring import ScoreSpec
from emberline.plans.features import DAILY_SCORE
from emberline.plans.ingest import default_catalog
from emberline.queries import deliveries, indicators, models, scores, streams
from emberline.runtime import get_session
from emberline.series import PAGE_SOURCES, START_DATE, WORKBOOK_SOURCES
from emberline.sinks.tables import StoredTable
from emberline.sources.archive import TABLE_SCHEMAS
from emberline.sources.corrections import read_corrections
from emberline.sources.payloads import read_payloads
from emberline.sources.series_csv import scan_master, scan_side_series
from emberline.sources.workbooks import RULES, read_grids
from emberline.streaming import feed, panels
from emberline.streaming.deliveries import PayloadIngest, WorkbookIntake

QUERIES = {
    name: function
    for module in (deliveries, indicators, scores, models, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
FEED_STREAMS = {
    "month-ends": feed.MonthEndPanel,
    "curve-spread": feed.CurveSpread,
    "percentiles": feed.CurrentPercentile,
    "labels": feed.BarrierLabels,
    "monitor": feed.DeliveryMonitor,
}


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Run all loads, then publish scores and tactical reports; reuse a --run-id to resume."""
    MonthlyRefresh(spark, args.input, args.output, args.run_id, args.start).run()


def load_masters(spark: SparkSession, args: Namespace) -> None:
    """Load landed JSON responses into the daily and monthly master tables."""
    loads.load_masters(spark, args.input, args.output, args.start)


def load_pages(spark: SparkSession, args: Namespace) -> None:
    """Load landed web pages into month-end series."""
    loads.load_page_series(
        spark, args.input, args.output, args.sources, _parse_date_formats(args)
    )


def load_workbooks(spark: SparkSession, args: Namespace) -> None:
    """Load the workbooks in each market's directories into month-end series."""
    rules = [rule for rule in RULES if rule.source_name in args.sources]
    loads.load_workbook_series(
        spark, args.input, args.output, rules, _parse_date_formats(args)
    )


def decode_workbooks(spark: SparkSession, args: Namespace) -> None:
    """Decode every landed workbook and store its cells."""
    loads.decode_workbooks(spark, args.input, args.output)


def scan_corrections(spark: SparkSession, args: Namespace) -> None:
    """Validate landed CSV corrections line by line, without applying them."""
    loads.scan_corrections(spark, args.input, args.output)


def audit(spark: SparkSession, args: Namespace) -> None:
    """Quarantine every landed delivery that a loader would reject."""
    loads.audit_landing(spark, args.input, args.output, args.strict)


def score(spark: SparkSession, args: Namespace) -> None:
    """Publish the heat score history and its JSON feed from a series directory."""
    publishing.publish_score_history(spark, args.input, args.output)
    publishing.publish_score_feed(spark, args.input, args.output)


def daily_score(spark: SparkSession, args: Namespace) -> None:
    """Publish a composite score of the daily features."""
    spec = (
        ScoreSpec.from_dict(json.loads(args.spec.read_text()))
        if args.spec
        else DAILY_SCORE
    )
    publishing.publish_daily_score(spark, args.input, args.output, spec)


def report(spark: SparkSession, args: Namespace) -> None:
    """Publish each market's tactical report from a series directory."""
    publishing.publish_tactical_reports(spark, args.input, args.output)


def train(spark: SparkSession, args: Namespace) -> None:
    """Train and save rally and decline models, per market or pooled across all markets."""
    job = training.train_pooled_models if args.pooled else training.train_market_models
    job(scan_master(spark, args.input, "daily_master"), args.output)


def merge_payloads(spark: SparkSession, args: Namespace) -> None:
    """Merge landed responses into the daily master table, initialized from --series if missing."""
    if not merges.daily_table(spark, args.output).exists():
        merges.store_daily_master(
            scan_master(spark, args.series, "daily_master"), args.output
        )
    payloads_df = read_payloads(spark, f"{args.input}/payloads")
    merges.merge_payloads(payloads_df, default_catalog(spark), args.output, args.start)


def merge_corrections(spark: SparkSession, args: Namespace) -> None:
    """Merge landed corrections into the stored side series and rescore the affected markets."""
    monthly_df = scan_master(spark, args.series, "monthly_master")
    if not merges.side_table(spark, args.output).exists():
        merges.store_side_series(scan_side_series(spark, args.series), args.output)
    csv_files_df = read_corrections(spark, f"{args.input}/corrections")
    merges.correct_and_rescore(csv_files_df, monthly_df, args.output)


def refresh_sides(spark: SparkSession, args: Namespace) -> None:
    """Reload stored side series from landed pages and workbooks, and update affected scores."""
    monthly_df = scan_master(spark, args.series, "monthly_master")
    if not merges.side_table(spark, args.output).exists():
        merges.store_side_series(scan_side_series(spark, args.series), args.output)
    merges.refresh_side_series(
        spark, args.input, args.output, _parse_date_formats(args)
    )
    merges.update_score_history(monthly_df, args.output)


def merge_revisions(spark: SparkSession, args: Namespace) -> None:
    """Merge a Parquet batch of feed messages into each observation's version history."""
    messages_df = spark.read.schema(TABLE_SCHEMAS["observations"]).parquet(args.input)
    merges.merge_revisions(messages_df, args.output)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Process files that have arrived since the last run; with --every, keep polling for more."""
    static_dir = args.static or args.output
    if args.name == "payloads":
        job_factory = partial(
            PayloadIngest, catalog=default_catalog(spark), start=args.start
        )
    elif args.name == "workbooks":
        job_factory = partial(
            WorkbookIntake, grids=read_grids(spark, f"{static_dir}/grids")
        )
    elif args.name == "alerts":
        job_factory = partial(
            panels.RegimeAlerts, sides=scan_side_series(spark, static_dir)
        )
    elif args.name == "predictions":
        job_factory = partial(
            panels.TacticalScoring,
            models=_read_models(spark, static_dir),
            start=args.start,
        )
    else:
        job_factory = FEED_STREAMS[args.name]
    job = job_factory(spark, f"{args.output}/streams/{args.name}")
    job.start(args.input, args.files, args.format, args.every).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against an archive and store the result."""
    result_df = QUERIES[args.name](spark, args.input)
    StoredTable(spark, f"{args.output}/{args.name}", column_ddl(result_df)).overwrite(
        result_df
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="emberline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        handler: Callable[[SparkSession, Namespace], None], with_start: bool = False
    ) -> Callable:
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("--input", required=True, help="the folder to read")
        subparser.add_argument("--output", required=True, help="the folder to write")
        if with_start:
            subparser.add_argument(
                "--start",
                type=date.fromisoformat,
                default=START_DATE,
                help="first date to keep",
            )
        return subparser.add_argument

    add_command(refresh, with_start=True)(
        "--run-id", required=True, help="for example the month"
    )
    add_command(load_masters, with_start=True)
    add_pages_arg, add_workbooks_arg, add_sides_arg = map(
        add_command, (load_pages, load_workbooks, refresh_sides)
    )
    add_pages_arg("--sources", nargs="+", choices=PAGE_SOURCES, default=PAGE_SOURCES)
    add_workbooks_arg(
        "--sources", nargs="+", choices=WORKBOOK_SOURCES, default=WORKBOOK_SOURCES
    )
    add_sides_arg("--series", required=True, help="folder of series")
    for add_arg in (add_pages_arg, add_workbooks_arg, add_sides_arg):
        add_arg(
            "--date-format",
            nargs=2,
            action="append",
            metavar=("SOURCE", "FORMAT"),
            help="a format such as dd.MM.yyyy, in place of the source's usual ones; repeatable",
        )
    for command in (decode_workbooks, scan_corrections, score, report, merge_revisions):
        add_command(command)
    add_command(audit)(
        "--strict", action="store_true", help="fail if anything is refused"
    )
    add_command(daily_score)(
        "--spec", type=Path, help="JSON file with pillars, warm-up and bands"
    )
    add_command(train)("--pooled", action="store_true", help="fit all markets together")
    add_command(merge_payloads, with_start=True)(
        "--series", required=True, help="folder of series"
    )
    add_command(merge_corrections)("--series", required=True, help="folder of series")
    add_command(query)(
        "name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s"
    )

    add_arg = add_command(stream, with_start=True)
    add_arg(
        "name",
        choices=[*FEED_STREAMS, "payloads", "workbooks", "alerts", "predictions"],
    )
    add_arg(
        "--static",
        help="folder with the grids, side series or models; by default the output",
    )
    add_arg("--format", choices=["parquet", "json"], default="parquet")
    add_arg("--files", type=int, help="most files per batch")
    add_arg("--every", help="time between batches, such as '1 minute'")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or get_session(), args)


def _parse_date_formats(args: Namespace) -> dict[str, list[str]]:
    formats = {}
    for source, date_format in args.date_format or ():
        formats.setdefault(source, []).append(date_format)
    return formats


def _read_models(spark: SparkSession, store_dir: str) -> DataFrame:
    table = training.market_models_table(spark, store_dir)
    if not table.exists():
        raise FileNotFoundError(f"{table.path} holds no models; run 'train' first.")
    return table.read()
