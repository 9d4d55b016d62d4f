"""Harvest, land and report species occurrence records with Apache Spark."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from biotally.feeds import SOURCES
from biotally.operators.ingest import ingest_strict, ingest_tolerant
from biotally.operators.saved_reports import (
    COUNT_REPORT_FOLDERS,
    format_count_lines,
    get_report_folder,
)
from biotally.operators.window_reports import list_sources
from biotally.plans import stages
from biotally.plans.catalog import JOBS, get_job_description, writes_output
from biotally.session import build_session
from biotally.sources.parquet import read_occurrences
from biotally.sources.topics import FileTopics, KafkaTopics, Topics
from biotally.streaming.harvest import poll_feeds
from biotally.streaming.ingest import STARTING_OFFSETS, ingest_messages

PARSERS = {"tolerant": ingest_tolerant, "strict": ingest_strict}


def _create_topics(spark: SparkSession, options: argparse.Namespace) -> Topics:
    return (
        KafkaTopics(options.kafka)
        if options.kafka
        else FileTopics(options.log).create(spark)
    )


def _print_lines(lines: DataFrame) -> None:
    for (line,) in lines.toLocalIterator():
        print(line)


def _list_jobs(options: argparse.Namespace) -> None:
    width = max(map(len, JOBS))
    for name, job in JOBS.items():
        print(f"{name:{width}}  {get_job_description(job)}")


def _run_job(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    job_kwargs = {"output_dir": options.output} if writes_output(job) else {}
    result = job(build_session(options.job), options.data, **job_kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=False)


def _run_harvest(options: argparse.Namespace) -> None:
    spark = build_session("harvest")
    poll_feeds(
        spark,
        options.pages,
        _create_topics(spark, options),
        options.checkpoint,
        options.sources,
    )
    spark.streams.awaitAnyTermination()


def _run_ingest(options: argparse.Namespace) -> None:
    spark = build_session("ingest")
    ingest_messages(
        spark,
        _create_topics(spark, options),
        options.table,
        options.checkpoint,
        PARSERS[options.parser],
        options.start,
        by_day=options.by_day,
        trigger=options.every,
    ).awaitTermination()


def _report(options: argparse.Namespace) -> None:
    save_report = (
        stages.save_narrow_reports if options.narrow else stages.save_wide_report
    )
    save_report(
        read_occurrences(build_session("report"), options.table), options.output
    )


def _print_counts(options: argparse.Namespace) -> None:
    spark = build_session("count")
    report = stages.read_latest_narrow_report(
        spark, options.output, get_report_folder(options.by)
    )
    lines = format_count_lines(report, options.by).orderBy(
        "window_start", "ordinal", "line"
    )
    _print_lines(lines.select("line"))


def _print_sources(options: argparse.Namespace) -> None:
    occurrences = read_occurrences(build_session("sources"), options.table)
    _print_lines(list_sources(occurrences).orderBy("position").select("source"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="biotally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action, summary: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    stream, table, reports = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    transport = stream.add_mutually_exclusive_group(required=True)
    transport.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    transport.add_argument(
        "--log", metavar="FOLDER", help="a message log kept as Parquet"
    )
    stream.add_argument("--checkpoint", required=True, help="where progress is saved")
    table.add_argument("--table", required=True, help="the landed occurrence table")
    reports.add_argument(
        "--output", required=True, help="the folder that holds the reports"
    )

    add_command("jobs", _list_jobs, "list the ready-made jobs")

    run = add_command("run", _run_job, "run a job over a folder of tables")
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument(
        "--data", required=True, help="the folder of <table>.parquet inputs"
    )
    run.add_argument(
        "--output", help="where a job that writes keeps its files and its progress"
    )
    run.add_argument(
        "--save", help="a new Parquet folder for the result; else its top is shown"
    )

    harvest = add_command(
        "harvest", _run_harvest, "poll live feeds and publish their records", stream
    )
    harvest.add_argument("sources", nargs="+", choices=SOURCES)
    harvest.add_argument(
        "--pages", required=True, help="the table that fetched pages are kept in"
    )

    ingest = add_command(
        "ingest", _run_ingest, "land messages as occurrence rows", stream, table
    )
    ingest.add_argument("--parser", choices=PARSERS, default="tolerant")
    ingest.add_argument(
        "--start",
        choices=STARTING_OFFSETS,
        default="latest",
        help="for the first run only",
    )
    ingest.add_argument(
        "--by-day", action="store_true", help="keep a folder per arrival day"
    )
    ingest.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '10 seconds'"
    )

    report = add_command(
        "report", _report, "write the wide report as CSV", table, reports
    )
    report.add_argument(
        "--narrow", action="store_true", help="write the narrow reports instead"
    )

    count = add_command(
        "count", _print_counts, "print counts from the newest narrow reports", reports
    )
    count.add_argument("by", choices=COUNT_REPORT_FOLDERS)

    add_command(
        "sources", _print_sources, "list the sources in order of first arrival", table
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command-line interface."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("biotally").setLevel(logging.INFO)
    options.action(options)
