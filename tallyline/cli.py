"""Command-line interface: ``python -m tallyline <command>``. Failed jobs exit with an error."""

import json
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.sql import SparkSession

from tallyline.jobs import loading, merges, reports, word_counts
from tallyline.operators.words import text_metrics
from tallyline.plans.catalog import QUERIES
from tallyline.session import open_session, session_builder
from tallyline.sources.keyed_table import KeyedTable
from tallyline.sources.outputs import validate_outputs
from tallyline.sources.paths import join_path
from tallyline.sources.scratch import store
from tallyline.sources.tables import read_rows, stream_rows
from tallyline.sources.text import stream_lines
from tallyline.streaming import inventory, words


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result, if any, as JSON."""
    args = _build_parser().parse_args(argv)
    spark = open_session(session_builder(f"tallyline {args.command}"))
    if (result := args.run(spark, args)) is not None:
        print(json.dumps(result))


def _run_report_command(spark: SparkSession, args: Namespace) -> None:
    """Generate one report from inventory files."""
    reports.run_report(
        spark,
        args.name,
        args.input,
        args.output,
        single_file=args.single_file,
        rows_path=args.rows,
    )


def _run_reports_command(spark: SparkSession, args: Namespace) -> dict:
    """Generate multiple reports from the same files and print their line counts."""
    return reports.run_reports(spark, args.input, args.output, args.only)


def _publish(spark: SparkSession, args: Namespace) -> dict:
    """Write reports as plain files with the given names and print their line counts."""
    output_paths = {report: join_path(args.output, name) for report, name in args.file}
    return reports.publish_reports(spark, args.input, args.glob, output_paths)


def _run_word_count_command(spark: SparkSession, args: Namespace) -> dict:
    """Count words in text files and print line statistics."""
    return word_counts.run_word_count(
        spark,
        args.input,
        args.output,
        args.small_word_limit,
        single_file=args.single_file,
        rows_path=args.rows,
    ).metrics


def _run_windowed_word_count_command(spark: SparkSession, args: Namespace) -> dict:
    """Assign each line a random timestamp in a two-hour range and count words per hour."""
    return word_counts.run_windowed_word_count(
        spark,
        args.input,
        args.output,
        args.base_time,
        args.seed,
        single_file=args.single_file,
        rows_path=args.rows,
    ).metrics


def _run_load_command(spark: SparkSession, args: Namespace) -> None:
    """Load inventory files into a typed table and quarantine rejected lines."""
    loading.load_readings(spark, args.input, args.output)


def _run_refile_command(spark: SparkSession, args: Namespace) -> None:
    """Partition inventory records into one directory of text files per 30-day window."""
    loading.partition_by_window(
        spark, args.input, args.output, only_window_of=args.only_window_of
    )


def _run_merge_register_command(spark: SparkSession, args: Namespace) -> None:
    """Upsert Parquet readings into the stored stock register."""
    if args.opening_stock:
        merges.initialize_register(
            read_rows(spark, args.opening_stock, "stock_register"), args.output
        )
    merges.upsert_register(read_rows(spark, args.input, "stock_readings"), args.output)


def _run_merge_means_command(spark: SparkSession, args: Namespace) -> None:
    """Merge a named batch of Parquet readings into the stored 30-day means."""
    merges.merge_window_means(
        read_rows(spark, args.input, "stock_readings"), args.output, args.batch
    )


def _run_merge_words_command(spark: SparkSession, args: Namespace) -> None:
    """Merge each new day of timestamped lines from Parquet into the stored word counts."""
    merges.merge_daily_word_counts(
        read_rows(spark, args.input, "timed_lines"), args.output, args.before
    )


def _run_check_words_command(spark: SparkSession, args: Namespace) -> dict:
    """Print the unmerged line count for each day that received late data after merge-words processed it."""
    unmerged_counts = merges.count_unmerged_lines(
        read_rows(spark, args.input, "timed_lines"), args.output
    )
    return {day.isoformat(): n_lines for day, n_lines in unmerged_counts.items()}


def _run_superseded_command(spark: SparkSession, args: Namespace) -> list[str]:
    """List the superseded files that a stored table no longer needs."""
    return KeyedTable(spark, args.input, keys=[]).superseded_paths()


def _run_stream_command(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query that updates its result as files arrive."""
    _, source_type, start_query = _STREAMS[args.name]
    if source_type == "text":
        source = stream_lines(spark, args.input, files_per_batch=args.files_per_batch)
    else:
        source = stream_rows(
            spark, args.input, source_type, files_per_batch=args.files_per_batch
        )
    extra_args = {
        "closed-hours": [args.wait],
        "text-metrics": [text_metrics(args.small_word_limit)],
    }
    start_query(
        source, args.output, *extra_args.get(args.name, []), every=args.every
    ).awaitTermination()


def _run_export_command(spark: SparkSession, args: Namespace) -> None:
    """Export the current result of a merge or streaming job as plain Parquet."""
    validate_outputs(spark, [args.output], args.input)
    store(_RESULT_READERS[args.name][1](spark, args.input), args.output)


def _run_query_command(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a directory of tables and write its result as Parquet."""
    validate_outputs(spark, [args.output], args.input)
    store(QUERIES[args.name].run(spark, args.input), args.output)


_STREAMS = {
    "means": ("30-day means of inventory files", "text", inventory.start_window_means),
    "load": (
        "typed table and quarantine of inventory files",
        "text",
        inventory.start_loading,
    ),
    "words": ("word counts of text files", "text", words.start_running_counts),
    "stock": (
        "current stock from Parquet readings",
        "stock_readings",
        inventory.start_current_stock,
    ),
    "distinct": (
        "Parquet readings, each kept once",
        "stock_readings",
        inventory.start_distinct_readings,
    ),
    "hourly-words": (
        "hourly word counts of Parquet timed lines",
        "timed_lines",
        words.start_windowed_counts,
    ),
    "closed-hours": (
        "the same, each hour published once",
        "timed_lines",
        words.start_closed_windows,
    ),
    "text-metrics": (
        "word counts with metrics per batch",
        "timed_lines",
        words.start_measured_counts,
    ),
}

_RESULT_READERS = {
    "register": ("of merge-register", merges.read_register),
    "merged-means": ("of merge-means", merges.read_window_means),
    "merged-words": ("of merge-words", merges.read_word_counts),
    "means": ("of stream means", inventory.read_window_means),
    "loaded": ("of stream load", inventory.read_loaded),
    "quarantined": ("of stream load", inventory.read_quarantine),
    "words": ("of stream words", words.read_running_counts),
    "stock": ("of stream stock", inventory.read_current_stock),
    "distinct": ("of stream distinct", inventory.read_distinct_readings),
    "hourly-words": ("of stream hourly-words", words.read_windowed_counts),
    "closed-hours": ("of stream closed-hours", words.read_closed_windows),
    "measured-words": ("of stream text-metrics", words.read_measured_counts),
    "text-metrics": ("of stream text-metrics", words.read_batch_metrics),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tallyline", description="Inventory reports and word counts on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[..., Any], choices: Mapping[str, str] | None = None
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        if choices:
            subparser.add_argument(
                "name",
                choices=choices,
                metavar="name",
                help="one of those listed below",
            )
            subparser.epilog = "\n".join(
                f"{choice:32} {summary}" for choice, summary in choices.items()
            )
        subparser.add_argument(
            "--input", required=True, type=_path, help="a path, glob or URI"
        )
        subparser.add_argument("--output", required=True, type=_path, help="a folder")
        subparser.set_defaults(run=handler)
        return subparser

    report_parser = add_command(
        "report",
        _run_report_command,
        {name: report.summary for name, report in reports.REPORTS.items()},
    )
    reports_parser = add_command("reports", _run_reports_command)
    reports_parser.add_argument(
        "--only", nargs="+", choices=reports.REPORTS, default=reports.STANDARD_REPORTS
    )
    publish_parser = add_command("publish", _publish)
    publish_parser.add_argument(
        "--glob", default="*", help="which files of the input folder to read"
    )
    publish_parser.add_argument(
        "--file",
        nargs=2,
        type=_path,
        action="append",
        required=True,
        metavar=("REPORT", "NAME"),
    )
    word_count_parser = add_command("word-count", _run_word_count_command)
    word_count_parser.add_argument(
        "--small-word-limit", type=int, default=word_counts.SMALL_WORD_LIMIT
    )
    windowed_parser = add_command(
        "windowed-word-count", _run_windowed_word_count_command
    )
    windowed_parser.add_argument(
        "--base-time", type=datetime.fromisoformat, help="ISO time, UTC; now by default"
    )
    windowed_parser.add_argument("--seed", type=int, default=0)
    for text_report_parser in (report_parser, word_count_parser, windowed_parser):
        text_report_parser.add_argument(
            "--single-file", action="store_true", help="make the output one plain file"
        )
        text_report_parser.add_argument(
            "--rows", type=_path, help="a folder for the typed rows, as Parquet"
        )

    add_command("load", _run_load_command)
    add_command("refile", _run_refile_command).add_argument(
        "--only-window-of", type=datetime.fromisoformat, metavar="TIME"
    )
    merge_register_parser = add_command("merge-register", _run_merge_register_command)
    merge_register_parser.add_argument(
        "--opening-stock",
        type=_path,
        help="Parquet rows that a new register starts from",
    )
    add_command("merge-means", _run_merge_means_command).add_argument(
        "--batch", required=True, help="the batch's unique name"
    )
    merge_words_parser = add_command("merge-words", _run_merge_words_command)
    merge_words_parser.add_argument(
        "--before",
        type=date.fromisoformat,
        help="the first day to leave; by default the newest",
    )
    add_command("check-words", _run_check_words_command)
    superseded_parser = subparsers.add_parser(
        "superseded",
        help=_run_superseded_command.__doc__,
        description=_run_superseded_command.__doc__,
    )
    superseded_parser.add_argument(
        "--input", required=True, type=_path, help="the table's folder"
    )
    superseded_parser.set_defaults(run=_run_superseded_command)

    stream_parser = add_command(
        "stream",
        _run_stream_command,
        {name: summary for name, (summary, _, _) in _STREAMS.items()},
    )
    stream_parser.add_argument(
        "--every",
        type=_parse_seconds,
        help="seconds between polls; by default, catch up and end",
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--wait",
        type=_parse_seconds,
        default="3600",
        help="seconds that closed-hours waits",
    )
    stream_parser.add_argument(
        "--small-word-limit", type=int, default=word_counts.WINDOWED_SMALL_WORD_LIMIT
    )
    add_command(
        "export",
        _run_export_command,
        {name: origin for name, (origin, _) in _RESULT_READERS.items()},
    )
    add_command(
        "query",
        _run_query_command,
        {name: query.summary for name, query in QUERIES.items()},
    )
    return parser


def _path(text: str) -> str:
    if not text.strip():
        raise ArgumentTypeError("the path is empty")
    return text


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))
