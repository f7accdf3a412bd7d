"""Inventory report jobs that read text files and write one text output per report."""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.inventory import reports
from tallyline.inventory.parsing import data_lines, preparse_columns, parse_records
from tallyline.session import temporary_defaults
from tallyline.sources.outputs import Output, validate_outputs
from tallyline.sources.paths import escape_glob, join_path, require_path
from tallyline.sources.scratch import cached, scratch_scope, store
from tallyline.sources.text import (
    ARRIVAL_ORDER,
    read_folder_lines,
    read_lines,
    write_lines,
)

# Disable columnar compression: blocks are already compressed when written to disk, and encoding
# the columns first would hash the file path of every row.
_DISK_CACHE_DEFAULTS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


@dataclass(frozen=True)
class Report:
    """Definition of a report that either transforms parsed records or passes raw lines through.

    ``parses`` lists the typed columns that the report parses from the record fields.
    """

    summary: str
    rows: Callable[[DataFrame], DataFrame]
    on_records: bool = True
    parses: tuple[str, ...] = ()

    @property
    def text_column(self) -> str:
        return "report_line" if self.on_records else "line"


REPORTS = {
    "copy": Report("every line, unchanged", lambda lines: lines, on_records=False),
    "clean": Report(
        "the data lines, without titles and headers", data_lines, on_records=False
    ),
    "keyed_report": Report(
        "every record under its item id",
        partial(reports.keyed_report, keep=ARRIVAL_ORDER),
    ),
    "event_time": Report(
        "every record with its own time",
        partial(reports.event_time_report, keep=ARRIVAL_ORDER),
        parses=("event_time",),
    ),
    "latest": Report(
        "each item's last quantity to arrive",
        partial(reports.latest_report, arrival=ARRIVAL_ORDER),
        parses=("qty",),
    ),
    "quantity_total": Report(
        "the sum of each item's quantities",
        reports.quantity_total_report,
        parses=("qty",),
    ),
    "windowed_mean": Report(
        "each item's mean per 30-day window",
        reports.windowed_mean_report,
        parses=("event_time", "qty"),
    ),
    "pairwise_mean": Report(
        "each item's pairwise average per 30-day window, which weighs later arrivals more",
        partial(reports.pairwise_mean_report, arrival=ARRIVAL_ORDER),
        parses=("event_time",),
    ),
}

STANDARD_REPORTS = tuple(name for name in REPORTS if name != "pairwise_mean")


def run_report(
    spark: SparkSession,
    name: str,
    input_path: str,
    output_path: str,
    *,
    single_file: bool = False,
    rows_path: str | None = None,
) -> DataFrame:
    """Write the report ``name`` for the files at ``input_path`` and return its typed rows.

    Arrival order follows file path order, and lines that the report cannot use are dropped. With
    ``single_file``, the output is one plain file, with records sorted by arrival order and items by
    id. With ``rows_path``, the typed rows are materialized there as Parquet; otherwise, actions on
    the returned DataFrame recompute them.
    """
    report = _look_up(name)
    validate_outputs(
        spark, [Output(output_path, is_file=single_file), rows_path], input_path
    )
    lines = read_lines(spark, input_path)
    report_df = report.rows(parse_records(lines) if report.on_records else lines)
    sort_columns = [
        column
        for column in ARRIVAL_ORDER
        if single_file and column in report_df.columns
    ]
    if not sort_columns:
        report_df = report_df.drop(*ARRIVAL_ORDER)
    if rows_path is not None:
        report_df = store(report_df, rows_path)
    write_lines(
        report_df,
        output_path,
        report.text_column,
        single_file=single_file,
        order=sort_columns,
    )
    return report_df.drop(*sort_columns)


def run_reports(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    names: Sequence[str] = STANDARD_REPORTS,
) -> dict[str, int]:
    """Write each named report to ``output_path/<name>`` and return the line count per report.

    All names and paths are validated before anything is written. Input files are listed once, so
    all reports cover the same files even if new ones arrive during the run. If multiple reports
    need parsed records, the input is also read and parsed once and cached on executor disks.
    Partitions lost with an executor are recomputed from the source files.
    """
    outputs = {
        name: Output(join_path(require_path(output_path), name)) for name in names
    }
    _validate_request(spark, outputs, input_path)
    return _write_reports(read_lines(spark, input_path), outputs)


def publish_reports(
    spark: SparkSession, folder: str, glob: str, file_paths: Mapping[str, str]
) -> dict[str, int]:
    """Like ``run_reports``, but read files in ``folder`` matching ``glob`` and write one plain file per report.

    Each report is written to its exact path in ``file_paths``; a report with no lines produces an
    empty file. A rerun overwrites only those files.
    """
    outputs = {name: Output(path, is_file=True) for name, path in file_paths.items()}
    _validate_request(spark, outputs, join_path(escape_glob(folder), glob))
    return _write_reports(read_folder_lines(spark, folder, glob), outputs)


def _validate_request(
    spark: SparkSession, outputs: Mapping[str, Output], input_path: str
) -> None:
    for name in outputs:
        _look_up(name)
    validate_outputs(spark, outputs.values(), input_path)


def _write_reports(lines: DataFrame, outputs: Mapping[str, Output]) -> dict[str, int]:
    chosen = {name: REPORTS[name] for name in outputs}
    use_cache = sum(report.on_records for report in chosen.values()) > 1
    sources = (
        _cache_report_inputs(lines, chosen.values())
        if use_cache
        else nullcontext((lines, parse_records(lines)))
    )
    with scratch_scope(), sources as (lines_df, records_df):
        return {
            name: _write_report_and_count_lines(
                report, records_df if report.on_records else lines_df, outputs[name]
            )
            for name, report in chosen.items()
        }


@contextmanager
def _cache_report_inputs(
    lines: DataFrame, chosen: Collection[Report]
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the raw lines and parsed records, caching the data the chosen reports need in a single scan."""
    needs_lines = not all(report.on_records for report in chosen)
    typed_columns = {column for report in chosen for column in report.parses}
    parsed_df = preparse_columns(
        parse_records(lines, keep_all=needs_lines), typed_columns
    )
    if needs_lines:
        # Avoid caching a raw line that can be reconstructed by joining its fields with commas.
        reconstructed_line = F.concat_ws(",", "fields")
        parsed_df = parsed_df.withColumn("line", F.nullif("line", reconstructed_line))
        lines = parsed_df.select(
            *ARRIVAL_ORDER, F.coalesce("line", reconstructed_line).alias("line")
        )
    else:
        parsed_df = parsed_df.drop("line")
    with temporary_defaults(lines.sparkSession, _DISK_CACHE_DEFAULTS), cached(
        parsed_df, StorageLevel.DISK_ONLY
    ):
        yield lines, parsed_df.filter(F.isnotnull("item_id")).drop("line")


def _write_report_and_count_lines(
    report: Report, source: DataFrame, output: Output
) -> int:
    report_df = report.rows(source)
    sort_columns = [
        column
        for column in ARRIVAL_ORDER
        if output.is_file and column in report_df.columns
    ]
    return write_lines(
        report_df,
        output.path,
        report.text_column,
        single_file=output.is_file,
        order=sort_columns,
    )


def _look_up(name: str) -> Report:
    if name not in REPORTS:
        raise ValueError(f"unknown report {name!r}; choose from {', '.join(REPORTS)}")
    return REPORTS[name]
