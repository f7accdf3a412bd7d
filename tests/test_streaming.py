"""Streaming results match batch results across multiple micro-batches, a restart and a batch replay."""

import os
from datetime import datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyline.functions.times import HOUR
from tallyline.inventory.parsing import parse_readings
from tallyline.inventory.stock import compute_window_means
from tallyline.jobs import loading
from tallyline.operators.words import count_words, text_metrics
from tallyline.plans import streams as plans
from tallyline.sources import readers
from tallyline.sources.tables import SCHEMAS, read_table, stream_rows
from tallyline.sources.text import read_lines, stream_lines
from tallyline.streaming import inventory, words
from tests import made_up
from tests.support import make_arrow_table, assert_matches_sql, rows, write_files


class StreamFixture:
    """Manage a table's file source directory and the output directory of the streaming query that reads it."""

    def __init__(self, spark, root, table):
        self.spark, self.table = spark, table
        self.is_text = table in ("report_lines", "prose_lines")
        self.path = root / "inbox"
        self.root = root
        self.folder = str(root / "stream")
        self.path.mkdir()

    def deliver(self, data):
        """Write an input file with an mtime 30 days before the previous file's, to simulate late-arriving reports."""
        file_index = len(list(self.path.iterdir()))
        file = self.path / (
            f"file 10:0{file_index}" if self.is_text else f"file {file_index}"
        )
        if self.is_text:
            write_files(self.path, {file.name: [row[-1] for row in data]})
        else:
            pq.write_table(make_arrow_table(data, SCHEMAS[self.table]), file)
        mtime = (datetime.now() - timedelta(days=30 * file_index)).timestamp()
        os.utime(file, (mtime, mtime))

    def stream(self):
        if self.is_text:
            return stream_lines(self.spark, str(self.path), files_per_batch=1)
        return stream_rows(self.spark, str(self.path), self.table, files_per_batch=1)

    def catch_up(self, start_query):
        query = start_query(self.stream(), self.folder)
        query.awaitTermination()
        return query

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
        commits_dir = self.root / "stream" / "checkpoint" / "commits"
        latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
        latest_commit.unlink()
        latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)

    def run_with_a_stop(self, start_query):
        data = made_up.awkward_tables()[self.table]
        self.deliver(data[0::3])
        self.deliver(data[1::3])
        self.catch_up(start_query)
        self.forget_last_commit()
        self.deliver(data[2::3])
        assert [
            progress.batchId for progress in self.catch_up(start_query).recentProgress
        ] == [1, 2]
        return self


@pytest.fixture
def inbox(spark, tmp_path):
    return partial(StreamFixture, spark, tmp_path)


def test_window_means(spark, inbox):
    reports = inbox("report_lines").run_with_a_stop(inventory.start_window_means)
    batch_result = compute_window_means(
        parse_readings(read_lines(spark, str(reports.path)))
    )
    assert rows(inventory.read_window_means(spark, reports.folder)) == rows(
        batch_result
    )


def test_loading(spark, inbox, tmp_path):
    reports = inbox("report_lines").run_with_a_stop(inventory.start_loading)
    batch_dir = str(tmp_path / "batch")
    loading.load_readings(spark, str(reports.path), batch_dir)
    assert rows(inventory.read_loaded(spark, reports.folder)) == rows(
        loading.read_loaded_table(spark, batch_dir)
    )
    assert rows(inventory.read_quarantine(spark, reports.folder)) == rows(
        loading.read_quarantine(spark, batch_dir)
    )
    audit_counts = rows(
        inventory.read_load_audit(spark, reports.folder).select(
            "n_loaded", "n_quarantined"
        )
    )
    assert sum(map(sum, audit_counts)) == len(made_up.awkward_tables()["report_lines"])


def test_loading_partitions_input_files_by_size(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    # Synthetic reports with a blank line, a duplicate and a malformed line.
    record = "2024-02-20T08:00:00,NUT000001,Nuts,10"
    small_files = {
        f"small {i}": ["", record, record, f'{record},"unclosed'] for i in range(40)
    }
    files = small_files | {"large": [record] * 20_000, "empty": ""}
    input_dir = write_files(tmp_path / "inbox", files)
    output_dir = tmp_path / "stream"
    inventory.start_loading(
        stream_lines(session, input_dir), str(output_dir)
    ).awaitTermination()

    # Each task writes one part file. The large file spans three partitions and the small files pack into three more.
    assert len(list(output_dir.glob("result/batch=0/status=loaded/part-*"))) == 6
    source_cols = F.substring_index("file_path", "/", -1), "line_no"
    assert rows(
        inventory.read_loaded(session, str(output_dir)).select(*source_cols)
    ) == sorted(
        (name, line_no)
        for name in files
        for line_no, line in enumerate(files[name], start=1)
        if line == record
    )
    assert rows(
        inventory.read_quarantine(session, str(output_dir)).select(
            *source_cols, "reason"
        )
    ) == sorted(
        (name, *rejection)
        for name in small_files
        for rejection in [(1, "no_id_pattern"), (4, "bad_csv")]
    )


def test_loading_restores_session_config_on_completion_stop_or_failure(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", 123)
    original_conf = session.conf.getAll
    lines = stream_lines(session, write_files(tmp_path / "inbox", {"a": "line"}))

    inventory.start_loading(lines, str(tmp_path / "finished")).awaitTermination()
    assert session.conf.getAll == original_conf

    query = inventory.start_loading(lines, str(tmp_path / "finished"), every=HOUR)
    terminated = query.awaitTermination(1)
    running_conf = session.conf.getAll
    query.stop()
    assert not terminated and running_conf != original_conf
    assert session.conf.getAll == original_conf

    failing_lines = lines.withColumn(
        "line", F.raise_error("this batch is meant to fail").cast("string")
    )
    with pytest.raises(StreamingQueryException, match="meant to fail"):
        inventory.start_loading(
            failing_lines, str(tmp_path / "failed")
        ).awaitTermination()
    assert session.conf.getAll == original_conf


def test_current_stock(spark, inbox, awkward_tables):
    output_dir = (
        inbox("stock_readings").run_with_a_stop(inventory.start_current_stock).folder
    )
    assert_matches_sql(
        inventory.read_current_stock(spark, output_dir),
        awkward_tables,
        plans.STREAM_LATEST_PER_KEY_SQL,
    )


def test_distinct_readings(spark, inbox, awkward_tables):
    output_dir = (
        inbox("stock_readings")
        .run_with_a_stop(inventory.start_distinct_readings)
        .folder
    )
    result = inventory.read_distinct_readings(spark, output_dir)
    assert_matches_sql(result, awkward_tables, plans.STREAM_DISTINCT_READINGS_SQL)


def test_running_word_counts(spark, inbox):
    texts = inbox("prose_lines").run_with_a_stop(words.start_running_counts)
    assert rows(words.read_running_counts(spark, texts.folder)) == rows(
        count_words(read_lines(spark, str(texts.path)))
    )


def test_hourly_word_counts(spark, inbox, awkward_tables):
    output_dir = (
        inbox("timed_lines").run_with_a_stop(words.start_windowed_counts).folder
    )
    assert_matches_sql(
        words.read_windowed_counts(spark, output_dir),
        awkward_tables,
        plans.STREAM_WORD_COUNT_SQL,
    )


def test_word_counts_with_metrics(spark, inbox, awkward_tables):
    metrics = text_metrics(6)
    output_dir = (
        inbox("timed_lines")
        .run_with_a_stop(partial(words.start_measured_counts, metrics=metrics))
        .folder
    )
    batch_metrics = words.read_batch_metrics(spark, output_dir)
    assert rows(batch_metrics.select("batch_id")) == [(0,), (1,), (2,)]
    totals = batch_metrics.agg(*metrics.totals()).withColumnRenamed(
        "count_bytes", "n_lines"
    )
    assert_matches_sql(totals, awkward_tables, plans.STREAM_TEXT_METRICS_SQL)
    batch_result = count_words(read_table(spark, awkward_tables, "timed_lines"))
    assert rows(words.read_measured_counts(spark, output_dir)) == rows(batch_result)


def test_closed_window_is_emitted_once_and_evicted_from_state(spark, inbox):
    source = inbox("timed_lines")
    start_query = partial(words.start_closed_windows, wait=HOUR / 2)
    hour_1, hour_2, hour_3 = (datetime(2024, 3, 10, hour) for hour in (1, 2, 3))

    def process_events(*events):
        source.deliver([(0, event_time, line, hour_1) for event_time, line in events])
        query = source.catch_up(start_query)
        return rows(words.read_closed_windows(spark, source.folder)), query

    just_before_close = hour_2 + HOUR / 2 - timedelta(microseconds=1)
    assert (
        process_events(
            (hour_1, "owl"), (just_before_close, "lark"), (hour_3 + 9 * HOUR, None)
        )[0]
        == []
    )
    assert process_events((hour_1, "owl"), (hour_2 + HOUR / 2, ""))[0] == [
        (hour_1, "owl", 2)
    ]
    source.forget_last_commit()
    emitted, query = process_events((hour_1, "too late"), (hour_3 + HOUR / 2, "open"))
    assert emitted == [(hour_1, "owl", 2), (hour_2, "lark", 1)]
    assert query.lastProgress.stateOperators[0].numRowsRemoved == 1


def test_processing_time_query_runs_until_stopped(spark, inbox):
    texts = inbox("prose_lines")
    query = words.start_running_counts(
        texts.stream(), texts.folder, every=timedelta(milliseconds=200)
    )
    try:
        assert rows(words.read_running_counts(spark, texts.folder)) == []
        write_files(texts.root, {"draft": ["one two two"]})
        (texts.root / "draft").rename(texts.path / "text")
        query.processAllAvailable()
        assert rows(words.read_running_counts(spark, texts.folder)) == [
            ("one", 1),
            ("two", 2),
        ]
        assert query.isActive
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize(
    ("limit", "value"), [("BATCH_FILES", 2), ("BATCH_BYTES_PER_PARTITION", 25)]
)
def test_backlog_micro_batches_respect_file_or_byte_limit(
    spark, tmp_path, monkeypatch, limit, value
):
    monkeypatch.setattr(readers, limit, value)
    input_dir = write_files(tmp_path / "in", {f"file {i}": "x" * 100 for i in range(5)})
    writer = (
        stream_lines(spark, input_dir)
        .writeStream.format("noop")
        .trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [2, 2, 1]
