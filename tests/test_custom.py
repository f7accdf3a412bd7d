import re
import uuid
from datetime import datetime, timedelta

import pytest
from pyspark.errors import PythonException

from tallyline.operators.custom import Processor, flat_map_rows, map_rows, process_rows
from tests.made_up import MAX_INT64
from tests.support import make_df, rows


def test_map_rows_preserves_nulls_and_integer_precision(spark):
    df = make_df(
        spark,
        [(MAX_INT64, "é\x00", 0.5), (None, None, None)],
        "n long, text string, x double",
    ).coalesce(1)
    mapped = map_rows(df, lambda *values: repr(values), df.columns, "seen", "string")
    assert [row[-1] for row in rows(mapped)] == [
        "(None, None, None)",
        repr((MAX_INT64, "é\x00", 0.5)),
    ]


def test_map_rows_supports_array_return_type(spark):
    mapped = map_rows(
        spark.range(3), lambda n: list(range(n)) or None, ["id"], "below", "array<int>"
    )
    assert rows(mapped) == [(0, None), (1, [0]), (2, [0, 1])]


def test_flat_map_rows_can_assign_event_times(spark):
    def generate_daily_timestamps(count):
        return [
            (datetime(2024, 3, 9, 2, 30) + timedelta(days=day),) for day in range(count)
        ] or None

    emitted = flat_map_rows(
        spark.range(3),
        generate_daily_timestamps,
        ["id"],
        "event_time timestamp_ntz",
        keep=["id"],
    )
    first = datetime(2024, 3, 9, 2, 30)
    second = datetime(2024, 3, 10, 2, 30)
    assert rows(emitted) == [(1, first), (2, first), (2, second)]


@pytest.fixture
def diarist(tmp_path):
    """Return a processor class whose instances each log their lifecycle calls to a file on teardown."""

    class RecordingProcessor(Processor):
        def __init__(self, divisor):
            self.divisor = divisor

        def setup(self):
            self.calls = "setup "

        def start_bundle(self):
            self.calls += "("

        def process(self, number):
            self.calls += "."
            yield (number // self.divisor,)

        def finish_bundle(self):
            self.calls += ")"

        def teardown(self):
            (tmp_path / uuid.uuid4().hex).write_text(self.calls + " teardown")

    return RecordingProcessor


@pytest.mark.usefixtures("tiny_blocks")
def test_processor_setup_and_teardown_run_once_per_instance(spark, tmp_path, diarist):
    halves = process_rows(
        spark.range(60, numPartitions=3), diarist(2), ["id"], "half long"
    )
    assert rows(halves) == [(number // 2,) for number in range(60)]
    assert [log_file.read_text() for log_file in tmp_path.iterdir()] == [
        "setup (.......)(.......)(......) teardown"
    ] * 3


def test_processor_error_runs_teardown_and_fails_job(spark, tmp_path, diarist):
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        process_rows(
            spark.range(5, numPartitions=1), diarist(0), ["id"], "half long"
        ).collect()
    call_logs = [log_file.read_text() for log_file in tmp_path.iterdir()]
    assert call_logs and all(
        re.fullmatch(r"setup \(\. teardown", call_log) for call_log in call_logs
    )
