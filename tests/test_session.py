"""Test the library's handling of session configuration and its executor-side dependencies."""

import subprocess
import sys
from types import SimpleNamespace

from pyspark import cloudpickle

from tallyline.functions.words import WORD_PATTERN
from tallyline.plans.custom import SmallWordCounter
from tallyline.session import open_session, temporary_defaults
from tallyline.sources.numbered import read_numbered_lines
from tallyline.sources.tables import read_table
from tallyline.sources.text import stream_lines
from tests.support import write_files

OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_defaults_do_not_override_user_config(spark):
    session = spark.newSession()
    session.conf.set(OPEN_COST_KEY, 123)
    open_session(SimpleNamespace(getOrCreate=lambda: session))
    with temporary_defaults(session, {OPEN_COST_KEY: 1, MAX_WRITERS_KEY: 7}):
        assert (session.conf.get(OPEN_COST_KEY), session.conf.get(MAX_WRITERS_KEY)) == (
            "123",
            "7",
        )
    assert (
        session.conf.get(OPEN_COST_KEY),
        session.conf.get(MAX_WRITERS_KEY, None),
    ) == ("123", None)


def test_readers_leave_session_config_unchanged(spark, small_tables, tmp_path):
    session = spark.newSession()
    original_conf = session.conf.getAll
    read_numbered_lines(session, write_files(tmp_path, {"a": "line"})).count()
    stream_lines(session, str(tmp_path))
    read_table(session, small_tables, "report_lines").count()
    assert session.conf.getAll == original_conf


def test_pickled_task_code_runs_without_package_installed():
    script = (
        "import pickle, sys; sys.modules['tallyline'] = None;"
        "counter = pickle.load(sys.stdin.buffer); counter.setup(); print(*counter.process('a lantern'))"
    )
    pickled = cloudpickle.dumps(SmallWordCounter(WORD_PATTERN, limit=6))
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=pickled,
        capture_output=True,
        check=True,
        timeout=60,
    )
    assert result.stdout.strip() == b"(2, 1)"
