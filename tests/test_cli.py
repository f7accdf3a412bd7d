import json

import pytest

from tallyline.cli import main
from tallyline.jobs import loading
from tallyline.plans.catalog import QUERIES
from tests.support import assert_matches_sql, rows, write_files, read_output_lines

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(tmp_path, capsys):
    """Return a helper that runs a CLI command on a two-line report and parses its JSON output."""
    report = write_files(
        tmp_path / "in", {"a.csv": ["Title", "2024-01-18T00:00:00,NUT000001,Nuts,3"]}
    )

    def run_command(*arguments, source=report):
        main([*arguments, "--input", source, "--output", str(tmp_path / "out")])
        return json.loads(capsys.readouterr().out or "null")

    return run_command


def test_report(run, tmp_path):
    run("report", "latest", "--single-file")
    assert read_output_lines(tmp_path / "out") == ["NUT000001,3"]


def test_reports(run):
    assert run("reports", "--only", "copy", "clean") == {"copy": 2, "clean": 1}


def test_publish(run, tmp_path):
    assert run(
        "publish", "--file", "latest", "stock.csv", "--file", "copy", "all.txt"
    ) == {"latest": 1, "copy": 2}
    assert (tmp_path / "out" / "stock.csv").read_text() == "NUT000001,3\n"


def test_check_words_and_superseded_on_merged_table(
    run, tmp_path, awkward_tables, capsys
):
    run("merge-words", source=f"{awkward_tables}/timed_lines.parquet")
    assert run("check-words", source=f"{awkward_tables}/timed_lines.parquet") == {}
    main(["superseded", "--input", str(tmp_path / "out")])
    assert f"file:{tmp_path}/out/commits/000000000001.json" in json.loads(
        capsys.readouterr().out
    )


def test_word_counts(run, tmp_path):
    assert run("word-count", "--small-word-limit", "4")["small_words"] == 2
    assert (
        run("windowed-word-count", "--base-time", "2024-01-01T05:00")["count_bytes"]
        == 2
    )
    assert all(
        line.startswith(("05:", "06:")) for line in read_output_lines(tmp_path / "out")
    )


def test_load(spark, run, tmp_path):
    run("load")
    assert rows(loading.read_load_summary(spark, str(tmp_path / "out")))[0][1:] == (
        1,
        1,
        3,
    )


@pytest.mark.parametrize(
    ("command", "result", "table", "statement"),
    [
        (
            "stream closed-hours",
            "closed-hours",
            "timed_lines",
            QUERIES["stream_closed_hours"].sql,
        ),
        (
            "stream stock",
            "stock",
            "stock_readings",
            QUERIES["stream_latest_per_key"].sql,
        ),
        (
            "merge-register",
            "register",
            "stock_readings",
            f"SELECT item_id, description, qty, event_time AS counted_at FROM ({QUERIES['latest_by_event_time'].sql})",
        ),
        (
            "merge-means --batch all",
            "merged-means",
            "stock_readings",
            "SELECT item_id, window_start, window_start + INTERVAL 30 DAY AS window_end, mean_qty, n_readings"
            f" FROM ({QUERIES['restate_window_means'].sql})",
        ),
        (
            "merge-words --before 2024-03-12",
            "merged-words",
            "timed_lines",
            QUERIES["merge_word_counts"].sql.replace(
                "GROUP BY", "WHERE received_at < '2024-03-12' GROUP BY"
            ),
        ),
    ],
    ids=["closed hours", "stock", "register", "means", "words"],
)
def test_export_of_stored_result_matches_sql(
    spark, run, tmp_path, awkward_tables, command, result, table, statement
):
    run(*command.split(), source=f"{awkward_tables}/{table}.*")
    main(
        [
            "export",
            result,
            "--input",
            str(tmp_path / "out"),
            "--output",
            str(tmp_path / "plain"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "plain")), awkward_tables, statement
    )


def test_query(spark, run, tmp_path, awkward_tables):
    run("query", "stale_items", source=awkward_tables)
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")),
        awkward_tables,
        QUERIES["stale_items"].sql,
    )


@pytest.mark.parametrize(
    "arguments", [["report", "newest", "--output", "x"], ["word-count", "--output", ""]]
)
def test_invalid_arguments_exit_with_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        main([*arguments, "--input", "x"])
