"""Tests for jobs that read and write text files. The reports, including their corrupt lines, are synthetic."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException, PySparkException

from tallyline.jobs import loading
from tallyline.jobs import reports as report_jobs
from tallyline.jobs.reports import (
    REPORTS,
    STANDARD_REPORTS,
    publish_reports,
    run_report,
    run_reports,
)
from tallyline.jobs.word_counts import run_windowed_word_count, run_word_count
from tallyline.sources.text import write_lines
from tests.made_up import MAX_INT64
from tests.support import rows, write_files, read_output_lines

FIRST_REPORT = [
    "Shelf count,,,",
    "Time,Item,Name,Count",
    "2024-02-20T08:00:00,NUT000001,Nuts,10",
    '2024-02-18T9:30:00.25,BLT000002,"Bolts, 3""",+007',
    '2024-02-21T08:00:00,NUT000001,"unclosed,99',
    "2024-03-20T08:00:00,NUT000001,Nuts,5",
]
SECOND_REPORT = [
    "2024-02-19T08:00:00,NUT000001,Nuts,20",
    "2024-02-17T00:00:00,NUT000001,Nuts,60",
    "yesterday,BLT000002,Bolt’s,8",
    "2024-02-22T08:00:00,NUT000001,Nuts,2.5",
]
KEYED_LINES = [
    "NUT000001: 2024-02-20T08:00:00|NUT000001|Nuts|10",
    'BLT000002: 2024-02-18T9:30:00.25|BLT000002|Bolts, 3"|+007',
    "NUT000001: 2024-03-20T08:00:00|NUT000001|Nuts|5",
    "NUT000001: 2024-02-19T08:00:00|NUT000001|Nuts|20",
    "NUT000001: 2024-02-17T00:00:00|NUT000001|Nuts|60",
    "BLT000002: yesterday|BLT000002|Bolt’s|8",
    "NUT000001: 2024-02-22T08:00:00|NUT000001|Nuts|2.5",
]
TIMES = [
    "02-20 08:00",
    "02-18 09:30",
    "03-20 08:00",
    "02-19 08:00",
    "02-17 00:00",
    None,
    "02-22 08:00",
]
EXPECTED = {
    "copy": FIRST_REPORT + SECOND_REPORT,
    "clean": FIRST_REPORT[2:] + SECOND_REPORT,
    "keyed_report": KEYED_LINES,
    "event_time": [
        f"{line} (2024-{time}:00 +0000 UTC)"
        for line, time in zip(KEYED_LINES, TIMES, strict=True)
        if time
    ],
    "latest": ["BLT000002,8", "NUT000001,60"],
    "quantity_total": ["BLT000002,15", "NUT000001,95"],
    "windowed_mean": [
        "BLT000002: 7 (2024-02-18 09:30:00 +0000 UTC)",
        "NUT000001: 30 (2024-02-17 00:00:00 +0000 UTC)",
        "NUT000001: 5 (2024-03-20 08:00:00 +0000 UTC)",
    ],
    "pairwise_mean": [
        "BLT000002: 7 (2024-02-18 09:30:00 +0000 UTC)",
        "NUT000001: 37.5 (2024-02-17 00:00:00 +0000 UTC)",
        "NUT000001: 5 (2024-03-20 08:00:00 +0000 UTC)",
    ],
}


@pytest.fixture
def reports(tmp_path):
    files = {
        "count_1.csv": FIRST_REPORT,
        "count_2.csv": "\r\n".join(SECOND_REPORT),
        "notes.txt": ["OTH000003,OTH000003,x,1"],
    }
    return write_files(tmp_path / "in", files) + "/count_*.csv"


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.mark.parametrize("name", REPORTS)
def test_run_report_writes_single_ordered_file(spark, reports, out, name):
    run_report(spark, name, reports, str(out), single_file=True)
    assert out.is_file()
    assert read_output_lines(out) == EXPECTED[name]


def test_rerun_overwrites_partial_output(spark, reports, out, tmp_path):
    write_files(
        out,
        {"_temporary/0/task_1/part-00001.txt": ["torn"], "part-00000.txt": ["stale"]},
    )
    report_df = run_report(
        spark, "latest", reports, str(out), rows_path=str(tmp_path / "rows")
    )
    assert sorted(read_output_lines(out)) == EXPECTED["latest"]
    assert rows(report_df) == rows(spark.read.parquet(str(tmp_path / "rows")))
    assert rows(report_df) == [
        ("BLT000002", 8, "BLT000002,8"),
        ("NUT000001", 60, "NUT000001,60"),
    ]


def test_run_reports_writes_all_standard_reports(spark, reports, out):
    assert run_reports(spark, reports, str(out)) == {
        name: len(EXPECTED[name]) for name in STANDARD_REPORTS
    }
    for name in STANDARD_REPORTS:
        assert sorted(read_output_lines(out / name)) == sorted(EXPECTED[name])


def test_run_reports_reuses_cached_parsed_input(spark, reports, out, monkeypatch):
    plans = []

    def capture_plan_and_write(df, *args, **options):
        # Split at InMemoryRelation: the cached plan is printed below that node but runs only once.
        plans.append(
            df._jdf.queryExecution()
            .optimizedPlan()
            .toString()
            .partition("InMemoryRelation")
        )
        return write_lines(df, *args, **options)

    monkeypatch.setattr(report_jobs, "write_lines", capture_plan_and_write)
    run_reports(spark, reports, str(out))
    assert [source for _, source, _ in plans] == ["InMemoryRelation"] * len(
        STANDARD_REPORTS
    )
    assert not any("Generate" in downstream_plan for downstream_plan, _, _ in plans)


def test_combined_and_individual_runs_match_on_edge_case_lines(spark, tmp_path, out):
    # Synthetic edge cases: blank, short, quoted, duplicate and Latin-1 lines, and IDs outside the item field.
    lines = [
        *(
            b"",
            b",",
            b",,,",
            b"NUT000001",
            b"NUT000001,",
            b'"NUT000001","",,"3"',
            b'NUT000001,a"b,x,1',
        ),
        *[b"2024-02-20T08:00:00,NUT000001,a|b,10,,"] * 2,
        b"2024-02-20T08:00:00,no id,Nuts,10",
        b"2024-02-20T08:00:00,,see NUT000001,4",
        b"2024-02-30T08:00:00,NUT000001,Mir\xf3,8",
        b'2024-02-21T08:00:00,"NUT000001",lone\rreturn,',
        b"\xff\xfe,\xf0",
    ]
    content = b"".join(line + b"\n" for line in lines)
    source = tmp_path / "export.csv"
    source.write_bytes(content)
    publish_reports(
        spark, str(tmp_path), source.name, {name: str(out / name) for name in REPORTS}
    )
    assert (out / "copy").read_bytes() == content
    for name in REPORTS:
        run_report(spark, name, str(source), str(tmp_path / "alone"), single_file=True)
        assert (out / name).read_bytes() == (tmp_path / "alone").read_bytes(), name


def test_empty_input_produces_empty_reports(spark, tmp_path, out):
    empty_input = write_files(tmp_path / "in", {"empty.csv": ""})
    assert run_reports(spark, empty_input, str(out), list(REPORTS)) == dict.fromkeys(
        REPORTS, 0
    )


def test_invalid_arguments_are_rejected_before_writing(spark, reports, out, tmp_path):
    with pytest.raises(ValueError, match="unknown report 'newest'"):
        run_reports(spark, reports, str(out), ["copy", "newest"])
    with pytest.raises(ValueError, match="empty"):
        run_reports(spark, reports, "")
    with pytest.raises(ValueError, match="also uses"):
        run_report(spark, "copy", reports, str(tmp_path))
    with pytest.raises(ValueError, match="also uses"):
        run_report(spark, "copy", reports, str(out), rows_path=str(out / "rows"))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_report(spark, "copy", str(tmp_path / "missing"), str(out))
    assert not out.exists()


def test_publish_overwrites_only_target_files(spark, reports, tmp_path):
    files = {
        name: tmp_path / "in" / f"{name}.txt"
        for name in ("keyed_report", "latest", "quantity_total")
    }
    original_contents = {
        path: path.read_bytes() for path in (tmp_path / "in").iterdir()
    }
    files["latest"].write_text("left by an earlier run\n")
    line_counts = publish_reports(
        spark,
        *reports.rsplit("/", 1),
        {name: str(path) for name, path in files.items()},
    )
    assert line_counts == {name: len(EXPECTED[name]) for name in files}
    published = {
        path: "".join(f"{line}\n" for line in EXPECTED[name]).encode()
        for name, path in files.items()
    }
    assert {
        path: path.read_bytes() for path in (tmp_path / "in").iterdir()
    } == original_contents | published


def test_publish_writes_empty_file_for_empty_report(spark, tmp_path, out):
    publish_reports(
        spark,
        write_files(tmp_path / "in", {"a.csv": ["Title"]}),
        "*",
        {"latest": str(out / "x.csv")},
    )
    assert (out / "x.csv").read_bytes() == b""


@pytest.mark.parametrize(
    ("name", "reason"),
    [("count_1.csv", "uses"), ("count_3.csv", "uses"), ("", "folder")],
)
def test_publish_rejects_input_path_or_directory_as_target(
    spark, reports, tmp_path, name, reason
):
    with pytest.raises(ValueError, match=reason):
        publish_reports(
            spark, *reports.rsplit("/", 1), {"latest": str(tmp_path / "in" / name)}
        )
    with pytest.raises(ValueError, match="empty"):
        publish_reports(spark, str(tmp_path / "missing"), "*", {"latest": ""})


@pytest.mark.parametrize(
    ("file", "glob", "output"),
    [
        ("d/jan/part-00000.txt", "d/*/part-*", "d/jan"),
        ("d/jan/part-00000.txt", "{in,d/jan}/*", "d"),
        ("n/a.csv", "n/*", "n/out"),
        ("u/year=2024/mine.csv", "in", "u"),
        ("u/year=2024/part-00000.parquet", "in", "u"),
        ("u/status=loaded/mine.csv", "in", "u"),
        ("u/part-list.csv", "in", "u"),
    ],
)
@pytest.mark.usefixtures("reports")
def test_jobs_do_not_overwrite_input_or_unrelated_files(
    spark, tmp_path, file, glob, output
):
    write_files(tmp_path, {file: FIRST_REPORT})
    paths_before = set(tmp_path.rglob("*"))
    for job in (
        lambda session, *paths: run_report(session, "copy", *paths),
        loading.load_readings,
        run_word_count,
    ):
        with pytest.raises(ValueError, match="the output path"):
            job(spark, f"{tmp_path}/{glob}", f"{tmp_path}/{output}")
    assert set(tmp_path.rglob("*")) == paths_before


def test_legacy_encoding_does_not_drop_quantities(spark, tmp_path, out):
    records = b"2024-01-01T00:00:00,ABC123456,x,5\r\n2024-01-02T00:00:00,ABC123456,Mir\xf3,8\r\n"
    (tmp_path / "export.csv").write_bytes(records)
    names = ("copy", "latest", "quantity_total")
    publish_reports(
        spark, str(tmp_path), "export.csv", {name: str(out / name) for name in names}
    )
    expected = [records.replace(b"\r", b""), b"ABC123456,8\n", b"ABC123456,13\n"]
    assert [(out / name).read_bytes() for name in names] == expected


def test_run_reports_propagates_report_failure(spark, tmp_path, out):
    overflow_input = write_files(
        tmp_path / "in", {"a.csv": [f"2024-01-01T00:00:00,BIG000001,x,{MAX_INT64}"] * 2}
    )
    with pytest.raises(PySparkException, match="does not fit in 64 bits"):
        run_reports(spark, overflow_input, str(out), ["clean", "quantity_total"])


def test_load_is_complete_and_idempotent(spark, reports, out, tmp_path):
    for _ in range(2):
        loading.load_readings(spark, reports, str(out))
    first, second = (f"file:{tmp_path}/in/count_{number}.csv" for number in (1, 2))
    assert rows(loading.read_loaded_table(spark, str(out))) == [
        (first, 3, datetime(2024, 2, 20, 8), "NUT000001", "Nuts", 10),
        (
            first,
            4,
            datetime(2024, 2, 18, 9, 30, 0, 250_000),
            "BLT000002",
            'Bolts, 3"',
            7,
        ),
        (first, 6, datetime(2024, 3, 20, 8), "NUT000001", "Nuts", 5),
        (second, 1, datetime(2024, 2, 19, 8), "NUT000001", "Nuts", 20),
        (second, 2, datetime(2024, 2, 17), "NUT000001", "Nuts", 60),
    ]
    assert rows(loading.read_quarantine(spark, str(out))) == [
        (first, 1, FIRST_REPORT[0], "no_id_pattern"),
        (first, 2, FIRST_REPORT[1], "no_id_pattern"),
        (first, 5, FIRST_REPORT[4], "bad_csv"),
        (second, 3, SECOND_REPORT[2], "bad_time"),
        (second, 4, SECOND_REPORT[3], "bad_quantity"),
    ]
    assert rows(loading.read_load_summary(spark, str(out))) == [
        (first, 3, 3, 22),
        (second, 2, 2, 80),
    ]


def test_overwriting_one_window_preserves_other_partitions(spark, reports, out):
    february = datetime(2024, 2, 17)
    march = datetime(2024, 3, 18)
    expected = sorted(
        [
            (february, line)
            for line in (*FIRST_REPORT[2:4], *SECOND_REPORT[:2], SECOND_REPORT[3])
        ]
        + [(march, FIRST_REPORT[5])]
    )
    loading.partition_by_window(spark, reports, str(out))
    paths_before = set(out.glob("*/part-*"))
    loading.partition_by_window(
        spark, reports, str(out), only_window_of=datetime(2024, 4, 1)
    )
    assert rows(loading.read_window_partitions(spark, str(out))) == expected
    assert paths_before & set(out.glob("*/part-*")) == set(
        out.glob("window_start=2024-02-17*/part-*")
    )


def test_word_count(spark, tmp_path, out):
    input_dir = write_files(
        tmp_path / "in",
        {"a.txt": "The lighthouse, the sea\r\n \r\n", "b.txt": "the café's"},
    )
    run = run_word_count(spark, input_dir, str(out), single_file=True)
    assert read_output_lines(out) == [
        "The: 1",
        "caf: 1",
        "lighthouse: 1",
        "s: 1",
        "sea: 1",
        "the: 2",
    ]
    size_metrics = {"count_bytes": 3, "sum_bytes": 35, "min_bytes": 1, "max_bytes": 23}
    assert run.metrics == {"blank_lines": 1, "small_words": 6} | size_metrics
    assert (
        run_word_count(
            spark, input_dir, str(out), small_word_limit=3, single_file=True
        ).metrics["small_words"]
        == 1
    )
    assert len(read_output_lines(out)) == 6


@pytest.mark.parametrize("job", [run_word_count, run_windowed_word_count])
def test_empty_output_path_is_rejected_before_reading(spark, tmp_path, job):
    with pytest.raises(ValueError, match="empty"):
        job(spark, str(tmp_path / "missing"), "")


def test_windowed_word_count(spark, tmp_path, out):
    files = {"a.txt": ["tick tock lantern"] * 1500, "b.txt": ["tick tock", ""] * 500}
    base_time = datetime(2024, 1, 1, 0, 30)
    run = run_windowed_word_count(
        spark, write_files(tmp_path / "in", files), str(out), base_time, seed=1
    )
    word_counts = rows(run.rows)
    assert sorted(read_output_lines(out)) == sorted(row[-1] for row in word_counts)
    assert (
        run.metrics["blank_lines"],
        run.metrics["small_words"],
        run.metrics["count_bytes"],
    ) == (500, 4000, 2500)

    def count_by_hour(word):
        return Counter(
            {
                start.hour: count
                for start, row_word, count, _, _ in word_counts
                if row_word == word
            }
        )

    assert count_by_hour("tick") == count_by_hour("tock")
    assert (count_by_hour("tick").total(), count_by_hour("lantern").total()) == (
        2000,
        1500,
    )
    assert count_by_hour("tick") == pytest.approx(
        {0: 500, 1: 1000, 2: 500}, abs=3 * 2000**0.5
    )

    relocated_run = run_windowed_word_count(
        spark, write_files(tmp_path / "moved", files), str(out), base_time, seed=1
    )
    assert rows(relocated_run.rows) == word_counts


def test_files_with_same_name_get_independent_timestamps(spark, tmp_path, out):
    input_dir = write_files(
        tmp_path / "t", {f"{number}/book.txt": ["word"] for number in range(100)}
    )
    run = run_windowed_word_count(
        spark, f"{input_dir}/*/book.txt", str(out), datetime(2024, 1, 1, 0, 30), seed=1
    )
    assert {row[0].hour: row[2] for row in rows(run.rows)} == pytest.approx(
        {0: 25, 1: 50, 2: 25}, abs=15
    )
