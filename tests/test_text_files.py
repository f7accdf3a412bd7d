import gzip
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallyline.sources import numbered, text
from tallyline.sources.numbered import read_numbered_lines, scan_folder
from tallyline.sources.text import (
    ARRIVAL_ORDER,
    relative_file_path,
    read_lines,
    stream_lines,
    write_partitioned_lines,
    write_lines,
)
from tests.support import make_df, physical_plan, rows, write_files, read_output_lines


@pytest.fixture
def tiny_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 256)
    session.conf.set("spark.sql.files.openCostInBytes", 16)
    return session


def test_lines_end_only_at_line_feeds(spark, tmp_path):
    files = {
        "a": "crlf\r\ndoubled\r\r\nlone\rreturn x\n\n last\r",
        "empty": "",
        "one": "\n",
        "marked": "\ufeffx\n",
    }
    assert rows(scan_folder(spark, write_files(tmp_path, files))) == [
        ("a", 1, "crlf"),
        ("a", 2, "doubled\r"),
        ("a", 3, "lone\rreturn x"),
        ("a", 4, ""),
        ("a", 5, " last"),
        ("marked", 1, "x"),
        ("one", 1, ""),
    ]


def test_line_order_and_numbers_are_preserved_across_splits(tiny_splits, tmp_path):
    line_counts = {"a b": 3, "a!": 400, "b": 1, "c": 90}
    files = {
        name: [f"{name} {'x' * (i**2 % 300)}" for i in range(n_lines)]
        for name, n_lines in line_counts.items()
    }
    lines = read_lines(tiny_splits, write_files(tmp_path, files))
    assert [row.line for row in lines.orderBy(*ARRIVAL_ORDER).collect()] == sum(
        files.values(), []
    )

    numbered_lines = read_numbered_lines(tiny_splits, str(tmp_path))
    expected = [
        (f"file:{tmp_path}/{name}", *line)
        for name in files
        for line in enumerate(files[name], start=1)
    ]
    assert rows(numbered_lines) == expected
    assert "hashpartitioning" not in physical_plan(numbered_lines)


@pytest.mark.parametrize(
    ("name", "n_padding_lines"), [("small", 0), ("large", 5000), ("packed.gz", 10)]
)
def test_non_utf8_bytes_are_preserved_regardless_of_file_size(
    spark, tmp_path, name, n_padding_lines
):
    # Synthetic Latin-1 records whose accented characters look like lead bytes of multibyte UTF-8 sequences.
    lines = [
        b"Mir\xf3,8",
        b"caf\xe9",
        b"\xff\xfe,\xf0",
        *[b"x" * 1000] * n_padding_lines,
    ]
    content = b"".join(line + b"\r\n" for line in lines)
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / name).write_bytes(
        gzip.compress(content) if name.endswith(".gz") else content
    )
    line_bytes = F.col("line").cast("binary")
    assert rows(
        scan_folder(spark, str(input_dir)).select("line_no", line_bytes)
    ) == list(enumerate(lines, start=1))
    assert rows(read_lines(spark, str(input_dir)).select(line_bytes)) == sorted(
        zip(lines)
    )

    writer = (
        stream_lines(spark, str(input_dir))
        .select(line_bytes)
        .writeStream.trigger(availableNow=True)
    )
    writer.start(
        str(tmp_path / "out"), checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert rows(spark.read.parquet(str(tmp_path / "out"))) == sorted(zip(lines))


@pytest.mark.parametrize(
    ("path", "expected"),
    [
        ("t/*/book", ["1/book", "2/book"]),
        ("t/1", ["book"]),
        ("t/1/book", ["book"]),
        ("{t/1,u}/b*", ["t/1/book"]),
    ],
)
def test_file_paths_are_relative_to_non_glob_prefix(spark, tmp_path, path, expected):
    path = f"{write_files(tmp_path, dict.fromkeys(['t/1/book', 't/2/book'], 'line'))}/{path}"
    assert rows(
        read_lines(spark, path).select(relative_file_path(spark, path))
    ) == list(zip(expected))


def test_directory_name_can_contain_colon(spark, tmp_path):
    input_dir = write_files(tmp_path / "at 10:00", {"book": "line"})
    assert rows(
        read_lines(spark, input_dir).select(relative_file_path(spark, input_dir))
    ) == [("book",)]


def test_file_modified_between_scans_raises(spark, tmp_path):
    lines = numbered.number_lines(
        read_lines(spark, write_files(tmp_path, {"a": "one line\n"}))
    )
    write_files(tmp_path, {"a": "two\nlines"})
    with pytest.raises(PySparkException, match="file changed while it was read"):
        lines.collect()


def test_compressed_files_and_uris(spark, tmp_path):
    (tmp_path / "lines.txt.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    assert rows(scan_folder(spark, tmp_path.as_uri())) == [
        ("lines.txt.gz", 1, "one"),
        ("lines.txt.gz", 2, "two"),
    ]


@pytest.mark.parametrize(
    ("glob", "expected"),
    [
        ("in*.csv", ["in 10:00+1 (50%).csv", "in.csv", "in[é].csv"]),
        ("*/in*.csv", ["in_dir.csv/in.csv", "old/in.csv"]),
        ("old/*/*", ["old/older/in.csv"]),
        ("[h-j]?.csv", ["in.csv"]),
        ("[!i]n.csv", ["In.csv"]),
        ("old[!x]in.csv", []),
        ("none*", []),
        ("none/*", []),
    ],
)
def test_glob_matches_full_relative_paths(spark, tmp_path, glob, expected):
    names = [
        "in.csv",
        "in 10:00+1 (50%).csv",
        "in[é].csv",
        "In.csv",
        "in.csv.tmp",
        "draft_in.csv",
    ]
    names += [
        "in_dir.csv/in.csv",
        "old/in.csv",
        "old/older/in.csv",
        "year=2024/other.txt",
    ]
    input_dir = write_files(
        tmp_path / "drop [1] folder", dict.fromkeys(names, "line\n")
    )
    assert rows(scan_folder(spark, input_dir, glob)) == [
        (name, 1, "line") for name in expected
    ]


def test_unmatched_files_are_not_opened(spark, tmp_path):
    lines = scan_folder(
        spark,
        write_files(tmp_path, {"a b.csv": "kept", "a b.tmp": "about to be renamed"}),
        "*.csv",
    )
    (tmp_path / "a b.tmp").unlink()
    assert rows(lines) == [("a b.csv", 1, "kept")]


def test_glob_skips_checksum_files_in_spark_output(spark, tmp_path):
    write_lines(make_df(spark, zip("ab"), "line string"), str(tmp_path))
    for read in (read_lines, read_numbered_lines):
        assert rows(read(spark, f"{tmp_path}/*").select("line")) == [("a",), ("b",)]


def test_missing_input_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        scan_folder(spark, str(tmp_path / "missing"))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_lines(spark, str(tmp_path / "*.csv"))


@pytest.mark.parametrize("single_file", [False, True])
def test_write_overwrites_previous_output(spark, tmp_path, single_file):
    out = tmp_path / "report [1].txt"
    assert (
        write_lines(
            make_df(spark, zip("abcdefgh"), "line string"),
            str(out),
            single_file=single_file,
        )
        == 8
    )
    write_lines(
        make_df(spark, zip(['"q", \\', "", " z "]), "line string"),
        str(out),
        single_file=single_file,
    )
    assert sorted(read_output_lines(out)) == ["", " z ", '"q", \\']
    assert list(tmp_path.iterdir()) == [out] and out.is_file() == single_file


def test_single_file_write_keeps_parallelism_and_evaluates_input_once(spark, tmp_path):
    observation = Observation()
    lines = spark.range(8, numPartitions=4).selectExpr(
        "string(spark_partition_id()) AS line"
    )
    write_lines(
        lines.observe(observation, F.count("*").alias("n")),
        str(tmp_path / "out"),
        single_file=True,
    )
    assert (tmp_path / "out").read_text().split() == list(
        "00112233"
    ) and observation.get == {"n": 8}


@pytest.mark.parametrize("mark", ["", "\ufeff"])
def test_single_file_is_sorted_and_written_in_parallel(
    spark, tmp_path, monkeypatch, mark
):
    session = spark.newSession()
    line_counts = []
    original_join_parts = text._join_parts
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def spy_join_parts(session, src, dst):
        line_counts.extend(
            part.read_bytes().count(b"\n")
            for part in Path(src.removeprefix("file:")).glob("part-*")
        )
        original_join_parts(session, src, dst)

    monkeypatch.setattr(text, "_join_parts", spy_join_parts)
    lines = session.range(1000).selectExpr(
        "-id AS place", f"concat('{mark}', id) AS line"
    )
    assert (
        write_lines(lines, str(tmp_path / "out"), single_file=True, order=["place"])
        == 1000
    )
    assert (tmp_path / "out").read_text() == mark + "".join(
        f"{mark}{n}\n" for n in reversed(range(1000))
    )
    assert sum(line_counts) == 1000 and max(line_counts) < 300


def test_single_file_is_empty_for_empty_input(spark, tmp_path):
    assert (
        write_lines(
            make_df(spark, [], "line string"), str(tmp_path / "out"), single_file=True
        )
        == 0
    )
    assert (tmp_path / "out").read_bytes() == b""


def test_failed_write_leaves_existing_file_unchanged(spark, tmp_path):
    write_files(tmp_path, {"out": ["earlier"]})
    with pytest.raises(PySparkException, match="stopped"):
        failing_col = F.when(F.col("id") == 1, F.raise_error("stopped")).otherwise(
            "new"
        )
        write_lines(
            spark.range(2).select(failing_col.alias("line")),
            str(tmp_path / "out"),
            single_file=True,
        )
    assert [(path.name, path.read_text()) for path in tmp_path.iterdir()] == [
        ("out", "earlier\n")
    ]


def test_partitioned_write_avoids_many_small_files(spark, tmp_path):
    lines = spark.range(3200, numPartitions=32).selectExpr(
        "id % 5 AS folder", "string(id) AS line"
    )
    write_partitioned_lines(lines, str(tmp_path), "folder")
    assert len(list(tmp_path.glob("*/part-*"))) == 5


def test_line_with_leading_bom_round_trips(spark, tmp_path):
    lines = [("\ufeffa",), ("\ufeffb",)]
    write_lines(
        make_df(spark, lines, "line string"), str(tmp_path / "out"), single_file=True
    )
    assert rows(read_lines(spark, str(tmp_path)).select("line")) == lines


@pytest.mark.parametrize("target", ["", "notes.txt"])
@pytest.mark.parametrize(
    "earlier_output", [{}, {"_SUCCESS": "", "part-00000.txt": "old"}]
)
def test_write_refuses_to_overwrite_non_spark_files(
    spark, tmp_path, target, earlier_output
):
    write_files(tmp_path, {"notes.txt": "keep me", **earlier_output})
    with pytest.raises(ValueError, match="other than Spark output"):
        write_lines(make_df(spark, zip("a"), "line string"), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"
