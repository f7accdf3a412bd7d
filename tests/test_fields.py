"""Tests for the field parsers. All malformed input is synthetic."""

from datetime import date, datetime
from itertools import product

from tallyline.functions.fields import csv_fields, parse_date, parse_integer, parse_time
from tallyline.inventory.parsing import classify_lines, data_lines, parse_readings
from tests.made_up import MAX_INT64, EDGE_CASE_REPORT_LINES
from tests.support import make_df, rows


def parse_all(spark, parser, texts):
    table = (
        make_df(spark, zip(texts), "text string")
        .select("text", parser("text").alias("value"))
        .toArrow()
    )
    return dict(zip(table["text"].to_pylist(), table["value"].to_pylist(), strict=True))


def reference_parse_csv(line):
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (state, char == '"') in (("plain", True), ("closed", False)):
            return None
        else:
            fields[-1] += char
            state = {"start": "plain", "closed": "quoted"}.get(state, state)
    return fields if line and state != "quoted" else None


def test_csv_fields_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(10)
        for chars in product('a,"', repeat=length)
    ]
    assert parse_all(spark, csv_fields, lines) == {
        line: reference_parse_csv(line) for line in lines
    }


def test_csv_fields_are_unquoted_but_never_trimmed(spark):
    expected = {
        'a,"b ""c"", d",e': ["a", 'b "c", d', "e"],
        ' a ,,"",': [" a ", "", "", ""],
        "  ": ["  "],
        '"back\\",slash\\,\r ': ["back\\", "slash\\", "\r "],
        '"🌒",é': ["🌒", "é"],
        'a, "after a space"': None,
        '"before a space" ': None,
        '"quoted" ': None,
        "": None,
        None: None,
    }
    assert parse_all(spark, csv_fields, expected) == expected


def test_long_lines_do_not_cause_stack_overflow(spark):
    quoted_line = '"' + 'x""' * 200_000 + '"'
    wide_line = '"a",' * 200_000
    parsed = parse_all(spark, csv_fields, [quoted_line, wide_line, quoted_line[:-1]])
    assert parsed == {
        quoted_line: ['x"' * 200_000],
        wide_line: ["a"] * 200_000 + [""],
        quoted_line[:-1]: None,
    }


def test_parse_integer(spark):
    valid = {
        "+5": 5,
        "-5": -5,
        "007": 7,
        "-0": 0,
        "0" * 30 + "1": 1,
        str(MAX_INT64): MAX_INT64,
        str(~MAX_INT64): ~MAX_INT64,
    }
    invalid = [
        "",
        "-",
        "+-1",
        "2.5",
        "2.",
        "1e3",
        " 23",
        "23 ",
        "23\r",
        "1_000",
        "5L",
        "１２",
        str(MAX_INT64 + 1),
        None,
    ]
    assert parse_all(spark, parse_integer, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_parse_time(spark):
    valid = {
        "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10T2:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T2:30:00.5": datetime(2024, 3, 10, 2, 30, 0, 500_000),
        "2024-03-10T02:30:00.999999999": datetime(2024, 3, 10, 2, 30, 0, 999_000),
        "1969-12-31T23:59:59.0019": datetime(1969, 12, 31, 23, 59, 59, 1000),
        "1582-10-10T00:00:00": datetime(1582, 10, 10),
    }
    invalid_times = [
        "10:00:00Z",
        "10:00:00+01:00",
        "10:00:00 ",
        "10:00:00.",
        "10:00:00.1234567890",
        "10:00",
        "10:0:00",
    ]
    invalid_times += ["24:00:00", "10:60:00", "10:00:60", "010:00:00"]
    invalid = [
        "",
        "2023-02-29T10:00:00",
        "2024-13-01T10:00:00",
        "2024-1-01T10:00:00",
        "2024-01-01 10:00:00",
        None,
    ]
    invalid += [f"2024-01-01T{time_part}" for time_part in invalid_times]
    assert parse_all(spark, parse_time, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_parse_date(spark):
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        "2024-2-9": None,
        "2024-02-29 ": None,
    }
    assert parse_all(spark, parse_date, expected) == expected


def test_data_lines_keeps_only_lines_containing_ascii_id(spark):
    valid = ["123456789", "___123456", "xabc1234567y"]
    invalid = ["AB123456", "éàü123456", "ABC１２３４５６", "", None]
    assert rows(
        data_lines(make_df(spark, zip(valid + invalid), "line string"))
    ) == list(zip(valid))


def test_accepted_lines_match_parsed_readings(spark):
    lines = make_df(
        spark, enumerate([*EDGE_CASE_REPORT_LINES, None]), "number int, line string"
    )
    columns = ["number", "item_id", "event_time", "qty"]
    accepted = classify_lines(lines).filter("reason IS NULL")
    assert rows(accepted.select(columns)) == rows(parse_readings(lines).select(columns))
