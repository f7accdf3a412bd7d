"""Small edge-case tables for tests. All data is synthetic, including the corrupt lines.

The tables are skewed: in each, one item, file, hour or group of duplicates accounts for about a third of the rows.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tallyline.sources.tables import SCHEMAS
from tests.support import make_arrow_table

MAX_INT64 = 2**63 - 1

EDGE_CASE_REPORT_LINES = [
    "",
    " ",
    "Count run 123456789,,,",
    "control 1234567890",
    "report date,2024-02-30,,",
    "report date,2024-03-01,,",
    "Time,Item ID,Description,Quantity",
    "2024-03-10T02:30:00,GAP000001,an hour that some zones skip,5",
    "2024-03-10T2:30:00.123456789,GAP000001,short hour and long fraction,+007",
    '"2024-03-10T02:30:00.5","GAP000001","all ""quoted"", even the count","-6",extra',
    "1969-12-31T23:59:59.9999,OLD000001,reset clock,1",
    "1970-01-01T00:00:00,OLD000001,,2",
    "2024-02-30T10:00:00,BAD000001,no such day,3",
    "2024-02-03T24:00:00,BAD000001,no such hour,3",
    "2024-02-03T10:00:60,BAD000001,no such second,3",
    "2024-02-03T10:00:00Z,BAD000001,zoned,3",
    "2024-02-03T10:00:00,BAD000001,decimal,2.5",
    "2024-02-03T10:00:00,BAD000001,padded, 4",
    f"2024-02-03T10:00:00,BAD000001,too large,{MAX_INT64 + 1}",
    "2024-02-03T10:00:00,BAD000001,too short",
    '2024-02-03T10:00:00,BAD000001,stray " quote,3',
    '2024-02-03T10:00:00,BAD000001,"unclosed,3',
    "2024-02-03T10:00:00,,id ELS000001 elsewhere,8",
    "2024-02-03T10:00:00, PAD000001,back\\slash|pipe\u2028break\rreturn,9",
    '2024-02-03T10:00:00,"low000001, odd: id",lower case,9',
    "2024-02-03T10:00:00,ÉÀÜ000001,accents,9",
    "2024-02-03T10:00:00,WID１２３４５６,wide digits,9",
    f"2024-04-01T00:00:00,BIG000001,cancels out,{MAX_INT64}",
    f"2024-04-01T00:00:01,BIG000001,cancels out,{MAX_INT64}",
    f"2024-04-01T00:00:02,BIG000001,cancels out,{-MAX_INT64}",
    f"2024-04-01T00:00:03,BIG000001,cancels out,{-MAX_INT64}",
    "2024-04-01T00:00:04,BIG000001,cancels out,5",
    "2024-04-01T00:00:00,BAR000001,barcode,4006381333931",
]

EDGE_CASE_PROSE = [
    "",
    " \t",
    "\u00a0\u0085\u2003",
    "\u200b",
    "\x1c",
    "\ufeffmarked",
    "we'll don't O'Neil it’s café The the a1b rock'n'roll 'tis",
    "\u212aelvin İstanbul 北京 🌒",
    "echo echo echo",
    "lonely",
    "a\rb",
    " ".join(["long line"] * 400),
]

_WORDS = "the the the of of and a Zebra zebra lantern harbour meadowland extraordinary it's".split()


def awkward_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        "report_lines": _make_report_lines(rng),
        "report_files": [
            (file_id, f"report {file_id}.csv", datetime(2024, 6, 1))
            for file_id in (-3, 2, 99)
        ],
        "landing_files": [
            ("inventory.csv", "a\r\nb\r\r\n\r\nlone\rreturn\n\nno end"),
            ("inventory 10:00 (copy)+50%.csv", "\ufeffmarked\nends in a return\r"),
            ("inventory[2]{x}é.csv", "\n"),
            ("inventory_empty.csv", ""),
            ("inventory_dir.csv/inventory_inner.csv", "nested\n"),
            ("old/inventory.csv", "nested\n"),
            ("Inventory.csv", "capital\n"),
            ("inventory.csv.tmp", "temporary\n"),
        ],
        "stock_readings": _make_stock_readings(rng),
        "stock_register": [
            ("HOT000001", "older", 1, datetime(2023, 1, 1)),
            ("ITM000001", "newer", None, datetime(2030, 1, 1)),
            ("ITM000002", None, 3, None),
            ("ONE000001", "as new", 4, datetime(2024, 12, 2)),
            ("BAR000001", "agrees", 4006381333931, datetime(2024, 12, 1, 23, 59, 59)),
            ("RET000001", "retired", None, None),
            ("", "no name", 8, datetime(2023, 1, 1)),
        ],
        "prose_lines": _make_prose_lines(rng),
        "timed_lines": _make_timed_lines(rng),
        "lineitem": [
            (part_key, quantity, ship_date)
            for part_key in (None, 1, 2)
            for quantity in (
                None,
                float("nan"),
                float("inf"),
                float("-inf"),
                -1.5,
                4.0,
                4.0,
            )
            for ship_date in (
                None,
                datetime(1969, 12, 31, 23),
                datetime(1970, 1, 1),
                datetime(1970, 1, 31),
            )
        ],
        "documents": [
            (doc_id, text, lang)
            for doc_id, (text, lang) in enumerate(
                (text, lang)
                for lang in (None, "en", "EN")
                for text in (None, "DON'T\nDon't", *EDGE_CASE_PROSE, "echo")
            )
        ],
    }


def write_tables(directory: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table in ``SCHEMAS`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            directory / f"{name}.parquet",
        )
    return str(directory)


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2024, 1, 1) + timedelta(
        days=rng.randrange(366), hours=rng.choice([0, 0, 13])
    )


def _random_item_id(rng: random.Random) -> str:
    return rng.choice(
        ["HOT000001", f"ITM00000{rng.randrange(8)}", f"ITM00000{rng.randrange(8)}"]
    )


def _random_sentence(rng: random.Random) -> str:
    rare_word = "".join(rng.choices("qxz", k=3))
    return " ".join(rng.choices([*_WORDS, rare_word], k=rng.randrange(7)))


def _make_report_lines(rng: random.Random) -> list[tuple]:
    def make_valid_lines(count: int) -> list[str]:
        return [
            f"{_random_timestamp(rng).isoformat()},{_random_item_id(rng)},Bolts,{rng.randrange(-2, 60)}"
            for _ in range(count)
        ]

    stockout_lines = [
        f"2024-08-01T00:00:00,ZER000001,runs down,{qty}" for qty in [3] + [0] * 40
    ]
    duplicate_lines = ["2024-05-05T05:05:05,HOT000001,sent again and again,7"] * 120
    files = {
        -3: make_valid_lines(40),
        2: EDGE_CASE_REPORT_LINES,
        10: [*make_valid_lines(150), *stockout_lines, *duplicate_lines],
        11: EDGE_CASE_REPORT_LINES[::-1],
    }
    files |= {20: files[-3], 21: files[-3][::-1], 22: files[-3], 23: files[-3][:-1]}
    rows = [
        (file_id, line_number, line)
        for file_id, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]
    rows += [
        (12, 4, "report date,2024-01-01"),
        (12, 9, make_valid_lines(1)[0]),
        (13, 1, "\ufeffonly a title"),
    ]
    rng.shuffle(rows)
    return rows


def _make_stock_readings(rng: random.Random) -> list[tuple]:
    readings = [
        (
            _random_timestamp(rng),
            _random_item_id(rng),
            rng.choice([-1, 0, 0, 6, 6, 12, 18, 24, 30, 900]),
        )
        for _ in range(300)
    ]
    readings += [
        (datetime(2024, 5, 5), "HOT000001", rng.randrange(3)) for _ in range(60)
    ]
    readings += [
        (event_time, item_id, qty)
        for event_time in (None, _random_timestamp(rng))
        for item_id in (None, "", " x")
        for qty in (None, 0)
    ]
    readings += [(datetime(2024, 2, day), "FLT000001", 7) for day in range(1, 9)]
    readings += [(datetime(2024, 2, 1), "NOW000001", qty) for qty in (1, 2, 4)]
    readings += [
        (datetime(1969, 12, 31, 23, 0, 0, 1), "ITM000001", 5),
        (datetime(2024, 3, 10, 2, 30, 0, 999999), "ITM000001", 2**53 + 1),
        (datetime(2024, 7, 1), "ITM000002", 11),
        (datetime(2024, 12, 2), "ONE000001", 9),
    ]
    delays = [
        timedelta(0),
        timedelta(seconds=1.5),
        timedelta(seconds=-0.5),
        timedelta(days=3),
        timedelta(days=45),
    ]
    rows = []
    for reading_id, (event_time, item_id, qty) in zip(
        rng.sample(range(-50, 5000), len(readings)), readings, strict=True
    ):
        sent_at = (
            event_time
            if event_time and event_time.year == 2024
            else _random_timestamp(rng)
        )
        rows.append(
            (
                reading_id,
                event_time,
                item_id,
                rng.choice([None, "", "Nuts|é"]),
                qty,
                sent_at + rng.choice(delays),
            )
        )
    rows += (
        rng.sample(rows, 30)
        + [(9000, datetime(2024, 6, 6), "HOT000001", "copies", 0, datetime(2024, 7, 7))]
        * 200
    )
    rng.shuffle(rows)
    return rows


def _make_prose_lines(rng: random.Random) -> list[tuple]:
    texts = {
        -1: EDGE_CASE_PROSE,
        2: ["", "123"],
        3: [_random_sentence(rng) for _ in range(90)],
    }
    texts |= {
        text_id: [_random_sentence(rng) for _ in range(25)] for text_id in range(10, 16)
    }
    return [
        (text_id, line_number, line)
        for text_id, lines in texts.items()
        for line_number, line in enumerate(lines, 1)
    ]


def _make_timed_lines(rng: random.Random) -> list[tuple]:
    dst_start_date = datetime(2024, 3, 10)
    event_times = [
        None,
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        dst_start_date + timedelta(hours=2, microseconds=1999),
    ]
    event_times += [
        dst_start_date + timedelta(hours=hours)
        for hours in (-1, 0, 1, 2, 2, 2.5, 2.5, 5, 26, 27, 28)
    ]
    lines = [None, None, *EDGE_CASE_PROSE, *(_random_sentence(rng) for _ in range(150))]
    rows = [
        (
            line_id,
            rng.choice(event_times),
            line,
            dst_start_date + timedelta(days=line_id % 3),
        )
        for line_id, line in enumerate(lines)
    ]
    return [
        *rows,
        *rows[:20],
        (999, dst_start_date + timedelta(days=9), None, dst_start_date),
    ]
