"""Generators for small input tables with many edge cases. All data is synthetic."""

import csv
import io
from datetime import UTC, datetime, timedelta
from random import Random

from rollbook.schemas import CSV_COLUMNS, CONTENT_COLUMNS, COUNT_COLUMNS
from rollbook.vocabulary import GRADES

ALIASES = [
    ("North", "North Coast"),
    ("N. Coast", "North Coast"),
    ("Zone XI", "Eleventh"),
    ("Zone XII", "Twelfth"),
    ("ZONE XI", "Twelfth"),
    ("Twelfth", "Twelfth"),
    ("Eleventh", "North Coast"),
    ("Ébano", "Ébano Isles"),
    ("Z", "Zenith"),
    ('𝔸rc, "the"', "𝔸rc"),
    ("Wide", "Ｗide"),
]
ISLANDS = [
    ("North Coast", "Upper"),
    ("Eleventh", "Upper"),
    ("Twelfth", "Lower"),
    ("Nowhere", "Lower"),
]
REGIONS = sorted({name for _, name in ALIASES})

_PADDING = [" ", "\t", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}", "\n", "\r\n"]
_EDGE_CASE_NUMBERS = [
    "",
    " ",
    "abc",
    "1,204",
    "inf",
    "NaN",
    "1d",
    "0x10",
    "1e30",
    "1e400",
    "-1",
    "-0.9",
    "0",
    "+7",
    "007",
]
_EDGE_CASE_NUMBERS += [
    "12.9",
    ".5",
    "5.",
    "1.2E+02",
    "1e-400",
    "3000000000",
    "१२",
    "1_000",
    "1e",
    "-",
    ".",
    "5 .0",
    "4.0.0",
]
_EDGE_CASE_TEXTS = [
    "",
    "  ",
    "null",
    "NA",
    'say "when"',
    "a,b",
    "two\nlines",
    "two\r\nlines",
    "\N{ZERO WIDTH SPACE}North",
]
_EDGE_CASE_REGIONS = [
    "north",
    "Nort",
    "Nor",
    "No",
    "Nxrt",
    "Zone XIII",
    "Zone X",
    "Zenith",
    "Ébano Isles",
    "ébana",
    "y" * 3000,
]

# Timestamps on and around the batch boundaries of the incremental jobs.
_TIMESTAMPS = [
    datetime(year, month, 1, tzinfo=UTC) + timedelta(days=days, microseconds=micros)
    for year, month in [
        (1969, 12),
        (2020, 1),
        (2020, 10),
        (2021, 8),
        (2021, 10),
        (2022, 1),
        (2022, 10),
        (2023, 8),
    ]
    for days, micros in [(0, -1), (0, 0), (14, 0), (28, 1)]
]


def _generate_content(rng: Random) -> dict:
    year = rng.randint(2018, 2023)
    male = rng.randint(0, 40)
    female = rng.randint(0, 40)
    fields = {
        "sy": f"{year}-{year + 1}",
        "ay_start": str(year),
        "ay_end": str(year + 1),
        "region": (
            rng.choice(ALIASES)[0]
            if rng.random() < 0.85
            else rng.choice(_EDGE_CASE_REGIONS)
        ),
        "school_type": rng.choice(
            ["Public"] * 6 + ["Private", "SUCs/LUCs", "private", "sucs/lucs", "PUBLIC"]
        ),
        "grade_level": rng.choice(
            [*GRADES, "Grade 7", "Grade 10", "Grade 13", "grade 7"]
        ),
        **dict(
            zip(
                COUNT_COLUMNS,
                map(
                    str,
                    (
                        male,
                        female,
                        male + female + rng.choice([0, 0, 0, 0, 5, -5, 6, -6]),
                    ),
                ),
            )
        ),
    }
    for column in CSV_COLUMNS:
        draw = rng.random()
        if draw < 0.04:
            fields[column] = None
        elif draw < 0.08:
            fields[column] = (
                rng.choice(_PADDING) + fields[column] + rng.choice(_PADDING)
            )
        elif draw < 0.13 and not (column == "sy" and year == 2023):
            fields[column] = rng.choice(
                _EDGE_CASE_NUMBERS
                if column.startswith("ay_") or column in COUNT_COLUMNS
                else _EDGE_CASE_TEXTS
            )
    return {"school_id": rng.choice([None, *range(1, 9)]), **fields}


def _generate_ids(rng: Random, count: int) -> list[int]:
    """Generate shuffled unique ids, including dense runs, negative values and the int64 minimum and maximum."""
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-40_000, 40_000), count - 2)]
    rng.shuffle(ids)
    return ids


def _generate_landed_rows(rng: Random) -> list[dict]:
    records = [_generate_content(rng) for _ in range(1100)]
    records += (
        rng.choices(records, k=200)
        + [records[0]] * 700
        + [dict.fromkeys(CONTENT_COLUMNS)] * 3
    )
    file_names = ["a.csv", "A.csv", "é b+c.csv", "big.csv", "big.csv", ""]
    return [
        {
            "bronze_id": row_id,
            "source_file": rng.choice(file_names),
            "ingested_at": rng.choice(_TIMESTAMPS),
            **record,
        }
        for row_id, record in zip(_generate_ids(rng, len(records)), records)
    ]


def _generate_silver_rows(rng: Random) -> list[dict]:
    rows = []
    for row_id in _generate_ids(rng, 2500):
        school_id = rng.choice([None, -1, 1, 1, 1, 1, 1, 1, *range(2, 16)])
        year = (
            rng.choice([*range(2017, 2025), 2023, 2023])
            if rng.random() < 0.98
            else 2199
        )
        male, female = (rng.choice([0, 1, 32, 32, 33, 34, 100, 160]) for _ in range(2))
        total = (male + female + rng.choice([0, 0, 3])) * rng.choice([1] * 40 + [100])
        region = (
            rng.choice(REGIONS)
            if rng.random() < 0.1
            else REGIONS[(school_id or 0) % len(REGIONS)]
        )
        if region == "Zenith":
            male = female = total = 0
        rows.append(
            {
                "silver_id": row_id,
                "school_id": school_id,
                "sy": rng.choice(
                    [f"{year}-{year + 1}"] * 30 + ["", " 2023-2024", "2019-2020"]
                ),
                "ay_start": year,
                "ay_end": year + rng.choice([1] * 30 + [0]),
                "region_clean": (
                    region if year != 2019 or region != "Eleventh" else "eleventh"
                ),
                "school_type_clean": rng.choice(
                    ["Public"] * 5 + ["Private", "SUCs/LUCs", "public"]
                ),
                "grade_level": rng.choice(
                    [*GRADES, *GRADES, "Grade 13", "Grade 7 ", ""]
                ),
                **dict(zip(COUNT_COLUMNS, (male, female, total))),
                "processed_at": rng.choice(_TIMESTAMPS),
            }
        )
    return rows


def _generate_register_entries(rng: Random) -> list[dict]:
    changes = [
        (rng.choice([1, 1, 1, *range(2, 13)]), rng.choice([None, None, 3, 99]))
        for _ in range(90)
    ]
    long_chain = [(school_id, school_id + 1) for school_id in range(100, 170)]
    cycles = [
        (200, 200),
        (201, 202),
        (202, 203),
        (203, 201),
        (204, 201),
        (205, 204),
        (170, None),
    ]
    entries = [
        {
            "entry_id": entry_id,
            "school_id": school_id,
            "changed_at": rng.choice(_TIMESTAMPS),
            "school_name": rng.choice(
                ["Hill School", "Hill School", "Hill School", None]
            ),
            "region_name": rng.choice([REGIONS[school_id % len(REGIONS)]] * 4 + [None]),
            "school_type": rng.choice(["Public", "Public", "Public", None]),
            "setting": "rural",
            "successor_id": successor_id,
        }
        for entry_id, (school_id, successor_id) in zip(
            _generate_ids(rng, 200), changes + long_chain + cycles
        )
    ]
    return entries + rng.choices(entries, k=20)


def _generate_csv_text(rng: Random, record_pool: list[dict]) -> str:
    columns = [
        column for column in (*CONTENT_COLUMNS, "remarks") if rng.random() < 0.95
    ]
    if rng.random() < 0.5:
        rng.shuffle(columns)
    format_header = rng.choice([str, str, str.upper, " {} ".format])
    buffer = io.StringIO(newline="")
    buffer.write(
        rng.choice(["", "", "\N{BYTE ORDER MARK}", "\n", "\N{BYTE ORDER MARK}\r\n"])
    )
    writer = csv.writer(
        buffer,
        lineterminator=rng.choice(["\n", "\r\n"]),
        quoting=rng.choice([0, 0, csv.QUOTE_ALL]),
    )
    writer.writerow(
        [format_header(column) for column in columns]
        + rng.choice([[], [], ["REGION"], [""]])
    )
    for record in rng.choices(record_pool, k=rng.randint(1, 60)):
        fields = [record.get(column) for column in columns]
        writer.writerow(
            rng.choice(
                [fields] * 12
                + [fields[:-2], [*fields, "more", "still more"], [], [""], ["", ""]]
            )
        )
    return rng.choice([buffer.getvalue(), buffer.getvalue().rstrip("\r\n")])


def _files(rng: Random) -> list[dict]:
    record_pool = [_generate_content(rng) for _ in range(300)]
    file_names = [
        "a b+c.csv",
        "A.csv",
        "é.csv",
        "Z.csv",
        "[x]{y}*.csv",
        "50%25.csv",
        "_hidden.csv",
        ".csv",
        "a:b.csv",
        "k=v.csv",
    ]
    file_names += [
        "encoded~x.csv",
        "it's #1?.csv",
        "𝔸.csv",
        "Ｗ.csv",
        "upper.CSV",
        "notes.txt",
        "old.csv.bak",
    ]
    file_texts = {name: _generate_csv_text(rng, record_pool) for name in file_names}
    file_texts |= {
        "again.csv": file_texts["A.csv"],
        "empty.csv": "",
        "blank.csv": "\n\r\n",
        "header.csv": ",".join(CSV_COLUMNS),
    }
    return [
        {"file_name": name, "delivered_at": rng.choice(_TIMESTAMPS), "file_text": text}
        for name, text in file_texts.items()
    ]


def tables(seed: int = 0) -> dict[str, list]:
    """Generate all input tables, keyed by name. A third of the raw rows are duplicates of a single record."""
    rng = Random(seed)
    return {
        "enrollment_files": _files(rng),
        "enrollment_raw": _generate_landed_rows(rng),
        "enrollment_history": _generate_silver_rows(rng),
        "school_register": _generate_register_entries(rng),
        "region_aliases": ALIASES,
        "region_islands": ISLANDS,
    }
