"""Helpers for building small test datasets: one with edge-case rows and one with empty tables.

All people, addresses and malformed files are synthetic. IDs and timestamps are sampled from small
pools, so that ties, late-arriving updates, skewed keys and boundary values occur frequently.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pawledger.sources.dialects import CANONICAL_COLUMNS, COLUMN_MAPS, DIALECTS

TEXTS = [
    "Ann",
    "ann",
    " Ann ",
    "Zoë",
    "名前",
    "🐕",
    'say "hi", ok',
    '"',
    "a||b",
    "None",
    " ",
    "back\\slash",
    "#x",
]
NAMES = ["Maria", "Marie", "Mara", "MARÍA", " maria ", "Mariana", "Al", "A", "Bo", " "]
DATES = [
    "2023-12-31",
    "2024-01-01",
    "2024-02-29",
    "2024-12-31",
    "2025-06-30",
    "2025-07-01",
    "2025-07-03",
    "2025-07-04",
]
DATES += [
    "2025-07-15",
    "2025-07-18",
    "2025-11-01",
    "2025-12-01",
    "2025-12-04",
    " 2025-12-31 ",
    "2026-01-01",
]
DATES += ["2052-03-03"]
INVALID_DATES = [
    "2025-02-30",
    "2025-1-1",
    "03/07/2024",
    "2024-01-01 10:00:00",
    "2024",
    "2024-01-01\t",
    "tbd",
    "  ",
]
TIMESTAMPS = [
    f"{day} {time}"
    for day in ("2024-03-10", "2025-03-31", "2025-04-01")
    for time in ("00:00:00", "02:30:00")
]
TIMESTAMPS += [
    "2025-03-31 23:59:59.999999",
    " 2025-05-01 00:00:00 ",
    "2025-05-01 00:00:00.1",
    "2025-12-02 00:00:00",
]
INVALID_TIMESTAMPS = [
    "2025-04-01 24:00:00",
    "2025-04-01T00:00:00",
    "2025-04-01",
    "2025-04-01 00:00:00.1234567",
    "#####",
]
NUMBERS = [
    "100",
    "100.00",
    " 18.00 ",
    "18.01",
    "18.02",
    "0.005",
    "250.555",
    "007.5",
    "999.99",
    "99999999.99",
    "4321.1",
]
INVALID_NUMBERS = [
    "0",
    "0.004",
    "-5",
    "-0.005",
    "999.995",
    "99999999.995",
    "1e3",
    "1,250.00",
    ".5",
    "5.",
    "+5",
    "n/a",
    " ",
]
PHONES = [
    "0012345678",
    "00123-45678",
    "0000000000",
    "123456",
    "0099887766",
    "1111111 x1",
]
PHONES += [f"00555000{n}" for n in range(90)]
EMAILS = [
    "home@x.example",
    " HOME@x.example ",
    "@",
    "invalid_email",
    *(f"owner{n}@x.example" for n in range(90)),
]
LANDING_TIMES = [
    datetime(2024, 6, 1),
    datetime(2024, 6, 1, 23, 59, 59, 999999),
    datetime(2024, 12, 31, 23, 59, 59),
]
LANDING_TIMES += [
    datetime(2025, 1, 1),
    datetime(2025, 3, 1),
    datetime(2025, 3, 31, 22),
    datetime(2025, 4, 1),
]
LANDING_TIMES += [datetime(2025, 7, 1), datetime(2026, 1, 5, 2, 30)]

VALUES_BY_COLUMN = {
    "owner_first_name": NAMES,
    "owner_last_name": ["Ek", "Ekk", "ek ", "Berg"],
    "owner_state": ["North", "north"],
    "owner_dob": ["1980-01-01", " 1980-01-01", "1990-05-05", "unknown"],
    "owner_city": ["Alby", "Borby", "alby"],
    "microchip_number": [
        "AB-1",
        " ab-1",
        "cd-2",
        "unknown",
        *(f"chip{n}" for n in range(30)),
    ],
    "medication_name": ["Meda", " MEDA ", "medb", "Médc", "  "],
    "treatment_name": ["Scan", "scan", "Rinse", "Exam", "Repair"],
    "diagnosis_code": ["D1", "D2", "D3", "LOOP1", "TOP", "UNLISTED"],
    "diagnosis_description": [
        *TEXTS,
        "two\nlines",
        "two\r\nlines",
        "carriage\rreturn",
        "long, " * 4000,
    ],
    "appointment_type": ["Emergency", "emergency", "Checkup"],
    "payment_status": ["Paid", "Pending", "Pending", "Failed", "PAID"],
    "payment_method": ["Card", "Cash"],
    "owner_phone": PHONES + [None] * 400,
    "owner_email": EMAILS + ["invalid_email"] * 60 + [None] * 300,
}
TYPED_VALUES_BY_SUFFIX = {
    **dict.fromkeys(["date", "dob"], (DATES, INVALID_DATES)),
    **dict.fromkeys(["timestamp", "time"], (TIMESTAMPS, INVALID_TIMESTAMPS)),
    **dict.fromkeys(["amount", "kg"], (NUMBERS, INVALID_NUMBERS)),
}
ID_POOL_SIZES = {
    "visit": 70,
    "hospital": 3,
    "pet": 30,
    "owner": 30,
    "doctor": 5,
    "treatment": 120,
    "invoice": 70,
}


def _generate_value(rng: random.Random, column: str) -> str | None:
    if rng.random() < 0.06:
        return rng.choice([None, ""])
    if column.endswith("_id"):
        id_number = (
            1
            if rng.random() < 0.3
            else rng.randrange(ID_POOL_SIZES[column.removesuffix("_id")])
        )
        return f"{column[0].upper()}{id_number}"
    if column in VALUES_BY_COLUMN:
        return rng.choice(VALUES_BY_COLUMN[column])
    valid_values, invalid_values = TYPED_VALUES_BY_SUFFIX.get(
        column.rpartition("_")[2], (TEXTS, TEXTS)
    )
    return rng.choice(invalid_values if rng.random() < 0.15 else valid_values)


def _generate_records(
    rng: random.Random, columns: list[str], count: int
) -> list[list[str | None]]:
    """Generate a mix of new records, exact duplicates, and updates that change a few columns of an earlier record."""
    records = []
    for _ in range(count):
        record = [_generate_value(rng, column) for column in columns]
        if records and rng.random() < 0.5:
            change_rate = rng.choice([0, 0.03, 0.2])
            original = rng.choice(records)
            for i, column in enumerate(columns):
                if rng.random() >= change_rate * (
                    20 if column == "updated_timestamp" else 1
                ):
                    record[i] = original[i]
        records.append(record)
    return records


def _generate_feed(rng: random.Random, source: str) -> list[tuple]:
    folders = ["one", "one/retry", "two"]
    return [
        (
            *record,
            f"raw/{source}/{rng.choice(folders)}/{rng.choice('fg')}.csv",
            rng.choice(LANDING_TIMES),
        )
        for record in _generate_records(rng, list(CANONICAL_COLUMNS), 220)
    ]


def _generate_csv_line(rng: random.Random, values: list[str | None]) -> str:
    fields = []
    for value in values:
        text = (value or "").replace("\r\n", " ").replace("\n", " ")
        should_quote = "," in text or text.startswith('"') or rng.random() < 0.1
        fields.append('"' + text.replace('"', '""') + '"' if should_quote else text)
    return ",".join(fields)


def _generate_file_content(rng: random.Random, source: str) -> str:
    dialect = DIALECTS.get(source, DIALECTS["hospital_a"])
    columns = [(dialect.name_of(name), name) for name in CANONICAL_COLUMNS]
    if rng.random() < 0.5:
        columns = [column for column in columns if rng.random() < 0.85]
    extra_columns = [
        "visit_time",
        "invoice_date",
        "net_amount",
        "visit_status",
        "license_number",
        "pet_id",
        "BREED",
    ]
    extra_columns += [
        "",
        " x",
        "a,b",
        "source_system",
        "file_name",
        dialect.older_doctor_name,
    ]
    for name in rng.sample(extra_columns, rng.choice([0, 2, 6])):
        columns.insert(rng.randrange(len(columns)), (name, name))
    if rng.random() < 0.3:
        rng.shuffle(columns)
    lines = [_generate_csv_line(rng, [name for name, _ in columns])]
    lines += [
        _generate_csv_line(rng, record)
        for record in _generate_records(
            rng, [canonical for _, canonical in columns], rng.randrange(12)
        )
    ]
    malformed_templates = [
        "{},extra",
        '{},"open',
        '"closed"late,{}',
        " ",
        "lonely",
        "{}\n",
    ]
    lines = [
        rng.choice(malformed_templates).format(line) if rng.random() < 0.12 else line
        for line in lines
    ]
    line_ending = rng.choice(["\n", "\r\n"])
    prefix = rng.choice(["", "\ufeff", line_ending, "\ufeff" + line_ending])
    return prefix + line_ending.join(lines) + rng.choice(["", line_ending])


def _generate_landing_files(rng: random.Random) -> list[tuple]:
    files = []
    for source in [*COLUMN_MAPS, "hospital_f"]:
        contents = [
            *(_generate_file_content(rng, source) for _ in range(6)),
            rng.choice(["", "\ufeff", "\r\n\n"]),
        ]
        for i, content in enumerate(contents):
            name = f"export {i}+é%41.csv"
            landed_at = rng.choice(LANDING_TIMES)
            files.append((f"raw/{source}/day/{name}", source, landed_at, content))
            if rng.random() < 0.4:
                retry_landed_at = rng.choice([landed_at, landed_at + timedelta(days=1)])
                files.append(
                    (f"raw/{source}/day/retry/{name}", source, retry_landed_at, content)
                )
    return files


def _build_lookup_codes() -> list[tuple]:
    chain = [(f"G{depth}", f"G{depth + 1}") for depth in range(9)]
    edges = [
        ("D1", "G0"),
        ("D1", "G0"),
        ("D1", "G4"),
        ("D2", "G4"),
        ("D3", "D3"),
        ("G9", "TOP"),
    ]
    edges += [
        ("TOP", None),
        *chain,
        ("LOOP1", "LOOP2"),
        ("LOOP2", "LOOP1"),
        ("LOOP2", "TOP"),
    ]
    labels = [
        ("treatment", "Scan", "Imaging"),
        ("treatment", "Scan", "Diagnostics"),
        ("treatment", "Rinse", None),
    ]
    labels += [
        ("medication", "MEDA", "Daily"),
        ("medication", "MEDA", "Daily"),
        ("medication", "medb", "Weekly"),
    ]
    labels += [
        ("city", "Alby", "00123"),
        ("city", "Scan", "99999"),
        ("diagnosis", "D1", None),
    ]
    hierarchy = [("diagnosis", code, f"Group {code}", parent) for code, parent in edges]
    return [*hierarchy, *((*row, None) for row in labels)]


def _generate_practice_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def random_texts(count: int) -> list[str | None]:
        return [
            rng.choice([*TEXTS, None, "", "1 High St\nFlat 2", "0012345678 x99"])
            for _ in range(count)
        ]

    def random_amount() -> Decimal | None:
        return rng.choice(
            [
                None,
                Decimal("0.25"),
                Decimal("-0.25"),
                Decimal("0.00"),
                Decimal("999.99"),
            ]
        )

    def random_id(upper_bound: int) -> int | None:
        return rng.choice([None, 1, 1, *range(upper_bound)])

    fixed_date = date(1990, 1, 1)
    timestamps = [datetime(2024, 3, 10, 2, 30, 0, 1)] * 2
    sources = ["hospital_a", "hospital_b", "hospital_b", "unmapped", "hospital_c"]
    return {
        "practice_sites": [
            (i, source, f"H{i}", *random_texts(4))
            for i, source in zip([0, 1, 2, 3, 99], sources)
        ],
        "practice_people": [
            (
                i,
                rng.choice(["OWNER", "DOCTOR"]),
                *random_texts(3),
                fixed_date,
                *random_texts(6),
            )
            for i in range(20)
        ],
        "practice_pets": [
            (
                i,
                random_id(25),
                *random_texts(4),
                fixed_date,
                random_amount(),
                *random_texts(1),
            )
            for i in range(30)
        ],
        "practice_visits": [
            (
                i,
                rng.randrange(5),
                random_id(35),
                random_id(25),
                fixed_date,
                *random_texts(6),
                random_amount(),
                random_amount(),
                *random_texts(3),
                *timestamps,
            )
            for i in range(300)
        ],
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    holidays = [
        (date(2024, 2, 29), "Leap"),
        (date(2024, 2, 29), "Leap"),
        (date(2024, 2, 29), "Fair"),
    ]
    return {
        **{f"{source}_export": _generate_feed(rng, source) for source in COLUMN_MAPS},
        **_generate_practice_tables(rng),
        "landing_files": _generate_landing_files(rng),
        "lookup_codes": _build_lookup_codes(),
        "holiday_calendar": [
            *holidays,
            (date(2025, 7, 1), None),
            (date(2025, 7, 4), "Summer"),
        ],
    }


def write_data_folder(
    output_dir: Path, tables: dict[str, list[tuple]], reference_dir: str
) -> str:
    """Write the tables as Parquet, using the schemas of the same tables in ``reference_dir``."""
    for name, rows in tables.items():
        schema = pq.ParquetDataset(f"{reference_dir}/{name}.parquet").schema
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
