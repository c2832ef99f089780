"""Small versions of the studies' tables, with as many edge cases as their key constraints allow.

All rows are synthetic, and the CSV records are deliberately malformed. To simulate skew, a third of the
rows in each table are duplicates of one row or share one key.
"""

from __future__ import annotations

import datetime
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tabwright.plans.passengers import PASSENGERS
from tabwright.plans.rentals import RENTALS

ROW_COUNT = 3_300
ARROW_TYPES = {"integer": pa.int64(), "float": pa.float64(), "string": pa.string()}
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
EDGE_CASE_NUMBERS = [None, None, math.nan, math.inf, -math.inf, 0.0, -1.0, -7.5, 1e9]
EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " ",
    "n/a",
    "NULL",
    "é",
    "é",
    "～",
    "\U00010414",
    'a "b", \\c',
    "x\ny",
    "x\r\ny",
]
PASSENGER_NAMES = [
    "Aa, Mr. B",
    "Aa, Mlle. B",
    "Aa,Mme. B",
    "Aa, Dr. B",
    "Aa, the Countess. of B",
    "Aa, mr. B",
    "Aa, Jr, Ms . B",
    "Aa, . B",
    "Aa,\nMrs. B",
    "no title",
    "Aa" * 3_000 + ", Rev. B",
]
EDGE_CASE_CSV_FIELDS = [
    "",
    "NA",
    "nan",
    " 1 ",
    "+1",
    "1e0",
    "1.",
    ".5",
    "1d",
    '"12,5"',
    "0x1F",
    "?",
    "1e999",
    "inf",
    '""',
    '"a""b"',
]


def build() -> dict[str, pa.Table]:
    """Build all tables deterministically from a fixed seed."""
    rng = random.Random(7)
    passengers = _make_keyed_rows(rng, _make_passenger, ROW_COUNT)
    rentals = _make_keyed_rows(rng, _make_rental, ROW_COUNT)
    new_passengers = [
        (row[0], *row[2:], _random_timestamp(rng))
        for row in _make_keyed_rows(rng, _make_passenger, 300)
    ]
    passenger_fields = _fields(PASSENGERS)
    rental_fields = _fields(RENTALS)
    log_fields = [("model_name", pa.string())]
    generic_rows = [
        (
            rng.choice([None, 1, 2**62, 2**62 + 1]),
            _maybe_edge_case(rng, 2.5, EDGE_CASE_NUMBERS, 0.5),
            rng.choice(EDGE_CASE_TEXTS),
            flag,
            timestamp,
        )
        for flag in (True, False, None)
        for timestamp in [None, *(_random_timestamp(rng) for _ in range(40))]
    ]
    generic_fields = [
        ("id", pa.int64()),
        ("value", pa.float64()),
        ("a.b", pa.string()),
        ("n", pa.bool_()),
        ("at", TIMESTAMP_TYPE),
    ]
    return {
        "passengers": _to_arrow_table(passengers, passenger_fields),
        "rentals": _to_arrow_table(rentals, rental_fields),
        "new_passengers": _to_arrow_table(
            _add_duplicates(rng, new_passengers),
            [passenger_fields[0], *passenger_fields[2:], ("booked_at", TIMESTAMP_TYPE)],
        ),
        "new_rentals": _to_arrow_table(
            [
                (*row[:11], _random_timestamp(rng))
                for row in _make_keyed_rows(rng, _make_rental, 300)
            ],
            [*rental_fields[:11], ("listed_at", TIMESTAMP_TYPE)],
        ),
        "passenger_csv": _make_csv_lines(
            rng, [field.csv_name for field in PASSENGERS.fields]
        ),
        "rental_csv": _make_csv_lines(
            rng, ["address", *(field.csv_name for field in RENTALS.fields[1:])]
        ),
        "survival_predictions": _to_arrow_table(
            _log(
                rng,
                passengers,
                [0, 1, 2, 3, 4, None],
                lambda: rng.choice([0, 0, 1, 1, 1, -1, None]),
            ),
            [("prediction_id", pa.int64()), passenger_fields[0], *log_fields]
            + [
                ("fold", pa.int64()),
                ("predicted", pa.int64()),
                ("scored_at", TIMESTAMP_TYPE),
            ],
        ),
        "rent_predictions": _to_arrow_table(
            _log(
                rng,
                rentals,
                ["test"] * 9 + ["train", "validation", "Test", None],
                lambda: _maybe_edge_case(rng, rng.gauss(7, 1), EDGE_CASE_NUMBERS[:6]),
            ),
            [("prediction_id", pa.int64()), rental_fields[0], *log_fields]
            + [
                ("split_name", pa.string()),
                ("predicted", pa.float64()),
                ("scored_at", TIMESTAMP_TYPE),
            ],
        ),
        "lineitem": _to_arrow_table(_add_duplicates(rng, generic_rows), generic_fields),
        "events": _to_arrow_table(generic_rows[:1], generic_fields),
    }


def hollow(tables: dict[str, pa.Table]) -> dict[str, pa.Table]:
    """Truncate each table except the prediction logs, making some columns all null and others constant."""
    overrides = {
        "age": None,
        "embarked": None,
        "bathrooms": None,
        "tenure": None,
        "fare": 0.1,
        "rent": 900.0,
        "latitude": 0.1,
    }

    def truncate_and_override(table: pa.Table) -> pa.Table:
        rows = [
            row | {name: value for name, value in overrides.items() if name in row}
            for row in table.to_pylist()[:40]
        ]
        return pa.Table.from_pylist(rows, table.schema)

    return {
        name: table if name.endswith("predictions") else truncate_and_override(table)
        for name, table in tables.items()
    }


def write(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    """Write each table as a directory of two Parquet files. Statistics are disabled because they exclude NaN."""
    for name, table in tables.items():
        (output_dir / f"{name}.parquet").mkdir()
        midpoint = table.num_rows // 2
        for index, part in enumerate([table.slice(0, midpoint), table.slice(midpoint)]):
            pq.write_table(
                part,
                output_dir / f"{name}.parquet" / f"part-{index}.parquet",
                write_statistics=False,
            )
    return str(output_dir)


def _make_passenger(rng: random.Random) -> tuple:
    is_female = rng.random() < 0.4
    pclass = rng.randint(1, 3)
    return (
        _maybe_edge_case(
            rng,
            int(rng.random() < 0.5 * is_female + 0.45 - 0.12 * pclass),
            [None, 9, -1],
        ),
        _maybe_edge_case(rng, pclass, [None, 4, 10]),
        _maybe_edge_case(
            rng, rng.choice(PASSENGER_NAMES) + str(rng.randrange(500)), EDGE_CASE_TEXTS
        ),
        _maybe_edge_case(
            rng,
            "female" if is_female else "male",
            [None, "Male", "\tfemale", "male ", " ", "FEMALE"],
        ),
        _maybe_edge_case(rng, round(rng.gauss(30, 12), 1), EDGE_CASE_NUMBERS[:-1]),
        _maybe_edge_case(rng, rng.randrange(3), [None]),
        _maybe_edge_case(rng, rng.randrange(3), [None]),
        _maybe_edge_case(rng, f"T{rng.randrange(900)}", EDGE_CASE_TEXTS),
        _maybe_edge_case(rng, rng.lognormvariate(3, 1), EDGE_CASE_NUMBERS[:-1]),
        rng.choice(EDGE_CASE_TEXTS),
        _maybe_edge_case(
            rng,
            rng.choice("SSSCQ"),
            [None, "s", "S ", "", "a.b`c", f"P{rng.randrange(30)}"],
            0.03,
        ),
    )


def _make_rental(rng: random.Random) -> tuple:
    area = rng.randint(20, 200)
    numeric_values = [
        area // 40,
        rng.randint(1, 2),
        area,
        1,
        rng.gauss(56.6, 0.05),
        rng.gauss(0, 0.1),
    ]
    categorical_values = [
        rng.choice(["Freehold", "Leasehold"]),
        rng.choice(["Flat", "House"]),
        rng.choice("ABCD"),
        f"QA{rng.randrange(400)}",
    ]
    prices = [
        round(area * rng.uniform(15, 130)),
        *(rng.gauss(0, 10**power) for power in range(-3, 4)),
    ]
    return (
        *(
            _maybe_edge_case(rng, float(value), EDGE_CASE_NUMBERS[:-1])
            for value in numeric_values
        ),
        *(_maybe_edge_case(rng, text, EDGE_CASE_TEXTS) for text in categorical_values),
        *(_maybe_edge_case(rng, float(value), EDGE_CASE_NUMBERS) for value in prices),
    )


def _make_keyed_rows(rng: random.Random, make_row, count: int) -> list[tuple]:
    """Generate rows with unique IDs that are negative, consecutive, or too large to distinguish as doubles."""
    ids = [
        start + step * index
        for start, step in [(-5_000, 3), (10_000, 1), (2**62, 1)]
        for index in range(count // 3)
    ]
    rng.shuffle(ids)
    complete_row = next(
        row
        for row in iter(lambda: make_row(rng), None)
        if not any(v in EDGE_CASE_NUMBERS[:5] for v in row)
    )
    return [
        (key, *(complete_row if rng.random() < 1 / 3 else make_row(rng))) for key in ids
    ]


def _log(
    rng: random.Random, scored_rows: list[tuple], splits: list, predict
) -> list[tuple]:
    models = ["baseline"] * 6 + ["Baseline", "challenger", ""]
    keys = [
        (
            scored_rows[0][0]
            if rng.random() < 1 / 3
            else _maybe_edge_case(rng, rng.choice(scored_rows)[0], [None, 5])
        )
        for _ in range(4_000)
    ]
    rows = [
        (
            prediction_id,
            key,
            rng.choice(models),
            rng.choice(splits),
            predict(),
            _random_timestamp(rng),
        )
        for prediction_id, key in enumerate(keys)
    ]
    return _add_duplicates(
        rng,
        [
            *rows,
            (-1, None, "never matches", splits[0], predict(), _random_timestamp(rng)),
        ],
    )


def _make_csv_lines(rng: random.Random, column_names: list[str]) -> pa.Table:
    valid_header = ",".join(column_names)
    headers = [
        valid_header,
        ",".join(f" {name.upper()} " for name in reversed(column_names)),
        ",".join(f'"{name}"' for name in column_names) + ',"clerk.""note"""',
        ",".join(column_names[:-1]),
        ",".join(column_names[2:]),
        f"{valid_header},{column_names[5].lower()} ",
        f'{valid_header},"open',
        "",
        None,
    ]
    malformed_records = [
        "",
        " ",
        "1,0",
        '1,"cut',
        '1,a"b',
        '1,"a"b',
        "1,a\nb",
        '1,1,1,"a\nb"',
        ",".join("1" * 30),
        f'1,1,1,"{"x" * 20_000}"',
    ]
    lines = [
        (99, 0, valid_header),
        (98, 0, valid_header),
        (98, 1, ",".join(["7", "9223372036854775808", *"1" * (len(column_names) - 2)])),
    ]
    for file_id, header in enumerate(headers):
        records = [
            ",".join(
                _maybe_edge_case(rng, str(rng.randrange(4)), EDGE_CASE_CSV_FIELDS, 0.2)
                for _ in column_names[: rng.choice([-1, None])]
            )
            for _ in range(300 if file_id == 0 else 20)
        ]
        lines += [
            (file_id, line_no, text)
            for line_no, text in enumerate([header, *records, *malformed_records])
            if text is not None
        ]
    return _to_arrow_table(
        lines,
        [("file_id", pa.int64()), ("line_no", pa.int64()), ("line_text", pa.string())],
    )


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.08
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_timestamp(rng: random.Random) -> datetime.datetime:
    start = datetime.datetime(2025, 3, 3, tzinfo=datetime.timezone.utc)
    return start + datetime.timedelta(minutes=rng.randrange(6_000))


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    with_duplicates = (
        rows + [rows[1]] * (len(rows) // 2) + rng.sample(rows, len(rows) // 20)
    )
    return rng.sample(with_duplicates, len(with_duplicates))


def _fields(study) -> list[tuple]:
    return [(field.name, ARROW_TYPES[field.family]) for field in study.fields]


def _to_arrow_table(rows: list[tuple], fields: list[tuple]) -> pa.Table:
    schema = pa.schema(fields)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
