"""Small person tables covering the edge cases their schemas allow.

All data is synthetic, including the malformed files and messages. Values are sampled from short
lists, so that ties, duplicates and boundary values occur often.
"""

from __future__ import annotations

import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import utc

TEXT = pa.string()
LONG = pa.int64()
INSTANT = pa.timestamp("us", "UTC")
_ERROR_TYPE = pa.struct(
    [(key, TEXT) for key in ("field", "validation", "error_message")]
)
_ADDRESS_TYPE = pa.struct([(key, TEXT) for key in ("street", "city", "postcode")])

SCHEMAS = {
    **dict.fromkeys(
        ("person_files", "partner_files", "bulk_files"),
        {"file_id": LONG, "file_name": TEXT, "landed_at": INSTANT, "body": TEXT},
    ),
    "person_events": {
        "event_id": LONG,
        "batch_id": LONG,
        "received_at": INSTANT,
        "event_ts": INSTANT,
        "name": TEXT,
        "age": LONG,
        "office": TEXT,
        "corrects_id": LONG,
    },
    "person_profiles": {
        "profile_id": LONG,
        "name": TEXT,
        "age": LONG,
        "office": TEXT,
        "email": TEXT,
        "address": _ADDRESS_TYPE,
        "tags": pa.list_(TEXT),
        "grade": pa.int32(),
        "hired_on": pa.date32(),
        "fte": pa.float64(),
        "active": pa.bool_(),
        "notes": TEXT,
        "dt": INSTANT,
    },
    "topic_messages": {
        "msg_offset": LONG,
        "partition_no": pa.int32(),
        "sent_at": INSTANT,
        "msg_key": TEXT,
        "msg_value": TEXT,
    },
    "past_discards": {
        "discard_id": LONG,
        "run_at": INSTANT,
        "age": LONG,
        "email": TEXT,
        "name": TEXT,
        "office": TEXT,
        "arraycoderrorbyfield": pa.list_(_ERROR_TYPE),
    },
    "offices": {
        "office": TEXT,
        "city": TEXT,
        "region": TEXT,
        "opened_on": pa.date32(),
        "closed_on": pa.date32(),
    },
    "dataflow_specs": {"spec_name": TEXT, "document": TEXT},
}

NAMES = [
    None,
    "",
    " ",
    "null",
    "\\N",
    "Ana",
    "ana",
    "Ana ",
    "Zo\u00eb",
    "Zoe\u0308",
    "\uffee",
    "😀",
]
NAMES += ['a,"b"\\', "two\nlines\r\n", "\t\x1f\x7f\u2028", "\u00a0"] + [
    "Placeholder"
] * 8
AGES = [None, None, 0, -1, 15, 16, 39, 39, 100, 101, 2**31, -(2**63), 2**63 - 1]
OFFICES = [
    None,
    "",
    " ",
    "\u00a0",
    "null",
    "n/a",
    "abc123",
    " ABC123\n",
    "ABC123\n",
    "ßçñ123",
]
OFFICES += ["ABC123"] * 6 + ["DEF456", "GHI789", "JKL000", "ZZZ999"]

_MICROSECOND = timedelta(microseconds=1)
_BASE_TIMES = [utc(2024, 3, day) for day in (1, 14, 15, 16, 21, 22)]
_BASE_TIMES += [utc(2024, 4, 1), utc(2024, 4, 10)]
_TIME_OFFSETS = [
    timedelta(),
    _MICROSECOND,
    -_MICROSECOND,
    timedelta(minutes=15),
    timedelta(hours=1, seconds=0.5),
]
_DELAYS = [
    timedelta(days=days) + offset
    for days in (0, 1, 7)
    for offset in (timedelta(), _MICROSECOND, -_MICROSECOND)
]


def _random_timestamp(rng: random.Random):
    return rng.choice(_BASE_TIMES) + rng.choice(_TIME_OFFSETS)


def _random_person(rng: random.Random) -> dict:
    return {
        "name": rng.choice(NAMES),
        "age": rng.choice(AGES),
        "office": rng.choice(OFFICES),
    }


def _to_random_json(rng: random.Random, value) -> str:
    return json.dumps(
        value, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 2])
    )


def _random_sparse_person(rng: random.Random) -> dict:
    fields = [item for item in _random_person(rng).items() if rng.random() < 0.9]
    return dict(rng.sample(fields, len(fields)))


def _generate_events(rng: random.Random) -> list[dict]:
    rows = []
    for event_id in range(-5, 600):
        received_at = _random_timestamp(rng)
        corrects_id = rng.choice(
            [None, event_id - 1, event_id - 1, 3, event_id, event_id + 2, -99]
        )
        row = {
            "event_id": event_id,
            "batch_id": rng.choice([0, rng.randrange(60)]),
            "received_at": received_at,
            "event_ts": (
                None if rng.random() < 0.1 else received_at - rng.choice(_DELAYS)
            ),
            "corrects_id": event_id - 1 if 500 < event_id < 570 else corrects_id,
            **_random_person(rng),
        }
        rows += [row] * rng.choice([1, 1, 1, 2, 3])
    rng.shuffle(rows)
    return rows


def _generate_profiles(rng: random.Random) -> list[dict]:
    address_values = [None, "", " ", "Alba", "Brea"]
    notes = [*NAMES, "\r", "#", '""', " padded ", "x" * 30_000, "\x00"]
    return [
        {
            "profile_id": profile_id,
            **_random_person(rng),
            "email": rng.choice([None, "", " ", "a@example.test"]),
            "address": rng.choice(
                [None, {key: rng.choice(address_values) for key in _ADDRESS_TYPE.names}]
            ),
            "tags": rng.choice([None, [], [None], ["", 'q"'], ["a", None]]),
            "grade": rng.choice([None, 0, 9, -3, 2**31 - 1]),
            "hired_on": rng.choice(
                [None, date(1999, 12, 31), date(1, 1, 1), date(9999, 12, 31)]
            ),
            "fte": rng.choice([None, 0.0, 0.5, float("nan")]),
            "active": rng.choice([None, True, False]),
            "notes": rng.choice(notes),
            "dt": rng.choice([None, _random_timestamp(rng)]),
        }
        for profile_id in rng.sample(range(-20, 400), 300)
    ]


def _generate_messages(rng: random.Random) -> list[dict]:
    timestamps = [
        None,
        7,
        "yesterday",
        "2024-02-30T06:00:00.000Z",
        "2024-01-31T06:00:00Z",
    ]
    timestamps += [
        "2024-01-31T24:00:00.000Z",
        "2024-01-31T06:00:00.000Z\n",
        "2024-02-29T23:59:59.999Z",
    ]
    malformed = [
        None,
        None,
        "",
        "null",
        "[]",
        "{}",
        '[{"age":1}]',
        '{"age":39',
        '{"age":39} x',
    ]
    malformed += [
        '{"age":"39"}',
        '{"age":39.0}',
        '{"name":7,"age":39,"office":"ABC123"}',
    ]
    default_person = {"name": "Placeholder", "age": 39, "office": "ABC123"}
    rows = []
    for partition_no in (0, 1, 7):
        for offset in sorted(rng.sample(range(0, 6_000_000, 20_000), 150)):
            person = (
                default_person if rng.random() < 0.3 else _random_sparse_person(rng)
            )
            value = _to_random_json(rng, {**person, "dt": rng.choice(timestamps)})
            key = person.get("name") if rng.random() < 0.8 else rng.choice(NAMES)
            rows.append(
                {
                    "msg_offset": offset,
                    "partition_no": partition_no,
                    "sent_at": rng.choice(_BASE_TIMES[1:3]) + rng.choice(_TIME_OFFSETS),
                    "msg_key": key,
                    "msg_value": (
                        rng.choice(malformed) if rng.random() < 0.25 else value
                    ),
                }
            )
    return [*rows, {"msg_offset": 0, "partition_no": 9, "sent_at": _BASE_TIMES[0]}]


def _generate_discards(rng: random.Random) -> list[dict]:
    error_entries = [
        None,
        {"field": None, "validation": None, "error_message": None},
        {"field": "age", "validation": "notNull", "error_message": "Field is null"},
        {"field": "age", "validation": "notNull", "error_message": "Reworded"},
        {"field": "Age", "validation": None, "error_message": None},
    ]
    return [
        {
            "discard_id": discard_id,
            "run_at": _random_timestamp(rng),
            **_random_person(rng),
            "arraycoderrorbyfield": rng.choice(
                [None, *[rng.choices(error_entries, k=rng.randrange(4))] * 5]
            ),
        }
        for discard_id in range(200)
    ]


def _generate_files(rng: random.Random) -> list[dict]:
    extras = [
        {},
        {},
        {"email": "a@example.test"},
        {"email": 7},
        {"fte": 1},
        {"fte": 0.5},
    ]
    extras += [
        {"badge": None},
        {"address": {"city": "Alba"}},
        {"tags": ["a"]},
        {"remote": True},
    ]
    extras += [
        {"Name": "other case"},
        {"dt": "stale"},
        {"desk": 4},
        {"desk": "4b"},
        {"a b": {}},
    ]
    malformed = [
        "",
        " \n",
        "null",
        "[1]",
        "[null]",
        '{"age":1}',
        '[{"age":1}',
        '[{"age":1}] x',
    ]
    malformed += [
        '{"age":1}\n{"age":2}\n',
        '[{"age":"39"},{"age":1}]',
        '[{"age":39.0}]',
    ]
    malformed += [
        '[{"age":true,"name":1,"office":[]}]',
        '[{"age":9223372036854775808}]',
    ]
    names = [
        "a.json",
        "a.json",
        "_a.json",
        ".a.json",
        ".json",
        "a b%20:[*].json",
        "ü+.json",
    ]
    names += [
        "n" * 300 + ".json",
        "a.JSON",
        "a.json.tmp",
        "sub/a.json",
        "../a.json",
        "/a.json",
    ]
    names += ["day=1/a.json", "a.json/b.json", ""]
    rows = []
    for file_id in range(-2, 90):
        records = [
            _random_sparse_person(rng) | rng.choice(extras)
            for _ in range(rng.randrange(7))
        ]
        is_malformed = file_id in range(len(malformed))
        rows.append(
            {
                "file_id": file_id,
                "file_name": "bad.json" if is_malformed else rng.choice(names),
                "landed_at": (
                    rng.choice(_BASE_TIMES[:3])
                    if is_malformed
                    else _random_timestamp(rng)
                ),
                "body": (
                    malformed[file_id]
                    if is_malformed
                    else _to_random_json(rng, records)
                ),
            }
        )
    redelivered = [
        row | {"file_id": row["file_id"] + 1000, "file_name": "b.json"}
        for row in rows[::3]
    ]
    return rows + redelivered


_OFFICE_ROWS = [
    {
        "office": "ABC123",
        "city": "Alba",
        "region": "North",
        "opened_on": date(2024, 3, 15),
    },
    {"office": "DEF456", "city": "", "region": "", "closed_on": date(2024, 3, 21)},
    {"office": "GHI789", "city": " ", "region": None},
    {"office": "JKL000", "city": None, "region": "North"},
    {"office": "", "city": "Brea", "region": "South"},
    {"office": "UNUSED", "city": "Brea", "region": "West"},
]


def tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "person_events": _generate_events(rng),
        "person_profiles": _generate_profiles(rng),
        "topic_messages": _generate_messages(rng),
        "past_discards": _generate_discards(rng),
        "person_files": _generate_files(rng),
        "partner_files": _generate_files(rng),
        "bulk_files": _generate_files(rng),
        "offices": _OFFICE_ROWS,
    }


def write_tables(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write all person tables to `output_dir`; those missing from `rows_by_table` are empty."""
    for name, columns in SCHEMAS.items():
        table = pa.Table.from_pylist(rows_by_table.get(name, []), pa.schema(columns))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
