"""Tests for field aliases and deduplication of resent files. All records here are synthetic."""

import hashlib
import json
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from rowsieve import (
    ERROR_COLUMN,
    DeliveryLedger,
    SinkError,
    WiringError,
    parse_spec,
    run_spec,
    run_without_resends,
)
from rowsieve.functions.canonical import canonical_text
from rowsieve.jobs.rehearsal import StopAfterFirstWrite
from rowsieve.jobs.senders import intake_mapped_keys, intake_without_resends
from rowsieve.sources.json_arrays import (
    DIGEST,
    audit_files,
    read_records_with_extra_keys,
)
from tests import plain_json, specs
from tests.support import to_multiset, lines_in, read_table_rows
from tests.test_carried_keys import parse
from tests.test_side_outputs import read_parquet_rows

PERSON_SCHEMA = "age BIGINT, name STRING, office STRING"
ALIASES = {"name": ["nombre", "Name"], "age": ["edad"], "office": ["oficina", "sede"]}


def test_missing_or_invalid_field_falls_back_to_first_valid_alias(
    spark, spec, settings, tmp_path
):
    people = [
        {
            "nombre": 7,
            "Name": "Ana",
            "edad": 3,
            "office": "",
            "oficina": "",
            "sede": " ",
            "x": 1,
        },
        {
            "name": "Bo",
            "nombre": "other",
            "age": 0,
            "edad": 9,
            "office": "A",
            "sede": "B",
        },
        {"name": "", "edad": 3.0, "oficina": ["A"], "Sede": "C"},
    ]
    (tmp_path / "in" / "people.json").write_text(json.dumps(people))
    specs.get_source(spec).update(
        schema=PERSON_SCHEMA, options={"aliases": ALIASES, "extraKeys": "keep"}
    )
    run_spec(spark, spec, settings)
    timestamp_field = '"dt":"2024-05-01T00:00:00.000Z"'
    assert to_multiset(
        settings.broker.messages(spark, "person", "mapped_keys string")
    ) == to_multiset(
        [
            (
                "Ana",
                f'{{"age":3,"name":"Ana","office":" ",{timestamp_field},"x":1}}',
                "Name,edad,sede",
            ),
            ("Bo", f'{{"age":0,"name":"Bo","office":"A",{timestamp_field}}}', ""),
        ]
    )
    (rejected_record,) = map(json.loads, lines_in(tmp_path / "discards"))
    assert None not in rejected_record.pop(ERROR_COLUMN)
    assert rejected_record == {"name": "", "Sede": "C", "mapped_keys": ""}


@pytest.mark.parametrize(
    ("schema", "aliases"),
    [
        (None, ALIASES),
        (PERSON_SCHEMA, {"mail": ["correo"]}),
        (PERSON_SCHEMA, {"age": "a"}),
    ],
)
def test_aliases_must_be_lists_for_declared_fields(
    spark, spec, settings, schema, aliases
):
    specs.get_source(spec).update(schema=schema, options={"aliases": aliases})
    with pytest.raises(WiringError):
        run_spec(spark, spec, settings)


def test_intake_mapped_keys_reports_records_recovered_by_aliases(run, sample_data):
    rows, workspace = run(intake_mapped_keys, sample_data)
    counts = Counter(row["outcome"] for row in rows)
    assert counts["released"] and to_multiset(
        read_parquet_rows(workspace / "receipts")
    ) == to_multiset(
        [
            (
                counts["accepted"] + counts["released"],
                counts["released"],
                counts["rejected"],
            )
        ]
    )


# Each group holds equivalent JSON serializations of the same record.
LONG_KEY = "k" * 20_000
EQUIVALENT_JSON_GROUPS = [
    ["{}", '{"a":null}', '{"a":1e0,"a":null,"b":null}', f'{{"{LONG_KEY * 3}":null}}'],
    [
        '{"a":1}',
        '{ "a" : 1.00 }',
        '{"\\u0061":10E-1}',
        '{"a":1.' + "0" * 50 + "}",
        '{"a":2,"a":1}',
    ],
    ['{"a":"1"}', '{"0":null,"a":"\\u0031","b":null}'],
    ['{"a":0}', '{"a":-0.0}', '{"a":-0e99}', '{"a":0.000}'],
    ['{"a":-1200}', '{"a":-1.2e+3}', '{"a":-1200.0}'],
    ['{"a":1e400}', '{"a":10e399}', '{"a":1' + "0" * 400 + "}"],
    ['{"a":1e401}'],
    ['{"a":1e' + "9" * 5000 + "}"],
    ['{"a":9007199254740993}', '{"a":9007199254740993e0}'],
    ['{"a":9007199254740992e0}'],
    ['{"a":[1,null,{"c":2,"b":{}}]}', '{"a":[1e0,null,{"b":{"x":null},"c":2}]}'],
    ['{"a":[null,1,{"c":2,"b":{}}]}'],
    ['{"a":",\\"b\\":null"}', '{"a":",\\u0022b\\":null","b":null}'],
    ['{"a":"\\ud800"}', '{"a":"\\uD800"}'],
    ['{"a":"\\ud801"}'],
    ['{"a":"?"}'],
    [
        '{"a":' * 200 + f'{{"{LONG_KEY}":{fragment}}}' + "}" * 200
        for fragment in ("1", '1e0,"z":null')
    ],
]


def compute_digests(spark, texts):
    files_df = spark.createDataFrame(
        enumerate(f"[{text}]" for text in texts), "n int, body string"
    )
    audited_df = audit_files(files_df, exact=True)
    records_df = read_records_with_extra_keys(
        audited_df, StructType.fromDDL(PERSON_SCHEMA), ["n"], digest=True
    )
    return [digest for _, digest in sorted(records_df.select("n", DIGEST).collect())]


def test_digests_match_if_and_only_if_records_are_equivalent(spark):
    group_ids = [n for n, texts in enumerate(EQUIVALENT_JSON_GROUPS) for _ in texts]
    digests = compute_digests(
        spark, [text for texts in EQUIVALENT_JSON_GROUPS for text in texts]
    )
    assert [digests.index(digest) for digest in digests] == [
        group_ids.index(n) for n in group_ids
    ]


_TEXTS = st.text(st.sampled_from('ab"\\/\n\x1f\x7fé ￮😀'), max_size=3)
_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.sampled_from([0.5, -12.25, 100.0])
    | _TEXTS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(_TEXTS, children, max_size=4),
)


@given(st.lists(st.dictionaries(_TEXTS, _VALUES), min_size=40, max_size=40))
def test_spark_and_python_produce_same_canonical_form(spark, objects):
    texts = list(
        map(json.dumps, [*objects, dict.fromkeys(["😀", "￮", "a", "", "\x1f"], 1)])
    )
    expected = [
        hashlib.sha256(canonical_text(text).encode()).hexdigest() for text in texts
    ]
    assert compute_digests(spark, texts) == expected


def test_deduplicates_files_across_runs_without_blocking_retries(
    spark, spec, settings, tmp_path
):
    specs.get_source(spec).update(schema=PERSON_SCHEMA, options={"splitAbove": 200})
    specs.sinks(spec).append(specs.folder_sink("people_broken", "held", "CSV"))
    flow = parse_spec(spec)[0]
    ledger = DeliveryLedger(spark, str(tmp_path / "ledger"))
    (tmp_path / "in" / "split.json").write_text(
        json.dumps(specs.PEOPLE[::-1], indent=9)
    )
    (tmp_path / "in" / "twice.json").write_text(json.dumps(specs.PEOPLE * 2))
    for name in ("none.json", "none again.json"):
        (tmp_path / "in" / name).write_text("[]")

    with pytest.raises(SinkError):
        run_without_resends(
            spark, flow, settings, ledger, on_delivery=StopAfterFirstWrite()
        )
    assert [d.n_rows for d in run_without_resends(spark, flow, settings, ledger)] == [
        3,
        6,
        1,
    ]
    assert lines_in(tmp_path / "discards") == sorted(specs.DISCARD_LINES * 3)
    assert lines_in(tmp_path / "held") == ["split.json,resent,people,people.json"]
    assert [d.n_rows for d in run_without_resends(spark, flow, settings, ledger)] == [
        0,
        0,
        3,
    ]
    assert ledger.entries().count() == 2


def meaning(value):
    if isinstance(value, dict):
        return frozenset(
            (key, meaning(item)) for key, item in value.items() if item is not None
        )
    if isinstance(value, list):
        return tuple(map(meaning, value))
    return isinstance(value, Decimal), value


@pytest.mark.parametrize("data_dir", ["sample", "awkward", "empty"], indirect=True)
def test_intake_deduplication_matches_python_reference(spark, data_dir):
    files = [
        (file["landed_at"], table, file["file_id"], file["body"])
        for table in ("person_files", "partner_files")
        for file in read_table_rows(data_dir, table)
        if plain_json.is_source(file["file_name"])
    ]
    expected, first_seen = [], {}
    for _, *file_key, body in sorted(files):
        if plain_json.status(body) != "read":
            expected.append((*file_key, "broken", None, None, 0))
            continue
        people = parse(body)
        original_key = first_seen.setdefault(
            frozenset(Counter(map(meaning, people)).items()), file_key
        )
        n_accepted = sum(
            p.get("age") is not None and bool(p.get("office")) for p in people
        )
        if people and original_key != file_key:
            expected.append((*file_key, "resent", *original_key, 0))
        else:
            expected.append((*file_key, "read", None, None, n_accepted))
    assert to_multiset(intake_without_resends(spark, data_dir)) == to_multiset(expected)
