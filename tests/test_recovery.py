"""Tests for recovering records from malformed files. The malformed inputs are synthetic."""

import json

import pytest

from rowsieve.jobs.landing import recover_json_layouts
from rowsieve.jobs.people import PERSON_SCHEMA
from rowsieve.sources.recovery import repair_truncated_array, recover_records
from tests import plain_json
from tests.support import to_multiset, read_table_rows

ELEMENTS = [
    '{"name":"a}],\\"\\\\\\u00e9😀","age":-12}',
    "null",
    '{ "x" : [true,false,null,{"y":-1.5e+10}] , "age" : 1.5 }',
    "-0.25E-3",
    '"{}"',
    "{}",
    '[{"age":9}]',
    '{"office":"B"}',
]
COMPLETE_ARRAY = " [\n" + " ,\n".join(ELEMENTS) + "\n]"


def run_recovery(spark, bodies):
    files_df = spark.createDataFrame(
        list(enumerate(bodies)), "file_id int, body string"
    )
    return to_multiset(recover_records(files_df, PERSON_SCHEMA, ["file_id"]))


def test_recovers_complete_objects_before_any_truncation_offset(spark):
    end_offsets = [
        len(" [\n" + " ,\n".join(ELEMENTS[: n + 1])) for n in range(len(ELEMENTS))
    ]
    objects = [
        (end, json.loads(text))
        for end, text in zip(end_offsets, ELEMENTS)
        if text[0] == "{"
    ]
    assert run_recovery(
        spark, [COMPLETE_ARRAY[:offset] for offset in range(len(COMPLETE_ARRAY))]
    ) == to_multiset(
        (offset, "truncated", position, *plain_json.extract_person(record))
        for offset in range(len(COMPLETE_ARRAY))
        for position, (end, record) in enumerate(objects)
        if end <= offset
    )


NON_TRUNCATED_TEXTS = [
    "",
    "{",
    "[{}]",
    "[{}] x",
    "[{} {}",
    "[{},,",
    "[{},]",
    '[{"a" 1',
    "[{},{]",
    "[{},NaN",
]
NON_TRUNCATED_TEXTS += [
    "[{},01",
    '[{},"\n',
    '[{},"\\x',
    "[{},tx",
    "[{},1.e",
    "[{} t",
    "[,",
]


@pytest.mark.parametrize("text", NON_TRUNCATED_TEXTS)
def test_repair_returns_none_unless_input_is_truncated_array(text):
    assert repair_truncated_array(text) is None


def test_recovers_objects_from_each_layout(spark):
    bodies = [
        '[{"age":1}]',
        '[null,{"age":1},7,[{"age":5}],{"age":"2","name":"b"}]',
        '{\n"age": 1\n}',
        '{"age":1}\r\n\n[{"age":5}]\n{"age":5} x\n{"age":5},\n {"age":2,"age":3}',
        '[{"age":5}\n{"age":1}\n',
        '"text"',
    ]
    assert run_recovery(spark, bodies) == to_multiset(
        [
            (1, "mixed_array", 0, None, 1, None),
            (1, "mixed_array", 1, "b", None, None),
            (2, "object", 0, None, 1, None),
            (3, "lines", 0, None, 1, None),
            (3, "lines", 1, None, 3, None),
            (4, "lines", 0, None, 1, None),
        ]
    )


def reference_recovery(body):
    value = plain_json.parse(body)
    if isinstance(value, dict):
        return "object", [value]
    if isinstance(value, list):
        return "mixed_array", value if plain_json.status(body) == "not_array" else []
    if body.lstrip().startswith("[") and not body.rstrip().endswith("x"):
        candidates = (
            plain_json.parse(body[:end] + "]") for end in range(len(body), 0, -1)
        )
        return "truncated", next(
            parsed for parsed in candidates if isinstance(parsed, list)
        )
    return "lines", [plain_json.parse(line) for line in body.split("\n")]


@pytest.mark.parametrize("data_dir", ["sample", "awkward", "empty"], indirect=True)
def test_recovery_job_matches_brute_force_reference(spark, data_dir):
    expected = []
    for file in read_table_rows(data_dir, "person_files"):
        if plain_json.is_source(file["file_name"]):
            layout, values = reference_recovery(file["body"])
            indexed_objects = enumerate(
                value for value in values if isinstance(value, dict)
            )
            expected += [
                (file["file_id"], layout, n, *plain_json.extract_person(v))
                for n, v in indexed_objects
            ]
    assert to_multiset(recover_json_layouts(spark, data_dir)) == to_multiset(expected)
