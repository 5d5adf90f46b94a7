"""Tests for undeclared key passthrough to both outputs and for valid JSON beyond parser limits."""

import json
from decimal import Decimal

import pytest

from rowsieve import ERROR_COLUMN
from rowsieve.functions import json_values
from rowsieve.jobs import intake, landing, streams, topic
from rowsieve.sources import json_arrays
from tests import awkward
from tests.support import to_multiset, lines_in, records, utc
from tests.test_side_outputs import read_parquet_rows

# Synthetic keys and values that schema inference, rounding or parser limits would corrupt.
EXTRAS = [
    '"desk":4,"fte":1',
    '"desk":"4b","fte":0.5',
    '"card":9007199254740993',
    '"card":1.5e3,"Name":"other","DT":true,"dt":"own"',
    '"address":{"city":"A}\\u0000{","rooms":[1,null,{"a":"\\\\"}]},"badge":null',
    '"address":"text","":[]',
    '"card":9007199254740993e0',
    '"huge":1e400,"tiny":[1e-400,{"small":-1.5E-7}]',
    '"half":"\\ud800"',
    '"halves":["\\\\ud83d\\ude00","\\uDE00\\ud83d\\ude00"],"\\udbff":1,"\\udbfe":2',
    '"name":"x\\udc00"',
    '"exact":-0.' + "123456789" * 5,
    '"long":' + "7" * 1100,
    '"deep":' + '[{"a\\"":\n' * 550 + '"\\\\"' + "}]" * 550,
    f'"{"k" * 60_000}":{{"inner":1}}',
]
RECORDS = [
    f'{{"name":"n","age":{age},"office":"o",{extra}}}'
    for extra in EXTRAS
    for age in (1, "null")
]


def parse(text):
    return json.loads(text, parse_int=Decimal, parse_float=Decimal)


def make_file_rows(bodies):
    return [
        {
            "file_id": n,
            "file_name": f"{n}.json",
            "landed_at": utc(2024, 3, 1 + n % 5),
            "body": body,
        }
        for n, body in enumerate(bodies)
    ]


def write_file_table(folder, bodies, table_name="person_files"):
    return awkward.write_tables(folder, {table_name: make_file_rows(bodies)})


def assert_unchanged(output_lines, input_texts, added_keys):
    def drop_keys_and_nulls(record, keys):
        return {
            key: value
            for key, value in record.items()
            if key not in keys and value is not None
        }

    unmatched = [drop_keys_and_nulls(parse(text), added_keys) for text in input_texts]
    for line in output_lines:
        unmatched.remove(drop_keys_and_nulls(parse(line), added_keys))
    assert not unmatched


@pytest.mark.parametrize(
    "job",
    [
        intake.person_intake_job,
        lambda spark, data_dir: intake.large_file_intake(
            spark, data_dir, split_above=800
        ),
        intake.person_intake_strict,
        lambda spark, data_dir: streams.stream_landing_files(
            spark, data_dir, n_increments=1
        ),
        lambda spark, data_dir: streams.stream_landing_files(
            spark, data_dir, n_increments=5
        ),
    ],
    ids=["batch", "split", "strict", "stream-1", "stream-5"],
)
def test_records_are_written_unchanged(run, tmp_path, job):
    tables = {
        "person_files": make_file_rows(f"[{record}]" for record in RECORDS),
        "bulk_files": make_file_rows([f"[{','.join(RECORDS)}]"]),
    }
    _, workspace = run(job, awkward.write_tables(tmp_path, tables))
    messages = [
        row["value"] for row in read_parquet_rows(workspace / "topics" / "topic=person")
    ]
    assert_unchanged(messages, RECORDS[0::2], ["dt"])
    assert all(parse(message)["dt"].endswith("Z") for message in messages)
    added_keys = [ERROR_COLUMN, *json_arrays.LINEAGE_COLUMNS]
    assert_unchanged(lines_in(workspace / "discards"), RECORDS[1::2], added_keys)


def test_broker_job_returns_messages_and_writes_receipt(run, tmp_path):
    data_dir = write_file_table(
        tmp_path, [f"[{','.join(RECORDS)}]", "[{"], "partner_files"
    )
    messages, workspace = run(intake.person_intake_broker, data_dir)
    assert_unchanged([row["message_value"] for row in messages], RECORDS[0::2], ["dt"])
    assert {parse(row["message_value"])["dt"] for row in messages} == {
        "2024-05-01T00:00:00.000Z"
    }
    assert to_multiset(read_parquet_rows(workspace / "receipts")) == to_multiset(
        [("person", "folder", len(EXTRAS))]
    )


def test_passthrough_and_inference_handle_thousands_of_keys(spark, run, tmp_path):
    texts = [f'{{"age":1,"office":"o","key{n}":{n}}}' for n in range(3000)]
    data_dir = write_file_table(tmp_path, [f"[{','.join(texts)}]"])
    _, workspace = run(intake.person_intake_job, data_dir)
    values = [
        row["value"] for row in read_parquet_rows(workspace / "topics" / "topic=person")
    ]
    assert {list(json.loads(value))[-1] for value in values} == {
        f"key{n}" for n in range(3000)
    }
    inferred = records(landing.scan_inferred_records(spark, data_dir))
    assert sorted(row["record"] for row in inferred) == sorted(texts)


def test_json_exceeding_parser_limits_is_valid(spark, tmp_path):
    data_dir = write_file_table(tmp_path, [f"[{record}]" for record in RECORDS[-6:]])
    assert {
        row["status"] for row in records(landing.landing_file_audit(spark, data_dir))
    } == {"read"}
    types = {
        row["field"]: row["inferred_type"]
        for row in records(landing.scan_inferred_schema(spark, data_dir))
    }
    assert types == {"name": "string", "age": "bigint", "office": "string"} | {
        "long": "double",
        "deep": "array",
        "k" * 60_000: "object",
    }
    messages = [
        {
            "msg_offset": n,
            "partition_no": 0,
            "sent_at": utc(2024, 1, 1),
            "msg_value": value,
        }
        for n, value in enumerate([*RECORDS[-6::2], RECORDS[-2][:-1]])
    ]
    decoded_df = topic.topic_decode_revalidate(
        spark, awkward.write_tables(tmp_path, {"topic_messages": messages})
    )
    assert to_multiset(decoded_df.select("status")) == to_multiset(
        [("ok",)] * 3 + [("malformed",)]
    )


@pytest.mark.parametrize(
    "job",
    [
        landing.landing_file_audit,
        landing.scan_inferred_schema,
        landing.scan_inferred_records,
        landing.schema_drift_by_day,
        landing.recover_json_layouts,
        landing.resent_files,
        landing.misnamed_keys,
        intake.person_intake_strict,
    ],
    ids=lambda job: job.__name__,
)
def test_results_are_independent_of_body_size_threshold(
    spark, awkward_data, monkeypatch, job
):
    expected = to_multiset(job(spark, awkward_data))
    monkeypatch.setattr(json_values, "WHOLE_TEXT_BYTES", 8)
    assert to_multiset(job(spark, awkward_data)) == expected
