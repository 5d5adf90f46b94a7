"""Tests that JSON syntax validation is independent of nesting depth. Inputs are synthetic."""

import json
import random

import pytest

from rowsieve.functions.json_text import JsonScanner, in_pieces
from rowsieve.jobs import intake, landing, topic
from tests import awkward
from tests.support import to_multiset, lines_in, records, utc
from tests.test_carried_keys import write_file_table
from tests.test_side_outputs import read_parquet_rows

DEPTH = 100_000
VALID_RECORD = '{"name":"n","age":1,"office":"o"}'
DEEPLY_NESTED_RECORD = (
    VALID_RECORD[:-1] + ',"deep":' + '[{"a":' * DEPTH + "1" + "}]" * DEPTH + "}"
)
MALFORMED_TEXTS = [
    "[" * DEPTH,
    '{"a":' * DEPTH,
    f"[{VALID_RECORD},{DEEPLY_NESTED_RECORD[:-1]}",
    f"[{DEEPLY_NESTED_RECORD.replace('1}]', '1]]')}]",
]


def find_end_or_none(find_end, text):
    try:
        return find_end(text)
    except ValueError:
        return None


def test_scanner_walk_matches_python_parser_on_fuzzed_input():
    rng, scanner = random.Random(0), JsonScanner()
    tokens = [
        *'[]{},: "',
        '"k"',
        '"k":',
        "1",
        "-",
        "2e",
        "null",
        "NaN",
        "[]",
        "{}",
        '"\\""',
        "\n",
    ]
    valid = json.dumps(
        {"a": [1, {}, [], {"b": [None, "]"], "c": {}}], "": -2.5}, indent=1
    )
    texts = ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(20_000)]
    for pos in range(len(valid) + 1):
        texts += [
            valid[:pos] + token + valid[pos + skip :]
            for token in ["", *tokens]
            for skip in (0, 1)
        ]
    assert (
        sum(find_end_or_none(scanner.walk, text) is not None for text in texts) > 1000
    )
    for text in texts:
        assert find_end_or_none(scanner.walk, text) == find_end_or_none(
            scanner.value_end, text
        ), text


@pytest.mark.parametrize("text", MALFORMED_TEXTS, ids=range(len(MALFORMED_TEXTS)))
def test_detects_syntax_errors_at_any_depth(text):
    assert in_pieces(text, 1 << 20) is None


def test_file_status_is_independent_of_nesting_depth(spark, tmp_path):
    near_depth_limit = f"[{'[' * 990}{']' * 990}]"
    bodies = [
        *MALFORMED_TEXTS,
        "[" * DEPTH + "]" * DEPTH,
        near_depth_limit,
        DEEPLY_NESTED_RECORD,
        f"[{DEEPLY_NESTED_RECORD}]",
    ]
    data_dir = write_file_table(tmp_path, bodies)
    audit_rows = records(landing.landing_file_audit(spark, data_dir).orderBy("file_id"))
    assert [row["status"] for row in audit_rows] == ["not_json"] * 4 + [
        "not_array"
    ] * 3 + ["read"]
    recovered_df = landing.recover_json_layouts(spark, data_dir).select(
        "file_id", "layout", "age"
    )
    assert to_multiset(recovered_df) == to_multiset(
        [(2, "truncated", 1), (6, "object", 1)]
    )


def test_deeply_nested_files_do_not_fail_intake_job(run, tmp_path):
    data_dir = write_file_table(
        tmp_path, [*MALFORMED_TEXTS, f"[{VALID_RECORD}]", f"[{DEEPLY_NESTED_RECORD}]"]
    )
    rows, workspace = run(intake.person_intake_job, data_dir)
    assert [row["sink"] for row in rows] == ["topic"] * 2
    assert len(lines_in(workspace / "broken")) == len(MALFORMED_TEXTS)


def test_strings_over_parser_length_limit_are_delivered_intact(run, tmp_path):
    record = {
        "name": "n",
        "age": 1,
        "office": 'ab"é\n' * 4_100_000,
        "scan": ["x" * 5_000_001],
    }
    (row,), workspace = run(
        intake.person_intake_job, write_file_table(tmp_path, [json.dumps([record])])
    )
    (message,) = read_parquet_rows(workspace / "topics" / "topic=person")
    is_intact = json.loads(message["value"]) == record | {
        "dt": "2024-05-01T00:00:00.000Z"
    }
    assert is_intact and hash(row["office"]) == hash(record["office"])


def test_message_status_is_independent_of_nesting_depth(spark, tmp_path):
    messages = [
        {
            "msg_offset": offset,
            "partition_no": 0,
            "sent_at": utc(2024, 1, 1),
            "msg_value": value,
        }
        for offset, value in enumerate([*MALFORMED_TEXTS, DEEPLY_NESTED_RECORD])
    ]
    data_dir = awkward.write_tables(tmp_path, {"topic_messages": messages})
    status_df = topic.topic_decode_revalidate(spark, data_dir).select("status")
    assert to_multiset(status_df) == to_multiset([("malformed",)] * 4 + [("ok",)])
