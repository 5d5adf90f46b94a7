"""Tests for lossless schema inference on arbitrarily wide and deeply nested records."""

import json

import pytest
from pyspark.sql.types import StructType

from rowsieve import ERROR_COLUMN, WiringError, run_spec
from rowsieve.functions.json_text import MARKER
from rowsieve.functions.records import EXTRA_KEYS_COLUMN, record_to_json
from rowsieve.jobs.landing import nested_key_census
from rowsieve.operators import skew
from rowsieve.sources.inference import MAX_DEPTH, infer_schema, read_inferred_records
from rowsieve.sources.json_arrays import audit_files
from tests import plain_json, specs
from tests.support import to_multiset, lines_in, records, read_table_rows
from tests.test_carried_keys import parse
from tests.test_side_outputs import read_parquet_rows


def audit(spark, bodies):
    files_df = spark.createDataFrame([(body,) for body in bodies], "body string")
    return audit_files(files_df.coalesce(2), exact=True)


def infer_and_round_trip(spark, body, **options):
    """Return the inference result for one file and its records after a JSON round trip."""
    audited_df = audit(spark, [body])
    inferred = infer_schema(audited_df, **options)
    df = read_inferred_records(audited_df, inferred, ["source_position"])
    json_rows = sorted(
        df.select("source_position", record_to_json(inferred.schema, {})).collect()
    )
    return inferred, [parse(text) for _, text in json_rows]


def test_schema_is_sorted_union_of_keys_across_readable_files(spark):
    audited_df = audit(
        spark,
        [
            '[{"name":"a","fte":1,"desk":4,"badge":null,"address":{"city":"x"},"tags":[]}]',
            '[{"fte":0.5,"desk":"4b","age":1,"address":{"zip":1},"tags":["t"],"on":true}]',
            '[{"unseen":1},2]',
        ],
    )
    inferred = infer_schema(audited_df)
    assert inferred.schema == StructType.fromDDL(
        "address struct<city: string, zip: bigint>, age bigint, badge string, desk string,"
        " fte double, name string, on boolean, tags array<string>"
    )
    assert to_multiset(read_inferred_records(audited_df, inferred)) == to_multiset(
        [
            (("x", None), None, None, "4", 1.0, "a", None, []),
            ((None, 1), 1, None, "4b", 0.5, None, True, ["t"]),
        ]
    )


def test_keys_unusable_as_column_names_are_preserved(spark):
    record = {
        "": 1,
        "a.b": 2,
        "a`b": 3,
        "OBJECT<": 4,
        "Name": "x",
        "name": "y",
        EXTRA_KEYS_COLUMN: 5,
    }
    record |= {"e": {}, "c": {"k": 1, "K": 2, "a.b": {"": [], "x": 1, "X": 2}}}
    inferred, actual = infer_and_round_trip(
        spark, json.dumps([record]), wanted=["name"]
    )
    assert "name" in inferred.schema.names and "Name" not in inferred.schema.names
    assert actual == [record]


@pytest.mark.parametrize("bodies", [[], ["[]"], ["[{}]"], ["broken"]])
def test_input_without_keys_infers_empty_schema(spark, bodies):
    assert infer_schema(audit(spark, bodies)).schema == StructType()


def test_thousands_of_keys_at_every_depth_round_trip(spark):
    input_records = [
        {
            "id": n,
            f"top{n}": [n],
            "place": {
                "city": "c",
                f"in{n}": n,
                "rooms": [None, {"no": 1, f"at{n}": {"x": n}}],
            },
        }
        for n in range(5000)
    ]
    input_records += [{"id": -1}, {"place": {}}, {"place": {"rooms": []}}]
    inferred, actual = infer_and_round_trip(
        spark, json.dumps(input_records), wanted=["top7", "place.in9"]
    )
    assert actual == input_records
    place_type = inferred.schema["place"].dataType
    assert inferred.schema.names == ["id", "place", "top7", EXTRA_KEYS_COLUMN]
    assert place_type.names == ["city", "in9", "rooms", EXTRA_KEYS_COLUMN]
    assert place_type["rooms"].dataType.elementType.names == ["no", EXTRA_KEYS_COLUMN]
    assert inferred.keys().filter("NOT has_column").count() == 3 * 5000 - 2


@pytest.mark.parametrize(
    ("max_columns", "broadcast_bytes"), [(100, 1 << 20), (1, 1 << 20), (1, 0)]
)
def test_mixed_type_values_become_strings_with_or_without_column(
    spark, monkeypatch, max_columns, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    values = {"7": 7, "x": "x", "true": True, '{"a":[1]}': {"a": [1]}}
    input_records = [
        {"a": {"a": 1, "m": v, "n": 2}, "m": 3, "n": v} for v in values.values()
    ]
    _, actual = infer_and_round_trip(
        spark, json.dumps(input_records), max_columns=max_columns
    )
    assert actual == [
        {"a": {"a": 1, "m": text, "n": 2}, "m": 3, "n": text} for text in values
    ]


def make_mixed_sparse_records(spark):
    """Build records with 300 sparse keys, every third of which has mixed types.

    Return the audited DataFrame, the inference result and the expected output records.
    """
    int_records = [
        {"id": n, f"k`{n}": n, "in": {"id": n, f"k`{n + 1}": n}} for n in range(300)
    ]
    string_records = [
        {"id": n, f"k`{n}": "x", "in": {f"k`{n}": "y"}} for n in range(3, 300, 3)
    ]
    expected = json.loads(json.dumps(int_records))
    for n in range(3, 300, 3):
        expected[n][f"k`{n}"], expected[n - 1]["in"][f"k`{n}"] = str(n), str(n - 1)
    audited_df = audit(spark, [json.dumps(int_records + string_records)])
    return (
        audited_df,
        infer_schema(audited_df, max_columns=2),
        expected + string_records,
    )


@pytest.mark.parametrize("is_listed", [True, False])
def test_extra_pass_runs_only_when_mixed_type_keys_exceed_size_limit(
    spark, monkeypatch, shared_bytes, is_listed
):
    if not is_listed:
        monkeypatch.setattr("rowsieve.sources.inference.NAMED_KEY_BYTES", 1000)
    audited_df, inferred, expected = make_mixed_sparse_records(spark)
    bytes_before = shared_bytes()
    df = read_inferred_records(audited_df, inferred, ["source_position"])
    assert (shared_bytes() == bytes_before) == is_listed
    assert (
        "Join" not in df._jdf.queryExecution().optimizedPlan().toString()
    ) == is_listed
    json_rows = sorted(
        df.select("source_position", record_to_json(inferred.schema, {})).collect()
    )
    assert [parse(text) for _, text in json_rows] == expected


def test_detects_long_numbers_and_markers_in_plain_and_rewritten_files(spark):
    plain_body = (
        '[{"long":9007199254740993,"safe":900719925474099,"s":"a","in":{"s":"b"}}]'
    )
    rewritten_body = '[{"long":0.5,"safe":0.5,"in":{"s":"\\ud800"}}]'
    schema = infer_schema(audit(spark, [plain_body, rewritten_body])).schema
    assert [field.name for field in schema if field.metadata] == ["long"]
    assert schema["in"].dataType["s"].metadata


# Synthetic values that no column type represents exactly, plus ordinary values for the same keys.
EDGE_CASE_FIELDS = [
    '"n":5,"s":"plain","in":{"n":1,"list":[0.5]}',
    '"n":' + "7" * 1100,
    '"n":9007199254740993,"s":"\\ud800","\\udc00":1',
    '"n":1e400,"in":{"n":0.1234567890123456789,"list":[1e-400],"s":"a\\udfff"}',
    '"deep":' + '{"a":' * 300 + "1e0" + "}" * 300,
    '"tall":' + "[" * (MAX_DEPTH + 2) + "1" + "]" * (MAX_DEPTH + 2),
    f'"{"k" * 60_000}":1,"in":{{"{"k" * 60_000}":[2]}}',
]


def test_outputs_preserve_exact_values_without_leaking_markers(
    spark, spec, settings, tmp_path
):
    texts = [f"{{{fields}}}" for fields in EDGE_CASE_FIELDS]
    (tmp_path / "in" / "people.json").write_text(
        f'[{{"age":1,"office":"o"}},{",".join(texts)}]'
    )
    specs.sinks(spec).extend(
        specs.folder_sink("checked_ko", f, f) for f in ("csv", "parquet")
    )
    run_spec(spark, spec, settings)

    discards = list(map(parse, lines_in(tmp_path / "discards")))
    assert all(discard.pop(ERROR_COLUMN) for discard in discards)
    assert len(discards) == len(texts) and all(
        parse(text) in discards for text in texts
    )
    parquet_rows = read_parquet_rows(tmp_path / "parquet")
    assert MARKER not in repr(parquet_rows) + repr(lines_in(tmp_path / "csv"))
    assert {row["n"] for row in parquet_rows} == {None, 5, 2**53, float("inf")}
    assert '{"n":1e400}' in {row[EXTRA_KEYS_COLUMN] for row in parquet_rows}


def test_sparse_key_can_be_validated_and_timestamp_name_is_case_sensitive(
    spark, spec, settings, tmp_path
):
    people = [{"age": 1, "office": "o", "DT": n, f"k{n}": "v"} for n in range(400)]
    (tmp_path / "in" / "people.json").write_text(json.dumps(people))
    checks = specs.steps(spec)[0]["params"]["validations"]
    checks.append({"field": "k7", "validations": ["notNull"]})
    assert [result.n_rows for result in run_spec(spark, spec, settings)] == [1, 399]
    message = settings.broker.messages(spark, "person").first()
    assert json.loads(message.value) == people[7] | {"dt": "2024-05-01T00:00:00.000Z"}

    checks[-1]["field"] = "k400"
    with pytest.raises(WiringError, match="field 'k400'"):
        run_spec(spark, spec, settings)


def test_empty_input_writes_no_rows(spark, spec, settings, tmp_path):
    (tmp_path / "in" / "people.json").write_text("[]")
    assert [result.n_rows for result in run_spec(spark, spec, settings)] == [0, 0]


@pytest.mark.parametrize("data_dir", ["sample", "awkward", "empty"], indirect=True)
def test_nested_key_counts_match_python_reference(spark, data_dir):
    types_by_path = {}

    def collect_types(path, value):
        value_type = "number" if type(value) in (int, float) else type(value)
        types_by_path.setdefault(path, []).extend([value_type] * (value is not None))
        for key, child in value.items() if isinstance(value, dict) else []:
            collect_types(f"{path}.{key if key.isidentifier() else f'`{key}`'}", child)
        for child in value if isinstance(value, list) else []:
            collect_types(f"{path}[]", child)

    for file in read_table_rows(data_dir, "partner_files"):
        if plain_json.is_source(file["file_name"]):
            is_readable = plain_json.status(file["body"]) in ("read", "bad_types")
            for record in json.loads(file["body"]) if is_readable else []:
                collect_types("", record)
    mixed_prefixes = tuple(
        path + sep
        for path in types_by_path
        for sep in ".["
        if len(set(types_by_path[path])) > 1
    )
    key_stats_df = nested_key_census(spark, data_dir).select(
        "path", "n_values", "is_mixed"
    )
    assert to_multiset(records(key_stats_df)) == to_multiset(
        (path[1:], len(types), len(set(types)) > 1)
        for path, types in types_by_path.items()
        if path and not path.startswith(mixed_prefixes)
    )
