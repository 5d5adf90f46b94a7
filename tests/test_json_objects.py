"""Tests for writing JSON objects to array files and parsing them from stored lines."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from rowsieve.functions import json_values
from rowsieve.session import session_setting
from rowsieve.sinks.arrays import write_json_arrays


@pytest.mark.parametrize("keep_nulls", [False, True])
def test_array_files_are_complete_and_ordered_across_batches(
    spark, tmp_path, keep_nulls
):
    rows = [(n, f"{n % 3}.json", 'é"\n' if n % 2 else None) for n in range(20)]
    df = spark.createDataFrame(rows[::-1], "id long, file string, text string")
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 4):
        write_json_arrays(
            df, str(tmp_path), F.col("file"), ["id", "text"], "id", keep_nulls
        )
    expected = {}
    for n, file, text in rows:
        record = {"id": n, "text": text} if text or keep_nulls else {"id": n}
        expected.setdefault(file, []).append(record)
    assert {
        path.name: json.loads(path.read_bytes()) for path in tmp_path.iterdir()
    } == expected


def test_short_and_long_lines_each_parse_to_one_row_with_original_keys(spark):
    objects = [
        {},
        {"a": 1, "b": "1"},
        {"a": "x" * 2000},
        {"k" * 60_000: [2], "a": True},
    ]
    texts = [*map(json.dumps, objects), "{", None]
    lines_df = spark.createDataFrame(enumerate(texts), "id long, line string")
    parsed_df = json_values.with_parsed_object(lines_df, "line", "record")
    assert parsed_df.columns == ["id", "record"]
    actual = sorted(parsed_df.select("id", F.to_json("record")).collect())
    assert [text and json.loads(text) for _, text in actual] == [*objects, None, None]


@pytest.mark.parametrize("data_type", [LongType(), StringType(), IntegerType()])
def test_cast_scalar_matches_spark_try_cast(spark, data_type):
    texts = [
        *map(str, (0, -7, 2**63 - 1, -(2**63), 2**63)),
        "-0",
        "1.5",
        '"39"',
        '"x"',
        "true",
    ]
    texts += ["null", "[1]", '{"a":1}', None]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    variant = F.parse_json("text")
    casts_df = df.select(
        json_values.cast_scalar(variant, data_type), variant.try_cast(data_type)
    )
    actual, expected = zip(*casts_df.collect())
    assert actual == expected
