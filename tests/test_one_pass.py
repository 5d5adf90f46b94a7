"""Tests that a source with a declared schema is parsed once for all sinks, without caching."""

from dataclasses import replace

import pytest

from rowsieve import BrokenFilesError, SinkError, open_dataflow, parse_spec, run_spec
from rowsieve.functions.json_text import MARKER
from rowsieve.jobs.rehearsal import StopAfterFirstWrite
from rowsieve.streaming.dataflow import stream_dataflow
from rowsieve.streaming.runner import StreamSettings, await_all
from tests import specs
from tests.support import to_multiset, lines_in, physical_plan
from tests.test_carried_keys import parse
from tests.test_landing import LARGE_FILES, write
from tests.test_side_outputs import read_parquet_rows

PERSON_SCHEMA = "age INT, name STRING, office STRING"


def test_sinks_do_not_reread_source_files_or_use_cache(spark, spec, settings, tmp_path):
    specs.get_source(spec).update(schema=PERSON_SCHEMA, options={"extraKeys": "keep"})
    specs.sinks(spec).append(specs.folder_sink("people_files", "files", "CSV"))
    cached_before = spark.sparkContext._jsc.getPersistentRDDs().size()

    def check_cache_and_corrupt_input(delivery):
        assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached_before
        (tmp_path / "in" / "people.json").write_text("no longer JSON")

    deliveries = run_spec(
        spark, spec, settings, on_delivery=check_cache_and_corrupt_input
    )
    assert [delivery.n_rows for delivery in deliveries] == [1, 2, 1]
    assert (
        settings.broker.messages(spark, "person").first().value
        == specs.ACCEPTED_MESSAGE
    )
    assert lines_in(tmp_path / "discards") == specs.DISCARD_LINES
    assert lines_in(tmp_path / "files") == ["people.json,read,3"]


@pytest.mark.parametrize(
    "declared", [{"schema": PERSON_SCHEMA}, {}], ids=["declared", "inferred"]
)
def test_staged_records_are_cleaned_up_after_run(
    spark, spec, settings, shared_bytes, declared
):
    specs.get_source(spec).update(declared)
    bytes_before = shared_bytes()
    with pytest.raises(SinkError):
        run_spec(spark, spec, settings, on_delivery=StopAfterFirstWrite())
    run_spec(spark, spec, settings)
    assert shared_bytes() == bytes_before


def test_micro_batch_uses_no_cache_and_cleans_up_staged_records(
    spark, spec, settings, tmp_path, shared_bytes
):
    specs.get_source(spec).update(schema=PERSON_SCHEMA)
    specs.sinks(spec)[0].update(outbox="outbox")
    bytes_before, plans = shared_bytes(), []

    def capture_plan(path, df):
        plans.append(physical_plan(df))
        return df

    flow = parse_spec(spec)[0]
    stream_settings = StreamSettings(str(tmp_path / "checkpoints"))
    await_all(
        [
            stream_dataflow(
                spark, flow, replace(settings, tap=capture_plan), stream_settings
            )
        ]
    )
    (plan,) = plans
    assert "PartitionFilters: [isnotnull" in plan and "InMemoryTableScan" not in plan
    assert lines_in(tmp_path / "discards") == specs.DISCARD_LINES
    assert shared_bytes() == bytes_before


def test_each_branch_reads_only_its_own_partition(spark, spec, settings):
    specs.get_source(spec).update(schema=PERSON_SCHEMA)
    with open_dataflow(spark, parse_spec(spec)[0], settings) as datasets:
        for name, partition in {"stamped": "=true/", "checked_ko": "=false/"}.items():
            plan = physical_plan(datasets[name])
            assert "PartitionFilters: [isnotnull" in plan
            assert "parseJson" not in plan and "Exchange" not in plan
            input_files = datasets[name].selectExpr("input_file_name()").collect()
            assert input_files and all(partition in file for (file,) in input_files)


def test_single_pass_datasets_match_multi_pass_datasets(
    spark, spec, settings, tmp_path
):
    write(tmp_path / "in", {name: body.encode() for name, body in LARGE_FILES.items()})
    specs.steps(spec).extend(
        [
            specs.validate_step("named", "people", ("name", "notEmpty")),
            specs.validate_step("placed", "people", ("source_position", "notNull")),
            specs.validate_step("again", "checked_ko", ("name", "notEmpty")),
        ]
    )

    def collect_datasets(cache):
        options = {
            "onBroken": "skip",
            "origin": True,
            "splitAbove": 256,
            "cache": cache,
        }
        specs.get_source(spec).update(schema=PERSON_SCHEMA, options=options)
        with open_dataflow(spark, parse_spec(spec)[0], settings) as datasets:
            return {
                name: (df.columns, to_multiset(df)) for name, df in datasets.items()
            }

    assert collect_datasets(cache=True) == collect_datasets(cache=False)


def test_error_at_end_of_split_file_fails_strict_run_before_any_sink_write(
    spark, spec, settings, tmp_path
):
    (tmp_path / "in" / "typed.json").write_text(LARGE_FILES["typed.json"])
    specs.get_source(spec).update(schema=PERSON_SCHEMA, options={"splitAbove": 256})
    with pytest.raises(BrokenFilesError, match="typed.json"):
        run_spec(spark, spec, settings)
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


def test_declared_fields_are_lossless_in_json_and_approximated_in_typed_columns(
    spark, spec, settings, tmp_path
):
    # Synthetic record with an unpaired surrogate and numeric literals a double cannot round-trip.
    text = '{"name":"\\ud800","age":1,"office":"o","fte":5e-1,"shares":[0.12345678901234567891]}'
    (tmp_path / "in" / "people.json").write_text(f"[{text}]")
    schema = f"{PERSON_SCHEMA}, fte DOUBLE, shares ARRAY<DOUBLE>"
    specs.get_source(spec).update(schema=schema, options={"extraKeys": "keep"})
    specs.sinks(spec).append(specs.folder_sink("checked_ok", "table", "PARQUET"))
    run_spec(spark, spec, settings)
    key, value = settings.broker.messages(spark, "person").first()
    assert (key, parse(value)) == (
        "�",
        parse(text) | {"dt": "2024-05-01T00:00:00.000Z"},
    )
    (row,) = read_parquet_rows(tmp_path / "table")
    assert (row["name"], row["fte"], row["shares"]) == ("�", 0.5, [0.12345678901234568])
    assert MARKER not in repr(row)
