"""Test streaming edge cases across micro-batches: boundary timestamps, late rows and replays."""

import json
import os
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from rowsieve import FolderBroker, RunSettings, parse_spec
from rowsieve.jobs import people, streams, streams_sql
from rowsieve.jobs.rehearsal import StopAfterFirstWrite
from rowsieve.streaming.corrections import CorrectionMatcher
from rowsieve.streaming.dataflow import stream_dataflow
from rowsieve.streaming.event_time import LatenessPolicy, first_sightings
from rowsieve.streaming.latest import LatestRecords
from rowsieve.streaming.runner import StreamSettings, await_all, split_by_time
from tests import specs
from tests.support import assert_equals_sql, to_multiset, lines_in, records, utc

START = utc(2024, 3, 10)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)


class StreamFeeder:
    """Appends rows to a source directory and restarts the streaming query to process them."""

    def __init__(self, spark, base_dir, schema, start):
        self.spark = spark
        self.folder = base_dir
        self.schema = schema
        self.start = start
        self.streaming = StreamSettings(str(base_dir / "checkpoints"))

    def add(self, *rows):
        input_dir = str(self.folder / "inbox")
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.parquet(
            input_dir, "append"
        )
        stream_df = self.spark.readStream.schema(self.schema).parquet(input_dir)
        await_all([self.start(stream_df, self.streaming)])


def delete_commit(base_dir, batch_id):
    """Delete a batch's commit log entry to simulate a failure between write and commit."""
    for path in base_dir.glob(f"checkpoints/*/commits/*{batch_id}*"):
        path.unlink()


def test_files_are_ingested_exactly_once_when_batch_is_replayed(spark, tmp_path):
    spec = specs.setup_intake_spec(tmp_path)
    specs.get_source(spec).update(
        schema="age INT, name STRING, office STRING", options={"onBroken": "skip"}
    )
    specs.sinks(spec).append(
        specs.folder_sink("people_broken", tmp_path / "broken", "CSV")
    )
    broker = FolderBroker(str(tmp_path / "topics"))
    settings = RunSettings(input_root=str(tmp_path), broker=broker)

    def run_stream():
        stream_settings = StreamSettings(str(tmp_path / "checkpoints"))
        await_all(
            [stream_dataflow(spark, parse_spec(spec)[0], settings, stream_settings)]
        )

    run_stream()
    delete_commit(tmp_path, 0)
    for name, body in {
        "resent": json.dumps(specs.PEOPLE),
        "zero": "",
        "cut": "[{",
    }.items():
        (tmp_path / "in" / f"{name}.json").write_text(body)
    run_stream()
    (tmp_path / "in" / "alone.json").write_text("")
    run_stream()
    run_stream()
    assert broker.messages(spark, "person").count() == 2
    assert lines_in(tmp_path / "discards") == sorted(specs.DISCARD_LINES * 2)
    assert lines_in(tmp_path / "broken") == [
        f"{name}.json,not_json" for name in ("alone", "cut", "zero")
    ]


def test_stream_reads_large_files_in_chunks(spark, tmp_path):
    spec = specs.setup_intake_spec(tmp_path)
    specs.get_source(spec).update(
        schema="age INT, name STRING, office STRING",
        options={"onBroken": "skip", "splitAbove": 400},
    )
    specs.sinks(spec).append(
        specs.folder_sink("people_files", tmp_path / "files", "CSV")
    )
    broker = FolderBroker(str(tmp_path / "topics"))
    settings = RunSettings(input_root=str(tmp_path), broker=broker)
    large_json = json.dumps(specs.PEOPLE * 20)
    for name, body in {"large": large_json, "cut": large_json[:-1]}.items():
        (tmp_path / "in" / f"{name}.json").write_text(body)
        stream_settings = StreamSettings(str(tmp_path / "checkpoints"))
        await_all(
            [stream_dataflow(spark, parse_spec(spec)[0], settings, stream_settings)]
        )

    assert broker.messages(spark, "person").count() == 21
    assert lines_in(tmp_path / "discards") == sorted(specs.DISCARD_LINES * 21)
    assert lines_in(tmp_path / "files") == [
        "cut.json,not_json,",
        "large.json,read,60",
        "people.json,read,3",
    ]


@pytest.mark.parametrize("file_format", ["JSON", "JSONL"])
def test_new_file_with_old_mtime_is_ingested(spark, tmp_path, file_format):
    spec = specs.setup_intake_spec(tmp_path)
    specs.get_source(spec).update(path="in", format=file_format)
    settings = RunSettings(
        input_root=str(tmp_path), broker=FolderBroker(str(tmp_path / "topics"))
    )

    def run_stream():
        stream_settings = StreamSettings(str(tmp_path / "checkpoints"))
        await_all(
            [stream_dataflow(spark, parse_spec(spec)[0], settings, stream_settings)]
        )

    run_stream()
    old_file = tmp_path / "in" / "old.json"
    old_file.write_text(json.dumps(specs.PEOPLE))
    os.utime(old_file, (START.timestamp(),) * 2)
    run_stream()
    assert lines_in(tmp_path / "discards") == sorted(specs.DISCARD_LINES * 2)


def test_stream_with_new_checkpoint_appends_to_existing_output(spark, tmp_path):
    spec = specs.setup_intake_spec(tmp_path)
    specs.get_source(spec).update(path="lines", format="JSONL")
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "a.jsonl").write_text(
        "\n".join(map(json.dumps, specs.PEOPLE))
    )
    settings = RunSettings(
        input_root=str(tmp_path), broker=FolderBroker(str(tmp_path / "topics"))
    )
    for checkpoint in ("first", "first", "second"):
        stream_settings = StreamSettings(str(tmp_path / checkpoint))
        await_all(
            [stream_dataflow(spark, parse_spec(spec)[0], settings, stream_settings)]
        )
    assert lines_in(tmp_path / "discards") == sorted(specs.DISCARD_LINES * 2)


def test_deduplicates_across_restarts_up_to_lateness_boundary(spark, tmp_path):
    batches = {}

    def start_query(stream_df, stream_settings):
        on_time_df = LatenessPolicy("at", "arrived", 7 * DAY).watermarked(stream_df)

        def collect_batch(batch_df, batch_id):
            batches[batch_id] = [row["name"] for row in records(batch_df)]

        return stream_settings.for_each_batch(
            first_sightings(on_time_df, ["at", "name"]), "t", collect_batch, "update"
        )

    week_later = START + 7 * DAY
    feeder = StreamFeeder(
        spark, tmp_path, "name string, at timestamp, arrived timestamp", start_query
    )
    feeder.add(
        *[("old", START, START)] * 3,
        (None, week_later, week_later),
        ("postdated", week_later + 90 * DAY, week_later),
    )
    feeder.add(
        ("old", START, week_later),
        (None, week_later, week_later),
        ("edge", START, week_later),
        ("late", START - TICK, week_later),
    )
    assert to_multiset(
        name for names in batches.values() for name in names
    ) == to_multiset(["old", None, "edge"])


def test_large_state_is_stored_on_disk_and_session_config_is_unchanged(spark, tmp_path):
    def start_query(stream_df, stream_settings):
        counts_df = stream_df.groupBy("name").count()
        return stream_settings.for_each_batch(
            counts_df,
            "t",
            lambda batch_df, _: batch_df.collect(),
            "update",
            large_state=True,
        )

    original_conf = spark.conf.getAll
    StreamFeeder(spark, tmp_path, "name string", start_query).add(("a",))
    assert list(tmp_path.glob("checkpoints/t/state/**/*.changelog"))
    assert spark.conf.getAll == original_conf


def test_corrections_match_across_batches_at_both_window_boundaries(spark, tmp_path):
    matcher = CorrectionMatcher(spark, str(tmp_path / "matches"), [("age", "notNull")])
    schema = "event_id long, corrects_id long, age int, received_at timestamp"
    feeder = StreamFeeder(spark, tmp_path, schema, matcher.start)

    def make_reject(event_id):
        return event_id, None, None, START

    def make_correction(event_id, corrects_id, delay):
        return event_id, corrects_id, 30, START + delay

    feeder.add(
        make_correction(11, 1, 0 * DAY),
        make_correction(12, 2, -TICK),
        make_reject(2),
        make_reject(3),
        make_reject(4),
        make_correction(15, 5, 0 * DAY),
    )
    feeder.add(
        make_reject(1),
        make_reject(2),
        make_reject(5),
        make_correction(14, 5, 0 * DAY),
        make_correction(16, None, DAY),
        make_correction(17, 2, DAY),
    )
    delete_commit(tmp_path, 1)
    feeder.add(
        make_correction(13, 3, DAY),
        make_correction(10, 2, DAY),
        make_correction(18, 4, DAY + TICK),
        make_correction(9, 1, DAY),
    )
    feeder.add()
    assert to_multiset(matcher.outcomes()) == to_multiset(
        [(1, 11, 0), (2, 10, 86400), (3, 13, 86400), (4, None, None), (5, 14, 0)]
    )

    feeder.add(make_reject(6), make_correction(19, 6, DAY))
    late_df = spark.read.parquet(str(tmp_path / "matches" / "out_of_order"))
    assert to_multiset(late_df.select("event_id", "fix_event_id")) == to_multiset(
        [(6, None)]
    )


def test_deleted_key_stays_deleted_when_older_messages_arrive_late(spark, tmp_path):
    latest = LatestRecords(spark, str(tmp_path / "latest"), people.PERSON_SCHEMA)
    schema = "msg_key string, msg_offset long, partition_no int, msg_value string"
    feeder = StreamFeeder(spark, tmp_path, schema, latest.start)
    feeder.add(("gone", 5, 0, None), ("back", 1, 0, None), ("kept", 1, 0, '{"age":1}'))
    feeder.add(
        ("gone", 4, 9, '{"age":2}'),
        ("back", 1, 1, "{}"),
        ("kept", 2, 0, "{"),
        (None, 9, 0, "{}"),
    )
    assert to_multiset(latest.read().select("msg_key", "age")) == to_multiset(
        [("back", None), ("kept", 1)]
    )


def test_time_slices_cover_all_rows_in_order(spark, awkward_data):
    events_df = people.read(spark, awkward_data, "person_events").select("received_at")
    slices = [
        sorted(to_multiset(slice_df).elements())
        for slice_df in split_by_time(events_df, "received_at", 4)
    ]
    assert [row for slice_rows in slices for row in slice_rows] == sorted(
        to_multiset(events_df).elements()
    )


@pytest.mark.parametrize("n_increments", [1, 5])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (streams.stream_dedup_publish, streams_sql.DISTINCT_ON_TIME_RECORDS),
        (streams.stream_reject_rate_windows, streams_sql.SLIDING_REJECT_RATES),
        (streams.stream_reject_correction_match, streams_sql.FIRST_CORRECTIONS),
    ],
    ids=["dedup", "windows", "corrections"],
)
def test_result_is_independent_of_increment_count(
    spark, awkward_data, job, sql, n_increments
):
    assert_equals_sql(job(spark, awkward_data, n_increments), sql, awkward_data)


def test_rows_behind_watermark_are_quarantined_without_data_loss(spark, tmp_path):
    published_ids = []
    quarantine_dir = str(tmp_path / "aside")

    def start_query(stream_df, stream_settings):
        return LatenessPolicy("at", "arrived", DAY).start(
            stream_df,
            lambda on_time_df: first_sightings(on_time_df, ["at", "id"]),
            lambda batch_df, _: published_ids.extend(
                row.id for row in batch_df.collect()
            ),
            quarantine_dir,
            stream_settings,
            "once",
        )

    schema = "id int, at timestamp, arrived timestamp"
    stream_settings = StreamSettings(str(tmp_path / "progress"))
    days_per_increment = [[10], [1, 11], [2, 9, 12], [3, 10, 12]]
    ids = iter(range(100))
    for days in days_per_increment:
        rows = [(next(ids), START + n * DAY, START + n * DAY) for n in days]
        spark.createDataFrame(rows, schema).write.parquet(
            str(tmp_path / "in"), "append"
        )
        await_all(
            [
                start_query(
                    spark.readStream.schema(schema).parquet(str(tmp_path / "in")),
                    stream_settings,
                )
            ]
        )
    late_ids = [row.id for row in spark.read.parquet(quarantine_dir).collect()]
    assert late_ids and sorted(published_ids + late_ids) == list(range(9))


def test_stream_ingests_hidden_files_once_like_batch_mode(spark, tmp_path):
    spec = specs.setup_intake_spec(tmp_path)
    specs.get_source(spec).update(schema="age INT, name STRING, office STRING")
    broker = FolderBroker(str(tmp_path / "topics"))
    settings = RunSettings(input_root=str(tmp_path), broker=broker)
    for n_files, name in enumerate(["_x.json", ".y.json"], 2):
        (tmp_path / "in" / name).write_text(json.dumps(specs.PEOPLE))
        stream_settings = StreamSettings(str(tmp_path / "checkpoints"))
        await_all(
            [stream_dataflow(spark, parse_spec(spec)[0], settings, stream_settings)]
        )
        assert broker.messages(spark, "person").count() == n_files


def test_interrupted_batch_replays_same_files_in_one_delivery(
    spark, spec, settings, tmp_path
):
    specs.get_source(spec).update(schema="age INT, name STRING, office STRING")
    for name in ("_x.json", "_y.json", ".z.json"):
        (tmp_path / "in" / name).write_text(json.dumps(specs.PEOPLE))
    flow = parse_spec(spec)[0]
    stream_settings = StreamSettings(str(tmp_path / "checkpoints"))
    failing_settings = replace(settings, tap=StopAfterFirstWrite())
    with pytest.raises(StreamingQueryException, match="SinkError"):
        await_all([stream_dataflow(spark, flow, failing_settings, stream_settings)])
    (tmp_path / "in" / "meanwhile.json").write_text(json.dumps(specs.PEOPLE))
    await_all([stream_dataflow(spark, flow, settings, stream_settings)])
    assert settings.broker.messages(spark, "person").count() == 5
    deliveries = sorted((tmp_path / "discards").glob("delivery=*"))
    assert list(map(lines_in, deliveries)) == [
        sorted(specs.DISCARD_LINES * n) for n in (4, 1)
    ]
