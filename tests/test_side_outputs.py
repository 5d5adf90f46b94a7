"""Check job side outputs against expected values computed in plain Python from the same rows."""

import json
from datetime import timedelta

import pyarrow.dataset
import pytest

from rowsieve import ERROR_COLUMN
from rowsieve.jobs import discards, intake, loads, streams, topic
from tests import awkward, plain_json
from tests.support import to_multiset, lines_in, read_table_rows, utc


@pytest.fixture
def events(awkward_data):
    return read_table_rows(awkward_data, "person_events")


@pytest.fixture
def broken_files(awkward_data):
    return [
        file | {"status": status}
        for file in read_table_rows(awkward_data, "person_files")
        if plain_json.is_source(file["file_name"])
        and (status := plain_json.status(file["body"])) != "read"
    ]


def is_accepted(row):
    return bool(row["office"]) and row["age"] is not None


def read_parquet_rows(directory):
    return pyarrow.dataset.dataset(directory).to_table().to_pylist()


def read_json_rows(directory):
    return [json.loads(line) for line in lines_in(directory)]


def read_published_messages(workspace):
    """Return the decoded messages of the person topic, asserting that each is keyed by name."""
    messages = read_parquet_rows(workspace / "topics" / "topic=person")
    values = [json.loads(message["value"]) for message in messages]
    assert [message["key"] for message in messages] == [
        value.get("name") for value in values
    ]
    return values


def ids(rows, key="event_id"):
    return to_multiset(row[key] for row in rows)


@pytest.mark.parametrize(
    "job",
    [intake.person_intake_job, streams.stream_landing_files],
    ids=["batch", "stream"],
)
def test_intake_reports_malformed_files_and_preserves_extra_fields(
    run, broken_files, job
):
    _, workspace = run(job)
    reported = read_json_rows(workspace / "broken")
    assert to_multiset(
        (int(row["file_name"].split("~")[0]), row["status"]) for row in reported
    ) == to_multiset((file["file_id"], file["status"]) for file in broken_files)
    assert to_multiset(read_json_rows(workspace / "broken_deliveries")) == to_multiset(
        (file["file_id"], file["file_name"], file["status"]) for file in broken_files
    )
    for output in (
        read_published_messages(workspace),
        read_json_rows(workspace / "discards"),
    ):
        assert {"email", "fte", "address", "tags"} <= {
            key for row in output for key in row
        }


def test_refresh_keeps_only_latest_delivery_and_exports_its_discards(run, awkward_data):
    _, workspace = run(intake.person_intake_refresh)
    assert lines_in(workspace / "export") == lines_in(workspace / "discards") != []
    landing_files = [
        path.name for path in (workspace / "landing").rglob("*") if path.is_file()
    ]
    assert to_multiset(
        int(name.split("~")[0]) for name in landing_files
    ) == to_multiset(
        file["file_id"]
        for file in read_table_rows(awkward_data, "person_files")
        if file["landed_at"] >= intake.DELIVERY_CUTOFFS[-1]
    )


def test_aborted_day_reports_causes_and_writes_no_records(run, broken_files):
    days, workspace = run(intake.person_intake_strict)
    assert to_multiset(
        (row["run_date"], row["file_name"])
        for row in read_json_rows(workspace / "abort_causes")
    ) == to_multiset(
        (str(file["landed_at"].date()), file["file_name"]) for file in broken_files
    )
    written = {path.name for path in workspace.rglob("run_date=*")}
    aborted = {
        f"run_date={day['run_date']}" for day in days if day["status"] == "aborted"
    }
    assert written and aborted and not written & aborted


def test_upsert_does_not_rewrite_master_table(run):
    _, workspace = run(loads.person_master_upsert)
    version_types = [
        path.name.partition("-")[2] for path in sorted((workspace / "master").iterdir())
    ]
    assert version_types == ["snapshot", "changes", "changes"]


def test_return_files_are_json_arrays_of_rows_that_fail_revalidation(run, events):
    _, workspace = run(discards.discard_return_files)
    files = {
        path.name: path.read_text("utf-8") for path in (workspace / "returns").iterdir()
    }
    assert set(files) == {
        f"{event['batch_id']}.json" for event in events if not is_accepted(event)
    }
    for body in files.values():
        rows = json.loads(body)
        assert plain_json.status(body) == "read"
        assert [row["event_id"] for row in rows] == sorted(
            {row["event_id"] for row in rows}
        )
        assert not any(
            row.get("office") and "age" in row or None in row.values() for row in rows
        )


def test_quality_gate_routes_each_event_to_exactly_one_sink(run, events):
    batches, workspace = run(loads.batch_quality_gate)
    held_batch_ids = {
        batch["batch_id"] for batch in batches if batch["decision"] == "held"
    }
    released = [event for event in events if event["batch_id"] not in held_batch_ids]
    rejects = read_json_rows(workspace / "discards")
    assert ids(read_parquet_rows(workspace / "held")) == ids(events) - ids(released)
    assert ids(read_published_messages(workspace)) == ids(filter(is_accepted, released))
    assert ids(rejects) == ids(event for event in released if not is_accepted(event))
    assert rejects and all(any(row[ERROR_COLUMN]) for row in rejects)


@pytest.mark.parametrize(
    ("job", "folder", "max_delay", "considered"),
    [
        (streams.stream_dedup_publish, "set_aside", timedelta(days=7), is_accepted),
        (streams.stream_reject_rate_windows, "untimely", timedelta(days=1), bool),
    ],
    ids=["dedup", "windows"],
)
def test_events_outside_allowed_lateness_are_quarantined(
    run, events, job, folder, max_delay, considered
):
    def is_on_time(event):
        event_time = event["event_ts"]
        return (
            event_time is not None
            and timedelta() <= event["received_at"] - event_time <= max_delay
        )

    _, workspace = run(job)
    assert ids(read_parquet_rows(workspace / folder)) == ids(
        event for event in events if considered(event) and not is_on_time(event)
    )


def test_published_messages_match_returned_changes(run):
    changes, workspace = run(topic.publish_changes_only)
    assert to_multiset(read_published_messages(workspace)) == to_multiset(
        (row["age"], row["name"], row["office"], "2024-05-01T00:00:00.000Z")
        for row in changes
    )


def test_replayed_rejects_are_published_without_error_column(run):
    _, workspace = run(discards.discard_replay)
    published = read_published_messages(workspace)
    assert published and not any(ERROR_COLUMN in record for record in published)


def test_erasure_removes_only_rejects_up_to_final_tombstone(run, tmp_path):
    noon = utc(2024, 2, 1, 12)
    microsecond = timedelta(microseconds=1)
    history = [
        ("gone", "{}"),
        ("gone", None),
        ("back", None),
        ("back", "{}"),
        (None, None),
    ]
    messages = [
        {
            "msg_offset": offset,
            "partition_no": 0,
            "sent_at": noon,
            "msg_key": key,
            "msg_value": value,
        }
        for offset, (key, value) in enumerate(history)
    ]
    rejects = [
        ("gone", noon),
        ("gone", noon + microsecond),
        ("back", noon),
        ("Gone", noon),
        (None, noon),
    ]
    archived = [
        {"discard_id": discard_id, "name": name, "run_at": run_at, ERROR_COLUMN: [None]}
        for discard_id, (name, run_at) in enumerate(rejects)
    ]
    data_dir = awkward.write_tables(
        tmp_path, {"topic_messages": messages, "past_discards": archived}
    )

    _, workspace = run(discards.discard_erasure, data_dir)
    assert to_multiset(read_parquet_rows(workspace / "archive")) == to_multiset(
        read_table_rows(data_dir, "past_discards")[1:]
    )
    assert to_multiset(read_parquet_rows(workspace / "receipts")) == to_multiset(
        [(0, noon)]
    )
