"""Tests for outbox publishing and message size limits."""

import json
import math
import re
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from rowsieve import KafkaBroker, parse_spec, run_spec
from rowsieve.errors import SinkError, SpecLayoutError, UnacknowledgedError, WiringError
from rowsieve.jobs.delivery import publish_resumable, publish_size_limited
from rowsieve.jobs.rehearsal import StopAfterFirstWrite
from rowsieve.sinks.outbox import Outbox
from tests import awkward, specs
from tests.support import to_multiset, lines_in, read_table_rows, utc
from tests.test_side_outputs import read_parquet_rows

PEOPLE = [{"name": f"p{n}", "age": n, "office": f"o{n % 20}"} for n in range(200)]


def sent_messages(get_recorded_tasks):
    return [
        (message["key"], message["value"])
        for task in get_recorded_tasks()
        for message in task["messages"]
    ]


@pytest.mark.parametrize(
    "parts", [{"partBy": "office"}, {}], ids=["by office", "by key"]
)
def test_retry_sends_only_unacknowledged_messages(
    kafka, spec, settings, tmp_path, parts
):
    session, get_recorded_tasks = kafka
    (tmp_path / "in" / "people.json").write_text(json.dumps(PEOPLE))
    specs.sinks(spec)[0].update(outbox="outbox", waves=4, **parts)
    rejecting_broker = KafkaBroker("broker.test:9092", {"kafka.refused": "p7"})
    with pytest.raises(SinkError) as exc_info:
        run_spec(session, spec, replace(settings, broker=rejecting_broker))
    assert isinstance(exc_info.value.__cause__, UnacknowledgedError)
    assert "refuses a message" in str(exc_info.value.__cause__.__cause__)
    assert 0 < len(sent_messages(get_recorded_tasks)) < len(
        PEOPLE
    ) and "p7" not in dict(sent_messages(get_recorded_tasks))

    (tmp_path / "in" / "people.json").write_text(json.dumps(PEOPLE[:1]))
    retry_settings = replace(
        settings, run_id=exc_info.value.run_id, run_time=utc(2030, 1, 1)
    )
    for servers in ("broker.test:9092", "down.test:9092"):
        published, _ = run_spec(
            session, spec, replace(retry_settings, broker=KafkaBroker(servers))
        )
        assert published.n_rows == len(PEOPLE)
    timestamp_field = {"dt": "2024-05-01T00:00:00.000Z"}
    messages = sorted(
        (json.loads(value) for _, value in sent_messages(get_recorded_tasks)),
        key=lambda row: row["age"],
    )
    assert messages == [person | timestamp_field for person in PEOPLE]


def test_retry_does_not_republish_but_new_run_does(spark, spec, settings, tmp_path):
    specs.sinks(spec)[0].update(outbox="outbox")
    run_spec(spark, spec, settings, retries=1, on_delivery=StopAfterFirstWrite())
    (message,) = settings.broker.messages(spark, "person").collect()
    assert message == ("Maria", specs.ACCEPTED_MESSAGE)
    assert lines_in(tmp_path / "discards") == specs.DISCARD_LINES
    run_spec(spark, spec, settings)
    assert settings.broker.messages(spark, "person").count() == 2


def test_resumed_run_reuses_file_manifest_from_first_attempt(
    spark, spec, settings, tmp_path
):
    specs.get_source(spec).update(schema="age INT, name STRING, office STRING")
    specs.sinks(spec)[0].update(outbox="outbox")
    specs.sinks(spec).append(specs.folder_sink("people_files", "files", "CSV"))
    settings = replace(settings, run_id="first of May")
    with pytest.raises(SinkError):
        run_spec(spark, spec, settings, on_delivery=StopAfterFirstWrite())
    (tmp_path / "in" / "later.json").write_text(json.dumps(specs.PEOPLE))
    assert [delivery.n_rows for delivery in run_spec(spark, spec, settings)] == [
        1,
        2,
        1,
    ]
    assert lines_in(tmp_path / "files") == ["people.json,read,3"]

    (tmp_path / "in" / "people.json").rename(tmp_path / "archived.json")
    with pytest.raises(WiringError, match="1 of its files left"):
        run_spec(spark, spec, settings)
    assert lines_in(tmp_path / "discards") == specs.DISCARD_LINES


def test_partially_written_outbox_is_rewritten(spark, settings, tmp_path):
    outbox = Outbox(spark, str(tmp_path / "outbox"))
    messages_df = spark.range(8).selectExpr("string(id) AS key", "'v' AS value")
    with pytest.raises(Exception, match="made to fail"):
        outbox.fill(messages_df.filter("key != '7' OR raise_error('made to fail')"))
    assert not outbox.is_filled
    outbox.fill(messages_df)
    assert outbox.deliver(settings.broker, ["a", "b"]) == 8
    assert to_multiset(settings.broker.messages(spark, "b")) == to_multiset(messages_df)
    assert outbox.parts().filter("NOT is_acknowledged").isEmpty()


def test_publish_resumable_reports_only_first_attempt_as_failed(run):
    _, workspace = run(publish_resumable)
    expected_statuses = enumerate(["failed", "done", "done"], 1)
    assert to_multiset(read_parquet_rows(workspace / "attempts")) == to_multiset(
        expected_statuses
    )


@pytest.mark.parametrize(
    "keys",
    [{"maxBytes": 9}, {"oversized": "a"}, {"partBy": "a"}, {"outbox": "a", "waves": 0}],
)
def test_rejects_incomplete_or_invalid_sink_config(spec, keys):
    specs.sinks(spec)[0].update(keys)
    with pytest.raises(SpecLayoutError):
        parse_spec(spec)


@pytest.mark.parametrize(("slack", "counts"), [(0, [1, 0]), (-1, [0, 1])])
@pytest.mark.parametrize("more", [{}, {"outbox": "outbox"}])
def test_size_limit_is_inclusive_and_counts_key_and_value_bytes(
    spark, spec, settings, tmp_path, slack, counts, more
):
    size = len("Maria" + specs.ACCEPTED_MESSAGE)
    specs.sinks(spec)[0].update(maxBytes=size + slack, oversized="large", **more)
    assert [delivery.n_rows for delivery in run_spec(spark, spec, settings)] == [
        *counts,
        2,
    ]
    oversized_record = {
        "key": "Maria",
        "value": specs.ACCEPTED_MESSAGE,
        "n_bytes": size,
    }
    assert (
        list(map(json.loads, lines_in(tmp_path / "large")))
        == [oversized_record] * counts[1]
    )


def fixed_form(value):
    if isinstance(value, dict):
        non_null_fields = (
            f'"{key}":{fixed_form(item)}'
            for key, item in value.items()
            if item is not None
        )
        return "{" + ",".join(non_null_fields) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(fixed_form, value)) + "]"
    if isinstance(value, float) and not math.isfinite(value):
        return f'"{json.dumps(value)}"'
    if isinstance(value, float) and value and not 1e-3 <= abs(value) < 1e7:
        mantissa, exponent = f"{Decimal(repr(value)).normalize():e}".split("e")
        return f"{mantissa if '.' in mantissa else mantissa + '.0'}E{int(exponent)}"
    text = json.dumps(
        value.isoformat() if isinstance(value, date) else value, ensure_ascii=False
    )
    return re.sub(
        r"\\u(....)|\\.", lambda m: f"\\u{m[1].upper()}" if m[1] else m[0], text
    )


@pytest.fixture
def doubles_data(tmp_path):
    fte_values = [
        2e23,
        2.0**-44,
        1e23,
        1e-4,
        1.5e7,
        0.001,
        9999999.0,
        -0.0,
        1 / 3,
        -math.inf,
        None,
    ]
    profiles = [
        {"profile_id": n, "age": 1, "office": "o", "fte": x}
        for n, x in enumerate(fte_values)
    ]
    return awkward.write_tables(tmp_path, {"person_profiles": profiles})


@pytest.mark.parametrize(
    "data_dir", ["sample", "awkward", "doubles", "empty"], indirect=True
)
def test_valid_profiles_are_delivered_intact_in_expected_json_format(run, data_dir):
    expected = []
    for profile in read_table_rows(data_dir, "person_profiles"):
        if profile["age"] is not None and profile["office"]:
            value = fixed_form(profile | {"dt": "2024-05-01T00:00:00.000Z"})
            size = len(((profile["name"] or "") + value).encode())
            sink = "topic" if size <= 512 else "oversized"
            expected.append((profile["profile_id"], profile["name"], value, size, sink))
    rows, workspace = run(publish_size_limited, data_dir)
    assert to_multiset(rows) == to_multiset(expected)
    n_oversized = sum(row[-1] == "oversized" for row in expected)
    expected_receipts = [
        ("person", len(expected) - n_oversized),
        ("oversized", n_oversized),
    ]
    assert to_multiset(read_parquet_rows(workspace / "receipts")) == to_multiset(
        expected_receipts
    )
