import json
import statistics

import pytest
from pyspark.errors import AnalysisException

from rowsieve import (
    FolderBroker,
    KafkaBroker,
    RunSettings,
    SinkError,
    WiringError,
    publish,
    run_spec,
    to_messages,
)
from rowsieve.jobs import people
from rowsieve.jobs.intake import person_intake_broker, person_intake_job
from rowsieve.jobs.people import BOOTSTRAP_SERVERS_KEY
from rowsieve.jobs.topic import oversized_messages
from rowsieve.operators.enrich import with_run_timestamp
from rowsieve.sources.messages import decode_values, from_kafka
from tests import specs
from tests.support import to_multiset, physical_plan, utc


@pytest.fixture
def table(spark):
    return spark.createDataFrame(
        [(31, "Zoë\n", utc(2024, 5, 1)), (None, None, None)],
        "age int, name string, dt timestamp",
    )


def test_each_topic_receives_full_row_keyed_by_name(table):
    messages_df = to_messages(table, ["a", "b"])
    value = '{"age":31,"name":"Zoë\\n","dt":"2024-05-01T00:00:00.000Z"}'
    assert messages_df.columns == ["topic", "key", "value"]
    assert to_multiset(messages_df) == to_multiset(
        row for topic in "ab" for row in [(topic, "Zoë\n", value), (topic, None, "{}")]
    )
    assert physical_plan(messages_df).count("StructsToJson") == 1


def test_message_key_can_be_custom_column_or_null(table):
    assert to_multiset(
        to_messages(table, ["a"], key="age").select("key")
    ) == to_multiset([("31",), (None,)])
    assert to_multiset(
        to_messages(table.drop("name"), ["a"]).select("key")
    ) == to_multiset([(None,)] * 2)
    with pytest.raises(WiringError):
        to_messages(table, ["a"], key="id")


def test_folder_broker_appends_unless_delivery_id_is_repeated(spark, table, tmp_path):
    broker = FolderBroker(str(tmp_path / "topics"))
    assert broker.messages(spark, "2024").count() == 0
    for delivery_id in (None, None, "batch-0", "batch-0"):
        assert publish(table, broker, ["2024", "other"], delivery=delivery_id) == 2
    assert to_multiset(broker.records(spark, "2024", "age int")) == to_multiset(
        [("Zoë\n", 31), (None, None)] * 3
    )


def test_folder_broker_accepts_arbitrary_and_duplicate_topic_names(
    spark, table, tmp_path
):
    broker = FolderBroker(str(tmp_path / "topics"))
    publish(table, broker, ["../*", "a", "a"])
    assert publish(table, broker, []) == 0
    assert [broker.messages(spark, topic).count() for topic in ("../*", "a", "*")] == [
        2,
        4,
        0,
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["topics"]


@pytest.mark.parametrize("data_dir", ["sample", "awkward", "empty"], indirect=True)
def test_only_messages_above_size_limit_are_quarantined(spark, data_dir):
    profiles_df = people.read(spark, data_dir, "person_profiles")
    accepted_df = with_run_timestamp(
        profiles_df.filter("office <> '' AND age IS NOT NULL"), people.CLOSING_TIME
    )
    sizes = {
        json.loads(value)["profile_id"]: len((key or "").encode()) + len(value.encode())
        for _, key, value in to_messages(accepted_df, ["person"]).collect()
    }
    limit = statistics.median_low(sizes.values() or [0])
    assert to_multiset(
        oversized_messages(spark, data_dir, max_bytes=limit)
    ) == to_multiset(
        (profile_id, "topic" if size <= limit else "oversized", size)
        for profile_id, size in sizes.items()
    )


def test_kafka_records_are_decoded_to_text_messages(spark):
    # Synthetic values: a valid record, a tombstone, and invalid UTF-8.
    values = ['{"name":"Zoë"}'.encode(), None, b"\xff"]
    kafka_df = spark.createDataFrame(
        [
            (b"k", value, 3, offset, utc(2024, 5, 1))
            for offset, value in enumerate(values)
        ],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    decoded_df = decode_values(from_kafka(kafka_df), "msg_value", people.PERSON_SCHEMA)
    assert to_multiset(
        decoded_df.select("partition_no", "msg_offset", "msg_key", "msg_value", "name")
    ) == to_multiset(
        [
            (3, 0, "k", '{"name":"Zoë"}', "Zoë"),
            (3, 1, "k", None, None),
            (3, 2, "k", "\ufffd", None),
        ]
    )


def test_sink_passes_messages_and_options_to_kafka_connector(kafka, tmp_path):
    session, get_recorded_writes = kafka
    spec = specs.setup_intake_spec(tmp_path)
    specs.sinks(spec)[0].update(
        bootstrapServers="broker.test:9092", options={"kafka.linger.ms": "5"}
    )
    run_spec(
        session, spec, RunSettings(input_root=str(tmp_path), run_time=utc(2024, 5, 1))
    )

    assert [
        message for task in get_recorded_writes() for message in task["messages"]
    ] == [{"topic": "person", "key": "Maria", "value": specs.ACCEPTED_MESSAGE}]
    assert get_recorded_writes()[0]["options"] == {
        "kafka.bootstrap.servers": "broker.test:9092",
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
        "kafka.linger.ms": "5",
    }


def test_run_broker_overrides_only_conflicting_sink_options(kafka, tmp_path):
    session, get_recorded_writes = kafka
    spec = specs.setup_intake_spec(tmp_path)
    sink_options = {
        "linger.ms": "5",
        "acks": "0",
        "bootstrap.servers": "down.test:9092",
    }
    specs.sinks(spec)[0].update(
        options={f"kafka.{key}": value for key, value in sink_options.items()}
    )
    broker = KafkaBroker("broker.test:9092", {"kafka.acks": "all"})
    run_spec(session, spec, RunSettings(input_root=str(tmp_path), broker=broker))
    options = get_recorded_writes()[0]["options"]
    assert [options[f"kafka.{key}"] for key in sink_options] == [
        "5",
        "all",
        "broker.test:9092",
    ]


@pytest.mark.parametrize("job", [person_intake_job, person_intake_broker])
def test_intake_publishes_to_configured_brokers_or_raises(kafka, awkward_data, job):
    session, get_recorded_writes = kafka
    session.conf.set(BOOTSTRAP_SERVERS_KEY, "broker.test:9092")
    result_df = job(session, awkward_data)
    published_df = (
        result_df.filter("sink = 'topic'") if "sink" in result_df.columns else result_df
    )
    sent_keys = to_multiset(
        (message["key"],)
        for task in get_recorded_writes()
        for message in task["messages"]
    )
    assert sent_keys and sent_keys == to_multiset(published_df.select("message_key"))

    session.conf.set(BOOTSTRAP_SERVERS_KEY, "down.test:9092")
    with pytest.raises(SinkError):
        job(session, awkward_data)


def test_publish_raises_without_kafka_connector(table):
    with pytest.raises(AnalysisException, match="Failed to find data source: kafka"):
        publish(table, KafkaBroker("broker.test:9092"), ["person"])
