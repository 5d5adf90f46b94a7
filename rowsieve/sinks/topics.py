"""Publish rows as keyed JSON messages to Kafka or to a folder-based broker."""

from __future__ import annotations

import json
import urllib.parse
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from rowsieve import storage
from rowsieve.functions.fields import field_names, field_steps, find_field
from rowsieve.functions.records import get_sidecar_columns, record_to_json
from rowsieve.storage import Workspace

DEFAULT_KEY = "name"

# Data source name registered by Spark's Kafka connector.
KAFKA_CONNECTOR = "kafka"

_MESSAGE_COLUMNS = ("key", "value")

# Jackson ships with Spark and can format a double as its shortest round-trip representation.
_NUMBER_FORMATTER_CLASS = "com.fasterxml.jackson.core.io.NumberOutput"


def _with_shortest_doubles(value: Column, schema: StructType) -> Column:
    """Rewrite the double fields in the JSON `value` to their shortest representation.

    Before version 19, Java formats some doubles with extra digits: 2E23 as 1.9999999999999998E23.
    """
    for name in field_names(schema):
        field_col, data_type = find_field(schema, name)
        if isinstance(data_type, DoubleType):
            key = F.lit(json.dumps(field_steps(name)[-1], ensure_ascii=False) + ":")
            shortest_repr = F.java_method(
                F.lit(_NUMBER_FORMATTER_CLASS),
                F.lit("toString"),
                F.zeroifnull(field_col),
                F.lit(True),
            )
            default_repr = F.zeroifnull(field_col).cast("string")
            value = F.replace(
                value, F.concat(key, default_repr), F.concat(key, shortest_repr)
            )
    return value


def message_columns(
    schema: StructType,
    key: str | None = None,
    json_options: Mapping[str, str] | None = None,
) -> tuple[Column, Column]:
    """Return the message `key` as a string column and the whole row as a JSON `value` column.

    The key defaults to the `name` column, or to null if there is no such column. Null fields are
    omitted from the value. `json_options` accepts the `to_json` options plus `shortestDoubles`,
    which formats double fields with the fewest digits on any Java version.
    """
    if key is None and DEFAULT_KEY not in schema.names:
        key_col = F.lit(None)
    else:
        key_col = find_field(schema, key or DEFAULT_KEY).value
    options = {"timeZone": "UTC", **(json_options or {})}
    use_shortest_doubles = options.pop("shortestDoubles", False)
    value = record_to_json(schema, options)
    if use_shortest_doubles:
        value = _with_shortest_doubles(value, schema)
    return key_col.cast("string").alias("key"), value.alias("value")


def message_bytes(key: Column, value: Column) -> Column:
    """Return the combined size of a message's key and value in UTF-8 bytes."""
    return F.zeroifnull(F.octet_length(key)) + F.zeroifnull(F.octet_length(value))


def to_messages(
    df: DataFrame,
    topics: Sequence[str],
    key: str | None = None,
    json_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one Kafka message (`topic`, `key`, `value`) per row and topic."""
    return _with_topic(
        df.select(*message_columns(df.schema, key, json_options)), topics
    )


def _with_topic(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
    topic_names = F.lit(list(topics)).cast("array<string>")
    topic = F.lit(topics[0]) if len(topics) == 1 else F.explode(topic_names)
    return messages.select(topic.alias("topic"), *_MESSAGE_COLUMNS)


class Broker(Protocol):
    def send(
        self, messages: DataFrame, topics: Sequence[str], delivery: str | None = None
    ) -> DataFrame | None:
        """Send each `key` and `value` to every topic, raising on failure.

        `delivery` identifies a batch that may be retried. Returning None acknowledges the whole
        batch. An outbox also accepts a DataFrame listing only the parts that were fully delivered.
        """


@dataclass(frozen=True)
class KafkaBroker:
    """Broker that writes to a Kafka cluster using Spark's `spark-sql-kafka-0-10` connector.

    Delivery is at-least-once: a retried task or run republishes its messages. `options` are passed
    to the connector, e.g. `kafka.security.protocol`.
    """

    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def send(
        self, messages: DataFrame, topics: Sequence[str], delivery: str | None = None
    ) -> None:
        options = {
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            **self.options,
            "kafka.bootstrap.servers": self.bootstrap_servers,
        }
        writer = _with_topic(messages, topics).write.format(KAFKA_CONNECTOR)
        writer.options(**options).mode("append").save()


@dataclass(frozen=True)
class FolderBroker:
    """Broker that stores topics as Parquet under `root`, for dry runs or deployments without Kafka.

    Each send adds a subfolder to each of its topics. Resending the same `delivery` overwrites it,
    which makes replayed micro-batches exactly-once. Labels become partition columns.

    With `forward_to`, the folder acts as an outbox: messages are written first, then forwarded.
    """

    root: str
    forward_to: KafkaBroker | None = None

    @property
    def transport(self) -> str:
        return "kafka" if self.forward_to else "folder"

    def send(
        self, messages: DataFrame, topics: Sequence[str], delivery: str | None = None
    ) -> None:
        partition_cols = messages.drop(
            *_MESSAGE_COLUMNS, *get_sidecar_columns(messages)
        ).columns
        delivery = delivery or f"run-{uuid.uuid4().hex}"
        for topic_num, topic in enumerate(topics, 1):
            folder = storage.join(
                self._folder(topic), f"delivery={delivery}-{topic_num}"
            )
            writer = messages.write.option("partitionOverwriteMode", "static")
            writer.parquet(folder, "overwrite", partition_cols or None)
            if topic_num == 1:
                # Reuse the first topic's output for the others so rows are encoded only once.
                messages = messages.sparkSession.read.schema(messages.schema).parquet(
                    folder
                )
        if self.forward_to:
            self.forward_to.send(messages, topics, delivery)

    def messages(
        self, spark: SparkSession, topic: str, labels_ddl: str = ""
    ) -> DataFrame:
        """Read all messages in `topic`: `key`, `value` and the label columns in `labels_ddl`."""
        storage.make_folder(spark, self._folder(topic))
        schema = ", ".join(filter(None, ["key string, value string", labels_ddl]))
        return spark.read.schema(schema).parquet(self._folder(topic)).drop("delivery")

    def records(
        self, spark: SparkSession, topic: str, schema: StructType | str
    ) -> DataFrame:
        """Return the `message_key` and the decoded fields of each message in `topic`."""
        decoded = F.from_json("value", schema, {"mode": "FAILFAST"}).alias("record")
        return (
            self.messages(spark, topic)
            .select(F.col("key").alias("message_key"), decoded)
            .select("message_key", "record.*")
        )

    def _folder(self, topic: str) -> str:
        return storage.join(self.root, f"topic={urllib.parse.quote(topic, safe='')}")


def encode_messages(
    df: DataFrame,
    key: str | None = None,
    json_options: Mapping[str, str] | None = None,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Encode each row as a `key` and `value`, keeping metadata columns out of the payload.

    The `labels`, which describe the delivery, and sidecar columns such as record lineage are
    passed through as separate columns.
    """
    labels = list(dict.fromkeys([*labels, *get_sidecar_columns(df)]))
    return df.select(
        *message_columns(df.drop(*labels).schema, key, json_options), *labels
    )


def split_by_size(messages: DataFrame, max_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Split messages into those within `max_bytes` and oversized ones, untruncated with `n_bytes`.

    A broker rejects an oversized message, which fails the whole write. Messages are encoded and
    measured once, then materialized in a table partitioned by whether they fit the limit.
    """
    size = message_bytes(F.col("key"), F.col("value"))
    materialized_df = Workspace(messages.sparkSession, "message-sizes").save(
        messages.withColumn("fits_limit", size <= max_bytes),
        "messages",
        partitionBy="fits_limit",
    )
    fits = F.col("fits_limit")
    valid_df, oversized_df = (
        materialized_df.filter(cond).drop("fits_limit") for cond in (fits, ~fits)
    )
    return valid_df, oversized_df.withColumn("n_bytes", size.cast("long"))


def send_messages(
    messages: DataFrame,
    broker: Broker,
    topics: Sequence[str],
    delivery: str | None = None,
) -> int:
    """Send each message to every topic and return the message count observed during the write."""
    if not topics:
        return 0
    observation = Observation()
    broker.send(
        messages.observe(observation, F.count("*").alias("n_rows")), topics, delivery
    )
    return observation.get["n_rows"]


def publish(
    df: DataFrame,
    broker: Broker,
    topics: Sequence[str],
    key: str | None = None,
    json_options: Mapping[str, str] | None = None,
    labels: Sequence[str] = (),
    delivery: str | None = None,
) -> int:
    """Encode rows with `encode_messages`, send them to every topic and return the row count."""
    messages = encode_messages(df, key, json_options, labels)
    return send_messages(messages, broker, topics, delivery)
