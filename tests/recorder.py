"""A fake Kafka connector that records the options and messages it receives."""

import json
import uuid
from pathlib import Path

from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage


def recording_connector(output_dir: Path):
    """Brokers named `down...` take nothing, and `kafka.refused` names a key that fails its task."""

    class Writer(DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def write(self, rows):
            messages = [row.asDict() for row in rows]
            if self.options["kafka.bootstrap.servers"].startswith("down"):
                raise ConnectionError("the broker is down")
            if any(
                message["key"] == self.options.get("kafka.refused", 0)
                for message in messages
            ):
                raise ConnectionError("the broker refuses a message")
            payload = {"options": self.options, "messages": messages}
            (output_dir / uuid.uuid4().hex).write_text(json.dumps(payload))
            return WriterCommitMessage()

    class Connector(DataSource):
        @classmethod
        def name(cls):
            return "recorder"

        def writer(self, schema, overwrite):
            return Writer(self.options)

    return Connector
