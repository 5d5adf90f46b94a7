"""Validate records on Spark, report errors, and route valid and invalid rows to files and topics."""

from rowsieve.errors import (
    BrokenFilesError,
    DestinationExistsError,
    RowsieveError,
    SinkError,
    SpecLayoutError,
    UnacknowledgedError,
    WiringError,
)
from rowsieve.functions.rules import (
    BUILT_IN_RULES,
    Rule,
    in_range,
    matches,
    not_after,
    not_blank,
)
from rowsieve.operators.enrich import BUILT_IN_FUNCTIONS, add_fields
from rowsieve.operators.validate import ERROR_COLUMN, Check, Verdict, validate_fields
from rowsieve.plans.dataflow import Delivery, open_dataflow, run_dataflow, run_spec
from rowsieve.plans.resends import run_without_resends
from rowsieve.plans.settings import RunSettings
from rowsieve.plans.spec import load_spec, parse_spec
from rowsieve.sinks.files import read_files, write_files
from rowsieve.sinks.outbox import Outbox
from rowsieve.sinks.topics import FolderBroker, KafkaBroker, publish, to_messages
from rowsieve.stores.daily import DailyTables
from rowsieve.stores.deliveries import DeliveryLedger
from rowsieve.stores.erasable import ErasableTable
from rowsieve.stores.incremental import IncrementalLoad
from rowsieve.stores.keyed import KeyedTable
from rowsieve.streaming.dataflow import stream_dataflow, stream_rows
from rowsieve.streaming.runner import StreamSettings

__all__ = [
    "BUILT_IN_FUNCTIONS",
    "BUILT_IN_RULES",
    "ERROR_COLUMN",
    "BrokenFilesError",
    "Check",
    "DailyTables",
    "Delivery",
    "DeliveryLedger",
    "DestinationExistsError",
    "ErasableTable",
    "FolderBroker",
    "IncrementalLoad",
    "KafkaBroker",
    "KeyedTable",
    "Outbox",
    "RowsieveError",
    "Rule",
    "RunSettings",
    "SinkError",
    "SpecLayoutError",
    "StreamSettings",
    "UnacknowledgedError",
    "Verdict",
    "WiringError",
    "add_fields",
    "in_range",
    "load_spec",
    "matches",
    "not_after",
    "not_blank",
    "open_dataflow",
    "parse_spec",
    "publish",
    "read_files",
    "run_dataflow",
    "run_spec",
    "run_without_resends",
    "stream_dataflow",
    "stream_rows",
    "to_messages",
    "validate_fields",
    "write_files",
]
