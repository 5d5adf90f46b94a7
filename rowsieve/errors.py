"""Exception types raised by rowsieve."""

from __future__ import annotations

from collections.abc import Sequence


class RowsieveError(Exception):
    """Base class for all rowsieve exceptions."""


class SpecLayoutError(RowsieveError):
    """A spec document is not valid JSON or does not have the expected structure."""


class WiringError(RowsieveError):
    """A dataflow names something that does not exist. Raised before its first write."""


class BrokenFilesError(RowsieveError):
    """A source that must be read in full contains unreadable files."""

    def __init__(self, source: str, n_broken: int, examples: Sequence[str]):
        super().__init__(
            f"source {source!r} has {n_broken} broken file(s), among them {', '.join(examples)}"
        )
        self.n_broken = n_broken
        self.examples = tuple(examples)


class DestinationExistsError(RowsieveError):
    """The output directory already exists and the sink's save mode does not allow writing to it."""


class UnacknowledgedError(RowsieveError):
    """A publish attempt left some parts unacknowledged. A retry sends only those parts."""

    def __init__(self, outbox: str, n_parts: int):
        super().__init__(f"{n_parts} part(s) in {outbox} are not acknowledged")
        self.n_parts = n_parts


class SinkError(RowsieveError):
    """A run failed while writing to its sinks. `delivered` lists the completed writes.

    Rerunning with the same `run_id` resumes the sinks that have an outbox.
    """

    def __init__(self, dataflow: str, sink: str, delivered: Sequence, run_id: str):
        super().__init__(
            f"dataflow {dataflow!r} stopped at sink {sink!r} in run {run_id}"
        )
        self.sink = sink
        self.delivered = delivered
        self.run_id = run_id
