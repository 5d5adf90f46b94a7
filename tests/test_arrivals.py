"""Tests for per-batch file discovery in a landing folder and for arrival log compaction."""

import json
import time
import uuid

import pytest

from rowsieve import WiringError, parse_spec
from rowsieve.frames import create_report_df
from rowsieve.sources.file_tasks import LISTING_SCHEMA
from rowsieve.stores.arrivals import ArrivalLog
from rowsieve.streaming.dataflow import stream_dataflow
from rowsieve.streaming.runner import StreamSettings, await_all
from tests import specs
from tests.support import to_multiset, lines_in


@pytest.fixture
def take(spark, tmp_path):
    """Return a function that finds a batch's new files, reopening the log to simulate a restart."""

    def find_new_files(names, batch_id):
        listing_df = create_report_df(
            spark, [(name, 1) for name in names], LISTING_SCHEMA
        )
        new_df = ArrivalLog(spark, str(tmp_path / "log")).new_files(
            listing_df, batch_id
        )
        return (
            None
            if new_df is None
            else sorted(row.file_name for row in new_df.collect())
        )

    return find_new_files


def test_each_file_is_discovered_once_and_log_is_compacted(spark, tmp_path, take):
    names = list("abcdef")
    for index, name in enumerate(names):
        assert take(names[: index + 1], 10 * index) == [name]
    assert take(names, 60) is take([], 61) is None
    assert len(list((tmp_path / "log").iterdir())) == len(names)
    compacted_df = spark.read.parquet(
        *(str(tmp_path / "log" / part) for part in ("4-30", "6-50"))
    )
    assert to_multiset(row.file_name for row in compacted_df.collect()) == to_multiset(
        names
    )


def test_replayed_batch_defers_new_files_to_next_batch(take):
    assert take(["a"], 0) == take(["a", "b"], 0) == ["a"]
    assert take(["b"], 1) == ["b"]
    assert take(["a"], 2) is None


def test_running_stream_reads_hidden_files_and_skips_subfolders(
    spark, spec, settings, tmp_path
):
    def wait_for_deliveries(n_files):
        deadline = time.monotonic() + 120
        while len(list((tmp_path / "discards").glob("delivery=*/_SUCCESS"))) < n_files:
            assert not query.awaitTermination(1) and time.monotonic() < deadline

    specs.get_source(spec).update(schema="age INT, name STRING, office STRING")
    archive_dir = tmp_path / "in" / "archive.json"
    archive_dir.mkdir()
    for name in ("old.json", "_late.json"):
        (archive_dir / name).write_text(json.dumps(specs.PEOPLE))
    stream_settings = StreamSettings(str(tmp_path / "checkpoints"), interval="1 second")
    query = stream_dataflow(spark, parse_spec(spec)[0], settings, stream_settings)
    try:
        wait_for_deliveries(1)
        (archive_dir / "_late.json").rename(tmp_path / "in" / "_late.json")
        wait_for_deliveries(2)
    finally:
        query.stop()
    assert lines_in(tmp_path / "discards") == sorted(specs.DISCARD_LINES * 2)


def test_stream_discovers_files_on_hadoop_only_filesystem(
    spark, spec, settings, tmp_path
):
    mount = f"mount{uuid.uuid4().hex}"
    link_key = f"fs.viewfs.mounttable.{mount}.link./in"
    spark._jsc.hadoopConfiguration().set(link_key, (tmp_path / "in").as_uri())
    specs.get_source(spec).update(
        path=f"viewfs://{mount}/in", schema="age INT, name STRING, office STRING"
    )
    stream_settings = StreamSettings(str(tmp_path / "checkpoints"))
    for names in (["_x.json", "{a,b}.json"], ["*.json", "[1] + 50%.json"]):
        for name in names:
            (tmp_path / "in" / name).write_text(json.dumps(specs.PEOPLE))
        await_all(
            [stream_dataflow(spark, parse_spec(spec)[0], settings, stream_settings)]
        )
    assert lines_in(tmp_path / "discards") == sorted(specs.DISCARD_LINES * 5)


def test_missing_folder_raises_before_stream_starts(spark, spec, settings, tmp_path):
    specs.get_source(spec).update(path="nowhere")
    with pytest.raises(WiringError, match="does not exist"):
        stream_dataflow(
            spark, parse_spec(spec)[0], settings, StreamSettings(str(tmp_path / "c"))
        )
