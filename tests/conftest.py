from __future__ import annotations

import json
from pathlib import Path

import hypothesis
import pytest

from rowsieve import FolderBroker, RunSettings
from rowsieve.session import build_session
from tests import awkward, specs
from tests.recorder import recording_connector
from tests.support import records, sample_dir, utc

# Each example runs a Spark job, so use few examples with many rows each.
hypothesis.settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a non-UTC time zone to expose any dependence on that setting."""
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.liveUpdate.period": "0",
            "spark.sql.ui.explainMode": "simple",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def data_dir(request) -> str:
    """Return one of the data folders above, selected by indirect parametrization."""
    return request.getfixturevalue(f"{request.param}_data")


@pytest.fixture
def shared_bytes(spark):
    """Return a function that sums the size in bytes of all intermediate tables written so far."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    return lambda: sum(path.stat().st_size for path in checkpoint_dir.rglob("part-*"))


@pytest.fixture
def run(spark, awkward_data, caplog):
    """Run a job, by default on the edge-case tables; return its rows and output folder."""

    def run_job(job, data_dir=awkward_data):
        caplog.clear()
        with caplog.at_level("INFO", "rowsieve.storage"):
            result = records(job(spark, data_dir))
        # A job creates its own workspace first. Later ones hold its operators' intermediate tables.
        _, workspace = next(
            r.args for r in caplog.records if r.name == "rowsieve.storage"
        )
        return result, Path(workspace.removeprefix("file:"))

    return run_job


@pytest.fixture
def spec(tmp_path):
    return specs.setup_intake_spec(tmp_path)


@pytest.fixture
def settings(tmp_path):
    return RunSettings(
        input_root=str(tmp_path),
        output_root=str(tmp_path),
        broker=FolderBroker(str(tmp_path / "topics")),
        run_time=utc(2024, 5, 1),
    )


@pytest.fixture
def kafka(spark, tmp_path, monkeypatch):
    """Yield a session with the recording connector and a function that returns its recordings."""
    session = spark.newSession()
    recording_dir = tmp_path / "noted"
    recording_dir.mkdir()
    monkeypatch.setattr("rowsieve.sinks.topics.KAFKA_CONNECTOR", "recorder")
    spark._jvm.SparkSession.setActiveSession(session._jsparkSession)
    session.dataSource.register(recording_connector(recording_dir))
    yield session, lambda: [
        json.loads(path.read_text()) for path in recording_dir.iterdir()
    ]
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
