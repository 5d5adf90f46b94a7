from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from rowsieve import RowsieveError, storage


@pytest.mark.parametrize(
    ("path", "resolved"),
    [
        ("./a", "hdfs://nn/base/./a"),
        ("/a", "/a"),
        ("s3a://b/a", "s3a://b/a"),
        ("file:/a", "file:/a"),
    ],
)
def test_only_relative_paths_are_resolved_against_root(path, resolved):
    assert storage.resolve_path(path, "hdfs://nn/base/") == resolved


def test_contains_compares_whole_path_segments():
    assert storage.contains("file:/a", "file:/a") and storage.contains(
        "file:/", "file:/a/b"
    )
    assert not storage.contains("file:/a", "file:/ab")


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    storage.create_text(spark, f"{tmp_path}/new/marker", "ñ")
    with pytest.raises(RowsieveError):
        storage.create_text(spark, f"{tmp_path}/new/marker", "other")
    assert storage.read_text(spark, f"{tmp_path}/new/marker") == "ñ"


def test_workspaces_use_unique_subdirectories_of_checkpoint_dir(spark):
    first, second = (
        Path(urlsplit(storage.Workspace(spark, "t").root).path) for _ in range(2)
    )
    assert first != second
    assert first.parent == second.parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RowsieveError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("name", ["", ".", "../other", "a/../.."])
def test_workspace_clears_only_its_own_subdirectories(spark, name):
    with pytest.raises(ValueError):
        storage.Workspace(spark, "t").empty(name)
