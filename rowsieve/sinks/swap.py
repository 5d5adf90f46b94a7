"""Replace multiple directories as a unit, so that a failed write leaves all of them unchanged.

New data is staged in a hidden sibling of each directory and renamed into place only after every
write has completed. The previous data is archived in `.NAME.replaced` rather than deleted, and can
be restored until a retention policy expires it.

The commit has two phases: all staged copies are renamed to `.NAME.ready`, then they are swapped in
in the same order. The last directory's ready copy therefore acts as a commit marker, existing from
the moment all copies are ready until the swap completes. The next run uses it to decide whether to
roll an interrupted swap forward or abort it.

Directory renames are atomic on HDFS and local file systems. Object stores rename by copying, so
readers there may see a directory mid-swap, but never the output of an incomplete write.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from rowsieve import storage
from rowsieve.storage import Workspace


def _sibling_path(folder: str, suffix: str) -> str:
    parent, _, name = folder.rpartition("/")
    return storage.join(parent, f".{name}.{suffix}")


def _map_to_outermost_folders(folders: Sequence[str]) -> dict[str, str]:
    """Map each folder to its outermost ancestor in `folders`, or to itself if it is not nested."""
    return {
        folder: min(
            (ancestor for ancestor in folders if storage.contains(ancestor, folder)),
            key=len,
        )
        for folder in folders
    }


def _plan_swap_renames(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    backup_renames = [(folder, _sibling_path(folder, "outgoing"))] * storage.exists(
        spark, folder
    )
    return [*backup_renames, (_sibling_path(folder, "ready"), folder)]


def _rename_all(spark: SparkSession, renames: Sequence[tuple[str, str]]) -> None:
    """Apply all renames, rolling back on failure.

    If the rollback also fails, it leaves a state that `recover_swaps` can resume from.
    """
    for n_completed, (src, dst) in enumerate(renames):
        try:
            storage.rename(spark, src, dst)
        except Exception:
            for original_path, renamed_path in reversed(renames[:n_completed]):
                storage.rename(spark, renamed_path, original_path)
            raise


def _archive_version(spark: SparkSession, path: str, archive_dir: str) -> None:
    storage.make_folder(spark, archive_dir)
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    storage.rename(spark, path, storage.join(archive_dir, version))


def recover_swaps(spark: SparkSession, folders: Sequence[str]) -> None:
    """Complete or abort any unfinished swap, so `folders` hold either all new or all old data.

    `folders` must be fully qualified. Ready copies from a swap that never started are archived in
    `.NAME.abandoned`.
    """
    root_folders = sorted(set(_map_to_outermost_folders(folders).values()))
    ready_folders = [
        folder
        for folder in root_folders
        if storage.exists(spark, _sibling_path(folder, "ready"))
    ]
    for folder in ready_folders:
        if root_folders[-1] in ready_folders:
            _rename_all(spark, _plan_swap_renames(spark, folder))
        else:
            _archive_version(
                spark,
                _sibling_path(folder, "ready"),
                _sibling_path(folder, "abandoned"),
            )
    for folder in root_folders:
        if not storage.exists(spark, backup_path := _sibling_path(folder, "outgoing")):
            continue
        if storage.exists(spark, folder):
            _archive_version(spark, backup_path, _sibling_path(folder, "replaced"))
        else:
            storage.rename(spark, backup_path, folder)


@contextmanager
def replacing(spark: SparkSession, folders: Sequence[str]) -> Iterator[list[str]]:
    """Yield a staging path for each of `folders`, and swap them all in if the block succeeds.

    The folders must be fully qualified and have no unfinished swap, and only one run may replace
    them at a time. A nested folder keeps its relative path under its ancestor's staging path. A
    failure in the block or the swap rolls back all changes. If the process is killed between two
    renames, `recover_swaps` restores a consistent state.
    """
    root_by_folder = _map_to_outermost_folders(folders)
    staging_paths = {}
    with ExitStack() as cleanup:
        for folder in sorted(set(root_by_folder.values())):
            parent, _, name = folder.rpartition("/")
            staging = Workspace(spark, f".{name}.incoming", within=parent)
            cleanup.callback(staging.remove)
            staging_paths[folder] = staging.path("content")
        yield [
            staging_paths[root_by_folder[path]]
            + path.removeprefix(root_by_folder[path])
            for path in folders
        ]
        prepare_renames = [
            (staging_path, _sibling_path(folder, "ready"))
            for folder, staging_path in staging_paths.items()
        ]
        commit_renames = [
            rename
            for folder in staging_paths
            for rename in _plan_swap_renames(spark, folder)
        ]
        _rename_all(spark, prepare_renames + commit_renames)
        recover_swaps(spark, folders)
