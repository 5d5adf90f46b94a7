from pathlib import Path

import pytest

from rowsieve import RowsieveError, read_files, storage, write_files
from rowsieve.jobs.delivery import sink_safe_overwrite
from rowsieve.jobs.rehearsal import inject_write_failure
from rowsieve.sinks.swap import replacing, recover_swaps
from tests.support import to_multiset, lines_in
from tests.test_side_outputs import read_parquet_rows


@pytest.fixture
def paths(tmp_path):
    return [str(tmp_path / "a"), str(tmp_path / "elsewhere" / "b")]


def snapshot_files(folder):
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


@pytest.mark.parametrize("file_format", ["json", "csv", "parquet"])
@pytest.mark.parametrize("failing", [0, 1])
def test_failed_write_leaves_all_paths_unchanged(
    spark, tmp_path, paths, file_format, failing
):
    write_files(spark.range(3), paths, file_format, "overwrite")
    before = snapshot_files(tmp_path)
    failure_hook = inject_write_failure(paths[failing])
    with pytest.raises(Exception, match="fails for a rehearsal"):
        write_files(spark.range(9), paths, file_format, "overwrite", tap=failure_hook)
    assert snapshot_files(tmp_path) == before
    assert write_files(spark.range(0), paths, file_format, "overwrite") == [0, 0]
    assert all(
        read_files(spark, path, file_format, "id long").isEmpty() for path in paths
    )


def test_failed_first_write_leaves_no_output(spark, tmp_path, paths):
    with pytest.raises(Exception, match="fails for a rehearsal"):
        write_files(
            spark.range(9),
            paths,
            "json",
            "overwrite",
            tap=inject_write_failure(paths[1]),
        )
    assert not snapshot_files(tmp_path) and not (tmp_path / "a").exists()


@pytest.mark.parametrize("failing", range(6))
def test_swap_rolls_back_on_failure_at_any_step(
    spark, tmp_path, paths, monkeypatch, failing
):
    write_files(spark.range(3), paths, "json", "overwrite")
    before = snapshot_files(tmp_path)
    original_rename = storage.rename
    call_counter = iter(range(99))

    def flaky_rename(*args):
        if next(call_counter) == failing:
            raise RowsieveError("made to fail")
        original_rename(*args)

    monkeypatch.setattr(storage, "rename", flaky_rename)
    with pytest.raises(RowsieveError, match="made to fail"):
        write_files(spark.range(9), paths, "json", "overwrite")
    assert snapshot_files(tmp_path) == before


@pytest.mark.parametrize("existing", [(0, 1), (0,), (1,)])
def test_paths_recover_consistently_after_crash_at_any_step(
    spark, tmp_path, monkeypatch, existing
):
    def write_part_file(folder, text):
        folder.mkdir(parents=True)
        (folder / "part-0").write_text(text)

    original_rename = storage.rename
    for n_renames in range(4 + 2 * len(existing)):
        folders = [tmp_path / str(n_renames) / name for name in "ab"]
        for index in existing:
            write_part_file(folders[index], "old")
        call_counter = iter(range(99))

        def crashing_rename(*args):
            if next(call_counter) >= n_renames:
                raise SystemExit
            original_rename(*args)

        with monkeypatch.context() as patch, pytest.raises(SystemExit):
            patch.setattr(storage, "rename", crashing_rename)
            with replacing(
                spark, [f"file:{folder}" for folder in folders]
            ) as staging_paths:
                for staging_path in staging_paths:
                    write_part_file(Path(staging_path.removeprefix("file:")), "new")
        recover_swaps(spark, [f"file:{folder}" for folder in reversed(folders)])
        before = [["old"] * (index in existing) for index in (0, 1)]
        assert list(map(lines_in, folders)) == (
            before if n_renames < 2 else [["new"]] * 2
        )


def test_append_after_crash_restores_backup_folder_first(spark, tmp_path, paths):
    write_files(spark.range(1), paths, "json", "overwrite")
    (tmp_path / "a").rename(tmp_path / ".a.outgoing")
    write_files(spark.range(1, 2), paths, "json", "append")
    assert lines_in(tmp_path / "a") == ['{"id":0}', '{"id":1}']


@pytest.mark.parametrize("second", ["a", "a/copy"])
def test_duplicate_and_nested_paths_are_overwritten_safely(spark, tmp_path, second):
    paths = [str(tmp_path / "a"), f"{tmp_path / second}/"]
    write_files(spark.range(3), paths, "json", "overwrite")
    before = snapshot_files(tmp_path)
    with pytest.raises(Exception, match="fails for a rehearsal"):
        write_files(
            spark.range(9),
            paths,
            "json",
            "overwrite",
            tap=inject_write_failure(paths[1]),
        )
    assert snapshot_files(tmp_path) == before
    assert write_files(spark.range(1), paths, "json", "overwrite") == [1, 1]
    assert [read_files(spark, path, "json", "id long").count() for path in paths] == [
        1,
        1,
    ]


def test_overwrite_after_crash_restores_backup_folder_first(spark, tmp_path, paths):
    write_files(spark.range(3), paths, "json", "overwrite")
    before = snapshot_files(tmp_path)
    (tmp_path / "a").rename(tmp_path / ".a.outgoing")
    with pytest.raises(Exception, match="fails for a rehearsal"):
        write_files(
            spark.range(9),
            paths,
            "json",
            "overwrite",
            tap=inject_write_failure(paths[0]),
        )
    assert snapshot_files(tmp_path) == before


@pytest.mark.parametrize(("in_place", "kept"), [(False, ['{"id":0}']), (True, [])])
def test_overwrite_keeps_backup_unless_in_place(spark, tmp_path, in_place, kept):
    for value in (0, 1):
        df = spark.range(value, value + 1)
        write_files(df, [str(tmp_path / "a")], "json", "overwrite", in_place=in_place)
    assert lines_in(tmp_path / "a") == ['{"id":1}']
    assert lines_in(tmp_path / ".a.replaced") == kept


def test_dynamic_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    output_paths = [str(tmp_path / "a")]
    options = {"partitionOverwriteMode": "dynamic"}
    for n_rows in (3, 1):
        df = spark.range(n_rows).selectExpr("id", f"{n_rows} AS of")
        write_files(df, output_paths, "json", "overwrite", options, ["id"])
    assert lines_in(tmp_path / "a") == ['{"of":1}', '{"of":3}', '{"of":3}']


def test_safe_overwrite_job_reports_failed_run_and_discards_its_output(run):
    rows, workspace = run(sink_safe_overwrite)
    assert to_multiset(read_parquet_rows(workspace / "runs")) == to_multiset(
        enumerate(["done", "failed", "done"], 1)
    )
    n_lines = sum(
        len(file.read_bytes().splitlines()) for file in workspace.rglob("part-*.json")
    )
    assert n_lines == sum(row["run_no"] != 2 for row in rows)
