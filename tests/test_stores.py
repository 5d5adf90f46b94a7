from datetime import date

import pytest

from rowsieve import ERROR_COLUMN, RowsieveError
from rowsieve.jobs.rehearsal import SimulatedInterruption, StopAfterFirstWrite
from rowsieve.stores.daily import DailyTables
from rowsieve.stores.incremental import IncrementalLoad
from rowsieve.stores.keyed import KeyedTable
from tests.support import to_multiset, utc

AGE_NOT_NULL_CHECKS = [("age", "notNull")]


def make_events_df(spark, *rows):
    timestamped_rows = [(id, utc(2024, 3, day, 23, 59), age) for id, day, age in rows]
    return spark.createDataFrame(timestamped_rows, "id int, at timestamp, age int")


def get_part_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def test_uncommitted_run_is_not_visible_and_is_fully_reprocessed(spark, tmp_path):
    def make_loader():
        return IncrementalLoad(spark, str(tmp_path), AGE_NOT_NULL_CHECKS, "at")

    rows = [(1, 1, 30), (2, 1, None), (3, 2, 30), (3, 2, 30), (4, 3, None)]
    with pytest.raises(RowsieveError, match="no run has finished"):
        make_loader().read("accepted")
    make_loader().run(make_events_df(spark, *rows[:2]))
    first_run_mtimes = get_part_file_mtimes(tmp_path)

    with pytest.raises(SimulatedInterruption):
        make_loader().run(make_events_df(spark, *rows[:4]), StopAfterFirstWrite())
    assert to_multiset(make_loader().read("accepted").select("id")) == to_multiset(
        [(1,)]
    )

    assert make_loader().run(make_events_df(spark, *rows)).run_no == 2
    assert make_loader().run(make_events_df(spark, *rows)).run_no == 3
    assert to_multiset(
        make_loader().read("accepted").select("id", "run_no")
    ) == to_multiset([(1, 1), (3, 2), (3, 2)])
    assert to_multiset(
        make_loader().read("discards").select("id", "run_no")
    ) == to_multiset([(2, 1), (4, 2)])
    assert ERROR_COLUMN in make_loader().read("discards").columns
    assert first_run_mtimes.items() <= get_part_file_mtimes(tmp_path).items()


def test_backfill_clears_stale_partitions_only_within_date_range(spark, tmp_path):
    events_df = make_events_df(
        spark, (1, 1, None), (2, 2, None), (3, 3, 30), (4, 4, None)
    )
    tables = DailyTables(spark, str(tmp_path), "at")
    tables.process(events_df, AGE_NOT_NULL_CHECKS, 1)
    out_of_range_mtimes = {
        path: mtime
        for path, mtime in get_part_file_mtimes(tmp_path).items()
        if path.parent.name[-1] in "14"
    }

    for _ in range(2):
        tables.process(
            events_df.filter("id <> 3"), [], 2, date(2024, 3, 2), date(2024, 3, 3)
        )
        columns = ["id", "rule_version", "day"]
        assert to_multiset(tables.read("accepted").select(columns)) == to_multiset(
            [(2, 2, date(2024, 3, 2))]
        )
        assert to_multiset(tables.read("discards").select(columns)) == to_multiset(
            [(1, 1, date(2024, 3, 1)), (4, 1, date(2024, 3, 4))]
        )
    assert (
        len(out_of_range_mtimes) == 2
        and out_of_range_mtimes.items() <= get_part_file_mtimes(tmp_path).items()
    )


SCHEMA = "key string, version int, value string"
LOADS = [
    [("a", 1, "old"), ("b", 5, "kept"), (None, 1, "x")],
    [("a", 2, None), ("b", 4, "late")],
    [],
]


@pytest.mark.parametrize(
    ("order", "snapshot_every"), [((0, 1, 2), 1), ((1, 2, 0), 2), ((2, 1, 0), 9)]
)
def test_merges_are_idempotent_and_order_independent(
    spark, tmp_path, order, snapshot_every
):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], ["version"], snapshot_every
    )
    assert table.read().count() == 0
    for index in [*order, order[0]]:
        table.merge(spark.createDataFrame(LOADS[index], SCHEMA))
    assert to_multiset(table.read()) == to_multiset(
        [("a", 2, None), ("b", 5, "kept"), (None, 1, "x")]
    )


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], ["version"])
    table.merge(spark.createDataFrame(LOADS[0], SCHEMA))
    (tmp_path / "0000000001-snapshot").mkdir()
    (tmp_path / "0000000001-snapshot" / "part-0.parquet").write_text("half written")
    assert to_multiset(table.read()) == to_multiset(LOADS[0])
    table.merge(spark.createDataFrame([("c", 1, "new")], SCHEMA))
    assert to_multiset(table.read()) == to_multiset([*LOADS[0], ("c", 1, "new")])


def test_delivery_split_across_runs_is_loaded_exactly_once(spark, tmp_path):
    rows = [
        (1, 1, 30),
        (2, 2, 30),
        (3, 2, None),
        (2, 2, 30),
        (4, 2, None),
        (2, 2, 30),
        (5, 3, 30),
    ]
    loader = IncrementalLoad(spark, str(tmp_path), AGE_NOT_NULL_CHECKS, "at")
    for n_arrived in (3, 5, 5, 7):
        loader.run(make_events_df(spark, *rows[:n_arrived]))
    output_dfs = [
        loader.read(name).select("id", "run_no") for name in ("accepted", "discards")
    ]
    assert to_multiset(output_dfs[0].union(output_dfs[1])) == to_multiset(
        [(1, 1), (2, 1), (3, 1), (2, 2), (4, 2), (2, 4), (5, 4)]
    )
