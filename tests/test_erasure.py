import random

import pytest
from pyspark.sql import functions as F

from rowsieve import ErasableTable, storage
from rowsieve.jobs import people
from rowsieve.jobs.erasure import erase_deleted_people, person_erasure_job
from rowsieve.operators.sequence import min_at_or_after
from tests.support import to_multiset, read_table_rows, utc
from tests.test_safe_overwrite import snapshot_files
from tests.test_side_outputs import read_parquet_rows

ID_COLUMNS = {
    "past_discards": ["discard_id"],
    "topic_messages": ["msg_offset", "partition_no"],
}


@pytest.mark.parametrize("bucket_size", [1, 7, 1000])
def test_min_at_or_after_spans_buckets(spark, bucket_size):
    rng = random.Random(0)

    def random_position():
        return (
            rng.choice(["hot", "hot", "a", None]),
            rng.randrange(-30, 30),
            rng.randrange(2),
        )

    positions = [random_position() for _ in range(300)]
    events = [(*random_position(), rng.randrange(99)) for _ in range(40)]
    schema = "key string, at long, tie int"
    dfs = spark.createDataFrame(positions, schema), spark.createDataFrame(
        events, f"{schema}, v int"
    )
    values_at_or_after = {
        p: [e[3] for e in events if e[0] == p[0] and e[1:3] >= p[1:]]
        for p in positions
        if p[0]
    }
    assert to_multiset(
        min_at_or_after(*dfs, "key", ["at", "tie"], "v", bucket_size)
    ) == to_multiset(
        (*position, min(values))
        for position, values in values_at_or_after.items()
        if values
    )


def test_erasure_preserves_other_rows_and_is_idempotent(spark, run, awkward_data):
    _, workspace = run(person_erasure_job)
    tables = []
    for name, id_columns in ID_COLUMNS.items():
        receipts = read_parquet_rows(workspace / name / "receipts")
        assert {key for receipt in receipts for key in receipt} - {"erasure"} == {
            *id_columns,
            "erased_at",
        }
        erased_ids = to_multiset(
            [receipt[key] for key in id_columns] for receipt in receipts
        )
        assert set(erased_ids.values()) == {1}
        assert to_multiset(read_parquet_rows(workspace / name / "rows")) == to_multiset(
            row
            for row in read_table_rows(awkward_data, name)
            if tuple(map(row.get, id_columns)) not in erased_ids
        )
        schema = people.read(spark, awkward_data, name).schema
        tables.append(ErasableTable(spark, str(workspace / name), schema, id_columns))
    before = snapshot_files(workspace)
    assert erase_deleted_people(*tables) == [0, 0]
    assert snapshot_files(workspace) == before


def test_interrupted_erasure_completes_on_retry(spark, tmp_path, monkeypatch):
    df = spark.range(10).selectExpr("id", "'secret' AS name")
    table = ErasableTable(spark, str(tmp_path), df.schema, ["id"])
    table.append(df)
    create_text = storage.create_text

    def crash_after_partial_write(session, path, text):
        if path.endswith(".done"):
            next((tmp_path / "rows").glob("part-*")).write_text("cut off")
            raise KeyboardInterrupt
        create_text(session, path, text)

    def mark_for_erasure(stored_df):
        return stored_df.withColumn(
            "erased_at", F.when(F.col("id") < 3, F.lit(utc(2024, 1, 1)))
        )

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(storage, "create_text", crash_after_partial_write)
        table.erase(mark_for_erasure)
    assert table.erase(mark_for_erasure) == 0
    assert to_multiset(table.rows()) == to_multiset(df.filter("id >= 3"))
    assert to_multiset(table.receipts()) == to_multiset(
        (n, utc(2024, 1, 1)) for n in range(3)
    )
