from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from rowsieve import DestinationExistsError, WiringError, read_files, write_files
from rowsieve.jobs.exports import save_reject_copies
from tests import awkward
from tests.support import to_multiset, lines_in, read_table_rows, utc


@pytest.mark.parametrize("file_format", ["JSON", "csv", "Parquet"])
def test_every_format_round_trips(spark, tmp_path, file_format):
    df = spark.createDataFrame(
        [
            (
                1,
                "",
                0.1,
                False,
                date(2024, 2, 29),
                utc(2024, 3, 1, 0, 0, 0, 1000),
                ("", None),
                [None, "a"],
            ),
            (2, *[None] * 7),
            (3, " ", -1e300, True, date(1, 1, 1), utc(1969, 12, 31), (None, None), []),
        ],
        "id int, `a.b` string, x double, on boolean, day date, at timestamp,"
        " place struct<city: string, zip: int>, tags array<string>",
    )
    folder = str(tmp_path / "out")
    assert write_files(df, [folder], file_format) == [3]
    assert to_multiset(
        read_files(spark, folder, file_format, df.schema)
    ) == to_multiset(df)


def test_csv_round_trips_special_characters_and_nulls(spark, tmp_path):
    special_chars = '"\\,\r\n #N\x00'
    texts = [
        *awkward.NAMES,
        *("".join(p) for n in range(5) for p in product(special_chars, repeat=n)),
    ]
    rows = [(text, row_id, (text,), text) for row_id, text in enumerate(texts)]
    df = spark.createDataFrame(
        rows, "first string, id int, nested struct<t: string>, last string"
    )
    folder = str(tmp_path)
    write_files(df, [folder], "csv", "overwrite")
    assert to_multiset(read_files(spark, folder, "csv", df.schema)) == to_multiset(rows)


def test_csv_has_no_header_and_standard_quoting(spark, tmp_path):
    df = spark.createDataFrame(
        [(None, "", " a", 'b"', [1])],
        "a string, b string, c string, d string, e array<int>",
    )
    write_files(df, [str(tmp_path)], "csv", "overwrite")
    assert lines_in(tmp_path) == [',"", a,"b""",[1]']


def test_save_modes(spark, tmp_path):
    folder = str(tmp_path / "out")

    def write(n_rows, mode):
        counts = write_files(spark.range(n_rows), [folder], "parquet", mode)
        return counts, spark.read.parquet(folder).count()

    assert write(0, "IGNORE") == ([0], 0)
    assert write(5, "ignore") == ([None], 0)
    assert write(2, "Append") == ([2], 2)
    for error_mode in (None, "error", "ERRORIFEXISTS"):
        with pytest.raises(DestinationExistsError):
            write(5, error_mode)
    assert write(1, "append") == ([1], 3)
    assert write(4, "OVERWRITE") == ([4], 4)


def test_nothing_is_written_if_any_destination_exists(spark, tmp_path):
    with pytest.raises(DestinationExistsError):
        write_files(spark.range(1), [str(tmp_path / "new"), str(tmp_path)], "json")
    assert not (tmp_path / "new").exists()


@pytest.mark.parametrize(
    ("file_format", "mode"), [("xlsx", "append"), ("json", "replace")]
)
def test_unknown_format_or_mode_raises(spark, tmp_path, file_format, mode):
    with pytest.raises(WiringError):
        write_files(spark.range(1), [str(tmp_path)], file_format, mode)


def test_copies_are_identical_for_nondeterministic_input(spark, tmp_path):
    df = spark.range(9).withColumn("at", F.unix_micros(F.current_timestamp()))
    paths = [str(tmp_path / name) for name in "ab"]
    assert write_files(df, paths, "json") == [9, 9]
    assert lines_in(tmp_path / "a") == lines_in(tmp_path / "b")
    assert not df.is_cached


def test_reject_copies_overwrite_existing_data(spark, tmp_path, awkward_data):
    paths = [str(tmp_path / name) for name in "ab"]
    events_df = spark.read.parquet(f"{awkward_data}/person_events.parquet")
    write_files(events_df, paths[1:], "json")
    assert to_multiset(save_reject_copies(events_df, paths)) == to_multiset(
        (copy_no, row["event_id"], row["name"], row["age"], row["office"])
        for row in read_table_rows(awkward_data, "person_events")
        if not row["office"] or row["age"] is None
        for copy_no in (1, 2)
    )
